"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; no ring or
table is kept. When a shard is appended, a row either stays or moves to the new
shard, so about ``1 / (n + 1)`` of the rows move.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlink.llm.slices import running_total, slice_count

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: follow its jumps until one passes the last shard."""
    state = keys.astype(np.uint64)
    at = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        at[moving] = ahead[moving]
        with np.errstate(over="ignore"):
            state[moving] = state[moving] * _STEP + np.uint64(1)
        stretch = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[moving] = ((at[moving] + 1) * stretch).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return at


def shard_of(shards: int) -> Callable[[Column], Column]:
    """A column function from hashed keys to shards ``0 .. shards - 1``."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64), shards).astype(np.int32))

    return shard


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the shard when one more is appended.

    Rows with equal keys, nulls included, share a shard.
    """
    hashed = F.xxhash64(F.col(key))
    return rows.select("*", shard_of(shards)(hashed).alias("shard"), shard_of(shards + 1)(hashed).alias("grown_shard"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Where each document goes: its shard and its place there, from 0 without gaps.

    ``size`` is the UTF-8 length of the text (null: none) plus 16 bytes for the id
    and the length that are stored with it.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = running_total(
        assign_shards(slim, "doc_id", shards), ["shard"], ["doc_id"], F.lit(1).cast("long"),
        slice_count(docs.select("doc_id").count() // shards), "slot",
    )
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
