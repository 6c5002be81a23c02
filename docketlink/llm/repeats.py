"""Remove long strings that occur more than once in a corpus, byte for byte.

The work of a suffix array whose neighbours are compared on their first ``LENGTH``
bytes, without sorting every suffix. A cover of sampled positions is chosen so that
equal strings of that length hold a sample at the same place (the smallest hash of
24 bytes inside them). Samples are named by content and names met once drop out. The
strings around a sample are named as one range; a range whose name isn't repeated is
split, and only the few strings at the edge of a repeat are named singly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlink.llm.hashing import _BYTE, _STEP, mix
from docketlink.llm.workspace import Workspace

LENGTH = 200
SAMPLE = 24
BLOCK = 16
CHUNK_BYTES = 250_000
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def _series(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Strings:
    """Hashes of any substrings of ``data``: equal strings have equal hashes."""

    def __init__(self, data: bytes):
        values = _BYTE[np.frombuffer(data, dtype=np.uint8)]
        self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * _series(_STEP, len(data)), dtype=np.uint64)])
        self._back = _series(_BACK, len(data) + 1)

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from those of 2, 4, 8 and so on."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:])


def samples(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The samples of all texts: text number, place, first and last string start, name, name of the range.

    Every string of ``LENGTH`` bytes belongs to the first smallest sample inside it.
    """
    sizes = np.array([len(x) for x in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = b"".join(texts)
    if len(data) < LENGTH:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(6))
    strings = Strings(data)
    names = strings.hashes(slice(None, -SAMPLE), slice(SAMPLE, None))
    keys = (names >> np.uint64(32) << np.uint64(32)) | np.arange(len(names), dtype=np.uint64)
    owner = (_smallest(keys, LENGTH - SAMPLE + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(owner)]
    start = np.flatnonzero(np.arange(len(owner)) + LENGTH <= ends[text])
    if not len(start):
        return tuple(np.empty(0, dtype=np.int64) for _ in range(6))
    owner, text = owner[start], text[start]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])])
    last = start[np.r_[new[1:] - 1, len(start) - 1]]
    first, owner, text = start[new], owner[new], text[new]
    base = ends[text] - sizes[text]
    return text, owner - base, first - base, last - base, names[owner].view(np.int64), strings.hashes(first, last + LENGTH).view(np.int64)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows with a ``packed`` text, about ``CHUNK_BYTES`` of text at a time."""
    for batch in batches:
        size = np.cumsum(batch["n_bytes"].to_numpy()) // CHUNK_BYTES
        for _, part in batch.groupby(size, sort=False):
            yield part


def _unpacked(rows: pd.DataFrame) -> list[bytes]:
    return [pa.decompress(x, int(n), codec="zstd", asbytes=True) if n else b"" for x, n in zip(rows["packed"], rows["n_bytes"], strict=True)]


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, a key of the row, and its text in compressed UTF-8, which moves at half the size."""

    @F.pandas_udf("binary")
    def pack(text: pd.Series) -> pd.Series:
        return pd.Series([pa.compress(x, codec="zstd", asbytes=True) if x else b"" for x in text], dtype=object)

    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.octet_length(data).cast("long").alias("n_bytes"), pack(data).alias("packed"))


def find_samples(docs: DataFrame) -> DataFrame:
    """All samples of all texts: key, place, first, last, name, range_name."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = np.cumsum([len(x) for x in batch["data"]]) // CHUNK_BYTES
            for _, part in batch.groupby(size, sort=False):
                text, *rest = samples(part["data"].tolist())
                yield pd.DataFrame({"key": part["key"].to_numpy()[text], **dict(zip(("place", "first", "last", "name", "range_name"), rest, strict=True))})

    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    return rows.where(F.octet_length("data") >= LENGTH).mapInPandas(find, "key long, place int, first int, last int, name long, range_name long")


def blocks(texts: list[bytes], ranges: pd.DataFrame, block: int) -> pd.DataFrame:
    """Blocks of the ``ranges`` (text number, key, place, first, last, name) of several texts.

    The columns are those of :func:`split_ranges`.
    """
    sizes = np.array([len(x) for x in texts], dtype=np.int64)
    base = np.cumsum(sizes) - sizes
    strings = Strings(b"".join(texts))
    text, key, place, first, last, name = (ranges[c].to_numpy() for c in ("text", "key", "place", "first", "last", "name"))
    near, far = (place - last) // block, (place - first) // block
    each = far - near + 1
    row = np.repeat(np.arange(len(ranges)), each)
    number = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + near[row]
    high = place[row] - number * block
    low = high - block + 1
    last_start = sizes[text] - LENGTH
    inside = (low >= 0) & (high <= last_start[row])

    one = (low[~inside][:, None] + np.arange(block)).reshape(-1)
    of = np.repeat(row[~inside], block)
    fits = (one >= 0) & (one <= last_start[of])
    one, of = one[fits], of[fits]

    row = np.r_[row[inside], of]
    number = np.r_[number[inside], place[of] - one]
    low, high = np.r_[low[inside], one], np.r_[high[inside], one]
    single = np.arange(len(row)) >= (inside.sum() if block > 1 else 0)
    start, end = base[text[row]] + low, base[text[row]] + high
    return pd.DataFrame(
        {
            "key": key[row], "name": name[row], "number": number, "first": low, "last": high, "single": single,
            "whole": strings.hashes(start, end + LENGTH).view(np.int64), "core": strings.hashes(end, start + LENGTH).view(np.int64),
        }
    )


def split_ranges(open_ranges: DataFrame, texts: DataFrame, block: int) -> DataFrame:
    """Cut ranges of strings into blocks, counted back from their sample, and name each block.

    ``whole`` names all bytes of a block's strings, ``core`` those that all its strings
    share. A block cut off by the end of a text stands for its strings one by one.
    """
    columns = ["place", "first", "last", "name"]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _chunks(batches):
            each = part["name"].map(len)
            ranges = pd.DataFrame({c: np.concatenate(part[c].to_numpy()).astype(np.int64) for c in columns})
            ranges["text"], ranges["key"] = np.repeat(np.arange(len(part)), each), np.repeat(part["key"].to_numpy(), each)
            yield blocks(_unpacked(part), ranges, block)

    ranges = open_ranges.groupBy("key").agg(F.collect_list(F.struct(*columns)).alias("ranges"))
    schema = "key long, name long, number int, first int, last int, single boolean, whole long, core long"
    return texts.join(ranges, "key").select("key", "n_bytes", "packed", *(f"ranges.{c}" for c in columns)).mapInPandas(split, schema)


def _repeated(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")


def _one_of_each(rows: DataFrame, *by: str) -> DataFrame:
    """A row for each distinct ``by``, with how often it is there."""
    one = F.min(F.struct("key", "place", "first", "last")).alias("one")
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("times"), one).select(*by, "times", "one.*")


def repeated_spans(docs: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """Spans (key, start, stop) that together hold every byte of a repeated string."""
    span: tuple[Column, Column] = (F.col("first").alias("start"), (F.col("last") + LENGTH).alias("stop"))
    found = work.save(find_samples(docs), "samples")
    shared = work.save(found.join(_repeated(found, "name"), "name", "left_semi"), "shared")
    work.drop("samples")

    ranges = work.save(_one_of_each(shared, "name", "range_name"), "ranges")
    whole = shared.join(ranges.where("times > 1"), ["name", "range_name"], "left_semi").select("key", *span)
    whole = work.save(whole, "whole")
    edges = ranges.where("times = 1").select("name").distinct()
    unsure = work.save(ranges.join(edges, "name", "left_semi").select("name", "key", "place", "first", "last"), "unsure")
    work.drop("shared", "ranges")

    needed = work.save(texts.join(unsure.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]), "texts")
    block_place = F.when(F.col("single"), F.col("first") + F.col("number")).otherwise(F.col("last") + F.col("number") * BLOCK)
    blocks = work.save(split_ranges(unsure, needed, BLOCK).withColumn("place", block_place.cast("int")), "blocks")
    several = blocks.where("not single")
    likely = work.save(several.join(_repeated(several, "name", "number", "core"), ["name", "number", "core"], "left_semi"), "likely")
    kinds = work.save(_one_of_each(likely, "name", "number", "core", "whole"), "kinds")
    sure = kinds.where("times > 1").select("name", "number", "whole")
    of_blocks = work.save(likely.join(sure, ["name", "number", "whole"], "left_semi").select("key", *span), "of_blocks")

    # Strings are compared singly where a block has both repeated and other ones, and at the ends of texts.
    columns = ("key", "place", "first", "last", "name")
    mixed = kinds.where("times = 1").select("name", "number", "core").distinct()
    last = kinds.join(mixed, ["name", "number", "core"], "left_semi").select(*columns)
    ends = blocks.where("single")
    beside = ends.select("name", F.floor(F.col("number") / BLOCK).cast("int").alias("number")).distinct()
    near_ends = _one_of_each(several.join(beside, ["name", "number"], "left_semi"), "name", "number", "whole").select(*columns)
    last = work.save(last.union(ends.select(*columns)).union(near_ends).distinct(), "last")
    work.drop("blocks", "likely", "kinds")
    singles = work.save(split_ranges(last, needed, 1).select("key", "name", "number", "first", "whole"), "singles")
    there = F.struct("key", "first")
    again = singles.groupBy("name", "number", "whole").agg(F.min(there).alias("a"), F.max(there).alias("b")).where("a != b")
    of_singles = singles.join(again, ["name", "number", "whole"], "left_semi")
    of_singles = work.save(of_singles.select("key", F.col("first").alias("start"), (F.col("first") + LENGTH).alias("stop")), "of_singles")
    work.drop("singles", "texts")
    return whole.union(of_blocks).union(of_singles)


def merged_spans(start: np.ndarray, stop: np.ndarray) -> list[tuple[int, int]]:
    """The spans joined where they touch or overlap, in order; there is at least one."""
    order = np.argsort(start)
    start, reached = start[order], np.maximum.accumulate(stop[order])
    apart = start[1:] > reached[:-1]
    return list(zip(start[np.r_[True, apart]].tolist(), reached[np.r_[apart, True]].tolist(), strict=True))


def _cut(docs: DataFrame, kind: str, kept_as: Callable[[bytes], bytes | str]) -> DataFrame:
    """The result of :func:`remove_repeats`, with ``kept`` of the type ``kind`` as ``kept_as`` makes it."""
    texts = packed_texts(docs)
    spans = repeated_spans(docs, texts, Workspace(docs.sparkSession, "repeats"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _chunks(batches):
            removed, kept = [], []
            for data, start, stop in zip(_unpacked(part), part["start"], part["stop"], strict=True):
                merged = [] if start is None else merged_spans(start, stop)
                edges = [0, *(x for span in merged for x in span), len(data)]
                removed.append([{"start": a, "stop": b} for a, b in merged])
                kept.append(kept_as(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": part["n_bytes"], "removed": removed, "kept": kept})

    by_text = spans.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    # A merge join shuffles the packed texts, so that packing and cutting are stages of their own:
    # in one stage each task would hold a Python worker for both.
    found = texts.join(by_text.hint("merge"), "key", "left").select("doc_id", "n_bytes", "packed", "spans.start", "spans.stop")
    return found.mapInPandas(cut, f"doc_id long, n_bytes long, removed array<struct<start: int, stop: int>>, kept {kind}")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (spans of bytes, apart and in order) and kept (the bytes left).

    A byte goes when a string of ``LENGTH`` bytes over it starts anywhere else too, in the
    same text or another; all are judged on the texts as given. A null text is empty.
    """
    return _cut(docs, "binary", bytes)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated strings cut out of their texts; texts with nothing left go.

    A character that a cut divides goes too; ``n_chars``, if there is one, follows the text.
    Rows are told apart by doc_id and text together.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct("*").alias("row"))
    whole_characters = lambda kept: kept.decode("utf-8", "ignore")
    cut = _cut(rows.where("text is not null").select("doc_id", "text"), "string", whole_characters).where("size(removed) > 0")
    changed = cut.select("doc_id", F.col("kept").alias("cut_text")).dropDuplicates(["doc_id"])
    rows = rows.join(changed, "doc_id", "left").where(F.col("cut_text").isNull() | (F.btrim("cut_text", F.lit(" \t\n\x0b\f\r")) != ""))
    values = {"text": F.coalesce("cut_text", "text")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(F.col("cut_text").isNull(), F.col("row.n_chars")).otherwise(F.length("cut_text"))
    return rows.select(*(values.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
