"""SimHash fingerprints of documents, and search for those within a Hamming radius.

Every shingle of a text votes, as often as it occurs, for the bits of its hash; the
fingerprint holds the majority of each bit. Texts that share most shingles share
most bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlink.llm.hashing import mix, shingles, word_hashes

BITS = 128
CHUNK_CHARS = 1_000_000
#: Stands for a null doc_id, which comes after all others.
NO_ID = -(2**63)


def simhash(texts: list[str | None], shingle_words: int = 5) -> np.ndarray:
    """One row of ``BITS / 8`` bytes per text; a text without words has all bits 0."""
    terms, bounds = shingles(*word_hashes(texts), shingle_words)
    out = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    count = np.diff(bounds)
    if not len(terms):
        return out
    hashes = np.stack([mix(terms, salt) for salt in range(1, BITS // 64 + 1)], axis=1)
    for i in np.flatnonzero(count):
        votes = np.unpackbits(hashes[bounds[i] : bounds[i + 1]].view(np.uint8), axis=1)
        out[i] = np.packbits(2 * votes.sum(axis=0, dtype=np.int32) > count[i])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the shingle counts behind two rows of fingerprints, 0 to 1."""
    apart = np.unpackbits(a ^ b, axis=1).sum(axis=1)
    return np.clip(np.cos(np.pi * apart / BITS), 0, 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column in hex; null counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes().hex() for x in simhash(texts.tolist())], dtype=object)

    return of(text)


def near_fingerprints(rows: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart: left, right, distance.

    Cut into blocks, more of them than bits may differ, two such fingerprints agree in
    one whole block. One table per block is joined on it; equal fingerprints count once.
    """
    digits = BITS // 4
    blocks = next(n for n in range(radius + 1, digits + 1) if digits % n == 0)
    size = digits // blocks
    one = rows.select(F.col(column).alias("left")).where("left is not null").distinct()
    tables = lambda name: F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.substring(name, 1 + i * size, size).alias("v")) for i in range(blocks))))
    left = one.select("left", tables("left").alias("block"))
    right = left.select(F.col("left").alias("right"), F.col("block").alias("same"))
    number = lambda name, i: F.conv(F.substring(name, 1 + 8 * i, 8), 16, 10).cast("long")
    apart = sum((F.bit_count(number("left", i).bitwiseXOR(number("right", i))) for i in range(digits // 8)), F.lit(0))
    pairs = left.join(right, (F.col("block") == F.col("same")) & (F.col("left") < F.col("right")))
    return pairs.select("left", "right", apart.alias("distance")).where(F.col("distance") <= radius).distinct()


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ranges of falling doc_id, each followed by the next range's first row.

    That row has ``extra`` set. After the smallest doc_id comes the largest.
    """
    steps = [i / partitions for i in range(1, partitions)]
    bounds = sorted(set(docs.approxQuantile("doc_id", steps, 0.2 / partitions)), reverse=True) if steps else []
    part = sum(((F.col("doc_id") < F.lit(b)).cast("int") for b in map(int, bounds)), F.lit(0))
    firsts = docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("doc_id")).orderBy("part").collect()
    ids = [row["doc_id"] for row in firsts]
    before = {doc_id: firsts[i - 1]["part"] for i, doc_id in enumerate(ids)}
    own = F.array(F.struct(part.alias("part"), F.lit(False).alias("extra")))
    places = own
    if before:
        guest = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("doc_id")]
        both = F.array(F.struct(part.alias("part"), F.lit(False).alias("extra")), F.struct(guest.alias("part"), F.lit(True).alias("extra")))
        places = F.when(F.col("doc_id").isin(ids), both).otherwise(own)
    dealt = docs.select("doc_id", "text", F.explode(places).alias("at")).select("doc_id", "text", "at.*")
    return dealt.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("part", "extra", F.col("doc_id").desc())


def compare_edits(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """How far fingerprints tell an edited copy from another document.

    In the edited copy the last third of a text gives way to the beginning of the next
    document's. Returns doc_id, n_chars, edited_sha256, both fingerprints, and the
    likeness to the edited copy and to the next document. A null text is empty, a
    null doc_id is the smallest, and every row with a repeated doc_id has its own result.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids: list[int] = []
        texts: list[str] = []
        size = 0
        closed = False

        def done() -> pd.DataFrame:
            cuts = [len(x) // 3 for x in texts[:-1]]
            edited = [x[: len(x) - n] + y[:n] for x, y, n in zip(texts, texts[1:], cuts, strict=False)]
            prints = simhash(texts + edited)
            own, other = prints[: len(texts)], prints[len(texts) :]
            return pd.DataFrame(
                {
                    "doc_id": ids[:-1],
                    "n_chars": [len(x) for x in texts[:-1]],
                    "edited_sha256": [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in edited],
                    "fingerprint": [x.tobytes().hex() for x in own[:-1]],
                    "edited_fingerprint": [x.tobytes().hex() for x in other],
                    "near_edited": likeness(own[:-1], other),
                    "near_next": likeness(own[:-1], own[1:]),
                }
            )

        for batch in batches:
            for doc_id, text, extra in zip(batch["doc_id"], batch["text"], batch["extra"], strict=True):
                if closed:
                    continue
                closed = extra
                ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                if size > CHUNK_CHARS and len(ids) > 1:
                    yield done()
                    ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])
        if len(ids) > 1:
            yield done()

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    return with_next(rows, partitions).mapInPandas(compare, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
