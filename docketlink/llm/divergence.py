"""How much the sources of a corpus differ in their choice of words, per language.

Each task folds whole documents into one stripe per term: in how many documents it
occurs, and how often in each source. Stripes are merged by term; from the merged
ones follow the divergence of each pair of sources and the terms that set a source
apart. All numbers are integers, so they come out the same however rows are dealt.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlink.llm.slices import slice_count
from docketlink.llm.workspace import Workspace

#: Shares are counted in parts of this number, plus one.
WHOLE = 10**9
#: Terms that a task holds before it writes its stripes and starts anew.
HELD_TERMS = 400_000
#: Terms whose divergences are computed together.
BLOCK_TERMS = 4096

# ASCII letters in lower case and all bytes of other characters; anything else parts terms.
_TERM_BYTES = bytes(i if i >= 128 or 97 <= i <= 122 else i + 32 if 65 <= i <= 90 else 32 for i in range(256))


class _Stripes:
    """Document frequency and counts per source of the terms seen so far."""

    def __init__(self):
        self.docs: dict[str, Counter] = defaultdict(Counter)
        self.counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def add(self, lang: str, source: str, text: bytes) -> None:
        terms = text.translate(_TERM_BYTES).split()
        self.counts[lang][source].update(terms)
        self.docs[lang].update(set(terms))

    def full(self) -> bool:
        return sum(map(len, self.docs.values())) > HELD_TERMS

    def batches(self) -> Iterator[pa.RecordBatch]:
        """One row per language and term, with a list of (source, count)."""
        for lang, docs in self.docs.items():
            place = {term: i for i, term in enumerate(docs)}
            sources = self.counts[lang]
            sizes = [len(x) for x in sources.values()]
            term = np.fromiter((place[t] for t in chain.from_iterable(sources.values())), np.int32, sum(sizes))
            order = np.argsort(term, kind="stable")
            count = np.fromiter(chain.from_iterable(x.values() for x in sources.values()), np.int64, sum(sizes))[order]
            names = pa.array(list(sources), pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)[order]))
            ends = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(docs)))]).astype(np.int32)
            entries = pa.StructArray.from_arrays([names, pa.array(count)], ["source", "count"])
            yield from pa.table(
                {
                    "lang": pa.array([lang] * len(docs), pa.string()),
                    "term": pa.array(list(docs), pa.binary()),
                    "docs": pa.array(list(docs.values()), pa.int64()),
                    "counts": pa.ListArray.from_arrays(pa.array(ends), entries),
                }
            ).to_batches(max_chunksize=20_000)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes = _Stripes()
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            stripes.add(lang, source, text)
            if stripes.full():
                yield from stripes.batches()
                stripes = _Stripes()
    yield from stripes.batches()


def _read(docs: DataFrame) -> DataFrame:
    """lang, source and text, where null is empty."""
    return docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))


def term_stripes(docs: DataFrame, least_docs: int) -> DataFrame:
    """lang, term and counts (source, count) of the terms in at least ``least_docs`` documents of their language."""
    rows = _read(docs).withColumn("text", F.col("text").cast("binary"))
    stripes = rows.mapInArrow(_fold, "lang string, term binary, docs long, counts array<struct<source: string, count: long>>")
    dealt = stripes.repartition("lang", "term").select("lang", "term", "docs", F.posexplode("counts").alias("place", "entry"))
    merged = dealt.groupBy("lang", "term", "entry.source").agg(F.sum(F.expr("if(place = 0, docs, 0)")).alias("docs"), F.sum("entry.count").alias("count"))
    whole = merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("counts"))
    return whole.where(F.col("docs") >= least_docs).select("lang", F.col("term").cast("string").alias("term"), "counts")


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * terms)) by long division, which stays within 64 bits."""
    divisor = np.maximum(total + 2 * terms, 1)
    rest, found = count + 2, np.zeros_like(count)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // divisor
        rest = rest % divisor
    return found + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _diverge(groups: pd.DataFrame, cells: pd.DataFrame, top: int) -> pd.DataFrame:
    """One block of terms: its part of each pair's divergence, and its best terms per source."""
    sources = groups["source"].to_numpy()
    totals, vocabulary = groups["total"].to_numpy(np.int64), int(groups["terms"].iloc[0]) if len(groups) else 0
    names, term = np.unique(cells["term"].to_numpy(object), return_inverse=True)
    place = pd.Index(sources).get_indexer(cells["source"])
    pairs = np.zeros((len(sources), len(sources)), np.int64)
    best = []
    step = max(1, (1 << 20) // max(1, len(sources)))
    for low in range(0, len(names), step):
        here = (term >= low) & (term < low + step)
        count = np.zeros((min(step, len(names) - low), len(sources)), np.int64)
        count[term[here] - low, place[here]] = cells["count"].to_numpy(np.int64)[here]
        p = shares(count, totals, vocabulary)
        q = shares(count.sum(axis=1), totals.sum(), vocabulary)
        for i in range(len(sources)):
            pairs[i] += _gap(p[:, i : i + 1], p).sum(axis=0)
            own = np.flatnonzero((count[:, i] > 0) & (p[:, i] > q))
            value = _gap(p[own, i], q[own])
            first = np.lexsort((own, -value))[:top]
            best.append(pd.DataFrame({"source": sources[i], "part": "term", "item": names[own[first] + low], "value": value[first]}))
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pd.concat([pd.DataFrame({"source": sources[one], "part": "pair", "item": sources[other], "value": pairs[one, other]}), *best])


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: how each source of a language differs from the others.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case, kept if they
    occur in ``least_docs`` documents of the language. A term's share of a source is
    smoothed by two occurrences; two shares p and q differ by (p - q)^2 / (p + q), rounded
    down. Part ``pair`` sums this over all terms for each other source of the language;
    part ``term`` lists the ``top`` terms that a source uses more than its language does.
    Ranks start at 1 for the highest value; ties go by the item's bytes.

    Null lang, source and text are empty ones. A source without terms still has its
    pairs; a language with one source has none. An empty table gives no rows, repeated
    rows count each time, and columns other than these three are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "source-divergence")
    kept = work.save(term_stripes(docs, least_docs), "stripes")
    blocks = slice_count(kept.count(), BLOCK_TERMS)

    cells = kept.select("lang", F.expr(f"pmod(xxhash64(term), {blocks}L)").alias("block"), "term", F.inline("counts"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = _read(docs).select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    groups = groups.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, ["terms"])
    dealt = groups.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def diverge(key: tuple, groups: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        return _diverge(groups, cells, top).assign(lang=key[0])[["lang", "source", "part", "item", "value"]]

    keys = ["lang", "block"]
    found = dealt.groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInPandas(diverge, "lang string, source string, part string, item string, value long")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
