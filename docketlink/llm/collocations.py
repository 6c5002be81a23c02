"""Phrases whose words occur together more often than their parts explain.

Texts become streams of word ids, with the most frequent word first. A pair of
neighbours is then a cell of a square table of ids, which is cut into tiles. Tiles are
counted one by one: small ones in a dense array that the cell addresses directly, large
and nearly empty ones by sorting their cells. Frequent pairs get ids by frequency in
turn, and pairs of overlapping pairs are counted the same way: phrases of three words,
and so on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlink.llm.slices import join_on, running_total, slice_count, with_slice
from docketlink.llm.workspace import Workspace

#: Words of one language that make a chunk, the unit that is encoded and counted at once.
CHUNK_WORDS = 1 << 20
#: Ids in the first strip of the table. The next one is as wide, and each further one twice as wide as the last.
STRIP = 2048
#: Tiles of up to so many cells may be counted in a dense array.
DENSE_CELLS = 1 << 22
#: A tile is dealt into one more part for each so many words of the corpus.
PART_WORDS = 1 << 23
ROWS_PER_BATCH = 256
#: Two ids are kept in one number of 64 bits.
MOST_IDS = 1 << 31

# A-Z in lower case; everything that ends a piece of text becomes a full stop, which no word contains.
_LOWER = bytes(46 if chr(i) in ".,;:!?\n\v\f\r" else i + 32 if 65 <= i <= 90 else i for i in range(256))

_TILE = ["lang", "tile", "part"]


def _pack(values: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}").astype(np.int64) if size else np.empty(0, np.int64)


class _Chunk:
    """Words of one language as ids in order of appearance; 0 parts pieces of text."""

    def __init__(self):
        self.ids: dict[bytes, int] = {b".": 0}
        self.stream: list[int] = []

    def add(self, text: bytes) -> None:
        words = text.translate(_LOWER).replace(b".", b" . ").split()
        ids = self.ids
        for word in set(words).difference(ids):
            ids[word] = len(ids)
        self.stream += map(ids.__getitem__, words)
        self.stream.append(0)

    def row(self, lang: str, chunk: int) -> dict:
        stream = np.array(self.stream, np.int64)
        counts = np.bincount(stream, minlength=len(self.ids))[1:]
        return {"lang": lang, "chunk": chunk, "size": len(stream), "stream": _pack(stream), "words": list(self.ids)[1:], "counts": counts}


_CHUNK = pa.schema([("lang", pa.string()), ("chunk", pa.int64()), ("size", pa.int64()), ("stream", pa.binary()), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, _Chunk] = {}
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            part = held.setdefault(lang, _Chunk())
            part.add(text)
            if len(part.stream) >= CHUNK_WORDS:
                yield pa.RecordBatch.from_pylist([held.pop(lang).row(lang, chunk)], _CHUNK)
                chunk += 1
    for lang, part in held.items():
        yield pa.RecordBatch.from_pylist([part.row(lang, chunk)], _CHUNK)
        chunk += 1


def _strip(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strip of each id from 0 on, where it starts and how wide it is."""
    strip = np.frexp(ids // STRIP)[1].astype(np.int64)
    width = STRIP << np.maximum(strip - 1, 0)
    return strip, np.where(strip > 0, width, 0), width


def _cells(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tile and cell there of each pair of ids from 0 on."""
    row, top, _ = _strip(left)
    column, start, width = _strip(right)
    return row * 64 + column, (left - top) * width + right - start


def _pair(tile: int, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that :func:`_cells` made a cell of."""
    starts = [0 if s == 0 else STRIP << (s - 1) for s in divmod(tile, 64)]
    width = STRIP << max(tile % 64 - 1, 0)
    return cell // width + starts[0], cell % width + starts[1]


def _count_chunks(parts: int):
    """For each chunk and tile part: which pairs of neighbours occur, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _unpack(row["stream"], row["size"])
                if ids.max(initial=0) >= MOST_IDS:
                    raise ValueError(f"{row['lang']} has {MOST_IDS} frequent phrases of one length or more; raise the least count")
                both = (ids[:-1] > 0) & (ids[1:] > 0)
                pairs, times = np.unique(ids[:-1][both] << 32 | ids[1:][both], return_counts=True)
                tile, cell = _cells((pairs >> 32) - 1, (pairs & (1 << 32) - 1) - 1)
                place = tile * parts + cell % parts
                order = np.argsort(place, kind="stable")
                place, cell, times = place[order], cell[order], times[order]
                edges = np.r_[np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)]), len(place)]
                rows = [
                    {"lang": row["lang"], "tile": int(place[a]) // parts, "part": int(place[a]) % parts, "chunk": row["chunk"], "size": int(b - a), "cells": _pack(np.diff(cell[a:b], prepend=0)), "times": _pack(times[a:b])}
                    for a, b in zip(edges[:-1], edges[1:], strict=True)
                ]
                for at in range(0, len(rows), ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(rows[at : at + ROWS_PER_BATCH])

    return count


def _tile_cells(rows: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(_unpack(cells, size)) for cells, size in zip(rows["cells"].to_pylist(), rows["size"].to_pylist(), strict=True)]


def _count_tiles(least: int, parts: int):
    """The pairs of one tile part that occur ``least`` times or more."""

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        cell = np.concatenate(_tile_cells(rows))
        times = np.concatenate([_unpack(t, n) for t, n in zip(rows["times"].to_pylist(), rows["size"].to_pylist(), strict=True)])
        lang, tile, part = (x.as_py() for x in key)
        address = cell // parts  # the cells of one part lie ``parts`` apart
        if address.max() < min(DENSE_CELLS, 16 * len(cell)):
            total = np.bincount(address, times)
            found = np.flatnonzero(total >= least)
            found, total = found * parts + part, total[found]
        else:
            order = np.argsort(cell, kind="stable")
            first = np.flatnonzero(np.diff(cell[order], prepend=-1))
            total = np.add.reduceat(times[order], first)
            found, total = cell[order][first][total >= least], total[total >= least]
        left, right = _pair(tile, found)
        same = {"lang": pa.array([lang] * len(found), pa.string()), "tile": np.full(len(found), tile), "part": np.full(len(found), part)}
        return pa.table(same | {"cell": found, "left": left + 1, "right": right + 1, "count": total.astype(np.int64)})

    return count


def _answer(key: tuple, asked: pa.Table, ranked: pa.Table) -> pa.Table:
    """For each chunk, the ids of its frequent pairs in one tile part."""
    cell, number = (ranked[c].to_numpy() for c in ("cell", "id"))
    order = np.argsort(cell)
    cell, number = cell[order], number[order]
    tile = key[1].as_py()
    rows = []
    for chunk, own in zip(asked["chunk"].to_pylist(), _tile_cells(asked), strict=True):
        at = np.minimum(np.searchsorted(cell, own), max(len(cell) - 1, 0))
        hit = cell[at] == own if len(cell) else np.zeros(len(own), bool)
        if hit.any():
            left, right = _pair(tile, own[hit])
            rows.append({"chunk": chunk, "size": int(hit.sum()), "lefts": _pack(left + 1), "rights": _pack(right + 1), "ids": _pack(number[at[hit]])})
    return pa.Table.from_pylist(rows, pa.schema([("chunk", pa.int64()), ("size", pa.int64()), ("lefts", pa.binary()), ("rights", pa.binary()), ("ids", pa.binary())]))


_STREAM = pa.schema([("lang", pa.string()), ("chunk", pa.int64()), ("size", pa.int64()), ("stream", pa.binary())])


def _name_words(chunks: pa.Table, ranked: pa.Table) -> pa.Table:
    """A chunk's stream with the corpus's word ids for its own; rare words part pieces like full stops."""
    rows = []
    for row in chunks.select(_STREAM.names).to_pylist():
        own = _unpack(row["stream"], row["size"])
        names = np.zeros(int(own.max(initial=0)) + 1, np.int64)
        names[ranked["place"].to_numpy() + 1] = ranked["id"].to_numpy()
        rows.append(row | {"stream": _pack(names[own])})
    return pa.Table.from_pylist(rows, _STREAM)


def _name_pairs(chunks: pa.Table, answers: pa.Table) -> pa.Table:
    """A stream of the ids of frequent pairs, with 0 where a pair is rare."""
    column = lambda name: np.concatenate([np.empty(0, np.int64), *(_unpack(x, n) for x, n in zip(answers[name].to_pylist(), answers["size"].to_pylist(), strict=True))])
    known, number = column("lefts") << 32 | column("rights"), column("ids")
    order = np.argsort(known)
    known, number = np.r_[known[order], -1], np.r_[number[order], 0]
    rows = []
    for row in chunks.to_pylist():
        own = _unpack(row["stream"], row["size"])
        pair = own[:-1] << 32 | own[1:]
        at = np.searchsorted(known[:-1], pair)
        rows.append(row | {"size": len(pair), "stream": _pack(np.where(known[at] == pair, number[at], 0))})
    return pa.Table.from_pylist(rows, _STREAM)


def _ranked(found: DataFrame, order: list[str]) -> DataFrame:
    """Add ``id``: 1 for the highest ``count`` of each language, and so on; ties go by slices of ``order``."""
    above = Window.partitionBy("lang").orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy("lang", "count").agg(F.count(F.lit(1)).alias("alike")).select("lang", "count", F.coalesce(F.sum("alike").over(above), F.lit(0)).alias("above"))
    placed = running_total(found, ["lang", "count"], order, F.lit(1), slice_count(found.count()), "id")
    return join_on(placed, starts, ["lang", "count"]).withColumn("id", F.col("id") + F.col("above") + 1).drop("above")


def _lengthened(found: DataFrame, phrases: DataFrame) -> DataFrame:
    """Phrases one word longer than ``phrases``, with the counts of all their beginnings and endings."""
    side = lambda name: phrases.select(F.col("lang").alias(f"{name}_lang"), F.col("id").alias(f"{name}_id"), F.struct("words", "heads", "tails", "count").alias(name))
    both = found.join(side("l"), F.expr("lang = l_lang and left = l_id")).join(side("r"), F.expr("lang = r_lang and right = r_id"))
    return both.selectExpr(
        "lang", "id", "left", "right", "count", "concat(l.words, slice(r.words, -1, 1)) AS words", "concat(l.heads, array(count)) AS heads", "concat(r.tails, array(count)) AS tails",
        "l.count AS left_count", "r.count AS right_count",
    )


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered: int = 50) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the ``top`` phrases of each language (null: ``und``).

    Texts have A-Z in lower case; pieces end at ``.,;:!?`` and line breaks, words at blanks
    and tabs. A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in
    two parts, which occur l and r times; score is ``1000000 * a * a / (l * r)``, rounded
    down, at the cut where it is lowest (the first of equal ones). A phrase is left out if
    a longer one that contains it has at least ``covered`` percent of its occurrences. Ranks
    go by score, then a, then the phrase's bytes; n is the language's number of words.

    Null and empty texts have no words, repeated rows count each time, a text of any length
    is read whole, an empty table gives no rows, and columns other than lang and text are ignored.
    """
    work = Workspace(docs.sparkSession, "collocations")
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chunks = work.save(rows.mapInArrow(_encode, "lang string, chunk long, size long, stream binary, words array<binary>, counts array<long>"), "chunks")

    own = chunks.select("lang", "chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).select("lang", "chunk", "place", "word.words", "word.counts")
    words = work.save(own.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("count")), "words")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    parts = slice_count(words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0], PART_WORDS)
    ranked = work.save(_ranked(words.where(F.col("count") >= least), ["word"]), "ranked1")
    phrases = ranked.selectExpr("lang", "id", "count", "array(cast(word AS string)) AS words", "array(count) AS heads", "array(count) AS tails")

    names = own.join(ranked.select("lang", F.col("word").alias("words"), "id"), ["lang", "words"]).selectExpr("chunk AS of_chunk", "cast(place AS long) AS place", "id")
    stream = "lang string, chunk long, size long, stream binary"
    streams = work.save(chunks.drop("words", "counts").groupBy("chunk").cogroup(names.groupBy("of_chunk")).applyInArrow(_name_words, stream), "streams1")
    work.drop("chunks")

    kept = []
    for size in range(2, longest + 1):
        asked = work.save(streams.mapInArrow(_count_chunks(parts), "lang string, tile long, part long, chunk long, size long, cells binary, times binary"), f"asked{size}")
        found = asked.groupBy(*_TILE).applyInArrow(_count_tiles(least, parts), "lang string, tile long, part long, cell long, left long, right long, count long")
        ranked = work.save(_ranked(work.save(found, f"found{size}"), ["left", "right"]), f"ranked{size}")
        longer = work.save(_lengthened(ranked, phrases), f"phrases{size}")
        if size > 2:
            inside = longer.selectExpr("lang", "inline(array(struct(left AS id, left_count AS times), struct(right AS id, right_count AS times)))", "count").where(F.expr(f"100 * count >= {covered} * times"))
            kept[-1] = kept[-1].join(inside.select("lang", "id").distinct(), ["lang", "id"], "left_anti")
        kept.append(longer.select("lang", "id", "count", "words", "heads", "tails"))
        phrases = longer
        if size < longest:
            answers = asked.groupBy(*_TILE).cogroup(ranked.groupBy(*_TILE)).applyInArrow(_answer, "chunk long, size long, lefts binary, rights binary, ids binary")
            streams = work.save(streams.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_name_pairs, stream), f"streams{size}")
            work.drop(f"streams{size - 1}")
        work.drop(f"asked{size}")
    return _scored(kept, sizes, top)


def _scored(kept: list[DataFrame], sizes: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language."""
    found = kept[0]
    for more in kept[1:]:
        found = found.union(more)
    cut = "struct((1000000 * cast(count AS decimal(19))) * count div (cast(heads[k - 1] AS decimal(19)) * tails[size(words) - k - 1]) AS score, k, heads[k - 1] AS l, tails[size(words) - k - 1] AS r)"
    scored = found.selectExpr("lang", "array_join(words, ' ') AS phrase", "count AS a", f"array_min(transform(sequence(1, size(words) - 1), k -> {cut})) AS cut")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored = with_slice(scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), slice_count(found.count()), "phrase")
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
