"""Pack documents into sequences of a fixed number of tokens.

Only the histogram of lengths reaches the driver. Non-negative least squares fits
how often each pattern of up to three lengths is repeated; the rounded patterns
and then a best fit for what is left say which sequence and offset the n-th
document of each length gets. The size of that plan depends on the sequence
length, not on the number of documents, which are numbered and placed in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlink.llm.slices import running_total, slice_count
from docketlink.llm.tokens import worker_encoder
from docketlink.sources.sinks import shared_work_dir, write_and_reload

STEPS = 256


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    A document is its ids and ``end_id``; a null text is empty. Only longer documents are cut.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = worker_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"], encoder.many(batch["text"]), strict=True):
                ids = found + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fit_counts(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative least squares by an active set: ``patterns @ counts`` close to ``wanted``.

    The products of all patterns with each other would take hundreds of megabytes, so only
    those with the active ones, at most one for each row of ``patterns``, are kept.
    """
    counts = np.zeros(patterns.shape[1])
    active = np.zeros(patterns.shape[1], dtype=bool)
    inner: dict[int, np.ndarray] = {}
    goal = patterns.T @ wanted
    for _ in range(3 * len(wanted)):
        products = np.array([inner[x] for x in np.flatnonzero(active)]).reshape(-1, len(goal))
        slope = goal - products.T @ counts[active]
        slope[active] = 0
        if slope.max(initial=0) <= 1e-6 * max(1.0, goal.max(initial=0)):
            break
        new = int(slope.argmax())
        active[new] = True
        inner[new] = patterns.T @ patterns[:, new]
        while True:
            at = np.flatnonzero(active)
            square = np.array([inner[x][at] for x in at]).reshape(len(at), len(at))
            best = np.linalg.lstsq(square, goal[at], rcond=None)[0]
            low = best <= 1e-9
            if not low.any():
                counts[:] = 0
                counts[at] = best
                break
            now = counts[at]
            step = np.min(now[low] / np.maximum(now[low] - best[low], 1e-300))
            counts[at] = now + step * (best - now)
            gone = at[(counts[at] <= 1e-9) & low]
            counts[gone] = 0
            active[gone] = False
            for x in gone:
                del inner[x]
            if not len(gone):
                break
    return counts


def full_patterns(steps: int) -> list[tuple[int, ...]]:
    """All sets of one to three step lengths that fill a sequence of ``steps``."""
    pairs = [(steps - b, b) for b in range(1, steps // 2 + 1)]
    triples = [(steps - b - c, b, c) for c in range(1, steps // 3 + 1) for b in range(c, (steps - c) // 2 + 1)]
    return [(steps,), *pairs, *triples]


class _Plan:
    """Runs of equal sequences, and for each length how many of its documents are placed."""

    def __init__(self, histogram: np.ndarray, capacity: int):
        self.left = histogram.copy()
        self.placed = np.zeros_like(histogram)
        self.capacity = capacity
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.spaces: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.rows.append((length, int(self.placed[length]), count, sequence, offset))
        self.placed[length] += count
        self.left[length] -= count

    def keep_open(self, space: int, sequence: int, count: int) -> None:
        if space and count:
            if space not in self.open:
                insort(self.spaces, space)
            self.open.setdefault(space, []).append((sequence, count))

    def repeat(self, lengths: list[int], count: int) -> None:
        """``count`` new sequences that hold the given lengths one after another."""
        offset = 0
        for length in lengths:
            self.put(length, count, self.sequences, offset)
            offset += length
        self.keep_open(self.capacity - offset, self.sequences, count)
        self.sequences += count

    def best_fit(self, length: int) -> None:
        """Place all that is left of ``length`` where the least space remains."""
        while count := int(self.left[length]):
            at = bisect_left(self.spaces, length)
            if at == len(self.spaces):
                each = min(self.capacity // length, count)
                self.repeat([length] * each, count // each)
                continue
            space = self.spaces[at]
            sequence, there = self.open[space].pop()
            if not self.open[space]:
                del self.open[space]
                self.spaces.pop(at)
            used = min(there, count)
            self.put(length, used, sequence, self.capacity - space)
            self.keep_open(space - length, sequence, used)
            self.keep_open(space, sequence + used, there - used)


def plan_packing(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (length, first, count, sequence, offset) from ``histogram[length]``.

    Document ``first + i`` of a length, ``i < count``, goes to ``sequence + i`` at ``offset``.
    """
    steps = min(STEPS, capacity)
    width = -(-capacity // steps)
    steps = capacity // width
    step_of = -(-np.arange(capacity + 1) // width)
    plan = _Plan(histogram, capacity)
    wanted = np.bincount(step_of, weights=histogram, minlength=steps + 2)[: steps + 1]
    patterns = full_patterns(steps)
    matrix = np.zeros((steps + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(matrix[:, column], list(pattern), 1)
    counts = fit_counts(matrix, wanted) if wanted.any() else np.zeros(len(patterns))
    lengths = [np.flatnonzero(step_of == step)[::-1] for step in range(steps + 1)]
    for column in np.argsort(-counts, kind="stable"):
        todo = round(counts[column])
        if not todo:
            break
        while todo > 0:
            taken: list[int] = []
            for step in patterns[column]:
                free = (x for x in lengths[step] if plan.left[x] > taken.count(x))
                taken.append(int(next(free, 0)))
            if 0 in taken:
                break
            run = min(todo, *(int(plan.left[x]) // taken.count(x) for x in taken))
            plan.repeat(taken, run)
            todo -= run
    for length in range(capacity, 0, -1):
        plan.best_fit(length)
    return np.array(plan.rows, dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document goes: sequence_id, and offset without gaps from 0."""
    spark = docs.sparkSession
    pieces = write_and_reload(cut_documents(docs, tokenizer, end_id, capacity), f"{shared_work_dir(spark, 'packing')}/pieces")
    counted = pieces.groupBy("length").count().collect()
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counted:
        histogram[row["length"]] = row["count"]
    rows = plan_packing(histogram, capacity)
    rows = spark.sparkContext.broadcast(rows[np.lexsort((rows[:, 1], rows[:, 0]))])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, _, sequence, offset = rows.value.T
        keys = (length << 48) + first
        for batch in batches:
            number = batch.pop("number").to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + number, side="right") - 1
            yield batch.assign(sequence_id=sequence[at] + number - first[at], offset=offset[at])

    order = ["doc_id", "piece", "start", "ids_crc32"]
    numbered = running_total(pieces, ["length"], order, F.lit(1).cast("long"), slice_count(int(histogram.sum())), "number")
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return numbered.select(*pieces.columns, "number").mapInPandas(place, f"{columns}, sequence_id long, offset long")
