"""Toxicity scores from two letter models of words, one of toxic and one of ordinary text.

A word is spelled letter by letter, each after all letters before it. Both models
are Kneser-Ney: counts of their own class, less a discount, and behind them shared
counts of how many documents of the whole corpus go on with that letter. Both models
thus agree on rare spellings. The log-likelihood ratios of a text are summed over the
words that are clearly likelier in toxic text, as chance differences of all its other
words would drown a single insult, and compared with the length of the text.

Counts are kept in Spark, one row per beginning of a word under its full 64-bit hash, so
the model grows with the corpus. Only beginnings that labelled texts hold can tell the
classes apart: after any other, both models give the same chances.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlink.llm.hashing import mix

LETTERS = 12
DISCOUNT = 2.0
#: Log ratio from which a word counts as toxic use.
CLEAR = 3.0
LABELLED_ROWS = 200_000
_WORD = re.compile(r"[^\W\d_]+")


def spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word's beginnings, from no letter to ``LETTERS``, and which are real.

    The end of a word counts as a letter.
    """
    letters = np.array(words, dtype=f"U{LETTERS}").view(np.uint32).reshape(-1, LETTERS).astype(np.uint64)
    states = np.zeros((len(words), LETTERS + 1), dtype=np.uint64)
    for i in range(LETTERS):
        states[:, i + 1] = mix(states[:, i] ^ (letters[:, i] + np.uint64(1)), 7)
    real = np.ones(states.shape, dtype=bool)
    real[:, 2:] = letters[:, :-1] > 0
    return states.view(np.int64), real


def count_words(rows: DataFrame) -> DataFrame:
    """Per word of ``rows`` (text, toxic): its toxic and ordinary uses, and its documents."""

    def tally(counts: dict[int, Counter]) -> pd.DataFrame:
        words = list(counts[-1])
        toxic, ordinary, spread = ([counts[c][w] for w in words] for c in (1, 0, -1))
        return pd.DataFrame({"word": words, "toxic": toxic, "ordinary": ordinary, "spread": spread})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {c: Counter() for c in (0, 1, -1)}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].fillna(-1).astype(int), strict=True):
                words = _WORD.findall((text or "").lower())
                counts[-1].update(set(words))
                if toxic >= 0:
                    counts[toxic].update(words)
            if len(counts[-1]) > 500_000:
                yield tally(counts)
                counts = {c: Counter() for c in (0, 1, -1)}
        if counts[-1]:
            yield tally(counts)

    found = rows.select("text", "toxic").mapInPandas(count, "word string, toxic long, ordinary long, spread long")
    return found.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "spread")))


def count_spellings(rows: DataFrame) -> DataFrame:
    """The counts of ``count_words`` per beginning of a word (state), with the one a letter shorter (parent)."""

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            states, real = spelled(batch["word"].tolist())
            above = np.column_stack([states[:, :1], states[:, :-1]])
            found, first, at = np.unique(states[real], return_index=True, return_inverse=True)
            each = real.sum(axis=1)
            sums = {c: np.bincount(at, weights=np.repeat(batch[c].to_numpy(), each)).astype(np.int64) for c in ("toxic", "ordinary", "spread")}
            yield pd.DataFrame({"state": found, "parent": above[real][first], **sums})

    found = count_words(rows).mapInPandas(spell, "state long, parent long, toxic long, ordinary long, spread long")
    return found.groupBy("state").agg(F.max("parent").alias("parent"), *(F.sum(c).alias(c) for c in ("toxic", "ordinary", "spread")))


def clear_spellings(counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What a word's log ratio exceeds ``CLEAR`` by, for the longest of these beginnings that it has.

    ``counts`` holds all beginnings found in labelled texts. A letter that never follows
    a beginning there changes the log ratio by the same amount whichever it is, and
    letters after it by nothing. Beginnings that repeat a 0 before them are left out.
    """
    if counts.empty:
        return np.zeros(1, dtype=np.int64), np.zeros(1)
    counts = counts.sort_values("state")
    states = counts["state"].to_numpy()
    parent = np.searchsorted(states, counts["parent"].to_numpy())
    start = np.searchsorted(states, 0)
    spread = counts["spread"].to_numpy(dtype=float)
    shared = spread / spread[parent]
    ratio, value = np.zeros(len(states)), np.zeros(len(states))
    for name, sign in (("toxic", 1), ("ordinary", -1)):
        own = counts[name].to_numpy(dtype=float)
        cut = np.minimum(own, DISCOUNT)
        cut[start] = 0
        left = np.bincount(parent, weights=cut, minlength=len(states))
        known = (own - np.minimum(own, DISCOUNT) + left[parent] * shared) / np.maximum(own[parent], 1)
        ratio += sign * np.log(np.where(own[parent] > 0, known, shared))
        value += sign * np.log(np.where(left > 0, left / np.maximum(own, 1), 1))
    ratio[start] = 0
    above = parent
    while (above != start).any():
        ratio, above = ratio + ratio[above], above[above]
    # The last step above reached the start, whose ratio is 0.
    excess = np.maximum(ratio + value - CLEAR, 0)
    kept = (excess > 0) | (excess[parent] > 0)
    kept[start] = True
    return states[kept], excess[kept]


class _Scorer:
    """What a text's words exceed ``CLEAR`` by in all, and how many words it has."""

    def __init__(self, states: np.ndarray, excess: np.ndarray):
        self._states, self._excess = states, excess
        self._known: dict[str, float] = {}

    def __call__(self, text: str | None) -> tuple[float, int]:
        words = _WORD.findall((text or "").lower())
        if new := list({w for w in words if w not in self._known}):
            if len(self._known) > 1_000_000:
                self._known.clear()
                new = list(set(words))
            states, real = spelled(new)
            at = np.minimum(np.searchsorted(self._states, states), len(self._states) - 1)
            longest = LETTERS - np.argmax((real & (self._states[at] == states))[:, ::-1], axis=1)
            self._known.update(zip(new, self._excess[at[np.arange(len(new)), longest]].tolist(), strict=True))
        return sum(map(self._known.__getitem__, words)), len(words)


def features(excess: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The excess per word, its size, and its size against the length; all 0 without any."""
    size = np.log1p(excess)
    return np.column_stack([np.ones(len(excess)), 100 * excess / (words + 20), size, size * np.log1p(words) / 5])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """doc_id and score, the estimated chance that a text is toxic.

    ``labels`` holds doc_id and toxic (0 or 1) of the rows to learn from; at most
    ``labelled_rows`` of them, chosen by a hash, are used: two thirds for the class
    counts, one third to turn log ratios into chances. The shared counts cover all
    of ``docs``. A null text or one without words gets the score of no evidence; without
    labels that is 0.5.
    """
    spark = docs.sparkSession
    chosen = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    # At most labelled_rows rows of 12 bytes.
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("label_id"), "label_id").limit(labelled_rows))
    texts = docs.select("doc_id", "text")
    judged = F.pmod(F.xxhash64("label_id", F.lit("judge")), F.lit(3)) == 0
    counts = count_spellings(texts.join(chosen.where(~judged), F.col("doc_id") == F.col("label_id"), "left"))
    # Beginnings of words in at most labelled_rows texts, however many documents there are.
    seen = counts.where("toxic + ordinary > 0").toArrow().to_pandas()
    clear = spark.sparkContext.broadcast(clear_spellings(seen))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(*clear.value)
        for batch in batches:
            found = np.array([scorer(x) for x in batch.pop("text")], dtype=float).reshape(-1, 2)
            yield batch.assign(excess=found[:, 0], words=found[:, 1])

    held = texts.join(chosen.where(judged), F.col("doc_id") == F.col("label_id")).select("text", "toxic")
    seen = held.mapInPandas(sums, "toxic int, excess double, words double").toArrow().to_pandas()
    weights = fit_logistic(features(seen["excess"].to_numpy(), seen["words"].to_numpy()), seen["toxic"].to_numpy(dtype=float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sums(batches):
            x = features(batch["excess"].to_numpy(), batch["words"].to_numpy())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))})

    return texts.mapInPandas(score, "doc_id long, score double")
