"""Phrases against a plain count with Python's integers, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from docketlink.llm import collocations as module
from docketlink.llm.collocations import collocations

SCHEMA = "lang string, text string, word int, id string"


def plain(rows, least, longest, top, covered):
    """The same ranking by counting every phrase in a dictionary."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {
            p[i : i + size] for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * a >= covered * f[p[i : i + size]]
        }
        scored = []
        for p, a in found.items():
            if p not in gone:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["new", "York", "CITY", "of", "the", "été,", "a\x1cb", "c.d", "x y", "\x00", "hall\n", *(f"w{i}" for i in range(40))]

    def text():
        parts = rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(60))
        return rng.choice([" ", "\t ", " "]).join(parts + rng.choice([[], ["in", "New", "york", "city", "hall"], ["of", "the", "of", "the", "of"]]))

    out = [(rng.choice(["en", "en", "fr", None]), text(), 1, "x") for _ in range(400)]
    return [*out, ("de", None, 1, "x"), ("de", "", 1, "x"), ("es", "la la " * 20_000, 1, "x"), ("und", "the city of the city", 1, "x"), *out[:30]]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_ranking_equals_plain_counts(spark, rows, longest):
    found = collocations(spark.createDataFrame(rows, SCHEMA), longest=longest, top=150).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows, 10, longest, 150, 50))


def test_small_chunks_and_tiles(spark, rows, monkeypatch):
    for name, value in {"CHUNK_WORDS": 500, "STRIP": 4, "DENSE_CELLS": 16, "PART_WORDS": 20_000}.items():
        monkeypatch.setattr(module, name, value)
    found = collocations(spark.createDataFrame(rows, SCHEMA), top=2000).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows, 10, 3, 2000, 50))


def test_cells_name_their_pair():
    ids = np.random.default_rng(1).integers(0, 1 << 30, (2, 500)) >> np.arange(500) % 30
    tile, cell = module._cells(*ids)
    assert [tuple(map(int, module._pair(int(t), c))) for t, c in zip(tile, cell)] == list(map(tuple, ids.T.tolist()))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
