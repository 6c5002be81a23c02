"""Divergence of sources against a plain version with Python's integers."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from docketlink.llm import divergence
from docketlink.llm.divergence import shares, source_divergence

SCHEMA = "lang string, source string, text string, term int, block string"


def plain(rows, least_docs, top):
    """The same report by counting every group and term on its own."""
    counts, docs = {}, {}
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c, *_ in rows):
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        docs.setdefault(lang, Counter()).update(set(terms))
    out = set()
    for lang, groups in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = sum(groups.values(), Counter())
        total = lambda c: sum(c[t] for t in kept)
        share = lambda c, t: 1 + 10**9 * (c[t] + 2) // (total(c) + 2 * len(kept))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: {t: share(c, t) for t in kept} for s, c in [*groups.items(), (None, whole)]}
        for s, c in groups.items():
            pair = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            term = [(-gap(p[s][t], p[None][t]), t.encode(), t) for t in kept if c[t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts, with one source that holds most of them."""
    rng = random.Random(4)
    words = ["the", "The", "été", "naïve", "x1y", "a-b", "日本", "Zoo", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9))]
    text = lambda: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(40)))
    out = [(rng.choice(["en", "fr", None]), rng.choice(["a", "a", "a", "b", "é", "z", None]), text(), 1, "x") for _ in range(300)]
    return [*out, ("de", "only", "ein wort", 1, "x"), ("it", "a", None, 1, "x"), ("it", "b", "123 ...", 1, "x"), ("en", "b", "the " * 50_000, 1, "x"), *out[:20]]


@pytest.mark.parametrize("held, block", [(400_000, 4096), (30, 7)])
def test_report_equals_plain_counts(spark, rows, monkeypatch, held, block):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=5, top=4).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(rows, 5, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_large_counts_are_exact():
    count, total, terms = 3 * 10**12 + 7, 9 * 10**12 + 1, 10**7
    assert shares(np.array([count]), np.array([total]), terms)[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)
