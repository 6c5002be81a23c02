"""Histogram bins against brute force; sampling properties."""

from __future__ import annotations

import math

from docketlink.operators.histogram import histogram_by_count, histogram_by_width
from docketlink.operators import sampling
from docketlink.operators.sampling import sample_exact_n


def test_width_bins_brute_force(spark):
    values = [0.0, 2.0, 2.5, 2.6, 7.5, 8.0, 23.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.bin_center: r.n_cases for r in histogram_by_width(df, "x", 5).collect()}
    want: dict[float, int] = {}
    for k in range(0, 6):
        lo, hi = 5 * k - 2.5, 5 * k + 2.5
        want[5.0 * k] = sum(1 for v in values if v is not None and lo < v <= hi)
    assert got == want


def test_count_bins_brute_force(spark):
    values = [0.0, 1.0, 1.0, 2.0, 5.0, 5.0, 9.0, 29.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = sorted(histogram_by_count(df, "x", 30).collect())
    assert len(rows) == 30 and sum(r.n_cases for r in rows) == 8
    lo, w = 0.0, 29 / 29
    for i, r in enumerate(rows):
        c = lo + i * w
        want = sum(1 for v in values if v is not None and
                   (c - w / 2 < v <= c + w / 2 or (i == 0 and v == c - w / 2)))
        assert math.isclose(r.bin_center, c) and r.n_cases == want


def test_count_bins_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram_by_count(df, "x", 30).collect()
    assert [(r.bin_center, r.n_cases) for r in rows] == [(3.0, 2)]


def test_sample_exact_n_properties(spark):
    ids = [(f"C-{i:04d}",) for i in range(500)] + [("C-0001",)] * 50
    df = spark.createDataFrame(ids, "id string")
    a = sorted(r.id for r in sample_exact_n(df, "id", 40, seed=7).collect())
    b = sorted(r.id for r in sample_exact_n(df.repartition(13), "id", 40, seed=7).collect())
    c = sorted(r.id for r in sample_exact_n(df, "id", 40, seed=8).collect())
    assert len(a) == len(set(a)) == 40 and a == b and a != c
    assert sample_exact_n(df, "id", 10_000, seed=7).count() == 500


def test_large_samples_draw_the_same_ids(spark, monkeypatch):
    ids = spark.range(5000).selectExpr("cast(id div 2 AS string) AS id")
    drawn = lambda n: sorted(r[0] for r in sample_exact_n(ids, "id", n, 7).collect())
    together = {n: drawn(n) for n in (11, 1200, 2500, 9000)}
    monkeypatch.setattr(sampling, "MOST_ORDERED", 10)
    assert {n: drawn(n) for n in together} == together
