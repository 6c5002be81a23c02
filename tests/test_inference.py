"""Significance tests: known answers and properties."""

from __future__ import annotations

import math
import statistics

import pytest

from docketlink.functions.special import NoncentralHypergeometric, t_ppf, t_sf
from docketlink.operators.inference import chi_square_2x2, fisher_exact_test, welch_t_test
from pyspark.sql import functions as F

X = [30, 45, 28, 60, 35]
Y = [42, 55, 61, 38, 70, 49]


def _values(spark, x, y, group="g"):
    rows = [(group, "x", float(v)) for v in x] + [(group, "y", float(v)) for v in y]
    return spark.createDataFrame(rows, "grp string, side string, value double")


def test_welch_known_answer(spark):
    r = welch_t_test(_values(spark, X, Y), ["grp"], "side", "value").first()
    assert (r.n_x, r.n_y) == (5, 6)
    assert r.mean_x == pytest.approx(39.6) and r.mean_y == pytest.approx(52.5)
    assert r.t == pytest.approx(-1.685495, abs=1e-6)
    assert r.df == pytest.approx(8.273391, abs=1e-6)
    assert r.p_value == pytest.approx(0.129133, abs=1e-6)
    assert r.ci_low == pytest.approx(-30.448092, abs=1e-6)
    assert r.ci_high == pytest.approx(4.648092, abs=1e-6)


def test_welch_swapping_sides_negates_t(spark):
    a = welch_t_test(_values(spark, X, Y), ["grp"], "side", "value").first()
    b = welch_t_test(_values(spark, Y, X), ["grp"], "side", "value").first()
    assert b.t == pytest.approx(-a.t) and b.p_value == pytest.approx(a.p_value)
    assert b.ci_low == pytest.approx(-a.ci_high)


def test_welch_degenerate_sides_give_null(spark):
    df = _values(spark, [1.0], [2.0, 3.0]).unionByName(_values(spark, [5, 5], [5, 5], "h"))
    rows = {r.grp: r for r in welch_t_test(df, ["grp"], "side", "value").collect()}
    assert rows["g"].t is None and rows["g"].p_value is None
    assert rows["h"].t is None and rows["h"].ci_low is None


def test_welch_matches_brute_force(spark):
    x = [3.0, 7.5, 1.0, 9.0, 4.0, 4.0, 12.0]
    y = [5.0, 6.0, 2.5, 8.0]
    r = welch_t_test(_values(spark, x, y), ["grp"], "side", "value").first()
    vx, vy = statistics.variance(x) / len(x), statistics.variance(y) / len(y)
    t = (statistics.mean(x) - statistics.mean(y)) / math.sqrt(vx + vy)
    df = (vx + vy) ** 2 / (vx ** 2 / (len(x) - 1) + vy ** 2 / (len(y) - 1))
    assert r.t == pytest.approx(t) and r.df == pytest.approx(df)
    assert r.p_value == pytest.approx(2 * t_sf(abs(t), df), rel=1e-9)


def test_t_quantile_inverts_the_tail():
    for df in (1.0, 2.5, 8.273391, 30.0, 1000.0):
        q = t_ppf(0.975, df)
        assert t_sf(q, df) == pytest.approx(0.025, rel=1e-10)


def test_chi_square_known_answer(spark):
    df = spark.createDataFrame([(30, 20, 15, 35), (0, 0, 3, 4)], "a long, b long, c long, d long")
    stat, p = chi_square_2x2(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    rows = df.select(stat.alias("s"), p.alias("p")).collect()
    assert rows[0].s == pytest.approx(9.090909, abs=1e-6)
    assert rows[0].p == pytest.approx(0.002569, abs=1e-6)
    assert rows[1].s is None and rows[1].p is None


@pytest.mark.parametrize("table, expected", [
    ((3, 1, 1, 3), (0.485714, 6.408320, 0.211736, 626.243531)),
    ((7, 3, 2, 12), (0.010372, 12.097595, 1.402256, 181.233188)),
])
def test_fisher_known_answers(spark, table, expected):
    df = spark.createDataFrame([("t", *table)], "grp string, a long, b long, c long, d long")
    r = fisher_exact_test(df).first()
    assert r.p_value == pytest.approx(expected[0], abs=1e-6)
    assert r.odds_ratio == pytest.approx(expected[1], abs=1e-5)
    assert r.ci_low == pytest.approx(expected[2], abs=1e-5)
    assert r.ci_high == pytest.approx(expected[3], rel=1e-6)


def test_fisher_support_ends_and_brute_force_p():
    h = NoncentralHypergeometric(0, 5, 4, 2)
    assert h.odds_ratio() == 0.0 and h.interval()[0] == 0.0
    h = NoncentralHypergeometric(5, 0, 2, 4)
    assert math.isinf(h.odds_ratio()) and math.isinf(h.interval()[1])
    # two-sided p by direct enumeration of tables with the same margins
    a, b, c, d = 4, 6, 9, 2
    m, n, k = a + b, c + d, a + c
    probs = {x: math.comb(m, x) * math.comb(n, k - x) / math.comb(m + n, k)
             for x in range(max(0, k - n), min(k, m) + 1)}
    p = sum(v for v in probs.values() if v <= probs[a] * (1 + 1e-7))
    assert NoncentralHypergeometric(a, b, c, d).p_value() == pytest.approx(p, rel=1e-12)


def test_fisher_large_margins_stay_array_based():
    """A table with margins in the hundreds of thousands: the estimate is close to the
    sample odds ratio and the p-value is a probability."""
    h = NoncentralHypergeometric(200_000, 300_000, 250_000, 250_000)
    assert h.odds_ratio() == pytest.approx(200_000 * 250_000 / (300_000 * 250_000), rel=1e-3)
    assert 0.0 <= h.p_value() <= 1.0
    low, high = h.interval()
    assert low < h.odds_ratio() < high
