"""Significance tests as table operators: one output row per comparison.

Spark reduces any number of value rows to sufficient statistics per
comparison (counts, means and sample variances for Welch's test; four cell
counts for the 2x2 tests) with ordinary partial aggregation. Only those few
aggregated rows reach Python: p-values of the t and chi-square tests are taken
JVM-side from Commons Math (bundled with Spark), and the t quantile and the
Fisher odds ratio, which need root finding, run in Arrow-batched pandas code.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import special
from ..functions.special import NoncentralHypergeometric, t_ppf

# The pandas code below runs in Python workers. Shipping it (and the NumPy
# distribution functions it calls) by value means executors need only NumPy and
# pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(special)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("try_reflect", F.lit(cls), F.lit(method), *args).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), evaluated in the JVM; null when an input is null."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull()
    return F.when(ok, _reflect_double(_BETA, "regularizedBeta", x.cast("double"),
                                      a.cast("double"), b.cast("double")))


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Upper regularized gamma Q(a, x), evaluated in the JVM."""
    ok = a.isNotNull() & x.isNotNull()
    return F.when(ok, _reflect_double(_GAMMA, "regularizedGammaQ", a.cast("double"),
                                      x.cast("double")))


@F.pandas_udf(T.DoubleType())
def t_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    """Quantile of Student's t; null where df is null or not positive."""
    out = [
        t_ppf(float(pp), float(d)) if pd.notna(pp) and pd.notna(d) and d > 0 else None
        for pp, d in zip(p, df)
    ]
    return pd.Series(out, dtype="float64")


def welch_t_test(
    df: DataFrame,
    by: Sequence[str],
    side: str,
    value: str,
    x_label: str = "x",
    y_label: str = "y",
    conf: float = 0.95,
) -> DataFrame:
    """Welch's two-sample t-test of x minus y, per group of ``by``.

    ``side`` says whether a row belongs to x or y; null values are dropped.
    Output: ``by``, n_x, n_y, mean_x, mean_y, t, df, p_value (two-sided),
    ci_low, ci_high (interval of mean_x - mean_y). The statistics are null when
    a side has fewer than two values or both variances are 0.
    """
    s, v = F.col(side), F.col(value)
    is_x, is_y = s == F.lit(x_label), s == F.lit(y_label)
    stats = df.groupBy(*by).agg(
        F.count(F.when(is_x, v)).alias("n_x"),
        F.count(F.when(is_y, v)).alias("n_y"),
        F.avg(F.when(is_x, v)).alias("mean_x"),
        F.avg(F.when(is_y, v)).alias("mean_y"),
        F.var_samp(F.when(is_x, v)).alias("var_x"),
        F.var_samp(F.when(is_y, v)).alias("var_y"),
    )
    return welch_from_stats(stats, by, conf)


def welch_from_stats(stats: DataFrame, by: Sequence[str], conf: float = 0.95) -> DataFrame:
    """Finish Welch's test from columns n_x, n_y, mean_x, mean_y, var_x, var_y."""
    vx = F.col("var_x") / F.col("n_x")
    vy = F.col("var_y") / F.col("n_y")
    ok = (F.col("n_x") >= 2) & (F.col("n_y") >= 2) & ((F.col("var_x") > 0) | (F.col("var_y") > 0))
    se2 = vx + vy
    t = F.when(ok, (F.col("mean_x") - F.col("mean_y")) / F.sqrt(se2))
    dfree = F.when(
        ok,
        se2 * se2 / (vx * vx / (F.col("n_x") - 1) + vy * vy / (F.col("n_y") - 1)),
    )
    staged = stats.select(*by, "n_x", "n_y", "mean_x", "mean_y", t.alias("t"),
                          dfree.alias("df"), F.when(ok, F.sqrt(se2)).alias("_se"))
    p = regularized_beta(F.col("df") / (F.col("df") + F.col("t") * F.col("t")),
                         F.col("df") / 2, F.lit(0.5))
    q = t_quantile(F.lit(1 - (1 - conf) / 2), F.col("df"))
    diff = F.col("mean_x") - F.col("mean_y")
    return staged.select(
        *by, "n_x", "n_y", "mean_x", "mean_y", "t", "df",
        F.when(F.col("t").isNotNull(), p).alias("p_value"),
        F.when(F.col("t").isNotNull(), diff - q * F.col("_se")).alias("ci_low"),
        F.when(F.col("t").isNotNull(), diff + q * F.col("_se")).alias("ci_high"),
    )


def chi_square_2x2(a: Column, b: Column, c: Column, d: Column) -> tuple[Column, Column]:
    """Pearson's chi-square of [[a, b], [c, d]] without continuity correction.

    Returns (statistic, p_value) with one degree of freedom; null when a margin is 0.
    """
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    denom = (a + b) * (c + d) * (a + c) * (b + d)
    stat = F.when(denom > 0, n * (a * d - b * c) * (a * d - b * c) / denom)
    return stat, regularized_gamma_q(F.lit(0.5), stat / 2)


FISHER_FIELDS = [
    T.StructField("p_value", T.DoubleType()),
    T.StructField("odds_ratio", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType()),
]


def _fisher_row(a: int, b: int, c: int, d: int, conf: float) -> tuple[float, ...]:
    if min(a, b, c, d) < 0:
        return (math.nan,) * 4
    h = NoncentralHypergeometric(a, b, c, d)
    lo, hi = h.interval(conf)
    return h.p_value(), h.odds_ratio(), lo, hi


def fisher_exact_test(tables: DataFrame, a: str = "a", b: str = "b", c: str = "c",
                      d: str = "d", conf: float = 0.95) -> DataFrame:
    """Fisher's exact test for each 2x2 row [[a, b], [c, d]] of ``tables``.

    Adds p_value (two-sided: probabilities no larger than the observed one,
    with relative tolerance 1e-7), odds_ratio (conditional maximum-likelihood
    estimate; 0 or infinity at the ends of the support) and its exact interval.
    Runs per batch of aggregated rows; the work per row grows with the
    smallest margin of its table.
    """
    out_schema = T.StructType(list(tables.schema.fields) + FISHER_FIELDS)

    def run(batches):
        for pdf in batches:
            res = [
                _fisher_row(int(r[a]), int(r[b]), int(r[c]), int(r[d]), conf)
                for r in pdf[[a, b, c, d]].to_dict("records")
            ]
            extra = pd.DataFrame(res, columns=[f.name for f in FISHER_FIELDS], dtype="float64")
            yield pd.concat([pdf.reset_index(drop=True), extra], axis=1)

    return tables.mapInPandas(run, out_schema)
