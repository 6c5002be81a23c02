"""Histogram bin tables: counts per bin, empty bins included.

Values are binned with one aggregation (map-side combined); the empty bins are
generated from the bin-index range with ``sequence``, whose size is the number
of bins, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram_by_width(df: DataFrame, value: Column | str, width: float) -> DataFrame:
    """Bins centred on multiples of ``width`` and closed on the right.

    Bin k holds ``width*k - width/2 < x <= width*k + width/2``. One row per
    bin from that of the smallest value to that of the largest.
    """
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    k = F.ceil(x / F.lit(float(width)) - F.lit(0.5)).cast("long")
    counts = df.select(k.alias("k")).where(F.col("k").isNotNull()).groupBy("k").agg(
        F.count(F.lit(1)).alias("n_cases")
    )
    grid = counts.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("k")
    )
    w = float(width)
    return grid.join(counts, "k", "left").select(
        (F.col("k") * w).cast("double").alias("bin_center"),
        (F.col("k") * w - w / 2).cast("double").alias("bin_low"),
        (F.col("k") * w + w / 2).cast("double").alias("bin_high"),
        F.coalesce(F.col("n_cases"), F.lit(0)).cast("long").alias("n_cases"),
    )


def histogram_by_count(df: DataFrame, value: Column | str, bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins spanning the data: w = (max - min) / (bins - 1).

    Bin i has centre min + i*w and holds centre - w/2 < x <= centre + w/2; the
    first bin also holds its lower edge. When max = min there is one bin.
    Values are first reduced to their distinct values with counts, so the range
    is taken over that reduced table.
    """
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    dv = (
        df.select(x.alias("x")).where(F.col("x").isNotNull())
        .groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    )
    whole = Window.partitionBy(F.lit(0))
    ranged = dv.select(
        "x", "c",
        F.min("x").over(whole).alias("lo"),
        (F.max("x").over(whole) - F.min("x").over(whole)).alias("span"),
        ((F.max("x").over(whole) - F.min("x").over(whole)) / F.lit(bins - 1)).alias("w"),
    )
    # One division of whole numbers, so that values on a bin's edge stay in that bin.
    steps = F.lit(2 * (bins - 1)) * (F.col("x") - F.col("lo")) - F.col("span")
    idx = F.when(
        F.col("w") > 0,
        F.greatest(F.lit(0), F.least(
            F.lit(bins - 1),
            F.ceil(steps / (2 * F.col("span"))).cast("int"),
        )),
    ).otherwise(F.lit(0))
    counts = ranged.groupBy(idx.alias("i"), "lo", "w").agg(F.sum("c").alias("n_cases"))
    nb = F.when(F.col("w") > 0, F.lit(bins)).otherwise(F.lit(1))
    grid = (
        dv.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        .where(F.col("lo").isNotNull())
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins - 1))
        .select("lo", "w", F.explode(F.sequence(F.lit(0), nb - 1)).alias("i"))
    )
    centre = F.col("lo") + F.col("i") * F.col("w")
    return grid.join(counts.select("i", "n_cases"), "i", "left").select(
        centre.cast("double").alias("bin_center"),
        (centre - F.col("w") / 2).cast("double").alias("bin_low"),
        (centre + F.col("w") / 2).cast("double").alias("bin_high"),
        F.coalesce(F.col("n_cases"), F.lit(0)).cast("long").alias("n_cases"),
    )
