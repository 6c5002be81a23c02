"""Exact medians of any number of rows, from running totals over counted values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """The group columns and ``median``: the middle value, or the mean of the two middle ones.

    Nulls don't count; groups without a value have no row, but without groups there is
    always one row. Equal values are counted before they move. Buckets that keep the
    order of values (about 1% wide) are summed up first; only the values of the buckets
    that hold the middle are then put in order, so no task sees all values.
    """
    x = F.col(value).cast("double")
    bucket = F.floor(F.signum("x") * F.log1p(F.abs("x")) * 64)
    counted = df.select(*groups, x.alias("x")).where("x is not null").groupBy(*groups, "x").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", bucket)

    by_bucket = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = counted.groupBy(*groups, "bucket").agg(F.sum("n").alias("held"))
    sums = sums.select(*groups, "bucket", "held", F.coalesce(F.sum("held").over(by_bucket), F.lit(0)).alias("before"), F.sum("held").over(Window.partitionBy(*groups)).alias("total"))
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    keys = [*groups, "bucket"]
    middle = sums.where((F.col("before") < high) & (F.col("before") + F.col("held") >= low))
    middle = middle.select(*(F.col(c).alias(f"middle_{c}") for c in keys), "before", "total")

    inside = counted.join(middle, [F.col(c).eqNullSafe(F.col(f"middle_{c}")) for c in keys])
    by_value = Window.partitionBy(*groups, "bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    placed = inside.withColumn("upto", F.col("before") + F.sum("n").over(by_value))
    hit = lambda place: F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col("x")))
    return placed.groupBy(*groups).agg(((hit(low) + hit(high)) / 2).alias("median"))
