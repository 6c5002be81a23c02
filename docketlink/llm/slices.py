"""Running totals and numbers inside groups that may hold a large part of all rows.

A group is dealt into slices by a hash, each slice is ordered on its own, and
the totals of the slices before it are added. A hot group is thus worked on by
many tasks, and only one row per slice is ever ordered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 50_000


def slice_count(rows: int, rows_per_slice: int = ROWS_PER_SLICE) -> int:
    """Slices for a group that may hold all of ``rows``."""
    return 1 + rows // rows_per_slice


def with_slice(rows: DataFrame, slices: int, *by: str) -> DataFrame:
    return rows.withColumn("slice", F.pmod(F.xxhash64(*by, F.lit("slice")), F.lit(slices)).cast("int"))


def before_in_slice(value: Column, keys: list[str], order: list[Column]) -> Column:
    """Sum of ``value`` over the rows before this one in its group's slice."""
    window = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null equals null; the keys come from ``left``."""
    renamed = right.select(*(F.col(c).alias(f"{c}_right") if c in keys else F.col(c) for c in right.columns))
    same = reduce(lambda a, b: a & b, (left[k].eqNullSafe(renamed[f"{k}_right"]) for k in keys))
    return left.join(renamed, same, how).drop(*(f"{k}_right" for k in keys))


def running_total(rows: DataFrame, keys: list[str], order: list[str], value: Column, slices: int, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows of the group that come before."""
    dealt = with_slice(rows, slices, *order)
    past = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, "slice")
        .agg(F.sum(value).alias("slice_total"))
        .select(*keys, "slice", F.coalesce(F.sum("slice_total").over(past), F.lit(0)).alias("slice_start"))
    )
    inner = dealt.withColumn(name, before_in_slice(value, keys, [F.col(c) for c in order]))
    return join_on(inner, starts, [*keys, "slice"]).withColumn(name, F.col(name) + F.col("slice_start")).drop("slice", "slice_start")
