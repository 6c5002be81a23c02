"""Null-aware helpers that reproduce the study's missing-value rules once.

SQL and the study disagree on nulls in a few places: membership tests never
yield null, counts of true flags skip nulls, and "strict" sums and means turn
null as soon as one input is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_in(col: Column | str, values) -> Column:
    """Membership that is never null: a null value is simply not a member."""
    return F.coalesce(_col(col).isin(list(values)), F.lit(False))


def is_value(col: Column | str, value) -> Column:
    """Equality with a constant that is never null."""
    return F.coalesce(_col(col) == F.lit(value), F.lit(False))


def count_true(col: Column | str) -> Column:
    """Aggregate: number of rows where the flag is true; nulls count as not true."""
    return F.count(F.when(_col(col), F.lit(1)))


def strict_sum(col: Column | str) -> Column:
    """Aggregate: sum that is null as soon as one input is null."""
    c = _col(col)
    if_bool = c.cast("long")
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(if_bool))


def strict_mean(col: Column | str) -> Column:
    """Aggregate: mean that is null as soon as one input is null (or no row exists)."""
    c = _col(col)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))
