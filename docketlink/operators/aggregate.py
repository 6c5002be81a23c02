"""Totals of a key repeated on each of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def partition_total(df: DataFrame, key: str, cols: Sequence[str], name: str) -> DataFrame:
    """Repeat each key's strict total of several columns on every row of the key."""
    w = Window.partitionBy(key)
    row_total = F.col(cols[0])
    for c in cols[1:]:
        row_total = row_total + F.col(c)
    strict = F.when(F.count(row_total).over(w) == F.count(F.lit(1)).over(w), F.sum(row_total).over(w))
    return df.withColumn(name, strict)
