"""Rounding, bin edges and totals at their limits, with values worked out by hand."""

from __future__ import annotations

from docketlink.functions.formatting import format_percent
from docketlink.operators.clean import normalize_headers, select_columns
from docketlink.operators.histogram import histogram_by_count
from docketlink.operators.tabulate import frequency_table, frequency_table_formatted
from pyspark.sql import functions as F


def test_shares_are_rounded_once(spark):
    rows = spark.createDataFrame([(2917, 23629), (1, 32), (1, 3), (0, 5), (5, 0), (7, 7)], "a long, b long")
    found = [r[0] for r in rows.select(format_percent(F.col("a"), F.col("b"))).collect()]
    assert found == ["12.34%", "3.13%", "33.33%", "0.00%", "-", "100.00%"]


def test_values_on_an_edge_stay_in_the_lower_bin(spark):
    rows = spark.range(35).select(F.col("id").alias("x"))
    bins = [r.n_cases for r in histogram_by_count(rows, "x").orderBy("bin_center").collect()]
    # Bin i reaches up to (i + 1/2) * 34 / 29.
    expected = [sum(1 for x in range(35) if (2 * i - 1) * 34 < 58 * x <= (2 * i + 1) * 34) for i in range(30)]
    assert bins == expected and sum(bins) == 35


def test_an_empty_table_has_a_total(spark):
    none = spark.createDataFrame([], "answer string")
    (row,) = frequency_table(none, "answer").collect()
    assert (row.value, row.is_total, row.n, row.percent, row.valid_percent) == (None, True, 0, None, None)
    assert frequency_table_formatted(none, "answer").count() == 1


def test_headers_stay_unique(spark):
    assert normalize_headers(spark.createDataFrame([(1, 2, 3)], ["A", "a ", "a_2"])).columns == ["a", "a_3", "a_2"]
    assert select_columns(spark.range(1), keep=["missing"]).columns == []
