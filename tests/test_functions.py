"""Column functions: dates, addresses, numbers, percentages and null rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docketlink.functions.dates import parse_date_mdy, parse_date_ymd
from docketlink.functions.formatting import format_percent
from docketlink.functions.nulls import is_in, strict_mean, strict_sum
from docketlink.functions.text import parse_currency, parse_number, split_address


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_year_first_dates(spark):
    values = ["2016-03-04", "20160304", "2016/03/04", "2016-02-30", "2016-3-4", "pending",
              None, "2016/03-04", "2016-02-29"]
    got = _one_col(spark, values, parse_date_ymd)
    d = dt.date
    assert got == [d(2016, 3, 4), d(2016, 3, 4), d(2016, 3, 4), None, None, None, None, None,
                   d(2016, 2, 29)]


def test_month_first_dates(spark):
    values = ["06/14/2017", "6/14/17", "6/14/2017", "00/00/0000", "13/45/2016", None,
              " 1/2/69 ", "1/2/68", "6/2/0106", "2/30/2016", "6/14/017"]
    got = _one_col(spark, values, parse_date_mdy)
    d = dt.date
    assert got == [d(2017, 6, 14), d(2017, 6, 14), d(2017, 6, 14), None, None, None,
                   d(1969, 1, 2), d(2068, 1, 2), d(106, 6, 2), None, None]


def test_address_split(spark):
    values = ["1 TEST ST APT 2A", "1 TEST ST", "1 TEST ST APT", "1 TEST ST APT2A",
              "1 TEST ST APT 2 APT 3", "9 BAPTIST RD", "1 test st apt 2a", None,
              "1 TEST ST APT 2A  "]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    street, unit = split_address(F.col("x"))
    got = [tuple(r) for r in df.select(street, unit).collect()]
    assert got == [
        ("1 TEST ST ", "2A"), (None, None), (None, None), ("1 TEST ST ", "APT2A"),
        ("1 TEST ST APT 2 ", "3"), ("9 B", "APTIST RD"), (None, None), (None, None),
        ("1 TEST ST ", "2A  "),
    ]


def test_numbers_and_currency(spark):
    assert _one_col(spark, ["30", " 30", "30d", "1.5", "-2", "TBD", "$1,200", None, ""],
                    parse_number) == [30.0, None, None, 1.5, -2.0, None, None, None, None]
    assert _one_col(spark, ["$1,234", "1234", "$ 1,234.00", "", "TBD", None],
                    parse_currency) == [1234.0, 1234.0, 1234.0, None, None, None]


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 32), (29, 32), (1, 3), (2, 0), (None, 5), (5, 5)],
                               "n long, d long")
    got = [r[0] for r in df.select(format_percent(F.col("n"), F.col("d"))).collect()]
    assert got == ["3.13%", "90.63%", "33.33%", "-", "-", "100.00%"]


def test_strict_and_skipping_aggregates(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x long")
    row = df.agg(strict_sum("x").alias("ss"), strict_mean("x").alias("sm"),
                 F.sum("x").alias("s"), F.avg("x").alias("m")).first()
    assert (row.ss, row.sm, row.s, row.m) == (None, None, 4, 2.0)


def test_membership_never_null(spark):
    df = spark.createDataFrame([("Yes",), (None,), ("No",)], "x string")
    assert [r[0] for r in df.select(is_in("x", ["Yes"])).collect()] == [True, False, False]
    assert df.where(~is_in("x", ["Yes"])).count() == 2
