"""Frequency tables, cohort tags and stacking."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketlink.operators.tabulate import (
    cohort_tags,
    frequency_table,
    frequency_table_formatted,
    ordered_head,
    stack_rows,
)


def _answers(spark):
    values = ["No"] * 29 + ["Yes"] + [None, None]
    return spark.createDataFrame([(v,) for v in values], "answer string")


def test_frequency_table_levels_null_and_total(spark):
    got = {(r.value, r.is_total): (r.n, r.percent, r.valid_percent)
           for r in frequency_table(_answers(spark), "answer").collect()}
    assert got == {
        ("No", False): (29, pytest.approx(29 / 32), pytest.approx(29 / 30)),
        ("Yes", False): (1, pytest.approx(1 / 32), pytest.approx(1 / 30)),
        (None, False): (2, pytest.approx(2 / 32), None),
        (None, True): (32, 1.0, 1.0),
    }


def test_formatted_frequency_table(spark):
    got = {(r.value, r.is_total): (r.n, r.percent, r.valid_percent)
           for r in frequency_table_formatted(_answers(spark), "answer").collect()}
    assert got == {
        ("No", False): (29, "90.63%", "96.67%"),
        ("Yes", False): (1, "3.13%", "3.33%"),
        (None, False): (2, "6.25%", "-"),
        (None, True): (32, "100.00%", "100.00%"),
    }


def test_all_unknown_gives_null_valid_share(spark):
    df = spark.createDataFrame([(None,), (None,)], "answer string")
    total = [r for r in frequency_table(df, "answer").collect() if r.is_total][0]
    assert total.n == 2 and total.valid_percent is None


def test_grouped_table_and_cohort_tags(spark):
    df = spark.createDataFrame(
        [("Yes", "Yes", 1), ("No", "Yes", 2), ("No", "No", 3), (None, "No", 4)],
        "a string, b string, k int")
    tagged = cohort_tags(df, {"a_yes": F.col("a") == "Yes", "b_yes": F.col("b") == "Yes",
                              "all": F.lit(True)})
    assert tagged.groupBy("cohort").count().orderBy("cohort").collect() == [
        ("a_yes", 1), ("all", 4), ("b_yes", 2)]
    t = frequency_table(tagged, "a", groups=["cohort"])
    totals = {r.cohort: r.n for r in t.collect() if r.is_total}
    assert totals == {"a_yes": 1, "all": 4, "b_yes": 2}


def test_ordered_head_and_stack(spark):
    t = frequency_table(_answers(spark), "answer")
    assert [r.value for r in ordered_head(t, 2).collect()] == ["No", "Yes"]
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1,)], "k int")
    assert stack_rows(a, b, a).count() == 3


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["Yes", "No", "DISCON", None]), min_size=1, max_size=40))
def test_levels_add_up_to_total(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "answer string")
    rows = frequency_table(df, "answer").collect()
    levels = [r for r in rows if not r.is_total]
    (total,) = [r for r in rows if r.is_total]
    assert sum(r.n for r in levels) == total.n == len(values)
    assert abs(sum(r.percent for r in levels) - 1.0) < 1e-9
