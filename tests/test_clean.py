"""Column and row cleaning on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketlink.operators import clean


@pytest.fixture(scope="module")
def sheet(spark):
    rows = [(1, " Yes ", "NA", dt.date(2016, 1, 1)), (2, "No", None, dt.date(2017, 1, 1)), (3, None, "x", None)]
    return spark.createDataFrame(rows, "id int, answer string, note_1 string, day date")


def ids(df):
    return sorted(r.id for r in df.collect())


def test_columns(sheet):
    assert clean.select_columns(sheet, ["day", "gone", "id"]).columns == ["day", "id"]
    assert clean.select_columns(sheet, ["gone"]).columns == []
    assert clean.select_columns(sheet, drop=["day", "gone"]).columns == ["id", "answer", "note_1"]
    assert clean.drop_by_pattern(sheet, prefix="note").columns == ["id", "answer", "day"]
    assert clean.drop_by_pattern(sheet, regex="^A|_1$").columns == ["id", "day"]
    assert clean.rename_columns(sheet, {"id": "case", 2: "said"}).columns == ["case", "said", "note_1", "day"]
    later = clean.derive_columns(sheet, {"a": F.col("id") + 1, "b": F.col("a") * 2}, only=True)
    assert sorted(map(tuple, later.collect())) == [(2, 4), (3, 6), (4, 8)]


def test_rows(sheet):
    assert ids(clean.filter_cohort(sheet, F.col("id") > 1, F.col("answer") == "No")) == [2]
    assert ids(clean.filter_date_range(sheet, "day", "2016-01-01", "2016-12-31")) == [1]
    assert ids(clean.filter_membership(sheet, "answer", ["No"])) == [2]
    assert ids(clean.filter_membership(sheet, "answer", ["No"], negate=True)) == [1, 3]
    assert ids(clean.drop_nulls(sheet, ["answer"])) == [1, 2]
    assert ids(clean.drop_nulls(sheet)) == [1]


def test_values(sheet):
    note = lambda df: [r.note_1 for r in df.orderBy("id").collect()]
    answer = lambda df: [r.answer for r in df.orderBy("id").collect()]
    assert note(clean.sentinels_to_null(sheet, ["note_1"], ["NA"])) == [None, None, "x"]
    assert note(clean.nullify_text_tokens(sheet, ["x"])) == ["NA", None, None]
    assert answer(clean.trim_text_columns(sheet)) == ["Yes", "No", None]
    assert answer(clean.recode_values(sheet, "answer", {"No": "never"})) == [" Yes ", "never", None]
    assert answer(clean.fill_nulls(sheet, {"answer": "-"})) == [" Yes ", "No", "-"]
