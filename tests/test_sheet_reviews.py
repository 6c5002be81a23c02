"""Coding anomalies, the settlement trade-off and exact medians, on sheets made up for these tests."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketlink.operators.quantile import exact_median
from docketlink.plans.anomalies import coding_anomalies
from docketlink.plans.tables import StudyTables
from docketlink.plans.tradeoff import OUTCOMES, settlement_tradeoff
from docketlink.sources.tables import SCHEMAS

ID = "formattedindexnumber"


def sheet(spark, name, rows):
    """A source table of which only the given columns are filled."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 501, 1000])
def test_median(spark, n):
    rng = random.Random(n)
    values = [rng.choice([rng.randrange(9), -rng.random() * 10 ** rng.randrange(8), 10.0 ** rng.randrange(300)]) for _ in range(n)]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    assert exact_median(df, "x").first()[0] == (statistics.median(values) if n else None)


def test_median_by_group(spark):
    rows = [("a", 3.0), ("a", 1.0), (None, 5.0), (None, 8.0), ("b", None)]
    found = exact_median(spark.createDataFrame(rows, "g string, x double"), "x", ["g"])
    assert dict(found.collect()) == {"a": 2.0, None: 6.5}


def test_every_coding_problem(spark):
    fine = {"repairs_in_answer": "Yes", "repairs_in_stip": " No ", "judgment": "N/A", "abatement": "", "date_answer": "3/1/16", "date_of_stip": "3/1/2016"}
    coding = [
        {ID: "LT-1 ", **fine},
        {ID: " ", **fine},
        {ID: "N/A", **fine},
        {ID: "LT-9", **fine},
        {ID: "LT-2", **fine},
        {ID: "LT-2", **fine | {"repairs_in_stip": " Ues", "judgment": "yes", "abatement": "N/A (No stip)"}},
        {ID: "LT-3", **fine | {"date_of_stip": "2/29/2016"}},
        {ID: "LT-4", **fine | {"date_of_stip": "1/1/2019", "date_answer": "DEFAULT"}},
        {ID: "LT-5", **fine | {"date_of_stip": "13/45/0106", "date_answer": "13/1/2030"}},
    ]
    violation = [{ID: "LT-1", **fine | {"date_of_stip": "3/14/0106"}}, {ID: "LT-2", **fine | {"date_of_stip": "12/31/69", "date_answer": None}}]
    t = StudyTables(spark, "unused")
    t.override("table:coding_sheet", sheet(spark, "coding_sheet", coding))
    t.override("table:violation_sheet", sheet(spark, "violation_sheet", violation))
    t.override("table:court_cases", sheet(spark, "court_cases", [{ID: f"LT-{i}"} for i in (1, 1, 2, 3, 4, 5)]))
    one, two = "coding_sheet", "violation_sheet"
    assert Counter(map(tuple, coding_anomalies(t).collect())) == Counter([
        (one, None, "missing_id", ID, None),
        (one, None, "missing_id", ID, None),
        (one, "LT-9", "unknown_case", ID, "LT-9"),
        (one, "LT-2", "repeated_id", ID, "LT-2"),
        (one, "LT-2", "repeated_id", ID, "LT-2"),
        (one, "LT-2", "not_yes_no", "repairs_in_stip", "Ues"),
        (one, "LT-2", "not_yes_no", "judgment", "yes"),
        (one, "LT-3", "stip_before_answer", "date_of_stip", "2/29/2016"),
        (one, "LT-4", "stip_year", "date_of_stip", "1/1/2019"),
        (two, "LT-1", "stip_year", "date_of_stip", "3/14/0106"),
        (two, "LT-1", "stip_before_answer", "date_of_stip", "3/14/0106"),
        (two, "LT-2", "stip_year", "date_of_stip", "12/31/69"),
    ])


def coded(spark, rows):
    """A cleaned general sample; each row is B violations, repairs in answer and settlement, judgment, days, counsel."""
    names = "n_b_viols long, n_c_viols long, repairs_in_answer string, repairs_in_stip string, judgment string, days_to_pay string, represented string, nycha string"
    t = StudyTables(spark, "unused")
    t.override("clean_general_sample", spark.createDataFrame([(b, 0, a, s, j, d, r, "No") for b, a, s, j, d, r in rows], names))
    return {(r.stratum, r.conditions): (r.n, *(r[o] for o in OUTCOMES), r.share_no_judgment_long) for r in settlement_tradeoff(t).collect()}


def test_tradeoff_with_an_even_and_an_odd_number_of_cases(spark):
    rows = [
        (0, "No", "No", "Yes", "10", "Yes"),
        (0, "No", "No", "No", "20.5", "yes"),
        (2, "No", "No", "No", "30", "Yes"),
        (0, "No", "Yes", "No", "40", "No"),
        (9, "No", "No", "N/A", "1", "Yes"),
        (9, "No", "No", "No", "1e3", "Yes"),
        (9, "No", "No", "No", "DISCON", "Yes"),
    ]
    even = coded(spark, rows)  # median 25.25
    assert len(even) == 10
    assert even["all", "none"] == (2, 1, 0, 1, 0, 0.0)
    assert even["all", "some"] == (2, 0, 0, 0, 2, 1.0)
    assert even["represented_yes", "none"] == (1, 1, 0, 0, 0, 0.0)
    assert even["represented_no", "none"] == (0, 0, 0, 0, 0, None)
    odd = coded(spark, [*rows, (0, None, "No", "Yes", "35", "No")])  # median 30; the new case has unknown conditions
    assert odd["all", "some"] == (2, 0, 0, 1, 1, 0.5)
    assert odd["nycha_no", "none"] == (2, 1, 0, 1, 0, 0.0)
    assert all(row[0] == 0 for row in coded(spark, []).values())
