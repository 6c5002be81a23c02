"""Linkage rules: interval and band flags, repeated rows, null keys, unmatched cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docketlink.operators.link import band_condition, band_flags, interval_flags
from docketlink.plans import linkage
from docketlink.plans.tables import StudyTables

D = dt.date
FILING = D(2016, 6, 15)


def test_interval_flags(spark):
    rows = [
        (D(2016, 6, 1), D(2016, 7, 1), True, False, False, 30),
        (D(2016, 6, 15), D(2016, 7, 1), False, False, False, 16),
        (D(2016, 6, 1), D(2016, 6, 15), False, False, False, 14),
        (D(2015, 6, 1), D(2015, 6, 16), False, False, False, 15),
        (D(2015, 6, 1), D(2015, 6, 17), False, True, False, 16),
        (D(2017, 6, 14), D(2017, 7, 1), False, False, True, 17),
        (D(2017, 6, 15), D(2017, 7, 1), False, False, False, 16),
        (D(2016, 6, 1), None, None, None, False, None),
    ]
    df = spark.createDataFrame([(FILING, r[0], r[1]) for r in rows], "f date, s date, e date")
    flags = interval_flags(F.col("f"), F.col("s"), F.col("e"))
    got = [tuple(r) for r in df.select(*[e.alias(n) for n, e in flags.items()]).collect()]
    assert got == [r[2:] for r in rows]


def test_band_flags(spark):
    rows = [
        (D(2015, 6, 15), False, False, False),
        (D(2015, 6, 16), True, True, False),
        (D(2016, 6, 15), True, True, True),
        (D(2017, 6, 15), True, False, True),
        (D(2017, 6, 16), False, False, False),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(FILING, r[0]) for r in rows], "f date, r date")
    flags = band_flags(F.col("f"), F.col("r"))
    got = [tuple(r) for r in df.select(band_condition(F.col("f"), F.col("r")),
                                       flags["cat1"], flags["cat2"]).collect()]
    assert got == [r[1:] for r in rows]


# Made-up miniature tables in the study's schemas, written for these tests only.
CASES = [
    # id, bbl, std_addr, propertyaddress, court, propertytype, classification, cause, file_date, ans_date
    ("LT-1", "1000000001", "1 TEST ST APT 2A", "x", None, "R", "A", "c", "2016-06-15", None),
    ("LT-1", "1000000001", "1 TEST ST APT 2A", "x", None, "R", "A", "c", "2016-06-15", None),
    ("LT-2", "1000000001", "1 TEST ST APT 3B", "x", "K", "R", "A", "c", "20160615", None),
    ("LT-3", None, "1 TEST ST APT 2A", "x", "K", "R", "A", "c", "2016-06-15", None),
    ("LT-4", "1000000002", "1 TEST ST", "x", "K", "R", "A", "c", "2016-06-15", None),
    ("LT-5", "1000000003", "5 TEST ST APT 1", "x", "K", "R", "A", "c", "pending", None),
]
VIOLATIONS = [
    (1, "1000000001", "2A", "B", D(2016, 6, 1), D(2016, 7, 1)),
    (2, "1000000001", "2A", "B", D(2016, 6, 1), D(2016, 7, 1)),
    (3, "1000000001", "2A", "C", D(2016, 1, 1), D(2016, 12, 1)),
    (4, "1000000001", None, "C", D(2016, 1, 1), D(2016, 12, 1)),
    (5, "1000000003", "1", "b", D(2016, 1, 1), D(2016, 12, 1)),
]
COMPLAINTS = [
    (10, "1000000001", "2A", "6/16/15"),
    (11, "1000000001", "2A", "06/15/2016"),
    (12, "1000000001", "2A", "6/15/2017"),
    (13, "1000000001", "2A", "6/16/2017"),
    (14, "1000000001", "3B", "1/1/2015"),
]


def _tables(spark, root):
    from docketlink.sources.tables import SCHEMAS

    c = spark.createDataFrame(CASES, SCHEMAS["court_cases"])
    c.write.parquet(f"{root}/court_cases.parquet")
    spark.createDataFrame([], SCHEMAS["case_fixes"]).write.parquet(f"{root}/case_fixes.parquet")
    v = spark.createDataFrame(
        [(i, b, a, k, s, e, "OPEN", "desc", dt.datetime(2017, 1, 1)) for i, b, a, k, s, e in VIOLATIONS],
        SCHEMAS["code_violations"])
    v.write.parquet(f"{root}/code_violations.parquet")
    p = spark.createDataFrame(
        [(i, b, a, r, "HEAT", "CLOSE", dt.datetime(2017, 1, 1)) for i, b, a, r in COMPLAINTS],
        SCHEMAS["tenant_complaints"])
    p.write.parquet(f"{root}/tenant_complaints.parquet")
    return StudyTables(spark, root)


def test_detail_counts_repeats_and_restores_unmatched(spark, scratch_dir):
    t = _tables(spark, scratch_dir)
    detail = linkage.case_violation_detail(t).collect()
    by_id: dict[str, list] = {}
    for r in detail:
        by_id.setdefault(r.formattedindexnumber, []).append(r)
    # two copies of LT-1 x three violations of its unit; the building-wide one never matches
    assert len(by_id["LT-1"]) == 6
    # other unit, no match: one row with null violation columns
    assert [r.violation_id for r in by_id["LT-2"]] == [None]
    # null bbl and unsplit addresses are not located
    assert "LT-3" not in by_id and "LT-4" not in by_id
    # unparsed filing date: flags unknown, duration known
    (lt5,) = by_id["LT-5"]
    assert lt5.cat1 is None and lt5.days_open == 335


def test_per_case_counts_labels_and_strictness(spark, scratch_dir):
    t = _tables(spark, scratch_dir)
    serious = {r[0]: tuple(r[1:4]) for r in linkage.serious_open_at_filing(t).collect()}
    assert serious == {"LT-1": (0, 4, 2)}
    burden = {r[0]: r.total_viols for r in linkage.violation_burden(t).collect()}
    assert burden == {"LT-1": 6, "LT-5": 0}
    counts = {r[0]: tuple(r[1:]) for r in linkage.case_complaint_counts(t).collect()}
    # complaints on 2015-06-16, 2016-06-15 (both sides) and 2017-06-15, twice over
    assert counts["LT-1"] == (4, 4)
    assert counts["LT-2"] == (None, None)
    cov = {r[0]: r[1] for r in linkage.violation_match_coverage(t).collect()}
    assert cov == {True: 2, False: 1}
