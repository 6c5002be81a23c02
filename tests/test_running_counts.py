"""Counts that follow arriving rows against counting everything anew after each month."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from docketlink.functions.dates import parse_date_ymd
from docketlink.operators.link import unit_match_join
from docketlink.plans import extracts, linkage, running_counts
from docketlink.plans.running_counts import case_count_changes
from docketlink.plans.tables import StudyTables
from docketlink.sources.tables import SCHEMAS

ID = linkage.ID


def _anew(t):
    """(id, month) -> counts, for each month in which they differ from the month before."""
    cases = linkage.prepare_cases(t).withColumn("file_date", parse_date_ymd("file_date")).dropna(subset=["file_date"]).toPandas()
    month = F.date_format("loaded_at", "yyyy-MM").alias("month")  # the test session is in UTC
    viol = t.table("code_violations").select("violation_id", "bbl", "apartment", "violation_class", "nov_issued_dt", "orig_cert_by_dt", "loaded_at", month).toPandas()
    comp = extracts.extract_complaints(t).select("complaint_id", "bbl", "apartment", "rec_dt", month).toPandas()
    day = lambda x: pd.to_datetime(x, errors="coerce")
    for rows, columns in ((cases, ["file_date"]), (viol, ["nov_issued_dt", "orig_cert_by_dt"]), (comp, ["rec_dt"])):
        for c in columns:
            rows[c] = day(rows[c].astype(str))
    match = lambda events: cases.merge(events.dropna(subset=["bbl", "apartment"]), left_on=["bbl", "std_apt"], right_on=["bbl", "apartment"])
    near = match(comp)
    near = near[(near.rec_dt - near.file_date).dt.days.abs() <= 365]
    out, last = {}, {}
    for now in sorted({*viol.month, *comp.month}):
        latest = viol[viol.month <= now].sort_values("loaded_at").drop_duplicates("violation_id", keep="last")
        latest = latest[latest.violation_class.isin(["B", "C"]) & latest.nov_issued_dt.between(*extracts.NOTICE_WINDOW) & latest.orig_cert_by_dt.between(*extracts.CERTIFY_WINDOW)]
        pairs = match(latest)
        pairs = pairs[(pairs.nov_issued_dt < pairs.file_date) & (pairs.orig_cert_by_dt > pairs.file_date)]
        v = pairs.groupby(ID).violation_id.nunique()
        c = near[near.month <= now].groupby(ID).complaint_id.nunique()
        counts = {i: (int(v.get(i, 0)), int(c.get(i, 0))) for i in {*v.index, *c.index, *last}}
        out |= {(i, now): n for i, n in counts.items() if n != last.get(i, (0, 0))}
        last = counts
    return out


def test_counts_follow_arriving_rows(spark, data_dir, scratch_dir):
    t = StudyTables(spark, f"{data_dir}/odd")
    expected = _anew(t)
    part = StudyTables(spark, t.root)
    months = sorted({m for _, m in expected})
    until = F.date_format("loaded_at", "yyyy-MM") <= months[len(months) // 2]
    for name in ("code_violations", "tenant_complaints"):
        part.override(f"table:{name}", t.table(name).where(until))
    first = case_count_changes(part, folder=f"{scratch_dir}/counts").count()
    found = case_count_changes(t, folder=f"{scratch_dir}/counts").collect()
    assert 0 < first < len(found)
    assert {(r[ID], r.load_month): (r.n_violations, r.n_complaints) for r in found} == expected
    sums = {}
    for r in sorted(found, key=lambda r: r.load_month):
        before = sums.get(r[ID], (0, 0))
        sums[r[ID]] = (before[0] + r.violations_change, before[1] + r.complaints_change)
        assert sums[r[ID]] == (r.n_violations, r.n_complaints)


def test_a_replaced_version_stops_counting(spark, scratch_dir):
    """Made-up rows: one violation is certified later on, moves to another unit, and comes back."""
    day, at = dt.date, lambda month: dt.datetime(2016, month, 9)
    filed, due, early = day(2016, 6, 15), day(2016, 12, 1), day(2016, 6, 1)
    versions = [("2A", due, 5), ("2A", due, 6), ("2A", early, 7), ("3B", due, 8), ("2A", due, 9), ("2A", early, 9)]
    rows = {
        "court_cases": [("LT-1", "1", f"1 TEST ST APT {unit}", "x", None, None, "A", None, str(filed), None) for unit in ("2A", "2A", "4C")],
        "case_fixes": [],
        "code_violations": [(7, "1", unit, "B", day(2016, 1, 1), cert, "OPEN", "x", at(month) + dt.timedelta(hours=i)) for i, (unit, cert, month) in enumerate(versions)],
        "tenant_complaints": [(3, "1", "4C", "6/15/16", "x", "x", at(8))] * 2,
    }
    t = StudyTables(spark, "unused")
    for name, values in rows.items():
        t.override(f"table:{name}", spark.createDataFrame(values, SCHEMAS[name]))
    found = case_count_changes(t, folder=f"{scratch_dir}/counts").orderBy("load_month").collect()
    assert [tuple(r)[1:] for r in found] == [("2016-05", 1, 0, 1, 0), ("2016-07", 0, 0, -1, 0), ("2016-08", 0, 1, 0, 1)]


def test_each_match_reads_written_tables_and_odd_rows_change_nothing(spark, scratch_dir, monkeypatch):
    """Made-up rows, among them copies and rows without a building, unit, date or time of arrival."""
    sides = []

    def match(cases, events, *rest):
        sides.extend([cases, events])
        return unit_match_join(cases, events, *rest)

    monkeypatch.setattr(running_counts, "unit_match_join", match)
    day, at = dt.date, dt.datetime(2016, 5, 9)
    violation = lambda i, bbl, unit, issued, loaded: (i, bbl, unit, "C", issued, day(2016, 12, 1), "OPEN", "x", loaded)
    issued = day(2016, 1, 1)
    rows = {
        "court_cases": [("LT-1", bbl, "1 TEST ST APT 2A", "x", None, None, "A", None, filed, None) for bbl, filed in (("1", "2016-06-15"), ("1", "2016-06-15"), ("1", None), (None, "2016-06-15"))],
        "case_fixes": [],
        "code_violations": [violation(1, "1", "2A", issued, at)] * 2 + [violation(2, None, "2A", issued, at), violation(3, "1", None, issued, at), violation(4, "1", "2A", None, at), violation(5, "1", "2A", issued, None)],
        "tenant_complaints": [(1, "1", "2A", "6/15/16", "x", "x", at), (2, "1", None, "6/15/16", "x", "x", at), (3, "1", "2A", None, "x", "x", at), (4, "1", "2A", "6/15/16", "x", "x", None)],
    }
    t = StudyTables(spark, "unused")
    for name, values in rows.items():
        t.override(f"table:{name}", spark.createDataFrame(values, SCHEMAS[name]))
    found = case_count_changes(t, folder=f"{scratch_dir}/counts").collect()
    assert [tuple(r)[1:] for r in found] == [("2016-05", 1, 1, 1, 1)]
    plans = [side._jdf.queryExecution().executedPlan().toString() for side in sides]
    assert len(plans) == 4 and all("Scan parquet" in p and "Exchange" not in p for p in plans)
