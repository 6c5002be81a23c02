"""Physical plan checks: pushed filters, two-key matches, no products, no Python on detail rows."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from docketlink.plans import extracts, linkage
from docketlink.plans.tables import StudyTables


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return StudyTables(spark, f"{data_dir}/sf0.01")


def test_extract_pushes_window_into_scan(t):
    plan = _plan(extracts.extract_violations(t))
    assert "PushedFilters" in plan and "nov_issued_dt" in plan.split("PushedFilters")[1]


@pytest.mark.parametrize("name", [
    "case_violation_detail", "case_complaint_detail", "serious_open_at_filing",
    "violation_stats", "case_complaint_counts", "sample_violation_counts",
])
def test_linkage_plans(t, name):
    plan = _plan(getattr(linkage, name)(t))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "apartment" in plan


def test_detail_scan_reads_only_needed_columns(t):
    plan = _plan(linkage.case_violation_detail(t))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "violation_id" in line]
    assert scans and all("novdescription" not in s for s in scans)


@pytest.mark.parametrize("name", [
    "serious_open_at_filing", "violation_stats", "case_complaint_counts",
    "sample_violation_counts", "sample_complaint_counts",
])
def test_case_summaries_sweep_instead_of_pairing(t, name):
    """Events reach the per-case counts only through a semi-join and a running-total
    window; no inner join pairs case keys with events."""
    plan = _plan(getattr(linkage, name)(t))
    assert "Window" in plan and "LeftSemi" in plan
    assert not re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) Inner", plan)


@pytest.mark.parametrize("name", ["violation_burden", "violation_match_coverage"])
def test_totals_need_no_days(t, name):
    """Counts at any date are summed once per unit, without a running total."""
    assert "Window" not in _plan(getattr(linkage, name)(t))


@pytest.mark.parametrize("name, event", [("sample_violation_detail", "violation_id"), ("sample_complaint_detail", "complaint_id")])
def test_sample_details_read_only_events_of_their_units(t, name, event):
    """Every scan of events passes a semi-join with the sample's units before it meets the cases."""
    plan = getattr(linkage, name)(t)._jdf.queryExecution().optimizedPlan().toString()
    table = "code_violations" if event == "violation_id" else "tenant_complaints"
    scans = sum("Relation" in line and event in line for line in plan.splitlines())
    assert scans and plan.count("Join LeftSemi, ((bbl") >= scans, table
