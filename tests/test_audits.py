"""The audit queries against DuckDB on the given tables, and the linkage audit on a hand-worked case list."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import compare, duckdb_connection
from docketlink.plans import audits
from docketlink.plans.audit_sql import AUDIT_SQL
from docketlink.plans.tables import StudyTables
from docketlink.sources.tables import SCHEMAS


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return StudyTables(spark, root), duckdb_connection(root)


@pytest.mark.parametrize("name", sorted(AUDIT_SQL))
def test_query_matches_duckdb(tables, name):
    t, con = tables
    ok, msg = compare(getattr(audits, name)(t), con, AUDIT_SQL[name])
    assert ok, msg


def test_linkage_audit_outcomes(spark):
    t = StudyTables(spark, "unused")

    def rows(name, **columns):
        schema = SCHEMAS[name]
        found = [dict(zip(columns, values, strict=True)) for values in zip(*columns.values(), strict=True)]
        t.override(f"table:{name}", spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in found], schema))

    day = dt.date(2016, 6, 1)
    rows("court_cases", formattedindexnumber=list("abcdefgh"), bbl=[None, "1", "1", "1", "1", "2", "3", "1"],
         std_addr=["X APT 1", "X", "X APT 1", "X APT 2b", "X APT 9", "X APT 1", "X APT 1", "X APT 1"])
    rows("case_fixes", formattedindexnumber=["g"], fixed_bbl=["1"], fixed_std_addr=[None])
    rows("code_violations", violation_id=[1, 1, 2, 3], bbl=["1", "1", "1", None], apartment=["1", "1", "apt 2 B", "1"],
         nov_issued_dt=[day] * 4, orig_cert_by_dt=[day] * 4)
    rows("tenant_complaints", complaint_id=[1], bbl=["2"], apartment=[None], rec_dt=["6/1/2016"])
    found = {(r.source, r.outcome): r.n_cases for r in audits.linkage_audit(t).collect()}
    assert len(found) == 12
    assert {o: n for (s, o), n in found.items() if s == "violations"} == {
        "no_bbl": 1, "no_unit": 1, "matched": 3, "near": 1, "other_unit": 1, "no_event": 1}
    assert {o: n for (s, o), n in found.items() if s == "complaints"} == {
        "no_bbl": 1, "no_unit": 1, "matched": 0, "near": 0, "other_unit": 1, "no_event": 5}
