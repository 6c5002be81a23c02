"""Every query with a DuckDB statement agrees with it, on the scaled and the odd tables."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_connection
from docketlink.plans import extracts, linkage, reports, sheets
from docketlink.plans.study_sql import STUDY_SQL
from docketlink.plans.tables import StudyTables

MODULES = (extracts, linkage, sheets, reports)


def _plan(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return StudyTables(spark, root), duckdb_connection(root)


@pytest.mark.parametrize("name", sorted(STUDY_SQL))
def test_query_matches_duckdb(tables, name):
    t, con = tables
    ok, msg = compare(_plan(name)(t), con, STUDY_SQL[name])
    assert ok, msg
