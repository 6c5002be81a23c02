"""One unit holding a third of all violations, and many null keys: results and plan."""

from __future__ import annotations

import datetime as dt
import io
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from docketlink.operators.link import unit_match_join
from docketlink.plans import linkage
from docketlink.plans.tables import StudyTables
from docketlink.sources.tables import SCHEMAS

D = dt.date


@pytest.fixture()
def hot_tables(spark, scratch_dir):
    """Made-up tables: 60 ordinary units with 2 violations each, one hot unit with 60."""
    cases, viols = [], []
    vid = 0
    for u in range(60):
        bbl = f"10000{u:05d}"
        cases.append((f"LT-{u:04d}", bbl, f"{u} TEST ST APT 1A", "x", "K", "R", "A", "c",
                      "2016-06-15", None))
        for j in range(2):
            vid += 1
            viols.append((vid, bbl, "1A", "B" if j else "C", D(2016, 5, 1), D(2016, 7, 1)))
    hot = "3000000001"
    for c in range(3):  # three case rows, two of them copies, in the hot unit
        cases.append((f"LT-HOT-{min(c, 1)}", hot, "1 BIG ST APT 7", "x", "K", "R", "A", "c",
                      "2016-06-15", None))
    for j in range(60):
        vid += 1
        viols.append((vid, hot, "7", "B", D(2016, 1, 1) + dt.timedelta(days=j),
                      D(2016, 12, 1)))
    for j in range(40):  # building-wide violations: null unit, never matched
        vid += 1
        viols.append((vid, hot, None, "C", D(2016, 1, 1), D(2016, 12, 1)))
    root = scratch_dir
    spark.createDataFrame(cases, SCHEMAS["court_cases"]).write.parquet(f"{root}/court_cases.parquet")
    spark.createDataFrame([], SCHEMAS["case_fixes"]).write.parquet(f"{root}/case_fixes.parquet")
    spark.createDataFrame(
        [(*v, "OPEN", "desc", dt.datetime(2017, 1, 1)) for v in viols], SCHEMAS["code_violations"]
    ).repartition(8).write.parquet(f"{root}/code_violations.parquet")
    return StudyTables(spark, root)


def test_hot_unit_counts(hot_tables):
    per_case = {r[0]: (r.n_b_viols, r.n_c_viols) for r in
                linkage.serious_open_at_filing(hot_tables).collect()}
    # 60 B violations in the hot unit; all but those issued on or after the filing day are open
    open_hot = sum(1 for j in range(60) if D(2016, 1, 1) + dt.timedelta(days=j) < D(2016, 6, 15))
    assert per_case["LT-HOT-0"] == (open_hot, 0)
    assert per_case["LT-HOT-1"] == (2 * open_hot, 0)
    assert per_case["LT-0000"] == (1, 1)
    detail = linkage.case_violation_detail(hot_tables)
    assert detail.where("formattedindexnumber like 'LT-HOT%'").count() == 3 * 60


def test_adaptive_execution_splits_the_hot_partition(spark, hot_tables):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = linkage.case_violation_detail(hot_tables)
        rows = len(df.collect())
        buf = io.StringIO()
        with redirect_stdout(buf):
            df.explain()
        plan = buf.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows == 60 * 2 + 3 * 60
    assert "isFinalPlan=true" in plan
    assert "isSkew=true" in plan or "skew=true" in plan


def _unit_rows(spark, n_cases: int, n_events: int):
    """Made-up cases and events of one crowded unit, half of them copies, and of 50 small ones."""
    cases = spark.range(n_cases).selectExpr("'1' AS bbl", "'1A' AS unit", "id div 2 AS case_id")
    events = spark.range(n_events).selectExpr("'1' AS building", "'1A' AS apartment", "if(id % 2 = 0, 0, id) AS event_id")
    few = spark.range(50).selectExpr("cast(id + 2 AS string) AS bbl", "'1A' AS unit", "id AS case_id")
    odd = spark.createDataFrame([(None, "1A", 1), ("1", None, 2)], "bbl string, unit string, case_id long")
    return cases.union(few).union(odd), events.union(few).union(odd)


def test_tasks_share_a_crowded_unit_with_default_settings(spark):
    cases, events = _unit_rows(spark, 3_000, 4_000)
    keys = (["bbl", "unit"], ["building", "apartment"])
    pairs = unit_match_join(cases, events, *keys, pairs_per_task=500_000)
    per_task = [r[1] for r in pairs.where("bbl = '1'").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 12_000_000 and len(per_task) >= 12 and max(per_task) <= 3_000_000


def test_sliced_pairs_equal_a_plain_join(spark):
    cases, events = _unit_rows(spark, 60, 90)
    keys = (["bbl", "unit"], ["building", "apartment"])
    condition = F.col("case_id") <= F.col("event_id")
    plain = unit_match_join(cases, events, *keys, condition)
    for limit in (10, 700, 5_399):
        sliced = unit_match_join(cases, events, *keys, condition, pairs_per_task=limit)
        assert sliced.columns == ["bbl", "unit", "case_id", "event_id"]
        assert Counter(sliced.collect()) == Counter(plain.collect())
