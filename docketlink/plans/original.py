"""The summary figures as the study first published them, beside the corrected ones.

The first version of the study restored unmatched cases with a join that multiplied
repeated ones, swapped the labels of class B and C, counted violations of any date as
open, and let unknown buildings of sample cases match unknown buildings of events.
All of this follows from totals per unit and a weight per case row, so no pair of case
and event is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .extracts import extract_complaints, extract_violations
from .linkage import (
    ID, _complaint_case_stats, _complaint_summary, _ratio, _with_filing_date, complaint_profile, complaint_stats, prepare_cases,
    sample_case_rows, sample_complaint_stats, sample_violation_stats, violation_stats,
)
from .tables import StudyTables, study_query

#: Columns in which case rows had to agree to be taken for one another.
LOCATED_KEYS = (ID, "court", "propertytype", "classification", "causeofaction")
#: Stands for an unknown building where unknown ones match each other.
NO_BUILDING = "unknown building"

_PER_UNIT = {
    "any": "count(1)", "class": "count(violation_class)",
    **{k.lower(): f"count_if(violation_class = '{k}')" for k in "ABC"},
    "days": "coalesce(sum(datediff(orig_cert_by_dt, nov_issued_dt)), 0)", "n_days": "count(datediff(orig_cert_by_dt, nov_issued_dt))",
    "notice": "coalesce(sum(unix_date(nov_issued_dt)), 0)", "n_notice": "count(nov_issued_dt)",
}


def _any_building(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bbl", F.coalesce("bbl", F.lit(NO_BUILDING)))


def _violations_per_case(cases: DataFrame, violations: DataFrame, same: tuple[str, ...]) -> DataFrame:
    """Per case id, counts and sums over all its violations, where each of k rows that agree in ``same`` has those of all k."""
    units = violations.groupBy("bbl", F.col("apartment").alias("std_apt")).agg(*(F.expr(e).alias(f"v_{n}") for n, e in _PER_UNIT.items()))
    rows = cases.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy(*same))).join(units, ["bbl", "std_apt"], "left")
    filed = F.unix_date("file_date")
    rows = rows.withColumn("v_age", F.col("v_n_notice") * filed - F.col("v_notice")).withColumn("v_n_age", F.when(filed.isNotNull(), F.col("v_n_notice")))
    sums = [c for c in rows.columns if c.startswith("v_")]
    return rows.groupBy(ID).agg(*(F.coalesce(F.sum(F.col(c) * F.col("k")), F.lit(0)).alias(c[2:]) for c in sums))


def _violation_figures(matched: str) -> list[Column]:
    """The columns that both violation summaries share; class B is labelled C and the other way round."""
    n, having = F.count(F.lit(1)), {"a": "a", "b": "c", "c": "b"}
    return [
        n.alias("n_cases"),
        F.count_if(F.col("a") + F.col("b") + F.col("c") > 0).alias(matched),
        *(F.count_if(F.col(c) > 0).alias(f"n_with_{label}") for label, c in having.items()),
        *((F.count_if(F.col(c) > 0) / n).alias(f"pct_with_{label}") for label, c in having.items()),
        F.avg(_ratio(F.col("days"), F.col("n_days"))).alias("avg_days_open"),
        F.avg(_ratio(F.col("age"), F.col("n_age"))).alias("avg_days_open_upto_fd"),
    ]


def original_violation_stats(t: StudyTables) -> DataFrame:
    """One row with the columns of :func:`.linkage.violation_stats`, as first published."""
    s = _violations_per_case(_with_filing_date(prepare_cases(t)), extract_violations(t), LOCATED_KEYS)
    burden = lambda c: F.avg(F.when(F.col("class") > 0, c))
    return s.agg(
        *_violation_figures("n_cases_with_viol"),
        burden(F.col("a") + F.col("b") + F.col("c")).alias("avg_viol_per_caseviol"),
        burden(F.col("a")).alias("avg_a_viol"), burden(F.col("c")).alias("avg_b_viol"), burden(F.col("b")).alias("avg_c_viol"),
    )


def original_sample_violation_stats(t: StudyTables) -> DataFrame:
    """One row with the columns of :func:`.linkage.sample_violation_stats`, as first published."""
    s = _violations_per_case(_any_building(_with_filing_date(sample_case_rows(t))), _any_building(extract_violations(t)), (ID,))
    counted = lambda c: F.avg(F.when(F.col("b") + F.col("c") > 0, F.col(c)))
    return s.agg(*_violation_figures("n_with_viol"), counted("c").alias("avg_n_b_viol"), counted("b").alias("avg_n_c_viol"))


def original_sample_complaint_stats(t: StudyTables) -> DataFrame:
    """One row with the columns of :func:`.linkage.sample_complaint_stats`, as first published."""
    cases = _any_building(_with_filing_date(sample_case_rows(t)))
    return _complaint_summary(_complaint_case_stats(complaint_profile(cases, _any_building(extract_complaints(t)))))


def _long(one_row: DataFrame, source: str, value: str) -> DataFrame:
    cells = (F.struct(F.lit(c).alias("statistic"), F.col(c).cast("double").alias(value)) for c in one_row.columns)
    return one_row.select(F.lit(source).alias("source"), F.inline(F.array(*cells)))


@study_query
def original_study_figures(t: StudyTables) -> DataFrame:
    """Every summary figure of the study, corrected and as first published: source, statistic, corrected, original.

    Complaint figures of all located cases are the same in both: they count cases, which
    repeated pairs don't change.
    """
    found = _long(complaint_stats(t), "complaint_stats", "corrected").withColumn("original", F.col("corrected"))
    for query, original in (
        (violation_stats, original_violation_stats),
        (sample_violation_stats, original_sample_violation_stats),
        (sample_complaint_stats, original_sample_complaint_stats),
    ):
        both = _long(query(t), query.__name__, "corrected").join(_long(original(t), query.__name__, "original"), ["source", "statistic"])
        found = found.union(both)
    return found
