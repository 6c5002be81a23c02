"""The study as a job from CSV source files to CSV result files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ..sources.result_sets import replace_results
from ..sources.sinks import shared_root, shared_work_dir, write_and_reload
from . import extracts, linkage, sheets
from .study import keep_stage
from .tables import StudyTables, study_query

SOURCES = ("court_cases", "case_fixes", "code_violations", "tenant_complaints", "coding_sheet")

RESULTS: dict[str, Callable[[StudyTables], DataFrame]] = {
    "extract_violations": extracts.extract_violations,
    "extract_complaints": extracts.extract_complaints,
    "case_violation_detail": linkage.case_violation_detail,
    "serious_open_at_filing": linkage.serious_open_at_filing,
    "violation_stats": linkage.violation_stats,
    "case_complaint_detail": linkage.case_complaint_detail,
    "case_complaint_counts": linkage.case_complaint_counts,
    "complaint_stats": linkage.complaint_stats,
    "sample_violation_detail": linkage.sample_violation_detail,
    "sample_violation_counts": linkage.sample_violation_counts,
    "sample_violation_stats": linkage.sample_violation_stats,
    "sample_complaint_detail": linkage.sample_complaint_detail,
    "sample_complaint_counts": linkage.sample_complaint_counts,
    "sample_complaint_stats": linkage.sample_complaint_stats,
    "coded_case_summary": sheets.coded_case_summary,
}
#: Stages that several results are made from.
SHARED: dict[str, Callable[[StudyTables], DataFrame]] = {
    "extract_violations": extracts.extract_violations,
    "extract_complaints": extracts.extract_complaints,
    "prepare_cases": linkage.prepare_cases,
    "located_violation_case_stats": linkage.located_violation_case_stats,
    "located_complaint_case_stats": linkage.located_complaint_case_stats,
    "sample_violation_case_stats": linkage.sample_violation_case_stats,
    "sample_complaint_case_stats": linkage.sample_complaint_case_stats,
}


@study_query
def study_csv_run(t: StudyTables, output: str | None = None) -> DataFrame:
    """Write the study's fifteen result tables as CSV; one row per result with its counts.

    Give it ``StudyTables(spark, folder, "csv")`` to read ``court_cases.csv`` and the
    other sources. Each file is parsed once. The results replace those of the previous
    run together (see :mod:`..sources.result_sets`), in ``output`` or the folder
    ``study-results`` below ``spark.checkpoint.dir``.
    """
    work = shared_work_dir(t.spark, "csv-run")
    for name in SOURCES:
        t.override(f"table:{name}", write_and_reload(t.table(name), f"{work}/{name}"))
    for name, stage in SHARED.items():
        keep_stage(t, name, stage(t), f"{work}/{name}")
    folder = (output or f"{shared_root(t.spark)}/study-results").rstrip("/")
    return replace_results(t.spark, folder, {name: lambda fn=fn: fn(t) for name, fn in RESULTS.items()}, linkage.ID)
