"""Running the whole study, and the borough breakdown of case outcomes.

``full_study_run`` writes every stage as a Parquet table under one run folder
and points later stages at the written tables. Each stage is thus computed
once, its lineage is cut (a lost executor re-runs only the current stage), and
the outputs stay on shared storage for inspection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import shared_work_dir, write_and_reload
from . import extracts, linkage, reports, sheets
from .tables import StudyTables, study_query

# Borough digit of a building key: 1 Manhattan, 2 Bronx, 3 Brooklyn, 4 Queens, 5 Staten Island.
BOROUGHS = {"1": "Manhattan", "2": "Bronx", "3": "Brooklyn", "4": "Queens", "5": "Staten Island"}

# Stages whose written table replaces the lazy plan for the stages after them, in order.
STAGES: list[tuple[str, Callable[[StudyTables], DataFrame]]] = [
    ("extract_violations", extracts.extract_violations),
    ("extract_complaints", extracts.extract_complaints),
    ("prepare_cases", linkage.prepare_cases),
    ("case_violation_detail", linkage.case_violation_detail),
    ("case_complaint_detail", linkage.case_complaint_detail),
    ("located_violation_case_stats", linkage.located_violation_case_stats),
    ("located_complaint_case_stats", linkage.located_complaint_case_stats),
    ("sample_violation_case_stats", linkage.sample_violation_case_stats),
    ("sample_complaint_case_stats", linkage.sample_complaint_case_stats),
    ("serious_open_at_filing", linkage.serious_open_at_filing),
    ("violation_burden", linkage.violation_burden),
    ("violation_stats", linkage.violation_stats),
    ("violation_match_coverage", linkage.violation_match_coverage),
    ("case_complaint_counts", linkage.case_complaint_counts),
    ("complaint_stats", linkage.complaint_stats),
    ("complaint_match_coverage", linkage.complaint_match_coverage),
    ("sample_violation_detail", linkage.sample_violation_detail),
    ("sample_violation_counts", linkage.sample_violation_counts),
    ("sample_violation_stats", linkage.sample_violation_stats),
    ("sample_complaint_detail", linkage.sample_complaint_detail),
    ("sample_complaint_counts", linkage.sample_complaint_counts),
    ("sample_complaint_stats", linkage.sample_complaint_stats),
    ("coded_case_summary", sheets.coded_case_summary),
    ("clean_general_sample", sheets.clean_general_sample),
    ("assemble_violation_sample", sheets.assemble_violation_sample),
    ("clean_violation_sample", sheets.clean_violation_sample),
    ("sample_cases", linkage.sample_cases),
    ("sample_violation_cases", linkage.sample_violation_cases),
    ("frequencies", reports.all_frequencies),
]

# Memo keys under which later stages look up the written tables.
_MEMO_KEYS = {
    "extract_violations": f"extract_violations:{extracts.NOTICE_WINDOW}:{extracts.CERTIFY_WINDOW}",
    "extract_complaints": f"extract_complaints:{extracts.RECEIVED_WINDOW}",
    "prepare_cases": "prepare_cases:APT",
    "located_violation_case_stats": "located_violation_stats",
    "located_complaint_case_stats": "located_complaint_stats",
    "sample_violation_case_stats": "sample_violation_case_stats",
    "sample_complaint_case_stats": "sample_complaint_case_stats",
    "coded_case_summary": "coded_case_summary",
    "clean_general_sample": "clean_general_sample",
    "assemble_violation_sample": "assemble_violation_sample",
    "clean_violation_sample": "clean_violation_sample",
    "frequencies": "frequencies",
}

REPORTS: list[tuple[str, Callable[[StudyTables], DataFrame]]] = [
    (name, getattr(reports, name)) for name in (
        "abatement_rate", "abatement_rate_formatted", "abatement_amount",
        "representation_if_abated", "repairs_in_answer_rate", "service_defense_rate",
        "repairs_in_stip_rate", "repairs_by_public_housing", "repairs_by_representation",
        "violation_shares", "answer_and_stip", "stip_and_violation", "all_condition_signals",
        "any_condition_signal", "repeat_repairs", "complaints_if_repairs",
        "inspection_if_unreported", "abatement_by_cohort", "judgment_by_cohort",
        "days_to_pay_by_cohort", "days_to_stip_by_cohort", "judgment_contingency",
        "days_to_pay_tests", "days_to_stip_tests", "abatement_exact_tests",
        "vs_rent_regulation", "vs_repairs_in_answer", "vs_repairs_in_stip",
        "vs_abatement_rate", "vs_abatement_amount", "vs_record_in_file",
        "vs_inspection_ordered", "vs_judgment_rate", "vs_days_to_pay", "vs_days_to_stip",
        "vs_judgment_test", "vs_days_to_pay_tests", "vs_days_to_stip_test",
        "vs_violations_per_case", "vs_abatement_by_representation", "burden_histogram",
        "sample_burden_histogram",
    )
]

RUN_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("output", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def keep_stage(t: StudyTables, name: str, rows: DataFrame, path: str) -> DataFrame:
    """Write a stage as a table; the stages after it read the written one."""
    written = write_and_reload(rows, path)
    if name in _MEMO_KEYS:
        t.override(_MEMO_KEYS[name], written)
    return written


@study_query
def full_study_run(t: StudyTables, output: str | None = None) -> DataFrame:
    """Run every stage and report, writing each as a table under ``output``.

    ``output`` defaults to a fresh folder under the session's
    ``spark.checkpoint.dir``. Returns one row per written table: step number,
    name, path and row count (read from the written files).
    """
    spark = t.spark
    base = (output or shared_work_dir(spark, "study")).rstrip("/")
    rows = []
    for step, (name, fn) in enumerate([*STAGES, *REPORTS,
                                       ("borough_breakdown", borough_breakdown)], start=1):
        path = f"{base}/{name}"
        rows.append((step, name, path, keep_stage(t, name, fn(t), path).count()))
    return spark.createDataFrame(rows, RUN_SCHEMA)


@study_query
def borough_breakdown(t: StudyTables) -> DataFrame:
    """Case outcomes per borough (from the building key's first digit).

    Per borough: located case ids, those with a class B or C violation open at
    filing and with a complaint within a year of filing (counts and shares);
    coded general-sample cases, those whose settlement included repairs and
    those with an abatement.
    """
    ID = linkage.ID
    boro_name = F.create_map(*[F.lit(x) for kv in BOROUGHS.items() for x in kv])
    boro = F.coalesce(boro_name[F.substring(F.col("bbl"), 1, 1)], F.lit("unknown"))
    located = linkage.prepare_cases(t).groupBy(ID).agg(F.min("bbl").alias("bbl"))
    serious = linkage.serious_open_at_filing(t).select(ID, F.lit(True).alias("serious"))
    per_id_comp = linkage.located_complaint_case_stats(t).select(ID, (F.col("kept") > 0).alias("comp"))
    cases = (
        located.join(serious, ID, "left").join(per_id_comp, ID, "left")
        .select(boro.alias("borough"), F.coalesce("serious", F.lit(False)).alias("serious"),
                F.coalesce("comp", F.lit(False)).alias("comp"))
    )
    by_case = cases.groupBy("borough").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count(F.when(F.col("serious"), 1)).alias("n_serious_open"),
        F.avg(F.col("serious").cast("double")).alias("pct_serious_open"),
        F.count(F.when(F.col("comp"), 1)).alias("n_with_complaint"),
        F.avg(F.col("comp").cast("double")).alias("pct_with_complaint"),
    )
    case_bbl = linkage.corrected_cases(t).groupBy(ID).agg(F.min("bbl").alias("bbl"))
    coded = sheets.clean_general_sample(t).join(case_bbl, ID, "left")
    by_coded = coded.groupBy(boro.alias("borough")).agg(
        F.count(F.lit(1)).alias("n_coded"),
        F.count(F.when(F.col("repairs_in_stip") == "Yes", 1)).alias("n_repairs_in_stip"),
        F.count(F.when(F.col("abatement") == "Yes", 1)).alias("n_abatement"),
    )
    out = by_case.join(by_coded, "borough", "full")
    return out.select(
        "borough",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_cases", "n_serious_open")],
        "pct_serious_open",
        F.coalesce(F.col("n_with_complaint"), F.lit(0)).alias("n_with_complaint"),
        "pct_with_complaint",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c)
          for c in ("n_coded", "n_repairs_in_stip", "n_abatement")],
    )
