"""The whole-study run writes every table, and written tables equal the lazy queries."""

from __future__ import annotations

from docketlink.plans import linkage, reports, study
from docketlink.plans.tables import StudyTables


def test_full_run_writes_every_stage(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    rows = {r.output: r for r in study.full_study_run(spark, root, output=scratch_dir).collect()}
    assert len(rows) == len(study.STAGES) + len(study.REPORTS) + 1
    fresh = StudyTables(spark, root)
    for name, fn in (("serious_open_at_filing", linkage.serious_open_at_filing),
                     ("case_complaint_counts", linkage.case_complaint_counts),
                     ("abatement_rate", reports.abatement_rate),
                     ("judgment_by_cohort", reports.judgment_by_cohort),
                     ("vs_repairs_in_stip", reports.vs_repairs_in_stip)):
        written = spark.read.parquet(rows[name].path)
        lazy = fn(fresh)
        assert rows[name].n_rows == lazy.count()
        assert written.exceptAll(lazy.select(*written.columns)).count() == 0


def test_borough_breakdown_adds_up(spark, data_dir):
    t = StudyTables(spark, f"{data_dir}/sf0.01")
    rows = study.borough_breakdown(t).collect()
    located = linkage.prepare_cases(t).select("formattedindexnumber").distinct().count()
    assert sum(r.n_cases for r in rows) == located
    assert all(0.0 <= (r.pct_serious_open or 0.0) <= 1.0 for r in rows)
