"""The first published figures against a plain version that forms every pair of case and event."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docketlink.functions.dates import parse_date_ymd
from docketlink.plans import extracts, linkage
from docketlink.plans.original import LOCATED_KEYS, original_study_figures
from docketlink.plans.tables import StudyTables

ID = linkage.ID


def _pairs(cases, events, same, known_building):
    """Every case row with the pairs of all rows that agree with it, or with nulls."""
    numbered = cases.withColumn("file_date", parse_date_ymd("file_date")).select(*same, "bbl", "std_apt", "file_date")
    building = F.col("bbl") == F.col("b") if known_building else F.col("bbl").eqNullSafe(F.col("b"))
    pairs = numbered.join(events.withColumnsRenamed({"bbl": "b"}), building & (F.col("std_apt") == F.col("apartment")))
    keys = cases.select(*(F.col(c).alias(f"of_{c}") for c in same))
    agree = F.lit(True)
    for c in same:
        agree = agree & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return keys.join(pairs, agree, "left").withColumn("case_id", F.col(f"of_{ID}")).toPandas()


def _violation_figures(pairs, sample):
    ids = pairs.groupby("case_id")
    n = ids.ngroups
    count = {k: ids.violation_class.apply(lambda c, k=k: (c == k).sum()) for k in "ABC"}
    days = (pairs.orig_cert_by_dt.astype("datetime64[ns]") - pairs.nov_issued_dt.astype("datetime64[ns]")).dt.days
    age = (pairs.file_date.astype("datetime64[ns]") - pairs.nov_issued_dt.astype("datetime64[ns]")).dt.days
    total = count["A"] + count["B"] + count["C"]
    label = {"a": count["A"], "b": count["C"], "c": count["B"]}
    out = {"n_cases": n, "n_with_viol" if sample else "n_cases_with_viol": (total > 0).sum()}
    out |= {f"n_with_{x}": (c > 0).sum() for x, c in label.items()} | {f"pct_with_{x}": (c > 0).sum() / n for x, c in label.items()}
    out |= {"avg_days_open": days.groupby(pairs.case_id).mean().mean(), "avg_days_open_upto_fd": age.groupby(pairs.case_id).mean().mean()}
    if sample:
        some = count["B"] + count["C"] > 0
        return out | {f"avg_n_{x}_viol": label[x][some].mean() for x in "bc"}
    some = ids.violation_class.count() > 0
    return out | {"avg_viol_per_caseviol": total[some].mean()} | {f"avg_{x}_viol": label[x][some].mean() for x in "abc"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_figures_equal_forming_all_pairs(spark, data_dir, folder):
    t = StudyTables(spark, f"{data_dir}/{folder}")
    found = {(r.source, r.statistic): r for r in original_study_figures(t).collect()}
    assert len(found) == 38
    violations = extracts.extract_violations(t).select("bbl", "apartment", "violation_class", "nov_issued_dt", "orig_cert_by_dt")
    located = _violation_figures(_pairs(linkage.prepare_cases(t), violations, LOCATED_KEYS, True), sample=False)
    sample = _violation_figures(_pairs(linkage.sample_case_rows(t), violations, (ID,), False), sample=True)
    for source, figures in (("violation_stats", located), ("sample_violation_stats", sample)):
        for name, value in figures.items():
            original = found[source, name].original
            assert original == pytest.approx(float(value), nan_ok=True) or (original is None and value != value), (source, name)
    for query in (linkage.violation_stats, linkage.complaint_stats, linkage.sample_violation_stats, linkage.sample_complaint_stats):
        for name, value in query(t).first().asDict().items():
            assert found[query.__name__, name].corrected == value

    complaints = extracts.extract_complaints(t).select("bbl", "apartment", "rec_dt")
    for source, cases, same, known in (("complaint_stats", linkage.prepare_cases(t), LOCATED_KEYS, True), ("sample_complaint_stats", linkage.sample_case_rows(t), (ID,), False)):
        pairs = _pairs(cases, complaints, same, known)
        wait = (pairs.rec_dt.astype("datetime64[ns]") - pairs.file_date.astype("datetime64[ns]")).dt.days
        ids = lambda rows, pairs=pairs: pairs.case_id[rows].nunique()
        assert found[source, "n_with_comp"].original == ids(wait.abs() <= 365)
        assert found[source, "n_comp_before_fd"].original == ids(wait.between(-365, 0))
        assert found[source, "n_comp_after_fd"].original == ids(wait.between(0, 365))
