"""Checks and breakdowns of the linkage itself: versions, missed links, hot buildings, follow-ups.

Events and cases are reduced to distinct days or keys first, and matches are tested
with semi-joins, joins to unique keys, or a window over a unit's days. Only
``open_or_cleared_at_filing`` pairs each case with the violations open in its unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date_ymd
from ..functions.text import split_address
from ..operators.link import YEAR_DAYS, interval_flags, override_join
from .extracts import extract_complaints, extract_violations
from .linkage import ID, prepare_cases, sample_violation_case_stats
from .tables import StudyTables, study_query

SERIOUS = ("B", "C")
DAY_MICROS = 86_400_000_000


@study_query
def violation_latest_version(t: StudyTables) -> DataFrame:
    """Each violation once: its row with the latest ``loaded_at``, taken whole.

    Nulls of the latest version stay null; nothing is filled from earlier ones.
    """
    v = t.table("code_violations")
    rest = [c for c in v.columns if c not in ("violation_id", "loaded_at")]
    latest = v.groupBy("violation_id").agg(F.max(F.struct("loaded_at", *rest)).alias("row"))
    return latest.select("violation_id", *[F.col(f"row.{c}").alias(c) for c in (*rest, "loaded_at")])


@study_query
def sample_violation_open_counts(t: StudyTables) -> DataFrame:
    """Per sample case id, its class B and C violations open at filing; 0 without any.

    Repeated case and violation rows count each time. With an unknown filing
    date nothing counts as open.
    """
    return sample_violation_case_stats(t).select(
        ID, F.col("open_b").alias("n_b_viols"), F.col("open_c").alias("n_c_viols")
    )


def _dated_cases(t: StudyTables) -> DataFrame:
    return prepare_cases(t).withColumn("file_date", parse_date_ymd(F.col("file_date")))


def _serious(t: StudyTables) -> DataFrame:
    """Extracted class B and C violations with both keys, the keys renamed for a join to cases."""
    v = extract_violations(t).where(F.col("violation_class").isin(*SERIOUS))
    return v.where(F.col("bbl").isNotNull() & F.col("apartment").isNotNull()).select(
        "violation_id", F.col("bbl").alias("v_bbl"), F.col("apartment").alias("v_unit"),
        "nov_issued_dt", "orig_cert_by_dt",
    )


def _open_in_unit() -> Column:
    """A violation of the case's unit is open on its filing day."""
    is_open = interval_flags(F.col("file_date"), F.col("nov_issued_dt"), F.col("orig_cert_by_dt"))["cat1"]
    return (F.col("bbl") == F.col("v_bbl")) & (F.col("std_apt") == F.col("v_unit")) & is_open


@study_query
def building_hotspots(t: StudyTables, classification: str = "Non-Payment") -> DataFrame:
    """Buildings by how many of their cases had a class B or C violation open at filing.

    Cases and violations count once per building, whatever their repeated rows.
    Buildings without such a case stay, with zeros; ties share a rank.
    """
    cases = _dated_cases(t).where(F.col("classification") == classification)
    cases = cases.select(ID, "bbl", "std_apt", "file_date").distinct()
    serious = _serious(t)
    spans = serious.select("v_bbl", "v_unit", "nov_issued_dt", "orig_cert_by_dt").distinct()
    filings = cases.select("bbl", "std_apt", "file_date").distinct()

    all_cases = cases.groupBy("bbl").agg(F.countDistinct(ID).alias("n_cases"))
    open_cases = cases.join(spans, _open_in_unit(), "left_semi").groupBy("bbl").agg(F.countDistinct(ID).alias("n_open_cases"))
    open_violations = (
        serious.join(filings, _open_in_unit(), "left_semi")
        .groupBy(F.col("v_bbl").alias("bbl")).agg(F.countDistinct("violation_id").alias("n_open_violations"))
    )
    buildings = all_cases.join(open_cases, "bbl", "left").join(open_violations, "bbl", "left")
    buildings = buildings.fillna(0, ["n_open_cases", "n_open_violations"])

    # Ranks come from the few distinct counts, so buildings are never ordered in one place.
    above = Window.orderBy(F.col("n_open_cases").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = buildings.groupBy("n_open_cases").count().select(
        "n_open_cases", (F.coalesce(F.sum("count").over(above), F.lit(0)) + 1).alias("building_rank")
    )
    return buildings.join(ranks, "n_open_cases").select(
        "bbl", "n_cases", "n_open_cases", "n_open_violations",
        (F.col("n_open_cases") / F.col("n_cases")).alias("share_open"), "building_rank",
    )


@study_query
def open_or_cleared_at_filing(t: StudyTables) -> DataFrame:
    """Per case id, whether violations open by their dates were open on record at filing.

    The record is the violation's last version loaded before the filing day
    (UTC): closed, open, or unseen when there was none yet.
    """
    cases = _dated_cases(t).select(ID, "bbl", "std_apt", "file_date").distinct()
    found = cases.join(_serious(t).distinct(), _open_in_unit()).select(ID, "file_date", "violation_id").distinct()
    versions = t.table("code_violations").select(
        F.col("violation_id").alias("seen_id"), "loaded_at", "current_status"
    )
    before = F.unix_micros("loaded_at") < F.unix_date("file_date").cast("long") * DAY_MICROS
    records = (
        found.join(versions, (F.col("violation_id") == F.col("seen_id")) & before, "left")
        .groupBy(ID, "file_date", "violation_id")
        .agg(F.max(F.struct("loaded_at", "current_status")).alias("last"))
    )
    unseen = F.col("last.loaded_at").isNull()
    closed = ~unseen & F.col("last.current_status").eqNullSafe("VIOLATION CLOSED")
    return records.groupBy(ID).agg(
        F.count(F.lit(1)).alias("n_by_rule"),
        F.count_if(~unseen & ~closed).alias("n_open"),
        F.count_if(closed).alias("n_closed"),
        F.count_if(unseen).alias("n_unseen"),
    )


@study_query
def complaint_follow_up(t: StudyTables, span: int = YEAR_DAYS) -> DataFrame:
    """How often and how soon a complaint is followed by a violation notice in its apartment.

    Per complaint type and year received. The follow-up is the first notice of
    any class from the day of the complaint to ``span`` days later.
    """
    unit = ["bbl", "apartment"]
    complaints = (
        extract_complaints(t).dropDuplicates(["complaint_id"])
        .groupBy(*unit, F.col("rec_dt").alias("day"), "complaint_type").agg(F.count(F.lit(1)).alias("n"))
    )
    notices = (
        t.table("code_violations").where("bbl IS NOT NULL AND apartment IS NOT NULL AND nov_issued_dt IS NOT NULL")
        .select(*unit, F.col("nov_issued_dt").alias("day")).distinct()
        .withColumn("notice", F.col("day"))
    )
    days = complaints.unionByName(notices, allowMissingColumns=True).withColumn("at", F.unix_date("day"))
    from_day = Window.partitionBy(*unit).orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    wait = F.datediff(F.min("notice").over(from_day), F.col("day"))
    waits = days.withColumn("wait", wait).where("n IS NOT NULL")
    followed = F.coalesce(F.col("wait") <= span, F.lit(False))
    n_followed = F.sum(F.when(followed, F.col("n")).otherwise(0))
    return waits.groupBy("complaint_type", F.year("day").alias("rec_year")).agg(
        F.sum("n").alias("n_complaints"),
        n_followed.alias("n_followed"),
        (n_followed / F.sum("n")).alias("share_followed"),
        (F.sum(F.when(followed, F.col("n") * F.col("wait"))) / F.nullif(n_followed, F.lit(0))).alias("mean_days"),
    )


def _plain_unit(unit: str) -> Column:
    """The unit in capitals without white space and one leading ``APT``; null when nothing is left."""
    plain = F.regexp_replace(F.regexp_replace(F.upper(unit), r"\s", ""), "^APT", "")
    return F.nullif(plain, F.lit(""))


OUTCOMES = ("no_bbl", "no_unit", "matched", "near", "other_unit", "no_event")


@study_query
def linkage_audit(t: StudyTables, unit_marker: str = "APT") -> DataFrame:
    """Why case rows link to no violation or complaint, and how many links spelling costs.

    Each case row gets the first outcome that applies: no building key, no unit,
    matched, near (the unit is the same once case, blanks and a leading ``APT``
    are ignored), other_unit (the building has events elsewhere), no_event.
    """
    patched = override_join(
        t.table("court_cases"), t.table("case_fixes"), ID, {"bbl": "fixed_bbl", "std_addr": "fixed_std_addr"}
    )
    units = patched.select("bbl", split_address(F.col("std_addr"), unit_marker)[1].alias("unit"))
    units = units.groupBy("bbl", "unit").agg(F.count(F.lit(1)).alias("n")).withColumn("plain", _plain_unit("unit"))

    def outcomes(source: str, events: DataFrame) -> DataFrame:
        keys = events.where("bbl IS NOT NULL").select("bbl", F.col("apartment").alias("unit")).distinct()
        exact = keys.where("unit IS NOT NULL").withColumn("is_exact", F.lit(True))
        near = keys.select("bbl", _plain_unit("unit").alias("plain")).where("plain IS NOT NULL").distinct().withColumn("is_near", F.lit(True))
        building = keys.select("bbl").distinct().withColumn("is_known", F.lit(True))
        found = units.join(exact, ["bbl", "unit"], "left").join(near, ["bbl", "plain"], "left").join(building, "bbl", "left")
        outcome = (
            F.when(F.col("bbl").isNull(), "no_bbl").when(F.col("unit").isNull(), "no_unit")
            .when(F.col("is_exact"), "matched").when(F.col("is_near"), "near")
            .when(F.col("is_known"), "other_unit").otherwise("no_event")
        )
        return found.select(F.lit(source).alias("source"), outcome.alias("outcome"), "n")

    # A row of zero cases per outcome keeps all of them in the result.
    none = t.spark.createDataFrame([(s, o, 0) for s in ("violations", "complaints") for o in OUTCOMES], "source string, outcome string, n long")
    rows = outcomes("violations", extract_violations(t)).union(outcomes("complaints", extract_complaints(t))).union(none)
    counts = rows.groupBy("source", "outcome").agg(F.sum("n").alias("n_cases"))
    every = F.sum("n_cases").over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("n_cases") / F.nullif(every, F.lit(0)))
