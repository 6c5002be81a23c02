"""Violation and complaint counts per case that follow the rows as they arrive.

Rows arrive by calendar month, often late, and a later version of a violation replaces
the one before. Each version counts from the month in which it is the latest one until
the month of its successor, so an arriving row only adds or takes away one for the cases
of its unit. The counts after each month are one partition of a table; the next run
goes on from the last one and reads only what arrived since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.link import band_condition, unit_match_join
from ..sources.sinks import shared_work_dir, write_and_reload, write_table
from .extracts import CERTIFY_WINDOW, NOTICE_WINDOW, _between, extract_complaints
from .linkage import ID, _with_filing_date, prepare_cases
from .tables import StudyTables, study_query

COUNTS = ("n_violations", "n_complaints")
CHANGES = f"{ID} string, violations_change long, complaints_change long, load_month string"
SNAPSHOT = f"{ID} string, n_violations long, n_complaints long, load_month string, violations_change long, complaints_change long, as_of string"


def _load_month() -> Column:
    """The UTC month in which a row arrived, such as ``2016-03``."""
    day = F.floor(F.unix_micros("loaded_at") / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM").alias("load_month")


def _arrived(rows: DataFrame, key: str, since: str | None) -> DataFrame:
    """``rows`` with their load month; after a first run, only those whose ``key`` has a new row."""
    dated = rows.withColumn("load_month", _load_month())
    if since is None:
        return dated
    new = dated.where(F.col("load_month") > since).select(F.col(key).alias("new_key")).distinct()
    return dated.join(new, F.col(key) == F.col("new_key"), "left_semi")


def count_changes(t: StudyTables, since: str | None = None) -> DataFrame:
    """Case id, load month and by how much each count changes with the rows of that month.

    Counted are violations of class B or C open at filing in the latest version, and
    complaints within a year of filing, each once per case. With ``since``, only later months.

    Each match reads both of its sides twice, to count the units and to join them, so
    cases and events are written first.
    """
    work = shared_work_dir(t.spark, "count-inputs")
    cases = _with_filing_date(prepare_cases(t)).where("file_date is not null").select(ID, "bbl", "std_apt", "file_date").distinct()
    cases = write_and_reload(cases, f"{work}/cases")
    units = ["bbl", "std_apt"], ["bbl", "apartment"]

    seen = _arrived(t.table("code_violations"), "violation_id", since)
    version = F.struct("loaded_at", "bbl", "apartment", "violation_class", "nov_issued_dt", "orig_cert_by_dt")
    versions = seen.groupBy("violation_id", "load_month").agg(F.max(version).alias("last"))
    replaced = F.lead("load_month").over(Window.partitionBy("violation_id").orderBy("load_month"))
    counting = versions.withColumn("replaced", replaced).select("violation_id", "load_month", "replaced", "last.*").drop("loaded_at")
    counting = counting.where(F.col("violation_class").isin("B", "C") & _between("nov_issued_dt", NOTICE_WINDOW) & _between("orig_cert_by_dt", CERTIFY_WINDOW))
    counting = write_and_reload(counting, f"{work}/violations")
    open_then = (F.col("nov_issued_dt") < F.col("file_date")) & (F.col("orig_cert_by_dt") > F.col("file_date"))
    violations = unit_match_join(cases, counting, *units, open_then).select(ID, "violation_id", "load_month", "replaced").distinct()
    steps = F.inline(F.array(F.struct("load_month", F.lit(1).alias("v")), F.struct(F.col("replaced").alias("load_month"), F.lit(-1).alias("v"))))
    violations = violations.select(ID, steps).withColumn("c", F.lit(0))

    received = _arrived(extract_complaints(t), "complaint_id", since).select("complaint_id", "bbl", "apartment", "rec_dt", "load_month").distinct()
    received = write_and_reload(received, f"{work}/complaints")
    complaints = unit_match_join(cases, received, *units, band_condition(F.col("file_date"), F.col("rec_dt")))
    complaints = complaints.groupBy(ID, "complaint_id").agg(F.min("load_month").alias("load_month")).select(ID, "load_month", F.lit(0).alias("v"), F.lit(1).alias("c"))

    changes = violations.union(complaints).where(F.col("load_month") > (since or ""))
    summed = changes.groupBy(ID, "load_month").agg(F.sum("v").alias("violations_change"), F.sum("c").alias("complaints_change"))
    return summed.where("violations_change != 0 or complaints_change != 0")


def _snapshots(t: StudyTables, folder: str) -> DataFrame | None:
    try:
        return t.spark.read.schema(SNAPSHOT).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def update_case_counts(t: StudyTables, folder: str) -> DataFrame | None:
    """Bring the table of counts in ``folder`` up to date, month by month, and return it.

    Partition ``as_of`` holds the counts after that month, with the month of their last
    change and its size. Cases whose counts were always 0 are left out. Null before any count.
    """
    table = _snapshots(t, folder)
    since = table.agg(F.max("as_of")).first()[0] if table is not None else None
    by_month = shared_work_dir(t.spark, "count-changes")
    write_table(count_changes(t, since), by_month, ["load_month"])
    changes = t.spark.read.schema(CHANGES).parquet(by_month)
    months = [r[0] for r in changes.select("load_month").distinct().orderBy("load_month").collect()]
    for month in months:
        now = changes.where(F.col("load_month") == month)
        if since is None:
            old = t.spark.createDataFrame([], SNAPSHOT)
        else:
            old = t.spark.read.schema(SNAPSHOT.rsplit(",", 1)[0]).parquet(f"{folder}/as_of={since}")
        both = old.alias("old").join(now.alias("now"), ID, "full")
        total = lambda n, change: (F.coalesce(f"old.{n}", F.lit(0)) + F.coalesce(f"now.{change}", F.lit(0))).alias(n)
        latest = lambda c: F.when(F.col("now.load_month").isNotNull(), F.col(f"now.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
        counts = both.select(
            ID, total("n_violations", "violations_change"), total("n_complaints", "complaints_change"),
            *map(latest, ("load_month", "violations_change", "complaints_change")),
        )
        counts.write.mode("overwrite").parquet(f"{folder}/as_of={month}")
        since = month
    return _snapshots(t, folder)


@study_query
def case_count_changes(t: StudyTables, folder: str | None = None) -> DataFrame:
    """One row per case id and month after which one of its counts differs: the counts and their changes.

    ``folder`` keeps the table of counts between runs; without it, all months are counted anew.
    """
    table = update_case_counts(t, (folder or shared_work_dir(t.spark, "case-counts")).rstrip("/"))
    if table is None:
        table = t.spark.createDataFrame([], SNAPSHOT)
    return table.where("as_of = load_month").select(ID, "load_month", *COUNTS, "violations_change", "complaints_change")
