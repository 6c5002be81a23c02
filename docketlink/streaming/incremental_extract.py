"""Incremental extracts with Structured Streaming.

Source rows keep arriving after the fact (a few per cent of violations and
complaints land months late). Instead of re-extracting the whole source on
every run, these jobs treat the source folder as a stream of Parquet files:
each run reads only files it has not seen, applies the same window filter as
the batch extract, and appends to the extract table. The checkpoint records
which files were committed, so a run that dies part-way (or loses executors)
resumes without duplicating or losing rows. ``availableNow`` processes what is
there and stops, so the job can be scheduled like a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import parse_date_mdy
from ..plans.extracts import (
    CERTIFY_WINDOW,
    COMPLAINT_COLUMNS,
    NOTICE_WINDOW,
    RECEIVED_WINDOW,
    VIOLATION_COLUMNS,
)
from ..sources.tables import CODE_VIOLATIONS, TENANT_COMPLAINTS


def _between(col: str, window: tuple[str, str]):
    return F.col(col).between(F.lit(window[0]).cast("date"), F.lit(window[1]).cast("date"))


def violation_stream(
    spark: SparkSession,
    source_dir: str,
    notice_window: tuple[str, str] = NOTICE_WINDOW,
    certify_window: tuple[str, str] = CERTIFY_WINDOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of windowed violations from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(CODE_VIOLATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    v = reader.parquet(source_dir)
    keep = _between("nov_issued_dt", notice_window) & _between("orig_cert_by_dt", certify_window)
    return v.where(keep).select(*VIOLATION_COLUMNS)


def complaint_stream(
    spark: SparkSession,
    source_dir: str,
    received_window: tuple[str, str] = RECEIVED_WINDOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of complaints received in the window, ``rec_dt`` parsed."""
    reader = spark.readStream.schema(TENANT_COMPLAINTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    c = reader.parquet(source_dir)
    c = c.withColumn("rec_dt", parse_date_mdy(F.col("rec_dt")))
    return c.where(_between("rec_dt", received_window)).select(*COMPLAINT_COLUMNS)


def append_to_table(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append every new row of ``stream`` to the Parquet table ``output`` and stop when caught up.

    ``checkpoint`` must be on storage shared by the cluster, one folder per
    output table; reusing it resumes where the last run stopped.
    """
    return (
        stream.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_incremental_extracts(
    spark: SparkSession,
    violation_source: str,
    complaint_source: str,
    output_dir: str,
    checkpoint_dir: str,
) -> None:
    """Bring both extract tables up to date with the files present now, then return."""
    out, ck = output_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    queries = [
        append_to_table(violation_stream(spark, violation_source),
                        f"{out}/violations", f"{ck}/violations"),
        append_to_table(complaint_stream(spark, complaint_source),
                        f"{out}/complaints", f"{ck}/complaints"),
    ]
    for q in queries:
        q.awaitTermination()
