"""Sinks: Parquet tables (replacing the previous run) and CSV files.

Writes are atomic per job through Spark's commit protocol, so a lost executor
only re-runs its tasks. Reading a written table back also cuts the lineage of
long plans.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query that runs inside as soon as it ends.

    Spark would keep them until its driver next collects garbage, so a run of many
    steps would fill the disks.
    """
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing the previous run."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table and return a DataFrame that reads it back."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def csv_sink(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write a headed CSV, replacing the previous run.

    Null is an empty field and empty text a quoted one; text keeps its blanks, quotes
    and line breaks, and times their microseconds and offset, so that
    :func:`docketlink.sources.csv.csv_table` reads back what was written. A row whose
    only column is null is lost, as CSV has no line for it. Files stay small, as each
    is read by one task.
    """
    options = {
        "header": True, "escape": '"', "nullValue": "", "emptyValue": '""', "maxRecordsPerFile": rows_per_file,
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").options(**options).csv(path)


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster's ``spark.checkpoint.dir`` names.

    Every executor can reach it; a machine-local temporary folder would not survive
    the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return base.rstrip("/")


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for this run under :func:`shared_root`."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
