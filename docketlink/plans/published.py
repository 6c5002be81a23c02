"""The study's extracts and sheets as catalog tables for other tools.

A table has two folders. Each run fills the one that is not in use and then points the
table there, in one step: readers see the last complete run, a run that fails changes
nothing for them, and no more than two runs take up space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlink.plans import extracts, sheets
from docketlink.sources.sinks import shared_root, write_and_reload


def _location(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write ``df``, make it the catalog table ``name`` and return what was written."""
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    slot = "b" if exists and _location(spark, name).endswith("/a") else "a"
    path = f"{shared_root(spark)}/published/{name}/{slot}"
    written = write_and_reload(df, path)
    if exists and spark.table(name).schema == written.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:  # new, or its columns changed
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return written


def extract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violations in the study windows, as table ``extract_violations``."""
    return publish(extracts.extract_violations(spark, root), "extract_violations")


def extract_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Complaints in the study window, as table ``extract_complaints``."""
    return publish(extracts.extract_complaints(spark, root), "extract_complaints")


def coded_case_summary(spark: SparkSession, root: str) -> DataFrame:
    """The coded sheet with its counts, as table ``coded_case_summary``."""
    return publish(sheets.coded_case_summary(spark, root), "coded_case_summary")


def clean_general_sample(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned general sample, as table ``clean_general_sample``."""
    return publish(sheets.clean_general_sample(spark, root), "clean_general_sample")


def clean_violation_sample(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned violation sample, as table ``clean_violation_sample``."""
    return publish(sheets.clean_violation_sample(spark, root), "clean_violation_sample")
