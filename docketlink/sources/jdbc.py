"""Partitioned JDBC source for extracting study tables from a relational database.

The scan is split into ``num_partitions`` range queries on a numeric column so
that executors read in parallel; simple comparison filters added afterwards
(for example date windows) are pushed into each range query's WHERE clause.
Credentials travel as JDBC options, never through prompts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table, in parallel ranges when a partition column is given.

    Bounds only decide the range split: rows outside them are still read by the
    first and last partitions.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower and upper bounds")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
