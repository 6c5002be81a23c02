"""CSV sources: typed scans, all-text scans and scans with several null tokens.

Columns are found by their names in the header. Spark reads a file in parallel
splits unless ``multi_line`` is set, which line breaks inside quoted fields need; then
each file is one task. Hand-typed sheets need it. Exported tables do too, and are
written as many files for that reason (see :func:`docketlink.sources.sinks.csv_sink`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import nullify_tokens, trim_text

DEFAULT_NULL_TOKENS = ("", "NA")


def csv_scan_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV with declared column types.

    Fields are trimmed and the ``null_tokens`` become null before each column
    is cast to its declared type; a value that does not cast is null. Declare
    key columns as strings so that ``007`` stays ``007``.
    """
    raw = csv_scan_strings(spark, path, [f.name for f in schema.fields], multi_line)
    return raw.select(
        *[
            nullify_tokens(F.col(f.name), null_tokens).try_cast(f.dataType).alias(f.name)
            if not isinstance(f.dataType, T.StringType)
            else nullify_tokens(F.col(f.name), null_tokens).alias(f.name)
            for f in schema.fields
        ]
    )


def csv_scan_strings(
    spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a headed CSV with every column as trimmed text.

    With ``columns``, only these are read, in this order.
    """
    df = _exact_strings(spark, path, multi_line)
    return df.select(*[trim_text(F.col(c)).alias(c) for c in columns or df.columns])


def _exact_strings(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    unused = f"null-{uuid.uuid4()}"  # Spark nulls this text wherever it stands, and '' by default
    return spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').option("nullValue", unused).csv(path)


def csv_table(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export of a table: values as they were written, cast to ``schema``.

    An empty field is null, a quoted empty one is empty text.
    """
    df = _exact_strings(spark, path, multi_line)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan_null_tokens(
    spark: SparkSession,
    path: str,
    tokens: tuple[str, ...],
    columns: list[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headed CSV as trimmed text, nulling several exact tokens in every column."""
    df = csv_scan_strings(spark, path, columns, multi_line)
    return df.select(*[nullify_tokens(F.col(c), tokens).alias(c) for c in df.columns])
