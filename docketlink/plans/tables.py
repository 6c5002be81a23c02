"""Lazy access to the study's source tables, shared by every plan.

``StudyTables`` reads each source table once per instance (with its declared
schema) and memoises derived DataFrames, so a plan that uses one stage twice
builds one logical subtree. Nothing is cached in memory or collected: each
DataFrame stays a lazy plan that Spark optimises as a whole.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table


class StudyTables:
    """Source tables under one folder (``{root}/{name}.parquet`` or ``.csv``) plus derived stages."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self._memo: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        key = f"table:{name}"
        if key not in self._memo:
            self._memo[key] = read_table(self.spark, self.root, name, self.file_format)
        return self._memo[key]

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the memoised stage ``name``, building it on first use."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def kept(self, name: str) -> DataFrame | None:
        """The table or stage ``name`` if it was built or given before."""
        return self._memo.get(name)

    def override(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for a table or stage (for example a written and reloaded stage)."""
        self._memo[name] = df


def study_query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a plan take either a ``StudyTables`` or ``(spark, root)``.

    The plan itself is written against ``StudyTables``; the wrapper is what a
    caller with only a session and a folder of tables uses.
    """

    @functools.wraps(fn)
    def wrapper(source, root: str | None = None, **params) -> DataFrame:
        if isinstance(source, StudyTables):
            return fn(source, **params)
        if root is None:
            raise TypeError(f"{fn.__name__} needs (spark, root) or a StudyTables")
        return fn(StudyTables(source, root), **params)

    return wrapper
