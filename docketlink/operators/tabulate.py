"""Frequency tables, cohort tags and row stacking.

Values are counted once, with the input scanned once however many groups or tables
there are. Totals and percentages come from the counted rows only (a handful per group).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.formatting import format_percent


def _with_totals(counted: DataFrame, keys: Sequence[str], every: DataFrame | None = None) -> DataFrame:
    """Levels of each table with a total row; ``all_n`` and ``known_n`` hold the table's row counts.

    ``counted`` has one row per level: the keys, value and n. Tables named in ``every``
    have a total even without rows.
    """
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    level = F.struct("value", F.lit(False).alias("is_total"), "n", known.alias("known"))
    total = F.struct(F.lit(None).cast("string").alias("value"), F.lit(True).alias("is_total"), "n", known.alias("known"))
    rows = counted.select(*keys, F.inline(F.array(level, total)))
    if every is not None:
        nothing = F.lit(0).cast("long")
        rows = rows.union(every.select(*keys, F.lit(None).cast("string"), F.lit(True), nothing, nothing))
    summed = rows.groupBy(*keys, "value", "is_total").agg(F.sum("n").alias("n"), F.sum("known").alias("known"))
    w = Window.partitionBy(*keys)
    of_total = lambda c: F.max(F.when(F.col("is_total"), F.col(c))).over(w)
    return summed.select(*keys, "value", "is_total", "n", of_total("n").alias("all_n"), of_total("known").alias("known_n"))


def _counted(df: DataFrame, value: Column | str, groups: Sequence[str]) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    counted = df.select(*groups, v.cast("string").alias("value")).groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n"))
    return _with_totals(counted, groups, None if groups else df.sparkSession.range(1))


def _shares() -> tuple[Column, Column]:
    """percent and valid_percent of a row of :func:`_with_totals`."""
    known = F.when(F.col("known_n") > 0, F.col("known_n"))
    valid = F.when(F.col("is_total"), known / known).when(F.col("value").isNotNull(), F.col("n") / known)
    return F.try_divide("n", "all_n").alias("percent"), valid.alias("valid_percent")


def frequency_table(
    df: DataFrame,
    value: Column | str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Levels of ``value`` with counts and shares, plus one total row per group.

    Output columns: the group columns, ``value`` (text; null for the null level
    and for the total), ``is_total``, ``n``, ``percent`` (n over the group's
    rows) and ``valid_percent`` (n over the group's rows with a known value;
    null on the null level; 1 on the total, or null when nothing is known).
    Matching is exact and case-sensitive. Groups with no rows produce nothing;
    without groups, an empty table has a total of 0.
    """
    return _counted(df, value, groups).select(*groups, "value", "is_total", "n", *_shares())


def frequency_table_formatted(
    df: DataFrame, value: Column | str, groups: Sequence[str] = (), digits: int = 2
) -> DataFrame:
    """As :func:`frequency_table`, with shares formatted as report text (``90.63%``).

    Shares are recomputed from the integer counts in decimal arithmetic and
    rounded half up; an unknown share is shown as ``-``.
    """
    known = F.when(F.col("known_n") > 0, F.col("known_n"))
    valid_n = F.when(F.col("is_total"), known).when(F.col("value").isNotNull(), F.col("n"))
    return _counted(df, value, groups).select(
        *groups, "value", "is_total", "n",
        format_percent(F.col("n"), F.col("all_n"), digits).alias("percent"),
        format_percent(valid_n, known, digits).alias("valid_percent"),
    )


class Frequency(NamedTuple):
    """One frequency table: levels of ``value`` among the rows where ``where`` is true.

    With ``cohorts``, a table for each of them, labelled in column ``group``; a row may
    belong to several. ``listed`` cohorts have a total row even if nothing belongs to them.
    """

    value: Column | str
    where: Column | None = None
    group: str | None = None
    cohorts: Mapping[str, Column] | None = None
    listed: bool = True


def frequency_tables(df: DataFrame, tables: Mapping[str, Frequency]) -> DataFrame:
    """Several frequency tables from one pass over ``df``: name, cohort and the columns of a table.

    Each row gives one entry per table and cohort that it belongs to; the entries of all
    tables are counted together.
    """
    entries, every = [], []
    for name, table in tables.items():
        value = F.col(table.value) if isinstance(table.value, str) else table.value
        for cohort, member in (table.cohorts or {None: F.lit(True)}).items():
            belongs = member if table.where is None else table.where & member
            labels = F.lit(name).alias("name"), F.lit(cohort).cast("string").alias("cohort")
            entries.append(F.when(belongs, F.struct(*labels, value.cast("string").alias("value"))))
            if table.listed:
                every.append(F.struct(*labels))
    counted = df.select(F.inline(F.filter(F.array(*entries), lambda x: x.isNotNull()))).groupBy("name", "cohort", "value").agg(F.count(F.lit(1)).alias("n"))
    keys = ["name", "cohort"]
    listed = df.sparkSession.range(1).select(F.inline(F.array(*every))) if every else None
    return _with_totals(counted, keys, listed).select(*keys, "value", "is_total", "n", *_shares())


def cohort_tags(df: DataFrame, cohorts: Mapping[str, Column], name: str = "cohort") -> DataFrame:
    """One row per (input row, cohort it belongs to); a row may join several cohorts.

    Overlapping cohorts are evaluated in a single pass: each row carries an
    array of the cohort names whose predicate is true, which is exploded.
    A null predicate means "not a member".
    """
    tags = F.array(*[F.when(pred, F.lit(label)) for label, pred in cohorts.items()])
    return df.withColumn(name, F.explode(F.filter(tags, lambda x: x.isNotNull())))


def ordered_head(df: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows of a frequency table in its natural order: levels ascending,
    then the null level, then the total."""
    return df.orderBy(F.col("is_total").asc(), F.col("value").asc_nulls_last()).limit(n)


def stack_rows(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; missing columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
