"""Projection, filter and cleaning operators (DataFrame in, DataFrame out).

Each is one ``select``/``where``/``withColumns`` so Catalyst can prune columns
and push filters into the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import is_in
from ..functions.text import nullify_tokens, trim_text


def select_columns(df: DataFrame, keep: Iterable[str] = (), drop: Iterable[str] = ()) -> DataFrame:
    """Keep the named columns that exist (in the given order), then drop others by name."""
    named = list(keep)
    out = df.select([c for c in named if c in df.columns]) if named else df
    return out.drop(*[c for c in drop if c in out.columns])


def drop_by_pattern(df: DataFrame, prefix: str | None = None, regex: str | None = None) -> DataFrame:
    """Drop columns whose name starts with ``prefix`` or matches ``regex`` (unanchored, any case)."""
    pat = re.compile(regex, re.IGNORECASE) if regex else None
    gone = [
        c for c in df.columns
        if (prefix is not None and c.startswith(prefix)) or (pat is not None and pat.search(c))
    ]
    return df.drop(*gone)


def rename_columns(df: DataFrame, mapping: Mapping[str | int, str]) -> DataFrame:
    """Rename by name, or by 1-based position when the key is an integer."""
    names = list(df.columns)
    for old, new in mapping.items():
        idx = old - 1 if isinstance(old, int) else names.index(old)
        names[idx] = new
    return df.toDF(*names)


def snake_case(name: str) -> str:
    """Lower snake case: runs of other characters become one underscore."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    return s or "x"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Make headers lower snake case and unique (repeats get ``_2``, ``_3``...)."""
    names = [snake_case(c) for c in df.columns]
    taken = set(names)
    out: list[str] = []
    for name in names:
        free = name
        number = 2
        while free in out or (free != name and free in taken):
            free, number = f"{name}_{number}", number + 1
        out.append(free)
    return df.toDF(*out)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column], only: bool = False) -> DataFrame:
    """Add or replace columns in order (later ones see earlier ones); ``only`` keeps just them."""
    out = df
    for name, e in exprs.items():
        out = out.withColumn(name, e)
    return out.select(*exprs.keys()) if only else out


def filter_cohort(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows where every predicate is true; a null result drops the row."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.where(cond)


def filter_date_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive date window; null dates are dropped."""
    return df.where(F.col(col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def filter_membership(df: DataFrame, col: str, values, negate: bool = False) -> DataFrame:
    """Keep members (or, negated, non-members, which include nulls)."""
    m = is_in(col, values)
    return df.where(~m if negate else m)


def drop_nulls(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``subset`` (or in any column)."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a constant."""
    return df.fillna(dict(values))


def sentinels_to_null(df: DataFrame, columns: Iterable[str], tokens) -> DataFrame:
    """Null exact status words in the chosen columns."""
    return df.withColumns({c: nullify_tokens(F.col(c), tokens) for c in columns})


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str | None]) -> DataFrame:
    """Replace exact values in one column; other values pass through unchanged."""
    c = F.col(column)
    e = None
    for old, new in mapping.items():
        e = (F.when(c == old, F.lit(new)) if e is None else e.when(c == old, F.lit(new)))
    return df if e is None else df.withColumn(column, e.otherwise(c))


def trim_text_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim surrounding white space of string columns (all of them by default)."""
    cols = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"
    }
    return df.select(*[trim_text(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def nullify_text_tokens(df: DataFrame, tokens, columns: Iterable[str] | None = None) -> DataFrame:
    """Null exact tokens in string columns (all of them by default)."""
    cols = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"
    }
    return df.select(
        *[nullify_tokens(F.col(c), tokens).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
