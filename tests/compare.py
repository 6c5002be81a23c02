"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "court_cases", "case_fixes", "code_violations", "tenant_complaints", "coding_sheet",
    "violation_sheet", "stip_exclusions",
)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when columns and the multiset of rows agree (doubles to 9 significant digits)."""
    rel = con.sql(sql)
    cols_duck = [c.lower() for c in rel.columns]
    cols_spark = [c.lower() for c in spark_df.columns]
    if cols_duck != cols_spark:
        return False, f"columns differ: spark={cols_spark} duckdb={cols_duck}"
    a = normalise(tuple(r) for r in spark_df.collect())
    b = normalise(rel.fetchall())
    if a == b:
        return True, f"{sum(a.values())} rows"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (f"rows differ: spark={sum(a.values())} duckdb={sum(b.values())}; "
                   f"only spark {only_a}; only duckdb {only_b}")
