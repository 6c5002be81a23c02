"""Running totals of day-indexed deltas, read off at probe days.

Counting the events of a key that are "active" on a given day (open on the
filing date, received within a year of it, ...) is a range count. Written as a
join of probe days to events, a key with many events and many probe days forms
their product in one task. Here each event instead contributes a +w on the
first day its condition holds and a -w on the first day it no longer holds;
the deltas are summed per (key, day) with a map-side combine, so one key never
carries more rows than it has distinct days, however many events it holds. A
running total per key, ordered by day, then gives the active count (or a
weighted sum) on every day, and the probe rows pick it up in the same window
pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "__day"
PROBE = "__probe"
KEEP = "__keep"
# The lowest day number: a delta placed here counts at every probe day.
FIRST_DAY = -(2**31)

# Deltas are written as SQL expressions over the event columns: one projection
# carries many of them, so a plan is built with a few calls into the JVM rather
# than one per column operation.


def constant_delta(weights: dict[str, str]) -> str:
    """A delta struct that counts at every probe day (placed on ``FIRST_DAY``), for
    :func:`explode_deltas`. ``weights`` maps each delta column to a SQL expression."""
    fields = [f"'{DAY}', {FIRST_DAY}", f"'{KEEP}', true"]
    fields += [f"'{n}', CAST({w} AS BIGINT)" for n, w in weights.items()]
    return f"named_struct({', '.join(fields)})"


def day_span_deltas(
    start: str, end: str, weights: dict[str, str], when: str | None = None
) -> list[str]:
    """Delta structs for "active on every day d with start <= d <= end" (day numbers).

    ``start``, ``end``, ``when`` and the weights are SQL expressions over the
    event columns. Returns two struct expressions (one opening, one closing)
    for :func:`explode_deltas`; an empty span (or a false ``when``) is dropped.
    """
    keep = f"(({start}) <= ({end}))" + (f" AND ({when})" if when else "")

    def struct(day: str, sign: str) -> str:
        fields = [f"'{DAY}', {day}", f"'{KEEP}', {keep}"]
        fields += [f"'{n}', {sign}CAST({w} AS BIGINT)" for n, w in weights.items()]
        return f"named_struct({', '.join(fields)})"

    return [struct(f"({start})", ""), struct(f"({end}) + 1", "-")]


def explode_deltas(events: DataFrame, keys: Sequence[str], deltas: list[str]) -> DataFrame:
    """One row per (event, kept delta struct) with the key columns, the day and the deltas.

    All structs must have the same fields in the same order.
    """
    exploded = events.selectExpr(*keys, f"explode(array({', '.join(deltas)})) AS __d")
    return exploded.selectExpr(*keys, "__d.*").where(F.col(KEEP)).drop(KEEP)


def running_totals_at(
    deltas: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    probe_day: str,
) -> DataFrame:
    """For each probe row (keys, ``probe_day``), the sums of all deltas of its key up to that day.

    ``deltas`` has the key columns, ``__day`` and numeric delta columns; it is
    summed per (key, day) first (partial aggregation before the shuffle);
    columns missing from some delta rows (a union by name) count as 0. The
    probe rows ride in the same window, partitioned by key and ordered by day
    with a range frame, so deltas on the probe day itself are included. Probe
    rows keep their own columns; the sums are named as the delta columns and
    are 0 (not null) when nothing precedes.
    """
    values = [c for c in deltas.columns if c not in (*keys, DAY)]
    key_list = ", ".join(keys)
    per_day = deltas.groupBy(*keys, DAY).agg(
        *[F.expr(f"coalesce(sum({v}), 0L) AS {v}") for v in values]
    )
    probe_cols = [c for c in probes.columns if c not in keys and c != probe_day]
    p = probes.selectExpr(
        *keys, f"{probe_day} AS {DAY}", f"true AS {PROBE}", *[f"0L AS {v}" for v in values],
        *probe_cols,
    )
    d = per_day.selectExpr(
        *keys, DAY, f"false AS {PROBE}", *values,
        *[f"CAST(NULL AS {probes.schema[c].dataType.simpleString()}) AS {c}" for c in probe_cols],
    )
    frame = (
        f"OVER (PARTITION BY {key_list} ORDER BY {DAY} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    summed = p.unionByName(d).selectExpr(
        *keys, DAY, PROBE, *probe_cols, *[f"sum({v}) {frame} AS {v}" for v in values]
    )
    return summed.where(F.col(PROBE)).selectExpr(
        *keys, f"{DAY} AS {probe_day}", *probe_cols, *values
    )
