"""Record-linkage operators: patch keys, match events to cases, place them in time.

Plan shape, chosen for very large event tables with skewed buildings:

* The match is one inner equi-join on both keys (building and unit), so Spark
  hash-partitions both sides on the pair and never forms a building-wide
  product. A range condition (the complaint band) rides along as a residual
  of that equi-join. Null keys are filtered before the shuffle. Units whose
  cases and events make very many pairs are dealt into slices over several tasks.
* Unmatched cases are restored with a left-anti join against the *distinct*
  event keys (map-side partially aggregated), not with an outer join, so the
  pair join stays an inner join whose skewed partitions adaptive execution can
  split on either side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_DAYS = 365

#: Pairs of one unit that one task may write.
PAIRS_PER_TASK = 2_000_000
#: Units with more pairs than that which are listed, and tasks that share their pairs, at most.
MOST_LISTED = 10_000


def override_join(
    df: DataFrame,
    fixes: DataFrame,
    key: str,
    patches: dict[str, str],
) -> DataFrame:
    """Patch columns from a correction table; a non-null fix wins over the row's value.

    ``patches`` maps a column of ``df`` to the column of ``fixes`` that corrects
    it. The fixes table holds at most one row per key. Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    f = fixes.select(F.col(key).alias("__fix_key"), *[F.col(v) for v in patches.values()])
    joined = df.join(f, df[key] == f["__fix_key"], "left")
    out = [
        F.coalesce(F.col(patches[c]), df[c]).alias(c) if c in patches else df[c]
        for c in df.columns
    ]
    return joined.select(*out)


def unit_match_join(
    cases: DataFrame,
    events: DataFrame,
    case_keys: Sequence[str],
    event_keys: Sequence[str],
    condition: Column | None = None,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Inner equi-join of cases to events on all key pairs; null keys never match.

    ``condition`` adds a residual predicate over columns of both sides. Column
    names of the two sides must not overlap apart from the keys, which are
    taken from the case side.

    Both sides of each unit are counted first. Units with more than
    ``pairs_per_task`` pairs are joined apart, each in a grid of slices that
    separate tasks write, so the size of a unit's output decides how many tasks
    share it. Without such units this is one plain join.
    """
    ev = events.dropna(subset=list(event_keys))
    ev = ev.select(
        *[F.col(e).alias(f"__ev_{c}") for c, e in zip(case_keys, event_keys)],
        *[F.col(c) for c in ev.columns if c not in event_keys],
    )
    ev_keys = [f"__ev_{c}" for c in case_keys]
    units, tasks = _crowded_units(cases, ev, case_keys, ev_keys, pairs_per_task)

    def joined(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
        cond = reduce(and_, (left[c] == right[e] for c, e in zip([*case_keys, *more], [*ev_keys, *more])))
        pairs = left.join(right, cond if condition is None else cond & condition)
        return pairs.select(*(left[c] for c in cases.columns), *(right[c] for c in ev.columns if c not in ev_keys))

    if units is None:
        return joined(cases, ev)
    of = lambda side, keys: reduce(and_, (side[k] == units[f"__u_{c}"] for k, c in zip(keys, case_keys)))
    plain = joined(cases.join(units, of(cases, case_keys), "left_anti"), ev.join(units, of(ev, ev_keys), "left_anti"))
    left = _in_slices(cases.join(units, of(cases, case_keys)), cases.columns, "__case_slice", "__event_slice")
    right = _in_slices(ev.join(units, of(ev, ev_keys)), ev.columns, "__event_slice", "__case_slice")
    slices = ["__case_slice", "__event_slice"]
    return plain.union(joined(left.repartition(tasks, *case_keys, *slices), right.repartition(tasks, *ev_keys, *slices), *slices))


def _crowded_units(
    cases: DataFrame, events: DataFrame, case_keys: Sequence[str], event_keys: Sequence[str], pairs_per_task: int
) -> tuple[DataFrame | None, int]:
    """Units with more than ``pairs_per_task`` pairs, the slices of each side, and the tasks they need.

    Slices are chosen so that as few rows as possible have to be repeated. Up to
    ``MOST_LISTED`` units are listed and broadcast; a longer list stays a table.
    """
    c = cases.dropna(subset=list(case_keys)).groupBy(*[F.col(k).alias(f"__u_{k}") for k in case_keys]).agg(F.count(F.lit(1)).alias("__n_cases"))
    e = events.groupBy(*event_keys).agg(F.count(F.lit(1)).alias("__n_events"))
    both = c.join(e, reduce(and_, (c[f"__u_{k}"] == e[v] for k, v in zip(case_keys, event_keys))))
    parts = F.ceil(F.col("__n_cases") * F.col("__n_events") / F.lit(pairs_per_task))
    by_event = F.least(parts, F.ceil(F.sqrt(parts * F.col("__n_events") / F.col("__n_cases"))))
    units = (
        both.where(parts > 1)
        .withColumn("__event_slices", by_event)
        .withColumn("__case_slices", F.ceil(parts / F.col("__event_slices")))
        .select(*[f"__u_{k}" for k in case_keys], "__case_slices", "__event_slices")
    )
    listed = units.limit(MOST_LISTED + 1).collect()
    if not listed:
        return None, 0
    if len(listed) > MOST_LISTED:
        return units, MOST_LISTED
    tasks = sum(u["__case_slices"] * u["__event_slices"] for u in listed)
    return F.broadcast(cases.sparkSession.createDataFrame(listed, units.schema)), min(tasks, MOST_LISTED)


def _in_slices(rows: DataFrame, columns: Sequence[str], own: str, other: str) -> DataFrame:
    """Deal each unit's rows into its ``own`` slices and repeat them for each ``other`` slice.

    Equal rows are numbered, so that copies spread too and a repeated task deals
    every row as before.
    """
    counted = rows.groupBy(*columns, f"{own}s", f"{other}s").agg(F.count(F.lit(1)).alias("__copies"))
    numbered = counted.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    dealt = numbered.withColumn(own, F.pmod(F.xxhash64(*columns, "__copy"), F.col(f"{own}s")))
    return dealt.select(*columns, own, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other))


def restore_unmatched(pairs: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Union matched pairs with unmatched case rows, whose event columns are null."""
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def anti_match(
    cases: DataFrame,
    event_keys: DataFrame,
    case_keys: Sequence[str],
    key_cols: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Case rows with no event among ``event_keys`` (already distinct keys)."""
    cond = None
    for ck, ek in zip(case_keys, key_cols):
        term = cases[ck] == event_keys[ek]
        cond = term if cond is None else cond & term
    if condition is not None:
        cond = cond & condition
    return cases.join(event_keys, cond, "left_anti")


def interval_flags(f: Column, s: Column, e: Column, span: int = YEAR_DAYS) -> dict[str, Column]:
    """Place an interval event [s, e] relative to an anchor date f (strict bounds).

    cat1: open at f (s < f and e > f); cat2: ended in the span before f
    (s < f and f - span < e < f); cat3: began in the span after f
    (f < s < f + span and e > f); days_open: e - s. SQL three-valued logic.
    """
    return {
        "cat1": (s < f) & (e > f),
        "cat2": (s < f) & (e > F.date_sub(f, span)) & (e < f),
        "cat3": (s > f) & (s < F.date_add(f, span)) & (e > f),
        "days_open": F.datediff(e, s),
    }


def band_condition(f: Column, r: Column, span: int = YEAR_DAYS) -> Column:
    """A point event r lies within ``span`` days of f, bounds included."""
    return r.between(F.date_sub(f, span), F.date_add(f, span))


def band_flags(f: Column, r: Column, span: int = YEAR_DAYS) -> dict[str, Column]:
    """cat1: r in [f - span, f]; cat2: r in [f, f + span] (both true on day f)."""
    return {
        "cat1": r.between(F.date_sub(f, span), f),
        "cat2": r.between(f, F.date_add(f, span)),
    }


def enrich_join(base: DataFrame, key: str, *summaries: DataFrame) -> DataFrame:
    """Attach several per-key summaries to a base table with left joins."""
    out = base
    for s in summaries:
        out = out.join(s, on=key, how="left")
    return out
