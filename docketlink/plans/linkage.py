"""Linking court cases to violations and complaints, and per-case roll-ups.

Two plan shapes serve two kinds of output:

* **Detail tables** (one row per case row x matching event, plus unmatched
  case rows) use an inner equi-join on (building, unit) and restore unmatched
  case rows with a left-anti join against the distinct event keys.
* **Per-case summaries** never build the detail. Events are cut to the
  cases' units with a semi-join, then each event becomes a few +/- deltas on
  the days its flags switch on and off (plus one constant delta for counts that
  do not depend on the date). The deltas are summed per (building, unit, day)
  with a map-side combine and a running total per unit is read off at each
  distinct filing day (see :mod:`..operators.sweep`). One very busy building
  or unit therefore costs at most one row per distinct day, never events times
  filing dates. The per-key results are joined back to the case rows and
  summed per case id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_ymd
from ..functions.text import split_address, trim_text
from ..operators.link import (
    anti_match,
    band_condition,
    band_flags,
    interval_flags,
    YEAR_DAYS,
    override_join,
    restore_unmatched,
    unit_match_join,
)
from ..operators.sampling import sample_exact_n
from ..operators.sweep import constant_delta, day_span_deltas, explode_deltas, running_totals_at
from .extracts import extract_complaints, extract_violations
from .tables import StudyTables, study_query

ID = "formattedindexnumber"
CASE_COLUMNS = [
    ID, "bbl", "std_addr", "std_apt", "propertyaddress", "court", "propertytype",
    "classification", "causeofaction", "file_date", "ans_date",
]
DETAIL_CASE_COLUMNS = [
    ID, "bbl", "std_addr", "std_apt", "court", "propertytype", "classification",
    "causeofaction", "file_date",
]
SAMPLE_CASE_COLUMNS = [ID, "bbl", "std_addr", "std_apt", "propertyaddress", "file_date"]
VIOLATION_DETAIL_COLUMNS = [
    "violation_id", "violation_class", "nov_issued_dt", "orig_cert_by_dt",
    "cat1", "cat2", "cat3", "days_open",
]
COMPLAINT_DETAIL_COLUMNS = ["complaint_id", "rec_dt", "cat1", "cat2"]
CLASSES = ("A", "B", "C")


# --------------------------------------------------------------------------- cases


def corrected_cases(t: StudyTables) -> DataFrame:
    """Court case rows with the building and address of the correction list, where it has one."""
    return override_join(
        t.table("court_cases"), t.table("case_fixes"), ID,
        {"bbl": "fixed_bbl", "std_addr": "fixed_std_addr"},
    )


@study_query
def prepare_cases(t: StudyTables, unit_marker: str = "APT") -> DataFrame:
    """Patched, located cases: corrections applied, address split into street and unit.

    A non-null ``fixed_bbl``/``fixed_std_addr`` of the case id replaces the
    case's own value. The address splits at the last ``unit_marker`` that has
    text after it (case-sensitive); rows that do not split or have no building
    key are dropped. Repeated case rows stay repeated.
    """

    def build() -> DataFrame:
        patched = corrected_cases(t)
        street, unit = split_address(F.col("std_addr"), unit_marker)
        out = patched.select(
            ID, "bbl", street.alias("std_addr"), unit.alias("std_apt"),
            *[c for c in CASE_COLUMNS[4:]],
        )
        return out.where(F.col("std_apt").isNotNull() & F.col("bbl").isNotNull())

    return t.stage(f"prepare_cases:{unit_marker}", build)


def sample_case_rows(t: StudyTables, unit_marker: str = "APT") -> DataFrame:
    """Court case rows whose id is a non-blank id of the coding sheet (after trimming).

    No correction list is applied and rows without a building key stay; an
    address that does not split leaves street and unit null.
    """

    def build() -> DataFrame:
        ids = (
            t.table("coding_sheet")
            .select(trim_text(F.col(ID)).alias("__sid"))
            .where(F.col("__sid").isNotNull() & (F.col("__sid") != ""))
            .distinct()
        )
        cases = t.table("court_cases")
        picked = cases.join(ids, cases[ID] == ids["__sid"], "left_semi")
        street, unit = split_address(F.col("std_addr"), unit_marker)
        return picked.select(
            ID, "bbl", street.alias("std_addr"), unit.alias("std_apt"), "propertyaddress",
            "file_date",
        )

    return t.stage(f"sample_cases:{unit_marker}", build)


def _with_filing_date(cases: DataFrame) -> DataFrame:
    return cases.withColumn("file_date", parse_date_ymd(F.col("file_date")))


# --------------------------------------------------------------------------- detail tables


def _violation_detail(cases: DataFrame, case_cols: list[str], violations: DataFrame) -> DataFrame:
    viol = violations.select(
        "violation_id", "bbl", "apartment", "violation_class", "nov_issued_dt", "orig_cert_by_dt"
    )
    c = cases.select(*case_cols)
    pairs = unit_match_join(c, viol, ["bbl", "std_apt"], ["bbl", "apartment"])
    flags = interval_flags(F.col("file_date"), F.col("nov_issued_dt"), F.col("orig_cert_by_dt"))
    pairs = pairs.select(*case_cols, "violation_id", "violation_class", "nov_issued_dt",
                         "orig_cert_by_dt", *[e.alias(n) for n, e in flags.items()])
    keys = (
        viol.where(F.col("bbl").isNotNull() & F.col("apartment").isNotNull())
        .select(F.col("bbl").alias("__k_bbl"), F.col("apartment").alias("__k_apt"))
        .distinct()
    )
    unmatched = anti_match(c, keys, ["bbl", "std_apt"], ["__k_bbl", "__k_apt"])
    return restore_unmatched(pairs, unmatched).select(*case_cols, *VIOLATION_DETAIL_COLUMNS)


def _complaint_detail(cases: DataFrame, case_cols: list[str], complaints: DataFrame) -> DataFrame:
    comp = complaints.select("complaint_id", "bbl", "apartment", "rec_dt")
    c = cases.select(*case_cols)
    f, r = F.col("file_date"), F.col("rec_dt")
    pairs = unit_match_join(c, comp, ["bbl", "std_apt"], ["bbl", "apartment"],
                            condition=band_condition(f, r))
    flags = band_flags(f, r)
    pairs = pairs.select(*case_cols, "complaint_id", "rec_dt",
                         *[e.alias(n) for n, e in flags.items()])
    keys = (
        comp.where(F.col("bbl").isNotNull() & F.col("apartment").isNotNull())
        .select(F.col("bbl").alias("__k_bbl"), F.col("apartment").alias("__k_apt"),
                F.col("rec_dt").alias("__k_rec"))
        .distinct()
    )
    unmatched = anti_match(c, keys, ["bbl", "std_apt"], ["__k_bbl", "__k_apt"],
                           condition=band_condition(c["file_date"], keys["__k_rec"]))
    return restore_unmatched(pairs, unmatched).select(*case_cols, *COMPLAINT_DETAIL_COLUMNS)


@study_query
def case_violation_detail(t: StudyTables) -> DataFrame:
    """Every located case row with each violation of its building and unit, flagged in time.

    cat1: open at filing; cat2: ended in the year before; cat3: began in the
    year after; days_open = certify-by minus notice date. Case rows without a
    match appear once with null violation columns; k copies of a case row and
    m violations give k*m rows.
    """
    cases = _with_filing_date(prepare_cases(t))
    return _violation_detail(cases, DETAIL_CASE_COLUMNS, extract_violations(t))


@study_query
def case_complaint_detail(t: StudyTables) -> DataFrame:
    """Every located case row with each complaint of its unit received within a year of filing.

    cat1: received in the year up to filing; cat2: in the year from filing
    (both on the filing day). Case rows with no such complaint appear once
    with null complaint columns.
    """
    cases = _with_filing_date(prepare_cases(t))
    return _complaint_detail(cases, DETAIL_CASE_COLUMNS, extract_complaints(t))


@study_query
def sample_violation_detail(t: StudyTables) -> DataFrame:
    """As :func:`case_violation_detail`, for the coded general sample (no corrections)."""
    cases = _with_filing_date(sample_case_rows(t))
    events = _restrict_to_keys(extract_violations(t), _case_keys(cases)[1])
    return _violation_detail(cases, SAMPLE_CASE_COLUMNS, events)


@study_query
def sample_complaint_detail(t: StudyTables) -> DataFrame:
    """As :func:`case_complaint_detail`, for the coded general sample (no corrections)."""
    cases = _with_filing_date(sample_case_rows(t))
    events = _restrict_to_keys(extract_complaints(t), _case_keys(cases)[1])
    return _complaint_detail(cases, SAMPLE_CASE_COLUMNS, events)


# --------------------------------------------------------------------------- profiles by a sweep over days


# Stand-in day number for an unknown filing date, so that the date can be a plain join key.
_NO_DATE = -(2**31)


def _date_key(col: str = "file_date") -> Column:
    return F.coalesce(F.unix_date(F.col(col)), F.lit(_NO_DATE))


def _case_keys(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Case rows (id, unit, filing day key) and their distinct located (bbl, unit, day) keys."""
    rows = cases.select(ID, "bbl", "std_apt", _date_key().alias("fkey"))
    keys = (
        rows.where(F.col("bbl").isNotNull() & F.col("std_apt").isNotNull())
        .select("bbl", "std_apt", "fkey")
        .dropDuplicates(["bbl", "std_apt", "fkey"])
    )
    return rows, keys


def _join_back(rows: DataFrame, profile: DataFrame) -> DataFrame:
    p = profile.select(
        *[F.col(c).alias(f"__p_{c}") for c in ("bbl", "std_apt", "fkey")],
        *[c for c in profile.columns if c not in ("bbl", "std_apt", "fkey", "file_date")],
    )
    cond = (
        (rows["bbl"] == p["__p_bbl"])
        & (rows["std_apt"] == p["__p_std_apt"])
        & (rows["fkey"] == p["__p_fkey"])
    )
    return rows.join(p, cond, "left").drop("__p_bbl", "__p_std_apt", "__p_fkey")


def _restrict_to_keys(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Events of the (bbl, unit) keys present among ``keys`` only (a semi-join).

    Events of units without a case are dropped before any per-day work. Spark
    broadcasts the key list when its measured size is under the broadcast
    threshold; otherwise both sides shuffle on the unit, and adaptive execution
    splits a hot unit's partition on the event side. ``keys`` is used as it is
    (the same plan as the sweep's probes), so Spark can reuse its exchange.
    """
    cond = (events["bbl"] == keys["bbl"]) & (events["apartment"] == keys["std_apt"])
    return events.join(keys, cond, "left_semi")


def _located_events(events: DataFrame, *exprs: str) -> DataFrame:
    """Events with both keys, the unit renamed to the case side's ``std_apt``."""
    return events.where(F.col("bbl").isNotNull() & F.col("apartment").isNotNull()).selectExpr(
        "bbl", "apartment AS std_apt", *exprs
    )


# Per-unit violation counts that do not depend on the filing day, as SQL over
# one violation (s, e: notice and certify-by day numbers).
_VIOLATION_CONSTANTS = {
    "m_any": "1",
    "m_class": "int(violation_class IS NOT NULL)",
    "all_a": "int(violation_class = 'A')",
    "all_b": "int(violation_class = 'B')",
    "all_c": "int(violation_class = 'C')",
    "cls_sum_days": "CASE WHEN violation_class IS NOT NULL THEN e - s ELSE 0 END",
    "cls_cnt_days": "int(violation_class IS NOT NULL AND e - s IS NOT NULL)",
    "cls_sum_s": "CASE WHEN violation_class IS NOT NULL THEN s ELSE 0 END",
    "cls_cnt_s": "int(violation_class IS NOT NULL AND s IS NOT NULL)",
    "bc_n": "int(violation_class IN ('B', 'C'))",
    "bc_sum_days": "CASE WHEN violation_class IN ('B', 'C') THEN e - s ELSE 0 END",
    "bc_cnt_days": "int(violation_class IN ('B', 'C') AND e - s IS NOT NULL)",
}

# Counts and sums over the violations open at filing, and the profile columns made of them.
_OPEN_WEIGHTS = {
    "o_a": "int(violation_class = 'A')",
    "o_b": "int(violation_class = 'B')",
    "o_c": "int(violation_class = 'C')",
    "o_days": "e - s",
    "o_s": "s",
}
_OPEN_PROFILE = [
    "o_a AS open_a", "o_b AS open_b", "o_c AS open_c",
    "o_days AS open_sum_days",
    "o_a + o_b + o_c AS open_cnt_days",
    "(o_a + o_b + o_c) * fkey - o_s AS open_sum_upto",
    "o_a + o_b + o_c AS open_cnt_upto",
]
_AGE_PROFILE = [
    f"CASE WHEN fkey != {_NO_DATE} THEN cls_cnt_s * fkey - cls_sum_s ELSE 0L END AS cls_sum_upto",
    f"CASE WHEN fkey != {_NO_DATE} THEN cls_cnt_s ELSE 0L END AS cls_cnt_upto",
]


def _open_deltas(**others: str) -> list[str]:
    """Deltas of the violations open at filing; ``others`` are weights of further columns."""
    return day_span_deltas("s + 1", "e - 1", {**others, **_OPEN_WEIGHTS}, when="violation_class IN ('A', 'B', 'C')")


def _dated_violations(violations: DataFrame, keys: DataFrame) -> DataFrame:
    """Violations of the cases' units with their class and day numbers s and e."""
    return _located_events(
        _restrict_to_keys(violations, keys), "violation_class",
        "unix_date(nov_issued_dt) AS s", "unix_date(orig_cert_by_dt) AS e",
    )


def open_violation_profile(cases: DataFrame, violations: DataFrame) -> DataFrame:
    """Per case row, the ``open_`` columns of :func:`violation_profile` only.

    A violation gives two rows, for the first and last filing day it is open on.
    """
    rows, keys = _case_keys(cases)
    deltas = explode_deltas(_dated_violations(violations, keys), ["bbl", "std_apt"], _open_deltas())
    swept = running_totals_at(deltas, keys, ["bbl", "std_apt"], "fkey")
    return _join_back(rows, swept.selectExpr("bbl", "std_apt", "fkey", *_OPEN_PROFILE))


def total_violation_profile(cases: DataFrame, violations: DataFrame) -> DataFrame:
    """Per case row, the columns of :func:`violation_profile` that need no place in time.

    Violations are summed once per unit, with a map-side combine.
    """
    rows, keys = _case_keys(cases)
    totals = _dated_violations(violations, keys).groupBy("bbl", "std_apt").agg(
        *[F.expr(f"coalesce(sum({e}), 0L) AS {n}") for n, e in _VIOLATION_CONSTANTS.items()]
    )
    return rows.join(totals, ["bbl", "std_apt"], "left").selectExpr(
        ID, "m_any", "m_class", "all_a", "all_b", "all_c", "cls_sum_days", "cls_cnt_days", *_AGE_PROFILE
    )


def _violation_deltas(ev: DataFrame, span: int = YEAR_DAYS) -> DataFrame:
    """Day deltas of every per-unit violation count (see :func:`violation_profile`).

    Counts that do not depend on the filing day are constant deltas. For a
    filing day f and a violation [s, e] (day numbers): open when s < f < e, so
    f in [s+1, e-1]; ended in the span before when s < f and f - span < e < f,
    so f in [max(s, e)+1, e+span-1]; began in the span after when
    f < s < f + span and e > f, so f in [s-span+1, min(s, e)-1]. All deltas of
    one violation come out of a single pass over it.
    """
    names = (*_VIOLATION_CONSTANTS, "c2", "c3", *_OPEN_WEIGHTS)

    def weights(**given: str) -> dict[str, str]:
        return {n: given.get(n, "0") for n in names}

    bc = "violation_class IN ('B', 'C')"
    return explode_deltas(ev, ["bbl", "std_apt"], [
        constant_delta(weights(**_VIOLATION_CONSTANTS)),
        *_open_deltas(**{n: "0" for n in names if n not in _OPEN_WEIGHTS}),
        *day_span_deltas("greatest(s, e) + 1", f"e + {span - 1}", weights(c2="1"), when=bc),
        *day_span_deltas(f"s - {span - 1}", "least(s, e) - 1", weights(c3="1"), when=bc),
    ])


def violation_profile(cases: DataFrame, violations: DataFrame) -> DataFrame:
    """Per case row, counts and duration sums over the violations of its building and unit.

    ``cases`` needs the id, bbl, std_apt and a parsed file_date; violations
    need both dates (the extract drops rows missing either). Columns: m_any
    (matches), m_class (matches with a class), all_{a,b,c} (matches per class),
    open_{a,b,c} (open at filing per class), open_{sum,cnt}_{days,upto} and
    cls_{sum,cnt}_{days,upto} (duration and age-at-filing sums and counts over
    open A-C matches and over matches with a class), and over B/C matches:
    bc_n, bc_cat{1,2,3}, bc_null{1,2,3} (flags unknown: no filing date),
    bc_sum_days, bc_cnt_days.

    Everything comes from one sweep over days (see :mod:`..operators.sweep`):
    counts that do not depend on the filing day are constant deltas, the others
    are spans of filing days. A unit's cost is bounded by its distinct days,
    not by violations times filing dates. Ages at filing are sums of f - s,
    that is count * f minus the sum of notice days.
    """
    rows, keys = _case_keys(cases)
    swept = running_totals_at(_violation_deltas(_dated_violations(violations, keys)), keys, ["bbl", "std_apt"], "fkey")
    dated = f"fkey != {_NO_DATE}"
    profile = swept.where(F.col("m_any") > 0).selectExpr(
        "bbl", "std_apt", "fkey", "m_any", "m_class", "all_a", "all_b", "all_c",
        *_OPEN_PROFILE, "cls_sum_days", "cls_cnt_days", *_AGE_PROFILE,
        "bc_n",
        "o_b + o_c AS bc_cat1",
        "c2 AS bc_cat2",
        "c3 AS bc_cat3",
        *[f"CASE WHEN {dated} THEN 0L ELSE bc_n END AS bc_null{i}" for i in (1, 2, 3)],
        "bc_sum_days", "bc_cnt_days",
    )
    return _join_back(rows, profile)


def _complaint_deltas(ev: DataFrame, span: int = YEAR_DAYS) -> DataFrame:
    """Day deltas of the complaint band counts: for a complaint on day r, a filing day f
    counts it before when f in [r, r+span], after when f in [r-span, r], kept when
    f in [r-span, r+span]."""
    deltas = [
        *day_span_deltas("r", f"r + {span}", {"kept": "0", "before": "1", "after": "0"}),
        *day_span_deltas(f"r - {span}", "r", {"kept": "0", "before": "0", "after": "1"}),
        *day_span_deltas(f"r - {span}", f"r + {span}", {"kept": "1", "before": "0", "after": "0"}),
    ]
    return explode_deltas(ev, ["bbl", "std_apt"], deltas)


def complaint_profile(cases: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per case row, the number of complaints kept in its band and before/after counts.

    Columns: kept (complaints within a year of filing), before, after; case rows
    without a filing date get 0 (no complaint can be placed). Computed by a sweep over days, so a unit's
    cost is bounded by its distinct days.
    """
    rows, keys = _case_keys(cases)
    ev = _located_events(_restrict_to_keys(complaints, keys), "unix_date(rec_dt) AS r")
    profile = running_totals_at(_complaint_deltas(ev), keys, ["bbl", "std_apt"], "fkey")
    return _join_back(rows, profile)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def _violation_case_stats(profile: DataFrame) -> DataFrame:
    """Per case id sums of the violation profile columns."""
    cols = [c for c in profile.columns if c not in (ID, "bbl", "std_apt", "fkey")]
    return profile.groupBy(ID).agg(
        *[F.expr(f"sum(coalesce({c}, 0)) AS {c}") for c in cols],
    )


def located_violation_case_stats(t: StudyTables) -> DataFrame:
    def build() -> DataFrame:
        cases = _with_filing_date(prepare_cases(t))
        return _violation_case_stats(violation_profile(cases, extract_violations(t)))

    return t.stage("located_violation_stats", build)


def _located_open_stats(t: StudyTables) -> DataFrame:
    def build() -> DataFrame:
        cases = _with_filing_date(prepare_cases(t))
        return _violation_case_stats(open_violation_profile(cases, extract_violations(t)))

    return t.stage("located_open_violation_stats", build)


def _located_total_stats(t: StudyTables) -> DataFrame:
    def build() -> DataFrame:
        cases = _with_filing_date(prepare_cases(t))
        return _violation_case_stats(total_violation_profile(cases, extract_violations(t)))

    return t.stage("located_total_violation_stats", build)


def sample_violation_case_stats(t: StudyTables) -> DataFrame:
    def build() -> DataFrame:
        cases = _with_filing_date(sample_case_rows(t))
        return _violation_case_stats(violation_profile(cases, extract_violations(t)))

    return t.stage("sample_violation_case_stats", build)


def _complaint_case_stats(profile: DataFrame) -> DataFrame:
    """Per case id: complaint sums and whether any case row had no complaint in its band."""
    return profile.groupBy(ID).agg(
        *[F.expr(f"sum(coalesce({c}, 0)) AS {c}") for c in ("kept", "before", "after")],
        F.expr("count(CASE WHEN coalesce(kept, 0) = 0 THEN 1 END) AS unmatched_rows"),
    )


def located_complaint_case_stats(t: StudyTables) -> DataFrame:
    def build() -> DataFrame:
        cases = _with_filing_date(prepare_cases(t))
        return _complaint_case_stats(complaint_profile(cases, extract_complaints(t)))

    return t.stage("located_complaint_stats", build)


def sample_complaint_case_stats(t: StudyTables) -> DataFrame:
    def build() -> DataFrame:
        cases = _with_filing_date(sample_case_rows(t))
        return _complaint_case_stats(complaint_profile(cases, extract_complaints(t)))

    return t.stage("sample_complaint_case_stats", build)


# --------------------------------------------------------------------------- per-case summaries


@study_query
def serious_open_at_filing(t: StudyTables) -> DataFrame:
    """Cases with a class B or C violation open in their unit on the filing day.

    Per case id: violations open at filing of class A, B and C, and the mean
    duration (certify-by minus notice) and mean age at filing of those
    violations. Repeated case or violation rows count each time.
    """
    s = _located_open_stats(t)
    return s.where((F.col("open_b") + F.col("open_c")) > 0).select(
        ID,
        F.col("open_a").alias("n_a_viols"),
        F.col("open_b").alias("n_b_viols"),
        F.col("open_c").alias("n_c_viols"),
        _ratio(F.col("open_sum_days"), F.col("open_cnt_days")).alias("avg_days_open"),
        _ratio(F.col("open_sum_upto"), F.col("open_cnt_upto")).alias("avg_days_open_upto_fd"),
    )


@study_query
def violation_burden(t: StudyTables) -> DataFrame:
    """Per matched case id: violations by class at any date, their total and mean durations.

    Cases whose only violations have a class other than A, B or C stay, with a
    total of 0; ages at filing can be negative.
    """
    s = _located_total_stats(t)
    return s.where(F.col("m_class") > 0).select(
        ID,
        F.col("all_a").alias("n_a_viols"),
        F.col("all_b").alias("n_b_viols"),
        F.col("all_c").alias("n_c_viols"),
        (F.col("all_a") + F.col("all_b") + F.col("all_c")).alias("total_viols"),
        _ratio(F.col("cls_sum_days"), F.col("cls_cnt_days")).alias("avg_days_open"),
        _ratio(F.col("cls_sum_upto"), F.col("cls_cnt_upto")).alias("avg_days_open_upto_fd"),
    )


@study_query
def violation_stats(t: StudyTables) -> DataFrame:
    """One row: violation prevalence at filing and mean durations over all located cases.

    Duration means weight each case equally (mean of per-case means). The
    per-class means come from :func:`violation_burden`'s rows.
    """
    s = located_violation_case_stats(t)
    open_mean_days = _ratio(F.col("open_sum_days"), F.col("open_cnt_days"))
    open_mean_upto = _ratio(F.col("open_sum_upto"), F.col("open_cnt_upto"))
    burden = F.col("m_class") > 0
    n = F.count(F.lit(1))
    return s.agg(
        n.alias("n_cases"),
        F.count(F.when(F.col("m_any") > 0, 1)).alias("n_cases_with_viol"),
        *[F.count(F.when(F.col(f"open_{k}") > 0, 1)).alias(f"n_with_{k}") for k in "abc"],
        *[(F.count(F.when(F.col(f"open_{k}") > 0, 1)) / n).alias(f"pct_with_{k}") for k in "abc"],
        F.avg(open_mean_days).alias("avg_days_open"),
        F.avg(open_mean_upto).alias("avg_days_open_upto_fd"),
        F.avg(F.when(burden, F.col("all_a") + F.col("all_b") + F.col("all_c")))
        .alias("avg_viol_per_caseviol"),
        *[F.avg(F.when(burden, F.col(f"all_{k}"))).alias(f"avg_{k}_viol") for k in "abc"],
    )


@study_query
def violation_match_coverage(t: StudyTables) -> DataFrame:
    """Located case ids with and without any violation in their building and unit."""
    s = _located_total_stats(t)
    return s.groupBy((F.col("m_any") > 0).alias("has_violation")).agg(
        F.count(F.lit(1)).alias("n_cases")
    )


@study_query
def case_complaint_counts(t: StudyTables) -> DataFrame:
    """Per case id: complaints in the year before and the year after filing.

    Strict: a case id with any case row that had no complaint in its band has
    null counts. A complaint on the filing day counts in both.
    """
    s = located_complaint_case_stats(t)
    strict = F.col("unmatched_rows") == 0
    return s.select(
        ID,
        F.when(strict, F.col("before")).alias("n_comp_before_fd"),
        F.when(strict, F.col("after")).alias("n_comp_after_fd"),
    )


def _complaint_summary(s: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return s.agg(
        n.alias("n_cases"),
        F.count(F.when(F.col("kept") > 0, 1)).alias("n_with_comp"),
        F.count(F.when(F.col("before") > 0, 1)).alias("n_comp_before_fd"),
        F.count(F.when(F.col("after") > 0, 1)).alias("n_comp_after_fd"),
        (F.count(F.when(F.col("before") > 0, 1)) / n).alias("pct_comp_before_fd"),
        (F.count(F.when(F.col("after") > 0, 1)) / n).alias("pct_comp_after_fd"),
    )


@study_query
def complaint_stats(t: StudyTables) -> DataFrame:
    """One row: located cases with complaints before and after filing (counts of cases)."""
    return _complaint_summary(located_complaint_case_stats(t))


@study_query
def complaint_match_coverage(t: StudyTables) -> DataFrame:
    """Located case ids with and without any complaint within a year of filing."""
    s = located_complaint_case_stats(t)
    return s.groupBy((F.col("kept") > 0).alias("has_complaint")).agg(
        F.count(F.lit(1)).alias("n_cases")
    )


@study_query
def sample_violation_counts(t: StudyTables) -> DataFrame:
    """Per sample case id with a class B or C violation at any date: counts and strict sums.

    cat1-cat3 count B/C violations with that flag, null when a flag is unknown
    (the filing date did not parse); avg_days_open is their strict mean duration.
    """
    s = sample_violation_case_stats(t)
    return s.where(F.col("bc_n") > 0).select(
        ID,
        F.col("all_b").alias("n_b_viols"),
        F.col("all_c").alias("n_c_viols"),
        *[F.when(F.col(f"bc_null{i}") == 0, F.col(f"bc_cat{i}")).alias(f"cat{i}")
          for i in (1, 2, 3)],
        F.when(F.col("bc_cnt_days") == F.col("bc_n"),
               F.col("bc_sum_days") / F.col("bc_n")).alias("avg_days_open"),
    )


@study_query
def sample_violation_stats(t: StudyTables) -> DataFrame:
    """One row: violation prevalence at filing and mean durations over the general sample."""
    s = sample_violation_case_stats(t)
    n = F.count(F.lit(1))
    counted = F.col("bc_n") > 0
    return s.agg(
        n.alias("n_cases"),
        F.count(F.when(F.col("m_any") > 0, 1)).alias("n_with_viol"),
        *[F.count(F.when(F.col(f"open_{k}") > 0, 1)).alias(f"n_with_{k}") for k in "abc"],
        *[(F.count(F.when(F.col(f"open_{k}") > 0, 1)) / n).alias(f"pct_with_{k}") for k in "abc"],
        F.avg(_ratio(F.col("open_sum_days"), F.col("open_cnt_days"))).alias("avg_days_open"),
        F.avg(_ratio(F.col("open_sum_upto"), F.col("open_cnt_upto"))).alias("avg_days_open_upto_fd"),
        F.avg(F.when(counted, F.col("all_b"))).alias("avg_n_b_viol"),
        F.avg(F.when(counted, F.col("all_c"))).alias("avg_n_c_viol"),
    )


@study_query
def sample_complaint_counts(t: StudyTables) -> DataFrame:
    """Per sample case id: complaints before and after filing and their total (strict).

    A complaint on the filing day counts in both, so twice in the total.
    """
    s = sample_complaint_case_stats(t)
    strict = F.col("unmatched_rows") == 0
    return s.select(
        ID,
        F.when(strict, F.col("before")).alias("n_comp_before_fd"),
        F.when(strict, F.col("after")).alias("n_comp_after_fd"),
        F.when(strict, F.col("before") + F.col("after")).alias("n_total_comp"),
    )


@study_query
def sample_complaint_stats(t: StudyTables) -> DataFrame:
    """One row: sample cases with complaints before and after filing (counts of cases)."""
    return _complaint_summary(sample_complaint_case_stats(t))


# --------------------------------------------------------------------------- samples


@study_query
def sample_cases(t: StudyTables, n: int = 745, seed: int = 2016) -> DataFrame:
    """A reproducible equal-chance sample of ``n`` distinct located case ids."""
    return sample_exact_n(prepare_cases(t), ID, n, seed)


@study_query
def sample_violation_cases(t: StudyTables, n: int = 507, seed: int = 2016) -> DataFrame:
    """A reproducible equal-chance sample of ``n`` case ids with a B or C violation open at filing."""
    return sample_exact_n(serious_open_at_filing(t), ID, n, seed)

