"""The study's queries restated as plain SQL for DuckDB, used to check the Spark plans.

Each constant is a complete query over the source tables registered as views
under their own names (court_cases, case_fixes, code_violations,
tenant_complaints, coding_sheet, violation_sheet, stip_exclusions). They are
written the direct way (outer joins of the raw rows, FILTER aggregates), not
the way the Spark plans are built, so agreement between the two is evidence
that the optimised plans compute the same thing. Queries whose output needs
special functions or a hash-based draw (the significance tests and the random
samples) have no statement here; they are checked against known answers and
brute force in the tests instead.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _ymd(x: str) -> str:
    """Year-first text (YYYY-MM-DD, YYYYMMDD, YYYY/MM/DD) to a date; anything else null."""
    return (
        f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"OR regexp_full_match({x}, '\\d{{8}}') "
        f"OR regexp_full_match({x}, '\\d{{4}}/\\d{{2}}/\\d{{2}}') "
        f"THEN CAST(try_strptime(substr(regexp_replace({x}, '[-/]', '', 'g'), 1, 4) || '-' || "
        f"substr(regexp_replace({x}, '[-/]', '', 'g'), 5, 2) || '-' || "
        f"substr(regexp_replace({x}, '[-/]', '', 'g'), 7, 2), '%Y-%m-%d') AS DATE) END"
    )


_MDY_RE = "'^(\\d{1,2})/(\\d{1,2})/(\\d{2}|\\d{4})$'"


def _mdy_year(x: str) -> str:
    t = _trim(x)
    y = f"regexp_extract({t}, {_MDY_RE}, 3)"
    return (
        f"CASE WHEN regexp_matches({t}, {_MDY_RE}) THEN "
        f"CASE WHEN length({y}) = 4 THEN CAST({y} AS INTEGER) "
        f"WHEN CAST({y} AS INTEGER) >= 69 THEN 1900 + CAST({y} AS INTEGER) "
        f"ELSE 2000 + CAST({y} AS INTEGER) END END"
    )


def _mdy(x: str) -> str:
    """Month-first text (M/D/YYYY or M/D/YY, 69-99 meaning 19xx) to a date; else null."""
    t = _trim(x)
    m = f"regexp_extract({t}, {_MDY_RE}, 1)"
    d = f"regexp_extract({t}, {_MDY_RE}, 2)"
    return (
        f"CASE WHEN regexp_matches({t}, {_MDY_RE}) THEN CAST(try_strptime("
        f"lpad(CAST({_mdy_year(x)} AS VARCHAR), 4, '0') || '-' || lpad({m}, 2, '0') || '-' || "
        f"lpad({d}, 2, '0'), '%Y-%m-%d') AS DATE) END"
    )


def _number(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


_ADDR_RE = "'(?s)^(.*)(APT.+)$'"


def _street(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_ADDR_RE}) THEN regexp_extract({x}, {_ADDR_RE}, 1) END"


def _unit(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_ADDR_RE}) THEN "
            f"regexp_replace(regexp_extract({x}, {_ADDR_RE}, 2), '^APT ', '') END")


def _viol_flags(c: str, v: str) -> str:
    f, s, e = f"{c}.file_date", f"{v}.nov_issued_dt", f"{v}.orig_cert_by_dt"
    return (
        f"({s} < {f} AND {e} > {f}) AS cat1, "
        f"({s} < {f} AND {e} > {f} - 365 AND {e} < {f}) AS cat2, "
        f"({s} > {f} AND {s} < {f} + 365 AND {e} > {f}) AS cat3, "
        f"CAST({e} - {s} AS INTEGER) AS days_open"
    )


# ------------------------------------------------------------------ shared stages

EXTRACTS = """
viol_extract AS (
  SELECT * FROM code_violations
  WHERE nov_issued_dt BETWEEN DATE '2015-01-01' AND DATE '2016-12-31'
    AND orig_cert_by_dt BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'
),
comp_extract AS (
  SELECT * FROM (
    SELECT complaint_id, bbl, apartment, """ + _mdy("rec_dt") + """ AS rec_dt,
           complaint_type, status, loaded_at
    FROM tenant_complaints)
  WHERE rec_dt BETWEEN DATE '2015-01-01' AND DATE '2017-12-31'
)"""

LOCATED = """
patched AS (
  SELECT c.formattedindexnumber, coalesce(f.fixed_bbl, c.bbl) AS bbl,
         coalesce(f.fixed_std_addr, c.std_addr) AS addr, c.propertyaddress, c.court,
         c.propertytype, c.classification, c.causeofaction, c.file_date, c.ans_date
  FROM court_cases c LEFT JOIN case_fixes f USING (formattedindexnumber)
),
located AS (
  SELECT formattedindexnumber, bbl, """ + _street("addr") + """ AS std_addr,
         """ + _unit("addr") + """ AS std_apt, propertyaddress, court, propertytype,
         classification, causeofaction, file_date, ans_date
  FROM patched
  WHERE regexp_matches(addr, """ + _ADDR_RE + """) AND bbl IS NOT NULL
),
located_f AS (
  SELECT formattedindexnumber, bbl, std_addr, std_apt, court, propertytype, classification,
         causeofaction, """ + _ymd("file_date") + """ AS file_date
  FROM located
),
cvd AS (
  SELECT c.*, v.violation_id, v.violation_class, v.nov_issued_dt, v.orig_cert_by_dt,
         """ + _viol_flags("c", "v") + """
  FROM located_f c LEFT JOIN viol_extract v ON c.bbl = v.bbl AND c.std_apt = v.apartment
),
ccd AS (
  SELECT c.*, p.complaint_id, p.rec_dt,
         (p.rec_dt BETWEEN c.file_date - 365 AND c.file_date) AS cat1,
         (p.rec_dt BETWEEN c.file_date AND c.file_date + 365) AS cat2
  FROM located_f c LEFT JOIN comp_extract p
    ON c.bbl = p.bbl AND c.std_apt = p.apartment
   AND p.rec_dt BETWEEN c.file_date - 365 AND c.file_date + 365
),
burden AS (
  SELECT formattedindexnumber,
         count(*) FILTER (WHERE violation_class = 'A') AS n_a_viols,
         count(*) FILTER (WHERE violation_class = 'B') AS n_b_viols,
         count(*) FILTER (WHERE violation_class = 'C') AS n_c_viols,
         count(*) FILTER (WHERE violation_class IN ('A', 'B', 'C')) AS total_viols,
         avg(days_open) AS avg_days_open,
         avg(file_date - nov_issued_dt) AS avg_days_open_upto_fd
  FROM cvd WHERE violation_class IS NOT NULL GROUP BY formattedindexnumber
),
serious AS (
  SELECT formattedindexnumber,
         count(*) FILTER (WHERE violation_class = 'A') AS n_a_viols,
         count(*) FILTER (WHERE violation_class = 'B') AS n_b_viols,
         count(*) FILTER (WHERE violation_class = 'C') AS n_c_viols,
         avg(days_open) AS avg_days_open,
         avg(file_date - nov_issued_dt) AS avg_days_open_upto_fd
  FROM cvd WHERE cat1 AND violation_class IN ('A', 'B', 'C')
  GROUP BY formattedindexnumber
  HAVING count(*) FILTER (WHERE violation_class IN ('B', 'C')) > 0
)"""

SAMPLE = """
sheet_ids AS (
  SELECT DISTINCT """ + _trim("formattedindexnumber") + """ AS sid FROM coding_sheet
  WHERE """ + _trim("formattedindexnumber") + """ IS NOT NULL
    AND """ + _trim("formattedindexnumber") + """ <> ''
),
sample_f AS (
  SELECT formattedindexnumber, bbl, """ + _street("std_addr") + """ AS std_addr,
         """ + _unit("std_addr") + """ AS std_apt, propertyaddress,
         """ + _ymd("file_date") + """ AS file_date
  FROM court_cases WHERE formattedindexnumber IN (SELECT sid FROM sheet_ids)
),
svd AS (
  SELECT c.*, v.violation_id, v.violation_class, v.nov_issued_dt, v.orig_cert_by_dt,
         """ + _viol_flags("c", "v") + """
  FROM sample_f c LEFT JOIN viol_extract v ON c.bbl = v.bbl AND c.std_apt = v.apartment
),
scd AS (
  SELECT c.*, p.complaint_id, p.rec_dt,
         (p.rec_dt BETWEEN c.file_date - 365 AND c.file_date) AS cat1,
         (p.rec_dt BETWEEN c.file_date AND c.file_date + 365) AS cat2
  FROM sample_f c LEFT JOIN comp_extract p
    ON c.bbl = p.bbl AND c.std_apt = p.apartment
   AND p.rec_dt BETWEEN c.file_date - 365 AND c.file_date + 365
),
svc AS (
  SELECT formattedindexnumber,
         count(*) FILTER (WHERE violation_class = 'B') AS n_b_viols,
         count(*) FILTER (WHERE violation_class = 'C') AS n_c_viols,
         CASE WHEN count(cat1) = count(*) THEN count(*) FILTER (WHERE cat1) END AS cat1,
         CASE WHEN count(cat2) = count(*) THEN count(*) FILTER (WHERE cat2) END AS cat2,
         CASE WHEN count(cat3) = count(*) THEN count(*) FILTER (WHERE cat3) END AS cat3,
         CASE WHEN count(days_open) = count(*) THEN avg(days_open) END AS avg_days_open
  FROM svd WHERE violation_class IN ('B', 'C') GROUP BY formattedindexnumber
),
scc AS (
  SELECT formattedindexnumber,
         CASE WHEN count(cat1) = count(*) THEN count(*) FILTER (WHERE cat1) END AS n_comp_before_fd,
         CASE WHEN count(cat2) = count(*) THEN count(*) FILTER (WHERE cat2) END AS n_comp_after_fd
  FROM scd GROUP BY formattedindexnumber
),
scc3 AS (
  SELECT formattedindexnumber, n_comp_before_fd, n_comp_after_fd,
         n_comp_before_fd + n_comp_after_fd AS n_total_comp
  FROM scc
)"""

_SHEET_COLS = [
    "formattedindexnumber", "coder", "date_answer", "repairs_in_answer", "service_defense",
    "date_of_stip", "days_to_pay", "judgment", "notes", "repairs_in_stip", "stip_type",
    "multiple_stips", "repairs_in_multiple_stips_stip_osc", "abatement", "abatement_amt",
    "court_insp", "nycha", "represented",
]
_VSHEET_COLS = [
    "formattedindexnumber", "rent_reg", "date_answer", "repairs_in_answer", "date_of_stip",
    "days_to_pay", "judgment", "repairs_in_stip", "abatement", "abatement_amt",
    "viol_record_in_file", "represented", "insp_ordered",
]


def _clean(col: str, tokens: str) -> str:
    return f"CASE WHEN {_trim(col)} IN ({tokens}) THEN NULL ELSE {_trim(col)} END"


_GEN_TOKENS = "'', 'NA', 'N/A', 'N/A (No stip)'"
_VS_TOKENS = "'', 'NA', 'N/A'"

_ccs_cols = ", ".join(
    (_trim("s.formattedindexnumber") + " AS formattedindexnumber") if c == "formattedindexnumber"
    else f"s.{c}" for c in _SHEET_COLS
)

_gen_clean_cols = ",\n         ".join(
    (f"CASE WHEN ({_clean(c, _GEN_TOKENS)}) = 'Ues' THEN 'Yes' ELSE {_clean(c, _GEN_TOKENS)} END AS {c}"
     if c == "repairs_in_stip" else f"{_clean(c, _GEN_TOKENS)} AS {c}")
    for c in _SHEET_COLS
)

_vs_clean_cols = ",\n         ".join(
    (f"CASE WHEN ({_clean(c, _VS_TOKENS)}) = 'NO' THEN 'No' ELSE {_clean(c, _VS_TOKENS)} END AS {c}"
     if c == "abatement" else
     f"CASE WHEN coalesce(year({_mdy(_clean(c, _VS_TOKENS))}) < 1900, false) THEN NULL "
     f"ELSE {_clean(c, _VS_TOKENS)} END AS {c}"
     if c in ("date_of_stip", "date_answer") else f"{_clean(c, _VS_TOKENS)} AS {c}")
    for c in _VSHEET_COLS
)

SHEETS = """
ccs AS (
  SELECT * FROM (
    SELECT """ + _ccs_cols + """,
           v.n_b_viols, v.n_c_viols, v.cat1, v.cat2, v.cat3, v.avg_days_open,
           c.n_comp_before_fd, c.n_comp_after_fd, c.n_total_comp
    FROM coding_sheet s
    LEFT JOIN svc v ON """ + _trim("s.formattedindexnumber") + """ = v.formattedindexnumber
    LEFT JOIN (SELECT * FROM scc3 WHERE n_comp_before_fd IS NOT NULL
                 AND n_comp_after_fd IS NOT NULL AND n_total_comp IS NOT NULL) c
      ON """ + _trim("s.formattedindexnumber") + """ = c.formattedindexnumber)
  WHERE formattedindexnumber IS NOT NULL AND formattedindexnumber <> ''
),
gs AS (
  SELECT """ + _gen_clean_cols + """,
         coalesce(n_b_viols, 0) AS n_b_viols, coalesce(n_c_viols, 0) AS n_c_viols,
         cat1, cat2, cat3, avg_days_open, n_comp_before_fd, n_comp_after_fd,
         coalesce(n_total_comp, 0) AS n_total_comp
  FROM ccs
),
avs AS (
  SELECT """ + ", ".join(
    (_trim("s.formattedindexnumber") + " AS formattedindexnumber") if c == "formattedindexnumber"
    else f"s.{c}" for c in _VSHEET_COLS) + """,
         x.n_a_viols, x.n_b_viols, x.n_c_viols
  FROM violation_sheet s JOIN serious x
    ON """ + _trim("s.formattedindexnumber") + """ = x.formattedindexnumber
),
vs AS (
  SELECT """ + _vs_clean_cols + """,
         n_a_viols, n_b_viols, n_c_viols,
         """ + _number("regexp_replace(abatement_amt, '[\\$,\\s]', '', 'g')") + """ AS abatement_amt_num
  FROM avs
)"""

ALL_STAGES = "WITH" + EXTRACTS + "," + LOCATED + "," + SAMPLE + "," + SHEETS + "\n"


def _freq(base: str, value: str, group: str | None = None, listed: str = "") -> str:
    """A frequency table (levels, null level and a total row) over the rows of ``base``.

    The groups in ``listed`` have a total row even without rows.
    """
    if group is None:
        return ALL_STAGES + f"""
, fb AS (SELECT CAST({value} AS VARCHAR) AS v FROM {base})
SELECT v AS value, false AS is_total, count(*) AS n,
       count(*) / (SELECT count(*) FROM fb)::DOUBLE AS percent,
       CASE WHEN v IS NOT NULL THEN count(*) / nullif((SELECT count(v) FROM fb), 0)::DOUBLE END
         AS valid_percent
FROM fb GROUP BY v
UNION ALL
SELECT NULL, true, count(*), CASE WHEN count(*) > 0 THEN 1.0 END, CASE WHEN count(v) > 0 THEN 1.0 END FROM fb
"""
    return ALL_STAGES + f"""
, fb AS (SELECT {group} AS g, CAST({value} AS VARCHAR) AS v FROM {base}),
ft AS (SELECT g, count(*) AS n_all, count(v) AS n_known FROM fb GROUP BY g)
SELECT fb.g AS {group}, fb.v AS value,
       false AS is_total, count(*) AS n, count(*) / ft.n_all::DOUBLE AS percent,
       CASE WHEN fb.v IS NOT NULL THEN count(*) / nullif(ft.n_known, 0)::DOUBLE END AS valid_percent
FROM fb JOIN ft ON fb.g = ft.g GROUP BY fb.g, fb.v, ft.n_all, ft.n_known
UNION ALL
SELECT g, NULL, true, n_all, 1.0, CASE WHEN n_known > 0 THEN 1.0 END FROM ft
""" + (f"UNION ALL SELECT g, NULL, true, 0, NULL, NULL FROM (VALUES {listed}) l(g) WHERE g NOT IN (SELECT g FROM ft)" if listed else "")


_ANS = "coalesce(repairs_in_answer = 'Yes', false)"
_STIP = "coalesce(repairs_in_stip = 'Yes', false)"
_MULTI = "coalesce(repairs_in_multiple_stips_stip_osc = 'Yes', false)"
_VIOL = "(coalesce(n_b_viols > 0, false) OR coalesce(n_c_viols > 0, false))"
_CONTROL = ("(coalesce(n_b_viols = 0 AND n_c_viols = 0, false) "
            "AND coalesce(repairs_in_answer = 'No', false) AND coalesce(repairs_in_stip = 'No', false))")

# ------------------------------------------------------------------ extracts and linkage

EXTRACT_VIOLATIONS_SQL = "WITH" + EXTRACTS + "\nSELECT * FROM viol_extract"
EXTRACT_COMPLAINTS_SQL = "WITH" + EXTRACTS + "\nSELECT * FROM comp_extract"
PREPARE_CASES_SQL = ALL_STAGES + "SELECT * FROM located"
CASE_VIOLATION_DETAIL_SQL = ALL_STAGES + "SELECT * FROM cvd"
CASE_COMPLAINT_DETAIL_SQL = ALL_STAGES + "SELECT * FROM ccd"
SERIOUS_OPEN_AT_FILING_SQL = ALL_STAGES + "SELECT * FROM serious"
VIOLATION_BURDEN_SQL = ALL_STAGES + "SELECT * FROM burden"

VIOLATION_STATS_SQL = ALL_STAGES + """
, pc AS (
  SELECT formattedindexnumber,
         count(*) FILTER (WHERE cat1 AND violation_class = 'A') AS k_a,
         count(*) FILTER (WHERE cat1 AND violation_class = 'B') AS k_b,
         count(*) FILTER (WHERE cat1 AND violation_class = 'C') AS k_c,
         count(violation_id) > 0 AS has_viol,
         avg(days_open) FILTER (WHERE cat1 AND violation_class IN ('A', 'B', 'C')) AS m_days,
         avg(file_date - nov_issued_dt) FILTER (WHERE cat1 AND violation_class IN ('A', 'B', 'C'))
           AS m_upto
  FROM cvd GROUP BY formattedindexnumber
)
SELECT count(*) AS n_cases,
       count(*) FILTER (WHERE has_viol) AS n_cases_with_viol,
       count(*) FILTER (WHERE k_a > 0) AS n_with_a,
       count(*) FILTER (WHERE k_b > 0) AS n_with_b,
       count(*) FILTER (WHERE k_c > 0) AS n_with_c,
       count(*) FILTER (WHERE k_a > 0) / count(*)::DOUBLE AS pct_with_a,
       count(*) FILTER (WHERE k_b > 0) / count(*)::DOUBLE AS pct_with_b,
       count(*) FILTER (WHERE k_c > 0) / count(*)::DOUBLE AS pct_with_c,
       avg(m_days) AS avg_days_open,
       avg(m_upto) AS avg_days_open_upto_fd,
       (SELECT avg(total_viols) FROM burden) AS avg_viol_per_caseviol,
       (SELECT avg(n_a_viols) FROM burden) AS avg_a_viol,
       (SELECT avg(n_b_viols) FROM burden) AS avg_b_viol,
       (SELECT avg(n_c_viols) FROM burden) AS avg_c_viol
FROM pc
"""

VIOLATION_MATCH_COVERAGE_SQL = ALL_STAGES + """
SELECT has_violation, count(*) AS n_cases FROM (
  SELECT formattedindexnumber, count(violation_id) > 0 AS has_violation
  FROM cvd GROUP BY formattedindexnumber) GROUP BY has_violation
"""

CASE_COMPLAINT_COUNTS_SQL = ALL_STAGES + """
SELECT formattedindexnumber,
       CASE WHEN count(cat1) = count(*) THEN count(*) FILTER (WHERE cat1) END AS n_comp_before_fd,
       CASE WHEN count(cat2) = count(*) THEN count(*) FILTER (WHERE cat2) END AS n_comp_after_fd
FROM ccd GROUP BY formattedindexnumber
"""

_COMPLAINT_SUMMARY = """
SELECT count(*) AS n_cases,
       count(*) FILTER (WHERE has) AS n_with_comp,
       count(*) FILTER (WHERE b > 0) AS n_comp_before_fd,
       count(*) FILTER (WHERE a > 0) AS n_comp_after_fd,
       count(*) FILTER (WHERE b > 0) / count(*)::DOUBLE AS pct_comp_before_fd,
       count(*) FILTER (WHERE a > 0) / count(*)::DOUBLE AS pct_comp_after_fd
FROM (SELECT formattedindexnumber, count(*) FILTER (WHERE cat1) AS b,
             count(*) FILTER (WHERE cat2) AS a, count(complaint_id) > 0 AS has
      FROM {detail} GROUP BY formattedindexnumber)
"""

COMPLAINT_STATS_SQL = ALL_STAGES + _COMPLAINT_SUMMARY.format(detail="ccd")

COMPLAINT_MATCH_COVERAGE_SQL = ALL_STAGES + """
SELECT has_complaint, count(*) AS n_cases FROM (
  SELECT formattedindexnumber, count(complaint_id) > 0 AS has_complaint
  FROM ccd GROUP BY formattedindexnumber) GROUP BY has_complaint
"""

SAMPLE_VIOLATION_DETAIL_SQL = ALL_STAGES + "SELECT * FROM svd"
SAMPLE_VIOLATION_COUNTS_SQL = ALL_STAGES + "SELECT * FROM svc"
SAMPLE_COMPLAINT_DETAIL_SQL = ALL_STAGES + "SELECT * FROM scd"
SAMPLE_COMPLAINT_COUNTS_SQL = ALL_STAGES + "SELECT * FROM scc3"
SAMPLE_COMPLAINT_STATS_SQL = ALL_STAGES + _COMPLAINT_SUMMARY.format(detail="scd")

SAMPLE_VIOLATION_STATS_SQL = ALL_STAGES + """
, pc AS (
  SELECT formattedindexnumber,
         count(*) FILTER (WHERE cat1 AND violation_class = 'A') AS k_a,
         count(*) FILTER (WHERE cat1 AND violation_class = 'B') AS k_b,
         count(*) FILTER (WHERE cat1 AND violation_class = 'C') AS k_c,
         count(violation_id) > 0 AS has_viol,
         avg(days_open) FILTER (WHERE cat1 AND violation_class IN ('A', 'B', 'C')) AS m_days,
         avg(file_date - nov_issued_dt) FILTER (WHERE cat1 AND violation_class IN ('A', 'B', 'C'))
           AS m_upto
  FROM svd GROUP BY formattedindexnumber
)
SELECT count(*) AS n_cases,
       count(*) FILTER (WHERE has_viol) AS n_with_viol,
       count(*) FILTER (WHERE k_a > 0) AS n_with_a,
       count(*) FILTER (WHERE k_b > 0) AS n_with_b,
       count(*) FILTER (WHERE k_c > 0) AS n_with_c,
       count(*) FILTER (WHERE k_a > 0) / count(*)::DOUBLE AS pct_with_a,
       count(*) FILTER (WHERE k_b > 0) / count(*)::DOUBLE AS pct_with_b,
       count(*) FILTER (WHERE k_c > 0) / count(*)::DOUBLE AS pct_with_c,
       avg(m_days) AS avg_days_open,
       avg(m_upto) AS avg_days_open_upto_fd,
       (SELECT avg(n_b_viols) FROM svc) AS avg_n_b_viol,
       (SELECT avg(n_c_viols) FROM svc) AS avg_n_c_viol
FROM pc
"""

BURDEN_HISTOGRAM_SQL = ALL_STAGES + """
, hk AS (SELECT CAST(ceil(total_viols / 5.0 - 0.5) AS BIGINT) AS k FROM burden),
grid AS (SELECT unnest(generate_series((SELECT min(k) FROM hk), (SELECT max(k) FROM hk))) AS k)
SELECT CAST(g.k * 5 AS DOUBLE) AS bin_center, g.k * 5 - 2.5 AS bin_low, g.k * 5 + 2.5 AS bin_high,
       count(hk.k) AS n_cases
FROM grid g LEFT JOIN hk ON g.k = hk.k GROUP BY g.k
"""

SAMPLE_BURDEN_HISTOGRAM_SQL = ALL_STAGES + """
, hx AS (SELECT CAST(n_b_viols + n_c_viols AS DOUBLE) AS x FROM svc),
rng AS (SELECT min(x) AS lo, (max(x) - min(x)) / 29.0 AS w FROM hx HAVING count(*) > 0),
hb AS (SELECT CASE WHEN rng.w > 0
                   THEN greatest(0, least(29, CAST(ceil((hx.x - rng.lo) / rng.w - 0.5) AS INTEGER)))
                   ELSE 0 END AS i
       FROM hx, rng),
grid AS (SELECT unnest(generate_series(0, CASE WHEN w > 0 THEN 29 ELSE 0 END)) AS i, lo, w FROM rng)
SELECT grid.lo + grid.i * grid.w AS bin_center, grid.lo + grid.i * grid.w - grid.w / 2 AS bin_low,
       grid.lo + grid.i * grid.w + grid.w / 2 AS bin_high, count(hb.i) AS n_cases
FROM grid LEFT JOIN hb ON grid.i = hb.i GROUP BY grid.i, grid.lo, grid.w
"""

# ------------------------------------------------------------------ sheets

CODED_CASE_SUMMARY_SQL = ALL_STAGES + "SELECT * FROM ccs"
CLEAN_GENERAL_SAMPLE_SQL = ALL_STAGES + "SELECT * FROM gs"
ASSEMBLE_VIOLATION_SAMPLE_SQL = ALL_STAGES + "SELECT * FROM avs"
CLEAN_VIOLATION_SAMPLE_SQL = ALL_STAGES + "SELECT * FROM vs"

# ------------------------------------------------------------------ reports on the general sample

ABATEMENT_RATE_SQL = _freq("gs", "abatement")
REPAIRS_IN_ANSWER_RATE_SQL = _freq("gs", "repairs_in_answer")
SERVICE_DEFENSE_RATE_SQL = _freq("gs", "service_defense")
REPAIRS_IN_STIP_RATE_SQL = _freq("gs", "repairs_in_stip")
REPRESENTATION_IF_ABATED_SQL = _freq("(SELECT * FROM gs WHERE abatement = 'Yes')", "represented")
REPAIRS_BY_PUBLIC_HOUSING_SQL = _freq("(SELECT * FROM gs WHERE nycha IN ('Yes', 'No'))", "repairs_in_stip", "nycha")
REPAIRS_BY_REPRESENTATION_SQL = _freq("(SELECT * FROM gs WHERE represented IN ('Yes', 'No'))", "repairs_in_stip", "represented")
ANSWER_AND_STIP_SQL = _freq("(SELECT * FROM gs WHERE repairs_in_stip IS NOT NULL)",
                            f"({_STIP} AND {_ANS})")
STIP_AND_VIOLATION_SQL = _freq("(SELECT * FROM gs WHERE repairs_in_stip IS NOT NULL)",
                               f"({_STIP} AND {_VIOL})")
ALL_CONDITION_SIGNALS_SQL = _freq("(SELECT * FROM gs WHERE repairs_in_stip IS NOT NULL)",
                                  f"({_STIP} AND {_ANS} AND {_VIOL})")
ANY_CONDITION_SIGNAL_SQL = _freq("(SELECT * FROM gs WHERE repairs_in_stip IS NOT NULL)",
                                 f"({_STIP} OR {_ANS} OR {_VIOL})")
REPEAT_REPAIRS_SQL = _freq(f"(SELECT * FROM gs WHERE {_STIP} AND multiple_stips = 'Yes')", _MULTI)
COMPLAINTS_IF_REPAIRS_SQL = _freq(f"(SELECT * FROM gs WHERE {_STIP})", "(n_total_comp > 0)")
INSPECTION_IF_UNREPORTED_SQL = _freq(
    f"(SELECT * FROM gs WHERE {_STIP} AND n_b_viols = 0 AND n_c_viols = 0 AND n_total_comp = 0)",
    "coalesce(court_insp = 'Yes', false)")

ABATEMENT_AMOUNT_SQL = ALL_STAGES + f"""
SELECT count({_number('abatement_amt')}) AS n_known, avg({_number('abatement_amt')}) AS mean_amount
FROM gs
"""

ABATEMENT_RATE_FORMATTED_SQL = ALL_STAGES + """
, fb AS (SELECT abatement AS v FROM gs),
fc AS (
  SELECT v, false AS is_total, count(*) AS n, (SELECT count(*) FROM fb) AS d,
         CASE WHEN v IS NOT NULL THEN count(*) END AS vn, (SELECT count(v) FROM fb) AS vd
  FROM fb GROUP BY v
  UNION ALL
  SELECT NULL, true, count(*), count(*), CASE WHEN count(v) > 0 THEN count(v) END, count(v) FROM fb
)
SELECT v AS value, is_total, n,
       CASE WHEN d > 0 THEN CAST(round(n * 100 / CAST(d AS DECIMAL(38, 10)), 2)
            AS DECIMAL(38, 2))::VARCHAR || '%' ELSE '-' END AS percent,
       CASE WHEN vn IS NOT NULL AND vd > 0 THEN CAST(round(vn * 100 / CAST(vd AS DECIMAL(38, 10)), 2)
            AS DECIMAL(38, 2))::VARCHAR || '%' ELSE '-' END AS valid_percent
FROM fc
"""

VIOLATION_SHARES_SQL = ALL_STAGES + """
, agg AS (
  SELECT count(*) FILTER (WHERE n_b_viols > 0 OR n_c_viols > 0) AS n_any,
         count(*) FILTER (WHERE n_b_viols = 0 AND n_c_viols = 0) AS n_none,
         count(*) FILTER (WHERE n_b_viols > 0) AS n_b,
         count(*) FILTER (WHERE n_c_viols > 0) AS n_c,
         count(*) FILTER (WHERE n_b_viols = 0) AS n_no_b,
         count(*) FILTER (WHERE n_c_viols = 0) AS n_no_c,
         count(*) AS base
  FROM gs)
SELECT 'any' AS measure, n_any AS n, n_any / nullif(base, 0)::DOUBLE AS share FROM agg
UNION ALL SELECT 'none', n_none, n_none / nullif(base, 0)::DOUBLE FROM agg
UNION ALL SELECT 'b', n_b, n_b / nullif(base, 0)::DOUBLE FROM agg
UNION ALL SELECT 'c', n_c, n_c / nullif(base, 0)::DOUBLE FROM agg
UNION ALL SELECT 'no_b', n_no_b, n_no_b / nullif(base, 0)::DOUBLE FROM agg
UNION ALL SELECT 'no_c', n_no_c, n_no_c / nullif(base, 0)::DOUBLE FROM agg
"""

_SEVEN = f"""
  SELECT 'ans' AS cohort, abatement FROM gs WHERE {_ANS}
  UNION ALL SELECT 'stip', abatement FROM gs WHERE {_STIP}
  UNION ALL SELECT 'multi', abatement FROM gs WHERE {_MULTI}
  UNION ALL SELECT 'ans_stip', abatement FROM gs WHERE {_ANS} AND {_STIP}
  UNION ALL SELECT 'viol', abatement FROM gs WHERE {_VIOL}
  UNION ALL SELECT 'viol_ans_stip', abatement FROM gs WHERE {_VIOL} AND {_ANS} AND {_STIP}
  UNION ALL SELECT 'viol_or_ans_or_stip', abatement FROM gs WHERE {_VIOL} OR {_ANS} OR {_STIP}
"""
ABATEMENT_BY_COHORT_SQL = _freq(
    f"({_SEVEN})", "abatement", "cohort",
    "('ans'), ('stip'), ('multi'), ('ans_stip'), ('viol'), ('viol_ans_stip'), ('viol_or_ans_or_stip')",
)

_THREE = f"""
  SELECT 'control' AS cohort, * FROM gs WHERE {_CONTROL}
  UNION ALL SELECT 'stip', * FROM gs WHERE {_STIP}
  UNION ALL SELECT 'multi_ans', * FROM gs WHERE {_MULTI} AND {_ANS}
"""
JUDGMENT_BY_COHORT_SQL = _freq(
    f"(SELECT * FROM ({_THREE}) WHERE judgment IN ('Yes', 'No'))", "judgment", "cohort",
    "('control'), ('stip'), ('multi_ans')",
)

_K1 = "'DISCON', 'pay agreement', 'DEFAULT'"
_K2 = _K1 + ", 'MOVEOUT', 'TRIAL', 'Yes'"
_K3 = (_K1 + ", 'TRIAL', 'Yes', 'MOVE OUT', 'UNCLEAR', 'UNCLEEAR', 'DISCOn', 'PAY AGREEMENT', "
       "'DISMISSED', 'DECEASED', 'HOLDOVER', '7078'")
_K4 = "'DEFAULT', 'UNCLEAR', 'DISMISSED'"
_K5 = _K4 + ", 'TRIAL', 'DISCON', 'DECEASED'"

_SPLITS = """
  (VALUES ('all'), ('judgment_yes'), ('judgment_no')) sp(split)
"""


def _split_ok(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return (f"(sp.split = 'all' OR (sp.split = 'judgment_yes' AND {p}judgment = 'Yes') "
            f"OR (sp.split = 'judgment_no' AND {p}judgment = 'No'))")


DAYS_TO_PAY_BY_COHORT_SQL = ALL_STAGES + f"""
, tagged AS ({_THREE}),
kept AS (
  SELECT * FROM tagged
  WHERE days_to_pay IS NOT NULL
    AND ((cohort = 'control' AND days_to_pay NOT IN ({_K1}))
      OR (cohort <> 'control' AND days_to_pay NOT IN ({_K2})))
),
grid AS (SELECT * FROM (VALUES ('control'), ('stip'), ('multi_ans')) c(cohort), {_SPLITS})
SELECT grid.cohort, grid.split, count(kept.cohort) AS n_rows,
       CASE WHEN count({_number('kept.days_to_pay')}) = count(kept.cohort)
            THEN avg({_number('kept.days_to_pay')}) END AS mean_days_to_pay
FROM grid LEFT JOIN kept ON kept.cohort = grid.cohort
  AND (grid.split = 'all' OR (grid.split = 'judgment_yes' AND kept.judgment = 'Yes')
       OR (grid.split = 'judgment_no' AND kept.judgment = 'No'))
GROUP BY grid.cohort, grid.split
"""

_WAIT = f"({_mdy('date_of_stip')} - {_mdy('date_answer')})"

DAYS_TO_STIP_BY_COHORT_SQL = ALL_STAGES + f"""
, tagged AS ({_THREE}),
kept AS (
  SELECT cohort, CAST({_WAIT} AS BIGINT) AS wait FROM tagged
  WHERE coalesce(date_of_stip NOT IN ({_K4}), true)
    AND (cohort = 'control' OR date_answer IS NOT NULL)
),
grid AS (SELECT * FROM (VALUES ('control'), ('stip'), ('multi_ans')) c(cohort))
SELECT grid.cohort, count(kept.cohort) AS n_rows,
       CASE WHEN count(kept.wait) = count(kept.cohort) THEN avg(kept.wait) END AS mean_wait
FROM grid LEFT JOIN kept ON kept.cohort = grid.cohort GROUP BY grid.cohort
"""

JUDGMENT_CONTINGENCY_SQL = ALL_STAGES + f"""
, yn AS (SELECT * FROM ({_THREE}) WHERE judgment IN ('Yes', 'No')),
grid AS (SELECT * FROM (VALUES ('stip'), ('multi_ans')) c(cohort),
                       (VALUES ('No'), ('Yes')) j(judgment))
SELECT grid.cohort, grid.judgment,
       (SELECT count(*) FROM yn WHERE yn.cohort = grid.cohort AND yn.judgment = grid.judgment)
         AS n_cohort,
       (SELECT count(*) FROM yn WHERE yn.cohort = 'control' AND yn.judgment = grid.judgment)
         AS n_control
FROM grid
"""

# ------------------------------------------------------------------ reports on the violation sample

VS_RENT_REGULATION_SQL = _freq("vs", "rent_reg")
VS_REPAIRS_IN_ANSWER_SQL = _freq("vs", "repairs_in_answer")
VS_RECORD_IN_FILE_SQL = _freq("vs", "viol_record_in_file")
VS_INSPECTION_ORDERED_SQL = _freq("vs", "insp_ordered")


def _yes_no_subsets(col: str) -> str:
    base = (f"(SELECT 'all' AS subset, * FROM vs UNION ALL "
            f"SELECT 'yes_no', * FROM vs WHERE {col} IN ('Yes', 'No'))")
    return _freq(base, col, "subset", "('all'), ('yes_no')")


VS_REPAIRS_IN_STIP_SQL = _yes_no_subsets("repairs_in_stip")
VS_ABATEMENT_RATE_SQL = _yes_no_subsets("abatement")
VS_JUDGMENT_RATE_SQL = _yes_no_subsets("judgment")
VS_ABATEMENT_BY_REPRESENTATION_SQL = _freq("(SELECT * FROM vs WHERE represented IN ('Yes', 'No'))", "abatement", "represented")

VS_ABATEMENT_AMOUNT_SQL = ALL_STAGES + """
SELECT count(abatement_amt_num) AS n_known, avg(abatement_amt_num) AS mean_amount FROM vs
"""

VS_DAYS_TO_PAY_SQL = ALL_STAGES + f"""
, kept AS (SELECT * FROM vs WHERE days_to_pay IS NOT NULL AND days_to_pay NOT IN ({_K3})),
grid AS (SELECT * FROM {_SPLITS})
SELECT grid.split, count(kept.days_to_pay) AS n_rows,
       CASE WHEN count({_number('kept.days_to_pay')}) = count(kept.days_to_pay)
            THEN avg({_number('kept.days_to_pay')}) END AS mean_days_to_pay
FROM grid LEFT JOIN kept
  ON (grid.split = 'all' OR (grid.split = 'judgment_yes' AND kept.judgment = 'Yes')
      OR (grid.split = 'judgment_no' AND kept.judgment = 'No'))
GROUP BY grid.split
"""

VS_DAYS_TO_STIP_SQL = ALL_STAGES + f"""
, rows AS (
  SELECT CAST({_mdy('date_of_stip')} - {_mdy(f"CASE WHEN date_answer IN ({_K5}) THEN NULL ELSE date_answer END")}
              AS BIGINT) AS wait
  FROM vs
  WHERE repairs_in_stip = 'Yes'
    AND formattedindexnumber NOT IN (SELECT formattedindexnumber FROM stip_exclusions)
)
SELECT count(wait) AS n_known, avg(wait) AS mean_wait FROM rows
"""

VS_VIOLATIONS_PER_CASE_SQL = ALL_STAGES + """
, per AS (
  SELECT formattedindexnumber,
         CASE WHEN count(n_a_viols + n_b_viols + n_c_viols) = count(*)
              THEN sum(n_a_viols + n_b_viols + n_c_viols) END AS id_total
  FROM vs GROUP BY formattedindexnumber
),
r AS (SELECT vs.*, per.id_total FROM vs JOIN per USING (formattedindexnumber))
SELECT CASE WHEN count(id_total) = count(*) THEN avg(id_total) END AS mean_total,
       CASE WHEN count(n_a_viols) = count(*) THEN avg(n_a_viols) END AS mean_a,
       CASE WHEN count(n_b_viols) = count(*) THEN avg(n_b_viols) END AS mean_b,
       CASE WHEN count(n_c_viols) = count(*) THEN avg(n_c_viols) END AS mean_c
FROM r
"""


# Every statement above, by the name of the query it checks.
STUDY_SQL: dict[str, str] = {
    "extract_violations": EXTRACT_VIOLATIONS_SQL,
    "extract_complaints": EXTRACT_COMPLAINTS_SQL,
    "prepare_cases": PREPARE_CASES_SQL,
    "case_violation_detail": CASE_VIOLATION_DETAIL_SQL,
    "serious_open_at_filing": SERIOUS_OPEN_AT_FILING_SQL,
    "violation_burden": VIOLATION_BURDEN_SQL,
    "violation_stats": VIOLATION_STATS_SQL,
    "violation_match_coverage": VIOLATION_MATCH_COVERAGE_SQL,
    "case_complaint_detail": CASE_COMPLAINT_DETAIL_SQL,
    "case_complaint_counts": CASE_COMPLAINT_COUNTS_SQL,
    "complaint_stats": COMPLAINT_STATS_SQL,
    "complaint_match_coverage": COMPLAINT_MATCH_COVERAGE_SQL,
    "sample_violation_detail": SAMPLE_VIOLATION_DETAIL_SQL,
    "sample_violation_counts": SAMPLE_VIOLATION_COUNTS_SQL,
    "sample_violation_stats": SAMPLE_VIOLATION_STATS_SQL,
    "sample_complaint_detail": SAMPLE_COMPLAINT_DETAIL_SQL,
    "sample_complaint_counts": SAMPLE_COMPLAINT_COUNTS_SQL,
    "sample_complaint_stats": SAMPLE_COMPLAINT_STATS_SQL,
    "burden_histogram": BURDEN_HISTOGRAM_SQL,
    "sample_burden_histogram": SAMPLE_BURDEN_HISTOGRAM_SQL,
    "coded_case_summary": CODED_CASE_SUMMARY_SQL,
    "clean_general_sample": CLEAN_GENERAL_SAMPLE_SQL,
    "assemble_violation_sample": ASSEMBLE_VIOLATION_SAMPLE_SQL,
    "clean_violation_sample": CLEAN_VIOLATION_SAMPLE_SQL,
    "abatement_rate": ABATEMENT_RATE_SQL,
    "abatement_rate_formatted": ABATEMENT_RATE_FORMATTED_SQL,
    "abatement_amount": ABATEMENT_AMOUNT_SQL,
    "representation_if_abated": REPRESENTATION_IF_ABATED_SQL,
    "repairs_in_answer_rate": REPAIRS_IN_ANSWER_RATE_SQL,
    "service_defense_rate": SERVICE_DEFENSE_RATE_SQL,
    "repairs_in_stip_rate": REPAIRS_IN_STIP_RATE_SQL,
    "repairs_by_public_housing": REPAIRS_BY_PUBLIC_HOUSING_SQL,
    "repairs_by_representation": REPAIRS_BY_REPRESENTATION_SQL,
    "violation_shares": VIOLATION_SHARES_SQL,
    "answer_and_stip": ANSWER_AND_STIP_SQL,
    "stip_and_violation": STIP_AND_VIOLATION_SQL,
    "all_condition_signals": ALL_CONDITION_SIGNALS_SQL,
    "any_condition_signal": ANY_CONDITION_SIGNAL_SQL,
    "repeat_repairs": REPEAT_REPAIRS_SQL,
    "complaints_if_repairs": COMPLAINTS_IF_REPAIRS_SQL,
    "inspection_if_unreported": INSPECTION_IF_UNREPORTED_SQL,
    "abatement_by_cohort": ABATEMENT_BY_COHORT_SQL,
    "judgment_by_cohort": JUDGMENT_BY_COHORT_SQL,
    "days_to_pay_by_cohort": DAYS_TO_PAY_BY_COHORT_SQL,
    "days_to_stip_by_cohort": DAYS_TO_STIP_BY_COHORT_SQL,
    "judgment_contingency": JUDGMENT_CONTINGENCY_SQL,
    "vs_rent_regulation": VS_RENT_REGULATION_SQL,
    "vs_repairs_in_answer": VS_REPAIRS_IN_ANSWER_SQL,
    "vs_repairs_in_stip": VS_REPAIRS_IN_STIP_SQL,
    "vs_abatement_rate": VS_ABATEMENT_RATE_SQL,
    "vs_abatement_amount": VS_ABATEMENT_AMOUNT_SQL,
    "vs_record_in_file": VS_RECORD_IN_FILE_SQL,
    "vs_inspection_ordered": VS_INSPECTION_ORDERED_SQL,
    "vs_judgment_rate": VS_JUDGMENT_RATE_SQL,
    "vs_days_to_pay": VS_DAYS_TO_PAY_SQL,
    "vs_days_to_stip": VS_DAYS_TO_STIP_SQL,
    "vs_violations_per_case": VS_VIOLATIONS_PER_CASE_SQL,
    "vs_abatement_by_representation": VS_ABATEMENT_BY_REPRESENTATION_SQL,
}
