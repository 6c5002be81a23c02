"""The audit queries restated as plain SQL for DuckDB, on top of the study's statements."""

from __future__ import annotations

from .study_sql import STUDY_SQL

VIOLATION_LATEST_VERSION_SQL = """
SELECT DISTINCT v.* FROM code_violations v
WHERE loaded_at IS NOT DISTINCT FROM
    (SELECT max(loaded_at) FROM code_violations w WHERE w.violation_id = v.violation_id)
"""

SAMPLE_VIOLATION_OPEN_COUNTS_SQL = f"""
SELECT formattedindexnumber,
    count(*) FILTER (cat1 AND violation_class = 'B') AS n_b_viols,
    count(*) FILTER (cat1 AND violation_class = 'C') AS n_c_viols
FROM ({STUDY_SQL["sample_violation_detail"]}) GROUP BY 1
"""

BUILDING_HOTSPOTS_SQL = f"""
WITH d AS (
    SELECT *, coalesce(cat1 AND violation_class IN ('B', 'C'), false) AS serious
    FROM ({STUDY_SQL["case_violation_detail"]}) WHERE classification = 'Non-Payment'
), b AS (
    SELECT bbl, count(DISTINCT formattedindexnumber) AS n_cases,
        count(DISTINCT formattedindexnumber) FILTER (serious) AS n_open_cases,
        count(DISTINCT violation_id) FILTER (serious) AS n_open_violations
    FROM d GROUP BY bbl
)
SELECT *, n_open_cases / n_cases AS share_open, rank() OVER (ORDER BY n_open_cases DESC) AS building_rank FROM b
"""

OPEN_OR_CLEARED_AT_FILING_SQL = f"""
WITH d AS (
    SELECT DISTINCT formattedindexnumber, file_date, violation_id
    FROM ({STUDY_SQL["case_violation_detail"]}) WHERE cat1 AND violation_class IN ('B', 'C')
), r AS (
    SELECT d.*, (SELECT max(loaded_at) FROM code_violations v
        WHERE v.violation_id = d.violation_id AND v.loaded_at < CAST(d.file_date AS TIMESTAMP)) AS last
    FROM d
), s AS (
    SELECT r.*, last IS NULL AS unseen, EXISTS (SELECT 1 FROM code_violations v
        WHERE v.violation_id = r.violation_id AND v.loaded_at = last AND current_status = 'VIOLATION CLOSED') AS closed
    FROM r
)
SELECT formattedindexnumber, count(*) AS n_by_rule, count(*) FILTER (NOT unseen AND NOT closed) AS n_open,
    count(*) FILTER (closed) AS n_closed, count(*) FILTER (unseen) AS n_unseen
FROM s GROUP BY 1
"""

COMPLAINT_FOLLOW_UP_SQL = f"""
WITH c AS (SELECT DISTINCT ON (complaint_id) * FROM ({STUDY_SQL["extract_complaints"]})),
f AS (
    SELECT complaint_type, rec_dt, (SELECT min(nov_issued_dt) FROM code_violations v
        WHERE v.bbl = c.bbl AND v.apartment = c.apartment AND nov_issued_dt BETWEEN rec_dt AND rec_dt + 365) AS notice
    FROM c
)
SELECT complaint_type, year(rec_dt) AS rec_year, count(*) AS n_complaints, count(notice) AS n_followed,
    count(notice) / count(*) AS share_followed, avg(notice - rec_dt) AS mean_days
FROM f GROUP BY 1, 2
"""

AUDIT_SQL: dict[str, str] = {
    "violation_latest_version": VIOLATION_LATEST_VERSION_SQL,
    "sample_violation_open_counts": SAMPLE_VIOLATION_OPEN_COUNTS_SQL,
    "building_hotspots": BUILDING_HOTSPOTS_SQL,
    "open_or_cleared_at_filing": OPEN_OR_CLEARED_AT_FILING_SQL,
    "complaint_follow_up": COMPLAINT_FOLLOW_UP_SQL,
}
