"""Date-bounded extracts of the two event sources.

Both are a single scan with a filter: the violation windows compare stored
dates, so they are pushed into the Parquet scan; the complaint date is text
and is parsed on the executors before filtering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_mdy
from ..sources.sinks import write_and_reload
from .tables import StudyTables, study_query

NOTICE_WINDOW = ("2015-01-01", "2016-12-31")
CERTIFY_WINDOW = ("2016-01-01", "2017-12-31")
RECEIVED_WINDOW = ("2015-01-01", "2017-12-31")

VIOLATION_COLUMNS = [
    "violation_id", "bbl", "apartment", "violation_class", "nov_issued_dt",
    "orig_cert_by_dt", "current_status", "novdescription", "loaded_at",
]
COMPLAINT_COLUMNS = [
    "complaint_id", "bbl", "apartment", "rec_dt", "complaint_type", "status", "loaded_at",
]


def _between(col: str, window: tuple[str, str]):
    return F.col(col).between(F.lit(window[0]).cast("date"), F.lit(window[1]).cast("date"))


@study_query
def extract_violations(
    t: StudyTables,
    notice_window: tuple[str, str] = NOTICE_WINDOW,
    certify_window: tuple[str, str] = CERTIFY_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Violations whose notice and certify-by dates both lie in their (inclusive) windows.

    Rows pass through unchanged, repeated rows and later versions included; a
    null in either date drops the row. With ``output``, the extract is written
    there as a table (replacing the previous run) and read back.
    """

    def build() -> DataFrame:
        v = t.table("code_violations")
        return v.where(
            _between("nov_issued_dt", notice_window) & _between("orig_cert_by_dt", certify_window)
        ).select(*VIOLATION_COLUMNS)

    key = f"extract_violations:{notice_window}:{certify_window}"
    df = t.stage(key, build)
    return write_and_reload(df, output) if output else df


@study_query
def extract_complaints(
    t: StudyTables,
    received_window: tuple[str, str] = RECEIVED_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Complaints received in the window, with the month-first ``rec_dt`` parsed to a date.

    Two-digit years 69-99 mean 19xx; invalid text and null are dropped. With
    ``output``, the extract is written there as a table and read back.
    """

    def build() -> DataFrame:
        c = t.table("tenant_complaints")
        parsed = c.withColumn("rec_dt", parse_date_mdy(F.col("rec_dt")))
        return parsed.where(_between("rec_dt", received_window)).select(*COMPLAINT_COLUMNS)

    df = t.stage(f"extract_complaints:{received_window}", build)
    return write_and_reload(df, output) if output else df
