"""Declared schemas of the study's source tables and a reader that enforces them.

Reading with a declared schema keeps ids and building keys as text (a key
such as ``0012345678`` must not become a number) and prunes the scan to the
columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .csv import csv_table

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COURT_CASES = _schema(
    ("formattedindexnumber", S), ("bbl", S), ("std_addr", S), ("propertyaddress", S),
    ("court", S), ("propertytype", S), ("classification", S), ("causeofaction", S),
    ("file_date", S), ("ans_date", S),
)

CASE_FIXES = _schema(("formattedindexnumber", S), ("fixed_bbl", S), ("fixed_std_addr", S))

CODE_VIOLATIONS = _schema(
    ("violation_id", L), ("bbl", S), ("apartment", S), ("violation_class", S),
    ("nov_issued_dt", D), ("orig_cert_by_dt", D), ("current_status", S),
    ("novdescription", S), ("loaded_at", TS),
)

TENANT_COMPLAINTS = _schema(
    ("complaint_id", L), ("bbl", S), ("apartment", S), ("rec_dt", S),
    ("complaint_type", S), ("status", S), ("loaded_at", TS),
)

CODING_SHEET = _schema(
    ("formattedindexnumber", S), ("coder", S), ("date_answer", S), ("repairs_in_answer", S),
    ("service_defense", S), ("date_of_stip", S), ("days_to_pay", S), ("judgment", S),
    ("notes", S), ("repairs_in_stip", S), ("stip_type", S), ("multiple_stips", S),
    ("repairs_in_multiple_stips_stip_osc", S), ("abatement", S), ("abatement_amt", S),
    ("court_insp", S), ("nycha", S), ("represented", S),
)

VIOLATION_SHEET = _schema(
    ("formattedindexnumber", S), ("rent_reg", S), ("date_answer", S),
    ("repairs_in_answer", S), ("date_of_stip", S), ("days_to_pay", S), ("judgment", S),
    ("repairs_in_stip", S), ("abatement", S), ("abatement_amt", S),
    ("viol_record_in_file", S), ("represented", S), ("insp_ordered", S),
)

STIP_EXCLUSIONS = _schema(("formattedindexnumber", S), ("reason", S))

SCHEMAS: dict[str, T.StructType] = {
    "court_cases": COURT_CASES,
    "case_fixes": CASE_FIXES,
    "code_violations": CODE_VIOLATIONS,
    "tenant_complaints": TENANT_COMPLAINTS,
    "coding_sheet": CODING_SHEET,
    "violation_sheet": VIOLATION_SHEET,
    "stip_exclusions": STIP_EXCLUSIONS,
}


def read_table(spark: SparkSession, root: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read ``{root}/{name}.parquet`` (or ``.csv``) with the table's declared schema."""
    path = f"{root.rstrip('/')}/{name}.{file_format}"
    if file_format == "csv":
        return csv_table(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)
