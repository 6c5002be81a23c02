"""Hand-coded case sheets: attach linkage counts and clean them for reporting.

The sheets are read as text; every cleaning rule is an exact, case-sensitive
value rule applied in one projection, so the sheets can grow with the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_mdy
from ..functions.text import nullify_tokens, parse_currency, trim_text
from ..operators.clean import fill_nulls, normalize_headers, recode_values
from ..operators.link import enrich_join
from ..sources.sinks import write_and_reload
from ..sources.tables import CODING_SHEET, VIOLATION_SHEET
from .linkage import (
    ID,
    sample_complaint_counts,
    sample_violation_counts,
    serious_open_at_filing,
)
from .tables import StudyTables, study_query

# Values the general sample's coders used for "unknown".
GENERAL_NULL_TOKENS = ("", "NA", "N/A", "N/A (No stip)")
# Values the violation sample's coders used for "unknown".
VIOLATION_NULL_TOKENS = ("", "NA", "N/A")

SHEET_COLUMNS = [f.name for f in CODING_SHEET.fields]
VIOLATION_SHEET_COLUMNS = [f.name for f in VIOLATION_SHEET.fields]
VIOLATION_COUNT_COLUMNS = ["n_b_viols", "n_c_viols", "cat1", "cat2", "cat3", "avg_days_open"]
COMPLAINT_COUNT_COLUMNS = ["n_comp_before_fd", "n_comp_after_fd", "n_total_comp"]


@study_query
def coded_case_summary(t: StudyTables, output: str | None = None) -> DataFrame:
    """The coding sheet with each case's violation and complaint counts attached.

    The sheet id is trimmed and rows without one dropped; other sheet columns
    are unchanged. Complaint counts are attached only where all three are
    known. Repeated sheet ids give repeated rows. With ``output``, the joined
    sheet is written there as a table and read back.
    """

    def build() -> DataFrame:
        sheet = t.table("coding_sheet").withColumn(ID, trim_text(F.col(ID)))
        sheet = sheet.where(F.col(ID).isNotNull() & (F.col(ID) != ""))
        viol = sample_violation_counts(t).select(ID, *VIOLATION_COUNT_COLUMNS)
        comp = sample_complaint_counts(t).dropna(subset=COMPLAINT_COUNT_COLUMNS)
        joined = enrich_join(sheet, ID, viol, comp)
        return joined.select(*SHEET_COLUMNS, *VIOLATION_COUNT_COLUMNS, *COMPLAINT_COUNT_COLUMNS)

    df = t.stage("coded_case_summary", build)
    return write_and_reload(df, output) if output else df


@study_query
def clean_general_sample(t: StudyTables, output: str | None = None) -> DataFrame:
    """The coded general sample ready for reporting.

    Text is trimmed; the coders' unknown markers become null; the typo ``Ues``
    in repairs_in_stip becomes ``Yes``; missing B, C and complaint totals
    become 0. Status words such as ``DISCON`` stay as text.
    """

    def build() -> DataFrame:
        df = normalize_headers(coded_case_summary(t))
        df = df.select(
            *[nullify_tokens(trim_text(F.col(c)), GENERAL_NULL_TOKENS).alias(c)
              if c in SHEET_COLUMNS else F.col(c) for c in df.columns]
        )
        df = recode_values(df, "repairs_in_stip", {"Ues": "Yes"})
        return fill_nulls(df, {"n_b_viols": 0, "n_c_viols": 0, "n_total_comp": 0})

    df = t.stage("clean_general_sample", build)
    return write_and_reload(df, output) if output else df


@study_query
def assemble_violation_sample(t: StudyTables) -> DataFrame:
    """The violation sheet with each case's open-at-filing class counts.

    Only sheet rows whose trimmed id is a case with a B or C violation open at
    filing are kept.
    """

    def build() -> DataFrame:
        sheet = t.table("violation_sheet").withColumn(ID, trim_text(F.col(ID)))
        counts = serious_open_at_filing(t).select(ID, "n_a_viols", "n_b_viols", "n_c_viols")
        return sheet.join(counts, ID, "inner").select(
            *VIOLATION_SHEET_COLUMNS, "n_a_viols", "n_b_viols", "n_c_viols"
        )

    return t.stage("assemble_violation_sample", build)


@study_query
def clean_violation_sample(t: StudyTables, output: str | None = None) -> DataFrame:
    """The violation sample ready for reporting.

    Text is trimmed and the unknown markers nulled; ``NO`` in abatement becomes
    ``No``; a month-first answer or settlement date written with a year before
    1900 is nulled; abatement_amt_num is the amount with ``$``, ``,`` and blanks
    removed, read as a number.
    """

    def build() -> DataFrame:
        df = normalize_headers(assemble_violation_sample(t))
        df = df.select(
            *[nullify_tokens(trim_text(F.col(c)), VIOLATION_NULL_TOKENS).alias(c)
              if c in VIOLATION_SHEET_COLUMNS else F.col(c) for c in df.columns]
        )
        df = recode_values(df, "abatement", {"NO": "No"})
        df = df.withColumns({
            c: F.when(~F.coalesce(F.year(parse_date_mdy(c)) < 1900, F.lit(False)), F.col(c))
            for c in ("date_of_stip", "date_answer")
        })
        return df.withColumn("abatement_amt_num", parse_currency(F.col("abatement_amt")))

    df = t.stage("clean_violation_sample", build)
    return write_and_reload(df, output) if output else df
