"""Entries of the hand-coded sheets that need a second look."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_mdy
from ..functions.text import nullify_tokens, trim_text
from .linkage import ID
from .reports import YES_NO
from .sheets import GENERAL_NULL_TOKENS
from .tables import StudyTables, study_query

SHEETS = ("coding_sheet", "violation_sheet")
YES_NO_FIELDS = ("repairs_in_answer", "repairs_in_stip", "judgment", "abatement")
# Years in which a case filed in 2016 can settle.
STIP_YEARS = (2016, 2018)


def _rules() -> list[tuple[str, str, Column]]:
    """Problem, field and condition of each rule; a rule over the id's other rows reads its counts."""
    settled, answered = parse_date_mdy("date_of_stip"), parse_date_mdy("date_answer")
    return [
        ("missing_id", ID, F.col(ID).isNull()),
        ("unknown_case", ID, F.col(ID).isNotNull() & F.col("is_case").isNull()),
        ("repeated_id", ID, F.col("id_rows") > 1),
        *(("not_yes_no", c, ~F.col(c).isin(*YES_NO)) for c in YES_NO_FIELDS),
        ("stip_year", "date_of_stip", ~F.year(settled).between(*STIP_YEARS)),
        ("stip_before_answer", "date_of_stip", settled < answered),
    ]


@study_query
def coding_anomalies(t: StudyTables) -> DataFrame:
    """One row per sheet row, problem and field: sheet, case id, problem, field and the field's value.

    Problems: missing, unknown and repeated case ids; answers that are neither Yes nor No;
    settlement dates outside 2016 to 2018 or before the answer. Text is trimmed, and the
    coders' markers for unknown are null, which is a problem only for the id. Text that is
    no month-first date raises no date problem.
    """
    fields = (ID, *YES_NO_FIELDS, "date_answer", "date_of_stip")
    clean = lambda c: nullify_tokens(trim_text(F.col(c)), GENERAL_NULL_TOKENS).alias(c)
    one, other = (t.table(name).select(F.lit(name).alias("sheet"), *map(clean, fields)) for name in SHEETS)
    rows = one.union(other)
    repeats = rows.where(F.col(ID).isNotNull()).groupBy("sheet", ID).agg(F.count(F.lit(1)).alias("id_rows"))
    cases = t.table("court_cases").select(ID, F.lit(True).alias("is_case")).distinct()
    rows = rows.join(repeats, ["sheet", ID], "left").join(cases, ID, "left")

    found = [
        F.when(condition, F.struct(F.lit(problem).alias("problem"), F.lit(field).alias("field"), F.col(field).alias("value")))
        for problem, field, condition in _rules()
    ]
    return rows.select("sheet", ID, F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))
