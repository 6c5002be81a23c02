"""Whether bad housing conditions buy tenants easier settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import is_in, is_value
from ..operators.quantile import exact_median
from ..operators.tabulate import cohort_tags
from .reports import YES_NO, ans, control, stip, viol
from .sheets import clean_general_sample
from .tables import StudyTables, study_query

# Days to pay written as a plain number; status words and other text are left out.
PLAIN_NUMBER = r"^\d+(\.\d+)?$"
STRATA = ("all", "represented_yes", "represented_no", "nycha_yes", "nycha_no")
CONDITIONS = ("none", "some")
OUTCOMES = ("judgment_short", "judgment_long", "no_judgment_short", "no_judgment_long")


@study_query
def settlement_tradeoff(t: StudyTables) -> DataFrame:
    """Settlements by judgment and length of the pay period, for cases with and without bad conditions.

    Counts coded cases with a known judgment and number of days to pay, among all and by
    representation and public housing. Conditions are bad (``some``) with a class B or C
    violation or with repairs in answer or settlement, and ``none`` if all of these are
    known to be absent. A pay period is long above the median of all these cases.
    Always ten rows; the share of long periods without judgment is null where n is 0.
    """
    coded = clean_general_sample(t).where(is_in("judgment", YES_NO) & F.col("days_to_pay").rlike(PLAIN_NUMBER))
    coded = coded.withColumn("days", F.col("days_to_pay").cast("double"))
    median = exact_median(coded.select("days"), "days").scalar()
    judged = F.when(F.col("judgment") == "Yes", "judgment").otherwise("no_judgment")
    outcome = F.concat_ws("_", judged, F.when(F.col("days") > median, "long").otherwise("short"))
    rows = cohort_tags(coded.withColumn("outcome", outcome), {"none": control(), "some": viol() | ans() | stip()}, "conditions")
    strata = {"all": F.lit(True)} | {f"{c}_{v.lower()}": is_value(c, v) for c in ("represented", "nycha") for v in YES_NO}
    rows = cohort_tags(rows, strata, "stratum").select("stratum", "conditions", "outcome")

    each = F.explode(F.array(*map(F.lit, STRATA))).alias("stratum")
    listed = t.spark.range(1).select(each).select("stratum", F.explode(F.array(*map(F.lit, CONDITIONS))).alias("conditions"), F.lit(None).cast("string").alias("outcome"))
    counts = rows.union(listed).groupBy("stratum", "conditions").agg(
        F.count("outcome").alias("n"), *(F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES)
    )
    return counts.withColumn("share_no_judgment_long", F.try_divide("no_judgment_long", "n"))
