"""Report tables on the cleaned samples: frequencies, cohort means and tests.

Every report reads one cleaned sample (or both) once. Overlapping cohorts and
subsets are handled with tags (one exploded row per membership) or with
conditional aggregates in a single pass, never by re-reading the sample per
cohort. Results are small tables with explicit label columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date_mdy
from ..functions.nulls import is_in, is_value
from ..functions.text import parse_number
from ..operators.aggregate import partition_total
from ..operators.histogram import histogram_by_count, histogram_by_width
from ..operators.inference import (
    chi_square_2x2,
    fisher_exact_test,
    welch_from_stats,
)
from ..operators.tabulate import Frequency, frequency_table_formatted, frequency_tables
from .linkage import ID, sample_violation_counts, violation_burden
from .sheets import clean_general_sample, clean_violation_sample
from .tables import StudyTables, study_query

# Status words that are not a number of days to pay, per sample and cohort.
K1 = ("DISCON", "pay agreement", "DEFAULT")
K2 = K1 + ("MOVEOUT", "TRIAL", "Yes")
K3 = K1 + ("TRIAL", "Yes", "MOVE OUT", "UNCLEAR", "UNCLEEAR", "DISCOn", "PAY AGREEMENT",
           "DISMISSED", "DECEASED", "HOLDOVER", "7078")
# Settlement-date words that exclude a case from the wait between answer and settlement.
K4 = ("DEFAULT", "UNCLEAR", "DISMISSED")
K5 = K4 + ("TRIAL", "DISCON", "DECEASED")

YES_NO = ("Yes", "No")
SPLITS = ("all", "judgment_yes", "judgment_no")


# --------------------------------------------------------------------------- predicates


def ans() -> Column:
    return is_value("repairs_in_answer", "Yes")


def stip() -> Column:
    return is_value("repairs_in_stip", "Yes")


def multi() -> Column:
    return is_value("repairs_in_multiple_stips_stip_osc", "Yes")


def viol() -> Column:
    return F.coalesce(F.col("n_b_viols") > 0, F.lit(False)) | F.coalesce(
        F.col("n_c_viols") > 0, F.lit(False))


def control() -> Column:
    return F.coalesce(
        (F.col("n_b_viols") == 0) & (F.col("n_c_viols") == 0), F.lit(False)
    ) & is_value("repairs_in_answer", "No") & is_value("repairs_in_stip", "No")


def split_predicates() -> dict[str, Column]:
    return {
        "all": F.lit(True),
        "judgment_yes": is_value("judgment", "Yes"),
        "judgment_no": is_value("judgment", "No"),
    }


def pay_value(tokens: Sequence[str]) -> tuple[Column, Column]:
    """(kept, value) of days_to_pay under a token list: tokens and nulls are not kept."""
    d = F.col("days_to_pay")
    kept = d.isNotNull() & ~is_in(d, tokens)
    return kept, parse_number(d)


def wait_days() -> Column:
    """Days from answer to settlement, both month-first dates; negatives stay."""
    return F.datediff(parse_date_mdy(F.col("date_of_stip")), parse_date_mdy(F.col("date_answer")))


# --------------------------------------------------------------------------- helpers


def stacked_aggregates(
    df: DataFrame, cells: Sequence[tuple[Mapping[str, str], Mapping[str, Column]]]
) -> DataFrame:
    """Several labelled groups of aggregates in one pass, returned as one row per cell.

    Each cell is (labels, aggregates). All aggregates are computed in a single
    global aggregation (partial per partition, then one merge), then the one
    result row is unpivoted into the cells.
    """
    exprs, structs = [], []
    for i, (labels, aggs) in enumerate(cells):
        fields = [F.lit(v).cast("string").alias(k) for k, v in labels.items()]
        for name, e in aggs.items():
            alias = f"__c{i}_{name}"
            exprs.append(e.alias(alias))
            fields.append(F.col(alias).alias(name))
        structs.append(F.struct(*fields))
    one = df.agg(*exprs)
    return one.select(F.explode(F.array(*structs)).alias("__cell")).select("__cell.*")


def _strict_mean_if(cond: Column, value: Column) -> Column:
    """Mean of ``value`` over rows meeting ``cond``; null if one of them is null or none."""
    return F.when(
        F.count(F.when(cond, F.lit(1))) == F.count(F.when(cond, value)),
        F.avg(F.when(cond, value)),
    )


def _welch_cell(x_cond: Column, x_val: Column, y_cond: Column, y_val: Column) -> dict[str, Column]:
    xv, yv = F.when(x_cond, x_val), F.when(y_cond, y_val)
    return {
        "n_x": F.count(xv), "n_y": F.count(yv),
        "mean_x": F.avg(xv), "mean_y": F.avg(yv),
        "var_x": F.var_samp(xv), "var_y": F.var_samp(yv),
    }


def _general(t: StudyTables) -> DataFrame:
    return clean_general_sample(t)


def _violation(t: StudyTables) -> DataFrame:
    return clean_violation_sample(t)


# --------------------------------------------------------------------------- frequency tables


def general_frequencies() -> dict[str, Frequency]:
    """The frequency tables of the general sample by query name."""
    abated, settled, judged = is_value("abatement", "Yes"), F.col("repairs_in_stip").isNotNull(), is_in("judgment", YES_NO)
    unreported = (F.col("n_b_viols") == 0) & (F.col("n_c_viols") == 0) & (F.col("n_total_comp") == 0)
    return {
        "abatement_rate": Frequency("abatement"),
        "representation_if_abated": Frequency("represented", abated),
        "repairs_in_answer_rate": Frequency("repairs_in_answer"),
        "service_defense_rate": Frequency("service_defense"),
        "repairs_in_stip_rate": Frequency("repairs_in_stip"),
        "repairs_by_public_housing": Frequency("repairs_in_stip", group="nycha", cohorts=_yes_and_no("nycha"), listed=False),
        "repairs_by_representation": Frequency("repairs_in_stip", group="represented", cohorts=_yes_and_no("represented"), listed=False),
        "answer_and_stip": Frequency(stip() & ans(), settled),
        "stip_and_violation": Frequency(stip() & viol(), settled),
        "all_condition_signals": Frequency(stip() & ans() & viol(), settled),
        "any_condition_signal": Frequency(stip() | ans() | viol(), settled),
        "repeat_repairs": Frequency(multi(), stip() & is_value("multiple_stips", "Yes")),
        "complaints_if_repairs": Frequency(F.col("n_total_comp") > 0, stip()),
        "inspection_if_unreported": Frequency(is_value("court_insp", "Yes"), stip() & unreported),
        "abatement_by_cohort": Frequency("abatement", group="cohort", cohorts=seven_cohorts()),
        "judgment_by_cohort": Frequency("judgment", judged, "cohort", outcome_cohorts()),
    }


def violation_frequencies() -> dict[str, Frequency]:
    """The frequency tables of the violation sample by query name."""
    subsets = lambda c: Frequency(c, group="subset", cohorts={"all": F.lit(True), "yes_no": is_in(c, YES_NO)})
    return {
        "vs_rent_regulation": Frequency("rent_reg"),
        "vs_repairs_in_answer": Frequency("repairs_in_answer"),
        "vs_repairs_in_stip": subsets("repairs_in_stip"),
        "vs_abatement_rate": subsets("abatement"),
        "vs_record_in_file": Frequency("viol_record_in_file"),
        "vs_inspection_ordered": Frequency("insp_ordered"),
        "vs_judgment_rate": subsets("judgment"),
        "vs_abatement_by_representation": Frequency("abatement", group="represented", cohorts=_yes_and_no("represented"), listed=False),
    }


def _yes_and_no(column: str) -> dict[str, Column]:
    return {v: is_value(column, v) for v in YES_NO}


def all_frequencies(t: StudyTables) -> DataFrame:
    """Every frequency table of the study, counted in one pass over each sample."""
    general = frequency_tables(_general(t), general_frequencies())
    return general.union(frequency_tables(_violation(t), violation_frequencies()))


def _frequencies(t: StudyTables, tables: dict[str, Frequency], name: str) -> DataFrame:
    """One frequency table: from the written ones of a full run, else counted on its own."""
    sample = _violation if name.startswith("vs_") else _general
    rows = t.kept("frequencies")
    if rows is None:
        rows = frequency_tables(sample(t), {name: tables[name]})
    group = tables[name].group
    labels = [F.col("cohort").alias(group)] if group else []
    return rows.where(F.col("name") == name).select(*labels, "value", "is_total", "n", "percent", "valid_percent")


# --------------------------------------------------------------------------- part I


@study_query
def abatement_rate(t: StudyTables) -> DataFrame:
    """Frequency of abatement outcomes in the coded general sample."""
    return _frequencies(t, general_frequencies(), "abatement_rate")


@study_query
def abatement_rate_formatted(t: StudyTables, digits: int = 2) -> DataFrame:
    """Abatement frequencies with report-formatted percentages (``90.63%``)."""
    return frequency_table_formatted(_general(t), "abatement", digits=digits)


@study_query
def abatement_amount(t: StudyTables) -> DataFrame:
    """Mean abatement amount where it is a plain number (no currency cleaning)."""
    amt = parse_number(F.col("abatement_amt"))
    return _general(t).agg(F.count(amt).alias("n_known"), F.avg(amt).alias("mean_amount"))


@study_query
def representation_if_abated(t: StudyTables) -> DataFrame:
    """Representation among general-sample cases that won an abatement."""
    return _frequencies(t, general_frequencies(), "representation_if_abated")


@study_query
def repairs_in_answer_rate(t: StudyTables) -> DataFrame:
    """Share of general-sample cases whose answer raised repairs."""
    return _frequencies(t, general_frequencies(), "repairs_in_answer_rate")


@study_query
def service_defense_rate(t: StudyTables) -> DataFrame:
    """Share of general-sample cases that raised a service defense."""
    return _frequencies(t, general_frequencies(), "service_defense_rate")


@study_query
def repairs_in_stip_rate(t: StudyTables) -> DataFrame:
    """Share of general-sample cases whose settlement included repairs."""
    return _frequencies(t, general_frequencies(), "repairs_in_stip_rate")


@study_query
def repairs_by_public_housing(t: StudyTables) -> DataFrame:
    """Repairs in settlement, for public-housing and other cases."""
    return _frequencies(t, general_frequencies(), "repairs_by_public_housing")


@study_query
def repairs_by_representation(t: StudyTables) -> DataFrame:
    """Repairs in settlement, for tenants with and without counsel."""
    return _frequencies(t, general_frequencies(), "repairs_by_representation")


@study_query
def violation_shares(t: StudyTables, base: int | None = None) -> DataFrame:
    """Shares of sample cases with any, no, B and C violations, over ``base`` (default: all rows)."""
    b, c = F.col("n_b_viols"), F.col("n_c_viols")
    measures = {
        "any": (b > 0) | (c > 0),
        "none": (b == 0) & (c == 0),
        "b": b > 0,
        "c": c > 0,
        "no_b": b == 0,
        "no_c": c == 0,
    }
    den = F.lit(base).cast("double") if base is not None else F.count(F.lit(1)).cast("double")
    cells = []
    for name, cond in measures.items():
        n = F.count(F.when(F.coalesce(cond, F.lit(False)), F.lit(1)))
        cells.append(({"measure": name}, {"n": n, "share": F.try_divide(n.cast("double"), den)}))
    return stacked_aggregates(_general(t), cells)


@study_query
def answer_and_stip(t: StudyTables) -> DataFrame:
    """Cases whose settlement and answer both raised repairs (rows with a known settlement)."""
    return _frequencies(t, general_frequencies(), "answer_and_stip")


@study_query
def stip_and_violation(t: StudyTables) -> DataFrame:
    """Cases whose settlement raised repairs in a unit with a B or C violation."""
    return _frequencies(t, general_frequencies(), "stip_and_violation")


@study_query
def all_condition_signals(t: StudyTables) -> DataFrame:
    """Cases where settlement, answer and violation record all signal bad conditions."""
    return _frequencies(t, general_frequencies(), "all_condition_signals")


@study_query
def any_condition_signal(t: StudyTables) -> DataFrame:
    """Cases where settlement, answer or violation record signals bad conditions."""
    return _frequencies(t, general_frequencies(), "any_condition_signal")


@study_query
def repeat_repairs(t: StudyTables) -> DataFrame:
    """Among repair settlements with several stipulations, how often repairs recur."""
    return _frequencies(t, general_frequencies(), "repeat_repairs")


@study_query
def complaints_if_repairs(t: StudyTables) -> DataFrame:
    """Among repair settlements, cases that also had tenant complaints."""
    return _frequencies(t, general_frequencies(), "complaints_if_repairs")


@study_query
def inspection_if_unreported(t: StudyTables) -> DataFrame:
    """Court-ordered inspections among repair settlements with no violation or complaint."""
    return _frequencies(t, general_frequencies(), "inspection_if_unreported")


# --------------------------------------------------------------------------- part II


def seven_cohorts() -> dict[str, Column]:
    return {
        "ans": ans(),
        "stip": stip(),
        "multi": multi(),
        "ans_stip": ans() & stip(),
        "viol": viol(),
        "viol_ans_stip": viol() & ans() & stip(),
        "viol_or_ans_or_stip": viol() | ans() | stip(),
    }


def outcome_cohorts() -> dict[str, Column]:
    return {"control": control(), "stip": stip(), "multi_ans": multi() & ans()}


# Which days-to-pay token list each cohort uses.
COHORT_PAY_TOKENS = {"control": K1, "stip": K2, "multi_ans": K2}


@study_query
def abatement_by_cohort(t: StudyTables) -> DataFrame:
    """Abatement rates within seven overlapping repair/violation cohorts."""
    return _frequencies(t, general_frequencies(), "abatement_by_cohort")


@study_query
def judgment_by_cohort(t: StudyTables) -> DataFrame:
    """Judgment rates (Yes/No rows) for the control, repair-settlement and repeat-repair cohorts."""
    return _frequencies(t, general_frequencies(), "judgment_by_cohort")


@study_query
def days_to_pay_by_cohort(t: StudyTables) -> DataFrame:
    """Strict mean days to pay per cohort, over all rows and by judgment."""
    cohorts, splits = outcome_cohorts(), split_predicates()
    cells = []
    for cname, cpred in cohorts.items():
        kept, value = pay_value(COHORT_PAY_TOKENS[cname])
        for sname, spred in splits.items():
            cond = cpred & spred & kept
            cells.append((
                {"cohort": cname, "split": sname},
                {"n_rows": F.count(F.when(cond, F.lit(1))),
                 "mean_days_to_pay": _strict_mean_if(cond, value)},
            ))
    return stacked_aggregates(_general(t), cells)


def _stip_wait_kept(cohort: str) -> Column:
    kept = ~is_in("date_of_stip", K4)
    if cohort != "control":
        kept = kept & F.col("date_answer").isNotNull()
    return kept


@study_query
def days_to_stip_by_cohort(t: StudyTables) -> DataFrame:
    """Strict mean days from answer to settlement per cohort."""
    w = wait_days()
    cells = []
    for cname, cpred in outcome_cohorts().items():
        cond = cpred & _stip_wait_kept(cname)
        cells.append(({"cohort": cname},
                      {"n_rows": F.count(F.when(cond, F.lit(1))),
                       "mean_wait": _strict_mean_if(cond, w)}))
    return stacked_aggregates(_general(t), cells)


@study_query
def judgment_contingency(t: StudyTables) -> DataFrame:
    """No/Yes judgment counts of each repair cohort beside the control cohort."""
    s = _general(t).where(is_in("judgment", YES_NO))
    c = outcome_cohorts()
    cells = []
    for cname in ("stip", "multi_ans"):
        for j in ("No", "Yes"):
            jm = F.col("judgment") == j
            cells.append(({"cohort": cname, "judgment": j},
                          {"n_cohort": F.count(F.when(c[cname] & jm, F.lit(1))),
                           "n_control": F.count(F.when(c["control"] & jm, F.lit(1)))}))
    return stacked_aggregates(s, cells)


@study_query
def days_to_pay_tests(t: StudyTables, conf: float = 0.95) -> DataFrame:
    """Welch tests of days to pay: control minus each repair cohort, overall and by judgment."""
    c, splits = outcome_cohorts(), split_predicates()
    xk, xv = pay_value(K1)
    yk, yv = pay_value(K2)
    cells = []
    for cname in ("stip", "multi_ans"):
        for sname, spred in splits.items():
            cells.append(({"cohort": cname, "split": sname},
                          _welch_cell(c["control"] & spred & xk, xv, c[cname] & spred & yk, yv)))
    stats = stacked_aggregates(_general(t), cells)
    return welch_from_stats(stats, ["cohort", "split"], conf)


@study_query
def days_to_stip_tests(t: StudyTables, conf: float = 0.95) -> DataFrame:
    """Welch tests of the answer-to-settlement wait: control minus each repair cohort."""
    c, w = outcome_cohorts(), wait_days()
    cells = []
    for cname in ("stip", "multi_ans"):
        cells.append(({"cohort": cname},
                      _welch_cell(c["control"] & _stip_wait_kept("control"), w,
                                  c[cname] & _stip_wait_kept(cname), w)))
    stats = stacked_aggregates(_general(t), cells)
    return welch_from_stats(stats, ["cohort"], conf)


@study_query
def abatement_exact_tests(t: StudyTables, conf: float = 0.95) -> DataFrame:
    """Fisher exact tests of abatement: three general-sample groups against the control cohort.

    Null and other answers count as "no abatement".
    """
    yes = is_value("abatement", "Yes")
    groups = {"stip": stip(), "ans_multi": ans() & multi(), "all_rows": F.lit(True)}
    ctl = control()
    cells = []
    for g, pred in groups.items():
        cells.append(({"grp": g}, {
            "a": F.count(F.when(pred & yes, F.lit(1))),
            "b": F.count(F.when(pred & ~yes, F.lit(1))),
            "c": F.count(F.when(ctl & yes, F.lit(1))),
            "d": F.count(F.when(ctl & ~yes, F.lit(1))),
        }))
    return fisher_exact_test(stacked_aggregates(_general(t), cells), conf=conf)


# --------------------------------------------------------------------------- part III


@study_query
def vs_rent_regulation(t: StudyTables) -> DataFrame:
    """Share of violation-sample cases in rent-regulated units."""
    return _frequencies(t, violation_frequencies(), "vs_rent_regulation")


@study_query
def vs_repairs_in_answer(t: StudyTables) -> DataFrame:
    """Share of violation-sample cases whose answer raised repairs."""
    return _frequencies(t, violation_frequencies(), "vs_repairs_in_answer")


@study_query
def vs_repairs_in_stip(t: StudyTables) -> DataFrame:
    """Repairs in settlement in the violation sample, over all rows and over Yes/No rows."""
    return _frequencies(t, violation_frequencies(), "vs_repairs_in_stip")


@study_query
def vs_abatement_rate(t: StudyTables) -> DataFrame:
    """Abatement in the violation sample, over all rows and over Yes/No rows."""
    return _frequencies(t, violation_frequencies(), "vs_abatement_rate")


@study_query
def vs_abatement_amount(t: StudyTables) -> DataFrame:
    """Mean abatement amount in the violation sample after currency cleaning."""
    amt = F.col("abatement_amt_num")
    return _violation(t).agg(F.count(amt).alias("n_known"), F.avg(amt).alias("mean_amount"))


@study_query
def vs_record_in_file(t: StudyTables) -> DataFrame:
    """Share of violation-sample files that contain the violation record."""
    return _frequencies(t, violation_frequencies(), "vs_record_in_file")


@study_query
def vs_inspection_ordered(t: StudyTables) -> DataFrame:
    """Share of violation-sample cases where the court ordered an inspection."""
    return _frequencies(t, violation_frequencies(), "vs_inspection_ordered")


@study_query
def vs_judgment_rate(t: StudyTables) -> DataFrame:
    """Judgment rate in the violation sample, over all rows and over Yes/No rows."""
    return _frequencies(t, violation_frequencies(), "vs_judgment_rate")


@study_query
def vs_days_to_pay(t: StudyTables) -> DataFrame:
    """Strict mean days to pay in the violation sample, overall and by judgment."""
    kept, value = pay_value(K3)
    cells = []
    for sname, spred in split_predicates().items():
        cond = spred & kept
        cells.append(({"split": sname},
                      {"n_rows": F.count(F.when(cond, F.lit(1))),
                       "mean_days_to_pay": _strict_mean_if(cond, value)}))
    return stacked_aggregates(_violation(t), cells)


@study_query
def vs_days_to_stip(t: StudyTables) -> DataFrame:
    """Mean days from answer to repair settlement in the violation sample, without listed cases."""
    v = _violation(t).where(stip())
    excl = t.table("stip_exclusions").select(ID)
    v = v.join(excl, ID, "left_anti")
    answer = F.when(~is_in("date_answer", K5), F.col("date_answer"))
    w = F.datediff(parse_date_mdy(F.col("date_of_stip")), parse_date_mdy(answer))
    return v.agg(F.count(w).alias("n_known"), F.avg(w).alias("mean_wait"))


def _control_and_sample(t: StudyTables) -> DataFrame:
    """Control rows of the general sample (side x) stacked on the violation sample (side y)."""
    cols = ["judgment", "days_to_pay", "date_of_stip", "date_answer", "repairs_in_stip"]
    x = _general(t).where(control()).select(*cols, F.lit("x").alias("side"))
    y = _violation(t).select(*cols, F.lit("y").alias("side"))
    return x.unionByName(y)


@study_query
def vs_judgment_test(t: StudyTables) -> DataFrame:
    """Chi-square test of judgment rates: control cohort against the violation sample."""
    both = _control_and_sample(t).where(is_in("judgment", YES_NO))
    side, j = F.col("side"), F.col("judgment")
    counts = both.agg(
        F.count(F.when((side == "x") & (j == "Yes"), 1)).alias("yes_control"),
        F.count(F.when((side == "x") & (j == "No"), 1)).alias("no_control"),
        F.count(F.when((side == "y") & (j == "Yes"), 1)).alias("yes_sample"),
        F.count(F.when((side == "y") & (j == "No"), 1)).alias("no_sample"),
    )
    stat, p = chi_square_2x2(F.col("yes_control"), F.col("no_control"),
                             F.col("yes_sample"), F.col("no_sample"))
    return counts.select("yes_control", "no_control", "yes_sample", "no_sample",
                         stat.alias("statistic"), F.lit(1).alias("df"),
                         F.when(stat.isNotNull(), p).alias("p_value"))


@study_query
def vs_days_to_pay_tests(t: StudyTables, conf: float = 0.95) -> DataFrame:
    """Welch tests of days to pay: control cohort (K1) minus violation sample (K3), three splits."""
    both = _control_and_sample(t)
    is_x, is_y = F.col("side") == "x", F.col("side") == "y"
    xk, xv = pay_value(K1)
    yk, yv = pay_value(K3)
    cells = [
        ({"split": sname}, _welch_cell(is_x & spred & xk, xv, is_y & spred & yk, yv))
        for sname, spred in split_predicates().items()
    ]
    return welch_from_stats(stacked_aggregates(both, cells), ["split"], conf)


@study_query
def vs_days_to_stip_test(t: StudyTables, conf: float = 0.95) -> DataFrame:
    """Welch test of the answer-to-settlement wait: control minus violation-sample repair settlements."""
    both = _control_and_sample(t)
    is_x, is_y = F.col("side") == "x", F.col("side") == "y"
    w = wait_days()
    x_cond = is_x & ~is_in("date_of_stip", K4)
    y_cond = is_y & stip() & ~is_in("date_of_stip", K5)
    cells = [({"test": "wait"}, _welch_cell(x_cond, w, y_cond, w))]
    return welch_from_stats(stacked_aggregates(both, cells), [], conf)


@study_query
def vs_violations_per_case(t: StudyTables) -> DataFrame:
    """Strict mean open-at-filing violations per violation-sample case, in total and by class."""
    rows = partition_total(_violation(t), ID, ["n_a_viols", "n_b_viols", "n_c_viols"], "id_total")
    n = F.count(F.lit(1))

    def strict(c: Column) -> Column:
        return F.when(F.count(c) == n, F.avg(c))

    return rows.agg(
        strict(F.col("id_total")).alias("mean_total"),
        strict(F.col("n_a_viols")).alias("mean_a"),
        strict(F.col("n_b_viols")).alias("mean_b"),
        strict(F.col("n_c_viols")).alias("mean_c"),
    )


@study_query
def vs_abatement_by_representation(t: StudyTables) -> DataFrame:
    """Abatement rates in the violation sample for represented and unrepresented tenants."""
    return _frequencies(t, violation_frequencies(), "vs_abatement_by_representation")


# --------------------------------------------------------------------------- distributions


@study_query
def burden_histogram(t: StudyTables, width: float = 5.0) -> DataFrame:
    """Matched cases binned by their total A, B and C violations (bins of ``width``)."""
    return histogram_by_width(violation_burden(t), "total_viols", width)


@study_query
def sample_burden_histogram(t: StudyTables, bins: int = 30) -> DataFrame:
    """Sample cases binned by their B plus C violation count into ``bins`` equal-width bins."""
    counts = sample_violation_counts(t)
    return histogram_by_count(counts, F.col("n_b_viols") + F.col("n_c_viols"), bins)
