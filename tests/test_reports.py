"""Report tests against brute force over the collected (small) cleaned samples."""

from __future__ import annotations

import math
import statistics

import pytest

from docketlink.functions.special import t_ppf, t_sf
from docketlink.plans import reports, sheets
from docketlink.plans.tables import StudyTables


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return StudyTables(spark, f"{data_dir}/odd")


def _num(s):
    try:
        return float(s) if s is not None and s.strip() == s and s not in ("", "nan") else None
    except ValueError:
        return None


def _welch(x, y):
    if len(x) < 2 or len(y) < 2:
        return None
    vx, vy = statistics.variance(x), statistics.variance(y)
    if vx == 0 and vy == 0:
        return None
    se2 = vx / len(x) + vy / len(y)
    t = (statistics.mean(x) - statistics.mean(y)) / math.sqrt(se2)
    df = se2 ** 2 / ((vx / len(x)) ** 2 / (len(x) - 1) + (vy / len(y)) ** 2 / (len(y) - 1))
    q = t_ppf(0.975, df)
    d = statistics.mean(x) - statistics.mean(y)
    return t, df, 2 * t_sf(abs(t), df), d - q * math.sqrt(se2), d + q * math.sqrt(se2)


def _control(r):
    return (r.n_b_viols == 0 and r.n_c_viols == 0 and r.repairs_in_answer == "No"
            and r.repairs_in_stip == "No")


def test_days_to_pay_tests_brute_force(odd):
    rows = sheets.clean_general_sample(odd).collect()
    got = {(r.cohort, r.split): r for r in reports.days_to_pay_tests(odd).collect()}
    assert len(got) == 6
    cohorts = {
        "stip": lambda r: r.repairs_in_stip == "Yes",
        "multi_ans": lambda r: r.repairs_in_multiple_stips_stip_osc == "Yes"
        and r.repairs_in_answer == "Yes",
    }
    splits = {"all": lambda r: True, "judgment_yes": lambda r: r.judgment == "Yes",
              "judgment_no": lambda r: r.judgment == "No"}

    def pay(r, tokens):
        d = r.days_to_pay
        return None if d is None or d in tokens else _num(d)

    for (c, s), g in got.items():
        x = [v for r in rows if _control(r) and splits[s](r)
             if (v := pay(r, reports.K1)) is not None]
        y = [v for r in rows if cohorts[c](r) and splits[s](r)
             if (v := pay(r, reports.K2)) is not None]
        assert (g.n_x, g.n_y) == (len(x), len(y))
        want = _welch(x, y)
        if want is None:
            assert g.t is None
        else:
            assert (g.t, g.df, g.p_value, g.ci_low, g.ci_high) == pytest.approx(want, rel=1e-9)


def test_vs_judgment_test_brute_force(odd):
    s = sheets.clean_general_sample(odd).collect()
    v = sheets.clean_violation_sample(odd).collect()
    a = sum(1 for r in s if _control(r) and r.judgment == "Yes")
    b = sum(1 for r in s if _control(r) and r.judgment == "No")
    c = sum(1 for r in v if r.judgment == "Yes")
    d = sum(1 for r in v if r.judgment == "No")
    g = reports.vs_judgment_test(odd).first()
    assert (g.yes_control, g.no_control, g.yes_sample, g.no_sample) == (a, b, c, d)
    den = (a + b) * (c + d) * (a + c) * (b + d)
    if den == 0:
        assert g.statistic is None and g.p_value is None
    else:
        x2 = (a + b + c + d) * (a * d - b * c) ** 2 / den
        assert g.statistic == pytest.approx(x2)
        assert g.p_value == pytest.approx(math.erfc(math.sqrt(x2 / 2)), rel=1e-9)


def test_abatement_exact_tests_counts(odd):
    s = sheets.clean_general_sample(odd).collect()
    got = {r.grp: r for r in reports.abatement_exact_tests(odd).collect()}
    yes = [r.abatement == "Yes" for r in s]
    ctl = [_control(r) for r in s]
    c = sum(1 for y, k in zip(yes, ctl) if k and y)
    d = sum(1 for y, k in zip(yes, ctl) if k and not y)
    assert (got["all_rows"].a, got["all_rows"].b) == (sum(yes), len(s) - sum(yes))
    assert all((r.c, r.d) == (c, d) for r in got.values())
    assert all(0.0 <= r.p_value <= 1.0 for r in got.values())


def test_every_report_runs_on_odd_tables(odd):
    for name in ("days_to_stip_tests", "vs_days_to_pay_tests", "vs_days_to_stip_test",
                 "sample_burden_histogram", "violation_shares"):
        assert getattr(reports, name)(odd).count() >= 1
