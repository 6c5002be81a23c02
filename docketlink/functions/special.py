"""Distribution functions for the significance tests, in NumPy.

They are applied only to aggregated rows (one per comparison), never to detail
rows: Spark reduces the data to counts, means and variances first. P-values of
the t and chi-square tests are also available JVM-side (see
``operators.inference``); this module adds what needs root finding: the t
quantile and the conditional maximum-likelihood odds ratio of Fisher's test.
"""

from __future__ import annotations

import math

import numpy as np


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of the incomplete beta, from its far end.

    It converges within some multiple of sqrt(max(a, b)) terms for x below the mean.
    """
    value = 1.0
    for m in range(100 + int(8 * max(a, b) ** 0.5), -1, -1):
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        value = 1.0 + odd / value
        if m:
            even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
            value = 1.0 + even / value
    return 1.0 / value


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """Upper tail P(T > t) of Student's t with ``df`` degrees of freedom."""
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t >= 0 else 1.0 - tail


def t_cdf(t: float, df: float) -> float:
    return 1.0 - t_sf(t, df)


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t, by bracketing and bisection to full precision."""
    if not (0.0 < p < 1.0) or not (df > 0):
        return math.nan
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_ppf(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p:
        lo, hi = hi, hi * 2.0
        if hi > 1e300:
            return math.inf
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, abs(hi)):
            break
    return 0.5 * (lo + hi)


def _relative_log_weights(m: int, n: int, k: int, lo: int, hi: int) -> np.ndarray:
    """log C(m, x) + log C(n, k - x) for x = lo..hi, less its value at lo.

    Built from the ratio of neighbouring weights, (m - x)(k - x) / ((x + 1)(n - k + x + 1)),
    with array operations only; the laws below normalise, so the constant drops out.
    """
    x = np.arange(lo, hi, dtype=float)
    steps = np.log(m - x) + np.log(k - x) - np.log(x + 1.0) - np.log(n - k + x + 1.0)
    return np.concatenate(([0.0], np.cumsum(steps)))


class NoncentralHypergeometric:
    """Fisher's noncentral hypergeometric law of the top-left cell of a 2x2 table.

    For the table ``[[a, b], [c, d]]`` with fixed margins, the cell ranges over
    ``lo..hi`` with weights ``C(a+b, x) C(c+d, k-x) psi^x`` where ``k = a + c``.
    """

    def __init__(self, a: int, b: int, c: int, d: int):
        self.x = int(a)
        m, n, k = a + b, c + d, a + c
        self.lo, self.hi = max(0, k - n), min(k, m)
        self.support = np.arange(self.lo, self.hi + 1, dtype=float)
        self.logw = _relative_log_weights(m, n, k, self.lo, self.hi)

    def pmf(self, log_psi: float = 0.0) -> np.ndarray:
        lw = self.logw + self.support * log_psi
        w = np.exp(lw - lw.max())
        return w / w.sum()

    def mean(self, log_psi: float) -> float:
        return float((self.support * self.pmf(log_psi)).sum())

    def cdf(self, q: int, log_psi: float, upper: bool = False) -> float:
        p = self.pmf(log_psi)
        sel = self.support >= q if upper else self.support <= q
        return float(p[sel].sum())

    def p_value(self, rel_err: float = 1 + 1e-7) -> float:
        """Two-sided p: total probability of tables no more likely than the observed one."""
        d = self.pmf(0.0)
        obs = d[self.x - self.lo]
        return float(min(1.0, d[d <= obs * rel_err].sum()))

    @staticmethod
    def _solve_increasing(f, target: float) -> float:
        """Root in log(psi) of an increasing function, by bracketing and bisection."""
        lo, hi = -1.0, 1.0
        while f(lo) > target:
            lo *= 2.0
            if lo < -1e4:
                return -math.inf
        while f(hi) < target:
            hi *= 2.0
            if hi > 1e4:
                return math.inf
        for _ in range(300):
            mid = 0.5 * (lo + hi)
            if f(mid) < target:
                lo = mid
            else:
                hi = mid
            if hi - lo < 1e-13:
                break
        return 0.5 * (lo + hi)

    def odds_ratio(self) -> float:
        """Conditional maximum-likelihood estimate: the psi with E_psi[X] = x."""
        if self.x == self.lo:
            return 0.0
        if self.x == self.hi:
            return math.inf
        return math.exp(self._solve_increasing(self.mean, float(self.x)))

    def interval(self, conf: float = 0.95) -> tuple[float, float]:
        """Exact interval: P_psi(X >= x) = alpha and P_psi(X <= x) = alpha, alpha = (1-conf)/2."""
        alpha = (1.0 - conf) / 2.0
        if self.x == self.lo:
            low = 0.0
        else:
            low = math.exp(self._solve_increasing(
                lambda lp: self.cdf(self.x, lp, upper=True), alpha))
        if self.x == self.hi:
            high = math.inf
        else:
            high = math.exp(self._solve_increasing(
                lambda lp: 1.0 - self.cdf(self.x, lp), 1.0 - alpha))
        return low, high
