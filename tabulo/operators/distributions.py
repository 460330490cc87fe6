"""Student t and F tail probabilities and quantiles.

They are needed once per model term or group size, never per row. Both tails are
regularised incomplete beta functions, integrated numerically from their definition.
"""

from __future__ import annotations

import math

import numpy as np

STEP = 0.1


def beta_share(a: float, b: float, x: float, y: float) -> float:
    """Share of the beta(a, b) distribution below ``x``; ``y`` is ``1 - x``, given apart to keep its digits."""
    if x <= 0.0:
        return 0.0
    if y <= 0.0:
        return 1.0
    return _tail(a, b, x, y) if x * (a + b) <= a else 1.0 - _tail(b, a, y, x)


def _tail(a: float, b: float, x: float, y: float) -> float:
    """The share below ``x``, for an ``x`` up to the mean.

    With ``u = x exp(-s)`` and ``s = exp(w)`` the density becomes a smooth bump in ``w`` that
    vanishes on both sides, where the trapezoidal rule converges exponentially.
    """
    w = np.arange(-40.0, 7.0, STEP) - math.log(a)
    s = np.exp(w)
    bump = np.exp(w - a * s + (b - 1.0) * np.log(y - x * np.expm1(-s)))
    log_x = math.log(x) if x < 0.5 else math.log1p(-y)
    return float(bump.sum()) * STEP * math.exp(a * log_x + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return beta_share(df / 2.0, 0.5, df / (df + t * t), t * t / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    tail = 0.5 * t_two_sided_p(t, df)
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Inverse of ``t_cdf``, by bisection on a bracket that always holds the root."""
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -t_quantile(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution on (d1, d2) degrees of freedom."""
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return beta_share(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f), d1 * f / (d2 + d1 * f))
