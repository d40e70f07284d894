"""Vectorized distribution functions used by significance tests.

numpy-only, so they run inside Arrow-batched pandas UDFs without further
dependencies.
"""

from __future__ import annotations

import math

import numpy as np

_lgamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])

# Beyond this many degrees of freedom the t distribution is replaced by its
# normal limit (relative error in p below 1e-4 for |t| < 10).
NORMAL_LIMIT_DF = 1e5


def _beta_cont_frac(a, b, x, max_iter=2000, eps=1e-14):
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = 1.0 / np.where(np.abs(d) < tiny, tiny, d)
    h = d.copy()
    for m in range(1, max_iter + 1):
        m2 = 2.0 * m
        for aa in (m * (b - m) * x / ((qam + m2) * (a + m2)),
                   -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))):
            d = 1.0 + aa * d
            d = 1.0 / np.where(np.abs(d) < tiny, tiny, d)
            c = 1.0 + aa / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            step = d * c
            h = h * step
        if np.all(np.abs(step - 1.0) < eps):
            break
    return h


def reg_incomplete_beta(a, b, x):
    """Regularized incomplete beta I_x(a, b) for arrays with 0 <= x <= 1."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    swap = x > (a + 1.0) / (a + b + 2.0)
    a2, b2, x2 = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1.0 - x, x)
    inner = (x2 > 0) & (x2 < 1)
    safe = np.where(inner, x2, 0.5)
    log_front = (a2 * np.log(safe) + b2 * np.log1p(-safe)
                 + _lgamma(a2 + b2) - _lgamma(a2) - _lgamma(b2))
    r = np.exp(log_front) * _beta_cont_frac(a2, b2, safe) / a2
    r = np.where(inner, r, np.where(x2 <= 0, 0.0, 1.0))
    return np.where(swap, 1.0 - r, r)


def t_two_sided_p(t, df):
    """Two-sided p-value of Student's t statistic `t` with `df` degrees of
    freedom; NaN where either is NaN or df <= 0."""
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    ok = np.isfinite(t) & np.isfinite(df) & (df > 0)
    tt, dd = np.where(ok, t, 0.0), np.where(ok, df, 1.0)
    exact = reg_incomplete_beta(dd / 2.0, 0.5, dd / (dd + tt * tt))
    normal = _erfc(np.abs(tt) / math.sqrt(2.0))
    p = np.where(dd > NORMAL_LIMIT_DF, normal, exact)
    return np.where(ok, np.clip(p, 0.0, 1.0), np.nan)
