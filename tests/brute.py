"""Brute-force reference maths for tests: NumPy pinv least squares, a continued-fraction Student t
p-value and Benjamini-Hochberg by sorting."""

from __future__ import annotations

import math

import numpy as np


def _betacf(a, b, x, itmax=500, eps=1e-15):
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, itmax + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c
        c = c if abs(c) > 1e-300 else 1e-300
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c
        c = c if abs(c) > 1e-300 else 1e-300
        de = d * c
        h *= de
        if abs(de - 1.0) < eps:
            break
    return h


def reg_inc_beta(x, a, b):
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def t_two_sided(t, df):
    return reg_inc_beta(df / (df + t * t), df / 2.0, 0.5)


def ols_contrast(X: np.ndarray, y: np.ndarray, c: int):
    """(beta, se, t, p, df) of column c by the pseudo-inverse; se/t/p None for exact fits or df 0."""
    n = X.shape[0]
    rank = np.linalg.matrix_rank(X)
    b = np.linalg.pinv(X) @ y
    resid = y - X @ b
    sse = float(resid @ resid)
    df = n - rank
    g = np.linalg.pinv(X.T @ X)
    if df <= 0 or sse <= 1e-12 * float(y @ y):
        return float(b[c]), None, None, None, df
    se = math.sqrt(sse / df * g[c, c])
    t = float(b[c]) / se
    return float(b[c]), se, t, t_two_sided(t, df), df


def bh(p):
    """q-values for a list of p (None kept), ties sharing q."""
    idx = [k for k, v in enumerate(p) if v is not None]
    vals = np.array([p[k] for k in idx])
    m = len(vals)
    q = [None] * len(p)
    for k, v in zip(idx, vals):
        q[k] = min(1.0, min(pj * m / np.sum(vals <= pj) for pj in vals[vals >= v]))
    return q
