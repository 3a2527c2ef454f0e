"""Beta posterior summaries as vectorised pandas UDFs.

Spark has no incomplete beta function.  These UDFs run on one row per group
(posterior parameters), never on raw observations, so their cost does not
grow with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _lgamma(x: np.ndarray) -> np.ndarray:
    return np.array([math.lgamma(v) for v in np.ravel(x)], dtype=float).reshape(np.shape(x))


def _lbeta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _lgamma(a) + _lgamma(b) - _lgamma(a + b)


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz).

    It takes about as many terms as the square root of the larger parameter; far
    more than that is an error.
    """
    terms = 10_000 + 20 * math.isqrt(int(np.max([a, b], initial=0)))
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    done = np.zeros(x.shape, dtype=bool)
    for m in range(1, terms):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = np.where(done, h, h * d * c)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(done, h, h * delta)
        done |= np.abs(delta - 1.0) < 1e-15
        if done.all():
            return h
    raise ArithmeticError(f"the incomplete beta function did not converge in {terms} terms")


def beta_cdf(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b), vectorised."""
    x, a, b = np.broadcast_arrays(np.asarray(x, float), np.asarray(a, float), np.asarray(b, float))
    out = np.where(x <= 0, 0.0, 1.0)
    inside = (x > 0) & (x < 1)
    if inside.any():
        xi, ai, bi = x[inside], a[inside], b[inside]
        log_front = ai * np.log(xi) + bi * np.log1p(-xi) - _lbeta(ai, bi)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty_like(xi)
        if direct.any():
            res[direct] = np.exp(log_front[direct]) * _betacf(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - np.exp(log_front[flip]) * _betacf(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out = out.astype(float)
        out[inside] = np.clip(res, 0.0, 1.0)
    return out


def beta_ppf(q: float, a: np.ndarray, b: np.ndarray, steps: int = 60) -> np.ndarray:
    """Quantile of Beta(a, b): safeguarded Newton on the incomplete beta.

    Starts from the normal approximation, keeps a bracket [lo, hi] that
    always contains the root and falls back to bisection when a Newton step
    leaves it.  Converges in a handful of steps, so each step's continued
    fraction (longer for large a, b) is evaluated only a few times.
    """
    a, b = np.asarray(a, float), np.asarray(b, float)
    lo, hi = np.zeros_like(a), np.ones_like(a)
    mean = a / (a + b)
    sd = np.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    z = math.sqrt(2.0) * _erfinv(2.0 * q - 1.0)
    x = np.clip(mean + z * sd, 1e-300, 1 - 1e-16)
    lbeta = _lbeta(a, b)
    for _ in range(steps):
        f = beta_cdf(x, a, b) - q
        lo = np.where(f < 0, x, lo)
        hi = np.where(f >= 0, x, hi)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            logpdf = (a - 1) * np.log(x) + (b - 1) * np.log1p(-x) - lbeta
            step = f / np.exp(logpdf)
            nxt = x - step
        bad = ~np.isfinite(nxt) | (nxt <= lo) | (nxt >= hi)
        nxt = np.where(bad, 0.5 * (lo + hi), nxt)
        if np.all(np.abs(nxt - x) <= 1e-15 * np.maximum(np.abs(x), 1e-300)):
            x = nxt
            break
        x = nxt
    return x


def _erfinv(y: float) -> float:
    """Inverse error function by Newton on math.erf (scalar)."""
    x = 0.0
    for _ in range(60):
        err = math.erf(x) - y
        x -= err / (2.0 / math.sqrt(math.pi) * math.exp(-x * x))
        if abs(err) < 1e-16:
            break
    return x


def prob_greater(a1: np.ndarray, b1: np.ndarray, a2: np.ndarray, b2: np.ndarray, points: int = 4001) -> np.ndarray:
    """P(X > Y) for independent X ~ Beta(a1, b1), Y ~ Beta(a2, b2).

    Integrates f_Y(y) (1 - F_X(y)) over a grid covering both posteriors
    (+-14 standard deviations, Simpson's rule, F_X from the exact incomplete
    beta).  Far-apart posteriors give 0 or 1 directly.
    """
    out = np.empty(len(a1))
    for i, (p, q, r, s) in enumerate(zip(a1, b1, a2, b2)):
        mx, my = p / (p + q), r / (r + s)
        vx = p * q / ((p + q) ** 2 * (p + q + 1))
        vy = r * s / ((r + s) ** 2 * (r + s + 1))
        sd = math.sqrt(vx + vy)
        if mx - my > 40 * sd:
            out[i] = 1.0
            continue
        if my - mx > 40 * sd:
            out[i] = 0.0
            continue
        sy = math.sqrt(vy)
        lo, hi = max(0.0, my - 14 * sy), min(1.0, my + 14 * sy)
        y = np.linspace(lo, hi, points)
        with np.errstate(divide="ignore", invalid="ignore"):
            left = np.where(r == 1.0, 0.0, (r - 1) * np.log(y))
            right = np.where(s == 1.0, 0.0, (s - 1) * np.log1p(-y))
            logf = left + right - _lbeta(np.array([r]), np.array([s]))[0]
        fy = np.where(np.isfinite(logf), np.exp(np.where(np.isfinite(logf), logf, 0.0)), 0.0)
        tail = 1.0 - beta_cdf(y, np.full_like(y, p), np.full_like(y, q))
        h = (hi - lo) / (points - 1)
        w = np.ones(points)
        w[1:-1:2], w[2:-1:2] = 4.0, 2.0
        mass = float(np.sum(w * fy) * h / 3)
        val = float(np.sum(w * fy * tail) * h / 3)
        out[i] = min(1.0, max(0.0, val / mass if mass > 0 else 0.5))
    return out


def best_of(a: np.ndarray, b: np.ndarray, points: int = 801) -> tuple[np.ndarray, np.ndarray]:
    """For independent Beta(a_i, b_i) rates: P(rate i is the highest), and E(highest rate) - E(rate i).

    Integrates over the union of one grid per rate (+-9 standard deviations),
    so narrow and wide posteriors are both resolved.
    """
    mean = a / (a + b)
    sd = np.sqrt(mean * (1 - mean) / (a + b + 1))
    grids = [np.linspace(max(0.0, m - 9 * s), min(1.0, m + 9 * s), points) for m, s in zip(mean, sd)]
    x = np.unique(np.concatenate([[0.0, 1.0], *grids]))
    cdf = np.array([beta_cdf(x, np.full_like(x, p), np.full_like(x, q)) for p, q in zip(a, b)])
    others = np.array([np.delete(cdf, i, axis=0).prod(axis=0) for i in range(len(a))])
    best = (np.diff(cdf, axis=1) * (others[:, 1:] + others[:, :-1]) / 2).sum(axis=1)
    highest = 1.0 - np.trapezoid(cdf.prod(axis=0), x)
    return best / best.sum(), np.maximum(highest - mean, 0.0)


@F.pandas_udf(T.DoubleType())
def beta_quantile_025(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(beta_ppf(0.025, a.to_numpy(float), b.to_numpy(float)))


@F.pandas_udf(T.DoubleType())
def beta_quantile_975(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(beta_ppf(0.975, a.to_numpy(float), b.to_numpy(float)))


@F.pandas_udf(T.DoubleType())
def beta_prob_greater(a1: pd.Series, b1: pd.Series, a2: pd.Series, b2: pd.Series) -> pd.Series:
    return pd.Series(prob_greater(a1.to_numpy(float), b1.to_numpy(float), a2.to_numpy(float), b2.to_numpy(float)))
