"""Bayesian and least-squares linear regression from per-group moments.

The heavy work, one pass over the rows, happens in ``gram.cross_moments``;
this module turns each group's summary row (n, means, covariances) into
fits.  The small d-by-d solves run in ``mapInPandas`` over the summary rows,
one task per partition of groups, so nothing is collected to the driver.

Conjugate model: weights ~ N(0, sigma^2/lam I), sigma^2 ~ inverse-gamma(a, b).
With A = lam I + X'X and m = inv(A) X'y:
    a_n = a + n/2,  b_n = b + (y'y - m'Am)/2,
    log evidence = lg(a_n) - lg(a) + a ln b - a_n ln b_n - n ln(2 pi)/2
                   + d ln(lam)/2 - logdet(A)/2.
The intercept is an ordinary column of ones.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "1"


@dataclass(frozen=True)
class Candidate:
    """A named design: an ordered list of columns, '1' being the intercept."""

    name: str
    columns: tuple[str, ...]


def _gram(n: int, names: list[str], mean: np.ndarray, cov: np.ndarray, cols: tuple[str, ...], y: str):
    """Raw X'X, X'y and y'y for the design ``cols`` from centred moments."""
    k = len(names)
    mean = np.asarray(mean, float)
    cov = np.asarray(cov, float).reshape(k, k)
    second = n * (cov + np.outer(mean, mean))
    pos = {nm: i for i, nm in enumerate(names)}

    def sx(c: str) -> float:
        return float(n) if c == INTERCEPT else n * mean[pos[c]]

    def sxx(c1: str, c2: str) -> float:
        if c1 == INTERCEPT and c2 == INTERCEPT:
            return float(n)
        if c1 == INTERCEPT:
            return sx(c2)
        if c2 == INTERCEPT:
            return sx(c1)
        return second[pos[c1], pos[c2]]

    d = len(cols)
    xtx = np.array([[sxx(cols[i], cols[j]) for j in range(d)] for i in range(d)])
    xty = np.array([sxx(c, y) for c in cols])
    yty = second[pos[y], pos[y]]
    return xtx, xty, yty


def bayes_linear(n: int, xtx: np.ndarray, xty: np.ndarray, yty: float, lam: float, a: float, b: float) -> dict:
    d = xtx.shape[0]
    A = lam * np.eye(d) + xtx
    chol = np.linalg.cholesky(A)
    m = np.linalg.solve(A, xty)
    inv_a = np.linalg.inv(A)
    resid = max(yty - float(m @ xty), 0.0)
    a_n = a + n / 2.0
    b_n = b + resid / 2.0
    logdet = 2.0 * float(np.sum(np.log(np.diag(chol))))
    log_ev = (math.lgamma(a_n) - math.lgamma(a) + a * math.log(b) - a_n * math.log(b_n)
              - n * math.log(2 * math.pi) / 2.0 + d * math.log(lam) / 2.0 - logdet / 2.0)
    return {"mean": m.tolist(), "cov": inv_a.ravel().tolist(), "a_n": a_n, "b_n": b_n, "log_evidence": log_ev}


FIT_FIELDS = [
    T.StructField("model", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.DoubleType())),
    T.StructField("a_n", T.DoubleType()),
    T.StructField("b_n", T.DoubleType()),
    T.StructField("log_evidence", T.DoubleType()),
]


def _key_fields(moments: DataFrame, by: list[str]) -> list[T.StructField]:
    return [moments.schema[c] for c in by]


def linear_fits(moments: DataFrame, by: list[str], candidates: list[Candidate], y: str = "y",
                lam: float = 1.0, a: float = 1.0, b: float = 1.0) -> DataFrame:
    """One row per group and candidate: the conjugate posterior and log evidence."""
    for name, value in (("lam", lam), ("a", a), ("b", b)):
        if not value > 0:
            raise ValueError(f"{name} must be positive")

    def fit(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            rows = []
            for rec in pdf.to_dict("records"):
                n = int(rec["n"])
                names = list(rec["names"])
                for cand in candidates:
                    xtx, xty, yty = _gram(n, names, rec["mean"], rec["cov"], cand.columns, y)
                    res = bayes_linear(n, xtx, xty, yty, lam, a, b)
                    rows.append({**{k: rec[k] for k in by}, "model": cand.name, "n": n,
                                 "features": list(cand.columns), **res})
            yield pd.DataFrame(rows, columns=by + [f.name for f in FIT_FIELDS])

    schema = T.StructType(_key_fields(moments, by) + FIT_FIELDS)
    return moments.mapInPandas(fit, schema=schema)


LS_FIELDS = [
    T.StructField("model", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("log_lik", T.DoubleType()),
]


def least_squares_fits(moments: DataFrame, by: list[str], candidates: list[Candidate], y: str = "y") -> DataFrame:
    """Maximum Gaussian log-likelihood of the least-squares fit per group and candidate.

    Fits with an intercept work on centred covariances (exactly equivalent
    and better conditioned).  k counts the columns plus the noise variance.
    A group with no more rows than design columns gets a null log_lik.
    """

    def fit(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            rows = []
            for rec in pdf.to_dict("records"):
                n = int(rec["n"])
                names = list(rec["names"])
                kk = len(names)
                cov = np.asarray(rec["cov"], float).reshape(kk, kk)
                mean = np.asarray(rec["mean"], float)
                pos = {nm: i for i, nm in enumerate(names)}
                for cand in candidates:
                    feats = [c for c in cand.columns if c != INTERCEPT]
                    yi = pos[y]
                    if INTERCEPT in cand.columns:
                        rss = n * cov[yi, yi]
                        if feats:
                            idx = [pos[f] for f in feats]
                            c_ff = cov[np.ix_(idx, idx)]
                            c_fy = cov[idx, yi]
                            beta = np.linalg.lstsq(c_ff, c_fy, rcond=None)[0]
                            rss = n * (cov[yi, yi] - 2 * beta @ c_fy + beta @ c_ff @ beta)
                    else:
                        xtx, xty, yty = _gram(n, names, mean, cov, cand.columns, y)
                        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
                        rss = yty - 2 * beta @ xty + beta @ xtx @ beta
                    sigma2 = float(rss) / n
                    # With no more rows than columns the fit interpolates the
                    # data, the noise variance estimate is zero and the
                    # likelihood is unbounded: no finite value exists.
                    degenerate = n <= len(cand.columns) or not sigma2 > 0
                    log_lik = None if degenerate else -n * (math.log(2 * math.pi * sigma2) + 1.0) / 2.0
                    rows.append({**{k: rec[k] for k in by}, "model": cand.name, "n": n,
                                 "k": len(cand.columns) + 1, "log_lik": log_lik})
            yield pd.DataFrame(rows, columns=by + [f.name for f in LS_FIELDS])

    schema = T.StructType(_key_fields(moments, by) + LS_FIELDS)
    return moments.mapInPandas(fit, schema=schema)


def _has_full_rank(c: np.ndarray, n: int) -> bool:
    """Whether a centred design of n rows has full rank, from its covariance.

    Eigenvalues of the correlation matrix don't depend on the features' scales.
    Rounding leaves those of a dependent design near zero, whatever n is.
    """
    sd = np.sqrt(np.clip(np.diag(c), 0.0, None))
    if len(c) > n - 1 or np.any(sd == 0):
        return False
    return float(np.linalg.eigvalsh(c / np.outer(sd, sd))[0]) > 100 * len(c) * np.finfo(float).eps


SUBSET_FIELDS = [
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("p", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("log_bf", T.DoubleType()),
]


def subset_bayes_factors(moments: DataFrame, by: list[str], features: list[str], y: str = "y",
                         g: float | None = None) -> DataFrame:
    """Zellner g-prior Bayes factor of every feature subset against intercept only.

    log_bf = (n-1-p) ln(1+g)/2 - (n-1) ln(1+g(1-R2))/2 with g = n by default.
    Subsets whose centred design has rank below p are skipped.  Enumerating
    2**d subsets happens inside the task that holds the group's summary.
    """
    if len(features) > 20:
        raise ValueError("subset search supports at most 20 features")

    def search(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            rows = []
            for rec in pdf.to_dict("records"):
                n = int(rec["n"])
                names = list(rec["names"])
                kk = len(names)
                cov = np.asarray(rec["cov"], float).reshape(kk, kk)
                pos = {nm: i for i, nm in enumerate(names)}
                yi = pos[y]
                gg = float(n) if g is None else g
                for p in range(len(features) + 1):
                    for subset in itertools.combinations(sorted(features), p):
                        if p == 0:
                            r2, log_bf = 0.0, 0.0
                        else:
                            idx = [pos[f] for f in subset]
                            c_ff = cov[np.ix_(idx, idx)]
                            if not _has_full_rank(c_ff, n):
                                continue
                            c_fy = cov[idx, yi]
                            beta = np.linalg.solve(c_ff, c_fy)
                            r2 = float(c_fy @ beta / cov[yi, yi]) if cov[yi, yi] > 0 else 0.0
                            log_bf = ((n - 1 - p) * math.log1p(gg) - (n - 1) * math.log1p(gg * (1 - r2))) / 2.0
                        rows.append({**{k: rec[k] for k in by}, "features": list(subset), "p": p, "n": n,
                                     "r2": r2, "log_bf": log_bf})
            yield pd.DataFrame(rows, columns=by + [f.name for f in SUBSET_FIELDS])

    schema = T.StructType(_key_fields(moments, by) + SUBSET_FIELDS)
    return moments.mapInPandas(search, schema=schema)


RELEVANCE_FIELDS = [
    T.StructField("feature", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("pruned", T.BooleanType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
]


def relevance_fit(n: int, xtx: np.ndarray, xty: np.ndarray, yty: float, var_y: float,
                  max_iter: int = 200, prune: float = 1e9, tol: float = 1e-6):
    """Evidence-maximising per-column prior precisions (sparse Bayesian regression)."""
    d = xtx.shape[0]
    alpha = np.ones(d)
    beta = 1.0 / var_y if var_y > 0 else 1.0
    active = np.ones(d, dtype=bool)
    m_full = np.zeros(d)
    converged = False
    for _ in range(max_iter):
        idx = np.flatnonzero(active)
        if idx.size == 0:
            converged = True
            break
        sub = xtx[np.ix_(idx, idx)]
        S = np.linalg.inv(np.diag(alpha[idx]) + beta * sub)
        m = beta * S @ xty[idx]
        gamma = 1.0 - alpha[idx] * np.diag(S)
        new_alpha = gamma / (m * m)
        rss = max(yty - 2 * m @ xty[idx] + m @ sub @ m, 1e-300)
        beta = (n - gamma.sum()) / rss
        change = np.abs(new_alpha - alpha[idx]) / np.abs(alpha[idx])
        alpha[idx] = new_alpha
        m_full[:] = 0.0
        m_full[idx] = m
        pruned_now = new_alpha > prune
        active[idx[pruned_now]] = False
        if not pruned_now.any() and np.all(change <= tol):
            converged = True
            break
    idx = np.flatnonzero(active)
    if idx.size:
        sub = xtx[np.ix_(idx, idx)]
        S = np.linalg.inv(np.diag(alpha[idx]) + beta * sub)
        m_full[:] = 0.0
        m_full[idx] = beta * S @ xty[idx]
    m_full[~active] = 0.0
    return alpha, m_full, ~active, beta, converged


def relevance_regression(moments: DataFrame, by: list[str], columns: list[str], labels: list[str],
                         y: str = "y", max_iter: int = 200) -> DataFrame:
    """One row per group and design column: alpha, weight, pruned flag, beta, converged."""

    def fit(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            rows = []
            for rec in pdf.to_dict("records"):
                n = int(rec["n"])
                names = list(rec["names"])
                kk = len(names)
                cov = np.asarray(rec["cov"], float).reshape(kk, kk)
                xtx, xty, yty = _gram(n, names, rec["mean"], rec["cov"], tuple(columns), y)
                var_y = cov[names.index(y), names.index(y)]
                alpha, w, pruned, beta, conv = relevance_fit(n, xtx, xty, yty, var_y, max_iter)
                for j, lab in enumerate(labels):
                    rows.append({**{k: rec[k] for k in by}, "feature": lab, "alpha": float(alpha[j]),
                                 "weight": float(w[j]), "pruned": bool(pruned[j]), "beta": float(beta),
                                 "converged": bool(conv)})
            yield pd.DataFrame(rows, columns=by + [f.name for f in RELEVANCE_FIELDS])

    schema = T.StructType(_key_fields(moments, by) + RELEVANCE_FIELDS)
    return moments.mapInPandas(fit, schema=schema)


def design_array(columns: tuple[str, ...], values: dict[str, Column]) -> Column:
    """The row's design vector for a candidate, '1' being the intercept."""
    return F.array(*[F.lit(1.0) if c == INTERCEPT else values[c].cast("double") for c in columns])


def student_t_prediction(x: Column, mean: Column, cov: Column, a_n: Column, b_n: Column) -> dict[str, Column]:
    """Posterior predictive Student-t of one row: location, scale2, df, variance.

    location = x'm, scale2 = (b_n/a_n)(1 + x' inv(A) x), df = 2 a_n,
    variance = scale2 a_n/(a_n - 1).  Evaluated with array functions, so it
    stays in the JVM.
    """
    d = F.size(x)
    location = F.aggregate(F.zip_with(x, mean, lambda u, v: u * v), F.lit(0.0), lambda acc, t: acc + t)
    quad = F.aggregate(
        F.sequence(F.lit(0), d * d - F.lit(1)),
        F.lit(0.0),
        lambda acc, t: acc + F.element_at(x, (t / d).cast("int") + 1) * F.element_at(x, F.pmod(t, d) + 1)
        * F.element_at(cov, t + 1),
    )
    scale2 = b_n / a_n * (F.lit(1.0) + quad)
    return {
        "location": location,
        "scale2": scale2,
        "df": F.lit(2.0) * a_n,
        "variance": scale2 * a_n / (a_n - F.lit(1.0)),
    }
