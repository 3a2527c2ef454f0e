"""Laplace-approximate evidence of Bayesian logistic regressions, fitted on Spark.

Each Newton step is one aggregate over the persisted rows: per group and
candidate, the gradient and Hessian of the log-likelihood and its value at
the current weights, for all candidates of all groups in the same pass.  The
aggregate is a few dozen numbers per group and candidate, whatever the row
count.  The d-by-d Newton solves run in tasks, one group's summary row at a
time, and each step's weights are written as a table that the next step joins
back, so the number of groups is not limited by the driver.

Prior N(0, I/lam).  At the posterior mode w:
    log evidence = L(w) - lam w'w/2 + d ln(lam)/2 - logdet(H)/2,
    H = lam I + X' diag(p(1-p)) X.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia.operators.linear import INTERCEPT
from evidentia.sources.tables import run_dir, write_table


def _softplus(z: Column) -> Column:
    """ln(1 + exp(z)) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def _x(c: str) -> Column:
    return F.lit(1.0) if c == INTERCEPT else F.col(c)


def _eta(cand: str, cols: tuple[str, ...]) -> Column:
    w = F.col(f"w_{cand}")
    out = None
    for j, c in enumerate(cols):
        term = w[j] * _x(c)
        out = term if out is None else out + term
    return out


def _linear_predictors(candidates: dict[str, tuple[str, ...]], label: str) -> list[Column]:
    """Per candidate: the fitted probability p and the row's log-likelihood term."""
    cols = []
    for cand, cols_ in candidates.items():
        eta = _eta(cand, cols_)
        cols.append(eta.alias(f"eta_{cand}"))
    return cols


def _step_aggregates(candidates: dict[str, tuple[str, ...]], label: str) -> list[Column]:
    """Per candidate: log-likelihood, gradient and Hessian (upper triangle) sums."""
    aggs: list[Column] = []
    for cand, cols in candidates.items():
        eta = F.col(f"eta_{cand}")
        p = F.col(f"p_{cand}")
        wgt = F.col(f"v_{cand}")
        resid = F.col(label) - p
        d = len(cols)
        aggs.append(F.sum(F.col(label) * eta - _softplus(eta)).alias(f"L_{cand}"))
        aggs.append(F.array(*[F.sum(resid * _x(cols[j])) for j in range(d)]).alias(f"g_{cand}"))
        aggs.append(F.array(*[F.sum(wgt * _x(cols[j]) * _x(cols[k])) for j in range(d) for k in range(j, d)])
                    .alias(f"h_{cand}"))
    return aggs


def _probability_columns(candidates: dict[str, tuple[str, ...]], label: str) -> list[list[Column]]:
    """Three projection steps adding eta, p and p(1-p) per candidate (built once, reused every step)."""
    etas = _linear_predictors(candidates, label)
    probs = [(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(f"eta_{c}")))).alias(f"p_{c}") for c in candidates]
    weights = [(F.col(f"p_{c}") * (F.lit(1.0) - F.col(f"p_{c}"))).alias(f"v_{c}") for c in candidates]
    return [etas, probs, weights]


def _with_probabilities(joined: DataFrame, steps: list[list[Column]]) -> DataFrame:
    out = joined
    for cols in steps:
        out = out.select("*", *cols)
    return out


def _unpack_upper(values: np.ndarray, d: int) -> np.ndarray:
    H = np.zeros((d, d))
    H[np.triu_indices(d)] = values
    return H + np.triu(H, 1).T


def _newton_step(state: dict, lik: float, grad: np.ndarray, hess: np.ndarray, lam: float, tol: float) -> dict:
    """The next state of one candidate, given its likelihood terms at ``state['next']``.

    ``best`` holds the weights with the highest objective so far.  A step that
    lowers the objective is halved, so the fit converges from any start.
    """
    w, best = np.asarray(state["next"], float), np.asarray(state["best"], float)
    value = lik - lam * float(w @ w) / 2.0
    if state["value"] is not None and value < state["value"] - 1e-9 * abs(state["value"]):
        return {**state, "next": ((w + best) / 2.0).tolist(), "open": True}
    d = len(w)
    hess = hess + lam * np.eye(d)
    step = np.linalg.solve(hess, grad - lam * w)
    evidence = value + d * math.log(lam) / 2.0 - float(np.linalg.slogdet(hess)[1]) / 2.0
    # The step's length in posterior standard deviations, which rounding of
    # the sums can't keep above the tolerance, however many rows there are.
    length = math.sqrt(float(step @ hess @ step))
    return {"best": w.tolist(), "next": (w + step).tolist(), "value": value, "evidence": evidence, "open": length > tol}


def logistic_evidence(df: DataFrame, by: list[str], label: str, candidates: dict[str, tuple[str, ...]],
                      lam: float = 1.0, tol: float = 1e-8) -> DataFrame:
    """One row per group and candidate: n, weights at the mode and log_evidence.

    ``df`` holds the rows to fit (label 0/1 and the feature columns, already
    standardised if wanted); ``candidates`` maps a name to its design
    columns, '1' being the intercept.  Rows with a null in a column of ``by``
    belong to no group.  A group is done when the Newton steps of all its
    candidates are shorter than ``tol`` posterior standard deviations.
    """
    if not lam > 0:
        raise ValueError("lam must be positive")
    if not by:
        one = logistic_evidence(df.withColumn("_all", F.lit(0)), ["_all"], label, candidates, lam, tol)
        return one.drop("_all")
    spark = df.sparkSession
    feats = sorted({c for cols in candidates.values() for c in cols if c != INTERCEPT})
    rows = df.select(*by, F.col(label).cast("double").alias(label), *[F.col(c).cast("double") for c in feats])
    rows = rows.dropna(subset=by).persist(StorageLevel.MEMORY_AND_DISK)
    names = list(candidates)
    numbers = T.ArrayType(T.DoubleType())
    fit = T.StructType([T.StructField("best", numbers), T.StructField("next", numbers), T.StructField("value", T.DoubleType()),
                        T.StructField("evidence", T.DoubleType()), T.StructField("open", T.BooleanType())])
    schema = T.StructType([rows.schema[c] for c in by] + [T.StructField("n", T.LongType()), T.StructField("open", T.BooleanType())]
                          + [T.StructField(f"s_{c}", fit) for c in names])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                row = {c: rec[c] for c in [*by, "n"]}
                for c in names:
                    state = {k: rec[f"{k}_{c}"] for k in ("best", "next", "evidence")}
                    state["value"] = None if pd.isna(rec[f"value_{c}"]) else rec[f"value_{c}"]
                    hess = _unpack_upper(np.asarray(rec[f"h_{c}"], float), len(candidates[c]))
                    row[f"s_{c}"] = _newton_step(state, rec[f"L_{c}"], np.asarray(rec[f"g_{c}"], float), hess, lam, tol)
                row["open"] = any(row[f"s_{c}"]["open"] for c in names)
                out.append(row)
            yield pd.DataFrame(out, columns=schema.names)

    base = run_dir(spark, "logistic_fit")
    steps = _probability_columns(candidates, label)
    aggregates = _step_aggregates(candidates, label)
    try:
        start = [F.struct(*[F.array_repeat(F.lit(0.0), len(candidates[c])).alias(k) for k in ("best", "next")],
                          F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("evidence"),
                          F.lit(True).alias("open")).alias(f"s_{c}") for c in names]
        counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
        fits = write_table(counts.select(*by, "n", F.lit(True).alias("open"), *start), f"{base}/newton_step=0")
        step = 0
        while not (unfinished := fits.filter("open")).isEmpty():
            step += 1
            weights = unfinished.select(*by, *[F.col(f"s_{c}.next").alias(f"w_{c}") for c in names])
            sums = _with_probabilities(rows.join(weights, by), steps).groupBy(*by).agg(*aggregates)
            flat = unfinished.select(*by, "n", *[F.col(f"s_{c}.{k}").alias(f"{k}_{c}")
                                                 for c in names for k in ("best", "next", "value", "evidence")])
            fits = write_table(sums.join(flat, by).mapInPandas(solve, schema), f"{base}/newton_step={step}")
    finally:
        rows.unpersist()
    # Every group is finished in exactly one step's table.
    done = spark.read.schema(schema).parquet(base).filter("not open")
    models = F.array(*[F.struct(F.lit(c).alias("model"), "n", F.col(f"s_{c}.best").alias("weights"),
                                F.col(f"s_{c}.evidence").alias("log_evidence")) for c in names])
    return done.select(*by, F.inline(models))
