"""Weights of a mixture of models that predicts left-out observations best.

The log score is concave in the weights.  Each step is one pass over the
observations: it adds up score, slope and curvature at a few candidate weights of
every group.  The best candidate stays and gives the next ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.operators.gram import sum_arrays
from evidentia.sources.tables import run_dir, write_table

#: Parts of the way to the best weights of the quadratic model that are tried in one pass.
STEPS = (1.0, 0.5, 0.2, 0.05, 0.01)
STATE = "`group` string, n long, weights array<double>, score double, gap double, candidates array<array<double>>"


def best_quadratic(slope: np.ndarray, bend: np.ndarray, at: np.ndarray, rounds: int = 10_000) -> np.ndarray:
    """Weights that maximise a concave quadratic with the given slope at ``at``, by moving weight between two models at a time."""
    at, slope = at.copy(), slope.copy()
    for _ in range(rounds):
        up, down = int(slope.argmax()), int(np.where(at > 0, slope, np.inf).argmin())
        gain = slope[up] - slope[down]
        if gain <= 1e-12 * np.abs(slope).max():
            break
        curve = bend[up, up] + bend[down, down] - 2 * bend[up, down]
        move = min(at[down], gain / curve) if curve > 0 else at[down]
        at[up] += move
        at[down] -= move
        slope -= move * (bend[:, up] - bend[:, down])
    return at


def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, score, slope and curvature of each group's candidates over the observations of a batch."""
    for batch in batches:
        out = []
        for group, rows in batch.groupby("group"):
            logs = np.vstack(rows["elpd"])
            top = logs.max(axis=1, keepdims=True)
            density = np.exp(logs - top)
            for i, weights in enumerate(rows["candidates"].iloc[0]):
                mixed = density @ weights
                if (mixed > 0).all():
                    ratio = density / mixed[:, None]
                    sums = [[len(rows), np.log(mixed).sum() + top.sum()], ratio.sum(axis=0), (ratio.T @ ratio).ravel()]
                else:
                    sums = [[len(rows), -np.inf], np.zeros(logs.shape[1] * (logs.shape[1] + 1))]
                out.append((group, i, weights, np.concatenate(sums)))
        yield pd.DataFrame(out, columns=["group", "candidate", "weights", "sums"])


def next_candidates(tried: pd.DataFrame) -> pd.DataFrame:
    """Keep the best weights tried for a group, and name those to try next."""
    best = tried.loc[tried["sums"].map(lambda s: s[1]).idxmax()]
    weights, (n, score, *rest) = np.array(best["weights"]), best["sums"]
    slope, bend = np.array(rest[: len(weights)]), np.reshape(rest[len(weights) :], (len(weights), -1))
    goal = best_quadratic(slope, bend, weights)
    candidates = [weights * slope / n, *(weights + part * (goal - weights) for part in STEPS)]  # the first is never worse
    return pd.DataFrame({"group": [best["group"]], "n": int(n), "weights": [weights], "score": score, "gap": slope.max() / n - 1,
                         "candidates": [[(c / c.sum()).tolist() for c in candidates]]})


def stacking_weights(pointwise: DataFrame, tolerance: float = 1e-7, max_steps: int = 200) -> DataFrame:
    """Per ``group``: n observations, the ``weights`` in the order of ``elpd``, and their log ``score``.

    ``pointwise`` has a row per observation with the log densities ``elpd`` of
    all models of its group.  The score is at most n * ``tolerance`` below the
    maximum.
    """
    base = run_dir(pointwise.sparkSession, "stacking_weights")
    observed = write_table(pointwise.select("group", "elpd"), f"{base}/observed")
    models = F.sequence(F.lit(1), F.col("m"))
    single = F.transform(models, lambda i: F.transform(models, lambda j: (i == j).cast("double")))
    even = F.array(F.transform(models, lambda i: 1.0 / F.col("m")))
    state = observed.groupBy("group").agg(F.max(F.size("elpd")).alias("m")).select("group", F.concat(even, single).alias("candidates"))
    for step in range(max_steps):
        parts = observed.join(state.select("group", "candidates"), "group").mapInPandas(
            add_up, "`group` string, candidate int, weights array<double>, sums array<double>")
        sums = sum_arrays(parts, ["group", "candidate", "weights"], "sums")
        state = write_table(sums.groupBy("group").applyInPandas(next_candidates, STATE), f"{base}/step={step}")
        if state.filter(F.col("gap") > tolerance).isEmpty():
            return state.select("group", "n", "weights", "score")
    raise RuntimeError(f"no best weights found in {max_steps} steps")
