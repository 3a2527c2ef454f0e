"""Smooth non-linear regression whose smoothness is chosen by evidence.

The response is a sum of parts: linear terms, squares and products, and random
waves of several lengths that together can follow any smooth surface. Each part
has its own prior variance, set by maximising the marginal likelihood, so the
data decide how rough the surface is and which parts fade out.

The fit needs only the mean and covariance of the expanded terms, which each
partition adds up by itself. Its cost beyond that doesn't depend on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia.operators.gram import vector_moments
from evidentia.sources.trials import finite

# Wave lengths, in standard deviations of a feature times the root of the number of features.
LENGTHS = (0.7, 2.0)
# Waves per length; each gives a sine and a cosine.
WAVES = 32
# Rows that one task predicts at a time.
ROWS_AT_ONCE = 20_000


def expand(z: np.ndarray, seed: int = 7) -> np.ndarray:
    """Terms of standardised features: linear, second order, then waves by length."""
    d = z.shape[1]
    i, j = np.triu_indices(d)
    directions = np.random.default_rng(seed).normal(size=(d, WAVES))
    waves = [f(z @ directions / (length * d**0.5)) / WAVES**0.5 for length in LENGTHS for f in (np.sin, np.cos)]
    return np.hstack([z, z[:, i] * z[:, j], *waves])


def parts(d: int) -> np.ndarray:
    """The part that each term of ``expand`` belongs to."""
    return np.repeat(np.arange(2 + len(LENGTHS)), [d, d * (d + 1) // 2] + [2 * WAVES] * len(LENGTHS))


def evidence_fit(n: int, xx: np.ndarray, xy: np.ndarray, yy: float, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, their covariance and the noise variance at the highest marginal likelihood.

    ``xx``, ``xy`` and ``yy`` are centred sums of products. The prior variance of
    each part and the noise are updated in turn until they settle.
    """
    unit = yy / n
    if n < 3 or not unit > 0:
        return np.zeros(len(xy)), np.zeros_like(xx), yy / max(n - 1, 1)
    xy, yy = xy / unit**0.5, float(n)
    sizes = np.bincount(part)
    precision, noise = np.full(len(sizes), 10.0), 0.5
    for _ in range(500):
        cov = np.linalg.inv(np.diag(precision[part]) + xx / noise)
        weights = cov @ xy / noise
        known = np.clip(sizes - precision * np.bincount(part, np.diag(cov)), 1e-9, None)
        rest = max(yy - 2 * weights @ xy + weights @ xx @ weights, 1e-12 * n)
        new_precision = np.clip(known / np.maximum(np.bincount(part, weights**2), 1e-300), 1e-6, 1e9)
        new_noise = rest / max(n - 1 - known.sum(), 1.0)
        moved = max(np.abs(np.log(new_precision / precision)).max(), abs(np.log(new_noise / noise)))
        precision, noise = new_precision, new_noise
        if moved < 1e-3:
            break
    return weights * unit**0.5, cov * unit, noise * unit


def smooth_predictions(rows: DataFrame, row_id: str, group: str, fold: str, folds: int, features: list[str], y: str) -> DataFrame:
    """Predictive mean and standard deviation of ``y`` for every row, learnt from the group's other folds.

    Returns row_id, group, fold, prediction and pred_sd. Features must be
    finite; rows whose ``y`` isn't are predicted but not learnt from. Both results are
    null if the other folds have nothing to learn from. Scales of the features come from
    the other folds too, so nothing of a fold reaches its own predictions.
    """
    d, keys = len(features), [group, fold]
    others = F.filter(F.array(*[F.lit(k) for k in range(folds)]), lambda k: k != F.col(fold))
    learnt = rows.filter(finite(F.col(y))).select(group, F.explode(others).alias(fold), *features, y)
    scale = learnt.groupBy(*keys).agg(F.array(*[F.avg(c) for c in features]).alias("centre"),
                                      F.array(*[F.stddev_pop(c) for c in features]).alias("spread"))

    def standard(i: int) -> Column:
        return F.when(F.col("spread")[i] > 0, (F.col(features[i]) - F.col("centre")[i]) / F.col("spread")[i]).otherwise(0.0)

    vectors = learnt.join(scale, keys).select(*keys, F.array(*[standard(i) for i in range(d)], F.col(y)).alias("v"))
    moments = vector_moments(vectors, keys, "v", d + 1, expand=lambda v: np.column_stack([expand(v[:, :-1]), v[:, -1]]))
    part, numbers = parts(d), T.ArrayType(T.DoubleType())
    fit_schema = T.StructType([moments.schema[c] for c in keys] + [T.StructField(c, numbers) for c in ("mean", "weights", "cov")]
                              + [T.StructField("noise", T.DoubleType())])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                n, mean = int(rec["n"]), np.asarray(rec["mean"], float)
                sums = n * np.asarray(rec["cov"], float).reshape(len(mean), len(mean))
                weights, cov, noise = evidence_fit(n, sums[:-1, :-1], sums[:-1, -1], float(sums[-1, -1]), part)
                out.append([*(rec[c] for c in keys), mean, weights, cov.ravel(), noise * (1 + 1 / n)])
            yield pd.DataFrame(out, columns=fit_schema.names)

    fits = moments.mapInPandas(fit, fit_schema).join(scale, keys)
    # A large group is predicted in pieces, each with its own copy of the fit.
    pieces = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / ROWS_AT_ONCE).cast("int").alias("_pieces"))
    split = rows.join(pieces, keys).select(row_id, *keys, *features, F.pmod(F.xxhash64(row_id), "_pieces").cast("int").alias("_piece"))
    copies = fits.join(pieces, keys).withColumn("_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))).drop("_pieces")

    def predict(part_rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        out = part_rows[[row_id, *keys]].assign(prediction=None, pred_sd=None)
        if len(model) and len(out):
            m = model.iloc[0]
            spread = np.asarray(m["spread"], float)
            z = (part_rows[features].to_numpy(float) - np.asarray(m["centre"], float)) / np.where(spread > 0, spread, np.inf)
            terms = expand(z) - np.asarray(m["mean"], float)[:-1]
            cov = np.asarray(m["cov"], float).reshape(terms.shape[1], -1)
            out["prediction"] = m["mean"][-1] + terms @ np.asarray(m["weights"], float)
            out["pred_sd"] = np.sqrt(m["noise"] + np.maximum(((terms @ cov) * terms).sum(axis=1), 0.0))
        return out

    schema = T.StructType([split.schema[c] for c in (row_id, *keys)] + [T.StructField(c, T.DoubleType()) for c in ("prediction", "pred_sd")])
    return split.groupBy(*keys, "_piece").cogroup(copies.groupBy(*keys, "_piece")).applyInPandas(predict, schema)
