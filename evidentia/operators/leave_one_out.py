"""Leave-one-out predictive density from posterior draws, by Pareto-smoothed importance sampling.

Leaving an observation out reweighs the draws by 1 / likelihood.  A few draws
can dominate those ratios, so the largest are replaced by quantiles of a
generalised Pareto distribution fitted to them.  Its shape tells whether the
estimate can be trusted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fewer large ratios than this are not smoothed.
SMALLEST_TAIL = 5


def fit_pareto(tail: np.ndarray) -> tuple[float, float]:
    """Scale and shape of a generalised Pareto distribution for ascending positive values.

    The posterior mean over a grid of profile likelihoods; the shape is drawn
    towards 1/2 as if by ten more values.
    """
    size = len(tail)
    grid = 30 + math.isqrt(size)
    quartile = tail[math.floor(size / 4 + 0.5) - 1]
    b = 1 / tail[-1] + (1 - np.sqrt(grid / (np.arange(1, grid + 1) - 0.5))) / (3 * quartile)
    shape = np.log1p(-np.outer(b, tail)).mean(axis=1)
    fit = size * (np.log(-b / shape) - shape - 1)
    weight = np.exp(fit - fit.max())
    best = (b * weight).sum() / weight.sum()
    shape = np.log1p(-best * tail).mean()
    return -shape / best, (size * shape + 5) / (size + 10)


def leave_one_out(log_lik: np.ndarray) -> tuple[float, float | None]:
    """Log predictive density of an observation left out, and the Pareto shape (None without a fit)."""
    log_lik = np.sort(log_lik)[::-1]  # ratios ascend
    draws = len(log_lik)
    log_ratio = log_lik[-1] - log_lik  # the largest ratio is 1
    largest = math.ceil(min(draws / 5, 3 * math.sqrt(draws)))
    shape = None
    if largest < draws:
        ratio = np.exp(log_ratio)
        cut = ratio[-largest - 1]
        above = ratio > cut
        tail = ratio[above] - cut
        if len(tail) >= SMALLEST_TAIL:
            scale, shape = fit_pareto(tail)
            log_rest = np.log1p(-(np.arange(1, len(tail) + 1) - 0.5) / len(tail))
            excess = np.expm1(-shape * log_rest) / shape if shape else -log_rest
            log_ratio[above] = np.log(np.minimum(1.0, cut + scale * excess))
    return float(np.logaddexp.reduce(log_ratio + log_lik) - np.logaddexp.reduce(log_ratio)), shape


def pointwise_leave_one_out(draws: DataFrame, by: list[str], log_lik: str = "log_lik") -> DataFrame:
    """One row per observation (``by``) with ``elpd`` and Pareto ``shape`` (null without a fit).

    An observation's draws, as many as the sampler made, are gathered in one row.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [leave_one_out(np.array(own, float)) for own in batch.pop("own")]
            yield batch.assign(elpd=[e for e, _ in found], shape=pd.array([s for _, s in found], "Float64"))

    gathered = draws.groupBy(*by).agg(F.collect_list(log_lik).alias("own"))
    fields = [draws.schema[c] for c in by]
    return gathered.mapInPandas(score, T.StructType([*fields, T.StructField("elpd", T.DoubleType()), T.StructField("shape", T.DoubleType())]))
