"""The best regressions among all sets of many candidate terms.

Sets are built term by term. Every partial set carries the correlations that are
left once its terms are accounted for, so adding a term is one elimination step,
done for thousands of sets at once. A partial set is given up when even all
remaining terms together couldn't lift it among the best found so far, so the
result is that of a search through every set.

The search needs only each group's means and covariances. It runs in the task
that holds them, and its cost doesn't depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A term counts as dependent if others leave less than this share of its variance.
DEPENDENT = 1e-11
# Scores closer than this are ties.
TIE = 1e-7
# Partial sets that are extended together.
TOGETHER = 1 << 14


def _include(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the first open term to each partial set; also whether it was independent of the set."""
    pivot = left[:, 0, 0]
    free = pivot > DEPENDENT
    column = left[:, 1:, 0]
    step = column / np.where(free, pivot, 1.0)[:, None]
    return left[:, 1:, 1:] - np.where(free, 1.0, 0.0)[:, None, None] * step[:, :, None] * column[:, None, :], free


def _unexplained_by_all(left: np.ndarray) -> np.ndarray:
    """Share of the response's variance that remains when every open term is added."""
    while left.shape[1] > 1:
        left, _ = _include(left)
    return left[:, 0, 0]


def best_sets(corr: np.ndarray, n: int, names: list[str], top: int) -> list[tuple[list[str], float, float]]:
    """The ``top`` sets of terms as (sorted names, R2, log Bayes factor), best first.

    ``corr`` holds the correlations of the terms in ``names`` and, last, the
    response. The Bayes factor is Zellner's with g = n, against the intercept
    alone. Ties go to fewer terms, then to the alphabetically first.
    """
    def score(p: np.ndarray, unexplained: np.ndarray) -> np.ndarray:
        return ((n - 1 - p) * np.log1p(n) - (n - 1) * np.log1p(n * np.clip(unexplained, 0.0, 1.0))) / 2.0

    # Strong terms come first: good sets are then found early, and more is given up.
    order = np.argsort(-np.abs(corr[-1, :-1]), kind="stable")
    place = np.append(order, len(names))
    best_score, best_mask, best_left = np.zeros(1), np.zeros(1, np.int64), np.ones(1)
    open_sets = [(corr[np.ix_(place, place)][None], np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while open_sets:
        left, mask, size = open_sets.pop()
        worst = np.sort(best_score)[-top] if len(best_score) >= top else -np.inf
        hopeful = score(size, _unexplained_by_all(left)) >= worst - TIE
        left, mask, size = left[hopeful], mask[hopeful], size[hopeful]
        term = len(names) + 1 - left.shape[1]
        added, free = _include(left)
        free &= size < n - 2
        added, added_mask, added_size = added[free], mask[free] | (1 << term), size[free] + 1
        best_score = np.concatenate([best_score, score(added_size, added[:, -1, -1])])
        best_mask, best_left = np.concatenate([best_mask, added_mask]), np.concatenate([best_left, added[:, -1, -1]])
        if len(best_score) > top:
            keep = best_score >= np.sort(best_score)[-top] - TIE
            best_score, best_mask, best_left = best_score[keep], best_mask[keep], best_left[keep]
        if left.shape[1] > 2:
            left = np.concatenate([left[:, 1:, 1:], added])
            mask, size = np.concatenate([mask, added_mask]), np.concatenate([size, added_size])
            open_sets += [(left[i:i + TOGETHER], mask[i:i + TOGETHER], size[i:i + TOGETHER]) for i in range(0, len(left), TOGETHER)]

    falling = np.argsort(-best_score, kind="stable")
    tied = np.cumsum(np.append(0, -np.diff(best_score[falling]) > TIE))
    found = []
    for level, i in zip(tied, falling, strict=True):
        terms = sorted(names[order[t]] for t in range(len(names)) if best_mask[i] >> t & 1)
        found.append((level, len(terms), terms, 1.0 - min(max(float(best_left[i]), 0.0), 1.0), float(best_score[i])))
    return [(terms, r2, log_bf) for _, _, terms, r2, log_bf in sorted(found)[:top]]


def best_regressions(moments: DataFrame, by: list[str], names: list[str], top: int = 10) -> DataFrame:
    """Per group, the ``top`` regressions over all sets of ``names``: rank, terms, n, r2 and log_bf.

    ``moments`` has per group the count ``n``, ``mean`` and population
    covariance ``cov`` (row-major) of the terms and, last, the response. Sets
    with linearly dependent terms or fewer than two spare rows don't count. A
    group whose response never varies gives no row.
    """
    fields = [T.StructField("rank", T.IntegerType()), T.StructField("terms", T.ArrayType(T.StringType())),
              T.StructField("n", T.LongType()), T.StructField("r2", T.DoubleType()), T.StructField("log_bf", T.DoubleType())]
    schema = T.StructType([moments.schema[c] for c in by] + fields)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                mean = np.asarray(rec["mean"], float)
                cov = np.asarray(rec["cov"], float).reshape(len(mean), len(mean))
                # Rounding alone gives equal values a spread of about 1e-16 of their size.
                sd = np.sqrt(np.diag(cov))
                varies = sd > 1e-13 * np.abs(mean)
                if not varies[-1]:
                    continue
                scale = np.where(varies, 1.0 / np.where(varies, sd, 1.0), 0.0)
                sets = best_sets(cov * np.outer(scale, scale), int(rec["n"]), names, top)
                rows += [[*(rec[c] for c in by), i + 1, terms, int(rec["n"]), r2, log_bf] for i, (terms, r2, log_bf) in enumerate(sets)]
            yield pd.DataFrame(rows, columns=schema.names)

    return moments.mapInPandas(search, schema)
