"""Per-group first and second moments of several columns in one scan.

``cross_moments`` computes, per group, the row count, the mean of every
column and the population covariance of every pair with Spark's own
``avg`` and ``covar_pop`` aggregates.  Those merge partial results with
centred-moment formulas, so a near-collinear or badly scaled design keeps
its precision, and every candidate model that uses a subset of the columns
can be scored from the same summary row.

``vector_moments`` does the same for an array column of fixed length, where
one aggregate per pair would be too wide: each partition's rows are reduced
with NumPy to (n, mean, centred cross-product) per group, and the partial
summaries, one per group and partition, are merged per group in two levels, so
no task holds the summaries of all partitions.

``sum_arrays`` adds up arrays element by element.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partial summaries of a group are first merged in this many branches.
MERGE_BRANCHES = 1000


def cross_moments(df: DataFrame, by: list[str], columns: dict[str, Column]) -> DataFrame:
    """One row per group: n, names, mean array and covariance array (row-major, k by k)."""
    names = list(columns)
    base = df.select(*by, *[c.cast("double").alias(f"_c{i}") for i, c in enumerate(columns.values())])
    k = len(names)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(f"_c{i}").alias(f"_m{i}") for i in range(k)]
    aggs += [F.covar_pop(f"_c{i}", f"_c{j}").alias(f"_v{i}_{j}") for i in range(k) for j in range(i, k)]
    g = base.groupBy(*by).agg(*aggs)
    cov = [F.col(f"_v{min(i, j)}_{max(i, j)}") for i in range(k) for j in range(k)]
    return g.select(
        *by, "n",
        F.array(*[F.lit(n) for n in names]).alias("names"),
        F.array(*[F.col(f"_m{i}") for i in range(k)]).alias("mean"),
        F.array(*cov).alias("cov"),
    )


def _partial_moments(batches: Iterator[pd.DataFrame], by: list[str], vec: str, dim: int,
                     expand: Callable[[np.ndarray], np.ndarray] | None) -> Iterator[pd.DataFrame]:
    acc: dict[tuple, tuple[int, np.ndarray, np.ndarray]] = {}
    for pdf in batches:
        if pdf.empty:
            continue
        keys = [tuple(r) for r in pdf[by].itertuples(index=False, name=None)] if by else [()] * len(pdf)
        x = np.vstack(pdf[vec].to_numpy()).astype(float).reshape(-1, dim)
        x = expand(x) if expand else x
        order: dict[tuple, list[int]] = {}
        for i, key in enumerate(keys):
            order.setdefault(key, []).append(i)
        for key, idx in order.items():
            xs = x[idx]
            n_b = len(idx)
            mean_b = xs.mean(axis=0)
            dev = xs - mean_b
            m2_b = dev.T @ dev
            if key in acc:
                n_a, mean_a, m2_a = acc[key]
                n = n_a + n_b
                delta = mean_b - mean_a
                acc[key] = (n, mean_a + delta * n_b / n, m2_a + m2_b + np.outer(delta, delta) * n_a * n_b / n)
            else:
                acc[key] = (n_b, mean_b, m2_b)
    rows = []
    for key, (n, mean, m2) in acc.items():
        rows.append(list(key) + [n, mean.tolist(), m2.ravel().tolist()])
    yield pd.DataFrame(rows, columns=by + ["n", "mean", "m2"])


def _merge_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    n_tot = 0
    mean = None
    m2 = None
    for n_b, mean_b, m2_b in zip(pdf["n"], pdf["mean"], pdf["m2"]):
        mean_b = np.asarray(mean_b, float)
        m2_b = np.asarray(m2_b, float)
        if mean is None:
            n_tot, mean, m2 = int(n_b), mean_b, m2_b
            continue
        n = n_tot + int(n_b)
        delta = mean_b - mean
        m2 = m2 + m2_b + np.outer(delta, delta).ravel() * n_tot * n_b / n
        mean = mean + delta * n_b / n
        n_tot = n
    out = pdf.iloc[:1].copy()
    out["n"] = n_tot
    out["mean"] = [mean.tolist()]
    out["m2"] = [m2.tolist()]
    return out


def vector_moments(df: DataFrame, by: list[str], vec: str, dim: int,
                   expand: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """One row per group: n, mean array (dim) and population covariance array (dim*dim).

    Rows must already hold vectors of exactly ``dim`` finite values.  ``expand``
    turns an array of them, one per row, into the longer vectors to summarise.
    """
    by_fields = [df.schema[c] for c in by]
    summary = [T.StructField("n", T.LongType()), T.StructField("mean", T.ArrayType(T.DoubleType())),
               T.StructField("m2", T.ArrayType(T.DoubleType()))]
    partial = df.select(*by, vec).mapInPandas(
        lambda it: _partial_moments(it, by, vec, dim, expand), schema=T.StructType(by_fields + summary))
    branch = T.StructField("_branch", T.IntegerType())
    partial = partial.withColumn("_branch", F.spark_partition_id() % MERGE_BRANCHES)
    merged = partial.groupBy(*by, "_branch").applyInPandas(_merge_moments, schema=T.StructType(by_fields + summary + [branch]))
    total = merged.withColumn("_branch", F.lit(0)).groupBy(*by, "_branch").applyInPandas(
        _merge_moments, schema=T.StructType(by_fields + summary + [branch]))
    return total.select(*by, "n", "mean", F.transform("m2", lambda v: v / F.col("n")).alias("cov"))


def sum_arrays(df: DataFrame, by: list[str], values: str) -> DataFrame:
    """One row per group with the element-wise sum of an array column of fixed length per group."""
    elements = df.select(*by, F.posexplode(values).alias("_i", "_v")).groupBy(*by, "_i").agg(F.sum("_v").alias("_v"))
    ordered = F.array_sort(F.collect_list(F.struct("_i", "_v")))
    return elements.groupBy(*by).agg(F.transform(ordered, lambda e: e["_v"]).alias(values))
