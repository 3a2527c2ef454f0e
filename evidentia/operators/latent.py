"""Latent structure: probabilistic PCA rank and Gaussian mixture size.

PCA needs only each group's covariance matrix, computed in one pass by
``gram.vector_moments``; the eigendecomposition runs on the summary row.

Mixtures are fitted by expectation-maximisation on Spark.  The vectors are
packed once into blocks of a few thousand rows of a group.  Every EM step joins
the blocks with the current mixtures of their group, computes responsibilities
with NumPy, and adds up the components' sums on the executors.  The new mixtures
are written as a table for the next step, so the driver holds none of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia.operators.gram import sum_arrays, vector_moments
from evidentia.sources.tables import run_dir, write_table

# Vectors of a group that are packed into one row for EM, on average.
BLOCK_ROWS = 4096

PCA_FIELDS = [
    T.StructField("rank", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("log_lik", T.DoubleType()),
    T.StructField("n_params", T.IntegerType()),
    T.StructField("bic", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
]
PCA_SCHEMA_NO_GROUP = T.StructType(PCA_FIELDS)


def pca_ranks(n: int, eig: np.ndarray) -> list[dict]:
    """BIC of probabilistic PCA for ranks 0..d-1 from descending covariance eigenvalues.

    A rank whose retained eigenvalues or mean discarded eigenvalue is zero
    (fewer rows than dimensions, or exact collinearity) has an unbounded
    likelihood and gets null log_lik and bic; chosen picks the lowest
    non-null bic.
    """
    d = len(eig)
    tiny = max(float(eig[0]), 0.0) * d * np.finfo(float).eps if d else 0.0
    rows = []
    for k in range(d):
        v = float(np.mean(eig[k:]))
        n_params = d * k - k * (k - 1) // 2 + d + 1
        if v <= tiny or (k and float(eig[k - 1]) <= tiny):
            rows.append({"rank": k, "n": n, "dim": d, "log_lik": None, "n_params": n_params, "bic": None})
            continue
        head = float(np.sum(np.log(eig[:k]))) if k else 0.0
        log_lik = -n * (d * math.log(2 * math.pi) + head + (d - k) * math.log(v) + d) / 2.0
        rows.append({"rank": k, "n": n, "dim": d, "log_lik": log_lik, "n_params": n_params,
                     "bic": n_params * math.log(n) - 2.0 * log_lik})
    scored = [k for k in range(d) if rows[k]["bic"] is not None]
    best = min(scored, key=lambda k: (rows[k]["bic"], k)) if scored else None
    for k in range(d):
        rows[k]["chosen"] = k == best
    return rows


def pca_rank_table(moments: DataFrame, by: list[str], dim: int) -> DataFrame:
    """One row per group and rank from ``vector_moments`` output."""
    key_fields = [moments.schema[c] for c in by]

    def score(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            out = []
            for rec in pdf.to_dict("records"):
                cov = np.asarray(rec["cov"], float).reshape(dim, dim)
                eig = np.sort(np.linalg.eigvalsh((cov + cov.T) / 2.0))[::-1]
                for row in pca_ranks(int(rec["n"]), eig):
                    out.append({**{k: rec[k] for k in by}, **row})
            yield pd.DataFrame(out, columns=by + [f.name for f in PCA_FIELDS])

    return moments.select(*by, "n", "cov").mapInPandas(score, schema=T.StructType(key_fields + PCA_FIELDS))


def low_rank_models(moments: DataFrame, by: list[str], dim: int) -> DataFrame:
    """The probabilistic PCA model of the chosen rank, one row per group that has one.

    Along ``axes`` the variance is the data's own; in all other directions it is
    ``noise``.  ``log_peak`` is the log density at the mean.
    """
    fields = T.StructType.fromDDL("rank int, mean array<double>, noise double, log_peak double, axes array<struct<axis:array<double>,variance:double>>")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for group in batch.to_dict("records"):
                cov = np.asarray(group["cov"], float).reshape(dim, dim)
                values, vectors = np.linalg.eigh((cov + cov.T) / 2.0)
                values, vectors = values[::-1], vectors[:, ::-1]
                for row in pca_ranks(int(group["n"]), values):
                    if row["chosen"]:
                        k = row["rank"]
                        noise = float(values[k:].mean())
                        log_det = float(np.log(values[:k]).sum()) + (dim - k) * math.log(noise)
                        axes = [{"axis": vectors[:, i].tolist(), "variance": float(values[i])} for i in range(k)]
                        out.append([*(group[c] for c in by), k, group["mean"], noise, -(dim * math.log(2 * math.pi) + log_det) / 2, axes])
            yield pd.DataFrame(out, columns=[*by, *fields.names])

    return moments.select(*by, "n", "mean", "cov").mapInPandas(fit, T.StructType([*(moments.schema[c] for c in by), *fields]))


def squared_distance(vec: str) -> Column:
    """Squared Mahalanobis distance of ``vec`` under the row's low-rank model; null without a model."""
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    away = F.zip_with(F.col(vec).cast("array<double>"), "mean", lambda x, m: x - m)
    kept = F.aggregate("axes", F.lit(0.0), lambda total, a: total + dot(a["axis"], away) ** 2 * (1 / a["variance"] - 1 / F.col("noise")))
    return dot(away, away) / F.col("noise") + kept


def chi_square_tail(x: Column, freedom: int) -> Column:
    """Chance that a chi-square variable with an even number of degrees of freedom exceeds ``x``."""
    half = x / 2
    return F.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def _log_gauss(x: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    d = x.shape[1]
    try:
        chol = np.linalg.cholesky(cov)
    except np.linalg.LinAlgError:
        jitter = 1e-9 * max(float(np.trace(cov)) / d, 1e-300)
        chol = np.linalg.cholesky(cov + jitter * np.eye(d))
    z = np.linalg.solve(chol, (x - mean).T)
    return -0.5 * (d * math.log(2 * math.pi) + 2.0 * np.sum(np.log(np.diag(chol))) + np.sum(z * z, axis=0))


def _unpack_mixture(params: np.ndarray, k: int, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, means and covariances of a mixture stored as one array."""
    weights, means, covs = np.split(np.asarray(params, float), [k, k + k * dim])
    return weights, means.reshape(k, dim), covs.reshape(k, dim, dim)


def _component_sums(x: np.ndarray, params: np.ndarray, k: int) -> np.ndarray:
    """Log-likelihood of the rows of ``x``, then per component the sums of r, r x and r x x'."""
    weights, means, covs = _unpack_mixture(params, k, x.shape[1])
    logp = np.stack([math.log(w) + _log_gauss(x, m, c) for w, m, c in zip(weights, means, covs)], axis=1)
    top = logp.max(axis=1, keepdims=True)
    norm = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
    resp = np.exp(logp - norm[:, None])
    second = [((x * r[:, None]).T @ x).ravel() for r in resp.T]
    return np.concatenate([[norm.sum()], resp.sum(axis=0), (resp.T @ x).ravel(), *second])


def _updated_mixture(sums: np.ndarray, k: int, dim: int, floor: float) -> np.ndarray:
    """The mixture that maximises the expected likelihood, given the components' sums."""
    nk, sx, sxx = _unpack_mixture(sums, k, dim)
    size = np.maximum(nk, 1e-12)
    means = sx / size[:, None]
    covs = sxx / size[:, None, None] - means[:, :, None] * means[:, None, :]
    covs = (covs + covs.transpose(0, 2, 1)) / 2.0 + floor * np.eye(dim)
    return np.concatenate([np.maximum(nk / nk.sum(), 1e-300), means.ravel(), covs.ravel()])


def _refined_mixture(x: np.ndarray, params: np.ndarray, k: int, floor: float, tol: float) -> np.ndarray:
    """The mixture after EM on the rows of ``x`` alone; a component that hardly has rows there stays as it is."""
    dim, best = x.shape[1], -math.inf
    while True:
        sums = _component_sums(x, params, k)
        if not sums[0] - best > tol * len(x):
            return params
        best = sums[0]
        old, new = (_unpack_mixture(p, k, dim) for p in (params, _updated_mixture(sums[1:], k, dim, floor)))
        few = sums[1:k + 1] <= dim
        weights = np.where(few, np.maximum(new[0], 1.0 / len(x)), new[0])
        params = np.concatenate([weights / weights.sum(), np.where(few[:, None], old[1], new[1]).ravel(),
                                 np.where(few[:, None, None], old[2], new[2]).ravel()])


def _packed(vectors: DataFrame, by: list[str], vec: str, moments: DataFrame, seed: int) -> DataFrame:
    """Blocks of vectors, centred on their group's mean, with a random number per block."""
    rows = vectors.select(*by, F.col(vec).cast("array<double>").alias("_x"),
                          F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)).alias("_h"))
    rows = rows.join(moments.select(*by, "n", "mean"), by)
    block = F.pmod("_h", F.ceil(F.col("n") / BLOCK_ROWS)).alias("_block")
    centred = F.zip_with("_x", "mean", lambda x, m: x - m).alias("_x")
    return rows.select(*by, block, "_h", centred).groupBy(*by, "_block").agg(
        F.flatten(F.collect_list("_x")).alias("x"), F.min(F.abs("_h")).alias("draw"))


def _starting_means(blocks: DataFrame, groups: DataFrame, by: list[str], dim: int, count: int, base: str) -> DataFrame:
    """Per group, ``count`` of its vectors: a random one, then always the row farthest from those before."""
    schema = T.StructType([groups.schema[c] for c in by] + [T.StructField("race", T.DoubleType()),
                                                            T.StructField("v", T.ArrayType(T.DoubleType()))])

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                x = np.asarray(rec["x"], float).reshape(-1, dim)
                chosen = np.asarray(rec["starts"], float).reshape(-1, dim)
                # The row with the least value wins, here and between the blocks of a group.
                if len(chosen):
                    race = -np.min([((x - c) ** 2).sum(axis=1) for c in chosen], axis=0)
                else:
                    race = np.random.default_rng(rec["draw"]).random(len(x))
                i = int(np.argmin(race))
                out.append([*(rec[c] for c in by), float(race[i]), x[i].tolist()])
            yield pd.DataFrame(out, columns=schema.names)

    starts = groups.select(*by, F.array().cast("array<double>").alias("starts"))
    for i in range(count):
        drawn = blocks.join(starts, by).select(*by, "x", "draw", "starts").mapInPandas(propose, schema)
        first = drawn.groupBy(*by).agg(F.min(F.struct("race", "v"))["v"].alias("v"))
        starts = write_table(starts.join(first, by).select(*by, F.concat("starts", "v").alias("starts")), f"{base}/starts_{i}")
    return starts


def gaussian_mixture_bic(vectors: DataFrame, by: list[str], vec: str, dim: int, ks: list[int],
                         seed: int = 7, tol: float = 1e-5, reg: float = 1e-6) -> DataFrame:
    """Per group and K: the best log-likelihood found for a K-component full-covariance mixture, and BIC.

    K = 1 is the exact maximum (sample mean, population covariance).  Larger
    K start from K rows spread over the group, with a small round covariance.  EM
    runs on one random block of the group first, which saves most passes over the
    data, and then on all rows, until a step gains less than ``tol`` per row.  Component covariances
    get ``reg`` times the group's mean variance added to their diagonal, so a
    component left with fewer rows than dimensions stays non-singular.  A
    K-component mixture can always reproduce the single Gaussian, so the
    reported log_lik is never below the K = 1 value.

    A group with a singular covariance (for instance n <= dim) has an unbounded
    likelihood; its log_lik and bic are null.  Rows with a null in a column of
    ``by`` belong to no group.
    """
    spark = vectors.sparkSession
    base = run_dir(spark, "mixture_fit")
    vectors = vectors.dropna(subset=by)
    keys = [vectors.schema[c] for c in by]
    numbers = T.ArrayType(T.DoubleType())

    def single_gaussian(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            liks = []
            for n, cov in zip(pdf["n"], pdf["cov"]):
                sign, logdet = np.linalg.slogdet(np.asarray(cov, float).reshape(dim, dim))
                liks.append(-n / 2.0 * (dim * math.log(2 * math.pi) + logdet + dim) if sign > 0 and n > dim else None)
            yield pdf.assign(single=pd.Series(liks, dtype="float64", index=pdf.index))

    moments = vector_moments(vectors, by, vec, dim)
    moments = write_table(moments.mapInPandas(
        single_gaussian, T.StructType([*moments.schema.fields, T.StructField("single", T.DoubleType())])), f"{base}/moments")
    groups = moments.filter("single IS NOT NULL")

    larger = [k for k in ks if k >= 2]
    mixture = T.StructType([*keys, T.StructField("k", T.IntegerType()), T.StructField("n", T.LongType()),
                            T.StructField("floor", T.DoubleType()), T.StructField("log_lik", T.DoubleType()),
                            T.StructField("params", numbers), T.StructField("open", T.BooleanType())])
    sums_schema = T.StructType([*keys, T.StructField("k", T.IntegerType()), T.StructField("sums", numbers)])

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                variance = max(float(np.trace(np.asarray(rec["cov"], float).reshape(dim, dim))) / dim, 1e-12)
                floor = reg * variance
                # Narrow round components let the first step give each row to its nearest start.
                cov = variance / 10.0 * np.eye(dim).ravel()
                k = rec["k"]
                params = np.concatenate([np.full(k, 1.0 / k), np.asarray(rec["starts"], float)[:k * dim], np.tile(cov, k)])
                if rec["x"] is not None:
                    params = _refined_mixture(np.asarray(rec["x"], float).reshape(-1, dim), params, k, floor, tol)
                out.append([*(rec[c] for c in by), k, rec["n"], floor, -math.inf, params.tolist(), True])
            yield pd.DataFrame(out, columns=mixture.names)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            total: dict[tuple, np.ndarray] = {}
            for rec in pdf.to_dict("records"):
                key = (*(rec[c] for c in by), rec["k"])
                part = _component_sums(np.asarray(rec["x"], float).reshape(-1, dim), rec["params"], rec["k"])
                total[key] = total[key] + part if key in total else part
            yield pd.DataFrame([[*key, part.tolist()] for key, part in total.items()], columns=sums_schema.names)

    def maximise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                log_lik, sums = rec["sums"][0], rec["sums"][1:]
                params = _updated_mixture(sums, rec["k"], dim, rec["floor"])
                out.append([*(rec[c] for c in by), rec["k"], rec["n"], rec["floor"], max(log_lik, rec["log_lik"]),
                            params.tolist(), log_lik - rec["log_lik"] > tol * rec["n"]])
            yield pd.DataFrame(out, columns=mixture.names)

    if larger:
        blocks = write_table(_packed(vectors, by, vec, groups, seed), f"{base}/blocks").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            starts = _starting_means(blocks, groups, by, dim, max(larger), base)
            first = groups.join(starts, by).join(blocks.filter("_block = 0"), by, "left").select(
                *by, "n", "cov", "starts", "x", F.explode(F.array(*[F.lit(k) for k in larger])).alias("k"))
            spread = first.repartition(spark.sparkContext.defaultParallelism, *by, "k")
            fits = write_table(spread.mapInPandas(start, mixture), f"{base}/fits/em_step=0")
            step = 0
            while not (unfinished := fits.filter("open")).isEmpty():
                step += 1
                sums = blocks.join(unfinished.select(*by, "k", "params"), by).select(*by, "k", "params", "x").mapInPandas(
                    expect, sums_schema)
                merged = sum_arrays(sums, [*by, "k"], "sums").join(unfinished.drop("params", "open"), [*by, "k"])
                fits = write_table(merged.mapInPandas(maximise, mixture), f"{base}/fits/em_step={step}")
        finally:
            blocks.unpersist()
        # Every mixture is finished in exactly one step's table.
        found = spark.read.schema(mixture).parquet(f"{base}/fits").filter("not open").select(*by, "k", "log_lik")
    else:
        found = spark.createDataFrame([], mixture).select(*by, "k", "log_lik")

    k = F.col("k")
    n_params = (k - 1 + k * dim + k * (dim * (dim + 1) // 2)).cast("int")
    sizes = moments.select(*by, "n", "single", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
    result = sizes.join(found, [*by, "k"], "left").select(
        *by, "k", "n", F.when(F.col("single").isNotNull(), F.greatest("single", "log_lik")).alias("log_lik"), n_params.alias("n_params"))
    result = result.withColumn("bic", F.col("n_params") * F.log("n") - 2.0 * F.col("log_lik"))
    best = Window.partitionBy(*by).orderBy(F.col("bic").asc_nulls_last(), F.col("k").asc())
    return result.withColumn("chosen", (F.row_number().over(best) == 1) & F.col("bic").isNotNull())
