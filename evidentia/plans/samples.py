"""Regression and classification jobs over the samples table, per dataset.

Every linear job reads the rows once into per-dataset moments
(``cross_moments``: count, means, covariances of all columns any candidate
uses), so all candidates share one scan and the per-candidate solves touch
only d-by-d summaries.  Logistic fits need the rows at each Newton step and
update every candidate of every dataset in the same pass.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, mul

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia.operators.best_subsets import best_regressions
from evidentia.operators.compare import compare_models, rank_by
from evidentia.operators.criteria import information_criteria
from evidentia.operators.gram import cross_moments, vector_moments
from evidentia.operators.linear import (
    INTERCEPT,
    Candidate,
    design_array,
    least_squares_fits,
    linear_fits,
    relevance_regression as relevance_operator,
    student_t_prediction,
    subset_bayes_factors as subset_operator,
)
from evidentia.operators.logistic import logistic_evidence as logistic_operator
from evidentia.operators.smooth import smooth_predictions
from evidentia.sources.tables import read_table, run_dir, write_table
from evidentia.sources.trials import finite

FEATURES = [f"x{i}" for i in range(1, 9)]

# Candidate feature lists compared by the linear jobs.
LINEAR_CANDIDATES = [
    Candidate("intercept", (INTERCEPT,)),
    Candidate("x1_x3", (INTERCEPT, "x1", "x2", "x3")),
    Candidate("quad_x1", (INTERCEPT, "x1", "x1^2")),
    Candidate("all", (INTERCEPT, *FEATURES)),
]

# Candidate feature lists compared by the logistic jobs.
LOGISTIC_CANDIDATES = {
    "intercept": (INTERCEPT,),
    "x1_x4": (INTERCEPT, "x1", "x2", "x3", "x4"),
    "all": (INTERCEPT, *FEATURES),
}


def samples_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples once per sample_id (redelivered rows are exact copies)."""
    return read_table(spark, data_dir, "samples").drop("recorded_ts").distinct()


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.filter(cond)


def _linear_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(samples_of(spark, data_dir), ["y", *FEATURES])


def _linear_columns(df: DataFrame) -> dict:
    cols = {c: F.col(c) for c in FEATURES}
    cols["x1^2"] = F.col("x1") * F.col("x1")
    cols["y"] = F.col("y")
    return cols


def linear_fit_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _linear_rows(spark, data_dir)
    moments = cross_moments(rows, ["dataset"], _linear_columns(rows))
    return linear_fits(moments, ["dataset"], LINEAR_CANDIDATES)


def linear_evidence_fits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per dataset: conjugate Bayesian linear fit and log evidence of each candidate; written as the fit table."""
    fits = linear_fit_frame(spark, data_dir)
    return write_table(fits, out_dir or run_dir(spark, "linear_fits")).select(
        "dataset", "model", "n", "features", "mean", "cov", "a_n", "b_n", "log_evidence")


def _predict(samples: DataFrame, fits: DataFrame) -> DataFrame:
    values = _linear_columns(samples)
    design = None
    needs = None
    for cand in LINEAR_CANDIDATES:
        used = [c for c in cand.columns if c != INTERCEPT]
        complete = F.lit(True)
        for c in used:
            complete = complete & values[c].isNotNull()
        is_cand = F.col("model") == cand.name
        design = (F.when(is_cand, design_array(cand.columns, values)) if design is None
                  else design.when(is_cand, design_array(cand.columns, values)))
        needs = F.when(is_cand, complete) if needs is None else needs.when(is_cand, complete)
    joined = samples.join(fits.select("dataset", "model", "mean", "cov", "a_n", "b_n"), "dataset")
    joined = joined.filter(needs).withColumn("_x", design)
    pred = student_t_prediction(F.col("_x"), F.col("mean"), F.col("cov"), F.col("a_n"), F.col("b_n"))
    return joined.select("sample_id", "dataset", "model", *[c.alias(k) for k, c in pred.items()])


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior predictive Student-t of every sample under each fitted candidate of its dataset."""
    fits = write_table(linear_fit_frame(spark, data_dir), run_dir(spark, "linear_predictions"))
    return _predict(samples_of(spark, data_dir), fits)


def linear_model_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-averaged predictive mean and variance per sample over the candidate regressions."""
    fits = compare_models(linear_fit_frame(spark, data_dir), ["dataset"]).select(
        "dataset", "model", "mean", "cov", "a_n", "b_n", F.col("posterior").alias("w"))
    fits = write_table(fits, run_dir(spark, "linear_model_average"))
    samples = _complete(samples_of(spark, data_dir), FEATURES)
    pred = _predict(samples, fits).join(fits.select("dataset", "model", "w"), ["dataset", "model"])
    w = Window.partitionBy("sample_id", "dataset")
    m = pred.withColumn("_mean", F.sum(F.col("w") * F.col("location")).over(w))
    g = m.groupBy("sample_id", "dataset").agg(
        F.first("_mean").alias("mean"),
        F.sum(F.col("w") * (F.col("variance") + (F.col("location") - F.col("_mean")) ** 2)).alias("variance"))
    return g


def polynomial_degree_selection(spark: SparkSession, data_dir: str, max_degree: int = 3) -> DataFrame:
    """Per dataset: polynomial degree of y in x1 chosen by Bayesian evidence."""
    rows = _complete(samples_of(spark, data_dir), ["x1", "y"])
    cols = {"x1": F.col("x1")}
    for k in range(2, max_degree + 1):
        cols[f"x1^{k}"] = F.pow(F.col("x1"), F.lit(float(k)))
    cols["y"] = F.col("y")
    moments = cross_moments(rows, ["dataset"], cols)
    powers = ["x1"] + [f"x1^{k}" for k in range(2, max_degree + 1)]
    cands = [Candidate(f"deg{k}", (INTERCEPT, *powers[:k])) for k in range(max_degree + 1)]
    fits = linear_fits(moments, ["dataset"], cands)
    ranked = compare_models(fits, ["dataset"])
    return ranked.select("dataset", "model", F.substring("model", 4, 3).cast("int").alias("degree"), "n",
                         "log_evidence", "log_bf", "posterior", "rank")


def linear_information_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: AIC, AICc and BIC of least-squares fits of each candidate."""
    rows = _linear_rows(spark, data_dir)
    moments = cross_moments(rows, ["dataset"], _linear_columns(rows))
    ls = least_squares_fits(moments, ["dataset"], LINEAR_CANDIDATES)
    ic = information_criteria(F.col("n"), F.col("k"), F.col("log_lik"))
    out = ls.select("dataset", "model", "n", "k", "log_lik", *[c.alias(k) for k, c in ic.items()])
    return rank_by(out, ["dataset"], "bic", "model", "rank_bic")


def _subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _linear_rows(spark, data_dir)
    cols = {c: F.col(c) for c in FEATURES}
    cols["y"] = F.col("y")
    moments = cross_moments(rows, ["dataset"], cols)
    bf = subset_operator(moments, ["dataset"], FEATURES)
    w = Window.partitionBy("dataset")
    return (
        bf.withColumn("_m", F.max("log_bf").over(w))
        .withColumn("posterior", F.exp(F.col("log_bf") - F.col("_m")) / F.sum(F.exp(F.col("log_bf") - F.col("_m"))).over(w))
        .drop("_m")
    )


def subset_bayes_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: g-prior Bayes factor and posterior of every subset of x1..x8."""
    return _subsets(spark, data_dir).select("dataset", "features", "p", "n", "r2", "log_bf", "posterior")


def feature_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and feature: posterior probability that the feature belongs in the regression."""
    subsets = _subsets(spark, data_dir)
    best_order = Window.partitionBy("dataset").orderBy(
        F.col("posterior").desc(), F.col("p").asc(), F.array_join("features", ",").asc())
    best = subsets.withColumn("_r", F.row_number().over(best_order)).filter(F.col("_r") == 1).select(
        "dataset", F.col("features").alias("best_subset"))
    per_feature = subsets.select("dataset", "posterior", F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"),
                                 "features")
    incl = per_feature.groupBy("dataset", "feature").agg(
        F.sum(F.when(F.array_contains("features", F.col("feature")), F.col("posterior")).otherwise(F.lit(0.0))).alias("inclusion"))
    return incl.join(best, "dataset").select("dataset", "feature", F.least(F.col("inclusion"), F.lit(1.0)).alias("inclusion"),
                                             "best_subset")


def relevance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: sparse Bayesian regression with per-column prior precisions set by evidence."""
    rows = _linear_rows(spark, data_dir)
    cols = {c: F.col(c) for c in FEATURES}
    cols["y"] = F.col("y")
    moments = cross_moments(rows, ["dataset"], cols)
    return relevance_operator(moments, ["dataset"], [INTERCEPT, *FEATURES], ["intercept", *FEATURES])


def _standardised(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Complete rows with features standardised per dataset, and the per-dataset scaling."""
    samples = samples_of(spark, data_dir)
    used = _complete(samples, ["label", *FEATURES])
    scale = used.groupBy("dataset").agg(
        *[F.avg(c).alias(f"mu_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"sd_{c}") for c in FEATURES])
    std = used.join(scale, "dataset").select(
        "dataset", "label", *[((F.col(c) - F.col(f"mu_{c}")) / F.col(f"sd_{c}")).alias(c) for c in FEATURES])
    return std, scale


def logistic_fit_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    std, _ = _standardised(spark, data_dir)
    fits = logistic_operator(std, ["dataset"], "label", LOGISTIC_CANDIDATES)
    return compare_models(fits, ["dataset"])


def logistic_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: Laplace evidence of logistic regressions of the label on candidate feature lists."""
    return logistic_fit_frame(spark, data_dir).select("dataset", "model", "n", "weights", "log_evidence", "posterior")


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label probability of every sample under its dataset's highest-evidence logistic model."""
    fits = logistic_fit_frame(spark, data_dir).filter(F.col("rank") == 1).select("dataset", "model", "weights")
    _, scale = _standardised(spark, data_dir)
    samples = samples_of(spark, data_dir).join(fits, "dataset").join(scale, "dataset")
    z = {c: (F.col(c) - F.col(f"mu_{c}")) / F.col(f"sd_{c}") for c in FEATURES}
    eta = None
    needs = None
    for name, cols in LOGISTIC_CANDIDATES.items():
        is_cand = F.col("model") == name
        lin = None
        ok = F.lit(True)
        for j, c in enumerate(cols):
            term = F.col("weights")[j] * (F.lit(1.0) if c == INTERCEPT else z[c])
            lin = term if lin is None else lin + term
            if c != INTERCEPT:
                ok = ok & F.col(c).isNotNull()
        eta = F.when(is_cand, lin) if eta is None else eta.when(is_cand, lin)
        needs = F.when(is_cand, ok) if needs is None else needs.when(is_cand, ok)
    return samples.filter(needs).select(
        "sample_id", "dataset", "model", (F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).alias("p"))


def curve_term_search(spark: SparkSession, data_dir: str, powers: int = 3, top: int = 10) -> DataFrame:
    """Per dataset: the best regressions of y on any of the features and their powers."""
    rows = samples_of(spark, data_dir)
    rows = rows.filter(reduce(and_, [finite(F.col(c)) for c in ["y", *FEATURES]]))
    terms = {f if k == 1 else f"{f}^{k}": reduce(mul, [F.col(f)] * k) for k in range(1, powers + 1) for f in FEATURES}
    vectors = rows.select("dataset", F.array(*terms.values(), F.col("y")).alias("v"))
    return best_regressions(vector_moments(vectors, ["dataset"], "v", len(terms) + 1), ["dataset"], list(terms), top)


def nonlinear_predictions(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Per sample: y predicted by a smooth regression on the features, learnt from the dataset's other folds."""
    rows = samples_of(spark, data_dir).filter(reduce(and_, [finite(F.col(c)) for c in FEATURES]))
    rows = rows.withColumn("fold", F.pmod("sample_id", F.lit(folds)).cast("int"))
    return smooth_predictions(rows, "sample_id", "dataset", "fold", folds, FEATURES, "y")
