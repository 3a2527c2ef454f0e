"""Small inputs with answers worked out by hand or by exact enumeration."""

import math

import pytest
from pyspark.sql import functions as F

from evidentia.functions.evidence import beta_bernoulli, gamma_exponential, gamma_poisson, normal_gamma
from evidentia.functions.special import lgamma
from evidentia.operators.categorical import dirichlet_evidence, independence_test
from evidentia.operators.changepoint import bucket_stats, change_point
from evidentia.operators.compare import compare_models
from evidentia.operators.criteria import information_criteria, pointwise_waic
from evidentia.operators.crossval import cv_additive
from evidentia.operators.gram import cross_moments, vector_moments
from evidentia.operators.latent import pca_rank_table
from evidentia.operators.linear import (
    INTERCEPT,
    Candidate,
    linear_fits,
    relevance_regression,
    student_t_prediction,
    subset_bayes_factors,
)
from evidentia.operators.logistic import logistic_evidence
from evidentia.operators.pooling import pooling_test


def one(df, col):
    return df.select(col).first()[0]


def test_lgamma_matches_python(spark):
    xs = [1e-6, 0.01, 0.5, 1.0, 1.5, 2.0, 3.7, 9.99, 10.0, 10.01, 55.5, 1e3, 1e6, 1e12]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(lgamma(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert abs(g - math.lgamma(x)) <= 2e-14 * max(1.0, abs(math.lgamma(x)))


def test_lgamma_of_non_positive_is_null(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,)], "x double")
    assert [r[0] for r in df.select(lgamma(F.col("x"))).collect()] == [None, None]


def test_bernoulli(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (1,)], "x int")
    s = df.agg(F.count("x").alias("n"), F.sum("x").alias("s"))
    assert one(s, beta_bernoulli("n", "s")) == pytest.approx(math.log(1 / 20), abs=1e-9)


def test_categorical(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "x string").withColumn("g", F.lit(1))
    out = dirichlet_evidence(df, ["g"], F.col("x"), levels=3)
    assert one(out, "log_evidence") == pytest.approx(math.log(1 / 30), abs=1e-9)


def test_poisson(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "x int")
    s = df.agg(F.count("x").alias("n"), F.sum("x").alias("s"), F.sum(lgamma(F.col("x") + 1.0)).alias("lf"))
    assert one(s, gamma_poisson("n", "s", "lf")) == pytest.approx(math.log(3 / 256), abs=1e-9)


def test_exponential_and_normal(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    s = df.agg(F.count("x").alias("n"), F.sum("x").alias("s"), F.avg("x").alias("m"),
               (F.var_pop("x") * 3).alias("m2"))
    assert one(s, gamma_exponential("n", "s")) == pytest.approx(math.log(6 / 2401), abs=1e-9)
    assert one(s, normal_gamma("n", "m", "m2")) == pytest.approx(-6.297187331, abs=1e-8)


def test_invalid_prior_rejected():
    with pytest.raises(ValueError):
        beta_bernoulli("n", "s", a=0.0)


def test_compare_models(spark):
    ev = spark.createDataFrame([("g", "m1", -1000.0), ("g", "m2", -1000.0 - math.log(3))],
                               "grp string, model string, log_evidence double")
    rows = {r["model"]: r for r in compare_models(ev, ["grp"]).collect()}
    assert rows["m1"]["posterior"] == pytest.approx(0.75)
    assert rows["m2"]["posterior"] == pytest.approx(0.25)
    assert rows["m1"]["rank"] == 1 and rows["m2"]["log_bf"] == pytest.approx(-math.log(3))


def test_compare_models_ties_break_by_name(spark):
    ev = spark.createDataFrame([("g", "b", -1.0), ("g", "a", -1.0)], "grp string, model string, log_evidence double")
    rows = {r["model"]: r["rank"] for r in compare_models(ev, ["grp"]).collect()}
    assert rows == {"a": 1, "b": 2}


def test_compare_models_rejects_groups_that_disagree_on_n(spark):
    ev = spark.createDataFrame([("g", "a", 10, -1.0), ("g", "b", 11, -2.0), ("h", "a", 5, -1.0)],
                               "grp string, model string, n long, log_evidence double")
    assert [r["grp"] for r in compare_models(ev, ["grp"], check_n="n").collect()] == ["h"]


def test_pooling(spark):
    rows = [("A", 1), ("A", 1), ("A", 1), ("A", 0), ("B", 1), ("B", 0), ("B", 0), ("B", 0)]
    df = spark.createDataFrame(rows, "arm string, x int").withColumn("g", F.lit(1))
    stats = df.groupBy("g", "arm").agg(F.count("x").alias("n"), F.sum("x").alias("s"))
    out = pooling_test(stats, ["g"], ["n", "s"], lambda c: beta_bernoulli(c["n"], c["s"]))
    assert one(out, "log_bf_differ") == pytest.approx(math.log(63 / 40), abs=1e-9)


def test_independence(spark):
    df = spark.createDataFrame([(0, 0)] * 3 + [(1, 1)] * 3, "x int, y int")
    out = independence_test(df, [], F.col("x"), F.col("y"))
    assert one(out, "log_bf") == pytest.approx(math.log(105 / 16), abs=1e-9)


def test_information_criteria(spark):
    df = spark.createDataFrame([(20, 2, -10.0)], "n long, k int, l double")
    ic = information_criteria(F.col("n"), F.col("k"), F.col("l"))
    r = df.select(*[c.alias(k) for k, c in ic.items()]).first()
    assert r["aic"] == pytest.approx(24.0)
    assert r["aicc"] == pytest.approx(24.705882353)
    assert r["bic"] == pytest.approx(25.991464547)


def test_aicc_null_for_tiny_samples(spark):
    df = spark.createDataFrame([(3, 2, -1.0)], "n long, k int, l double")
    assert df.select(information_criteria(F.col("n"), F.col("k"), F.col("l"))["aicc"]).first()[0] is None


def test_waic(spark):
    lik = [(1, 0, 0.5), (1, 1, 0.25), (2, 0, 0.2), (2, 1, 0.4)]
    df = spark.createDataFrame([("s", "m", o, d, math.log(v)) for o, d, v in lik],
                               "study string, model string, obs_id long, draw int, log_lik double")
    pw = pointwise_waic(df, ["study", "model"]).agg(F.sum("lppd_i").alias("lppd"), F.sum("p_i").alias("p")).first()
    assert pw["lppd"] == pytest.approx(-2.184802057, abs=1e-8)
    assert pw["p"] == pytest.approx(0.480453014, abs=1e-8)
    assert -2 * (pw["lppd"] - pw["p"]) == pytest.approx(5.330510143, abs=1e-8)


def test_cv_score(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (1, 1)], "fold int, x int").withColumn("g", F.lit(1))
    stats = df.groupBy("g", "fold").agg(F.count("x").alias("n"), F.sum("x").alias("s"))
    out = cv_additive(stats, ["g"], ["n", "s"], lambda c: beta_bernoulli(c["n"], c["s"]))
    assert one(out, "cv_score") == pytest.approx(math.log(9 / 200), abs=1e-9)


def _line(spark):
    return spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(5), [1, 3, 2, 5, 4])], "x double, y double") \
        .withColumn("g", F.lit(1))


def test_linear_evidence_and_prediction(spark):
    m = cross_moments(_line(spark), ["g"], {"x": F.col("x"), "y": F.col("y")})
    fit = linear_fits(m, ["g"], [Candidate("line", (INTERCEPT, "x"))]).first()
    assert fit["log_evidence"] == pytest.approx(-10.343374509, abs=1e-8)
    assert fit["mean"] == pytest.approx([85 / 86, 39 / 43])
    fits = linear_fits(m, ["g"], [Candidate("line", (INTERCEPT, "x"))])
    pred = fits.select(*[c.alias(k) for k, c in student_t_prediction(
        F.array(F.lit(1.0), F.lit(5.0)), F.col("mean"), F.col("cov"), F.col("a_n"), F.col("b_n")).items()]).first()
    assert pred["location"] == pytest.approx(5.523255814)
    assert pred["scale2"] == pytest.approx(2.138627057)
    assert pred["df"] == pytest.approx(7.0)


def test_subset_bayes_factor(spark):
    m = cross_moments(_line(spark), ["g"], {"x": F.col("x"), "y": F.col("y")})
    rows = {tuple(r["features"]): r for r in subset_bayes_factors(m, ["g"], ["x"]).collect()}
    assert rows[("x",)]["r2"] == pytest.approx(0.64)
    assert rows[("x",)]["log_bf"] == pytest.approx(0.628400369, abs=1e-8)
    assert rows[()]["log_bf"] == 0.0


def test_subset_search_skips_collinear_subsets(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, float(i % 3) + 0.5 * i) for i in range(12)], "a double, b double, y double")
    m = cross_moments(df.withColumn("g", F.lit(1)), ["g"], {"a": F.col("a"), "b": F.col("b"), "y": F.col("y")})
    kept = {tuple(r["features"]) for r in subset_bayes_factors(m, ["g"], ["a", "b"]).collect()}
    assert kept == {(), ("a",), ("b",)}


def test_relevance_regression(spark):
    m = cross_moments(_line(spark), ["g"], {"x": F.col("x"), "y": F.col("y")})
    r = relevance_regression(m, ["g"], ["x"], ["x"]).first()
    assert r["alpha"] == pytest.approx(0.646319569, rel=1e-6)
    assert r["beta"] == pytest.approx(0.582524272, rel=1e-6)
    assert r["converged"] and not r["pruned"]


def test_logistic_laplace(spark):
    df = spark.createDataFrame([(-2.0, 0), (-1.0, 0), (1.0, 1), (2.0, 1)], "x double, y int")
    r = logistic_evidence(df, [], "y", {"slope": ("x",)}).first()
    assert r["weights"][0] == pytest.approx(1.00659431, abs=1e-7)
    assert r["log_evidence"] == pytest.approx(-1.779886428, abs=1e-8)


def test_pca_rank(spark):
    import itertools

    base = [5.0, 3.0, 1.0, 1.0, 1.0, 1.0]
    vecs = [[b * s for b, s in zip(base, signs)] for signs in itertools.product([1, -1], repeat=6)]
    df = spark.createDataFrame([(v,) for v in vecs], "v array<double>")
    table = pca_rank_table(vector_moments(df, [], "v", 6), [], 6)
    best = table.filter("chosen").first()
    assert best["rank"] == 2
    assert best["bic"] == pytest.approx(1511.235114743, abs=1e-6)


def test_change_point(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate([0, 0, 0, 1, 1, 1])], "b int, x int").withColumn("g", F.lit(1))
    cp = change_point(bucket_stats(df, ["g"], F.col("b"), F.col("x"), "bernoulli"), ["g"], "bernoulli")
    post = {r["change_bucket"]: r["posterior"] for r in cp.collect()}
    expected = {None: 20 / 83, 1: 14 / 249, 2: 28 / 249, 3: 35 / 83, 4: 28 / 249, 5: 14 / 249}
    assert post.keys() == expected.keys()
    for k, v in expected.items():
        assert post[k] == pytest.approx(v, abs=1e-9)


def test_normal_change_point_finds_a_level_shift(spark):
    rows = [(d, (0.0 if d < 3 else 5.0) + 0.1 * j) for d in range(6) for j in range(5)]
    df = spark.createDataFrame(rows, "b int, x double").withColumn("g", F.lit(1))
    cp = change_point(bucket_stats(df, ["g"], F.col("b"), F.col("x"), "normal"), ["g"], "normal")
    best = cp.orderBy(F.col("posterior").desc()).first()
    assert best["change_bucket"] == 3
    assert sum(r["posterior"] for r in cp.collect()) == pytest.approx(1.0)
