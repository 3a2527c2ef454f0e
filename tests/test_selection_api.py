"""The DataFrame-level API on small inputs with known answers, and batch against stream."""

import math
import os

import pytest
from pyspark.sql import functions as F

from evidentia.operators import selection as sel


def rows(spark, values, dtype="double", by=None):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return df.withColumn("g", F.lit(by)) if by else df


def val(df, col="log_evidence"):
    return df.first()[col]


def test_conjugate_evidences(spark):
    assert val(sel.bernoulli_evidence(rows(spark, [1, 1, 0, 1], "int"), "x", [])) == pytest.approx(math.log(1 / 20))
    assert val(sel.poisson_evidence(rows(spark, [0, 1, 2], "int"), "x", [])) == pytest.approx(math.log(3 / 256))
    assert val(sel.exponential_evidence(rows(spark, [1.0, 2.0, 3.0]), "x", [])) == pytest.approx(math.log(6 / 2401))
    assert val(sel.normal_evidence(rows(spark, [1.0, 2.0, 3.0]), "x", [])) == pytest.approx(-6.297187331)
    cat = spark.createDataFrame([("a",), ("a",), ("b",)], "x string")
    assert val(sel.categorical_evidence(cat, "x", [], levels=3)) == pytest.approx(math.log(1 / 30))


def test_out_of_support_raises(spark):
    with pytest.raises(Exception):
        sel.bernoulli_evidence(rows(spark, [0, 2], "int"), "x", []).collect()
    with pytest.raises(Exception):
        sel.exponential_evidence(rows(spark, [1.0, -1.0]), "x", []).collect()


def test_compare_with_prior_weights(spark):
    ev = spark.createDataFrame([("g", "a", 3, -10.0, 1.0), ("g", "b", 3, -10.0, 3.0)],
                               "grp string, model string, n long, log_evidence double, w double")
    out = {r["model"]: r["posterior"] for r in sel.compare_models(ev, ["grp"], model_prior="w").collect()}
    assert out["a"] == pytest.approx(0.25) and out["b"] == pytest.approx(0.75)


def test_tests_and_scores(spark):
    ab = spark.createDataFrame([("A", 1), ("A", 1), ("A", 1), ("A", 0), ("B", 1), ("B", 0), ("B", 0), ("B", 0)],
                               "arm string, x int")
    assert val(sel.pooling_test(ab, "x", "arm", [], "bernoulli"), "log_bf_differ") == pytest.approx(math.log(63 / 40))
    xy = spark.createDataFrame([(0, 0)] * 3 + [(1, 1)] * 3, "x int, y int")
    assert val(sel.independence_test(xy, "x", "y", []), "log_bf") == pytest.approx(math.log(105 / 16))
    folds = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (1, 1)], "fold int, x int")
    assert val(sel.cv_score(folds, "x", "fold", [], "bernoulli"), "cv_score") == pytest.approx(math.log(9 / 200))
    ll = spark.createDataFrame([("m", -0.5, 2)] * 20, "model string, ll double, k int")
    ic = sel.information_criteria(ll, "ll", "k", []).first()
    assert ic["aicc"] == pytest.approx(24.705882353) and ic["bic"] == pytest.approx(25.991464547)
    draws = spark.createDataFrame([("m", o, d, math.log(v)) for o, d, v in [(1, 0, .5), (1, 1, .25), (2, 0, .2), (2, 1, .4)]],
                                  "model string, obs_id long, draw int, log_lik double")
    assert val(sel.waic(draws, []), "waic") == pytest.approx(5.330510143)


def test_normal_cv_matches_direct_evidence_difference(spark):
    data = [(0, 1.0), (0, 2.5), (1, -0.5), (1, 3.0), (2, 0.25)]
    df = spark.createDataFrame(data, "fold int, x double")
    got = val(sel.cv_score(df, "x", "fold", [], "normal"), "cv_score")

    def ev(xs):
        if not xs:
            return 0.0
        n = len(xs)
        m = sum(xs) / n
        m2 = sum((x - m) ** 2 for x in xs)
        a_n = 1 + n / 2
        b_n = 1 + m2 / 2 + n * m * m / (2 * (1 + n))
        return math.lgamma(a_n) - a_n * math.log(b_n) - n * math.log(2 * math.pi) / 2 + math.log(1 / (1 + n)) / 2

    allx = [x for _, x in data]
    expect = sum(ev(allx) - ev([x for f2, x in data if f2 != f]) for f in {f for f, _ in data})
    assert got == pytest.approx(expect, abs=1e-9)


def test_regression_api(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(5), [1, 3, 2, 5, 4])], "x double, y double")
    fit = sel.linear_evidence(df, "y", {"line": ["1", "x"]}, [])
    assert val(fit) == pytest.approx(-10.343374509)
    pred = sel.linear_predict(spark.createDataFrame([(5.0,)], "x double"), fit, []).first()
    assert pred["location"] == pytest.approx(5.523255814) and pred["df"] == pytest.approx(7.0)
    subsets, incl = sel.subset_search(df, "y", ["x"], [])
    assert {tuple(r["features"]): r["log_bf"] for r in subsets.collect()}[("x",)] == pytest.approx(0.628400369)
    assert incl.first()["inclusion"] == pytest.approx(1 / (1 + math.exp(-0.628400369)))
    rel = sel.relevance_regression(df, "y", ["x"], [], intercept=False).first()
    assert rel["alpha"] == pytest.approx(0.646319569, rel=1e-6)
    lg = spark.createDataFrame([(-2.0, 0), (-1.0, 0), (1.0, 1), (2.0, 1)], "x double, y int")
    assert val(sel.logistic_evidence(lg, "y", {"slope": ["x"]})) == pytest.approx(-1.779886428)


def test_latent_api(spark):
    import itertools

    base = [5.0, 3.0, 1.0, 1.0, 1.0, 1.0]
    vecs = [([b * s for b, s in zip(base, signs)],) for signs in itertools.product([1, -1], repeat=6)]
    df = spark.createDataFrame(vecs, "v array<double>")
    assert sel.select_pca_rank(df, "v", 6).filter("chosen").first()["rank"] == 2
    mix = {r["k"]: r for r in sel.select_mixture_size(df, "v", 6, [1, 2]).collect()}
    assert mix[2]["log_lik"] >= mix[1]["log_lik"]


def test_mixture_groups_by_every_key(spark):
    rows = [(a, b, [float(i % 7), float(i % 5) * b]) for a in ("p", "q") for b in (1, 2) for i in range(40)]
    df = spark.createDataFrame([*rows, ("p", 1, [1.0])], "a string, b int, v array<double>")
    got = sel.select_mixture_size(df, "v", 2, [1, 2], by=["a", "b"]).collect()
    assert sorted((r["a"], r["b"], r["k"], r["n"]) for r in got) == [(a, b, k, 40) for a in "pq" for b in (1, 2) for k in (1, 2)]


def test_change_point_api(spark):
    df = spark.createDataFrame([(i, x) for i, x in enumerate([0, 0, 0, 1, 1, 1])], "b int, x int")
    post = {r["change_bucket"]: r["posterior"] for r in sel.change_point(df, "x", "", "b", [], "bernoulli").collect()}
    assert post[None] == pytest.approx(20 / 83) and post[3] == pytest.approx(35 / 83)


def test_monitor_evidence_stream_equals_batch(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    src = os.path.join(data_dir, "readings.parquet")
    batch = spark.read.parquet(src)
    expected = sel.monitor_evidence(batch, "value", "ts", ["sensor_id"], ["normal", "exponential"], window="1 day")
    stream = spark.readStream.schema(batch.schema).option("pathGlobFilter", "readings.parquet").parquet(data_dir)
    live = sel.monitor_evidence(stream, "value", "ts", ["sensor_id"], ["normal", "exponential"],
                                window="1 day", watermark="14 days")
    q = (live.writeStream.outputMode("complete").format("memory").queryName("monitor_api_test")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("monitor_api_test")
    key = ["sensor_id", "window_start", "model"]
    a = {tuple(r[k] for k in key): r["posterior"] for r in got.collect()}
    e = {tuple(r[k] for k in key): r["posterior"] for r in expected.collect()}
    assert a.keys() == e.keys()
    assert all(abs(a[k] - e[k]) < 1e-9 for k in a)


def test_normal_pooling_is_the_gain_of_separate_arms(spark):
    rows = [("a", 100.0), ("a", 101.5), ("a", 99.0), ("b", 104.0), ("b", 106.0)]
    df = spark.createDataFrame(rows, "arm string, x double")
    separate = sum(r["log_evidence"] for r in sel.normal_evidence(df, "x", ["arm"]).collect())
    expected = separate - val(sel.normal_evidence(df, "x", []))
    got = sel.pooling_test(df, "x", "arm", [], "normal").first()
    assert (got["n"], got["n_arms"]) == (5, 2) and got["log_bf_differ"] == pytest.approx(expected, rel=1e-9)


def test_exponential_change_point_scores_both_sides(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, 30.0)], "b int, x double")
    got = {r["change_bucket"]: r["score"] for r in sel.change_point(df, "x", "", "b", [], "exponential").collect()}
    assert got[1] == pytest.approx(sum(r["log_evidence"] for r in sel.exponential_evidence(df, "x", ["b"]).collect()))
    assert got[None] == pytest.approx(val(sel.exponential_evidence(df, "x", [])))


def test_categorical_scores_and_pooling(spark):
    """Both follow from the evidence of the whole and of its parts."""
    rows = [("a", "x", 0), ("a", "x", 1), ("a", "y", 1), ("b", "y", 0), ("b", "z", 2), ("b", "z", 2), ("b", None, 2)]
    df = spark.createDataFrame(rows, "arm string, x string, fold int")

    def evidence(part):
        return sel.categorical_evidence(part, "x", [], levels=4).first()["log_evidence"] if part.count() else 0.0

    whole = evidence(df)
    score = sel.cv_score(df, "x", "fold", [], "categorical", levels=4).first()
    assert (score["n"], score["n_folds"]) == (6, 3)
    assert score["cv_score"] == pytest.approx(sum(whole - evidence(df.filter(f"fold <> {f}")) for f in range(3)))
    test = sel.pooling_test(df, "x", "arm", [], "categorical", levels=4).first()
    assert test["log_bf_differ"] == pytest.approx(evidence(df.filter("arm = 'a'")) + evidence(df.filter("arm = 'b'")) - whole)
    with pytest.raises(ValueError, match="levels"):
        sel.cv_score(df, "x", "fold", [], "categorical")


def test_a_model_without_prior_weight_has_posterior_zero(spark):
    rows = [("g", "a", 5, -3.0, 1.0), ("g", "b", 5, -1.0, 0.0), ("g", "c", 5, -3.0, 1.0)]
    ev = spark.createDataFrame(rows, "g string, model string, n long, log_evidence double, weight double")
    got = {r["model"]: r["posterior"] for r in sel.compare_models(ev, ["g"], "weight").collect()}
    assert got == {"a": 0.5, "b": 0.0, "c": 0.5}


@pytest.mark.parametrize(("family", "priors"), [
    ("bernoulli", {"a": 3.0, "b": 0.5}), ("poisson", {"a": 2.0, "b": 4.0}), ("exponential", {"a": 0.5, "b": 3.0}),
    ("normal", {"m0": 2.0, "k0": 0.1, "a": 3.0, "b": 2.0}), ("categorical", {"alpha": 0.3})])
def test_priors_reach_every_comparison(spark, family, priors):
    """Pooling, folds, change points and monitors follow from the evidence of parts under the same prior."""
    df = spark.createDataFrame([(0, 1), (0, 0), (0, 1), (1, 0), (1, 0), (2, 1), (2, 1)], "part int, x int")
    levels = {"levels": 3} if family == "categorical" else {}
    evidence = getattr(sel, f"{family}_evidence")

    def of(condition):
        return evidence(df.filter(condition), "x", [], **levels, **priors).first()["log_evidence"]

    whole, parts = of("true"), [of(f"part = {p}") for p in range(3)]
    pooled = sel.pooling_test(df, "x", "part", [], family, priors=priors, **levels).first()["log_bf_differ"]
    assert pooled == pytest.approx(sum(parts) - whole, rel=1e-9)
    folds = sel.cv_score(df, "x", "part", [], family, priors=priors, **levels).first()["cv_score"]
    assert folds == pytest.approx(sum(whole - of(f"part <> {p}") for p in range(3)), rel=1e-9)
    if family != "categorical":
        splits = {r["change_bucket"]: r["score"] for r in sel.change_point(df, "x", "", "part", [], family, priors=priors).collect()}
        assert splits == pytest.approx({None: whole, 1: parts[0] + of("part > 0"), 2: of("part < 2") + parts[2]}, rel=1e-9)
        seen = sel.monitor_evidence(df, "x", "", [], [family], priors={family: priors}).first()
        assert seen["log_evidence"] == pytest.approx(whole, rel=1e-9)
