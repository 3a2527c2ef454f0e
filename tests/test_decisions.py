"""Scorecards, shrunken rates, left-out densities, event order and anomaly scores, each against a second method."""

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from evidentia.operators.shrinkage import fit_beta_prior
from evidentia.operators.stacking import stacking_weights as best_weights
from evidentia.plans import experiments, shared, vectors

SCALES = ["sf0.001", "odd"]
lgamma = np.vectorize(math.lgamma, otypes=[float])


def log_evidence(a, b, n, s):
    return (lgamma(a + s) + lgamma(b + n - s) - lgamma(a + b + n) - lgamma(a) - lgamma(b) + lgamma(a + b)).sum()


@pytest.mark.parametrize("scale", SCALES)
def test_shrunken_rates_use_the_likeliest_prior(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = experiments.shrunken_arm_rates(spark, data_dir).toPandas()
    plain = experiments.conversion_evidence(spark, data_dir).toPandas()
    assert sorted(zip(got.experiment_id, got.arm, got.n)) == sorted(zip(plain.experiment_id, plain.arm, plain.n))
    n, s, a, b = got.n.to_numpy(), got.conversions.to_numpy(), got.prior_a[0], got.prior_b[0]
    best = log_evidence(a, b, n, s)
    for da, db in itertools.product([0.5, 0.999, 1, 1.001, 2], repeat=2):
        assert log_evidence(a * da, b * db, n, s) <= best + 1e-9
    assert np.allclose(got.shrunk_rate, (a + s) / (a + b + n)) and np.allclose(got.raw_rate, s / n)


@pytest.mark.parametrize("rows, rate", [([(10, 5)] * 4, 0.5), ([(1, 0), (1, 1)], 0.5), ([(5, 0), (9, 0)], 0.0), ([(5, 5)], 1.0), ([], None)])
def test_rows_that_vary_by_chance_have_no_prior(spark, rows, rate):
    assert fit_beta_prior(spark.createDataFrame(rows, "n long, s long"), "n", "s") == (None, None, rate)


@pytest.mark.parametrize("scale", SCALES)
def test_scorecard_agrees_with_the_single_tests(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    card = experiments.experiment_scorecard(spark, data_dir).toPandas().set_index("experiment_id")
    tests = {"conversion": experiments.conversion_pooling_test, "engagement": experiments.action_count_pooling_test,
             "revenue": experiments.revenue_pooling_test}
    expected = pd.concat([test(spark, data_dir).toPandas().assign(metric_kind=kind) for kind, test in tests.items()])
    kinds = pd.read_parquet(f"{data_dir}/experiments.parquet")[["experiment_id", "metric_kind"]]
    expected = expected.merge(kinds).set_index("experiment_id").loc[card.index]
    assert len(card) and (card.n == expected.n).all() and np.allclose(card.log_bf_differ, expected.log_bf_differ)
    allocation = experiments.sample_ratio_mismatch(spark, data_dir).toPandas().set_index("experiment_id")
    assert np.allclose(card.p_mismatch, allocation.p_mismatch.loc[card.index])
    rates = experiments.shrunken_arm_rates(spark, data_dir).toPandas()
    for experiment, arms in rates.groupby("experiment_id"):
        if experiment in card.index and card.metric_kind[experiment] == "conversion":
            by_arm = arms.set_index("arm").raw_rate
            assert by_arm[card.leading_arm[experiment]] == by_arm.max()
            control = by_arm.get("control", 0)
            assert math.isnan(card.lift[experiment]) if control == 0 else card.lift[experiment] == pytest.approx(by_arm.max() / control - 1)


def left_out(log_lik):
    """The estimate written out value by value."""
    r = np.exp(-log_lik)
    size = len(r)
    m = math.ceil(min(size / 5, 3 * math.sqrt(size)))
    if m >= size:
        return math.log(sum(r * np.exp(log_lik)) / sum(r)), None
    u = sorted(r)[-m - 1]
    places = [i for i in np.argsort(r, kind="stable") if r[i] > u]
    x, t = [r[i] - u for i in places], len(places)
    h = None
    if t >= 5:
        g = 30 + math.floor(math.sqrt(t))
        k = lambda b: sum(math.log(1 - b * v) for v in x) / t
        b = [1 / x[-1] + (1 - math.sqrt(g / (i - 0.5))) / (3 * x[math.floor(t / 4 + 0.5) - 1]) for i in range(1, g + 1)]
        fit = [t * (math.log(-v / k(v)) - k(v) - 1) for v in b]
        weight = [math.exp(f - max(fit)) for f in fit]
        mean = sum(v * w for v, w in zip(b, weight)) / sum(weight)
        scale, h, top = -k(mean) / mean, (t * k(mean) + 5) / (t + 10), max(r)
        for z, i in enumerate(places, 1):
            r[i] = min(top, u + scale * ((1 - (z - 0.5) / t) ** -h - 1) / h)
    return math.log(sum(r * np.exp(log_lik)) / sum(r)), h


def test_stacking_finds_a_planted_mixture(spark):
    rng = np.random.default_rng(2)
    x = np.where(rng.random(4000) < 0.3, rng.normal(-2, 1, 4000), rng.normal(2, 1, 4000))
    rows = [("a", [float(-((v - m) ** 2) / 2) for m in (-2, 2, 40)]) for v in x] + [("b", [-1.0])]
    data = spark.createDataFrame(rows, "`group` string, elpd array<double>").repartition(5)
    found = {r["group"]: r["weights"] for r in best_weights(data).collect()}
    assert found["a"] == pytest.approx([0.3, 0.7, 0], abs=0.03) and found["b"] == [1.0]


@pytest.mark.parametrize("scale", SCALES)
def test_event_order(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    columns = ["user_id", "ts", "event_id", "event_type"]
    events = pd.read_parquet(f"{data_dir}/events.parquet")[columns].dropna(subset=["user_id", "ts", "event_type"]).drop_duplicates()
    predicted = []
    for user, own in events.sort_values(columns).groupby("user_id"):
        types = list(own.event_type)
        predicted += [(user % 5, types[i - 2 : i], types[i]) for i in range(2, len(types))]
    levels = events.event_type.nunique()

    def evidence(rows, order):
        contexts = defaultdict(Counter)
        for _, before, event in rows:
            contexts[tuple(before[2 - order :])][event] += 1
        return len(contexts), sum(math.lgamma(levels) - math.lgamma(levels + sum(c.values())) + sum(math.lgamma(1 + v) for v in c.values())
                                  for c in contexts.values())

    got = {r["order"]: r for r in shared.event_order_selection(spark, data_dir).collect()}
    assert sorted(got) == [0, 1, 2] and sum(r["posterior"] for r in got.values()) == pytest.approx(1)
    for order, r in got.items():
        n_contexts, whole = evidence(predicted, order)
        assert (r["n"], r["n_contexts"]) == (len(predicted), n_contexts) and r["log_evidence"] == pytest.approx(whole, rel=1e-9)
        folds = [whole - evidence([p for p in predicted if p[0] != f], order)[1] for f in range(5)]
        assert r["cv_score"] == pytest.approx(sum(folds), rel=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_anomaly_scores(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = vectors.vector_anomaly_scores(spark, data_dir).toPandas()
    ranks = vectors.pca_rank_selection(spark, data_dir).filter("chosen").toPandas().set_index("batch")
    embs = pd.read_parquet(f"{data_dir}/vectors.parquet").set_index("vec_id").emb
    assert len(got) == vectors.clean_vectors(spark, data_dir).count()
    for batch, own in got.groupby("batch"):
        if batch not in ranks.index:
            assert own[["rank", "distance2", "log_density", "tail_p"]].isna().all(axis=None)
            continue
        k = ranks["rank"][batch]
        x = np.vstack(embs[own.vec_id]).astype(float)
        values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
        values[: 12 - k] = values[: 12 - k].mean()
        distance = (((x - x.mean(axis=0)) @ axes) ** 2 / values).sum(axis=1)
        assert (own["rank"] == k).all() and np.allclose(own.distance2, distance, rtol=1e-6)
        assert own.distance2.mean() == pytest.approx(12) and own.log_density.sum() == pytest.approx(ranks.log_lik[batch], rel=1e-9)
        assert own.tail_p.between(0, 1).all()
    assert math.isclose(spark.range(1).select(vectors.chi_square_tail(vectors.F.lit(21.026), 12)).first()[0], 0.05, abs_tol=1e-4)
