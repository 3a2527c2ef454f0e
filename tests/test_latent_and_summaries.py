"""Latent-structure jobs and approximate or numerical summaries, against a second method."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from evidentia.operators.beta import beta_cdf, prob_greater
from evidentia.plans import experiments, shared, vectors


def clean_vectors(data_dir):
    v = pd.read_parquet(f"{data_dir}/vectors.parquet")
    ok = v["emb"].map(lambda e: e is not None and len(e) == 12 and not np.isnan(np.asarray(e, float)).any())
    return v[ok]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pca_rank_selection(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    v = clean_vectors(data_dir)
    got = pd.DataFrame([r.asDict() for r in vectors.pca_rank_selection(spark, data_dir).collect()])
    for batch, sub in v.groupby("batch"):
        x = np.vstack(sub["emb"].to_numpy()).astype(float)
        n = len(x)
        eig = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
        rows = got[got["batch"] == batch].sort_values("rank")
        assert len(rows) == 12 and rows["chosen"].sum() == 1
        for k, r in zip(range(12), rows.itertuples()):
            v_ = eig[k:].mean()
            ll = -n * (12 * math.log(2 * math.pi) + np.log(eig[:k]).sum() + (12 - k) * math.log(v_) + 12) / 2
            assert r.n == n and r.log_lik == pytest.approx(ll, rel=1e-9)
            assert r.n_params == 12 * k - k * (k - 1) // 2 + 13


def test_embedding_pca_rank_is_a_negative_control(spark, data_root):
    rows = shared.embedding_pca_rank(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) == 64
    assert [r["rank"] for r in rows if r["chosen"]] == [0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_mixture_size_selection(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    v = clean_vectors(data_dir)
    got = [r.asDict() for r in vectors.mixture_size_selection(spark, data_dir).collect()]
    for batch, sub in v.groupby("batch"):
        x = np.vstack(sub["emb"].to_numpy()).astype(float)
        n = len(x)
        cov = np.cov(x.T, bias=True)
        rows = sorted((r for r in got if r["batch"] == batch), key=lambda r: r["k"])
        assert [r["k"] for r in rows] == [1, 2, 3, 4, 5, 6]
        if n <= 12:
            assert all(r["log_lik"] is None and not r["chosen"] for r in rows)
            continue
        ll1 = -n / 2 * (12 * math.log(2 * math.pi) + np.linalg.slogdet(cov)[1] + 12)
        assert rows[0]["log_lik"] == pytest.approx(ll1, rel=1e-9)
        for r in rows:
            assert r["log_lik"] >= rows[0]["log_lik"] - 1e-9
            k = r["k"]
            assert r["n_params"] == k - 1 + 12 * k + 78 * k


def test_mixture_finds_planted_clusters(spark):
    rng = np.random.default_rng(3)
    centres = [np.zeros(12), np.full(12, 8.0), np.r_[np.full(6, -8.0), np.full(6, 8.0)]]
    rows = [("planted", (c + rng.normal(size=12)).tolist()) for c in centres for _ in range(300)]
    df = spark.createDataFrame(rows, "batch string, emb array<float>")
    from evidentia.operators.latent import gaussian_mixture_bic

    got = {r["k"]: r for r in gaussian_mixture_bic(df, ["batch"], "emb", 12, [1, 2, 3, 4]).collect()}
    assert [k for k, r in got.items() if r["chosen"]] == [3]


def test_mixture_fits_agree_however_vectors_are_split_into_blocks(spark, monkeypatch):
    from evidentia.operators import latent

    rng = np.random.default_rng(5)
    rows = [(b, (rng.normal(size=4) + (6.0 if i % 2 else 0.0)).tolist())
            for b in ["a", "b"] for i in range(200)]
    df = spark.createDataFrame(rows, "batch string, emb array<float>").repartition(6)
    whole = {(r["batch"], r["k"]): r for r in latent.gaussian_mixture_bic(df, ["batch"], "emb", 4, [1, 2]).collect()}
    monkeypatch.setattr(latent, "BLOCK_ROWS", 16)
    split = {(r["batch"], r["k"]): r for r in latent.gaussian_mixture_bic(df, ["batch"], "emb", 4, [1, 2]).collect()}
    assert whole.keys() == split.keys()
    for key, r in whole.items():
        assert split[key]["log_lik"] == pytest.approx(r["log_lik"], rel=1e-4)
        assert split[key]["chosen"] == r["chosen"] == (key[1] == 2)


def test_beta_cdf_against_integration():
    for a, b, x in [(2.0, 3.0, 0.3), (50.0, 950.0, 0.06), (0.5, 0.5, 0.2), (301.0, 20.0, 0.95)]:
        grid = np.linspace(0, x, 200001)[1:]
        logpdf = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid) - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))
        approx = np.trapezoid(np.exp(logpdf), grid) if a >= 1 else None
        if approx is not None:
            assert beta_cdf(np.array([x]), np.array([a]), np.array([b]))[0] == pytest.approx(approx, abs=1e-5)


def test_best_arm_against_draws(spark, data_root):
    rng = np.random.default_rng(1)
    priors = pd.read_parquet(os.path.join(data_root, "odd", "experiments.parquet")).set_index("experiment_id")["prior"]
    got = experiments.best_arm_decision(spark, os.path.join(data_root, "odd")).toPandas()
    assert len(got)
    for experiment, rows in got.groupby("experiment_id"):
        a, b = (float(priors[experiment][k]) if pd.notna(priors[experiment][k]) else 1.0 for k in "ab")
        a, b = a + rows["conversions"].to_numpy(), b + (rows["n"] - rows["conversions"]).to_numpy()
        draws = rng.beta(a, b, size=(40_000, len(rows)))
        share = np.bincount(draws.argmax(axis=1), minlength=len(rows)) / len(draws)
        assert np.allclose(rows["prob_best"], share, atol=0.015)
        assert np.allclose(rows["expected_loss"], draws.max(axis=1).mean() - a / (a + b), atol=0.01)
        assert rows["ship"].sum() == 1 and (a / (a + b))[rows["ship"].to_numpy()][0] == (a / (a + b)).max()


def test_best_of_narrow_and_wide_rates():
    from evidentia.operators.beta import best_of, prob_greater

    a, b = np.array([2.0, 500_000.0]), np.array([3.0, 500_000.0])
    best, loss = best_of(a, b)
    assert best[0] == pytest.approx(prob_greater(a[:1], b[:1], a[1:], b[1:])[0], abs=1e-4)
    assert loss[1] >= 0 and loss[0] - loss[1] == pytest.approx(0.1, abs=1e-9)


def test_arm_conversion_interval(spark, data_root):
    rows = experiments.arm_conversion_interval(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows
    for r in rows[:40]:
        a = 1.0 + r["conversions"]
        b = 1.0 + r["n"] - r["conversions"]
        assert r["lower"] < r["mean"] < r["upper"]
    exp_prior = {x["experiment_id"]: x["prior"] for x in pd.read_parquet(
        os.path.join(data_root, "sf0.01", "experiments.parquet")).to_dict("records")}
    for r in rows[:40]:
        pa = exp_prior[r["experiment_id"]]["a"] or 1.0
        pb = exp_prior[r["experiment_id"]]["b"] or 1.0
        a, b = pa + r["conversions"], pb + r["n"] - r["conversions"]
        assert r["mean"] == pytest.approx(a / (a + b))
        assert beta_cdf(np.array([r["lower"]]), np.array([a]), np.array([b]))[0] == pytest.approx(0.025, abs=1e-9)
        assert beta_cdf(np.array([r["upper"]]), np.array([a]), np.array([b]))[0] == pytest.approx(0.975, abs=1e-9)


def _exact_prob_greater(a1, b1, a2, b2):
    """P(X > Y) for integer a1 by the closed-form sum."""
    def lbeta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    total = 0.0
    for i in range(int(a1)):
        total += math.exp(lbeta(a2 + i, b1 + b2) - math.log(b1 + i) - lbeta(1 + i, b1) - lbeta(a2, b2))
    return total


def test_prob_greater_against_closed_form():
    for a1, b1, a2, b2 in [(3, 7, 3, 7), (50, 50, 45, 55), (12, 300, 20, 280), (1, 1, 1, 1), (201, 1800, 230, 1790)]:
        got = prob_greater(np.array([a1], float), np.array([b1], float), np.array([a2], float), np.array([b2], float))[0]
        assert got == pytest.approx(_exact_prob_greater(a1, b1, a2, b2), abs=1e-6)


def test_prob_arm_beats_control(spark, data_root):
    rows = experiments.prob_arm_beats_control(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(r["arm"] != "control" for r in rows)
    conv = {(r["experiment_id"], r["arm"]): r for r in experiments.conversion_evidence(
        spark, os.path.join(data_root, "sf0.001")).collect()}
    assert all((r["experiment_id"], "control") in conv for r in rows)


def test_approx_units_per_arm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    t = pd.read_parquet(f"{data_dir}/trials.parquet")
    got = experiments.approx_units_per_arm(spark, data_dir).collect()
    clean = experiments.trials_of(spark, data_dir).select("experiment_id", "arm", "unit_id", "trial_id").toPandas()
    exact = clean.groupby(["experiment_id", "arm"]).agg(trials=("trial_id", "nunique"), units=("unit_id", "nunique"))
    assert len(got) == len(exact)
    for r in got:
        e = exact.loc[(r["experiment_id"], r["arm"])]
        assert r["trials"] == e["trials"]
        assert abs(r["units"] - e["units"]) <= 0.05 * e["units"]
    assert len(t) > 0


def _winner(x):
    n = len(x)
    mean, m2 = x.mean(), ((x - x.mean()) ** 2).sum()
    a_n = 1 + n / 2
    b_n = 1 + m2 / 2 + n * mean * mean / (2 * (1 + n))
    ev_n = math.lgamma(a_n) - a_n * math.log(b_n) - n * math.log(2 * math.pi) / 2 + math.log(1 / (1 + n)) / 2
    if x.min() < 0:
        return "normal"
    ev_e = math.lgamma(1 + n) - (1 + n) * math.log(1 + x.sum())
    return "normal" if ev_n > ev_e else "exponential"
