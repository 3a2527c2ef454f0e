"""Regression jobs against a direct NumPy computation on the raw rows."""

import itertools
import math
import os

import numpy as np
import pytest

from evidentia.plans import samples as jobs
from evidentia.plans import shared
from tests.brute import FEATURES, bayes_linear, design, logistic_newton, r_squared, samples

SCALES = ["sf0.001", "odd"]


def complete(df, cols):
    return df.dropna(subset=cols)


@pytest.mark.parametrize("scale", SCALES)
def test_linear_evidence_fits(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    raw = complete(samples(data_dir), ["y", *FEATURES])
    got = {(r["dataset"], r["model"]): r for r in jobs.linear_evidence_fits(spark, data_dir).collect()}
    assert len(got) == 4 * raw["dataset"].nunique()
    for (ds, model), r in got.items():
        sub = raw[raw["dataset"] == ds]
        m, cov, a_n, b_n, ev = bayes_linear(design(sub, r["features"]), sub["y"].to_numpy(float))
        assert r["n"] == len(sub)
        assert r["log_evidence"] == pytest.approx(ev, rel=1e-7, abs=1e-6)
        assert np.allclose(r["mean"], m, rtol=1e-6, atol=1e-7)
        assert np.allclose(r["cov"], cov.ravel(), rtol=1e-5, atol=1e-9)
        assert r["b_n"] == pytest.approx(b_n, rel=1e-7)


def test_linear_predictions_and_average(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = samples(data_dir)
    fit_rows = complete(raw, ["y", *FEATURES])
    preds = {(r["sample_id"], r["model"]): r for r in jobs.linear_predictions(spark, data_dir).collect()}
    fits = {(r["dataset"], r["model"]): r for r in jobs.linear_evidence_fits(spark, data_dir).collect()}
    expected = 0
    for (ds, model), f in fits.items():
        used = [c for c in f["features"] if c != "1"]
        rows = complete(raw[raw["dataset"] == ds], [c if not c.startswith("x1^") else "x1" for c in used])
        expected += len(rows)
        X = design(rows, f["features"])
        cov = np.asarray(f["cov"]).reshape(len(f["features"]), -1)
        loc = X @ np.asarray(f["mean"])
        scale2 = f["b_n"] / f["a_n"] * (1 + np.einsum("ij,jk,ik->i", X, cov, X))
        for sid, l_, s_ in zip(rows["sample_id"], loc, scale2):
            r = preds[(sid, model)]
            assert r["location"] == pytest.approx(l_, rel=1e-7, abs=1e-7)
            assert r["scale2"] == pytest.approx(s_, rel=1e-7)
    assert len(preds) == expected
    avg = {r["sample_id"]: r for r in jobs.linear_model_average(spark, data_dir).collect()}
    assert len(avg) == len(complete(raw, FEATURES))


@pytest.mark.parametrize("scale", SCALES)
def test_polynomial_degree_selection(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    raw = complete(samples(data_dir), ["x1", "y"])
    got = jobs.polynomial_degree_selection(spark, data_dir).collect()
    for r in got:
        sub = raw[raw["dataset"] == r["dataset"]]
        cols = ["1"] + ["x1" if k == 1 else f"x1^{k}" for k in range(1, r["degree"] + 1)]
        *_, ev = bayes_linear(design(sub, cols), sub["y"].to_numpy(float))
        assert r["log_evidence"] == pytest.approx(ev, rel=1e-6, abs=1e-5)
    for ds in {r["dataset"] for r in got}:
        post = [r["posterior"] for r in got if r["dataset"] == ds]
        assert sum(post) == pytest.approx(1.0)


@pytest.mark.parametrize("scale", SCALES)
def test_linear_information_criteria(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    raw = complete(samples(data_dir), ["y", *FEATURES])
    cands = {c.name: c.columns for c in jobs.LINEAR_CANDIDATES}
    for r in jobs.linear_information_criteria(spark, data_dir).collect():
        sub = raw[raw["dataset"] == r["dataset"]]
        X = design(sub, list(cands[r["model"]]))
        y = sub["y"].to_numpy(float)
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        rss = float(np.sum((y - X @ beta) ** 2))
        n = len(y)
        if n <= X.shape[1]:
            assert r["log_lik"] is None and r["bic"] is None
            continue
        L = -n * (math.log(2 * math.pi * rss / n) + 1) / 2
        assert r["log_lik"] == pytest.approx(L, rel=1e-6)
        assert r["bic"] == pytest.approx(r["k"] * math.log(n) - 2 * L, rel=1e-6)


def has_full_rank(X):
    """By singular values of the centred columns, each scaled to length one."""
    X = X - X.mean(axis=0)
    length = np.sqrt((X**2).sum(axis=0))
    return len(X) > X.shape[1] and (length > 0).all() and np.linalg.svd(X / length, compute_uv=False)[-1] > 1e-6


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_subset_bayes_factors_and_inclusion(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    raw = complete(samples(data_dir), ["y", *FEATURES])
    got = {(r["dataset"], tuple(r["features"])): r for r in jobs.subset_bayes_factors(spark, data_dir).collect()}
    kept = set()
    for ds, sub in raw.groupby("dataset"):
        n = len(sub)
        y = sub["y"].to_numpy(float)
        for p in range(9):
            for subset in itertools.combinations(FEATURES, p):
                X = sub[list(subset)].to_numpy(float)
                if p and not has_full_rank(X):
                    continue
                kept.add((ds, subset))
                r = got[(ds, subset)]
                r2 = r_squared(X, y) if p else 0.0
                bf = ((n - 1 - p) * math.log(1 + n) - (n - 1) * math.log(1 + n * (1 - r2))) / 2
                assert r["r2"] == pytest.approx(r2, abs=1e-7)
                assert r["log_bf"] == pytest.approx(bf, rel=1e-6, abs=1e-5)
        total = sum(r["posterior"] for (d, _), r in got.items() if d == ds)
        assert total == pytest.approx(1.0)
    assert set(got) == kept
    incl = jobs.feature_inclusion(spark, data_dir).collect()
    for r in incl:
        expect = sum(v["posterior"] for (d, f), v in got.items() if d == r["dataset"] and r["feature"] in f)
        assert r["inclusion"] == pytest.approx(expect, abs=1e-9)
        own = {f: v["posterior"] for (d, f), v in got.items() if d == r["dataset"]}
        assert own[tuple(r["best_subset"])] == pytest.approx(max(own.values()))


def test_relevance_regression_is_a_fixed_point(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = complete(samples(data_dir), ["y", *FEATURES])
    for ds, rows in _by_dataset(jobs.relevance_regression(spark, data_dir).collect()).items():
        if not rows[0]["converged"]:
            continue
        sub = raw[raw["dataset"] == ds]
        X = design(sub, ["1", *FEATURES])
        y = sub["y"].to_numpy(float)
        keep = [i for i, r in enumerate(rows) if not r["pruned"]]
        alpha = np.array([rows[i]["alpha"] for i in keep])
        beta = rows[0]["beta"]
        Xk = X[:, keep]
        S = np.linalg.inv(np.diag(alpha) + beta * Xk.T @ Xk)
        m = beta * S @ Xk.T @ y
        assert np.allclose([rows[i]["weight"] for i in keep], m, rtol=1e-4, atol=1e-6)
        gamma = 1 - alpha * np.diag(S)
        assert np.allclose(alpha, gamma / m ** 2, rtol=1e-4)


def _by_dataset(rows):
    out = {}
    order = ["intercept", *FEATURES]
    for r in rows:
        out.setdefault(r["dataset"], []).append(r)
    return {k: sorted(v, key=lambda r: order.index(r["feature"])) for k, v in out.items()}


def test_logistic_evidence_and_predictions(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = samples(data_dir)
    used = complete(raw, ["label", *FEATURES])
    got = {(r["dataset"], r["model"]): r for r in jobs.logistic_evidence(spark, data_dir).collect()}
    scale = {}
    for ds, sub in used.groupby("dataset"):
        mu = sub[FEATURES].mean()
        sd = sub[FEATURES].std(ddof=0)
        scale[ds] = (mu, sd)
        z = (sub[FEATURES] - mu) / sd
        z["1"] = 1.0
        y = sub["label"].to_numpy(float)
        for name, cols in jobs.LOGISTIC_CANDIDATES.items():
            w, ev = logistic_newton(z[list(cols)].to_numpy(float), y)
            r = got[(ds, name)]
            assert r["log_evidence"] == pytest.approx(ev, rel=1e-7, abs=1e-6)
            assert np.allclose(r["weights"], w, atol=1e-6)
    preds = {r["sample_id"]: r for r in jobs.logistic_predictions(spark, data_dir).collect()}
    for ds, sub in raw.groupby("dataset"):
        best = max((name for (d, name) in got if d == ds), key=lambda n: (got[(ds, n)]["log_evidence"], n))
        cols = [c for c in jobs.LOGISTIC_CANDIDATES[best] if c != "1"]
        ok = complete(sub, cols)
        mu, sd = scale[ds]
        z = (ok[FEATURES] - mu) / sd
        z["1"] = 1.0
        p = 1 / (1 + np.exp(-(z[list(jobs.LOGISTIC_CANDIDATES[best])].to_numpy(float) @ np.asarray(got[(ds, best)]["weights"]))))
        for sid, pv in zip(ok["sample_id"], p):
            assert preds[sid]["p"] == pytest.approx(pv, abs=1e-9)


def test_label_quality_logistic_known_values(spark, data_root):
    got = {r["model"]: r["log_evidence"] for r in shared.label_quality_logistic(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got["intercept"] == pytest.approx(-168.93, abs=0.005)
    assert got["log_chars"] == pytest.approx(-170.90, abs=0.005)
    assert got["distinct_share"] == pytest.approx(-88.75, abs=0.005)
    assert got["both"] == pytest.approx(-85.24, abs=0.005)


def test_document_length_regression_and_subsets(spark, data_root):
    import pandas as pd

    data_dir = os.path.join(data_root, "odd")
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").dropna(subset=["text", "n_chars"])
    words = docs["text"].map(lambda t: len([w for w in t.split(" ") if w])).to_numpy(float)
    m7 = (docs["doc_id"] % 7).to_numpy(float)
    y = docs["n_chars"].to_numpy(float)
    ones = np.ones(len(y))
    got = {r["model"]: r for r in shared.document_length_regression(spark, data_dir).collect()}
    for name, X in {"intercept": ones[:, None], "words": np.column_stack([ones, words]),
                    "words_mod7": np.column_stack([ones, words, m7])}.items():
        *_, ev = bayes_linear(X, y)
        assert got[name]["log_evidence"] == pytest.approx(ev, rel=1e-9, abs=1e-6)
    subsets = {tuple(r["features"]): r for r in shared.subset_search_documents(spark, data_dir).collect()}
    assert set(subsets) == {(), ("m7",), ("words",), ("m7", "words")}
    assert subsets[("m7", "words")]["r2"] == pytest.approx(r_squared(np.column_stack([m7, words]), y), abs=1e-9)
