"""Forecasts of a decision against all possible continuations, and smooth regression on planted surfaces."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from evidentia.operators.forecast import decision_chances
from evidentia.operators.smooth import smooth_predictions


def lbeta(a, b):
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def all_continuations(n, s, decisive):
    """Chances of a decision, summed over every possible number of later successes in each arm."""
    differ = same = 0.0
    for later in itertools.product(*(range(k + 1) for k in n)):
        log_p = sum(math.log(math.comb(k, x)) + lbeta(1 + w + x, 1 + 2 * k - w - x) - lbeta(1 + w, 1 + k - w)
                    for k, w, x in zip(n, s, later, strict=True))
        total = sum(s) + sum(later)
        factor = sum(lbeta(1 + w + x, 1 + 2 * k - w - x) for k, w, x in zip(n, s, later, strict=True)) - lbeta(
            1 + total, 1 + 2 * sum(n) - total)
        differ += math.exp(log_p) * (factor >= decisive)
        same += math.exp(log_p) * (factor <= -decisive)
    return differ, same


def test_chances_match_all_continuations(spark):
    groups = {1: ([12, 9], [2, 7]), 2: ([40, 35], [20, 18]), 3: ([6, 5, 7], [1, 2, 6]), 4: ([30], [11])}
    rows = [(g, f"arm{i}", k, x) for g, (n, s) in groups.items() for i, (k, x) in enumerate(zip(n, s, strict=True))]
    got = {r["g"]: r for r in decision_chances(spark.createDataFrame(rows, "g long, arm string, n long, s long"), "g", math.log(3)).collect()}
    assert got.keys() == groups.keys()
    for g, (n, s) in groups.items():
        differ, same = all_continuations(n, s, math.log(3))
        assert (got[g]["p_differ"], got[g]["p_same"]) == pytest.approx((differ, same), abs=0.008)
        assert got[g]["n"] == sum(n)
    assert got[4]["p_open"] == 1.0 and got[4]["log_bf_now"] == 0.0


FEATURES = [f"x{i}" for i in range(1, 9)]


def surface(size, seed=5):
    """Made-up samples: y = x1^2 + x1*x2 + noise of standard deviation 1."""
    pick = np.random.default_rng(seed)
    x = pick.normal(size=(size, 8))
    pdf = pd.DataFrame(x, columns=FEATURES).assign(id=range(size), g="curve", fold=np.arange(size) % 4)
    return pdf.assign(y=x[:, 0] ** 2 + x[:, 0] * x[:, 1] + pick.normal(size=size))


def predict(spark, pdf):
    schema = ", ".join(f"{c} double" for c in [*FEATURES, "y"]) + ", id long, g string, fold int"
    df = spark.createDataFrame(pdf[[*FEATURES, "y", "id", "g", "fold"]], schema)
    return smooth_predictions(df, "id", "g", "fold", 4, FEATURES, "y").toPandas().sort_values("id", ignore_index=True)


def test_a_planted_surface_is_found_and_folds_stay_apart(spark, monkeypatch):
    monkeypatch.setattr("evidentia.operators.smooth.ROWS_AT_ONCE", 150)
    pdf = surface(2000)
    got = predict(spark, pdf)
    error = (pdf["y"] - got["prediction"]).to_numpy()
    assert len(got) == 2000 and np.sqrt(np.mean(error**2)) < 1.1
    assert 0.9 < np.mean(np.abs(error) < 1.96 * got["pred_sd"]) < 0.99
    other = predict(spark, pdf.assign(y=np.where(pdf["fold"] == 2, 1000.0, pdf["y"])))
    same = (pdf["fold"] == 2).to_numpy()
    assert np.allclose(got["prediction"][same], other["prediction"][same], rtol=1e-6)


def test_groups_with_little_or_nothing_to_learn_from(spark):
    few = surface(12)
    few["g"] = np.repeat(["none", "one_fold", "equal"], 4)
    few["y"] = [math.nan] * 4 + [5.0, math.nan, math.nan, math.nan] + [3.0] * 4
    got = predict(spark, few)
    assert got["prediction"].isna().tolist() == [True] * 5 + [False] * 7
    assert got["prediction"][5:].tolist() == [5.0] * 3 + [3.0] * 4
