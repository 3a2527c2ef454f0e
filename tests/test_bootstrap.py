"""Bootstrap intervals of lifts: exact cases, a plain bootstrap, and coverage of planted lifts."""

import os

import numpy as np
import pandas as pd
import pytest

from evidentia.operators.bootstrap import PROFILES, lift_intervals
from evidentia.plans.experiments import revenue_lift_intervals, trials_of

SCHEMA = "g long, arm string, unit long, v double"


def lifts(spark, rows, **settings):
    got = lift_intervals(spark.createDataFrame(rows, SCHEMA), "g", "arm", "unit", "v", "control", **settings).collect()
    return {(r["g"], r["arm"]): r for r in got}


def test_lifts_that_cannot_vary(spark):
    rows = [(1, "control", i, 2.0) for i in range(5)] + [(1, "b", i, 3.0) for i in range(9)]
    rows += [(2, "control", 1, 4.0), (2, "b", 1, 1.0), (2, "b", 1, 2.0)]  # one unit in both arms
    rows += [(3, "b", 1, 1.0), (4, "control", 1, 1.0), (5, "control", 1, 0.0), (5, "b", 2, 0.0)]
    got = lifts(spark, rows)
    assert {k: tuple(r)[2:] for k, r in got.items()} == {
        (1, "b"): (9, 3.0, 1.0, 1.0, 1.0, 1.0), (2, "b"): (2, 1.5, -2.5, -2.5, -2.5, 0.0), (5, "b"): (1, 0.0, 0.0, 0.0, 0.0, 0.0)}


def plain_lifts(df, repeats, seed):
    """Weights drawn for every unit by itself."""
    pick, units = np.random.default_rng(seed), df["unit"].unique()
    weights = pick.exponential(size=(repeats, len(units)))[:, np.searchsorted(np.sort(units), df["unit"])]
    mean = lambda arm: (weights * (df["v"] * (df["arm"] == arm)).to_numpy()).sum(1) / (weights * (df["arm"] == arm).to_numpy()).sum(1)
    return mean("b") - mean("control")


def test_interval_equals_a_plain_bootstrap(spark):
    pick = np.random.default_rng(1)
    rows = pd.DataFrame({"g": 1, "arm": pick.choice(["control", "b"], 700), "unit": pick.integers(0, 200, 700),
                         "v": np.where(pick.random(700) < 0.7, 0.0, pick.lognormal(2, 1, 700))})
    got = lifts(spark, rows)[1, "b"]
    plain = plain_lifts(rows, 20_000, 2)
    assert 0.01 < (plain < got["lift_low"]).mean() < 0.04 and 0.01 < (plain > got["lift_high"]).mean() < 0.04
    assert got["p_better"] == pytest.approx((plain > 0).mean(), abs=0.05)
    assert lifts(spark, rows)[1, "b"]["lift_low"] == pytest.approx(got["lift_low"])


def test_planted_lifts_are_covered(spark):
    pick, parts = np.random.default_rng(3), []
    for g in range(150):
        paid = pick.random(400) < 0.3
        arm = np.where(np.arange(400) % 2 == 0, "control", "b")
        parts.append(pd.DataFrame({"g": g, "arm": arm, "unit": np.arange(400), "v": np.where(paid, pick.gamma(2, np.where(arm == "b", 6.0, 5.0)), 0.0)}))
    got = lifts(spark, pd.concat(parts), repeats=1000)
    covered = np.mean([r["lift_low"] <= 0.3 * 2 * (6.0 - 5.0) <= r["lift_high"] for r in got.values()])
    assert len(got) == 150 and 0.88 <= covered <= 0.99


def test_a_group_of_many_profiles_is_weighed_in_parts(spark):
    size = 2 * PROFILES + 10
    rows = pd.DataFrame({"g": 1, "arm": np.where(np.arange(size) % 2, "b", "control"), "unit": np.arange(size), "v": np.random.default_rng(5).random(size)})
    got = lifts(spark, rows, repeats=200)[1, "b"]
    se = np.sqrt(2 * rows["v"].var() / (size / 2))
    assert got["lift_high"] - got["lift_low"] == pytest.approx(2 * 1.96 * se, rel=0.25)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_on_trials(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    trials = trials_of(spark, folder).select("experiment_id", "arm", "spend").toPandas()
    means = trials[np.isfinite(trials["spend"]) & (trials["spend"] >= 0)].groupby(["experiment_id", "arm"])["spend"].agg(["size", "mean"])
    got = revenue_lift_intervals(spark, folder).toPandas()
    control = means.xs("control", level="arm")["mean"]
    want = {k: (r["size"], r["mean"], r["mean"] - control[k[0]]) for k, r in means.iterrows() if k[1] != "control" and k[0] in control}
    assert {(r.experiment_id, r.arm) for r in got.itertuples()} == set(want)
    for r in got.itertuples():
        assert (r.n, r.revenue_per_trial, r.lift) == pytest.approx(want[r.experiment_id, r.arm])
        assert r.lift_low <= r.lift_high and 0 <= r.p_better <= 1
