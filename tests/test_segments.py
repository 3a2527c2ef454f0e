"""Segments with effects of their own, against a plain search on rows that the tests make up."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from evidentia.operators.segments import effect_groups
from evidentia.plans.experiments import effect_segments, trials_of

ATTRIBUTES = ["device", "channel", "country", "segment"]


def evidence(rows):
    n, s = len(rows), int(rows["converted"].sum())
    return math.lgamma(1 + s) + math.lgamma(1 + n - s) - math.lgamma(2 + n)


def differ(rows):
    return sum(evidence(own) for _, own in rows.groupby("arm")) - evidence(rows)


def weight(rows):
    return np.logaddexp(0, differ(rows)) - math.log(2)


def plain_groups(rows, attributes, done=()):
    """Try every condition on the rows themselves; conditions that make the same parts count once."""
    parts = {}
    for condition, a, v in sorted((f"{a}={v}", a, v) for a in attributes for v in rows[a].unique()):
        inside = (rows[a] == v).to_numpy()
        if not inside.all():
            parts.setdefault(min(inside.tobytes(), (~inside).tobytes()), (condition, inside))
    gains = [(round(weight(rows[i]) + weight(rows[~i]) - weight(rows), 9), c, i) for c, i in parts.values()]
    best = min(gains, key=lambda g: (-g[0], g[1]), default=None)
    if best is None or best[0] <= math.log(10 * len(gains)):
        return {done: rows}
    return plain_groups(rows[best[2]], attributes, (*done, best[1])) | plain_groups(rows[~best[2]], attributes, (*done, best[1].replace("=", "!=", 1)))


def made_up(seed, size=3000):
    """A planted effect: arm b only helps one country, and there more on phones."""
    pick = np.random.default_rng(seed)
    rows = pd.DataFrame({"g": seed, "arm": pick.choice(["a", "b", "c"], size), "device": pick.choice(["phone", "desk"], size),
                         "country": pick.choice(["no", "se", "dk", "fi"], size), "segment": "all"})
    rows["channel"] = np.where(rows["country"] == "no", "north", "other")  # the same parts as a country
    lift = (rows["arm"] == "b") & (rows["country"] == "no")
    rows["converted"] = (pick.random(size) < 0.2 + (0.3 + 0.3 * (rows["device"] == "phone")) * lift * (seed % 2)).astype(int)
    return rows


def found(groups):
    return {(r[0], tuple(r["conditions"])): sorted(tuple(a) for a in r["arms"]) for r in groups.collect()}


def test_planted_segments_are_found_and_noise_is_not_split(spark):
    tables = [made_up(seed) for seed in range(6)]
    want = {}
    for rows in tables:
        for conditions, own in plain_groups(rows, ATTRIBUTES).items():
            counts = own.groupby("arm")["converted"].agg(["size", "sum"])
            want[int(rows["g"].iloc[0]), conditions] = [(a, int(n), int(s)) for a, (n, s) in zip(counts.index, counts.to_numpy(), strict=True)]
    got = found(effect_groups(spark.createDataFrame(pd.concat(tables)), "g", ATTRIBUTES))
    assert got == want
    assert all((g, ()) in got for g in (0, 2, 4)) and all(any(c[:1] == ("channel=north",) for g, c in got if g == odd) for odd in (1, 3, 5))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_on_trials(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    trials = trials_of(spark, folder).filter("converted in (0, 1)").select("experiment_id", "arm", "converted", *ATTRIBUTES).toPandas()
    for a in ATTRIBUTES:
        trials[a] = trials[a].str.replace(r"^[\s\xa0]+|[\s\xa0]+$", "", regex=True).str.lower().fillna("null")
    planned = {r["experiment_id"]: list(r["arms"]) for r in spark.read.parquet(f"{folder}/experiments.parquet").collect()}
    want = {}
    for g, rows in trials.groupby("experiment_id"):
        for conditions, own in plain_groups(rows, ATTRIBUTES).items():
            rates = own.groupby("arm")["converted"].mean()
            want[g, conditions] = (len(own), differ(own), min(rates.index, key=lambda a: (-rates[a], planned[g].index(a))))
    got = {(r["experiment_id"], tuple(r["conditions"])): (r["n"], r["log_bf_differ"], r["leading_arm"]) for r in effect_segments(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (n, bf, arm) in got.items():
        assert (n, arm) == (want[key][0], want[key][2]) and bf == pytest.approx(want[key][1], abs=1e-6)
