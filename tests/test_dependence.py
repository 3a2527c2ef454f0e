"""Dependence among attributes against plain counts, and planted trees."""

import math
import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from evidentia.operators.dependence import pair_evidence, strongest_tree
from evidentia.plans.experiments import trial_attribute_tree, trials_of


def dirichlet(counts, weight, levels):
    n, total = sum(counts), weight * levels
    return math.lgamma(total) - math.lgamma(total + n) + sum(math.lgamma(weight + c) - math.lgamma(weight) for c in counts)


def plain_tree(rows, attributes):
    links = []
    for a, b in combinations(sorted(attributes), 2):
        r, c = rows[a].nunique(), rows[b].nunique()
        if min(r, c) > 1:
            bf = dirichlet(rows.groupby([a, b]).size(), 1, r * c) - dirichlet(rows[a].value_counts(), c, r) - dirichlet(rows[b].value_counts(), r, c)
            links.append((-bf, a, b))
    group, taken = {a: a for a in attributes}, {}
    for bf, a, b in sorted(links):
        if bf < 0 and group[a] != group[b]:
            taken[a, b] = -bf
            group = {k: group[a] if v == group[b] else v for k, v in group.items()}
    return taken


def test_a_planted_tree_is_recovered(spark):
    pick = np.random.default_rng(7)
    noisy = lambda x, levels: np.where(pick.random(len(x)) < 0.8, x, pick.integers(0, levels, len(x)))
    a = pick.integers(0, 4, 4000)
    b = noisy(a, 4)
    rows = pd.DataFrame({"a": a, "b": b, "c": noisy(b, 4), "d": noisy(a, 4), "e": pick.integers(0, 3, 4000), "f": 1}).astype(str).assign(g=1)
    got = strongest_tree(pair_evidence(spark.createDataFrame(rows), "g", list("abcdef")), "g").collect()
    assert {(r["attribute_a"], r["attribute_b"]) for r in got} == {("a", "b"), ("b", "c"), ("a", "d")}
    assert {(r["attribute_a"], r["attribute_b"]): r["log_bf"] for r in got} == pytest.approx(plain_tree(rows, list("abcdef")))


def test_rows_are_read_once_whatever_they_lack(spark, scratch):
    """A missing text counts as a value, a missing group leaves the row out, a single attribute has no links."""
    rows = [("g", "u", "v"), ("g", "u", "v"), ("g", None, "w"), ("g", "x", "w"), (None, "u", "v"), (None, "x", "w"), ("h", "u", "v"), ("h", "u", "w")]
    spark.createDataFrame(rows, "g string, a string, b string").write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    links = pair_evidence(stored, "g", ["a", "b"])
    got = [tuple(r) for r in links.collect()]
    want = dirichlet([2, 1, 1], 1, 6) - dirichlet([2, 1, 1], 2, 3) - dirichlet([2, 2], 3, 2)
    assert got == [("g", "a", "b", 4, pytest.approx(want))]
    assert pair_evidence(stored, "g", ["a"]).collect() == []
    plan = links._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_on_trials(spark, data_root, scale):
    folder, texts = os.path.join(data_root, scale), ["device", "channel", "country", "segment"]
    trials = trials_of(spark, folder).filter("converted in (0, 1)").select("experiment_id", "arm", "converted", *texts).toPandas()
    for c in texts:
        trials[c] = trials[c].str.replace(r"^[\s\xa0]+|[\s\xa0]+$", "", regex=True).str.lower()
    trials = trials.dropna()
    want = {(g, *pair): (len(rows), bf) for g, rows in trials.groupby("experiment_id") for pair, bf in plain_tree(rows, ["arm", "converted", *texts]).items()}
    got = {(r["experiment_id"], r["attribute_a"], r["attribute_b"]): (r["n"], r["log_bf"]) for r in trial_attribute_tree(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(got[k] == (want[k][0], pytest.approx(want[k][1], abs=1e-6)) for k in want)
