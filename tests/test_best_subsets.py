"""Best regressions against least squares on every set of terms."""

import itertools

import numpy as np
import pytest

from evidentia.operators.best_subsets import best_regressions, best_sets
from evidentia.operators.gram import vector_moments


def every_set(x, y, names, top):
    n, found = len(y), [(0.0, 0, [], 0.0)]
    for p in range(1, min(len(names), n - 2) + 1):
        for subset in itertools.combinations(range(len(names)), p):
            design = np.column_stack([np.ones(n), x[:, subset]])
            if np.linalg.matrix_rank(design) <= p:
                continue
            rest = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
            r2 = 1 - rest @ rest / ((y - y.mean()) @ (y - y.mean()))
            score = ((n - 1 - p) * np.log1p(n) - (n - 1) * np.log1p(n * (1 - r2))) / 2
            found.append((-round(score, 6) + 0.0, p, sorted(names[i] for i in subset), r2))
    return sorted(found)[:top]


@pytest.mark.parametrize("seed", range(8))
def test_equals_least_squares_on_every_set(monkeypatch, seed):
    monkeypatch.setattr("evidentia.operators.best_subsets.TOGETHER", 8)
    pick = np.random.default_rng(seed)
    n = int(pick.integers(4, 60))
    x = pick.normal(1, 2, (n, 3))
    if seed % 2:
        x[:, 0] = np.arange(n) % 2  # equal to its own powers, so sets tie or are dependent
    x = np.column_stack([x, x**2, x**3])
    y = x[:, 1] - 0.5 * x[:, 5] + pick.normal(0, 3, n)
    names = ["a", "b", "c", "a^2", "b^2", "c^2", "a^3", "b^3", "c^3"]
    got = best_sets(np.corrcoef(np.column_stack([x, y]).T), n, names, 10)
    expected = every_set(x, y, names, 10)
    assert [terms for terms, _, _ in got] == [terms for _, _, terms, _ in expected]
    assert [r2 for _, r2, _ in got] == pytest.approx([r2 for *_, r2 in expected], abs=1e-8)
    assert [log_bf for *_, log_bf in got] == pytest.approx([-score for score, *_ in expected], abs=2e-6)


def test_groups_without_a_varying_response_give_no_row(spark):
    rows = [("flat", [float(i), 0.1]) for i in range(9)] + [("line", [float(i), 2.0 * i]) for i in range(9)]
    moments = vector_moments(spark.createDataFrame(rows, "g string, v array<double>"), ["g"], "v", 2)
    got = [(r["g"], r["rank"], r["terms"], r["n"], round(r["r2"], 9)) for r in best_regressions(moments, ["g"], ["x"]).collect()]
    assert got == [("line", 1, ["x"], 9, 1.0), ("line", 2, [], 9, 0.0)]
