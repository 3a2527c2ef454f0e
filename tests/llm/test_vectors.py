"""Near duplicates of embeddings against a comparison of all pairs; vectors are made up here."""

import numpy as np
import pytest

from evidentia.llm.vector_join import SIDE, near_vectors


def table(spark, rows, kind="float"):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", "x", 1) for i, v, label in rows]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int, key string, list string, set int").repartition(3)


def plain_links(rows, cosine=0.93):
    def usable(v, label):
        return label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    units = [np.asarray(v, np.float32).astype(float) / np.linalg.norm(np.asarray(v, np.float32).astype(float)) if usable(v, b) else None for _, v, b in rows]
    linked = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= cosine]
              for i, a in enumerate(units)]
    out = []
    for i in range(len(rows)):
        reach, new = {i}, {i}
        while new:
            new = {k for j in new for k in linked[j]} - reach
            reach |= new
        out.append((rows[i][0], len(linked[i]), min((rows[j][0] for j in reach if rows[j][0] is not None), default=None)))
    return sorted(out, key=str)


def around(pick, centre, cosine):
    turn = pick.normal(size=len(centre))
    turn -= turn @ centre * centre / (centre @ centre)
    return cosine * centre / np.linalg.norm(centre) + (1 - cosine**2) ** 0.5 * turn / np.linalg.norm(turn)


def test_near_vectors(spark):
    pick = np.random.default_rng(2)
    rows = [(i, pick.normal(size=16), i % 3) for i in range(500)]
    rows += [(500 + i, around(pick, rows[i % 40][1], 0.97) * 3, i % 40 % 3) for i in range(150)]
    rows += [rows[7], rows[7], (None, rows[9][1], 0), (None, rows[9][1], 0), (None, pick.normal(size=16), 1), (800, rows[8][1], 0), (801, rows[8][1], None)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [np.nan], [1.0] * 15 + [np.inf]]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd * 2)] + [(950, [1.0, 2.0], 1), (951, [2.0, 4.0], 1), (952, [1.0, 2.0, 0.0], 1)]
    got = near_vectors(table(spark, rows), recall=1.0).collect()
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in got), key=str) == plain_links(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_recall_at_the_threshold(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(3000, 32))
    rows = [(i, v, 0) for i, v in enumerate(base)] + [(3000 + i, around(pick, v, 0.935), 0) for i, v in enumerate(base[:1500])]
    links = near_vectors(table(spark, rows)).groupBy().sum("n_links").collect()[0][0] / 2
    assert 0.95 * 1500 <= links <= 1500


def test_a_list_larger_than_a_square(spark):
    pick = np.random.default_rng(4)
    centre = pick.normal(size=8)
    rows = [(i, around(pick, centre, 0.999), 5) for i in range(SIDE + 300)]
    got = near_vectors(table(spark, rows)).groupBy("component_id", "n_links").count().collect()
    assert [tuple(r) for r in got] == [(0, len(rows) - 1, len(rows))]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [1.0], 1)]])
def test_tiny_tables(spark, rows):
    got = near_vectors(table(spark, rows, "double")).collect()
    assert [tuple(r) for r in got] == [(i, 0, i, True) for i, _, _ in rows]
