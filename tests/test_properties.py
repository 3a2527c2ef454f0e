"""Properties that must hold for any input: normalised posteriors, order and
partitioning independence, and evidence as a product of one-step predictions."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evidentia.functions.evidence import beta_bernoulli, gamma_exponential, gamma_poisson
from evidentia.functions.ranking import rank_in_row
from evidentia.functions.special import log_factorial
from evidentia.operators.pooling import pooling_test

SETTINGS = settings(max_examples=12, deadline=None)


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=6))
def test_in_row_posteriors_sum_to_one(spark, evidences):
    df = spark.createDataFrame([tuple(evidences)], ",".join(f"e{i} double" for i in range(len(evidences))))
    ranked = df.select(F.inline(rank_in_row([(f"m{i}", F.col(f"e{i}")) for i in range(len(evidences))]))).collect()
    assert abs(sum(r["posterior"] for r in ranked) - 1.0) < 1e-12
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(evidences) + 1))
    best = min(ranked, key=lambda r: r["rank"])
    assert best["log_bf"] == 0.0 and best["log_evidence"] == max(evidences)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y"]), st.integers(0, 1)),
                min_size=1, max_size=40),
       st.integers(1, 7), st.randoms(use_true_random=False))
def test_pooling_ignores_row_order_and_partitioning(spark, rows, parts, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    schema = "g string, arm string, x int"

    def run(data, n):
        df = spark.createDataFrame(data, schema).repartition(n)
        stats = df.groupBy("g", "arm").agg(F.count("x").alias("n"), F.sum("x").alias("s"))
        out = pooling_test(stats, ["g"], ["n", "s"], lambda c: beta_bernoulli(c["n"], c["s"]))
        return {r["g"]: r["log_bf_differ"] for r in out.collect()}

    first, second = run(rows, 1), run(shuffled, parts)
    assert first.keys() == second.keys()
    for k in first:
        assert abs(first[k] - second[k]) < 1e-9


def _sequential_bernoulli(xs, a=1.0, b=1.0):
    total, s = 0.0, 0
    for i, x in enumerate(xs):
        p1 = (a + s) / (a + b + i)
        total += math.log(p1 if x else 1 - p1)
        s += x
    return total


def _sequential_poisson(xs, a=1.0, b=1.0):
    total, s = 0.0, 0
    for n, x in enumerate(xs):
        shape, rate = a + s, b + n
        total += (math.lgamma(shape + x) - math.lgamma(shape) - math.lgamma(x + 1)
                  + shape * math.log(rate / (rate + 1)) - x * math.log(rate + 1))
        s += x
    return total


def _sequential_exponential(xs, a=1.0, b=1.0):
    total, s = 0.0, 0.0
    for n, x in enumerate(xs):
        shape, rate = a + n, b + s
        total += math.log(shape) + shape * math.log(rate) - (shape + 1) * math.log(rate + x)
        s += x
    return total


@SETTINGS
@given(st.lists(st.integers(0, 1), min_size=1, max_size=30),
       st.lists(st.integers(0, 25), min_size=1, max_size=30),
       st.lists(st.floats(min_value=0.0, max_value=500.0, allow_nan=False), min_size=1, max_size=30))
def test_evidence_is_product_of_one_step_predictions(spark, bits, counts, amounts):
    b = spark.createDataFrame([(x,) for x in bits], "x int").agg(F.count("x").alias("n"), F.sum("x").alias("s"))
    assert abs(b.select(beta_bernoulli("n", "s")).first()[0] - _sequential_bernoulli(bits)) < 1e-9
    c = spark.createDataFrame([(x,) for x in counts], "x int").agg(
        F.count("x").alias("n"), F.sum("x").alias("s"), F.sum(log_factorial(F.col("x"))).alias("lf"))
    assert abs(c.select(gamma_poisson("n", "s", "lf")).first()[0] - _sequential_poisson(counts)) < 1e-8
    e = spark.createDataFrame([(x,) for x in amounts], "x double").agg(F.count("x").alias("n"), F.sum("x").alias("s"))
    assert abs(e.select(gamma_exponential("n", "s")).first()[0] - _sequential_exponential(amounts)) < 1e-8
