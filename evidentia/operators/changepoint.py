"""Single change point per group over time buckets.

Rows are first reduced to one row of sufficient statistics per group and
bucket (a partial aggregate).  A split at bucket d compares the buckets before
d with those from d on; prefix statistics come from a running window over the
group's buckets, and suffix statistics are totals minus prefix.  Only the
small bucket table is windowed: one group's buckets sit in one task, and their
number is bounded by the time span, not by the number of rows.

Prior: 1/2 on "no change", 1/2 spread evenly over the splits between
consecutive non-empty buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evidentia.functions.evidence import beta_bernoulli, gamma_exponential, gamma_poisson, normal_gamma
from evidentia.functions.special import log_factorial

FAMILIES = ("bernoulli", "poisson", "exponential", "normal")


def bucket_stats(df: DataFrame, by: list[str], bucket: Column, x: Column, family: str) -> DataFrame:
    """Sufficient statistics of ``x`` per group and bucket for one family.

    Rows without a bucket (no timestamp) cannot be placed in time and are skipped.
    """
    if family not in FAMILIES:
        raise ValueError(f"family must be one of {FAMILIES}")
    base = df.select(*by, bucket.alias("bucket"), x.alias("x")).filter(F.col("bucket").isNotNull())
    if family in ("bernoulli", "exponential"):
        aggs = [F.count("x").alias("n"), F.sum(F.col("x").cast("double")).alias("s")]
    elif family == "poisson":
        aggs = [F.count("x").alias("n"), F.sum(F.col("x").cast("double")).alias("s"),
                F.sum(log_factorial(F.col("x"))).alias("lf")]
    else:
        aggs = [F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("m2")]
    return base.groupBy(*by, "bucket").agg(*aggs).filter(F.col("n") > 0)


def _evidence(family: str, n: Column, s: Column | None = None, lf: Column | None = None,
              **prior: float) -> Column:
    if family == "bernoulli":
        return beta_bernoulli(n, s, **prior)
    if family == "exponential":
        return gamma_exponential(n, s, **prior)
    return gamma_poisson(n, s, lf, **prior)


def change_point(stats: DataFrame, by: list[str], family: str, **prior: float) -> DataFrame:
    """Posterior over no change (change_bucket null) and each split, per group.

    ``stats`` is the output of ``bucket_stats``; ``prior`` holds the family's
    prior parameters, the same on both sides of a split.  Output columns: by,
    change_bucket, score, posterior, plus n_buckets and n (group totals).
    """
    if not by:
        return change_point(stats.withColumn("_all", F.lit(0)), ["_all"], family, **prior).drop("_all")
    ordered = Window.partitionBy(*by).orderBy("bucket")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    s = stats.withColumn("n_buckets", F.count(F.lit(1)).over(whole).cast("int"))
    if family != "normal":
        cols = ["n", "s"] + (["lf"] if family == "poisson" else [])
        for c in cols:
            s = s.withColumn(f"tot_{c}", F.sum(c).over(whole)).withColumn(
                f"pre_{c}", F.coalesce(F.sum(c).over(before), F.lit(0)))
        def ev(prefix: str, other: str | None = None) -> Column:
            def v(c: str) -> Column:
                return F.col(f"{prefix}_{c}") if other is None else F.col(f"{prefix}_{c}") - F.col(f"{other}_{c}")
            return _evidence(family, v("n"), v("s"), v("lf") if family == "poisson" else None, **prior)
        no_change = ev("tot")
        split = ev("pre") + ev("tot", "pre")
    else:
        # Sums of deviations from the group's first-bucket mean keep the
        # second moments free of cancellation for large levels.
        s = s.withColumn("_shift", F.first("mean").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        s = s.withColumn("_d", F.col("n") * (F.col("mean") - F.col("_shift")))
        s = s.withColumn("_q", F.col("m2") + F.col("n") * (F.col("mean") - F.col("_shift")) ** 2)
        for c in ("n", "_d", "_q"):
            s = s.withColumn(f"tot{c}", F.sum(c).over(whole)).withColumn(
                f"pre{c}", F.coalesce(F.sum(c).over(before), F.lit(0)))
        def ev(n: Column, d: Column, q: Column) -> Column:
            mean = F.col("_shift") + d / n
            m2 = F.greatest(q - d * d / n, F.lit(0.0))
            return normal_gamma(n, mean, m2, **prior)
        no_change = ev(F.col("totn"), F.col("tot_d"), F.col("tot_q"))
        split = ev(F.col("pren"), F.col("pre_d"), F.col("pre_q")) + ev(
            F.col("totn") - F.col("pren"), F.col("tot_d") - F.col("pre_d"), F.col("tot_q") - F.col("pre_q"))
    n_total = F.col("totn") if family == "normal" else F.col("tot_n")
    first = F.row_number().over(ordered) == 1
    s = s.withColumn("_first", first).withColumn("_n_total", n_total)
    n_splits = F.col("n_buckets") - F.lit(1)
    log_half = math.log(0.5)
    # Each bucket row yields one candidate: the group's first bucket carries
    # "no change", every later bucket the split just before it.  One
    # projection over the windowed rows, so the partitioning by group is kept.
    allrows = s.select(
        *by,
        "n_buckets",
        F.col("_n_total").alias("n"),
        F.when(~F.col("_first"), F.col("bucket")).alias("change_bucket"),
        F.when(F.col("_first"), no_change).otherwise(split).alias("score"),
        F.when(F.col("_first"), F.lit(log_half))
        .otherwise(F.lit(log_half) - F.log(n_splits.cast("double"))).alias("log_prior"),
    )
    u = F.col("score") + F.col("log_prior")
    w = Window.partitionBy(*by)
    return (
        allrows.withColumn("_u", u)
        .withColumn("_m", F.max("_u").over(w))
        .withColumn("_z", F.sum(F.exp(F.col("_u") - F.col("_m"))).over(w))
        .withColumn("posterior", F.exp(F.col("_u") - F.col("_m")) / F.col("_z"))
        .drop("_u", "_m", "_z", "log_prior")
    )
