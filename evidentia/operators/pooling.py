"""Pooling tests: do the arms (or segments) of a group differ?

The Bayes factor of "each arm has its own parameter" against "one shared
parameter" is the sum of the arms' log evidences minus the log evidence of
all rows pooled.  For conjugate models both sides come from the same additive
sufficient statistics, so the test runs on one small row per arm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evidentia.functions.evidence import dirichlet_term, dirichlet_total, normal_gamma

Evidence = Callable[[dict[str, Column]], Column]


def pooling_test(
    arm_stats: DataFrame,
    by: list[str],
    stat_cols: list[str],
    evidence: Evidence,
    n_arms: str = "n_arms",
    out: str = "log_bf_differ",
) -> DataFrame:
    """One row per group of ``by``: summed statistics, arm count and log Bayes factor.

    ``arm_stats`` has one row per group and arm with additive statistics
    ``stat_cols``; ``evidence`` maps a dict of those Columns to a log
    evidence Column.
    """
    arm_ev = evidence({c: F.col(c) for c in stat_cols})
    grouped = arm_stats.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias(n_arms),
        F.sum(arm_ev).alias("_arms_ev"),
        *[F.sum(c).alias(c) for c in stat_cols],
    )
    pooled = evidence({c: F.col(c) for c in stat_cols})
    return grouped.withColumn(out, F.col("_arms_ev") - pooled).drop("_arms_ev")


def normal_pooling_test(arm_stats: DataFrame, by: list[str], n: str = "n", n_arms: str = "n_arms",
                        out: str = "log_bf_differ", **prior: float) -> DataFrame:
    """Pooling test under the normal model: one row per group with ``n``, the arm count and the log Bayes factor.

    ``arm_stats`` has one row per group and arm with the count ``n``, ``mean``
    and ``m2`` (sum of squared deviations); an arm without values may have nulls.
    """
    group = Window.partitionBy(*by)
    mean, m2 = F.coalesce("mean", F.lit(0.0)), F.coalesce("m2", F.lit(0.0))
    # Deviations from the pooled mean keep the pooled second moment exact at high levels.
    pooled_mean = F.coalesce(F.try_divide(F.sum(F.col(n) * mean).over(group), F.sum(n).over(group)), F.lit(0.0))
    grouped = arm_stats.withColumn("_pooled", pooled_mean).groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias(n_arms),
        F.sum(normal_gamma(F.col(n), mean, m2, **prior)).alias("_arms_ev"),
        F.sum(n).alias(n),
        F.first("_pooled").alias("_mean"),
        F.sum(m2 + F.col(n) * (mean - F.col("_pooled")) ** 2).alias("_m2"),
    )
    return grouped.withColumn(out, F.col("_arms_ev") - normal_gamma(F.col(n), F.col("_mean"), F.col("_m2"), **prior)).drop(
        "_arms_ev", "_mean", "_m2")


def categorical_pooling_test(counts: DataFrame, by: list[str], arm: str, category: str, levels: str,
                             out: str = "log_bf_differ", alpha: float = 1.0) -> DataFrame:
    """Pooling test under the Dirichlet(alpha)-categorical model: n, n_arms and the log Bayes factor per group.

    ``counts`` has one row per group, arm and category with its count ``c``, and
    the number of possible categories in ``levels``.
    """
    def evidence(cells: DataFrame, keys: list[str]) -> DataFrame:
        terms = cells.groupBy(*keys).agg(F.sum("c").alias("n"), F.sum(dirichlet_term(F.col("c"), alpha)).alias("_t"), F.max(levels).alias("_k"))
        return terms.withColumn("_ev", dirichlet_total(F.col("n"), F.col("_k"), alpha, F.col("_t")))

    arms = evidence(counts, [*by, arm]).groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("n_arms"), F.sum("_ev").alias("_arms_ev"))
    pooled = evidence(counts.groupBy(*by, category).agg(F.sum("c").alias("c"), F.max(levels).alias(levels)), by)
    return pooled.join(arms, by).select(*by, "n", "n_arms", (F.col("_arms_ev") - F.col("_ev")).alias(out))
