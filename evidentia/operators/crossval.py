"""K-fold log predictive scores without refitting.

For a conjugate model the joint log predictive density of a fold given the
other folds is log_evidence(all rows) - log_evidence(rows outside the fold),
so a cross-validation score needs only per-fold sufficient statistics: one
aggregate over the rows, then a window over the few fold rows of each group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evidentia.functions.evidence import dirichlet_term, dirichlet_total, normal_gamma


def cv_additive(
    fold_stats: DataFrame,
    by: list[str],
    stat_cols: list[str],
    evidence: Callable[[dict[str, Column]], Column],
) -> DataFrame:
    """cv_score per group from per-fold additive statistics.

    ``fold_stats`` has one row per group and non-empty fold.  Output: by,
    the totals of ``stat_cols``, n_folds and cv_score.
    """
    w = Window.partitionBy(*by)
    s = fold_stats
    for c in stat_cols:
        s = s.withColumn(f"_tot_{c}", F.sum(c).over(w))
    ev_all = evidence({c: F.col(f"_tot_{c}") for c in stat_cols})
    ev_out = evidence({c: F.col(f"_tot_{c}") - F.col(c) for c in stat_cols})
    s = s.withColumn("_term", ev_all - ev_out)
    return s.groupBy(*by).agg(
        *[F.first(f"_tot_{c}").alias(c) for c in stat_cols],
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.sum("_term").alias("cv_score"),
    )


def cv_normal(fold_stats: DataFrame, by: list[str], **prior: float) -> DataFrame:
    """cv_score of the normal model from per-fold (n, mean, m2).

    Totals are merged with the parallel-variance formula and the rows outside
    a fold are the totals with the fold removed, so no sums of squares are
    subtracted.  An empty outside set has evidence 0.
    """
    w = Window.partitionBy(*by)
    s = (
        fold_stats.withColumn("_N", F.sum("n").over(w))
        .withColumn("_S", F.sum(F.col("n") * F.col("mean")).over(w))
    )
    s = s.withColumn("_mu", F.col("_S") / F.col("_N"))
    s = s.withColumn("_M2", F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mu")) ** 2).over(w))
    n_out = F.col("_N") - F.col("n")
    mean_out = (F.col("_S") - F.col("n") * F.col("mean")) / n_out
    m2_out = F.greatest(
        F.col("_M2") - F.col("m2") - F.col("n") * (F.col("mean") - F.col("_mu")) ** 2 * F.col("_N") / n_out,
        F.lit(0.0),
    )
    ev_all = normal_gamma(F.col("_N"), F.col("_mu"), F.col("_M2"), **prior)
    ev_out = F.when(n_out > 0, normal_gamma(n_out, mean_out, m2_out, **prior)).otherwise(F.lit(0.0))
    s = s.withColumn("_term", ev_all - ev_out)
    return s.groupBy(*by).agg(
        F.first("_N").alias("n"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.sum("_term").alias("cv_score"),
    )


def cv_categorical(counts: DataFrame, by: list[str], fold: str, category: str, levels: int, alpha: float = 1.0) -> DataFrame:
    """cv_score of the Dirichlet(alpha)-categorical model over ``levels`` categories.

    ``counts`` has one row per group, fold and category with its count ``c``.
    Categories that a fold lacks add nothing to its score.
    """
    category_total = F.sum("c").over(Window.partitionBy(*by, category))
    terms = counts.withColumn("_all", category_total).groupBy(*by, fold).agg(
        F.sum("c").alias("_n"), F.sum(dirichlet_term(F.col("_all"), alpha) - dirichlet_term(F.col("_all") - F.col("c"), alpha)).alias("_gain"))
    total = F.sum("_n").over(Window.partitionBy(*by))
    scored = terms.withColumn("_term", F.col("_gain") + dirichlet_total(total, F.lit(levels), alpha) - dirichlet_total(total - F.col("_n"), F.lit(levels), alpha))
    return scored.groupBy(*by).agg(F.sum("_n").alias("n"), F.count(F.lit(1)).cast("int").alias("n_folds"), F.sum("_term").alias("cv_score"))
