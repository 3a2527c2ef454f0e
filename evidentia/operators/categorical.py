"""Dirichlet-categorical evidence and the Bayesian test of independence.

Counts are computed with a grouped count (partial aggregation, one row per
group and category); per-group sums then run on those counts.  Categories and
the row and column totals of a contingency table stay rows throughout, so a
vocabulary can be as large as the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evidentia.functions.special import lgamma


def _dirichlet(n: Column, k_alpha: Column, term_sum: Column) -> Column:
    return lgamma(k_alpha) - lgamma(k_alpha + n.cast("double")) + term_sum


def dirichlet_evidence(
    df: DataFrame,
    by: list[str],
    category: Column,
    levels: int | Column | None = None,
    alpha: float = 1.0,
) -> DataFrame:
    """One row per group: n, n_seen (categories seen) and log_evidence.

    ``levels`` is the number of categories K; unseen levels count in K and
    add zero.  None means the number of categories seen in the group.
    """
    if alpha <= 0:
        raise ValueError("alpha must be positive")
    counts = df.select(*by, category.alias("_cat")).groupBy(*by, "_cat").agg(F.count(F.lit(1)).alias("_c"))
    per_group = counts.groupBy(*by).agg(
        F.sum("_c").alias("n"),
        F.count(F.lit(1)).cast("int").alias("n_seen"),
        F.sum(lgamma(F.col("_c").cast("double") + F.lit(alpha)) - F.lit(math.lgamma(alpha))).alias("_terms"),
    )
    k = F.col("n_seen") if levels is None else (levels if isinstance(levels, Column) else F.lit(levels))
    k_alpha = k.cast("double") * F.lit(alpha)
    return per_group.withColumn("log_evidence", _dirichlet(F.col("n"), k_alpha, F.col("_terms"))).drop("_terms")


def independence_test(
    df: DataFrame,
    by: list[str],
    row: Column,
    col: Column,
    alpha: float = 1.0,
    n_cols: int | None = None,
) -> DataFrame:
    """Log Bayes factor of association between two categorical columns per group.

    With R rows and C columns (categories seen, or ``n_cols`` fixed):
    log_bf = D(cells, alpha; K=R*C) - D(row totals, C*alpha; K=R)
    - D(column totals, R*alpha; K=C), where D is the Dirichlet-categorical
    evidence.  Output: by, n, n_rows, n_cols, log_bf.
    """
    if not by:
        out = independence_test(df.withColumn("_all", F.lit(0)), ["_all"], row, col, alpha, n_cols)
        return out.drop("_all")
    cells = (
        df.select(*by, row.alias("_r"), col.alias("_c"))
        .groupBy(*by, "_r", "_c")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cell_sum = cells.groupBy(*by).agg(
        F.sum("_n").alias("n"),
        F.sum(lgamma(F.col("_n").cast("double") + F.lit(alpha)) - F.lit(math.lgamma(alpha))).alias("_cell_terms"),
    )
    row_tot = cells.groupBy(*by, "_r").agg(F.sum("_n").alias("_t"))
    col_tot = cells.groupBy(*by, "_c").agg(F.sum("_n").alias("_t"))
    sizes = (
        cell_sum.join(row_tot.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("n_rows")), by)
        .join(col_tot.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("_seen_cols")), by)
    )
    r = F.col("n_rows").cast("double")
    c = F.col("_seen_cols").cast("double") if n_cols is None else F.lit(float(n_cols))
    n = F.col("n").cast("double")

    def margin(totals: DataFrame, margin_alpha: Column, out: str) -> DataFrame:
        term = lgamma(F.col("_t").cast("double") + margin_alpha) - lgamma(margin_alpha)
        return totals.join(sizes, by).groupBy(*by).agg(F.sum(term).alias(out))

    joined = sizes.join(margin(row_tot, c * F.lit(alpha), "_row_terms"), by).join(
        margin(col_tot, r * F.lit(alpha), "_col_terms"), by)
    k_cells = r * c * F.lit(alpha)
    d_cells = lgamma(k_cells) - lgamma(k_cells + n) + F.col("_cell_terms")
    d_rows = lgamma(k_cells) - lgamma(k_cells + n) + F.col("_row_terms")
    d_cols = lgamma(k_cells) - lgamma(k_cells + n) + F.col("_col_terms")
    return joined.select(
        *by,
        "n",
        "n_rows",
        c.cast("int").alias("n_cols"),
        (d_cells - d_rows - d_cols).alias("log_bf"),
    )
