"""Comparing models of the same group from a long evidence table.

``compare_models`` takes one row per group and model and adds the posterior
model probability, the log Bayes factor against the group's best model and
the rank.  The window is partitioned by the group keys only, so each group is
handled by one task; groups hold one row per candidate model, a bounded
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compare_models(
    evidence: DataFrame,
    by: list[str],
    model: str = "model",
    log_evidence: str = "log_evidence",
    log_prior: str | None = None,
    check_n: str | None = None,
) -> DataFrame:
    """Add log_bf, posterior and rank within each group of ``by``.

    u = log_evidence + log_prior (uniform prior when ``log_prior`` is None);
    posterior = exp(u - max u) / sum exp(u - max u); log_bf = log_evidence -
    max log_evidence; rank 1 is the largest u, ties by model name.  With
    ``check_n``, groups whose models disagree on that column are dropped:
    models compared must have seen the same rows.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    u = F.col(log_evidence) + (F.col(log_prior) if log_prior else F.lit(0.0))
    out = evidence.withColumn("_u", u)
    if check_n:
        out = out.withColumn("_n_lo", F.min(check_n).over(w)).withColumn("_n_hi", F.max(check_n).over(w))
        out = out.filter(F.col("_n_lo") == F.col("_n_hi")).drop("_n_lo", "_n_hi")
    out = (
        out.withColumn("_max_u", F.max("_u").over(w))
        .withColumn("_max_ev", F.max(log_evidence).over(w))
        .withColumn("_z", F.sum(F.exp(F.col("_u") - F.col("_max_u"))).over(w))
    )
    ordered = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(
        F.col("_u").desc(), F.col(model).asc()
    )
    return (
        out.withColumn("log_bf", F.col(log_evidence) - F.col("_max_ev"))
        .withColumn("posterior", F.exp(F.col("_u") - F.col("_max_u")) / F.col("_z"))
        .withColumn("rank", F.row_number().over(ordered).cast("int"))
        .drop("_u", "_max_u", "_max_ev", "_z")
    )


def rank_by(df: DataFrame, by: list[str], value: str, name: str, out: str, ascending: bool = True) -> DataFrame:
    """Rank rows within groups by ``value`` (nulls get a null rank), ties by ``name``."""
    w = Window.partitionBy(*by).orderBy(
        F.col(value).isNull().asc(),
        F.col(value).asc() if ascending else F.col(value).desc(),
        F.col(name).asc(),
    )
    return df.withColumn(out, F.when(F.col(value).isNotNull(), F.row_number().over(w).cast("int")))
