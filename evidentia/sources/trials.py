"""Cleaning rules for delivered trial records.

A trial can be delivered several times: exact copies, and later receipts that
correct its outcome.  The latest ``received_ts`` per ``trial_id`` is the
truth.  Arm names arrive with stray case and white space; only arms planned
for the trial's experiment are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Leading and trailing white space, including tabs and no-break spaces.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def clean_text(col: Column) -> Column:
    """Trim white space (any Unicode space) and lower-case."""
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def latest_receipt(trials: DataFrame) -> DataFrame:
    """One row per trial_id: the one received last.

    Rows sharing trial_id and received_ts are exact copies, so any of them
    will do.  Spark inserts a partial per-partition top-1 before the shuffle
    on trial_id, so copies collapse before they cross the network.
    """
    order = Window.partitionBy("trial_id").orderBy(F.col("received_ts").desc())
    return (
        trials.withColumn("_receipt", F.row_number().over(order))
        .filter(F.col("_receipt") == 1)
        .drop("_receipt")
    )


def planned_arms(experiments: DataFrame) -> DataFrame:
    """One row per experiment and planned arm, with plan position, weight and prior.

    A null prior field means 1.
    """
    return experiments.select(
        "experiment_id",
        F.posexplode("arms").alias("arm_index", "arm"),
        "arm_weights",
        F.coalesce(F.col("prior.a"), F.lit(1.0)).alias("prior_a"),
        F.coalesce(F.col("prior.b"), F.lit(1.0)).alias("prior_b"),
        F.size("arms").alias("n_planned"),
    ).select(
        "experiment_id",
        F.col("arm_index").cast("int").alias("arm_index"),
        "arm",
        F.col("arm_weights")[F.col("arm_index")].alias("arm_weight"),
        "prior_a",
        "prior_b",
        F.col("n_planned").cast("int").alias("n_planned"),
    )


def clean_trials(trials: DataFrame, experiments: DataFrame, arm_info: bool = False) -> DataFrame:
    """Latest receipt per trial, arm trimmed and lower-cased, planned arms only.

    Trials of unknown experiments, with a null arm or with an arm not planned
    for their experiment are dropped.  With ``arm_info`` the plan position,
    weight and experiment prior come along.
    """
    latest = latest_receipt(trials).withColumn("arm", clean_text(F.col("arm")))
    plan = planned_arms(experiments)
    if not arm_info:
        plan = plan.select("experiment_id", "arm")
    return latest.join(plan, ["experiment_id", "arm"], "inner")


def valid_converted(col: Column | None = None) -> Column:
    c = F.col("converted") if col is None else col
    return c.isin(0, 1)


def finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def valid_spend(col: Column | None = None) -> Column:
    """Spend that is finite and not negative."""
    c = F.col("spend") if col is None else col
    return finite(c) & (c >= F.lit(0.0))


def rejection_reason(arm_planned: Column, experiment_known: Column) -> Column:
    """First validation rule a (latest) trial breaks, or null when it passes."""
    spend = F.col("spend")
    return (
        F.when(~experiment_known, F.lit("unknown_experiment"))
        .when(F.col("arm").isNull() | ~arm_planned, F.lit("bad_arm"))
        .when(F.col("converted").isNotNull() & ~F.col("converted").isin(0, 1), F.lit("bad_converted"))
        .when(F.col("n_actions") < 0, F.lit("bad_actions"))
        .when(spend.isNotNull() & (F.isnan(spend) | (spend < 0) | (F.abs(spend) == F.lit(float("inf")))), F.lit("bad_spend"))
    )
