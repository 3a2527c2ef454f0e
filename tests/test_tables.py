"""Jobs that write tables: reruns, replays and batch order must not change the result."""

import os

import pandas as pd

from evidentia.plans import experiments
from evidentia.plans.reference_sql import SNAPSHOT_SUFFICIENT_STATS
from evidentia.sources.tables import read_latest_version, read_table
from tests.compare import assert_same, duck


def test_ingest_trials_rerun_gives_same_tables(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    first = experiments.ingest_trials(spark, data_dir, scratch).toPandas()
    second = experiments.ingest_trials(spark, data_dir, scratch).toPandas()
    assert_same(second, first, ["trial_id"])
    assert os.path.isdir(os.path.join(scratch, "trials"))
    parts = [p for p in os.listdir(os.path.join(scratch, "trials")) if p.startswith("experiment_id=")]
    assert len(parts) == first["experiment_id"].nunique()
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine")).toPandas()
    assert set(quarantine["reason"]) <= {"unknown_experiment", "bad_arm", "bad_converted", "bad_actions", "bad_spend"}
    assert not set(quarantine["trial_id"]) & set(first["trial_id"])
    raw = pd.read_parquet(os.path.join(data_dir, "trials.parquet"))
    assert len(first) + len(quarantine) == raw["trial_id"].nunique()


def test_merge_stats_equals_snapshot(spark, data_root, scratch):
    from pyspark.sql import functions as F

    data_dir = os.path.join(data_root, "odd")
    cleaned = experiments.trials_of(spark, data_dir)
    cut = F.lit("2026-04-15 00:00:00").cast("timestamp")
    stored = os.path.join(scratch, "stored")
    experiments.merge_sufficient_stats(stored, cleaned.filter(F.col("received_ts") < cut))
    experiments.merge_sufficient_stats(stored, cleaned.filter(F.col("received_ts") >= cut))
    assert_same(read_latest_version(spark, stored).toPandas(), duck(data_dir, SNAPSHOT_SUFFICIENT_STATS), ["experiment_id", "arm"], 1e-9, 1e-7)
