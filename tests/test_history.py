"""Past readouts against a search for each day's known receipts, and against runs on only those receipts."""

import os

import pytest
from pyspark.sql import functions as F

from evidentia.plans.experiments import experiment_readout
from evidentia.plans.history import READOUT_HISTORY_SQL, readout_history, readout_on_days, trial_versions
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_matches_a_search_per_day(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = readout_history(spark, data_dir).toPandas()
    assert_same(got, duck(data_dir, READOUT_HISTORY_SQL), ["as_of", "experiment_id", "arm"], rtol=1e-6, atol=1e-6)


def test_last_day_equals_the_present_readout(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    history = readout_history(spark, data_dir)
    last = history.filter(F.col("as_of") == history.agg(F.max("as_of")).first()[0]).drop("as_of")
    assert_same(last.toPandas(), experiment_readout(spark, data_dir).toPandas(), ["experiment_id", "arm"], rtol=1e-9, atol=1e-9)


def test_a_correction_changes_no_earlier_day(spark):
    """Made-up receipts: trial 1 is corrected twice, at last to an arm that was never planned."""
    rows = [(1, "2026-01-01 10:00", " A", 0), (1, "2026-01-01 11:00", "a", 1), (2, "2026-01-02 09:00", "b", 0),
            (1, "2026-01-04 00:00", "gone", 1), (1, "2026-01-04 00:00", "gone", 1)]
    trials = spark.createDataFrame(rows, "trial_id long, received_ts string, arm string, converted int").withColumns(
        {"received_ts": F.to_timestamp("received_ts"), "experiment_id": F.lit(7).cast("long")})
    plan = spark.createDataFrame([(7, ["a", "b"], [0.5, 0.5], (1.0, None))],
                                 "experiment_id long, arms array<string>, arm_weights array<double>, prior struct<a:double,b:double>")
    got = {(str(r["as_of"]), r["arm"]): (r["n"], r["conversions"]) for r in readout_on_days(trial_versions(trials), plan).collect()}
    assert got == {("2026-01-01", "a"): (1, 1), ("2026-01-02", "a"): (1, 1), ("2026-01-02", "b"): (1, 0), ("2026-01-04", "b"): (1, 0)}
    assert readout_on_days(trial_versions(trials.limit(0)), plan).count() == 0
