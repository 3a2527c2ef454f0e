"""Cleaning rules for delivered records."""

import datetime as dt

from pyspark.sql import functions as F

from evidentia.sources.schemas import EXPERIMENTS, TRIALS
from evidentia.sources.trials import clean_text, clean_trials, latest_receipt, rejection_reason


def test_clean_text_trims_any_space_and_lowers_case(spark):
    raw = ["\tControl", "control ", " CONTROL ", "Variant_A", None, " treatment"]
    df = spark.createDataFrame([(r,) for r in raw], "a string")
    assert [r[0] for r in df.select(clean_text(F.col("a"))).collect()] == [
        "control", "control", "control", "variant_a", None, "treatment"]


def _trial(tid, exp, arm, received, converted=0, n_actions=1, spend=0.0):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return (tid, exp, arm, 7, ts, ts + dt.timedelta(minutes=received), converted, n_actions, spend,
            "ios", "organic", "US", "new", "{}")


def test_latest_receipt_and_planned_arms(spark):
    # Made-up trials: a corrected outcome, an exact copy, an unplanned arm and an unknown experiment.
    trials = spark.createDataFrame([
        _trial(1, 10, "control", 0, converted=0),
        _trial(1, 10, " Control", 5, converted=1),
        _trial(2, 10, "treatment", 0),
        _trial(2, 10, "treatment", 0),
        _trial(3, 10, "holdout", 0),
        _trial(4, 99, "control", 0),
        _trial(5, 10, None, 0),
    ], TRIALS)
    experiments = spark.createDataFrame([
        (10, "e", "conversion", ["control", "treatment"], [0.5, 0.5], (None, 2.0), None, None, "t", None)], EXPERIMENTS)
    latest = {r["trial_id"]: r for r in latest_receipt(trials).collect()}
    assert len(latest) == 5 and latest[1]["converted"] == 1
    clean = {r["trial_id"]: r for r in clean_trials(trials, experiments, arm_info=True).collect()}
    assert set(clean) == {1, 2}
    assert clean[1]["arm"] == "control" and clean[1]["prior_a"] == 1.0 and clean[1]["prior_b"] == 2.0


def test_rejection_rules_in_order(spark):
    df = spark.createDataFrame([
        (False, False, None, 2, -1, -3.0),
        (True, False, "x", 2, -1, -3.0),
        (True, True, "x", 2, -1, -3.0),
        (True, True, "x", 1, -1, -3.0),
        (True, True, "x", 1, 0, float("nan")),
        (True, True, "x", None, None, None),
    ], "known boolean, planned boolean, arm string, converted int, n_actions int, spend double")
    reasons = [r[0] for r in df.select(rejection_reason(F.col("planned"), F.col("known"))).collect()]
    assert reasons == ["unknown_experiment", "bad_arm", "bad_converted", "bad_actions", "bad_spend", None]
