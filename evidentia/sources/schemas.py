"""Declared schemas of the observation tables.

Reading with a declared schema keeps jobs independent of whatever a file
happens to infer and makes streaming reads possible (a stream needs its
schema up front).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()

EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("exp_key", T.StringType()),
    T.StructField("metric_kind", T.StringType()),
    T.StructField("arms", T.ArrayType(T.StringType())),
    T.StructField("arm_weights", T.ArrayType(T.DoubleType())),
    T.StructField("prior", T.StructType([
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
    ])),
    T.StructField("start_ts", _TS),
    T.StructField("end_ts", _TS),
    T.StructField("owner_team", T.StringType()),
    T.StructField("description", T.StringType()),
])

TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("experiment_id", T.LongType()),
    T.StructField("arm", T.StringType()),
    T.StructField("unit_id", T.LongType()),
    T.StructField("ts", _TS),
    T.StructField("received_ts", _TS),
    T.StructField("converted", T.IntegerType()),
    T.StructField("n_actions", T.IntegerType()),
    T.StructField("spend", T.DoubleType()),
    T.StructField("device", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("props", T.StringType()),
])

SENSORS = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("installed_ts", _TS),
])

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("ts", _TS),
    T.StructField("received_ts", _TS),
    T.StructField("value", T.DoubleType()),
    T.StructField("pulses", T.IntegerType()),
    T.StructField("quality", T.StringType()),
    T.StructField("firmware", T.StringType()),
])

SAMPLES = T.StructType(
    [T.StructField("sample_id", T.LongType()), T.StructField("dataset", T.StringType())]
    + [T.StructField(f"x{i}", T.DoubleType()) for i in range(1, 9)]
    + [
        T.StructField("y", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("recorded_ts", _TS),
    ]
)

VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("emb", T.ArrayType(T.FloatType())),
    T.StructField("captured_ts", _TS),
])

DRAWS = T.StructType([
    T.StructField("study", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("obs_id", T.LongType()),
    T.StructField("chain", T.IntegerType()),
    T.StructField("draw", T.IntegerType()),
    T.StructField("log_lik", T.DoubleType()),
])

FIT_POINTS = T.StructType([
    T.StructField("study", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("obs_id", T.LongType()),
    T.StructField("log_lik", T.DoubleType()),
    T.StructField("n_params", T.IntegerType()),
])

PREDICTIONS = T.StructType([
    T.StructField("study", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("pred_mean", T.DoubleType()),
    T.StructField("pred_var", T.DoubleType()),
])

MODEL_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("study", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("log_evidence", T.DoubleType()),
    T.StructField("prior_weight", T.DoubleType()),
    T.StructField("reported_ts", _TS),
])

SCHEMAS = {
    "experiments": EXPERIMENTS,
    "trials": TRIALS,
    "sensors": SENSORS,
    "readings": READINGS,
    "samples": SAMPLES,
    "vectors": VECTORS,
    "draws": DRAWS,
    "fit_points": FIT_POINTS,
    "predictions": PREDICTIONS,
    "model_reports": MODEL_REPORTS,
}
