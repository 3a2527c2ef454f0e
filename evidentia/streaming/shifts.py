"""Alerts for shifts of a sensor's level, raised while readings stream in.

The state of a sensor is one line of statistics for each of its days, not its
readings.  New readings, however late, are merged into their days, and the
sensor's alerts are derived again.  If they differ from those that stand, all of
them are written anew, so late readings can replace or withdraw an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from evidentia.functions.timecols import utc_day
from evidentia.operators.regimes import DaySeries, shift_alerts
from evidentia.sources.tables import run_dir, table_path
from evidentia.sources.trials import finite
from evidentia.streaming.readings import reading_stream, sensor_ids
from evidentia.streaming.sinks import latest_writer, read_latest, run_available

DAY = np.dtype([("day", "<i4"), ("n", "<f8"), ("mean", "<f8"), ("m2", "<f8")])
ALERT = np.dtype([("alert_day", "<i4"), ("shift_day", "<i4"), ("p_shift", "<f8")])
ALERTS_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("alerts", T.ArrayType(T.StructType([
        T.StructField("alert_day", T.IntegerType()), T.StructField("shift_day", T.IntegerType()), T.StructField("p_shift", T.DoubleType())]))),
])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def merge_days(known: np.ndarray, day: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Add values to the statistics of their days."""
    days, at, n = np.unique(day, return_inverse=True, return_counts=True)
    mean = np.bincount(at, value) / n
    new = np.zeros(len(days), DAY)
    new["day"], new["n"], new["mean"], new["m2"] = days, n, mean, np.bincount(at, (value - mean[at]) ** 2)
    both = np.concatenate([known, new])
    days, at = np.unique(both["day"], return_inverse=True)
    out = np.zeros(len(days), DAY)
    n = np.bincount(at, both["n"])
    mean = np.bincount(at, both["n"] * both["mean"]) / n
    out["day"], out["n"], out["mean"], out["m2"] = days, n, mean, np.bincount(at, both["m2"] + both["n"] * (both["mean"] - mean[at]) ** 2)
    return out


class ShiftAlerts(StatefulProcessor):
    """Keeps a sensor's days and the alerts that stand for it; yields all its alerts whenever they change."""

    def __init__(self, p_shift: float, least: float):
        self.p_shift, self.least = p_shift, least

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", "packed binary")
        self.alerts = handle.getValueState("alerts", "packed binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        kept = lambda state, kind: np.frombuffer(bytes((state.get() or (b"",))[0]), kind)
        days, before = kept(self.days, DAY), kept(self.alerts, ALERT)
        for part in rows:
            days = merge_days(days, part["day"].to_numpy(), part["value"].to_numpy())
        self.days.update((days.tobytes(),))
        found = shift_alerts(DaySeries(days["n"], days["mean"], days["m2"], self.p_shift), self.least)
        alerts = np.array([(days["day"][t], days["day"][start], p) for t, start, p in found], ALERT)
        if alerts.tobytes() != before.tobytes():
            self.alerts.update((alerts.tobytes(),))
            yield pd.DataFrame({"sensor_id": [key[0]], "alerts": [[dict(zip(ALERT.names, a, strict=True)) for a in alerts.tolist()]]})

    def close(self) -> None:
        pass


def shift_alert_stream(spark: SparkSession, source: str, sensors_path: str, out_dir: str, p_shift: float = 0.01, least: float = 0.9,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all readings that have arrived and return the alerts that now stand.

    A reading_id counts once.  Readings without a finite value and those of
    unregistered sensors are skipped.  A later call with the same ``out_dir`` goes
    on where the last one ended.
    """
    r = reading_stream(spark, source, max_files_per_trigger).dropDuplicates(["reading_id"])
    r = r.join(sensor_ids(spark, sensors_path), "sensor_id").filter(finite(F.col("value")))
    used = r.select("sensor_id", F.unix_date(utc_day(r, "ts")).alias("day"), "value")
    alerts = used.groupBy("sensor_id").transformWithStateInPandas(ShiftAlerts(p_shift, least), ALERTS_SCHEMA, "Update", "None")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)  # this kind of state needs it
    sink = f"{out_dir}/alerts"
    try:
        run_available(alerts, f"{out_dir}/_checkpoint", sink, "update", latest_writer(sink, ALERTS_SCHEMA, ["sensor_id"]))
    finally:
        spark.conf.set(provider, before)
    standing = read_latest(spark, sink, ALERTS_SCHEMA, ["sensor_id"]).select("sensor_id", F.inline("alerts"))
    return standing.select("sensor_id", F.date_from_unix_date("alert_day").alias("alert_day"), F.date_from_unix_date("shift_day").alias("shift_day"), "p_shift")


def sensor_shift_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert for each lasting shift in a sensor's level, from the readings stream."""
    base = out_dir or run_dir(spark, "shift_alerts")
    return shift_alert_stream(spark, table_path(data_dir, "readings"), table_path(data_dir, "sensors"), base)
