"""Streams read in several micro-batches, stopped and restarted, must equal the batch answer."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from evidentia.plans.reference_sql import (
    EVIDENCE_MONITOR_RUNNING,
    EVIDENCE_MONITOR_SLIDING,
    EVIDENCE_MONITOR_WINDOWS,
    EXPERIMENT_READOUT,
    FIRST_DECISIVE_DAY,
    INGEST_READINGS_STREAM,
)
from evidentia.streaming import readings as streams
from evidentia.streaming.trials import decision_stream, fold_trials, readout_stream, signed_changes
from tests.compare import assert_same, duck


def split_by_arrival(src: str, dest: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in order of arrival time; returns their paths."""
    table = pq.read_table(src)
    df = table.to_pandas().sort_values("received_ts", kind="stable")
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i, chunk in enumerate(_chunks(df, parts)):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _chunks(df, parts):
    size = -(-len(df) // parts)
    return [df.iloc[i:i + size] for i in range(0, len(df), size)]


def staged(scratch: str, src: str, parts: int = 6):
    """All parts under a staging folder, plus an empty live source folder to move them into."""
    stage = os.path.join(scratch, "stage")
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    return split_by_arrival(src, stage, parts), live


def release(paths, live):
    for p in paths:
        os.link(p, os.path.join(live, os.path.basename(p)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monitors_survive_restart(spark, data_root, scratch, scale):
    data_dir = os.path.join(data_root, scale)
    parts, live = staged(scratch, os.path.join(data_dir, "readings.parquet"))
    sensors = os.path.join(data_dir, "sensors.parquet")
    out = {name: os.path.join(scratch, name) for name in ("windows", "running", "sliding", "ingest", "alerts")}
    release(parts[:3], live)
    streams.monitor_windows(spark, live, sensors, out["windows"], max_files_per_trigger=1)
    streams.monitor_running(spark, live, sensors, out["running"], max_files_per_trigger=1)
    streams.monitor_sliding(spark, live, sensors, out["sliding"], max_files_per_trigger=1)
    streams.ingest_readings(spark, live, sensors, out["ingest"], max_files_per_trigger=1)
    streams.monitor_winner_changes_stream(spark, live, sensors, out["alerts"], max_files_per_trigger=1)
    release(parts[3:], live)
    windows = streams.monitor_windows(spark, live, sensors, out["windows"], max_files_per_trigger=2)
    running = streams.monitor_running(spark, live, sensors, out["running"], max_files_per_trigger=2)
    sliding = streams.monitor_sliding(spark, live, sensors, out["sliding"], max_files_per_trigger=2)
    ingested = streams.ingest_readings(spark, live, sensors, out["ingest"], max_files_per_trigger=2)
    alerts = streams.monitor_winner_changes_stream(spark, live, sensors, out["alerts"], max_files_per_trigger=2)
    assert_same(windows.toPandas(), duck(data_dir, EVIDENCE_MONITOR_WINDOWS), ["sensor_id", "window_start"], 1e-6, 1e-6)
    assert_same(running.toPandas(), duck(data_dir, EVIDENCE_MONITOR_RUNNING), ["sensor_id"], 1e-6, 1e-6)
    assert_same(sliding.toPandas(), duck(data_dir, EVIDENCE_MONITOR_SLIDING), ["sensor_id", "window_start"], 1e-6, 1e-6)
    assert_same(ingested.toPandas(), duck(data_dir, INGEST_READINGS_STREAM), ["reading_id"], 1e-9, 1e-9)
    pairs = alerts.select("sensor_id", "window_start").toPandas()
    assert not pairs.duplicated().any()
    assert (alerts.filter("prev_winner = winner").count()) == 0


def _write_readings(path, days, first_id):
    """One file of invented readings of sensor 1: per (day, kind), 40 values that fit one of the two models."""
    spread = {"normal": [100 + 0.1 * (i % 5) for i in range(40)], "exponential": [0.01 * 1.2 ** i for i in range(40)]}
    rows = []
    for day, kind in days:
        start = pd.Timestamp("2026-03-01", tz="UTC") + pd.Timedelta(days=day)
        rows += [(1, start + pd.Timedelta(minutes=36 * i), v) for i, v in enumerate(spread[kind])]
    df = pd.DataFrame(rows, columns=["sensor_id", "ts", "value"])
    df["reading_id"] = range(first_id, first_id + len(df))
    df = df.assign(received_ts=df["ts"], pulses=1, quality="ok", firmware="1")
    df = df.astype({"pulses": "int32", "ts": "datetime64[us, UTC]", "received_ts": "datetime64[us, UTC]"})
    df.to_parquet(path, index=False)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_winner_changes_of_a_planted_series(spark, scratch, zone):
    live, sensors, out = (os.path.join(scratch, name) for name in ("live", "sensors.parquet", "out"))
    os.makedirs(live)
    pd.DataFrame({"sensor_id": [1]}).to_parquet(sensors)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _write_readings(f"{live}/a.parquet", [(0, "normal"), (1, "normal"), (2, "exponential"), (20, "exponential")], 0)
        streams.monitor_winner_changes_stream(spark, live, sensors, out)
        _write_readings(f"{live}/b.parquet", [(21, "normal"), (22, "normal"), (50, "exponential")], 1000)
        alerts = streams.monitor_winner_changes_stream(spark, live, sensors, out)
        day = (F.unix_seconds("window_start") - F.lit(1772323200)) / 86400  # days since 2026-03-01 UTC
        got = alerts.select(day.alias("day"), "prev_winner", "winner").orderBy("day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [(2.0, "normal", "exponential"), (21.0, "exponential", "normal")]


def test_late_readings_stop_windows_but_count_in_the_running_monitor(spark, scratch):
    live, sensors = os.path.join(scratch, "live"), os.path.join(scratch, "sensors.parquet")
    os.makedirs(live)
    pd.DataFrame({"sensor_id": [1]}).to_parquet(sensors)
    _write_readings(f"{live}/a.parquet", [(0, "normal"), (40, "normal")], 0)
    streams.monitor_windows(spark, live, sensors, f"{scratch}/windows")
    streams.monitor_running(spark, live, sensors, f"{scratch}/running")
    _write_readings(f"{live}/b.parquet", [(1, "normal")], 1000)
    assert streams.monitor_running(spark, live, sensors, f"{scratch}/running").first()["n"] == 120
    with pytest.raises(Exception, match="later than the watermark"):
        streams.monitor_windows(spark, live, sensors, f"{scratch}/windows")


def test_unknown_sensors_are_set_aside(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "ingest")
    streams.ingest_readings(spark, os.path.join(data_dir, "readings.parquet"), os.path.join(data_dir, "sensors.parquet"), out)
    raw = pd.read_parquet(os.path.join(data_dir, "readings.parquet"))
    known = set(pd.read_parquet(os.path.join(data_dir, "sensors.parquet"))["sensor_id"])
    unknown = spark.read.parquet(os.path.join(out, "unknown_sensor"))
    assert unknown.count() == raw[~raw["sensor_id"].isin(known)]["reading_id"].nunique()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_readout_stream_replaces_corrections_across_restarts(spark, data_root, scratch, scale):
    data_dir = os.path.join(data_root, scale)
    parts, live = staged(scratch, os.path.join(data_dir, "trials.parquet"))
    experiments = os.path.join(data_dir, "experiments.parquet")
    out = os.path.join(scratch, "readout")
    release(parts[:2], live)
    readout_stream(spark, live, experiments, out, max_files_per_trigger=1)
    release(parts[2:], live)
    final = readout_stream(spark, live, experiments, out, max_files_per_trigger=1)
    again = readout_stream(spark, live, experiments, out, max_files_per_trigger=1)
    expected = duck(data_dir, EXPERIMENT_READOUT)
    assert_same(final.toPandas(), expected, ["experiment_id", "arm"], 1e-6, 1e-6)
    assert_same(again.toPandas(), expected, ["experiment_id", "arm"], 1e-6, 1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decisions_follow_corrections_across_restarts(spark, data_root, scratch, scale):
    data_dir = os.path.join(data_root, scale)
    parts, live = staged(scratch, os.path.join(data_dir, "trials.parquet"))
    experiments = os.path.join(data_dir, "experiments.parquet")
    out = os.path.join(scratch, "decisions")
    release(parts[3:], live)  # later records first
    decision_stream(spark, live, experiments, out, max_files_per_trigger=2)
    release(parts[:3], live)
    final = decision_stream(spark, live, experiments, out, max_files_per_trigger=2).toPandas()
    expected = duck(data_dir, f"SELECT * FROM ({FIRST_DECISIVE_DAY}) WHERE decided_day IS NOT NULL")
    assert len(final)
    assert_same(final, expected, ["experiment_id"], 1e-6, 1e-6)


def test_changes_of_a_batch_come_from_one_scan(spark, scratch):
    """New, corrected, outdated, withdrawn and never counted trials, all made up for the test."""
    receipt = "struct<received_ts:timestamp,batch_ts:timestamp,arm:string,counted:boolean,converted:int>"
    day = [pd.Timestamp(f"2026-03-0{d}").to_pydatetime() for d in range(1, 6)]
    first, now = day[3], day[4]
    trials = [
        (1, [(day[0], now, "a", True, 1)]),
        (2, [(day[0], first, "a", True, 0), (day[1], now, "b", True, 1)]),
        (3, [(day[1], first, "a", True, 1), (day[0], now, "b", True, 1)]),
        (4, [(day[0], first, "b", True, 1), (day[1], now, None, False, 0)]),
        (5, [(day[0], now, None, False, 0)]),
    ]
    path = f"{scratch}/batch"
    spark.createDataFrame([(*t, now) for t in trials], f"trial_id long, versions array<{receipt}>, now timestamp").write.parquet(path)
    changes = signed_changes(spark.read.parquet(path), ["arm"])
    assert sorted(tuple(r) for r in changes.collect()) == [("a", -1, 0), ("a", 1, 1), ("b", -1, -1), ("b", 1, 1)]
    assert changes._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_trials_are_folded_without_a_cached_copy(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    before, during = len(spark.sparkContext._jsc.getPersistentRDDs()), []

    def report(arms):
        during.append(len(spark.sparkContext._jsc.getPersistentRDDs()))
        return arms

    trials, experiments = (os.path.join(data_dir, f"{name}.parquet") for name in ("trials", "experiments"))
    got = fold_trials(spark, trials, experiments, f"{scratch}/out", ["experiment_id", "arm"], report).toPandas()
    want = duck(data_dir, EXPERIMENT_READOUT)[["experiment_id", "arm", "n", "conversions"]]
    assert_same(got, want, ["experiment_id", "arm"], 0, 0)
    assert during == [before]


def test_batches_of_copies_or_no_trials_change_nothing(spark, data_root, scratch):
    data_dir, live = os.path.join(data_root, "sf0.001"), f"{scratch}/live"
    os.makedirs(live)
    trials, experiments = (os.path.join(data_dir, f"{name}.parquet") for name in ("trials", "experiments"))
    table = pq.read_table(trials)
    for name, rows in {"a": table, "b": table, "c": table.slice(0, 0)}.items():
        pq.write_table(rows, f"{live}/{name}.parquet")
        final = readout_stream(spark, live, experiments, f"{scratch}/out").toPandas()
        assert_same(final, duck(data_dir, EXPERIMENT_READOUT), ["experiment_id", "arm"], 1e-6, 1e-6)
