"""Regimes of steady level against all divisions of short series, and alerts from a stream that stops and starts."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from evidentia.operators.regimes import DaySeries, best_division, shift_alerts
from evidentia.streaming.shifts import sensor_shift_alerts, shift_alert_stream
from evidentia.streaming.sinks import latest_writer, read_latest
from tests.test_streaming import release, staged


def evidence(values):
    n, k = len(values), 0.01
    mean, var = np.mean(values), np.var(values)
    c, b = 1 + n / 2, 1 + n * var / 2 + k * n * mean**2 / (2 * (k + n))
    return math.lgamma(c) - c * math.log(b) - n * math.log(2 * math.pi) / 2 + math.log(k / (k + n)) / 2


def divisions(days):
    """Every division of lists of values, as its first days, and its log score."""
    size = len(days)
    for cuts in itertools.product((False, True), repeat=size - 1):
        starts = [0, *(i + 1 for i, cut in enumerate(cuts) if cut)]
        score = sum(evidence(np.concatenate(days[a:b])) for a, b in zip(starts, [*starts[1:], size], strict=True))
        yield starts, score + (len(starts) - 1) * math.log(0.01) + (size - len(starts)) * math.log(0.99)


def plain_alerts(days):
    alerts, last = [], 0
    for day in range(1, len(days)):
        weights = np.zeros(day + 1)
        for starts, score in divisions(days[: day + 1]):
            weights[starts[-1]] += math.exp(score - evidence(np.concatenate(days[: day + 1])))
        p = weights[last + 1 :].sum() / weights.sum()
        if p >= 0.9:
            alerts.append((day, last + 1 + int(weights[last + 1 :].argmax()), p))
            last = day
    return alerts


def made_up(seed, size):
    pick = np.random.default_rng(seed)
    level = np.cumsum(pick.normal(0, 6, size) * (pick.random(size) < 0.3)) + 40
    return [pick.normal(level[i], 1, pick.integers(1, 7)) for i in range(size)]


def series(days):
    return DaySeries(np.array([float(len(d)) for d in days]), np.array([d.mean() for d in days]), np.array([((d - d.mean()) ** 2).sum() for d in days]))


@pytest.mark.parametrize("seed", range(12))
def test_divisions_equal_a_search_of_all(seed):
    days = made_up(seed, 1 + seed % 9)
    scored = list(divisions(days))
    starts, p_start = best_division(series(days))
    assert starts == max(scored, key=lambda d: d[1])[0]
    top = max(s for _, s in scored)
    total = sum(math.exp(s - top) for _, s in scored)
    for day in range(len(days)):
        assert p_start[day] == pytest.approx(sum(math.exp(s - top) for d, s in scored if day in d) / total)
    assert [a[:2] for a in shift_alerts(series(days))] == [a[:2] for a in plain_alerts(days)]
    assert [a[2] for a in shift_alerts(series(days))] == pytest.approx([a[2] for a in plain_alerts(days)])


def batch_days(folder):
    readings = pd.read_parquet(f"{folder}/readings.parquet").drop_duplicates("reading_id")
    readings = readings[readings["sensor_id"].isin(pd.read_parquet(f"{folder}/sensors.parquet")["sensor_id"]) & np.isfinite(readings["value"])]
    readings["day"] = readings["ts"].dt.tz_convert("UTC").dt.date
    return {s: part.groupby("day")["value"].apply(lambda v: v.to_numpy(float)) for s, part in readings.groupby("sensor_id")}


def test_alerts_survive_restarts_and_late_readings(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    want = {(s, own.index[t], own.index[start]): p for s, own in batch_days(folder).items() for t, start, p in shift_alerts(series(list(own)))}
    parts, live = staged(scratch, f"{folder}/readings.parquet", 4)
    for some in (parts[2:3], parts[:1], [parts[3], parts[1]]):  # days come in any order
        release(some, live)
        alerts = shift_alert_stream(spark, live, f"{folder}/sensors.parquet", f"{scratch}/out").collect()
    got = {tuple(a)[:3]: a["p_shift"] for a in alerts}
    assert len(got) == len(alerts) and got == pytest.approx(want) and len(want) > 10
    assert {tuple(a)[:3] for a in sensor_shift_alerts(spark, folder).collect()} == set(want)


def test_gathered_batches_hold_the_latest_rows(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    write = latest_writer(f"{scratch}/t", schema, ["k"], every=3)
    for batch in [0, 1, 2, 2, 3, 4, 5, 5, 6]:  # some are replayed
        write(spark.createDataFrame([(batch % 4, batch), (9, batch)], schema), batch)
    assert {tuple(r) for r in read_latest(spark, f"{scratch}/t", schema, ["k"]).collect()} == {(0, 4), (1, 5), (2, 6), (3, 3), (9, 6)}
    assert sorted(os.listdir(f"{scratch}/t_gathered")) == ["upto=2", "upto=5"]
