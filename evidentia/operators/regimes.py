"""Regimes of steady level in a series of days, with any number of shifts.

A series is cut into regimes of whole days.  Values of one regime are normal with
a mean and a variance of their own; each day after the first starts a new regime
with a fixed probability.  Rows are first reduced to one row of statistics for
each day, and sums over all divisions are then built up day by day.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from evidentia.functions.special import LN_2PI, log_gamma


class DaySeries:
    """Statistics of consecutive days: number of values, their mean, and their squared deviations from it."""

    def __init__(self, n: np.ndarray, mean: np.ndarray, m2: np.ndarray, p_shift: float = 0.01, prior_size: float = 0.01):
        if not 0 < p_shift < 1 or prior_size <= 0:
            raise ValueError("p_shift lies between 0 and 1, and prior_size is positive")
        total = lambda x: np.concatenate([[0.0], np.cumsum(x)])
        self.level = float((n * mean).sum() / n.sum())  # sums of deviations from it lose few digits
        self.n, self.sums, self.squares = total(n), total(n * (mean - self.level)), total(m2 + n * (mean - self.level) ** 2)
        self.prior_size, self.size = prior_size, len(n)
        self.shift, self.stay = math.log(p_shift), math.log1p(-p_shift)

    def regime(self, first, last) -> np.ndarray:
        """Log probability of one regime over days ``first`` to ``last``, its own start included; either may be an array."""
        n, s, q = (x[np.asarray(last) + 1] - x[first] for x in (self.n, self.sums, self.squares))
        k, shape = self.prior_size, 1 + n / 2
        scale = 1 + np.maximum(q - s * s / n, 0) / 2 + k * n * (self.level + s / n) ** 2 / (2 * (k + n))
        evidence = log_gamma(shape) - shape * np.log(scale) - n * LN_2PI / 2 + np.log(k / (k + n)) / 2
        return evidence + np.where(np.asarray(first) > 0, self.shift, 0.0) + (np.asarray(last) - first) * self.stay

    def present_regimes(self):
        """For each day, from values up to it: log weight of every day on which the present regime may have started."""
        before = np.zeros(self.size + 1)  # log sum over all divisions of the days before
        for day in range(self.size):
            weights = before[: day + 1] + self.regime(np.arange(day + 1), day)
            before[day + 1] = np.logaddexp.reduce(weights)
            yield weights


def shift_alerts(series: DaySeries, least: float = 0.9) -> list[tuple[int, int, float]]:
    """Days on which a shift since the last alert became at least ``least`` probable: (day, most probable start, probability)."""
    alerts, last = [], 0
    for day, weights in enumerate(series.present_regimes()):
        if day > last:
            new = weights[last + 1 :]
            p = float(np.exp(np.logaddexp.reduce(new) - np.logaddexp.reduce(weights)))
            if p >= least:
                alerts.append((day, last + 1 + int(new.argmax()), p))
                last = day
    return alerts


def best_division(series: DaySeries) -> tuple[list[int], np.ndarray]:
    """First days of the regimes of the most probable division, and for every day the probability that a regime starts on it.

    Of equally probable divisions the one with fewer regimes counts, then the one with earlier starts.
    """
    days = series.size
    before = np.array([0.0, *(np.logaddexp.reduce(w) for w in series.present_regimes())])
    after, best, regimes, following = np.zeros(days + 1), np.zeros(days + 1), np.zeros(days + 1, int), np.full(days, days)
    for day in range(days - 1, -1, -1):
        stops = np.arange(day, days)
        own = series.regime(day, stops)
        after[day] = np.logaddexp.reduce(own + after[day + 1 :])
        scores = own + best[day + 1 :]
        top = np.flatnonzero(scores == scores.max())
        stop = top[regimes[day + 1 + top].argmin()]
        best[day], regimes[day], following[day] = scores[stop], regimes[day + 1 + stop] + 1, day + 1 + stop
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts, np.exp(before[:-1] + after[:-1] - before[-1])


def level_regimes(stats: DataFrame, by: str, p_shift: float = 0.01) -> DataFrame:
    """Most probable regimes of each series.

    ``stats`` has for each value of ``by`` and each bucket (a date) n, mean and m2.
    Returns by, regime (from 1), start_day, end_day, n, mean_value and p_start
    (probability, over all divisions, that a regime starts on that day).  The days
    of one series are divided in one task; their number is bounded by the time
    span, not by the number of values.
    """

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("bucket", ignore_index=True)
        series = DaySeries(*(days[c].to_numpy(float) for c in ("n", "mean", "m2")), p_shift)
        starts, p_start = best_division(series)
        last = np.array([*starts[1:], len(days)]) - 1
        n, sums = (x[last + 1] - x[starts] for x in (series.n, series.sums))
        return pd.DataFrame({
            by: days[by].iloc[0], "regime": np.arange(1, len(starts) + 1), "start_day": days["bucket"].to_numpy()[starts],
            "end_day": days["bucket"].to_numpy()[last], "n": n.astype(np.int64), "mean_value": series.level + sums / n,
            "p_start": np.minimum(p_start[starts], 1.0)})

    kind = stats.schema[by].dataType.simpleString()
    return stats.select(by, "bucket", "n", "mean", "m2").groupBy(by).applyInPandas(
        divide, f"{by} {kind}, regime int, start_day date, end_day date, n long, mean_value double, p_start double")
