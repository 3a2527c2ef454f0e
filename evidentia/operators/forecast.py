"""Would more trials settle whether arms differ?

Each arm is continued with as many trials as it has, at a rate drawn from what
is known of it. The share of such continuations with a decisive Bayes factor
forecasts the decision. The work is done per group on one row of counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia.operators.beta import _lbeta


def log_evidence(n: int, s: np.ndarray) -> np.ndarray:
    """Beta(1, 1)-Bernoulli log evidence of s successes in n trials; each different s is worked out once."""
    values, place = np.unique(s, return_inverse=True)
    return _lbeta(1.0 + values, 1.0 + n - values)[place]


def chances(n: list[int], s: list[int], decisive: float, draws: int, seed: int) -> tuple[float, float, float]:
    """Log Bayes factor that arms differ now, and the chances that it ends above ``decisive`` or below its negative."""
    def differ(times: int, successes: list[np.ndarray]) -> np.ndarray:
        arms = sum(log_evidence(times * k, x) for k, x in zip(n, successes, strict=True))
        return arms - log_evidence(times * sum(n), sum(successes))

    pick = np.random.default_rng(seed)
    later = [x + pick.binomial(k, pick.beta(1 + x, 1 + k - x, draws)) for k, x in zip(n, s, strict=True)]
    factor = differ(2, later)
    now = float(differ(1, [np.array([x]) for x in s])[0])
    return now, float(np.mean(factor >= decisive)), float(np.mean(factor <= -decisive))


def decision_chances(arm_counts: DataFrame, group: str, decisive: float = math.log(10), draws: int = 100_000, seed: int = 7) -> DataFrame:
    """Per group: n, log_bf_now, and the chances p_differ, p_same and p_open after as many trials again.

    ``arm_counts`` has per group and ``arm`` the number of trials ``n`` and of
    successes ``s``. The chances have a standard error of at most half of one
    over the root of ``draws``. The same counts give the same forecast.
    """
    schema = T.StructType([arm_counts.schema[group], T.StructField("n", T.LongType())] + [
        T.StructField(c, T.DoubleType()) for c in ("log_bf_now", "p_differ", "p_same", "p_open")])

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for key, n, s in pdf.itertuples(index=False, name=None):
                now, differ, same = chances([int(k) for k in n], [int(x) for x in s], decisive, draws, seed)
                rows.append([key, int(sum(n)), now, differ, same, 1.0 - differ - same])
            yield pd.DataFrame(rows, columns=schema.names)

    arms = F.array_sort(F.collect_list(F.struct("arm", F.col("n").cast("long").alias("n"), F.col("s").cast("long").alias("s"))))
    lists = arm_counts.groupBy(group).agg(arms.alias("_arms"))
    return lists.select(group, F.col("_arms.n").alias("n"), F.col("_arms.s").alias("s")).mapInPandas(forecast, schema)
