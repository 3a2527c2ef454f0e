"""Differences of means between arms with a Bayesian bootstrap.

Every unit gets a random weight, the same in all arms, and weighted means are
taken again and again.  No shape is assumed for the values.  All repetitions come
from one pass: tasks turn their units into weighted sums for every repetition, and
Spark adds these up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different profiles that one task weighs.
PROFILES = 20_000


def unit_profiles(values: DataFrame, by: list[str], arm: str, unit: str, value: str) -> DataFrame:
    """How many units of each group have the same rows: by, profile (array of arm, n, total) and units.

    Units without any amount, usually most, fall into few profiles.
    """
    sums = values.groupBy(*by, unit, arm).agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    profile = F.array_sort(F.collect_list(F.struct(F.col(arm).alias("arm"), "n", "total")))
    return sums.groupBy(*by, unit).agg(profile.alias("profile")).groupBy(*by, "profile").agg(F.count("*").alias("units"))


def weighted_sums(profiles: pd.DataFrame, repeats: int, seed: int, at_once: int = 500) -> dict[str, np.ndarray]:
    """For each arm the weighted total and the weighted number of rows, in each repetition.

    Weights of single units are exponential, so those of m alike add up to a
    gamma variable of shape m.
    """
    pick, out = np.random.default_rng(seed), {}
    for low in range(0, len(profiles), at_once):
        part = profiles.iloc[low : low + at_once]
        weights = pick.standard_gamma(part["units"].to_numpy(float)[:, None], (len(part), repeats))
        rows = pd.DataFrame([(i, a["arm"], a["total"], a["n"]) for i, profile in enumerate(part["profile"]) for a in profile], columns=["at", "arm", "total", "n"])
        for arm, own in rows.groupby("arm"):
            out[arm] = out.get(arm, 0) + own[["total", "n"]].to_numpy(float).T @ weights[own["at"]]
    return out


def lift_intervals(values: DataFrame, by: str, arm: str, unit: str, value: str, base: str, repeats: int = 2000, seed: int = 17) -> DataFrame:
    """Per group and arm other than ``base``: by how much its mean value exceeds that of ``base``.

    Returns by, arm, n, mean_value, lift, lift_low and lift_high (2.5% and 97.5%
    points) and p_better (probability of a lift above 0).  Groups without rows in
    ``base`` are left out.  ``value`` holds no null.  Where the weighted lift can't
    vary, both ends equal the lift.  The same seed and rows give the same result.
    """
    profiles = unit_profiles(values, [by], arm, unit, value)
    sizes = profiles.groupBy(by).agg(F.ceil(F.count("*") / PROFILES).cast("int").alias("parts"))
    dealt = profiles.join(sizes, by).withColumn("part", F.pmod(F.xxhash64("profile"), "parts").cast("int"))

    def weigh(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort([str(p) for p in rows["profile"]], kind="stable")]  # a repeated task draws the same
        own = int(pd.util.hash_array(np.array([str(key)], object))[0])
        found = weighted_sums(rows, repeats, [seed, own])
        return pd.concat([pd.DataFrame({by: key[0], "arm": a, "repeat": np.arange(repeats), "total": t, "weight": n}) for a, (t, n) in found.items()])

    kind = values.schema[by].dataType.simpleString()
    sums = (dealt.groupBy(by, "part").applyInPandas(weigh, f"{by} {kind}, arm string, repeat int, total double, weight double")
            .groupBy(by, "arm", "repeat").agg((F.sum("total") / F.sum("weight")).alias("mean")))
    ours = sums.filter(F.col("arm") != base)
    lifts = ours.join(sums.filter(F.col("arm") == base).select(by, "repeat", F.col("mean").alias("base_mean")), [by, "repeat"])
    lift = F.col("mean") - F.col("base_mean")
    ends = lifts.groupBy(by, "arm").agg(
        F.percentile(lift, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"), F.avg((lift > 0).cast("double")).alias("share"),
        (F.max(lift) - F.min(lift) <= 1e-12 * F.max(F.abs("mean") + F.abs("base_mean"))).alias("fixed"))
    means = values.groupBy(by, F.col(arm).alias("arm")).agg(F.count("*").alias("n"), F.avg(value).alias("mean_value"))
    control = means.filter(F.col("arm") == base).select(by, F.col("mean_value").alias("base_value"))
    lift = F.col("mean_value") - F.col("base_value")
    end = lambda i: F.when(F.col("fixed"), lift).otherwise(F.col("ends")[i])
    return means.join(control, by).join(ends, [by, "arm"]).select(
        by, "arm", "n", "mean_value", lift.alias("lift"), end(0).alias("lift_low"), end(1).alias("lift_high"),
        F.when(F.col("fixed"), (lift > 0).cast("double")).otherwise(F.col("share")).alias("p_better"))
