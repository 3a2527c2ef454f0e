"""The conversion readout as it was known on past days.

Outcomes of trials are corrected after the fact. Each receipt of a trial is
current from its arrival until the trial's next receipt, so a past readout
follows from the receipts that were current when that day ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia.functions.timecols import utc_day
from evidentia.plans.experiments import KEYS, readout_from_stats
from evidentia.sources.tables import read_table, run_dir, write_table
from evidentia.sources.trials import clean_text, planned_arms, valid_converted


def trial_versions(trials: DataFrame) -> DataFrame:
    """Every version of each trial with the span in which it was current.

    A version is current from ``current_from`` until just before
    ``current_until``, which is null for the newest one. Redelivered copies
    share their receipt time and count once.
    """
    columns = ["trial_id", "received_ts", "experiment_id", "arm", "converted"]
    once = trials.select(*columns).dropDuplicates(["trial_id", "received_ts"])
    receipts = Window.partitionBy("trial_id").orderBy("received_ts")
    return once.select(
        "trial_id", "experiment_id", clean_text(F.col("arm")).alias("arm"), "converted",
        F.col("received_ts").alias("current_from"), F.lead("received_ts").over(receipts).alias("current_until"))


def readout_on_days(versions: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per day of arrivals, experiment and arm: the conversion readout as known when that UTC day ended.

    Versions are first reduced to what each day changed per arm, so the work
    after that depends on the number of arms and days, not of trials.
    """
    v = versions.withColumns({"_from": utc_day(versions, "current_from"), "_until": utc_day(versions, "current_until")})
    days = v.select(F.col("_from").alias("as_of")).distinct()
    # A version replaced on the day it arrived was never known at a day's end.
    lasting = v.filter(valid_converted() & (F.col("_until").isNull() | (F.col("_from") < F.col("_until"))))
    change = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).cast("long").alias("dn"),
                                        (F.lit(sign) * F.col("converted")).cast("long").alias("ds"))
    changes = lasting.select(*KEYS, F.inline(F.array(change("_from", 1), change("_until", -1)))).filter(F.col("day").isNotNull())
    daily = changes.groupBy(*KEYS, "day").agg(F.sum("dn").alias("dn"), F.sum("ds").alias("ds"))
    prior = planned_arms(experiments).select(*KEYS, F.col("prior_a").alias("a"), F.col("prior_b").alias("b"))
    order = Window.partitionBy(*KEYS).orderBy("day")
    last = days.agg(F.max("as_of").alias("_last"))
    totals = daily.join(prior, KEYS).select(
        *KEYS, "a", "b", "day", F.sum("dn").over(order).alias("n"), F.sum("ds").over(order).alias("conversions"),
        F.lead("day").over(order).alias("_next")).filter(F.col("n") >= 1)
    # Totals hold until the arm's next change; the last ones hold until the newest day.
    held = totals.crossJoin(F.broadcast(last)).withColumn(
        "as_of", F.explode(F.sequence("day", F.coalesce(F.date_sub("_next", 1), "_last"))))
    known = held.join(days, "as_of").withColumn("_experiment", F.col("experiment_id"))
    stats = known.withColumn("experiment_id", F.struct("as_of", "_experiment"))
    readout = readout_from_stats(stats.select(*KEYS, "n", "conversions", "a", "b"))
    return readout.select(F.col("experiment_id.as_of").alias("as_of"), F.col("experiment_id._experiment").alias("experiment_id"),
                          *readout.columns[1:])


def readout_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every trial version with its span, and the readout as it was known at the end of each day."""
    base = out_dir or run_dir(spark, "readout_history")
    versions = write_table(trial_versions(read_table(spark, data_dir, "trials")), f"{base}/trial_versions")
    return write_table(readout_on_days(versions, read_table(spark, data_dir, "experiments")), f"{base}/readout")


# The same readouts in DuckDB, which looks up the latest known receipt of every trial for each day anew.
READOUT_HISTORY_SQL = r"""
WITH days AS (SELECT DISTINCT CAST(received_ts AT TIME ZONE 'UTC' AS DATE) AS as_of FROM trials),
known AS (
    SELECT d.as_of, t.trial_id, max_by(struct_pack(e := t.experiment_id, a := t.arm, c := t.converted), t.received_ts) AS v
    FROM days d JOIN trials t ON CAST(t.received_ts AT TIME ZONE 'UTC' AS DATE) <= d.as_of
    GROUP BY d.as_of, t.trial_id
),
plan AS (
    SELECT experiment_id, unnest(arms) AS arm, coalesce(prior.a, 1.0) AS pa, coalesce(prior.b, 1.0) AS pb FROM experiments
),
a AS (
    SELECT as_of, experiment_id, arm, any_value(pa) AS pa, any_value(pb) AS pb, count(*) AS n, sum(v.c)::DOUBLE AS s
    FROM known JOIN plan ON experiment_id = v.e AND arm = lower(regexp_replace(v.a, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
    WHERE v.c IN (0, 1) GROUP BY ALL
),
e AS (
    SELECT *, lgamma(pa + s) + lgamma(pb + n - s) - lgamma(pa + pb + n) - lgamma(pa) - lgamma(pb) + lgamma(pa + pb) AS ev,
           sum(n) OVER w AS n_all, sum(s) OVER w AS s_all
    FROM a WINDOW w AS (PARTITION BY as_of, experiment_id)
),
b AS (
    SELECT *, sum(ev) OVER (PARTITION BY as_of, experiment_id)
              - (lgamma(pa + s_all) + lgamma(pb + n_all - s_all) - lgamma(pa + pb + n_all) - lgamma(pa) - lgamma(pb) + lgamma(pa + pb)) AS bf
    FROM e
)
SELECT as_of, experiment_id, arm, n::BIGINT AS n, s::BIGINT AS conversions, ev AS log_evidence, bf AS log_bf_differ,
       1 / (1 + exp(-bf)) AS p_differ
FROM b
"""
