"""Live experiment readout and early decisions from a stream of trial records.

Trial records can be redelivered and corrected: the latest receipt of a
trial is its truth.  Copies of a receipt are dropped as they arrive.  A streaming aggregate keyed by trial_id keeps, in the
JVM state store, the receipts seen for each trial (a short list: the
original and its corrections), each tagged with the time of the micro-batch
that brought it.  For every trial touched by a micro-batch the sink compares
the latest receipt before the batch with the latest receipt after it and
emits a retraction of the old contribution and the new one, so per-arm
counts are replaced rather than added to.  The signed changes are folded
into the per-arm statistics table (one small row per arm) and the readout is
rewritten from it.  Early decisions keep the statistics per day as well.  Both tables are kept as batch-keyed versions, so a
replayed batch recomputes the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.functions.timecols import utc_day
from evidentia.plans.experiments import cumulative_from_daily, decisive_days, readout_from_stats
from evidentia.sources.schemas import TRIALS
from evidentia.sources.tables import run_dir, table_path, write_table
from evidentia.sources.trials import clean_text, planned_arms
from evidentia.streaming.readings import split_source

def trial_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRIALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = split_source(source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _latest(versions: Column) -> Column:
    """The receipt with the largest receipt time (struct ordering starts with it)."""
    return F.array_max(versions)


def signed_changes(batch: DataFrame, by: list[str]) -> DataFrame:
    """Per touched trial: retract the receipt counted before this batch, add the current one, each under its own ``by``.

    ``now`` is the time that receipts of this batch are tagged with.  Both changes
    of a trial come from its one row, so the batch is read once.
    """
    before = F.filter("versions", lambda v: v["batch_ts"] < F.col("now"))
    t = batch.select(_latest(before).alias("old"), _latest(F.col("versions")).alias("new"))
    changed = t.filter(F.col("old").isNull() | (F.col("old.received_ts") != F.col("new.received_ts")))

    def change(receipt: str, sign: int) -> Column:
        return F.struct(
            *[F.col(f"{receipt}.{c}").alias(c) for c in [*by, "counted"]],
            F.lit(sign).cast("long").alias("n"), (F.lit(sign) * F.col(f"{receipt}.converted")).cast("long").alias("conversions"))

    return changed.select(F.inline(F.array(change("old", -1), change("new", 1)))).filter("counted").drop("counted")


def fold_trials(spark: SparkSession, source: str, experiments_path: str, out_dir: str, by: list[str],
                report: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep trials and conversions per ``by`` current from streamed trial records, and a report made from them.

    ``by`` names columns among experiment_id, arm and day (UTC day of the trial).
    ``report`` gets one row per ``by`` with n and conversions after each
    micro-batch.  Returns the current report.  The state holds one short list
    per trial (kept in the state store, which should be the RocksDB provider at
    scale); redelivered copies don't lengthen it.
    """
    valid_arms = planned_arms(spark.read.parquet(experiments_path)).select("experiment_id", "arm", F.lit(True).alias("_planned"))
    records = trial_stream(spark, source, max_files_per_trigger)
    t = records.select("trial_id", "experiment_id", clean_text(F.col("arm")).alias("arm"), utc_day(records, "ts").alias("day"),
                       "received_ts", "converted").dropDuplicates(["trial_id", "received_ts"])
    tagged = t.join(valid_arms, ["experiment_id", "arm"], "left")
    counted = F.coalesce(F.col("_planned"), F.lit(False)) & F.coalesce(F.col("converted").isin(0, 1), F.lit(False))
    receipts = tagged.select(
        "trial_id",
        F.struct(
            F.col("received_ts").alias("received_ts"),
            F.current_timestamp().alias("batch_ts"),
            *[F.col(c).alias(c) for c in by],
            counted.alias("counted"),
            F.when(counted, F.col("converted")).otherwise(F.lit(0)).alias("converted"),
        ).alias("receipt"),
    )
    per_trial = receipts.groupBy("trial_id").agg(F.collect_set("receipt").alias("versions")).withColumn("now", F.current_timestamp())
    stats_path, report_path = f"{out_dir}/arm_stats", f"{out_dir}/readout"

    def fold(batch: DataFrame, batch_id: int) -> None:
        # One action takes in the batch, so nothing of it is cached or computed again.
        session = batch.sparkSession
        stats = signed_changes(batch, by)
        previous = _versions_before(session, stats_path, batch_id)
        if previous is not None:
            stats = stats.unionByName(session.read.schema(stats.schema).parquet(f"{stats_path}/batch_id={previous}"))
        stats = stats.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("conversions").alias("conversions"))
        current = write_table(stats.filter(F.col("n") > 0), f"{stats_path}/batch_id={batch_id}")
        write_table(report(current), f"{report_path}/batch_id={batch_id}")

    q = (per_trial.writeStream.outputMode("update").foreachBatch(fold)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    latest = _versions_before(spark, report_path, None)
    return spark.read.parquet(f"{report_path}/batch_id={latest}")


def readout_stream(spark: SparkSession, source: str, experiments_path: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the experiment readout current from streamed trial records; returns the current readout."""
    plan = planned_arms(spark.read.parquet(experiments_path))
    priors = plan.groupBy("experiment_id").agg(F.first("prior_a").alias("a"), F.first("prior_b").alias("b"))
    return fold_trials(spark, source, experiments_path, out_dir, ["experiment_id", "arm"],
                       lambda arms: readout_from_stats(arms.join(priors, "experiment_id")), max_files_per_trigger)


def decision_stream(spark: SparkSession, source: str, experiments_path: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table of experiments whose conversion has become decisive, with the first such day; returns its current rows.

    Late and corrected trials can move a decision to another day or withdraw it.
    """
    def decided(daily: DataFrame) -> DataFrame:
        return decisive_days(cumulative_from_daily(daily.withColumnRenamed("conversions", "s"))).filter("decided_day is not null")

    return fold_trials(spark, source, experiments_path, out_dir, ["experiment_id", "arm", "day"], decided, max_files_per_trigger)


def _versions_before(spark: SparkSession, path: str, batch_id: int | None) -> int | None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    done = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=")[1]))
    candidates = [b for b in done if batch_id is None or b < batch_id]
    return max(candidates) if candidates else None


def trial_readout_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the trials table into a live experiment readout and return its final rows."""
    base = out_dir or run_dir(spark, "trial_readout_stream")
    return readout_stream(spark, table_path(data_dir, "trials"), table_path(data_dir, "experiments"), base)


def sequential_readout_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the trials table and return the experiments that became decisive, with the first such day."""
    base = out_dir or run_dir(spark, "sequential_readout_stream")
    return decision_stream(spark, table_path(data_dir, "trials"), table_path(data_dir, "experiments"), base)
