"""Streaming jobs over sensor readings.

The readings source is a folder (or file) of Parquet files read with the
declared schema.  Redeliveries are removed with streaming deduplication,
readings of unregistered sensors are set aside, and evidence per sensor is
kept current with stateful aggregates.  Every job writes through
checkpointed, batch-keyed sinks, so a stop and restart neither loses nor
repeats a reading.

Monitors of time windows use an event-time watermark on ``ts`` to bound their
state; its delay must exceed the largest arrival lateness of the feed (readings
arrive up to about a week late).  A run fails rather than leave out a reading
that comes later.  The running monitor has no windows and takes every reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia.functions.evidence import gamma_exponential, gamma_poisson, normal_gamma
from evidentia.functions.special import log_factorial
from evidentia.sources.schemas import READINGS
from evidentia.sources.tables import run_dir, table_path
from evidentia.sources.trials import clean_text
from evidentia.streaming.sinks import latest_writer, read_appended, read_latest, run_available

WATERMARK = "14 days"

CLEAN_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("pulses", T.IntegerType()),
    T.StructField("quality", T.StringType()),
    T.StructField("firmware", T.StringType()),
])


def reading_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of reading files with the declared schema.

    ``source`` is a folder of Parquet files, or a single file, in which case
    its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = split_source(source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def split_source(source: str) -> tuple[str, str | None]:
    """(folder, file name filter) for a streaming file source given as a folder or one file."""
    import os

    if source.endswith(".parquet") and not os.path.isdir(source):
        return os.path.dirname(source) or ".", os.path.basename(source)
    return source, None


def sensor_ids(spark: SparkSession, sensors_path: str) -> DataFrame:
    return spark.read.parquet(sensors_path).select("sensor_id").distinct()


def ingest_readings(spark: SparkSession, source: str, sensors_path: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every new distinct reading to the clean table; set aside unknown sensors.

    Deduplication keeps every reading_id seen in the state store, so a copy
    is dropped however late it arrives.  Returns the clean table.
    """
    stream = reading_stream(spark, source, max_files_per_trigger).dropDuplicates(["reading_id"])
    known = sensor_ids(spark, sensors_path).withColumn("_known", F.lit(True))
    tagged = stream.join(known, "sensor_id", "left")
    value = F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))
    shaped = tagged.select(
        "reading_id", "sensor_id", "ts", "received_ts", value.alias("value"), "pulses",
        clean_text(F.col("quality")).alias("quality"), clean_text(F.col("firmware")).alias("firmware"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("_known"),
    )
    clean_path, unknown_path = f"{out_dir}/readings", f"{out_dir}/unknown_sensor"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.filter("_known").drop("_known").write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
            batch.filter("not _known").drop("_known").write.mode("overwrite").parquet(f"{unknown_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    q = (shaped.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return read_appended(spark, clean_path, CLEAN_SCHEMA)


def ingest_readings_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings table into the clean readings table and return it."""
    base = out_dir or run_dir(spark, "ingest_readings")
    return ingest_readings(spark, table_path(data_dir, "readings"), table_path(data_dir, "sensors"), base)


def _monitored(spark: SparkSession, source: str, sensors_path: str, watermark: str,
               max_files_per_trigger: int | None) -> DataFrame:
    stream = reading_stream(spark, source, max_files_per_trigger).withWatermark("ts", watermark)
    deduped = stream.dropDuplicatesWithinWatermark(["reading_id"])
    return deduped.join(sensor_ids(spark, sensors_path), "sensor_id")


def _value_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("s"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("m2"),
        F.min("value").alias("vmin"),
    ]


def _two_model_columns() -> list[Column]:
    ev_n = normal_gamma(F.col("n"), F.col("mean"), F.col("m2"))
    ev_e = F.when(F.col("vmin") >= 0, gamma_exponential(F.col("n"), F.col("s")))
    top = F.greatest(ev_n, F.coalesce(ev_e, ev_n))
    z = F.exp(ev_n - top) + F.coalesce(F.exp(ev_e - top), F.lit(0.0))
    return [
        ev_n.alias("ev_normal"),
        ev_e.alias("ev_exponential"),
        (F.exp(ev_n - top) / z).alias("p_normal"),
        F.when(ev_e.isNull() | (ev_n > ev_e), F.lit("normal")).otherwise(F.lit("exponential")).alias("winner"),
    ]


WINDOW_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("ev_normal", T.DoubleType()),
    T.StructField("ev_exponential", T.DoubleType()),
    T.StructField("p_normal", T.DoubleType()),
    T.StructField("winner", T.StringType()),
])


def daily_windows(values: DataFrame) -> DataFrame:
    """Streaming per-sensor daily evidence of normal against exponential value models."""
    agg = values.groupBy("sensor_id", F.window("ts", "1 day").alias("w")).agg(*_value_aggs())
    return agg.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", *_two_model_columns())


def monitor_windows(spark: SparkSession, source: str, sensors_path: str, out_dir: str,
                    watermark: str = WATERMARK, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily window table current; returns its current rows."""
    r = _monitored(spark, source, sensors_path, watermark, max_files_per_trigger)
    values = r.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    sink, key = f"{out_dir}/windows", ["sensor_id", "window_start"]
    run_available(daily_windows(values), f"{out_dir}/_checkpoint", sink, "update", latest_writer(sink, WINDOW_SCHEMA, key))
    return read_latest(spark, sink, WINDOW_SCHEMA, key)


def evidence_monitor_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sensor and UTC day: normal against exponential evidence of reading values, from the stream."""
    base = out_dir or run_dir(spark, "monitor_windows")
    return monitor_windows(spark, table_path(data_dir, "readings"), table_path(data_dir, "sensors"), base)


RUNNING_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("ev_normal", T.DoubleType()),
    T.StructField("ev_exponential", T.DoubleType()),
    T.StructField("p_normal", T.DoubleType()),
    T.StructField("winner", T.StringType()),
])


def monitor_running(spark: SparkSession, source: str, sensors_path: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-sensor running evidence over everything seen, however late; returns the current rows."""
    r = reading_stream(spark, source, max_files_per_trigger).dropDuplicates(["reading_id"])
    r = r.join(sensor_ids(spark, sensors_path), "sensor_id")
    values = r.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    agg = values.groupBy("sensor_id").agg(*_value_aggs()).select("sensor_id", "n", *_two_model_columns())
    sink, key = f"{out_dir}/running", ["sensor_id"]
    run_available(agg, f"{out_dir}/_checkpoint", sink, "update", latest_writer(sink, RUNNING_SCHEMA, key))
    return read_latest(spark, sink, RUNNING_SCHEMA, key)


def evidence_monitor_running(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sensor: running normal against exponential evidence of reading values, from the stream."""
    base = out_dir or run_dir(spark, "monitor_running")
    return monitor_running(spark, table_path(data_dir, "readings"), table_path(data_dir, "sensors"), base)


SLIDING_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("pulses", T.LongType()),
    T.StructField("log_evidence", T.DoubleType()),
    T.StructField("rate_mean", T.DoubleType()),
])


def monitor_sliding(spark: SparkSession, source: str, sensors_path: str, out_dir: str,
                    length: str = "7 days", slide: str = "1 day", watermark: str = WATERMARK,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Gamma-Poisson evidence of pulse counts per sensor in sliding windows; returns current rows."""
    r = _monitored(spark, source, sensors_path, watermark, max_files_per_trigger).filter(F.col("pulses").isNotNull())
    agg = r.groupBy("sensor_id", F.window("ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("pulses").cast("long")).alias("pulses"),
        F.sum(log_factorial(F.col("pulses"))).alias("lf"))
    out = agg.select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "pulses",
        gamma_poisson(F.col("n"), F.col("pulses"), F.col("lf")).alias("log_evidence"),
        ((F.col("pulses") + 1.0) / (F.col("n") + 1.0)).alias("rate_mean"))
    sink, key = f"{out_dir}/sliding", ["sensor_id", "window_start"]
    run_available(out, f"{out_dir}/_checkpoint", sink, "update", latest_writer(sink, SLIDING_SCHEMA, key))
    return read_latest(spark, sink, SLIDING_SCHEMA, key)


def evidence_monitor_sliding(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sensor: Poisson evidence of pulses in 7-day windows sliding by a day, from the stream."""
    base = out_dir or run_dir(spark, "monitor_sliding")
    return monitor_sliding(spark, table_path(data_dir, "readings"), table_path(data_dir, "sensors"), base)


ALERT_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.LongType()),
    T.StructField("prev_window_start", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("prev_winner", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("p_normal", T.DoubleType()),
])


def monitor_winner_changes_stream(spark: SparkSession, source: str, sensors_path: str, out_dir: str,
                                  watermark: str = WATERMARK, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert whenever a sensor's winning value model differs from its previous final daily window.

    The stream yields each sensor's UTC day once the watermark has passed it.
    A batch compares its days with one another and with the last day of each
    sensor, which the batch before has written beside its alerts.  Returns all
    alerts written so far.
    """
    r = _monitored(spark, source, sensors_path, watermark, max_files_per_trigger)
    values = r.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    columns = ["sensor_id", "window_start", "winner", "p_normal"]
    by_day = Window.partitionBy("sensor_id").orderBy("window_start")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = batch.select(*columns, F.lit(True).alias("new"))
        if batch_id:
            last = session.read.parquet(f"{out_dir}/last_days/batch_id={batch_id - 1}")
            days = days.unionByName(last.withColumn("new", F.lit(False)))
        days = days.select(
            "*", F.lag("window_start").over(by_day).alias("prev_window_start"), F.lag("winner").over(by_day).alias("prev_winner"),
            F.lead("window_start").over(by_day).isNull().alias("latest")).persist()
        try:
            days.filter("new AND winner <> prev_winner").select(*ALERT_SCHEMA.names).write.mode("overwrite").parquet(
                f"{out_dir}/alerts/batch_id={batch_id}")
            days.filter("latest").select(*columns).write.mode("overwrite").parquet(f"{out_dir}/last_days/batch_id={batch_id}")
        finally:
            days.unpersist()

    run_available(daily_windows(values), f"{out_dir}/_checkpoint", f"{out_dir}/alerts", "append", write)
    return read_appended(spark, f"{out_dir}/alerts", ALERT_SCHEMA)


def monitor_winner_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for changes of a sensor's winning model between consecutive final daily windows."""
    base = out_dir or run_dir(spark, "winner_changes")
    return monitor_winner_changes_stream(spark, table_path(data_dir, "readings"), table_path(data_dir, "sensors"), base)
