"""Idempotent micro-batch sinks.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite,
so a batch replayed after a failure replaces its own earlier attempt instead
of adding rows twice.  Together with the query checkpoint this gives
exactly-once tables without an external table format.

For upserting sinks (update output mode) a key may be written by several
batches; readers take the row of the latest batch per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of an append-only batch-keyed sink."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path).drop("batch_id")


def _folders(spark: SparkSession, path: str, name: str, after: int = -1) -> list[int]:
    """Numbers N above ``after`` of the complete ``name=N`` folders below ``path``."""
    top = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = top.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(top)] if fs.exists(top) else []
    numbers = sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))
    return [n for n in numbers if n > after and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}={n}/_SUCCESS"))]


def latest_writer(path: str, schema: T.StructType, key: list[str], every: int = 20) -> Callable[[DataFrame, int], None]:
    """A batch-keyed sink whose current rows are gathered after every ``every`` batches.

    Readers then open the gathered table and the batches after it, however many
    there have been.  A replayed batch writes the same tables again.
    """
    plain = batch_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        plain(batch, batch_id)
        if (batch_id + 1) % every == 0:
            rows = read_latest(batch.sparkSession, path, schema, key, before=batch_id)
            rows.write.mode("overwrite").parquet(f"{path}_gathered/upto={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: list[str], before: int | None = None) -> DataFrame:
    """Current rows of an upserting batch-keyed sink: the latest batch's row per key.

    ``before`` leaves out rows that were gathered from that batch or later ones.
    """
    gathered = [n for n in _folders(spark, f"{path}_gathered", "upto") if before is None or n < before]
    start = gathered[-1] if gathered else -1
    recent = [f"{path}/batch_id={n}" for n in _folders(spark, path, "batch_id", start)]
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(*recent) if recent else spark.createDataFrame([], full)
    if gathered:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{path}_gathered/upto={start}").withColumn("batch_id", F.lit(start).cast("long")))
    latest = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def _fail_on_late_rows(progress: list[dict]) -> None:
    late = sum(op["numRowsDroppedByWatermark"] for p in progress for op in p["stateOperators"])
    if late:
        raise RuntimeError(f"{late} rows came later than the watermark allows: start again with a longer delay and a new folder")


def run_available(query_builder, checkpoint: str, sink: str, output_mode: str,
                  write: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run a streaming query over everything available now, then stop.

    Restarting with the same checkpoint continues where the last run ended.
    The run fails if the watermark made it drop a row.  ``write`` replaces the
    plain batch-keyed sink.
    """
    write = write or batch_writer(sink)
    running = []

    def checked(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps only the latest progress reports, so each batch looks at the one before.
        if running and running[0].lastProgress:
            _fail_on_late_rows([running[0].lastProgress])
        write(batch, batch_id)

    running.append(
        query_builder.writeStream.outputMode(output_mode)
        .foreachBatch(checked)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    running[0].awaitTermination()
    _fail_on_late_rows(running[0].recentProgress)
