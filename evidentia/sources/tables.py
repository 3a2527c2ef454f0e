"""Reading the observation tables and writing job outputs.

Tables live as ``<data_dir>/<name>.parquet``.  Project tables are read with
their declared schema; other tables with the schema stored in the file.
Outputs go to a caller-given folder, or to a fresh folder under the shared
checkpoint root of the session (``spark.checkpoint.dir``), never to a
machine-local temporary folder on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from evidentia.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table, with its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses the checkpoint folder already set on the context or named by
    ``spark.checkpoint.dir``.  Only a local-mode session without one gets a
    fresh temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        named = tempfile.mkdtemp(prefix="evidentia-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a job, under the shared root."""
    return os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table.

    Overwriting makes a rerun on the same input give the same table.  With
    ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so a rerun for some groups leaves the
    others untouched.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _latest_version(spark: SparkSession, base: str) -> int:
    """Number of the newest complete version of a table kept as ``version=N`` folders; 0 if there is none."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return 0
    versions = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(jvm_path)
                if s.getPath().getName().startswith("version=") and
                fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max(versions, default=0)


def read_latest_version(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None."""
    version = _latest_version(spark, base)
    return spark.read.parquet(f"{base}/version={version}") if version else None


def write_next_version(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as the next version of a table, so readers never see a half-written one."""
    return write_table(df, f"{base}/version={_latest_version(df.sparkSession, base) + 1}")
