"""Exact duplicates, found with a two-pass Bloom filter.

The first pass sets bits for the hash of every text and keeps those that more
than one row has set.  The second pass looks each row up: a row with a bit that
nobody else has set is the only one of its text and goes straight through.
Only the others are shuffled, without their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.sources.tables import run_dir, write_table

BLOCK_BITS = 17


def bit_places(keys: np.ndarray, log_bits: int, probes: int) -> np.ndarray:
    """The filter's bits for each key, one row for each probe."""
    odd = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
    return (keys[None, :] * odd[:probes, None]) >> np.uint64(64 - log_bits)


def repeated_bits(keys: DataFrame, log_bits: int, probes: int) -> np.ndarray:
    """Packed filter of the bits that at least two rows of ``key`` set."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = bit_places(batch["key"].to_numpy().astype(np.uint64), log_bits, probes).ravel()
            seen, count = np.unique(places, return_counts=True)
            block = (seen >> np.uint64(BLOCK_BITS)).astype(np.int32)
            inside = (seen & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint32)
            cuts = np.flatnonzero(np.diff(block, prepend=-1))
            spans = list(zip(cuts, [*cuts[1:], len(seen)], strict=True))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(block[cuts], pa.int32()),
                "seen": pa.array([inside[a:b].tobytes() for a, b in spans], pa.binary()),
                "again": pa.array([inside[a:b][count[a:b] > 1].tobytes() for a, b in spans], pa.binary())})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        setters = np.zeros(1 << BLOCK_BITS, np.uint8)
        for seen, again in zip(part["seen"], part["again"], strict=True):
            seen = np.frombuffer(seen, np.uint32)
            setters[seen] = np.minimum(setters[seen] + 1, 2)
            setters[np.frombuffer(again, np.uint32)] = 2
        return pd.DataFrame({"block": part["block"].iloc[:1], "bits": [np.packbits(setters > 1).tobytes()]})

    marked = keys.select("key").mapInArrow(mark, "block int, seen binary, again binary")
    merged = marked.groupBy("block").applyInPandas(merge, "block int, bits binary").toPandas()
    bits = np.zeros((1 << (log_bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, packed in zip(merged["block"], merged["bits"], strict=True):
        bits[block] = np.frombuffer(packed, np.uint8)
    return bits.ravel()


def exact_duplicates(docs: DataFrame, bits_per_row: int = 16, max_filter_mb: int = 64, probes: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal up to white space.

    Returns for each row: doc_id, keep_id (smallest doc_id of its group),
    group_size, kept (whether the row is the one that stays) and text_sha256
    (of the text with each run of white space replaced by one space).

    A null text counts as empty, and all empty texts are equal.  Repeated rows
    are members of their group, and one row of a group is kept, also where rows
    share the smallest doc_id.  A null doc_id comes last.  Other columns are not
    read.  The filter holds at most
    ``max_filter_mb``: if there are more rows than fit, more rows are shuffled
    and the result stays the same.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "exact_duplicates")
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    hashed = write_table(docs.select("doc_id", F.sha2(plain, 256).alias("text_sha256"))
                         .withColumn("key", F.xxhash64("text_sha256")), f"{base}/hashed")
    wanted = int(np.ceil(np.log2(max(hashed.count() * bits_per_row, 2))))
    log_bits = min(max(wanted, BLOCK_BITS), int(np.log2(max_filter_mb * 8 << 20)))
    repeated = spark.sparkContext.broadcast(repeated_bits(hashed, log_bits, probes))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for batch in batches:
            places = bit_places(batch["key"].to_numpy().astype(np.uint64), log_bits, probes)
            shared = (bits[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8)) & 1
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_sha256"], pa.array(shared.all(axis=0))],
                                             ["doc_id", "text_sha256", "shared"])

    looked_up = write_table(hashed.mapInArrow(look_up, "doc_id long, text_sha256 string, shared boolean")
                            .withColumn("row", F.monotonically_increasing_id()), f"{base}/looked_up")
    single = looked_up.filter(~F.col("shared")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    rest = looked_up.filter("shared").drop("shared")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    groups = write_table(rest.groupBy("text_sha256").agg(first, F.count("*").alias("group_size")), f"{base}/groups")
    return single.unionByName(rest.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))
