"""Importance resampling: draw documents that look like a target collection.

Runs of words are counted in hashed buckets, once over all documents and once
over the target texts.  A document weighs the sum of its runs' log ratios, and
adding Gumbel noise to the weights turns the highest scores into a draw without
replacement in proportion to them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evidentia.llm.words import PUNCTUATION, Words, hashed_words, joined_words, text_slices
from evidentia.sources.tables import run_dir, write_table


class SpanCrc:
    """CRC-32 of many spans of bytes at once.

    A byte's part in the CRC depends only on its value and on its distance from
    the end of the span, so the parts are looked up and joined by exclusive or.
    Longer spans than ``reach`` are folded block by block.
    """

    def __init__(self, reach: int = 256):
        self.reach = reach
        parts = np.zeros((reach, 256), np.uint32)
        parts[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
        for distance in range(1, reach):
            parts[distance] = (parts[distance - 1] >> 8) ^ parts[0][parts[distance - 1] & 255]
        self.parts = parts.ravel()
        self.zeros = np.array([zlib.crc32(bytes(n)) ^ 0xFFFFFFFF for n in range(reach + 1)], np.uint32)  # registers after n zero bytes

    def further(self, register: np.ndarray) -> np.ndarray:
        """Registers after ``reach`` more zero bytes."""
        out = np.zeros_like(register)
        for k in range(4):
            out ^= self.parts[(self.reach - 1 - k) * 256 + ((register >> (8 * k)) & 255)]
        return out

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 1 << 20) -> np.ndarray:
        """CRC-32 of data[start:end] for each span; none is empty, and they may overlap."""
        if not len(starts):
            return np.zeros(0, np.uint32)
        lengths = ends - starts
        blocks = -(-lengths // self.reach)
        first = np.cumsum(blocks) - blocks
        begins = starts + (lengths - (blocks - 1) * self.reach)  # where the second block begins
        nth = np.arange(blocks.sum()) - np.repeat(first, blocks)
        high = np.repeat(begins, blocks) + nth * self.reach
        low = np.maximum(high - self.reach, np.repeat(starts, blocks))
        folded = np.empty(len(low), np.uint32)
        cuts = np.searchsorted(np.cumsum(high - low), np.arange(0, (high - low).sum() + at_once, at_once))
        for a, b in zip(cuts[:-1], [*cuts[1:-1], len(low)], strict=True):
            if b > a:
                sizes = high[a:b] - low[a:b]
                at = np.cumsum(sizes) - sizes
                place = np.arange(sizes.sum()) + np.repeat(low[a:b] - at, sizes)
                distance = np.repeat(high[a:b] - 1, sizes) - place
                folded[a:b] = np.bitwise_xor.reduceat(self.parts[distance * 256 + data[place]], at)
        register = self.zeros[np.minimum(lengths - (blocks - 1) * self.reach, self.reach)] ^ folded[first]
        open_, turn = np.flatnonzero(blocks > 1), 1
        while len(open_):
            register[open_] = self.further(register[open_]) ^ folded[first[open_] + turn]
            turn += 1
            open_ = open_[blocks[open_] > turn]
        return register ^ np.uint32(0xFFFFFFFF)


def run_buckets(words: Words, crc: SpanCrc, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of each run, and the text that it is in."""
    data, at = joined_words(words)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for n in range(1, longest + 1):
        begin = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if len(text) >= n else np.zeros(0, np.int64)
        yield (crc(data, at[begin], at[begin + n] - 1) % np.uint32(buckets)).astype(np.int64), text[begin]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Number of runs of 1 to ``longest`` words in each bucket, over all of ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc, sums = SpanCrc(), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                for found, _ in run_buckets(hashed_words(part["text"], PUNCTUATION), crc, longest, buckets):
                    sums += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(buckets, np.int64)
    sums[rows["bucket"]] = rows["n"]
    return sums


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, with one run added to each bucket."""
    n = len(source)
    s, t = float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def global_rank(rows: DataFrame, path: str, order: list, rank: str) -> DataFrame:
    """Number ``rows`` from 1 in ``order`` without bringing them together; they are written to ``path``."""
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = write_table(sorted_, path).withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy("_part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(starts, "_part").withColumn(rank, place).drop("_part", "_before", "_at")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int, longest: int = 2, buckets: int = 10_000,
                      least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) with at least ``least_words`` words, by likeness to ``target`` (text).

    Words are letters, digits and all characters beyond ASCII, with A-Z in lower
    case; runs of 1 to ``longest`` words count, repeats included.

    Returns for each row: doc_id, n_features, weight, score and rank (from 1 for
    the highest score, ties to the smaller doc_id; null if the row isn't drawn).
    Null and empty texts have no features and are never drawn.  Repeated rows are
    rows of their own with equal scores.  A null doc_id counts as an empty one
    and comes first among ties.  An empty target makes frequent words costly.
    Other columns are not read.  ``buckets`` bounds all that is broadcast.
    """
    spark = docs.sparkSession
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc = SpanCrc()
        for batch in batches:
            for part in text_slices(batch):
                words = hashed_words(part["text"], PUNCTUATION)
                features, weight = np.zeros((2, part.num_rows), np.int64)
                for found, text in run_buckets(words, crc, longest, buckets):
                    features += np.bincount(text, minlength=part.num_rows)
                    sums = np.concatenate([[0], np.cumsum(gains.value[found])])
                    weight += np.diff(sums[np.searchsorted(text, np.arange(part.num_rows + 1))])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(words.first)), pa.array(features), pa.array(weight)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    base = run_dir(spark, "importance_sample")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    weighed = write_table(docs.select(F.col("doc_id").cast("long"), "text")
                          .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
                          .withColumn("score", F.col("weight") + noise), f"{base}/weighed")
    able = weighed.filter(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = global_rank(able, f"{base}/ranked", [F.col("score").desc(), F.col("doc_id").asc()], "rank")
    rest = weighed.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
