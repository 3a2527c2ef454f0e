"""Toxic texts, found by logistic regression on hashed words and word pairs.

Features are words, neighbouring pairs and pairs with one or two words between
them, each hashed to a bucket.  FTRL-proximal training gives every bucket its
own learning rate and leaves most weights at exactly zero, so a model is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.llm.words import MULTIPLIER, PUNCTUATION, hashed_words, mix, text_slices

BUCKET_BITS = 22


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and buckets of the features of each text, each once; only ``wanted`` buckets if given."""
    words = hashed_words(texts, PUNCTUATION)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found = []
    for gap in range(4):
        if gap:
            same = text[gap:] == text[:-gap]
            owner = text[:-gap][same]
            hashes = mix(words.hashes[:-gap][same] * np.uint64(MULTIPLIER) + words.hashes[gap:][same] + np.uint64(min(gap, 2)))
        else:
            owner, hashes = text, words.hashes
        bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        if wanted is not None:
            keep = wanted[bucket]
            owner, bucket = owner[keep], bucket[keep]
        found.append(owner << BUCKET_BITS | bucket)
    both = np.unique(np.concatenate(found))
    return both >> BUCKET_BITS, both & (1 << BUCKET_BITS) - 1


def train_ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int = 4, rate: float = 2.0, beta: float = 1.0,
               l1: float = 8.0, l2: float = 0.1, seed: int = 3) -> tuple[np.ndarray, float]:
    """Weights of all buckets, and the bias."""
    z, n = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / rate + l2))
    bias, order = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)), np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            at = examples[i]
            old, squares = weigh(z[at], n[at]), n[at]
            slope = 1 / (1 + np.exp(-np.clip(bias + old.sum(), -30, 30))) - labels[i]
            z[at] += slope - (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / rate * old
            n[at] = squares + slope * slope
    return weigh(z, n).astype(np.float32), float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, seed: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    A seeded sample of at most ``sample`` labelled documents is used, each with
    its whole text.  Null labels are skipped.  Returns the buckets with a
    weight, the weights and the bias; without labels, nothing is toxic.
    """
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "toxic").limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                text, bucket = text_features(part["text"])
                cuts = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["toxic"], pa.ListArray.from_arrays(cuts, bucket.astype(np.int32))], ["doc_id", "toxic", "buckets"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "toxic"])
        weights, bias = train_ftrl(rows["buckets"].tolist(), rows["toxic"].to_numpy(), seed=seed)
        used = np.flatnonzero(weights)
        return pd.DataFrame({"bucket": [*used, -1], "weight": [*weights[used], bias]})

    # The sample is bounded, so one task can train on it, and the driver sees the weights only.
    model = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("toxic").cast("int"), "text")
             .mapInArrow(describe, "doc_id long, toxic int, buckets array<int>").withColumn("all", F.lit(0))
             .groupBy("all").applyInPandas(fit, "bucket long, weight double").toPandas().sort_values("bucket"))
    if model.empty:
        return np.zeros(0, np.int64), np.zeros(0, np.float32), -30.0
    return model["bucket"].to_numpy()[1:], model["weight"].to_numpy(np.float32)[1:], float(model["weight"].iloc[0])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic) to the columns ``keep`` of ``docs``.

    Scores depend on the column ``text`` alone.  Null and empty texts get the
    score of a text without any known feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    read = "text beside " + " ".join(keep)  # a name that no kept column has

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, weights, bias = shared.value
        wanted, weight = np.zeros(1 << BUCKET_BITS, bool), np.zeros(1 << BUCKET_BITS, np.float32)
        wanted[used], weight[used] = True, weights
        for batch in batches:
            for part in text_slices(batch, read):
                text, bucket = text_features(part[read], wanted)
                total = bias + np.bincount(text, weight[bucket], part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                                 [*keep, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col("text").alias(read)).mapInArrow(score, f"{fields}, score double")
