"""Probability of texts under a subword lattice.

A word can be cut into pieces of an existing vocabulary in many ways.  Its
weight is the sum over all of them, found by a forward recursion over the word's
bytes.  Piece weights start from the vocabulary's own scores and are fitted to
the distinct words of the training documents by expectation maximisation.  A
word that training documents have is also a piece of its own, weighed by its
count; the share of all pieces grows with the number of distinct words.

The recursion runs once for each distinct word of the corpus.  Documents look
up frequent words in a table of bounded size and join the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evidentia.llm.words import MULTIPLIER, distinct, hashed_words, mix, powers, text_slices, word_strings
from evidentia.sources.tables import run_dir, write_table

#: A word with at least this share of all words is looked up, not joined; there are at most 1 / FREQUENT of them.
FREQUENT = 2.0**-21


class Pieces(NamedTuple):
    """A vocabulary of byte strings, sorted by hash; the last weight is that of a text's end."""

    hashes: np.ndarray
    log_weights: np.ndarray
    longest: int


def load_pieces(model_file: str) -> Pieces:
    """Pieces of a SentencePiece model, with a space for its word mark.

    Scores of merge-based models are ranks; rank r gets a weight of 1 / (1 + r).
    Every single byte is a piece, so any text has a probability.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    weights = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or b" " in piece[1:]):
            score = model.get_score(i)
            weights[piece.lower()] = max(weights.get(piece.lower(), 0), 1 / (1 - score))
    words = list(weights)
    hashes = mix(np.array([raw_hash(w) for w in words], np.uint64))
    order = np.argsort(hashes)
    values = np.array([weights[w] for w in words])[order]
    end = values.sum() / 1000
    return Pieces(hashes[order], np.log(np.append(values, end) / (values.sum() + end)), max(map(len, words)))


def raw_hash(word: bytes) -> int:
    out = 0
    for b in word:
        out = (out * MULTIPLIER + b + 1) % 2**64
    return out


def word_groups(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of like length: their places, lengths, and hashes of all their beginnings; a space comes before each word."""
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8)
    lengths = np.diff(bounds) + 1
    width = np.maximum(3, np.ceil(np.log2(lengths)).astype(int))
    for w in np.unique(width):
        which = np.flatnonzero(width == w)
        own = lengths[which]
        place = bounds[which][:, None] + np.arange(-1, own.max() - 1)
        letters = np.where(np.arange(own.max()) < own[:, None], data[np.clip(place, 0, len(data) - 1)], 0).astype(np.uint64)
        letters[:, 0] = ord(" ")
        begun = np.zeros((len(which), own.max() + 1), np.uint64)
        for j in range(own.max()):
            begun[:, j + 1] = begun[:, j] * np.uint64(MULTIPLIER) + letters[:, j] + np.uint64(1)
        yield which, own, begun


class Lattice:
    """Forward and backward recursions over many words at once."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.shift = np.uint64(42)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[pieces.hashes >> self.shift] = True
        self.powers = powers(pieces.longest + 1)

    def ending(self, begun: np.ndarray, j: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that end after byte j, by where they start, and their log weights; -1 and -inf where there is none."""
        low = max(0, j - self.pieces.longest)
        found = mix(begun[:, j, None] - begun[:, low:j] * self.powers[j - low : 0 : -1])
        piece = np.full(found.shape, -1, np.int32)
        rows, columns = np.nonzero(self.maybe[found >> self.shift])
        at = np.minimum(np.searchsorted(self.pieces.hashes, found[rows, columns]), len(self.pieces.hashes) - 1)
        right = self.pieces.hashes[at] == found[rows, columns]
        piece[rows[right], columns[right]] = at[right]
        return piece, np.where(piece >= 0, self.pieces.log_weights[piece], -np.inf)

    def forward(self, begun: np.ndarray) -> tuple[np.ndarray, list]:
        """Log weight of every beginning of each word, summed over all ways to cut it."""
        total, steps = np.zeros(begun.shape), []
        for j in range(1, begun.shape[1]):
            piece, weight = self.ending(begun, j)
            steps.append((piece, weight))
            way = total[:, j - piece.shape[1] : j] + weight
            top = way.max(axis=1)
            top[np.isneginf(top)] = 0  # past the end of a shorter word
            with np.errstate(divide="ignore"):
                total[:, j] = top + np.log(np.exp(way - top[:, None]).sum(axis=1))
        return total, steps

    def log_probability(self, words: pa.Array) -> np.ndarray:
        out = np.zeros(len(words))
        for which, lengths, begun in word_groups(words):
            out[which] = self.forward(begun)[0][np.arange(len(which)), lengths]
        return out

    def expected_counts(self, words: pa.Array) -> np.ndarray:
        """How often each piece is used, over all ways to cut the words and weighed by their probability."""
        out = np.zeros(len(self.pieces.hashes))
        for which, lengths, begun in word_groups(words):
            total, steps = self.forward(begun)
            rest = np.full(total.shape, -np.inf)
            rest[np.arange(len(which)), lengths] = -total[np.arange(len(which)), lengths]
            for j in range(len(steps), 0, -1):
                piece, weight = steps[j - 1]
                way = weight + rest[:, j, None]
                start = slice(j - piece.shape[1], j)
                used = piece >= 0
                out += np.bincount(piece[used], np.exp(total[:, start][used] + way[used]), len(out))
                rest[:, start] = np.logaddexp(rest[:, start], way)
        return out


def large_batches(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def count_words(docs: DataFrame) -> DataFrame:
    """Distinct lower-cased words of ``docs`` (text, held_out) with their counts: n in all, c outside held-out texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, most=4 << 20):
                words = hashed_words(part["text"])
                hashes, first, codes = distinct(words.hashes)
                learned = np.repeat(~part["held_out"].to_numpy(zero_copy_only=False), np.diff(words.first))
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.view(np.int64)), word_strings(words, first).cast(pa.binary()), pa.array(np.bincount(codes, minlength=len(hashes))),
                    pa.array(np.bincount(codes[learned], minlength=len(hashes)))], ["hash", "word", "n", "c"])

    return (docs.select("text", "held_out").mapInArrow(tally, "hash long, word binary, n long, c long")
            .groupBy("hash", "word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = 1) -> Pieces:
    """Fit piece weights to the distinct words of training texts in ``words`` (word, c)."""
    shared = words.sparkSession.sparkContext.broadcast
    learned = words.filter("c > 0").select("word")
    for _ in range(rounds):
        now = shared(tuple(pieces))

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(Pieces(*now.value)), 0
            for batch in large_batches(batches):
                total = total + lattice.expected_counts(batch["word"].cast(pa.large_binary()))
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["piece", "used"])

        used = learned.mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).toPandas()
        counts = np.append(np.bincount(used["piece"].astype(int), used["used"], len(pieces.hashes)), 1) + 0.01
        pieces = pieces._replace(log_weights=np.log(counts / counts.sum()))
    return pieces


def score_texts(docs: DataFrame, held_out: Column, pieces: Pieces, frequent: float = FREQUENT) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from those that are not held out.

    Words are what stands between ASCII white space, with A-Z in lower case; an
    end follows each text and counts as a word.  Returns doc_id, held_out,
    n_tokens, n_known (words that training texts have), train_tokens,
    base_score (log10 probability under smoothed word counts) and score (log10
    probability under the lattice).  A null or empty text has only its end.
    Repeated rows are texts of their own.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "score_texts")
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = write_table(count_words(marked), f"{base}/words")
    ends = marked.filter("not held_out").count()
    every, learned, known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    learned, known = learned + ends, known + (ends > 0)
    pieces = fit_pieces(words, pieces)
    shared = spark.sparkContext.broadcast(tuple(pieces))

    def lattice_score(c: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return (np.logaddexp(np.log(c), np.log(max(known, 1)) + log_weight) - np.log(learned + max(known, 1))) / np.log(10)

    base_score = lambda c: np.log10((c + 0.1) / (learned + 0.1 * (known + 1)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(Pieces(*shared.value))
        for batch in large_batches(batches):
            c = batch["c"].to_numpy()
            score = lattice_score(c, lattice.log_probability(batch["word"].cast(pa.large_binary())))
            yield pa.RecordBatch.from_arrays([batch["hash"], batch["n"], *map(pa.array, ((c > 0).astype(int), base_score(c), score))],
                                             ["hash", "n", "known", "base", "score"])

    weighed = write_table(words.mapInArrow(weigh, "hash long, n long, known long, base double, score double"), f"{base}/weighed")
    table = weighed.filter(F.col("n") >= frequent * every).drop("n").toPandas().sort_values("hash", ignore_index=True)
    looked_up = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in table))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what its frequent words add up to, and one for each of its other words."""
        hashes, *values = looked_up.value
        rows = count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in text_slices(batch, most=4 << 20):
                found = hashed_words(part["text"])
                own = np.fromiter(rows, np.int64, part.num_rows)
                text = np.repeat(np.arange(part.num_rows), np.diff(found.first))
                keys, _, codes = distinct(found.hashes.view(np.int64))
                at = np.minimum(np.searchsorted(hashes, keys), max(len(hashes) - 1, 0))
                there = hashes[at] == keys if len(hashes) else np.zeros(len(keys), bool)
                at, there = at[codes], there[codes]
                sums = [np.bincount(text[there], v[at[there]], part.num_rows) for v in values]
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "row": own, "doc_id": part["doc_id"].to_pandas(), "held_out": part["held_out"].to_pandas(), "hash": pd.array([None] * len(own), "Int64"),
                    "n_tokens": np.diff(found.first) + 1, "known": sums[0].astype(int), "base": sums[1], "score": sums[2]}), schema, preserve_index=False)
                rest = np.flatnonzero(~there)
                nulls = [pa.nulls(len(rest), f.type) for f in schema]
                yield pa.RecordBatch.from_arrays([pa.array(own[text[rest]]), *nulls[1:3], pa.array(keys[codes[rest]]), *nulls[4:]], schema=schema)

    schema = pa.schema({"row": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "hash": pa.int64(), "n_tokens": pa.int64(),
                        "known": pa.int64(), "base": pa.float64(), "score": pa.float64()})
    kinds = "row long, doc_id long, held_out boolean, hash long, n_tokens long, known long, base double, score double"
    parts = write_table(marked.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(add, kinds), f"{base}/parts")
    rest = (parts.filter("hash is not null").select("row", "hash").join(weighed.drop("n"), "hash")
            .groupBy("row").agg(*(F.sum(c).alias(f"rest_{c}") for c in ("known", "base", "score"))))
    end = {"known": int(ends > 0), "base": float(base_score(ends)), "score": float(lattice_score(ends, pieces.log_weights[-1]))}
    total = {c: F.col(c) + F.coalesce(f"rest_{c}", F.lit(0)) + F.lit(v) for c, v in end.items()}
    return parts.filter("hash is null").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", total["known"].cast("long").alias("n_known"), F.lit(learned).cast("long").alias("train_tokens"),
        total["base"].alias("base_score"), total["score"].alias("score"))
