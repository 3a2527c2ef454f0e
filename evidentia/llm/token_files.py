"""Token ids in files of fixed-width packed numbers.

Documents are encoded in ascending order of doc_id.  Each Parquet row is a
block: whole documents of together about ``BLOCK_TOKENS`` ids, every id stored
in as many bits as the vocabulary needs.  A block also says which documents it
holds and where its first id stands among those of its shard, so any document
or span of ids can be read without unpacking what comes before.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import repeat
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evidentia.llm.words import distinct, hashed_words, text_slices, word_strings
from evidentia.sources.tables import write_table

BLOCK_TOKENS = 1 << 18
BLOCKS = "shard int, block int, first_token long, bits int, doc_ids array<long>, counts array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits; 64 ids fill ``bits`` 64-bit numbers."""
    groups = -(-len(ids) // 64)
    column = np.zeros((groups, 64), np.uint64)
    column.ravel()[: len(ids)] = ids
    out = np.zeros((groups, bits), "<u8")
    for j in range(64):
        at, shift = divmod(j * bits, 64)
        out[:, at] |= column[:, j] << np.uint64(shift)
        if shift + bits > 64:
            out[:, at + 1] |= column[:, j] >> np.uint64(64 - shift)
    return out.tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the given place on; reads only the groups that hold them."""
    skipped = start // 64
    stored = np.frombuffer(packed, "<u8").reshape(-1, bits)[skipped : -(-(start + count) // 64)]
    out = np.empty((len(stored), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for j in range(64):
        at, shift = divmod(j * bits, 64)
        column = stored[:, at] >> np.uint64(shift)
        if shift + bits > 64:
            column = column | stored[:, at + 1] << np.uint64(64 - shift)
        out[:, j] = column & mask
    return out.ravel()[start - skipped * 64 :][:count]


class WordEncoder:
    """Encodes each distinct word once.

    For tokenizers that ignore case and white space and cut words at
    punctuation, so that a word's ids don't depend on its neighbours.
    """

    def __init__(self, tokenizer: Tokenizer, most_words: int = 500_000):
        self.tokenizer, self.most_words = tokenizer, most_words
        self.specials = sorted({t.content[:2] for t in tokenizer.get_added_tokens_decoder().values()})
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        """Runs of letters, alone or before a full stop or comma, go to the model as they are."""
        tokenize = self.tokenizer.model.tokenize
        letters = pc.match_substring_regex(words, r"^[a-z]+$").to_numpy(zero_copy_only=False)
        stopped = pc.match_substring_regex(words, r"^[a-z]+[.,]$").to_numpy(zero_copy_only=False)
        stop = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ".,"}
        of = lambda which: words.filter(pa.array(which)).to_pylist()
        for which, ids in (
            (letters, ([t.id for t in tokenize(w)] for w in of(letters))),
            (stopped, ([t.id for t in tokenize(w[:-1])] + stop[w[-1]] for w in of(stopped))),
            (rest := ~(letters | stopped), (e.ids for e in self.tokenizer.encode_batch_fast(of(rest), add_special_tokens=False))),
        ):
            lengths: list[int] = []
            flat = (i for own in ids if lengths.append(len(own)) is None for i in own)
            self.ids = np.concatenate([self.ids, np.fromiter(flat, np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int64)])
            self.place.update(zip(hashes[which].tolist(), range(len(self.place), len(self.place) + len(lengths)), strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        if len(self.place) > self.most_words:
            self.forget()
        words = hashed_words(texts)
        keys, first, codes = distinct(words.hashes)
        known = np.fromiter(map(self.place.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(known < 0)
        self.learn(keys[new], word_strings(words, first[new]).cast(pa.large_string()))
        known[new] = np.fromiter(map(self.place.get, keys[new].tolist()), np.int64, len(new))
        at = known[codes]
        counts = np.diff(self.ends)[at]
        done = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(self.ends[at] - done[:-1], counts)]
        out = np.split(ids, done[words.first[1:-1]])
        for mark in self.specials:  # texts that may name special tokens
            for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, mark), False)):
                out[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return out


def worker_encoder(saved: str) -> WordEncoder:
    """The encoder that all tasks of a Python worker share.

    Functions reach a worker as copies that live for one task, so the encoder
    is kept in a module of the worker's own.
    """
    kept = sys.modules.setdefault("evidentia_worker", ModuleType("evidentia_worker")).__dict__
    if kept.get("tokenizer_json") != saved:
        kept["encoder"], kept["tokenizer_json"] = WordEncoder(Tokenizer.from_str(saved)), saved
    return kept["encoder"]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending order of doc_id and write the blocks to ``path``.

    ``tokenizer_file`` is read by the driver only.  ``end_id`` follows every
    document; a null or empty text has no other id.  Repeated doc_ids stay
    documents of their own, and a null doc_id comes first.  ``by_word`` is
    faster and right for tokenizers as ``WordEncoder`` describes.  Returns the
    written blocks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        saved = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_encoder(saved.value)
        tokenizer = words.tokenizer
        bits = max(tokenizer.get_vocab_size() - 1, end_id).bit_length()
        whole = lambda texts: [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch(
            texts.fill_null("").to_pylist(), add_special_tokens=False)]
        shard, number, first, waiting, size = TaskContext.get().partitionId(), 0, 0, [], 0

        def block() -> pa.RecordBatch:
            ids = [part for _, text in waiting for part in (text, [end_id])]
            values = shard, number, first, bits, [i for i, _ in waiting], [len(text) + 1 for _, text in waiting], pack(np.concatenate(ids), bits)
            types = pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], BLOCKS.replace(",", "").split()[::2])

        for batch in batches:
            for part in text_slices(batch, most=1 << 20):
                for row in zip(part["doc_id"].to_pylist(), (words.encode if by_word else whole)(part["text"]), strict=True):
                    waiting.append(row)
                    size += len(row[1]) + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        number, first, waiting, size = number + 1, first + size, [], 0
        if waiting:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_table(ordered.mapInArrow(encode, BLOCKS), path)


def read_token_files(blocks: DataFrame) -> DataFrame:
    """One row for each document in the blocks: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ids_crc32 is the CRC-32 of the document's ids as little-endian 32-bit numbers.
    """
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"])
                ends = np.cumsum(counts)
                ids = unpack(row["packed"], row["bits"], 0, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["first_token"] + ends - counts), pa.array(counts),
                    pa.array([zlib.crc32(ids[b - n : b]) for b, n in zip(ends, counts, strict=True)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(starts, "shard").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
