"""Benchmark items inside training texts.

Test items are held in a BM25 index.  Every passage of every text is a query,
and all items above their threshold are retrieved.  As in block-max WAND, upper
bounds come first: a passage is scored only against blocks of items whose
largest possible score reaches the threshold.  An item counts as leaked if its
question and its answer both overlap with the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.llm.words import PUNCTUATION, distinct, hashed_words, text_slices, word_ngrams

BLOCK_ITEMS = 16
#: Blocks hold more items if their table of bounds would take more bytes than this.
BOUND_BYTES = 64 << 20
GRAM = 5


class Index(NamedTuple):
    """Postings lie term after term; ``at[t]`` to ``at[t + 1]`` are those of term t."""

    terms: np.ndarray  # sorted hashes
    at: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray  # largest impact of each term in each block of items
    block_items: int
    thresholds: np.ndarray  # one for each item
    block_thresholds: np.ndarray
    step: int  # passages have twice as many words, and begin this far apart
    ids: np.ndarray
    questions: list[np.ndarray]  # hashes of word runs
    answers: list[np.ndarray]


def split_question(text: str) -> tuple[str, str]:
    """The last sentence is the answer; a single sentence is all question."""
    parts = re.split(r"(?<=[.?!])\s+", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def runs(text: str) -> tuple[int, np.ndarray]:
    """Hashes of the runs of ``GRAM`` words, or of the whole if it is shorter, and their number of words."""
    words = hashed_words(pa.array([text]), PUNCTUATION)
    n = min(GRAM, len(words.hashes))
    return n, np.unique(word_ngrams(words, n)[0]) if n else np.zeros(0, np.uint64)


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its end, and which pair each belongs to."""
    counts = ends - starts
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts), owner


def build_index(items: pd.DataFrame, frequency: dict[int, int], total: int, mean_length: float, longest: int, share: float,
                k1: float = 1.2, b: float = 0.75) -> Index:
    """Index ``items`` (item_id, text), some or all of ``total`` items.

    ``frequency`` has the number of items with each term; it, ``mean_length`` and
    ``longest`` (in words) are those of all items.  An item's threshold is
    ``share`` of the score that its own text gets.
    """
    words = hashed_words(pa.array(items["text"], pa.string()), PUNCTUATION)
    lengths = np.diff(words.first)
    terms, codes = np.unique(words.hashes, return_inverse=True)
    posting, tf = np.unique(codes * len(items) + np.repeat(np.arange(len(items)), lengths), return_counts=True)
    term, item = np.divmod(posting, len(items))
    df = np.array([frequency[t] for t in terms.tolist()])
    idf = np.log1p((total - df + 0.5) / (df + 0.5))
    impact = idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[item] / max(mean_length, 1)))
    thresholds = np.where(lengths > 0, share * np.bincount(item, impact, len(items)), np.inf)
    block_items = max(BLOCK_ITEMS, -(-len(items) * len(terms) * 4 // BOUND_BYTES))
    bounds = np.zeros((len(terms), -(-len(items) // block_items)), np.float32)
    np.maximum.at(bounds, (term, item // block_items), impact)
    sides = [[runs(side) for side in split_question(text or "")] for text in items["text"]]
    return Index(terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, impact, bounds, block_items, thresholds,
                 np.minimum.reduceat(thresholds, np.arange(0, len(items), block_items)),
                 max(longest, 1), items["item_id"].to_numpy(), [q for q, _ in sides], [a for _, a in sides])


def block_bounds(index: Index, edges: np.ndarray, terms: np.ndarray, at_once: int = 1 << 22) -> np.ndarray:
    """Largest score that each stretch of words can get in each block, and a last row of zeros; stretch i has terms[edges[i]:edges[i + 1]]."""
    out = np.zeros((len(edges), index.bounds.shape[1]), np.float32)
    if not len(terms):
        return out
    filled = np.flatnonzero(np.diff(edges))
    cuts = np.searchsorted(edges[filled], np.arange(0, len(terms), max(at_once // out.shape[1], 1)))
    for a, b in zip(cuts, [*cuts[1:], len(filled)], strict=True):
        if b > a:
            low, high = edges[filled[a]], edges[filled[b - 1] + 1]
            out[filled[a:b]] = np.add.reduceat(index.bounds[terms[low:high]], edges[filled[a:b]] - low)
    return out


def retrieve(index: Index, texts: pa.Array, at_once: int = 1 << 20) -> pd.DataFrame:
    """Items that pass their threshold in a passage of a text: text (its place), item, score, question_overlap, answer_overlap.

    About ``at_once`` postings and scores are held at a time.
    """
    words = hashed_words(texts, PUNCTUATION)
    counts, n_terms, n_items = np.diff(words.first), len(index.terms), len(index.ids)
    keys, _, codes = distinct(words.hashes)
    term = np.minimum(np.searchsorted(index.terms, keys), n_terms - 1)
    term = np.where(index.terms[term] == keys, term, -1)[codes]

    # A text falls into stretches of ``step`` words; two neighbours make a passage.
    stretches = np.maximum(-(-counts // index.step), 1)
    first = np.cumsum(stretches) - stretches
    stretch = np.repeat(first, counts) + (np.arange(len(term)) - np.repeat(words.first[:-1], counts)) // index.step
    known = term >= 0
    held, terms = np.divmod(np.unique(stretch[known] * n_terms + term[known]), n_terms)
    edges = np.searchsorted(held, np.arange(stretches.sum() + 1))
    bounds = block_bounds(index, edges, terms)
    passages = np.maximum(stretches - 1, 1)
    text = np.repeat(np.arange(len(counts)), passages)
    begin = np.arange(passages.sum()) + np.repeat(first - (np.cumsum(passages) - passages), passages)
    end = begin + (stretches[text] > 1)
    open_ = bounds[begin] + bounds[np.where(end > begin, end, -1)]
    open_ = open_ >= index.block_thresholds * (1 - 1e-5)  # bounds are rounded

    near = np.flatnonzero(open_.any(axis=1))
    at, passage = expand(edges[begin[near]], edges[end[near] + 1])
    passage, of = np.divmod(np.unique(passage * n_terms + terms[at]), n_terms)
    edge = np.searchsorted(passage, np.arange(len(near) + 1))
    postings = np.concatenate([[0], np.cumsum(index.at[of + 1] - index.at[of])])[edge]
    # Frequent words have long postings, so only some passages are scored at once.
    part = (postings[1:] + n_items * np.arange(1, len(near) + 1)) // at_once
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    hits = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        a, b = edge[low], edge[high]
        at, owner = expand(index.at[of[a:b]], index.at[of[a:b] + 1])
        row, item = passage[a:b][owner] - low, index.items[at]
        chosen = open_[near[low + row], item // index.block_items]
        cell = row[chosen] * n_items + item[chosen]
        score = np.bincount(cell, index.impacts[at[chosen]], (high - low) * n_items).reshape(high - low, n_items)
        p, i = np.nonzero(score >= index.thresholds)
        hits += zip(near[low + p], i, score[p, i], strict=True)
    found = []
    for p, i, s in hits:
        start = words.first[text[p]] + (begin[p] - first[text[p]]) * index.step
        own = words.hashes[start : min(start + 2 * index.step, words.first[text[p] + 1])]
        overlap = [np.isin(grams, word_ngrams(words._replace(hashes=own, first=np.array([0, len(own)])), n)[0]).mean() if n else 1.0
                   for n, grams in (index.questions[i], index.answers[i])]
        found.append((text[p], i, s, *overlap))
    return pd.DataFrame(found, columns=["text", "item", "score", "question_overlap", "answer_overlap"])


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.5, question: float = 0.8, answer: float = 0.5,
               items_at_once: int = 20_000) -> DataFrame:
    """Find the ``items`` (item_id, text) that texts of ``docs`` (doc_id, text) contain.

    ``share`` is the part of an item's own BM25 score that a passage needs,
    ``question`` and ``answer`` the parts of their five-word runs.  Returns
    doc_id, item_id, score, question_overlap and answer_overlap, once for each
    pair, from the best passage.  Null and empty texts and items match nothing.
    More than ``items_at_once`` items are searched for in several rounds.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hashed_words(batch["text"], PUNCTUATION)
            item = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            frame = pd.DataFrame({"part": batch["part"].to_numpy()[item], "item": item, "term": words.hashes.view(np.int64)}).drop_duplicates()
            yield pa.RecordBatch.from_pandas(frame[["part", "term"]], preserve_index=False)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(hashed_words(batch["text"], PUNCTUATION).first))], ["n"])

    total, mean_length, longest = items.select("text").mapInArrow(lengths, "n long").agg(F.count("*"), F.avg("n"), F.max("n")).first()
    parts = max(-(-total // items_at_once), 1)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int"))
    held = items.mapInArrow(terms, "part int, term long")
    df = held.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    result = spark.createDataFrame([], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    for part in range(parts):
        texts = items.filter(F.col("part") == part).drop("part").toPandas().sort_values(["item_id", "text"], ignore_index=True)
        frequency = df.filter(F.array_contains("parts", part)).select("term", "n").toPandas()
        if frequency.empty:
            continue
        known = dict(zip(frequency["term"].to_numpy().view(np.uint64).tolist(), frequency["n"].tolist(), strict=True))
        saved = spark.sparkContext.broadcast(tuple(build_index(texts, known, total, mean_length, longest, share)))

        def search(batches: Iterator[pa.RecordBatch], saved=saved) -> Iterator[pa.RecordBatch]:
            index = Index(*saved.value)
            for batch in batches:
                for part in text_slices(batch):
                    found = retrieve(index, part["text"])
                    found = found[(found["question_overlap"] >= question) & (found["answer_overlap"] >= answer)]
                    found = found.assign(doc_id=part["doc_id"].to_numpy(zero_copy_only=False)[found["text"].astype(int)],
                                         item_id=index.ids[found["item"].astype(int)])
                    found = found.sort_values("score", ascending=False).drop_duplicates(["text", "item_id"])
                    yield pa.RecordBatch.from_pandas(found[["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]], leaks, False)

        leaks = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), *((c, pa.float64()) for c in ("score", "question_overlap", "answer_overlap"))])
        rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, result.schema)
        result = rows if part == 0 else result.unionByName(rows)
    return result
