"""Near duplicates: all pairs of texts whose sets of word runs are alike.

MinHash signatures are cut into bands, and texts that agree in a band are
compared on their full sets.  Texts with equal sets are compared once, as a
class.  Pairs are compared and counted where they meet and never listed: a
group of n texts gives n rows, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.llm.words import hashed_words, mix, text_slices, word_ngrams
from evidentia.sources.tables import run_dir, write_table

#: A bucket with more texts is compared in squares of this side.
SIDE = 512


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Number of bands and rows: the most rows with which a pair at ``similarity`` still meets with probability ``recall``."""
    meets = lambda rows: 1 - (1 - similarity**rows) ** (hashes // rows)
    rows = max(r for r in range(1, hashes + 1) if r == 1 or meets(r) >= recall)
    return hashes // rows, rows


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of n words; see ``word_ngrams`` for short texts."""
    grams, first = word_ngrams(hashed_words(texts), n)
    return [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def set_key(grams: np.ndarray) -> int | None:
    """A hash of a whole set; None for an empty one."""
    return int(mix(grams).sum(dtype=np.uint64).view(np.int64)) if len(grams) else None


def band_hashes(sets: list[np.ndarray], bands: int, rows: int, seed: int = 11) -> np.ndarray:
    """One row for each set, which must not be empty, and one column for each band."""
    grams = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    random = np.random.default_rng(seed).integers(0, 2**64, (bands, rows, 2), np.uint64)
    out = np.zeros((len(sets), bands), np.uint64)
    for band in range(bands):
        for factor, shift in random[band]:
            out[:, band] = mix(out[:, band] + np.minimum.reduceat(grams * (factor | np.uint64(1)) + shift, first))
    return out


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of hashes that each two sets share."""
    if len(sets) == 2:
        both = np.concatenate(sets)
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, place = owner[times[place] > 1], place[times[place] > 1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], np.unique(place[order], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, place[-1] + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, (low, low + columns))
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[a:b], place[a:b] - low] = 1
        out += held @ held.T
    return out


def compare_square(square: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compare the classes of one square of a bucket; a pair that met in an earlier band is left to that one."""
    sets = [np.frombuffer(g, np.uint64) for g in square["grams"]]
    sizes = np.array([len(s) for s in sets])
    shared = overlaps(sets)
    alike = np.triu(shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6, 1)
    low, high, side = square["low"].iloc[0], square["high"].iloc[0], square["side"].to_numpy()
    if low != high:
        alike = alike & (side[:, None] != side)
    a, b = np.nonzero(alike)
    bands = np.stack([np.frombuffer(x, np.uint64) for x in square["signature"]])[:, : square["band"].iloc[0]]
    new = np.array([not (bands[i] == bands[j]).any() for i, j in zip(a, b, strict=True)], bool)
    a, b = a[new], b[new]
    ids, copies = square["set"].to_numpy(), square["copies"].to_numpy()
    root = ids.copy()
    while len(a):  # smallest class that links reach inside the square
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if (before == root).all():
            break
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    out = pd.DataFrame({"set": ids, "root": root, "links": links.astype(np.int64)})
    return out[links > 0]


def connect(links: DataFrame, base: str) -> DataFrame:
    """Smallest class that each class reaches over ``links`` (set, root).

    Every round takes the smallest label among neighbours, then the label of
    that label, and writes the result, so that a lost executor costs one round.
    """
    edges = write_table(links.select("set", "root").union(links.select("root", "set")).distinct(), f"{base}/edges")
    labels = write_table(edges.groupBy("set").agg(F.least("set", F.min("root")).alias("label")), f"{base}/labels-0")
    turn, changed = 0, True
    while changed:
        turn += 1
        near = (edges.join(labels.select(F.col("set").alias("root"), "label"), "root")
                .groupBy("set").agg(F.min("label").alias("label")))
        further = labels.select(F.col("set").alias("label"), F.col("label").alias("further"))
        after = near.join(further, "label").join(labels.withColumnRenamed("label", "before"), "set").select(
            "set", F.least("label", "further", "before").alias("label"), "before")
        after = write_table(after, f"{base}/labels-{turn}")
        changed = not after.filter("label < before").isEmpty()
        labels = after.drop("before")
    return labels


def near_duplicates(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.99, hashes: int = 128) -> DataFrame:
    """Link all rows of ``docs`` (doc_id, text) whose sets of n-word runs have a Jaccard similarity of ``similarity`` or more.

    Words stand between white space, and case doesn't count.  Returns for each
    row: doc_id, class_id (smallest doc_id that links lead to), n_links (other
    documents at or above the similarity) and copies (documents with the same
    set, itself included).

    A pair at exactly ``similarity`` is found with probability ``recall``, more
    similar ones more surely, equal ones always.  A text with fewer than n
    words has one run, all of it.  Null texts and texts without words have no
    links.  Repeated rows are copies of each other.  A null doc_id is no class_id
    unless all documents of the class have one.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "near_duplicates")
    bands, rows = choose_bands(similarity, recall, hashes)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = gram_sets(part["text"], n)
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys, signatures = [set_key(s) for s in sets], [None] * len(sets)
                if filled:
                    signed = band_hashes([sets[i] for i in filled], bands, rows)
                    for i, row in zip(filled, signed, strict=True):
                        signatures[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(keys, pa.int64()), pa.array(signatures, pa.binary())], ["doc_id", "set", "signature"])

    signed = write_table(docs.mapInArrow(sign, "doc_id long, set long, signature binary"), f"{base}/signed")
    classes = write_table(signed.filter("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min("signature").alias("signature")), f"{base}/classes")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.int64)
            band = np.tile(np.arange(bands, dtype=np.int32), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["set"].to_numpy(), bands)), pa.array(band), pa.array(keys)], ["set", "band", "key"])

    members = write_table(classes.select("set", "signature").mapInArrow(spread, "set long, band int, key long"), f"{base}/members")
    buckets = members.groupBy("band", "key").agg(F.count("*").alias("n")).filter("n > 1")
    met = write_table(members.join(buckets, ["band", "key"]), f"{base}/met")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = gram_sets(part["text"], n)
                yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set", "grams"])

    wanted = classes.join(met.select("set").distinct(), "set", "left_semi")
    named = docs.join(wanted.select("doc_id"), "doc_id", "left_semi")
    sets = named.unionByName(docs.filter("doc_id is null")).mapInArrow(describe, "set long, grams binary").dropDuplicates(["set"])
    described = write_table(wanted.drop("doc_id").join(sets, "set"), f"{base}/described")
    sides = F.ceil(F.col("n") / SIDE).cast("int")
    squares = (met.withColumn("side", F.pmod(F.xxhash64("set"), sides).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1)))
               .select("set", "band", "key", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))
    tasks = int((met.agg(F.sum(sides)).first()[0] or 0) // 1000) + 1
    full = squares.join(described, "set").withColumn("task", F.pmod(F.xxhash64("band", "key", "low", "high"), F.lit(tasks)))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = [compare_square(square, similarity) for _, square in part.groupby(["band", "key", "low", "high"], sort=False) if len(square) > 1]
        return pd.concat(found) if found else pd.DataFrame({"set": [], "root": [], "links": []}).astype("int64")

    linked = write_table(full.groupBy("task").applyInPandas(compare, "set long, root long, links long"), f"{base}/linked")
    labels = connect(linked.filter("set <> root"), base)
    links = linked.groupBy("set").agg(F.sum("links").alias("links"))
    groups = write_table(classes.drop("signature").join(labels, "set", "left").join(links, "set", "left").select(
        "set", "doc_id", "copies", F.coalesce("label", "set").alias("label"), F.coalesce("links", F.lit(0)).alias("links")), f"{base}/groups")
    named = groups.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return signed.drop("signature").join(groups.drop("doc_id").join(named, "label"), "set", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("copies", F.lit(1)).alias("copies"))
