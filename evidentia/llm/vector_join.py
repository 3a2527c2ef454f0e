"""Near duplicates among embeddings, found with a product-quantised index.

Vectors lie in inverted lists around coarse centres and are coded by what is left
after the centre is taken away.  Each vector visits its own list and a few near
ones.  There, distances looked up from codes rule out most members, and the exact
cosine decides on the rest.  Pairs are counted where they meet and never listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia.llm.ngram_join import connect
from evidentia.sources.tables import run_dir, write_table

#: A list with more visitors is compared in squares of this side.
SIDE = 1024


class Codebook(NamedTuple):
    centres: np.ndarray  # one for each inverted list
    parts: list[np.ndarray]  # for each span of dimensions, the entries that code residuals
    probes: int  # lists that a vector visits, its own included


def unit_rows(vectors: list[bytes], dtype: str, size: int) -> np.ndarray:
    """Vectors of length 1 in double precision, with zeros up to ``size`` dimensions."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        row = np.frombuffer(v, dtype)
        out[i, : len(row)] = row
    out /= np.abs(out).max(axis=1, initial=1e-300, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of up to ``k`` clusters; the first points are the first centres."""
    centres = points[:k].copy()
    for _ in range(rounds):
        own = distances(points, centres).argmin(1)
        order, counts = np.argsort(own, kind="stable"), np.bincount(own, minlength=len(centres))
        filled = counts > 0
        sums = np.add.reduceat(points[order], (np.cumsum(counts) - counts)[filled])
        centres[filled] = sums / counts[filled, None]
    return centres


def spread_centres(centres: np.ndarray, apart: float) -> np.ndarray:
    """Centres that are at least ``apart`` from each other, so that a tight cluster of vectors shares one list."""
    near, kept = distances(centres, centres) < apart**2, []
    for i in range(len(centres)):
        if not near[i][kept].any():
            kept.append(i)
    return centres[kept]


def learn_codebook(sample: np.ndarray, lists: int, cosine: float, recall: float, spans: int = 8, entries: int = 64, seed: int = 5) -> Codebook:
    """Fit centres and codes to ``sample``, and choose how many lists a vector visits.

    Copies of the sample are turned in random directions until they are just
    ``cosine`` alike.  The vectors visit as many lists as are needed for a share
    of ``recall`` of these pairs to meet.
    """
    centres = spread_centres(k_means(sample, lists), (2 - 2 * cosine) ** 0.5)
    rest = sample - centres[distances(sample, centres).argmin(1)]
    parts = [k_means(part, min(entries, len(part))) for part in np.array_split(rest, min(spans, sample.shape[1]), axis=1)]
    some = sample[:4000]
    turned = np.random.default_rng(seed).normal(size=some.shape)
    turned -= (turned * some).sum(1, keepdims=True) * some
    turned = cosine * some + (1 - cosine**2) ** 0.5 * turned / np.maximum(np.linalg.norm(turned, axis=1, keepdims=True), 1e-300)
    here, there = distances(some, centres), distances(turned, centres)
    rank = lambda own, other: (own < np.take_along_axis(own, other.argmin(1)[:, None], 1)).sum(1)  # lists nearer than the other's own
    apart = np.sort(np.minimum(rank(here, there), rank(there, here)))
    return Codebook(centres, parts, int(apart[int(np.ceil(recall * len(apart))) - 1]) + 1)


def encode(book: Codebook, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point the lists that it visits, its own first; its codes there; and how far these are from it."""
    away = distances(points, book.centres)
    lists = np.argsort(away, axis=1, kind="stable")[:, : book.probes].astype(np.int32)
    rest = points - book.centres[lists[:, 0]]
    codes, wrong, at = np.empty((len(points), len(book.parts)), np.uint8), np.zeros(len(points)), 0
    for m, entries in enumerate(book.parts):
        off = distances(rest[:, at : at + entries.shape[1]], entries)
        codes[:, m] = off.argmin(1)
        wrong += off.min(1)
        at += entries.shape[1]
    return lists, codes, np.sqrt(wrong)


def code_distances(book: Codebook, points: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
    """Distance of each point to each coded member of list ``at``, summed from one table for each span."""
    rest, total, low = points - book.centres[at], np.zeros((len(points), len(codes))), 0
    for m, entries in enumerate(book.parts):
        total += distances(rest[:, low : low + entries.shape[1]], entries)[:, codes[:, m]]
        low += entries.shape[1]
    return np.sqrt(total)


def linked_rows(ids: np.ndarray, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Rows that the links between places ``a`` and ``b`` touch: how many vectors each is linked to, and the smallest id it reaches."""
    root = ids.copy()
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if (before == root).all():
            break
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    return pd.DataFrame({"set": ids, "root": root, "links": links.astype(np.int64)})[links > 0]


def compare_square(square: pd.DataFrame, book: Codebook, cosine: float, dtype: str, at_once: int = 1 << 16) -> pd.DataFrame:
    """Link the members of a list with all its visitors; a pair that also meets in a list before this one is left to that."""
    points = unit_rows(square["vector"].tolist(), dtype, book.centres.shape[1])
    visits = np.stack([np.frombuffer(x, np.int32) for x in square["lists"]])
    at, side = int(square["list"].iloc[0]), square["side"].to_numpy()
    own = visits[:, 0]
    members = np.flatnonzero(own == at)
    codes = np.stack([np.frombuffer(x, np.uint8) for x in square["codes"]])[members]
    reach = (2 - 2 * cosine) ** 0.5 + square["wrong"].to_numpy()[members] + 1e-6
    near = code_distances(book, points, at, codes) <= reach
    visitor, member = np.nonzero(near)
    member = members[member]
    ids = square["set"].to_numpy()
    fits = (own[visitor] != at) | (ids[visitor] < ids[member])
    if square["low"].iloc[0] != square["high"].iloc[0]:
        fits &= side[visitor] != side[member]
    visitor, member = visitor[fits], member[fits]
    alike = np.zeros(len(visitor), bool)
    for low in range(0, len(visitor), at_once):
        pair = slice(low, low + at_once)
        alike[pair] = np.einsum("ij,ij->i", points[visitor[pair]], points[member[pair]]) >= cosine
    visitor, member = visitor[alike], member[alike]
    earlier = (own[visitor] < at) & (visits[member] == own[visitor][:, None]).any(1)
    return linked_rows(ids, square["copies"].to_numpy(), visitor[~earlier], member[~earlier])


def near_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.99, sample_rows: int = 20_000, most_lists: int = 4096) -> DataFrame:
    """Link all rows of ``vectors`` (vec_id, label, embedding) that have equal labels and a cosine of ``cosine`` or more.

    Returns for each row: vec_id, n_links (other rows linked with it),
    component_id (smallest vec_id that links lead to) and kept (whether that is
    its own).

    The index is fitted on ``sample_rows`` vectors and holds all.  A pair at
    exactly ``cosine`` meets with a probability of about ``recall``, more similar
    ones more surely, copies always; no pair below ``cosine`` is linked.  Null
    labels, and vectors that are null, empty, all zeros or hold a null or
    non-finite component, have no links.  Only vectors of equal length are
    compared.  Repeated rows are copies of each other; a null vec_id counts as
    the largest.  Other columns are not read.
    """
    spark = vectors.sparkSession
    base = run_dir(spark, "near_vectors")
    dtype = "<f4" if vectors.schema["embedding"].dataType.elementType == T.FloatType() else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            values = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])
            good = (count(~np.isfinite(values)) == 0) & (count(values != 0) > 0) & batch["label"].is_valid().to_numpy(zero_copy_only=False)
            packed = [values[a:b].tobytes() if ok else None for a, b, ok in zip(ends[:-1], ends[1:], good, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(packed, pa.binary())], ["vec_id", "label", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(pack, "vec_id long, label string, vector binary")
    rows = write_table(rows.withColumn("key", F.md5("vector")), f"{base}/rows")
    classes = write_table(rows.filter("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                          .withColumn("set", F.monotonically_increasing_id()).withColumn("key", F.md5("vector")), f"{base}/classes")
    number, longest = classes.agg(F.count("*"), F.max(F.length("vector"))).first()
    if not number:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = longest // np.dtype(dtype).itemsize
    sample = classes.select("vector").orderBy(F.xxhash64(F.lit(1), "vector"), "vector").limit(sample_rows).toPandas()
    lists = int(min(max(number**0.5, 1), most_lists, -(-len(sample) // 8)))
    saved = spark.sparkContext.broadcast(tuple(learn_codebook(unit_rows(sample["vector"].tolist(), dtype, size), lists, cosine, recall)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(*saved.value)
        for batch in batches:
            for low in range(0, batch.num_rows, SIDE):
                part = batch.slice(low, SIDE)
                visits, codes, wrong = encode(book, unit_rows(part["vector"].to_pylist(), dtype, size))
                packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (visits, codes)]
                yield pa.RecordBatch.from_arrays([*part.columns, *packed, pa.array(wrong), pa.array(visits.tolist(), pa.list_(pa.int32()))],
                                                 [*part.schema.names, "lists", "codes", "wrong", "visits"])

    schema = "set long, label string, vector binary, copies long, lists binary, codes binary, wrong double, visits array<int>"
    indexed = write_table(classes.select("set", "label", "vector", "copies").mapInArrow(index, schema), f"{base}/indexed")
    group = F.length("vector").alias("size")
    met = indexed.select("label", group, F.explode("visits").alias("list")).groupBy("label", "size", "list").agg(F.count("*").alias("n")).filter("n > 1")
    met = write_table(met.withColumn("sides", F.ceil(F.col("n") / SIDE).cast("int")), f"{base}/lists")
    tasks = int((met.agg(F.sum(F.col("n") * F.col("sides"))).first()[0] or 0) // (2 * SIDE)) + 1
    visitors = indexed.select("*", group, F.explode("visits").alias("list")).drop("visits").join(met, ["label", "size", "list"])
    squares = (visitors.withColumn("side", F.pmod(F.xxhash64("set"), "sides").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
               .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    square = ["label", "size", "list", "low", "high"]
    dealt = squares.withColumn("task", F.pmod(F.xxhash64(*square), F.lit(tasks))).select(
        "task", *square, "side", "set", "vector", "copies", "lists", "codes", "wrong")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        book = Codebook(*saved.value)
        found = [compare_square(rows, book, cosine, dtype) for _, rows in part.groupby(square, sort=False) if len(rows) > 1]
        return pd.concat(found) if found else pd.DataFrame({"set": [], "root": [], "links": []}).astype("int64")

    linked = write_table(dealt.groupBy("task").applyInPandas(compare, "set long, root long, links long"), f"{base}/linked")
    labels = connect(linked.filter("set <> root"), base).withColumnRenamed("label", "component")
    links = linked.groupBy("set").agg(F.sum("links").alias("links"))
    groups = write_table(classes.select("set", "label", "key", "vec_id", "copies").join(labels, "set", "left").join(links, "set", "left")
                         .withColumn("component", F.coalesce("component", "set")), f"{base}/groups")
    named = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = groups.join(named, "component").select("label", "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("vector").join(known, ["label", "key"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
