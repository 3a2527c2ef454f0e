"""Mixing sources of documents to target weights.

Every source has a budget of words.  Whole passes over the source come first;
what is left of the budget is fitted by choosing how many documents of each
length to take once more, which needs only the number of documents of each
length.  Documents of one length are then picked by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evidentia.sources.tables import run_dir, write_table

PICK_BUCKETS = 256


def source_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no source gets more than ``most`` times its size, others take the excess."""
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        share = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] >= most * sizes[i]]
        for i in full or open_:
            target[i] = float(most * sizes[i]) if full else share * weights[i]
        if not full:
            break
        open_ -= set(full)
        total -= sum(target[i] for i in full)
    return target


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, last: int = 1 << 16) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to the budget from below.

    The bulk is taken evenly over all lengths, then longest first.  A bounded
    knapsack over the last ``last`` words or so closes the gap; its table is a
    set of reachable sums, kept as the bits of an integer.
    """
    take = np.floor(counts * min(budget / max((lengths * counts).sum(), 1), 1)).astype(np.int64)
    left = int(budget - (lengths * take).sum())
    for i in np.argsort(-lengths):
        more = min(int(counts[i] - take[i]), max(left - last // 2, 0) // int(lengths[i]))
        take[i] += more
        left -= more * int(lengths[i])
    sums, steps, mask = 1, [], (1 << (left + 1)) - 1
    spare = np.minimum(counts - take, left // lengths)
    for i in np.argsort(-lengths * spare, kind="stable"):
        part = 1
        while spare[i] > 0 and not sums >> left & 1:
            part = min(part, int(spare[i]))
            steps.append((i, part, sums))
            sums |= sums << part * int(lengths[i]) & mask
            spare[i] -= part
            part *= 2
    at = sums.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= part * int(lengths[i])
    return take


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: int = 2, seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """Choose how often each document of ``docs`` (doc_id, source) enters a training mix.

    Sources, in code point order with null last, weigh ``weights``, repeated as
    needed, and share ``share`` times all words; a source gets at most ``most``
    times its own.  ``size`` gives a document's words.

    Returns for each row: doc_id, source, size, source_size, target (of its
    source), copies and taken (copies times size), then the columns ``keep`` of
    ``docs``.  A null source is a source of its own.  Documents without words are taken as often as their source is
    passed over whole.  Repeated rows are documents of their own.  The same
    seed gives the same mix.
    """
    spark = docs.sparkSession
    base = run_dir(spark, "mix_sources")
    pick = F.xxhash64(F.lit(seed), "doc_id")
    sized = write_table(docs.select("doc_id", "source", F.coalesce(size.cast("long"), F.lit(0).cast("long")).alias("size"), *keep)
                        .withColumn("pick", pick).withColumn("bucket", F.pmod("pick", F.lit(PICK_BUCKETS)).cast("int")), f"{base}/sized")
    buckets = write_table(sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), f"{base}/buckets")
    lengths = buckets.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))

    def aim(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("source", na_position="last", ignore_index=True)
        own = [weights[i % len(weights)] for i in range(len(table))]
        sizes = table["source_size"].tolist()
        return table.drop(columns="all").assign(target=source_targets(sizes, own, share * sum(sizes), most))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        total, target = int(part["source_size"].iloc[0]), float(part["target"].iloc[0])
        passes = int(target // total) if total else 0
        filled = part["size"].to_numpy() > 0
        extra = np.zeros(len(part), np.int64)
        if filled.any():
            extra[filled] = fit_budget(part["size"].to_numpy()[filled], part["n"].to_numpy()[filled], round(target) - passes * total)
        return part.assign(passes=passes, extra=extra).drop(columns="n")

    targets = sources.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(aim, "source string, source_size long, target double")
    plan = (lengths.join(targets, lengths["source"].eqNullSafe(targets["source"])).drop(targets["source"])
            .groupBy("source").applyInPandas(fit, "source string, size long, source_size long, target double, passes int, extra long"))
    plan = write_table(plan, f"{base}/plan")
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranked = buckets.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    quota = ranked.join(plan, same(ranked, plan)).select(
        ranked["source"], ranked["size"], "bucket", "source_size", "target", "passes", (F.col("extra") - F.col("before")).alias("extra"))
    numbered = sized.withColumn("nth", F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("pick", "doc_id", *keep)))
    copies = F.col("passes") + (F.col("nth") <= F.col("extra")).cast("int")
    return (numbered.join(quota, same(numbered, quota) & (numbered["bucket"] == quota["bucket"]))
            .select("doc_id", numbered["source"], numbered["size"], "source_size", "target", copies.alias("copies"),
                    (copies * numbered["size"]).alias("taken"), *keep))
