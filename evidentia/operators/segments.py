"""Groups of trials in which the arms' effect on conversion differs from the rest.

Trials are first counted in cells, one for each combination of arm and attributes.
Groups are then split level by level: one pass over the cells counts every
possible split of every open group, and the split with the most evidence is taken.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evidentia.functions.evidence import beta_bernoulli
from evidentia.sources.tables import run_dir, write_table


def _with(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def differs(arms: Column) -> Column:
    """Log Bayes factor that arms (structs with n and s) convert at different rates."""
    total = lambda c: F.aggregate(arms, F.lit(0).cast("long"), lambda x, a: x + a[c])
    counts = F.concat(F.transform(arms, lambda a: F.struct(a["n"].alias("n"), a["s"].alias("s"))), F.array(F.struct(total("n").alias("n"), total("s").alias("s"))))
    evidence = F.transform(counts, lambda a: beta_bernoulli(a["n"], a["s"]))
    # Ascending terms make the sum the same for the same counts, whichever arms they belong to.
    return _with(evidence, lambda e: F.aggregate(F.array_sort(F.slice(e, 1, F.size(e) - 1)), F.lit(0.0), lambda x, y: x + y) - F.element_at(e, -1))


def either_way(log_bf: Column) -> Column:
    """Log evidence, against equal rates, of a model in which the arms differ or don't with equal probability."""
    return F.greatest(log_bf, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_bf))) - math.log(2)


def candidate_splits(cells: DataFrame, by: str, attributes: list[str]) -> DataFrame:
    """Every split of each group in ``cells``: by, node, attribute, value, arms inside and outside, and which cells are inside.

    Equal splits, whatever attribute they name, have equal ``cells`` and ``others``.
    """
    cell = F.xxhash64("arm", *attributes)
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("x")
    by_arm = (cells.select(by, "node", "arm", "n", "s", cell.alias("cell"), values)
              .groupBy(by, "node", "x", "arm").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.bit_xor("cell").alias("cell")))
    inside = by_arm.groupBy(by, "node", "x").agg(F.collect_list(F.struct("arm", "n", "s")).alias("inside"), F.bit_xor("cell").alias("cells"))
    totals = (cells.groupBy(by, "node", "arm").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.bit_xor(cell).alias("cell"))
              .groupBy(by, "node").agg(F.array_sort(F.collect_list(F.struct("arm", "n", "s"))).alias("arms"), F.bit_xor("cell").alias("all_cells")))
    own = lambda a, c: F.aggregate(F.col("inside"), F.lit(0).cast("long"), lambda x, i: x + F.when(i["arm"] == a["arm"], i[c]).otherwise(0))
    outside = F.transform("arms", lambda a: F.struct(a["arm"].alias("arm"), (a["n"] - own(a, "n")).alias("n"), (a["s"] - own(a, "s")).alias("s")))
    return (inside.join(totals, [by, "node"]).withColumn("outside", outside)
            .filter(F.exists("outside", lambda a: a["n"] > 0))
            .select(by, "node", "x.attribute", "x.value", "arms", "inside", "outside", "cells", F.col("all_cells").bitwiseXOR(F.col("cells")).alias("others")))


def best_splits(cells: DataFrame, by: str, attributes: list[str]) -> DataFrame:
    """The split that each group in ``cells`` takes, if any: by, node, attribute, value."""
    splits = candidate_splits(cells, by, attributes).withColumn("condition", F.concat("attribute", F.lit("="), "value"))
    weights = F.transform(F.transform(F.array("inside", "outside", "arms"), differs), either_way)
    gain = _with(weights, lambda w: w[0] + w[1] - w[2])
    same = F.array_sort(F.array("cells", "others"))
    first = F.min(F.struct("condition", "attribute", "value", gain.alias("gain"))).alias("first")
    distinct = splits.groupBy(by, "node", same.alias("parts")).agg(first).select(by, "node", "first.*")
    group = Window.partitionBy(by, "node")
    order = group.orderBy(F.round("gain", 9).desc(), "condition")
    return (distinct.withColumn("m", F.count("*").over(group)).withColumn("nth", F.row_number().over(order))
            .filter((F.col("nth") == 1) & (F.col("gain") > F.log(10.0 * F.col("m")))).select(by, "node", "attribute", "value"))


def effect_groups(trials: DataFrame, by: str, attributes: list[str]) -> DataFrame:
    """Split the trials of each ``by`` into groups between which the arms' effect differs.

    ``trials`` has arm, converted (0 or 1) and text ``attributes`` without nulls.
    Returns by, conditions (from the first split to the last) and arms (array of
    arm, n and s).  A group is split while a condition gains more evidence than
    ten times the number of different conditions would by chance.
    """
    base = run_dir(trials.sparkSession, "effect_groups")
    cells = trials.groupBy(by, "arm", *attributes).agg(F.count("*").alias("n"), F.sum(F.col("converted").cast("long")).alias("s"))
    cells = write_table(cells.withColumn("node", F.array().cast("array<string>")), f"{base}/open-0")
    done, level = [], 0
    while True:
        level += 1
        splits = write_table(best_splits(cells, by, attributes), f"{base}/splits-{level}")
        done.append(cells.join(splits, [by, "node"], "left_anti"))
        if splits.isEmpty():
            break
        own = reduce(lambda rest, a: F.when(F.col("attribute") == a, F.col(a)).otherwise(rest), attributes, F.lit(None).cast("string"))
        condition = F.concat("attribute", F.when(own == F.col("value"), "=").otherwise("!="), "value")
        cells = write_table(cells.join(splits, [by, "node"]).withColumn("node", F.concat("node", F.array(condition))).select(cells.columns), f"{base}/open-{level}")
    cells = reduce(DataFrame.unionByName, done)
    arms = cells.groupBy(by, "node", "arm").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return arms.groupBy(by, F.col("node").alias("conditions")).agg(F.array_sort(F.collect_list(F.struct("arm", "n", "s"))).alias("arms"))
