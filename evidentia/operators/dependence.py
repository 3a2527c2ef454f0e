"""Which attributes depend on each other: the strongest links, as a tree without redundant ones."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evidentia.functions.evidence import dirichlet_term, dirichlet_total
from evidentia.functions.special import lgamma


def pair_evidence(rows: DataFrame, by: str, attributes: list[str]) -> DataFrame:
    """Log Bayes factor that two attributes depend on each other, for every pair in each group.

    ``attributes`` hold text without nulls.  Returns by, attribute_a, attribute_b, n
    and log_bf.  One pass counts all pairs of values; summed over one side, these
    give the other side's own counts, so ``rows`` are read once and never joined.
    Attributes with a single value are left out, and so are rows without a group.
    """
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in combinations(sorted(attributes), 2)]
    # Equal rows are counted first, so that few are copied for each pair.
    cells = rows.filter(F.col(by).isNotNull()).groupBy(by, *sorted(attributes)).agg(F.count("*").alias("_rows"))
    # A single attribute has no pairs; its empty list needs a type.
    copies = F.array(*pairs) if pairs else F.array().cast("array<struct<a:string,b:string,x:string,y:string>>")
    pair = [by, "a", "b"]
    counts = cells.select(by, "_rows", F.inline(copies)).groupBy(*pair, "x", "y").agg(F.sum("_rows").alias("c"))
    sums = counts.groupingSets([[*pair, "x", "y"], [*pair, "x"], [*pair, "y"]], *pair, "x", "y").agg(
        F.sum("c").alias("c"), F.grouping("y").alias("only_x"), F.grouping("x").alias("only_y"))

    in_pair = Window.partitionBy(*pair)
    levels = sums.withColumn("r", F.sum("only_x").over(in_pair)).withColumn("k", F.sum("only_y").over(in_pair)).filter("r > 1 and k > 1")
    # Each value of one side alone weighs as many prior counts as the other side has values.
    weight = F.when(F.col("only_x") == 1, F.col("k")).otherwise(F.col("r")).cast("double")
    joint = F.col("only_x") + F.col("only_y") == 0
    term = F.when(joint, dirichlet_term("c")).otherwise(lgamma(weight) - lgamma(weight + F.col("c")))
    links = levels.groupBy(*pair, "r", "k").agg(F.sum(F.when(joint, F.col("c"))).alias("n"), F.sum(term).alias("terms"))
    # Both sides alone and the pairs have the same total prior count, r * k.
    log_bf = F.col("terms") - dirichlet_total("n", F.col("r") * F.col("k"))
    return links.select(by, F.col("a").alias("attribute_a"), F.col("b").alias("attribute_b"), "n", log_bf.alias("log_bf"))


def strongest_tree(links: DataFrame, by: str) -> DataFrame:
    """Of the links with evidence for dependence, the set without cycles that has the most.

    ``links`` is what ``pair_evidence`` returns; a group has one row for each pair
    of attributes.  Of equal links the alphabetically first is taken.
    """

    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(rank=-rows["log_bf"].round(9)).sort_values(["rank", "attribute_a", "attribute_b"])
        tree, taken = {}, []
        for a, b in zip(rows["attribute_a"], rows["attribute_b"], strict=True):
            one, two = tree.get(a, {a}), tree.get(b, {b})
            taken.append(one is not two and not one & two)
            if taken[-1]:
                tree.update(dict.fromkeys(one | two, one | two))
        return rows[taken].drop(columns="rank")

    return links.filter("log_bf > 0").groupBy(by).applyInPandas(pick, links.schema)
