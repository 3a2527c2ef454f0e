"""How much of what came before helps to predict the next item of a sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia.functions.special import lgamma
from evidentia.operators.compare import compare_models
from evidentia.sources.tables import run_dir, write_table


def transition_counts(items: DataFrame, owner: str, order_by: list[str], item: str, fold: Column, longest: int) -> DataFrame:
    """How often each item follows each run of ``longest`` items, per fold.

    Items with fewer before them have a null ``before``.  Each owner's items are
    read in order by one task, which holds a few of them at a time.
    """
    sequence = Window.partitionBy(owner).orderBy(*order_by)
    earlier = [F.lag(item, i).over(sequence) for i in range(longest, 0, -1)]
    rows = items.select(F.col(item).alias("item"), fold.alias("fold"), F.array(*earlier).alias("before"))
    complete = F.when(F.col("before")[0].isNotNull(), F.col("before"))
    return rows.groupBy("item", "fold", complete.alias("before")).agg(F.count(F.lit(1)).alias("c"))


def order_evidence(spark: SparkSession, counts: DataFrame, longest: int, folds: int) -> DataFrame:
    """Evidence and cross-validated score of Markov chains of order 0 to ``longest``, one row each.

    Every context has its own Dirichlet(1)-categorical distribution of the next
    item.  A fold's score is the evidence it adds to that of all other folds.
    """
    counts = write_table(counts, run_dir(spark, "transition_counts"))
    levels = counts.agg(F.count_distinct("item")).first()[0]
    contexts = F.inline(F.array(*[
        F.struct(F.lit(r).alias("order"), (F.slice("before", longest - r + 1, r) if r else F.array().cast("array<string>")).alias("context"))
        for r in range(longest + 1)]))
    sets = ["c", *[f"without_{f}" for f in range(folds)]]
    seen = counts.filter("before is not null").select("item", "fold", "c", contexts)
    items = seen.groupBy("order", "context", "item").agg(
        F.sum("c").alias("c"), *[F.sum(F.when(F.col("fold") != f, F.col("c")).otherwise(0)).alias(f"without_{f}") for f in range(folds)])
    # Partial sums per context; each is one number for all data and one without each fold.
    by_context = items.groupBy("order", "context").agg(
        *[F.sum(c).alias(c) for c in sets], *[F.sum(lgamma(F.col(c) + 1)).alias(f"terms_{c}") for c in sets])
    evidence = {c: F.sum(lgamma(float(max(levels, 1))) - lgamma(F.col(c) + levels) + F.col(f"terms_{c}")) for c in sets}
    orders = by_context.groupBy("order").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_contexts"), evidence["c"].alias("log_evidence"),
        sum(evidence["c"] - evidence[c] for c in sets[1:]).alias("cv_score"))
    return compare_models(orders, [], model="order").select("order", "n", "n_contexts", "log_evidence", "posterior", "cv_score")
