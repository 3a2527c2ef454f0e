"""Documents to token files: filter, deduplicate, decontaminate, mix and encode.

``run`` applies the stages in order.  Each stage reads what the one before it
wrote, and a run that is given the folder of a failed one goes on after the last
finished stage.  The first stage
gives each row a number, row_id, by which the later ones tell rows apart: doc_id
may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm.decontamination import find_leaks
from evidentia.llm.mixing import mix_sources
from evidentia.llm.ngram_join import near_duplicates
from evidentia.llm.queries import tokenizer_file, word_count
from evidentia.llm.token_files import read_token_files, write_token_files
from evidentia.llm.toxicity import score_toxicity, train_toxicity
from evidentia.sources.tables import read_latest_version, read_table, run_dir, write_next_version, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, with a row_id."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    docs = docs.withColumn("row_id", F.monotonically_increasing_id())
    return score_toxicity(docs, model, tuple(docs.columns)).filter("score < 0.5").drop("score")


def by_row(docs: DataFrame) -> DataFrame:
    """Texts under their row_id in place of doc_id."""
    return docs.select(F.col("row_id").alias("doc_id"), "text")


def joined(docs: DataFrame, rows: DataFrame, how: str, path: str, most: int = 1_000_000) -> DataFrame:
    """Join ``docs`` to ``rows`` (row_id and numbers) on row_id.

    The rows are written and counted first.  Up to ``most`` are sent to all tasks,
    so that texts stay where they are; more are joined by a shuffle.
    """
    rows = write_table(rows, path)
    return docs.join(F.broadcast(rows) if rows.count() <= most else rows, "row_id", how)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; null comes last."""
    groups = near_duplicates(by_row(docs)).filter("n_links > 0").select(F.col("doc_id").alias("row_id"), "class_id")
    base = run_dir(spark, "corpus_groups")
    groups = write_table(groups.join(docs.select("row_id", "doc_id"), "row_id"), f"{base}/members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    kept = groups.groupBy("class_id").agg(first["row_id"].alias("row_id")).select("row_id")
    return joined(docs, groups.join(kept, "row_id", "left_anti").select("row_id"), "left_anti", f"{base}/dropped").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    leaks = find_leaks(by_row(docs), read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("row_id")).distinct()
    return joined(docs, leaks, "left_anti", run_dir(spark, "corpus_leaks")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    copies = mix_sources(docs, word_count(), keep=("row_id",)).filter("copies > 0").select("row_id", "copies")
    return joined(docs, copies, "inner", run_dir(spark, "corpus_mix")).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, and describe each document from them."""
    return read_token_files(write_token_files(docs, run_dir(spark, "corpus_tokens"), tokenizer_file("word_bpe_49k.json"), 1, by_word=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder; returns what the last one does.

    Stages that an earlier run has finished in ``out_dir`` are read, not repeated.
    """
    docs, base = read_table(spark, sf_dir, "documents"), out_dir or run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        done = read_latest_version(spark, f"{base}/{name}")
        docs = done if done is not None else write_next_version(stage(spark, docs, sf_dir), f"{base}/{name}")
    return docs
