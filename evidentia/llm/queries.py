"""The operators of this package, applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.llm.decontamination import find_leaks
from evidentia.llm.exact_dedup import exact_duplicates
from evidentia.llm.importance import importance_sample
from evidentia.llm.language_model import load_pieces, score_texts
from evidentia.llm.mixing import mix_sources
from evidentia.llm.ngram_join import near_duplicates
from evidentia.llm.personal_data import find_personal_data
from evidentia.llm.token_files import read_token_files, write_token_files
from evidentia.llm.toxicity import score_toxicity, train_toxicity
from evidentia.llm.vector_join import near_vectors
from evidentia.sources.tables import read_table, run_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id in decimal digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(read_table(spark, sf_dir, "documents"), word_count())


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return find_personal_data(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = train_toxicity(docs, labels.filter(fold(5) != 0))
    return score_toxicity(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids, and describe each from the files."""
    blocks = write_token_files(read_table(spark, sf_dir, "documents"), run_dir(spark, "token_files"), tokenizer_file("word_bpe_49k.json"), 1, by_word=True)
    return read_token_files(blocks)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document, learned from nine folds in ten."""
    return score_texts(read_table(spark, sf_dir, "documents"), fold(10) == 0, load_pieces(tokenizer_file("piece_bpe_32k.model")))


def document_importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark's texts."""
    return importance_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), percent=10, longest=1)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of near duplicates of every embedding, and the smallest that links lead to."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
