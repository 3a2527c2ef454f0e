"""Latent-structure jobs over feature vectors, per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia.operators.gram import vector_moments
from evidentia.operators.latent import chi_square_tail, gaussian_mixture_bic, low_rank_models, pca_rank_table, squared_distance
from evidentia.sources.tables import read_table

DIM = 12


def clean_vectors(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    """Vectors that are present, of length ``dim`` and free of NaN."""
    v = read_table(spark, data_dir, "vectors").select("vec_id", "batch", "emb")
    return v.filter(F.col("emb").isNotNull() & (F.size("emb") == dim) & ~F.exists("emb", lambda x: F.isnan(x)))


def pca_rank_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: BIC of probabilistic PCA at every rank, with the chosen latent dimension."""
    moments = vector_moments(clean_vectors(spark, data_dir), ["batch"], "emb", DIM)
    return pca_rank_table(moments, ["batch"], DIM).select("batch", "rank", "n", "log_lik", "n_params", "bic", "chosen")


def vector_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of every vector under its batch's low-rank normal model of the chosen rank, to find vectors that don't belong."""
    used = clean_vectors(spark, data_dir)
    models = low_rank_models(vector_moments(used, ["batch"], "emb", DIM), ["batch"], DIM)
    scored = used.join(models, "batch", "left").withColumn("distance2", squared_distance("emb"))
    return scored.select(
        "vec_id", "batch", "rank", "distance2", (F.col("log_peak") - F.col("distance2") / 2).alias("log_density"),
        chi_square_tail(F.col("distance2"), DIM).alias("tail_p"))


def mixture_size_selection(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 2, 3, 4, 5, 6),
                           seed: int = 7) -> DataFrame:
    """Per batch: BIC of full-covariance Gaussian mixtures with K = 1..6 components."""
    fits = gaussian_mixture_bic(clean_vectors(spark, data_dir), ["batch"], "emb", DIM, list(ks), seed=seed)
    return fits.select("batch", "k", "n", "log_lik", "n_params", "bic", "chosen")
