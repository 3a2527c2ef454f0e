"""Jobs over the general tables: events, documents, labels, line items and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia.functions.evidence import beta_bernoulli, gamma_exponential, gamma_poisson, normal_gamma
from evidentia.functions.ranking import rank_in_row
from evidentia.functions.special import log_factorial
from evidentia.functions.timecols import utc_day
from evidentia.operators.categorical import dirichlet_evidence, independence_test
from evidentia.operators.changepoint import bucket_stats, change_point
from evidentia.operators.compare import compare_models
from evidentia.operators.gram import cross_moments, vector_moments
from evidentia.operators.latent import PCA_SCHEMA_NO_GROUP, pca_rank_table
from evidentia.operators.linear import INTERCEPT, Candidate, linear_fits, subset_bayes_factors
from evidentia.operators.logistic import logistic_evidence
from evidentia.operators.moments import real_moments
from evidentia.operators.pooling import pooling_test
from evidentia.operators.sequences import order_evidence, transition_counts
from evidentia.sources.tables import run_dir, write_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _non_negative_or_fail(col: str) -> F.Column:
    x = F.col(col)
    bad = F.isnan(x) | (x < 0) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.raise_error(F.lit(f"{col} must be finite and not negative"))).otherwise(x)


def event_value_family_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: is the event value better explained as exponential or normal?

    One scan and one aggregate (count, sum, mean, centred sum of squares) per
    event type; both evidences and the ranking are computed in the same row,
    then the two models are unpacked into rows.  Null values are skipped;
    negative, NaN or infinite values stop the job.
    """
    events = _read(spark, data_dir, "events").select("event_type", "value").filter(F.col("value").isNotNull())
    stats = events.groupBy("event_type").agg(*real_moments(_non_negative_or_fail("value")))
    ranked = stats.select(
        "event_type",
        "n",
        F.inline(rank_in_row([
            ("exponential", gamma_exponential("n", "sum")),
            ("normal", normal_gamma("n", "mean", "m2")),
        ])),
    )
    return ranked.select("event_type", "model", "n", "log_evidence", "log_bf", "posterior", "rank")


def daily_event_count_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: Gamma(1, 1)-Poisson evidence of daily event counts, empty days counted as zero.

    The day range is the whole table's first to last UTC day; days without
    events add n but contribute ln(0!) = 0, so only days with events are
    materialised.
    """
    events = _read(spark, data_dir, "events").select("user_id", "ts")
    day = utc_day(events, "ts")
    with_day = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn("day", day)
    span = events.select(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if span is None or span["lo"] is None:
        return spark.createDataFrame([], "user_id bigint, n_days bigint, events bigint, log_evidence double")
    n_days = (span["hi"] - span["lo"]).days + 1
    per_day = with_day.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("c"))
    per_user = per_day.groupBy("user_id").agg(
        F.sum("c").alias("events"), F.sum(log_factorial(F.col("c"))).alias("lf"))
    return per_user.select(
        "user_id", F.lit(n_days).cast("long").alias("n_days"), "events",
        gamma_poisson(F.lit(float(n_days)), F.col("events"), F.col("lf")).alias("log_evidence"),
    )


def event_value_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type: posterior over no change and each change day of the event value level (normal model)."""
    events = _read(spark, data_dir, "events").select("event_type", "ts", "value").filter(F.col("value").isNotNull())
    stats = bucket_stats(events, ["event_type"], utc_day(events, "ts"), F.col("value"), "normal")
    cp = change_point(stats, ["event_type"], "normal")
    return cp.select("event_type", F.col("change_bucket").alias("change_day"), "score", "posterior")


def lineitem_flag_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log Bayes factor that return flag and line status are associated."""
    li = _read(spark, data_dir, "lineitem").select("l_returnflag", "l_linestatus").filter(
        F.col("l_returnflag").isNotNull() & F.col("l_linestatus").isNotNull())
    return independence_test(li, [], F.col("l_returnflag"), F.col("l_linestatus"))


def document_language_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: Dirichlet(1)-categorical evidence of the language mix, K = languages in the table."""
    docs = _read(spark, data_dir, "documents").select("source", "lang")
    k = docs.filter(F.col("lang").isNotNull()).select(F.countDistinct("lang")).first()[0]
    used = docs.filter(F.col("lang").isNotNull() & F.col("source").isNotNull())
    ev = dirichlet_evidence(used, ["source"], F.col("lang"), levels=int(k))
    return ev.select("source", "n", F.col("n_seen").alias("n_langs"), "log_evidence")


def _labelled_documents(spark: SparkSession, data_dir: str, doc_cols: list[str]) -> DataFrame:
    labels = _read(spark, data_dir, "labels").select("doc_id", "quality")
    docs = _read(spark, data_dir, "documents").select("doc_id", *doc_cols)
    return labels.join(docs, "doc_id")


def quality_pooling_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log Bayes factor that the share of good-quality labels differs across languages."""
    j = _labelled_documents(spark, data_dir, ["lang"]).filter(F.col("quality").isNotNull() & F.col("lang").isNotNull())
    q = F.when(F.col("quality").isin(0, 1), F.col("quality")).otherwise(F.raise_error(F.lit("quality must be 0 or 1")))
    stats = j.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(q.cast("long")).alias("s"))
    out = pooling_test(stats, [], ["n", "s"], lambda c: beta_bernoulli(c["n"], c["s"]), n_arms="n_langs")
    return out.select("n", "n_langs", "log_bf_differ")


def word_count(text: F.Column) -> F.Column:
    """Number of maximal runs of characters other than the space U+0020."""
    return F.regexp_count(text, F.lit("[^ ]+"))


def _length_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "n_chars").filter(
        F.col("text").isNotNull() & F.col("n_chars").isNotNull())
    return docs.select(
        word_count(F.col("text")).cast("double").alias("words"),
        F.pmod(F.col("doc_id"), F.lit(7)).cast("double").alias("m7"),
        F.col("n_chars").cast("double").alias("y"),
    )


# Candidate designs for document length: intercept only, word count, and
# word count plus an irrelevant id feature.
LENGTH_CANDIDATES = [
    Candidate("intercept", (INTERCEPT,)),
    Candidate("words", (INTERCEPT, "words")),
    Candidate("words_mod7", (INTERCEPT, "words", "m7")),
]


def document_length_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear models of document length on word count, with and without an irrelevant feature."""
    rows = _length_rows(spark, data_dir).withColumn("_all", F.lit(0))
    moments = cross_moments(rows, ["_all"], {"words": F.col("words"), "m7": F.col("m7"), "y": F.col("y")})
    fits = linear_fits(moments, ["_all"], LENGTH_CANDIDATES)
    ranked = compare_models(fits, ["_all"])
    return ranked.select("model", "n", "mean", "log_evidence", "posterior", "rank")


def subset_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayes factors of every subset of word count and an id feature for document length."""
    rows = _length_rows(spark, data_dir).withColumn("_all", F.lit(0))
    moments = cross_moments(rows, ["_all"], {"m7": F.col("m7"), "words": F.col("words"), "y": F.col("y")})
    bf = subset_bayes_factors(moments, ["_all"], ["m7", "words"])
    w = Window.partitionBy("_all")
    out = bf.withColumn("_m", F.max("log_bf").over(w)).withColumn(
        "posterior", F.exp(F.col("log_bf") - F.col("_m")) / F.sum(F.exp(F.col("log_bf") - F.col("_m"))).over(w))
    return out.select("features", "p", "n", "r2", "log_bf", "posterior")


# Logistic candidates for document quality: log length and share of distinct words.
QUALITY_CANDIDATES = {
    "intercept": (INTERCEPT,),
    "log_chars": (INTERCEPT, "f1"),
    "distinct_share": (INTERCEPT, "f2"),
    "both": (INTERCEPT, "f1", "f2"),
}


def label_quality_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laplace evidence of logistic models of document quality on length and lexical variety."""
    words = F.filter(F.split(F.col("text"), " "), lambda w: w != F.lit(""))
    # Features come before the join, so texts are not shuffled.
    docs = _read(spark, data_dir, "documents").filter(F.col("text").isNotNull() & (F.col("n_chars") >= 1)).select(
        "doc_id",
        F.log(F.col("n_chars").cast("double")).alias("f1"),
        F.size(words).alias("_w"),
        F.size(F.array_distinct(words)).alias("_dw"),
    ).filter(F.col("_w") > 0)
    labels = _read(spark, data_dir, "labels").filter(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    feats = labels.join(docs, "doc_id").select("label", "f1", (F.col("_dw") / F.col("_w")).alias("f2"))
    # Written once: texts are split a single time, and the joins below see how small their other side is.
    feats = write_table(feats.withColumn("_all", F.lit(0)), run_dir(spark, "document_quality"))
    scale = feats.groupBy("_all").agg(
        F.avg("f1").alias("m1"), F.stddev_pop("f1").alias("s1"), F.avg("f2").alias("m2"), F.stddev_pop("f2").alias("s2"))
    std = feats.join(scale, "_all").select(
        "_all", "label", ((F.col("f1") - F.col("m1")) / F.col("s1")).alias("f1"),
        ((F.col("f2") - F.col("m2")) / F.col("s2")).alias("f2"))
    fits = logistic_evidence(std, ["_all"], "label", QUALITY_CANDIDATES)
    ranked = compare_models(fits, ["_all"])
    return ranked.select("model", "n", "weights", "log_evidence", "posterior")


def event_order_selection(spark: SparkSession, data_dir: str, longest: int = 2, folds: int = 5) -> DataFrame:
    """How many preceding events help to predict a user's next event type, by evidence and by cross-validation over users."""
    columns = ["user_id", "ts", "event_id", "event_type"]
    events = _read(spark, data_dir, "events").select(*columns).dropna(subset=["user_id", "ts", "event_type"])
    events = events.repartition("user_id").dropDuplicates(columns)
    counts = transition_counts(events, "user_id", columns[1:], "event_type", F.pmod("user_id", F.lit(folds)), longest)
    return order_evidence(spark, counts, longest, folds)


def embedding_pca_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIC of probabilistic PCA at every rank of the shared embeddings, as one group."""
    emb = _read(spark, data_dir, "embeddings").select("embedding").filter(F.col("embedding").isNotNull())
    common = emb.groupBy(F.size("embedding").alias("d")).count().orderBy(F.col("count").desc(), F.col("d").desc()).first()
    if common is None:
        return spark.createDataFrame([], PCA_SCHEMA_NO_GROUP)
    d = int(common["d"])
    clean = emb.filter((F.size("embedding") == d) & ~F.exists("embedding", lambda v: F.isnan(v)))
    return pca_rank_table(vector_moments(clean, [], "embedding", d), [], d).select(
        "rank", "n", "dim", "log_lik", "n_params", "bic", "chosen")
