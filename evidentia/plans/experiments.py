"""Jobs over A/B/n experiment trials.

Every job starts from the same cleaning: the latest receipt per trial, the arm
trimmed and lower-cased, and only arms planned for the trial's experiment.
The one wide shuffle of a job is the deduplication by trial_id; everything
after it works on per-arm (or per-arm-and-day) statistics produced by
partial aggregation, so a hot experiment never lands whole in one task.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia.functions.evidence import (
    beta_bernoulli,
    beta_bernoulli_prior_cols,
    gamma_exponential,
    gamma_poisson,
    normal_gamma,
)
from evidentia.functions.ranking import rank_in_row
from evidentia.functions.special import lgamma, log_factorial
from evidentia.functions.timecols import utc_day
from evidentia.operators.beta import best_of, beta_prob_greater, beta_quantile_025, beta_quantile_975
from evidentia.operators.bootstrap import lift_intervals
from evidentia.operators.categorical import dirichlet_evidence, independence_test
from evidentia.operators.changepoint import bucket_stats, change_point
from evidentia.operators.crossval import cv_additive, cv_normal
from evidentia.operators.dependence import pair_evidence, strongest_tree
from evidentia.operators.forecast import decision_chances
from evidentia.operators.moments import real_moments
from evidentia.operators.pooling import categorical_pooling_test, normal_pooling_test, pooling_test
from evidentia.operators.segments import differs, effect_groups
from evidentia.operators.shrinkage import fit_beta_prior
from evidentia.sources.tables import read_latest_version, read_table, run_dir, write_next_version, write_table
from evidentia.sources.trials import (
    clean_text,
    clean_trials,
    finite,
    latest_receipt,
    planned_arms,
    rejection_reason,
    valid_converted,
    valid_spend,
)

KEYS = ["experiment_id", "arm"]

# Acquisition channels a trial can carry.
CHANNELS = ["organic", "paid_search", "email", "social", "referral"]


def trials_of(spark: SparkSession, data_dir: str, arm_info: bool = False) -> DataFrame:
    """Cleaned trials: latest receipt, arm cleaned, planned arms only."""
    return clean_trials(read_table(spark, data_dir, "trials"), read_table(spark, data_dir, "experiments"), arm_info)


def _conversions(t: DataFrame) -> DataFrame:
    return t.filter(valid_converted())


def _converted_spend(t: DataFrame) -> DataFrame:
    return t.filter((F.col("converted") == 1) & valid_spend())


def _bernoulli(c: dict[str, Column]) -> Column:
    return beta_bernoulli(c["n"], c["s"])


def _poisson(c: dict[str, Column]) -> Column:
    return gamma_poisson(c["n"], c["s"], c["lf"])


def _exponential(c: dict[str, Column]) -> Column:
    return gamma_exponential(c["n"], c["s"])


def _conversion_stats(t: DataFrame, by: list[str]) -> DataFrame:
    return _conversions(t).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("converted").cast("long")).alias("s"))


def _action_stats(t: DataFrame, by: list[str]) -> DataFrame:
    x = F.col("n_actions")
    return t.filter(x.isNotNull() & (x >= 0)).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x.cast("long")).alias("s"), F.sum(log_factorial(x)).alias("lf"))


def _spend_stats(t: DataFrame, by: list[str]) -> DataFrame:
    return _converted_spend(t).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("spend").alias("s"))


# ---------------------------------------------------------------- evidence per arm

def conversion_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta(1, 1)-Bernoulli log evidence of conversion per experiment and arm."""
    stats = _conversion_stats(trials_of(spark, data_dir), KEYS)
    return stats.select(*KEYS, F.lit("bernoulli").alias("model"), "n", beta_bernoulli("n", "s").alias("log_evidence"))


def channel_categorical_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirichlet(1)-categorical log evidence of the acquisition channel per experiment and arm.

    Channel is compared trimmed and lower-cased over the five known channels;
    any other value stops the job.
    """
    t = trials_of(spark, data_dir)
    channel = clean_text(F.col("channel"))
    checked = F.when(channel.isin(*CHANNELS), channel).otherwise(
        F.raise_error(F.concat(F.lit("unknown channel: "), F.coalesce(F.col("channel"), F.lit("null")))))
    ev = dirichlet_evidence(t, KEYS, checked, levels=len(CHANNELS))
    return ev.select(*KEYS, F.lit("categorical").alias("model"), "n", "log_evidence")


def action_count_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma(1, 1)-Poisson log evidence of per-trial action counts per experiment and arm."""
    stats = _action_stats(trials_of(spark, data_dir), KEYS)
    return stats.select(*KEYS, F.lit("poisson").alias("model"), "n", gamma_poisson("n", "s", "lf").alias("log_evidence"))


def spend_exponential_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma(1, 1)-exponential log evidence of the spend of converted trials per experiment and arm."""
    stats = _spend_stats(trials_of(spark, data_dir), KEYS)
    return stats.select(*KEYS, F.lit("exponential").alias("model"), "n", gamma_exponential("n", "s").alias("log_evidence"))


def spend_family_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential against normal models of converted spend, ranked per experiment and arm."""
    t = _converted_spend(trials_of(spark, data_dir))
    stats = t.groupBy(*KEYS).agg(*real_moments(F.col("spend")))
    return stats.select(
        *KEYS, "n",
        F.inline(rank_in_row([
            ("exponential", gamma_exponential("n", "sum")),
            ("normal", normal_gamma("n", "mean", "m2")),
        ])),
    ).select(*KEYS, "model", "n", "log_evidence", "log_bf", "posterior", "rank")


# ---------------------------------------------------------------- do arms differ?

def _pooling(stats: DataFrame, cols: list[str], evidence) -> DataFrame:
    out = pooling_test(stats, ["experiment_id"], cols, evidence)
    return out.select("experiment_id", "n", "n_arms", "log_bf_differ")


def conversion_pooling_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log Bayes factor that arms differ in conversion rate against one shared rate."""
    return _pooling(_conversion_stats(trials_of(spark, data_dir), KEYS), ["n", "s"], _bernoulli)


def action_count_pooling_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log Bayes factor that arms differ in Poisson action rate."""
    return _pooling(_action_stats(trials_of(spark, data_dir), KEYS), ["n", "s", "lf"], _poisson)


def spend_pooling_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log Bayes factor that arms differ in the exponential rate of converted spend."""
    return _pooling(_spend_stats(trials_of(spark, data_dir), KEYS), ["n", "s"], _exponential)


def revenue_pooling_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log Bayes factor that arms differ in revenue: in the share of paying trials or in log spend of those."""
    return _revenue_pooling(trials_of(spark, data_dir).filter(valid_spend()).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), *_payments(F.col("spend"))))


def _payments(spend: Column) -> list[Column]:
    """Number of payments, and mean and centred sum of squares of their logs."""
    pays = spend > 0
    amount = F.when(pays, F.log(spend))
    return [F.count_if(pays).alias("s"), F.avg(amount).alias("mean"), (F.var_pop(amount) * F.count_if(pays)).alias("m2")]


def _revenue_pooling(arms: DataFrame) -> DataFrame:
    share = pooling_test(arms, ["experiment_id"], ["n", "s"], _bernoulli, out="log_bf_share")
    amounts = normal_pooling_test(arms, ["experiment_id"], n="s", out="log_bf_amount").select("experiment_id", "log_bf_amount")
    return share.join(amounts, "experiment_id").select(
        "experiment_id", "n", F.col("s").alias("n_paying"), "log_bf_share", "log_bf_amount",
        (F.col("log_bf_share") + F.col("log_bf_amount")).alias("log_bf_differ"))


def covariate_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log Bayes factor that arms differ in their mix of device, channel, country or segment.

    Randomised arms should not differ, so a high value exposes a broken split.
    """
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), clean_text(F.col(c)).alias("value"))
                                for c in ("device", "channel", "country", "segment")]))
    counts = trials_of(spark, data_dir).select(*KEYS, values).filter(F.col("value").isNotNull()).groupBy(
        *KEYS, "attribute", "value").agg(F.count(F.lit(1)).alias("c"))
    levels = counts.groupBy("attribute").agg(F.count_distinct("value").alias("levels"))
    out = categorical_pooling_test(counts.join(levels, "attribute"), ["experiment_id", "attribute"], "arm", "value", "levels")
    return out.withColumn("p_differ", 1.0 / (1.0 + F.exp(-F.col("log_bf_differ"))))


def experiment_readout_frame(t: DataFrame) -> DataFrame:
    """Readout rows from cleaned trials that carry the experiment prior."""
    stats = _conversions(t).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("converted").cast("long")).alias("conversions"),
        F.first("prior_a").alias("a"),
        F.first("prior_b").alias("b"),
    )
    return readout_from_stats(stats)


def readout_from_stats(stats: DataFrame) -> DataFrame:
    """Per-arm evidence and the experiment's pooling Bayes factor from (n, conversions, a, b)."""
    a, b = F.col("a"), F.col("b")
    arm_ev = beta_bernoulli_prior_cols(F.col("n"), F.col("conversions"), a, b)
    w = Window.partitionBy("experiment_id")
    out = (
        stats.withColumn("log_evidence", arm_ev)
        .withColumn("_n_all", F.sum("n").over(w))
        .withColumn("_s_all", F.sum("conversions").over(w))
        .withColumn("_arms_ev", F.sum("log_evidence").over(w))
    )
    pooled = beta_bernoulli_prior_cols(F.col("_n_all"), F.col("_s_all"), a, b)
    out = out.withColumn("log_bf_differ", F.col("_arms_ev") - pooled)
    return out.select(
        *KEYS, "n", "conversions", "log_evidence", "log_bf_differ",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("log_bf_differ")))).alias("p_differ"),
    )


def experiment_readout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per experiment and arm: conversion evidence under the experiment's prior, and
    whether arms differ; written as the readout table."""
    readout = experiment_readout_frame(trials_of(spark, data_dir, arm_info=True))
    return write_table(readout, out_dir or run_dir(spark, "experiment_readout"))


def segment_heterogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: log Bayes factor that conversion differs between user segments."""
    stats = _conversion_stats(trials_of(spark, data_dir), KEYS + ["segment"])
    out = pooling_test(stats, KEYS, ["n", "s"], _bernoulli, n_arms="n_segments", out="log_bf")
    return out.select(*KEYS, "n", "n_segments", "log_bf")


def device_conversion_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: log Bayes factor that conversion depends on device."""
    t = _conversions(trials_of(spark, data_dir)).filter(F.col("device").isNotNull())
    out = independence_test(t, ["experiment_id"], clean_text(F.col("device")), F.col("converted"), n_cols=2)
    return out.select("experiment_id", "n", F.col("n_rows").alias("n_devices"), "log_bf")


def prior_sensitivity_grid(spark: SparkSession, data_dir: str, grid: tuple[float, ...] = (0.5, 1.0, 2.0)) -> DataFrame:
    """Per experiment: the conversion pooling Bayes factor over a grid of Beta(a, b) priors."""
    stats = _conversion_stats(trials_of(spark, data_dir), KEYS)
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for a in grid for b in grid])
    expanded = stats.select(*KEYS, "n", "s", F.inline(pairs))
    arm_ev = beta_bernoulli_prior_cols(F.col("n"), F.col("s"), F.col("a"), F.col("b"))
    g = expanded.groupBy("experiment_id", "a", "b").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum(arm_ev).alias("_arms"))
    pooled = beta_bernoulli_prior_cols(F.col("n"), F.col("s"), F.col("a"), F.col("b"))
    return g.select("experiment_id", "a", "b", "n", (F.col("_arms") - pooled).alias("log_bf_differ"))


# ---------------------------------------------------------------- over time

def cumulative_conversion_frame(t: DataFrame) -> DataFrame:
    """Per experiment and day with used rows: cumulative n, conversions and pooling Bayes factor."""
    conv = _conversions(t).withColumn("day", utc_day(t, "ts"))
    return cumulative_from_daily(conv.groupBy("experiment_id", "arm", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("converted").cast("long")).alias("s")))


def cumulative_from_daily(daily: DataFrame) -> DataFrame:
    """The same from each arm's trials ``n`` and conversions ``s`` per day."""
    # A day changes only the evidence of the arms it has trials of, so running
    # sums of the changes give each day's total without a row per day and arm.
    by_arm = Window.partitionBy("experiment_id", "arm").orderBy("day")
    running = by_arm.rowsBetween(Window.unboundedPreceding, 0)
    arms = daily.withColumn("_ev", beta_bernoulli(F.sum("n").over(running), F.sum("s").over(running)))
    changes = arms.withColumn("_change", F.col("_ev") - F.lag("_ev", 1, 0.0).over(by_arm)).groupBy("experiment_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "s", "_change")])
    so_far = Window.partitionBy("experiment_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    per_day = changes.select("experiment_id", "day", F.sum("n").over(so_far).alias("n_cum"),
                             F.sum("s").over(so_far).alias("conversions"), F.sum("_change").over(so_far).alias("_arms"))
    return per_day.select(
        "experiment_id", "day", "n_cum", "conversions",
        (F.col("_arms") - beta_bernoulli(F.col("n_cum"), F.col("conversions"))).alias("log_bf_differ"),
    )


def cumulative_conversion_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and day: conversion Bayes factor that arms differ, on all trials so far."""
    return cumulative_conversion_frame(trials_of(spark, data_dir))


def first_decisive_day(spark: SparkSession, data_dir: str, threshold: float = math.log(10.0)) -> DataFrame:
    """Per experiment: the first day the cumulative Bayes factor is decisive either way."""
    return decisive_days(cumulative_conversion_frame(trials_of(spark, data_dir)), threshold)


def decisive_days(cum: DataFrame, threshold: float = math.log(10.0)) -> DataFrame:
    """The first decisive day of each experiment; its last day, without a decision, if there is none."""
    decisive = F.abs(F.col("log_bf_differ")) >= F.lit(threshold)
    info = F.struct("day", "log_bf_differ", "n_cum")
    g = cum.groupBy("experiment_id").agg(
        F.min_by(info, F.when(decisive, F.col("day"))).alias("_first"),
        F.max(F.when(decisive, F.col("day"))).alias("_any"),
        F.max_by(info, F.col("day")).alias("_last"),
    )
    decided = F.col("_any").isNotNull()
    chosen = F.when(decided, F.col("_first")).otherwise(F.col("_last"))
    return g.select(
        "experiment_id",
        F.when(decided, F.col("_first.day")).alias("decided_day"),
        F.when(decided, F.when(F.col("_first.log_bf_differ") > 0, F.lit("differ")).otherwise(F.lit("same"))).alias("decision"),
        chosen["log_bf_differ"].alias("log_bf"),
        chosen["n_cum"].alias("n_cum"),
    )


def conversion_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: posterior over no change and each change day of the conversion rate."""
    t = _conversions(trials_of(spark, data_dir))
    stats = bucket_stats(t, KEYS, utc_day(t, "ts"), F.col("converted"), "bernoulli")
    cp = change_point(stats, KEYS, "bernoulli")
    return cp.select(*KEYS, F.col("change_bucket").alias("change_day"), "score", "posterior")


def spend_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: posterior over no change and each change day of the size of purchases."""
    t = _converted_spend(trials_of(spark, data_dir))
    cp = change_point(bucket_stats(t, KEYS, utc_day(t, "ts"), F.col("spend"), "exponential"), KEYS, "exponential")
    return cp.select(*KEYS, F.col("change_bucket").alias("change_day"), "score", "posterior")


# ---------------------------------------------------------------- predictive scores

def conversion_cv_score(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """5-fold joint log predictive score of the conversion model per experiment and arm (fold = unit_id mod 5)."""
    t = _conversions(trials_of(spark, data_dir)).withColumn("fold", F.pmod(F.col("unit_id"), F.lit(folds)))
    stats = t.groupBy(*KEYS, "fold").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("converted").cast("long")).alias("s"))
    out = cv_additive(stats, KEYS, ["n", "s"], _bernoulli)
    return out.select(*KEYS, "n", "n_folds", "cv_score")


def spend_cv_score(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """5-fold log predictive score of exponential and normal models of converted spend per experiment."""
    t = _converted_spend(trials_of(spark, data_dir)).withColumn("fold", F.pmod(F.col("unit_id"), F.lit(folds)))
    stats = t.groupBy("experiment_id", "fold").agg(*real_moments(F.col("spend")))
    expo = cv_additive(stats.select("experiment_id", "fold", "n", F.col("sum").alias("s")), ["experiment_id"], ["n", "s"], _exponential)
    norm = cv_normal(stats, ["experiment_id"])
    return (
        expo.select("experiment_id", F.lit("exponential").alias("model"), "n", "cv_score")
        .unionByName(norm.select("experiment_id", F.lit("normal").alias("model"), "n", "cv_score"))
    )


def lognormal_vs_exponential_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: lognormal against exponential models of positive converted spend.

    The lognormal density of spend is the normal density of ln(spend) times
    the Jacobian 1/spend, which subtracts the sum of ln(spend).
    """
    t = trials_of(spark, data_dir).filter((F.col("converted") == 1) & finite(F.col("spend")) & (F.col("spend") > 0))
    z = F.log(F.col("spend"))
    stats = t.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spend").alias("s"), F.avg(z).alias("zmean"),
        (F.var_pop(z) * F.count(F.lit(1))).alias("zm2"), F.sum(z).alias("zsum"))
    ranked = stats.select("experiment_id", "n", F.inline(rank_in_row([
        ("exponential", gamma_exponential("n", "s")),
        ("lognormal", normal_gamma("n", "zmean", "zm2") - F.col("zsum")),
    ])))
    return ranked.select("experiment_id", "model", "n", "log_evidence", "posterior", "rank")


# ---------------------------------------------------------------- posterior summaries

def arm_conversion_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean and 95% equal-tailed interval of each arm's conversion rate (experiment prior)."""
    t = _conversions(trials_of(spark, data_dir, arm_info=True))
    stats = t.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("converted").cast("long")).alias("conversions"),
        F.first("prior_a").alias("a"), F.first("prior_b").alias("b"))
    pa = F.col("a") + F.col("conversions")
    pb = F.col("b") + F.col("n") - F.col("conversions")
    return stats.select(
        *KEYS, "n", "conversions",
        (pa / (pa + pb)).alias("mean"),
        beta_quantile_025(pa, pb).alias("lower"),
        beta_quantile_975(pa, pb).alias("upper"),
    )


def prob_arm_beats_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability that each non-control arm converts better than control (Beta(1, 1) priors)."""
    stats = _conversion_stats(trials_of(spark, data_dir), KEYS)
    control = stats.filter(F.col("arm") == "control").select(
        "experiment_id", F.col("n").alias("n_control"), F.col("s").alias("s_control"))
    arms = stats.filter(F.col("arm") != "control").join(control, "experiment_id")
    return arms.select(
        *KEYS, "n", "n_control",
        beta_prob_greater(
            F.col("s") + 1.0, F.col("n") - F.col("s") + 1.0,
            F.col("s_control") + 1.0, F.col("n_control") - F.col("s_control") + 1.0,
        ).alias("prob_better"),
    )


def best_arm_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm: probability of the best conversion rate, expected loss of shipping it, and whether to ship it.

    The arm with the highest posterior mean ships; ties go to the first planned arm.
    """
    arms = _conversions(trials_of(spark, data_dir, arm_info=True)).groupBy(*KEYS, "arm_index", "prior_a", "prior_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("converted").cast("long")).alias("conversions"))

    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("arm_index", ignore_index=True)
        a = (pdf["prior_a"] + pdf["conversions"]).to_numpy(float)
        b = (pdf["prior_b"] + pdf["n"] - pdf["conversions"]).to_numpy(float)
        best, loss = best_of(a, b)
        return pdf[[*KEYS, "n", "conversions"]].assign(
            prob_best=best, expected_loss=loss, ship=pdf.index == (a / (a + b)).argmax())

    # One row per arm: an experiment's frame is as long as its list of arms.
    return arms.groupBy("experiment_id").applyInPandas(
        decide, "experiment_id long, arm string, n long, conversions long, prob_best double, expected_loss double, ship boolean")


def shrunken_arm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's conversion rate, shrunk towards a Beta prior learned from all arms of all experiments.

    The best of many arms is often a lucky one; the prior says how much arms
    really vary.  Where they vary no more than chance, there is no prior and
    every arm gets the overall rate.
    """
    arms = write_table(_conversion_stats(trials_of(spark, data_dir), KEYS), run_dir(spark, "arm_conversions"))
    a, b, overall = fit_beta_prior(arms, "n", "s")
    shrunk = F.lit(overall) if a is None else (F.col("s") + a) / (F.col("n") + (a + b))
    return arms.select(
        *KEYS, "n", F.col("s").alias("conversions"), (F.col("s") / F.col("n")).alias("raw_rate"),
        shrunk.cast("double").alias("shrunk_rate"), F.lit(a).cast("double").alias("prior_a"), F.lit(b).cast("double").alias("prior_b"))


def experiment_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per experiment: whether arms differ in its own metric, the leading arm and its lift, and the allocation check.

    Trials are read once, into one row of statistics per arm; every test works on those.
    """
    base = out_dir or run_dir(spark, "experiment_scorecard")
    experiments = read_table(spark, data_dir, "experiments")
    kind = F.col("metric_kind")
    value = (F.when((kind == "conversion") & valid_converted(), F.col("converted").cast("double"))
             .when((kind == "engagement") & (F.col("n_actions") >= 0), F.col("n_actions").cast("double"))
             .when((kind == "revenue") & valid_spend(), F.col("spend")))
    trials = trials_of(spark, data_dir, arm_info=True).join(experiments.select("experiment_id", "metric_kind"), "experiment_id")
    arms = write_table(trials.withColumn("value", value).groupBy(*KEYS, "arm_index", "metric_kind").agg(
        F.count(F.lit(1)).alias("c"), F.count("value").alias("n"), F.sum("value").alias("total"),
        F.sum(F.when(kind == "engagement", log_factorial("value"))).alias("lf"),
        F.struct(*_payments(F.when(kind == "revenue", F.col("value")))).alias("payments")), f"{base}/arms")

    used = arms.filter("n > 0")
    of_kind = {k: used.filter(kind == k).withColumn("s", F.col("total")) for k in ("conversion", "engagement", "revenue")}
    tests = [pooling_test(of_kind["conversion"], ["experiment_id"], ["n", "s"], _bernoulli),
             pooling_test(of_kind["engagement"], ["experiment_id"], ["n", "s", "lf"], _poisson),
             _revenue_pooling(of_kind["revenue"].select(*KEYS, "n", "payments.*"))]
    differ = reduce(DataFrame.unionByName, [t.select("experiment_id", "n", "log_bf_differ") for t in tests])

    mean = F.col("total") / F.col("n")
    leaders = used.groupBy("experiment_id", "metric_kind").agg(
        F.max_by(F.struct("arm", mean.alias("mean")), F.struct(mean, -F.col("arm_index"))).alias("lead"),
        F.max(F.when(F.col("arm") == "control", mean)).alias("control"))
    allocation = allocation_check(arms.select(*KEYS, "c"), planned_arms(experiments)).select("experiment_id", "p_mismatch")
    card = leaders.join(differ, "experiment_id").join(allocation, "experiment_id").select(
        "experiment_id", "metric_kind", "n", "log_bf_differ", (1.0 / (1.0 + F.exp(-F.col("log_bf_differ")))).alias("p_differ"),
        F.col("lead.arm").alias("leading_arm"), (F.try_divide("lead.mean", "control") - 1.0).alias("lift"), "p_mismatch")
    return write_table(card, f"{base}/scorecard")


def sample_ratio_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: log Bayes factor that the realised arm allocation departs from the plan.

    Dirichlet(1) allocation against the fixed planned weights; observed lists
    each planned arm's share in plan order.
    """
    experiments = read_table(spark, data_dir, "experiments")
    t = clean_trials(read_table(spark, data_dir, "trials"), experiments)
    return allocation_check(t.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("c")), planned_arms(experiments))


def allocation_check(counts: DataFrame, plan: DataFrame) -> DataFrame:
    """The mismatch test from trial counts ``c`` per experiment and arm."""
    full = plan.join(counts, KEYS, "left").fillna(0, ["c"])
    g = full.groupBy("experiment_id").agg(
        F.sum("c").alias("n"),
        F.count(F.lit(1)).cast("int").alias("n_arms"),
        F.sum(lgamma(F.col("c").cast("double") + 1.0)).alias("_lgc"),
        F.sum(F.col("c") * F.log("arm_weight")).alias("_cw"),
        F.sort_array(F.collect_list(F.struct("arm_index", "c"))).alias("_alloc"),
    ).filter(F.col("n") >= 1)
    k = F.col("n_arms").cast("double")
    log_bf = lgamma(k) - lgamma(k + F.col("n").cast("double")) + F.col("_lgc") - F.col("_cw")
    return g.select(
        "experiment_id", "n", "n_arms",
        F.transform("_alloc", lambda x: x["c"].cast("double") / F.col("n").cast("double")).alias("observed"),
        log_bf.alias("log_bf_mismatch"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-log_bf))).alias("p_mismatch"),
    )


def approx_units_per_arm(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trial count and approximate distinct units per experiment and arm (HyperLogLog++)."""
    t = trials_of(spark, data_dir)
    return t.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("trials"),
        F.approx_count_distinct("unit_id", rsd).alias("units"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and day: how many records arrive more than an hour or a day late."""
    t = read_table(spark, data_dir, "trials").select("experiment_id", "ts", "received_ts")
    delay = F.unix_micros("received_ts") - F.unix_micros("ts")
    return (
        t.withColumn("day", utc_day(t, "ts")).withColumn("_delay", delay)
        .groupBy("experiment_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("_delay") > 3_600_000_000, 1)).alias("late_1h"),
            F.count(F.when(F.col("_delay") > 86_400_000_000, 1)).alias("late_1d"),
            F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
        )
    )


# ---------------------------------------------------------------- statistics tables

STATS_COLUMNS = ["experiment_id", "arm", "n_conv", "conv_sum", "n_act", "act_sum", "act_logfact",
                 "n_spend", "spend_sum", "spend_mean", "spend_m2"]


def sufficient_stats_frame(t: DataFrame) -> DataFrame:
    """Per experiment and arm: statistics of conversion, action counts and spend.

    A value that is null, NaN, infinite or out of support counts as missing
    for its own metric only.
    """
    conv = F.when(valid_converted(), F.col("converted").cast("long"))
    act = F.when(F.col("n_actions") >= 0, F.col("n_actions").cast("long"))
    spend = F.when(valid_spend(), F.col("spend"))
    return t.groupBy(*KEYS).agg(
        F.count(conv).alias("n_conv"),
        F.coalesce(F.sum(conv), F.lit(0).cast("long")).alias("conv_sum"),
        F.count(act).alias("n_act"),
        F.coalesce(F.sum(act), F.lit(0).cast("long")).alias("act_sum"),
        F.coalesce(F.sum(log_factorial(act)), F.lit(0.0)).alias("act_logfact"),
        F.count(spend).alias("n_spend"),
        F.coalesce(F.sum(spend), F.lit(0.0)).alias("spend_sum"),
        F.avg(spend).alias("spend_mean"),
        (F.var_pop(spend) * F.count(spend)).alias("spend_m2"),
    ).select(*STATS_COLUMNS)


def snapshot_sufficient_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialise per-arm sufficient statistics for later evidence jobs."""
    stats = sufficient_stats_frame(trials_of(spark, data_dir))
    return write_table(stats, out_dir or run_dir(spark, "sufficient_stats"))


def merge_stats(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two statistics tables by experiment and arm.

    Counts and sums add; means and centred sums of squares combine with the
    parallel-variance formula.  Arms present on one side only pass through.
    """
    s, b = stored.alias("s"), batch.alias("b")
    j = s.join(b, KEYS, "full_outer")

    def add(c: str, zero) -> Column:
        return F.coalesce(F.col(f"s.{c}"), F.lit(zero)) + F.coalesce(F.col(f"b.{c}"), F.lit(zero))

    ns, nb = F.coalesce(F.col("s.n_spend"), F.lit(0)), F.coalesce(F.col("b.n_spend"), F.lit(0))
    n = ns + nb
    ms, mb = F.col("s.spend_mean"), F.col("b.spend_mean")
    mean = F.when(nb == 0, ms).when(ns == 0, mb).otherwise((ns * ms + nb * mb) / n)
    delta = mb - ms
    m2 = F.when(nb == 0, F.col("s.spend_m2")).when(ns == 0, F.col("b.spend_m2")).otherwise(
        F.col("s.spend_m2") + F.col("b.spend_m2") + delta * delta * ns * nb / n)
    return j.select(
        *KEYS,
        add("n_conv", 0).alias("n_conv"), add("conv_sum", 0).alias("conv_sum"),
        add("n_act", 0).alias("n_act"), add("act_sum", 0).alias("act_sum"),
        add("act_logfact", 0.0).alias("act_logfact"),
        n.alias("n_spend"), add("spend_sum", 0.0).alias("spend_sum"),
        mean.alias("spend_mean"), m2.alias("spend_m2"),
    )


def merge_sufficient_stats(stats_dir: str, new_trials: DataFrame) -> DataFrame:
    """Fold a batch of cleaned trials into a stored statistics table and return its new version.

    ``stats_dir`` holds numbered versions of the table.  Only the latest one
    (one row per arm) and the new trials are read; old trials are not rescanned.
    The batch must hold trials that no earlier batch has counted: sums can't
    tell a correction of an old trial from a new one.
    """
    stored, batch = read_latest_version(new_trials.sparkSession, stats_dir), sufficient_stats_frame(new_trials)
    return write_next_version(batch if stored is None else merge_stats(stored, batch), stats_dir)


# ---------------------------------------------------------------- ingest and quarantine

CLEAN_COLUMNS = ["trial_id", "experiment_id", "arm", "unit_id", "ts", "received_ts", "converted",
                 "n_actions", "spend", "device", "channel", "country", "segment"]


def validated_trials(trials: DataFrame, experiments: DataFrame) -> DataFrame:
    """Latest receipt per trial with its cleaned arm, raw arm and first broken rule (null when valid)."""
    latest = latest_receipt(trials.drop("props"))
    plan = experiments.select("experiment_id", F.col("arms").alias("_arms"), F.lit(True).alias("_known"))
    j = latest.join(plan, "experiment_id", "left")
    cleaned = clean_text(F.col("arm"))
    planned = F.coalesce(F.array_contains(F.col("_arms"), cleaned), F.lit(False))
    reason = rejection_reason(planned, F.coalesce(F.col("_known"), F.lit(False)))
    return j.select(
        *[c for c in CLEAN_COLUMNS if c not in ("arm", "channel")],
        F.col("arm").alias("raw_arm"),
        cleaned.alias("arm"),
        F.lower(F.col("channel")).alias("channel"),
        reason.alias("reason"),
    )


def trial_rejects_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validated_trials(read_table(spark, data_dir, "trials"), read_table(spark, data_dir, "experiments"))
    return v.filter(F.col("reason").isNotNull()).select("trial_id", "experiment_id", "raw_arm", "reason")


def trial_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trials that fail validation, with the first rule each breaks; written as the quarantine table."""
    return write_table(trial_rejects_frame(spark, data_dir), out_dir or run_dir(spark, "trial_quarantine"))


def ingest_trials(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw trials, quarantine rejects and write the clean trial table.

    The clean table holds the latest receipt of every valid trial and is
    partitioned by experiment.  Rows are range-partitioned on (experiment_id,
    trial_id) before the write: each task writes a contiguous slice, so an
    experiment spans few files, and a hot experiment is split across several
    tasks instead of landing in one.  Both tables are overwritten, so a rerun
    on the same input gives the same tables.
    """
    base = out_dir or run_dir(spark, "ingest_trials")
    v = validated_trials(read_table(spark, data_dir, "trials"), read_table(spark, data_dir, "experiments"))
    # Both outputs and the range sampling read the validated rows: written once,
    # they survive lost executors and the deduplication shuffle runs once.
    v = write_table(v, run_dir(spark, "validated_trials"))
    write_table(v.filter(F.col("reason").isNotNull()).select("trial_id", "experiment_id", "raw_arm", "reason"), f"{base}/quarantine")
    clean = v.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    spread = clean.repartitionByRange("experiment_id", "trial_id")
    return write_table(spread, f"{base}/trials", partition_by=["experiment_id"]).select(*CLEAN_COLUMNS)


def revenue_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and arm: revenue per trial beyond that of control, with a 95% interval that assumes no shape for spend.

    The cleaned trials are written once, since means and weights both read them.
    """
    paid = trials_of(spark, data_dir).filter(valid_spend()).select("experiment_id", "arm", "unit_id", "spend")
    paid = write_table(paid, run_dir(spark, "revenue_lift"))
    return lift_intervals(paid, "experiment_id", "arm", "unit_id", "spend", "control").withColumnRenamed("mean_value", "revenue_per_trial")


def effect_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: the groups of trials in which the arms' effect on conversion differs from the rest, and the leading arm of each."""
    attributes = ["device", "channel", "country", "segment"]
    t = _conversions(trials_of(spark, data_dir)).withColumns({a: F.coalesce(clean_text(F.col(a)), F.lit("null")) for a in attributes})
    groups = effect_groups(t, "experiment_id", attributes)
    plan = read_table(spark, data_dir, "experiments").select("experiment_id", F.col("arms").alias("planned"))
    # The largest rate comes last, and of equal ones the arm that was planned first.
    rate = lambda a: F.struct((a["s"] / a["n"]).alias("rate"), (-F.array_position("planned", a["arm"])).alias("place"), a["arm"].alias("arm"))
    n = F.aggregate("arms", F.lit(0).cast("long"), lambda x, a: x + a["n"])
    return groups.join(plan, "experiment_id").select(
        "experiment_id", "conditions", n.alias("n"), differs(F.col("arms")).alias("log_bf_differ"),
        F.array_max(F.transform("arms", rate))["arm"].alias("leading_arm"))


def trial_attribute_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: the strongest dependencies among arm, conversion and trial attributes, without redundant links."""
    texts = ["device", "channel", "country", "segment"]
    t = _conversions(trials_of(spark, data_dir)).select(
        "experiment_id", "arm", F.col("converted").cast("string").alias("converted"), *[clean_text(F.col(c)).alias(c) for c in texts]).dropna()
    return strongest_tree(pair_evidence(t, "experiment_id", ["arm", "converted", *texts]), "experiment_id")


def decision_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: the chance that running it as long again would settle whether conversion differs between arms."""
    return decision_chances(_conversion_stats(trials_of(spark, data_dir), KEYS), "experiment_id")
