"""Information criteria and predictive scores from pointwise log-likelihoods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def information_criteria(n: Column, k: Column, log_lik: Column) -> dict[str, Column]:
    """AIC, AICc (null when n <= k + 1) and BIC; lower is better."""
    n_d, k_d = n.cast("double"), k.cast("double")
    aic = F.lit(2.0) * k_d - F.lit(2.0) * log_lik
    aicc = F.when(n_d > k_d + 1.0, aic + F.lit(2.0) * k_d * (k_d + 1.0) / (n_d - k_d - 1.0))
    bic = k_d * F.log(n_d) - F.lit(2.0) * log_lik
    return {"aic": aic, "aicc": aicc, "bic": bic}


def pointwise_waic(draws: DataFrame, by: list[str], obs: str = "obs_id", log_lik: str = "log_lik") -> DataFrame:
    """Per group and observation: draw count S, lppd_i and p_i.

    lppd_i = ln(mean over draws of exp(log_lik)), computed as
    max + ln(mean(exp(log_lik - max))) so it does not underflow; p_i is the
    sample variance of log_lik over draws.  Observations with one draw are
    dropped.  The caller should have the draws clustered by (by, obs) so the
    window and the aggregate share one shuffle.
    """
    w = Window.partitionBy(*by, obs)
    with_max = draws.withColumn("_m", F.max(log_lik).over(w))
    per_obs = with_max.groupBy(*by, obs).agg(
        F.count(F.lit(1)).alias("S"),
        F.first("_m").alias("_m"),
        F.avg(F.exp(F.col(log_lik) - F.col("_m"))).alias("_mean_rel"),
        F.var_samp(log_lik).alias("p_i"),
    )
    return per_obs.filter(F.col("S") >= 2).select(
        *by, obs, "S", (F.col("_m") + F.log(F.col("_mean_rel"))).alias("lppd_i"), "p_i")

