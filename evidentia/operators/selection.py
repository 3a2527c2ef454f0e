"""DataFrame-level model selection API.

These functions take observation rows (a batch or, where noted, a streaming
DataFrame) and return evidence, comparison and fit tables.  They compose the
operators of this package: one partial aggregate per group, then per-group
arithmetic on the summaries.  ``by`` is a list of grouping columns; an empty
list means the whole table.

Families: ``bernoulli`` (0/1), ``poisson`` (counts), ``exponential``
(non-negative amounts), ``normal`` (real values, unknown mean and variance).
Out-of-support values raise an error; null values are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from evidentia.functions.evidence import beta_bernoulli, gamma_exponential, gamma_poisson, normal_gamma
from evidentia.functions.ranking import rank_in_row
from evidentia.functions.special import log_factorial
from evidentia.operators import categorical, changepoint, compare, criteria, crossval, gram, latent, linear, logistic
from evidentia.operators.pooling import categorical_pooling_test, normal_pooling_test
from evidentia.operators.pooling import pooling_test as pooled

FAMILIES = ("bernoulli", "poisson", "exponential", "normal")

_ALL = "_all_rows"


def _checked(x: Column, family: str) -> Column:
    """The value column with out-of-support values turned into an error."""
    if family == "bernoulli":
        bad = ~x.isin(0, 1)
    elif family == "poisson":
        bad = (x < 0) | (x != F.floor(x))
    elif family == "exponential":
        bad = F.isnan(x) | (x < 0) | (F.abs(x) == F.lit(float("inf")))
    elif family == "normal":
        bad = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    else:
        raise ValueError(f"family must be one of {FAMILIES}")
    return F.when(bad, F.raise_error(F.lit(f"value out of support for the {family} model"))).otherwise(x)


def family_stats(df: DataFrame, x: str, by: list[str], families: tuple[str, ...] | list[str]) -> list[Column]:
    """Aggregates covering the sufficient statistics of every family listed."""
    v = F.col(x)
    aggs = [F.count(v).alias("n")]
    if "bernoulli" in families:
        aggs.append(F.sum(_checked(v, "bernoulli").cast("double")).alias("_s_bern"))
    if "poisson" in families:
        aggs.append(F.sum(_checked(v, "poisson").cast("double")).alias("_s_pois"))
        aggs.append(F.sum(log_factorial(v)).alias("_lf_pois"))
    if "exponential" in families:
        aggs.append(F.sum(_checked(v, "exponential").cast("double")).alias("_s_exp"))
    if "normal" in families:
        aggs.append(F.avg(_checked(v, "normal").cast("double")).alias("_mean"))
        aggs.append((F.var_pop(v.cast("double")) * F.count(v)).alias("_m2"))
    return aggs


def family_evidence(family: str, priors: dict | None = None) -> Column:
    """Log evidence Column of one family over the aggregates of ``family_stats``."""
    p = priors or {}
    if family == "bernoulli":
        return beta_bernoulli(F.col("n"), F.col("_s_bern"), **p)
    if family == "poisson":
        return gamma_poisson(F.col("n"), F.col("_s_pois"), F.col("_lf_pois"), **p)
    if family == "exponential":
        return gamma_exponential(F.col("n"), F.col("_s_exp"), **p)
    if family == "normal":
        return normal_gamma(F.col("n"), F.col("_mean"), F.col("_m2"), **p)
    raise ValueError(f"family must be one of {FAMILIES}")


def _groups(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    return (df, by) if by else (df.withColumn(_ALL, F.lit(0)), [_ALL])


def _evidence(df: DataFrame, x: str, by: list[str], family: str, priors: dict) -> DataFrame:
    src, keys = _groups(df.filter(F.col(x).isNotNull()), by)
    stats = src.groupBy(*keys).agg(*family_stats(src, x, keys, [family]))
    out = stats.filter(F.col("n") > 0).select(*keys, F.lit(family).alias("model"), "n",
                                              family_evidence(family, priors).alias("log_evidence"))
    return out if by else out.drop(_ALL)


def bernoulli_evidence(df: DataFrame, x: str, by: list[str], a: float = 1.0, b: float = 1.0) -> DataFrame:
    """Beta(a, b)-Bernoulli log evidence of a 0/1 column per group."""
    return _evidence(df, x, by, "bernoulli", {"a": a, "b": b})


def poisson_evidence(df: DataFrame, x: str, by: list[str], a: float = 1.0, b: float = 1.0) -> DataFrame:
    """Gamma(a, rate b)-Poisson log evidence of a count column per group."""
    return _evidence(df, x, by, "poisson", {"a": a, "b": b})


def exponential_evidence(df: DataFrame, x: str, by: list[str], a: float = 1.0, b: float = 1.0) -> DataFrame:
    """Gamma(a, rate b)-exponential log evidence of a non-negative column per group."""
    return _evidence(df, x, by, "exponential", {"a": a, "b": b})


def normal_evidence(df: DataFrame, x: str, by: list[str], m0: float = 0.0, k0: float = 1.0,
                    a: float = 1.0, b: float = 1.0) -> DataFrame:
    """Normal-inverse-gamma log evidence of a real column per group."""
    return _evidence(df, x, by, "normal", {"m0": m0, "k0": k0, "a": a, "b": b})


def categorical_evidence(df: DataFrame, x: str, by: list[str], levels: int, alpha: float = 1.0) -> DataFrame:
    """Dirichlet(alpha)-categorical log evidence of a category column with ``levels`` categories."""
    src, keys = _groups(df.filter(F.col(x).isNotNull()), by)
    out = categorical.dirichlet_evidence(src, keys, F.col(x), levels=levels, alpha=alpha)
    out = out.select(*keys, F.lit("categorical").alias("model"), "n", "log_evidence")
    return out if by else out.drop(_ALL)


def compare_models(evidence: DataFrame, by: list[str], model_prior: str | None = None) -> DataFrame:
    """Posterior model probability, log Bayes factor against the best and rank per group.

    ``model_prior`` names a column of prior weights (normalised per group;
    a model of weight 0 has posterior 0); uniform when None.  Groups whose models disagree on ``n`` are dropped.
    """
    from pyspark.sql import Window

    ev = evidence
    log_prior = None
    if model_prior:
        w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
        share = F.try_divide(model_prior, F.sum(model_prior).over(w))
        ev = ev.withColumn("_log_prior", F.when(share == 0, F.lit(float("-inf"))).otherwise(F.log(share)))
        log_prior = "_log_prior"
    out = compare.compare_models(ev, by, log_prior=log_prior, check_n="n" if "n" in ev.columns else None)
    return out.drop("_log_prior") if model_prior else out


def _category_counts(src: DataFrame, keys: list[str], x: str, levels: int | None) -> DataFrame:
    if levels is None:
        raise ValueError("the categorical family needs levels, the number of possible categories")
    return src.groupBy(*keys, x).agg(F.count(F.lit(1)).alias("c"))


def pooling_test(df: DataFrame, x: str, arm: str, by: list[str], family: str, levels: int | None = None,
                 priors: dict | None = None) -> DataFrame:
    """Log Bayes factor that arms differ against one shared parameter, per group (A/B/n test).

    The categorical family needs ``levels``, the number of possible categories.
    ``priors`` sets the family's prior parameters by name, as in its evidence
    function; those left out keep their defaults.
    """
    src, keys = _groups(df.filter(F.col(x).isNotNull() & F.col(arm).isNotNull()), by)
    if family == "categorical":
        counts = _category_counts(src, [*keys, arm], x, levels).withColumn("_levels", F.lit(levels))
        out = categorical_pooling_test(counts, keys, arm, x, "_levels", **(priors or {}))
        return out if by else out.drop(_ALL)
    stats = src.groupBy(*keys, arm).agg(*family_stats(src, x, keys, [family]))
    if family == "normal":
        out = normal_pooling_test(stats.withColumnsRenamed({"_mean": "mean", "_m2": "m2"}), keys, **(priors or {}))
    else:
        cols = ["n"] + [c for c in stats.columns if c.startswith("_s_") or c.startswith("_lf_")]
        out = pooled(stats, keys, cols, lambda c: _select_family(family, c, priors or {}))
    out = out.select(*keys, "n", "n_arms", "log_bf_differ")
    return out if by else out.drop(_ALL)


def _select_family(family: str, c: dict, priors: dict) -> Column:
    if family == "bernoulli":
        return beta_bernoulli(c["n"], c["_s_bern"], **priors)
    if family == "poisson":
        return gamma_poisson(c["n"], c["_s_pois"], c["_lf_pois"], **priors)
    return gamma_exponential(c["n"], c["_s_exp"], **priors)


def independence_test(df: DataFrame, x: str, y: str, by: list[str], alpha: float = 1.0) -> DataFrame:
    """Log Bayes factor of association between two categorical columns per group."""
    used = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return categorical.independence_test(used, by, F.col(x), F.col(y), alpha=alpha)


def information_criteria(df: DataFrame, log_lik: str, n_params: str, by: list[str]) -> DataFrame:
    """AIC, AICc and BIC per group and model from per-row log-likelihoods at the maximum."""
    keys = [*by, "model"] if "model" in df.columns and "model" not in by else by
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.first(n_params).alias("n_params"),
                              F.sum(log_lik).alias("log_lik"))
    ic = criteria.information_criteria(F.col("n"), F.col("n_params"), F.col("log_lik"))
    return g.select(*keys, "n", "n_params", "log_lik", *[c.alias(k) for k, c in ic.items()])


def waic(draws: DataFrame, by: list[str], obs: str = "obs_id", log_lik: str = "log_lik") -> DataFrame:
    """WAIC per group (and model) from a table of pointwise log-likelihoods of posterior draws."""
    keys = [*by, "model"] if "model" in draws.columns and "model" not in by else by
    pw = criteria.pointwise_waic(draws.repartition(*keys, obs), keys, obs, log_lik)
    g = pw.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_obs"), F.max("S").cast("int").alias("n_draws"),
                              F.sum("lppd_i").alias("lppd"), F.sum("p_i").alias("p_waic"))
    return g.withColumn("waic", F.lit(-2.0) * (F.col("lppd") - F.col("p_waic")))


def cv_score(df: DataFrame, x: str, fold: str, by: list[str], family: str, levels: int | None = None,
             priors: dict | None = None) -> DataFrame:
    """K-fold joint log predictive score of a conjugate model per group, with no refitting.

    The categorical family needs ``levels``, the number of possible categories.
    ``priors`` sets the family's prior parameters by name, as in its evidence
    function; those left out keep their defaults.
    """
    src, keys = _groups(df.filter(F.col(x).isNotNull() & F.col(fold).isNotNull()), by)
    if family == "categorical":
        out = crossval.cv_categorical(_category_counts(src, [*keys, fold], x, levels), keys, fold, x, levels, **(priors or {}))
        return out if by else out.drop(_ALL)
    stats = src.groupBy(*keys, fold).agg(*family_stats(src, x, keys, [family]))
    if family == "normal":
        out = crossval.cv_normal(stats.select(*keys, fold, "n", F.col("_mean").alias("mean"), F.col("_m2").alias("m2")), keys,
                                  **(priors or {}))
    else:
        cols = ["n"] + [c for c in stats.columns if c.startswith("_s_") or c.startswith("_lf_")]
        out = crossval.cv_additive(stats, keys, cols, lambda c: _select_family(family, c, priors or {}))
    out = out.select(*keys, "n", "n_folds", "cv_score")
    return out if by else out.drop(_ALL)


def model_average(predictions: DataFrame, comparison: DataFrame, row_id: str, by: list[str]) -> DataFrame:
    """Posterior-weighted predictive mean and variance per row.

    ``predictions`` has by, model, row_id, pred_mean, pred_var; ``comparison``
    has by, model and posterior (as from ``compare_models``).
    """
    from evidentia.plans.studies import model_average as mixture

    weights = comparison.select(*by, "model", F.col("posterior").alias("_w"))
    joined = predictions.join(weights, [*by, "model"])
    return mixture(joined, [*by, row_id], "pred_mean", "pred_var", "_w")


def linear_evidence(df: DataFrame, y: str, models: dict[str, list[str]], by: list[str],
                    lam: float = 1.0, a: float = 1.0, b: float = 1.0) -> DataFrame:
    """Conjugate Bayesian linear fit and log evidence of each named feature list per group.

    ``models`` maps a name to its columns; '1' is the intercept.  Rows with a
    null in y or any column used by any model are dropped once, so every
    model sees the same rows.
    """
    cols = sorted({c for cs in models.values() for c in cs if c != linear.INTERCEPT})
    src, keys = _groups(df.dropna(subset=[y, *cols]), by)
    moments = gram.cross_moments(src, keys, {**{c: F.col(c) for c in cols}, "__y": F.col(y)})
    fits = linear.linear_fits(moments, keys, [linear.Candidate(n, tuple(c)) for n, c in models.items()],
                              y="__y", lam=lam, a=a, b=b)
    return fits if by else fits.drop(_ALL)


def linear_predict(df: DataFrame, fit: DataFrame, by: list[str], features: list[str] | None = None) -> DataFrame:
    """Posterior predictive Student-t (location, scale2, df, variance) of every row under each fit.

    Every feature named in ``fit`` must be a column of ``df``; rows with a
    null in a model's features get no prediction from that model.  ``features``
    lists the columns that the fits use; without it, any numeric column may be one.
    """
    rows = df if by else df.withColumn(_ALL, F.lit(0))
    keys = by or [_ALL]
    joined = rows.join(fit if by else fit.withColumn(_ALL, F.lit(0)), keys)
    numeric = [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in by]
    names = sorted(set(numeric if features is None else features) - {linear.INTERCEPT})
    x = F.transform("features", lambda c: F.when(c == F.lit(linear.INTERCEPT), F.lit(1.0)).otherwise(
        _lookup(c, names, F.lit(None).cast("double"))))
    joined = joined.withColumn("_x", x).filter(~F.exists("_x", lambda v: v.isNull()))
    pred = linear.student_t_prediction(F.col("_x"), F.col("mean"), F.col("cov"), F.col("a_n"), F.col("b_n"))
    out = joined.select(*df.columns, "model", *[c.alias(k) for k, c in pred.items()])
    return out


def _lookup(name: Column, columns: list[str], default: Column) -> Column:
    out = default
    for c in columns:
        out = F.when(name == F.lit(c), F.col(c).cast("double")).otherwise(out)
    return out


def subset_search(df: DataFrame, y: str, features: list[str], by: list[str], g: float | None = None) -> DataFrame:
    """g-prior Bayes factor and posterior of every feature subset, and each feature's inclusion probability.

    Returns (subsets, inclusion) DataFrames.
    """
    from pyspark.sql import Window

    src, keys = _groups(df.dropna(subset=[y, *features]), by)
    moments = gram.cross_moments(src, keys, {**{c: F.col(c) for c in features}, "__y": F.col(y)})
    bf = linear.subset_bayes_factors(moments, keys, features, y="__y", g=g)
    w = Window.partitionBy(*keys)
    subsets = bf.withColumn("_m", F.max("log_bf").over(w)).withColumn(
        "posterior", F.exp(F.col("log_bf") - F.col("_m")) / F.sum(F.exp(F.col("log_bf") - F.col("_m"))).over(w)).drop("_m")
    incl = subsets.select(*keys, "posterior", "features", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    incl = incl.groupBy(*keys, "feature").agg(F.sum(F.when(F.array_contains("features", F.col("feature")),
                                                           F.col("posterior")).otherwise(0.0)).alias("inclusion"))
    return (subsets, incl) if by else (subsets.drop(_ALL), incl.drop(_ALL))


def relevance_regression(df: DataFrame, y: str, features: list[str], by: list[str], max_iter: int = 200,
                         intercept: bool = True) -> DataFrame:
    """Per-feature prior precisions set by maximising evidence; irrelevant features are pruned."""
    src, keys = _groups(df.dropna(subset=[y, *features]), by)
    moments = gram.cross_moments(src, keys, {**{c: F.col(c) for c in features}, "__y": F.col(y)})
    columns = ([linear.INTERCEPT] if intercept else []) + features
    labels = (["intercept"] if intercept else []) + features
    out = linear.relevance_regression(moments, keys, columns, labels, y="__y", max_iter=max_iter)
    return out if by else out.drop(_ALL)


def logistic_evidence(df: DataFrame, y: str, models: dict[str, list[str]], by: list[str] | None = None,
                      lam: float = 1.0) -> DataFrame:
    """Laplace-approximate evidence of logistic regressions of a 0/1 column on each feature list."""
    cols = sorted({c for cs in models.values() for c in cs if c != linear.INTERCEPT})
    used = df.dropna(subset=[y, *cols])
    return logistic.logistic_evidence(used, by or [], y, {k: tuple(v) for k, v in models.items()}, lam=lam)


def _vectors_of(df: DataFrame, features: str, dim: int) -> DataFrame:
    """Rows whose vector has ``dim`` values, none of them NaN or null."""
    return df.filter((F.size(features) == dim) & ~F.exists(features, lambda v: v.isNull() | F.isnan(v)))


def select_pca_rank(df: DataFrame, features: str, dim: int, max_rank: int | None = None,
                    by: list[str] | None = None) -> DataFrame:
    """BIC of probabilistic PCA for ranks 0..max_rank of an array column with ``dim`` values; other rows are skipped."""
    by = by or []
    table = latent.pca_rank_table(gram.vector_moments(_vectors_of(df, features, dim), by, features, dim), by, dim)
    return table if max_rank is None else table.filter(F.col("rank") <= max_rank)


def select_mixture_size(df: DataFrame, features: str, dim: int, ks: list[int], seed: int = 7,
                        by: list[str] | None = None) -> DataFrame:
    """BIC for each number of full-covariance Gaussian components of an array column with ``dim`` values (EM on Spark)."""
    src, keys = _groups(_vectors_of(df, features, dim), by or [])
    out = latent.gaussian_mixture_bic(src, keys, features, dim, list(ks), seed=seed)
    return out if by else out.drop(_ALL)


def change_point(df: DataFrame, x: str, ts: str, bucket: str, by: list[str], family: str,
                 priors: dict | None = None) -> DataFrame:
    """Posterior over no change and each single change bucket per group.

    ``bucket`` is 'day' (UTC calendar days of ``ts``) or the name of a column
    holding an orderable bucket.  ``priors`` sets the family's prior parameters
    by name, the same on both sides of a split.
    """
    from evidentia.functions.timecols import utc_day

    src = df.filter(F.col(x).isNotNull())
    b = utc_day(src, ts) if bucket == "day" else F.col(bucket)
    stats = changepoint.bucket_stats(src, by, b, _checked(F.col(x), family), family)
    return changepoint.change_point(stats, by, family, **(priors or {})).select(*by, "change_bucket", "score", "posterior")


def monitor_evidence(df: DataFrame, x: str, ts: str, by: list[str], families: list[str],
                     window: str | None = None, slide: str | None = None, watermark: str | None = None,
                     priors: dict[str, dict] | None = None) -> DataFrame:
    """Evidence and posterior of each family per group, running or per event-time window.

    Works on batch and streaming DataFrames alike: one aggregate per group (and
    window), then an in-row ranking, which needs no window function.  A model
    whose data are out of its support (negative values for the exponential
    model) is left out of the group's comparison.  ``priors`` maps a family to
    its prior parameters; those left out keep their defaults.
    """
    prior = {f: (priors or {}).get(f, {}) for f in FAMILIES}
    src = df.withWatermark(ts, watermark) if watermark else df
    src = src.filter(F.col(x).isNotNull() & ~F.isnan(F.col(x).cast("double")))
    keys = list(by)
    if window:
        src = src.withColumn("_w", F.window(ts, window, slide) if slide else F.window(ts, window))
        keys = keys + ["_w"]
    v = F.col(x).cast("double")
    aggs = [F.count(v).alias("n"), F.sum(v).alias("_s"), F.avg(v).alias("_mean"),
            (F.var_pop(v) * F.count(v)).alias("_m2"), F.min(v).alias("_min"), F.max(v).alias("_max")]
    if "poisson" in families:
        aggs.append(F.sum(F.when((v >= 0) & (v == F.floor(v)), log_factorial(v))).alias("_lf"))
        aggs.append(F.sum(F.when((v < 0) | (v != F.floor(v)), 1).otherwise(0)).alias("_nonint"))
    if "bernoulli" in families:
        aggs.append(F.sum(F.when(~v.isin(0.0, 1.0), 1).otherwise(0)).alias("_nonbin"))
    agg = src.groupBy(*keys).agg(*aggs)
    ev = {
        "bernoulli": F.when(F.col("_nonbin") == 0, beta_bernoulli(F.col("n"), F.col("_s"), **prior["bernoulli"]))
        if "bernoulli" in families else None,
        "poisson": F.when(F.col("_nonint") == 0, gamma_poisson(F.col("n"), F.col("_s"), F.col("_lf"), **prior["poisson"]))
        if "poisson" in families else None,
        "exponential": F.when(F.col("_min") >= 0, gamma_exponential(F.col("n"), F.col("_s"), **prior["exponential"])),
        "normal": normal_gamma(F.col("n"), F.col("_mean"), F.col("_m2"), **prior["normal"]),
    }
    ranked = rank_in_row([(f, ev[f]) for f in families])
    head = [*by] + ([F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")] if window else [])
    return agg.select(*head, "n", F.inline(ranked))
