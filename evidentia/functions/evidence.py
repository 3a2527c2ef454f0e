"""Closed-form log marginal likelihoods of conjugate models.

Every function takes sufficient statistics (Columns or numbers) and returns a
Column.  Evidence is for the ordered observations: no binomial or multinomial
coefficient.  Gamma priors use shape ``a`` and rate ``b``; the normal model
uses a normal-inverse-gamma prior with mean ``m0``, prior sample size ``k0``
and inverse-gamma shape ``a`` and scale ``b`` on the variance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from evidentia.functions.special import LN_2PI, _as_col, lgamma


def _check_prior(**params: float) -> None:
    for name, value in params.items():
        if not (isinstance(value, (int, float)) and math.isfinite(value) and value > 0):
            raise ValueError(f"prior parameter {name} must be a positive finite number, got {value!r}")


def beta_bernoulli(n, s, a: float = 1.0, b: float = 1.0) -> Column:
    """Beta(a, b) prior, n 0/1 outcomes of which s are 1."""
    _check_prior(a=a, b=b)
    n, s = _as_col(n).cast("double"), _as_col(s).cast("double")
    const = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return lgamma(s + F.lit(a)) + lgamma(n - s + F.lit(b)) - lgamma(n + F.lit(a + b)) + F.lit(const)


def beta_bernoulli_prior_cols(n, s, a: Column, b: Column) -> Column:
    """Beta-Bernoulli evidence where the prior varies per row (a, b Columns)."""
    n, s = _as_col(n).cast("double"), _as_col(s).cast("double")
    return (
        lgamma(a + s) + lgamma(b + n - s) - lgamma(a + b + n)
        - lgamma(a) - lgamma(b) + lgamma(a + b)
    )


def gamma_poisson(n, s, sum_log_factorial, a: float = 1.0, b: float = 1.0) -> Column:
    """Gamma(a, rate b) prior on a Poisson rate; s = sum of counts,
    sum_log_factorial = sum of ln(x!)."""
    _check_prior(a=a, b=b)
    n, s = _as_col(n).cast("double"), _as_col(s).cast("double")
    const = a * math.log(b) - math.lgamma(a)
    return F.lit(const) + lgamma(s + F.lit(a)) - (s + F.lit(a)) * F.log(n + F.lit(b)) - _as_col(sum_log_factorial)


def gamma_exponential(n, s, a: float = 1.0, b: float = 1.0) -> Column:
    """Gamma(a, rate b) prior on an exponential rate; s = sum of amounts."""
    _check_prior(a=a, b=b)
    n, s = _as_col(n).cast("double"), _as_col(s).cast("double")
    const = a * math.log(b) - math.lgamma(a)
    return F.lit(const) + lgamma(n + F.lit(a)) - (n + F.lit(a)) * F.log(s + F.lit(b))


def normal_gamma(n, mean, m2, m0: float = 0.0, k0: float = 1.0, a: float = 1.0, b: float = 1.0) -> Column:
    """Normal model with unknown mean and variance, normal-inverse-gamma prior.

    m2 is the sum of squared deviations from the mean (n * var_pop).
    """
    _check_prior(k0=k0, a=a, b=b)
    n = _as_col(n).cast("double")
    mean, m2 = _as_col(mean).cast("double"), _as_col(m2).cast("double")
    a_n = F.lit(a) + n / F.lit(2.0)
    dev = mean - F.lit(float(m0))
    b_n = F.lit(b) + m2 / F.lit(2.0) + F.lit(k0) * n * dev * dev / (F.lit(2.0) * (F.lit(k0) + n))
    return (
        lgamma(a_n) - F.lit(math.lgamma(a)) + F.lit(a * math.log(b))
        - a_n * F.log(b_n) - n * F.lit(LN_2PI / 2.0)
        + F.log(F.lit(k0) / (F.lit(k0) + n)) / F.lit(2.0)
    )


def dirichlet_term(count, alpha: float = 1.0) -> Column:
    """Per-category term lg(alpha + c) - lg(alpha) of the Dirichlet-categorical evidence."""
    _check_prior(alpha=alpha)
    return lgamma(_as_col(count).cast("double") + F.lit(alpha)) - F.lit(math.lgamma(alpha))


def dirichlet_total(n, levels, alpha: float = 1.0, term_sum=None) -> Column:
    """lg(K alpha) - lg(K alpha + n) + sum of per-category terms."""
    k_alpha = _as_col(levels).cast("double") * F.lit(alpha)
    out = lgamma(k_alpha) - lgamma(k_alpha + _as_col(n).cast("double"))
    if term_sum is not None:
        out = out + _as_col(term_sum)
    return out
