"""Column expressions used by every operator."""

from evidentia.functions.special import lgamma, log_factorial, LN_2PI
from evidentia.functions.evidence import (
    beta_bernoulli,
    gamma_poisson,
    gamma_exponential,
    normal_gamma,
)
from evidentia.functions.ranking import rank_in_row
from evidentia.functions.timecols import utc_day

__all__ = [
    "lgamma",
    "log_factorial",
    "LN_2PI",
    "beta_bernoulli",
    "gamma_poisson",
    "gamma_exponential",
    "normal_gamma",
    "rank_in_row",
    "utc_day",
]
