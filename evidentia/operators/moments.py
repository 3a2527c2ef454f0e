"""Per-group sufficient statistics.

All statistics are plain Spark aggregates, so they are computed partially on
each partition before the shuffle and only one small row per group and
partition crosses the network.  Second moments use Spark's centred-moment
aggregate (``var_pop``), which merges partial results stably instead of
subtracting large sums of squares.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evidentia.functions.special import log_factorial


def real_moments(x: Column, prefix: str = "") -> list[Column]:
    """Count, sum, mean and centred sum of squares (m2) of a real column."""
    n = F.count(x)
    return [
        n.alias(f"{prefix}n"),
        F.sum(x).alias(f"{prefix}sum"),
        F.avg(x).alias(f"{prefix}mean"),
        (F.var_pop(x) * n).alias(f"{prefix}m2"),
    ]


def count_moments(x: Column, prefix: str = "") -> list[Column]:
    """Count, sum and summed ln(x!) of a count column."""
    return [
        F.count(x).alias(f"{prefix}n"),
        F.sum(x.cast("long")).alias(f"{prefix}sum"),
        F.sum(log_factorial(x)).alias(f"{prefix}logfact"),
    ]

