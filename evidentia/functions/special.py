"""Special functions as Spark Column expressions, and one for arrays inside tasks.

Spark SQL has no log-gamma, so it is built here from the Stirling series.
For z >= 10 the series below (terms up to z**-9) is accurate to about 2e-14
absolute; smaller arguments are shifted up by ten with the recurrence
lg(x) = lg(x + 10) - ln(x (x+1) ... (x+9)).  Everything stays inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LN_2PI = math.log(2.0 * math.pi)

# Coefficients of the Stirling series 1/(12z) - 1/(360z^3) + 1/(1260z^5)
# - 1/(1680z^7) + 1/(1188z^9).
_STIRLING = (1.0 / 12.0, 1.0 / 360.0, 1.0 / 1260.0, 1.0 / 1680.0, 1.0 / 1188.0)
_SHIFT = 10


def _as_col(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def _stirling(z: Column) -> Column:
    zi = F.lit(1.0) / z
    zi2 = zi * zi
    c1, c3, c5, c7, c9 = _STIRLING
    series = zi * (F.lit(c1) - zi2 * (F.lit(c3) - zi2 * (F.lit(c5) - zi2 * (F.lit(c7) - zi2 * F.lit(c9)))))
    return (z - F.lit(0.5)) * F.log(z) - z + F.lit(0.5 * LN_2PI) + series


def lgamma(x) -> Column:
    """Natural log of the gamma function for positive arguments.

    Python numbers are folded to a literal on the driver; Columns become a
    branch-free-for-large-x expression.  Non-positive input gives null.
    """
    if isinstance(x, (int, float)):
        return F.lit(math.lgamma(float(x)))
    x = _as_col(x).cast("double")
    shifted = x
    prod = x
    for i in range(1, _SHIFT):
        prod = prod * (x + F.lit(float(i)))
    shifted = _stirling(x + F.lit(float(_SHIFT))) - F.log(prod)
    return F.when(x >= F.lit(float(_SHIFT)), _stirling(x)).when(x > F.lit(0.0), shifted)


def log_factorial(k) -> Column:
    """ln(k!) for non-negative integer counts (lg(k + 1))."""
    return lgamma(_as_col(k).cast("double") + F.lit(1.0))


def _shifted_up(x: Column, series, power: int) -> tuple[Column, Column]:
    """``series`` at x + 10, and the terms 1 / (x + i)**power that lead there."""
    return series(F.lit(1.0) / (x + F.lit(float(_SHIFT)))), sum(F.lit(1.0) / (x + F.lit(float(i))) ** power for i in range(_SHIFT))


def digamma(x) -> Column:
    """Derivative of ``lgamma`` for positive arguments."""
    series, terms = _shifted_up(
        _as_col(x).cast("double"),
        lambda r: -F.log(r) - r / 2 - r**2 * (1 / 12 - r**2 * (1 / 120 - r**2 * (1 / 252 - r**2 / 240))), 1)
    return series - terms


def trigamma(x) -> Column:
    """Second derivative of ``lgamma`` for positive arguments."""
    series, terms = _shifted_up(
        _as_col(x).cast("double"),
        lambda r: r + r**2 / 2 + r**3 * (1 / 6 - r**2 * (1 / 30 - r**2 * (1 / 42 - r**2 / 30))), 2)
    return series + terms


def log_gamma(x: np.ndarray) -> np.ndarray:
    """``lgamma`` of an array of positive numbers, by the same series."""
    x = np.asarray(x, float)
    z = x + _SHIFT
    series = sum(sign * c / z ** (2 * i + 1) for i, (sign, c) in enumerate(zip((1, -1, 1, -1, 1), _STIRLING, strict=True)))
    return (z - 0.5) * np.log(z) - z + 0.5 * LN_2PI + series - np.log(np.prod([x + i for i in range(_SHIFT)], axis=0))
