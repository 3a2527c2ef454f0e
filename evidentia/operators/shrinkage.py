"""Learn a shared Beta prior from many conversion rates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.functions.special import digamma, trigamma


def fit_beta_prior(rates: DataFrame, n: str, s: str, max_steps: int = 200) -> tuple[float | None, float | None, float | None]:
    """The Beta(a, b) under which all rows together are likeliest, and the overall rate.

    Each row has ``n`` outcomes of which ``s`` are 1.  Newton steps in (ln a, ln b);
    each is one aggregate over ``rates``, which should be a written table.  a
    and b are None if rows vary no more than chance, where the likelihood keeps
    growing with a + b.  All are None for an empty table.
    """
    s_, n_ = F.col(s).cast("double"), F.col(n).cast("double")
    f_ = n_ - s_
    ones, zeros, pairs, both_one, both_zero = rates.agg(
        *[F.sum(c) for c in (s_, f_, n_ * (n_ - 1), s_ * (s_ - 1), f_ * (f_ - 1))]).first()
    if not ones or not zeros:
        return None, None, None if ones is None else float(ones > 0)
    rate = ones / (ones + zeros)
    # First term of the log likelihood in 1 / (a + b): its sign says from which side the limit is reached.
    if both_one / rate + both_zero / (1 - rate) <= pairs * (1 + 1e-12):
        return None, None, rate

    alike = both_one / pairs  # chance that two outcomes of a row are both 1
    size = (rate - alike) / (alike - rate**2) if alike > rate**2 else 1000.0
    at = np.log(np.clip(size, 0.1, 1e6) * np.array([rate, 1 - rate]))
    for _ in range(max_steps):
        a, b = (float(v) for v in np.exp(at))

        def change(of, a=a, b=b):
            return [F.sum(of(s_ + a) - of(F.lit(a))), F.sum(of(f_ + b) - of(F.lit(b))), F.sum(of(n_ + (a + b)) - of(F.lit(a + b)))]

        da, db, dn, daa, dbb, dnn = rates.agg(*change(digamma), *change(trigamma)).first()
        slope = np.array([a * (da - dn), b * (db - dn)])
        bend = np.array([[a * a * (daa - dnn), -a * b * dnn], [-a * b * dnn, b * b * (dbb - dnn)]]) + np.diag(slope)
        values, axes = np.linalg.eigh(bend)
        # Uphill along every axis, also where the surface bends the other way.
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(values), 1e-300))
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        at = at + step
        if np.abs(step).max() < 1e-8:
            return float(np.exp(at[0])), float(np.exp(at[1])), rate
    raise RuntimeError(f"no Beta prior found in {max_steps} steps")
