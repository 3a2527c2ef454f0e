"""Compare the models of one group inside a single row.

When the candidate evidences of a group sit side by side in one row (the usual
case right after one aggregate), normalising and ranking them needs no window
and no shuffle: higher-order array functions do it per row.  This also works
in streaming queries, which do not support ranking windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_in_row(models: Sequence[tuple[str, Column]], log_prior: dict[str, float] | None = None) -> Column:
    """Array of struct(model, log_evidence, log_bf, posterior, rank).

    ``models`` pairs a model name with its log-evidence Column.  Models whose
    evidence is null are left out.  ``log_prior`` adds ln(prior) per model
    (uniform when omitted).  posterior = exp(u - max u) / sum exp(u - max u)
    with u = log_evidence + ln(prior); log_bf = log_evidence minus the largest
    log_evidence; rank 1 is the largest u, ties broken by model name.
    """
    log_prior = log_prior or {}
    items = [
        F.struct(
            F.lit(name).alias("model"),
            ev.cast("double").alias("log_evidence"),
            (ev.cast("double") + F.lit(float(log_prior.get(name, 0.0)))).alias("u"),
        )
        for name, ev in models
    ]
    valid = F.filter(F.array(*items), lambda x: x["log_evidence"].isNotNull())
    return rank_struct_array(valid)


def rank_struct_array(valid: Column) -> Column:
    """Normalise and rank an array of struct(model, log_evidence, u)."""
    max_u = F.array_max(F.transform(valid, lambda x: x["u"]))
    max_ev = F.array_max(F.transform(valid, lambda x: x["log_evidence"]))
    total = F.aggregate(valid, F.lit(0.0), lambda acc, x: acc + F.exp(x["u"] - max_u))

    def order(left: Column, right: Column) -> Column:
        return (
            F.when(left["u"] > right["u"], F.lit(-1))
            .when(left["u"] < right["u"], F.lit(1))
            .when(left["model"] < right["model"], F.lit(-1))
            .when(left["model"] > right["model"], F.lit(1))
            .otherwise(F.lit(0))
        )

    ordered = F.array_sort(valid, order)
    return F.transform(
        ordered,
        lambda x, i: F.struct(
            x["model"].alias("model"),
            x["log_evidence"].alias("log_evidence"),
            (x["log_evidence"] - max_ev).alias("log_bf"),
            (F.exp(x["u"] - max_u) / total).alias("posterior"),
            (i + F.lit(1)).cast("int").alias("rank"),
        ),
    )


def uniform_log_prior(names: Sequence[str]) -> dict[str, float]:
    return {name: -math.log(len(names)) for name in names}
