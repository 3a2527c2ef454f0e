"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_day(df: DataFrame, column: str) -> Column:
    """UTC calendar day of a timestamp column as a DateType Column.

    TimestampType values are instants, so the day is taken from epoch
    microseconds; TimestampNTZType values are read as UTC wall-clock time.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(F.col(column))
    micros = F.unix_micros(F.col(column))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))

