"""Helpers to compare a Spark result with a DuckDB result or plain rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["experiments", "trials", "sensors", "readings", "samples", "vectors", "draws", "fit_points",
          "predictions", "model_reports", "events", "documents", "labels", "embeddings", "lineitem"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm_value(x) for x in v]
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def _sort_key(row, idx):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in (row[i] for i in idx))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-7, atol: float = 1e-7):
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (list(actual.columns), columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    idx = [columns.index(k) for k in keys]
    a = sorted(rows(actual, columns), key=lambda r: _sort_key(r, idx))
    e = sorted(rows(expected, columns), key=lambda r: _sort_key(r, idx))
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, rtol, atol), f"{c}: {x!r} != {y!r} in row {ra} vs {re_}"
