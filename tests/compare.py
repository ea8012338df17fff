"""Helpers that compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import functools
import math
import os
import tempfile

import duckdb
import pandas as pd
from onsetkit.schemas import TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) and x is not pd.NaT
                         else None for x in rec))
    return out


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b):
    """Equal, but for floats that were rounded to different sides."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]
