"""Joins that broadcast the small side only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on broadcast rows: a one-row-per-stay cohort of a few narrow
# columns stays well under 100 MB at this size.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def has_at_most(tables: DataFrame | list[DataFrame], max_rows: int) -> bool:
    """True when ``tables`` (one or several) have no more than ``max_rows`` rows
    together.  Each task counts its own rows, and a stored table is counted from
    its metadata."""
    if isinstance(tables, DataFrame):
        tables = [tables]
    return sum(t.count() for t in tables) <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               bound: DataFrame | list[DataFrame] | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row
    count is checked to be at most ``max_rows``.  ``bound`` may name one or
    several DataFrames known to have at least as many rows together as ``small``
    but cheap to count (raw tables whose counts come from file metadata); the check
    then counts them instead of computing ``small``.  Beyond the bound the join is a
    shuffle join, where adaptive execution splits skewed keys."""
    fits = has_at_most(small if bound is None else bound, max_rows)
    if fits:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
