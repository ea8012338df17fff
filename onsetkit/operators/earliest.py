"""Keep one row per group: the first (or last) in a given order.

Implemented as ``min``/``max`` over a struct whose leading fields are the sort
keys, so the choice is made by a partial (map-side) aggregate and a hot group
is reduced before the shuffle, never sorted whole in one task.  Ties on every
sort key are broken by the remaining columns, so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_fields(order) -> list[Column]:
    fields = []
    for i, item in enumerate(order):
        if isinstance(item, tuple):
            col, nulls_last = item
        else:
            col, nulls_last = item, False
        col = F.col(col) if isinstance(col, str) else col
        if nulls_last:
            fields.append(col.isNull().alias(f"_k{i}n"))
        fields.append(col.alias(f"_k{i}"))
    return fields


def first_per_group(df: DataFrame, by: list[str], order: list, keep: list[str] | None = None,
                    last: bool = False) -> DataFrame:
    """One row per ``by`` group: the row that sorts first in ``order`` (NULLs
    first unless an item is given as ``(column, True)`` for NULLs last).  With
    ``last=True`` the row that sorts last is kept.  Output columns are ``by``
    then ``keep`` (default: all other columns)."""
    if keep is None:
        keep = [c for c in df.columns if c not in by]
    payload = [F.col(c).alias(c) for c in keep]
    agg = F.max if last else F.min
    packed = agg(F.struct(*_key_fields(order), *payload)).alias("_pick")
    return df.groupBy(*by).agg(packed).select(*by, *[F.col(f"_pick.{c}").alias(c) for c in keep])
