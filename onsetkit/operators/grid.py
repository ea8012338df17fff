"""Anchor-aligned time grids and filling them from readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc


def anchor_grid(anchors: DataFrame, keys: list[str], anchor: str, lookback_minutes: int,
                step_minutes: int, time_out: str = "bin_start", index_out: str = "grid_k") -> DataFrame:
    """For each anchor row, one row per grid point ``anchor - lookback + k * step``
    for k = 0 .. lookback/step (the last point is the anchor when the step
    divides the lookback).  Built with ``explode(sequence)``: no join."""
    if lookback_minutes < 0 or step_minutes <= 0:
        raise ValueError("lookback must be >= 0 and step > 0")
    n = lookback_minutes // step_minutes
    start = tc.add_minutes(F.col(anchor), -lookback_minutes)
    return (anchors.select(*keys, anchor, F.explode(F.sequence(F.lit(0), F.lit(n))).alias(index_out))
            .withColumn(time_out, tc.add_micros(start, F.col(index_out).cast("bigint")
                                                * F.lit(step_minutes * tc.MICROS_PER_MINUTE))))


def grid_index(time, anchor, lookback_minutes: int, step_minutes: int):
    """Index k of the grid cell ``[start + k*step, start + (k+1)*step)`` holding
    ``time``, with ``start = anchor - lookback``; negative before the grid."""
    start = tc.add_minutes(F.col(anchor) if isinstance(anchor, str) else anchor, -lookback_minutes)
    micros = F.timestamp_diff("MICROSECOND", start, F.col(time) if isinstance(time, str) else time)
    return tc.floor_div(micros, step_minutes * tc.MICROS_PER_MINUTE).cast("int")
