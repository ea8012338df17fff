"""Band joins: equality on a key plus a time range, without a cross product.

The right side is bucketed by the floor of its time to ``bucket_micros``; each
left row is repeated once for every bucket its band can touch.  The join is
then an equi-join on (key, bucket) followed by the exact range test, so a key
with many rows is spread over its buckets and only rows that can pair are
compared.  Every pair is produced once, because a right row lies in exactly one
bucket.

:func:`lookback_join` is for windows that are summed up per left row: there each left
row lies in one bucket, so its pairs are grouped where they are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc


def band_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
              right_time: str, lower_micros: int, upper_micros: int,
              bucket_micros: int = tc.MICROS_PER_DAY,
              lower_inclusive: bool = True, upper_inclusive: bool = True,
              broadcast_left: bool = False) -> DataFrame:
    """Pairs with equal ``keys`` and ``left_time + lower <= right_time <= left_time + upper``
    (ends open when the matching ``*_inclusive`` flag is false).  NULL times
    never pair.  ``broadcast_left`` is for a left side of a checked size.  Columns of both sides are kept; they must not collide apart
    from ``keys``."""
    if upper_micros < lower_micros:
        raise ValueError("empty band")
    lt = F.col(left_time)
    lo_b = tc.floor_div(tc.epoch_micros(lt) + F.lit(lower_micros), bucket_micros)
    hi_b = tc.floor_div(tc.epoch_micros(lt) + F.lit(upper_micros), bucket_micros)
    l2 = left.where(lt.isNotNull()).withColumn("_band_bucket", F.explode(F.sequence(lo_b, hi_b)))
    r2 = right.withColumn("_band_bucket",
                          tc.floor_div(tc.epoch_micros(F.col(right_time)), bucket_micros))
    rt = F.col(right_time)
    lo = tc.add_micros(lt, lower_micros)
    hi = tc.add_micros(lt, upper_micros)
    cond_lo = (rt >= lo) if lower_inclusive else (rt > lo)
    cond_hi = (rt <= hi) if upper_inclusive else (rt < hi)
    if broadcast_left:
        l2 = F.broadcast(l2)
    joined = l2.join(r2, [*keys, "_band_bucket"], "inner").where(cond_lo & cond_hi)
    return joined.drop("_band_bucket")


#: Rows that one task gets of those dealt out in blocks, and the days that a block spans.
LOOKBACK_TASK_ROWS = 250_000
BLOCK_DAYS = 4


def block_of(time: str):
    """The block of days that ``time`` lies in."""
    return tc.floor_div(tc.epoch_micros(F.col(time)), BLOCK_DAYS * tc.MICROS_PER_DAY)


def in_blocks(rows: DataFrame, keys: list[str], time: str, reach_micros: int, n_rows: int) -> DataFrame:
    """``rows`` with ``block``, once for each block of days that holds a moment from ``time`` to
    ``time + reach``.  Rows of one key and block share a task, and there are as many tasks
    as ``n_rows`` asks for, so a task's memory doesn't grow with the table."""
    at = tc.epoch_micros(F.col(time))
    span = BLOCK_DAYS * tc.MICROS_PER_DAY
    blocks = F.sequence(tc.floor_div(at, span), tc.floor_div(at + F.lit(reach_micros), span))
    tasks = max(1, -(-n_rows // LOOKBACK_TASK_ROWS))
    return rows.where(F.col(time).isNotNull()).withColumn("block", F.explode(blocks)).repartition(tasks, *keys, "block")


def lookback_join(points: DataFrame, readings: DataFrame, keys: list[str], point_time: str,
                  reading_time: str, lookback_micros: int, n_readings: int) -> DataFrame:
    """Each point with the readings from ``lookback`` before it up to it, both ends included.
    Groups by ``keys``, ``block`` and more columns need no further shuffle.
    ``n_readings`` is about how many rows ``readings`` has."""
    placed = points.withColumn("block", block_of(point_time))
    pairs = in_blocks(readings, keys, reading_time, lookback_micros, n_readings).join(placed, [*keys, "block"])
    return pairs.where((F.col(reading_time) <= F.col(point_time)) & (F.col(reading_time) >= tc.add_micros(F.col(point_time), -lookback_micros)))
