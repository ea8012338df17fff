"""Per-bin summaries of time-stamped readings.

One aggregation computes the summary statistics together with the first and
last reading of each bin.  First and last are ``min``/``max`` over
``struct(time, value)``, so ties at the same time resolve to the smallest value
first and the largest value last; the aggregate runs partially before the
shuffle, so a stay with many readings is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc


def summary_columns(value: str = "valuenum", time: str = "charttime",
                    when: Column | None = None, suffix: str = "") -> list[Column]:
    """Aggregate expressions for min, max, mean, sample std, count and the
    first/last reading.  With ``when`` only rows meeting it take part."""
    v = F.col(value)
    t = F.col(time)
    if when is not None:
        v = F.when(when, v)
        t = F.when(when, t)
        pair = F.when(when, F.struct(F.col(time).alias("t"), F.col(value).alias("v")))
        count = F.count(F.when(when, F.lit(1)))
    else:
        pair = F.struct(F.col(time).alias("t"), F.col(value).alias("v"))
        count = F.count(F.lit(1))
    first = F.min(pair)
    last = F.max(pair)
    return [
        F.min(v).alias("min_val" + suffix),
        F.max(v).alias("max_val" + suffix),
        F.avg(v).alias("mean_val" + suffix),
        F.stddev_samp(v).alias("std_val" + suffix),
        count.alias("count_val" + suffix),
        first.getField("v").alias("first_val" + suffix),
        last.getField("v").alias("last_val" + suffix),
        first.getField("t").alias("first_time" + suffix),
        last.getField("t").alias("last_time" + suffix),
    ]


def bin_summary(readings: DataFrame, keys: list[str], value: str = "valuenum",
                time: str = "charttime") -> DataFrame:
    """One row per ``keys`` group with :func:`summary_columns`."""
    return readings.groupBy(*keys).agg(*summary_columns(value, time))


def endpoint_slope(first_val="first_val", last_val="last_val", first_time="first_time",
                   last_time="last_time") -> Column:
    """Change between the first and last reading per whole second between them;
    NULL when they are at the same second.  Not a fitted line."""
    secs = tc.whole_units_between("SECOND", first_time, last_time)
    return F.try_divide(F.col(last_val) - F.col(first_val),
                        F.when(secs != 0, secs).cast("double"))


def with_previous(df: DataFrame, by: list[str], order: str, value: str = "last_val",
                  prev: str = "prev_last_val", delta: str = "delta_last") -> DataFrame:
    """Add the value of the previous row of the same group (across gaps) and the
    change from it.  Runs on bins, not raw readings, so a group holds at most
    one row per bin."""
    w = Window.partitionBy(*by).orderBy(order)
    return (df.withColumn(prev, F.lag(value).over(w))
              .withColumn(delta, F.col(value) - F.col(prev)))


def priority_pick(readings: DataFrame, keys: list[str], source: str, priorities: list[int],
                  value: str = "valuenum", time: str = "charttime",
                  source_out: str = "vital_source_type") -> DataFrame:
    """Per ``keys`` group, the whole summary of the best source present, where
    ``priorities`` lists source codes best first.  Sources are never blended:
    each source is summarised on its own rows, in one aggregation with
    conditional aggregates, and the first source with readings is taken."""
    if not priorities:
        raise ValueError("priorities must not be empty")
    aggs = []
    for i, code in enumerate(priorities):
        aggs += summary_columns(value, time, when=F.col(source) == F.lit(code), suffix=f"_{i}")
    grouped = readings.where(F.col(source).isin(priorities)).groupBy(*keys).agg(*aggs)
    names = ["min_val", "max_val", "mean_val", "std_val", "count_val",
             "first_val", "last_val", "first_time", "last_time"]

    def pick(name):
        expr = None
        for i in reversed(range(len(priorities))):
            col = F.col(f"{name}_{i}")
            expr = col if expr is None else F.when(F.col(f"count_val_{i}") > 0, col).otherwise(expr)
        return expr.alias(name)

    src = None
    for i in reversed(range(len(priorities))):
        lit = F.lit(priorities[i]).cast("int")
        src = lit if src is None else F.when(F.col(f"count_val_{i}") > 0, lit).otherwise(src)
    return grouped.select(*keys, *[pick(n) for n in names], src.alias(source_out))
