"""Exact per-group median without holding a group's values in one task.

Values are ranked within their group by the bucketed numbering operator (the
bucket is the value's floor, monotone in the value), the group sizes give the
middle rank(s), and the median is the mean of the one or two middle values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.operators.numbering import sequence_number


def exact_median(df: DataFrame, by: list[str], value: str, out: str = "median") -> DataFrame:
    """One row per ``by`` group having non-NULL values: the exact median (the
    mean of the two middle values when their number is even)."""
    v = df.where(F.col(value).isNotNull()).select(*by, value)
    ranked = sequence_number(v, by, [F.col(value)], F.floor(F.col(value)).cast("bigint"), "_rank")
    sizes = v.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(sizes, by)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = j.where((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*by).agg(F.avg(value).alias(out))
