"""Dense 1-based numbering of rows within an entity, split by time bucket.

A plain ``row_number()`` over ``partitionBy(entity)`` sorts all rows of an
entity in one task, so one patient holding a third of the rows would hold a
third of the work.  Here rows are numbered within (entity, bucket) instead,
where the bucket is a coarse value that never decreases along the sort order
(e.g. the day of the first sort key).  A small aggregate of rows per
(entity, bucket) gives each bucket its offset, so a hot entity is spread over
as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(df: DataFrame, by: list[str], order: list[Column], bucket: Column,
                    name: str = "seq") -> DataFrame:
    """Add ``name``: the row's 1-based position among rows with the same ``by``
    values, in ``order``.  ``bucket`` must be monotone in ``order`` (rows of an
    earlier bucket sort before rows of a later one) and never NULL."""
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"_o_{k}") for k in by],
                            F.col("_bucket").alias("_o_bucket"),
                            F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    w_row = Window.partitionBy(*by, "_bucket").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(w_row))
    # NULL-safe: rows whose entity is NULL form one entity of their own.
    cond = F.col("_bucket") == F.col("_o_bucket")
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    return (numbered.join(offsets, cond, "inner")
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_offset", "_o_bucket", *[f"_o_{k}" for k in by]))
