"""Helpers shared by the corpus operators: stored intermediates, joins that
broadcast only behind a size check, and gapless numbering without one big sort."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onsetkit.session import checkpoint_root

#: Most rows of a narrow table (a few numbers a row, so under 64 MB) that are broadcast.
BROADCAST_ROWS = 1_000_000

#: Rows that one task numbers at most, on average.
NUMBERING_ROWS = 100_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name for ``name`` in the shared folder of the cluster."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table, so that
    later steps neither recompute it nor depend on one executor's disk.  Rows are
    kept apart by the columns ``folders``, so that some can be read without the rest."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` rows, else
    unmarked, which leaves a shuffle join.  ``table`` must be stored and narrow:
    its count then comes from file metadata."""
    return F.broadcast(table) if table.count() <= rows else table


def numbered(table: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each ``group``.

    Rows are dealt by a hash of ``order`` to chunks of about ``NUMBERING_ROWS``;
    each chunk is numbered by itself and starts where the chunks before it end,
    so no task sorts a whole group.  ``table`` must be stored."""
    chunks = table.count() // NUMBERING_ROWS + 1
    dealt = table.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
        .select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_chunk").alias("_c"),
                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    same: Column = F.col("_chunk") == F.col("_c")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    within = F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(*order))
    return (
        dealt.withColumn("_row", within).join(starts, same)
        .withColumn(name, (F.col("_start") + F.col("_row") - 1).cast("long"))
        .select(*table.columns, name)
    )
