"""Writing job outputs as parquet tables under the output root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onsetkit.session import output_root


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}"


def write_table(df: DataFrame, name: str, root: str | None = None, partition_by=None) -> str:
    """Write ``df`` as table ``name`` (replacing an earlier copy) and return its path."""
    path = table_location(df.sparkSession, name, root)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def as_table(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as table ``name`` and return the written table."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, name, partition_by=partition_by))


def read_written(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    return spark.read.parquet(table_location(spark, name, root))
