"""Read the input tables with their declared schemas.

A table named ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a
folder of parquet parts).  Reading with the declared schema keeps every job
independent of inference and lets Catalyst prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onsetkit import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).chartevents``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
