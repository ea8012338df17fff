"""Data profiles used to choose ranges, plan for skew and set streaming lateness.

Quantiles use ``percentile_approx`` and distinct counts ``approx_count_distinct``:
both are fixed-size sketches merged across partitions, so memory per item does
not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.sources.tables import Tables

# Sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
LATE_SECONDS = 3600


def vital_quantiles(chartevents: DataFrame, probs=(0.01, 0.5, 0.99)) -> DataFrame:
    """Per item: exact reading count and approximate 1st, 50th, 99th percentiles."""
    r = chartevents.where(F.col("valuenum").isNotNull())
    q = F.percentile_approx("valuenum", list(probs), QUANTILE_ACCURACY)
    return (r.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("itemid", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p99")))


def item_stay_counts(chartevents: DataFrame) -> DataFrame:
    """Per item: exact reading count and approximate number of distinct stays."""
    return chartevents.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct("stay_id", DISTINCT_RSD).cast("double").alias("n_stays"))


def arrival_lag_profile(chartevents: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per item: how many readings were filed, how many over ``late_seconds``
    after charting, and approximate median and 99th-percentile lag in seconds."""
    lag = F.timestamp_diff("MICROSECOND", F.col("charttime"), F.col("storetime")) / 1e6
    r = chartevents.where(F.col("storetime").isNotNull() & F.col("charttime").isNotNull()).select(
        "itemid", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.99], QUANTILE_ACCURACY)
    return (r.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"),
                                     F.count(F.when(F.col("lag") > late_seconds, 1)).alias("n_late"),
                                     q.alias("_q"))
            .select("itemid", "n", "n_late", F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p99")))


def vital_quantiles_job(spark, data_dir):
    return vital_quantiles(Tables(spark, data_dir).chartevents)


def item_stay_counts_job(spark, data_dir):
    return item_stay_counts(Tables(spark, data_dir).chartevents)


def arrival_lag_profile_job(spark, data_dir):
    return arrival_lag_profile(Tables(spark, data_dir).chartevents)
