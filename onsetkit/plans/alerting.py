"""What alerting policies would have done with recorded risk scores.

A policy is a threshold and a silence: a score that reaches the threshold raises an alert
unless the stay had one less than so many hours before.  Whether a score is silenced
depends on the alert before it, so a stay's scores are replayed in order.  They stream
through a task that remembers only the last alert of each policy; a stay with a long
record so takes time, but no memory.  All else comes from plain aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc
from onsetkit.operators.median import exact_median
from onsetkit.sources.tables import Tables

THRESHOLDS = [0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
SILENCE_HOURS = [0, 4, 12, 24]


def scored_points(scores: DataFrame) -> DataFrame:
    """Each scored run, stay and time once, with its highest score and label."""
    return scores.where(F.col("score").isNotNull()).groupBy("run", "stay_id", "score_time").agg(F.max("score").alias("score"), F.max("label").alias("label"))


def raised_alerts(points: DataFrame, thresholds: list[float], silence_hours: list[int]) -> DataFrame:
    """run, threshold, silence_hours, n_alerts and n_true (alerts with label 1), for the
    policies that raise any.  ``points`` holds each run, stay and time once."""
    levels, silences = np.array(thresholds), np.array(silence_hours) * tc.MICROS_PER_HOUR
    policies = [(th, s) for th in thresholds for s in silence_hours]

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stay, last = None, None
        for batch in batches:
            reached = batch["score"].to_numpy()[:, None, None] >= levels[:, None]
            alerts = np.zeros((len(batch), len(thresholds), len(silence_hours)), dtype=bool)
            for i, (run, stay_id, time) in enumerate(zip(batch["run"], batch["stay_id"], batch["time"])):
                if (run, stay_id) != stay:
                    stay, last = (run, stay_id), np.full(alerts.shape[1:], np.iinfo(np.int64).min // 2)
                alerts[i] = reached[i] & (time - last >= silences)
                last[alerts[i]] = time
            for run, rows in batch.groupby("run").indices.items():
                true = alerts[rows][batch["label"].to_numpy()[rows] == 1]
                yield pd.DataFrame(policies, columns=["threshold", "silence_hours"]).assign(
                    run=run, n_alerts=alerts[rows].sum(axis=0).ravel(), n_true=true.sum(axis=0).ravel())

    high = points.where(F.col("score") >= min(thresholds)).select("run", "stay_id", tc.epoch_micros("score_time").alias("time"), "score", "label")
    ordered = high.repartition("run", "stay_id").sortWithinPartitions("run", "stay_id", "time")
    counted = ordered.mapInPandas(replay, "run string, threshold double, silence_hours int, n_alerts bigint, n_true bigint")
    return counted.groupBy("run", "threshold", "silence_hours").agg(F.sum("n_alerts").alias("n_alerts"), F.sum("n_true").alias("n_true"))


def caught_stays(points: DataFrame, thresholds: list[float]) -> DataFrame:
    """Per run and threshold: scored stay days, stays with an outcome, those with an
    alert at or before it, and the median hours between.  No silence delays a first alert."""
    outcome = F.min(F.when(F.col("label") == 1, F.col("score_time"))).alias("outcome")
    first = [F.min(F.when(F.col("score") >= th, F.col("score_time"))).alias(f"first{i}") for i, th in enumerate(thresholds)]
    daily = points.groupBy("run", "stay_id", tc.day_of("score_time").alias("day")).agg(outcome, *first)
    stays = daily.groupBy("run", "stay_id").agg(F.count("day").alias("days"), *[F.min(c).alias(c) for c in daily.columns[3:]])
    alerts = F.array(*[F.struct(F.lit(th).alias("threshold"), F.col(f"first{i}").alias("alert")) for i, th in enumerate(thresholds)])
    per_threshold = stays.select("run", "days", "outcome", F.inline(alerts)).withColumn(
        "lead", F.when(F.col("alert") <= F.col("outcome"), tc.hours_between("alert", "outcome")))
    counts = per_threshold.groupBy("run", "threshold").agg(
        F.sum("days").alias("days"), F.count("outcome").alias("n_outcome_stays"), F.count("lead").alias("n_caught"))
    return counts.join(exact_median(per_threshold, ["run", "threshold"], "lead", "median_lead_hours"), ["run", "threshold"], "left")


def alert_policy_simulation(scores: DataFrame, thresholds: list[float] = THRESHOLDS, silence_hours: list[int] = SILENCE_HOURS) -> DataFrame:
    """The alarm burden of every policy and the outcomes it would have caught early, one
    row per run and policy, also for a policy without alerts."""
    points = scored_points(scores)
    policies = caught_stays(points, thresholds).withColumn("silence_hours", F.explode(F.array(*map(F.lit, silence_hours))))
    found = policies.join(raised_alerts(points, thresholds, silence_hours), ["run", "threshold", "silence_hours"], "left")
    n_alerts = F.coalesce("n_alerts", F.lit(0).cast("bigint"))
    return found.select("run", "threshold", "silence_hours", n_alerts.alias("n_alerts"), (n_alerts / F.col("days")).alias("alerts_per_day"),
                        F.when(n_alerts > 0, F.col("n_true") / n_alerts).alias("precision"), "n_outcome_stays", "n_caught", "median_lead_hours")


def alert_policy_simulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_policy_simulation(Tables(spark, data_dir).risk_scores)
