"""Suspicion, onset and feature tables that are kept current as rows arrive.

Each table has an ``apply``: it takes one batch of new rows, computes the patients (or
stays) that the batch touches anew from all their rows so far, and replaces these in the stored
table.  After every batch the table equals one built from everything received.
Batches may arrive in any order, and a batch applied again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onsetkit import schemas
from onsetkit.plans import features as FE
from onsetkit.plans.onset import onset_cohort
from onsetkit.plans.suspicion import suspected_infection
from onsetkit.session import cut_lineage
from onsetkit.sources.bucketed import BUCKETS, BucketedTable, ReceivedRows


def _distinct(key: str, *rows: DataFrame) -> DataFrame:
    """The keys that occur in any of ``rows``, computed once."""
    found = reduce(DataFrame.unionByName, [r.select(key) for r in rows])
    return cut_lineage(found.where(F.col(key).isNotNull()).distinct())


class SuspicionTable:
    """Suspected infections by patient."""

    INPUTS = {"antibiotic": schemas.ANTIBIOTIC, "microbiologyevents": schemas.MICROBIOLOGYEVENTS}

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.received = {name: ReceivedRows(spark, f"{root}/{name}", "subject_id", schema, buckets) for name, schema in self.INPUTS.items()}
        nothing = [spark.createDataFrame([], schema) for schema in self.INPUTS.values()]
        self.table = BucketedTable(spark, f"{root}/suspicion", "subject_id", suspected_infection(*nothing).schema, buckets)

    def apply(self, batch_id: int, antibiotic: DataFrame, microbiologyevents: DataFrame) -> list[int]:
        """Returns the buckets rewritten."""
        batch = {"antibiotic": antibiotic, "microbiologyevents": microbiologyevents}
        for name, rows in batch.items():
            self.received[name].add(rows, batch_id)
        patients = _distinct("subject_id", *batch.values())
        return self.table.replace(patients, suspected_infection(*[self.received[name].read(patients) for name in batch]))


class OnsetTable:
    """Onsets by patient, with the time at which a stay's onset was first known."""

    INPUTS = {**SuspicionTable.INPUTS, "sofa": schemas.SOFA}

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        keys = {"antibiotic": "subject_id", "microbiologyevents": "subject_id", "sofa": "stay_id"}
        self.received = {name: ReceivedRows(spark, f"{root}/{name}", keys[name], schema, buckets) for name, schema in self.INPUTS.items()}
        # Scores name a stay only; its patient is known from the prescriptions.
        pair = T.StructType([schemas.ANTIBIOTIC["stay_id"], schemas.ANTIBIOTIC["subject_id"]])
        self.stays = ReceivedRows(spark, f"{root}/stays", "stay_id", pair, buckets)
        nothing = [spark.createDataFrame([], schema) for schema in self.INPUTS.values()]
        self.columns = onset_cohort(*nothing).schema
        self.table = BucketedTable(spark, f"{root}/onset", "subject_id", T.StructType([*self.columns.fields, T.StructField("first_detected_at", T.TimestampNTZType())]), buckets)
        moved = T.StructType([T.StructField("stay_id", T.LongType()), *[T.StructField(c, T.TimestampNTZType()) for c in ("previous_sofa_time", "sofa_time")]])
        self.changes = ReceivedRows(spark, f"{root}/changes", "stay_id", moved, 1)

    def apply(self, batch_id: int, antibiotic: DataFrame, microbiologyevents: DataFrame, sofa: DataFrame) -> list[int]:
        """Returns the buckets rewritten.  Stays whose onset appears or moves are kept in ``changes``."""
        batch = {"antibiotic": antibiotic, "microbiologyevents": microbiologyevents, "sofa": sofa}
        for name, rows in batch.items():
            self.received[name].add(rows, batch_id)
        self.stays.add(antibiotic.where(F.col("stay_id").isNotNull()).select("stay_id", "subject_id").distinct(), batch_id)
        scored = self.stays.read(_distinct("stay_id", sofa))
        patients = _distinct("subject_id", antibiotic, microbiologyevents, scored)
        given = cut_lineage(self.received["antibiotic"].read(patients))
        scores = self.received["sofa"].read(_distinct("stay_id", given))
        fresh = onset_cohort(given, self.received["microbiologyevents"].read(patients), scores)

        arrival = {"antibiotic": "starttime", "microbiologyevents": "storetime", "sofa": "endtime"}
        times = reduce(DataFrame.unionByName, [batch[name].select(F.max(c).alias("at")) for name, c in arrival.items()])
        known = self.table.read(patients).select("stay_id", F.col("sofa_time").alias("previous_sofa_time"), F.col("first_detected_at").alias("detected"))
        found = cut_lineage(fresh.join(known, "stay_id", "left").withColumn("first_detected_at", F.coalesce("detected", F.lit(times.agg(F.max("at")).first()[0]))))
        self.changes.add(found.where(~F.col("sofa_time").eqNullSafe(F.col("previous_sofa_time"))), batch_id)
        return self.table.replace(patients, found)

    def onsets(self) -> DataFrame:
        return self.table.read().select(*self.columns.names)


class FeatureTable:
    """Binned vital features of fixed onsets, as readings arrive, however late."""

    def __init__(self, spark: SparkSession, root: str, cohort: DataFrame, buckets: int = BUCKETS):
        self.anchors = FE.onset_anchors(cohort)
        readings = FE.code_mapping(spark.createDataFrame([], schemas.CHARTEVENTS))
        self.received = ReceivedRows(spark, f"{root}/readings", "stay_id", readings.schema, buckets)
        self.table = BucketedTable(spark, f"{root}/vital_features", "stay_id", FE.binned_features(readings, self.anchors).schema, buckets)

    def apply(self, batch_id: int, chartevents: DataFrame) -> list[int]:
        """Returns the buckets rewritten.  Only readings before an onset are kept."""
        self.received.add(FE.in_lookback(FE.code_mapping(chartevents), self.anchors, FE.LOOKBACK_HOURS), batch_id)
        batch = self.received.of_batch(batch_id)
        stays = _distinct("stay_id", batch)
        return self.table.replace(stays, FE.binned_features(self.received.read(stays), self.anchors))
