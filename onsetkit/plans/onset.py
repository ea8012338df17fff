"""Sepsis onset: the first suspected infection with organ dysfunction nearby.

Organ-failure scores arrive precomputed per stay and hour; rows with a total of
at least 2 qualify.  A suspicion (in the ICU, with a time) pairs with a
qualifying score of the same stay whose interval ends from 48 h before to 24 h
after the suspicion.  Per stay the first pair is the onset.

Plan: the band join is an equi-join on (stay, day of the score's end) with each
suspicion repeated over the days its band touches, and the first pair per stay
is a partial aggregate (``min`` over a struct of the sort keys), so a stay with
a long record is never handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc
from onsetkit.operators.bandjoin import band_join
from onsetkit.operators.earliest import first_per_group
from onsetkit.plans.suspicion import suspected_infection, suspected_infection_job
from onsetkit.sources.sink import as_table
from onsetkit.sources.tables import Tables

MIN_SOFA = 2
BAND_BEFORE_HOURS = 48
BAND_AFTER_HOURS = 24

COMPONENTS = ["respiration", "coagulation", "liver", "cardiovascular", "cns", "renal"]

ONSET_COLUMNS = [
    "subject_id", "stay_id", "antibiotic_time", "culture_time", "suspected_infection_time",
    "sofa_time", "sofa_score", *COMPONENTS, "sepsis3",
]


def organ_dysfunction(sofa: DataFrame, min_score: int = MIN_SOFA) -> DataFrame:
    """Score rows whose 24-hour total is at least ``min_score``, renamed.  The
    total is taken as given, not recomputed."""
    return sofa.where(F.col("sofa_24hours") >= min_score).select(
        "stay_id", "starttime", "endtime",
        *[F.col(f"{c}_24hours").alias(c) for c in COMPONENTS],
        F.col("sofa_24hours").alias("sofa_score"))


def suspicion_score_pairs(suspicion: DataFrame, scores: DataFrame,
                          before_hours: int = BAND_BEFORE_HOURS,
                          after_hours: int = BAND_AFTER_HOURS) -> DataFrame:
    """All (in-ICU suspicion, qualifying score) pairs of a stay whose score ends
    within ``[t - before, t + after]`` of the suspicion time t, ends inclusive."""
    left = suspicion.where(F.col("stay_id").isNotNull())
    return band_join(left, scores, ["stay_id"], "suspected_infection_time", "endtime",
                     -before_hours * tc.MICROS_PER_HOUR, after_hours * tc.MICROS_PER_HOUR)


def onset_from(suspicion: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per stay with a pair: the first by suspected_infection_time,
    antibiotic_time, culture_time, endtime, ab_id, starttime, sofa_score."""
    pairs = suspicion_score_pairs(suspicion, scores).withColumn(
        "sepsis3", (F.col("sofa_score") >= MIN_SOFA) & (F.col("suspected_infection") == 1))
    order = ["suspected_infection_time", "antibiotic_time", "culture_time", "endtime", "ab_id",
             "starttime", "sofa_score"]
    keep = ["subject_id", "antibiotic_time", "culture_time", "suspected_infection_time",
            "endtime", "sofa_score", *COMPONENTS, "sepsis3"]
    first = first_per_group(pairs, ["stay_id"], order, keep)
    return first.withColumnRenamed("endtime", "sofa_time").select(*ONSET_COLUMNS)


def onset_cohort(abx: DataFrame, micro: DataFrame, sofa: DataFrame) -> DataFrame:
    """Onset per ICU stay from raw prescriptions, cultures and scores."""
    return onset_from(suspected_infection(abx, micro), organ_dysfunction(sofa))


def first_suspicion_per_stay(suspicion: DataFrame) -> DataFrame:
    """The first suspected infection (suspected = 1, in the ICU) of each stay."""
    s = suspicion.where((F.col("suspected_infection") == 1) & F.col("stay_id").isNotNull())
    order = ["suspected_infection_time", "antibiotic_time", "culture_time", "ab_id"]
    keep = [c for c in s.columns if c != "stay_id"]
    out = first_per_group(s, ["stay_id"], order, keep)
    return out.select(*suspicion.columns)


def onset_of(t: Tables) -> DataFrame:
    return onset_cohort(t.antibiotic, t.microbiologyevents, t.sofa)


# Entry points of (spark, data_dir) -------------------------------------------------

def organ_dysfunction_job(spark, data_dir):
    return organ_dysfunction(Tables(spark, data_dir).sofa)


def onset_cohort_job(spark, data_dir):
    """Store the suspicion table and, from it, the onset table, which is returned."""
    suspicion = suspected_infection_job(spark, data_dir)
    return as_table(onset_from(suspicion, organ_dysfunction(Tables(spark, data_dir).sofa)), "onset_cohort")


def band_join_job(spark, data_dir):
    t = Tables(spark, data_dir)
    pairs = suspicion_score_pairs(suspected_infection(t.antibiotic, t.microbiologyevents),
                                  organ_dysfunction(t.sofa))
    return pairs.select("subject_id", "stay_id", "ab_id", "suspected_infection_time",
                        "starttime", "endtime", "sofa_score")


def earliest_per_entity_job(spark, data_dir):
    t = Tables(spark, data_dir)
    return first_suspicion_per_stay(suspected_infection(t.antibiotic, t.microbiologyevents))


# Reference SQL (DuckDB) for the jobs above, over the input tables as views.

ORGAN_DYSFUNCTION_SQL = """
SELECT stay_id, starttime, endtime,
       respiration_24hours AS respiration, coagulation_24hours AS coagulation,
       liver_24hours AS liver, cardiovascular_24hours AS cardiovascular,
       cns_24hours AS cns, renal_24hours AS renal, sofa_24hours AS sofa_score
FROM sofa WHERE sofa_24hours >= 2
"""
