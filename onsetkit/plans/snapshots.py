"""Every ICU stay hour by hour, as it was known at the time.

Records are filed minutes to days after what they describe.  A model that is trained
or tested on the final tables sees values that nobody had yet.  A snapshot counts a
record only from the hour in which it had both happened and been filed.

All limits of a snapshot lie on full hours.  So readings are first reduced to one row per
stay, hour charted and hour filed; that row, not each reading, is then repeated for the
twelve hours that it is part of, and a long stay is spread over its hours.  Readings are
dealt out in blocks of days first: both steps then sort only what one task was dealt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc
from onsetkit.functions.codes import FEATURE_VITAL_ITEMS
from onsetkit.operators.bandjoin import block_of, in_blocks
from onsetkit.plans.features import LOOKBACK_HOURS, code_mapping_with
from onsetkit.plans.suspicion import grew_organism
from onsetkit.plans.training import usable_notes
from onsetkit.sources.sink import as_table
from onsetkit.sources.tables import Tables

VITALS = list(FEATURE_VITAL_ITEMS)
STAYS_PER_TASK = 2_000


def _full_hour_from(time: Column) -> Column:
    """The first full hour at or after ``time``."""
    return tc.add_micros(time, F.pmod(-tc.epoch_micros(time), F.lit(tc.MICROS_PER_HOUR)))


def _known_from(time: str) -> Column:
    """When a record of ``time`` counts: once it has happened and is filed.  Never, if
    it wasn't filed; from filing on, if it has no time of its own."""
    return F.when(F.col("storetime").isNotNull(), F.greatest("storetime", time))


def stay_hours(icustays: DataFrame, chartevents: DataFrame) -> DataFrame:
    """The stays' ids and ``intime`` with ``end`` and ``as_of``, each full hour after ``intime``
    and up to the end: ``outtime``, or the last reading of a stay that is still open."""
    last = chartevents.groupBy("stay_id").agg(F.max("charttime").alias("_last"))
    stays = icustays.join(last, "stay_id", "left").select("stay_id", "subject_id", "hadm_id", "intime", F.coalesce("outtime", "_last").alias("end"))
    before = tc.floor_to(F.col("intime"), tc.MICROS_PER_HOUR)
    hours = tc.whole_units_between("HOUR", before, F.col("end"))
    # The stays fit one task, their hours don't.
    dealt = stays.where(hours >= 1).repartition(max(1, -(-icustays.count() // STAYS_PER_TASK)), "stay_id")
    return dealt.withColumn("as_of", F.explode(F.sequence(F.lit(1).cast("bigint"), hours))).withColumn("as_of", tc.add_hours(before, F.col("as_of")))


def known_vitals(chartevents: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per stay and full hour, of the readings charted in the hours before: each vital's
    latest value known by then (ties: filed last, then largest), and how many readings
    were known and how many were not yet filed."""
    readings = code_mapping_with(chartevents, ["storetime"])
    latest = [F.max(F.when(F.col("vital") == v, F.struct("charttime", "storetime", "valuenum"))).alias(v) for v in VITALS]
    timed = readings.select("stay_id", "vital", "charttime", "storetime", "valuenum", _full_hour_from(F.col("charttime")).alias("charted"),
                            _full_hour_from(_known_from("charttime")).alias("known_from"))
    dealt = in_blocks(timed, ["stay_id"], "charted", (lookback_hours - 1) * tc.MICROS_PER_HOUR, chartevents.count())
    hourly = dealt.groupBy("stay_id", "block", "charted", "known_from").agg(F.count(F.lit(1)).alias("n"), *latest)
    seen = hourly.withColumn("as_of", F.explode(F.sequence(F.lit(0), F.lit(lookback_hours - 1)))).withColumn("as_of", tc.add_hours("charted", F.col("as_of")))
    seen = seen.where(block_of("as_of") == F.col("block"))
    known = F.coalesce(F.col("known_from") <= F.col("as_of"), F.lit(False))
    found = seen.groupBy("stay_id", "block", "as_of").agg(
        *[F.max(F.when(known, F.col(v))).alias(v) for v in VITALS],
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("n_known"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("n_unfiled"))
    return found.select("stay_id", "as_of", *[F.col(v)["valuenum"].alias(v) for v in VITALS], "n_known", "n_unfiled")


def known_notes(hours: DataFrame, notes: DataFrame) -> DataFrame:
    """``n_notes`` per admission and hour of ``hours``: its notes known by then.  The running
    total is taken over one row per admission and hour, however many notes there are."""
    new = usable_notes(notes).select("hadm_id", _full_hour_from(_known_from("charttime")).alias("as_of"), F.lit(1).alias("n"), F.lit(0).alias("wanted"))
    asked = hours.select("hadm_id", "as_of", F.lit(0).alias("n"), F.lit(1).alias("wanted"))
    hourly = new.where(F.col("as_of").isNotNull()).unionByName(asked).groupBy("hadm_id", "as_of").agg(F.sum("n").alias("n"), F.max("wanted").alias("wanted"))
    so_far = Window.partitionBy("hadm_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("n_notes", F.sum("n").over(so_far)).where(F.col("wanted") == 1).select("hadm_id", "as_of", "n_notes")


def positive_cultures_known(hours: DataFrame, micro: DataFrame) -> DataFrame:
    """Per stay, when the first positive culture taken during it was known.  Cultures meet
    the days of a stay, so a patient with many of both is spread over the days."""
    taken = F.coalesce(F.col("charttime"), tc.midnight("chartdate"))
    grown = micro.where(grew_organism()).select("subject_id", "storetime", taken.alias("taken")).select(
        "subject_id", "taken", _known_from("taken").alias("known"), tc.day_of("taken").alias("day"))
    first, last = tc.day_of("intime"), tc.day_of("end")
    days = hours.select("stay_id", "subject_id", "intime", "end").distinct().withColumn("day", F.explode(F.sequence(first, last)))
    during = days.join(grown, ["subject_id", "day"]).where(F.col("taken").between(F.col("intime"), F.col("end")))
    return during.groupBy("stay_id").agg(F.min("known").alias("first_positive"))


def point_in_time_snapshots(t: Tables) -> DataFrame:
    """One row per stay and full hour with what was known then: the latest vitals of the
    last twelve hours, notes, positive cultures and whether an antibiotic was started.
    Records filed later show in ``n_unfiled`` only."""
    hours = stay_hours(t.icustays, t.chartevents)
    given = t.antibiotic.groupBy("stay_id").agg(F.min("starttime").alias("first_given"))

    def by_then(time: str) -> Column:
        return F.coalesce(F.col(time) <= F.col("as_of"), F.lit(False))

    found = (hours.join(positive_cultures_known(hours, t.microbiologyevents), "stay_id", "left").join(given, "stay_id", "left")
             .join(known_notes(hours, t.notes), ["hadm_id", "as_of"], "left").join(known_vitals(t.chartevents), ["stay_id", "as_of"], "left"))
    return found.select("stay_id", "as_of", *VITALS, *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in ("n_known", "n_unfiled", "n_notes")],
                        by_then("first_positive").alias("positive_culture"), by_then("first_given").alias("antibiotic_started"))


def point_in_time_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots as a table and return it."""
    return as_table(point_in_time_snapshots(Tables(spark, data_dir)), "point_in_time_snapshots")


# Reference SQL (DuckDB) over the input tables as views.

_ITEM_CASES = " ".join(f"WHEN itemid IN ({', '.join(map(str, items))}) THEN '{vital}'" for vital, items in FEATURE_VITAL_ITEMS.items())
_LATEST = ",\n       ".join(
    f"ARG_MAX(r.valuenum, (r.charttime, r.storetime, r.valuenum)) FILTER (WHERE r.vital = '{v}' AND r.storetime <= h.as_of) AS {v}" for v in VITALS)

POINT_IN_TIME_SNAPSHOTS_SQL = rf"""
WITH stays AS (
  SELECT *, COALESCE(outtime, (SELECT MAX(charttime) FROM chartevents c WHERE c.stay_id = i.stay_id)) AS stay_end FROM icustays i),
h AS (SELECT *, UNNEST(RANGE(DATE_TRUNC('hour', intime) + INTERVAL 1 HOUR, stay_end + INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS as_of FROM stays),
r AS (SELECT *, CASE {_ITEM_CASES} END AS vital FROM chartevents WHERE valuenum IS NOT NULL),
v AS (
  SELECT h.stay_id, h.as_of, {_LATEST},
         COUNT(*) FILTER (WHERE r.storetime <= h.as_of) AS n_known, COUNT(*) FILTER (WHERE (r.storetime <= h.as_of) IS NOT TRUE) AS n_unfiled
  FROM h JOIN r ON r.stay_id = h.stay_id AND r.vital IS NOT NULL AND r.charttime > h.as_of - INTERVAL 12 HOUR AND r.charttime <= h.as_of
  GROUP BY ALL)
SELECT h.stay_id, h.as_of, {', '.join(VITALS)}, COALESCE(n_known, 0) AS n_known, COALESCE(n_unfiled, 0) AS n_unfiled,
       (SELECT COUNT(*) FROM notes n WHERE n.hadm_id = h.hadm_id AND n.storetime <= h.as_of AND (n.charttime <= h.as_of OR n.charttime IS NULL)
          AND regexp_replace(text, '[\s\x0B\x{{85}}\p{{Z}}]', '', 'g') <> '') AS n_notes,
       EXISTS (SELECT 1 FROM microbiologyevents m WHERE m.subject_id = h.subject_id AND m.org_name <> '' AND m.org_itemid <> 90856
          AND m.storetime <= h.as_of AND COALESCE(m.charttime, m.chartdate) BETWEEN h.intime AND h.as_of) AS positive_culture,
       EXISTS (SELECT 1 FROM antibiotic a WHERE a.stay_id = h.stay_id AND a.starttime <= h.as_of) AS antibiotic_started
FROM h LEFT JOIN v USING (stay_id, as_of)
"""
