"""The streaming jobs.

* chartevents ingest: validate each arriving reading; accepted rows are stored once
  (exact repeats collapse however far apart they arrive), rejected rows go to a
  quarantine.
* vital bins: event-time windows over timely readings, written once the watermark
  has passed them; late readings are counted in a side table.
* suspicion / onset: each batch is applied to the tables of ``plans/incremental.py``,
  which replace the rows of the patients it touches.
* first interventions: the earliest times of each batch, merged into one row per stay.
* risk alerts: the first score at or over the threshold per (run, stay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onsetkit import schemas
from onsetkit.functions import timecols as tc
from onsetkit.plans.incremental import OnsetTable, SuspicionTable
from onsetkit.plans.training import first_interventions
from onsetkit.session import cut_lineage
from onsetkit.sources.bucketed import BucketedTable
from onsetkit.sources.ingest import checked_chartevents
from onsetkit.streaming.common import arrival_stream, job_paths, read_batches, run_until_caught_up, write_batch

LATE_AFTER_HOURS = 1
BIN_MINUTES = 15
ALERT_THRESHOLD = 0.5
#: Readings that one task compares with each other.
INGEST_TASK_ROWS = 500_000


# Readings ingest -----------------------------------------------------------------------

def _not_stored(rows: DataFrame, stored: DataFrame, n_rows: int) -> DataFrame:
    """The distinct ``rows`` that ``stored`` doesn't hold (NULLs compare equal).  One shuffle serves
    both; about ``n_rows`` rows are dealt out so that a task's memory stays the same."""
    both = rows.withColumn("known", F.lit(False)).unionByName(stored.select(*rows.columns).withColumn("known", F.lit(True)))
    dealt = both.repartition(max(1, -(-n_rows // INGEST_TASK_ROWS)), *rows.columns)
    return dealt.groupBy(*rows.columns).agg(F.max("known").alias("known")).where(~F.col("known")).drop("known")


def chartevents_ingest_stream(spark: SparkSession, source: str, d_items: DataFrame, icustays: DataFrame,
                              out_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Validate arriving readings against the static item and stay tables.
    Accepted rows are stored unless an earlier batch has stored the same row, however
    long ago; rejected rows go to the quarantine.  Exact repeats were filed at the same
    time, so a batch is compared only with stored rows of its own range of filing times.
    A batch that is replayed after a stop replaces its own rows in both tables."""
    out, ckpt = job_paths(spark, "chartevents_ingest", out_root, checkpoint)
    accepted_path, quarantine_path = out + "/validated", out + "/quarantine"
    # The filing time as a number lets the reader skip the files of other times.
    stored = T.StructType([*schemas.CHARTEVENTS.fields, T.StructField("filed_at", T.LongType())])

    def handle(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        filed_at = tc.epoch_micros("storetime")
        filed = batch.agg(F.min(filed_at).alias("first"), F.max(filed_at).alias("last"), F.count("storetime").alias("dated"), F.count(F.lit(1)).alias("n")).first()
        checked = checked_chartevents(batch, d_items, icustays)
        write_batch(checked.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
        same_time = F.col("filed_at").between(filed["first"], filed["last"]) if filed["dated"] else F.lit(False)
        if filed["dated"] < filed["n"]:
            same_time = same_time | F.col("filed_at").isNull()
        earlier = read_batches(session, accepted_path, stored).where((F.col("batch_id") != batch_id) & same_time)
        accepted = checked.where(F.col("reason").isNull()).drop("reason")
        write_batch(_not_stored(accepted, earlier, filed["n"]).withColumn("filed_at", filed_at), accepted_path, batch_id)

    run_until_caught_up(arrival_stream(spark, source, schemas.CHARTEVENTS), handle, ckpt)
    return read_batches(spark, accepted_path, stored).select(*schemas.CHARTEVENTS.names)


# Rolling bin statistics ------------------------------------------------------------------

def vital_bins_stream(spark: SparkSession, source: str, out_root: str | None = None,
                      checkpoint: str | None = None, late_after_hours: int = LATE_AFTER_HOURS,
                      bin_minutes: int = BIN_MINUTES) -> tuple[DataFrame, DataFrame]:
    """Returns (bins, late counts).

    Timely readings go into event-time windows, whose watermark is as far behind as a reading may
    be late.  A window is written once the watermark has passed it, so it can no longer
    change.  The windows still open when the stream has been consumed are read from
    the stream's state: they are part of the result, and stay open for later readings.
    Readings are to arrive in order of filing, and none before it was charted."""
    out, ckpt = job_paths(spark, "vital_bins", out_root, checkpoint)
    late_cond = F.col("storetime").isNull() | (F.col("storetime") > tc.add_hours(F.col("charttime"), late_after_hours))

    def count_late(batch: DataFrame, batch_id: int):
        write_batch(batch.where(late_cond).groupBy("stay_id", "itemid").agg(F.count(F.lit(1)).alias("n_late")), out + "/late", batch_id)

    run_until_caught_up(arrival_stream(spark, source, schemas.CHARTEVENTS), count_late, ckpt + "/late")

    # Event time needs instants; these are counted from the epoch, whatever the session's zone.
    timely = (arrival_stream(spark, source, schemas.CHARTEVENTS).where(~late_cond & F.col("valuenum").isNotNull())
              .withColumn("at", F.timestamp_micros(tc.epoch_micros("charttime"))))
    windows = (timely.withWatermark("at", f"{late_after_hours} hours").groupBy("stay_id", "itemid", F.window("at", f"{bin_minutes} minutes"))
               .agg(F.min("valuenum").alias("min"), F.max("valuenum").alias("max"), F.sum("valuenum").alias("sum"), F.count("valuenum").alias("count")))
    query = (windows.writeStream.outputMode("append").format("parquet").option("path", out + "/bins")
             .option("checkpointLocation", ckpt + "/bins").trigger(availableNow=True).start())
    query.awaitTermination()

    still_open = spark.read.format("statestore").load(ckpt + "/bins").select("key.*", "value.*")
    bins = spark.read.schema(windows.schema).parquet(out + "/bins").unionByName(still_open)
    start = tc.add_micros(F.expr(tc.EPOCH), F.unix_micros("window.start")).alias("bin_start")
    late = spark.read.schema("stay_id bigint, itemid bigint, n_late bigint").parquet(out + "/late").groupBy("stay_id", "itemid").agg(F.sum("n_late").alias("n_late"))
    return bins.select("stay_id", "itemid", start, F.col("min").alias("min_val"), F.col("max").alias("max_val"),
                       (F.col("sum") / F.col("count")).alias("mean_val"), F.col("count").alias("count_val")), late


# Suspicion and onset maintained per patient ----------------------------------------------

def _tagged(spark, dirs: dict, schema_of: dict) -> DataFrame:
    streams = None
    for name, path in dirs.items():
        s = arrival_stream(spark, path, schema_of[name]).withColumn("_source", F.lit(name))
        streams = s if streams is None else streams.unionByName(s, allowMissingColumns=True)
    return streams


def _kept_current(spark: SparkSession, table: SuspicionTable | OnsetTable, dirs: dict[str, str], checkpoint: str) -> None:
    """Apply each micro-batch of arriving rows to ``table``."""
    def handle(batch: DataFrame, batch_id: int):
        batch.persist()  # read once for each of the tables in it
        table.apply(batch_id, *[batch.where(F.col("_source") == name).select(*schema.names) for name, schema in table.INPUTS.items()])
        batch.unpersist()

    run_until_caught_up(_tagged(spark, dirs, table.INPUTS), handle, checkpoint)


def suspicion_stream(spark: SparkSession, antibiotic_dir: str, micro_dir: str,
                     out_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Maintain the suspicion table as prescriptions and cultures arrive."""
    out, ckpt = job_paths(spark, "suspicion", out_root, checkpoint)
    table = SuspicionTable(spark, out)
    _kept_current(spark, table, {"antibiotic": antibiotic_dir, "microbiologyevents": micro_dir}, ckpt)
    return table.table.read()


def onset_stream(spark: SparkSession, antibiotic_dir: str, micro_dir: str, sofa_dir: str,
                 out_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Maintain the onset table; ``first_detected_at`` is the latest arrival time
    (starttime, storetime or endtime) of the batch in which a stay first got a
    row.  Stays whose onset moves are kept in the table's ``changes``."""
    out, ckpt = job_paths(spark, "onset", out_root, checkpoint)
    table = OnsetTable(spark, out)
    _kept_current(spark, table, {"antibiotic": antibiotic_dir, "microbiologyevents": micro_dir, "sofa": sofa_dir}, ckpt)
    return table.table.read().select("subject_id", "stay_id", "antibiotic_time", "culture_time", "suspected_infection_time",
                                     "sofa_time", "sofa_score", "sepsis3", "first_detected_at")


# First interventions -------------------------------------------------------------------

def first_interventions_stream(spark: SparkSession, icustays: DataFrame, micro_dir: str, antibiotic_dir: str,
                               out_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep one row per stay with the first blood culture and antibiotic so far.  A
    batch's earliest times are merged into the stored rows of the stays that they concern."""
    out, ckpt = job_paths(spark, "first_interventions", out_root, checkpoint)
    times = ["first_blood_culture_time", "first_antibiotic_time"]
    stored = T.StructType([T.StructField("stay_id", T.LongType()), *[T.StructField(c, T.TimestampNTZType()) for c in times]])
    table = BucketedTable(spark, out, "stay_id", stored)

    def handle(batch: DataFrame, batch_id: int):
        micro, abx = (batch.where(F.col("_source") == name).select(*SuspicionTable.INPUTS[name].names) for name in ("microbiologyevents", "antibiotic"))
        found = cut_lineage(first_interventions(icustays, micro, abx).select(*stored.names).dropna("all", subset=times))
        stays = found.select("stay_id").distinct()
        table.replace(stays, table.read(stays).unionByName(found).groupBy("stay_id").agg(*[F.min(c).alias(c) for c in times]))

    run_until_caught_up(_tagged(spark, {"microbiologyevents": micro_dir, "antibiotic": antibiotic_dir}, SuspicionTable.INPUTS), handle, ckpt)
    return icustays.select("stay_id", "subject_id", "intime").join(table.read(), "stay_id", "left")


# Risk alerts ------------------------------------------------------------------------------

def risk_alerts_stream(spark: SparkSession, scores_dir: str, threshold: float = ALERT_THRESHOLD,
                       out_root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """One alert per run and stay: the first time its score reaches the threshold, with
    the highest score at that time, also if scores of one time arrive in several batches."""
    out, ckpt = job_paths(spark, "risk_alerts", out_root, checkpoint)
    columns = "run string, stay_id bigint, alert_time timestamp_ntz, score double"
    table = BucketedTable(spark, out, "stay_id", T.StructType.fromDDL(columns))

    def earliest(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct("alert_time", (-F.col("score")).alias("below"))).alias("a")
        return rows.groupBy("run", "stay_id").agg(first).select("run", "stay_id", "a.alert_time", (-F.col("a.below")).alias("score"))

    def handle(batch: DataFrame, batch_id: int):
        hits = batch.where(F.col("score") >= threshold).select("run", "stay_id", F.col("score_time").alias("alert_time"), "score")
        found = cut_lineage(earliest(hits))
        stays = found.select("stay_id").distinct()
        table.replace(stays, earliest(table.read(stays).unionByName(found)))

    run_until_caught_up(arrival_stream(spark, scores_dir, schemas.RISK_SCORES), handle, ckpt)
    return table.read()
