"""Batch and incremental builds of the written tables.

``sepsis_feature_build`` runs the whole chain from raw tables to the five
written tables.  Each stage reads its inputs back from the table the previous
stage wrote, so lineage is cut at every stage and nothing is recomputed.

``catalog_feature_build`` builds the same tables in a catalog: it publishes the raw
tables there, and every stage reads its inputs by qualified name.

``resumable_feature_build`` builds them with durable per-stage progress: a
stage's output becomes visible only once completely written, and a restart
skips committed stages.

``onset_table_upsert`` and ``feature_store_merge`` cut their input into batches and
apply these one by one to the stored tables of ``incremental.py``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onsetkit.functions import timecols as tc
from onsetkit.functions.codes import (ARTERIAL_SBP_ITEMS, CUFF_SBP_ITEMS, FEATURE_VITAL_ITEMS,
                                      GRID_VITAL_ITEMS, all_codes)
from onsetkit.plans import features as FE
from onsetkit.plans.incremental import FeatureTable, OnsetTable
from onsetkit.plans.onset import onset_from, onset_of, organ_dysfunction
from onsetkit.plans.suspicion import suspected_infection
from onsetkit.session import cut_lineage, output_root
from onsetkit.sources.catalog import Catalog
from onsetkit.sources.sink import read_written, write_table
from onsetkit.sources.tables import Tables
from onsetkit.sources.versioned import VersionedTables

BUILD_TABLES = ["suspicion_of_infection", "onset_cohort", "vital_features", "fused_signal_features",
                "vital_grid"]
INPUT_TABLES = ["antibiotic", "microbiologyevents", "sofa", "chartevents"]
# Internal stage: the onset stays' readings in the window any feature table
# needs, so the largest table is scanned once instead of once per output.
READINGS_STAGE = "cohort_readings"
STAGES = ["suspicion_of_infection", "onset_cohort", READINGS_STAGE, "vital_features",
          "fused_signal_features", "vital_grid"]


def cohort_readings(chartevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Readings with a value, of any item the feature tables use, of onset
    stays, from onset - lookback to onset + one bin (the grid's last cell)."""
    items = sorted(set(all_codes(FEATURE_VITAL_ITEMS)) | set(all_codes(GRID_VITAL_ITEMS))
                   | set(ARTERIAL_SBP_ITEMS) | set(CUFF_SBP_ITEMS))
    r = chartevents.where(F.col("valuenum").isNotNull() & F.col("itemid").isin(items)).select(
        "stay_id", "charttime", "itemid", "valuenum")
    w = FE.in_lookback(r, FE.onset_anchors(cohort), FE.LOOKBACK_HOURS, bound=cohort,
                       after_minutes=FE.BIN_MINUTES)
    return w.drop("anchor_time")


def _stage(name: str, t: Tables, read) -> DataFrame:
    """Build stage ``name`` from raw tables ``t`` and earlier stages via ``read``."""
    if name == "suspicion_of_infection":
        return suspected_infection(t.antibiotic, t.microbiologyevents)
    if name == "onset_cohort":
        return onset_from(read("suspicion_of_infection"), organ_dysfunction(t.sofa))
    cohort = read("onset_cohort")
    if name == READINGS_STAGE:
        return cohort_readings(t.chartevents, cohort)
    readings = read(READINGS_STAGE)
    if name == "vital_features":
        return FE.vital_features(readings, cohort, bound=cohort)
    if name == "fused_signal_features":
        return FE.fused_signal_features(readings, cohort, bound=cohort)
    if name == "vital_grid":
        return FE.vital_grid(readings, cohort, bound=cohort)
    raise ValueError(name)


def _counts(spark, frames: dict) -> DataFrame:
    out = None
    for name in BUILD_TABLES:
        part = frames[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def sepsis_feature_build(spark, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the five tables (replacing earlier copies) and return their row counts."""
    t = Tables(spark, data_dir)
    root = root or output_root(spark) + "/sepsis_build"
    def build(name):
        return write_table(_stage(name, t, lambda n: read_written(spark, n, root)), name, root)

    # the first three stages feed each other; the feature tables only read the
    # cohort and the shared readings, so they are submitted as concurrent jobs
    for name in STAGES[:3]:
        build(name)
    with ThreadPoolExecutor(max_workers=len(STAGES) - 3) as pool:
        list(pool.map(build, STAGES[3:]))
    return _counts(spark, {n: read_written(spark, n, root) for n in BUILD_TABLES})


def catalog_feature_build(spark, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    """Publish the raw tables and store the derived ones in ``catalog``, replacing
    earlier ones.  The three feature tables are stored in order of stay, vital (if
    any) and time.  Returns the row count of each table of the build."""
    c = catalog or Catalog(spark)
    raw = {"microbiologyevents": c.hospital, "chartevents": c.icu, "antibiotic": c.derived, "sofa": c.derived}
    c.create()
    for table, namespace in raw.items():
        c.publish(data_dir, namespace, table)

    def read(table: str) -> DataFrame:
        return c.scan(raw.get(table, c.derived), table)

    stages = {
        "suspicion_of_infection": lambda: suspected_infection(read("antibiotic"), read("microbiologyevents")),
        "onset_cohort": lambda: onset_from(read("suspicion_of_infection"), organ_dysfunction(read("sofa"))),
        "vital_features": lambda: FE.vital_features(read("chartevents"), read("onset_cohort"), bound=read("onset_cohort"), ordered=True),
        "fused_signal_features": lambda: FE.fused_signal_features(read("chartevents"), read("onset_cohort"), bound=read("onset_cohort"), ordered=True),
        "vital_grid": lambda: FE.vital_grid(read("chartevents"), read("onset_cohort"), bound=read("onset_cohort"), ordered=True),
    }
    for table, rows in stages.items():
        c.store(rows(), c.derived, table)
    counts = [(raw.get(table, c.derived), table, read(table).count()) for table in [*raw, *stages]]
    return spark.createDataFrame(counts, "namespace string, table_name string, row_count bigint")


def input_state(spark, data_dir: str) -> str:
    """A digest of the names, sizes and times of the build's input files.  Spark
    lists the files; their content isn't read."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in INPUT_TABLES]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    n, mark = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(f"{data_dir.rstrip('/')} {n} {mark}".encode()).hexdigest()[:16]


def resumable_feature_build(spark, data_dir: str, root: str | None = None,
                            run_id: str | None = None) -> DataFrame:
    """Like :func:`sepsis_feature_build`, resuming after a stop: committed stages
    are skipped, an interrupted stage is rebuilt into a fresh version.

    Progress is kept per ``run_id`` (by default :func:`input_state`), so a restart
    of the same run resumes it, while other or changed input starts afresh."""
    t = Tables(spark, data_dir)
    run_id = run_id or input_state(spark, data_dir)
    store = VersionedTables(spark, root or output_root(spark) + f"/resumable_build/{run_id}")
    done = store.current_paths()

    def read(n):
        return spark.read.parquet(done[n])

    for name in STAGES:
        if name not in done:
            done[name] = store.commit(name, _stage(name, t, read))
    return _counts(spark, {n: read(n) for n in BUILD_TABLES})


# Arriving batches ----------------------------------------------------------------------

def _batch_index(col, cuts):
    """0-based batch of a time given ascending cut points; NULL times go last."""
    idx = F.lit(0)
    for c in cuts:
        idx = idx + F.when(F.col(col) > F.lit(c), 1).otherwise(0)
    return F.when(F.col(col).isNull(), F.lit(len(cuts))).otherwise(idx)


def time_cuts(df: DataFrame, col: str, n_batches: int) -> list:
    """Approximate quantile cut points of ``col`` splitting it into ``n_batches``."""
    if n_batches <= 1:
        return []
    probs = [i / n_batches for i in range(1, n_batches)]
    q = df.select(F.percentile_approx(tc.epoch_micros(col), probs, 1000).alias("q")).first()["q"]
    if q is None:
        return []
    return sorted({dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(v)) for v in q})


def in_batches(df: DataFrame, col: str, cuts: list) -> list[DataFrame]:
    """The rows of ``df`` up to each of ``cuts`` and after the last, NULL times last."""
    batch = _batch_index(col, cuts)
    return [df.where(batch == i) for i in range(len(cuts) + 1)]


def onset_table_upsert(spark, t: Tables, n_batches: int = 3, root: str | None = None) -> DataFrame:
    """The onset table after prescriptions (by starttime), cultures (by storetime)
    and scores (by endtime) arrived in batches, each merged into the stored table."""
    table = OnsetTable(spark, root or f"{output_root(spark)}/onset_upsert/{uuid.uuid4().hex}")
    cuts = time_cuts(t.antibiotic, "starttime", n_batches)
    arriving = (in_batches(t.antibiotic, "starttime", cuts), in_batches(t.microbiologyevents, "storetime", cuts), in_batches(t.sofa, "endtime", cuts))
    for i, rows in enumerate(zip(*arriving)):
        table.apply(i, *rows)
    return table.onsets()


def feature_store_merge(spark, t: Tables, n_batches: int = 3, root: str | None = None) -> DataFrame:
    """The stored feature table after readings arrived in batches by storetime."""
    table = FeatureTable(spark, root or f"{output_root(spark)}/feature_store/{uuid.uuid4().hex}", cut_lineage(onset_of(t)))
    cuts = time_cuts(t.chartevents.where(F.col("storetime").isNotNull()), "storetime", n_batches)
    for i, rows in enumerate(in_batches(t.chartevents, "storetime", cuts)):
        table.apply(i, rows)
    return table.table.read()


# Entry points of (spark, data_dir) -------------------------------------------------

def sepsis_feature_build_job(spark, data_dir):
    return sepsis_feature_build(spark, data_dir)


def catalog_feature_build_job(spark, data_dir):
    return catalog_feature_build(spark, data_dir)


def resumable_feature_build_job(spark, data_dir):
    return resumable_feature_build(spark, data_dir)


def onset_table_upsert_job(spark, data_dir):
    return onset_table_upsert(spark, Tables(spark, data_dir))


def feature_store_merge_job(spark, data_dir):
    return feature_store_merge(spark, Tables(spark, data_dir))
