"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join
# splitting), a zone-free session clock, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "onsetkit",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; only a local session that has none (as in
    tests) gets a fresh folder of this machine instead.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"onsetkit-ckpt-{uuid.uuid4().hex}")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``onsetkit.output.dir`` if set, else a
    folder inside the shared checkpoint folder."""
    root = spark.conf.get("onsetkit.output.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/onsetkit-tables"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a frame
    reading it, so a plan used several times is computed once and a lost
    executor does not force recomputation from the raw tables."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
