"""Tables whose readers only ever see complete versions.

Each commit writes the data to a fresh folder ``<root>/<name>/v=<id>`` and only
then appends a one-row marker naming that folder to ``<root>/_markers``.  The
current version is the newest marker of the name.  A writer stopped half way
leaves an unreferenced folder that no reader uses, so a partial output is never
visible as final, and a restart simply writes a new version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_MARKER_SCHEMA = "name string, path string, seq bigint"


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _markers(self) -> str:
        return f"{self.root}/_markers"

    def markers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MARKER_SCHEMA).parquet(self._markers)
        except AnalysisException:
            return None

    def current_paths(self) -> dict:
        """Name -> folder of its newest committed version (a handful of rows)."""
        m = self.markers()
        if m is None:
            return {}
        latest = m.groupBy("name").agg(F.max(F.struct("seq", "path")).alias("v"))
        return {r["name"]: r["v"]["path"] for r in latest.collect()}

    def read(self, name: str) -> DataFrame | None:
        path = self.current_paths().get(name)
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new version of ``name`` and make it current."""
        path = f"{self.root}/{name}/v={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        marker = self.spark.createDataFrame([(name, path, time.time_ns())], _MARKER_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self._markers)
        return path
