"""Tables by qualified name, ``<namespace>.<table>``, in the session's catalog.

Raw tables are published where they lie: the catalog gets their name, schema and
location, and no row is copied.  Derived tables are stored under the output root.
Publishing or storing a name again replaces it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from onsetkit import schemas
from onsetkit.session import output_root
from onsetkit.sources.tables import table_path


@dataclass(frozen=True)
class Catalog:
    """Namespaces of the hospital's, the ICU's and the derived tables."""

    spark: SparkSession
    hospital: str = "hosp"
    icu: str = "icu"
    derived: str = "derived"

    @property
    def namespaces(self) -> list[str]:
        return list(dict.fromkeys([self.hospital, self.icu, self.derived]))

    def _root(self, namespace: str) -> str:
        return f"{output_root(self.spark)}/catalog/{namespace}"

    def create(self) -> None:
        """Create the namespaces that don't exist yet."""
        for namespace in self.namespaces:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{self._root(namespace)}'")

    def publish(self, data_dir: str, namespace: str, table: str) -> None:
        """Make a raw table of ``data_dir`` readable by its qualified name."""
        name = f"{namespace}.{table}"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.catalog.createTable(name, table_path(data_dir, table), "parquet", schemas.TABLES[table])

    def store(self, rows: DataFrame, namespace: str, table: str) -> None:
        """Store ``rows`` as a table, in their order."""
        path = f"{self._root(namespace)}/{table}"
        rows.write.mode("overwrite").option("path", path).option("partitionOverwriteMode", "static").saveAsTable(f"{namespace}.{table}")

    def scan(self, namespace: str, table: str) -> DataFrame:
        """Read a table; filters and columns reach its files."""
        return self.spark.table(f"{namespace}.{table}")

    def tables(self) -> list[tuple[str, str]]:
        """(namespace, table) of everything in the three namespaces."""
        return [(n, t.name) for n in self.namespaces for t in self.spark.catalog.listTables(n) if not t.isTemporary]
