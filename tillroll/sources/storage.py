"""Versioned storage of a set of tables published together.

Each publication writes every table under a new version folder
``<root>/v=<n>/<table>`` and then a one-row commit record under
``<root>/_commits/version=<n>``.  Readers use the newest committed version,
so a publication becomes visible for all its tables at once and only after
every write succeeded; until then the previous version stays readable.  A
failed or refused publication leaves an uncommitted folder that readers
never see and the next publication (same number) overwrites.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_or_empty

COMMIT_SCHEMA = "tables string, version int"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/_commits", COMMIT_SCHEMA)

    def latest_version(self) -> int | None:
        latest = self._commits().agg(F.max("version")).first()[0]
        return None if latest is None else int(latest)

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def table_path(self, name: str, version: int) -> str:
        return f"{self.root}/v={version}/{name}"

    def write(self, tables: Mapping[str, DataFrame], version: int) -> None:
        """Write the tables of a version without committing it."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.table_path(name, version))

    def commit(self, names, version: int) -> None:
        record = self.spark.createDataFrame([(",".join(names),)], "tables string")
        record.write.mode("overwrite").parquet(f"{self.root}/_commits/version={version}")

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write all tables as the next version and commit it."""
        version = self.next_version()
        self.write(tables, version)
        self.commit(list(tables), version)
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            raise LookupError(f"no committed version in {self.root}")
        return self.spark.read.parquet(self.table_path(name, version))
