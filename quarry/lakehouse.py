"""Named tables in bronze, silver and gold layers, stored as Parquet folders.

A replaced table is first written in full to a fresh folder and only then
published in the catalog, so a job may replace a table it reads, and readers
never see a half-written table.  While a table is published anew, its name is
missing for a moment.  Plain Parquet gives no multi-writer isolation: one
writer per table is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_run_dir


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_run_dir(spark, "lake")).rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def fresh_path(self, layer: str, name: str) -> str:
        return self.path(layer, name, f"v-{uuid.uuid4().hex[:12]}")

    def ensure_database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.path(layer)}'")

    def holds(self, layer: str, name: str) -> bool:
        """Whether the catalog has table ``layer.name`` and it lies in this lakehouse."""
        if not self.spark.catalog.tableExists(f"{layer}.{name}"):
            return False
        at = self.spark.sql(f"DESCRIBE EXTENDED {layer}.{name}").where("col_name = 'Location'").first()
        return at is not None and f"{self.path(layer, name)}/" in at.data_type

    def publish(self, layer: str, name: str, location: str, partition_by: list[str] | None = None) -> DataFrame:
        """Point catalog table ``layer.name`` at a fully written Parquet folder."""
        self.ensure_database(layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
        # Spark finds the columns and partitions in the folder.
        self.spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{location}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {layer}.{name} RECOVER PARTITIONS")
        return self.spark.table(f"{layer}.{name}")

    def replace_table(self, df: DataFrame, layer: str, name: str,
                      partition_by: list[str] | None = None, options: dict | None = None) -> DataFrame:
        """Replace rows and schema of ``layer.name``: write a new folder, then publish it."""
        location = self.fresh_path(layer, name)
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return self.publish(layer, name, location, partition_by)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{layer}.{name}")
