"""Lap-time tables: positional inserts, overwrites, compaction, clustering and file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse
from quarry.operators import layout
from quarry.sources import tables
from quarry.sources.files import source_table

LAP_TABLE_DDL = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT"
LAP_SOURCE_COLUMNS = ["raceId", "driverId", "lap", "position", "time", "milliseconds"]


def create_lap_table(spark: SparkSession, lake: Lakehouse, name: str) -> str:
    lake.ensure_database("silver")
    table = f"silver.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({LAP_TABLE_DDL}) USING parquet LOCATION '{lake.fresh_path('silver', name)}'")
    return table


def lap_timings_insert_select(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Append the lap rows to an empty table by position, then append them again as a replayed load."""
    lake = lake or Lakehouse(spark)
    table = create_lap_table(spark, lake, "lap_times_appended")
    laps = source_table(spark, source_dir, "lap_timings").select(*LAP_SOURCE_COLUMNS)
    tables.insert_by_position(laps, table)
    tables.insert_by_position(laps, table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def lap_timings_insert_overwrite(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Fill the table with every lap, then overwrite it with the laps under 100 seconds."""
    lake = lake or Lakehouse(spark)
    table = create_lap_table(spark, lake, "lap_times")
    laps = source_table(spark, source_dir, "lap_timings").select(*LAP_SOURCE_COLUMNS)
    tables.insert_by_position(laps, table)
    tables.insert_by_position(laps.where(F.col("milliseconds") < 100000), table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def register_table(spark: SparkSession, lake: Lakehouse, name: str, location: str) -> str:
    lake.ensure_database("silver")
    spark.sql(f"DROP TABLE IF EXISTS silver.{name}")
    spark.sql(f"CREATE TABLE silver.{name} USING parquet LOCATION '{location}'")
    return f"silver.{name}"


def compact_lap_timings(spark: SparkSession, laps_location: str, lake: Lakehouse | None = None) -> DataFrame:
    """Compact the lap table stored at ``laps_location`` into few large files."""
    lake = lake or Lakehouse(spark)
    table = register_table(spark, lake, "lap_timings", laps_location)
    return layout.compact(spark, table, lake.fresh_path("silver", "lap_timings"))


def cluster_lap_timings(spark: SparkSession, laps_location: str, lake: Lakehouse | None = None) -> DataFrame:
    """Cluster the lap table at ``laps_location`` on (raceId, driverId)."""
    lake = lake or Lakehouse(spark)
    table = register_table(spark, lake, "lap_timings", laps_location)
    return layout.cluster(spark, table, ["raceId", "driverId"], lake.fresh_path("silver", "lap_timings"))


def table_file_stats(spark: SparkSession, laps_location: str) -> DataFrame:
    return layout.file_stats(spark.read.parquet(laps_location))


# DuckDB SQL stating the same results over the source tables, used by the tests.
APPENDED_TWICE_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds FROM lap_timings
UNION ALL
SELECT raceId, driverId, lap, position, time, milliseconds FROM lap_timings
"""

FAST_LAPS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds FROM lap_timings
WHERE milliseconds < 100000
"""

LAP_ROWS_SQL = "SELECT raceId, driverId, lap, position, time, milliseconds FROM lap_timings"
