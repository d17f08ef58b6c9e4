"""Tables and views over files: external tables, refreshes, stored views over raw
files, create-if-absent tables and session/global views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import orders as O
from quarry.lakehouse import Lakehouse
from quarry.sources import files


def external_table(spark: SparkSession, name: str, path: str, format: str, schema: str,
                   **options) -> DataFrame:
    """Declare a typed table over existing files; dropping it leaves the files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = ", ".join(f"{k} '{v}'" for k, v in {**options, "path": path}.items())
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {format} OPTIONS ({opts})")
    return spark.table(name)


def refresh_and_read(spark: SparkSession, name: str) -> DataFrame:
    """Re-list a table's files (after files were added or removed) and read it."""
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def file_view(spark: SparkSession, view: str, path: str, format: str, **options) -> DataFrame:
    """A stored view reading files directly, with the format and options as arguments.

    The files are bound through an external table without a declared schema,
    so a CSV read without one gives text columns; the view selects from it.
    """
    table = f"{view}_files"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    opts = ", ".join(f"{k} '{v}'" for k, v in {**options, "path": path}.items())
    spark.sql(f"CREATE TABLE {table} USING {format} OPTIONS ({opts})")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
    return spark.table(view)


def create_if_absent(spark: SparkSession, name: str, query: DataFrame, location: str) -> DataFrame:
    """CREATE TABLE IF NOT EXISTS ... AS query: an existing table is left as it is."""
    if not spark.catalog.tableExists(name):
        query.write.option("path", location).saveAsTable(name)
    return spark.table(name)


def parsed_order_summary(lines: DataFrame) -> DataFrame:
    """One row per line, parseable or not: ids, status and the number of items."""
    return O.parsed_lines(lines).select(
        "_o.order_id", "_o.customer_id", "_o.order_status",
        F.when(F.col("_o.items").isNotNull(), F.size("_o.items")).alias("n_items"))


def orders_bronze_ctas(spark: SparkSession, lines: DataFrame, lake: Lakehouse) -> DataFrame:
    lake.ensure_database("bronze")
    return create_if_absent(spark, "bronze.orders_parsed", parsed_order_summary(lines),
                            lake.fresh_path("bronze", "orders_parsed"))


def lineage_view(spark: SparkSession, json_folder: str, schema: str, lake: Lakehouse) -> DataFrame:
    """Load JSON records with the file each came from (taken at the scan) and expose them as a stored view."""
    records = files.with_source_file(files.read_json(spark, json_folder, schema))
    table = lake.replace_table(records, "bronze", "customers_with_source")
    spark.sql("CREATE OR REPLACE VIEW bronze.customers_lineage AS SELECT * FROM bronze.customers_with_source")
    return spark.table("bronze.customers_lineage") if table is not None else None
