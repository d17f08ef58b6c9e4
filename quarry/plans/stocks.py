"""Stock prices: daily change files merged into a versioned price table, with
history, time travel, restore, expiry, literal inserts and incremental loads."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse
from quarry.operators.history import VersionedTable
from quarry.sources.files import source_table

PRICE_COLUMNS = ["stock_id", "price", "trading_date"]
CHANGE_SCHEMA = "stock_id STRING, price DOUBLE, trading_date DATE, status STRING"


def change_action(status: Column) -> Column:
    """ACTIVE updates or inserts, DELISTED deletes; any other status (case included) does nothing."""
    return F.when(status == "ACTIVE", "upsert").when(status == "DELISTED", "delete")


def build_price_history(spark: SparkSession, quotes: DataFrame, changes: DataFrame, root: str) -> VersionedTable:
    """Version 0 holds ``quotes``; version k merges the k-th change file in file-name order."""
    table = VersionedTable(spark, root, PRICE_COLUMNS)
    table.create(quotes.select(*PRICE_COLUMNS))
    actions = changes.select(*PRICE_COLUMNS, "status", "file_name", change_action(F.col("status")).alias("action"))
    table.apply_changes(actions, ["stock_id"], "file_name", "action")
    return table


def _history(spark: SparkSession, source_dir: str, lake: Lakehouse | None) -> tuple[VersionedTable, int]:
    lake = lake or Lakehouse(spark)
    changes = source_table(spark, source_dir, "stock_changes")
    table = build_price_history(spark, source_table(spark, source_dir, "stock_quotes"), changes,
                                lake.path("history", "stock_prices"))
    files = changes.select("file_name").distinct().count()
    return table, files


def stock_price_merge(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The price table after merging every change file in order."""
    lake = lake or Lakehouse(spark)
    table, _ = _history(spark, source_dir, lake)
    return lake.replace_table(table.current(), "silver", "stock_prices")


def stock_quotes_versions(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    table, _ = _history(spark, source_dir, lake)
    return table.history()


def stock_quotes_version_as_of(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The table at version n, n = half the number of change files (rounded down)."""
    table, files = _history(spark, source_dir, lake)
    return table.as_of(files // 2)


def stock_quotes_timestamp_as_of(spark: SparkSession, source_dir: str,
                                 lake: Lakehouse | None = None) -> DataFrame:
    """The table at the commit instant of version n (half the number of change files)."""
    table, files = _history(spark, source_dir, lake)
    micros = table.history().where(F.col("version") == files // 2).select(F.unix_micros("committed_at")).first()[0]
    return table.as_of(table.version_at(datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)))


def stock_quotes_restore(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Restore version 0 as a new version after the last merge."""
    table, _ = _history(spark, source_dir, lake)
    table.restore(0)
    return table.current()


def stock_quotes_expire(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Expire all history (retention zero, explicitly allowed); list the versions still readable."""
    table, _ = _history(spark, source_dir, lake)
    table.expire(0, override=True)
    return table.readable_versions()


def insert_values(spark: SparkSession, table: str, columns: list[str], rows: list[tuple]) -> None:
    """INSERT INTO ``table`` (columns) VALUES ..., each literal cast to its column type."""
    types = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}

    def literal(value, column):
        if value is None:
            return f"CAST(NULL AS {types[column]})"
        text = str(value).replace("'", "''")
        return f"CAST('{text}' AS {types[column]})"

    values = ", ".join("(" + ", ".join(literal(v, c) for v, c in zip(row, columns)) + ")" for row in rows)
    spark.sql(f"INSERT INTO {table} ({', '.join(columns)}) VALUES {values}")


def stock_insert_values(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """A copy of the price table with two literal rows appended (one without a price)."""
    lake = lake or Lakehouse(spark)
    copy = lake.replace_table(source_table(spark, source_dir, "stock_quotes").select(*PRICE_COLUMNS),
                              "silver", "stock_prices_copy")
    insert_values(spark, "silver.stock_prices_copy", PRICE_COLUMNS, [("QQQQQQ", "12.25", "2025-01-02")])
    insert_values(spark, "silver.stock_prices_copy", ["stock_id", "trading_date"], [("QQQQQR", "2025-01-03")])
    spark.catalog.refreshTable("silver.stock_prices_copy")
    return copy.sparkSession.table("silver.stock_prices_copy")


# ---------------------------------------------------------------- incremental raw loads

def raw_stock_table(lake: Lakehouse, name: str) -> str:
    """A managed raw table in a database kept under the lake's folder."""
    db = "raw_" + lake.root.rsplit("-", 1)[-1]
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{lake.path('raw')}'")
    return f"{db}.{name}"


def load_stock_changes(spark: SparkSession, landing: str, lake: Lakehouse, checkpoint_name: str = "stock_raw",
                       table_name: str = "stock_changes") -> DataFrame:
    """Copy new change files into the raw stock table."""
    from quarry.streaming.copy_into import copy_into
    table = raw_stock_table(lake, table_name)
    return copy_into(spark, table, landing, "json", CHANGE_SCHEMA, lake.path("_checkpoints", checkpoint_name))


def truncate_and_reload(spark: SparkSession, landing: str, lake: Lakehouse, reload_name: str) -> DataFrame:
    """Empty the raw table, then reload every landed file under fresh load tracking."""
    from quarry.streaming.copy_into import truncate
    truncate(spark, raw_stock_table(lake, "stock_changes"))
    return load_stock_changes(spark, landing, lake, checkpoint_name=reload_name)


def load_stock_changes_evolving(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """Incremental load into a table created without columns, widening it as columns appear."""
    from quarry.streaming.copy_into import copy_into_evolving
    table = raw_stock_table(lake, "stock_changes_evolving")
    rows = copy_into_evolving(spark, table, landing, lake.path("_checkpoints", "stock_evolving"),
                              lake.path("staging", "stock_evolving"))
    return rows.select("stock_id", F.col("price").cast("double").alias("price"),
                       F.col("trading_date").cast("date").alias("trading_date"),
                       (F.col("status") if "status" in rows.columns else F.lit(None).cast("string")).alias("status"))


# DuckDB SQL: the price table after all change files.  The last
# ACTIVE or DELISTED row of a stock (in file-name order) decides it; stocks never
# named by such a row keep their quote.
MERGED_PRICES_SQL = """
WITH ev AS (SELECT DISTINCT stock_id, price, trading_date, status, file_name FROM stock_changes
            WHERE status IN ('ACTIVE', 'DELISTED')),
last AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY file_name DESC) = 1)
SELECT stock_id, price, trading_date FROM last WHERE status = 'ACTIVE'
UNION ALL
SELECT stock_id, price, trading_date FROM stock_quotes WHERE stock_id NOT IN (SELECT stock_id FROM ev)
"""

INSERTED_VALUES_SQL = """
SELECT stock_id, price, trading_date FROM stock_quotes
UNION ALL SELECT 'QQQQQQ', 12.25, DATE '2025-01-02'
UNION ALL SELECT 'QQQQQR', NULL, DATE '2025-01-03'
"""

RAW_CHANGES_SQL = "SELECT stock_id, price, trading_date, status FROM stock_changes"

# Files dated before 2023-07-01 are landed without the status field.
EVOLVED_CHANGES_SQL = """
SELECT stock_id, price, trading_date, CASE WHEN trading_date >= DATE '2023-07-01' THEN status END AS status
FROM stock_changes
"""
