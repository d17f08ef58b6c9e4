"""A star schema of sales: a fact table with customer and item dimensions, filled load by load."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.orders import flatten_items, parse_order_lines
from quarry.lakehouse import Lakehouse
from quarry.operators.keys import KeyLedger, assign_next
from quarry.plans.orders import SILVER_ORDERS_SQL
from quarry.sources.files import source_table
from quarry.sources.tables import stored, write_parquet

FACT_COLUMNS = {"load_run": "INT", "order_id": "BIGINT", "sales_date": "DATE", "customer_id": "BIGINT", "customer_sk": "BIGINT",
                "item_id": "BIGINT", "item_sk": "BIGINT", "quantity": "BIGINT", "sales_amount": "BIGINT"}

#: Order files from this name on belong to the second load.
SECOND_LOAD = "orders_2024-01-01"


def _table(spark: SparkSession, folder: str, columns: dict[str, str]) -> DataFrame:
    """The rows at ``folder``; none before the first load."""
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    try:
        return spark.read.schema(schema).parquet(folder).select(*columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _add_members(lake: Lakehouse, items: DataFrame, name: str, run: int) -> DataFrame:
    """Give the ids that no other load brought the next surrogate keys; returns ``(<name>_id, <name>_sk)`` of all members."""
    member, key, folder = f"{name}_id", f"{name}_sk", lake.path("star", name)
    columns = {member: "BIGINT", key: "BIGINT", "load_run": "INT"}
    others = _table(lake.spark, folder, columns).where(F.col("load_run") != run)
    new = items.select(member).where(F.col(member).isNotNull()).distinct().join(others, member, "left_anti")
    keyed = assign_next(new, key, member, KeyLedger(lake.spark, lake.path("_keys", f"sales_{name}")), f"load {run}")
    write_parquet(stored(keyed.withColumn("load_run", F.lit(run)), f"new-{name}"), folder, "update", "load_run")
    return _table(lake.spark, folder, columns).select(member, key)


def load_sales(lake: Lakehouse, lines: DataFrame, run: int) -> DataFrame:
    """Load order lines as number ``run``: new customers and items first, then one fact for each item of an order.

    Each load has a partition of its own in all three tables.  Repeated or resumed, it replaces that partition by the same
    rows with the same keys.  Lines, items and facts that occur several times stay.  Returns the fact table.
    """
    items = stored(flatten_items(parse_order_lines(lines)), "sales-lines")
    facts = items.withColumns({
        "load_run": F.lit(run), "sales_date": F.expr("CAST(try_cast(transaction_timestamp AS TIMESTAMP) AS DATE)"),
        "sales_amount": F.col("quantity") * F.col("price")})
    for name in ("customer", "item"):
        facts = facts.join(_add_members(lake, items, name, run), f"{name}_id", "left")
    write_parquet(facts.select(*FACT_COLUMNS), lake.path("star", "sales"), "update", "load_run")
    return _table(lake.spark, lake.path("star", "sales"), FACT_COLUMNS)


def sales_star_schema(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """The fact table after two loads: order files before 2024, then the others."""
    lake = lake or Lakehouse(spark)
    lines = source_table(spark, source_dir, "order_lines")
    load_sales(lake, lines.where(F.col("file_name") < SECOND_LOAD), 1)
    return load_sales(lake, lines.where(F.col("file_name") >= SECOND_LOAD), 2)


# DuckDB SQL stating the same result over the source tables, used by the tests.
def _load_sql(run: int, files: str) -> str:
    return f"SELECT {run} AS load_run, * FROM (" + SILVER_ORDERS_SQL.replace(
        "FROM order_lines", f"FROM (SELECT * FROM order_lines WHERE file_name {files} '{SECOND_LOAD}')") + ")"


def _members_sql(name: str) -> str:
    return (f"SELECT {name}_id, 90 + 10 * row_number() OVER (ORDER BY min(load_run), {name}_id) AS {name}_sk "
            f"FROM items WHERE {name}_id IS NOT NULL GROUP BY {name}_id")


SALES_SQL = f"""
WITH items AS ({_load_sql(1, '<')} UNION ALL {_load_sql(2, '>=')})
SELECT load_run, order_id, CAST(TRY_CAST(transaction_timestamp AS TIMESTAMP) AS DATE), i.customer_id, customer_sk,
       i.item_id, item_sk, quantity, quantity * price
FROM items i LEFT JOIN ({_members_sql('customer')}) c ON c.customer_id = i.customer_id
             LEFT JOIN ({_members_sql('item')}) t ON t.item_id = i.item_id
"""
