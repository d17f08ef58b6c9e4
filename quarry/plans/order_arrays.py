"""Per-order queries over the items array and JSON text, without exploding rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import arrays as A
from quarry.functions import json_fields as J
from quarry.functions import orders as O
from quarry.sources.files import source_table


def parsed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired, parseable order lines; one row per delivered line."""
    return O.parse_order_lines(source_table(spark, source_dir, "order_lines"))


def order_items_smart(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed_orders(spark, source_dir).select(
        "order_id", A.names_containing(F.col("items"), "smart").alias("smart_items"))


def order_has_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed_orders(spark, source_dir).select(
        "order_id", A.any_name_contains(F.col("items"), "monitor").alias("has_monitor"))


def order_item_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed_orders(spark, source_dir).select(
        "order_id", A.items_total(F.col("items")).alias("items_total"), "total_amount")


def order_prices_with_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed_orders(spark, source_dir).select(
        "order_id", A.prices_with_tax(F.col("items")).alias("prices_with_tax"))


def order_premium_items(spark: SparkSession, source_dir: str, threshold: int = 500) -> DataFrame:
    """Name-to-price entries above ``threshold``, one row per line and entry."""
    prices = A.entries_above(A.name_price_map(F.col("items")), threshold)
    return (parsed_orders(spark, source_dir)
            .select("order_id", F.explode(prices).alias("item_name", "price")))


def order_price_map_rewrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upper-cased item names with taxed prices, one row per line and entry."""
    rewritten = A.rewrite_price_map(A.name_price_map(F.col("items")))
    return (parsed_orders(spark, source_dir)
            .select("order_id", F.explode(rewritten).alias("item_key", "price_with_tax")))


def orders_json_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level, first-item and nested fields read by path from every repaired line."""
    lines = source_table(spark, source_dir, "order_lines")
    v = J.parse_variant(O.repair_order_date(F.col("value")))
    return lines.select(v.alias("v")).select(
        J.field(F.col("v"), "$.order_id", "bigint").alias("order_id"),
        J.field(F.col("v"), "$.items[0].item_id", "bigint").alias("first_item_id"),
        J.field(F.col("v"), "$.items[0].name", "string").alias("first_item_name"),
        J.field(F.col("v"), "$.items[0].category", "string").alias("first_item_category"))


def json_leaves(lines: DataFrame) -> DataFrame:
    """``(field_path, data_type)`` of each leaf field in the JSON text ``value``; lines that are not one JSON object add none."""
    schema = J.variant_schema(F.col("v"), lines.select(J.json_object(F.col("value")).alias("v")))
    rows = [] if schema is None else sorted(J.leaf_fields(schema))
    return lines.sparkSession.createDataFrame(rows, "field_path string, data_type string")


def orders_json_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf fields of all repaired order lines, each with the widest type that it has in any line."""
    lines = source_table(spark, source_dir, "order_lines")
    return json_leaves(lines.select(O.repair_order_date(F.col("value")).alias("value")))
