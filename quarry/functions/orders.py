"""Order export lines: repair, parse and flatten.

Order exports arrive as text, one JSON object per line.  Some writers leave the
``order_date`` value unquoted (``"order_date": 2024-03-17``), which is not JSON;
the repair quotes exactly that value.  Each line is then parsed once, inside the
JVM; lines that are still no JSON object (truncated or junk) give no order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_DDL = ("STRUCT<item_id: BIGINT, name: STRING, category: STRING, price: BIGINT, quantity: BIGINT, "
            "details: STRUCT<brand: STRING, color: STRING>>")

ORDER_DDL = ("order_id BIGINT, customer_id BIGINT, order_date STRING, order_status STRING, "
             "payment_method STRING, total_amount BIGINT, transaction_timestamp STRING, "
             f"items ARRAY<{ITEM_DDL}>")

# A bare yyyy-MM-dd written right after the order_date key.
BARE_ORDER_DATE = r'("order_date": )(\d{4}-\d{2}-\d{2})'
BARE_ORDER_DATE_PREFIX = r'"order_date": \d'


def repair_order_date(value: Column) -> Column:
    """Quote a bare ``order_date`` value so that the line becomes valid JSON."""
    return F.regexp_replace(value, BARE_ORDER_DATE, '$1"$2"')


def needs_repair(value: Column) -> Column:
    return value.rlike(BARE_ORDER_DATE_PREFIX)


def parsed_lines(lines: DataFrame, keep: tuple[str, ...] = (), repair: bool = True) -> DataFrame:
    """Every line with its order as the struct ``_o``, which is null unless the line is one JSON object.

    A field whose value has another type than the order's is null.  Each line is read as the first of
    two array elements, so that text behind the object breaks the array or changes its length.
    Exploding that array keeps Spark from parsing a line again for every field or filter that follows.
    """
    value = repair_order_date(F.col("value")) if repair else F.col("value")
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(", {}]")), f"ARRAY<STRUCT<{ORDER_DDL}>>",
                       {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(pair), lambda elements: F.size(elements) == 2)
    return (lines.select(*keep, F.explode_outer(whole).alias("_pair"))
            .select(*keep, F.col("_pair")[0].alias("_o")))


def parse_order_lines(lines: DataFrame, keep: tuple[str, ...] = (), repair: bool = True) -> DataFrame:
    """One row per line that holds an order, with the order's fields as columns; other lines are dropped.

    Every delivered line counts on its own: a line delivered twice gives two rows.
    """
    return parsed_lines(lines, keep, repair).where("_o IS NOT NULL").select(*keep, "_o.*")


def flatten_items(orders: DataFrame, distinct_items: bool = True) -> DataFrame:
    """One row per item of each order; items equal in every field collapse first when asked."""
    items = F.array_distinct("items") if distinct_items else F.col("items")
    exploded = orders.select("order_id", "order_status", "payment_method", "total_amount",
                             "transaction_timestamp", "customer_id", F.explode(items).alias("item"))
    return exploded.select(
        "order_id", "order_status", "payment_method", "total_amount", "transaction_timestamp", "customer_id",
        F.col("item.category").alias("category"),
        F.col("item.details.brand").alias("brand"),
        F.col("item.details.color").alias("color"),
        F.col("item.item_id").alias("item_id"),
        F.col("item.name").alias("name"),
        F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
    )


def monthly_summary(items: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` of the transaction time and customer: distinct orders, items, amount.

    Null months and null customers form their own groups.  The distinct count is
    planned by Spark as a two-level aggregate, so a customer holding a large
    share of the lines is pre-aggregated on the map side.
    """
    month = F.date_format(F.expr("try_cast(transaction_timestamp AS TIMESTAMP)"), "yyyy-MM")
    return (items.groupBy(month.alias("order_month"), "customer_id")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum("quantity").cast("bigint").alias("total_item_bought"),
                 F.sum(F.col("quantity") * F.col("price")).cast("bigint").alias("total_amount_spent")))


def parse_failures(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, lines needing the date repair, lines still unparseable."""
    return (parsed_lines(lines, ("file_name", "value")).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(needs_repair(F.col("value"))).alias("repaired"),
                 F.count_if(F.col("_o").isNull()).alias("failed")))
