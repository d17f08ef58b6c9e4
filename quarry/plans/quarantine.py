"""Setting aside records that a change feed would stop at or drop, so that the feeds can run on the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.orders import parsed_lines
from quarry.lakehouse import Lakehouse
from quarry.operators.quality import DROP, FAIL, Rule
from quarry.sources.files import source_table

CUSTOMER_RULES = [Rule("valid_customer_id", "customer_id IS NOT NULL", FAIL),
                  Rule("valid_customer_name", "customer_name IS NOT NULL", DROP)]
ADDRESS_RULES = [Rule("valid_customer_id", "customer_id IS NOT NULL", FAIL),
                 Rule("valid_address_line_1", "address_line_1 IS NOT NULL", DROP)]
# ``_o`` is the parsed order, null for a line that is no JSON object: such a line breaks the first rule alone.
ORDER_RULES = [Rule("valid_json", "_o IS NOT NULL", DROP),
               Rule("valid_customer_id", "_o IS NULL OR _o.customer_id IS NOT NULL", FAIL),
               Rule("valid_order_id", "_o IS NULL OR _o.order_id IS NOT NULL", FAIL)]

MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "ignoreNullFields": "false"}


def broken_rules(rules: list[Rule]) -> Column:
    """The rules that a row breaks, as an array of (rule, action)."""
    return F.array_compact(F.array(*[
        F.when(~r.passes(), F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"))) for r in rules]))


def change_feed_quarantine(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """One row per customer, address or order record and rule that it breaks, stored with the record as text.

    Records that break no rule go unchanged to the tables ``bronze.accepted_customers``, ``accepted_addresses``
    and ``accepted_orders``.
    """
    lake = lake or Lakehouse(spark)
    lines = source_table(spark, source_dir, "order_lines")
    feeds = [("customers", source_table(spark, source_dir, "customer_records"), CUSTOMER_RULES),
             ("addresses", source_table(spark, source_dir, "address_records"), ADDRESS_RULES),
             ("orders", parsed_lines(lines, tuple(lines.columns), repair=False), ORDER_RULES)]
    rejected = None
    for feed, records, rules in feeds:
        checked = records.withColumn("_broken", broken_rules(rules))
        lake.replace_table(checked.where(F.size("_broken") == 0).drop("_broken", "_o"), "bronze", f"accepted_{feed}")
        text = F.col("value") if feed == "orders" else F.to_json(F.struct(*records.columns), MICROSECONDS)
        rows = checked.select(F.lit(feed).alias("feed"), F.explode("_broken").alias("b"), "file_name", text.alias("record")).select(
            "feed", "b.rule", "b.action", "file_name", "record")
        rejected = rows if rejected is None else rejected.unionByName(rows)
    return lake.replace_table(rejected, "silver", "change_feed_quarantine")


# DuckDB SQL for the number of rows per feed, rule, action and file, used by the tests.
QUARANTINE_COUNTS_SQL = """
WITH lines AS (
  SELECT file_name, from_json(CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END,
                              '{"customer_id":"BIGINT","order_id":"BIGINT"}') AS o FROM order_lines)
SELECT feed, rule, action, file_name, count(*) FROM (
  SELECT 'customers' AS feed, 'valid_customer_id' AS rule, 'FAIL' AS action, file_name FROM customer_records WHERE customer_id IS NULL
  UNION ALL SELECT 'customers', 'valid_customer_name', 'DROP', file_name FROM customer_records WHERE customer_name IS NULL
  UNION ALL SELECT 'addresses', 'valid_customer_id', 'FAIL', file_name FROM address_records WHERE customer_id IS NULL
  UNION ALL SELECT 'addresses', 'valid_address_line_1', 'DROP', file_name FROM address_records WHERE address_line_1 IS NULL
  UNION ALL SELECT 'orders', 'valid_json', 'DROP', file_name FROM lines WHERE o IS NULL
  UNION ALL SELECT 'orders', 'valid_customer_id', 'FAIL', file_name FROM lines WHERE o IS NOT NULL AND o.customer_id IS NULL
  UNION ALL SELECT 'orders', 'valid_order_id', 'FAIL', file_name FROM lines WHERE o IS NOT NULL AND o.order_id IS NULL)
GROUP BY ALL
"""
