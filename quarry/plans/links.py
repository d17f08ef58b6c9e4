"""What belongs together: people registered more than once, and items bought in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse
from quarry.operators.components import connected_components
from quarry.plans import orders
from quarry.sources.files import source_table
from quarry.sources.tables import stored


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer id, the least id of the same person and how many ids that person has.

    Ids that ever had the same email address, whatever its case and outer spaces, belong to one person, directly or
    through others.  Each address ties its ids to the least of them, so a shared address gives no pairs.
    """
    email = F.lower(F.trim("email"))
    known = stored(source_table(spark, source_dir, "customer_records").where("customer_id IS NOT NULL")
                   .select("customer_id", F.when(email != "", email).alias("email")).distinct(), "customer-emails")
    least = known.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("a"))
    people = connected_components(known.join(least, "email").select("a", F.col("customer_id").alias("b")))
    persons = stored(known.select("customer_id").distinct().join(people.withColumnRenamed("node", "customer_id"), "customer_id", "left")
                     .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")), "persons")
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("registrations")), "person_id").select(
        "customer_id", "person_id", "registrations")


def items_bought_together(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Per pair of items in one order: how many orders hold both, and how much more often than chance would have it.

    An order holds an item once, however often its lines are repeated.
    """
    lake = lake or Lakehouse(spark)
    held = lake.replace_table(orders.silver_orders(spark, source_dir, lake).where("order_id IS NOT NULL AND item_id IS NOT NULL")
                              .select("order_id", "item_id").distinct(), "silver", "order_items")
    n_orders = held.agg(F.count_distinct("order_id")).first()[0]
    first, second = (held.select("order_id", F.col("item_id").alias(name)) for name in ("item_a", "item_b"))
    pairs = (first.join(second, "order_id").where("item_a < item_b").groupBy("item_a", "item_b")
             .agg(F.count("*").alias("orders_together")))
    sold = held.groupBy("item_id").agg(F.count("*").alias("orders"))
    lift = F.col("orders_together").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(sold.toDF("item_a", "orders_a"), "item_a").join(sold.toDF("item_b", "orders_b"), "item_b")
            .select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


# DuckDB SQL stating the same results over the source tables, used by the tests.
DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE known AS (SELECT DISTINCT customer_id AS id, nullif(lower(trim(email, ' ')), '') AS email
                         FROM customer_records WHERE customer_id IS NOT NULL),
linked AS (SELECT DISTINCT a.id AS a, b.id AS b FROM known a JOIN known b USING (email)),
reach AS (SELECT id AS a, id AS b FROM known UNION SELECT r.a, l.b FROM reach r JOIN linked l ON r.b = l.a)
SELECT a, min(b), count(DISTINCT b) FROM reach GROUP BY a
"""

BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, item_id FROM ({orders.SILVER_ORDERS_SQL}) WHERE order_id IS NOT NULL AND item_id IS NOT NULL),
sold AS (SELECT item_id, count(*) AS n FROM held GROUP BY item_id),
pairs AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS n FROM held a JOIN held b USING (order_id)
          WHERE a.item_id < b.item_id GROUP BY ALL)
SELECT a, b, p.n, x.n, y.n, p.n * (SELECT count(DISTINCT order_id) FROM held) / (x.n * y.n)
FROM pairs p JOIN sold x ON x.item_id = a JOIN sold y ON y.item_id = b
"""
