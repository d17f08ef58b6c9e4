"""Reports over the silver tables and histories: customer value, address changes and lap pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse
from quarry.plans import customers, orders
from quarry.sources.files import source_table

CUSTOMER_COLUMNS = ["customer_name", "telephone", "email", "date_of_birth", "member_since"]


def customer_lifetime_value(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Per customer with orders and a record: first and last order month, orders and amount, and the newest record.

    A line delivered twice counts twice in the amount, as in the monthly summary.  Of several records tied as
    newest, the one with the greatest values counts, names first.
    """
    lake = lake or Lakehouse(spark)
    month = F.date_format(F.expr("try_cast(transaction_timestamp AS TIMESTAMP)"), "yyyy-MM")
    spent = (orders.silver_orders(spark, source_dir, lake).groupBy("customer_id")
             .agg(F.min(month).alias("first_order_month"), F.max(month).alias("last_order_month"),
                  F.count_distinct("order_id").alias("total_orders"),
                  F.sum(F.col("quantity") * F.col("price")).cast("bigint").alias("total_amount_spent")))
    current = (customers.silver_customers(spark, source_dir, lake).groupBy("customer_id")
               .agg(F.max(F.struct(*CUSTOMER_COLUMNS)).alias("c")))
    return current.join(spent, "customer_id").select(
        "customer_id", "c.customer_name", "c.date_of_birth", "c.email", "c.member_since", "c.telephone",
        "first_order_month", "last_order_month", "total_orders", "total_amount_spent")


def address_change_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and address type: rows of the address history, and the mean days from one to the next.

    The history has one row for each date, so the mean follows from the first date, the last and their number.
    """
    dates = (source_table(spark, source_dir, "address_records").where("customer_id IS NOT NULL AND created_date IS NOT NULL")
             .select("customer_id", "address_type", "created_date").distinct())
    n = F.count("*")
    days = F.datediff(F.max("created_date"), F.min("created_date"))
    return dates.groupBy("customer_id", "address_type").agg(
        n.alias("history_rows"), F.when(n > 1, days / (n - 1)).alias("mean_days_between_changes"))


def race_lap_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per race and driver: laps, fastest and mean lap, and the gap to the race's fastest lap.

    A lap delivered twice with the same time counts once; laps without a time count as laps only.
    """
    laps = source_table(spark, source_dir, "lap_timings").select("raceId", "driverId", "lap", "milliseconds").distinct()
    timed = F.when(F.col("milliseconds").isNotNull(), F.struct("milliseconds", "lap"))
    drivers = laps.groupBy("raceId", "driverId").agg(
        F.count_distinct("lap").alias("laps"), F.min(timed).alias("fastest"), F.avg("milliseconds").alias("mean_lap_ms"))
    best = drivers.groupBy("raceId").agg(F.min("fastest.milliseconds").alias("best"))
    return drivers.join(best, "raceId").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "laps", F.col("fastest.lap").alias("fastest_lap"),
        F.col("fastest.milliseconds").alias("fastest_lap_ms"), "mean_lap_ms",
        (F.col("fastest.milliseconds") - F.col("best")).alias("gap_to_best_ms"))


# DuckDB SQL stating the same results over the source tables, used by the tests.
CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH spent AS (
  SELECT customer_id, min(strftime(TRY_CAST(transaction_timestamp AS TIMESTAMP), '%Y-%m')) AS first_order_month,
         max(strftime(TRY_CAST(transaction_timestamp AS TIMESTAMP), '%Y-%m')) AS last_order_month,
         count(DISTINCT order_id) AS total_orders, CAST(sum(quantity * price) AS BIGINT) AS total_amount_spent
  FROM ({orders.SILVER_ORDERS_SQL}) GROUP BY customer_id),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_timestamp DESC, customer_name DESC NULLS LAST,
         telephone DESC NULLS LAST, email DESC NULLS LAST, date_of_birth DESC NULLS LAST, member_since DESC NULLS LAST) AS n
  FROM customer_records WHERE customer_id IS NOT NULL AND created_timestamp IS NOT NULL)
SELECT c.customer_id, customer_name, date_of_birth, email, member_since, telephone,
       first_order_month, last_order_month, total_orders, total_amount_spent
FROM newest c JOIN spent s ON c.customer_id = s.customer_id WHERE n = 1
"""

ADDRESS_CHANGE_FREQUENCY_SQL = """
WITH history AS (
  SELECT customer_id, address_type, created_date,
         lead(created_date) OVER (PARTITION BY customer_id, address_type ORDER BY created_date) - created_date AS days
  FROM (SELECT DISTINCT customer_id, address_type, created_date FROM address_records
        WHERE customer_id IS NOT NULL AND created_date IS NOT NULL))
SELECT customer_id, address_type, count(*) AS history_rows, avg(days) AS mean_days_between_changes
FROM history GROUP BY customer_id, address_type
"""

RACE_LAP_PACE_SQL = """
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_timings),
drivers AS (
  SELECT raceId, driverId, count(DISTINCT lap) AS laps, min(ms) AS fastest, avg(ms) AS mean
  FROM laps GROUP BY raceId, driverId)
SELECT raceId, driverId, laps,
       (SELECT min(lap) FROM laps l WHERE l.raceId = d.raceId AND l.driverId = d.driverId AND l.ms = d.fastest),
       fastest, mean, fastest - min(fastest) OVER (PARTITION BY raceId)
FROM drivers d
"""
