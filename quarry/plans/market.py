"""The stock market day by day, with late price files counted on their own day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.files import source_table

#: Prices are summed as decimals: running totals of gains and losses then don't drift.
PRICE = "decimal(28,10)"


def stock_market_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trading day of the change files: stocks listed, their mean price, and how many rose or fell.

    Of several events of a stock on one day, that of the last file counts.  A stock's price lasts until an ACTIVE event
    brings another one.  Each event gives the change that it makes to the day's figures, and these changes are
    summed up over the days: so no row per stock and day arises.
    """
    quotes = source_table(spark, source_dir, "stock_quotes").select(
        "stock_id", "trading_date", F.struct(F.lit(None).cast("string").alias("file_name"), F.lit("ACTIVE").alias("status"), "price").alias("event"))
    changes = source_table(spark, source_dir, "stock_changes")
    events = changes.where(F.col("status").isin("ACTIVE", "DELISTED")).select(
        "stock_id", "trading_date", F.struct("file_name", "status", "price").alias("event"))
    last = quotes.unionByName(events).groupBy("stock_id", "trading_date").agg(F.max("event").alias("event"))

    days = Window.partitionBy("stock_id").orderBy("trading_date")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    active = F.col("event.status") == "ACTIVE"
    stated = last.select("stock_id", "trading_date", active.alias("listed"), F.when(active, F.col("event.price")).alias("price"))
    known = stated.select(
        "trading_date", "listed", F.coalesce(F.lag("listed").over(days), F.lit(False)).alias("was_listed"),
        "price", F.last("price", ignorenulls=True).over(earlier).alias("old_price"))
    new_price = F.coalesce("price", "old_price")
    held = lambda listed, price: F.when(F.col(listed), price)  # null unless listed
    worth = lambda listed, price: F.coalesce(held(listed, price).cast(PRICE), F.lit(0).cast(PRICE))
    counted = lambda listed, price: held(listed, price).isNotNull().cast("int")
    daily = known.groupBy("trading_date").agg(
        F.sum(F.col("listed").cast("int") - F.col("was_listed").cast("int")).alias("listed"),
        F.sum(counted("listed", new_price) - counted("was_listed", F.col("old_price"))).alias("priced"),
        F.sum(worth("listed", new_price) - worth("was_listed", F.col("old_price"))).alias("worth"),
        F.count_if(F.col("price") > F.col("old_price")).alias("risen"),
        F.count_if(F.col("price") < F.col("old_price")).alias("fallen"))

    # One row for each calendar day, so one task can sum them up.
    so_far = Window.orderBy("trading_date").rowsBetween(Window.unboundedPreceding, 0)
    wanted = changes.select(F.col("trading_date").alias("day")).distinct()
    every = daily.join(wanted, F.col("trading_date") == F.col("day"), "full").withColumn("trading_date", F.coalesce("trading_date", "day"))
    priced = F.sum("priced").over(so_far)
    totals = every.select(
        "trading_date", "day", F.coalesce(F.sum("listed").over(so_far), F.lit(0)).alias("listed_stocks"),
        F.when(priced > 0, F.sum("worth").over(so_far).cast("double") / priced).alias("mean_price"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("risen", "fallen")))
    return totals.where("day IS NOT NULL").drop("day")


# DuckDB SQL stating the same result over the source tables, used by the tests.
MARKET_DAYS_SQL = """
WITH events AS (
  SELECT stock_id, price, trading_date AS d, 'ACTIVE' AS status, '' AS file_name FROM stock_quotes UNION ALL
  SELECT stock_id, price, trading_date, status, file_name FROM stock_changes WHERE status IN ('ACTIVE', 'DELISTED')),
last AS (SELECT *, CASE WHEN status = 'ACTIVE' THEN price END AS p FROM events QUALIFY row_number() OVER (
           PARTITION BY stock_id, d ORDER BY file_name DESC, status DESC, price DESC NULLS LAST) = 1),
state AS (
  SELECT day, stock_id, arg_max(status, d) AS now, arg_max(p, d) FILTER (p IS NOT NULL) AS price,
         arg_max(p, d) FILTER (p IS NOT NULL AND d < day) AS earlier
  FROM (SELECT DISTINCT trading_date AS day FROM stock_changes) JOIN last ON d <= day GROUP BY ALL)
SELECT day, count(*) FILTER (now = 'ACTIVE'), CAST(sum(CAST(price AS DECIMAL(28, 10))) FILTER (now = 'ACTIVE') AS DOUBLE) / count(price) FILTER (now = 'ACTIVE'),
       count(*) FILTER (price > earlier AND (stock_id, day) IN (SELECT (stock_id, d) FROM last WHERE p IS NOT NULL)),
       count(*) FILTER (price < earlier AND (stock_id, day) IN (SELECT (stock_id, d) FROM last WHERE p IS NOT NULL))
FROM state GROUP BY day
"""
