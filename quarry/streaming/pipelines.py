"""Incremental change-feed pipelines: landing files -> bronze -> clean -> current.

Each stage is its own streaming query with its own checkpoint, run with an
``availableNow`` trigger, so a run processes what has landed and stops, and
the next run resumes where it left off:

* bronze: a file stream with lineage columns into a Parquet file sink
  (exactly-once through the sink's own log);
* clean: the bronze table as a stream; per batch every quality rule is counted,
  a FAIL rule with failures stops the run before anything of that batch is
  written, DROP rules filter, and the batch is written under its batch id;
* current: the clean rows as a stream, applied as SCD type 1 or 2 to the state
  left by the earlier batches (``BucketState``).  Both SCD types are functions of
  the set of change rows, so a replayed or re-read batch cannot change them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import orders as O
from quarry.lakehouse import Lakehouse
from quarry.operators import quality, scd
from quarry.operators.quality import Rule
from quarry.plans import addresses as A
from quarry.plans import customers as C
from quarry.streaming import files as S
from quarry.streaming.state import BucketState, replace_rows

CUSTOMER_FEED_SCHEMA = ("customer_id BIGINT, customer_name STRING, date_of_birth DATE, telephone STRING, "
                        "email STRING, member_since DATE, created_timestamp TIMESTAMP")
ADDRESS_FEED_SCHEMA = A.ADDRESS_SCHEMA

ADDRESS_RULES = [
    Rule("valid_customer_id", "customer_id IS NOT NULL", quality.FAIL),
    Rule("valid_address_line_1", "address_line_1 IS NOT NULL", quality.DROP),
    Rule("valid_postcode", "length(postcode) = 5", quality.WARN),
]

ORDER_STATUSES = ["Pending", "Shipped", "Cancelled", "Completed"]
PAYMENT_METHODS = ["Credit Card", "Bank Transfer", "Paypal"]
ORDER_RULES = [
    Rule("valid_order_id", "order_id IS NOT NULL", quality.FAIL),
    Rule("valid_customer_id", "customer_id IS NOT NULL", quality.FAIL),
    Rule("valid_order_status", "order_status IN ('" + "', '".join(ORDER_STATUSES) + "')", quality.WARN),
    Rule("valid_payment_method", "payment_method IN ('" + "', '".join(PAYMENT_METHODS) + "')", quality.WARN),
]

CUSTOMER_CURRENT_COLUMNS = ["customer_id", "customer_name", "date_of_birth", "telephone", "email",
                            "created_timestamp"]
BRONZE_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "date_of_birth", "telephone", "email",
                           "member_since", "created_timestamp", "file_path", "ingestion_date"]


@dataclass
class Feed:
    """Where one feed keeps its tables and checkpoints."""
    lake: Lakehouse
    name: str

    def location(self, stage: str) -> str:
        return self.lake.path(stage, self.name, "data")

    def checkpoint(self, stage: str) -> str:
        return self.lake.path("_checkpoints", f"{self.name}_{stage}")


def bronze(spark: SparkSession, feed: Feed, landing: str, fmt: str, schema,
           parse: Callable[[DataFrame], DataFrame] | None = None, **options) -> DataFrame:
    """Stream newly landed files into the bronze table with source file and load time."""
    stream = S.with_lineage(S.file_stream(spark, landing, fmt, schema, **options))
    if parse is not None:
        stream = parse(stream)
    S.run_to_table(stream, feed.location("bronze"), feed.checkpoint("bronze"))
    return feed.lake.publish("bronze", feed.name, feed.location("bronze"))


def clean(spark: SparkSession, feed: Feed, rules: Sequence[Rule],
          transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Enforce quality rules on new bronze rows; per-batch rule counts go to ``<feed>_rule_counts``."""
    source = spark.readStream.schema(spark.read.parquet(feed.location("bronze")).schema).parquet(
        feed.location("bronze"))
    clean_root = feed.location("silver_clean")
    metrics_root = feed.lake.path("silver", f"{feed.name}_rule_counts", "batches")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = quality.collect_counts(batch, rules)
            spark.createDataFrame([(batch_id, r.name, r.action, counts[r.name]) for r in rules],
                                  "batch_id bigint, rule string, action string, failed bigint").write.mode(
                "overwrite").parquet(f"{metrics_root}/batch-{batch_id:012d}")
            quality.check_fail_rules(counts, rules)
            kept = batch
            for r in rules:
                if r.action == quality.DROP:
                    kept = kept.where(r.passes())
            if transform is not None:
                kept = transform(kept)
            kept.write.mode("overwrite").parquet(f"{clean_root}/batch-{batch_id:012d}")
        finally:
            batch.unpersist()

    S.run_foreach_batch(source, handle, feed.checkpoint("clean"))
    feed.lake.ensure_database("silver")
    return spark.read.parquet(f"{clean_root}/batch-*")


def rule_counts(spark: SparkSession, feed: Feed) -> DataFrame:
    """Failing rows per rule summed over all processed batches."""
    df = spark.read.parquet(feed.lake.path("silver", f"{feed.name}_rule_counts", "batches", "batch-*"))
    return df.groupBy("rule", "action").agg(F.sum("failed").alias("failed"))


def apply(spark: SparkSession, feed: Feed, keys: Sequence[str],
          apply_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
          finish: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> DataFrame:
    """Apply new clean rows to the current-state table; returns the table.

    Each batch rewrites only the buckets that its keys fall into.  All earlier rows of those buckets take part,
    since applying a key's own row again changes nothing.
    """
    glob = f"{feed.location('silver_clean')}/batch-*"
    source = spark.readStream.schema(spark.read.parquet(glob).schema).parquet(glob)
    state = BucketState(feed.lake, "silver", feed.name, keys)
    S.run_foreach_batch(source, lambda batch, batch_id: state.update(batch, batch_id, apply_fn, finish), feed.checkpoint("apply"))
    current = state.read()
    if current is None:  # no clean rows so far
        current = apply_fn(spark.read.parquet(glob), None)
        return current if finish is None else finish(current, [])
    return current


def apply_history(spark: SparkSession, feed: Feed, keys: Sequence[str], tie_breakers: Sequence[str],
                  apply_fn: Callable[..., DataFrame]) -> DataFrame:
    """``apply`` for SCD type 2.  Rows get their ends where their bucket is written, so earlier rows are shuffled only once."""
    return apply(spark, feed, keys, partial(apply_fn, merge=scd.versions),
                 lambda rows, dealt_by: scd.with_ends(rows, keys, tie_breakers, dealt_by=dealt_by))


# ---------------------------------------------------------------- the three feeds

def _customer_changes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("file_name", F.col("file_path"))


def customers_feed(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """Customers: JSON files -> bronze -> rules -> SCD type 1 by creation time.

    A customer whose records all lack a creation time keeps one of them.
    """
    feed = Feed(lake, "customers_feed")
    bronze(spark, feed, landing, "json", CUSTOMER_FEED_SCHEMA)
    clean(spark, feed, C.CUSTOMER_RULES, _customer_changes)
    current = apply(spark, feed, ["customer_id"], C.newest_customer_changes)
    return current.select(*CUSTOMER_CURRENT_COLUMNS)


def addresses_feed(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """Addresses: CSV files -> bronze -> rules -> SCD type 2 by created_date."""
    feed = Feed(lake, "addresses_feed")
    bronze(spark, feed, landing, "csv", ADDRESS_FEED_SCHEMA, header="true")
    clean(spark, feed, ADDRESS_RULES, lambda df: df.withColumn("file_name", F.col("file_path")))
    history = apply_history(spark, feed, A.SCD2_KEYS, A.SCD2_TIE_BREAKERS, A.apply_address_changes)
    return history.select(*A.SCD2_COLUMNS, "__START_AT", "__END_AT")


def _explode_items(orders: DataFrame) -> DataFrame:
    item = F.col("item")
    return (orders.select("order_id", "customer_id",
                          F.expr("try_cast(transaction_timestamp AS TIMESTAMP)").alias("order_timestamp"),
                          "payment_method", "order_status", F.explode("items").alias("item"))
            .select("order_id", "customer_id", "order_timestamp", "payment_method", "order_status",
                    item.getField("item_id").alias("item_id"), item.getField("name").alias("item_name"),
                    item.getField("price").alias("item_price"), item.getField("quantity").alias("item_quantity"),
                    item.getField("category").alias("item_category")))


def orders_feed(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """Orders: JSON files (lines that are no JSON object dropped) -> bronze -> rules -> one row per item."""
    feed = Feed(lake, "orders_feed")
    bronze(spark, feed, landing, "text", "value STRING",
           lambda lines: O.parse_order_lines(lines, ("file_path", "ingestion_date"), repair=False))
    return clean(spark, feed, ORDER_RULES, _explode_items)


def change_feed_refresh(spark: SparkSession, customer_files: str, address_files: str, order_files: str,
                        lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    """Run the three feeds over what has landed, then replace the customer summary.

    Returns the row count of every table, and the summary.  A run after a stop takes up where it ended.
    """
    customers = customers_feed(spark, customer_files, lake)
    history = addresses_feed(spark, address_files, lake)
    items = orders_feed(spark, order_files, lake)
    summary = lake.replace_table(customer_summary(customers, history, items), "gold", "customer_order_summary")

    def cleaned(name: str) -> DataFrame:
        return spark.read.parquet(f"{Feed(lake, name).location('silver_clean')}/batch-*")

    written = {
        "bronze.customers_feed": lake.table("bronze", "customers_feed"),
        "silver.customers_feed_clean": cleaned("customers_feed"), "silver.customers_feed": customers,
        "bronze.addresses_feed": lake.table("bronze", "addresses_feed"),
        "silver.addresses_feed_clean": cleaned("addresses_feed"), "silver.addresses_feed": history,
        "bronze.orders_feed": lake.table("bronze", "orders_feed"), "silver.orders_feed_clean": items,
        "gold.customer_order_summary": summary}
    return spark.createDataFrame([(name, df.count()) for name, df in written.items()], "table_name string, rows bigint"), summary


ORDER_HISTORY_KEYS = ["order_id", "customer_id"]
ORDER_HISTORY_COLUMNS = [*ORDER_HISTORY_KEYS, "order_status", "payment_method", "item_count"]
ORDER_TIE_BREAKERS = ["order_status", "payment_method", "item_count", "items"]


def apply_order_changes(changes: DataFrame, target: DataFrame | None = None,
                        merge: Callable[..., DataFrame] = scd.scd2) -> DataFrame:
    """SCD type 2 per order and customer by the time of the change; keeps the items as an array.

    Changes without a readable time can't be placed; they stay in the clean table only.
    """
    applicable, _ = scd.split_unapplicable(changes, ORDER_HISTORY_KEYS, "order_timestamp")
    return merge(applicable, ORDER_HISTORY_KEYS, "order_timestamp", ORDER_TIE_BREAKERS, ORDER_HISTORY_COLUMNS, target)


def orders_history_feed(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """Order changes: JSON files -> bronze -> rules -> full history per order and customer."""
    feed = Feed(lake, "orders_history_feed")
    bronze(spark, feed, landing, "text", "value STRING",
           lambda lines: O.parse_order_lines(lines, ("file_path", "ingestion_date"), repair=False))
    count = F.when(F.col("items").isNotNull(), F.size("items").cast("bigint"))
    clean(spark, feed, ORDER_RULES, lambda orders: orders.select(
        *ORDER_HISTORY_KEYS, "order_status", "payment_method", count.alias("item_count"), "items",
        F.expr("try_cast(transaction_timestamp AS TIMESTAMP)").alias("order_timestamp")))
    history = apply_history(spark, feed, ORDER_HISTORY_KEYS, ORDER_TIE_BREAKERS, apply_order_changes)
    return history.select(*ORDER_HISTORY_COLUMNS, "__START_AT", "__END_AT")


def category_sales_stream(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """Items and amount sold per day and category, kept current while order text files arrive.

    The running sums are the stream's own state, without a watermark, so that a line changes its day's row
    however late it comes.  Each batch updates its changed rows in table ``gold.category_sales``, which always has one
    current row for each day and category.
    """
    feed = Feed(lake, "category_sales")
    items = O.flatten_items(O.parse_order_lines(S.file_stream(spark, landing, "text", "value STRING")))
    day = F.expr("CAST(try_cast(transaction_timestamp AS TIMESTAMP) AS DATE)")
    sales = items.groupBy(day.alias("sales_date"), "category").agg(
        F.sum("quantity").alias("items_sold"), F.sum(F.col("quantity") * F.col("price")).alias("sales_amount"))
    keys = ["sales_date", "category"]
    table = BucketState(lake, "gold", feed.name, keys)

    def update_changed(rows: DataFrame, batch_id: int) -> None:
        table.update(rows, batch_id, replace_rows(keys))
        table.publish()

    S.run_foreach_batch(sales, update_changed, feed.checkpoint("gold"), output_mode="update")
    current = table.publish()
    return spark.createDataFrame([], sales.schema) if current is None else current


def customer_summary(customers: DataFrame, history: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer at the open shipping address: distinct orders, items and amount."""
    open_shipping = history.where(F.col("__END_AT").isNull() & (F.col("address_type") == "shipping"))
    per_customer = items.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("item_quantity").cast("bigint").alias("total_items_ordered"),
        F.sum(F.col("item_quantity") * F.col("item_price")).cast("bigint").alias("total_order_amount"))
    return (customers.join(open_shipping.select("customer_id", "address_line_1", "city", "state", "postcode"),
                           "customer_id")
            .join(per_customer, "customer_id")
            .select("customer_id", "customer_name", "date_of_birth", "telephone", "address_line_1", "city",
                    "state", "postcode", "total_orders", "total_items_ordered", "total_order_amount"))


def customers_bronze_stream(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """Customer JSON files with the declared schema into the bronze table; resumes from its checkpoint."""
    feed = Feed(lake, "customers_stream")
    return bronze(spark, feed, landing, "json", CUSTOMER_FEED_SCHEMA).select(*BRONZE_CUSTOMER_COLUMNS)


def start_customers_bronze(spark: SparkSession, landing: str, lake: Lakehouse, **trigger) -> StreamingQuery:
    """Keep loading customer files as they arrive, until the returned query is stopped.

    Starting again, or ``customers_bronze_stream``, goes on where it ended.
    """
    feed = Feed(lake, "customers_stream")
    stream = S.with_lineage(S.file_stream(spark, landing, "json", CUSTOMER_FEED_SCHEMA))
    return S.start_to_table(stream, feed.location("bronze"), feed.checkpoint("bronze"), feed.name, **trigger)


CUSTOMER_TYPE_HINTS = "date_of_birth DATE, member_since DATE, created_timestamp TIMESTAMP"


def customers_inferred_bronze_stream(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """Customer JSON files into a bronze table whose columns follow the files.

    Types are inferred from the first files, overridden by hints and stored.  A field that comes later is kept with its
    record, and the next run makes it a column, for earlier records too.
    """
    feed = Feed(lake, "customers_inferred")
    table = feed.location("bronze")
    schema = S.evolving_schema(spark, landing, lake.path("_schemas", feed.name), table, CUSTOMER_TYPE_HINTS)
    lines = S.with_lineage(S.file_stream(spark, landing, "text", "value STRING"))
    S.run_to_table(S.json_records(lines, schema), table, feed.checkpoint("bronze"))
    rows = S.evolved_rows(spark, table, schema, "file_path STRING", "ingestion_date TIMESTAMP")
    usual = [c for c in BRONZE_CUSTOMER_COLUMNS if c in rows.columns]
    return rows.select(*usual, *(c for c in rows.columns if c not in usual and c != S.OTHER_FIELDS))


def monthly_summary_stream(spark: SparkSession, landing: str, lake: Lakehouse) -> DataFrame:
    """The monthly per-customer order summary maintained from order text files as a stream.

    Distinct counts cannot be kept by a streaming aggregate, so each batch adds
    its per-(month, customer, order) partial sums to keyed state, and
    the summary table is rewritten whole from that state after every batch
    (complete output).  The state holds one row per order, not per line.
    """
    feed = Feed(lake, "orders_monthly")
    source = S.file_stream(spark, landing, "text", "value STRING")
    keys = ["order_month", "customer_id", "order_id"]
    state = BucketState(lake, "silver", "order_month_partials", keys)
    month = F.date_format(F.expr("try_cast(transaction_timestamp AS TIMESTAMP)"), "yyyy-MM")

    def add(partial: DataFrame, earlier: DataFrame | None) -> DataFrame:
        rows = partial if earlier is None else partial.unionByName(earlier)
        return rows.groupBy(*keys).agg(F.sum("items").alias("items"), F.sum("amount").alias("amount"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        items = O.flatten_items(O.parse_order_lines(batch)).select(
            month.alias("order_month"), "customer_id", "order_id", F.col("quantity").alias("items"),
            (F.col("quantity") * F.col("price")).alias("amount"))
        summary = state.update(add(items, None), batch_id, add).groupBy("order_month", "customer_id").agg(
            F.count("order_id").alias("total_orders"), F.sum("items").cast("bigint").alias("total_item_bought"),
            F.sum("amount").cast("bigint").alias("total_amount_spent"))
        lake.replace_table(summary, "gold", "order_summary_monthly_stream")

    S.run_foreach_batch(source, handle, feed.checkpoint("summary"))
    return lake.table("gold", "order_summary_monthly_stream").orderBy("order_month")
