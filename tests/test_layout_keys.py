"""File layout rewrites keep every row; identity and generated columns follow their rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse
from quarry.operators import keys, layout
from quarry.sources.files import source_table
from tests.conftest import rows_of


def _small_file_table(spark, odd_dir, lake, name):
    laps = source_table(spark, odd_dir, "lap_timings")
    folder = lake.path("landing", name)
    laps.repartition(40).write.parquet(folder)
    lake.ensure_database("silver")
    spark.sql(f"DROP TABLE IF EXISTS silver.{name}")
    spark.sql(f"CREATE TABLE silver.{name} USING parquet LOCATION '{folder}'")
    return laps, f"silver.{name}", folder


def test_compact_and_cluster_keep_the_bag(spark, odd_dir):
    lake = Lakehouse(spark)
    laps, table, folder = _small_file_table(spark, odd_dir, lake, "laps_layout")
    before = layout.file_stats(spark.read.parquet(folder))
    assert before.agg(F.sum("num_rows")).first()[0] == laps.count()
    compacted = layout.compact(spark, table, lake.fresh_path("silver", "laps_layout"))
    assert rows_of(compacted) == rows_of(laps)
    assert layout.file_stats(spark.table(table)).count() < before.count()
    clustered = layout.cluster(spark, table, ["raceId", "driverId"], lake.fresh_path("silver", "laps_layout"),
                               files=4)
    assert rows_of(clustered) == rows_of(laps)


def test_identity_keys_are_dense_and_continue(spark):
    ids = spark.range(0, 50).select((F.col("id") * 7 + 3).alias("customer_id"))
    first = keys.assign_identity(ids, "customer_sk", "customer_id", start=100, step=10)
    got = sorted(r.customer_sk for r in first.collect())
    assert got == list(range(100, 100 + 10 * 50, 10))
    again = keys.assign_identity(ids, "customer_sk", "customer_id", start=100, step=10)
    assert rows_of(again) == rows_of(first)
    more = keys.assign_identity(spark.range(1000, 1003).toDF("customer_id"), "customer_sk", "customer_id",
                                start=100, step=10, high_water=max(got))
    assert sorted(r.customer_sk for r in more.collect()) == [600, 610, 620]
    with pytest.raises(keys.SuppliedValueError):
        keys.assign_identity(first, "customer_sk", "customer_id")


def test_generated_column_rejects_disagreeing_values(spark):
    # Made-up birth dates for the test.
    df = spark.createDataFrame([("1970-05-01",), (None,)], "dob string").withColumn("dob", F.col("dob").cast("date"))
    out = keys.with_generated(df, "birth_year", "year(dob)")
    assert sorted((r.birth_year or 0) for r in out.collect()) == [0, 1970]
    ok = df.withColumn("birth_year", F.year("dob"))
    keys.with_generated(ok, "birth_year", "year(dob)")
    with pytest.raises(keys.SuppliedValueError):
        keys.with_generated(df.withColumn("birth_year", F.lit(1999)), "birth_year", "year(dob)")


def test_compaction_keeps_partitions_of_large_files(spark):
    lake = Lakehouse(spark)
    folder = lake.path("landing", "parts")
    rows = spark.range(30_000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'it''s many' WHEN id % 3 = 1 THEN 'one' END AS part")
    rows.where("part = 'one'").coalesce(1).write.partitionBy("part").parquet(folder)
    rows.where("part IS DISTINCT FROM 'one'").repartition(6).write.mode("append").partitionBy("part").parquet(folder)
    lake.publish("silver", "parts_layout", folder, ["part"])
    names = lambda df, part: {r[0] for r in df.where(F.col("part").eqNullSafe(part)).select("_metadata.file_name").distinct().collect()}
    table = spark.table("silver.parts_layout")
    before = {p: names(table, p) for p in ("it's many", "one", None)}
    assert [len(n) for n in before.values()] == [6, 1, 6]
    compacted = layout.compact(spark, "silver.parts_layout", lake.fresh_path("silver", "parts_layout"))
    after = {p: names(compacted, p) for p in before}
    assert after["one"] == before["one"] and len(after["it's many"]) == len(after[None]) == 1
    assert rows_of(compacted) == rows_of(rows)
    again = layout.compact(spark, "silver.parts_layout", lake.fresh_path("silver", "parts_layout"))
    assert {p: names(again, p) for p in before} == after
