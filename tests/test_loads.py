"""Incremental loads from several folders, mixed number types, emptied partitions and per-file statistics."""

from __future__ import annotations

from datetime import date

from quarry.lakehouse import Lakehouse
from quarry.operators import layout
from quarry.streaming.copy_into import copy_into, copy_into_evolving


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(folder)


def test_two_landing_folders_fill_one_table(spark):
    lake = Lakehouse(spark)
    lake.ensure_database("loads")
    table = "loads.two_sources"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    for _ in range(2):  # the second time finds no new files
        for name, rows in (("a", [(1, 1.5), (2, 2.0)]), ("b", [(3, 3.0)])):
            if not _:
                _land(spark, lake.path("landing", name), rows, "id long, price double")
            got = copy_into(spark, table, lake.path("landing", name), "json", "id BIGINT, price DOUBLE", lake.path("check", name))
    assert sorted(map(tuple, got.collect())) == [(1, 1.5), (2, 2.0), (3, 3.0)]


def test_whole_numbers_after_fractions(spark):
    lake = Lakehouse(spark)
    lake.ensure_database("loads")
    table = "loads.mixed_numbers"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    folder = lake.path("landing", "mixed")
    for rows, schema in (([(1, 1.5)], "id long, price double"), ([(2, 7)], "id long, price long")):
        _land(spark, folder, rows, schema)
        got = copy_into_evolving(spark, table, folder, lake.path("check", "mixed"), lake.path("staging", "mixed"))
    assert sorted(map(tuple, got.select("id", "price").collect())) == [(1, 1.5), (2, 7.0)]


def test_statistics_list_every_file_of_a_partitioned_table(spark):
    path = Lakehouse(spark).path("stats")
    spark.range(50).selectExpr("id", "id % 5 AS part").coalesce(1).write.partitionBy("part").parquet(path)
    stats = layout.file_stats(spark.read.parquet(path)).collect()
    assert [r.num_rows for r in stats] == [10] * 5
