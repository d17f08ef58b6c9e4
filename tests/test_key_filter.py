"""The key filter keeps every wanted row and few others, and needs no shuffle of the filtered side."""

from __future__ import annotations

from quarry.operators.key_filter import maybe_among


def test_wanted_rows_stay(spark):
    rows = spark.range(100_000).selectExpr("id", "id % 7 AS part", "repeat('x', 20) AS payload")
    wanted = spark.range(0, 100_000, 100).selectExpr("id", "id % 7 AS part")
    kept = maybe_among(rows, wanted, ["id", "part"])
    ids = {r.id for r in kept.select("id").collect()}
    assert {*range(0, 100_000, 100)} <= ids and len(ids) < 1200
    assert kept.columns == rows.columns
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_keys_of_another_type(spark):
    rows = spark.range(1000)
    assert {r.id for r in maybe_among(rows, spark.range(10).selectExpr("CAST(id AS INT) AS id"), ["id"]).collect()} >= set(range(10))


def test_null_keys_and_no_keys(spark):
    rows = spark.createDataFrame([(None, 1), (2, 2), (3, 3)], "id long, n int")
    assert maybe_among(rows, rows.where("n = 1"), ["id"]).select("n").collect() == [(1,)]
    assert maybe_among(rows, rows.where("false"), ["id"]).count() == 0
