"""Keyed stream state: a batch writes only the buckets it touches, full buckets split, and a replay changes nothing."""

from __future__ import annotations

import uuid
from random import Random

from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse
from quarry.operators import scd
from quarry.operators.scd import scd1
from quarry.streaming.state import BucketState, covering, replace_rows, split


def _newest(batch, earlier):
    return scd1(batch, ["id"], "at", [], ["id", "at"], earlier)


def test_small_batch_leaves_most_buckets_unwritten(spark):
    state = BucketState(Lakehouse(spark), "silver", "numbers", ["id"], bucket_rows=20)
    state.update(spark.range(200).selectExpr("id", "1 AS at"), 0, _newest)
    before = state.folders()
    for _ in range(2):  # the second time replays the batch
        got = state.update(spark.createDataFrame([(7, 2), (500, 1)], "id long, at int"), 1, _newest)
        assert sorted(map(tuple, got.collect())) == sorted([(i, 2 if i == 7 else 1) for i in [*range(200), 500]])
    assert len(before) == 16
    assert 1 <= sum(state.folders()[bucket] != folder for bucket, folder in before.items() if bucket in state.folders()) <= 2


def test_state_grows_from_one_bucket_across_restarts(spark):
    lake, rows, sizes = Lakehouse(spark), 0, []
    for batch_id, n in enumerate([30, 30, 200, 1500, 3]):
        state = BucketState(lake, "silver", "growing", ["id"], bucket_rows=50)  # as after a restart
        before = state.folders()
        got = state.update(spark.range(rows, rows + n).selectExpr("id", "1 AS at"), batch_id, _newest)
        rows += n
        assert got.count() == rows == got.select("id").distinct().count()
        sizes.append(len(state.folders()))
    assert sizes[0] == 1 and sizes == sorted(sizes) and sizes[-1] >= rows / 50
    written = [folder for folder in state.folders().values() if "batch-000000000004" in folder]
    assert 1 <= len(written) <= 6  # three keys, each in a bucket that may split
    largest = max(spark.read.parquet(folder).count() for folder in state.folders().values())
    assert largest <= 100
    # Replay of an earlier, already split batch: it reads only what was there before it.
    replayed = state.update(spark.createDataFrame([(rows - 1, 1)], "id long, at int"), 4, _newest)
    assert replayed.count() == rows - 2


def test_published_table_holds_current_rows_only(spark):
    name = f"numbers_{uuid.uuid4().hex[:8]}"
    state = BucketState(Lakehouse(spark), "silver", name, ["id"], bucket_rows=20)
    assert state.publish() is None
    expected = {}
    for batch_id, ids in enumerate([range(10), range(5, 120), [3], [3]]):
        state.update(spark.createDataFrame([(i, batch_id) for i in ids], "id long, at int"), batch_id, _newest)
        state.publish()
        expected |= {i: batch_id for i in ids}
        for _ in range(2):  # publishing again changes nothing
            assert {r.id: r["at"] for r in spark.table(f"silver.{name}").collect()} == expected
            assert spark.table(f"silver.{name}").count() == len(expected)
            state.publish()
    spark.sql(f"DROP TABLE silver.{name}")


def test_buckets_cover_all_keys(spark):
    assert covering([]) == [""] and covering([""]) == [""]
    assert covering(["01", "1"]) == ["00", "01", "1"] and covering(["010"]) == ["00", "010", "011", "1"]
    assert split("1", 10, 10) == ["1"] and split("1", 11, 10) == ["10", "11"] and len(split("", 1000, 10)) == 128
    state = BucketState(Lakehouse(spark), "silver", "none", ["id"])
    found = spark.range(2000).groupBy(state.bucket_of(covering(["010"])).alias("b")).agg(F.count("*").alias("n")).collect()
    assert {r.b for r in found} == {"00", "010", "011", "1"} and all(r.n > 150 for r in found)


def test_replaced_rows_have_null_safe_keys(spark):
    rows = lambda *values: spark.createDataFrame(list(values), "day int, kind string, n int")
    got = replace_rows(["day", "kind"])(rows((1, None, 5), (None, None, 6)), rows((1, None, 1), (1, "a", 2), (None, None, 3), (None, "a", 4)))
    assert {tuple(r) for r in got.collect()} == {(1, None, 5), (None, None, 6), (1, "a", 2), (None, "a", 4)}


def test_empty_batch(spark):
    state = BucketState(Lakehouse(spark), "silver", "nothing", ["id"])
    assert state.update(spark.range(0).selectExpr("id", "1 AS at"), 0, _newest).count() == 0
    assert state.read() is None


def test_history_moves_earlier_rows_once_and_keeps_all_winners(spark):
    random = Random(3)
    # Made-up changes: many at the same time, some repeated, some with nulls.
    changes = [(random.randrange(60), random.randrange(9), random.choice([None, "a", "b"]), random.choice([None, 1, 2])) for _ in range(1500)]
    winners = {}
    for change in sorted(changes, key=lambda c: [(False, 0) if v is None else (True, v) for v in c[2:]]):
        winners[change[:2]] = change[2:]
    expected = {(i, *winners[i, at], at, min((t for k, t in winners if k == i and t > at), default=None)) for i, at in winners}

    merge = lambda batch, earlier: scd.versions(batch, ["id"], "at", ["kind"], ["id", "kind", "n"], earlier)
    finish = lambda rows, dealt_by: scd.with_ends(rows, ["id"], ["kind"], dealt_by=dealt_by)
    state = BucketState(Lakehouse(spark), "silver", "history", ["id"], bucket_rows=100)
    frame = lambda rows: spark.createDataFrame(rows, "id int, at int, kind string, n int")
    for batch_id, rows in enumerate([changes[:700], changes[700:], changes[:40]]):
        got = state.update(frame(rows), batch_id, merge, finish)
    assert got.count() == len(expected) and {tuple(r) for r in got.collect()} == expected
    whole = scd.scd2(frame(changes), ["id"], "at", ["kind"], ["id", "kind", "n"])
    assert whole.columns == got.columns and {tuple(r) for r in whole.collect()} == expected
    dealt = finish(state.read().drop("__END_AT").withColumn("part", F.col("id") % 4).repartition("part"), ["part"])
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
