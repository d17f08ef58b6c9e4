"""Versioned tables, merges and the stock price history against a brute-force replay."""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse
from quarry.operators.history import RetentionError, VersionedTable, VersionError
from quarry.operators.merge import Clause, MergeConflict, merge
from quarry.plans import stocks
from quarry.sources.files import source_table


def test_versions_reconstruct_every_write(spark):
    lake = Lakehouse(spark)
    t = VersionedTable(spark, lake.path("history", "people"), ["id", "name"])
    empty = spark.createDataFrame([], "id int, name string")
    t.create(empty)
    t.insert(spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"))
    t.insert(spark.createDataFrame([(3, "c"), (4, "d")], "id int, name string"))
    t.restore(1)
    assert [t.as_of(v).count() for v in range(4)] == [0, 2, 4, 2]
    hist = [(r.version, r.operation, r.rows_added, r.rows_removed) for r in t.history().collect()]
    assert hist == [(0, "CREATE", 0, 0), (1, "WRITE", 2, 0), (2, "WRITE", 2, 0), (3, "RESTORE", 0, 2)]
    with pytest.raises(VersionError):
        t.as_of(9)
    with pytest.raises(RetentionError):
        t.expire(1)
    assert t.expire(0, override=True) == 3
    assert [r.version for r in t.readable_versions().collect()] == [3]
    with pytest.raises(VersionError):
        t.as_of(2)
    assert sorted(r.id for r in t.current().collect()) == [1, 2]


def test_bags_keep_repeated_rows(spark):
    lake = Lakehouse(spark)
    t = VersionedTable(spark, lake.path("history", "bag"), ["x"])
    t.create(spark.createDataFrame([(1,), (1,), (2,)], "x int"))
    t.commit(spark.createDataFrame([(1,), (2,), (2,)], "x int"), "OVERWRITE")
    assert sorted(r.x for r in t.as_of(0).collect()) == [1, 1, 2]
    assert sorted(r.x for r in t.as_of(1).collect()) == [1, 2, 2]


def test_merge_clauses_and_conflicts(spark):
    # Made-up price rows for the test.
    target = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 3.0)], "k string, v double")
    source = spark.createDataFrame([("A", 10.0, "ACTIVE"), ("B", 0.0, "DELISTED"), ("D", 4.0, "ACTIVE"),
                                    ("E", 5.0, "DELISTED"), ("C", 9.0, "SUSPENDED")], "k string, v double, status string")
    clauses = [Clause("update", "s.status = 'ACTIVE' AND t.v < 5"), Clause("delete", "s.status = 'DELISTED'"),
               Clause("insert", "s.status = 'ACTIVE'")]
    out = merge(target, source, ["k"], clauses)
    assert sorted((r.k, r.v) for r in out.collect()) == [("A", 10.0), ("C", 3.0), ("D", 4.0)]
    dup = source.union(spark.createDataFrame([("A", 10.0, "SUSPENDED")], "k string, v double, status string"))
    with pytest.raises(MergeConflict):
        merge(target, dup, ["k"], clauses)


def _prices(spark, rows):
    return spark.createDataFrame(rows, "stock_id string, price double, trading_date date, status string, file_name string")


def test_changes_of_a_stopped_write_do_not_count(spark):
    # Made-up prices for the test.
    lake = Lakehouse(spark)
    t = VersionedTable(spark, lake.path("history", "stopped"), ["k", "v"])
    t.create(spark.createDataFrame([("A", 1)], "k string, v int"))
    changes = spark.createDataFrame([("A", 2, "f1", "upsert"), ("B", 3, "f2", "upsert"), ("A", 2, "f3", "delete"),
                                     (None, 9, "f3", "upsert"), ("C", 1, "f4", None)], "k string, v int, f string, a string")
    (changes.selectExpr("k", "v", "1 AS _weight", "f AS _step").write
     .parquet(f"{t.root}/changes/left-behind"))
    t.apply_changes(changes, ["k"], "f", "a")
    states = [sorted(map(tuple, t.as_of(v).collect()), key=str) for v in range(5)]
    assert states == [[("A", 1)], [("A", 2)], [("A", 2), ("B", 3)], [("B", 3), (None, 9)], [("B", 3), (None, 9)]]
    assert [(r.rows_added, r.rows_removed) for r in t.history().collect()] == [(1, 0), (1, 1), (1, 0), (1, 1), (0, 0)]


def test_versions_are_found_by_time_in_any_time_zone(spark, monkeypatch):
    lake = Lakehouse(spark)
    t = VersionedTable(spark, lake.path("history", "zones"), ["v"])
    t.create(spark.createDataFrame([(1,)], "v int"))
    t.insert(spark.createDataFrame([(2,)], "v int"))
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "America/New_York")
        time.tzset()
        times = [r.committed_at for r in t.history().collect()]
        assert [t.version_at(at) for at in times] == [0, 1]
        assert t.version_at(datetime.now(timezone.utc)) == 1
        with pytest.raises(VersionError):
            t.version_at(times[0] - timedelta(seconds=1))
    time.tzset()


def test_any_two_differing_rows_for_a_stock_raise(spark):
    # Made-up prices: one file says that a stock is both active and suspended.
    day = date(2024, 1, 2)
    changes = _prices(spark, [("A", 1.0, day, "ACTIVE", "f1"), ("A", 1.0, day, "SUSPENDED", "f1")])
    with pytest.raises(MergeConflict):
        stocks.build_price_history(spark, changes.limit(0), changes, Lakehouse(spark).path("history", "differing"))


def _replay(quotes: pd.DataFrame, changes: pd.DataFrame) -> list[dict]:
    """Apply each change file in order with plain Python: the definition of the merge."""
    table = {r.stock_id: (r.price, r.trading_date) for r in quotes.itertuples()}
    states = [dict(table)]
    for _, rows in sorted(changes.groupby("file_name"), key=lambda kv: kv[0]):
        for r in rows.drop_duplicates().itertuples():
            if r.status == "ACTIVE":
                table[r.stock_id] = (r.price, r.trading_date)
            elif r.status == "DELISTED":
                table.pop(r.stock_id, None)
        states.append(dict(table))
    return states


def _norm(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def test_conflicting_rows_in_one_file_raise(spark, odd_dir):
    # The odd tables hold files with two differing ACTIVE rows for one stock.
    lake = Lakehouse(spark)
    with pytest.raises(MergeConflict):
        stocks.build_price_history(spark, source_table(spark, odd_dir, "stock_quotes"),
                                   source_table(spark, odd_dir, "stock_changes"), lake.path("history", "odd"))


@pytest.mark.parametrize("folder", ["sf_dir"])
def test_price_history_equals_sequential_merges(spark, request, folder):
    path = request.getfixturevalue(folder)
    quotes = source_table(spark, path, "stock_quotes").toPandas()
    changes = source_table(spark, path, "stock_changes").select("stock_id", "price", "trading_date", "status",
                                                                "file_name").toPandas()
    expected = _replay(quotes, changes)
    lake = Lakehouse(spark)
    table = stocks.build_price_history(spark, source_table(spark, path, "stock_quotes"),
                                       source_table(spark, path, "stock_changes"), lake.path("history", "p"))
    for version in sorted({0, 1, len(expected) // 2, len(expected) - 1}):
        got = {r.stock_id: (_norm(r.price), r.trading_date) for r in table.as_of(version).collect()}
        want = {k: (_norm(p), d) for k, (p, d) in expected[version].items()}
        assert got == want, f"version {version}"
    audit = table.history().collect()
    assert [r.version for r in audit] == list(range(len(expected)))
    times = [r.committed_at for r in audit]
    assert times == sorted(times) and len(set(times)) == len(times)


def test_reads_start_from_the_last_copy(spark):
    """However many versions a table has, a read scans one copy and few changes more than the table has rows."""
    t = VersionedTable(spark, Lakehouse(spark).path("history", "copies"), ["k", "v"], copy_after=10)
    t.create(spark.range(20).selectExpr("id AS k", "'old' AS v"))
    steps = spark.range(30).selectExpr("id % 20 AS k", "concat('new ', id) AS v", "format_string('%02d', id) AS step", "'upsert' AS action")
    t.apply_changes(steps, ["k"], "step", "action")
    t.insert(spark.createDataFrame([(100, "x")], "k long, v string"))
    state, copies = {k: "old" for k in range(20)}, set()
    for version in range(32):
        if version == 31:
            state[100] = "x"
        elif version:
            state[(version - 1) % 20] = f"new {version - 1}"
        if version % 5 and version != 31:
            continue
        copy, later = t.changes_for(version)
        copies.add(copy)
        changed = later.where("version > 0").agg(F.sum(F.col("rows_added") + F.col("rows_removed"))).first()[0] or 0
        assert changed <= 21 + 2
        assert {tuple(r) for r in t.as_of(version).collect()} == set(state.items())
    assert len(copies) == 1 + 60 // 20 and t.history().count() == 32
    t.expire(0, override=True)
    assert t.readable_versions().count() == 1 and t.current().count() == 21
