"""Array and map functions on literal orders; racing standings, joins and ranks."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions import arrays as A
from quarry.functions.columns import snake_case
from quarry.operators.ranking import group_rank
from quarry.plans import racing as R
from tests.conftest import assert_same_bag, duck


@pytest.fixture(scope="module")
def literal_orders(spark):
    # Made-up orders: a repeated item, an item without a price, and no items.
    return spark.createDataFrame([
        (1, [("smart kettle", 80, 2), ("desk lamp", 500, 1), ("smart kettle", 80, 2)]),
        (2, [("wide monitor", 501, 3), ("cable", None, 4)]),
        (3, []),
    ], "order_id int, items array<struct<name: string, price: bigint, quantity: bigint>>")


def test_filter_exists_aggregate_transform(literal_orders):
    items = F.col("items")
    got = {r.order_id: r for r in literal_orders.select(
        "order_id", A.names_containing(items, "smart").alias("smart"),
        A.any_name_contains(items, "monitor").alias("monitor"), A.items_total(items).alias("total"),
        A.prices_with_tax(items).alias("taxed")).collect()}
    assert [got[i].smart for i in (1, 2, 3)] == [["smart kettle", "smart kettle"], [], []]
    assert [got[i].monitor for i in (1, 2, 3)] == [False, True, False]
    assert [got[i].total for i in (1, 2, 3)] == [820, None, 0]
    assert got[1].taxed == [Decimal("88.00"), Decimal("550.00"), Decimal("88.00")]


def test_price_maps(spark):
    # Made-up items around the price limit.
    orders = spark.createDataFrame([([("desk lamp", 500, 1), ("wide monitor", 501, 3)],), ([],)],
                                   "items array<struct<name: string, price: bigint, quantity: bigint>>")
    prices = A.name_price_map(F.col("items"))
    assert [set(r.m) for r in orders.select(A.entries_above(prices, 500).alias("m")).collect()] == [{"wide monitor"}, set()]
    assert orders.select(A.rewrite_price_map(prices).alias("m")).first().m == {"DESK LAMP": Decimal("550.00"), "WIDE MONITOR": Decimal("551.10")}


def test_exists_is_three_valued_and_totals_propagate_null(spark):
    # Made-up item arrays for the test: a null name, a null price, an empty array.
    df = spark.createDataFrame([(1, [(None, 5, 1)]), (2, [("a", None, 1)]), (3, [])],
                               "id int, items array<struct<name: string, price: bigint, quantity: bigint>>")
    got = {r.id: r for r in df.select("id", A.any_name_contains(F.col("items"), "monitor").alias("m"),
                                      A.items_total(F.col("items")).alias("t")).collect()}
    assert (got[1].m, got[2].m, got[3].m) == (None, False, False)
    assert (got[1].t, got[2].t, got[3].t) == (5, None, 0)


def test_colliding_upper_case_keys_raise(spark):
    # Made-up items whose names differ only in case.
    df = spark.createDataFrame([([("Tv", 1, 1), ("TV", 2, 1)],)],
                               "items array<struct<name: string, price: bigint, quantity: bigint>>")
    with pytest.raises(Exception):
        df.select(A.rewrite_price_map(A.name_price_map(F.col("items")))).collect()


def test_snake_case():
    assert [snake_case(n) for n in ["driverId", "fastestLapSpeed", "q1", "positionText", "URL", "circuitRef"]] == \
        ["driver_id", "fastest_lap_speed", "q1", "position_text", "url", "circuit_ref"]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_standings_and_joins_match_duckdb(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    assert_same_bag(R.driver_standings(spark, path).select("race_year", "driver_id", "driver_name",
                                                             "total_points", "wins", "rank"),
                    con.execute(R.STANDINGS_SQL).fetchall())
    for how, fn in [("inner", R.standings_join_inner), ("left", R.standings_join_left),
                    ("right", R.standings_join_right), ("full", R.standings_join_full),
                    ("semi", R.standings_join_semi), ("anti", R.standings_join_anti)]:
        assert_same_bag(fn(spark, path), con.execute(R.standings_join_sql(how)).fetchall())
    assert_same_bag(R.driver_age_rank(spark, path), con.execute(R.DRIVER_AGE_RANK_SQL).fetchall())


def test_group_rank_equals_window_rank(spark):
    # Made-up values with ties, nulls and one heavy group.
    rows = [("a", v) for v in [5, 5, 3, None, 9, 9, 9, 1]] + [("b", None), ("b", 2), (None, 4), (None, 4)]
    df = spark.createDataFrame(rows, "g string, v int")
    ours = group_rank(df, ["g"], "v", descending=True, name="r")
    ref = df.selectExpr("g", "v", "rank() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST) AS r")
    key = lambda r: (r.g or "", r.v if r.v is not None else -1, r.r)
    assert sorted(ours.collect(), key=key) == sorted(ref.collect(), key=key)
