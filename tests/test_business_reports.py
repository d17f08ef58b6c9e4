"""Race, market, customer and sales reports against their reference SQL, on the smallest and the odd tables."""

from __future__ import annotations

import pytest

from quarry.lakehouse import Lakehouse
from quarry.operators.components import connected_components
from quarry.plans import links, market, race_reports, racing, sales_star
from quarry.sources.files import source_table
from tests.conftest import assert_same_bag, duck, rows_of


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("report, sql", [
    (race_reports.race_weekend_report, race_reports.WEEKEND_SQL), (race_reports.championship_progress, race_reports.PROGRESS_SQL),
    (market.stock_market_days, market.MARKET_DAYS_SQL), (links.duplicate_customers, links.DUPLICATE_CUSTOMERS_SQL),
    (links.items_bought_together, links.BOUGHT_TOGETHER_SQL), (sales_star.sales_star_schema, sales_star.SALES_SQL)])
def test_report(spark, request, folder, report, sql):
    path = request.getfixturevalue(folder)
    assert_same_bag(report(spark, path), duck(path).execute(sql).fetchall())


def test_progress_ends_in_the_standings(spark, sf_dir):
    progress = race_reports.championship_progress(spark, sf_dir).collect()
    last = {}
    for r in sorted(progress, key=lambda r: (r["round"], r.race_id)):
        last[r.race_year, r.driver_id] = (r.total_points, r["rank"])
    standings = racing.driver_standings(spark, sf_dir).collect()
    assert last == {(r.race_year, r.driver_id): (r.total_points, r["rank"]) for r in standings}


def test_long_chains_are_one_person(spark, tmp_path):
    """Made-up customers: each shares an address with the next one only, written in different ways."""
    rows = [(i, f" Mail{i + d}@x.example".upper() if d else f"mail{i}@x.example ") for i in range(1, 200) for d in (0, 1)]
    rows += [(500, None), (500, "  "), (501, " "), (None, "mail3@x.example")]
    spark.createDataFrame(rows, "customer_id long, email string").write.parquet(str(tmp_path / "customer_records.parquet"))
    got = {tuple(r) for r in links.duplicate_customers(spark, str(tmp_path)).collect()}
    assert got == {(i, 1, 199) for i in range(1, 200)} | {(500, 500, 1), (501, 501, 1)}


def test_components_without_edges(spark):
    edges = spark.createDataFrame([(1, 1), (None, 2), (7, 5)], "a long, b long")
    assert rows_of(connected_components(edges)) == [(5, 5), (7, 5)]


def test_repeated_sales_loads_change_nothing(spark, sf_dir):
    lake = Lakehouse(spark)
    before = rows_of(sales_star.sales_star_schema(spark, sf_dir, lake))
    lines = source_table(spark, sf_dir, "order_lines").where(f"file_name < '{sales_star.SECOND_LOAD}'")
    assert rows_of(sales_star.load_sales(lake, lines, 1)) == before
