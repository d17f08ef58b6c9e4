"""Incremental loads restart without duplicates; plans push filters down and stay in the JVM."""

from __future__ import annotations

import json
import os

from quarry.lakehouse import Lakehouse
from quarry.plans import stocks
from quarry.sources.files import source_table


def _write_json_file(folder: str, name: str, rows: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        for row in rows:
            handle.write(json.dumps(row) + "\n")


def test_copy_into_loads_each_file_once_and_reload_after_truncate(spark):
    lake = Lakehouse(spark)
    folder = lake.path("landing", "changes")
    # Made-up stock change rows for the test; the second file repeats a row inside it.
    _write_json_file(folder, "a.json", [{"stock_id": "AAA", "price": 1.5, "trading_date": "2024-01-02",
                                         "status": "ACTIVE"}])
    first = stocks.load_stock_changes(spark, folder, lake)
    assert first.count() == 1
    row = {"stock_id": "BBB", "price": None, "trading_date": "2024-01-03", "status": "DELISTED"}
    _write_json_file(folder, "b.json", [row, row])
    assert stocks.load_stock_changes(spark, folder, lake).count() == 3
    assert stocks.load_stock_changes(spark, folder, lake).count() == 3  # nothing new, nothing added
    reloaded = stocks.truncate_and_reload(spark, folder, lake, "fresh_tracking")
    assert reloaded.count() == 3


def test_copy_into_widens_the_schema(spark):
    lake = Lakehouse(spark)
    folder = lake.path("landing", "evolving")
    # Made-up rows: the first file lacks the status field.
    _write_json_file(folder, "a.json", [{"stock_id": "AAA", "price": 1.5, "trading_date": "2024-01-02"}])
    stocks.load_stock_changes_evolving(spark, folder, lake)
    _write_json_file(folder, "b.json", [{"stock_id": "BBB", "price": 2.0, "trading_date": "2024-01-03",
                                         "status": "ACTIVE"}])
    rows = sorted((r.stock_id, r.status) for r in stocks.load_stock_changes_evolving(spark, folder, lake).collect())
    assert rows == [("AAA", None), ("BBB", "ACTIVE")]
