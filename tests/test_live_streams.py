"""Running streams: stopped and started again without loss or repeats, and sales tables that stay current."""

from __future__ import annotations

import json
import os
import threading
import time

from quarry.lakehouse import Lakehouse
from quarry.streaming import pipelines as P
from quarry.streaming.files import StreamProgress


def _land(folder, name, rows):
    """Made-up records; the file appears under its name only when it is whole."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w", encoding="utf-8") as file:
        file.writelines(json.dumps(row) + "\n" for row in rows)
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def test_stopped_query_goes_on_without_loss_or_repeats(spark):
    lake, progress = Lakehouse(spark), StreamProgress()
    folder = lake.path("landing", "customers")
    _land(folder, "first.json", [{"customer_id": 0}])
    landed = [1]

    def keep_landing():
        for i in range(1, 25):
            _land(folder, f"c{i:02d}.json", [{"customer_id": 2 * i}, {"customer_id": 2 * i + 1}])
            landed[0] += 2
            time.sleep(0.15)

    spark.streams.addListener(progress)
    files = threading.Thread(target=keep_landing)
    try:
        files.start()
        for _ in range(3):  # stopped twice while files arrive
            query = P.start_customers_bronze(spark, folder, lake)
            assert query.isActive
            time.sleep(1.2)
            query.stop()
            assert not query.isActive
        files.join()
        query = P.start_customers_bronze(spark, folder, lake, processingTime="0 seconds")
        query.processAllAvailable()
        query.stop()
        for _ in range(50):  # progress is reported a little later
            if progress.rows.get("customers_stream", 0) >= landed[0]:
                break
            time.sleep(0.2)
    finally:
        files.join()
        spark.streams.removeListener(progress)
    ids = [r.customer_id for r in P.customers_bronze_stream(spark, folder, lake).collect()]
    assert sorted(ids) == [0, *range(2, 50)] and len(ids) == landed[0]
    assert progress.rows["customers_stream"] >= landed[0] and not progress.failed


def _order(order_id, day, category, quantity, price):
    return {"order_id": order_id, "customer_id": 1, "transaction_timestamp": f"{day} 10:00:00",
            "items": [{"item_id": 1, "name": "x", "category": category, "price": price, "quantity": quantity}]}


def test_category_sales_table_is_current_after_each_load(spark):
    lake = Lakehouse(spark)
    folder = lake.path("landing", "orders")
    _land(folder, "a.json", [_order(1, "2024-01-02", "audio", 2, 10), _order(2, "2024-01-02", None, 1, 5)])
    first = {tuple(map(str, r)) for r in P.category_sales_stream(spark, folder, lake).collect()}
    assert first == {("2024-01-02", "audio", "2", "20"), ("2024-01-02", "None", "1", "5")}
    _land(folder, "b.json", [_order(3, "2024-01-02", None, 4, 5), _order(4, "2023-12-31", "audio", 1, 7)])
    for _ in range(2):  # the second run finds nothing new
        P.category_sales_stream(spark, folder, lake)
        rows = spark.table("gold.category_sales").drop("_copy").collect()
        assert sorted(tuple(map(str, r)) for r in rows) == sorted(
            [("2024-01-02", "audio", "2", "20"), ("2024-01-02", "None", "5", "25"), ("2023-12-31", "audio", "1", "7")])
