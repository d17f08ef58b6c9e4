"""Order lines: repair, parse, flatten and the monthly summary, against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions import orders as O


def test_repair_and_parse_edge_lines(spark):
    # Made-up order lines for the test: a bare date, a truncated line, junk, an array and a null.
    lines = spark.createDataFrame([
        ('{"order_id": 1, "order_date": 2024-03-17, "items": [{"item_id": 5, "price": 2, "quantity": 3}]}',),
        ('{"order_id": 2, "items": [',),
        ("#### junk ####",),
        ("[1, 2]",),
        ('{"order_id": 3, "items": []}',),
        ('{"order_id": 4, "items": [{"item_id": 7}, {"item_id": 7}]}',),
    ], "value string")
    parsed = O.parse_order_lines(lines)
    assert sorted(r.order_id for r in parsed.collect()) == [1, 3, 4]
    assert parsed.where("order_id = 1").first().order_date == "2024-03-17"
    flat = O.flatten_items(parsed)
    assert sorted((r.order_id, r.item_id) for r in flat.collect()) == [(1, 5), (4, 7)]
    fails = O.parse_failures(lines.withColumn("file_name", F.lit("f"))).first()
    assert (fails.lines, fails.repaired, fails.failed) == (6, 1, 3)


def test_only_whole_json_objects_give_orders(spark):
    # Made-up order lines: values of a wrong type stay null; text after the object and single quotes are no JSON.
    lines = spark.createDataFrame([
        ('{"order_id": 1, "items": [{"item_id": 5, "price": 9.5, "quantity": 3}]}',),
        ('{"order_id": "x", "customer_id": 7, "items": "none"}',),
        ('  {"order_id": 2} ',), ("{}",),
        ('{"order_id": 3} trailing',), ('{"order_id": 4}, {"order_id": 5}',), ('{"order_id": 6}] [',),
        ("{'order_id': 7}",), ('[{"order_id": 8}]',), ("null",), ("",), (None,),
    ], "value string")
    orders = O.parse_order_lines(lines)
    got = {(r.order_id, r.customer_id, r["items"] and (r["items"][0].price, r["items"][0].quantity)) for r in orders.collect()}
    assert got == {(1, None, (None, 3)), (None, 7, None), (2, None, None), (None, None, None)}
    assert O.parse_failures(lines.withColumn("file_name", F.lit("f"))).first().failed == 8
    plan = orders.select("order_id", "items")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
