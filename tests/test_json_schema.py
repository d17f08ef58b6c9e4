"""Schemas of JSON text: inferred over valid lines only, and followed by streams as fields appear."""

from __future__ import annotations

import datetime
import json
import os

import pytest

from quarry.lakehouse import Lakehouse
from quarry.plans.order_arrays import json_leaves, orders_json_schema
from quarry.streaming import files as S
from quarry.streaming import pipelines as P


def _leaves(spark, *lines):
    return {tuple(r) for r in json_leaves(spark.createDataFrame([(line,) for line in lines], "value string")).collect()}


def test_widest_types_over_all_lines(spark):
    got = _leaves(spark, '{"a": 1, "b": null, "items": [{"n": "x", "d": {"c": 1}}], "e": []}', '{"a": 2.5, "items": [], "f": true, "g": 1}',
                  '{"items": [{"p": 3}], "g": "text", "odd`name <OBJECT<": 1}')
    assert got == {("a", "double"), ("b", "string"), ("items[].n", "string"), ("items[].d.c", "bigint"), ("items[].p", "bigint"),
                   ("e[]", "string"), ("f", "boolean"), ("g", "string"), ("odd`name <OBJECT<", "bigint")}


@pytest.mark.parametrize("line", ['[{"x": 1}]', '{"x": 1} and more', '{"x": 1}, {"y": 2}', "{'x': 1}", '{"x": 1', "5", '"x"', "", "null", None])
def test_lines_that_are_no_object_add_no_field(spark, line):
    assert _leaves(spark, '{"a": 1}', line) == {("a", "bigint")}
    assert _leaves(spark, line) == set()


def test_schema_of_order_lines(spark, sf_dir):
    got = dict(map(tuple, orders_json_schema(spark, sf_dir).collect()))
    text = ["order_date", "order_status", "payment_method", "transaction_timestamp", "items[].name", "items[].category",
            "items[].details.brand", "items[].details.color"]
    whole = ["order_id", "customer_id", "total_amount", "items[].item_id", "items[].price", "items[].quantity"]
    assert got == dict.fromkeys(text, "string") | dict.fromkeys(whole, "bigint")


def _land(folder, name, rows):
    """Made-up customer records."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.writelines(json.dumps(row) + "\n" for row in rows)


def test_a_later_field_is_kept_and_becomes_a_column(spark):
    lake = Lakehouse(spark)
    folder = lake.path("landing", "customers")
    _land(folder, "a.json", [{"customer_id": 1, "date_of_birth": "1990-02-03"}])
    first = P.customers_inferred_bronze_stream(spark, folder, lake)
    assert first.columns == ["customer_id", "date_of_birth", "file_path", "ingestion_date"]
    _land(folder, "b.json", [{"customer_id": 2, "tier": 3, "member_since": "2024-05-06", "tags": ["x", "y"]}, {"customer_id": 3}])
    second = P.customers_inferred_bronze_stream(spark, folder, lake)  # goes on with the stored schema
    assert second.columns == first.columns and second.count() == 3
    location = P.Feed(lake, "customers_inferred").location("bronze")
    others = [r.o for r in spark.read.parquet(location).selectExpr("to_json(other_fields) AS o").where("o IS NOT NULL").collect()]
    assert [json.loads(o) for o in others] == [{"tier": 3, "member_since": "2024-05-06", "tags": ["x", "y"]}]
    _land(folder, "c.json", [{"customer_id": 4, "tier": 5}])
    third = P.customers_inferred_bronze_stream(spark, folder, lake)
    got = {r.customer_id: (r.tier, r.member_since, r.tags) for r in third.collect()}
    assert got == {1: (None, None, None), 2: (3, datetime.date(2024, 5, 6), ["x", "y"]), 3: (None, None, None), 4: (5, None, None)}
    assert S.stored_schema(spark, lake.path("_schemas", "customers_inferred"))[0] == 2
    assert P.customers_inferred_bronze_stream(spark, folder, lake).count() == 4
    assert S.stored_schema(spark, lake.path("_schemas", "customers_inferred"))[0] == 2
