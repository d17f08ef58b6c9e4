"""Quarantined records per rule and file against reference SQL; accepted records stay whole."""

from __future__ import annotations

import pytest

from quarry.lakehouse import Lakehouse
from quarry.plans import quarantine as Q
from quarry.sources.files import source_table
from tests.conftest import assert_same_bag, duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_quarantine(spark, request, folder):
    path, lake = request.getfixturevalue(folder), Lakehouse(spark)
    got = Q.change_feed_quarantine(spark, path, lake)
    assert_same_bag(got.groupBy("feed", "rule", "action", "file_name").count(), duck(path).execute(Q.QUARANTINE_COUNTS_SQL).fetchall())
    assert got.where("record IS NULL").count() == 0
    customers = source_table(spark, path, "customer_records").where("customer_id IS NOT NULL AND customer_name IS NOT NULL")
    accepted = lake.table("bronze", "accepted_customers")
    assert accepted.exceptAll(customers).count() == customers.exceptAll(accepted).count() == 0
    lines = source_table(spark, path, "order_lines")
    rejected = got.where("feed = 'orders'").selectExpr("record AS value", "file_name")
    assert lake.table("bronze", "accepted_orders").count() == lines.count() - lines.join(rejected, ["value", "file_name"], "semi").count()
