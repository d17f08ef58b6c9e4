"""Customers and addresses: newest rows, SCD types 1 and 2, pivots and quality rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import quality
from quarry.sources.files import source_table


def test_quality_rules_fail_drop_and_null(spark):
    # Made-up customer change rows for the test.
    rows = spark.createDataFrame([(1, "Ann", "0123456789"), (2, None, None), (None, "Bo", "1")],
                                 "customer_id bigint, customer_name string, telephone string")
    rules = [quality.Rule("id", "customer_id IS NOT NULL", quality.FAIL),
             quality.Rule("name", "customer_name IS NOT NULL", quality.DROP),
             quality.Rule("phone", "length(telephone) >= 10", quality.WARN)]
    counts = quality.collect_counts(rows, rules)
    assert counts == {"id": 1, "name": 1, "phone": 2}
    with pytest.raises(quality.RuleViolation, match="id"):
        quality.apply_rules(rows, rules)
    kept, _ = quality.apply_rules(rows.where("customer_id IS NOT NULL"), rules)
    assert [r.customer_id for r in kept.collect()] == [1]


def test_profile_counts_and_text_values(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "2024-01-02", None), (3, "2023-05-06", "x"), (None, None, "x")],
                               "n bigint, d string, s string").withColumn("d", F.col("d").cast("date"))
    from quarry.operators.profile import profile_table
    prof = {r.column_name: r for r in profile_table(df).collect()}
    assert "Expand" not in profile_table(df)._jdf.queryExecution().executedPlan().toString()  # no row is repeated for each column
    assert [r for r in prof] == ["n", "d", "s"]
    assert (prof["n"].rows, prof["n"].nulls, prof["n"].distinct_values, prof["n"].min_value, prof["n"].max_value) \
        == (3, 1, 2, "1", "3")
    assert (prof["d"].min_value, prof["d"].max_value) == ("2023-05-06", "2024-01-02")
    assert prof["s"].distinct_values == 1
