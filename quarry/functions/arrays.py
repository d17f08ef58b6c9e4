"""Higher-order functions over an order's items array and an item-name-to-price map.

All of these run as JVM expressions on the array in place: no explode, no
shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_FACTOR = "1.10"  # 10 % tax, as an exact decimal


def names_containing(items: Column, text: str) -> Column:
    """Names of the items whose name contains ``text`` (case-sensitive), in item order."""
    matching = F.filter(items, lambda x: x.getField("name").contains(text))
    return F.transform(matching, lambda x: x.getField("name"))


def any_name_contains(items: Column, text: str) -> Column:
    """Three-valued EXISTS: true on a match; null when no match and some name is null."""
    return F.exists(items, lambda x: x.getField("name").contains(text))


def items_total(items: Column) -> Column:
    """Fold price * quantity over the items; 0 for an empty array, null if any part is null."""
    return F.aggregate(items, F.lit(0).cast("bigint"),
                       lambda acc, x: acc + x.getField("price") * x.getField("quantity"))


def with_tax(amount: Column) -> Column:
    """``amount * 1.10`` rounded half up to cents, in exact decimal arithmetic."""
    return F.round(amount.cast("decimal(20,0)") * F.expr(f"{TAX_FACTOR}BD"), 2).cast("decimal(24,2)")


def prices_with_tax(items: Column) -> Column:
    return F.transform(items, lambda x: with_tax(x.getField("price")))


def name_price_map(items: Column) -> Column:
    """Map item name -> greatest price among items of that name; null names are left out."""
    named = F.filter(items, lambda x: x.getField("name").isNotNull())
    names = F.array_distinct(F.transform(named, lambda x: x.getField("name")))
    entries = F.transform(names, lambda n: F.struct(
        n.alias("key"),
        F.array_max(F.transform(F.filter(named, lambda x: x.getField("name") == n),
                                lambda x: x.getField("price"))).alias("value")))
    return F.map_from_entries(entries)


def entries_above(prices: Column, threshold: int) -> Column:
    return F.map_filter(prices, lambda k, v: v > threshold)


def rewrite_price_map(prices: Column) -> Column:
    """Upper-case the keys (colliding keys raise) and add tax to the values."""
    upper = F.transform_keys(prices, lambda k, v: F.upper(k))
    return F.transform_values(upper, lambda k, v: with_tax(v))
