"""Ranking within groups that may be heavily skewed.

``rank()`` over a window sorts each whole group in one task, so a group holding
a third of the table would land on one executor.  ``group_rank`` gets the same
numbers from counts instead: rows are counted per (group, value) with a
map-side-combined aggregate; a window runs only over the distinct values, whose
number is bounded by the value domain rather than the row count; the ranks are
joined back on (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_rank(df: DataFrame, groups: Sequence[str], value: str, descending: bool = True,
               name: str = "rank") -> DataFrame:
    """Add ``name``: SQL ``rank()`` within ``groups`` by ``value``, nulls ranked last.

    Equal values share a rank and the next rank skips (1, 1, 3).
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    before = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*groups, value,
                          (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).cast("int").alias(name))
    cond = [df[g].eqNullSafe(ranks[g]) for g in groups] + [df[value].eqNullSafe(ranks[value])]
    return df.join(ranks, cond, "left").select(df["*"], ranks[name])
