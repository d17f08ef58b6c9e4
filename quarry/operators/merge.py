"""Keyed merges (upserts and guarded MERGE clauses) over plain Parquet tables.

A merge is planned as one full outer join of target and source on the key,
with presence flags so that NULL keys and NULL values stay unambiguous.  The
first clause whose condition holds picks the action; a target row with no
applicable clause stays as it is, a source row with none is ignored.  Several
source rows for one target row raise, as in SQL MERGE.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MergeConflict(RuntimeError):
    """Several source rows matched one target row."""


@dataclass(frozen=True)
class Clause:
    """``kind`` is ``update`` or ``delete`` (matched) or ``insert`` (not matched)."""
    kind: str
    condition: str | None = None


def check_unique_source(source: DataFrame, keys: Sequence[str], target: DataFrame) -> None:
    """Raise when one target key is matched by several differing source rows."""
    repeated = source.distinct().groupBy(*keys).count().where("count > 1")
    if not repeated.join(target.select(*keys), list(keys), "left_semi").isEmpty():
        raise MergeConflict(f"several source rows match one target row on {list(keys)}")


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str], clauses: Sequence[Clause],
          columns: Sequence[str] | None = None) -> DataFrame:
    """The target after the merge, as a DataFrame (the caller writes it).

    Conditions are SQL over ``s.<column>`` of the source, which may have columns that the target lacks,
    and ``t.<column>`` of the target.  Exact duplicate source rows count once.
    """
    columns = list(columns or target.columns)
    source = source.distinct()
    check_unique_source(source, keys, target)
    t = target.withColumn("__present", F.lit(True)).alias("t")
    s = source.withColumn("__present", F.lit(True)).alias("s")
    same_key = F.lit(True)
    for key in keys:
        same_key = same_key & (F.col(f"t.`{key}`") == F.col(f"s.`{key}`"))
    in_target, in_source = F.col("t.__present").isNotNull(), F.col("s.__present").isNotNull()

    action = F.when(F.lit(False), "")
    for clause in clauses:
        rows = in_source & (~in_target if clause.kind == "insert" else in_target)
        action = action.when(rows & F.expr(clause.condition or "true"), clause.kind)
    action = action.when(in_target, "keep")
    take_source = F.col("__action").isin("update", "insert")
    return (t.join(s, same_key, "full_outer").withColumn("__action", action)
            .where("__action IN ('keep', 'update', 'insert')")
            .select(*[F.when(take_source, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in columns]))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched rows take every source column; unmatched source rows are inserted."""
    return merge(target, source, keys, [Clause("update"), Clause("insert")])
