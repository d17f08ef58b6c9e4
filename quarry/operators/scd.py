"""Applying keyed change records as slowly changing dimensions.

Both types are pure functions of the *set* of change records, so the result is
the same for any batching, arrival order or replay:

* Type 1 keeps one current row per key: the greatest by (sequence, tie-breakers)
  with nulls lowest, found with one ``max(struct)`` aggregate.
* Type 2 keeps one row per key and distinct sequence value (ties broken the same
  way), with a half-open validity interval ``[__START_AT, __END_AT)``; the open
  row has a null ``__END_AT``.  The interval end is ``lead`` over the key's
  sequence values, after the raw changes were reduced to one row for each; so a
  window partition holds only those of one key, and its rows of the earlier result.

Records with a null key or a null sequence are set aside and counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.dedup import newest_per_key


def split_unapplicable(changes: DataFrame, keys: Sequence[str], sequence: str) -> tuple[DataFrame, DataFrame]:
    """(applicable rows, rows with a null key or null sequence)."""
    ok = F.col(sequence).isNotNull()
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return changes.where(ok), changes.where(~ok)


def scd1(changes: DataFrame, keys: Sequence[str], sequence: str, tie_breakers: Sequence[str],
         columns: Sequence[str], target: DataFrame | None = None) -> DataFrame:
    """Current row per key.  ``target`` (earlier result, same columns) is merged in."""
    source = changes if target is None else changes.unionByName(target, allowMissingColumns=True)
    winners = newest_per_key(source, keys, [sequence, *tie_breakers], payload=list(columns))
    return winners.select(*columns)


def scd2(changes: DataFrame, keys: Sequence[str], sequence: str, tie_breakers: Sequence[str],
         columns: Sequence[str], target: DataFrame | None = None,
         start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """History rows per key with ``[start, end)`` validity.

    ``target`` is an earlier result (with ``start`` as the sequence and any
    tie-breaker columns kept); its rows take part like any other change.
    """
    return with_ends(versions(changes, keys, sequence, tie_breakers, columns, target, start, end),
                     keys, tie_breakers, start, end)


def versions(changes: DataFrame, keys: Sequence[str], sequence: str, tie_breakers: Sequence[str],
             columns: Sequence[str], target: DataFrame | None = None,
             start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """One row per key and distinct sequence value of ``changes``, beside all rows of ``target``; ``with_ends`` merges them."""
    found = newest_per_key(changes, [*keys, sequence], list(tie_breakers),
                           payload=[c for c in columns if c not in keys and c != sequence])
    found = found.withColumnRenamed(sequence, start).select(*columns, start, *[c for c in tie_breakers if c not in columns])
    return found if target is None else found.unionByName(target.drop(end), allowMissingColumns=True)


def with_ends(rows: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str], start: str = "__START_AT",
              end: str = "__END_AT", dealt_by: Sequence[str] = ()) -> DataFrame:
    """History from ``versions``: the winner of each key and ``start``, ending where the key's next one starts.

    In order, a row loses if the next one starts at the same time, so one sort finds winners and ends.  Rows that
    already lie together by the columns ``dealt_by``, which follow from the key, are not moved again.
    """
    others = [c for c in rows.columns if c not in (*keys, *tie_breakers, *dealt_by, start)]
    in_order = Window.partitionBy(*dealt_by, *keys).orderBy(start, *tie_breakers, *others)
    following, at = F.col("__next"), rows.columns.index(start) + 1
    return (rows.withColumn("__next", F.lead(F.struct(start)).over(in_order))
            .where(following.isNull() | ~following.getField(start).eqNullSafe(F.col(start)))
            .select(*rows.columns[:at], following.getField(start).alias(end), *rows.columns[at:]))
