"""Leave out rows whose key is surely not wanted, before they are shuffled for a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the filter in bits, however many keys there are: at most 2^18 rows of 64 bits are sent to the tasks.
FILTER_BITS = 1 << 24


def _place(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))


def key_bits(wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(word, bits)``: a bitmap of the hashed keys of ``wanted``, 64 bits in a row."""
    place = _place(keys)
    bit = F.expr("shiftleft(1L, cast(place % 64 AS int))")
    return wanted.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def maybe_among(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` do not occur in ``wanted``.

    All rows with a wanted key stay, and a few others with the same hash do, so a join must still follow.  The more keys
    there are, the fewer rows are left out.
    """
    wanted = wanted.select(*(F.col(k).cast(rows.schema[k].dataType).alias(k) for k in keys))  # equal values of other types hash differently
    held = F.broadcast(key_bits(wanted, keys).withColumnsRenamed({"word": "__word", "bits": "__bits"}))
    place = _place(keys)
    found = (F.col("__word") == F.shiftright(place, 6)) & (F.getbit("__bits", (place % 64).cast("int")) == 1)
    return rows.join(held, found, "left_semi")
