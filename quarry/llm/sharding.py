"""Cut a table into shards of nearly equal bytes by sampled splitters.

Rows are ordered by a hash of their text and their id, so equal texts stay together where a
shard has room.  A sample in which each row's chance grows with its size gives splitters at
equal weights; a group of copies too large for one range gets splitters of its own and is
subdivided by id.  Running sums within ranges then place every row exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.sources.files import source_table

#: Ranges are found in two steps over this many splitters each.
STEP = 32
SAMPLES_A_RANGE = 16
KEY = "struct<hash:bigint,id:string>"


def _keys(rows: list) -> Column:
    return F.array(*(F.struct(F.lit(r.hash).cast("long").alias("hash"), F.lit(r.id).cast("string").alias("id")) for r in rows)).cast(f"array<{KEY}>")


def _passed(splitters: Column) -> Column:
    return F.size(F.filter(splitters, lambda s: s <= F.col("key")))


def _range_of(splitters: list) -> Column:
    """Number of the range that ``key`` falls in."""
    groups = [splitters[i:i + STEP] for i in range(0, len(splitters), STEP)] or [[]]
    group = _passed(_keys([g[0] for g in groups[1:]]))
    within = F.element_at(F.array(*(_keys(g) for g in groups)), group + 1)
    return (group * (STEP + 1) + _passed(within)).alias("range")


def shard_by_size(docs: DataFrame, size: Column, text_hash: Column, id_column: str = "doc_id", shards: int = 16) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards are equal in the sum of ``size`` (a positive whole number for each row) up to one row's size.
    Columns called ``shard`` or ``slot`` are replaced.  Null ids come first; rows equal in text and id
    share a range and are placed in any order.
    """
    key = F.struct(text_hash.alias("hash"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id")).alias("key")
    sized = docs.select(F.struct("*").alias("row"), size.cast("long").alias("size"), key)
    n_rows, n_bytes = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # A row's share of bytes plus its share of rows: ranges are then even in both.
    weight = (F.col("size") / F.lit(max(1, n_bytes)) + 1 / F.lit(max(1, n_rows))) / 2
    chance = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = sized.where(chance < weight * STEP * STEP * SAMPLES_A_RANGE).select("key.*").orderBy("hash", "id").collect()
    every = max(1, len(sample) // (STEP * STEP))
    ranged = sized.withColumn("range", _range_of(sample[every::every]))

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("sum"), F.count("*").alias("n"))
    ranges = ranges.select("range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("bytes_before"),
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("bytes_before") + F.col("bytes") - F.col("size")
    placed = stored(
        ranged.withColumns({"bytes": F.sum("size").over(within), "n": F.row_number().over(Window.partitionBy("range").orderBy("key"))})
        .join(F.broadcast(ranges), "range")
        .select("row", F.floor((start + F.col("size") / 2) * shards / max(1, n_bytes)).cast("int").alias("shard"),
                (F.col("rows_before") + F.col("n")).alias("place")), "sharded-rows")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return placed.join(F.broadcast(first), "shard").select(*kept, "shard", (F.col("place") - F.col("first")).cast("long").alias("slot"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in 16 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(source_table(spark, sf_dir, "documents").select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")), "text-sizes")
    return shard_by_size(rows, F.col("size"), F.col("hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
