"""Physical layout of Parquet tables: compaction, clustering and per-file statistics.

Rewrites never touch the live folder: rows are written to a new location and
the table is then pointed at it, so readers see either the old or the new
files, and the bag of rows is unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024
_BUCKET_BITS = 8  # 256 quantile buckets per clustering column


def table_bytes(spark: SparkSession, table: str) -> int:
    """Bytes on disk of a table's data files, from Spark's file listing; no data is read."""
    return int(str(spark.table(table)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_stats(df: DataFrame) -> DataFrame:
    """One row per data file that holds rows: base name, row count and size on disk.

    Files are told apart by their full path: partitions may hold files of the same name.
    """
    return (df.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_size").alias("size_bytes"))
            .groupBy("path", "file_name").agg(F.count(F.lit(1)).alias("num_rows"), F.max("size_bytes").alias("size_bytes"))
            .select("file_name", "num_rows", "size_bytes"))


def _publish(spark: SparkSession, table: str, location: str) -> DataFrame:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _crowded(files: DataFrame, keys: Sequence[str], target_bytes: int) -> DataFrame:
    """Groups of files, by ``keys``, that fewer files of the target size could replace; ``n_files`` says how many."""
    small = F.count_if(F.col("size_bytes") < target_bytes // 2)
    return (files.groupBy(*keys).agg(small.alias("small"), F.count("*").alias("now"),
                                     F.ceil(F.sum("size_bytes") / target_bytes).cast("int").alias("n_files"))
            .where("small > 1 AND n_files < now").drop("small", "now"))


def compact(spark: SparkSession, table: str, new_location: str,
            target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Replace many small files by few of about the target size, partition by partition.

    A partition with at most one small file keeps its files; so does a table without partitions.  The others are written
    under ``new_location``, and then the catalog is pointed there.
    """
    df = spark.table(table)
    keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    files = df.select(*keys, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size_bytes")).distinct()
    crowded = _crowded(files, keys, target_bytes)
    if not keys:
        found = crowded.first()
        if found is None:
            return df
        df.repartition(found.n_files).write.mode("errorifexists").parquet(new_location)
        return _publish(spark, table, new_location)

    total = crowded.agg(F.sum("n_files")).first()[0]
    if total is None:
        return df
    wanted = crowded.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    # A row's place in its old file decides its new one, so a task that is run again gives the same rows.
    part = F.pmod(F.xxhash64("__path", "__row"), F.col("n_files"))
    rows = df.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.row_index").alias("__row"))
    (rows.join(wanted, same).withColumn("__part", part).repartition(total, *keys, "__part").select(*df.columns)
     .write.mode("errorifexists").partitionBy(*keys).parquet(new_location))
    written = spark.read.schema(df.schema).parquet(new_location).select(
        *(F.col(k).cast("string") for k in keys), F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).distinct()
    for row in written.collect():
        values = ("NULL" if row[k] is None else "'" + row[k].replace("\\", "\\\\").replace("'", "\\'") + "'" for k in keys)
        spec = ", ".join(f"`{k}` = {value}" for k, value in zip(keys, values))
        folder = unquote(row.folder).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _bucket(col: str, splits: list[float]) -> Column:
    """Index of the quantile bucket holding ``col`` (0 .. len(splits))."""
    if not splits:
        return F.lit(0)
    arr = F.array(*[F.lit(float(s)) for s in splits])
    return F.coalesce(F.size(F.filter(arr, lambda s: s <= F.col(col).cast("double"))), F.lit(0))


def z_value(buckets: Sequence[Column], bits: int = _BUCKET_BITS) -> Column:
    """Interleave the bits of several bucket indices into one Z-order value."""
    n = len(buckets)
    z = F.lit(0).cast("bigint")
    for bit in range(bits):
        for i, b in enumerate(buckets):
            piece = F.shiftleft(F.shiftright(b.cast("bigint"), bit).bitwiseAND(F.lit(1)), bit * n + (n - 1 - i))
            z = z.bitwiseOR(piece)
    return z


def cluster(spark: SparkSession, table: str, columns: Sequence[str], new_location: str,
            target_bytes: int = TARGET_FILE_BYTES, files: int | None = None) -> DataFrame:
    """Rewrite so that rows near each other on ``columns`` share files (Z-order), then publish.

    Each column is cut into quantile buckets (approximate quantiles: a few
    hundred numbers reach the driver), the bucket bits are interleaved, and the
    rows are range-partitioned on that value, then the columns, and sorted within each file.  With
    one column this is a plain range sort.
    """
    df = spark.table(table)
    n_files = files or max(1, math.ceil(table_bytes(spark, table) / target_bytes))
    probs = [i / (2 ** _BUCKET_BITS) for i in range(1, 2 ** _BUCKET_BITS)]
    quantiles = df.approxQuantile(list(columns), probs, 0.001)
    splits = [sorted(set(q)) for q in quantiles]
    if len(columns) == 1:
        ordered = df.repartitionByRange(n_files, *columns).sortWithinPartitions(*columns)
    else:
        z = z_value([_bucket(c, s) for c, s in zip(columns, splits)])
        keyed = df.withColumn("__z", z)
        ordered = keyed.repartitionByRange(n_files, "__z", *columns).sortWithinPartitions("__z", *columns).drop("__z")
    ordered.write.mode("errorifexists").parquet(new_location)
    return _publish(spark, table, new_location)
