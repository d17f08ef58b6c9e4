"""Keyed state for ``foreachBatch`` sinks, of which each batch rewrites only the buckets that it touches.

A row's bucket is named by the first binary digits of a hash of its key.  State starts as one bucket.  A bucket that
would get too many rows is split by its next digits when a batch rewrites it (extendible hashing), so buckets keep
their size while the state grows, and a small batch always rewrites few rows.

A batch reads the newest copy of the buckets its keys fall into, merges its rows with them, and writes those buckets into
a folder named by the batch id.  The current state is the newest copy of every bucket, so it holds current rows only.

``foreachBatch`` is at-least-once: after a failure a batch is replayed with the same id and input.  The replay
reads only copies of earlier batches and overwrites its own folder, so it gives the same result as a single run.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.lakehouse import Lakehouse

BUCKET = "_bucket"
COPY = "_copy"
#: Digits of the hash that can tell buckets apart.
DIGITS = 32


def covering(buckets: Collection[str]) -> list[str]:
    """``buckets`` and those that they lack to hold every key; none may lie in another."""
    if not buckets:
        return [""]
    inner = {b[:i] for b in buckets for i in range(len(b))}
    return sorted({*buckets, *(b + digit for b in inner for digit in "01" if b + digit not in inner)})


def split(bucket: str, rows: int, most: int) -> list[str]:
    """The parts of a bucket of ``rows`` rows that hold about ``most`` rows at most."""
    digits = min(DIGITS - len(bucket), ceil(log2(rows / most))) if rows > most else 0
    return [bucket + (format(i, f"0{digits}b") if digits else "") for i in range(1 << digits)]


class BucketState:
    """State of a stream under ``lake``, with about ``bucket_rows`` rows in a bucket, which one task writes.

    The rows of one key always share a bucket.  ``merge`` functions must not remove all rows of a bucket.
    """

    def __init__(self, lake: Lakehouse, layer: str, name: str, keys: Sequence[str], bucket_rows: int = 500_000):
        self.lake, self.spark = lake, lake.spark
        self.layer, self.name = layer, name
        self.root = lake.path(layer, name, "batches")
        self.bucket_rows = bucket_rows
        # A letter in front keeps the digits text wherever they are read.
        self.digits = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(*keys), 64 - DIGITS)), DIGITS, "0")

    def bucket_of(self, buckets: Collection[str]) -> Column:
        """The bucket of each row among ``buckets``, which together hold every key."""
        by_length: dict[int, list[str]] = {}
        for bucket in buckets:
            by_length.setdefault(len(bucket), []).append(bucket)
        return F.coalesce(*(F.when(start.isin(of_length), start) for n, of_length in sorted(by_length.items())
                            for start in [F.substring(self.digits, 1, n)]))

    def folders(self, before: int | None = None) -> dict[str, str]:
        """The folder with the newest copy of each bucket, of complete batches earlier than ``before``."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        newest: dict[str, str] = {}
        if not fs.exists(root):
            return newest
        for batch in sorted(status.getPath().getName() for status in fs.listStatus(root)):
            names = [status.getPath().getName() for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(root, batch))]
            if "_SUCCESS" in names and (before is None or int(batch.removeprefix("batch-")) < before):
                written = {name.removeprefix(f"{BUCKET}=b"): f"{self.root}/{batch}/{name}" for name in names if name.startswith(BUCKET)}
                for bucket in written:  # a bucket that was split is gone
                    for i in range(len(bucket)):
                        newest.pop(bucket[:i], None)
                newest |= written
        return newest

    def read(self, before: int | None = None, only: Collection[str] | None = None) -> DataFrame | None:
        """The state, or some of its buckets; None where nothing was written yet."""
        paths = [path for bucket, path in self.folders(before).items() if only is None or bucket in only]
        return self.spark.read.parquet(*paths) if paths else None

    def _sizes(self, rows: DataFrame, buckets: Collection[str]) -> dict[str, int]:
        return dict(rows.groupBy(self.bucket_of(buckets).alias(BUCKET)).count().collect())  # at most one row a bucket

    def update(self, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame | None], DataFrame],
               finish: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> DataFrame:
        """Replace the buckets of the batch's keys by ``merge(batch, their earlier rows)``; returns the whole state.

        ``finish`` gets the merged rows once they are dealt to their buckets, and the columns that they were dealt by.
        It must keep those columns.  If it groups by them and the keys, the rows are not shuffled again.
        """
        batch = batch.persist()
        try:
            buckets = covering(self.folders(batch_id))
            sizes = self._sizes(batch, buckets)
            earlier = self.read(batch_id, sizes)
            if earlier is not None:
                for bucket, rows in self._sizes(earlier, buckets).items():
                    sizes[bucket] += rows
            merged = merge(batch, earlier)
            parts = [part for bucket in buckets for part in split(bucket, sizes.get(bucket, 0), self.bucket_rows)]
            dealt = merged.withColumn(BUCKET, F.concat(F.lit("b"), self.bucket_of(parts))).repartition(BUCKET)
            if finish is not None:
                dealt = finish(dealt, [BUCKET])
            dealt.write.partitionBy(BUCKET).mode("overwrite").parquet(f"{self.root}/batch-{batch_id:012d}")
        finally:
            batch.unpersist()
        state = self.read()
        return dealt.drop(BUCKET).where("false") if state is None else state

    def publish(self) -> DataFrame | None:
        """Show the state as catalog table ``<layer>.<name>``: created if absent, else only changed buckets are replaced.

        Each partition of the table is the newest copy of a bucket.  Returns the rows, or None where nothing was written yet.
        """
        folders, table, location = self.folders(), f"{self.layer}.{self.name}", self.lake.path(self.layer, self.name, "table")
        if not folders:
            return None
        copies = {f"b{bucket}-{path.split('/')[-2]}": path for bucket, path in folders.items()}
        if not self.lake.holds(self.layer, self.name):
            self.lake.ensure_database(self.layer)
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read().schema.fields)
            self.spark.sql(f"CREATE TABLE {table} ({columns}, {COPY} STRING) USING parquet PARTITIONED BY ({COPY}) LOCATION '{location}'")
        shown = {row[0].removeprefix(f"{COPY}=") for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}  # one row a bucket
        if old := sorted(shown - copies.keys()):
            self.spark.sql(f"ALTER TABLE {table} DROP {', '.join(f'PARTITION ({COPY} = {copy!r})' for copy in old)}")
        if new := sorted(copies.keys() - shown):
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(f'PARTITION ({COPY} = {copy!r}) LOCATION {copies[copy]!r}' for copy in new)}")
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table).drop(COPY)


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
    """A merge in which a batch's rows take the place of earlier ones with the same ``keys``; null keys are equal."""
    def merge(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
        if earlier is None:
            return batch
        same = [F.col(f"e.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
        return earlier.alias("e").join(batch.select(*keys).alias("b"), same, "left_anti").unionByName(batch)
    return merge
