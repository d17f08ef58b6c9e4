"""Writers: Parquet folders, partition-level overwrites, catalog tables and inserts."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_run_dir

WRITE_MODES = ("overwrite", "append", "update")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Later steps then start from the files: a lost executor costs no earlier work,
    and costly columns are computed once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None) -> None:
    """Write Parquet.  ``update`` replaces only the partitions present in ``df``."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    if partition_by:
        # Each partition value goes to one writer task (split again if skewed), not to all of them.
        df = df.hint("rebalance", partition_by)
    writer = df.write
    if mode == "update":
        if not partition_by:
            raise ValueError("update mode needs a partition column")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Session-wide dynamic partition overwrite, restored afterwards.

    ``insertInto`` ignores the writer option and would otherwise drop every
    partition absent from the input.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def overwrite_partitions_table(spark: SparkSession, df: DataFrame, table: str, partition_by: str,
                               mode: str = "update", location: str | None = None) -> DataFrame:
    """Write ``df`` into a partitioned table, creating it when absent.

    ``update`` replaces only the partitions present in ``df``; ``overwrite``
    replaces everything; ``append`` adds rows.  Columns are matched by name.
    An unknown mode raises before anything is written.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    df = df.hint("rebalance", partition_by)
    if not spark.catalog.tableExists(table):
        writer = df.write.partitionBy(partition_by)
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(table)
        return spark.table(table)
    ordered = df.select(spark.table(table).columns)  # a table lists its partition column last
    if mode == "append":
        ordered.write.insertInto(table)
    elif mode == "overwrite":
        ordered.write.insertInto(table, overwrite=True)
    else:
        with dynamic_partition_overwrite(spark):
            ordered.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """INSERT [OVERWRITE] by column position, keeping the table's names and types."""
    df.write.insertInto(table, overwrite=overwrite)
