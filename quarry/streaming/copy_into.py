"""Incremental file loads: load only files not loaded before ("copy into").

Load tracking is Spark's file stream source: its checkpoint records every file
path already taken, so rerunning a load (``availableNow``) picks up only new
files and a rerun with nothing new adds nothing.  Each batch is written into the
target under its checkpoint and batch id through ``foreachBatch`` with dynamic partition
overwrite, so a replayed batch replaces its own rows instead of adding them.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.streaming import files as S

BATCH_COLUMN = "_load_batch"


def create_target(spark: SparkSession, table: str, schema: str) -> None:
    """A managed target table, partitioned by load batch (hidden from readers of ``load_rows``)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}, {BATCH_COLUMN} STRING) USING parquet "
              f"PARTITIONED BY ({BATCH_COLUMN})")


def _write_batch(table: str, batch: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Write one batch into its own partition; a replay of the batch replaces it.

    Columns take the table's types, so whole numbers fit a DOUBLE column.
    """
    load = F.lit(f"{md5(checkpoint.encode()).hexdigest()[:16]}-{batch_id}")
    session = batch.sparkSession  # foreachBatch hands over a DataFrame of a cloned session
    if not session.catalog.tableExists(table):
        (batch.withColumn(BATCH_COLUMN, load).write.partitionBy(BATCH_COLUMN)
         .saveAsTable(table))
        return
    target = [f for f in session.table(table).schema.fields if f.name != BATCH_COLUMN]
    rows = batch.select(*[(F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in target],
                        load.alias(BATCH_COLUMN))
    key = "spark.sql.sources.partitionOverwriteMode"
    before = session.conf.get(key)
    session.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        session.conf.set(key, before)


def copy_into(spark: SparkSession, table: str, landing: str, fmt: str, schema: str, checkpoint: str,
              **options) -> DataFrame:
    """Load files under ``landing`` not loaded before into ``table``; returns the table's rows."""
    create_target(spark, table, schema)
    stream = S.file_stream(spark, landing, fmt, schema, **options)
    S.run_foreach_batch(stream, lambda batch, bid: _write_batch(table, batch, checkpoint, bid), checkpoint)
    spark.catalog.refreshTable(table)
    return load_rows(spark, table)


def load_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop(BATCH_COLUMN)


def truncate(spark: SparkSession, table: str) -> None:
    """Empty the table.  Load tracking lives in the checkpoint and is not reset by this."""
    spark.sql(f"TRUNCATE TABLE {table}")


def _widen(spark: SparkSession, table: str, incoming: T.StructType) -> None:
    """Add incoming columns the table lacks (nullable); values that the stored type can't take raise."""
    current = {f.name: f.dataType for f in spark.table(table).schema.fields}
    new = []
    for f in incoming.fields:
        if f.name in current:
            whole_into_double = isinstance(f.dataType, T.LongType) and isinstance(current[f.name], T.DoubleType)
            if current[f.name] != f.dataType and not isinstance(current[f.name], T.StringType) and not whole_into_double:
                raise TypeError(f"column {f.name}: stored {current[f.name].simpleString()}, "
                                f"incoming {f.dataType.simpleString()}")
        else:
            new.append(f"{f.name} {f.dataType.simpleString()}")
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")


def copy_into_evolving(spark: SparkSession, table: str, landing: str, checkpoint: str, staging: str) -> DataFrame:
    """Load new JSON files into a table that starts without columns, inferring each load's schema.

    New files arrive as text lines through the file stream; each batch's lines
    are written to a staging folder and Spark infers their schema there (only
    the new data is scanned).  Columns the table lacks are added; rows of
    earlier loads read them as null.
    """
    stream = S.file_stream(spark, landing, "text", "value STRING")

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = f"{staging}/batch-{batch_id:012d}"
        batch.write.mode("overwrite").text(folder)
        rows = spark.read.json(folder)
        rows = rows.drop("_corrupt_record") if "_corrupt_record" in rows.columns else rows
        if spark.catalog.tableExists(table):
            _widen(spark, table, rows.schema)
            spark.catalog.refreshTable(table)
        _write_batch(table, rows, checkpoint, batch_id)

    S.run_foreach_batch(stream, handle, checkpoint)
    spark.catalog.refreshTable(table)
    return load_rows(spark, table)
