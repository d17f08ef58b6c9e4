"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import stored

__all__ = ["BATCH_BYTES", "bound_batches", "id_remainder", "stored", "text_bytes"]

#: Text that a Python task gets at once, unless the session sets ``spark.sql.execution.arrow.maxBytesPerBatch``.
BATCH_BYTES = 16 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep batches of long texts small, so that Python workers need little memory beside Spark's own."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.sparkContext.getConf().get(key) is None:
        spark.conf.set(key, str(BATCH_BYTES))


def text_bytes(column: str) -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable way to hold rows out. A null id counts as ''."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus
