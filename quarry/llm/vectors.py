"""Whole-number vectors: what the embedding operators work on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that a task works on at a time.
BLOCK = 4096


def is_whole(vector: Column) -> Column:
    """Whether a vector is there, and all its entries are there and finite."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def scaled(rows: DataFrame, vector_column: str, scale: int) -> DataFrame:
    """``(row, x)``: each row with a whole vector as a struct, and the vector times ``scale``, rounded down to whole numbers.

    Vectors of another length than most are left out, like those that are null, empty or hold null or non-finite
    entries.  Of lengths that are equally frequent, the greater one stays.
    """
    vector = F.col(f"row.`{vector_column}`")
    whole = rows.select(F.struct("*").alias("row")).where(is_whole(vector) & (F.size(vector) > 0))
    length = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return whole.select("row", F.lit(None).cast("array<long>").alias("x"))
    return whole.where(F.size(vector) == length[0]).select("row", F.transform(vector, lambda v: F.floor(v.cast("double") * scale)).alias("x"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length from a list array without nulls."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)


def total(blocks: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: type = np.float64) -> np.ndarray:
    """Sum over all batches of ``blocks`` of ``of(batch)``, an array of ``size`` numbers.  Spark adds up the tasks' sums.

    With ``kind`` int64 the sum is exact.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, kind)
        for batch in batches:
            if len(batch):
                found += of(batch).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(found)], ["place", "value"])

    sums = blocks.mapInArrow(add, f"place long, value {'long' if kind is np.int64 else 'double'}")
    out = np.zeros(size, kind)
    for place, value in sums.groupBy("place").agg(F.sum("value")).collect():  # size rows
        out[place] = value
    return out
