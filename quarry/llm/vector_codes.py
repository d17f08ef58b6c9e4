"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry in a codebook.

Distances are found by value dictionaries.  Within a block of vectors, a dimension takes few distinct whole numbers.
The squared difference of each of them to all entries is tabulated once, and the distances of a part are then rows
gathered from these tables by each vector's dictionary codes and added up over the dimensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.llm.vectors import BLOCK, matrix, scaled, total
from quarry.sources.files import source_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vectors whose distances to all entries a task holds at a time.
SLICE = 1024

#: A dimension's sorted distinct values, and the place of each vector's value among them.
Dictionary = tuple[np.ndarray, np.ndarray]


def dictionaries(x: np.ndarray) -> list[Dictionary]:
    """One for each column of ``x``, which has at most 65,536 rows."""
    found = (np.unique(column, return_inverse=True) for column in x.T)
    return [(values, codes.astype(np.uint16)) for values, codes in found]


def nearest(dims: list[Dictionary], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries`` and the squared distance to it, for each vector; the least number if several are."""
    reach = max([int(np.abs(v).max(initial=0)) for v, _ in dims] + [int(np.abs(entries).max(initial=0))])
    kind = np.int32 if len(dims) * (2 * reach) ** 2 < 1 << 31 else np.int64
    tables = [((values[:, None] - column) ** 2).astype(kind) for (values, _), column in zip(dims, entries.T)]
    n = len(dims[0][1])
    code, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    part = np.empty((SLICE, len(entries)), kind)
    for start in range(0, n, SLICE):
        size = min(SLICE, n - start)
        distance = np.zeros((size, len(entries)), kind)
        for table, (_, codes) in zip(tables, dims):
            distance += np.take(table, codes[start:start + size], axis=0, out=part[:size], mode="clip")
        code[start:start + size] = distance.argmin(axis=1)
        error[start:start + size] = distance.min(axis=1)
    return code, error


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors ``x`` as dictionaries: a row for up to ``BLOCK`` vectors, with ``values`` and ``codes`` of each dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                dims = dictionaries(matrix(batch.column(0).slice(start, BLOCK)))
                yield pa.RecordBatch.from_arrays([pa.array([[v.tobytes() for v, _ in dims]], pa.list_(pa.binary())),
                                                  pa.array([[c.tobytes() for _, c in dims]], pa.list_(pa.binary()))], ["values", "codes"])
    return vectors.select("x").mapInArrow(pack, "values array<binary>, codes array<binary>")


def _unpacked(batch: pa.RecordBatch) -> Iterator[list[Dictionary]]:
    for values, codes in zip(batch["values"], batch["codes"]):
        yield [(np.frombuffer(v, np.int64), np.frombuffer(c, np.uint16)) for v, c in zip(values.as_py(), codes.as_py())]


def _entry_totals(dims: list[Dictionary], entries: np.ndarray) -> np.ndarray:
    """For each entry, how many vectors are nearest to it and their sum by dimension, in a row."""
    code, _ = nearest(dims, entries)
    order = np.argsort(code, kind="stable")
    used, first = np.unique(code[order], return_index=True)
    out = np.zeros((len(entries), 1 + len(dims)), np.int64)
    out[used] = np.add.reduceat(np.column_stack([np.ones_like(code), *(values[codes] for values, codes in dims)])[order], first, axis=0)
    return out


def fit_codebooks(vectors: DataFrame, first: np.ndarray, parts: int = PARTS, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for each part, from starting ones cut out of the vectors ``first``.

    Each round moves every entry to the mean, rounded down, of the vector parts nearest to it; entries without any stay.
    """
    books = np.split(first, parts, axis=1)
    width = books[0].shape[1]
    blocks = stored(_blocks(vectors), "vector-dictionaries")
    for _ in range(rounds):
        def of(batch: pa.RecordBatch) -> np.ndarray:
            return sum(np.concatenate([_entry_totals(dims[i * width:(i + 1) * width], book) for i, book in enumerate(books)]) for dims in _unpacked(batch))
        found = total(blocks, of, parts * len(first) * (1 + width), np.int64).reshape(parts, len(first), 1 + width)
        books = [np.where(t[:, :1] > 0, t[:, 1:] // np.maximum(t[:, :1], 1), book) for t, book in zip(found, books)]
    return books


def encoded(x: Column, books: list[np.ndarray]) -> Column:
    """``struct<code, error>``: an entry number for each part, one byte each, and the squared distance to those entries."""

    @F.arrow_udf("struct<code:binary,error:long>")
    def encode(vectors: pa.Array) -> pa.Array:
        codes, errors = [], [np.zeros(0, np.int64)]
        for start in range(0, len(vectors), BLOCK):
            dims, at, found = dictionaries(matrix(vectors.slice(start, BLOCK))), 0, []
            for book in books:
                found.append(nearest(dims[at:at + book.shape[1]], book))
                at += book.shape[1]
            codes += [row.tobytes() for row in np.column_stack([c for c, _ in found]).astype(np.uint8)]
            errors.append(sum(e for _, e in found))
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(np.concatenate(errors))], ["code", "error"])

    return encode(x)


def compress(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """``(row, code, error)`` for each row with a whole vector, and the codebooks.

    Codebooks start as the vectors of the ``entries`` (at most 256) least ids, in order of id and then of the vector; null ids come
    last.  With fewer rows they have fewer entries.  Rows with a null vector, or with null or non-finite entries,
    are left out.  Vectors whose length does not divide into ``parts`` raise ValueError.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part")
    seen = scaled(rows, vector_column, scale)
    first = np.array([r.x for r in seen.orderBy(F.col(f"row.`{id_column}`").asc_nulls_last(), "x").select("x").limit(entries).collect()], np.int64)
    if not len(first):
        return seen.select("row", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")), []
    if first.shape[1] % parts:
        raise ValueError(f"vectors of length {first.shape[1]} have no {parts} equal parts")
    books = fit_codebooks(seen, first, parts, rounds)
    return seen.select("row", encoded(F.col("x"), books).alias("found")).select("row", "found.*"), books


def decoded(codes: bytes, books: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for, in scaled whole numbers."""
    return np.concatenate([book[c] for c, book in zip(codes, books)])


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding in four bytes, with its error, that of all embeddings with its label, and a digest of the codebooks."""
    found, books = compress(source_table(spark, sf_dir, "embeddings"))
    found = stored(found.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    of_label = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
    return (found.join(of_label, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
