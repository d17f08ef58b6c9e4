"""Whiten embeddings: centred values along the directions in which they vary most, each with variance 1.

The directions are eigenvectors of the covariance matrix, which is never built.  A Jacobi-Davidson iteration finds
them from products of the centred vectors with a few directions at a time, and Spark adds those up over all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.llm.vectors import BLOCK, matrix, scaled, total
from quarry.sources.files import source_table

COMPONENTS = 4
SCALE = 256
#: Directions corrected at a time, beside the wanted ones: they cost no further pass and bring the next ones along.
SPARE = 4
#: Steps of MINRES for each correction.
INNER_STEPS = 3
#: Greatest residual of a direction, as a part of the largest eigenvalue.
TOLERANCE = 1e-13
#: The search space is cut back to the best directions when it grows beyond this.
MAX_SEARCH = 96

Product = Callable[[np.ndarray], np.ndarray]


def _columns(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", a, b)


def _without(vectors: np.ndarray, locked: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Each column without its parts along the ``locked`` directions and its ``own`` one."""
    for _ in range(2):  # the second time takes away what rounding left
        vectors = vectors - locked @ (locked.T @ vectors)
        vectors = vectors - own * _columns(own, vectors)
    return vectors


def corrections(product: Product, values: np.ndarray, own: np.ndarray, residuals: np.ndarray, locked: np.ndarray,
                steps: int = INNER_STEPS) -> np.ndarray:
    """Approximate solutions t of (A - value) t = -residual among the directions at right angles to ``locked`` and ``own``.

    One column for each direction, all advanced together by MINRES, so each step needs one product.
    """
    v = _without(-residuals, locked, own)
    beta = np.linalg.norm(v, axis=0)
    safe = lambda x: np.where(np.abs(x) > 1e-300, x, 1.0)
    v, v_old, t = v / safe(beta), np.zeros_like(v), np.zeros_like(v)
    left, beta = beta.copy(), np.zeros_like(beta)
    d1, d2 = np.zeros_like(v), np.zeros_like(v)  # the last two search directions
    c1, s1, c2, s2 = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        w = _without(product(v) - values * v, locked, own)
        alpha = _columns(v, w)
        w = w - alpha * v - beta * v_old
        ahead = np.linalg.norm(w, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, a third one clears its last entry.
        top, middle = s2 * beta, c1 * c2 * beta + s1 * alpha
        bottom = c1 * alpha - s1 * c2 * beta
        size = np.hypot(bottom, ahead)
        c, s = np.where(size > 0, bottom / safe(size), 1.0), np.where(size > 0, ahead / safe(size), 0.0)
        d = np.where(size > 1e-300, (v - middle * d1 - top * d2) / safe(size), 0.0)
        t = t + c * left * d
        left = -s * left
        d1, d2, c1, s1, c2, s2 = d, d1, c, s, c1, s1
        v_old, v, beta = v, np.where(ahead > 1e-300, w / safe(ahead), 0.0), ahead
    return _without(t, locked, own)


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The directions of ``new`` that ``basis`` lacks, at right angles to it and to each other."""
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(3):
        new = new - basis @ (basis.T @ new)
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-10]
    return new


def leading_eigenpairs(product: Product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies columns with a symmetric matrix that has no negative eigenvalues.  Where eigenvalues are equal, any
    directions at right angles that span their space come out.
    """
    wanted = min(wanted, dimensions)
    width = min(dimensions, wanted + SPARE)
    start = np.random.default_rng(0).normal(size=(dimensions, width))
    locked, locked_values = np.zeros((dimensions, 0)), np.zeros(0)
    basis = _orthonormal(start, locked)
    image = product(basis)
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = basis @ turn, image @ turn
        residuals = ritz_image - ritz * values
        residuals -= locked @ (locked.T @ residuals)
        largest = max([*locked_values, *values[:1], 1e-300])
        good = np.linalg.norm(residuals, axis=0) <= TOLERANCE * largest
        if basis.shape[1] + locked.shape[1] >= dimensions:
            good[:] = True  # the search space is the whole space, so the pairs are exact
        n = int(np.argmin(np.append(good, False)))  # lock in order, so that none is skipped
        n = min(n, wanted - len(locked_values))
        locked, locked_values = np.hstack([locked, ritz[:, :n]]), np.append(locked_values, values[:n])
        if len(locked_values) == wanted:
            order = np.argsort(-locked_values, kind="stable")
            return locked_values[order], locked[:, order]
        basis, image, values, residuals = ritz[:, n:], ritz_image[:, n:], values[n:], residuals[:, n:]
        if basis.shape[1] + width > MAX_SEARCH:
            basis, image = basis[:, :2 * width], image[:, :2 * width]
        new = corrections(product, values[:width], basis[:, :width], residuals[:, :width], locked)
        new = _orthonormal(new, np.hstack([locked, basis]))
        if not new.shape[1]:  # nothing left to correct but rounding: go on with fresh directions
            new = _orthonormal(np.random.default_rng(basis.shape[1]).normal(size=(dimensions, width)), np.hstack([locked, basis]))
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums`` by dimension; ``directions`` holds a column for each of the ``values``."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - sum)^2, exactly; null where it does not fit in 64 bits."""
        top = int(np.abs(x).max(initial=0)) * self.n + int(np.abs(self.sums).max(initial=0))
        if top ** 2 * x.shape[1] < 1 << 63:
            return ((self.n * x - self.sums) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * int(v) - int(s)) ** 2 for v, s in zip(row, self.sums)) for row in x]
        return [v if v < 1 << 63 else None for v in exact]


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors ``x`` packed as ``(n, numbers)``, up to ``BLOCK`` of them in a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = matrix(batch.column(0).slice(start, BLOCK))
                yield pa.RecordBatch.from_arrays([pa.array([len(part)], pa.int64()), pa.array([part.tobytes()], pa.binary())], ["n", "numbers"])
    return vectors.mapInArrow(pack, "n long, numbers binary")


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors ``x`` of whole numbers; None without any.

    Directions without variance are left out, so there can be fewer than ``components``.
    """
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    d = first[0]
    blocks = stored(_blocks(vectors.select("x").distinct()), "distinct-vectors")

    def rows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.frombuffer(b.as_buffer(), np.int64).reshape(-1, d) for b in batch["numbers"])

    n = blocks.agg(F.sum("n")).first()[0]
    sums = total(blocks, lambda b: sum(x.sum(axis=0) for x in rows(b)), d, np.int64)
    mean = sums / n

    def product(directions: np.ndarray) -> np.ndarray:
        def of(batch: pa.RecordBatch) -> np.ndarray:
            return sum((c := x - mean).T @ (c @ directions) for x in rows(batch))
        return total(blocks, of, directions.size).reshape(directions.shape) / n

    variance = total(blocks, lambda b: np.array([sum(((x - mean) ** 2).sum() for x in rows(b))]), 1)[0] / n
    values, directions = leading_eigenpairs(product, d, components)
    some = values > 1e-12 * max(variance, 1e-300)
    found = Whitening(n, sums, values[some], directions[:, some], variance, 0.0)
    k = len(found.values)
    if k:
        covariance = total(blocks, lambda b: sum((w := found.whitened(x)).T @ w for x in rows(b)), k * k).reshape(k, k) / n
        found.identity_error = float(np.abs(covariance - np.eye(k)).max())
    return found


def whiten(rows: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``(row, component, n, deviation, whitened, explained, identity_error)`` for each row with a whole vector and each component.

    Vectors are multiplied by ``scale`` and rounded down first.  Repeated vectors are learned from once, but
    all rows come out.  ``deviation`` is the exact squared distance of n times the vector from the sum of all n distinct
    ones; ``explained`` is the component's part of the whole variance.  Rows with a null vector, or with null or
    non-finite entries, are left out; so are components without variance.
    """
    seen = scaled(rows, vector_column, scale)
    model = fit(seen, components)
    if model is None:
        model = Whitening(1, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)

    @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
    def apply(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors)
        if not len(x):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        return pa.StructArray.from_arrays([pa.array(model.deviations(x), pa.int64()), pa.array(list(model.whitened(x)), pa.list_(pa.float64()))],
                                          ["deviation", "whitened"])

    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.values)).cast("array<double>")
    found = seen.select("row", apply("x").alias("found")).select("row", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    return found.select("row", (F.col("place") + 1).alias("component"), F.lit(int(model.n)).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    found = whiten(source_table(spark, sf_dir, "embeddings"))
    return found.select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
