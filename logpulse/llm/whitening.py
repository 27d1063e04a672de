"""Whitening of embedding vectors: a few uncorrelated directions of equal variance.

The fit never forms a covariance from raw products.  Tasks reduce the centred
vectors block by block to small triangular factors (QR), which merge into one.
Its singular values and vectors, from :mod:`.bidiagonal`, are the directions.
Only that one factor, whose size is the square of the vector length, reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.bidiagonal import leading_directions
from logpulse.llm.grid import GRID, finite, matrix, on_grid
from logpulse.llm.rows import prepare

_LIMIT = float(np.iinfo(np.int64).max)


@dataclass
class Whitening:
    """What :func:`fit_whitening` learned from ``n`` distinct vectors.

    ``sums`` are their totals per dimension, ``directions`` the unit eigenvectors
    of their covariance as columns, and ``variances`` the eigenvalues.
    ``identity_error`` is how far the covariance of the whitened vectors is from
    the identity, at most.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def _triangle(batches: Iterator[pa.RecordBatch], rows, length: int) -> Iterator[pa.RecordBatch]:
    """One triangular factor for all ``rows(batch)`` of a partition."""
    factor = np.zeros((0, length))
    for batch in batches:
        if batch.num_rows:
            factor = np.linalg.qr(np.vstack([factor, rows(batch)]), mode="r")
    if len(factor):
        yield pa.record_batch({"factor": pa.array([factor.tobytes()], pa.binary())})


def fit_whitening(vectors: DataFrame, components: int = 4, embedding: str = "embedding", grid: int = GRID) -> Whitening | None:
    """Learn the ``components`` directions in which the vectors vary most.

    Vectors are put on a grid, and each distinct one counts once, so copies don't
    bend the result.  Null and empty vectors and those with null or non-finite
    components are left out, as are vectors whose length is not the most common
    one.  Returns None if no vector is left.  There are fewer directions if the
    vectors span fewer.
    """
    prepare(vectors.sparkSession)
    found = vectors.where(finite(F.col(embedding))).select(on_grid(F.col(embedding), grid).alias("x")).distinct().checkpoint()
    lengths = found.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return None
    length, n = common
    points = found.where(F.size("x") == length)
    totals = points.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c").alias("total")).orderBy("at").collect()  # one row per dimension
    model = Whitening(n, np.array([r.total for r in totals], np.int64), np.zeros((length, 0)), np.zeros(0), 0.0)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _triangle(batches, lambda b: model.centred(matrix(b["x"])), length)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _triangle(batches, lambda b: np.frombuffer(b"".join(b["factor"].to_pylist())).reshape(-1, length), length)

    factors = points.mapInArrow(reduce, "factor binary").repartition(16).mapInArrow(merge, "factor binary")
    factor = np.frombuffer(factors.repartition(1).mapInArrow(merge, "factor binary").first().factor).reshape(-1, length)
    square = np.zeros((length, length))
    square[: len(factor)] = factor
    values, directions = leading_directions(square, components)
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])]
    fitted = Whitening(n, model.sums, directions * np.sign(largest), values[: directions.shape[1]] / n, float(values.sum()) / n)
    fitted.identity_error = _identity_error(points, fitted)
    return fitted


def _identity_error(points: DataFrame, model: Whitening) -> float:
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = model.whiten(matrix(batch["x"]))
            total += white.T @ white
        yield pa.record_batch({"at": np.arange(size * size), "total": total.ravel()})

    sums = points.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    return max((abs(r.total / model.n - (r["at"] % (size + 1) == 0)) for r in sums.collect()), default=0.0)


def whiten(vectors: DataFrame, model: Whitening, embedding: str = "embedding", grid: int = GRID) -> DataFrame:
    """``row`` (the input row), ``deviation`` and ``whitened`` for every vector that :func:`fit_whitening` would take.

    ``deviation`` is the squared distance from the mean times the square of
    ``model.n``, exact; null if a long can't hold it.  ``whitened`` has one number
    per direction of the model.
    """
    length = len(model.sums)

    def project(x: pa.Array) -> pa.Array:
        points = matrix(x)
        if not len(points):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        away = model.n * points - model.sums
        fits = (away.astype(float) ** 2).sum(axis=1) < _LIMIT
        white = model.whiten(points)
        ends = np.arange(0, white.size + 1, max(white.shape[1], 1), dtype=np.int32) if white.size else np.zeros(len(points) + 1, np.int32)
        return pa.StructArray.from_arrays(
            [pa.array((away**2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(ends, white.ravel())], ["deviation", "whitened"]
        )

    rows = vectors.where(finite(F.col(embedding)) & (F.size(embedding) == length)).select(F.struct("*").alias("row"))
    projected = F.arrow_udf(project, "deviation long, whitened array<double>")(on_grid(F.col("row")[embedding], grid))
    return rows.select("row", projected.alias("p")).select("row", "p.deviation", "p.whitened")
