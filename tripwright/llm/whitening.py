"""Whiten embeddings: rotate and scale them so that their components are uncorrelated.

Entries are rounded to whole numbers first, so sums and products over any
number of vectors are exact and do not depend on how the rows are dealt out.
The tasks add up one scatter matrix for each partition; what reaches the driver
is as large as the dimensions demand and does not grow with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.characteristic import DIGITS, characteristic_polynomial, eigenvectors, largest_roots

STEPS_PER_UNIT = 1024


def whole_vectors(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the rows whose entries are all finite, and their entries in whole steps, rounded down."""
    lengths = np.asarray(pa.compute.list_value_length(vectors).fill_null(0))
    starts = np.cumsum(lengths) - lengths
    entries = np.asarray(vectors.flatten().cast(pa.float64()).fill_null(math.nan))
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        grid = entries[starts[rows][:, None] + np.arange(length)]
        good = np.isfinite(grid).all(axis=1)
        yield int(length), rows[good], np.floor(grid[good] * STEPS_PER_UNIT)


def _integers(grid: np.ndarray) -> np.ndarray:
    """Whole floats as Python integers, which have no largest value."""
    return np.array([[int(x) for x in row] for row in grid], object).reshape(grid.shape)


def exact_sums(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column sums, and sums of products of all pairs of columns, as Python integers."""
    d = grid.shape[1]
    sums, products = np.zeros(d, object), np.zeros((d, d), object)
    largest = max(1.0, float(np.abs(grid).max(initial=0)))
    # Floats hold whole numbers exactly up to 2**53, so that many rows may be added by them.
    rows = int(2**53 / largest**2)
    for part in np.split(grid, range(rows, len(grid), rows)) if rows else [_integers(grid)]:
        exact = np.int64 if rows else object
        sums += part.sum(axis=0).astype(exact).astype(object)
        products += (part.T @ part).astype(exact).astype(object)
    return sums, products


@dataclass
class Scatter:
    """What all vectors of one length add up to."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def matrix(self) -> list[list[int]]:
        """The covariance times ``n`` squared, a matrix of integers."""
        return (self.n * self.products - np.outer(self.sums, self.sums)).tolist()


_PARTIAL = "length int, n long, sums array<string>, products array<string>"


def _partials(found: dict[int, Scatter]) -> pa.RecordBatch:
    rows = [(length, s.n, [str(x) for x in s.sums], [str(x) for x in s.products.ravel()]) for length, s in found.items()]
    types = [pa.int32(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      ["length", "n", "sums", "products"])


def _add(found: dict[int, Scatter], length: int, n: int, sums: np.ndarray, products: np.ndarray) -> None:
    have = found.setdefault(length, Scatter(0, np.zeros(length, object), np.zeros((length, length), object)))
    have.n, have.sums, have.products = have.n + n, have.sums + sums, have.products + products


def _add_partials(found: dict[int, Scatter], rows: list) -> None:
    for length, n, sums, products in rows:
        _add(found, length, n, np.array([int(x) for x in sums], object),
             np.array([int(x) for x in products], object).reshape(length, length))


def _scatter_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = {}
    for batch in batches:
        for length, rows, grid in whole_vectors(batch.column("vector")):
            if len(rows):
                _add(found, length, len(rows), *exact_sums(grid))
    yield _partials(found)


def _merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = {}
    for batch in batches:
        _add_partials(found, [tuple(r.values()) for r in batch.to_pylist()])
    yield _partials(found)


def scatter(vectors: DataFrame) -> Scatter | None:
    """The sums over all usable vectors of the most frequent length, the longer one on ties."""
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = vectors.mapInArrow(_scatter_of_partition, _PARTIAL).repartition(math.isqrt(parts) + 1) \
        .mapInArrow(_merge_partials, _PARTIAL)
    found = {}
    _add_partials(found, merged.collect())
    return max(found.values(), key=lambda s: (s.n, len(s.sums)), default=None)


def _project(total: Scatter, axes: np.ndarray):
    """Whitened components and the squared distance from the mean, times ``n`` squared, of every vector."""
    d = len(total.sums)
    mean = np.array([float(Decimal(s) / total.n) for s in total.sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, grid in whole_vectors(batch.column("vector")):
                if length != d or not len(rows):
                    continue
                farthest = total.n * float(np.abs(grid).max()) + max(abs(s) for s in total.sums)
                # Where the result can exceed 64 bits, Python integers take over.
                exact = grid.astype(np.int64) if d * farthest**2 < 2**62 else _integers(grid)
                squares = ((exact * total.n - total.sums.astype(exact.dtype)) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows)), pa.array([str(s) for s in squares]),
                    pa.array(list((grid - mean) @ axes.T), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])
    return project


def whiten(embeddings: DataFrame, components: int = 8, vector: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every vector and component.

    Vectors that are null, empty, or hold a null or non-finite entry drop out,
    and so do those of another length than most.  All others are fitted, repeated
    ones as often as they occur.  Components are numbered from 1 by falling
    variance; directions without any variance have none, so there can be fewer
    than ``components``, and equal or missing vectors give an empty result.
    ``deviation`` is the squared distance from the mean in units of
    1 / (1024 n), exact up to 38 digits and null beyond.  ``identity_error`` is
    how far the covariance of the result is from the identity at most.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    total = scatter(vectors)
    matrix = total.matrix() if total else []
    spread = sum(matrix[i][i] for i in range(len(matrix)))
    roots = largest_roots(characteristic_polynomial(spark, matrix), components) if spread else []
    if not roots:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                         "explained double, identity_error double")
    with localcontext(prec=DIGITS):
        deviations = [float(root.sqrt() / total.n) for root in roots]
        explained = [float(root / spread) for root in roots]
    axes = eigenvectors(matrix, roots) / np.array(deviations)[:, None]
    projected = vectors.mapInArrow(_project(total, axes), "vec_id long, deviation string, whitened array<double>")

    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    covariances = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    share = F.array(*[F.lit(x) for x in explained])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(total.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"), "whitened",
        share[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))
