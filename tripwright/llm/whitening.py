"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are rounded to fixed-point numbers first. Sums of whole numbers don't
depend on the order in which tasks finish, so a run that loses executors fits
the same mean as any other. Tasks add up the products of centred entries; only
those totals, one for each pair of dimensions, reach the driver, which takes
the leading eigenvectors of the covariance. They are broadcast to project
every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import prepare_workers
from .eigen import leading_eigenpairs

COMPONENTS = 32
LARGEST_NUMBER = 2.0**40


@dataclass(frozen=True)
class FixedPoint:
    """Whole numbers for vector entries: ``floor(steps * entry) + zero``."""

    steps: int = 1 << 16
    zero: int = 0

    def rows(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions and sizes of the usable vectors, and the numbers of all of them one after another."""
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore", invalid="ignore"):
            numbers = np.floor(self.steps * values) + self.zero
        bad = np.r_[0, np.cumsum(~(np.abs(numbers) < LARGEST_NUMBER))]
        ends = np.cumsum(sizes)
        usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
        return np.flatnonzero(usable), sizes[usable], numbers[np.repeat(usable, sizes)].astype(np.int64)

    def matrix(self, column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and numbers of the usable vectors with ``size`` entries."""
        at, sizes, numbers = self.rows(column)
        return at[sizes == size], numbers[np.repeat(sizes == size, sizes)].reshape(-1, size)


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned: ``count`` vectors with these ``sums``, and the components as columns."""

    numbers: FixedPoint
    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        return (self.count * numbers - self.sums) / self.count

    def project(self, numbers: np.ndarray) -> np.ndarray:
        return self.centred(numbers) @ self.components / np.sqrt(self.variances)

    def deviations(self, numbers: np.ndarray) -> list[int | None]:
        """``count`` squared times each vector's squared distance from the mean; null beyond a long."""
        apart = self.count * numbers - self.sums
        rough = np.square(apart.astype(np.float64)).sum(axis=1)
        return [int(d) if r < 2.0**62 else None for d, r in zip(np.square(apart).sum(axis=1), rough)]


def _totals(
    vectors: DataFrame, column: str, kind: str, cells: Callable[[pa.ListArray], dict[int, np.ndarray]]
) -> dict[int, np.ndarray]:
    """Add up, over all batches, the arrays that ``cells`` gives for each batch, by their keys."""
    spark_type = {"long": pa.int64(), "double": pa.float64()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, values in cells(batch.column(0)).items():
                totals[key] = totals[key] + values if key in totals else values
        for key, values in totals.items():
            columns = [pa.array(np.full(len(values), key)), pa.array(np.arange(len(values))), pa.array(values, spark_type)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "cell", "value"])

    parts = vectors.select(column).mapInArrow(run, f"key long, cell long, value {kind}")
    rows = parts.groupBy("key", "cell").agg(F.sum("value").alias("value")).orderBy("key", "cell").toArrow()
    keys, values = rows.column("key").to_numpy(), rows.column("value").to_numpy()
    return {int(key): values[keys == key] for key in np.unique(keys)}


def fit_whitening(
    vectors: DataFrame, components: int = COMPONENTS, vector_column: str = "embedding", numbers: FixedPoint = FixedPoint()
) -> Whitening | None:
    """Learn the whitening of all usable vectors; ``None`` if there are none.

    Vectors with the most common number of entries are usable, unless they hold
    a null, an infinite or undefined entry, or one too large for exact sums.
    Directions without variance give no component, so equal vectors have none.
    """
    prepare_workers(vectors.sparkSession)

    def sums(column: pa.ListArray) -> dict[int, np.ndarray]:
        _, sizes, _ = numbers.rows(column)
        found = {}
        for size in np.unique(sizes).tolist():
            own = numbers.matrix(column, size)[1]
            found[size] = np.r_[len(own), own.sum(axis=0)]
        return found

    by_size = _totals(vectors, vector_column, "long", sums)
    if not by_size:
        return None
    size = max(by_size, key=lambda s: (by_size[s][0], -s))
    count, total = int(by_size[size][0]), by_size[size][1:]
    none = np.empty(0)
    centre = Whitening(numbers, count, total, none, none, none)
    upper = np.triu_indices(size)

    def products(column: pa.ListArray) -> dict[int, np.ndarray]:
        apart = centre.centred(numbers.matrix(column, size)[1])
        return {0: (apart.T @ apart)[upper]}

    covariance = np.zeros((size, size))
    covariance[upper] = _totals(vectors, vector_column, "double", products)[0] / count
    covariance = covariance + np.triu(covariance, 1).T
    variances, axes = leading_eigenpairs(covariance, components)
    real = variances > size * np.finfo(float).eps * max(variances.max(initial=0), np.finfo(float).tiny)
    trace = float(np.trace(covariance)) or 1.0
    return Whitening(numbers, count, total, variances[real], axes[:, real], variances[real] / trace)


def identity_error(vectors: DataFrame, model: Whitening, vector_column: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size, width = len(model.sums), len(model.variances)

    def moments(column: pa.ListArray) -> dict[int, np.ndarray]:
        white = model.project(model.numbers.matrix(column, size)[1])
        return {0: white.sum(axis=0), 1: (white.T @ white).ravel()}

    if not width:
        return 0.0
    totals = _totals(vectors, vector_column, "double", moments)
    mean = totals[0] / model.count
    # The mean is zero but for rounding, so taking it off the products loses nothing.
    covariance = totals[1].reshape(width, width) / model.count - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(width)).max())


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Id, ``deviation`` and ``whitened`` (one number for each component) of each usable vector.

    ``deviation`` is the squared distance from the mean, times the squared
    number of fitted vectors, which makes it a whole number. Unusable vectors
    give no row. Repeated rows and null ids are kept; other columns are not.
    """
    prepare_workers(vectors.sparkSession)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            at, numbers = model.numbers.matrix(batch.column(1), len(model.sums))
            white = model.project(numbers)
            offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * white.shape[1])
            lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
            deviations = pa.array(model.deviations(numbers), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), deviations, lists], names=["id", "deviation", "whitened"])

    narrow = vectors.select(F.col(id_column).alias("id"), vector_column)
    kind = narrow.schema["id"].dataType.simpleString()
    result = narrow.mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")
    return result.withColumnRenamed("id", id_column)
