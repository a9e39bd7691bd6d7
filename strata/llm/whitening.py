"""Whitened embeddings: coordinates along the leading principal components, each with variance one.

The covariance is summed up by Spark. Its eigenvalues are then found by slicing the spectrum: the signs of the block
diagonal of an LDL' factorisation of ``V - s*I`` tell how many eigenvalues exceed ``s``. Bisection on that count isolates
each leading eigenvalue, Rayleigh quotient iteration converges on it from there, and two more counts prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import renamed

_ROWS = "place int, total array<double>"
#: SQL condition for an ``embedding`` that can be used.
FINITE = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the inertia of an LDL' factorisation.

    The largest entry left decides the next pivot: one diagonal entry, or a block of two, which has one eigenvalue of
    each sign.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while n := len(left):
        diagonal = np.abs(left.diagonal())
        k = int(diagonal.argmax())
        i, j = divmod(int(np.abs(left).argmax()), n)
        if not left[i, j]:  # the rest is zero: eigenvalues equal to the shift
            break
        pivot = [k] if diagonal[k] >= 0.64 * abs(left[i, j]) else [i, j]
        rest = np.delete(np.arange(n), pivot)
        block, across = left[np.ix_(pivot, pivot)], left[np.ix_(rest, pivot)]
        above += len(pivot) == 2 or block[0, 0] > 0
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(block, across.T)
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues at rounding error from zero are left out, so there may be fewer than ``count``.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(1).max(initial=0))
    near = 64 * np.finfo(float).eps * norm  # closer than this, eigenvalues can't be told apart
    values, vectors = [], np.empty((0, size))
    start = np.random.default_rng(17).standard_normal(size)
    top = norm + near
    for number in range(1, min(count, eigenvalues_above(matrix, near * size)) + 1):
        # `low` has at least `number` eigenvalues above it, `high` fewer.
        low, high = 0.0, top
        above_low, above_high = size, 0
        while True:
            while high - low > near and (above_low > number or above_high < number - 1 or high - low > 0.01 * high):
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
            value, vector = _rayleigh(matrix, (low + high) / 2, start, vectors, norm)
            if low - near <= value <= high + near:
                break
            above = eigenvalues_above(matrix, middle := (low + high) / 2)  # drifted to a neighbour: start nearer
            low, high, above_low, above_high = (middle, high, above, above_high) if above >= number else (low, middle, above_low, above)
        if not eigenvalues_above(matrix, value + near) < number <= eigenvalues_above(matrix, value - near):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, known: np.ndarray, norm: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration, begun with two steps at a fixed shift; ``known`` eigenvectors are projected out."""
    best = np.inf
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += np.finfo(float).eps * norm
            continue
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if step > 1:
            if error >= best / 2 and best < 1e-12 * norm:
                break
            best, shift = min(best, error), quotient
    return quotient, vector


@dataclass
class Whitener:
    """Mean and leading components of a set of vectors; ``values`` and ``total`` are variances."""
    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    @staticmethod
    def nothing() -> Whitener:
        """A model of no vectors."""
        return Whitener(0, np.empty(0), np.empty(0), np.empty((0, 0)), 0.0)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all arrays that share a place."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for place, total in zip(batch.column("place").to_pylist(), batch.column("total")):
            totals[place] = totals.get(place, 0) + total.values.to_numpy()
    yield _rows(totals)


def _rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(
        [row.tolist() for row in totals.values()], pa.list_(pa.float64()))], ["place", "total"])


def _sum(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of vectors of the matrix that ``of`` gives for a block.

    Each task adds up its own blocks; the rows of its matrix are then added to those of the others.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + of(batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, width))
        if np.ndim(total):
            yield _rows(dict(enumerate(total)))

    rows = vectors.select("embedding").mapInArrow(partial, _ROWS).repartition("place").mapInArrow(_add_up, _ROWS).collect()
    return np.array([row.total for row in sorted(rows, key=lambda row: row.place)])


def _usable(vectors: DataFrame, width: int | None = None) -> DataFrame:
    rows = vectors.withColumn("embedding", F.col("embedding").cast("array<double>")).where(FINITE)
    return rows if width is None else rows.where(F.size("embedding") == width)


def covariance(vectors: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (by the number) of the usable vectors of ``width``, centred before they are multiplied."""
    vectors = _usable(vectors, width)
    # Sums of whole numbers are exact, whatever the order.
    sums = _sum(vectors, width, lambda block: np.vstack([block.sum(0), np.full(width, len(block))]))
    n = int(sums[1, 0])
    mean = sums[0] / n
    return n, sums[0], _sum(vectors, width, lambda block: (block - mean).T @ (block - mean)) / n


def learn(vectors: DataFrame, components: int = 8) -> Whitener:
    """The whitening of ``vectors`` (``embedding``), from all rows that are not NULL or empty and hold only finite numbers.

    If lengths differ, the most frequent one counts, then the largest. Components without variance are left out, so there
    may be fewer than ``components``. Without usable rows the model has no components and fits no vector.
    """
    widths = _usable(vectors).groupBy(F.size("embedding").alias("width")).count()
    common = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return Whitener.nothing()
    n, sums, matrix = covariance(vectors, common.width)
    values, directions = leading_eigenpairs(matrix, components)
    return Whitener(n, sums, values, directions, float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitener) -> DataFrame:
    """``vectors`` with ``whitened`` (array of double), their centred projections over the components' deviations.

    Rows that the model can't use (see ``learn``) are left out. Repeated rows and rows without an
    id stay. Other columns pass through, except that a column named ``whitened`` is replaced.
    """
    vectors, columns = renamed(vectors.drop("whitened"), ["embedding"])
    width, mean = len(model.sums), model.sums / max(model.rows, 1)
    directions = (model.vectors / np.sqrt(model.values)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = batch.column("numbers").flatten().to_numpy().reshape(batch.num_rows, width)
                rows = pa.array(((block - mean) @ directions).tolist(), pa.list_(pa.float64()))
                batch = batch.drop_columns(["numbers"])
                yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, "whitened"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", whitened array<double>"
    numbers = F.col("embedding").cast("array<double>").alias("numbers")
    return (vectors.where(FINITE).where(F.size("embedding") == width).select("*", numbers)
            .mapInArrow(project, schema).select(*columns, "whitened"))
