"""Whitening of embeddings: uncorrelated components of variance one, from exact sums.

Entries become integers first, so that equal vectors are equal to the last bit
and count once in the fit. Their centred scatter is summed over the cluster and
factored on the driver, where only one matrix of the vectors' dimension is held:
a Cholesky factor with the largest pivots first, whose columns are then rotated
until they are orthogonal. Their lengths give the variances and their directions
the components, without ever forming the eigenproblem of the scatter itself.

Rows are left out if their vector is null, holds a null or non-finite entry or one
that no long can hold, or has another length than most vectors of the fit have.
Repeated vectors are all whitened. Without a row, or without any variance, the
result is empty. Other columns of the input are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.config import ensure_checkpoint_dir

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
_WIDTHS = (1, 2, 4, 8)
_LONG = 1 << 63


# Vectors travel as the bytes of their integers, without the offset, in the narrowest type that holds them all.

def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, vector`` -> ``key, size, packed``; unusable vectors are left out."""
    for batch in batches:
        lists = batch.column(1)
        batch = batch.filter(pc.fill_null(pc.greater(pc.list_value_length(lists), 0), False))
        lists = batch.column(1)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        entries = pc.list_flatten(lists).cast(pa.float64()).to_numpy(zero_copy_only=False)     # null becomes NaN
        if not len(sizes):
            continue
        starts = np.cumsum(sizes) - sizes
        with np.errstate(invalid="ignore", over="ignore"):
            scaled = np.floor(SCALE * entries)
            usable = np.abs(scaled) < _LONG / 2
        kept = np.flatnonzero(np.logical_and.reduceat(usable, starts))
        numbers = np.where(usable, scaled, 0).astype(np.int64)
        largest = np.maximum.reduceat(np.where(numbers < 0, -numbers - 1, numbers), starts)
        width = np.searchsorted([1 << 7, 1 << 15, 1 << 31], largest, side="right")
        packed = [numbers[starts[i]:starts[i] + sizes[i]].astype(f"<i{_WIDTHS[width[i]]}").tobytes() for i in kept]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), pa.array(sizes[kept]),
                                          pa.array(packed, pa.binary())], ["key", "size", "packed"])


def _unpack(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and vectors of the rows of each width."""
    lengths = pc.binary_length(column).to_numpy(zero_copy_only=False)
    for width in _WIDTHS:
        at = np.flatnonzero(lengths == size * width)
        if len(at):
            data = b"".join(column.take(pa.array(at)).to_pylist())
            yield at, np.frombuffer(data, dtype=f"<i{width}").reshape(len(at), size).astype(np.int64)


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` vectors: ``whole + rest / n``, with ``0 <= rest < n``, so that centring loses nothing."""
    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.n

    def deviation(self, vectors: np.ndarray) -> list[int | None]:
        """Sum of the squares of ``n * vector - sum``, exactly, or None where no long can hold it."""
        near = vectors - self.whole
        if self.n * self.n * (int(np.abs(near).max(initial=0)) + 1)**2 * vectors.shape[1] < _LONG:
            return ((self.n * near - self.rest)**2).sum(axis=1).tolist()
        exact = [sum((self.n * x - r)**2 for x, r in zip(row, self.rest.tolist(), strict=True)) for row in near.tolist()]
        return [x if x < _LONG else None for x in exact]


def _sum_rows(rows: DataFrame) -> DataFrame:
    """Entry-wise sums of arrays ``values`` by ``line``."""
    def add(batches: pa.Table) -> pa.Table:
        total = np.sum(np.stack(batches.column("values").to_pylist()), axis=0)
        return pa.table({"line": batches.column("line").slice(0, 1), "values": pa.array([total])})
    return rows.groupBy("line").applyInArrow(add, rows.schema)


def centre_of(fit: DataFrame, size: int) -> Centre:
    """The exact mean of the packed vectors of ``fit``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for batch in batches:
            for at, vectors in _unpack(batch.column(0), size):
                n += len(at)
                high += (vectors >> 32).sum(axis=0)          # two halves, so that no sum runs over
                low += (vectors & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([0, 1, 2]), pa.array([[n], high.tolist(), low.tolist()])],
                                         ["line", "values"])

    sums = {r.line: r["values"] for r in
            _sum_rows(fit.select("packed").mapInArrow(run, "line long, values array<long>")).collect()}
    n = sums[0][0]
    split = [divmod((h << 32) + low, n) for h, low in zip(sums[1], sums[2], strict=True)]
    return Centre(n, *(np.array(part, dtype=np.int64) for part in zip(*split, strict=True)))


def covariance(fit: DataFrame, size: int, project: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Mean of the products of what ``project`` makes of the packed vectors, each ``width`` long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros((width, width))
        for batch in batches:
            for at, vectors in _unpack(batch.column(0), size):
                made = project(vectors)
                total += made.T @ made
                n += len(at)
        lines = [*total.tolist(), [float(n)]]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(lines)], ["line", "values"])

    lines = sorted(_sum_rows(fit.select("packed").mapInArrow(run, "line long, values array<double>")).collect())
    return np.array([r["values"] for r in lines[:-1]]) / lines[-1]["values"][0]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semi-definite matrix, largest pivots first.

    ``L`` has a column for each pivot above rounding error; with its rows in the
    order of the pivots it is triangular.
    """
    left, columns = matrix.copy(), []
    floor = len(matrix) * np.finfo(float).eps * max(np.diag(matrix).max(initial=0.0), 0.0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= floor:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        columns.append(column)
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, which leaves ``factor @ factor.T`` as it is.

    Pairs that share no column are rotated together; a sweep meets every pair once.
    """
    size = factor.shape[1] + factor.shape[1] % 2
    work = np.zeros((factor.shape[0], size))
    work[:, :factor.shape[1]] = factor
    order = np.arange(size)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(size - 1):
            a, b = order[:size // 2], order[size // 2:][::-1]
            x, y = work[:, a], work[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            scale = np.sqrt(xx * yy)
            turn = np.abs(xy) > np.finfo(float).eps * scale
            largest = max(largest, (np.abs(xy[turn]) / scale[turn]).max(initial=0.0))
            half = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            tangent = np.where(turn, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            work[:, a], work[:, b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            order[1:] = np.roll(order[1:], 1)
        if largest < 1e-15:
            break
    return work[:, :factor.shape[1]]


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance, falling, and unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    lengths = np.sqrt((columns**2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    vectors = columns[:, order] / lengths[order]
    largest = np.abs(vectors).argmax(axis=0) if vectors.size else []
    return lengths[order]**2, vectors * np.sign(vectors[largest, np.arange(vectors.shape[1])])


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Each row's first ``components`` whitened components, one to a row, as described above.

    Besides ``key`` and ``component`` come ``n``, the number of distinct vectors,
    ``deviation``, ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error``, how far the whitened vectors' covariance is from the identity.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kind = rows.schema[key].dataType.simpleString()
    result = (f"key {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    packed = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).mapInArrow(
        _pack, f"key {kind}, size long, packed binary")
    fit = packed.select("size", "packed").distinct().checkpoint()
    usual = fit.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], result).withColumnRenamed("key", key)
    size = usual["size"]
    fit = fit.where(F.col("size") == size)

    centre = centre_of(fit, size)
    matrix = covariance(fit, size, centre.centred, size)
    values, vectors = principal_components(matrix)
    values, vectors = values[:components], vectors[:, :components]
    explained, scaled = values / max(np.trace(matrix), np.finfo(float).tiny), vectors / np.sqrt(values)
    count = len(values)
    error = np.abs(covariance(fit, size, lambda x: centre.centred(x) @ scaled, count) - np.eye(count)).max(initial=0.0) \
        if count else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _unpack(batch.column(1), size):
                n = len(at) * count
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(at, count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(n, centre.n)),
                    pa.array(centre.deviation(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(at)), count))),
                    pa.array((centre.centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(at))),
                    pa.array(np.full(n, error))],
                    ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return (packed.where(F.col("size") == size).select("key", "packed").mapInArrow(run, result)
            .withColumnRenamed("key", key))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first whitened components of every usable embedding."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id", "embedding")
