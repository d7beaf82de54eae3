"""Whitening of embeddings: projection on the leading principal components, each scaled to variance 1.

Vectors are fixed-point numbers (``array<bigint>``), so their sums are exact and
the mean does not depend on the order in which Spark adds them up.  The
covariance is centred before multiplying and summed up over partitions.  The
driver only gets this one matrix.  It makes it tridiagonal by Householder
reflections, finds the leading eigenvalues by bisection with Sturm counts, and
their vectors by inverse iteration; vectors of close eigenvalues are kept at
right angles.  The components travel to all tasks, which project every vector.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Components with less than this share of the variance can be rounding errors and are left out.
LEAST_SHARE = 1e-10
# Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
# Rows that are multiplied at once; bounds the memory of a task.
STEP = 4096


class Whitening(NamedTuple):
    n: int
    sums: list[int]  # of each dimension, exact
    components: np.ndarray  # a unit vector in each row
    variances: np.ndarray  # falling
    total_variance: float


# ---------------------------------------------------------------- eigenvectors of one symmetric matrix

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the Householder reflections that lead there."""
    a, reflections = matrix.astype(np.float64), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length > 0:
            v[0] += np.copysign(length, v[0])
            v /= np.linalg.norm(v)
            rest = a[k + 1:, k + 1:]
            p = 2 * rest @ v
            w = p - (v @ p) * v
            rest -= np.outer(v, w) + np.outer(w, v)
            a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1:, k])
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are smaller than each limit (Sturm count)."""
    tiny = np.finfo(np.float64).tiny
    pivot, count = np.ones(len(limits)), np.zeros(len(limits), dtype=int)
    for d, square in zip(diagonal, np.concatenate([[0.0], off**2]), strict=True):
        pivot = d - limits - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection."""
    around = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    rank = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        over = below(diagonal, off, middle) > rank
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; a zero pivot counts as a tiny one."""
    n, floor = len(diagonal), np.finfo(np.float64).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-290)
    main, upper, second, x = diagonal.tolist(), [*off.tolist(), 0.0], [0.0] * n, right.tolist()
    for i in range(n - 1):
        lower = float(off[i])
        if abs(lower) > abs(main[i]):
            factor = main[i] / lower
            main[i], upper[i], main[i + 1], second[i], upper[i + 1] = (
                lower, main[i + 1], upper[i] - factor * main[i + 1], upper[i + 1], -factor * upper[i + 1])
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > floor else floor
            factor = lower / main[i]
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        pivot = main[i] if abs(main[i]) > floor else floor
        known = (upper[i] * x[i + 1] if i + 1 < n else 0.0) + (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / pivot
    return np.array(x)


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors in rows.

    A vector's largest entry is positive.
    """
    k = min(k, len(matrix))
    diagonal, off, reflections = tridiagonal(matrix)
    values, vectors = leading_eigenvalues(diagonal, off, k), np.zeros((k, len(matrix)))
    draw, first = np.random.default_rng(0), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER * abs(values[0]):
            first = i
        near, vector = vectors[first:i], draw.normal(size=len(matrix))
        for _ in range(4):
            vector = _solve(diagonal - value, off, vector / np.linalg.norm(vector))
            vector /= np.abs(vector).max()
            for _ in range(2):  # Once more, as the first time leaves rounding errors.
                vector -= near.T @ (near @ vector)
        vectors[i] = vector / np.linalg.norm(vector)
    for at in range(len(reflections) - 1, -1, -1):
        v = reflections[at]
        vectors[:, at + 1:] -= 2 * np.outer(vectors[:, at + 1:] @ v, v)
    signs = np.sign(vectors[np.arange(k), np.abs(vectors).argmax(axis=1)])
    return values, vectors * signs[:, None]


# ---------------------------------------------------------------- sums over all vectors

def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch in rows; all have the same length."""
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, 0, 0
        for batch in batches:
            x = _matrix(batch)
            n += len(x)
            # In two halves, whose sums fit 64 bits.
            high, low = high + (x >> 32).sum(axis=0).astype(object), low + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
        if n:
            totals = [n, *(high * 2**32 + low)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(totals)), pa.int32()), pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], names=["place", "total"])

    found = vectors.mapInArrow(run, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    n, *sums = [int(r.total) for r in sorted(found)] or [0]
    return n, sums


def _covariance(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The covariance of ``centred(vectors)``.

    Each task adds up a matrix of its own.  Their rows are then added up in
    parallel, so the driver gets one matrix however many tasks there are.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch)
            for at in range(0, len(x), STEP):
                c = centred(x[at:at + STEP])
                total = c.T @ c if total is None else total + c.T @ c
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["place", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, sums in zip(batch.column("place").to_pylist(), batch.column("sums"), strict=True):
                totals[place] = totals.get(place, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))], names=["place", "sums"])

    kind = "place int, sums array<double>"
    found = vectors.mapInArrow(products, kind).repartition("place").mapInArrow(added, kind).collect()
    return np.array([r.sums for r in sorted(found)]) / n


# ---------------------------------------------------------------- the operator

def _usable(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda v: v.isNull()))


def same_length(vectors: DataFrame) -> DataFrame:
    """Vectors without nulls that have the most common length (the longest of equally common ones)."""
    rows = _usable(vectors)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return rows.filter(F.size("vector") == (lengths.length if lengths else 0))


def fit(vectors: DataFrame, components: int = 8) -> Whitening:
    """Mean and leading principal components of ``vector`` (``array<bigint>``, all of one length) over all rows."""
    rows = vectors.select("vector")
    n, sums = _sums(rows)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _covariance(rows, lambda x: offsets(x, n, sums) / n, n)
    variances, found = leading_eigenvectors(covariance, components)
    total = float(np.trace(covariance))
    real = variances > LEAST_SHARE * total
    return Whitening(n, sums, found[real], variances[real], total)


def offsets(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exact: 64-bit integers where they suffice, else Python's."""
    largest = max(int(x.max(initial=0)), -int(x.min(initial=0)))
    if n * largest + max(map(abs, sums)) < 2**62:
        return n * x - np.array(sums, dtype=np.int64)
    return (n * x.astype(object) - np.array(sums, dtype=object)).astype(np.float64)


def _projected(x: np.ndarray, model: Whitening) -> np.ndarray:
    return (offsets(x, model.n, model.sums) / model.n) @ model.components.T / np.sqrt(model.variances)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute difference."""
    if not len(model.variances):
        return 0.0
    found = _covariance(vectors.select("vector"), lambda x: _projected(x, model), model.n)
    return float(np.abs(found - np.eye(len(found))).max())


def squared_offsets(x: np.ndarray, model: Whitening) -> list[int | None]:
    """For each vector the sum of ``(n * x - sums) ** 2``, exact; None where it has more than 64 bits."""
    found = offsets(x, model.n, model.sums)
    if found.dtype == np.int64 and x.shape[1] * int(np.abs(found).max(initial=0)) ** 2 < 2**63:
        return (found * found).sum(axis=1).tolist()
    exact = ((model.n * x.astype(object) - np.array(model.sums, dtype=object)) ** 2).sum(axis=1)
    return [int(e) if e < 2**63 else None for e in exact]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``component`` (from 1), ``deviation`` and ``whitened`` for every row and component.

    ``vectors`` has ``id`` and ``vector``.  ``deviation`` is the squared
    distance from the mean, times the square of the number of vectors, which
    makes it an integer; null beyond 64 bits.  There are fewer components than
    asked for where the vectors spread in fewer directions, and no rows where
    they don't spread at all.
    """
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = _matrix(batch)
            ids = batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array([d for d in squared_offsets(x, model) for _ in range(k)], pa.int64()), pa.array(_projected(x, model).ravel())],
                names=["id", "component", "deviation", "whitened"])

    return vectors.select("id", "vector").mapInArrow(run, f"id {dict(vectors.dtypes)['id']}, component int, deviation bigint, whitened double")
