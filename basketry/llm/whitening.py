"""Whitening of embeddings: uncorrelated components of unit variance, found by contour integration.

Spark passes over the vectors add up exact sums and centred products. What is left is the
covariance matrix, whose size depends on the vectors' length alone (64 entries: 32 KB; up to
a few thousand entries fit a driver), and its eigenvectors are found there with the FEAST
method. The wanted eigenvalues are cut into intervals at wide gaps. For each interval, the
integral of ``(z - V)^-1`` along a circle around it projects random vectors onto the
interval's eigenvectors; the integral is a short weighted sum of complex linear systems.
A Rayleigh-Ritz step extracts the eigenvectors from the projected space, and both are
repeated until nothing changes. How many eigenvalues an interval holds is known beforehand
from inertia counts, so a missed one is noticed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64  # vector entries are rounded down to this part of one
ORIGIN = 1_000_000  # and moved by this many steps, which keeps them positive
PER_INTERVAL = 8
NODES = 12  # of the quadrature, on the upper half circle
MOST_ROUNDS = 50  # of projection; a handful is usual


# ---------------------------------------------------------------- eigenvectors


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of the tridiagonal matrix that reflections turn a symmetric one into."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_below(shifts: np.ndarray, diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each shift: by Sylvester's law, the negative pivots of the shifted matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    pivot, found = np.full(len(shifts), np.inf), np.zeros(len(shifts), int)
    for entry, off in zip(diagonal, [0.0, *beside]):
        pivot = entry - shifts - off * off / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def located(diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """All eigenvalues, largest first, to about nine digits: bisection by inertia counts."""
    reach = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    low, high = np.full(len(diagonal), -reach), np.full(len(diagonal), reach)
    order = np.arange(len(diagonal))[::-1]
    for _ in range(34):
        middle = (low + high) / 2
        above = eigenvalues_below(middle, diagonal, beside) <= order
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def interval_eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, largest first, and their unit eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (angles + 1))
    space = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    scale, error = np.abs(matrix).sum(axis=1).max(), np.inf
    for _ in range(MOST_ROUNDS):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, space)
            projected += 0.5 * weight * radius * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mixed
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        # Values from outside can stray into the interval at first; those of true eigenvectors stay.
        errors = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0)
        last, error = error, errors.max(initial=0) if len(inside) == count else np.inf
        if error <= 4 * size * np.finfo(float).eps * scale and error >= last / 2:
            return values[inside], space[:, inside]
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues that are above zero, largest first, and their eigenvectors as columns.

    An eigenvalue within rounding errors of zero counts as zero. The largest entry of each
    eigenvector is positive.
    """
    places = located(*tridiagonal(matrix))
    wanted = min(wanted, int((places > 1e-8 * places[0]).sum())) if places[0] > 0 else 0
    edges = np.append(places, min(places[-1], 0))
    pairs, start = [], 0
    top = 2 * places[0] if wanted else 0
    while start < wanted:
        # Cut at the widest of the next gaps, never between values that belong together.
        ends = np.arange(start + 1, min(start + PER_INTERVAL, len(places)) + 1)
        gaps = edges[ends - 1] - edges[ends]
        while gaps.max() <= 1e-6 * places[0] and ends[-1] < len(places):
            ends = np.append(ends, ends[-1] + 1)
            gaps = edges[ends - 1] - edges[ends]
        end = int(ends[gaps.argmax()])
        bottom = (edges[end - 1] + edges[end]) / 2
        pairs.append(interval_eigenpairs(matrix, bottom, top, end - start))
        start, top = end, bottom
    values = np.concatenate([p[0] for p in pairs] or [np.zeros(0)])[:wanted]
    vectors = np.hstack([p[1] for p in pairs] or [np.zeros((len(matrix), 0))])[:, :wanted]
    vectors = np.linalg.qr(vectors)[0]  # those of small eigenvalues may lean on large ones by rounding errors
    largest = np.abs(vectors).argmax(axis=0) if wanted else []
    return values, vectors * np.sign(vectors[largest, np.arange(wanted)])


# ---------------------------------------------------------------- passes over the vectors


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` is there and holds finite numbers only."""
    steps = lambda entry: F.abs(entry.cast("double") * STEPS)
    finite = lambda entry: entry.isNotNull() & ~F.isnan(entry) & (steps(entry) < F.lit(float("inf")))
    return rows.where(F.col(vector).isNotNull() & F.forall(vector, finite) & (F.size(vector) > 0))


def steps_of(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole steps, a row for each."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(entries * STEPS).reshape(len(vectors), -1)


def sums(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int, products: bool) -> tuple:
    """Column sums of ``values`` over all vectors and, if asked for, the sums of all products of two columns.

    Every task adds up its own rows first, so what is shuffled depends on the size of a vector only.
    Whole numbers are added exactly up to 2 ** 53, in whatever order the rows come.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1 if products else 1, size))
        for batch in batches:
            matrix = values(steps_of(batch.column(0)))
            total[0] += matrix.sum(axis=0)
            if products:
                total[1:] += matrix.T @ matrix
        row, column = np.divmod(np.arange(total.size), size)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["row", "column", "total"])

    parts = vectors.mapInArrow(of_task, "row bigint, column bigint, total double")
    whole = np.zeros((size + 1, size))
    for at in parts.groupBy("row", "column").agg(F.sum("total").alias("total")).collect():  # size * (size + 1) rows
        whole[at["row"], at["column"]] = at["total"]
    return whole[0], whole[1:]


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into whitened components: ``(steps - centre - offset) @ directions``.

    ``centre`` is the mean in whole steps, ``offset`` the rest of it, ``remainder`` the rest
    times the number ``n`` of fitted vectors, a whole number. ``explained`` is each component's
    share of the total variance.
    """

    n: int
    centre: np.ndarray
    remainder: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.centre - self.remainder / self.n) @ self.directions

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Squared distance from the mean in steps, times ``n`` squared; null where a long can't hold it."""
        rough = ((self.n * (steps - self.centre) - self.remainder) ** 2).sum(axis=1)
        fits = rough < 2.0**63 * 0.999
        whole = np.where(fits[:, None], steps - self.centre, 0).astype(np.int64)
        exact = ((self.n * whole - self.remainder.astype(np.int64)) ** 2).sum(axis=1)
        return pa.array(exact, mask=~fits)


def fit(vectors: DataFrame, n: int, size: int, components: int) -> Whitening:
    """The whitening of all ``vectors``, a frame of one column with ``n`` usable vectors of one ``size``."""
    total, _ = sums(vectors, lambda steps: steps, size, products=False)
    centre = np.round(total / n)
    remainder = total - n * centre
    _, products = sums(vectors, lambda steps: steps - centre, size, products=True)
    covariance = products / n - np.outer(remainder / n, remainder / n)
    values, directions = leading_eigenpairs(covariance, components)
    return Whitening(n, centre, remainder, directions / np.sqrt(values), values / np.trace(covariance))


def whitened(rows: DataFrame, key: str, vector: str, components: int) -> DataFrame:
    """Up to ``components`` whitened components of each row's ``vector``, one row for each, numbered from 1.

    Rows without a usable vector are left out, and so are vectors of another length than most
    (of two equally frequent lengths, the longer counts). Repeated rows count and return each
    time. There are as many components as directions in which the vectors differ: none for a
    single vector, for equal vectors or for an empty table. ``identity_error`` measures the
    result: the largest entry of the whitened columns' covariance minus the identity.
    """
    found = usable(rows, vector).select(key, vector)
    lengths = found.groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    key_type = rows.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {key_type}, component int, n bigint, deviation bigint, whitened double, explained double, "
        "identity_error double"
    )
    if most is None:
        return rows.sparkSession.createDataFrame([], schema)
    size, n = most["length"], most["count"]
    found = found.where(F.size(vector) == size)
    model = fit(found.select(vector), n, size, components)
    kept = len(model.explained)
    error = 0.0
    if kept:
        mean, products = sums(found.select(vector), model.apply, kept, products=True)
        error = float(np.abs(products / n - np.outer(mean / n, mean / n) - np.eye(kept)).max())

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = steps_of(batch.column(1))
            each = np.repeat(np.arange(len(steps)), kept)
            number = np.tile(np.arange(kept, dtype=np.int32), len(steps))
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(number + np.int32(1)),
                pa.array(np.full(len(each), n)),
                model.deviations(steps).take(pa.array(each)),
                pa.array(model.apply(steps).ravel()),
                pa.array(model.explained[number]),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return found.mapInArrow(of_batch, schema)
