"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

The covariance is factored by Cholesky's method with pivoting, which also tells its rank. One-sided Jacobi rotations
then make the columns of the triangular factor orthogonal: their squared lengths are the eigenvalues and their
directions the components. Only sums the size of the covariance reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.totals import summed
from mailsieve.session import fresh_dir

SWEEPS = 60
OUT = "vec_id {}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


@dataclass
class Whitening:
    """Centre and scaled components of a fit list of ``n`` vectors whose sum is ``sums``."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray  # one column per component, divided by the root of its eigenvalue
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean. The mean's whole part goes first, so that no digits are lost."""
        whole = self.sums // self.n
        return (vectors - whole) - (self.sums - whole * self.n) / self.n

    def deviation(self, vectors: np.ndarray) -> pa.Array:
        """The exact sum of (n x - S)^2 over the dimensions; null where it exceeds a long."""
        whole = self.sums // self.n
        apart = vectors - whole
        if self._wide(vectors):
            apart = apart.astype(object)  # numbers of any size
        exact = ((apart * self.n - (self.sums - whole * self.n)) ** 2).sum(axis=1)
        return pa.array([v if v < 1 << 63 else None for v in exact.tolist()], pa.int64())

    def _wide(self, vectors: np.ndarray) -> bool:
        most = float(np.abs(self.centred(vectors)).max(initial=0)) + 1
        return (most * self.n) ** 2 * vectors.shape[1] > 2.0**62


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns L with L L' = ``matrix``, as many as its rank; the largest remaining variance is the next pivot."""
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * matrix.diagonal().max(initial=0)
    while len(columns) < len(matrix) and rest.diagonal().max() > least:
        pivot = int(rest.diagonal().argmax())
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
    return np.array(columns).reshape(-1, len(matrix)).T


def rotated(factor: np.ndarray) -> np.ndarray:
    """The factor times rotations that make its columns orthogonal, longest first.

    In a round every column meets one other; after each sweep all pairs have met.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(columns.shape[1])
    for _ in range(SWEEPS):
        largest = 0.0
        for _ in range(len(order) - 1):
            i, j = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[:, i], columns[:, j]
            p, q, shared = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(shared) > np.finfo(float).tiny
            largest = max(largest, (np.abs(shared[turn]) / np.sqrt(p[turn] * q[turn])).max(initial=0))
            half = (q - p) / (2 * np.where(turn, shared, 1))
            tangent = np.where(turn, np.copysign(1, half) / (np.abs(half) + np.hypot(half, 1)), 0)
            cosine = 1 / np.hypot(tangent, 1)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if largest <= 4 * np.finfo(float).eps:
            break
    lengths = np.linalg.norm(columns, axis=0)
    return columns[:, np.argsort(-lengths, kind="stable")][:, : factor.shape[1]]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for b in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
        vectors = b.column(b.num_columns - 1)
        yield vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """Fit on ``distinct``, whose only column holds whole-number vectors of one length, each once."""
    def add(per_batch):
        return lambda batches: reduce(lambda total, m: per_batch(m) if total is None else total + per_batch(m), _matrices(batches), None)

    n, *sums = summed(distinct, add(lambda m: np.append(len(m), m.sum(axis=0))), "int64").tolist()
    model = Whitening(n, np.array(sums), np.empty((len(sums), 0)), np.empty(0))
    def scatter(m: np.ndarray) -> np.ndarray: return (m.T @ m).ravel()
    covariance = summed(distinct, add(lambda m: scatter(model.centred(m))), "float64").reshape(len(sums), -1) / n
    columns = rotated(pivoted_cholesky(covariance))[:, :components]
    values = (columns * columns).sum(axis=0)
    fitted = Whitening(n, model.sums, columns / values, values / max(covariance.trace(), np.finfo(float).tiny))
    if len(values):
        white = summed(distinct, add(lambda m: scatter(fitted.centred(m) @ fitted.scaled)), "float64").reshape(len(values), -1) / n
        fitted.identity_error = float(np.abs(white - np.eye(len(values))).max())
    return fitted


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten every row's ``vector``, an array of whole numbers, by its first ``components`` components.

    Returns per row vec_id, n (distinct vectors of the fit), deviation (the exact squared distance from the mean times
    n^2, null beyond a long), whitened and explained (one entry per component: the coordinate and the share of the
    variance), and identity_error (how far the whitened fit list's covariance is from the identity).

    The fit counts each distinct vector once, so copies don't pull the components. Rows with a null vector have no
    result. Vectors of different lengths are whitened apart, each length by its own fit. Directions without
    variance are no components: a table of equal vectors gets empty arrays. The sign of a component is arbitrary,
    but the same in all rows.
    """
    schema = OUT.format(vectors.schema["vec_id"].dataType.simpleString())
    vectors = vectors.select("vec_id", "vector").where(F.size("vector") > 0)
    path = fresh_dir(vectors.sparkSession, "fit-list")
    vectors.select("vector").distinct().write.parquet(path)  # neighbouring whole numbers take few bits there
    distinct = vectors.sparkSession.read.parquet(path)
    lengths = sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect())
    out = [_whitened(vectors.where(F.size("vector") == n), fit_whitening(distinct.where(F.size("vector") == n), components), schema)
           for n in lengths]
    return reduce(DataFrame.unionByName, out) if out else vectors.sparkSession.createDataFrame([], schema)


def _whitened(vectors: DataFrame, model: Whitening, schema: str) -> DataFrame:
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
            rows = next(_matrices(iter([b])))
            white = model.centred(rows) @ model.scaled
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays([
                b.column(0), pa.array(np.full(len(rows), model.n)), model.deviation(rows),
                pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
                pa.ListArray.from_arrays(ends, pa.array(np.tile(model.explained, len(rows)))),
                pa.array(np.full(len(rows), model.identity_error))],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(projected, schema)
