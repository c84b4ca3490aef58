"""Whitening of embedding vectors: decorrelated components of unit variance.

Two passes gather the exact mean and the scatter matrix of the centred vectors, each
merged over the tasks as a tree.  The scatter matrix, whose size depends on the number of
dimensions only, is factored by a Cholesky decomposition with diagonal pivoting.  One-sided
Jacobi rotations then make the columns of that triangular factor orthogonal: their squared
lengths are the eigenvalues of the scatter, the normalised columns its eigenvectors.

Defined results: rows whose vector is null, holds a null or non-finite entry, or has another
length than most vectors take no part and are not returned.  Directions without variance give
no component, so a table of equal vectors, of one row or of none gives no component at all.
Repeated rows count each time.  Components are numbered from the largest eigenvalue; each has
the sign that makes its largest entry positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pivots below this share of the largest one are rounding errors, not variance.
RANK_TOLERANCE = 1e-13


@dataclass
class Moments:
    """Number of vectors, their sums by dimension and their covariance (divisor n)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    """A fitted transformation; ``components`` holds one unit vector a row."""

    moments: Moments
    components: np.ndarray
    eigenvalues: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance along each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(vectors: np.ndarray, moments: Moments) -> np.ndarray:
    """Deviations from the mean, exact up to the division for whole numbers."""
    return (vectors * moments.n - moments.sums) / moments.n


def _merged(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``part(matrix)`` over all batches: once in each task, then over tasks as a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_matrix(batch.column(0)))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([str(total.dtype)])], names=["sums", "kind"])

    parts = vectors.mapInArrow(run, "sums binary, kind string").rdd.map(lambda r: np.frombuffer(r["sums"], dtype=r["kind"]))
    return parts.treeReduce(np.add) if not parts.isEmpty() else None


def moments(vectors: DataFrame) -> Moments:
    """Moments of the only column of ``vectors``, arrays of one length without gaps."""
    sums = _merged(vectors, lambda m: np.append(m.sum(axis=0), len(m)))
    if sums is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    first = Moments(int(sums[-1]), sums[:-1], np.zeros((0, 0)))

    def scatter(m: np.ndarray) -> np.ndarray:
        centred = _centred(m, first)
        return (centred.T @ centred).ravel()

    width = len(first.sums)
    return Moments(first.n, first.sums, _merged(vectors, scatter).reshape(width, width) / first.n)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Lower-trapezoidal columns L, in the matrix's own row order, with L @ L.T == matrix."""
    rest = np.diag(matrix).astype(float)
    least = RANK_TOLERANCE * rest.max(initial=0)
    columns = np.zeros((len(matrix), 0))
    while len(columns) and columns.shape[1] < len(matrix) and rest.max() > least:
        pivot = int(np.argmax(rest))
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(rest[pivot])
        column[rest == 0] = 0
        column[pivot] = np.sqrt(rest[pivot])
        columns = np.column_stack([columns, column])
        rest = np.maximum(rest - column**2, 0)
        rest[pivot] = 0
    return columns


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi).

    Each step rotates disjoint pairs at once, as in a round-robin tournament."""
    columns = factor.copy()
    width = columns.shape[1]
    order = np.arange(width + width % 2)
    for _ in range(60):
        worst = 0.0
        for _ in range(len(order) - 1):
            left, right = order[: len(order) // 2], order[::-1][: len(order) // 2]
            real = (left < width) & (right < width)
            p, q = left[real], right[real]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            cosine = np.abs(ab) / np.where(scale > 0, scale, 1)
            worst = max(worst, cosine.max(initial=0))
            turn = cosine > 1e-16
            zeta = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cos = 1 / np.hypot(1, tangent)
            columns[:, p], columns[:, q] = cos * (a - tangent * b), cos * (tangent * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-15 * max(width, 1):
            break
    return columns


def fit(vectors: DataFrame) -> Whitening:
    """Fit to the only column of ``vectors``, arrays of one length without gaps."""
    found = moments(vectors)
    rotated = orthogonal_columns(pivoted_cholesky(found.covariance))
    eigenvalues = (rotated**2).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")
    order = order[eigenvalues[order] > RANK_TOLERANCE * eigenvalues.max(initial=0)]
    components = (rotated[:, order] / np.sqrt(eigenvalues[order])).T
    if len(order):
        largest = np.abs(components).argmax(axis=1)
        components = components * np.sign(components[np.arange(len(order)), largest])[:, None]
    return Whitening(found, components, eigenvalues[order])


def complete_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has no gap and the commonest length (the larger one of a tie)."""
    whole = rows.filter(is_complete(F.col(vector)) & (F.size(vector) > 0))
    sizes = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return whole.filter(F.size(vector) == (sizes["width"] if sizes else 0))


def whiten(rows: DataFrame, model: Whitening, vector: str, output: str, components: int | None = None) -> DataFrame:
    """Add ``output``, an array of the first ``components`` whitened coordinates (default: all).

    ``rows`` are complete vectors of the model's length."""
    shared = rows.sparkSession.sparkContext.broadcast((model.moments, (model.components / np.sqrt(model.eigenvalues)[:, None])[:components]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, axes = shared.value
        for batch in batches:
            if batch.num_rows:
                values = _centred(_matrix(batch.column(vector)), found) @ axes.T
                offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(axes))
                column = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, output])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, `{output}` array<double>")


def deviation_from_identity(whitened: DataFrame) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity matrix."""
    covariance = moments(whitened).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
