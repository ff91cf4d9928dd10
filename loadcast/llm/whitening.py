"""Whitening of vectors: uncorrelated components of variance one, along the eigenvectors of their covariance.

The covariance is summed on Spark, one small matrix per task. Its eigenvectors are found in single
precision and then refined by matrix products in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrow import record_batch
from loadcast.session import stage_table

STEPS = 64
OFFSET = 1_000_000
SLICE = 4096
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _within_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, width: float) -> np.ndarray:
    """Vectors whose values lie within ``width`` of the next, turned inside their common space to diagonalise the matrix there."""
    out = vectors.copy()
    edges = np.flatnonzero(np.abs(np.diff(values)) > width) + 1
    for group in np.split(np.arange(len(values)), edges):
        if len(group) > 1:
            basis = np.linalg.qr(vectors[:, group])[0]
            centre = values[group].mean()
            inside = basis.T @ (matrix @ basis - centre * basis)
            out[:, group] = basis @ np.linalg.eigh((inside + inside.T) / 2)[1][:, ::-1]
    return out


def refined_eigenvectors(matrix: np.ndarray, most_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors of a symmetric matrix.

    Single-precision eigenvectors are corrected by the Ogita-Aishima iteration, which needs only matrix products
    in double precision and doubles the right digits at each step. It divides by the gaps between
    eigenvalues, so vectors of nearly equal ones are first separated by solving the small problem of their own space.
    """
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    matrix, eye = matrix / scale, np.eye(len(matrix))
    vectors = np.linalg.eigh(matrix.astype("f4"))[1][:, ::-1].astype("f8")
    size = np.linalg.norm(matrix, 2)
    for _ in range(most_steps):
        apart = eye - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(apart))
        width = 2 * (np.linalg.norm(turned - np.diag(values), 2) + size * np.linalg.norm(apart, 2))
        gaps = values[None, :] - values[:, None]
        far = np.abs(gaps) > width
        change = np.where(far, (turned + values[None, :] * apart) / np.where(far, gaps, 1), apart / 2)
        vectors = vectors + vectors @ change
        vectors = _within_clusters(matrix, vectors, values, width)
        if np.abs(change).max(initial=0) < 1e-14 * len(matrix):
            break
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    sign = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values[order] * scale, vectors * sign


def usable_vector(vector: Column) -> Column:
    """A vector with components, all of them finite and small enough to count in steps."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < 1e15)), F.lit(False))


class Whitening(NamedTuple):
    """A fit: the count and sums of the different vectors, and the leading components.

    ``apart`` is the largest entry by which the covariance of the whitened vectors differs from the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    apart: float | None = None

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums // self.n) - (self.sums % self.n) / self.n

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Sums of squares of ``n * x - sums`` in whole numbers, null beyond 64 bits."""
        apart = self.n * (steps - self.sums // self.n) - self.sums % self.n
        fits = (apart.astype("f8") ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        return [exact if fit else None for exact, fit in zip((apart ** 2).sum(axis=1).tolist(), fits.tolist())]

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        """The components of each vector; NaN for a component in which the fitted vectors do not vary."""
        varied = self.values > 1e-12 * self.trace
        return self.centred(steps) @ self.vectors / np.sqrt(np.where(varied, self.values, np.nan))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """First columns and the vectors of last columns, some thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            yield part.column(0), part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over slices of the vectors in ``steps``, one array for each task, then for each of a few tasks."""
    schema, groups = pa.schema([("sums", pa.binary())]), 8

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = next(parts, None)
        for found in parts:
            total = total + found
        if total is not None:
            yield record_batch(schema, [[np.ascontiguousarray(total, kind).tobytes()]])

    def over_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(part(steps) for _, steps in _slices(batches))

    def over_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(s.as_buffer(), kind) for batch in batches for s in batch.column(0))

    sums = rows.select("steps").mapInArrow(over_vectors, "sums binary").repartition(groups).mapInArrow(over_sums, "sums binary")
    return sum(np.frombuffer(row.sums, kind) for row in sums.collect())


def fit_whitening(different: DataFrame, components: int) -> Whitening:
    """Fit on the distinct vectors of whole ``steps``, all of one length, in three passes: sums, covariance, error left."""
    n, *sums = _total(different, lambda x: np.array([len(x), *x.sum(axis=0)]), "i8").tolist()
    start = Whitening(n, np.array(sums), np.zeros(0), np.zeros((0, 0)), 0.0)

    def squares(x: np.ndarray) -> np.ndarray:
        return x.T @ x

    covariance = _total(different, lambda x: squares(start.centred(x)), "f8").reshape(len(sums), -1) / n
    values, vectors = refined_eigenvectors(covariance)
    fit = start._replace(values=values[:components].clip(0), vectors=vectors[:, :components], trace=float(np.trace(covariance)))
    left = _total(different, lambda x: squares(fit.whitened(x)), "f8").reshape(len(fit.values), -1) / n - np.eye(len(fit.values))
    return fit._replace(apart=None if np.isnan(left).all() else float(np.nanmax(np.abs(left))))


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each usable row's first ``components`` whitened components, one row each, numbered from 1.

    Entries are counted in steps of 1/64. Each different vector counts once in the fit, so copies do not bend the
    axes. ``deviation`` is the sum of squares of ``n * x - sums``, exact in whole numbers (null beyond 64 bits); ``explained`` is the
    component's share of all variance, ``identity_error`` how far the whitened vectors of the fit are from uncorrelated.
    Rows whose vector is null, empty or holds null or non-finite entries take no part; of vectors of several
    lengths, only those of the length with most different vectors do. Where the fitted vectors do not vary, ``whitened`` is
    null. Null and repeated ids keep a row each; other columns are ignored.
    """
    steps = F.transform(vector_col, lambda x: F.floor(x.cast("double") * STEPS) + OFFSET)
    rows = vectors.filter(usable_vector(F.col(vector_col))).select(F.col(id_col).cast("long").alias("vec_id"), steps.alias("steps"))
    different = stage_table(rows.select("steps").distinct(), "different-vectors")
    length = different.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    same = F.size("steps") == length["length"]
    shared = vectors.sparkSession.sparkContext.broadcast(fit_whitening(different.filter(same), components))
    schema = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                        ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        count = len(fit.values)
        explained = fit.values / fit.trace if fit.trace else np.full(count, np.nan)
        for ids, x in _slices(batches):
            each = np.repeat(np.arange(len(x)), count)
            yield record_batch(schema, [
                ids.take(pa.array(each)), np.tile(np.arange(1, count + 1, dtype="i4"), len(x)), np.full(len(each), fit.n),
                pa.array(fit.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array(fit.whitened(x).ravel(), from_pandas=True), pa.array(np.tile(explained, len(x)), from_pandas=True),
                pa.array([fit.apart] * len(each), pa.float64())])

    return rows.filter(same).mapInArrow(run, WHITENED)
