"""Whitening of embeddings: directions of equal variance, learned in passes that hold one matrix.

1. Every partition keeps the eigenvectors of its own scatter matrix and updates them row by
   row: a centred row changes the matrix by rank one, and the new eigenvalues are the roots of
   a secular equation between the old ones.
2. The spectra of two partitions are combined by the same update, one eigenvector at a time,
   along a tree of tasks.
3. A last pass measures the covariance within the directions found (Rayleigh-Ritz), centred on
   the exact mean, which removes the rounding of all updates before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

_EPSILON = np.finfo(float).eps
#: Variance below this share of the greatest is rounding, not a direction.
_LEAST_SHARE = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Row i: ``poles - root_i``, for the roots of ``1 + sum(weights / (poles - root)) = 0``.

    Each root lies above its own pole and below the next; it is measured from the nearer of
    the two, so that the differences keep their accuracy however close it comes.  Steps solve
    for those two poles exactly and fall back to halving the bracket.
    """
    k, total = len(poles), weights.sum()
    above = np.append(poles[1:], poles[-1] + total)
    middle = (poles + above) / 2
    right = np.append(1 + (weights / (poles - middle[:-1, None])).sum(1) < 0, False)
    origin = np.where(right, above, poles)
    shifted = poles - origin[:, None]
    low, high = np.where(right, middle - above, 0), np.where(right, 0, middle - poles)
    high[-1] = total
    own, below = np.arange(k), np.tri(k, dtype=bool)
    first, second = poles - origin, above - origin
    at = (low + high) / 2
    for _ in range(60):
        gaps = shifted - at[:, None]
        terms = weights / gaps
        value = 1 + terms.sum(1)
        if (np.abs(value) <= _EPSILON * k * (1 + np.abs(terms).sum(1))).all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        terms /= gaps
        left = np.where(below, terms, 0).sum(1)
        slope = terms.sum(1)
        to_first, to_second = first - at, second - at
        c = value - to_first * left - to_second * (slope - left)
        a = (to_first + to_second) * value - to_first * to_second * slope
        b = to_first * to_second * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            new = at + step
        at = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
    gaps = shifted - at[:, None]
    gaps[own, own] = np.where(gaps[own, own] == 0, -np.finfo(float).tiny, gaps[own, own])
    return gaps


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``vector @ vector.T``.

    Directions that the vector does not touch are left as they are, and equal eigenvalues are
    turned so that it touches only one of them (deflation).
    """
    weight = vector @ basis
    size = max(values[-1], weight @ weight)
    if not size:
        return values, basis
    values, basis = values.copy(), basis.copy()
    close = np.diff(values) <= 16 * _EPSILON * size
    if close.any():
        for group in np.split(np.arange(len(values)), np.flatnonzero(~close) + 1):
            length = np.linalg.norm(weight[group])
            if len(group) > 1 and length:
                mirror = weight[group].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                basis[:, group] -= np.outer(basis[:, group] @ mirror, mirror * (2 / (mirror @ mirror)))
                weight[group] = 0
                weight[group[-1]] = -np.copysign(length, mirror[-1])
    touched = np.flatnonzero(weight ** 2 > (16 * _EPSILON) ** 2 * size)
    if not len(touched):
        return values, basis
    poles = values[touched]
    gaps = secular_roots(poles, weight[touched] ** 2)
    # The weights whose exact roots these are; with them the new eigenvectors are orthogonal.
    apart = np.abs(poles - poles[:, None])
    np.fill_diagonal(apart, 1)
    exact = np.exp((np.log(np.abs(gaps)).sum(0) - np.log(apart).sum(0)) / 2) * np.sign(weight[touched])
    turn = exact / gaps
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    basis[:, touched] = basis[:, touched] @ turn.T
    values[touched] = poles - np.diag(gaps)
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Count, sum and mean of some vectors, and the eigenvectors of their scatter around the mean."""

    count: int
    total: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Spectrum:
        dims = rows.shape[1]
        found = cls(0, np.zeros(dims), np.zeros(dims), np.zeros(dims), np.eye(dims))
        found.add(rows)
        return found

    def add(self, rows: np.ndarray) -> None:
        for row in rows:
            offset = row - self.mean
            self.values, self.basis = rank_one_update(self.values, self.basis, offset * np.sqrt(self.count / (self.count + 1)))
            self.count += 1
            self.mean = self.mean + offset / self.count
        self.total = self.total + rows.sum(0)

    def merge(self, other: Spectrum) -> Spectrum:
        count = self.count + other.count
        offset = other.mean - self.mean
        values, basis = rank_one_update(self.values, self.basis, offset * np.sqrt(self.count / count * other.count))
        for value, vector in zip(other.values, other.basis.T):
            if value > 0:
                values, basis = rank_one_update(values, basis, vector * np.sqrt(value))
        return Spectrum(count, self.total + other.total, self.mean + offset * (other.count / count), values, basis)


@dataclass
class Whitening:
    """``components`` are unit rows by falling ``variances``; ``spread`` is the variance in all directions."""

    count: int
    total: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    spread: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[Spectrum]:
    found = None
    for batch in batches:
        if batch.num_rows:
            rows = _matrix(batch.column(0))
            if found is None:
                found = Spectrum.of(rows)
            else:
                found.add(rows)
    if found is not None:
        yield found


def _packed(summarise):
    """A function for ``mapInArrow`` that returns each summary of a partition as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for summary in summarise(batches):
            yield pa.record_batch({"summary": pa.array([cloudpickle.dumps(summary)], pa.binary())})
    return run


def _combined(vectors: DataFrame, summarise, merge):
    """One summary per partition, merged along a tree of tasks; None without rows."""
    parts = vectors.select("vector").mapInArrow(_packed(summarise), "summary binary").rdd.map(lambda row: cloudpickle.loads(row.summary))

    def either(a, b):
        return b if a is None else a if b is None else merge(a, b)
    return parts.treeAggregate(None, either, either, depth=3)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` whose ``vector`` can be whitened, as ``array<double>``.

    Null and empty vectors and those that hold null, NaN or infinity are left out, and so are
    vectors of another length than most (of equally frequent lengths the greatest counts).
    """
    found = rows.withColumn("vector", F.col("vector").cast("array<double>")).where(
        "size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    lengths = found.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return found.where(F.size("vector") == (lengths.dims if lengths else 0))


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The directions of most variance of ``vector``, an ``array<double>`` of one length.

    Directions without variance are left out, so constant or very few vectors give fewer than
    ``components``; no rows give None.  See :func:`usable_vectors` for what to leave out before.
    """
    rough = _combined(vectors, _spectra, Spectrum.merge)
    if rough is None:
        return None
    mean, basis = rough.total / rough.count, np.linalg.qr(rough.basis)[0]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        found = np.zeros(basis.shape)
        for batch in batches:
            inner = (_matrix(batch.column(0)) - mean) @ basis if batch.num_rows else np.zeros((0, len(mean)))
            found += inner.T @ inner
        yield found
    variances, turn = np.linalg.eigh(_combined(vectors, scatter, np.add) / rough.count)
    keep = [i for i in np.argsort(-variances)[:components] if variances[i] > _LEAST_SHARE * max(variances.max(), 0)]
    found = (basis @ turn[:, keep]).T
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(1)])[:, None] if len(found) else 1
    return Whitening(rough.count, rough.total, variances[keep], found, float(variances.sum()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, one number of variance 1 per component, in place of any such column."""
    rows = vectors.drop("whitened")
    mean, scaled = model.total / model.count, (model.components / np.sqrt(model.variances)[:, None]).T
    at = rows.columns.index("vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = (_matrix(batch.column(at)) - mean) @ scaled if batch.num_rows else np.zeros((0, scaled.shape[1]))
            ends = np.arange(len(out) + 1, dtype=np.int32) * scaled.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened], [*batch.schema.names, "whitened"])
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(value - (i == j)) for (i, j), value in zip(pairs, found)), default=0.0)
