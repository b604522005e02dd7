"""Whitening of integer vectors by an incremental, distributed eigendecomposition of their covariance."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.llm.common import stored

#: Partial results that one task combines.
FAN_IN = 32
#: Rows that are brought to triangular form together before they update a spectrum.
BATCH_ROWS = 16_384
#: Eigenvalues, as a share of the largest, that count as zero.
RANK_SHARE = 1e-12
EPS = np.finfo(float).eps


# ---- spectra and their rank-one updates --------------------------------------------------------


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """``gap[i, j] = root j - pole i`` for the roots of ``1 + sum(squares / (poles - x)) = 0``.

    ``poles`` rise strictly and ``squares`` are positive, so each root lies just
    above one pole.  It is sought by bisection as its distance from the closer
    of the two poles around it, which keeps that distance exact to the last digits.
    """
    width = np.append(np.diff(poles), squares.sum())
    apart = poles[:, None] - poles
    beyond = 1 + (squares[:, None] / (apart - width / 2)).sum(axis=0) < 0
    beyond[-1] = False
    base = np.where(beyond, np.append(poles[1:], poles[-1]), poles)
    shifted = poles[:, None] - base
    low, high = np.where(beyond, -width / 2, 0.0), np.where(beyond, 0.0, width / 2)
    high[-1] = width[-1]
    for _ in range(60):
        at = (low + high) / 2
        below = 1 + (squares[:, None] / (shifted - at)).sum(axis=0) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    return (low + high) / 2 - shifted


def rank_one_update(values: np.ndarray, vectors: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and vectors of ``vectors @ diag(values) @ vectors.T + outer(step, step)``.

    Deflation first: among equal eigenvalues one reflection gathers the step in
    a single vector, and vectors that the step does not touch stay as they are.
    The other eigenvalues are the roots of the secular equation.  Their vectors
    come from weights that fit the found roots exactly, so they stay orthogonal.
    """
    z = vectors.T @ step
    scale = max(float(np.abs(values).max(initial=0)), float(z @ z))
    if scale == 0:
        return values, vectors
    near = np.diff(values) <= 8 * EPS * scale
    vectors = vectors.copy()
    start = 0
    for end in [*(np.flatnonzero(~near) + 1).tolist(), len(values)]:
        if end - start > 1:
            own = z[start:end]
            length = np.copysign(np.linalg.norm(own), own[-1])
            if length:
                mirror = own.copy()
                mirror[-1] += length
                mirror /= np.linalg.norm(mirror)
                z[start:end] = 0
                z[end - 1] = -length
                vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
        start = end
    moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > EPS * scale)
    if not len(moved):
        return values, vectors
    poles, squares = values[moved], z[moved] ** 2
    gap = secular_roots(poles, squares)
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1.0)
    # Ratios near one, multiplied: root j against pole j, for each weight i.
    ratios = gap / -apart
    ratios[np.diag_indices(len(moved))] = np.diag(gap)
    weights = np.sqrt(np.abs(ratios.prod(axis=1))) * np.sign(z[moved])
    turn = weights[:, None] / gap
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[moved] = poles + np.diag(gap)
    vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """Row count, mean, and the eigenvalues and vectors of the rows' scatter around their mean."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def plus(self, n: int, mean: np.ndarray, steps: np.ndarray) -> Spectrum:
        """With ``n`` more rows, whose scatter around their ``mean`` is that of the rows ``steps``."""
        both = self.n + n
        if not n:
            return self
        move = (mean - self.mean) * np.sqrt(self.n * n / both)
        values, vectors = reduce(lambda s, step: rank_one_update(*s, step), [*steps, move], (self.values, self.vectors))
        return Spectrum(both, self.mean + (mean - self.mean) * (n / both), values, vectors)

    def merge(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of rows, by one update for each vector of the other."""
        return self.plus(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def rows_spectrum(batches: Iterator[np.ndarray], size: int) -> Spectrum:
    """The spectrum of many rows.  Each batch, centred, first becomes a triangle of at most ``size`` rows with the same scatter."""
    whole = Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))
    for rows in batches:
        mean = rows.mean(axis=0)
        whole = whole.plus(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))
    return whole


# ---- distributed steps -------------------------------------------------------------------------


def combined(rows: DataFrame, part: Callable[[Iterator[np.ndarray]], object], merge: Callable[[object, object], object]) -> object:
    """``part`` of each partition's vectors, merged in tasks of ``FAN_IN`` partial results until few are left for the driver.

    ``rows`` has one array column ``x``.  Returns ``None`` without rows.
    """
    schema = "part long, state binary"
    row = lambda number, state: pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([pickle.dumps(state)])], ["part", "state"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (a for b in batches for a in matrices(b.column("x")))
        head = next(arrays, None)
        if head is not None:
            yield row(TaskContext.get().partitionId(), part(_chain(head, arrays)))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        states = map(pickle.loads, table.column("state").to_pylist())
        return pa.Table.from_batches([row(table.column("part")[0].as_py() // FAN_IN, reduce(merge, states))])

    partial = stored(rows.mapInArrow(first, schema), "partial")
    while partial.count() > FAN_IN:
        partial = stored(partial.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(join, schema), "partial")
    states = [pickle.loads(r["state"]) for r in partial.orderBy("part").collect()]
    return reduce(merge, states) if states else None


def _chain(head: np.ndarray, tail: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    yield head
    yield from tail


def matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """Matrices of up to ``BATCH_ROWS`` rows of an Arrow column of equally long integer lists."""
    for at in range(0, len(column), BATCH_ROWS):
        own = column.slice(at, BATCH_ROWS)
        yield own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: count and sums of the distinct vectors, falling eigenvalues, their vectors, and how well they do."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n x - sums``, exactly, as long as it fits 64 bits."""
        return (x - self.sums // self.n) * self.n - self.sums % self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of integer rows."""
        return self.centred(x) / self.n @ self.vectors / np.sqrt(self.values)


def fitted(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of the distinct vectors in ``vectors (x array<long>)``, all of one length; ``None`` without any.

    1. Each partition follows the spectrum of its rows by rank-one updates.
    2. The partitions' spectra are merged by further updates, in a tree.
    3. One more pass computes the covariance in the basis found (Rayleigh-Ritz),
       with sums that are exact; its small remaining eigenproblem refines the
       basis to double precision.
    4. A last pass measures how far the whitened covariance is from the identity.

    Components whose eigenvalue is zero have no whitened values and are left out.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    size = distinct.select(F.size("x")).first()
    if size is None:
        return None
    add = lambda a, b: [p + q for p, q in zip(a, b, strict=True)]
    total = lambda make: combined(distinct, lambda rows: reduce(add, map(make, rows)), add)
    n, sums = total(lambda x: [len(x), x.sum(axis=0)])
    near = sums // n
    spectrum = combined(distinct, lambda rows: rows_spectrum(((x - near).astype(float) for x in rows), size[0]), Spectrum.merge)
    basis = spectrum.vectors[:, ::-1]

    start = Whitening(n, sums, np.ones(size[0]), basis, np.ones(size[0]), 0.0)
    (inner,) = total(lambda x: [(y := start.apply(x)).T @ y])
    values, turn = np.linalg.eigh(inner / n)
    values, found = values[::-1], basis @ turn[:, ::-1]
    kept = np.flatnonzero(values > RANK_SHARE * max(values[0], 0))[:components]
    explained = values[kept] / values.sum() if len(kept) else values[kept]
    fit = Whitening(n, sums, values[kept], found[:, kept], explained, 0.0)
    (white,) = total(lambda x: [(y := fit.apply(x)).T @ y])
    error = float(np.abs(white / n - np.eye(len(kept))).max(initial=0))
    return Whitening(n, sums, values[kept], found[:, kept], explained, error)


def deviations(fit: Whitening, x: np.ndarray) -> list[int | None]:
    """``sum((n x - sums)**2)`` of each row, exactly; ``None`` where it exceeds 64 bits."""
    own = fit.centred(x)
    if int(np.abs(own).max(initial=0)) ** 2 * x.shape[1] < 1 << 63:
        return (own**2).sum(axis=1).tolist()
    return [d if d < 1 << 63 else None for d in (own.astype(object) ** 2).sum(axis=1)]


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for every row and leading component.

    ``vectors`` has ``vec_id`` and ``x``, an array of longs; rows whose array is
    null, empty or holds a null take no part, nor do those of another length
    than most.  Distinct vectors count once in the fit, so copies do not weigh
    on it; repeated rows are returned as often as they occur.  ``n`` is the
    number of distinct vectors, ``explained`` the component's share of the
    variance.  No vectors, or only equal ones, give no rows.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")).where("size(x) > 0 and not exists(x, v -> v is null)")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (common["size"] if common else 0))
    fit = fitted(rows, components)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.values)
        for b in batches:
            at = 0
            for x in matrices(b.column("x")):
                m = len(x)
                columns = [
                    np.repeat(b.column("vec_id").slice(at, m).to_numpy(zero_copy_only=False), k),
                    np.tile(np.arange(1, k + 1), m),
                    np.full(m * k, fit.n),
                    [d for d in deviations(fit, x) for _ in range(k)],
                    fit.apply(x).ravel(),
                    np.tile(fit.explained, m),
                    np.full(m * k, fit.identity_error),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t, from_pandas=True) for c, t in zip(columns, types, strict=True)], names)
                at += m

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not len(fit.values):
        return vectors.sparkSession.createDataFrame([], schema)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, schema)
