"""Whitening of embeddings: vectors are projected on the leading axes of their
covariance and scaled to unit variance.

The covariance is summed over all vectors with Spark. Only this table of d x d
numbers reaches the driver, where its leading eigenvalues are isolated by
slicing the spectrum: an LDL^T factorisation of the shifted matrix counts the
eigenvalues above the shift. Rayleigh quotient iteration then closes in on
each one, and two more counts prove its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.session import ship_package

_PIVOT = (1 + 17**0.5) / 8  # bounds the growth of entries in the factorisation
_EXACT = 1 << 53  # doubles hold all whole numbers up to here


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric ``matrix`` above ``shift``: that of
    positive pivots in the LDL^T factorisation of ``matrix - shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal, off = np.abs(np.diag(rest)), np.abs(np.triu(rest, 1))
        widest = int(diagonal.argmax())
        row, column = divmod(int(off.argmax()), len(rest))
        if diagonal[widest] == off[row, column] == 0:
            break
        # A pair of pivots always holds one positive and one negative eigenvalue.
        pivots = [widest] if diagonal[widest] >= _PIVOT * off[row, column] else [row, column]
        above += int(rest[widest, widest] > 0) if len(pivots) == 1 else 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
        rest = (rest + rest.T) / 2
    return above


def leading_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance ``matrix``, falling, and
    their unit eigenvectors as rows. Eigenvalues that are zero to rounding are
    left out. Equal ones get any axes at right angles."""
    size = len(matrix)
    scale = float(np.trace(matrix)) if size else 0.0
    tiny = 4 * size * np.finfo(float).eps * scale
    if scale == 0:
        return np.zeros(0), np.zeros((0, size))
    known = {tiny: count_above(matrix, tiny), scale * 1.01: 0}  # eigenvalues above each shift tried
    count = min(count, known[tiny])
    values, axes = [], np.zeros((0, size))
    start = np.random.default_rng(0).standard_normal((count, size))
    for number in range(1, count + 1):
        while True:
            low = max(s for s, above in known.items() if above >= number)
            high = min(s for s, above in known.items() if above < number)
            middle = (low + high) / 2
            tied = high - low <= tiny
            if known[low] - known[high] > 1 and not tied:
                known[middle] = count_above(matrix, middle)
                continue
            value, vector = _rayleigh(matrix, middle, start[number - 1], axes)
            inside = low - tiny <= value <= high + tiny
            if inside and (tied or count_above(matrix, value - tiny) >= number > count_above(matrix, value + tiny)):
                break
            if tied:
                raise ArithmeticError("the covariance is too uneven for double precision")
            known[middle] = count_above(matrix, middle)
        values.append(value)
        axes = np.vstack((axes, vector * np.sign(vector[np.abs(vector).argmax()])))
    return np.array(values), axes


def _rayleigh(matrix: np.ndarray, value: float, vector: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration at right angles to the axes already found."""
    unit, scale = np.eye(len(matrix)), np.trace(matrix)
    best = np.inf
    for turn in range(50):
        try:
            vector = np.linalg.solve(matrix - value * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (value + np.finfo(float).eps * scale) * unit, vector)
        vector = vector / np.abs(vector).max()
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if turn > 1:  # the first turns keep the shift, to settle near it
            value = quotient
        if error >= best / 2 and error < 1e-12 * scale:
            break
        best = min(best, error)
    return quotient, vector


@dataclass(frozen=True)
class Whitening:
    """``vectors`` whole-number vectors with ``sums`` per dimension, and the
    leading axes of their covariance with its eigenvalues and trace."""

    vectors: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    trace: float


_SUMS = "size int, i int, j int, total decimal(38,0)"


def _partial_sums(batches: Iterator[pa.RecordBatch], centre: list[int] | None) -> Iterator[pa.RecordBatch]:
    """Exact sums over one task's vectors: per dimension, or of the products of
    all pairs of dimensions once a ``centre`` is taken off."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        vectors = batch.column(0)
        lengths = vectors.value_lengths().to_numpy()
        flat, ends = vectors.flatten().to_numpy(), np.cumsum(lengths)
        for size in np.unique(lengths).tolist():
            if centre is not None and size != len(centre):
                continue
            rows = flat[(ends[lengths == size] - size)[:, None] + np.arange(size)]
            if centre is None:
                # Two halves, as the sum of whole numbers may leave their range.
                part = np.append((rows >> 32).sum(axis=0).astype(object) * 2**32 + (rows & 0xFFFFFFFF).sum(axis=0), len(rows))
            else:
                rows = rows - np.array(centre)
                step = max(1, _EXACT // max(1, int(np.abs(rows).max(initial=0)) ** 2))
                blocks = (rows[at : at + step].astype(float) for at in range(0, len(rows), step))
                part = sum(np.array([[int(x) for x in line] for line in b.T @ b], object) for b in blocks)
            totals[size] = totals.get(size, 0) + part
    for size, total in totals.items():
        pairs = [(i, -1, t) for i, t in enumerate(total)] if centre is None else [
            (i, j, total[i, j]) for i in range(size) for j in range(i, size)
        ]
        i, j, values = zip(*pairs)
        columns = [pa.array([size] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))], ["size", "i", "j", "total"])


def usable(column: str = "vector") -> Column:
    """Whether a vector is there and has no null entries."""
    return F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull())


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening:
    """Fit on all usable vectors of ``vectors``, whole numbers in ``array<long>``.

    Sums are exact, so the result does not depend on how the rows are spread.
    Vectors that are null, hold nulls or differ in length from most others
    (of equally common lengths, from the longest) do not count; repeated rows
    do. An empty table, or one whose vectors are all equal, has no axes.
    What reaches the driver grows with the square of the dimension only.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(column)).select(F.col(column).cast("array<long>").alias("vector"))

    def totals(centre: list[int] | None) -> list:
        parts = rows.mapInArrow(lambda batches: _partial_sums(batches, centre), _SUMS)
        return parts.groupBy("size", "i", "j").agg(F.sum("total").alias("total")).collect()

    first = {(r.size, r.i): int(r.total) for r in totals(None)}
    n, size = max(((total, size) for (size, i), total in first.items() if i == size), default=(0, 0))
    sums = tuple(first[size, i] for i in range(size))
    centre = [round(s / n) for s in sums]
    offset = [s - n * c for s, c in zip(sums, centre)]
    covariance = np.zeros((size, size))
    for r in totals(centre) if size else []:
        covariance[r.i, r.j] = covariance[r.j, r.i] = (n * int(r.total) - offset[r.i] * offset[r.j]) / n**2
    variances, axes = leading_axes(covariance, components)
    return Whitening(n, sums, axes, variances, float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "vector", into: str = "whitened") -> DataFrame:
    """The usable rows of ``vectors`` with the array ``into``: their place on each
    fitted axis, in standard deviations from the mean. Other rows are dropped."""
    ship_package(vectors.sparkSession)
    n, sums = fitted.vectors, fitted.sums
    centre = np.array([round(s / n) for s in sums], np.int64)
    rest = np.array([(s - n * int(c)) / n for s, c in zip(sums, centre)])
    scaled = fitted.axes.T / np.sqrt(fitted.variances)

    def project(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(-1, len(sums)) - centre - rest if len(sums) else np.zeros((len(vectors), 0))
        places = rows @ scaled
        offsets = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
        return pa.ListArray.from_arrays(offsets, places.ravel())

    project.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    fits = vectors.where(usable(column) & (F.size(column) == len(sums)))
    return fits.withColumn(into, F.arrow_udf(project, "array<double>")(F.col(column).cast("array<long>")))


def deviation(fitted: Whitening, column: str = "vector") -> Column:
    """Squared distance of a vector from the mean, times the square of the number
    of vectors: a whole number. An error is raised where it leaves ``long``."""
    sums = F.array(*[F.lit(s).cast("long") for s in fitted.sums]).cast("array<long>")
    off = F.zip_with(F.col(column), sums, lambda x, s: F.lit(fitted.vectors).cast("long") * x - s)
    return F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)


def identity_error(whitened: DataFrame, components: int, column: str = "whitened") -> float:
    """Largest entry by which the covariance of whitened vectors differs from the
    identity; 0 where there are none."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    each = [F.abs(F.covar_pop(F.col(column)[i], F.col(column)[j]) - float(i == j)) for i, j in pairs]
    return whitened.agg(F.coalesce(F.array_max(F.array(*each)), F.lit(0.0))).first()[0]
