"""Whitening of embeddings: uncorrelated components of equal variance, by shifted Cholesky QR.

Vectors hold whole numbers (quantised embeddings), so their count and sums are exact whatever the order
of the rows. The rows, less their mean, form a tall matrix that is never gathered. Each pass over it sums
its Gram matrix; the Cholesky factor of that, with a small shift against rounding, is divided out of the rows
by triangular solves, and the next pass sees nearly orthonormal columns. The product of the factors is the
triangular factor of the whole matrix. Its singular vectors are the components, without the squared condition
number that an eigendecomposition of the covariance would suffer from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.llm.text import added, with_columns

PASSES = 3
ROUNDING = np.finfo(float).eps / 2
#: Components whose deviation is below this part of the largest have no variance beyond rounding.
NO_VARIANCE = 1e-10


@dataclass
class Whitening:
    """n and sums: of the fitted vectors; components: unit columns by falling variance; deviations, explained: of each."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def scaled_centred(self, x: np.ndarray) -> np.ndarray:
        """n times each vector less the sums, exactly."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.scaled_centred(x) / self.n @ (self.components / self.deviations)


def usable(vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Rows whose vector has no null in it and the length that most vectors have; of equally frequent lengths, the greatest."""
    whole = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(vector_col, lambda c: c.isNull()))
    lengths = whole.groupBy(F.size(vector_col).alias("length")).count()
    most = lengths.agg(F.max(F.struct("count", "length")).alias("most")).first().most
    return whole.where(F.size(vector_col) == (most.length if most else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _summed(vectors: DataFrame, vector_col: str, of: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, object]:
    """The sum over all vectors of an array that ``of`` makes from a batch of them, by place in it.

    Each task adds up its own; Spark adds the tasks' sums. The driver gets one number a place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    rows = vectors.select(vector_col).mapInArrow(run, f"place long, value {kind}")
    exact = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return {r.place: r.total for r in rows.groupBy("place").agg(F.sum(exact).alias("total")).collect()}


def _gram(vectors: DataFrame, vector_col: str, rows_of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The products of all columns of ``rows_of(x)``, summed over all rows."""

    def products(x: np.ndarray) -> np.ndarray:
        rows = rows_of(x)
        return rows.T @ rows

    found = _summed(vectors, vector_col, products, "double")
    return np.array([found[k] for k in range(size * size)]).reshape(size, size)


def divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, solved column by column."""
    out = np.empty_like(rows)
    for k in range(len(factor)):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def fit(vectors: DataFrame, vector_col: str = "vector", components: int = 32) -> Whitening | None:
    """The components of all ``vectors``, which must be :func:`usable`; None if there are none.

    Constant dimensions and sets of few or equal vectors have fewer components than asked for: those without
    variance are left out.
    """
    sums = _summed(vectors, vector_col, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not sums:
        return None
    size = len(sums) - 1
    model = Whitening(int(sums[size]), np.array([int(sums[k]) for k in range(size)]), np.eye(size), np.ones(size), np.ones(size))
    factors: list[np.ndarray] = []

    def rows_of(x: np.ndarray) -> np.ndarray:
        rows = model.scaled_centred(x) / model.n
        for factor in factors:
            rows = divided(rows, factor)
        return rows

    for _ in range(PASSES):
        gram = _gram(vectors, vector_col, rows_of, size)
        scale = np.trace(gram)
        if not scale:
            return Whitening(model.n, model.sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
        # The first shift outweighs the rounding of the sums; later ones only keep constant dimensions from failing.
        shift = (11 * size * (size + 1) if not factors else size) * ROUNDING * scale
        factors = [*factors, np.linalg.cholesky(gram + shift * np.eye(size)).T]
    composed = np.linalg.multi_dot([*factors[::-1], np.eye(size)])
    _, values, axes = np.linalg.svd(composed)
    kept = np.flatnonzero(values > NO_VARIANCE * values[0])[:components]
    return Whitening(model.n, model.sums, axes[kept].T, values[kept] / np.sqrt(model.n), values[kept] ** 2 / (values**2).sum())


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(model.deviations)
    if not size:
        return 0.0
    return float(np.abs(_gram(vectors, vector_col, model.whitened, size) / model.n - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened`` (a number for each component) and ``deviation`` in place of columns of these names.

    ``deviation`` is the squared distance from the mean times the squared count of fitted vectors, a whole number.
    """
    frame = vectors.drop("whitened", "deviation")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(vector_col)) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            apart = model.scaled_centred(x)
            if np.abs(apart).max(initial=0) ** 2.0 * max(1, apart.shape[1]) >= 2.0**62:
                apart = apart.astype(object)
            far = pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            yield with_columns(batch, {"whitened": pa.array(list(model.whitened(x)), pa.list_(pa.float64())), "deviation": far})

    return frame.mapInArrow(run, added(frame.schema, "whitened array<double>, deviation decimal(38,0)"))
