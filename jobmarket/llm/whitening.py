"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance matrix squares the condition of the data, so it is never
decomposed itself. Instead the centred rows are made orthogonal by Cholesky QR:
one pass sums the Gram matrix of all rows, its Cholesky factor R orthogonalises
them (each row solves a triangular system), and the next pass starts from the
result. The first Gram matrix is shifted a little, so that the factor exists
however ill-conditioned the data are. The product of all factors is the R of the
centred rows, and its singular values and right vectors are those of the data.

Rows stay where they are: every pass returns one small matrix per task, and
those are summed in two steps, so that the driver receives a few dozen at most.

Vectors that are NULL, hold NULL, NaN or infinite entries, or have another length
than most vectors are left out. Repeated rows count as often as they occur.
Directions in which the data do not vary have no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmarket.llm.tasks import broadcast, column, ship, without

ship(__name__)

SUMMING_TASKS = 32
MOST_PASSES = 8
EPSILON = float(np.finfo(np.float64).eps)


@dataclass
class Whitening:
    """What ``fit`` learned; vectors of whole numbers are centred without rounding."""

    size: int  # entries of a vector
    rows: int
    sums: np.ndarray  # of each entry over all rows
    factor: np.ndarray  # R of the centred rows, of unit scale per row
    turn: np.ndarray  # left singular vectors of R, one column per component
    variances: np.ndarray  # of each component, falling
    total_variance: float  # of all entries together
    identity_error: float = 0.0  # largest difference between the whitened rows' covariance and the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        if x.dtype == np.int64:
            return (x * self.rows - self.sums) / self.rows
        return x - self.sums / self.rows

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return solve_rows(self.centred(x), self.factor) @ self.turn


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The matrix Q with Q @ ``factor`` = ``rows``; ``factor`` is upper triangular."""
    out = np.empty_like(rows, order="F")
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def usable(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows of ``df`` that have a whole vector of the most common length, and that length."""
    entries = column(vector)
    kind = df.select(entries).schema[0].dataType.elementType
    if isinstance(kind, T.IntegralType):
        odd = F.exists(entries, lambda x: x.isNull())
    else:
        odd = F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = df.where(entries.isNotNull() & ~odd)
    most = whole.groupBy(F.size(entries).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = most[0] if most else 0
    return whole.where(F.size(entries) == size) if size else df.limit(0), size


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    kind = np.int64 if pa.types.is_integer(vectors.type.value_type) else np.float64
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, size)


def _summed(rows: DataFrame, vector: str, size: int, work: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """Parts of the sum of ``work`` over all rows, ``SUMMING_TASKS`` or a few more."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                part = work(_matrix(b.column(0), size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], names=["part", "kind"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            for part, kind in zip(b["part"].to_pylist(), b["kind"].to_pylist(), strict=True):
                one = np.frombuffer(part, kind)
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], names=["part", "kind"])

    shape = "part binary, kind string"
    found = rows.select(column(vector)).mapInArrow(parts, shape).repartition(SUMMING_TASKS).mapInArrow(add, shape)
    return [np.frombuffer(r.part, r.kind) for r in found.collect()]


def fit(df: DataFrame, vector: str, components: int | None = None) -> Whitening:
    """Learn the whitening of all usable vectors, with the ``components`` of largest variance (default: all)."""
    rows, size = usable(df, vector)
    found = _summed(rows, vector, size, lambda x: np.append(x.sum(axis=0), x.dtype.type(len(x)))) if size else []
    none = np.zeros((size, 0))
    if not found:
        return Whitening(size, 0, np.zeros(size), np.eye(size), none, np.zeros(0), 0.0)
    sums = sum(found)
    model = Whitening(size, int(sums[-1]), sums[:-1], np.eye(size), none, np.zeros(0), 0.0)

    scale = None
    for number in range(MOST_PASSES):
        def gram(x: np.ndarray, sent=broadcast(df.sparkSession, model)) -> np.ndarray:
            q = solve_rows(sent.value.centred(x), sent.value.factor)
            return (q.T @ q).ravel()

        g = sum(_summed(rows, vector, size, gram)).reshape(size, size) / model.rows
        if scale is None:
            scale = model.total_variance = float(np.trace(g))
            if not scale:
                return model
        off = np.abs(g - np.eye(size)).max()
        # The first shift follows the bound for rounding errors of a Gram matrix of so many rows.
        first = min(11 * (model.rows + size + 1) * size * EPSILON, 0.01) * scale
        shift = EPSILON * size if number else first
        model.factor = np.linalg.cholesky(g + shift * np.eye(size)).T @ model.factor
        if number and off < 1e-6:
            break

    turn, spread, _ = np.linalg.svd(model.factor)
    known = spread > spread[0] * size * EPSILON * 10
    if components is not None:
        known[components:] = False
    model.variances = spread[known] ** 2
    model.turn = turn[:, known]

    def covariance(x: np.ndarray, sent=broadcast(df.sparkSession, model)) -> np.ndarray:
        w = sent.value.whitened(x)
        return (w.T @ w).ravel()

    g = sum(_summed(rows, vector, size, covariance)).reshape(2 * (known.sum(),)) / model.rows
    model.identity_error = float(np.abs(g - np.eye(len(g))).max())
    return model


def _squares(differences: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row of whole numbers; None beyond 64 bits."""
    if differences.size and int(np.abs(differences).max()) ** 2 * differences.shape[1] >= 1 << 63:
        exact = (differences.astype(object) ** 2).sum(axis=1).tolist()
        return [x if x < 1 << 63 else None for x in exact]
    return (differences**2).sum(axis=1).tolist()


def whiten(df: DataFrame, model: Whitening, vector: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``whitened`` (one value per component) and ``deviation`` to all rows with a usable vector.

    ``deviation`` is the squared distance from the mean times the squared number
    of rows, exact for vectors of whole numbers and NULL for others. The columns
    ``keep`` (default: all) are passed on, except those so named.
    """
    rows = usable(df, vector)[0].where(F.size(column(vector)) == model.size)
    kept = [
        c for c in without(df, ["whitened", "deviation"]) if keep is None or c.lower() in {k.lower() for k in keep}
    ]
    inner = rows.select(column(vector).alias("vector"), *[column(c).alias(f"kept_{i}") for i, c in enumerate(kept)])
    added = T.StructType.fromDDL("whitened array<double>, deviation bigint")
    schema = T.StructType(inner.schema.fields[1:] + added.fields)
    sent = broadcast(df.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for b in batches:
            if not b.num_rows:
                continue
            x = _matrix(b.column(0), m.size)
            values = m.whitened(x)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
            whole = _squares(x * m.rows - m.sums) if x.dtype == np.int64 else [None] * len(x)
            new = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel())), pa.array(whole, pa.int64())]
            yield pa.RecordBatch.from_arrays(b.columns[1:] + new, names=schema.names)

    return inner.mapInArrow(run, schema).toDF(*kept, *added.names)
