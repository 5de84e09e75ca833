"""Whitened principal components of vectors by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. Every step multiplies it with a thin block of directions in one pass over the
table: each task centres its vectors, projects them on the block and adds up what comes back. A Chebyshev polynomial of
the covariance, built up by its recurrence from such passes, damps the directions of small variance and lifts the wanted
ones. The block is then made orthonormal, and the small problem inside it gives the components and their errors. This
repeats until the errors are at the limit of double precision.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written

#: Entries become whole numbers: SCALE steps a unit, moved up by SHIFT. Larger entries than LARGEST are not usable.
SCALE, SHIFT, LARGEST = 64, 1_000_000, 2.0 ** 40
#: Passes for one polynomial, and rounds of filtering at most.
DEGREE, ROUNDS = 10, 40
#: Errors against the largest variance: full precision, and where an error that no longer halves is due to rounding.
PRECISION, ROUNDING = 1e-13, 1e-10

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass
class Model:
    """Number of distinct vectors, their sum per dimension, and the components as columns with their variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float = 0.0
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Differences from the mean. The whole part is taken off in integers, so no digits are lost."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)


def steps(entry: Column) -> Column:
    return F.floor(entry.cast("double") * SCALE) + SHIFT


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def total(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """Sum of ``of`` over the vectors of ``rows``, which it takes as a matrix. Each task sends one array of sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            part = of(_matrix(batch["x"], width))
            found = part if found is None else found + part
        if found is not None:
            yield pa.record_batch({"cell": np.arange(found.size, dtype=np.int32), "value": found.ravel()})

    sums = rows.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    found = np.zeros(len(sums), np.array(sums["value"]).dtype)
    found[np.array(sums["cell"])] = np.array(sums["value"])
    return found


def _matrix(x: pa.Array, width: int) -> np.ndarray:
    return np.array(x.flatten(), np.int64).reshape(-1, width)


def filtered(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, product: np.ndarray, edge: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of a matrix times ``q``: small on eigenvalues of 0 to ``edge``, 1 at ``top``.

    ``times`` multiplies with the matrix; ``product`` is its result for ``q``, which is already known.
    """
    half = edge / 2
    first = scale = half / (top - half)
    before, now = q, (product - half * q) * (scale / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, 2 * (times(now) - half * now) * (after / half) - scale * after * before
        scale = after
    return now


def principal(times: Callable[[np.ndarray], np.ndarray], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the covariance that ``times`` multiplies with, and their vectors as columns.

    A vector found to full precision is taken out of the matrix that the next polynomial works on; else one direction
    of very large variance would drown the others.
    """
    size, error = min(width, 2 * k + 16), np.inf
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(width, size)))[0]
    for _ in range(ROUNDS):
        product = times(q)
        values, turn = np.linalg.eigh(q.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        errors = np.linalg.norm(product - q * values, axis=0)[:k] / values[0]
        before, error = error, errors.max()
        if size == width or error <= PRECISION or before / 2 < error <= ROUNDING:
            return values[:k], q[:, :k]
        done = int(np.argmax(errors > PRECISION))
        known, rest = q[:, :done], q[:, done:]

        def others(y: np.ndarray) -> np.ndarray:
            return times(y) - known @ (values[:done, None] * (known.T @ y))

        rest = filtered(others, rest, product[:, done:], max(values[-1], values[done] * 1e-6), values[done])
        q = np.linalg.qr(np.hstack([known, rest]))[0]
    raise ArithmeticError(f"components still have an error of {error:.1e} after {ROUNDS} rounds")


def fit(rows: DataFrame, width: int, k: int) -> Model | None:
    """The ``k`` components of largest variance of the vectors ``x`` of ``rows``; fewer if there are no more, None if none."""
    n = rows.count()
    model = Model(n, total(rows, lambda x: x.sum(0), width, "long"), np.eye(width), np.ones(width))
    spread = total(rows, lambda x: (model.centred(x) ** 2).sum(0), width).sum() / n
    if spread == 0:
        return None

    def times(q: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            c = model.centred(x)
            return c.T @ (c @ q)
        return total(rows, of, width).reshape(q.shape) / n

    values, q = principal(times, width, k)
    kept = min(k, int((values > values[0] * 1e-12).sum()))
    found = Model(n, model.sums, q[:, :kept], values[:kept], spread)
    covariance = total(rows, lambda x: found.whitened(x).T @ found.whitened(x), width).reshape(kept, kept) / n
    found.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return found


def whitener(model: Model, width: int):
    """Rows of ``WHITENED`` for every vector, one for each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            x = _matrix(batch["x"], width)
            apart = (x - model.sums // model.n) * model.n - model.sums % model.n
            too_large = (apart.astype(float) ** 2).sum(1) >= 2.0 ** 63 * (1 - 1e-9)
            size = len(x) * k
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(size, model.n), "deviation": pa.array(np.repeat((apart ** 2).sum(1), k), mask=np.repeat(too_large, k)),
                "whitened": model.whitened(x).ravel(), "explained": np.tile(model.variances / model.total, len(x)), "identity_error": np.full(size, model.identity_error),
            })

    return run


def whiten(vectors: DataFrame, k: int = 16) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, embedding) on the ``k`` components of largest variance, each scaled to variance 1.

    The components are fitted to the distinct vectors, so copies have no say. One row per vector and component: vec_id, component (from 1), n (vectors
    fitted to), deviation (n squared times the squared distance from the mean; null beyond 64 bits), whitened, explained (share of
    the variance) and identity_error (how far the covariance of all whitened values is from the identity). Vectors that are null,
    empty or hold an entry that is null, not finite or beyond ``LARGEST`` have no rows. Vectors of different lengths
    are fitted apart. Where only r components have variance, rows end at r; equal vectors alone give none.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.transform("embedding", steps).alias("x"))
    distinct = written(rows.select("x").distinct().withColumn("width", F.size("x")), "distinct-vectors")
    found = vectors.sparkSession.createDataFrame([], WHITENED)
    for (width,) in distinct.select("width").distinct().orderBy("width").collect():
        model = fit(distinct.where(F.col("width") == width), width, k)
        if model is not None:
            found = found.unionByName(rows.where(F.size("x") == width).mapInArrow(whitener(model, width), WHITENED))
    return found
