"""Whitening of embeddings: uncorrelated components of equal spread.

Vectors are scaled to whole numbers first, so sums over any number of them are exact and do not
depend on the order in which tasks finish. Each distinct vector counts once in the fit. Its centred
scatter goes through a pivoted Cholesky factorisation; one-sided Jacobi rotations then make the
columns of the triangular factor orthogonal. Their squared norms are the eigenvalues and their
directions the components, small ones included, as the scatter itself is never diagonalised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.storage import read_table, stored

#: Entries are kept in steps of one over SCALE.
SCALE = 256
COMPONENTS = 4


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with ``L @ L.T == scatter`` and as many columns as the scatter has rank.

    Each step takes the largest remaining variance; with its rows in that order, L is triangular.
    """
    left, factor = np.diag(scatter).astype(float), np.zeros_like(scatter, float)
    enough = left.max(initial=0) * len(left) * np.finfo(float).eps
    for k in range(len(left)):
        pivot = int(left.argmax())
        if left[pivot] <= enough:
            return factor[:, :k]
        column = (scatter[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[:, k] = np.where(left > 0, column, 0)
        left = np.maximum(left - factor[:, k]**2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor after one-sided Jacobi rotations: orthogonal columns, longest first.

    A sweep meets every two columns once, in rounds of disjoint pairs that rotate together.
    """
    many = factor.shape[1]
    a = np.hstack([factor, np.zeros((len(factor), many % 2))])
    order = np.arange(a.shape[1])
    for _ in range(sweeps if many > 1 else 0):
        largest = 0.0
        for _ in range(len(order) - 1):
            p, q = order[:len(order) // 2], order[len(order) // 2:][::-1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * size
            largest = max(largest, (np.abs(xy)[turn] / size[turn]).max(initial=0))
            slope = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, p], a[:, q] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if largest < 1e-15:
            break
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")[:many]]


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum over all vectors of what ``measure`` adds up for a matrix of them, place by place.

    Tasks send one row per place, which Spark adds up; the driver gets as many numbers as there are places.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column("x"), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = vectors.mapInArrow(partial, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("place")["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors: the mean is ``middle + rest``, ``middle`` in whole numbers."""

    n: int
    sums: list[int]
    middle: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.middle) - self.rest

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.values))


def scaled_vectors(vectors: DataFrame, vector: str, key: str) -> DataFrame:
    """``key`` and the vector as whole numbers ``x``, without unusable vectors.

    Null and empty vectors go, those with null or non-finite entries or with entries of 2^53 / SCALE
    or more, and those of another length than most have (of two equally common ones, the longer stays).
    """
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**53 / SCALE, F.lit(False)))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound)
    common = usable.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("bigint"))
    return usable.where(F.size(vector) == (common["width"] if common else 0)).select(key, x.alias("x"))


def fit_whitening(distinct: DataFrame, width: int, most: int = COMPONENTS) -> Whitening:
    """The first ``most`` components of distinct scaled vectors; fewer if the vectors span fewer."""
    low = np.int64(2**26 - 1)
    parts = summed(distinct, lambda x: np.concatenate([[len(x)], (x >> 26).sum(0), (x & low).sum(0)]), width, "bigint")
    n, sums = int(parts[0]), [(int(high) << 26) + int(rest) for high, rest in zip(parts[1:width + 1], parts[width + 1:], strict=True)]
    middle = np.array([(2 * s + n) // (2 * n) for s in sums])
    rest = np.array([(s - n * int(m)) / n for s, m in zip(sums, middle, strict=True)])

    def products(x: np.ndarray) -> np.ndarray:
        near = (x - middle).astype(float)
        return (near.T @ near).ravel()

    # Products of whole numbers add up without rounding; the rest of the mean is at most half a step.
    scatter = summed(distinct, products, width, "double").reshape(width, width) - n * np.outer(rest, rest)
    turned = orthogonal_columns(pivoted_cholesky(scatter))[:, :most]
    norms = np.sqrt((turned**2).sum(0))
    return Whitening(n, sums, middle, rest, turned / norms, norms**2 / n, float(np.trace(scatter)) / n)


def identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """The largest difference of the whitened vectors' covariance from the identity."""
    many = len(fit.values)

    def products(x: np.ndarray) -> np.ndarray:
        w = fit.project(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    total = summed(distinct, products, len(fit.sums), "double") / fit.n
    covariance = total[many:].reshape(many, many) - np.outer(total[:many], total[:many])
    return float(np.abs(covariance - np.eye(many)).max())


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", most: int = COMPONENTS) -> DataFrame:
    """Per usable vector and component: the whitened value and what describes the fit.

    Components are numbered by falling variance. ``explained`` is their share of all variance,
    ``deviation`` the exact squared distance of the vector from the mean, both times ``n * SCALE``, and
    ``identity_error`` tells how far the ``n`` fitted vectors are from being white. Repeated rows each get
    their values but count once in the fit. ``scaled_vectors`` says which vectors are unusable; they have
    no rows. If all usable vectors are alike, or none is left, there is no component and no row.
    """
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    types = [vectors.schema[key].dataType.simpleString(), "int", "bigint", "decimal(38,0)", "double", "double", "double"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, types, strict=True))
    rows = scaled_vectors(vectors, vector, key)
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    first = distinct.first()
    fit = fit_whitening(distinct, len(first["x"]), most) if first else None
    if fit is None or not len(fit.values):
        return vectors.sparkSession.createDataFrame([], schema)
    error, width, many = identity_error(distinct, fit), len(fit.sums), len(fit.values)
    # n * x - sums is n * (x - middle) - left; its square needs two sums of small numbers per vector.
    left = np.array([s - fit.n * int(m) for s, m in zip(fit.sums, fit.middle, strict=True)])
    beyond = sum(int(v)**2 for v in left)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            near = x - fit.middle
            size = float(np.abs(near).max(initial=0))
            near = near if size * max(size, fit.n) * width < 2**62 else near.astype(object)
            deviation = [Decimal(fit.n**2 * int(square) - 2 * fit.n * int(cross) + beyond)
                         for square, cross in zip((near * near).sum(1), (near * left).sum(1), strict=True)]
            each = np.repeat(np.arange(len(x)), many)
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(pa.array(each)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fit.n)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(fit.project(x).ravel()), pa.array(np.tile(fit.values / fit.trace, len(x))),
                pa.array(np.full(len(each), error))], names)

    return rows.mapInArrow(whitened, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings; ``deviation`` is null beyond 64 bits."""
    return (whiten(read_table(spark, tables_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("bigint")))
