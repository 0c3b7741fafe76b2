"""Whitening of embeddings: uncorrelated components of equal spread, from refined eigenvectors.

Vectors are read on a grid (a fixed number of steps per unit), so that sums and products are
sums of integers, exact and the same however the rows are dealt out. Spark adds up the mean,
then the products of the centred vectors, over each distinct vector once. The eigenvectors of
the covariance are found in single precision and corrected in the highest precision
that the machine has, by Ogita and Aishima's iteration: a few matrix products a
step, each step doubling the number of right digits. Eigenvalues that the iteration can't tell apart
form a cluster, whose small matrix is solved by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselift.llm.tables import stored, table

STEPS = 64
COMPONENTS = 16
MOST = 2.0**46  # entries beyond this count as this, so that no sum of steps leaves 64 bits

WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def refined(a: np.ndarray, x: np.ndarray, most_steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix and its eigenvectors, from approximate ones; both in `a`'s precision."""
    one, size = np.eye(len(a), dtype=a.dtype), max(float(np.linalg.norm(a.astype(float))), np.finfo(float).tiny)
    enough = 8 * len(a) * np.finfo(a.dtype).eps
    x = x.astype(a.dtype)
    for _ in range(most_steps):
        r, s = one - x.T @ x, x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        off = float(np.abs(s - np.diag(np.diag(s))).max()) / size
        if max(off, float(np.abs(r).max())) <= enough:
            break
        order = np.argsort(-values)
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        unsure = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + size * np.linalg.norm(r.astype(float)))
        gap = values[None, :] - values[:, None]
        mixed = s + values[None, :] * r
        # what rounding leaves must not be divided by a small gap
        close = (np.abs(gap) <= unsure) | (np.maximum(np.abs(mixed), np.abs(mixed.T)) <= enough / 8)
        x = x + x @ np.where(close, r / 2, mixed / np.where(close, 1, gap))
        edges = np.append(np.flatnonzero(np.append(True, -np.diff(values) > unsure)), len(values))
        for first, end in zip(edges, edges[1:]):
            if end - first > 1:
                part = x[:, first:end]
                small = part.T @ (a @ part)
                # without what the cluster has in common, its small differences fill the whole precision
                small = small - np.eye(end - first, dtype=a.dtype) * np.trace(small) / (end - first)
                scale = np.abs(small).max()
                if np.abs(small - np.diag(np.diag(small))).max() > enough / 8:
                    x[:, first:end] = part @ np.linalg.eigh((small / scale).astype(float))[1].astype(a.dtype)
    order = np.argsort(-values)
    return values[order], x[:, order]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors: single precision first, then refined."""
    scale = float(np.abs(a).max()) or 1.0
    values, vectors = refined(a / scale, np.linalg.eigh((a / scale).astype(np.float32))[1])
    return values * scale, vectors


def steps_of(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows with a whole, finite vector, as steps: the entries times STEPS, rounded down."""
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bounded = F.transform(column, lambda c: F.floor(F.least(F.greatest(c.cast("double"), F.lit(-MOST)), F.lit(MOST)) * STEPS))
    return vectors.where(usable & (F.size(column) > 0)).withColumn(column, bounded)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], column: str = "steps") -> np.ndarray:
    """The sum over all rows of a matrix that `part` makes of a batch of vectors. Tasks' sums meet line by line, not on the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(matrix(batch.column(0)))
                total = more if total is None else total + more
        if total is not None:
            yield pa.record_batch({"line": np.arange(len(total)), "held": pa.array(list(total), pa.list_(pa.float64()))})

    def join(key: tuple, group: pa.Table) -> pa.Table:
        return pa.table({"line": pa.array([key[0].as_py()], pa.int64()), "held": pa.array([matrix(group.column("held").combine_chunks()).sum(0)], pa.list_(pa.float64()))})

    kind = "line bigint, held array<double>"
    lines = rows.select(column).mapInArrow(run, kind).groupBy("line").applyInArrow(join, kind).collect()
    return np.array([r["held"] for r in sorted(lines, key=lambda r: r["line"])])


@dataclass
class Whitening:
    """What turns vectors on the grid into whitened components."""

    n: int  # distinct vectors that it was fitted on
    sums: np.ndarray  # of their steps
    values: np.ndarray  # variance along each component, in steps
    vectors: np.ndarray  # one column for each component
    total: float  # variance in all dimensions

    def project(self, steps: np.ndarray) -> np.ndarray:
        middle = self.sums // self.n
        return ((steps - middle) - (self.sums - middle * self.n) / self.n) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Squared distance from the mean, times n squared; null where it takes more than 64 bits."""
        away = steps * self.n - self.sums
        return pa.array((away * away).sum(1), mask=(away.astype(float)**2).sum(1) >= 2.0**63)


def fit(distinct: DataFrame, components: int = COMPONENTS, column: str = "steps") -> Whitening | None:
    """Fit on vectors of equal length; None without any, or where all are equal.

    The driver holds one matrix with a line for each dimension; up to about 1,000 dimensions take seconds.
    """
    first = added_up(distinct, lambda x: np.append(x.sum(0), len(x))[None, :].astype(float), column)
    if not len(first):
        return None
    n, sums = int(first[0, -1]), first[0, :-1].astype(np.int64)
    middle = sums // n
    products = added_up(distinct, lambda x: (d := (x - middle).astype(float)).T @ d, column)
    rest = (sums - middle * n).astype(np.longdouble) / n
    covariance = products.astype(np.longdouble) / n - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    some = int((values[:components] > values[0] * len(values) * np.finfo(float).eps).sum())
    return Whitening(n, sums, values[:some].astype(float), vectors[:, :some].astype(float), float(np.trace(covariance))) if some else None


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id, component (from 1), n, deviation, whitened, explained and identity_error of each usable vector and component.

    Null vectors, empty ones and those with a null or non-finite entry are left out, and so are
    vectors of another length than most have. Repeated vectors count once in the fit, and each
    gets its rows. Only components along which the vectors vary are given; without any, the result is empty.
    """
    rows = steps_of(embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("steps")), "steps")
    usual = rows.groupBy(F.size("steps").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "length").first()
    rows = rows.where(F.size("steps") == (usual["length"] if usual else 0))
    distinct = stored(rows.select("steps").distinct())
    w = fit(distinct, components)
    if w is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    k = len(w.values)

    def moments(steps: np.ndarray) -> np.ndarray:
        y = np.hstack([w.project(steps), np.ones((len(steps), 1))])
        return y.T @ y

    seen = added_up(distinct, moments) / w.n
    error = float(np.abs(seen[:k, :k] - np.outer(seen[k, :k], seen[k, :k]) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = matrix(batch.column("steps")) if batch.num_rows else np.zeros((0, len(w.sums)), np.int64)
            each = np.repeat(np.arange(len(steps)), k)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(each)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(steps)),
                "n": np.full(len(each), w.n), "deviation": w.deviations(steps).take(pa.array(each)), "whitened": w.project(steps).ravel(),
                "explained": np.tile(w.values / w.total, len(steps)), "identity_error": np.full(len(each), error)})

    return rows.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitened(table(spark, data_dir, "embeddings"))
