"""Whiten embeddings with the singular vectors of their centred table.

Golub-Kahan-Lanczos bidiagonalisation works on the table X through products
only.  From a right vector v it makes u = Xv and from that the next right
vector Xᵀu, each made orthogonal to all earlier ones.  In these bases X is a
small bidiagonal matrix, whose singular value decomposition gives that of X.

A left vector has an entry per row of the table and is never stored: it is
always X times a short vector, which is kept instead.  So a step is one pass
over the table that sends back one short vector per task, and inner products
of left vectors come from short vectors too.

Entries are whole numbers, floor(64 c) + 1,000,000, so sums and centred
entries are exact before they become floating-point numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored
from ratingflow.sources.tables import load

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: A new vector that is this small beside the longest one is rounding error.
NOTHING = 1e-10
#: Components are done when their error, beside the largest singular value, is below this.
ACCURACY = 1e-14
#: Sums of up to so many tasks are added on the driver, which saves a shuffle in each step; those of more tasks are added by Spark first.
TASKS_AT_ONCE = 256


@dataclass
class Whitening:
    """``n`` rows with the ``sums`` of each dimension; ``components`` in rows with their ``variances``; the ``total`` variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def whole_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole numbers, of the rows whose vector has only finite entries.

    Vectors must agree in length; those of another length than most are left out.
    """
    finite = F.col(vector).isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = stored(rows.where(finite).select(F.col(key).alias("id"), F.transform(
        vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT).alias("x")), "vectors")
    usual = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("x") == (usual["size"] if usual else 0)).where(F.size("x") > 0)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part``, a short vector, over all batches of rows: first within each task, then over the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(matrix(batch.column(0)))
                total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch([pa.array([total.tolist()])], names=["sums"])

    sums = vectors.select("x").mapInArrow(run, f"sums array<{kind}>")
    if vectors.rdd.getNumPartitions() > TASKS_AT_ONCE:
        entries = sums.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
        sums = entries.agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("sums"))
    return np.sum([r["sums"] for r in sums.collect()], axis=0)


def _without(vector: np.ndarray, basis: list[np.ndarray], duals: list[np.ndarray]) -> np.ndarray:
    """``vector`` made orthogonal to ``basis``; twice, as the first time leaves rounding errors."""
    for _ in range(2 if basis else 0):
        vector = vector - (np.array(duals) @ vector) @ np.array(basis)
    return vector


def singular_vectors(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values of a table and their right vectors, as rows.

    ``product`` gives Xᵀ(Xr) and the squared length of Xr for a vector r.  A
    left vector is Xw with w in ``lefts``, and ``backs`` holds Xᵀ times it, so
    its inner product with any Xr is that of r with the entry in ``backs``.
    """
    random = np.random.default_rng(11)
    rights: list[np.ndarray] = []
    lefts: list[np.ndarray] = []
    backs: list[np.ndarray] = []
    bidiagonal = np.zeros((size + 1, size + 1))
    right, beta = random.standard_normal(size), 0.0
    right /= np.linalg.norm(right)
    while True:
        k = len(rights)
        rights.append(right)
        r = _without(right - beta * lefts[-1] if k else right, lefts, backs)
        back, square = product(r)
        alpha = np.sqrt(square)
        if alpha <= NOTHING * np.abs(bidiagonal).max():  # X times this vector is made of earlier left vectors
            alpha, r, back = 0.0, 0 * r, 0 * back
        else:
            r, back = r / alpha, back / alpha
        lefts.append(r)
        backs.append(back)
        bidiagonal[k, k] = alpha
        right = _without(back - alpha * right, rights, rights)
        beta = np.linalg.norm(right)
        if beta <= NOTHING * np.abs(bidiagonal).max():  # nothing new follows: start again beside what is known
            right, beta = _without(random.standard_normal(size), rights, rights), 0.0
        u, values, v = np.linalg.svd(bidiagonal[:k + 1, :k + 1])
        if k + 1 == size or (k + 1 > wanted and beta and (beta * np.abs(u[-1, :wanted]) <= ACCURACY * values[0]).all()):
            kept = values[:wanted] > NOTHING * values[0]
            return values[:wanted][kept], (v @ np.array(rights))[:wanted][kept]
        bidiagonal[k, k + 1] = beta
        right = right / np.linalg.norm(right)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The largest components of ``vectors`` (``x``), without those in which they don't vary."""
    n, size = vectors.count(), len((vectors.select("x").first() or [[]])[0])
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = summed(vectors, lambda x: x.sum(axis=0), "long")

    def product(r: np.ndarray) -> tuple[np.ndarray, float]:
        def part(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            left = centred @ r
            return np.append(left @ centred, left @ left)

        out = summed(vectors, part)
        return out[:-1], out[-1]

    total = summed(vectors, lambda x: np.array([(((n * x - sums) / n) ** 2).sum()]))[0] / n
    if not total:
        return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
    values, found = singular_vectors(product, size, min(components, size))
    return Whitening(n, sums, found, values**2 / n, total)


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity."""
    k = len(fit.variances)
    if not k:
        return 0.0
    sums = summed(vectors, lambda x: (lambda z: np.append(z.T @ z, z.sum(axis=0)))(whitened(x, fit)))
    mean = sums[k * k:] / fit.n
    return float(np.abs(sums[:k * k].reshape(k, k) / fit.n - np.outer(mean, mean) - np.eye(k)).max())


def whitened(x: np.ndarray, fit: Whitening) -> np.ndarray:
    return (fit.n * x - fit.sums) / fit.n @ (fit.components / np.sqrt(fit.variances)[:, None]).T


def deviations(x: np.ndarray, fit: Whitening) -> pa.Array:
    """Exact sum of (n x - sums)² of each row; null where it doesn't fit a long."""
    off = fit.n * x - fit.sums
    return pa.array((off * off).sum(axis=1), mask=(off.astype(float) ** 2).sum(axis=1) > 2.0**63 * 0.999)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """A row per vector and component, numbered from 1: ``id``, ``component``, ``deviation`` and ``whitened``."""
    k = len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = matrix(batch.column(1))
                row = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.record_batch([batch.column(0).take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                                       deviations(x, fit).take(row), pa.array(whitened(x, fit).ravel())],
                                      names=["id", "component", "deviation", "whitened"])

    return vectors.select("id", "x").mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings along their 32 largest components, with unit variance."""
    vectors = whole_vectors(load(spark, data_dir, "embeddings"), "vec_id", "embedding")
    fit = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances]).cast("array<double>")
    return whiten(vectors, fit).select(
        F.col("id").alias("vec_id"), "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"), F.lit(identity_error(vectors, fit)).alias("identity_error"))
