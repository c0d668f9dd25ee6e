"""Whitening of embeddings: uncorrelated components of unit variance.

The principal components come from Golub-Kahan-Lanczos bidiagonalisation of the
centred rows X. Each step takes the product Xv of all rows with a small
vector, orthogonalises it to the earlier ones, and takes the product Xᵀu back. Both
vectors stay orthogonal to all earlier ones, so the singular values of the small
bidiagonal matrix are those of X.

A vector u has an entry for every row, yet none is stored: u = Xp for a small vector p, so
every task makes its part of u from its rows, and both products of a step take one
scan. Nothing but small vectors reaches the driver, and a lost task is simply run again.

Entries are held as whole numbers on a grid. Sums and centred values are
therefore exact, whatever the number and order of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import with_row
from starmart.session import work_dir

COMPONENTS = 16

STEPS_PER_UNIT = 64
GRID_OFFSET = 1_000_000
# Larger entries don't fit the grid.
LARGEST_ENTRY = float(1 << 40)

BLOCK_ROWS = 4096
# Each task sends one small vector to the driver for every product.
MOST_TASKS = 4096
# Singular values below this share of the largest are rounding errors.
NO_VARIANCE = 1e-6
CONVERGED = 1e-14


@dataclass
class Whitening:
    """Components (rows, largest deviation first) of ``n`` distinct vectors with the exact column ``sums``.

    ``deviations`` are the standard deviations along the components, ``explained`` their shares of
    the whole variance, and ``identity_error`` is the largest entry by which the
    covariance of the whitened vectors differs from the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def from_mean(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector's difference from the mean, exactly; as Python numbers if 64 bits are too few."""
        reach = max(int(np.abs(vectors).max(initial=0)) * self.n, int(np.abs(self.sums).max(initial=0)))
        return self.n * (vectors if reach < 1 << 62 else vectors.astype(object)) - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / self.deviations[:, None]).T

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.from_mean(vectors) / self.n).astype(np.float64)


def on_grid(entry: Column) -> Column:
    """The whole number of the grid step at or below ``entry``."""
    return F.floor(entry * STEPS_PER_UNIT).cast("long") + GRID_OFFSET


def usable(vectors: DataFrame, vector_column: str) -> DataFrame:
    """row (a struct of all columns but the vector) and the vector on the grid.

    Vectors that are null or hold a null, non-finite or too large entry are left out, and so are
    those whose length is not the most common one.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector_column]
    rows = vectors.select(F.struct(*others, F.lit(None).cast("int").alias("_")).alias("row"),
                          F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST_ENTRY)))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else 0)).select(
        "row", F.transform("vector", on_grid).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = _matrix(batch.column("vector").slice(at, BLOCK_ROWS))
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(block)], pa.int64()), pa.array([block.astype("<i8").tobytes()])], ["n", "block"])


def _summed(blocks: DataFrame, n_sums: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; each gives ``n_sums`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for n, block in zip(batch.column("n").to_pylist(), batch.column("block")):
                total = total + part(np.frombuffer(block.as_buffer(), "<i8").reshape(n, -1))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f8").tobytes()])], ["sums"])

    found = blocks.coalesce(MOST_TASKS).mapInArrow(run, "sums binary").collect()
    return sum((np.frombuffer(x["sums"], "<f8") for x in found), np.zeros(n_sums))


def _exact_sums(blocks: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the sum of each dimension as Python numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, block in zip(batch.column("n").to_pylist(), batch.column("block")):
                sums = np.frombuffer(block.as_buffer(), "<i8").reshape(n, -1).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n] * len(sums), pa.int64()), pa.array(range(len(sums)), pa.int32()), pa.array(sums)],
                    ["n", "dimension", "total"])

    found = blocks.mapInArrow(run, "n long, dimension int, total long").groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("dimension").collect()
    return found[0]["n"] if found else 0, np.array([int(x["total"]) for x in found], object)


def bidiagonalised(products: Callable[[np.ndarray], tuple[np.ndarray, float]], n_dims: int, variance: float,
                   wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors (rows).

    ``products`` gives, for a vector p and u = Xp, Xᵀu and the squared length of u; ``variance`` is
    the sum of all squared singular values. Steps end when the wanted values have converged and
    what X holds beyond the steps taken is too little to hide another one.
    """
    rng = np.random.default_rng(7)
    right, makes, back = (np.zeros((n_dims, n_dims)) for _ in range(3))
    matrix = np.zeros((n_dims, n_dims))
    link, largest = 0.0, np.sqrt(variance)
    fresh = rng.normal(size=n_dims)
    for k in range(n_dims):
        for _ in range(2):
            fresh = fresh - right[:k].T @ (right[:k] @ fresh)
        right[k] = fresh / np.linalg.norm(fresh)
        p = right[k] - (link * makes[k - 1] if k else 0)
        returned, square = products(p)
        # Xᵀu of the earlier u is known, so that taking their share out of u needs no other scan.
        shared = makes[:k] @ returned
        p, returned = p - makes[:k].T @ shared, returned - back[:k].T @ shared
        length = np.sqrt(max(0.0, square - shared @ shared))
        if length > NO_VARIANCE * 1e-3 * largest:
            matrix[k, k], makes[k], back[k] = length, p / length, returned / length
        fresh = back[k] - matrix[k, k] * right[k]
        fresh = fresh - right[:k + 1].T @ (right[:k + 1] @ fresh)
        link = np.linalg.norm(fresh)
        left, values, turned = np.linalg.svd(matrix[:k + 1, :k + 1])
        rest = variance - (values ** 2).sum()
        least = values[wanted - 1] ** 2 if k + 1 >= wanted else 0.0
        if k + 1 == n_dims or rest <= max(CONVERGED * variance, least / 2) and (
                link * np.abs(left[k, :wanted]) <= CONVERGED * values[0]).all():
            return values[:wanted], turned[:wanted] @ right[:k + 1]
        if link <= NO_VARIANCE * 1e-3 * largest:
            # All that the start vector leads to is found: go on from another one.
            link, fresh = 0.0, rng.normal(size=n_dims)
        else:
            matrix[k, k + 1] = link
    raise ValueError("vectors without dimensions")


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of the distinct grid vectors in column ``vector``; repeated ones count once.

    Components without variance are left out, so equal vectors or none give no component.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "whitening")
    vectors.select("vector").distinct().mapInArrow(_packed, "n long, block binary").write.parquet(folder)
    blocks = spark.read.schema("n long, block binary").parquet(folder)
    n, sums = _exact_sums(blocks)
    n_dims = len(sums)
    model = Whitening(n, sums if max(map(abs, sums), default=0) >= 1 << 62 else sums.astype(np.int64),
                      np.zeros((0, n_dims)), np.zeros(0), np.zeros(0))
    variance = float(_summed(blocks, 1, lambda x: np.array([(model.centred(x) ** 2).sum()]))[0]) if n_dims else 0.0
    if not variance:
        return model

    def products(p: np.ndarray) -> tuple[np.ndarray, float]:
        def part(block: np.ndarray) -> np.ndarray:
            rows = model.centred(block)
            u = rows @ p
            return np.append(rows.T @ u, u @ u)

        found = _summed(blocks, n_dims + 1, part)
        return found[:-1], float(found[-1])

    values, found = bidiagonalised(products, n_dims, variance, min(components, n_dims))
    kept = values > NO_VARIANCE * values[0]
    signs = np.sign(found[np.arange(len(found)), np.abs(found).argmax(axis=1)])
    whole = Whitening(n, model.sums, (found * signs[:, None])[kept], values[kept] / np.sqrt(n),
                      values[kept] ** 2 / variance)
    size = len(whole.deviations)

    def moments(block: np.ndarray) -> np.ndarray:
        rows = whole.whitened(block)
        return (rows.T @ rows).ravel()

    covariance = _summed(blocks, size * size, moments).reshape(size, size) / n
    whole.identity_error = float(np.abs(covariance - np.eye(size)).max())
    return whole


def _square_sums(numbers: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; null if it does not fit 64 bits."""
    if numbers.dtype == object or int(np.abs(numbers).max(initial=0)) ** 2 * numbers.shape[1] >= 1 << 63:
        return [x if x < 1 << 63 else None for x in (numbers.astype(object) ** 2).sum(axis=1)]
    return (numbers ** 2).sum(axis=1).tolist()


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """row, whitened (one number a component) and deviation of every row of ``vectors``, which has row and vector.

    ``deviation`` is the exact squared distance between n times the vector and the sum of all n.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector")) if batch.num_rows else np.zeros((0, len(shared.value.sums)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(list(shared.value.whitened(rows)), pa.list_(pa.float64())),
                 pa.array(_square_sums(shared.value.from_mean(rows)), pa.int64())], ["row", "whitened", "deviation"])

    return vectors.mapInArrow(run, with_row(vectors, "whitened array<double>, deviation long"))
