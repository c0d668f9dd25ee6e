"""Approximate nearest neighbours with an adaptive scan over dimensions.

Vectors are dealt to lists by their nearest centre, rotated at random, and
packed in blocks that store one dimension after the other. A query visits the
nearest lists. There, the distances of all candidates grow by a few dimensions at a
time: after a random rotation, part of the dimensions estimates the whole
distance, and a candidate is abandoned as soon as a hypothesis test says that
it lies beyond the best ones found. The survivors' distances are computed from
the original vectors in double precision.

A list with very many vectors is several blocks, and so are its queries; the
two sides meet in a join on the list that adaptive execution can split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import work_dir

NEIGHBOURS = 10

# The centres are fitted to at most so many vectors; all vectors are indexed.
SAMPLE_ROWS = 20_000
MOST_LISTS = 4096

# As many lists are visited as hold this share of the true neighbours of so
# many sampled vectors within the sample.
AIMED_RECALL = 0.97
MEASURED_QUERIES = 200

BLOCK_ROWS = 4096
# No table of distances, and no batch of queries sent to lists, takes more memory; a single query may.
BATCH_BYTES = 16 << 20
COLUMN_BLOCK = 16
# Larger values abandon later and miss less.
SIGNIFICANCE = 2.1


@dataclass
class ListIndex:
    """The centres of the lists, how many vectors each holds, and how many a query visits."""

    centres: np.ndarray
    sizes: np.ndarray
    visited: int

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centres ** 2).sum(axis=1) - 2 * vectors @ self.centres.T

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each vector."""
        parts = [self.distances(x).argmin(axis=1) for x in bounded_slices(vectors, len(self.centres))]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def probes(self, vectors: np.ndarray, neighbours: int) -> list[np.ndarray]:
        """The lists that each query visits: the nearest ones, and more until they hold enough vectors."""
        order = np.argsort(self.distances(vectors), axis=1, kind="stable")
        held = np.cumsum(self.sizes[order], axis=1)
        enough = (held <= neighbours).sum(axis=1) + 1
        return [row[:max(self.visited, n)] for row, n in zip(order, enough.tolist())]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def bounded_slices(vectors: np.ndarray, numbers: int) -> Iterator[np.ndarray]:
    """Row slices for which ``numbers`` 8-byte numbers a row fit ``BATCH_BYTES``."""
    step = max(1, BATCH_BYTES // (8 * max(1, numbers)))
    return (vectors[at:at + step] for at in range(0, len(vectors), step))


def fit_centres(sample: np.ndarray, n_lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``n_lists`` groups by Lloyd's method; an empty group keeps its centre."""
    centres = sample[np.random.default_rng(5).permutation(len(sample))[:n_lists]].copy()
    for _ in range(rounds):
        nearest = ListIndex(centres, np.zeros(0), 1).nearest(sample)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def needed_visits(index: ListIndex, sample: np.ndarray, neighbours: int) -> int:
    """How many lists, nearest first, hold ``AIMED_RECALL`` of the neighbours of sampled vectors.

    The sample is thinner than the whole, so its neighbours lie further apart
    and the answer errs on the side of more visits.
    """
    queries = sample[:MEASURED_QUERIES]
    apart = (sample ** 2).sum(axis=1) - 2 * queries @ sample.T
    nearest = np.argsort(apart, axis=1, kind="stable")[:, :neighbours + 1]
    held_by = index.nearest(sample)
    visit = np.argsort(np.argsort(index.distances(queries), axis=1, kind="stable"), axis=1)
    visits = np.take_along_axis(visit, held_by[nearest], axis=1)
    return int(np.quantile(visits, AIMED_RECALL, method="higher")) + 1


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vector of the rows with a finite, non-zero vector of the most common length."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where("vector is not null and forall(vector, x -> x is not null and not isnan(x) "
                      "and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes["n"] if sizes else 0))


def abandoning_scan(query: np.ndarray, rotated: np.ndarray, neighbours: int) -> np.ndarray:
    """Positions of the candidates that no test has abandoned; ``rotated`` has a row for each dimension."""
    n_dims, n = rotated.shape
    alive = np.arange(n)
    if n <= neighbours:
        return alive
    partial = ((rotated[:COLUMN_BLOCK] - query[:COLUMN_BLOCK, None]) ** 2).sum(axis=0)
    best, slack = np.inf, 1e-5 * (query ** 2).sum()
    for seen in range(COLUMN_BLOCK, n_dims, COLUMN_BLOCK):
        front = alive[np.argpartition(partial, neighbours)[:2 * neighbours]] if len(alive) > neighbours else alive
        whole = ((rotated[:, front] - query[:, None]) ** 2).sum(axis=0)
        if len(front) >= neighbours:
            best = min(best, np.partition(whole, neighbours - 1)[neighbours - 1] + slack)
        near = partial * (n_dims / seen) <= best * (1 + SIGNIFICANCE / np.sqrt(seen)) ** 2
        alive, partial = alive[near], partial[near]
        step = slice(seen, seen + COLUMN_BLOCK)
        partial = partial + ((rotated[step, alive] - query[step, None]) ** 2).sum(axis=0)
    return alive[partial <= best]


def _packed(rotation: np.ndarray | None):
    """One row of a list's vectors: their ids, the vectors, and their rotated dimensions one after the other."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        vectors = _matrix(rows.column("vector").combine_chunks())
        columns = {"list": rows.column("list")[:1],
                   "ids": pa.array([rows.column("id").to_numpy().astype("<i8").tobytes()]),
                   "vectors": pa.array([vectors.astype("<f8").tobytes()])}
        if rotation is not None:
            columns["rotated"] = pa.array([np.ascontiguousarray((vectors @ rotation).T, "<f4").tobytes()])
        return pa.table(columns)

    return run


def _search(rotation: np.ndarray, neighbours: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_dims = len(rotation)
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], "<i8") for c in ("ids", "query_ids"))
                vectors, queries = (np.frombuffer(row[c], "<f8").reshape(-1, n_dims) for c in ("vectors", "queries"))
                rotated = np.frombuffer(row["rotated"], "<f4").reshape(n_dims, -1)
                found = []
                for query_id, query, turned in zip(query_ids, queries, (queries @ rotation).astype(np.float32)):
                    alive = abandoning_scan(turned, rotated, neighbours + 1)
                    alive = alive[ids[alive] != query_id]
                    distance = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
                    best = np.lexsort((ids[alive], distance))[:neighbours]
                    found.append((np.full(len(best), query_id), ids[alive][best], distance[best]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, is_query, id_column: str = "vec_id", vector_column: str = "embedding",
                       neighbours: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of the vectors found nearest to each query.

    Queries are the rows for which the condition ``is_query`` (on column ``id``) holds; the
    candidates are all other rows. The score is the Euclidean distance, ties go to the
    smaller id, and a query has fewer neighbours only if there are no more vectors.
    Vectors that are null, zero, or hold a null or non-finite component take no part, nor do those
    whose length is not the most common one.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector_column)
    n_rows = rows.count()
    share = min(1.0, SAMPLE_ROWS / max(1, n_rows))
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit("centres")), F.lit(1 << 20)) <= share * (1 << 20))
    sample = np.array([x["vector"] for x in sample.select("vector").limit(SAMPLE_ROWS).collect()], np.float64)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_dims = sample.shape[1]
    centres = fit_centres(sample, min(MOST_LISTS, max(1, int(np.sqrt(n_rows)))))
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(n_dims, n_dims)))[0]
    index = ListIndex(centres, np.zeros(len(centres), np.int64), 1)
    index.visited = needed_visits(index, sample, neighbours) if len(sample) else 1

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = index.nearest(_matrix(batch.column("vector"))) if batch.num_rows else []
            yield batch.append_column("list", pa.array(nearest, pa.int64()))

    folder = work_dir(spark, "vector-lists")
    rows.mapInArrow(assign, "id long, vector array<double>, list long").write.parquet(folder)
    listed = spark.read.schema("id long, vector array<double>, list long").parquet(folder)
    for row in listed.groupBy("list").count().collect():
        index.sizes[row["list"]] = row["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A query goes to all lists at most, each time with its vector.
            at, vectors = 0, _matrix(batch.column("vector")) if batch.num_rows else np.zeros((0, n_dims))
            for part in bounded_slices(vectors, len(centres) * (n_dims + 2)):
                yield from probed(batch.slice(at, len(part)), index.probes(part, neighbours + 1))
                at += len(part)

    def probed(queries: pa.RecordBatch, lists: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        which = pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists]))
        yield pa.RecordBatch.from_arrays(
            [queries.column("id").take(which), queries.column("vector").take(which),
             pa.array(np.concatenate(lists).astype(np.int64))], ["id", "vector", "list"])

    def blocks(frame: DataFrame, turned: np.ndarray | None) -> DataFrame:
        sizes = frame.groupBy("list").agg((F.count(F.lit(1)) / BLOCK_ROWS).alias("full"))
        dealt = frame.join(F.broadcast(sizes), "list").withColumn(
            "block", F.pmod(F.xxhash64("id"), F.ceil("full").cast("long"))).drop("full")
        kind = "list long, ids binary, vectors binary" + ", rotated binary" * (turned is not None)
        return dealt.groupBy("list", "block").applyInArrow(_packed(turned), kind)

    queries = listed.where(is_query).select("id", "vector").mapInArrow(
        probe, "id long, vector array<double>, list long")
    pairs = blocks(listed, rotation).join(
        blocks(queries, None).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}), "list").drop("list")
    found = pairs.mapInArrow(_search(rotation, neighbours), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
