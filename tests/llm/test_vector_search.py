"""Vector search: recall and exact scores against a search of all pairs."""

from __future__ import annotations

import numpy as np

from starmart.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[500:900] = vectors[100]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    rows = vector_search.nearest_neighbours(frame, "id % 100 = 0").collect()
    found, hits, wide = {}, 0, vectors.astype(float)
    for r in rows:
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 3000, 100))
    for query, ranks in found.items():
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        others = np.delete(np.arange(3000), query)
        want = others[np.lexsort((others, distance[others]))][:10]
        got = [ranks[i][0] for i in range(1, 11)]
        assert np.allclose([ranks[i][1] for i in range(1, 11)], distance[got], rtol=1e-12, atol=0)
        assert [(ranks[i][1], ranks[i][0]) for i in range(1, 11)] == sorted((s, v) for v, s in ranks.values())
        hits += len(set(want) & set(got))
    assert hits / (10 * len(found)) >= 0.9
    assert [found[100][i][0] for i in range(1, 11)] == list(range(500, 510)), "ties go to the smaller id"


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0]), (100, None), (200, [0.0, 0.0]), (300, [nan, 1.0]), (400, [inf, 1.0]),
            (500, [None, 1.0])]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 100 = 0").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [
        (0, 1, 2, 1.0), (0, 2, 1, 2 ** 0.5)]
    assert vector_search.nearest_neighbours(spark.createDataFrame(rows[3:], SCHEMA), "id % 100 = 0").collect() == []


def test_no_table_of_distances_or_batch_of_queries_is_large(monkeypatch):
    monkeypatch.setattr(vector_search, "BATCH_BYTES", 4096)
    vectors = np.random.default_rng(2).normal(size=(100, 4))
    parts = list(vector_search.bounded_slices(vectors, 64))
    assert all(8 * 64 * len(x) <= 4096 for x in parts) and np.array_equal(np.concatenate(parts), vectors)
    assert [len(x) for x in vector_search.bounded_slices(vectors[:3], 10_000)] == [1, 1, 1], "one row at least"
    index = vector_search.ListIndex(vectors[:40], np.ones(40, int), 1)
    assert np.array_equal(index.nearest(vectors), index.distances(vectors).argmin(axis=1))
