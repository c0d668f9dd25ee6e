"""The mix of sources, counted word by word. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm import mixing


def test_targets_stop_at_twice_the_size():
    assert mixing.target_sizes([100, 100], [3, 1], 1.5) == [200, 100]
    assert mixing.target_sizes([100, 100, 400], [1, 1, 1], 1.5) == [200, 200, 500]
    assert mixing.target_sizes([10, 0, 30], [3, 1, 2], 1.0) == pytest.approx([20, 0, 20])
    assert mixing.target_sizes([], [], 1.5) == [] and mixing.target_sizes([0, 0], [3, 1], 1.5) == [0, 0]


def test_split_quotas_add_up():
    quotas = np.array([1000, 0, 37, 500_000])
    dealt = np.array(mixing.split_quotas(quotas, 7, np.random.default_rng(1)))
    assert dealt.shape == (7, 4) and (dealt >= 0).all() and (dealt.sum(axis=0) == quotas).all()
    assert np.ptp(dealt.sum(axis=1)) <= 1
    share = dealt[:, 3] / dealt.sum(axis=1)
    assert np.abs(share - share.mean()).max() < 0.01, "every shard is a sample of the whole mix"


@pytest.fixture(scope="module")
def corpus(spark):
    """A hot source, tiny ones, a null source, a very long text, and repeated rows; each word names its document."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        source = "hot" if i % 3 == 0 else rng.choice(["a", "é", "中", None])
        n = rng.choice([0, 1, 7, 80, 300]) if i != 6 else 30_000
        rows.append((i, " ".join(f"{i}.{j}" for j in range(n)) if i % 50 else None, source, "x"))
    rows += [(1000, "1000.0 1000.1 1000.2", "tiny", "x"), (None, "no.0 id.1", "a", "x")] + [(2000, "2000.0 2000.1", "twice", "x")] * 3
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, pieces string")


def test_targets_are_met_word_by_word(spark, corpus, monkeypatch):
    monkeypatch.setattr(mixing, "BIN_ROWS", 40)
    rows, docs = corpus
    mix = mixing.mixed(docs.repartition(5), [3, 1, 2], 1.5, shards=5)
    found = mix.collect()
    assert Counter(tuple(r.row) for r in found) == Counter(rows)
    sizes, taken, targets, source_sizes = Counter(), Counter(), {}, {}
    for r in found:
        assert r.size == len((r.row.text or "").split())
        sizes[r.row.source] += r.size
        taken[r.row.source] += sum(p.words for p in r.pieces)
        targets[r.row.source], source_sizes[r.row.source] = r.target, r.source_size
        words = Counter(i for p in r.pieces for i in range(p.start, p.start + p.words))
        assert all(0 <= i < r.size and n <= 2 for i, n in words.items())
    assert source_sizes == dict(sizes)
    names = sorted((s for s in sizes if s is not None)) + [None]
    want = mixing.target_sizes([sizes[s] for s in names], [[3, 1, 2][i % 3] for i in range(len(names))], 1.5)
    assert targets == pytest.approx(dict(zip(names, want)))
    for s in names:
        assert abs(taken[s] - targets[s]) <= 1 + 0.002 * sizes[s], s

    texts = mixing.shard_texts(mix).collect()
    by_shard = defaultdict(list)
    for r in texts:
        by_shard[r.shard].append(r.place)
    assert sorted(by_shard) == list(range(5)) and all(p == sorted(p) for p in by_shard.values())
    expected = Counter()
    for r in found:
        words = (r.row.text or "").split()
        for p in r.pieces:
            expected.update(words[p.start:p.start + p.words])
    assert Counter(w for r in texts for w in r.text.split()) == expected


def test_any_order_and_partitioning_gives_the_same_mix(corpus):
    _, docs = corpus
    runs = [sorted((repr(r.row), repr(r.pieces)) for r in mixing.mixed(x, [1, 2], 1.2).collect())
            for x in (docs.repartition(7), docs.orderBy("text").coalesce(1))]
    assert runs[0] == runs[1]


def test_no_documents_and_no_words(spark, no_documents):
    assert mixing.mixed(no_documents, [3, 1, 2], 1.5).collect() == []
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [(r.size, r.target, r.pieces) for r in mixing.mixed(blank, [3], 1.5).collect()] == [(0, 0.0, [])] * 2
