"""Periodic runs against a search with every period. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starmart.llm import periodic_runs


def slow(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j - i + q
            if n >= max(6, 4 * q) and not any(words[i:i + n - p] == words[i + p:i + n] for p in range(1, q)):
                found.add((i, n, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, n, q in runs for i in range(start + q, start + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_text(rng: random.Random) -> str:
    words: list[str] = []
    while len(words) < rng.choice([0, 10, 40, 120]):
        unit = [rng.choice(["a", "b", "é中", "A", "long-word", "."][:rng.choice([1, 2, 6])]) for _ in range(rng.randint(1, 7))]
        words += unit * rng.choice([1, 1, 2, 4, 5, 9])
        words = words[:len(words) - rng.randint(0, 2)]
    return rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n", "\t \r"]) for w in words)


def test_equals_a_search_with_every_period(spark):
    rng = random.Random(5)
    texts = [repetitive_text(rng) for _ in range(400)]
    texts += texts[:50] + [None, "", " \n", "one", "a " * 5, "a " * 6, "a b " * 4, "x y " * 7]
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    found = {r.row.doc_id: r for r in periodic_runs.periodic_runs(docs.repartition(3)).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = slow(words)
        assert [tuple(r) for r in found[i].runs] == want, text
        assert (found[i].n_words, found[i].row.runs) == (len(words), "kept")
        assert found[i].collapsed == collapsed(words, want)
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        d = digests[i]
        assert (d.n_runs, (d.start, d.length, d.period)) == (len(want), best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(collapsed(words, want).encode()).hexdigest()


def test_no_documents(spark, no_documents):
    assert periodic_runs.periodic_runs(no_documents).collect() == []


@pytest.mark.parametrize("words, run", [(np.zeros(200_000, int), (0, 200_000, 1)), (np.arange(200_001) % 777, (0, 200_001, 777))])
def test_very_long_runs(words, run):
    assert [tuple(int(y) for y in x) for x in zip(*periodic_runs.runs(words, np.array([0, len(words)])))] == [(0, *run)]


def test_each_symbol_is_a_pair_of_earlier_ones():
    words = np.array([1, 2, 1, 2, 1, 2, 0, 1, 2, 0, 3])
    grammar = periodic_runs.compressed(words, np.array([0, 7, 7, 11]))

    def spelled(symbol: int) -> list[int]:
        if symbol < grammar.n_words:
            return [symbol]
        i = symbol - grammar.n_words
        assert max(grammar.left[i], grammar.right[i]) < symbol
        return spelled(grammar.left[i]) + spelled(grammar.right[i])

    assert [(int(t), spelled(s)) for t, _, s in zip(*grammar.roots)] == [(0, words[:7].tolist()), (2, words[7:].tolist())]
    pairs = list(zip(grammar.left, grammar.right))
    assert (1, 2) == pairs[0] and len(set(pairs)) == len(pairs)
