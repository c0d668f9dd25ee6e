"""Benchmark matches against a plain search for every window. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from starmart.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(text: str | None, items: list[tuple], window: int) -> tuple[int, int, set]:
    own, wanted = words(text), defaultdict(set)
    for item_id, item in items:
        w = words(item)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            wanted[tuple(w[i:i + n])].add(item_id)
    hit, found = set(), set()
    for n in {len(x) for x in wanted}:
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in wanted:
                hit.update(range(i, i + n))
                found |= wanted[tuple(own[i:i + n])]
    return len(own), len(hit), found


def texts(rng: random.Random, n: int, lengths: list[int]) -> list[tuple]:
    return [(i, " ".join(rng.choices(["a", "B", "c", "d é", "x-y", "1"], k=rng.choice(lengths)))) for i in range(n)]


@pytest.mark.parametrize("window, block", [(4, 4 << 20), (4, 200), (10, 100)])
def test_equals_a_search_for_every_window(spark, monkeypatch, window, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    rng = random.Random(window)
    docs = texts(rng, 150, [0, 1, 3, 9, 10, 30, 60]) + [(900, None), (901, "")]
    items = texts(rng, 25, [2, 4, 5, 10, 12, 30]) + [(77, None), (78, "!!"), (3, "a a a a")]
    found = decontamination.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        ["doc_id"], window=window).select("row.doc_id", "n_words", "matches", decontamination.words_hit("matches").alias("n_hit")).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.n_words, r.n_hit, {i for m in r.matches for i in m.item_ids}) == slow(dict(docs)[r.doc_id], items, window)


def test_longest_match_and_removal(spark, no_documents):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, f"Start here: {passage.upper()}, end", 1), (2, "clean text", 2), (3, None, 3)], "doc_id long, text string, matches int")
    items = spark.createDataFrame([(5, f"question {passage} answer")], "item_id long, text string")
    match, = decontamination.benchmark_matches(docs, items).where("row.doc_id = 1").first().matches
    assert (match.item_ids, match.start, match.length) == ([5], 2, 25)
    kept = decontamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert decontamination.without_contaminated(docs, items.limit(0)).count() == 3
    assert decontamination.without_contaminated(no_documents, items).collect() == []


def test_equal_words_and_many_equal_items_are_few_matches():
    texts = pa.array(["same " * 100_000, "x " + "same " * 12])
    windows = decontamination.Queries(pa.array(["same " * 1000] * 300 + ["same same x"]), 10)
    n_words, row, start, length, items = windows.matches(texts)
    assert n_words.tolist() == [100_000, 13] and row.tolist() == [0, 1]
    assert start.tolist() == [0, 1] and length.tolist() == [100_000, 12] and [x.tolist() for x in items] == [list(range(300))] * 2


def test_digests_of_the_whole_job(spark, scratch):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"a {passage} b"), (2, None), (3, "short item"), (4, "clean")]
    items = [("q10", passage), ("q9", f"{passage} more"), ("s", "Short, ITEM"), ("none", None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_contamination(spark, scratch).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: (14, 12, 2, sha("q10,q9"), True), 2: (0, 0, 0, sha(""), False),
                     3: (2, 2, 1, sha("s"), True), 4: (1, 0, 0, sha(""), False)}
