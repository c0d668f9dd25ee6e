"""Removal of repeated passages against a plain count of all windows."""

from __future__ import annotations

from collections import Counter

import pytest

from starmart.llm import repeated_passages


def slow(texts: list[str | None], window: int) -> list[list[str]]:
    """The words that stay of each text."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append([x.decode() for i, x in enumerate(w) if i not in gone])
    return kept


@pytest.mark.parametrize("window", [1, 2, 35])
def test_equals_a_count_of_all_windows(documents, window):
    docs = documents.orderBy("doc_id").collect()
    rows = {r.row.doc_id: r for r in repeated_passages.without_repeats(documents, window=window).collect()}
    assert len(rows) == len(docs)
    for doc, kept in zip(docs, slow([d.text for d in docs], window)):
        row = rows[doc.doc_id]
        assert (row.kept or "").encode().split() == [x.encode() for x in kept]
        assert row.n_words - row.n_removed == len(kept)
        if not row.n_removed:
            assert row.kept == doc.text, "a text without repeats stays as it is"


def test_more_partitions_than_buckets(spark, documents):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    want = sorted(tuple(r) for r in repeated_passages.without_repeats(documents).select("row.doc_id", "n_removed").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        found = repeated_passages.without_repeats(documents).select("row.doc_id", "n_removed")
        assert sorted(tuple(r) for r in found.coalesce(4).collect()) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_clashing_names_repeated_rows_and_no_rows(spark, no_documents):
    line = " ".join(map(str, range(40)))
    rows = spark.createDataFrame([(1, line, "a", 5)] * 2 + [(2, "short", "b", 6)], "slice long, text string, kept string, n_words long")
    found = repeated_passages.without_repeats(rows).collect()
    assert sorted((r.row.slice, r.row.kept, r.row.n_words, r.n_removed, r.kept) for r in found) == [
        (1, "a", 5, 40, ""), (1, "a", 5, 40, ""), (2, "b", 6, 0, "short")]
    assert repeated_passages.without_repeats(no_documents).collect() == []
