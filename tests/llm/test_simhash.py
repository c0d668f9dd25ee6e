"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from starmart.llm import simhash


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "One two", "A b C d É", "a a a a a a", "x y z " * 50])
def test_fingerprint_is_the_majority_of_the_shingle_hashes(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def smallest_reachable(bits: list[int], ids: list[int], radius: int) -> list[int]:
    found = list(ids)
    for _ in bits:
        found = [min(found[j] for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= radius) for i in range(len(bits))]
    return found


def test_linked_joins_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    bits = np.array([c ^ np.uint64(1 << int(rng.integers(64))) ^ np.uint64(1 << int(rng.integers(64)))
                     for c in np.repeat(centres, 8)], np.uint64)
    bits = bits[np.argsort(np.bitwise_count(bits), kind="stable")]
    want = smallest_reachable([int(x) for x in bits], list(range(len(bits))), 2)
    for tile in (3, 1024):
        label = simhash.linked(bits, np.bitwise_count(bits).astype(int), 2, tile)
        assert label.tolist() == want


@pytest.mark.parametrize("radius", [0, 2, 9])
def test_components_equal_all_pairs(documents, radius):
    rows = simhash.near_duplicates(documents, max_distance=radius).orderBy("doc_id").collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert [int(r.fingerprint, 16) for r in rows] == [slow_fingerprint(texts[r.doc_id]) for r in rows]
    bits = [int(r.fingerprint, 16) for r in rows]
    assert [r.component_id for r in rows] == smallest_reachable(bits, [r.doc_id for r in rows], radius)


def test_empty_table_and_repeated_rows(spark, no_documents):
    assert simhash.near_duplicates(no_documents).collect() == []
    twice = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (9, None)], "doc_id long, text string")
    assert sorted(r.component_id for r in simhash.near_duplicates(twice).collect()) == [7, 7, 9]
