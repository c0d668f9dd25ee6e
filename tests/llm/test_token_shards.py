"""Wavelet matrices against plain arrays, and token files against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import token_shards
from starmart.llm.token_shards import WaveletMatrix


@pytest.mark.parametrize("size, n_planes", [(0, 16), (1, 16), (64, 2), (70, 3), (3000, 6), (500, 17)])
def test_wavelet_matrix(size, n_planes):
    kind = np.uint32 if n_planes > 16 else np.uint16
    tokens = np.random.default_rng(size).integers(0, 1 << n_planes, size).astype(kind)
    matrix = WaveletMatrix(size, WaveletMatrix.planes_of(tokens, n_planes))
    assert matrix.tokens().tolist() == tokens.tolist()
    assert [matrix[i] for i in range(min(size, 100))] == tokens[:100].tolist()
    for token in {0, 1, *tokens[:20].tolist()}:
        assert matrix.count(token) == (tokens == token).sum()
        assert matrix.places(token).tolist() == np.flatnonzero(tokens == token).tolist()


def test_files_hold_all_documents_in_order(spark, documents, no_documents, scratch, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start, counts = Tokenizer.from_file(path), 0, {}
    token_shards.write_shards(documents, f"{scratch}/shards", path)
    rows = {r.doc_id: r for r in token_shards.read_documents(spark, f"{scratch}/shards").collect()}
    for doc in documents.orderBy("doc_id").collect():
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 1]
        row = rows.pop(doc.doc_id)
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
        for token in (1, 320):
            counts[token] = counts.get(token, 0) + ids.count(token)
    assert not rows
    found = token_shards.token_counts(spark, f"{scratch}/shards", [1, 320]).collect()
    assert {r.token: r.n for r in found} == counts
    token_shards.write_shards(no_documents, f"{scratch}/none", path)
    assert token_shards.read_documents(spark, f"{scratch}/none").collect() == []
