"""Byte-pair encoding against the tokenizers library, and the way back."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import bpe


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_library(path):
    library, rng = Tokenizer.from_file(path), random.Random(1)
    letters = "abcABC '’̀éİΣΑς123½٣\x1c\x1d\x00\x7f\x85 　!?<>|\n\t🎉中文ßﬁ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(800)]
    texts += ["it's <|endoftext|>'ll", "x<|startoftext|><|endoftext|>y", "DON'T we'LL", "a" * 3000 + "thing" * 900, ""]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text, path) == ids, text
        assert bpe.decode(ids, path) == library.decode(ids, skip_special_tokens=False)


def test_scan_and_heap_merge_alike(path):
    merges, rng = bpe._encoder(path)[0].word_ids.__self__, random.Random(2)
    for _ in range(200):
        parts = [merges.vocabulary[c] for c in rng.choices("aabethin", k=rng.randint(1, 60))]
        assert merges._scan(list(parts)) == merges._heap(list(parts))


def test_a_full_memory_changes_nothing(path, monkeypatch):
    text = "many different words in one short text, many in one " * 3
    want = bpe.encode(text, path)
    monkeypatch.setattr(bpe._encoder(path)[0], "remembered", 2)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 2)
    assert [bpe.encode(text, path) for _ in range(3)] == [want] * 3


def test_documents(documents, no_documents, path):
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in bpe.token_digests(bpe.encode_documents(documents, path), keep=["ids"]).collect()}
    for doc in documents.collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        row = rows[doc.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.encode_documents(no_documents, path).collect() == []
