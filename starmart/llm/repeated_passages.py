"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. The corpus is dealt into
slices of documents by a hash of their row:

1. Every slice sends the hashes of its windows, sorted and packed, to buckets
   by their leading bits. A hash is sent twice at most, so that no frequent
   passage piles up in one bucket.
2. A bucket confirms the hashes seen more than once and returns them to the
   slices they came from.
3. In each slice the confirmed windows join up to passages. They are compiled
   into one Aho-Corasick automaton, and all documents of the slice stream through
   it, which locates every occurrence. Words become two characters
   each, so the automaton matches whole words only.

The texts are shuffled once: steps 1 and 3 read the same exchange.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import sequence_hashes, slices, text_buffer, with_row, word_hashes, word_spans

WINDOW_WORDS = 35

# About so much text is one slice, and the hashes of so much are one bucket.
SLICE_TEXT_BYTES = 8 << 20
BUCKET_TEXT_BYTES = 16 << 20
# A hash is sent without its first byte, which its bucket tells.
_SENT_BYTES = 7
_LEAST_BUCKET_BITS = 8
_LOW, _HIGH = 0x8000, 0x10000
_SPACE = " \t\n\v\f\r"
_SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+")


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES].tobytes()


def _unpacked(blobs: list[bytes]) -> np.ndarray:
    sent = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, _SENT_BYTES)
    wide = np.zeros((len(sent), 8), np.uint8)
    wide[:, :_SENT_BYTES] = sent
    return wide.view("<u8").ravel()


def _words(docs: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Row slices of ``docs`` with the hashes of all their words and each row's offsets in them."""
    for batch in docs.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            data, offsets = text_buffer(part.column("text"))
            starts, ends, bounds = word_spans(data, offsets)
            yield part, word_hashes(data, starts, ends), bounds


def _whole(bounds: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Flags, for each word that could start a window, whether the window stays within one row."""
    flags = np.ones(max(0, n_words - window + 1), bool)
    for end in np.unique(bounds[1:]):
        flags[max(0, end - window + 1):end] = False
    return flags


def _window_hashes(window: int, bucket_bits: int):
    borders = np.arange(1 << bucket_bits, dtype=np.uint64) << np.uint64(64 - bucket_bits)

    def run(docs: pa.Table) -> pa.Table:
        found = [sequence_hashes(words, window)[_whole(bounds, len(words), window)]
                 for _, words, bounds in _words(docs)]
        hashes = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        third = np.zeros(len(hashes), bool)
        third[2:] = hashes[2:] == hashes[:-2]
        hashes = hashes[~third]
        edges = np.searchsorted(hashes, borders).tolist() + [len(hashes)]
        sent = [(b, _packed(hashes[x:y])) for b, (x, y) in enumerate(zip(edges, edges[1:])) if x < y]
        return pa.table({"bucket": pa.array([b for b, _ in sent], pa.int32()),
                         "slice": pa.array([docs.column("slice")[0].as_py()] * len(sent), pa.int64()),
                         "hashes": pa.array([x for _, x in sent], pa.binary())})

    return run


def _confirmed(bucket_bits: int):
    """Of one bucket, the hashes seen more than once, for each slice that has sent them."""

    def run(sent: pa.Table) -> pa.Table:
        blobs = sent.column("hashes").to_pylist()
        hashes = _unpacked(blobs)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        equal = ranked[1:] == ranked[:-1]
        again = np.zeros(len(hashes), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        ends = np.cumsum([len(x) // _SENT_BYTES for x in blobs])
        first_byte = np.uint64(sent.column("bucket")[0].as_py() >> bucket_bits - _LEAST_BUCKET_BITS) << np.uint64(56)
        found = [(hashes[end - len(x) // _SENT_BYTES:end][again[end - len(x) // _SENT_BYTES:end]] | first_byte)
                 for x, end in zip(blobs, ends.tolist())]
        kept = [i for i, x in enumerate(found) if len(x)]
        return pa.table({"slice": sent.column("slice").take(pa.array(kept, pa.int64())),
                         "hashes": pa.array([np.unique(found[i]).astype("<u8").tobytes() for i in kept], pa.binary())})

    return run


def covered_words(texts: list[str], starts: list[np.ndarray], window: int) -> list[np.ndarray]:
    """Flags of the words inside any occurrence of a passage.

    ``texts`` hold two characters a word; ``starts`` flag, for each text, the
    words at which a window starts that is known to recur.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for text, start in zip(texts, starts):
        edges = np.flatnonzero(np.diff(start, prepend=False, append=False)).reshape(-1, 2)
        for first, last in edges.tolist():
            automaton.add_word(text[2 * first:2 * (last + window - 1)])
    if len(automaton):
        automaton.make_automaton()
    covered = []
    for text in texts:
        steps = np.zeros(len(text) // 2 + 1, np.int64)
        if len(automaton):
            for end, length in automaton.iter(text):
                steps[(end + 1 - length) // 2] += 1
                steps[(end + 1) // 2] -= 1
        covered.append(np.cumsum(steps[:-1]) > 0)
    return covered


def _locate(window: int):
    def run(docs: pa.Table, confirmed: pa.Table) -> pa.Table:
        known = np.sort(np.frombuffer(b"".join(confirmed.column("hashes").to_pylist()), "<u8"))
        parts, texts, starts = [], [], []
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(w) for _, w, _ in _words(docs))]))
        for part, words, bounds in _words(docs):
            hashes = sequence_hashes(words, window)
            at = np.searchsorted(known, hashes)
            recurs = np.zeros(len(words), bool)
            if len(known):
                confirmed_here = known[np.minimum(at, len(known) - 1)] == hashes
                recurs[:len(hashes)] = confirmed_here & _whole(bounds, len(words), window)
            ids = np.searchsorted(vocabulary, words).astype(np.int64)
            letters = np.stack([ids // _LOW, ids % _LOW + _HIGH], axis=1).astype("<u4")
            parts.append(part)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                texts.append(letters[a:b].tobytes().decode("utf-32-le"))
                starts.append(recurs[a:b])
        covered = iter(covered_words(texts, starts, window))
        out = []
        for part in parts:
            removed = [next(covered) for _ in range(part.num_rows)]
            kept = ["".join(compress(_SPACED_WORD.findall(text), (~flags).tolist())).lstrip(_SPACE)
                    if flags.any() else text for text, flags in zip(part.column("text").to_pylist(), removed)]
            counts = [pa.array([f(x) for x in removed], pa.int64()) for f in (len, np.count_nonzero)]
            out.append(pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(kept, pa.string()), *counts], ["row", "kept", "n_words", "n_removed"]))
        return pa.Table.from_batches(out)

    return run


def without_repeats(docs: DataFrame, text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Every row of ``docs`` without the words of windows that also start anywhere else.

    The result has ``row`` (a struct of all columns but the text), ``kept`` (the
    text without those words and the white space before them), ``n_words`` and ``n_removed``. Windows
    are judged on the input: all occurrences go, the first one too. A null or
    empty text has no words; a text shorter than a window keeps all; repeated rows
    count as documents of their own, and no column name can clash.
    """
    text_bytes = docs.agg(F.sum(F.octet_length(F.col(f"`{text_column}`")))).first()[0] or 0
    n_slices = 1 + text_bytes // SLICE_TEXT_BYTES
    bucket_bits = max(_LEAST_BUCKET_BITS, (text_bytes // BUCKET_TEXT_BYTES).bit_length())
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    rows = docs.select(F.struct(*others, F.lit(None).cast("int").alias("_")).alias("row"),
                       F.col(f"`{text_column}`").alias("text"))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("row", F.length("text")), F.lit(n_slices)))
    sent = rows.groupBy("slice").applyInArrow(
        _window_hashes(window, bucket_bits), "bucket int, slice long, hashes binary")
    confirmed = sent.groupBy("bucket").applyInArrow(_confirmed(bucket_bits), "slice long, hashes binary")
    return rows.groupBy("slice").cogroup(confirmed.groupBy("slice")).applyInArrow(
        _locate(window), with_row(rows, "kept string, n_words long, n_removed long"))
