"""Vectorised word handling over Arrow string columns.

A string column is one buffer of UTF-8 bytes and one of row offsets. All
functions here work on those buffers with numpy, so a task handles millions
of words without creating a Python object for each. Columns are read in
slices of bounded size; a single longer text is a slice of its own, because
texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_MULTIPLIER_A = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_B = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_LONG_WORD = 32


def with_row(rows: DataFrame, columns: str, first: str = "row") -> T.StructType:
    """The schema of column ``first`` of ``rows``, whatever names it holds, and of further ``columns``."""
    return T.StructType([rows.schema[first], *T.StructType.fromDDL(columns)])


def byte_table(ranges: Iterable[tuple[int, int]]) -> np.ndarray:
    """256 flags, true for the bytes of the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words between white space: every byte except space and \t \n \v \f \r.
NOT_SPACE = ~byte_table([(0x20, 0x20), (0x09, 0x0D)])

# Digits, lower-case letters and every byte of a character beyond ASCII.
_PLAIN = byte_table([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices of ``batch`` whose texts hold about ``max_bytes`` (one row at least)."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the rows' offsets in them; a null text is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each row's offsets in that list of words."""
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * _MULTIPLIER_B
    return x ^ (x >> _SHIFT)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _MULTIPLIER_A
    left = np.minimum(lengths, _LONG_WORD + 1)
    rows, at = np.arange(len(starts)), starts
    while len(rows):
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        mask = ~np.uint64(0) >> (np.uint64(64) - keep)
        hashes[rows] = _mixed(hashes[rows] * _MULTIPLIER_A + (eights[at] & mask))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return hashes


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive word hashes, by joining runs of doubled length."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    done, result, run, power = 0, None, words, 1
    while True:
        if length & power:
            result = run if result is None else joined(result[:len(run) - done], run[done:][:len(result)])
            done += power
        if done == length:
            return result[:len(words) - length + 1]
        run = joined(run[:-power], run[power:])
        power *= 2


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two neighbouring runs from the hashes of each; order matters."""
    n = min(len(left), len(right))
    return _mixed(left[:n] * _MULTIPLIER_A + right[:n])


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words without punctuation, A-Z in lower case, and each text's offsets in them."""
    data, offsets = text_buffer(texts)
    data = _LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, _PLAIN)
    return word_hashes(data, starts, ends), bounds
