"""Removal of documents that contain passages of benchmark items.

Every slice of training documents gets a suffix array: the positions of its
words, sorted by the words that follow. Each different window of words with which a suffix of
the benchmark items begins is looked up in it by binary search. Places that follow each other, with
windows that do so in the benchmark too, are joined to the longest matches. A match
has the items of its windows as a set, so one that stands in many items or places is no more work.

Word numbers come from the benchmark's own vocabulary, and a word outside it is
zero. No match can contain a zero, so positions whose next words include one are
left out of the array. The benchmark is the query set: it is broadcast, and the documents are
never shuffled. Only a benchmark beyond ``BLOCK_BYTES`` is taken in several blocks, to bound the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import plain_words, slices, with_row

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20


@dataclass
class Windows:
    """Different windows of one size, as the range of keys that begin with them, and the set of items each stands in."""

    size: int
    low: np.ndarray
    high: np.ndarray
    item_set: np.ndarray


class Queries:
    """The windows of benchmark items, as word numbers, ready to be looked up."""

    def __init__(self, texts: pa.Array, window: int):
        words, bounds = plain_words(texts)
        lengths = np.diff(bounds)
        self.window = window
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        self.bits = int(len(self.vocabulary) + 1).bit_length()
        sizes = np.minimum(lengths, window)
        count = np.where(lengths > 0, lengths - sizes + 1, 0)
        item = np.repeat(np.arange(len(lengths)), count)
        at = bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        padded = np.concatenate([numbers.astype(np.uint64) + np.uint64(1), np.zeros(window, np.uint64)])
        self.shortest = int(sizes[lengths > 0].min(initial=window))
        self.groups, members = [], []
        # Pairs of whole windows that follow each other in some item.
        self.followed = np.zeros(0, np.int64)
        for size in np.unique(sizes[lengths > 0]).tolist():
            own = np.flatnonzero(sizes[item] == size)
            filled = [self.keys(padded, at[own], np.full(len(own), size), fill) for fill in (0, (1 << self.bits) - 1)]
            low, first, which = np.unique(filled[0], return_index=True, return_inverse=True)
            self.groups.append(Windows(size, low, filled[1][first], np.arange(len(low)) + sum(map(len, members))))
            pairs = np.unique(which * len(lengths) + item[own])
            members += np.split(pairs % len(lengths), np.flatnonzero(np.diff(pairs // len(lengths))) + 1)
            if size == window:
                next_to = (np.diff(at[own]) == 1) & (np.diff(item[own]) == 0)
                self.followed = np.unique(which[:-1][next_to] * len(low) + which[1:][next_to])
        # Windows that stand in the same items share one set.
        sets: dict[bytes, int] = {}
        numbers = np.array([sets.setdefault(x.tobytes(), len(sets)) for x in members], np.int64)
        self.sets = [np.frombuffer(x, np.int64) for x in sets]
        for group in self.groups:
            group.item_set = numbers[group.item_set]

    def keys(self, numbers: np.ndarray, at: np.ndarray, size: np.ndarray | None = None, fill: int = 0) -> np.ndarray:
        """The next ``window`` words from each position, as byte strings that sort like them.

        Beyond ``size`` words, ``fill`` takes a word's place.
        """
        per_part = 64 // self.bits
        parts = np.zeros((len(at), -(-self.window // per_part)), np.uint64)
        for i in range(self.window):
            word = numbers[at + i]
            if size is not None:
                word = np.where(i < size, word, np.uint64(fill))
            parts[:, i // per_part] = parts[:, i // per_part] << np.uint64(self.bits) | word
        return parts.astype(">u8").view(f"V{8 * parts.shape[1]}").ravel().view(f"S{8 * parts.shape[1]}")

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Words of each text, and text, first word, length and items of every match, by text."""
        words, bounds = plain_words(texts)
        n_words = np.diff(bounds)
        row = np.repeat(np.arange(len(n_words)), n_words)
        none = np.zeros(0, np.int64)
        if not self.groups or not len(words):
            return n_words, none, none, none, []
        number = np.searchsorted(self.vocabulary, words)
        number[self.vocabulary[np.minimum(number, len(self.vocabulary) - 1)] != words] = -1
        # A zero stands between texts, so that no match crosses their border.
        spaced = np.zeros(len(words) + len(n_words) + self.window, np.uint64)
        spaced[np.arange(len(words)) + row] = (number + 1).astype(np.uint64)
        unknown = np.concatenate([[0], np.cumsum(spaced == 0)])
        suffixes = np.flatnonzero(unknown[self.shortest:] == unknown[:-self.shortest])
        suffixes = suffixes[suffixes < len(spaced) - self.window]
        keys = self.keys(spaced, suffixes)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        found = [self._joined(group, suffixes, keys) for group in self.groups]
        place, length = (np.concatenate([x[i] for x in found]) for i in (0, 1))
        items = [x for _, _, own in found for x in own]
        spaced_bounds = bounds[:-1] + np.arange(len(bounds) - 1)
        row = np.searchsorted(spaced_bounds, place, side="right") - 1
        order = np.argsort(row, kind="stable")
        return n_words, row[order], (place - spaced_bounds[row])[order], length[order], [items[i] for i in order.tolist()]

    def _joined(self, group: Windows, suffixes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Place, length and items of the longest matches; no place holds two windows of one size."""
        first = np.searchsorted(keys, group.low, side="left")
        count = np.searchsorted(keys, group.high, side="right") - first
        which = np.repeat(np.arange(len(count)), count)
        place = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]]
        order = np.argsort(place, kind="stable")
        place, which = place[order], which[order]
        new = np.ones(len(place), bool)
        if group.size == self.window and len(self.followed):
            pairs = which[:-1] * len(group.low) + which[1:]
            at = np.minimum(np.searchsorted(self.followed, pairs), len(self.followed) - 1)
            new[1:] = (np.diff(place) != 1) | (self.followed[at] != pairs)
        heads = np.flatnonzero(new)
        sets = np.unique((np.cumsum(new) - 1) * len(self.sets) + group.item_set[which])
        own = np.split(sets % len(self.sets), np.searchsorted(sets, np.arange(1, len(heads)) * len(self.sets)))
        items = [self.sets[x[0]] if len(x) == 1 else np.unique(np.concatenate([self.sets[i] for i in x]))
                 for x in own[:len(heads)]]
        return place[heads], np.diff(np.append(heads, len(place))) - 1 + group.size, items


def _scan(queries, ids: pa.Array, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, row, start, length, items = queries.value.matches(part.column("text"))
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                item_ids = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, items)]).astype(np.int32),
                    ids.take(pa.array(np.concatenate([np.zeros(0, np.int64), *items]))))
                found = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(length, pa.int64()), item_ids],
                                                   ["start", "length", "item_ids"])
                columns = {"row": part.column("row"), "n_words": pa.array(n_words, pa.int64()),
                           "earlier": part.column("earlier"), "found": pa.ListArray.from_arrays(offsets, found)}
                if keep_text:
                    columns["text"] = part.column("text")
                yield pa.RecordBatch.from_pydict(columns)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None,
                      text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """row (a struct of ``columns``, all by default), n_words and matches of every row of ``docs``.

    A match has the ``start`` (first word in the document), the ``length`` in words and the ``item_ids`` that
    share a window of it. Upper and lower case A-Z are equal, punctuation is not looked at.
    A match holds ``window`` words at least, or a shorter item as a whole. Null and empty
    texts have no words and no matches, on either side; repeated items match alike.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    n_blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    item_type = items.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<start: bigint, length: bigint, item_ids: array<{item_type}>>>"
    chosen = [F.col(f"`{c}`") for c in columns or docs.columns]
    rows = docs.select(F.struct(*chosen).alias("row"), F.col(f"`{text_column}`").alias("text"),
                       F.expr(f"cast(array() as {kind})").alias("earlier"))
    for n in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == n).toArrow().combine_chunks()
        ids, texts = block.column("item_id"), block.column("text")
        ids, texts = (x.chunk(0) if x.num_chunks else pa.array([], x.type) for x in (ids, texts))
        queries = spark.sparkContext.broadcast(Queries(texts, window))
        last = n == n_blocks - 1
        rows = rows.mapInArrow(
            _scan(queries, ids, not last),
            with_row(rows, f"n_words long, earlier {kind}, found {kind}" + ", text string" * (not last)))
        rows = rows.select("row", "n_words", *["text"] * (not last), F.concat("earlier", "found").alias("earlier"))
    return rows.withColumnRenamed("earlier", "matches")


def words_hit(matches: str) -> Column:
    """The number of words inside any match of the column ``matches``."""
    return F.expr(f"""aggregate(
        array_sort(transform({matches}, m -> struct(m.start as start, m.start + m.length as stop))),
        struct(0L as stop, 0L as n),
        (a, m) -> struct(greatest(a.stop, m.stop) as stop,
                         a.n + greatest(0L, m.stop - greatest(a.stop, m.start)) as n),
        a -> a.n)""")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, columns as they are, that share no window of words with a benchmark item.

    Rows are told apart by ``id_column``; a null id is an id like any other.
    """
    found = benchmark_matches(docs, benchmark, [id_column], text_column, window).where("size(matches) > 0")
    found = found.select(F.col(f"row.`{id_column}`").alias("_contaminated")).distinct()
    return docs.join(found, docs[id_column].eqNullSafe(found["_contaminated"]), "left_anti")
