"""Periodic runs of words, found on a grammar of the texts.

A run is a stretch of words that repeats itself with a smallest period, several times
over, and that neither neighbouring word extends. Texts are first compressed by Re-Pair:
the most frequent pair of neighbouring symbols becomes a new symbol, over and over. What
is left of each text is then paired up to a single symbol. A run lies across the
border between the two halves of exactly one symbol that holds it as a whole, and a
symbol's runs are looked for once, however often it occurs. They are then written to all
places to which the symbols lead, and of intervals with one period the maximal ones stay.

All texts of a slice share one grammar. In each step all pairs that are more
frequent than the pairs they overlap are replaced at once, so that numpy does
the work for many texts together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import NOT_SPACE, slices, text_buffer, with_row, word_spans

LEAST_WORDS = 6
LEAST_REPEATS = 4

# Re-Pair ends when a step saves less than this share of all symbols.
LEAST_SAVED = 1 / 64
# Borders and periods are tried in groups of about so many.
TRIED_AT_ONCE = 1 << 20

# Two prime moduli below 2**32 for the hashes of word sequences, each with its base.
_HASHES = ((4294967291, 1103515245), (4294967279, 2654435769))


@dataclass
class Grammar:
    """Symbols as pairs of earlier symbols; those below ``n_words`` are words.

    ``first`` is a place where each symbol's words stand in the texts. ``roots`` has the text,
    place and symbol of every text that is not empty.
    """

    n_words: int
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    first: np.ndarray
    roots: tuple[np.ndarray, np.ndarray, np.ndarray]


def _same_next(keys: np.ndarray) -> np.ndarray:
    """For each place, how many places before it in a row have an equal key."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))


def _chosen_pairs(keys: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places of repeated pairs that are more frequent than the pairs they overlap."""
    found, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(found))
    # In a row of one symbol every other pair goes first.
    order = 2 * rank[which] + (_same_next(which) % 2 == 0)
    order[~inside | (counts[which] < 2)] = -1
    padded = np.concatenate([[-1], order, [-1]])
    return np.flatnonzero((order >= 0) & (order > padded[:-2]) & (order > padded[2:]))


def compressed(words: np.ndarray, bounds: np.ndarray) -> Grammar:
    """The grammar of texts that are given as word numbers, with the texts' ``bounds`` in them."""
    n_words = int(words.max(initial=-1)) + 1
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    symbols, places = words.astype(np.int64), np.arange(len(words))
    left, right, length, first = [], [], [np.ones(n_words, np.int64)], [np.zeros(n_words, np.int64)]
    count, repairing = n_words, True
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            break
        keys = symbols[:-1] * count + symbols[1:]
        if repairing:
            at = _chosen_pairs(keys, inside)
            repairing = len(at) > LEAST_SAVED * len(symbols)
        if not repairing:
            at = np.flatnonzero(inside & (_same_next(text)[:-1] % 2 == 0))
        new, index, which = np.unique(keys[at], return_index=True, return_inverse=True)
        left.append(new // count)
        right.append(new % count)
        lengths = np.concatenate(length)
        length = [lengths, lengths[left[-1]] + lengths[right[-1]]]
        first.append(places[at[index]])
        symbols[at] = count + which
        count += len(new)
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, places, text = symbols[stay], places[stay], text[stay]
    none = [np.zeros(0, np.int64)]
    return Grammar(n_words, *(np.concatenate(none + x) for x in (left, right, length, first)), (text, places, symbols))


class Sequences:
    """Words of which any two stretches can be compared at once, by hashes of about 64 bits."""

    def __init__(self, words: np.ndarray):
        self.words, self.tables = words, []
        for modulus, base in _HASHES:
            prime = np.uint64(modulus)
            powers = np.ones(1, np.uint64)
            while len(powers) <= len(words):
                step = np.uint64(pow(base, len(powers), modulus))
                powers = np.concatenate([powers, powers * step % prime])
            marks = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B1) % prime
            terms = marks * powers[:len(words)] % prime
            self.tables.append((prime, powers, np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])))

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``shift`` places on."""
        same = np.ones(len(at), bool)
        for prime, powers, sums in self.tables:
            here = (sums[at + length] - sums[at]) % prime * powers[shift] % prime
            same &= here == (sums[at + shift + length] - sums[at + shift]) % prime
        return same

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many places in a row, ``most`` at most, equal those ``shift`` on; backwards before ``at`` if ``step`` is -1."""
        done = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            more = done + (1 << bit)
            fits = np.flatnonzero(more <= most)
            start = at[fits] + done[fits] if step > 0 else at[fits] - more[fits]
            longer = fits[self.equal(start, shift[fits], np.full(len(fits), 1 << bit))]
            done[longer] = more[longer]
        return done


def border_runs(grammar: Grammar, sequences: Sequences) -> tuple[np.ndarray, ...]:
    """Symbol, first word in it, length and period of all runs across the border of the symbol's halves.

    With q the period, either the word q places before the border or the one at the border equals the
    one q places on, and so do q more words on one side of it. Few other periods pass both tests.
    """
    words, left = sequences.words, grammar.left
    most = grammar.length[grammar.n_words:] // LEAST_REPEATS
    most[grammar.length[grammar.n_words:] < LEAST_WORDS] = 0
    ends = np.cumsum(most)
    found = []
    low = 0
    while low < len(most):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + TRIED_AT_ONCE, side="right")))
        rule = np.repeat(np.arange(low, high), most[low:high])
        period = np.arange(len(rule)) - np.repeat(ends[low:high] - most[low:high] - (ends[low - 1] if low else 0), most[low:high]) + 1
        begin = grammar.first[grammar.n_words + rule]
        border, end = begin + grammar.length[left[rule]], begin + grammar.length[grammar.n_words + rule]
        for anchor in (border - period, border):
            ok = np.flatnonzero((anchor >= begin) & (anchor + period < end))
            ok = ok[words[anchor[ok]] == words[anchor[ok] + period[ok]]]
            at, q, a, b = anchor[ok], period[ok], begin[ok], end[ok]
            ahead, behind = at + 2 * q <= b, at - q >= a
            long_enough = np.zeros(len(ok), bool)
            long_enough[ahead] = sequences.equal(at[ahead], q[ahead], q[ahead])
            long_enough[behind] |= sequences.equal(at[behind] - q[behind], q[behind], q[behind])
            ok, at, q, a, b = (x[long_enough] for x in (ok, at, q, a, b))
            start = at - sequences.reach(at, q, at - a, -1)
            size = at + sequences.reach(at, q, b - q - at, 1) + q - start
            run = size >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q)
            found.append([x[run] for x in (rule[ok] + grammar.n_words, start - a, size, q)])
        low = high
    symbol, start, size, period = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else [
        np.zeros(0, np.int64)] * 4
    # The same stretch also repeats with each multiple of its smallest period.
    order = np.lexsort((period, size, start, symbol))
    symbol, start, size, period = (x[order] for x in (symbol, start, size, period))
    new = np.ones(len(symbol), bool)
    new[1:] = (np.diff(symbol) != 0) | (np.diff(start) != 0) | (np.diff(size) != 0)
    return symbol[new], start[new], size[new], period[new]


def _places(grammar: Grammar, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and symbol of every occurrence of the symbols flagged by ``wanted``."""
    leads, known = wanted.copy(), -1
    while known != (known := np.count_nonzero(leads)):
        leads[grammar.n_words:] |= leads[grammar.left] | leads[grammar.right]
    text, place, symbol = (x[leads[grammar.roots[2]]] for x in grammar.roots)
    while len(symbol):
        yield tuple(x[wanted[symbol]] for x in (text, place, symbol))
        deep = symbol >= grammar.n_words
        text, place, rule = text[deep], place[deep], symbol[deep] - grammar.n_words
        halves = grammar.left[rule], grammar.right[rule]
        text = np.concatenate([text, text])
        place = np.concatenate([place, place + grammar.length[halves[0]]])
        symbol = np.concatenate(halves)
        text, place, symbol = (x[leads[symbol]] for x in (text, place, symbol))


def runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first word in all words, length and period of every run, by text, first word and period."""
    grammar = compressed(words, bounds)
    symbol, start, size, period = border_runs(grammar, Sequences(words))
    wanted = np.zeros(len(grammar.length), bool)
    wanted[symbol] = True
    found = []
    for texts, places, symbols in _places(grammar, wanted) if len(symbol) else ():
        low, high = np.searchsorted(symbol, symbols), np.searchsorted(symbol, symbols, side="right")
        which = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
        found.append((np.repeat(texts, high - low), np.repeat(places, high - low) + start[which], size[which], period[which]))
    text, at, size, period = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else [
        np.zeros(0, np.int64)] * 4
    # Of intervals with one text and period, those inside another one are parts of its run.
    order = np.lexsort((-size, at, period, text))
    text, at, size, period = (x[order] for x in (text, at, size, period))
    group = np.concatenate([[0], np.cumsum((np.diff(text) != 0) | (np.diff(period) != 0))]) * (len(words) + 1)
    reached = np.maximum.accumulate(group[:len(at)] + at + size)
    whole = np.ones(len(at), bool)
    whole[1:] = (group[1:len(at)] + at[1:] + size[1:]) > reached[:-1]
    text, at, size, period = (x[whole] for x in (text, at, size, period))
    order = np.lexsort((period, at, text))
    return text[order], at[order], size[order], period[order]


def _numbered(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, their numbers (equal words have one), and each text's offsets in them."""
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype("<i4")
    words = pa.Array.from_buffers(pa.string(), len(starts), [
        None, pa.py_buffer(edges.tobytes()), pa.py_buffer(data[NOT_SPACE[data]].tobytes())])
    return words, words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words, numbers, bounds = _numbered(part.column("text"))
            text, at, size, period = runs(numbers, bounds)
            steps = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(steps, at + period, 1)
            np.add.at(steps, at + size, -1)
            stay = np.cumsum(steps[:-1]) == 0
            kept = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(stay)])[bounds].astype(np.int32), words.filter(pa.array(stay)))
            fields = pa.StructArray.from_arrays([pa.array(x) for x in (at - bounds[text], size, period)], ["start", "length", "period"])
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(np.diff(bounds), pa.int64()), pc.binary_join(kept, " "),
                 pa.ListArray.from_arrays(offsets, fields)], ["row", "n_words", "collapsed", "runs"])


def periodic_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """row (a struct of all columns but the text), n_words, runs and collapsed of every row of ``docs``.

    A run has the number of its first word (from 0), its length and its period in words, and is at
    least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods long. ``collapsed`` has the words, joined by one
    space, that no run repeats: of each run the first period stays, unless another run repeats it.
    Null and empty texts have no words and no runs; repeated rows each give a row.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    rows = docs.select(F.struct(*others, F.lit(None).cast("int").alias("_")).alias("row"),
                       F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(_read, with_row(rows, "n_words long, collapsed string, "
                                            "runs array<struct<start: bigint, length: bigint, period: bigint>>"))


def run_digests(found: DataFrame) -> DataFrame:
    """doc_id, number of runs, the most repetitive run, and digests of all runs and of the collapsed text.

    ``found`` is what ``periodic_runs`` gives for documents with a doc_id. The most repetitive run
    has the greatest length for its period; ties go to the first one, then to the shortest period.
    """
    most = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, r) -> if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
