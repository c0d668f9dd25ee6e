"""Document quality by co-training on two views.

One classifier reads the text, another only the metadata (source, language,
length). Labels are scarce, so the views teach each other in rounds: each judges
all documents without a label, and hands every label it is confident of to the other.

A view adds up two parts for each feature: a weight fitted to the labelled documents,
and how much more often the feature comes with one label than with the other among
all labels given so far. The second part needs only sums, which Spark makes, so it
grows with the corpus while the driver holds two numbers a feature. At the end both
views are calibrated on labelled documents set aside, and combined.

Both views use binary features with hashed numbers. The text view has the words
and bands of a few shares, such as those of repeated words or symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import byte_table, plain_words, slices, text_buffer, word_hashes, word_spans
from starmart.llm.language_id import follow_the_leader
from starmart.session import work_dir

FEATURES = 1 << 18
METADATA = ("source", "lang", "n_chars")

# The weights are fitted to at most about so many labelled documents.
LABELLED_ROWS = 4000

ROUNDS = 3
EPOCHS = 3
LASSO = 0.5
RIDGE = 0.05
# A view hands on a label that it holds for so likely, and for at most half as likely to be wrong as any label of the kind.
CONFIDENT = 0.95
# Documents that a feature must be seen in before its share counts much.
LEAST_SEEN = 2
# Counts that a task sends in one row.
BLOCK = 1 << 15

_BANDS = 20
_SYMBOLS = byte_table([(0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)])
_CAPITALS = byte_table([(0x41, 0x5A)])
_DIGITS = byte_table([(0x30, 0x39)])


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of all texts, one after the other, and each text's offsets in them."""
    data, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(data, offsets)
    raw = word_hashes(data, starts, ends)
    again = np.zeros(len(raw), bool)
    again[1:] = raw[1:] == raw[:-1]
    again[bounds[:-1][bounds[:-1] < len(raw)]] = False
    size, n_words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(bounds), 1)
    shares = [_sums(again, bounds) / n_words, np.diff(offsets) / n_words / 20]
    shares += [_sums(table[data], offsets) / size for table in (_SYMBOLS, _CAPITALS, _DIGITS)]
    bands = [np.minimum(np.ceil(share * _BANDS), _BANDS).astype(np.int64) + i * (_BANDS + 1)
             for i, share in enumerate(shares)]
    n_bands = len(bands) * (_BANDS + 1)
    words, bounds = plain_words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    numbers = (words % np.uint64(FEATURES - n_bands)).astype(np.int64) + n_bands
    keys = np.unique(np.concatenate([row * FEATURES + numbers, *(np.arange(len(texts)) * FEATURES + x for x in bands)]))
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)


def metadata_features(source: list, lang: list, n_chars: list) -> tuple[np.ndarray, np.ndarray]:
    """The features of each row's metadata, as ``text_features`` gives them."""
    found = []
    for s, l, n in zip(source, lang, n_chars):
        size = None if n is None else int(max(0, n)).bit_length()
        found += [xxhash.xxh64_intdigest(repr(x)) % FEATURES for x in (("source", s), ("lang", l), ("size", size))]
    return np.array(found, np.int64), np.arange(len(source) + 1) * 3


@dataclass
class QualityModel:
    """The weights of both views, and how their scores combine to log-odds."""

    text: np.ndarray
    metadata: np.ndarray
    mix: np.ndarray

    def chance(self, text_scores: np.ndarray, metadata_scores: np.ndarray) -> np.ndarray:
        odds = self.mix[0] + self.mix[1] * text_scores + self.mix[2] * metadata_scores
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _scores(weights: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _fitted(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    weights = follow_the_leader([(x, np.ones(len(x))) for x in rows], labels, 2, FEATURES, EPOCHS, LASSO)
    return (weights[:, 1] - weights[:, 0]).astype(np.float32)


def _combined(views: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Intercept and a weight for each view, by damped Newton steps of a ridged logistic regression."""
    spread = views.std(axis=0)
    scale = np.concatenate([[1.0], np.where(spread > 0, spread, 1.0)])
    x = np.column_stack([np.ones(len(labels)), views]) / scale
    mix, ridge = np.zeros(x.shape[1]), np.array([1e-3, *[RIDGE] * views.shape[1]])

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (x @ weights)).sum() + (ridge * weights ** 2).sum() / 2

    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ mix, -30, 30)))
        slope = x.T @ (labels - chance) - ridge * mix
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge), slope)
        while loss(mix + step) > loss(mix) and np.abs(step).max() > 1e-9:
            step /= 2
        mix += step
    return mix / scale


class _CoTraining:
    """The two views of one target: what the labelled documents and the labels given so far tell."""

    def __init__(self, views: tuple[list[np.ndarray], list[np.ndarray]], labels: np.ndarray):
        known = np.flatnonzero(labels >= 0)
        self.views, self.labels = [[rows[i] for i in known] for rows in views], labels[known]
        self.share = np.clip(self.labels.mean() if len(known) else 0.5, 1e-9, 1 - 1e-9)
        self.learns = len(np.unique(self.labels)) == 2
        if not self.learns:
            return
        aside = np.zeros(len(known), bool)
        for label in (0, 1):
            aside[np.flatnonzero(self.labels == label)[4::5]] = True
        self.judged = aside if len(np.unique(self.labels[aside])) == 2 else ~aside
        taught = np.flatnonzero(~aside)
        self.fitted = [_fitted([rows[i] for i in taught], self.labels[taught]) for rows in self.views]
        # Documents with each label, in all (the last place) and with each feature.
        self.own = np.zeros((2, 2, FEATURES + 1), np.int64)
        for view, rows in enumerate(self.views):
            for i in taught:
                self.own[view, self.labels[i], [*rows[i], FEATURES]] += 1
        self.learn(np.zeros_like(self.own))

    def learn(self, given: np.ndarray) -> None:
        """Weigh both views anew, with the sums of the labels that each was ``given`` by the other."""
        self.weights, self.starts = [], []
        for rows, fitted, seen in zip(self.views, self.fitted, self.own + given):
            share = seen[:, :-1].sum(axis=0) / seen[:, -1].sum()
            lift = np.log((seen[:, :-1] + LEAST_SEEN) / (seen[:, -1:] * share + LEAST_SEEN))
            parts = fitted, (lift[1] - lift[0]).astype(np.float32)
            mix = _combined(self._scored(rows, parts)[self.judged], self.labels[self.judged])
            self.weights.append((mix[1] * parts[0] + mix[2] * parts[1]).astype(np.float32))
            self.starts.append(mix[0])

    @staticmethod
    def _scored(rows: list[np.ndarray], weights: tuple) -> np.ndarray:
        return np.array([[w[x].sum(dtype=np.float64) for w in weights] for x in rows])

    def model(self) -> QualityModel:
        """Without labelled documents of both kinds the model gives every document the share of 1."""
        if not self.learns:
            none = np.zeros(FEATURES, np.float32)
            return QualityModel(none, none, np.array([np.log(self.share / (1 - self.share)), 0, 0]))
        scores = np.column_stack([self._scored(rows, (w,)) for rows, w in zip(self.views, self.weights)])
        return QualityModel(*self.weights, _combined(scores[self.judged], self.labels[self.judged]))


def _summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of one block of counts over all tasks that have sent some, a few at a time."""
    block, total = None, np.zeros(BLOCK, np.int64)
    for part in parts:
        for block, places, counts in zip(*(part.column(c).to_pylist() for c in ("block", "places", "counts"))):
            total[np.frombuffer(places, "<u2")] += np.frombuffer(counts, "<u4")
    yield pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int64()), pa.array([total.astype("<i8").tobytes()], pa.binary())], ["block", "sums"])


def _labels_given(docs: DataFrame, learners: list[_CoTraining]) -> np.ndarray:
    """Sums of the labels that the views are confident of, over all ``docs``, for the other view of each learner."""
    shape = (len(learners), 2, 2, FEATURES + 1)
    shared = docs.sparkSession.sparkContext.broadcast([(x.weights, x.starts, x.share) for x in learners])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for part in slices(batch, "words"):
                views = [_unpacked(part.column(c)) for c in ("words", "about")]
                for target, (weights, starts, share) in enumerate(shared.value):
                    for own in (0, 1):
                        odds = _scores(weights[own], *views[own]) + starts[own]
                        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                        features, bounds = views[1 - own]
                        for label, doubt, usual in ((0, chance, share), (1, 1 - chance, 1 - share)):
                            sure = doubt <= min(1 - CONFIDENT, usual / 2)
                            found = sums[target, 1 - own, label]
                            found[:-1] += np.bincount(features[np.repeat(sure, np.diff(bounds))], minlength=FEATURES)
                            found[-1] += np.count_nonzero(sure)
        at = np.flatnonzero(sums)
        counts = sums.ravel()[at].astype("<u4")
        blocks, first = np.unique(at // BLOCK, return_index=True)
        cuts = list(zip(first.tolist(), [*first[1:].tolist(), len(at)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks), pa.array([(at[a:b] % BLOCK).astype("<u2").tobytes() for a, b in cuts], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary())], ["block", "places", "counts"])

    found = docs.select("words", "about").mapInArrow(run, "block long, places binary, counts binary")
    found = found.groupBy("block").applyInArrow(_summed, "block long, sums binary").collect()
    sums = np.zeros((-(-np.prod(shape) // BLOCK), BLOCK), np.int64)
    for row in found:
        sums[row.block] = np.frombuffer(row.sums, "<i8")
    return sums.ravel()[:np.prod(shape)].reshape(shape)


def _part(rows: DataFrame, n: int, salt: str) -> DataFrame:
    """About ``n`` of ``rows``, picked by a hash of the id."""
    share = min(1.0, n / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 20)) < share * (1 << 20))


def _packed(features: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([features[a:b].astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_buffer(column)
    return np.frombuffer(data.tobytes(), "<i4"), bounds // 4


def _read_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            about = metadata_features(*(part.column(c).to_pylist() for c in METADATA))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), _packed(*text_features(part.column("text"))), _packed(*about)],
                ["doc_id", "words", "about"])


def fit(docs: DataFrame, labels: DataFrame, targets: list[str]) -> dict[str, QualityModel]:
    """A model for each of the 0/1 columns ``targets`` of ``labels``; null labels count as unknown.

    The views teach each other on every row of ``docs`` but those of the labelled
    sample; a repeated row counts as a document of its own. The features of all rows are
    written once, to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "quality_features")
    docs.select("doc_id", "text", *METADATA).mapInArrow(
        _read_features, "doc_id long, words binary, about binary").write.parquet(folder)
    rows = spark.read.parquet(folder)
    marked = _part(labels.select("doc_id", *(F.col(t).cast("int").alias(t) for t in targets)), LABELLED_ROWS, "labelled")
    known = rows.join(F.broadcast(marked), "doc_id").toArrow().to_pylist()
    known.sort(key=lambda x: (x["doc_id"], x["words"]))
    views = tuple([np.frombuffer(x[c], "<i4") for x in known] for c in ("words", "about"))
    learners = {t: _CoTraining(views, np.array([-1 if x[t] is None else x[t] for x in known], np.int64)) for t in targets}
    learning = [x for x in learners.values() if x.learns]
    others = rows.join(F.broadcast(marked.select("doc_id")), "doc_id", "left_anti")
    for _ in range(ROUNDS if learning else 0):
        for learner, given in zip(learning, _labels_given(others, learning)):
            learner.learn(given)
    return {t: learner.model() for t, learner in learners.items()}


def scored(docs: DataFrame, models: dict[str, QualityModel]) -> DataFrame:
    """doc_id and one chance from 0 to 1 for each of ``models``, for every row of ``docs``.

    A null text is scored like an empty one, null metadata as a value of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text = text_features(part.column("text"))
                metadata = metadata_features(*(part.column(c).to_pylist() for c in METADATA))
                chances = [m.chance(_scores(m.text, *text), _scores(m.metadata, *metadata))
                           for m in shared.value.values()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, chances)], ["doc_id", *models])

    rows = docs.select("doc_id", "text", *METADATA)
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"`{t}` double" for t in models))
