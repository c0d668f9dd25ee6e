"""Language identification with a sparse linear model over character n-grams.

Features are the relative frequencies of hashed character n-grams, weighted by
their inverse document frequency over all labelled texts. A multinomial
logistic regression is fitted to a bounded sample of labelled texts with
follow-the-regularised-leader updates; the elastic-net penalties keep most
weights at zero. A temperature fitted on rows set aside turns its scores into
probabilities. As relative frequencies are linear, a text's scores are the mean
weights of its n-grams, and scoring needs no feature vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow_text import SLICE_BYTES, slices, text_buffer, with_row

UNDETERMINED = "und"
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)

# About so many labelled texts of each language are used to fit the weights.
SAMPLE_PER_LANGUAGE = 500

EPOCHS = 4
LEARNING_RATE = 0.5
SMOOTHING = 1.0
LASSO = 0.02
RIDGE = 0.1
SCALE = 30.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point the number of its lower-case letter, or zero if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each order the buckets of the n-grams from each character on, the texts' offsets and letter counts.

    Anything between words counts as one space. N-grams that would cross the
    end of a text are in the extra bucket ``BUCKETS``.
    """
    data, offsets = text_buffer(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = _letters()[codes]
    keep = letters != 0
    n_letters = np.diff(np.concatenate([[0], np.cumsum(keep)])[characters])
    keep[1:] |= letters[:-1] != 0
    starts = characters[:-1][characters[:-1] < len(codes)]
    keep[starts] = letters[starts] != 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[characters]
    letters = np.concatenate([letters[keep], np.zeros(max(ORDERS), np.uint32)]).astype(np.uint64)
    size, found = int(bounds[-1]), []
    for order in ORDERS:
        mixed = np.full(size, order, np.uint64)
        for i in range(order):
            mixed = (mixed ^ letters[i:size + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        buckets = (mixed >> np.uint64(40)).astype(np.int64) % BUCKETS
        for i in range(1, order):
            ends = bounds[1:] - i
            buckets[ends[ends >= 0]] = BUCKETS
        found.append(buckets)
    return found, bounds, n_letters


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            found, bounds, _ = ngrams(part.column("text"))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                seen = np.zeros(BUCKETS + 1, bool)
                for buckets in found:
                    seen[buckets[a:b]] = True
                counts += seen
    used = np.flatnonzero(counts[:-1])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "texts"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found, bounds, _ = ngrams(part.column("text"))
            packed = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                buckets, counts = np.unique(np.concatenate([x[a:b] for x in found]), return_counts=True)
                inside = buckets < BUCKETS
                packed.append((buckets[inside].astype("<i4").tobytes(), counts[inside].astype("<i4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array([x for x, _ in packed], pa.binary()),
                 pa.array([x for _, x in packed], pa.binary())], ["lang", "buckets", "counts"])


@dataclass
class LanguageModel:
    """The languages, the weight of each bucket for each of them, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores = scores / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The scores of each text, and whether it has any letter."""
        found, bounds, n_letters = ngrams(texts)
        total = np.zeros((len(texts), len(self.languages)), np.float64)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            for buckets in found:
                total[filled] += np.add.reduceat(self.weights[buckets], bounds[:-1][filled], axis=0)
        counts = sum(np.maximum(np.diff(bounds) - order + 1, 0) for order in ORDERS)
        return total / np.maximum(counts, 1)[:, None], n_letters > 0


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int,
                      n_features: int, epochs: int = EPOCHS, lasso: float = LASSO) -> np.ndarray:
    """Weights of a multinomial logistic regression on sparse ``rows`` of (features, values).

    Each feature keeps the sum of its gradients and of their squares, from
    which its weight follows in closed form; within the lasso penalty it is zero.
    """
    leader = np.zeros((n_features, n_labels))
    squares = np.zeros((n_features, n_labels))

    def weights(at=slice(None)) -> np.ndarray:
        z = leader[at]
        return -np.sign(z) * np.maximum(np.abs(z) - lasso, 0) / (
            (SMOOTHING + np.sqrt(squares[at])) / LEARNING_RATE + RIDGE)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features, values = rows[i]
            now = weights(features)
            scores = values @ now
            chance = np.exp(scores - scores.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            gradient = values[:, None] * chance
            grown = squares[features] + gradient ** 2
            leader[features] += gradient - (np.sqrt(grown) - np.sqrt(squares[features])) / LEARNING_RATE * now
            squares[features] = grown
    return weights()


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``labelled``; rows without a text or a language are left out.

    Document frequencies count every labelled text. The weights are fitted to
    about ``per_language`` texts of each language, picked by a hash of the id.
    Without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    sizes = {lang: n for lang, n in rows.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32))
    counted = rows.select("text").mapInArrow(_document_counts, "bucket long, texts long")
    counted = counted.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    texts = np.zeros(BUCKETS)
    texts[counted["bucket"].to_numpy()] = counted["texts"].to_numpy()
    rarity = np.log((1 + sum(sizes.values())) / (1 + texts)) + 1

    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))[F.col("lang")]
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < share).select("text", "lang").mapInArrow(
        _features, "lang string, buckets binary, counts binary").toArrow().to_pylist()
    if not sample:
        sample = rows.limit(per_language).select("text", "lang").mapInArrow(
            _features, "lang string, buckets binary, counts binary").toArrow().to_pylist()
    languages = sorted({x["lang"] for x in sample})
    sample.sort(key=lambda x: (x["lang"], x["buckets"], x["counts"]))
    vectors = []
    for x in sample:
        buckets, counts = np.frombuffer(x["buckets"], "<i4"), np.frombuffer(x["counts"], "<i4")
        vectors.append((buckets, SCALE * rarity[buckets] * counts / max(1, counts.sum())))
    labels = np.array([languages.index(x["lang"]) for x in sample])
    aside = np.arange(len(sample)) % 5 == 4
    weights = follow_the_leader([v for v, a in zip(vectors, aside) if not a], labels[~aside], len(languages), BUCKETS)
    model = LanguageModel(languages, np.vstack([weights * rarity[:, None] * SCALE,
                                                np.zeros(len(languages))]).astype(np.float32))
    if aside.any():
        scores = np.array([values @ weights[buckets] for (buckets, values), a in zip(vectors, aside) if a])
        model.temperature = calibrated(scores, labels[aside])
    return model


def calibrated(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the softmax of ``scores`` gives the labels the highest likelihood."""
    choices = np.geomspace(0.05, 20, 121)

    def loss(temperature: float) -> float:
        x = scores / temperature
        x = x - x.max(axis=1, keepdims=True)
        return float((np.log(np.exp(x).sum(axis=1)) - x[np.arange(len(x)), labels]).mean())

    return float(min(choices, key=loss))


def predict(docs: DataFrame, model: LanguageModel, columns: list[str] | None = None,
            text_column: str = "text") -> DataFrame:
    """row (a struct of ``columns``, all by default), lang_pred and score of every row of ``docs``.

    Only the text is looked at. A text that is null or has no letter is ``und`` with score 0.
    """
    chosen = [F.col(f"`{c}`") for c in columns or docs.columns]
    inside = text_column in (columns or docs.columns)  # then the text is sent once
    rows = docs.select(F.struct(*chosen).alias("row"), *([] if inside else [F.col(f"`{text_column}`").alias("text")]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            if inside:
                batch = batch.append_column("text", pc.struct_field(batch.column("row"), text_column))
            for part in slices(batch, "text", max(1, SLICE_BYTES * 4 // max(4, len(known.languages)))):
                scores, letters = known.scores(part.column("text"))
                best, chance = np.full(len(scores), len(names) - 1), np.zeros(len(scores))
                if known.languages:
                    chances = known.probabilities(scores)
                    best = np.where(letters, chances.argmax(axis=1), best)
                    chance = np.where(letters, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(names[best], pa.string()), pa.array(chance)],
                    ["row", "lang_pred", "score"])

    return rows.mapInArrow(run, with_row(rows, "lang_pred string, score double"))
