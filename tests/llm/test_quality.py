"""Co-trained quality scores on held-out documents made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from starmart.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(seed: int, n: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(n):
        good = rng.random() < 0.6
        words = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 80))]
        text = " ".join(words) if good else " ".join(w + " " + w for w in words) + " $$$ !!!"
        rows.append((seed * 10_000 + i, text, "en", "books" if good == (rng.random() < 0.9) else "spam", len(text), int(good)))
    return rows


def test_held_out_documents(spark):
    rows = documents(1, 700)
    labels = spark.createDataFrame([(r[0], r[5]) for r in rows[:150]] + [(rows[200][0], None)], "doc_id long, quality int")
    models = quality.fit(spark.createDataFrame([r[:5] for r in rows], SCHEMA), labels, ["quality"])
    new = documents(2, 300)
    found = quality.scored(spark.createDataFrame([r[:5] for r in new], SCHEMA), models).collect()
    score = {r.doc_id: r.quality for r in found}
    assert np.mean([(score[r[0]] >= 0.5) == bool(r[5]) for r in new]) > 0.95


def test_views_teach_each_other(spark):
    """A rare kind of bad text that no label covers: its source gives it away, and the text view learns its words."""
    rng, rows = random.Random(3), documents(4, 1500)
    rows = [(*r[:3], "books" if r[5] else "spam", *r[4:]) for r in rows]
    plain = [r for r in documents(5, 400) if r[5]]

    def rare(first: int, source: str | None, n: int) -> list[tuple]:
        return [(first + i, f"{r[1]} {' '.join(rng.sample(['zyx', 'wvu', 'qpk', 'jhg', 'xkcd'], 4))}", "en", source, r[4], 0)
                for i, r in enumerate(rng.sample(plain, n))]

    labels = spark.createDataFrame([(r[0], r[5]) for r in rows[:200]], "doc_id long, quality int")
    corpus = [r[:5] for r in rows + rare(90_000, "spam", 60)]
    learnt = quality.fit(spark.createDataFrame(corpus, SCHEMA), labels, ["quality"])["quality"]
    unseen = quality.fit(spark.createDataFrame(corpus[:1500], SCHEMA), labels, ["quality"])["quality"]
    new = rare(95_000, None, 50)
    features, bounds = quality.text_features(pa.array([r[1] for r in new]))
    base = quality.text_features(pa.array([r[1].rsplit(" ", 4)[0] for r in new]))
    for model, drop in ((learnt, 1.0), (unseen, None)):
        change = quality._scores(model.text, features, bounds) - quality._scores(model.text, *base)
        assert np.all(change < -drop) if drop else np.all(np.abs(change) < 1.0)


def test_odd_input(spark, documents=documents):
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "", "", 0), (3, "a " * 50_000, "en", "s", -5)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    for labels, want in ((none, 0.5), (spark.createDataFrame([(1, 1)], "doc_id long, quality int"), 1.0)):
        found = quality.scored(odd, quality.fit(odd, labels, ["quality"])).collect()
        assert len(found) == 3 and all(abs(r.quality - want) < 1e-6 for r in found)
    assert quality.scored(odd.limit(0), quality.fit(odd.limit(0), none, ["quality"])).collect() == []
