"""Language identification on held-out texts of languages made up for the test."""

from __future__ import annotations

import random

import numpy as np

from starmart.llm import language_id

SYLLABLES = {"north": ["ska", "fjo", "rn", "ðe", "ul"], "south": ["ola", "mi", "ção", "re", "da"], "east": ["при", "вет", "мо", "ска", "да"]}


def rows(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    found = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        found.append((seed * 1000 + i, " ".join(words).capitalize() + ". 12", lang))
    return found


def test_held_out_texts(spark):
    known = spark.createDataFrame(rows(1, 300) + [(1, None, "north"), (2, "text", None)], "doc_id long, text string, lang string")
    model = language_id.fit(known)
    assert model.languages == sorted(SYLLABLES)
    new = spark.createDataFrame(rows(2, 200), "doc_id long, text string, lang string")
    told = language_id.predict(new, model).select("row.lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in told]) > 0.97
    assert all(0 <= r.score <= 1 for r in told)


def test_odd_texts(spark, no_documents):
    model = language_id.fit(spark.createDataFrame(rows(1, 60), "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "skafjo", "x"), (2, None, "x"), (3, "", "x"), (4, "12 !?\n", "x"), (5, "é", "x"), (6, "5", "x")],
                                "doc_id long, text string, row string")
    told = {r.row.doc_id: r for r in language_id.predict(odd, model).collect()}
    assert told[1].row.row == "x" and told[1].lang_pred == "north"
    assert {i for i, r in told.items() if r.lang_pred == "und"} == {2, 3, 4, 6}
    assert told[2].score == 0
    assert language_id.predict(no_documents, model).collect() == []
    nothing = language_id.fit(no_documents)
    assert nothing.languages == [] and {r.lang_pred for r in language_id.predict(odd, nothing).collect()} == {"und"}


def test_a_text_is_scored_alike_whatever_stands_beside_it(spark):
    import pyarrow as pa
    texts = ["Ska fjo", None, "12", "olami, ção", "при", "x"]
    together = language_id.ngrams(pa.array(texts))
    for i, text in enumerate(texts):
        alone = language_id.ngrams(pa.array([text], pa.string()))
        a, b = together[1][i], together[1][i + 1]
        assert all(x[a:b].tolist() == y.tolist() for x, y in zip(together[0], alone[0]))


def test_temperature_softens_overconfident_scores():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 2000)
    right = rng.random(2000) < 0.8
    scores = np.zeros((2000, 2))
    scores[np.arange(2000), np.where(right, labels, 1 - labels)] = 20
    chance = 1 / (1 + np.exp(-20 / language_id.calibrated(scores, labels)))
    assert abs(chance - 0.8) < 0.03
