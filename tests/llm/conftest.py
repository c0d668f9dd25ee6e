"""Documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n_words: int, words: str = "ab") -> str:
    """Invented words, separated by all kinds of white space."""
    return "".join("".join(rng.choices("aeioustrn" + words, k=rng.randint(1, 7))) + rng.choice([" ", " ", "\n", "\t", " \r\n "])
                   for _ in range(n_words))


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, shared passages, null, blank, tiny and very long texts."""
    rng = random.Random(11)
    texts = [prose(rng, rng.choice([5, 40, 90, 300])) for _ in range(60)]
    shared = prose(rng, 60)
    texts += [prose(rng, 30) + shared + prose(rng, 20) for _ in range(5)]
    texts += [texts[3]] * 4 + [texts[4] + " end"] + [None, "", " \n\t ", "one", "Two words", "é ß 中文", "x" * 5000]
    texts += ["same " * 200, prose(rng, 20_000), shared]
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
