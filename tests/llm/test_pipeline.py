"""The whole pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, scratch):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(n))
    passage, secret = text(60), text(30)
    rows = [(i, text(120)) for i in range(20)]
    rows += [(20, rows[0][1]), (21, f"{text(80)}\n{passage} {text(40)}"), (22, f"{text(90)} {passage}"), (23, f"{text(50)} {secret}"),
             (24, None), (25, "12 34"), (26, "")]
    docs = spark.createDataFrame([(i, t, "en" if i % 4 else None, "s", len(t or ""), i, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, lang_pred int, `a.b` string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, secret)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept, sizes = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{number}")
        kept = spark.read.parquet(f"{scratch}/{number}")
        assert kept.columns == docs.columns
        assert all((r.lang_pred, r["a.b"]) == (r.doc_id, "x") for r in kept.collect())
        sizes.append({r.doc_id: r.text for r in kept.collect()})
    everything = set(range(27))
    assert set(sizes[0]) == everything - {24, 25, 26} and set(sizes[1]) == set(sizes[0]) - {20}
    assert set(sizes[2]) == set(sizes[1]) and passage not in sizes[2][21] and passage not in sizes[2][22]
    assert all(sizes[2][i] == dict(rows)[i] for i in range(20))
    assert set(sizes[3]) == set(sizes[2]) - {23}
    result = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in result} == set(sizes[3]) and all(r.n_tokens > 0 for r in result)


def test_no_documents(spark, no_documents, scratch):
    no_documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_near_duplicates_with_missing_and_repeated_ids(spark, scratch):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join("".join(rng.choices("aeiounrst", k=6)) for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, d), (9, c), (9, e), (3, b), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (3, b), (7, c), (7, d), (9, e)], key=str)
