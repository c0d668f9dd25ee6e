"""Reconciliation and repair of a small mart, with results worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import os
from datetime import date

from starmart.operators.cleaning import clean_applications
from starmart.operators.repair import reconciled
from starmart.operators.validation import accepted_lines
from starmart.plans.load import load_lines, rebuild
from starmart.plans.mart import MartStore
from starmart.plans.repair import repair
from starmart.sources.tables import MART_SCHEMAS, TableFolder

NAN = float("nan")


def damaged_mart(spark, folder: str) -> TableFolder:
    """A mart with a technology and a candidate stored twice, a repeated fact and invalid ones."""
    rows = {
        "dim_date": [(20240105, date(2024, 1, 5), 5, 1, "January", 1, 2024)],
        "dim_technology": [(1, "Data"), (2, "Java"), (7, "Data")],
        "dim_seniority": [(1, "Senior")],
        "dim_country": [(1, "Peru")],
        "dim_candidate": [(4, "Ana", "A", "a@x"), (2, "Ana", "B", "a@x"), (3, "Bo", "C", "A@x")],
        "fact_hiring": [
            (1, 4, 7, 1, 1, 20240105, 3, 8.0, 9.0, 1),      # moves to candidate 2 and technology 1
            (2, 2, 1, 1, 1, 20240105, 3, 8.0, 9.0, 1),      # repeats fact 1 once ids are merged
            (3, 3, 1, 1, 1, 20240105, 3, 8.0, 9.0, 1),      # another candidate: case counts
            (4, 3, 2, 1, 1, 20240105, 3, None, 9.0, 0),
            (5, 3, 2, 1, 1, 20240105, 3, NAN, 9.0, 0),
            (6, 3, 2, 1, 1, 20240105, 3, 5.0, 9.0, 2),
            (7, 3, 2, 1, 9, 20240105, 3, 5.0, 9.0, 0),      # no such country
            (8, 9, 7, 1, 1, 20240230, 3, 5.0, 9.0, 0),      # no such candidate and date
            (9, 3, 2, 1, 1, 20240105, 3, 5.0, 9.0, 0),      # equals an invalid fact only
        ]}
    for name, schema in MART_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return TableFolder(spark, folder)


def test_repair_by_hand(spark, scratch):
    store = MartStore(spark, os.path.join(scratch, "mart"), damaged_mart(spark, os.path.join(scratch, "base")))
    found = {r.fact_id: (r.candidate_id, r.technology_id, r.country_id, r.outcome) for r in repair(store).collect()}
    assert found == {
        1: (2, 1, 1, "kept"), 2: (2, 1, 1, "repeat"), 3: (3, 1, 1, "kept"), 4: (3, 2, 1, "invalid"), 5: (3, 2, 1, "invalid"),
        6: (3, 2, 1, "invalid"), 7: (3, 2, 9, "invalid"), 8: (9, 1, 1, "invalid"), 9: (3, 2, 1, "kept")}
    repaired = {name: sorted(map(tuple, df.collect())) for name, df in store.mart().items()}
    assert repaired["dim_technology"] == [(1, "Data"), (2, "Java")]
    assert repaired["dim_candidate"] == [(2, "Ana", "B", "a@x"), (3, "Bo", "C", "A@x")]
    assert [f[0] for f in repaired["fact_hiring"]] == [1, 3, 9]
    aside = spark.read.parquet(f"{store.root}/_set_aside")
    assert sorted((r.fact_id, r.outcome) for r in aside.collect()) == [
        (2, "repeat"), *((i, "invalid") for i in (4, 5, 6, 7, 8))]
    assert {r.outcome for r in repair(store).collect()} == {"kept"}
    assert {name: sorted(map(tuple, df.collect())) for name, df in store.mart().items()} == repaired


def test_files_loaded_before_a_repair_stay_recorded(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    first = load_lines(store, base.application_rows(), skip_seen_files=True)
    top = store.max_ids()["fact_hiring"]
    repair(store)
    assert first.facts_loaded > 0 and load_lines(store, base.application_rows(), skip_seen_files=True).facts_loaded == 0
    assert store.max_ids()["fact_hiring"] == top


def test_only_repeated_deliveries_differ_after_a_rebuild(spark, sf001, scratch):
    once = TableFolder(spark, sf001).application_rows().dropDuplicates(["source_file", "line_no"]).cache()
    file = accepted_lines(clean_applications(once)).agg({"source_file": "min"}).first()[0]
    rows = once.unionByName(once.where(once.source_file == file))
    store = MartStore(spark, os.path.join(scratch, "mart"))
    rebuild(store, rows)
    accepted = accepted_lines(clean_applications(rows))
    twice = accepted.groupBy("source_file", "line_no", "email").count().where("count > 1").select("email").distinct()
    found = reconciled(accepted, store.mart()).collect()
    assert found and all(r.mart_facts > r.source_lines > 0 for r in found)
    assert {r.email for r in found} == {r.email for r in twice.collect()}
    store = MartStore(spark, os.path.join(scratch, "once"))
    rebuild(store, once)
    assert reconciled(accepted, store.mart()).collect() == []


def test_reconciliation_by_hand(spark, scratch):
    mart = damaged_mart(spark, os.path.join(scratch, "base")).mart()
    line = ("a@x", "Data", "Senior", "Peru", 20240105, 3, 8.0, 9.0)
    kind = ("source_file string, line_no int, email string, technology string, seniority string, country string, date_id int, "
            "yoe int, code_challenge_score double, technical_interview_score double")
    accepted = spark.createDataFrame([("f", 1, *line), ("f", 1, *line), ("f", 2, *line), ("f", 3, "lost@x", *line[1:])], kind)
    found = {(r.email, r.technology, r.country, r.date_id, r.code_challenge_score): (r.source_lines, r.mart_facts)
             for r in reconciled(accepted, mart).where("not isnan(code_challenge_score) or code_challenge_score is null").collect()}
    assert found == {
        ("lost@x", "Data", "Peru", 20240105, 8.0): (1, 0), ("A@x", "Data", "Peru", 20240105, 8.0): (0, 1),
        ("A@x", "Java", "Peru", 20240105, None): (0, 1), ("A@x", "Java", "Peru", 20240105, 5.0): (0, 2),
        ("A@x", "Java", None, 20240105, 5.0): (0, 1), (None, "Data", "Peru", 20240230, 5.0): (0, 1)}
