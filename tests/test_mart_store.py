"""Incremental loads: new keys only, restarts without loss or duplicates, rebuilds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.operators.cleaning import clean_applications
from starmart.operators.validation import accepted_lines
from starmart.operators.dimensions import lookup_keys
from starmart.plans.load import load_lines, only_new_texts, rebuild
from starmart.plans.mart import MartStore
from starmart.sources.tables import TableFolder


def _rows(spark, folder):
    return TableFolder(spark, folder).application_rows()


def test_even_then_odd_files_extend_dimensions(spark, sf001, scratch):
    rows = _rows(spark, sf001)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    first, second = files[::2], files[1::2]
    store = MartStore(spark, os.path.join(scratch, "mart"))
    a = rebuild(store, rows.where(F.col("source_file").isin(first)))
    b = load_lines(store, rows.where(F.col("source_file").isin(second)))
    mart = store.mart()
    n = a.facts_loaded + b.facts_loaded
    assert sorted(r[0] for r in mart["fact_hiring"].select("fact_id").collect()) == list(range(1, n + 1))
    for name, key, label in (("dim_candidate", "candidate_id", "email"),
                             ("dim_technology", "technology_id", "technology")):
        d = mart[name]
        assert d.count() == d.select(label).distinct().count() == d.select(key).distinct().count()
        assert sorted(r[0] for r in d.select(key).collect()) == list(range(1, d.count() + 1))
    one_shot = MartStore(spark, os.path.join(scratch, "one"))
    rebuild(one_shot, rows.where(F.col("source_file").isin(files)))
    assert one_shot.read("fact_hiring").count() == n
    assert one_shot.read("dim_candidate").count() == mart["dim_candidate"].count()


def test_ingest_twice_appends_nothing(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    start = base.read("fact_hiring").count()
    first = load_lines(store, _rows(spark, sf001), skip_seen_files=True)
    expected = accepted_lines(clean_applications(_rows(spark, sf001))).dropDuplicates(
        ["source_file", "line_no"]).count()
    assert first.facts_loaded == expected
    second = load_lines(store, _rows(spark, sf001), skip_seen_files=True)
    assert second.facts_loaded == 0
    assert store.read("fact_hiring").count() == start + expected


def test_stopped_load_leaves_nothing_and_rerun_is_exact(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    # Simulate a load that stopped after writing part of its rows.
    load, attempt = store.begin()
    store.write("fact_hiring", load, attempt, base.read("fact_hiring").limit(5))
    store.write("dim_technology", load, attempt, base.read("dim_technology").limit(2))
    assert store.read("fact_hiring").count() == base.read("fact_hiring").count()
    rerun = load_lines(MartStore(spark, store.root, base), _rows(spark, sf001), skip_seen_files=True)
    clean = load_lines(MartStore(spark, os.path.join(scratch, "clean"), base), _rows(spark, sf001),
                       skip_seen_files=True)
    cols = rerun.facts.columns
    assert sorted(rerun.facts.select(*cols).collect()) == sorted(clean.facts.select(*cols).collect())


def test_rebuild_hides_earlier_loads(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    load_lines(store, _rows(spark, sf001))
    result = rebuild(store, _rows(spark, sf001))
    facts = store.read("fact_hiring")
    assert facts.count() == result.facts_loaded
    assert facts.agg(F.min("fact_id")).first()[0] == 1


def test_create_tables_keeps_existing_data(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    assert store.create_tables() == []
    empty = MartStore(spark, os.path.join(scratch, "empty"))
    assert len(empty.create_tables()) == 6
    assert empty.read("fact_hiring").count() == 0
    assert empty.create_tables() == []


def test_load_history_lists_committed_loads(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    first = load_lines(store, _rows(spark, sf001), skip_seen_files=True)
    load_lines(store, _rows(spark, sf001), skip_seen_files=True)
    history = {r["load"]: r for r in store.load_history().collect()}
    assert sorted(history) == [1, 2]
    assert history[1]["facts"] == first.facts_loaded
    assert history[1]["rejected_files"] == first.rejected_files
    assert history[1]["files"] == _rows(spark, sf001).select("source_file").distinct().count()
    assert history[2]["facts"] == 0 and history[2]["files"] == 0


def test_compaction_keeps_content_and_ledger(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    rows = _rows(spark, sf001)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    load_lines(store, rows.where(F.col("source_file") == files[0]), skip_seen_files=True)
    load_lines(store, rows.where(F.col("source_file") != files[0]), skip_seen_files=True)
    before = {n: sorted(store.read(n).collect()) for n in ("fact_hiring", "dim_candidate", "dim_country")}
    ledger = sorted(r[0] for r in store.file_ledger().select("source_file").collect())
    store.compact(files_per_table=2)
    fresh = MartStore(spark, store.root, base)
    assert {n: sorted(fresh.read(n).collect()) for n in before} == before
    assert sorted(r[0] for r in fresh.file_ledger().select("source_file").collect()) == ledger
    again = load_lines(fresh, rows, skip_seen_files=True)
    assert again.facts_loaded == 0


def test_commits_record_current_max_ids(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    rows = _rows(spark, sf001)
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    for part in (files[:1], files[1:]):
        load_lines(store, rows.where(F.col("source_file").isin(part)), skip_seen_files=True)
        recorded = MartStore(spark, store.root, base).commits()[-1].max_ids
        for table, key in (("fact_hiring", "fact_id"), ("dim_candidate", "candidate_id"),
                           ("dim_technology", "technology_id"), ("dim_country", "country_id")):
            assert recorded[table] == store.read(table).agg(F.max(key)).first()[0]
    rebuild(store, rows)
    recorded = MartStore(spark, store.root, base).commits()[-1].max_ids
    assert recorded["fact_hiring"] == store.read("fact_hiring").count()


def test_texts_of_known_keys_are_dropped(spark, sf001):
    base = TableFolder(spark, sf001)
    lines = accepted_lines(clean_applications(base.application_rows()))
    found = only_new_texts(lookup_keys(lines, base.mart())).agg(*(
        F.count_if(F.col(key).isNull() != F.col(text).isNotNull()).alias(text) for key, text in (
            ("candidate_id", "email"), ("candidate_id", "last_name"), ("technology_id", "technology"), ("country_id", "country")))).first()
    assert tuple(found) == (0, 0, 0, 0)
