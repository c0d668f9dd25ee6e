"""Files that loaded before and come again with other content."""

from __future__ import annotations

from datetime import datetime

from starmart.plans.load import load_lines, replace_restated_files
from starmart.plans.mart import MartStore
from starmart.plans.repair import repair
from starmart.sources.tables import APPLICATION_ROW_SCHEMA


def _lines(spark, day: int, *lines: tuple):
    """Application lines of made-up people: (file, line number, email, interview score)."""
    return spark.createDataFrame([
        (f, n, datetime(2024, 1, day), "Ada", "Test", email, "2023-05-06", "Peru", "3", "Senior", "Data", "8", score)
        for f, n, email, score in lines], APPLICATION_ROW_SCHEMA)


def _facts(store: MartStore) -> list[tuple]:
    emails = store.read("dim_candidate").select("candidate_id", "email")
    found = store.read("fact_hiring").join(emails, "candidate_id")
    return sorted(tuple(r) for r in found.select("fact_id", "email", "technical_interview_score", "hired").collect())


def test_new_versions_replace_facts_and_keep_ids(spark, scratch):
    store = MartStore(spark, f"{scratch}/mart")
    load_lines(store, _lines(spark, 1, ("a", 1, "p@x", "5"), ("a", 2, "q@x", "9"), ("b", 1, "r@x", "9"), ("c", 1, "s@x", "9")),
               skip_seen_files=True)
    before = _facts(store)
    assert before == [(1, "p@x", 5.0, 0), (2, "q@x", 9.0, 1), (3, "r@x", 9.0, 1), (4, "s@x", 9.0, 1)]
    # File a: line 1 corrected, line 2 gone, line 3 new. File b: an invalid line. File d never loaded.
    new = _lines(spark, 2, ("a", 1, "p@x", "7"), ("a", 3, "new@x", "2"), ("a", 3, "new@x", "2"),
                 ("b", 1, "r@x", "1"), ("b", 2, "r@x", "none"), ("d", 1, "t@x", "9"))
    result = replace_restated_files(store, new)
    after = [(1, "p@x", 7.0, 1), (3, "r@x", 9.0, 1), (4, "s@x", 9.0, 1), (5, "new@x", 2.0, 0)]
    assert (result.facts_loaded, result.rejected_files) == (2, 1) and _facts(store) == after
    replace_restated_files(store, new)
    assert _facts(store) == after
    # Rewriting the store keeps the origin of facts, so that the next version still finds them.
    store.compact()
    repair(store)
    assert [x[0] for x in _facts(store)] == [1, 3, 4, 5]
    replace_restated_files(store, _lines(spark, 3, ("a", 3, "new@x", "8")))
    assert _facts(store) == [(3, "r@x", 9.0, 1), (4, "s@x", 9.0, 1), (5, "new@x", 8.0, 1)]
    load_lines(store, new, skip_seen_files=True)
    assert _facts(store)[-1] == (6, "t@x", 9.0, 1)


def test_nothing_to_replace(spark, scratch):
    store = MartStore(spark, f"{scratch}/mart")
    assert replace_restated_files(store, _lines(spark, 1, ("a", 1, "p@x", "5"))).facts_loaded == 0
    assert _facts(store) == []
