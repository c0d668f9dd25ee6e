"""Loads read and shuffle lines no more than they need to."""

from __future__ import annotations

from datetime import datetime

from starmart.functions import parse_iso_date, strip, title_case
from starmart.operators.cleaning import clean_applications
from starmart.operators.identity import candidate_identity_clusters
from starmart.plans import load
from starmart.plans.mart import MartStore
from starmart.sources.tables import APPLICATION_ROW_SCHEMA


def _lines(files: int) -> list[tuple]:
    """Made-up valid lines, three a file."""
    return [(f"f{f}.csv", i, datetime(2024, 1, 1 + f), "Ann", "Lee", f"a{f}{i}@x.example", "2023-12-01", "peru", "3",
             "Junior", "SQL", "8", "9") for f in range(files) for i in (1, 2, 3)]


def test_known_files_are_not_cleaned_again(spark, scratch, monkeypatch):
    cleaned = []
    monkeypatch.setattr(load, "clean_applications", lambda rows: cleaned.append(rows.count()) or clean_applications(rows))
    rows = spark.createDataFrame(_lines(4) + _lines(1), APPLICATION_ROW_SCHEMA)
    loaded = [load.load_lines(MartStore(spark, f"{scratch}/mart"), rows, skip_seen_files=True).facts_loaded for _ in range(2)]
    assert loaded == [12, 0] and cleaned == [15, 0]


def test_common_and_rare_texts_are_cleaned_alike(spark):
    texts = ["aB cD", "  x", "x ", "guinea-bissau", "ab\n", "", "côte d'ivoire", "a  b", "ß x", "0000-02-29", "2023-02-29", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        strip("t"), title_case("t"), parse_iso_date("t").cast("string"))
    assert [tuple(r) for r in got.collect()] == [
        ("aB cD", "Ab Cd", None), ("x", "  X", None), ("x", "X ", None), ("guinea-bissau", "Guinea-Bissau", None),
        ("ab", "Ab\n", None), ("", "", None), ("côte d'ivoire", "Côte D'Ivoire", None), ("a  b", "A  B", None),
        ("ß x", "SS X", None), ("0000-02-29", "0000-02-29", "0000-02-29"), ("2023-02-29", "2023-02-29", None), (None, None, None)]


def test_emails_cluster_by_case_and_name(spark):
    rows = [("B@x", "Ann", "Lee"), ("b@x", "nan", "Lee"), ("c@x", "Ann", "Lee"), ("d@x", "nan", "Lee"), ("nan", "Ann", "Lee")]
    got = candidate_identity_clusters(spark.createDataFrame(rows, "email string, first_name string, last_name string")).collect()
    assert sorted(map(tuple, got)) == [("B@x", "B@x", 3), ("b@x", "B@x", 3), ("c@x", "B@x", 3), ("d@x", "d@x", 1)]
