"""End to end on a ten-line delivered file whose KPIs were worked out by hand.

The file is made up for the test. It covers both scores exactly at the
threshold, padding, fractional and invalid years of experience, a repeated
email under another name, an email differing only in case, country aliases
and a spelling that is not an alias, a missing last name, and a mean that
is an exact tie (4.125).
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.operators import analytics
from starmart.plans.load import load_lines, rebuild
from starmart.plans.mart import MartStore
from starmart.sources.csv import read_application_csv

GOLDEN = """First Name;Last Name;Email;Application Date;Country;YOE;Seniority;Technology;Code Challenge Score;Technical Interview Score
Ana;Ruiz;ana@example.com;2020-03-31;USA;2;Junior;Python;7;7
 Bo ; Li ;bo@example.com;2020-04-01; ee.uu. ;3;Senior;Java;6.5;10
Anna;Ruis;ana@example.com;2021-12-31;brasil;5;Senior;Python;10;7
Cy;Ng;ANA@example.com;2020-02-29;guinea-bissau;6;Lead;Go;7;6
Di;Oz;di@example.com;2021-01-01;COLOMBIA;10;Junior;Java;0;0
Ed;Wu;ed@example.com;2021-01-01;u.k.;11;Lead;Python;8;9
Flo;Ek;flo@example.com;2020-03-31;u.s.;unknown;Junior;Go;9;8
Gus;Ma;gus@example.com;2021-07-15;Ecuador;2.9;Senior;Python;3;7
Hal;Yu;hal@example.com;2021-07-15;NA;-1;Junior;Java;7;10
Io;;io@example.com;2020-10-01;united states;30;Senior;Python;10;9
"""

ARRIVAL = dt.datetime(2022, 1, 5, 9, 30, 0)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _rows(spark, folder):
    rows = read_application_csv(spark, folder, inbox_root=folder)
    return rows.withColumn("received_at", F.lit(ARRIVAL).cast("timestamp_ntz"))


def _tuples(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("position").collect()]


@pytest.fixture()
def golden_mart(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    _write(inbox, "2022/01/05/applications.csv", GOLDEN)
    store = MartStore(spark, os.path.join(scratch, "mart"))
    result = rebuild(store, _rows(spark, inbox))
    return store, result, inbox


def test_reader_keeps_text_and_numbers_lines(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    _write(inbox, "a/f.csv", GOLDEN)
    rows = read_application_csv(spark, inbox, inbox_root=inbox).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 11))
    assert rows[1]["first_name"] == " Bo " and rows[1]["country"] == " ee.uu. "
    assert rows[9]["last_name"] is None
    assert {r["source_file"] for r in rows} == {"a/f.csv"}


def test_golden_facts_and_dimensions(golden_mart):
    store, result, _ = golden_mart
    assert result.facts_loaded == 10 and result.rejected_files == 0
    mart = store.mart()
    assert mart["dim_candidate"].count() == 9
    assert mart["dim_date"].count() == 7
    assert mart["dim_country"].count() == 8
    assert mart["dim_technology"].count() == 3
    assert mart["dim_seniority"].count() == 3
    cands = {r["email"]: (r["candidate_id"], r["first_name"], r["last_name"])
             for r in mart["dim_candidate"].collect()}
    assert cands["ana@example.com"] == (1, "Ana", "Ruiz")
    assert cands["ANA@example.com"][0] == 3
    assert cands["io@example.com"] == (9, "Io", "nan")
    countries = {r["country"] for r in mart["dim_country"].collect()}
    assert {"United States", "Brazil", "Guinea-Bissau", "U.S.", "Nan", "United Kingdom"} <= countries
    facts = sorted(r["fact_id"] for r in mart["fact_hiring"].collect())
    assert facts == list(range(1, 11))


def test_golden_kpis(golden_mart):
    store, _, _ = golden_mart
    mart = store.mart()
    cols4 = ["technology", "hires", "total_candidates", "hire_rate_pct"]
    assert _tuples(analytics.hires_by_technology(mart), cols4) == [
        ("Python", 4, 5, 80.0), ("Go", 1, 2, 50.0), ("Java", 1, 3, 33.33)]
    assert _tuples(analytics.hires_by_year(mart), ["year", "hires", "total_candidates", "hire_rate_pct"]) == [
        (2020, 3, 5, 60.0), (2021, 3, 5, 60.0)]
    assert _tuples(analytics.hires_by_seniority(mart),
                   ["seniority", "hires", "total_candidates", "hire_rate_pct"]) == [
        ("Junior", 3, 4, 75.0), ("Senior", 2, 4, 50.0), ("Lead", 1, 2, 50.0)]
    assert _tuples(analytics.hires_by_country_over_years_focus(mart), ["year", "country", "hires"]) == [
        (2020, "United States", 2), (2021, "Brazil", 1), (2021, "Colombia", 0), (2021, "Ecuador", 0)]
    assert _tuples(analytics.hire_rate_by_technology(mart),
                   ["technology", "total_candidates", "hires", "hire_rate_pct"]) == [
        ("Python", 5, 4, 80.0), ("Go", 2, 1, 50.0), ("Java", 3, 1, 33.33)]
    assert _tuples(analytics.hires_by_yoe_band(mart), ["experience_range", "hires"]) == [
        ("0-2", 3), ("3-5", 1), ("6-10", 0), ("11+", 2)]
    assert _tuples(analytics.avg_scores_by_hired(mart),
                   ["hired", "avg_code_challenge", "avg_tech_interview"]) == [
        (1, 8.5, 8.33), (0, 4.13, 5.75)]
    assert _tuples(analytics.unpivot_avg_scores(mart), ["label", "metric", "avg_score"]) == [
        ("Hired", "avg_code_challenge", 8.5), ("Not hired", "avg_code_challenge", 4.13),
        ("Hired", "avg_tech_interview", 8.33), ("Not hired", "avg_tech_interview", 5.75)]


def test_hires_agree_across_reports(golden_mart):
    store, _, _ = golden_mart
    mart = store.mart()
    totals = [sum(r["hires"] for r in fn(mart).collect()) for fn in (
        analytics.hires_by_technology, analytics.hires_by_year, analytics.hires_by_seniority,
        analytics.hires_by_yoe_band)]
    assert totals == [6, 6, 6, 6]


def test_loading_twice_doubles_facts_and_keeps_rates(spark, golden_mart):
    store, _, inbox = golden_mart
    before = {n: store.read(n).count() for n in ("dim_candidate", "dim_technology", "dim_country")}
    second = load_lines(store, _rows(spark, inbox))
    assert second.facts_loaded == 10
    mart = store.mart()
    assert mart["fact_hiring"].count() == 20
    assert sorted(r["fact_id"] for r in mart["fact_hiring"].collect()) == list(range(1, 21))
    assert {n: store.read(n).count() for n in before} == before
    assert _tuples(analytics.hires_by_technology(mart), ["technology", "hires", "total_candidates",
                                                         "hire_rate_pct"]) == [
        ("Python", 8, 10, 80.0), ("Go", 2, 4, 50.0), ("Java", 2, 6, 33.33)]


def test_header_only_file_gives_empty_kpis(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    _write(inbox, "empty.csv", GOLDEN.splitlines()[0] + "\n")
    store = MartStore(spark, os.path.join(scratch, "mart"))
    result = rebuild(store, _rows(spark, inbox))
    assert result.facts_loaded == 0
    assert analytics.hires_by_technology(store.mart()).count() == 0


def test_missing_path_and_column_are_errors(spark, scratch):
    with pytest.raises(Exception):
        read_application_csv(spark, os.path.join(scratch, "absent"))
    inbox = os.path.join(scratch, "inbox")
    header, *lines = GOLDEN.splitlines()
    cut = [";".join(line.split(";")[:-1]) for line in [header, *lines]]
    _write(inbox, "short.csv", "\n".join(cut) + "\n")
    with pytest.raises(Exception, match="technical_interview_score"):
        read_application_csv(spark, inbox).collect()


def test_a_file_with_an_invalid_line_loads_nothing(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    _write(inbox, "good.csv", GOLDEN)
    bad = GOLDEN.replace("2021-07-15;Ecuador", "2021-02-30;Ecuador")
    _write(inbox, "bad.csv", bad)
    store = MartStore(spark, os.path.join(scratch, "mart"))
    result = rebuild(store, _rows(spark, inbox))
    assert result.facts_loaded == 10 and result.rejected_files == 1
