"""Stage reports and candidate history, with results worked out by hand. All rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starmart.operators import analytics, history, stages
from starmart.sources.tables import MART_SCHEMAS


def at(day: int, month: int = 1) -> datetime:
    return datetime(2024, month, day, 12)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        # 1: interview, offer, hire in order; the interview is logged twice.
        (1, 1, "Interview ", at(1), "Al"), (1, 1, "Interview ", at(1), "Al"), (2, 1, "offer", at(5), "Bo"), (3, 1, "HIRE", at(11), "Bo"),
        # 2: offer before the interview, then a hire.
        (4, 2, "offer", at(1), "Al"), (5, 2, "interview", at(2), "Al"), (6, 2, "hire", at(3), "Bo"),
        # 3: hire without offer, a month after the interview.
        (7, 3, "interview", at(1), None), (8, 3, "hire", at(1, 2), "Bo"),
        # 4: an undated interview leaves the order open; a decline before the offer.
        (9, 4, "interview", None, "Al"), (10, 4, "offer", at(9), "Al"), (11, 4, "decline", at(8), "Al"), (12, 4, None, at(8), "Al"),
        # 5: equal times are fine; not in the mart.
        (13, 5, "interview", at(3), "Al"), (14, 5, "offer", at(3), "Al")]
    return spark.createDataFrame(rows, "event_id long, fact_id long, stage string, occurred_at timestamp_ntz, recruiter string")


@pytest.fixture(scope="module")
def mart(spark):
    """Candidate 1 applies in 2023 and twice in 2024, candidate 2 in 2024 only."""
    rows = {
        "dim_date": [(20230105, date(2023, 1, 5), 5, 1, "January", 1, 2023), (20240105, date(2024, 1, 5), 5, 1, "January", 1, 2024),
                     (20240305, date(2024, 3, 5), 5, 3, "March", 1, 2024)],
        "dim_technology": [(1, "Data"), (2, "Java")], "dim_seniority": [(1, "Senior")], "dim_country": [(1, "Peru")],
        "dim_candidate": [(1, "Ana", "A", "a@x"), (2, "Bo", "B", "b@x")],
        "fact_hiring": [(1, 1, 1, 1, 1, 20230105, 1, 5.0, 5.0, 0), (2, 1, 1, 1, 1, 20240105, 2, 8.0, 8.0, 1),
                        (3, 1, 2, 1, 1, 20240305, 2, 5.0, 5.0, 0), (4, 2, 2, 1, 1, 20240305, 12, 9.0, 9.0, 1),
                        (6, 2, 2, 1, 1, 20990101, 12, 9.0, 9.0, 1)]}
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in MART_SCHEMAS.items()}


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_funnel(events, mart):
    # Data has applications 1 and 2: of 2, no offer follows the interview. Java has 3 and 4: only 3 has a dated interview.
    assert rows_of(stages.hiring_funnel(events, mart)) == [("Data", 2, 1, 1, 50.0, 100.0), ("Java", 1, 0, 0, 0.0, None)]


def test_time_to_hire(events):
    assert rows_of(stages.time_to_hire_by_recruiter(events)) == [("Bo", 3, 10.0)], "the days are 10, 1 and 31"


def test_workload(events):
    assert rows_of(stages.recruiter_workload_by_month(events)) == [
        ("Al", "2024-01", 3, 3), ("Bo", "2024-01", 0, 1), (None, "2024-01", 1, 0)]


def test_anomalies(events):
    assert rows_of(stages.stage_event_anomalies(events).select("event_id", "anomaly")) == [
        (11, "decline before offer"), (4, "offer before interview"), (8, "hire without offer")]


def test_repeat_applicants_and_experience(mart):
    assert rows_of(analytics.repeat_applicant_outcomes(mart)) == [
        (1, "a@x", 3, 2, 1, 20230105, True), (2, "b@x", 2, 0, 2, None, False)]
    assert rows_of(analytics.hire_rate_by_candidate_experience_trend(mart)) == [
        (2023, "0-2", 0, 1, 0.0, 1), (2024, "0-2", 1, 2, 50.0, 2), (2024, "11+", 1, 1, 100.0, 3)]


def test_candidates_by_period(mart):
    assert rows_of(history.distinct_candidates_by_period(mart)) == [
        ("2023-01", "2023-01", 1, 1), ("2023-01", "2024-01", 1, 2), ("2023-01", "2024-03", 2, 4),
        ("2024-01", "2024-01", 1, 1), ("2024-01", "2024-03", 2, 3), ("2024-03", "2024-03", 2, 2)]


def test_name_versions(spark, mart):
    lines = [("f", 1, at(1), "a@x", "Ana", "A"), ("f", 2, at(1), "a@x", "Ana", "Z"), ("g", 1, at(2), "a@x", "Ana", "Z"),
             ("h", 1, at(3), "a@x", "Ana", "A"), ("f", 3, at(1), "new@x", "nan", "N"), ("f", 3, at(1), "new@x", "nan", "N")]
    accepted = spark.createDataFrame(lines, "source_file string, line_no int, received_at timestamp_ntz, email string, first_name string, last_name string")
    assert rows_of(history.name_versions(accepted, mart["dim_candidate"])) == [
        ("a@x", 1, "Ana", "A", None, at(1)), ("a@x", 2, "Ana", "Z", at(1), at(3)), ("a@x", 3, "Ana", "A", at(3), None),
        ("b@x", 1, "Bo", "B", None, None), ("new@x", 1, "nan", "N", at(1), None)]
