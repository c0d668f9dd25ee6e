"""Offers left unanswered, from a log of stage events that arrives in several files."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from starmart.streaming.offers import STAGE_EVENT_SCHEMA, stream_unanswered_offers

START = datetime(2024, 1, 1, 9)


def _deliver(spark, log: str, number: int, events: list[tuple]) -> None:
    """One more file of the log; each event is (event_id, fact_id, stage, days after the start, recruiter)."""
    rows = [(e, f, s, None if d is None else START + timedelta(days=d), r) for e, f, s, d, r in events]
    out = f"{log}-staging/{number}"
    spark.createDataFrame(rows, STAGE_EVENT_SCHEMA).coalesce(1).write.parquet(out)
    os.makedirs(log, exist_ok=True)
    name, = (x for x in os.listdir(out) if x.endswith(".parquet"))
    os.rename(f"{out}/{name}", f"{log}/{number}.parquet")
    os.utime(f"{log}/{number}.parquet", (1_000_000 + number,) * 2)


def _reported(spark, log: str, work: str) -> list[tuple]:
    found = stream_unanswered_offers(spark, log, work).collect()
    return sorted((r.event_id, r.fact_id, r.recruiter, (r.offered_at - START) / timedelta(days=1)) for r in found)


def test_offers_are_reported_once_their_time_has_passed(spark, scratch):
    log, work = f"{scratch}/log", f"{scratch}/work"
    _deliver(spark, log, 0, [
        (1, 10, " Offer", 0, "ann"), (2, 11, "offer", 0, None), (3, 12, "offer", 0, "bob"), (4, 13, "hire", 0, "bob"),
        (5, 14, "offer", 0, "cy"), (1, 10, " Offer", 0, "ann"), (6, 15, "offer", None, "cy")])
    _deliver(spark, log, 1, [
        (7, 13, "offer", 1, "bob"),         # after a hire: never open
        (8, 12, "DECLINE", 5, "bob"),       # answered in time
        (9, 14, "offer", 20, "cy"),         # replaces the first offer
        (10, 11, "interview", 29, "ann")])  # answers nothing
    assert _reported(spark, log, work) == []
    # Exactly 30 days are not too long.
    _deliver(spark, log, 2, [(11, 99, None, 30, None)])
    assert _reported(spark, log, work) == []
    # Answered too late: reported too. Nothing ends the other one but the log's progress.
    _deliver(spark, log, 3, [(12, 10, "hire", 31, "ann")])
    late = [(1, 10, "ann", 0.0), (2, 11, None, 0.0)]
    assert _reported(spark, log, work) == late
    assert _reported(spark, log, work) == late
    _deliver(spark, log, 4, [(13, 10, "offer", 32, "ann"), (14, 11, "offer", 33, "ann"), (15, 98, "interview", 70, None)])
    assert _reported(spark, log, work) == late + [(9, 14, "cy", 20.0), (14, 11, "ann", 33.0)]


def test_an_offer_is_late_from_the_first_microsecond(spark, scratch):
    log, work = f"{scratch}/log", f"{scratch}/work"
    _deliver(spark, log, 0, [(1, 10, "offer", 0, "ann")])
    _deliver(spark, log, 1, [(2, 99, "interview", 30 + 1 / 86_400_000_000, None)])
    assert _reported(spark, log, work) == [(1, 10, "ann", 0.0)]
