"""Offers that candidates leave unanswered, reported while the stage log is still growing.

What the log has left open is kept as a table: each application's open offer, and one hire for
each hired application. A micro-batch puts its events behind those, so one window over each
application finds what ends an offer. The clock is the log itself: an offer that nothing has
ended is reported once any application has an event beyond the candidate's time to answer.

A micro-batch's reports and what it leaves open are committed together, under its number. A
stopped micro-batch leaves nothing visible and one that is replayed changes nothing, so a
restarted stream neither loses nor repeats a report.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import strip
from starmart.plans.mart import CommittedFolders
from starmart.streaming.intake import run_to_completion

MAX_WAIT = timedelta(days=30)

STAGE_EVENT_SCHEMA = "event_id bigint, fact_id bigint, stage string, occurred_at timestamp_ntz, recruiter string"
REPORT_SCHEMA = "event_id bigint, fact_id bigint, recruiter string, offered_at timestamp_ntz"

_COLUMNS = ("event_id", "fact_id", "stage", "occurred_at", "recruiter")
_CLOSING = ("offer", "hire", "decline")


def judged_offers(events: DataFrame, still_open: DataFrame | None, max_wait: timedelta = MAX_WAIT) -> DataFrame:
    """The offers of ``events`` and ``still_open`` that were open for longer than ``max_wait``, as ``reported``, and what stays open.

    Rows that are not reported are the ``still_open`` of the events that come next: open offers and
    the first hire of each application, after which no offer is open. Repeated events change
    nothing, events without a time are ignored.
    """
    timed = events.where("occurred_at is not null").withColumn("stage", F.lower(strip("stage"))).select(*_COLUMNS)
    closing = timed.where(F.col("stage").isin(*_CLOSING))
    if still_open is not None:
        closing = closing.unionByName(still_open.select(*_COLUMNS))
    so_far = Window.partitionBy("fact_id").orderBy("occurred_at", "event_id")
    seen = closing.withColumns({"ended": F.lead("occurred_at").over(so_far), "hires": F.count_if(F.col("stage") == "hire").over(
        so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    seen = seen.crossJoin(F.broadcast(timed.agg(F.max("occurred_at").alias("clock"))))
    offer = (F.col("stage") == "offer") & (F.col("hires") == 0)
    late = F.coalesce("ended", "clock") > F.col("occurred_at") + F.lit(max_wait)
    judged = seen.withColumn("reported", offer & F.coalesce(late, F.lit(False)))
    first_hire = (F.col("stage") == "hire") & (F.col("hires") == 1)
    return judged.where(F.col("reported") | first_hire | (offer & F.col("ended").isNull())).select(*_COLUMNS, "reported")


@dataclass
class OfferWatch:
    """Reports of unanswered offers and what is still open, under ``root``."""

    spark: SparkSession
    root: str
    max_wait: timedelta = MAX_WAIT

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        log, tag = CommittedFolders(self.spark, self.root), f"batch-{batch_id}"
        commits = log.commits()
        if any(c.tag == tag for c in commits):
            return
        still_open = None
        if commits:
            last = log.attempt_path("offers", commits[-1].load, commits[-1].attempt)
            still_open = self.spark.read.parquet(last).where("not reported")
        load, attempt = log.begin()
        log.write("offers", load, attempt, judged_offers(batch, still_open, self.max_wait))
        log.commit(load, attempt, "offers", tag=tag)

    def result(self) -> DataFrame:
        offers = CommittedFolders(self.spark, self.root).stored("offers", None)
        if offers is None:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        return offers.where("reported").select("event_id", "fact_id", "recruiter", F.col("occurred_at").alias("offered_at"))


def stream_unanswered_offers(spark: SparkSession, log: str, work: str, max_wait: timedelta = MAX_WAIT,
                             max_files_per_trigger: int = 1) -> DataFrame:
    """Follow the Parquet files of stage events in folder ``log``; return all reports so far.

    The events must come in order of occurred_at, then event_id. Takes all files there are, then
    stops. Another call with the same ``work`` folder goes on from there.
    """
    events = spark.readStream.schema(STAGE_EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(log)
    watch = OfferWatch(spark, f"{work}/state", max_wait)
    run_to_completion(events, watch.handle, f"{work}/checkpoint")
    return watch.result()
