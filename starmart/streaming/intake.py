"""Structured Streaming jobs over application files arriving in an inbox.

The inbox is read with the file stream source (``maxFilesPerTrigger``
bounds a micro-batch); files are processed in arrival order and each file
arrives whole. Every micro-batch is handled in ``foreachBatch`` and its
result is committed with the names of its files. These names alone decide what
is new, whichever stream or checkpoint delivered them:

* of a batch that Spark replays after a restart, all files are known, so
  nothing is counted or loaded twice;
* a batch that stopped half way left only uncommitted folders, which
  readers never see, and is simply processed again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.defaults import LOAD_ORDER
from starmart.functions import rate_pct
from starmart.operators.cleaning import clean_applications
from starmart.operators.profiling import arrival_day
from starmart.operators.validation import line_status
from starmart.plans.load import load_lines
from starmart.plans.mart import CommittedFolders, MartStore
from starmart.sources.tables import APPLICATION_ROW_SCHEMA


def application_stream(spark: SparkSession, inbox: str,
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of raw application lines from Parquet files landing in ``inbox``.

    ``max_files_per_trigger`` bounds a micro-batch; None takes every file
    available at a trigger in one batch.
    """
    reader = spark.readStream.schema(APPLICATION_ROW_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def run_to_completion(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop; restartable."""
    q = (stream.writeStream
         .option("checkpointLocation", checkpoint)
         .foreachBatch(handler)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def _new_files_only(per_file: DataFrame, log: CommittedFolders, folder: str) -> DataFrame:
    """The rows of files not recorded yet. Takes sums per file, so that no lines are shuffled for it."""
    seen = log.stored(folder, None)
    if seen is None:
        return per_file
    return per_file.join(seen.select("source_file").distinct(), "source_file", "left_anti")


@dataclass
class DailyIntakeMonitor:
    """Per arrival day: files, lines, invalid lines and rejected files."""

    spark: SparkSession
    root: str

    @property
    def log(self) -> CommittedFolders:
        return CommittedFolders(self.spark, self.root)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        log = self.log
        load, attempt = log.begin()
        lines = line_status(clean_applications(batch))
        invalid = F.col("bad_date") | F.col("bad_code_score") | F.col("bad_interview_score")
        per_file = lines.groupBy("source_file").agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(invalid).alias("invalid_lines"))
        per_file = _new_files_only(per_file.withColumn("day", arrival_day(per_file)), log, "files")
        written = log.write("files", load, attempt, per_file)
        log.commit(load, attempt, "intake", written.count(), 0, f"batch-{batch_id}")

    def result(self) -> DataFrame:
        files = self.log.stored("files", None)
        if files is None:
            return self.spark.createDataFrame(
                [], "day date, files bigint, lines bigint, invalid_lines bigint, rejected_files bigint")
        return files.groupBy("day").agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("lines").cast("long").alias("lines"),
            F.sum("invalid_lines").cast("long").alias("invalid_lines"),
            F.count_if(F.col("invalid_lines") > 0).alias("rejected_files"))

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        run_to_completion(stream, self.handle, checkpoint)
        return self.result()


@dataclass
class TechnologyHiresMonitor:
    """Applications, hires and hire rate per technology over accepted files."""

    spark: SparkSession
    root: str

    @property
    def log(self) -> CommittedFolders:
        return CommittedFolders(self.spark, self.root)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        log = self.log
        load, attempt = log.begin()
        invalid = (F.col("application_date").isNull() | F.col("code_challenge_score").isNull()
                   | F.col("technical_interview_score").isNull())
        # Repeats are found by sorting, so only the columns that are summed take part.
        lines = clean_applications(batch).select(
            "source_file", "line_no", "technology", "hired", invalid.alias("invalid")).dropDuplicates(["source_file", "line_no"])
        per_file_tech = _new_files_only(lines.groupBy("source_file", "technology").agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(F.col("hired") == 1).alias("hires"),
            F.count_if("invalid").alias("invalid")), log, "files")
        # A window over the few sums of a file, as a join would compute them from the lines twice.
        tagged = per_file_tech.withColumn("rejected", F.sum("invalid").over(Window.partitionBy("source_file")) > 0)
        written = log.write("files", load, attempt, tagged)
        log.commit(load, attempt, "technology", written.count(), 0, f"batch-{batch_id}")

    def result(self) -> DataFrame:
        rows = self.log.stored("files", None)
        if rows is None:
            return self.spark.createDataFrame(
                [], "technology string, applications bigint, hires bigint, hire_rate_pct double")
        t = rows.where(~F.col("rejected")).groupBy("technology").agg(
            F.sum("applications").cast("long").alias("applications"),
            F.sum("hires").cast("long").alias("hires"))
        return t.withColumn("hire_rate_pct", rate_pct("hires", "applications"))

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        run_to_completion(stream, self.handle, checkpoint)
        return self.result()


@dataclass
class MartStreamLoader:
    """Load each micro-batch of new files into the mart, once per file name."""

    store: MartStore

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        load_lines(self.store, batch, skip_seen_files=True, tag=f"batch-{batch_id}", label_order=LOAD_ORDER[:2])

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        run_to_completion(stream, self.handle, checkpoint)
        return self.store.appended("fact_hiring")


def stream_daily_intake(spark: SparkSession, inbox: str, work: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Run the intake monitor over ``inbox`` (state and checkpoint under ``work``)."""
    monitor = DailyIntakeMonitor(spark, f"{work}/state")
    return monitor.run(application_stream(spark, inbox, max_files_per_trigger), f"{work}/checkpoint")


def stream_hires_by_technology(spark: SparkSession, inbox: str, work: str,
                               max_files_per_trigger: int = 1) -> DataFrame:
    """Run the per-technology hiring monitor over ``inbox``."""
    monitor = TechnologyHiresMonitor(spark, f"{work}/state")
    return monitor.run(application_stream(spark, inbox, max_files_per_trigger), f"{work}/checkpoint")


def stream_applications_to_mart(spark: SparkSession, inbox: str, store: MartStore, work: str,
                                max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream ``inbox`` into the mart; return every fact the stream has appended.

    Running it again with the same ``work`` folder resumes from the
    checkpoint. Fact ids and candidate ids follow arrival order whatever the
    batch size; new technology, seniority and country labels are numbered in
    sorted order within the micro-batch that first sees them.
    """
    MartStreamLoader(store).run(application_stream(spark, inbox, max_files_per_trigger),
                                f"{work}/checkpoint")
    return store.appended("fact_hiring")


def stream_csv_inbox_to_mart(spark: SparkSession, inbox: str, store: MartStore, work: str,
                             max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream delivered CSV files from ``inbox`` into the mart; return every fact appended.

    A file's modification time is its arrival time; each file name loads once.
    """
    from starmart.streaming.files import csv_file_stream, from_csv_files

    loader = MartStreamLoader(store)
    run_to_completion(csv_file_stream(spark, inbox, max_files_per_trigger),
                      from_csv_files(spark, inbox, loader.handle), f"{work}/checkpoint")
    return store.appended("fact_hiring")
