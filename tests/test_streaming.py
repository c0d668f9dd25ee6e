"""Streaming jobs: results after all input equal the batch answer, across stops and restarts."""

from __future__ import annotations

import os

from datetime import datetime

from pyspark.sql import functions as F

from starmart.operators.cleaning import clean_applications
from starmart.operators.validation import accepted_lines, line_status
from starmart.plans.load import load_lines
from starmart.plans.mart import MartStore
from starmart.sources.tables import APPLICATION_ROW_SCHEMA, TableFolder
from starmart.streaming import intake


def _write_chunks(spark, rows, inbox, chunks=4, first=0):
    """Write whole files in arrival order as numbered Parquet files with rising mtimes."""
    files = [r[0] for r in rows.groupBy("source_file").agg(F.max("received_at").alias("t"))
             .orderBy("t", "source_file").collect()]
    size = -(-len(files) // chunks)
    os.makedirs(inbox, exist_ok=True)
    staging = inbox + "-staging"
    for k in range(chunks):
        part = files[k * size:(k + 1) * size]
        if not part:
            continue
        out = f"{staging}/{first + k}"
        rows.where(F.col("source_file").isin(part)).coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        dst = os.path.join(inbox, f"chunk-{first + k:04d}.parquet")
        os.rename(os.path.join(out, name), dst)
        os.utime(dst, (1_000_000 + first + k, 1_000_000 + first + k))


def _split_rows(spark, folder):
    rows = TableFolder(spark, folder).application_rows()
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    return rows, files


def test_daily_intake_counts_once_across_restart(spark, sf01, scratch):
    rows, files = _split_rows(spark, sf01)
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    early = rows.where(F.col("source_file").isin(files[: len(files) // 2]))
    late = rows.where(F.col("source_file").isin(files[len(files) // 2:]))
    _write_chunks(spark, early, inbox, 2, 0)
    intake.stream_daily_intake(spark, inbox, work)
    # A re-delivered file arrives again after the restart, with the new files.
    _write_chunks(spark, late.unionByName(early.where(F.col("source_file") == files[0])), inbox, 2, 10)
    got = {r["day"]: (r["files"], r["lines"], r["invalid_lines"], r["rejected_files"])
           for r in intake.stream_daily_intake(spark, inbox, work).collect()}
    status = line_status(clean_applications(rows)).withColumn(
        "invalid", F.col("bad_date") | F.col("bad_code_score") | F.col("bad_interview_score"))
    per_file = status.groupBy("source_file").agg(
        F.to_date(F.max("received_at")).alias("day"), F.count("*").alias("lines"),
        F.count_if("invalid").alias("invalid_lines"))
    expected = {r[0]: (r[1], r[2], r[3], r[4]) for r in per_file.groupBy("day").agg(
        F.count("*"), F.sum("lines"), F.sum("invalid_lines"),
        F.count_if(F.col("invalid_lines") > 0)).collect()}
    assert got == expected


def test_hires_by_technology_stream_equals_batch(spark, sf01, scratch):
    rows, _ = _split_rows(spark, sf01)
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    _write_chunks(spark, rows, inbox, 3)
    got = {r["technology"]: (r["applications"], r["hires"])
           for r in intake.stream_hires_by_technology(spark, inbox, work).collect()}
    acc = accepted_lines(clean_applications(rows)).dropDuplicates(["source_file", "line_no"])
    expected = {r[0]: (r[1], r[2]) for r in acc.groupBy("technology").agg(
        F.count("*"), F.count_if(F.col("hired") == 1)).collect()}
    assert got == expected
    again = {r["technology"]: (r["applications"], r["hires"])
             for r in intake.stream_hires_by_technology(spark, inbox, work).collect()}
    assert again == expected


def test_mart_stream_restart_equals_ingest(spark, sf001, scratch):
    base = TableFolder(spark, sf001)
    rows, files = _split_rows(spark, sf001)
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    store = MartStore(spark, os.path.join(scratch, "mart"), base)
    _write_chunks(spark, rows.where(F.col("source_file") == files[0]), inbox, 1, 0)
    intake.stream_applications_to_mart(spark, inbox, store, work)
    _write_chunks(spark, rows.where(F.col("source_file") != files[0]), inbox, 2, 10)
    streamed = intake.stream_applications_to_mart(spark, inbox, MartStore(spark, store.root, base), work)
    batch = load_lines(MartStore(spark, os.path.join(scratch, "batch"), base), rows, skip_seen_files=True)
    cols = ["fact_id", "date_id", "yoe", "code_challenge_score", "technical_interview_score", "hired"]
    assert streamed.count() == batch.facts_loaded
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.facts.select(*cols).collect())

    def described(mart, facts):
        """The facts by what their keys stand for, as label ids depend on how files are batched."""
        for dim, key, value in (("dim_candidate", "candidate_id", "email"), ("dim_technology", "technology_id", "technology"),
                                ("dim_seniority", "seniority_id", "seniority"), ("dim_country", "country_id", "country")):
            facts = facts.join(mart.read(dim).groupBy(key).agg(F.first(value).alias(value)), key)
        return sorted(facts.select("fact_id", "candidate_id", "email", "technology", "seniority", "country").collect())

    assert described(MartStore(spark, store.root, base), streamed) == described(
        MartStore(spark, os.path.join(scratch, "batch"), base), batch.facts)


def test_hires_by_technology_reads_each_line_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(line_no):
        read.add(1)
        return line_no

    # Made-up lines; b.csv holds an invalid date, and the first line of a.csv comes twice.
    lines = [(f, n, datetime(2024, 1, 1), "Ann", "Lee", f"{n}@x.example", day, "peru", "3", "Junior", tech, "8", "9")
             for f, n, day, tech in (("a.csv", 1, "2023-12-01", "SQL"), ("a.csv", 1, "2023-12-01", "SQL"), ("a.csv", 2, "2023-12-01", "Go"),
                                     ("b.csv", 1, "2023-02-30", "SQL"), ("b.csv", 2, "2023-12-01", "Go"))]
    batch = spark.createDataFrame(lines, APPLICATION_ROW_SCHEMA).withColumn("line_no", counted.asNondeterministic()("line_no"))
    monitor = intake.TechnologyHiresMonitor(spark, f"{scratch}/state")
    monitor.handle(batch, 0)
    assert read.value == len(lines)
    monitor.handle(batch, 1)
    assert sorted(map(tuple, monitor.result().collect())) == [("Go", 1, 1, 100.0), ("SQL", 1, 1, 100.0)]
