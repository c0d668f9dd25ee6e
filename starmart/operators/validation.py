"""Per-file acceptance: a delivered file with any invalid line is rejected whole.

Verdicts are computed with two map-side-combined aggregations, first per
(file, line) and then per file, so even a file holding a large share of all
lines is summed in parallel and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import parse_iso_date, parse_number, strip
from starmart.functions.text import present_or_null
from starmart.operators.cleaning import invalid_flags


def line_status(cleaned: DataFrame) -> DataFrame:
    """One row per distinct (source_file, line_no) with its copies and invalid flags."""
    flagged = invalid_flags(cleaned)
    return (flagged.groupBy("source_file", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.max("received_at").alias("received_at"),
                 F.max("bad_date").alias("bad_date"),
                 F.max("bad_code_score").alias("bad_code_score"),
                 F.max("bad_interview_score").alias("bad_interview_score")))


def file_verdicts(cleaned: DataFrame, with_rows: bool = False) -> DataFrame:
    """One row per delivered file: lines, deliveries, invalid line counts and acceptance.

    With ``with_rows`` also ``row_count``, the lines with their repeats.
    """
    lines = line_status(cleaned)
    bad_score = F.col("bad_code_score") | F.col("bad_interview_score")
    per_file = (lines.groupBy("source_file")
                .agg(F.max("received_at").alias("received_at"),
                     F.count(F.lit(1)).alias("lines"),
                     F.sum("copies").alias("row_count"),
                     F.count_if(F.col("bad_date")).alias("bad_date_lines"),
                     F.count_if(bad_score).alias("bad_score_lines"),
                     F.count_if(F.col("bad_date") | bad_score).alias("invalid_lines")))
    return per_file.select(
        "source_file", "received_at", "lines",
        F.call_function("div", F.col("row_count"), F.col("lines")).alias("deliveries"),
        "bad_date_lines", "bad_score_lines",
        (F.col("invalid_lines") == 0).alias("accepted"),
        *(["row_count"] if with_rows else []),
    )


def accepted_files(cleaned: DataFrame) -> DataFrame:
    """source_file of each file without an invalid line; only one row per file and task is shuffled."""
    flagged = invalid_flags(cleaned)
    invalid = F.col("bad_date") | F.col("bad_code_score") | F.col("bad_interview_score")
    return flagged.groupBy("source_file").agg(F.max(invalid).alias("rejected")).where("not rejected").select("source_file")


def accepted_lines(cleaned: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Cleaned rows of accepted files, repeats included.

    One left-semi join on the file name, against one verdict row per file;
    adaptive execution splits a file with a large share of the lines.
    """
    verdicts = file_verdicts(cleaned) if verdicts is None else verdicts
    ok = verdicts.where(F.col("accepted")).select("source_file")
    return cleaned.join(ok, "source_file", "left_semi")


def quarantined_lines(rows: DataFrame) -> DataFrame:
    """Invalid raw lines once per (source_file, line_no), with reasons.

    The raw date and score texts are kept unchanged so that the lines can be
    repaired and delivered again; identical copies of a line collapse. Only
    invalid lines are shuffled, and each text is stripped once.
    """
    raw = ["application_date", "code_challenge_score", "technical_interview_score"]
    keys = ["source_file", "line_no", *raw]
    stripped = rows.select(*keys, *[strip(c).alias(f"_s_{c}") for c in raw])
    present = stripped.select(*keys, *[present_or_null(f"_s_{c}").alias(f"_s_{c}") for c in raw])
    flags = present.select(
        *keys,
        parse_iso_date("_s_application_date", stripped=True).isNull().alias("bad_date"),
        parse_number("_s_code_challenge_score", stripped=True).isNull().alias("bad_code_score"),
        parse_number("_s_technical_interview_score", stripped=True).isNull().alias("bad_interview_score"),
    )
    bad = flags.where(F.col("bad_date") | F.col("bad_code_score") | F.col("bad_interview_score"))
    return bad.dropDuplicates(["source_file", "line_no"])


# Reference SQL (DuckDB dialect) over ``application_rows``.

def _cleaned_cte() -> str:
    from starmart.operators.cleaning import CLEAN_APPLICATIONS_SQL
    return f"cleaned AS ({CLEAN_APPLICATIONS_SQL})"


LINE_STATUS_CTE = """line_status AS (
  SELECT source_file, line_no, count(*) AS copies, max(received_at) AS received_at,
         bool_or(application_date IS NULL) AS bad_date,
         bool_or(code_challenge_score IS NULL) AS bad_code_score,
         bool_or(technical_interview_score IS NULL) AS bad_interview_score
  FROM cleaned GROUP BY source_file, line_no)"""

VERDICTS_CTE = """verdicts AS (
  SELECT source_file, max(received_at) AS received_at, CAST(count(*) AS BIGINT) AS lines,
         CAST(sum(copies) // count(*) AS BIGINT) AS deliveries,
         CAST(count(*) FILTER (WHERE bad_date) AS BIGINT) AS bad_date_lines,
         CAST(count(*) FILTER (WHERE bad_code_score OR bad_interview_score) AS BIGINT) AS bad_score_lines,
         count(*) FILTER (WHERE bad_date OR bad_code_score OR bad_interview_score) = 0 AS accepted
  FROM line_status GROUP BY source_file)"""

ACCEPTED_CTE = """accepted AS (
  SELECT * FROM cleaned WHERE source_file IN (SELECT source_file FROM verdicts WHERE accepted))"""

ACCEPTED_LINES_CTES = f"{_cleaned_cte()}, {LINE_STATUS_CTE}, {VERDICTS_CTE}, {ACCEPTED_CTE}"

VALIDATE_APPLICATION_FILES_SQL = f"""
WITH {_cleaned_cte()}, {LINE_STATUS_CTE}, {VERDICTS_CTE}
SELECT source_file, received_at, lines, deliveries, bad_date_lines, bad_score_lines, accepted
FROM verdicts
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH {_cleaned_cte()},
raw AS (SELECT source_file, line_no, application_date, code_challenge_score,
               technical_interview_score FROM application_rows),
flags AS (
  SELECT DISTINCT r.source_file, r.line_no, r.application_date, r.code_challenge_score,
         r.technical_interview_score,
         c.application_date IS NULL AS bad_date,
         c.code_challenge_score IS NULL AS bad_code_score,
         c.technical_interview_score IS NULL AS bad_interview_score
  FROM raw r JOIN (SELECT DISTINCT source_file, line_no, application_date, code_challenge_score,
                          technical_interview_score FROM cleaned) c
    USING (source_file, line_no))
SELECT * FROM flags WHERE bad_date OR bad_code_score OR bad_interview_score
"""
