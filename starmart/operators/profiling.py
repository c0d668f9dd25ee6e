"""Profiles and audits of the raw application lines and the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.defaults import COUNTRY_ALIASES, LOAD_ORDER, MAX_LAG_DAYS, RAW_TEXT_COLUMNS
from starmart.functions import is_missing, is_padded, normalize_country, utc_date
from starmart.operators.cleaning import unpivot_text
from starmart.operators.dimensions import first_line_per_email


def arrival_day(df: DataFrame, col: str = "received_at") -> F.Column:
    """UTC calendar day of an arrival timestamp column of ``df``."""
    is_ntz = isinstance(df.schema[col].dataType, T.TimestampNTZType)
    return utc_date(col, is_local_time=is_ntz)


def raw_column_profile(rows: DataFrame, columns=RAW_TEXT_COLUMNS) -> DataFrame:
    """Per raw column: nulls, missing-value tokens, padded values, distinct values.

    The columns are unpivoted and grouped by (column, value) first, so every
    distinct value is examined once and repeated values combine map-side.
    """
    long = unpivot_text(rows.select(*columns), columns, "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(v.isNotNull() & is_missing(v), F.col("n")).otherwise(0)).cast("long").alias("tokens"),
        F.sum(F.when(is_padded(v), F.col("n")).otherwise(0)).cast("long").alias("padded"),
        F.count(v).alias("distinct_values"),
    )


def country_spelling_audit(rows: DataFrame, dim_country: DataFrame,
                           aliases: dict[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Per raw country spelling: its standard form, line count and whether the mart knows it."""
    per_raw = rows.groupBy(F.col("country").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("lines"))
    std = per_raw.withColumn("country", normalize_country("raw_country", aliases))
    known = dim_country.select(F.col("country").alias("_known")).distinct()
    out = std.join(known, std["country"] == known["_known"], "left")
    return out.select("raw_country", "country", "lines",
                      F.col("_known").isNotNull().alias("in_dimension"))


def duplicate_file_deliveries(rows: DataFrame) -> DataFrame:
    """Inbox files delivered more than once, with their line count."""
    per_line = rows.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("row_count"))
    out = per_file.select("source_file", "lines",
                          F.call_function("div", F.col("row_count"), F.col("lines")).alias("deliveries"))
    return out.where(F.col("deliveries") > 1)


def late_applications(cleaned: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Lines whose arrival day is more than ``max_lag_days`` after the application date."""
    lag = F.datediff(arrival_day(cleaned), F.col("application_date"))
    late = (cleaned.where(F.col("application_date").isNotNull())
            .select("source_file", "line_no", "application_date", "received_at",
                    lag.cast("int").alias("lag_days"))
            .where(F.col("lag_days") > max_lag_days))
    return late.dropDuplicates(["source_file", "line_no"])


def first_application_per_email(cleaned: DataFrame, order=LOAD_ORDER) -> DataFrame:
    """The first line of every cleaned email in load order, valid or not."""
    firsts = first_line_per_email(cleaned, order)
    return firsts.select("email", F.col("pos.source_file").alias("source_file"),
                         F.col("pos.line_no").alias("line_no"), "first_name", "last_name")


def new_vs_returning_applicants(accepted_distinct: DataFrame, dim_candidate: DataFrame) -> DataFrame:
    """Per arrival month: accepted lines from emails new to the mart and already known."""
    known = dim_candidate.select(F.col("email").alias("_known_email")).distinct()
    # Counted per email first: an address with very many lines joins as one row a month.
    lines = accepted_distinct.groupBy(
        "email", F.date_format(arrival_day(accepted_distinct), "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("lines"))
    tagged = lines.join(known, lines["email"] == known["_known_email"], "left")
    returning = F.col("_known_email").isNotNull()
    return tagged.groupBy("month").agg(
        F.sum(F.when(returning, 0).otherwise(F.col("lines"))).alias("new_lines"),
        F.sum(F.when(returning, F.col("lines")).otherwise(0)).alias("returning_lines"))


def approx_candidates_by_country(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct emails per standardised country (HyperLogLog++)."""
    return cleaned.groupBy("country").agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("approx_candidates"))


def approx_score_quantiles_by_technology(facts: DataFrame, dim_technology: DataFrame,
                                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of code-challenge scores per technology.

    Facts are summarised per technology_id with mergeable quantile sketches
    before the small join; the rank error is at most n / ``accuracy``.
    """
    scored = facts.where(F.col("code_challenge_score").isNotNull())
    tech = dim_technology.select("technology_id", "technology")
    joined = scored.select("technology_id", "code_challenge_score").join(tech, "technology_id")
    q = joined.groupBy("technology").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("code_challenge_score", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("technology", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


# Reference SQL (DuckDB dialect) over ``application_rows`` and the mart.

def _sql_parts():
    from starmart.operators import cleaning, validation
    return cleaning, validation


def _raw_profile_sql() -> str:
    cleaning, _ = _sql_parts()
    parts = []
    for c in RAW_TEXT_COLUMNS:
        p = cleaning.present_sql(c)
        s = cleaning.strip_sql(c)
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
            f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {p} IS NULL) AS BIGINT) AS tokens, "
            f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {s} <> {c}) AS BIGINT) AS padded, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM application_rows")
    return " UNION ALL ".join(parts)


RAW_COLUMN_PROFILE_SQL = _raw_profile_sql()


def _country_audit_sql() -> str:
    cleaning, _ = _sql_parts()
    return f"""
SELECT raw_country, country, lines,
       EXISTS (SELECT 1 FROM dim_country d WHERE d.country = x.country) AS in_dimension
FROM (SELECT raw_country, {cleaning.country_sql('raw_country')} AS country, lines
      FROM (SELECT country AS raw_country, CAST(count(*) AS BIGINT) AS lines
            FROM application_rows GROUP BY country)) x
"""


COUNTRY_SPELLING_AUDIT_SQL = _country_audit_sql()

DUPLICATE_FILE_DELIVERIES_SQL = """
SELECT source_file, lines, deliveries FROM (
  SELECT source_file, CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
         CAST(count(*) // count(DISTINCT line_no) AS BIGINT) AS deliveries
  FROM application_rows GROUP BY source_file)
WHERE deliveries > 1
"""


def _late_sql() -> str:
    cleaning, _ = _sql_parts()
    return f"""
SELECT DISTINCT source_file, line_no, application_date, received_at,
       CAST(CAST(received_at AS DATE) - application_date AS INTEGER) AS lag_days
FROM ({cleaning.CLEAN_APPLICATIONS_SQL})
WHERE application_date IS NOT NULL AND CAST(received_at AS DATE) - application_date > 180
"""


LATE_APPLICATIONS_SQL = _late_sql()


def _first_app_sql() -> str:
    cleaning, _ = _sql_parts()
    return f"""
SELECT email, source_file, line_no, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY received_at, source_file, line_no) AS rn
  FROM ({cleaning.CLEAN_APPLICATIONS_SQL}))
WHERE rn = 1
"""


FIRST_APPLICATION_PER_EMAIL_SQL = _first_app_sql()


def _new_returning_sql() -> str:
    _, validation = _sql_parts()
    return f"""
WITH {validation.ACCEPTED_LINES_CTES},
lines AS (SELECT DISTINCT source_file, line_no, email, received_at FROM accepted)
SELECT strftime(received_at, '%Y-%m') AS month,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_candidate d WHERE d.email = l.email)) AS BIGINT)
         AS new_lines,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM dim_candidate d WHERE d.email = l.email)) AS BIGINT)
         AS returning_lines
FROM lines l GROUP BY 1
"""


NEW_VS_RETURNING_APPLICANTS_SQL = _new_returning_sql()


def file_arrival_lag(cleaned: DataFrame) -> DataFrame:
    """Per delivered file: its arrival, the span of its valid application dates and
    the days from the latest one to arrival (a late-delivering source shows here).

    Two-level aggregation: per (file, line) first, so a file delivered twice
    counts each line once, then per file, combined map-side.
    """
    per_line = cleaned.groupBy("source_file", "line_no").agg(
        F.max("received_at").alias("received_at"), F.max("application_date").alias("application_date"))
    per_file = per_line.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.min("application_date").alias("first_application_date"),
        F.max("application_date").alias("last_application_date"))
    return per_file.select(
        "source_file", "received_at", "lines", "first_application_date", "last_application_date",
        F.datediff(arrival_day(per_file), F.col("last_application_date")).alias("lag_days"))


FILE_ARRIVAL_LAG_SQL = """
WITH lines AS (
  SELECT source_file, line_no, max(received_at) AS received_at, max(application_date) AS application_date
  FROM ({clean}) GROUP BY 1, 2)
SELECT source_file, max(received_at) AS received_at, CAST(count(*) AS BIGINT) AS lines,
       min(application_date) AS first_application_date, max(application_date) AS last_application_date,
       CAST(CAST(max(received_at) AS DATE) - max(application_date) AS INTEGER) AS lag_days
FROM lines GROUP BY source_file
"""


def _file_arrival_lag_sql() -> str:
    cleaning, _ = _sql_parts()
    return FILE_ARRIVAL_LAG_SQL.replace("{clean}", cleaning.CLEAN_APPLICATIONS_SQL)


FILE_ARRIVAL_LAG_SQL = _file_arrival_lag_sql()
