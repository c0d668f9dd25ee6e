"""Cleaning of raw application lines into typed staging rows.

A single projection: no shuffle, no Python, so it fuses with the scan into
one code-generated stage and runs wherever the lines are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.defaults import (
    COUNTRY_ALIASES, FREE_TEXT_COLUMNS, HIRED_THRESHOLD, MISSING_TEXT, MISSING_TOKENS,
    RAW_TEXT_COLUMNS,
)
from starmart.functions import (
    clean_text, coerce_int, date_key, hired_flag, hired_label, normalize_country, parse_iso_date,
    parse_number, strip, title_case, yoe_band_bins, yoe_band_case,
)
from starmart.functions.text import alias_map, present_or_null

# Columns of a cleaned staging row, in order.
STAGING_COLUMNS = (
    "source_file", "line_no", "received_at", "first_name", "last_name", "email",
    "application_date", "country", "yoe", "seniority", "technology",
    "code_challenge_score", "technical_interview_score", "hired", "date_id", "yoe_band",
)


def clean_applications(rows: DataFrame, threshold: float = HIRED_THRESHOLD,
                       aliases: dict[str, str] = COUNTRY_ALIASES,
                       missing_text: str = MISSING_TEXT) -> DataFrame:
    """Clean raw lines, one output row per input row (repeats kept).

    Free text is stripped with missing values stored as ``missing_text``;
    the country is standardised; the date, experience and scores are parsed;
    ``hired``, ``date_id`` and the staging ``yoe_band`` are derived.

    The projection is staged so that each raw text is stripped and checked
    once: a later stage refers to an earlier stage's column more than once,
    which keeps the optimizer from inlining (and repeating) the work.

    Null means the same as empty text, so it is replaced first: without null checks the
    generated method stays below the 8,000 bytes of bytecode up to which the JVM compiles one.
    """
    keys = [F.col("source_file"), F.col("line_no"), F.col("received_at")]
    filled = rows.select(*keys, *[F.coalesce(c, F.lit("")).alias(c) for c in RAW_TEXT_COLUMNS])
    stripped = filled.select(*keys, *[strip(c).alias(c) for c in RAW_TEXT_COLUMNS])
    present = stripped.select(*keys, *[present_or_null(c).alias(c) for c in RAW_TEXT_COLUMNS])
    text = {c: F.coalesce(F.col(c), F.lit(missing_text)) for c in FREE_TEXT_COLUMNS}
    typed = present.select(
        *keys,
        *[text[c].alias(c) for c in ("first_name", "last_name", "email")],
        parse_iso_date("application_date", stripped=True).alias("application_date"),
        text["country"].alias("_country"),
        coerce_int("yoe", stripped=True).alias("yoe"),
        text["seniority"].alias("seniority"), text["technology"].alias("technology"),
        parse_number("code_challenge_score", stripped=True).alias("code_challenge_score"),
        parse_number("technical_interview_score", stripped=True).alias("technical_interview_score"),
    )
    country = F.coalesce(F.try_element_at(alias_map(aliases), F.lower("_country")), title_case("_country"))
    return typed.select(
        *keys, "first_name", "last_name", "email", "application_date",
        country.alias("country"), "yoe", "seniority", "technology",
        "code_challenge_score", "technical_interview_score",
        hired_flag("code_challenge_score", "technical_interview_score", threshold).alias("hired"),
        date_key("application_date").alias("date_id"),
        yoe_band_bins("yoe").alias("yoe_band"),
    )


def invalid_flags(cleaned: DataFrame) -> DataFrame:
    """Add ``bad_date``, ``bad_code_score`` and ``bad_interview_score`` to cleaned rows."""
    return cleaned.withColumns({
        "bad_date": F.col("application_date").isNull(),
        "bad_code_score": F.col("code_challenge_score").isNull(),
        "bad_interview_score": F.col("technical_interview_score").isNull(),
    })


# Per-value views of the cleaning rules. Each works on the distinct raw
# values, so the expression runs once per value and not once per line.

def parsed_dates(rows: DataFrame) -> DataFrame:
    """raw_date -> application_date for every distinct raw date text."""
    d = rows.select(F.col("application_date").alias("raw_date")).distinct()
    return d.select("raw_date", parse_iso_date("raw_date").alias("application_date"))


def date_keys(rows: DataFrame) -> DataFrame:
    """raw_date -> date_id (yyyymmdd) for every distinct raw date text."""
    d = rows.select(F.col("application_date").alias("raw_date")).distinct()
    return d.select("raw_date", date_key(parse_iso_date("raw_date")).alias("date_id"))


def coerced_yoe(rows: DataFrame) -> DataFrame:
    """raw_yoe -> yoe for every distinct raw experience text."""
    d = rows.select(F.col("yoe").alias("raw_yoe")).distinct()
    return d.select("raw_yoe", coerce_int("raw_yoe").alias("yoe"))


def coerced_scores(rows: DataFrame) -> DataFrame:
    """raw_score -> score for every distinct text of either score column."""
    d = (rows.select(F.col("code_challenge_score").alias("raw_score"))
         .union(rows.select(F.col("technical_interview_score").alias("raw_score")))
         .distinct())
    return d.select("raw_score", parse_number("raw_score").alias("score"))


def stripped_text_fields(rows: DataFrame, columns=FREE_TEXT_COLUMNS,
                         missing_text: str = MISSING_TEXT) -> DataFrame:
    """column_name, raw_value -> value for every distinct value of the free-text columns."""
    long = unpivot_text(rows, columns, "raw_value").distinct()
    return long.select("column_name", "raw_value",
                       clean_text("raw_value", missing_text).alias("value"))


def normalized_countries(rows: DataFrame, aliases: dict[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """raw_country -> standardised country for every distinct raw country."""
    d = rows.select(F.col("country").alias("raw_country")).distinct()
    return d.select("raw_country", normalize_country("raw_country", aliases).alias("country"))


def hired_flags(rows: DataFrame, threshold: float = HIRED_THRESHOLD) -> DataFrame:
    """Outcome for every distinct pair of raw score texts."""
    d = rows.select("code_challenge_score", "technical_interview_score").distinct()
    return d.select(
        "code_challenge_score", "technical_interview_score",
        hired_flag(parse_number("code_challenge_score"),
                   parse_number("technical_interview_score"), threshold).alias("hired"),
    )


def yoe_bands_staging(rows: DataFrame) -> DataFrame:
    """raw_yoe -> yoe and its staging band for every distinct raw experience text."""
    d = rows.select(F.col("yoe").alias("raw_yoe")).distinct()
    yoe = coerce_int("raw_yoe")
    return d.select("raw_yoe", yoe.alias("yoe"), yoe_band_bins(yoe).alias("yoe_band"))


def yoe_bands_reporting(facts: DataFrame) -> DataFrame:
    """Stored yoe -> reporting experience range for every distinct stored value."""
    d = facts.select("yoe").distinct()
    return d.select("yoe", yoe_band_case("yoe").alias("experience_range"))


def hired_labels(facts: DataFrame) -> DataFrame:
    """Stored outcome -> chart label for every distinct stored value."""
    d = facts.select("hired").distinct()
    return d.select("hired", hired_label("hired").alias("label"))


def unpivot_text(rows: DataFrame, columns=RAW_TEXT_COLUMNS, value_name: str = "value") -> DataFrame:
    """Long form (column_name, value) of text columns; nulls are kept."""
    return rows.unpivot([], list(columns), "column_name", value_name)


# Reference SQL (DuckDB dialect) stating the same cleaning rules over the
# raw table ``application_rows``; used to test the Spark expressions.

# Edge white space: Unicode White_Space plus U+001C..U+001F.
_WS_SQL = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_TOKENS_SQL = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def present_sql(col: str) -> str:
    """SQL: the stripped text, or NULL when missing."""
    s = strip_sql(col)
    return f"(CASE WHEN {s} = '' OR {s} IN ({_TOKENS_SQL}) THEN NULL ELSE {s} END)"


def clean_text_sql(col: str, missing: str = "nan") -> str:
    return f"coalesce({present_sql(col)}, '{missing}')"


def number_sql(col: str) -> str:
    p = present_sql(col)
    return (f"(CASE WHEN regexp_full_match({p}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({p} AS DOUBLE) END)")


def yoe_sql(col: str) -> str:
    return f"coalesce(TRY_CAST(trunc({number_sql(col)}) AS INTEGER), 0)"


def date_sql(col: str) -> str:
    p = present_sql(col)
    pat = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]{1,9})?)?"
           r"(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?$")
    d = f"regexp_extract({p}, '{pat}', 1)"
    return f"(CASE WHEN {d} <> '' THEN CAST(TRY_STRPTIME({d}, '%Y-%m-%d') AS DATE) END)"


def date_key_sql(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def title_sql(s: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({s}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')")


def country_sql(col: str) -> str:
    s = clean_text_sql(col)
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_ALIASES.items())
    return f"(CASE lower({s}) {cases} ELSE {title_sql(s)} END)"


def hired_sql(a: str, b: str) -> str:
    return f"(CASE WHEN {a} >= 7 AND {b} >= 7 THEN 1 ELSE 0 END)"


def band_bins_sql(y: str) -> str:
    return (f"(CASE WHEN {y} > -1 AND {y} <= 2 THEN '0-2' WHEN {y} > 2 AND {y} <= 5 THEN '3-5' "
            f"WHEN {y} > 5 AND {y} <= 10 THEN '6-10' WHEN {y} > 10 AND {y} <= 1000000 THEN '11+' END)")


def band_case_sql(y: str) -> str:
    return (f"(CASE WHEN {y} < 3 THEN '0-2' WHEN {y} BETWEEN 3 AND 5 THEN '3-5' "
            f"WHEN {y} BETWEEN 6 AND 10 THEN '6-10' ELSE '11+' END)")


# The staging rows of clean_applications, as a query over application_rows.
CLEAN_APPLICATIONS_SQL = f"""
SELECT source_file, line_no, received_at,
  {clean_text_sql('first_name')} AS first_name,
  {clean_text_sql('last_name')} AS last_name,
  {clean_text_sql('email')} AS email,
  {date_sql('application_date')} AS application_date,
  {country_sql('country')} AS country,
  {yoe_sql('yoe')} AS yoe,
  {clean_text_sql('seniority')} AS seniority,
  {clean_text_sql('technology')} AS technology,
  {number_sql('code_challenge_score')} AS code_challenge_score,
  {number_sql('technical_interview_score')} AS technical_interview_score,
  {hired_sql(number_sql('code_challenge_score'), number_sql('technical_interview_score'))} AS hired,
  {date_key_sql(date_sql('application_date'))} AS date_id,
  {band_bins_sql(yoe_sql('yoe'))} AS yoe_band
FROM application_rows
"""

PARSE_APPLICATION_DATE_SQL = f"""
SELECT raw_date, {date_sql('raw_date')} AS application_date
FROM (SELECT DISTINCT application_date AS raw_date FROM application_rows)
"""

APPLICATION_DATE_KEY_SQL = f"""
SELECT raw_date, {date_key_sql(date_sql('raw_date'))} AS date_id
FROM (SELECT DISTINCT application_date AS raw_date FROM application_rows)
"""

COERCE_YOE_SQL = f"""
SELECT raw_yoe, {yoe_sql('raw_yoe')} AS yoe
FROM (SELECT DISTINCT yoe AS raw_yoe FROM application_rows)
"""

COERCE_SCORES_SQL = f"""
SELECT raw_score, {number_sql('raw_score')} AS score
FROM (SELECT code_challenge_score AS raw_score FROM application_rows
      UNION SELECT technical_interview_score FROM application_rows)
"""

STRIP_TEXT_FIELDS_SQL = " UNION ".join(
    f"SELECT '{c}' AS column_name, raw_value, {clean_text_sql('raw_value')} AS value "
    f"FROM (SELECT DISTINCT {c} AS raw_value FROM application_rows)"
    for c in FREE_TEXT_COLUMNS)

NORMALIZE_COUNTRY_SQL = f"""
SELECT raw_country, {country_sql('raw_country')} AS country
FROM (SELECT DISTINCT country AS raw_country FROM application_rows)
"""

HIRED_FLAG_SQL = f"""
SELECT code_challenge_score, technical_interview_score,
  {hired_sql(number_sql('code_challenge_score'), number_sql('technical_interview_score'))} AS hired
FROM (SELECT DISTINCT code_challenge_score, technical_interview_score FROM application_rows)
"""

YOE_BAND_BINS_SQL = f"""
SELECT raw_yoe, {yoe_sql('raw_yoe')} AS yoe, {band_bins_sql(yoe_sql('raw_yoe'))} AS yoe_band
FROM (SELECT DISTINCT yoe AS raw_yoe FROM application_rows)
"""

YOE_BAND_CASE_SQL = f"""
SELECT yoe, {band_case_sql('yoe')} AS experience_range FROM (SELECT DISTINCT yoe FROM fact_hiring)
"""

HIRED_LABEL_SQL = """
SELECT hired, CASE WHEN hired = 1 THEN 'Hired' ELSE 'Not hired' END AS label
FROM (SELECT DISTINCT hired FROM fact_hiring)
"""
