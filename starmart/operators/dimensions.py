"""Dimension building, extension and key lookup for the hiring star schema.

All of it is joins and aggregations on natural keys: distinct labels are
numbered in binary order, candidates by their first line in load order
(``min`` of a struct, which combines map-side, so an address that appears
on a large share of all lines never gathers in one task), and new keys are
found with anti joins against the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.defaults import LOAD_ORDER
from starmart.functions import date_key
from starmart.operators.keys import label_ids, with_sequence_ids
from starmart.operators.skew import hot_key_join, hot_keys
from starmart.sources.tables import LABEL_DIMENSIONS


def load_order_struct(order=LOAD_ORDER) -> Column:
    """A struct of the load-order columns; structs compare field by field."""
    return F.struct(*[F.col(c) for c in order])


def calendar_rows(dates: DataFrame, date_col: str = "application_date") -> DataFrame:
    """Calendar dimension rows for the distinct non-null dates of ``date_col``."""
    d = dates.select(F.col(date_col).alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    return d.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.dayofmonth("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        (F.call_function("div", F.month("full_date") - 1, F.lit(3)) + 1).cast("int").alias("quarter"),
        F.year("full_date").alias("year"),
    )


def build_label_dimension(lines: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """A first-load label dimension: distinct values numbered 1..n in binary order."""
    labels = lines.select(label_col).where(F.col(label_col).isNotNull()).distinct()
    return label_ids(labels, label_col, id_col, 1)


def first_line_per_email(lines: DataFrame, order=LOAD_ORDER) -> DataFrame:
    """One row per email: the load position and names of its first line."""
    first = F.min(F.struct(load_order_struct(order).alias("pos"),
                           F.col("first_name"), F.col("last_name")))
    return (lines.groupBy("email").agg(first.alias("f"))
            .select("email", F.col("f.pos").alias("pos"),
                    F.col("f.first_name").alias("first_name"),
                    F.col("f.last_name").alias("last_name")))


def build_candidate_dimension(lines: DataFrame, start: int | Column = 1,
                              order=LOAD_ORDER) -> DataFrame:
    """Candidates numbered from ``start`` by first appearance of each email."""
    firsts = first_line_per_email(lines, order)
    ided = with_sequence_ids(firsts, ["pos"], "candidate_id", start)
    return ided.select("candidate_id", "first_name", "last_name", "email")


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """The calendar dimension of the distinct accepted dates, gaps not filled."""
    return calendar_rows(lines)


def _max_id(table: DataFrame, id_col: str) -> Column:
    """A one-row frame's column with the current maximum id (0 when empty)."""
    return F.coalesce(F.max(id_col), F.lit(0)).cast("long")


def max_ids(mart: dict[str, DataFrame]) -> dict[str, int]:
    """The largest stored id of every numbered dimension, in one small job (0 when empty)."""
    parts = [mart[name].agg(_max_id(mart[name], key).alias("top")).select(F.lit(name).alias("t"), "top")
             for name, key in [(n, k) for n, k, _ in LABEL_DIMENSIONS] + [("dim_candidate", "candidate_id")]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["t"]: int(r["top"]) for r in out.collect()}


def new_labels(lines: DataFrame, stored: DataFrame, label_col: str, id_col: str,
               top: int | None = None) -> DataFrame:
    """Labels of ``lines`` absent from ``stored``, numbered above its maximum id."""
    labels = lines.select(label_col).where(F.col(label_col).isNotNull()).distinct()
    absent = labels.join(stored.select(label_col), label_col, "left_anti")
    if top is None:
        top = stored.agg(_max_id(stored, id_col).alias("top")).first()["top"]
    return label_ids(absent, label_col, id_col, int(top) + 1)


def new_candidates(lines: DataFrame, stored: DataFrame, order=LOAD_ORDER,
                   top: int | None = None) -> DataFrame:
    """Emails of ``lines`` absent from ``stored``, numbered above its maximum id
    in order of their first line, with that line's names."""
    firsts = first_line_per_email(lines, order)
    absent = firsts.join(stored.select("email"), "email", "left_anti")
    if top is None:
        top = stored.agg(_max_id(stored, "candidate_id").alias("top")).first()["top"]
    ided = with_sequence_ids(absent, ["pos"], "candidate_id", int(top) + 1)
    return ided.select("candidate_id", "first_name", "last_name", "email")


def new_dates(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Calendar rows of accepted dates whose date_id is absent from ``stored``."""
    return calendar_rows(lines).join(stored.select("date_id"), "date_id", "left_anti")


def dimension_additions(lines: DataFrame, mart: dict[str, DataFrame],
                        tops: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """New rows per dimension table that a load of ``lines`` must append.

    ``tops`` gives the current largest id per table when it is known already.
    """
    tops = max_ids(mart) if tops is None else tops
    out = {name: new_labels(lines, mart[name], label, key, tops[name])
           for name, key, label in LABEL_DIMENSIONS}
    out["dim_candidate"] = new_candidates(lines, mart["dim_candidate"], top=tops["dim_candidate"])
    out["dim_date"] = new_dates(lines, mart["dim_date"])
    return out


def additions_report(additions: dict[str, DataFrame]) -> DataFrame:
    """The additions as one long table: dimension, value, id, first_name, last_name."""
    parts = []
    for name, key, label in LABEL_DIMENSIONS:
        parts.append(additions[name].select(
            F.lit(label).alias("dimension"), F.col(label).alias("value"),
            F.col(key).cast("long").alias("id"),
            F.lit(None).cast("string").alias("first_name"),
            F.lit(None).cast("string").alias("last_name")))
    parts.append(additions["dim_candidate"].select(
        F.lit("candidate").alias("dimension"), F.col("email").alias("value"),
        F.col("candidate_id").cast("long").alias("id"), "first_name", "last_name"))
    parts.append(additions["dim_date"].select(
        F.lit("date").alias("dimension"), F.date_format("full_date", "yyyy-MM-dd").alias("value"),
        F.col("date_id").cast("long").alias("id"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_keys(lines: DataFrame, mart: dict[str, DataFrame]) -> DataFrame:
    """Swap natural keys of cleaned lines for stored surrogate ids (null when absent).

    A natural key stored twice maps to its lower id. Label dimensions and the
    calendar are small and broadcast by adaptive execution; the candidate
    lookup is a shuffle join on the email in which addresses on a large share
    of the lines (such as a placeholder) join through a broadcast instead.
    """
    hot = hot_keys(lines, "email")  # before the joins, which would run for the sample too
    out = lines
    for name, key, label in LABEL_DIMENSIONS:
        ids = mart[name].groupBy(label).agg(F.min(key).alias(key))
        out = out.join(ids, label, "left")
    cands = mart["dim_candidate"].groupBy("email").agg(F.min("candidate_id").alias("candidate_id"))
    out = hot_key_join(out, cands, "email", "left", hot)
    known_dates = mart["dim_date"].select(F.col("date_id").alias("_known_date")).distinct()
    out = (out.join(known_dates, out["date_id"] == known_dates["_known_date"], "left")
           .withColumn("date_id", F.col("_known_date")).drop("_known_date"))
    return out


# Reference SQL (DuckDB dialect) over ``application_rows`` and the stored mart.

def _accepted_ctes() -> str:
    from starmart.operators.validation import ACCEPTED_LINES_CTES
    return ACCEPTED_LINES_CTES


_LOAD_ORDER_SQL = "received_at, source_file, line_no"


def _label_dim_sql(label: str, key: str) -> str:
    return f"""
WITH {_accepted_ctes()}
SELECT CAST(row_number() OVER (ORDER BY {label}) AS BIGINT) AS {key}, {label}
FROM (SELECT DISTINCT {label} FROM accepted)
"""


BUILD_DIM_TECHNOLOGY_SQL = _label_dim_sql("technology", "technology_id")
BUILD_DIM_SENIORITY_SQL = _label_dim_sql("seniority", "seniority_id")
BUILD_DIM_COUNTRY_SQL = _label_dim_sql("country", "country_id")

CALENDAR_COLUMNS_SQL = """
  CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_id,
  full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
  strftime(full_date, '%B') AS month_name,
  CAST((month(full_date) - 1) // 3 + 1 AS INTEGER) AS quarter,
  CAST(year(full_date) AS INTEGER) AS year"""

BUILD_DIM_DATE_SQL = f"""
WITH {_accepted_ctes()}
SELECT {CALENDAR_COLUMNS_SQL}
FROM (SELECT DISTINCT application_date AS full_date FROM accepted)
"""

FIRST_LINES_CTE = f"""first_lines AS (
  SELECT email, first_name, last_name, received_at, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY {_LOAD_ORDER_SQL}) AS rn FROM accepted)
  WHERE rn = 1)"""

BUILD_DIM_CANDIDATE_SQL = f"""
WITH {_accepted_ctes()}, {FIRST_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY {_LOAD_ORDER_SQL}) AS BIGINT) AS candidate_id,
       first_name, last_name, email
FROM first_lines
"""

LOOKUP_DIMENSION_KEYS_SQL = f"""
WITH {_accepted_ctes()}
SELECT a.source_file, a.line_no,
  (SELECT min(candidate_id) FROM dim_candidate d WHERE d.email = a.email) AS candidate_id,
  (SELECT min(technology_id) FROM dim_technology d WHERE d.technology = a.technology) AS technology_id,
  (SELECT min(seniority_id) FROM dim_seniority d WHERE d.seniority = a.seniority) AS seniority_id,
  (SELECT min(country_id) FROM dim_country d WHERE d.country = a.country) AS country_id,
  (SELECT min(date_id) FROM dim_date d WHERE d.date_id = a.date_id) AS date_id
FROM accepted a
"""


def _new_label_cte(label: str, key: str, table: str, first: str) -> str:
    return f"""new_{label} AS (
  SELECT {label}, (SELECT coalesce(max({key}), 0) FROM {table})
         + row_number() OVER (ORDER BY first_seen, {label}) AS {key}
  FROM (SELECT {label}, min({first}) AS first_seen FROM accepted x
        WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{label} = x.{label}) GROUP BY 1))"""


def new_keys_ctes(first: str = "0") -> str:
    """The new keys of all dimensions; new labels are numbered by their smallest ``first``, then by name."""
    return ", ".join([
        _new_label_cte("technology", "technology_id", "dim_technology", first),
        _new_label_cte("seniority", "seniority_id", "dim_seniority", first),
        _new_label_cte("country", "country_id", "dim_country", first),
        FIRST_LINES_CTE,
        f"""new_candidate AS (
  SELECT email, first_name, last_name, (SELECT coalesce(max(candidate_id), 0) FROM dim_candidate)
         + row_number() OVER (ORDER BY {_LOAD_ORDER_SQL}) AS candidate_id
  FROM first_lines x WHERE NOT EXISTS (SELECT 1 FROM dim_candidate d WHERE d.email = x.email))""",
        f"""new_date AS (
  SELECT {CALENDAR_COLUMNS_SQL}
  FROM (SELECT DISTINCT application_date AS full_date FROM accepted) x
  WHERE NOT EXISTS (SELECT 1 FROM dim_date d
                    WHERE d.date_id = year(x.full_date) * 10000 + month(x.full_date) * 100
                                      + day(x.full_date)))""",
    ])


NEW_KEYS_CTES = new_keys_ctes()

EXTEND_DIMENSIONS_SQL = f"""
WITH {_accepted_ctes()}, {NEW_KEYS_CTES}
SELECT 'technology' AS dimension, technology AS value, CAST(technology_id AS BIGINT) AS id,
       CAST(NULL AS VARCHAR) AS first_name, CAST(NULL AS VARCHAR) AS last_name FROM new_technology
UNION ALL SELECT 'seniority', seniority, CAST(seniority_id AS BIGINT), NULL, NULL FROM new_seniority
UNION ALL SELECT 'country', country, CAST(country_id AS BIGINT), NULL, NULL FROM new_country
UNION ALL SELECT 'candidate', email, CAST(candidate_id AS BIGINT), first_name, last_name FROM new_candidate
UNION ALL SELECT 'date', strftime(full_date, '%Y-%m-%d'), CAST(date_id AS BIGINT), NULL, NULL FROM new_date
"""
