"""Candidates over time: their names as they were, and how many applied in a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.validation import ACCEPTED_LINES_CTES


def name_versions(accepted: DataFrame, dim_candidate: DataFrame) -> DataFrame:
    """The names of every candidate with the time they were valid.

    Names start as ``dim_candidate`` has them. At each arrival of accepted lines they become those
    of the candidate's last line in load order. Lines are summed up per arrival
    first, so that an address on many lines leaves a row for each arrival only.
    """
    last = F.max(F.struct("source_file", "line_no", "first_name", "last_name"))
    changes = accepted.groupBy("email", "received_at").agg(last.alias("n"))
    stored = dim_candidate.groupBy("email").agg(F.min(F.struct("candidate_id", "first_name", "last_name")).alias("n"))
    names = F.struct("n.first_name", "n.last_name")
    steps = changes.select("email", F.col("received_at").alias("valid_from"), names.alias("names")).unionByName(
        stored.select("email", F.lit(None).cast(accepted.schema["received_at"].dataType).alias("valid_from"), names.alias("names")))
    order = Window.partitionBy("email").orderBy(F.asc_nulls_first("valid_from"))
    steps = steps.withColumn("before", F.lag("names").over(order))
    steps = steps.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("names")))
    return steps.select("email", F.row_number().over(order).alias("version"), "names.first_name", "names.last_name",
                        "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def distinct_candidates_by_period(mart: dict[str, DataFrame]) -> DataFrame:
    """Candidates and applications of every period of whole months that begins and ends in a month with facts.

    A candidate is new to a period in the first of its months in which they applied. How many are new in
    month m after applying last in month p is counted once, and is all that any period from after p to m or
    later needs; so facts are grouped once for all periods. Months are few, and collected.
    """
    month = F.format_string("%04d-%02d", "year", "month")
    months = mart["dim_date"].groupBy("date_id").agg(F.first(month).alias("month"))
    facts = mart["fact_hiring"].select("date_id", "candidate_id").join(F.broadcast(months), "date_id")
    per_candidate = facts.groupBy("candidate_id", "month").agg(F.count(F.lit(1)).alias("applications"))
    before = F.lag("month").over(Window.partitionBy("candidate_id").orderBy("month"))
    returns = per_candidate.withColumn("before", before).groupBy("before", "month").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum("applications").alias("applications"))
    known = [r["month"] for r in facts.select("month").distinct().collect()]
    begins = F.filter(F.array(*map(F.lit, known)).cast("array<string>"), lambda first: first <= F.col("month"))
    steps = returns.select("*", F.explode(begins).alias("first_month")).groupBy("first_month", "month").agg(
        F.sum(F.when(F.col("before") >= F.col("first_month"), 0).otherwise(F.col("candidates"))).alias("candidates"),
        F.sum("applications").alias("applications"))
    so_far = Window.partitionBy("first_month").orderBy("month")
    return steps.select("first_month", F.col("month").alias("last_month"), F.sum("candidates").over(so_far).alias("candidates"),
                        F.sum("applications").over(so_far).alias("applications"))


# Reference SQL (DuckDB dialect).

CANDIDATE_NAME_VERSIONS_SQL = f"""
WITH {ACCEPTED_LINES_CTES},
steps AS (
  SELECT email, received_at AS valid_from, first_name, last_name FROM accepted
  QUALIFY row_number() OVER (PARTITION BY email, received_at ORDER BY source_file DESC, line_no DESC) = 1
  UNION ALL
  SELECT email, NULL, first_name, last_name FROM dim_candidate
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY candidate_id) = 1),
changes AS (
  SELECT * FROM steps WINDOW w AS (PARTITION BY email ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR (first_name, last_name) IS DISTINCT FROM (lag(first_name) OVER w, lag(last_name) OVER w))
SELECT email, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, valid_from, lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY email ORDER BY valid_from NULLS FIRST)
"""

DISTINCT_CANDIDATES_BY_PERIOD_SQL = """
WITH f AS (SELECT candidate_id, printf('%04d-%02d', year, month) AS m FROM fact_hiring JOIN dim_date USING (date_id)),
months AS (SELECT DISTINCT m FROM f)
SELECT a.m AS first_month, b.m AS last_month, count(DISTINCT candidate_id) AS candidates, count(*) AS applications
FROM months a JOIN months b ON a.m <= b.m JOIN f ON f.m BETWEEN a.m AND b.m GROUP BY 1, 2
"""
