"""Comparing the mart with the files that fed it, and bringing a damaged mart back to its rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.skew import hot_key_join
from starmart.operators.validation import ACCEPTED_LINES_CTES
from starmart.sources.tables import FACT_HIRING_SCHEMA, LABEL_DIMENSIONS

Mart = dict[str, DataFrame]

# What tells one application from another in files and mart alike.
DESCRIPTION = ["email", "technology", "seniority", "country", "date_id", "yoe",
               "code_challenge_score", "technical_interview_score"]

# All dimensions whose rows can be merged: table, id column, natural key.
KEYED_DIMENSIONS = (*LABEL_DIMENSIONS, ("dim_candidate", "candidate_id", "email"))


def reconciled(accepted: DataFrame, mart: Mart) -> DataFrame:
    """Applications that the files and the mart hold in different numbers, with both numbers.

    ``accepted`` has the cleaned lines of accepted files; repeats of a line count once. Both sides
    are counted in one grouping, in which nulls are equal, so nothing is joined between them.
    """
    lines = accepted.select("source_file", "line_no", *DESCRIPTION).dropDuplicates(["source_file", "line_no"])
    facts = mart["fact_hiring"]
    for name, key, label in LABEL_DIMENSIONS:
        facts = facts.join(mart[name].select(key, label), key, "left")
    facts = hot_key_join(facts, mart["dim_candidate"].select("candidate_id", "email"), "candidate_id", "left")
    sides = lines.select(*DESCRIPTION, F.lit(1).alias("line"), F.lit(0).alias("fact")).unionByName(
        facts.select(*DESCRIPTION, F.lit(0).alias("line"), F.lit(1).alias("fact")))
    return sides.groupBy(*DESCRIPTION).agg(
        F.sum("line").alias("source_lines"), F.sum("fact").alias("mart_facts")).where("source_lines != mart_facts")


def surviving_ids(dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Each id of ``dimension`` and the lowest id with the same natural key, as ``kept_id``."""
    return dimension.select(key, F.min(key).over(Window.partitionBy(label)).alias("kept_id"))


def merged_dimension(dimension: DataFrame, key: str, label: str) -> DataFrame:
    """``dimension`` with the lowest-id row of each natural key only."""
    kept = F.min(key).over(Window.partitionBy(label))
    return dimension.withColumn("kept_id", kept).where(F.col(key) == F.col("kept_id")).drop("kept_id")


def judged_facts(mart: Mart) -> DataFrame:
    """All facts with the ids of merged dimension rows and an ``outcome``: kept, repeat or invalid.

    A fact is invalid if a score is missing, ``hired`` is neither 0 nor 1, or a dimension lacks its row.
    It is a repeat if a valid fact with a lower id equals it in all else.
    """
    facts = mart["fact_hiring"]
    valid = F.col("hired").isin(0, 1) & F.col("_dated").isNotNull()
    for score in ("code_challenge_score", "technical_interview_score"):
        valid &= F.col(score).isNotNull() & ~F.isnan(score)
    for name, key, label in KEYED_DIMENSIONS:
        ids = surviving_ids(mart[name], key, label).withColumnRenamed("kept_id", f"_{key}")
        facts = hot_key_join(facts, ids, key, "left") if name == "dim_candidate" else facts.join(ids, key, "left")
        valid &= F.col(f"_{key}").isNotNull()
    facts = facts.join(mart["dim_date"].select("date_id", F.lit(True).alias("_dated")), "date_id", "left")
    facts = facts.withColumn("_valid", F.coalesce(valid, F.lit(False))).withColumns(
        {key: F.coalesce(f"_{key}", key) for _, key, _ in KEYED_DIMENSIONS})
    equal = Window.partitionBy("_valid", *(c for c in FACT_HIRING_SCHEMA.names if c != "fact_id")).orderBy("fact_id")
    first = F.first("fact_id").over(equal)
    outcome = F.when(~F.col("_valid"), "invalid").when(F.col("fact_id") > first, "repeat").otherwise("kept")
    return facts.select(*FACT_HIRING_SCHEMA.names, outcome.alias("outcome"))


# Reference SQL (DuckDB dialect).

RECONCILE_MART_WITH_FILES_SQL = f"""
WITH {ACCEPTED_LINES_CTES},
lines AS (SELECT DISTINCT source_file, line_no, {", ".join(DESCRIPTION)} FROM accepted),
sides AS (
  SELECT {", ".join(DESCRIPTION)}, 1 AS line, 0 AS fact FROM lines
  UNION ALL
  SELECT {", ".join(DESCRIPTION)}, 0, 1 FROM fact_hiring LEFT JOIN dim_candidate USING (candidate_id)
  LEFT JOIN dim_technology USING (technology_id) LEFT JOIN dim_seniority USING (seniority_id)
  LEFT JOIN dim_country USING (country_id))
SELECT {", ".join(DESCRIPTION)}, sum(line) AS source_lines, sum(fact) AS mart_facts
FROM sides GROUP BY ALL HAVING sum(line) != sum(fact)
"""

REPAIR_HIRING_MART_SQL = """
WITH c AS (SELECT candidate_id, min(candidate_id) OVER (PARTITION BY email) AS c FROM dim_candidate),
t AS (SELECT technology_id, min(technology_id) OVER (PARTITION BY technology) AS t FROM dim_technology),
s AS (SELECT seniority_id, min(seniority_id) OVER (PARTITION BY seniority) AS s FROM dim_seniority),
n AS (SELECT country_id, min(country_id) OVER (PARTITION BY country) AS n FROM dim_country),
f AS (
  SELECT f.* REPLACE (coalesce(c, candidate_id) AS candidate_id, coalesce(t, technology_id) AS technology_id,
                      coalesce(s, seniority_id) AS seniority_id, coalesce(n, country_id) AS country_id),
         coalesce(NOT isnan(code_challenge_score) AND NOT isnan(technical_interview_score) AND hired IN (0, 1), false)
         AND c IS NOT NULL AND t IS NOT NULL AND s IS NOT NULL AND n IS NOT NULL
         AND date_id IN (SELECT date_id FROM dim_date) AS valid
  FROM fact_hiring f LEFT JOIN c USING (candidate_id) LEFT JOIN t USING (technology_id)
  LEFT JOIN s USING (seniority_id) LEFT JOIN n USING (country_id))
SELECT fact_id, candidate_id, technology_id, seniority_id, country_id,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN fact_id > min(fact_id) OVER (PARTITION BY valid, candidate_id, technology_id, seniority_id, country_id, date_id,
                                              yoe, code_challenge_score, technical_interview_score, hired) THEN 'repeat'
            ELSE 'kept' END AS outcome
FROM f
"""
