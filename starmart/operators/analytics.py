"""Hiring KPIs over the star schema.

The fact table is aggregated on its foreign key first (partial then final
hash aggregate) and only the per-key totals are joined to the dimension,
so the join touches one row per key instead of one per fact. Totals are
then regrouped by the dimension label, which is what the reports show.
``position`` numbers the final rows; that window runs over the aggregated
result, whose size is bounded by the dimension's vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.defaults import FOCUS_COUNTRIES
from starmart.functions import band_rank, hired_label, mean_half_up, rate_pct, yoe_band_case

Mart = dict[str, DataFrame]


def with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``position`` 1..n following ``order`` over an aggregated result."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.sum("hired").cast("long").alias("hires"),
        F.count(F.lit(1)).alias("total_candidates"))


def _regroup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("hires").cast("long").alias("hires"),
        F.sum("total_candidates").cast("long").alias("total_candidates"))


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("hire_rate_pct", rate_pct("hires", "total_candidates"))


def totals_by_label(mart: Mart, dim: str, key: str, label: str) -> DataFrame:
    """Hires and applications per label of a dimension joined on ``key``."""
    per_key = _totals(mart["fact_hiring"], [key])
    joined = per_key.join(mart[dim].select(key, label), key)
    return _with_rate(_regroup(joined, [label]))


def hires_by_technology(mart: Mart) -> DataFrame:
    """Hires, applications and hire rate per technology, most hires first."""
    t = totals_by_label(mart, "dim_technology", "technology_id", "technology")
    t = with_position(t, [F.desc("hires"), F.asc("technology")])
    return t.select("technology", "hires", "total_candidates", "hire_rate_pct", "position")


def hire_rate_by_technology(mart: Mart) -> DataFrame:
    """Applications, hires and hire rate per technology, highest rounded rate first."""
    t = totals_by_label(mart, "dim_technology", "technology_id", "technology")
    t = with_position(t, [F.desc("hire_rate_pct"), F.asc("technology")])
    return t.select("technology", "total_candidates", "hires", "hire_rate_pct", "position")


def hires_by_seniority(mart: Mart) -> DataFrame:
    """Hires, applications and hire rate per seniority, most hires first."""
    t = totals_by_label(mart, "dim_seniority", "seniority_id", "seniority")
    t = with_position(t, [F.desc("hires"), F.asc("seniority")])
    return t.select("seniority", "hires", "total_candidates", "hire_rate_pct", "position")


def hires_by_year(mart: Mart) -> DataFrame:
    """Hires, applications and hire rate per application year, in year order."""
    t = totals_by_label(mart, "dim_date", "date_id", "year")
    t = with_position(t, [F.asc("year")])
    return t.select("year", "hires", "total_candidates", "hire_rate_pct", "position")


def _country_year_totals(mart: Mart, countries: Sequence[str] | None) -> DataFrame:
    country = mart["dim_country"].select("country_id", "country")
    if countries is not None:
        country = country.where(F.col("country").isin(list(countries)))
    facts = mart["fact_hiring"]
    if countries is not None:
        # Keep only facts of the selected countries before aggregating.
        facts = facts.join(country.select("country_id"), "country_id", "left_semi")
    per_key = _totals(facts, ["date_id", "country_id"])
    joined = (per_key.join(mart["dim_date"].select("date_id", "year"), "date_id")
              .join(country, "country_id"))
    return _with_rate(_regroup(joined, ["year", "country"]))


def hires_by_country_over_years_focus(mart: Mart, countries: Sequence[str] = FOCUS_COUNTRIES) -> DataFrame:
    """Hires per year for the focus countries; by year, then most hires."""
    t = _country_year_totals(mart, countries)
    t = with_position(t, [F.asc("year"), F.desc("hires"), F.asc("country")])
    return t.select("year", "country", "hires", "position")


def hires_by_country_year(mart: Mart) -> DataFrame:
    """Hires, applications and hire rate per country and year, all countries."""
    t = _country_year_totals(mart, None)
    t = with_position(t, [F.asc("year"), F.desc("hires"), F.asc("country")])
    return t.select("year", "country", "hires", "total_candidates", "hire_rate_pct", "position")


def _band_totals(mart: Mart) -> DataFrame:
    per_yoe = _totals(mart["fact_hiring"], ["yoe"])
    banded = per_yoe.withColumn("experience_range", yoe_band_case("yoe"))
    return _with_rate(_regroup(banded, ["experience_range"]))


def hires_by_yoe_band(mart: Mart) -> DataFrame:
    """Hires per reporting experience range, in range order."""
    t = with_position(_band_totals(mart), [band_rank("experience_range")])
    return t.select("experience_range", "hires", "position")


def hire_rate_by_yoe_band(mart: Mart) -> DataFrame:
    """Hires, applications and hire rate per reporting experience range."""
    t = with_position(_band_totals(mart), [band_rank("experience_range")])
    return t.select("experience_range", "hires", "total_candidates", "hire_rate_pct", "position")


def hire_rate_by_candidate_experience_trend(mart: Mart) -> DataFrame:
    """Hires, applications and hire rate per year and reporting experience range, in that order."""
    per_key = _totals(mart["fact_hiring"], ["date_id", "yoe"])
    dated = per_key.join(mart["dim_date"].select("date_id", "year"), "date_id")
    t = _with_rate(_regroup(dated.withColumn("experience_range", yoe_band_case("yoe")), ["year", "experience_range"]))
    t = with_position(t, [F.asc("year"), band_rank("experience_range")])
    return t.select("year", "experience_range", "hires", "total_candidates", "hire_rate_pct", "position")


def avg_scores_by_hired(mart: Mart) -> DataFrame:
    """Mean scores per stored outcome (half-up, 2 decimals), hired first."""
    t = mart["fact_hiring"].groupBy("hired").agg(
        mean_half_up("code_challenge_score").alias("avg_code_challenge"),
        mean_half_up("technical_interview_score").alias("avg_tech_interview"))
    t = with_position(t, [F.desc_nulls_last("hired")])
    return t.select("hired", "avg_code_challenge", "avg_tech_interview", "position")


def hires_by_technology_seniority(mart: Mart) -> DataFrame:
    """Hires, applications and hire rate per technology and seniority pair."""
    per_key = _totals(mart["fact_hiring"], ["technology_id", "seniority_id"])
    joined = (per_key.join(mart["dim_technology"].select("technology_id", "technology"), "technology_id")
              .join(mart["dim_seniority"].select("seniority_id", "seniority"), "seniority_id"))
    t = _with_rate(_regroup(joined, ["technology", "seniority"]))
    t = with_position(t, [F.desc("hires"), F.asc("technology"), F.asc("seniority")])
    return t.select("technology", "seniority", "hires", "total_candidates", "hire_rate_pct", "position")


def hires_by_month(mart: Mart) -> DataFrame:
    """Monthly trend: hires, applications and hire rate per calendar month."""
    per_key = _totals(mart["fact_hiring"], ["date_id"])
    joined = per_key.join(mart["dim_date"].select("date_id", "year", "month", "month_name"), "date_id")
    t = _with_rate(_regroup(joined, ["year", "month"]))
    names = (mart["dim_date"].groupBy("year", "month")
             .agg(F.min("month_name").alias("month_name")))
    t = t.join(names, ["year", "month"], "left")
    t = with_position(t, [F.asc("year"), F.asc("month")])
    return t.select("year", "month", "month_name", "hires", "total_candidates", "hire_rate_pct", "position")


def candidate_application_history(mart: Mart) -> DataFrame:
    """Per candidate: applications, hires, first and last day, distinct technologies.

    Facts are aggregated per candidate before the join to the candidate
    dimension. Distinct technologies come from a (candidate, technology)
    pre-aggregation, so a candidate with a large share of all facts is
    still combined map-side.
    """
    facts = mart["fact_hiring"]
    per_pair = facts.groupBy("candidate_id", "technology_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("hired") == 1).alias("h"),
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"))
    per_cand = per_pair.groupBy("candidate_id").agg(
        F.sum("n").cast("long").alias("applications"),
        F.sum("h").cast("long").alias("hires"),
        F.min("first_date_id").alias("first_date_id"),
        F.max("last_date_id").alias("last_date_id"),
        F.count("technology_id").alias("technologies"))
    cands = mart["dim_candidate"].select("candidate_id", "email")
    return per_cand.join(cands, "candidate_id").select(
        "candidate_id", "email", "applications", "hires", "first_date_id", "last_date_id",
        "technologies")


def repeat_applicant_outcomes(mart: Mart) -> DataFrame:
    """Per candidate with more than one application, whether a hire came on a later day than the first rejection.

    Facts that only differ in their id are one application, loaded twice.
    """
    facts = mart["fact_hiring"]
    once = facts.groupBy(*[c for c in facts.columns if c != "fact_id"]).agg(F.min("fact_id"))
    rejected, hired = F.col("hired") == 0, F.col("hired") == 1
    per_cand = once.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(rejected).alias("rejections"),
        F.count_if(hired).alias("hires"), F.min(F.when(rejected, F.col("date_id"))).alias("first_rejection_date_id"),
        F.max(F.when(hired, F.col("date_id"))).alias("last_hire")).where("applications > 1")
    later = F.coalesce(F.col("last_hire") > F.col("first_rejection_date_id"), F.lit(False))
    return per_cand.join(mart["dim_candidate"].select("candidate_id", "email"), "candidate_id").select(
        "candidate_id", "email", "applications", "rejections", "hires", "first_rejection_date_id",
        later.alias("hired_after_rejection"))


def denormalize_facts(mart: Mart) -> DataFrame:
    """One wide row per fact with readable attributes of all five dimensions."""
    f = mart["fact_hiring"]
    out = (f.join(mart["dim_candidate"].select("candidate_id", "email", "first_name", "last_name"),
                  "candidate_id")
           .join(mart["dim_technology"].select("technology_id", "technology"), "technology_id")
           .join(mart["dim_seniority"].select("seniority_id", "seniority"), "seniority_id")
           .join(mart["dim_country"].select("country_id", "country"), "country_id")
           .join(mart["dim_date"].select("date_id", "full_date", "year", "month", "quarter"), "date_id"))
    return out.select(
        "fact_id", "email", "first_name", "last_name", "technology", "seniority", "country",
        "full_date", "year", "month", "quarter", "yoe", "code_challenge_score",
        "technical_interview_score", "hired")


def filter_focus_countries(mart: Mart, countries: Sequence[str] = FOCUS_COUNTRIES) -> DataFrame:
    """Facts of the focus countries with their country label and outcome."""
    country = mart["dim_country"].where(F.col("country").isin(list(countries))).select("country_id", "country")
    return mart["fact_hiring"].join(country, "country_id").select("fact_id", "country", "hired")


def fact_row_count(mart: Mart) -> DataFrame:
    """The number of loaded facts."""
    return mart["fact_hiring"].agg(F.count(F.lit(1)).alias("n"))


def hired_distribution(mart: Mart) -> DataFrame:
    """Facts per stored outcome value."""
    return mart["fact_hiring"].groupBy("hired").agg(F.count(F.lit(1)).alias("n"))


# Chart datasets: projections of the KPI results, so each chart reads the
# same numbers as the report it illustrates.

def series_technology(mart: Mart) -> DataFrame:
    k = hires_by_technology(mart)
    return k.select(F.col("technology").alias("label"), "hires", "position")


def series_year(mart: Mart) -> DataFrame:
    k = hires_by_year(mart)
    return k.select(F.col("year").alias("label"), "hires", "position")


def series_seniority(mart: Mart) -> DataFrame:
    k = hires_by_seniority(mart)
    return k.select(F.col("seniority").alias("label"), "hires", "position")


def series_yoe_band(mart: Mart) -> DataFrame:
    k = hires_by_yoe_band(mart)
    return k.select(F.col("experience_range").alias("label"), "hires", "position")


def series_avg_scores(mart: Mart) -> DataFrame:
    k = avg_scores_by_hired(mart)
    return k.select(hired_label("hired").alias("label"), "avg_code_challenge",
                    "avg_tech_interview", "position")


def unpivot_avg_scores(mart: Mart) -> DataFrame:
    """The mean-score series in long form: metric by metric, each in series order."""
    s = series_avg_scores(mart)
    metrics = ["avg_code_challenge", "avg_tech_interview"]
    long = s.unpivot(["label", "position"], metrics, "metric", "avg_score")
    metric_rank = F.when(F.col("metric") == metrics[0], F.lit(0)).otherwise(F.lit(1))
    long = long.withColumnRenamed("position", "_series_pos")
    long = with_position(long, [metric_rank, F.asc("_series_pos")])
    return long.select("label", "metric", "avg_score", "position")


KPIS = {
    "hires_by_technology": hires_by_technology,
    "hires_by_year": hires_by_year,
    "hires_by_seniority": hires_by_seniority,
    "hires_by_country_over_years_focus": hires_by_country_over_years_focus,
    "hire_rate_by_technology": hire_rate_by_technology,
    "hires_by_yoe_band": hires_by_yoe_band,
    "avg_scores_by_hired": avg_scores_by_hired,
}

CHARTS = {
    "series_technology": series_technology,
    "series_year": series_year,
    "series_seniority": series_seniority,
    "series_yoe_band": series_yoe_band,
    "series_avg_scores": series_avg_scores,
    "unpivot_avg_scores": unpivot_avg_scores,
    "hires_by_country_over_years_focus": hires_by_country_over_years_focus,
}


# Reference SQL (DuckDB dialect) over the mart tables. Rates use the exact
# integer form of the half-up rounding, like the Spark expressions.

def _rate_sql(h: str, n: str) -> str:
    return f"CAST((20000 * {h} + {n}) // (2 * {n}) AS DOUBLE) / 100"


def _label_kpi_sql(dim: str, key: str, label: str, order: str, columns: str) -> str:
    return f"""
WITH t AS (
  SELECT d.{label}, CAST(sum(f.hired) AS BIGINT) AS hires, CAST(count(*) AS BIGINT) AS total_candidates
  FROM fact_hiring f JOIN {dim} d USING ({key}) GROUP BY d.{label})
SELECT {columns}, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position
FROM (SELECT *, {_rate_sql('hires', 'total_candidates')} AS hire_rate_pct FROM t)
"""


HIRE_RATE_BY_CANDIDATE_EXPERIENCE_TREND_SQL = f"""
WITH t AS (
  SELECT year, CASE WHEN yoe < 3 THEN '0-2' WHEN yoe <= 5 THEN '3-5' WHEN yoe <= 10 THEN '6-10' ELSE '11+' END AS experience_range,
         CAST(sum(hired) AS BIGINT) AS hires, count(*) AS total_candidates
  FROM fact_hiring JOIN dim_date USING (date_id) GROUP BY 1, 2)
SELECT *, {_rate_sql('hires', 'total_candidates')} AS hire_rate_pct, CAST(row_number() OVER (
  ORDER BY year, list_position(['0-2', '3-5', '6-10', '11+'], experience_range)) AS INTEGER) AS position
FROM t
"""

REPEAT_APPLICANT_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT * EXCLUDE (fact_id) FROM fact_hiring),
r AS (SELECT candidate_id, count(*) AS applications, count(*) FILTER (hired = 0) AS rejections,
             count(*) FILTER (hired = 1) AS hires, min(date_id) FILTER (hired = 0) AS first_rejection_date_id,
             max(date_id) FILTER (hired = 1) AS last_hire FROM a GROUP BY 1 HAVING count(*) > 1)
SELECT candidate_id, email, applications, rejections, hires, first_rejection_date_id,
       coalesce(last_hire > first_rejection_date_id, false) AS hired_after_rejection
FROM r JOIN dim_candidate USING (candidate_id)
"""

HIRES_BY_TECHNOLOGY_SQL = _label_kpi_sql(
    "dim_technology", "technology_id", "technology", "hires DESC, technology",
    "technology, hires, total_candidates, hire_rate_pct")
HIRE_RATE_BY_TECHNOLOGY_SQL = _label_kpi_sql(
    "dim_technology", "technology_id", "technology", "hire_rate_pct DESC, technology",
    "technology, total_candidates, hires, hire_rate_pct")
HIRES_BY_SENIORITY_SQL = _label_kpi_sql(
    "dim_seniority", "seniority_id", "seniority", "hires DESC, seniority",
    "seniority, hires, total_candidates, hire_rate_pct")
HIRES_BY_YEAR_SQL = _label_kpi_sql(
    "dim_date", "date_id", "year", "year", "year, hires, total_candidates, hire_rate_pct")

_COUNTRY_YEAR_CTE = """t AS (
  SELECT d.year, c.country, CAST(sum(f.hired) AS BIGINT) AS hires, CAST(count(*) AS BIGINT) AS total_candidates
  FROM fact_hiring f JOIN dim_date d USING (date_id) JOIN dim_country c USING (country_id)
  {where} GROUP BY d.year, c.country)"""

HIRES_BY_COUNTRY_OVER_YEARS_FOCUS_SQL = f"""
WITH {_COUNTRY_YEAR_CTE.format(where="WHERE c.country IN ('United States', 'Brazil', 'Colombia', 'Ecuador')")}
SELECT year, country, hires,
       CAST(row_number() OVER (ORDER BY year, hires DESC, country) AS INTEGER) AS position
FROM t
"""

HIRES_BY_COUNTRY_YEAR_SQL = f"""
WITH {_COUNTRY_YEAR_CTE.format(where="")}
SELECT year, country, hires, total_candidates, {_rate_sql('hires', 'total_candidates')} AS hire_rate_pct,
       CAST(row_number() OVER (ORDER BY year, hires DESC, country) AS INTEGER) AS position
FROM t
"""

_BAND_CTE = """t AS (
  SELECT CASE WHEN yoe < 3 THEN '0-2' WHEN yoe BETWEEN 3 AND 5 THEN '3-5'
              WHEN yoe BETWEEN 6 AND 10 THEN '6-10' ELSE '11+' END AS experience_range,
         CAST(sum(hired) AS BIGINT) AS hires, CAST(count(*) AS BIGINT) AS total_candidates
  FROM fact_hiring GROUP BY 1)"""
_BAND_ORDER = ("CASE experience_range WHEN '0-2' THEN 1 WHEN '3-5' THEN 2 "
               "WHEN '6-10' THEN 3 ELSE 4 END")

HIRES_BY_YOE_BAND_SQL = f"""
WITH {_BAND_CTE}
SELECT experience_range, hires, CAST(row_number() OVER (ORDER BY {_BAND_ORDER}) AS INTEGER) AS position
FROM t
"""

HIRE_RATE_BY_YOE_BAND_SQL = f"""
WITH {_BAND_CTE}
SELECT experience_range, hires, total_candidates, {_rate_sql('hires', 'total_candidates')} AS hire_rate_pct,
       CAST(row_number() OVER (ORDER BY {_BAND_ORDER}) AS INTEGER) AS position
FROM t
"""

_AVG_CTE = """t AS (
  SELECT hired,
         CAST(round(avg(CAST(code_challenge_score AS DECIMAL(28, 8))), 2) AS DOUBLE) AS avg_code_challenge,
         CAST(round(avg(CAST(technical_interview_score AS DECIMAL(28, 8))), 2) AS DOUBLE) AS avg_tech_interview
  FROM fact_hiring GROUP BY hired)"""

AVG_SCORES_BY_HIRED_SQL = f"""
WITH {_AVG_CTE}
SELECT hired, avg_code_challenge, avg_tech_interview,
       CAST(row_number() OVER (ORDER BY hired DESC NULLS LAST) AS INTEGER) AS position
FROM t
"""

SERIES_AVG_SCORES_SQL = f"""
WITH {_AVG_CTE}
SELECT CASE WHEN hired = 1 THEN 'Hired' ELSE 'Not hired' END AS label, avg_code_challenge,
       avg_tech_interview, CAST(row_number() OVER (ORDER BY hired DESC NULLS LAST) AS INTEGER) AS position
FROM t
"""

UNPIVOT_AVG_SCORES_SQL = f"""
WITH s AS ({SERIES_AVG_SCORES_SQL}),
long AS (
  SELECT label, 'avg_code_challenge' AS metric, avg_code_challenge AS avg_score, 0 AS m, position FROM s
  UNION ALL
  SELECT label, 'avg_tech_interview', avg_tech_interview, 1, position FROM s)
SELECT label, metric, avg_score, CAST(row_number() OVER (ORDER BY m, position) AS INTEGER) AS position
FROM long
"""

HIRES_BY_TECHNOLOGY_SENIORITY_SQL = f"""
WITH t AS (
  SELECT t.technology, s.seniority, CAST(sum(f.hired) AS BIGINT) AS hires,
         CAST(count(*) AS BIGINT) AS total_candidates
  FROM fact_hiring f JOIN dim_technology t USING (technology_id) JOIN dim_seniority s USING (seniority_id)
  GROUP BY 1, 2)
SELECT technology, seniority, hires, total_candidates, {_rate_sql('hires', 'total_candidates')} AS hire_rate_pct,
       CAST(row_number() OVER (ORDER BY hires DESC, technology, seniority) AS INTEGER) AS position
FROM t
"""

HIRES_BY_MONTH_SQL = f"""
WITH t AS (
  SELECT d.year, d.month, CAST(sum(f.hired) AS BIGINT) AS hires, CAST(count(*) AS BIGINT) AS total_candidates
  FROM fact_hiring f JOIN dim_date d USING (date_id) GROUP BY 1, 2),
names AS (SELECT year, month, min(month_name) AS month_name FROM dim_date GROUP BY 1, 2)
SELECT t.year, t.month, names.month_name, hires, total_candidates,
       {_rate_sql('hires', 'total_candidates')} AS hire_rate_pct,
       CAST(row_number() OVER (ORDER BY t.year, t.month) AS INTEGER) AS position
FROM t LEFT JOIN names USING (year, month)
"""

CANDIDATE_APPLICATION_HISTORY_SQL = """
SELECT f.candidate_id, c.email, CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE f.hired = 1) AS BIGINT) AS hires,
       min(f.date_id) AS first_date_id, max(f.date_id) AS last_date_id,
       CAST(count(DISTINCT f.technology_id) AS BIGINT) AS technologies
FROM fact_hiring f JOIN dim_candidate c USING (candidate_id)
GROUP BY f.candidate_id, c.email
"""

DENORMALIZE_FACTS_SQL = """
SELECT f.fact_id, c.email, c.first_name, c.last_name, t.technology, s.seniority, k.country,
       d.full_date, d.year, d.month, d.quarter, f.yoe, f.code_challenge_score,
       f.technical_interview_score, f.hired
FROM fact_hiring f
JOIN dim_candidate c USING (candidate_id) JOIN dim_technology t USING (technology_id)
JOIN dim_seniority s USING (seniority_id) JOIN dim_country k USING (country_id)
JOIN dim_date d USING (date_id)
"""

FILTER_FOCUS_COUNTRIES_SQL = """
SELECT f.fact_id, c.country, f.hired
FROM fact_hiring f JOIN dim_country c USING (country_id)
WHERE c.country IN ('United States', 'Brazil', 'Colombia', 'Ecuador')
"""

FACT_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM fact_hiring"

HIRED_DISTRIBUTION_SQL = "SELECT hired, CAST(count(*) AS BIGINT) AS n FROM fact_hiring GROUP BY hired"


def _series_sql(kpi_sql: str, label: str) -> str:
    return f"SELECT {label} AS label, hires, position FROM ({kpi_sql})"


SERIES_TECHNOLOGY_SQL = _series_sql(HIRES_BY_TECHNOLOGY_SQL, "technology")
SERIES_YEAR_SQL = _series_sql(HIRES_BY_YEAR_SQL, "year")
SERIES_SENIORITY_SQL = _series_sql(HIRES_BY_SENIORITY_SQL, "seniority")
SERIES_YOE_BAND_SQL = _series_sql(HIRES_BY_YOE_BAND_SQL, "experience_range")
