"""Jobs over a folder of tables: the raw lines and a stored mart.

Each job takes a SparkSession and the folder holding ``application_rows``
and the six mart tables (``<folder>/<name>.parquet``) and returns a
DataFrame. Jobs that write (loads, exports, verdict and quarantine tables,
streams) work in a fresh folder under the cluster's checkpoint folder and
treat the given folder as read-only: a load attaches the stored mart as its
starting content instead of copying it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import (
    analytics, cleaning, dimensions, history, identity, model, profiling, quality, repair, stages,
)
from starmart.operators.validation import accepted_files, accepted_lines, file_verdicts, quarantined_lines
from starmart.plans.load import load_lines, rebuild
from starmart.plans.mart import MartStore
from starmart.plans.repair import repair as repair_mart
from starmart.plans.reports import export_outputs
from starmart.session import ensure_checkpoint_dir, staged, work_dir
from starmart.sources.tables import LABEL_DIMENSIONS, MART_SCHEMAS, TableFolder

# CamelCase names that existing report SQL uses for the mart tables, registered as
# aliases so that existing report SQL runs unchanged.
SQL_ALIASES = {
    "dim_date": "DimDate", "dim_technology": "DimTechnology", "dim_seniority": "DimSeniority",
    "dim_country": "DimCountry", "dim_candidate": "DimCandidate", "fact_hiring": "FactHiring",
}


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).application_rows()


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_applications(_rows(spark, folder))


def _accepted(spark: SparkSession, folder: str, reused: bool = False) -> DataFrame:
    """Cleaned lines of accepted files; checkpointed once when a job reads them repeatedly."""
    lines = accepted_lines(_cleaned(spark, folder))
    if reused:
        ensure_checkpoint_dir(spark)
        lines = lines.checkpoint(eager=True)
    return lines


def _accepted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Position and natural keys of each accepted line, written once.

    The accepted files are listed first: a list of known size needs no shuffle of the lines.
    """
    cleaned = _cleaned(spark, folder)
    files = staged(accepted_files(cleaned), "accepted_files")
    labels = [label for _, _, label in LABEL_DIMENSIONS]
    lines = cleaned.select("source_file", "line_no", "email", *labels, "date_id")
    return staged(lines.join(files, "source_file", "left_semi"), "accepted_keys")


def _mart(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _tables(spark, folder).mart()


# -- cleaning rules, one row per distinct raw value ------------------------

def parse_application_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw application date text -> calendar date (time dropped, bad text null)."""
    return cleaning.parsed_dates(_rows(spark, folder))


def application_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw application date text -> integer yyyymmdd key."""
    return cleaning.date_keys(_rows(spark, folder))


def coerce_yoe(spark: SparkSession, folder: str) -> DataFrame:
    """Raw years of experience -> integer, truncated toward zero, invalid 0."""
    return cleaning.coerced_yoe(_rows(spark, folder))


def coerce_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw score text -> number, invalid null, no range check."""
    return cleaning.coerced_scores(_rows(spark, folder))


def strip_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw free-text values -> stripped text, missing as 'nan'."""
    return cleaning.stripped_text_fields(_rows(spark, folder))


def normalize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Raw country -> standardised country."""
    return cleaning.normalized_countries(_rows(spark, folder))


def hired_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Raw score pair -> hired flag."""
    return cleaning.hired_flags(_rows(spark, folder))


def yoe_band_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Raw years of experience -> staging experience band."""
    return cleaning.yoe_bands_staging(_rows(spark, folder))


def yoe_band_case(spark: SparkSession, folder: str) -> DataFrame:
    """Stored years of experience -> reporting experience range."""
    return cleaning.yoe_bands_reporting(_tables(spark, folder).read("fact_hiring"))


def hired_label(spark: SparkSession, folder: str) -> DataFrame:
    """Stored outcome -> chart label."""
    return cleaning.hired_labels(_tables(spark, folder).read("fact_hiring"))


def clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    """All raw lines cleaned into typed staging rows."""
    return _cleaned(spark, folder)


# -- file acceptance and quarantine ----------------------------------------

def validate_application_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file verdicts, written as a table and returned from it."""
    out = work_dir(spark, "file_verdicts")
    file_verdicts(_cleaned(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid raw lines with their reasons, written to a quarantine table."""
    out = work_dir(spark, "quarantine")
    quarantined_lines(_rows(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# -- dimension building and lookups ----------------------------------------

def build_dim_technology(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_label_dimension(_accepted(spark, folder), "technology", "technology_id")


def build_dim_seniority(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_label_dimension(_accepted(spark, folder), "seniority", "seniority_id")


def build_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_label_dimension(_accepted(spark, folder), "country", "country_id")


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_date_dimension(_accepted(spark, folder))


def build_dim_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.build_candidate_dimension(_accepted(spark, folder))


def first_application_per_email(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.first_application_per_email(_cleaned(spark, folder))


def lookup_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    keyed = dimensions.lookup_keys(_accepted_keys(spark, folder), _mart(spark, folder))
    return keyed.select("source_file", "line_no", "candidate_id", "technology_id",
                        "seniority_id", "country_id", "date_id")


def extend_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    adds = dimensions.dimension_additions(_accepted(spark, folder, reused=True), _mart(spark, folder))
    return dimensions.additions_report(adds)


# -- loads -----------------------------------------------------------------

def _working_store(spark: SparkSession, folder: str, name: str, attach: bool = True) -> MartStore:
    return MartStore(spark, work_dir(spark, name), _tables(spark, folder) if attach else None)


def load_hiring_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw line into the stored mart; return the appended facts."""
    store = _working_store(spark, folder, "mart_load")
    return load_lines(store, _rows(spark, folder)).facts


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rerunnable inbox load (each file name once); return the appended facts."""
    store = _working_store(spark, folder, "mart_ingest")
    return load_lines(store, _rows(spark, folder), skip_seen_files=True).facts


def rebuild_mart_from_scratch(spark: SparkSession, folder: str) -> DataFrame:
    """A new mart built only from the raw lines; return its facts."""
    store = _working_store(spark, folder, "mart_rebuild")
    return rebuild(store, _rows(spark, folder)).facts


def create_mart_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create absent mart tables empty; return each table's row count."""
    store = _working_store(spark, folder, "mart_create")
    store.create_tables()
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), "rows") for n in MART_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_sql_query(spark: SparkSession, mart: dict[str, DataFrame], sql: str) -> DataFrame:
    """Answer SQL over the mart tables, registered by name and by their report aliases."""
    for name, df in mart.items():
        df.createOrReplaceTempView(name)
        df.createOrReplaceTempView(SQL_ALIASES[name])
    return spark.sql(sql)


# What hires bring along: their number, experience and mean scores by country and quarter.
HIRED_PROFILE_SQL = """
WITH hired AS (SELECT * FROM fact_hiring WHERE hired = 1)
SELECT country, year, quarter, count(*) AS hires, median(yoe) AS median_yoe,
       round(avg(code_challenge_score + technical_interview_score) / 2, 2) AS mean_score
FROM hired JOIN dim_country USING (country_id) JOIN dim_date USING (date_id)
GROUP BY ALL ORDER BY country, year, quarter
"""


def mart_sql(spark: SparkSession, folder: str, sql: str = HIRED_PROFILE_SQL) -> DataFrame:
    """The answer to ``sql`` over the stored mart tables."""
    return mart_sql_query(spark, _mart(spark, folder), sql)


# -- KPIs and charts on the stored mart ------------------------------------

def _kpi(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_mart(spark, folder))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


hires_by_technology = _kpi(analytics.hires_by_technology)
hires_by_year = _kpi(analytics.hires_by_year)
hires_by_seniority = _kpi(analytics.hires_by_seniority)
hires_by_country_over_years_focus = _kpi(analytics.hires_by_country_over_years_focus)
hire_rate_by_technology = _kpi(analytics.hire_rate_by_technology)
hires_by_yoe_band = _kpi(analytics.hires_by_yoe_band)
avg_scores_by_hired = _kpi(analytics.avg_scores_by_hired)
hires_by_technology_seniority = _kpi(analytics.hires_by_technology_seniority)
hires_by_month = _kpi(analytics.hires_by_month)
hires_by_country_year = _kpi(analytics.hires_by_country_year)
hire_rate_by_yoe_band = _kpi(analytics.hire_rate_by_yoe_band)
candidate_application_history = _kpi(analytics.candidate_application_history)
denormalize_facts = _kpi(analytics.denormalize_facts)
filter_focus_countries = _kpi(analytics.filter_focus_countries)
fact_row_count = _kpi(analytics.fact_row_count)
hired_distribution = _kpi(analytics.hired_distribution)
hire_rate_by_candidate_experience_trend = _kpi(analytics.hire_rate_by_candidate_experience_trend)
repeat_applicant_outcomes = _kpi(analytics.repeat_applicant_outcomes)
series_technology = _kpi(analytics.series_technology)
series_year = _kpi(analytics.series_year)
series_seniority = _kpi(analytics.series_seniority)
series_yoe_band = _kpi(analytics.series_yoe_band)
series_avg_scores = _kpi(analytics.series_avg_scores)
unpivot_avg_scores = _kpi(analytics.unpivot_avg_scores)


def hiring_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per technology that pass from interview to offer to hire."""
    return stages.hiring_funnel(_tables(spark, folder).read("application_stages"), _mart(spark, folder))


def time_to_hire_by_recruiter(spark: SparkSession, folder: str) -> DataFrame:
    """Hires per recruiter and the median days they took."""
    return stages.time_to_hire_by_recruiter(_tables(spark, folder).read("application_stages"))


def recruiter_workload_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews held and offers made per recruiter and month."""
    return stages.recruiter_workload_by_month(_tables(spark, folder).read("application_stages"))


def stage_event_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Events that contradict the other stages of their application."""
    return stages.stage_event_anomalies(_tables(spark, folder).read("application_stages"))


# -- candidates over time --------------------------------------------------

distinct_candidates_by_period = _kpi(history.distinct_candidates_by_period)


def candidate_name_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate's names with the time they were valid, written as a table."""
    out = work_dir(spark, "name_versions")
    history.name_versions(_accepted(spark, folder), _tables(spark, folder).read("dim_candidate")).write.parquet(out)
    return spark.read.parquet(out)


# -- reconciliation and repair ---------------------------------------------

def reconcile_mart_with_files(spark: SparkSession, folder: str) -> DataFrame:
    """Applications that the mart lacks, holds more than once, or has from no file."""
    return repair.reconciled(_accepted(spark, folder), _mart(spark, folder))


def repair_hiring_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored mart in a working copy; return each fact's keys after merging and its outcome."""
    judged = repair_mart(_working_store(spark, folder, "mart_repair"))
    return judged.select("fact_id", "candidate_id", "technology_id", "seniority_id", "country_id", "outcome")


# -- integrity checks ------------------------------------------------------

check_not_null = _kpi(quality.null_counts)
check_unique_keys = _kpi(quality.repeated_keys)
check_hired_domain = _kpi(quality.hired_domain_violations)
check_foreign_keys = _kpi(quality.foreign_key_violations)


def mart_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every integrity rule with its violation count, written as a table."""
    out = work_dir(spark, "integrity_report")
    quality.integrity_report(_mart(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# -- exports ---------------------------------------------------------------

def _export(spark: SparkSession, mart: dict[str, DataFrame], outputs: dict, out_dir: str):
    makers = {name: (lambda fn=fn: fn(mart)) for name, fn in outputs.items()}
    return export_outputs(spark, makers, out_dir)


def export_kpis(spark: SparkSession, folder: str, out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Export the seven KPIs as CSV to ``<out_dir>/<name>``; return them by name, and their row counts."""
    return _export(spark, _mart(spark, folder), analytics.KPIS, out_dir)


def run_kpi_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the seven KPIs as CSV, to a fresh work folder by default; return each export's row count."""
    return export_kpis(spark, folder, out_dir or work_dir(spark, "kpi_exports"))[1]


def export_chart_datasets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the chart datasets as CSV, to a fresh work folder by default; return each one's row count."""
    _, summary = _export(spark, _mart(spark, folder), analytics.CHARTS, out_dir or work_dir(spark, "charts"))
    return summary


def refresh_hiring_mart(spark: SparkSession, folder: str, load: bool = True, out_dir: str | None = None) -> DataFrame:
    """Optionally load the raw lines, then export all KPIs and chart datasets."""
    store = _working_store(spark, folder, "mart_refresh")
    if load:
        load_lines(store, _rows(spark, folder))
    mart = store.mart()
    outputs = {**analytics.KPIS, **analytics.CHARTS}
    _, summary = _export(spark, mart, outputs, out_dir or work_dir(spark, "refresh_exports"))
    return summary


# -- audits and profiles ---------------------------------------------------

def country_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiling.country_spelling_audit(t.application_rows(), t.read("dim_country"))


def duplicate_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_file_deliveries(_rows(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.raw_column_profile(_rows(spark, folder))


def late_applications(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_applications(_cleaned(spark, folder))


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: arrival, span of application dates and lag to arrival."""
    return profiling.file_arrival_lag(_cleaned(spark, folder))


def mart_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw lines into a working mart twice as an inbox ingest would (the second
    run finds every file recorded), then list each committed load: number, kind,
    facts appended, files rejected and files recorded."""
    store = _working_store(spark, folder, "mart_history")
    rows = _rows(spark, folder)
    load_lines(store, rows, skip_seen_files=True)
    load_lines(store, rows, skip_seen_files=True)
    return store.load_history()


def new_vs_returning_applicants(spark: SparkSession, folder: str) -> DataFrame:
    accepted = _accepted(spark, folder).dropDuplicates(["source_file", "line_no"])
    return profiling.new_vs_returning_applicants(accepted, _tables(spark, folder).read("dim_candidate"))


def approx_candidates_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_candidates_by_country(_cleaned(spark, folder))


def approx_score_quantiles_by_technology(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return profiling.approx_score_quantiles_by_technology(t.read("fact_hiring"), t.read("dim_technology"))


def candidate_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.candidate_identity_clusters(_cleaned(spark, folder))


def hire_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the hire-outcome model on the stored mart; return train and held-out metrics."""
    ensure_checkpoint_dir(spark)
    rows = model.training_rows(_mart(spark, folder)).checkpoint(eager=True)
    fitted = model.fit_hire_model(rows)
    return model.evaluate(fitted, rows)

