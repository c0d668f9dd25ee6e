"""Each job against its reference SQL in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from starmart.operators import (
    analytics, cleaning, dimensions, history, profiling, quality, repair, stages, validation,
)
from starmart.plans import jobs, load

CASES = {
    "parse_application_date": (jobs.parse_application_date, cleaning.PARSE_APPLICATION_DATE_SQL),
    "application_date_key": (jobs.application_date_key, cleaning.APPLICATION_DATE_KEY_SQL),
    "coerce_yoe": (jobs.coerce_yoe, cleaning.COERCE_YOE_SQL),
    "coerce_scores": (jobs.coerce_scores, cleaning.COERCE_SCORES_SQL),
    "strip_text_fields": (jobs.strip_text_fields, cleaning.STRIP_TEXT_FIELDS_SQL),
    "normalize_country": (jobs.normalize_country, cleaning.NORMALIZE_COUNTRY_SQL),
    "hired_flag": (jobs.hired_flag, cleaning.HIRED_FLAG_SQL),
    "yoe_band_bins": (jobs.yoe_band_bins, cleaning.YOE_BAND_BINS_SQL),
    "yoe_band_case": (jobs.yoe_band_case, cleaning.YOE_BAND_CASE_SQL),
    "hired_label": (jobs.hired_label, cleaning.HIRED_LABEL_SQL),
    "clean_applications": (jobs.clean_applications, cleaning.CLEAN_APPLICATIONS_SQL),
    "validate_application_files": (jobs.validate_application_files, validation.VALIDATE_APPLICATION_FILES_SQL),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows, validation.QUARANTINE_INVALID_ROWS_SQL),
    "build_dim_technology": (jobs.build_dim_technology, dimensions.BUILD_DIM_TECHNOLOGY_SQL),
    "build_dim_country": (jobs.build_dim_country, dimensions.BUILD_DIM_COUNTRY_SQL),
    "build_dim_date": (jobs.build_dim_date, dimensions.BUILD_DIM_DATE_SQL),
    "build_dim_candidate": (jobs.build_dim_candidate, dimensions.BUILD_DIM_CANDIDATE_SQL),
    "first_application_per_email": (jobs.first_application_per_email, profiling.FIRST_APPLICATION_PER_EMAIL_SQL),
    "lookup_dimension_keys": (jobs.lookup_dimension_keys, dimensions.LOOKUP_DIMENSION_KEYS_SQL),
    "extend_dimensions": (jobs.extend_dimensions, dimensions.EXTEND_DIMENSIONS_SQL),
    "load_hiring_mart": (jobs.load_hiring_mart, load.LOAD_HIRING_MART_SQL),
    "ingest_new_files": (jobs.ingest_new_files, load.INGEST_NEW_FILES_SQL),
    "rebuild_mart_from_scratch": (jobs.rebuild_mart_from_scratch, load.REBUILD_MART_FROM_SCRATCH_SQL),
    "hires_by_technology": (jobs.hires_by_technology, analytics.HIRES_BY_TECHNOLOGY_SQL),
    "hires_by_year": (jobs.hires_by_year, analytics.HIRES_BY_YEAR_SQL),
    "hires_by_seniority": (jobs.hires_by_seniority, analytics.HIRES_BY_SENIORITY_SQL),
    "hires_by_country_over_years_focus": (jobs.hires_by_country_over_years_focus,
                                          analytics.HIRES_BY_COUNTRY_OVER_YEARS_FOCUS_SQL),
    "hire_rate_by_technology": (jobs.hire_rate_by_technology, analytics.HIRE_RATE_BY_TECHNOLOGY_SQL),
    "hires_by_yoe_band": (jobs.hires_by_yoe_band, analytics.HIRES_BY_YOE_BAND_SQL),
    "avg_scores_by_hired": (jobs.avg_scores_by_hired, analytics.AVG_SCORES_BY_HIRED_SQL),
    "hires_by_technology_seniority": (jobs.hires_by_technology_seniority,
                                      analytics.HIRES_BY_TECHNOLOGY_SENIORITY_SQL),
    "hires_by_month": (jobs.hires_by_month, analytics.HIRES_BY_MONTH_SQL),
    "hires_by_country_year": (jobs.hires_by_country_year, analytics.HIRES_BY_COUNTRY_YEAR_SQL),
    "hire_rate_by_yoe_band": (jobs.hire_rate_by_yoe_band, analytics.HIRE_RATE_BY_YOE_BAND_SQL),
    "candidate_application_history": (jobs.candidate_application_history,
                                      analytics.CANDIDATE_APPLICATION_HISTORY_SQL),
    "denormalize_facts": (jobs.denormalize_facts, analytics.DENORMALIZE_FACTS_SQL),
    "filter_focus_countries": (jobs.filter_focus_countries, analytics.FILTER_FOCUS_COUNTRIES_SQL),
    "fact_row_count": (jobs.fact_row_count, analytics.FACT_ROW_COUNT_SQL),
    "hired_distribution": (jobs.hired_distribution, analytics.HIRED_DISTRIBUTION_SQL),
    "hire_rate_by_candidate_experience_trend": (jobs.hire_rate_by_candidate_experience_trend,
                                                analytics.HIRE_RATE_BY_CANDIDATE_EXPERIENCE_TREND_SQL),
    "repeat_applicant_outcomes": (jobs.repeat_applicant_outcomes, analytics.REPEAT_APPLICANT_OUTCOMES_SQL),
    "hiring_funnel": (jobs.hiring_funnel, stages.HIRING_FUNNEL_SQL),
    "time_to_hire_by_recruiter": (jobs.time_to_hire_by_recruiter, stages.TIME_TO_HIRE_BY_RECRUITER_SQL),
    "reconcile_mart_with_files": (jobs.reconcile_mart_with_files, repair.RECONCILE_MART_WITH_FILES_SQL),
    "repair_hiring_mart": (jobs.repair_hiring_mart, repair.REPAIR_HIRING_MART_SQL),
    "candidate_name_versions": (jobs.candidate_name_versions, history.CANDIDATE_NAME_VERSIONS_SQL),
    "distinct_candidates_by_period": (jobs.distinct_candidates_by_period, history.DISTINCT_CANDIDATES_BY_PERIOD_SQL),
    "recruiter_workload_by_month": (jobs.recruiter_workload_by_month, stages.RECRUITER_WORKLOAD_BY_MONTH_SQL),
    "stage_event_anomalies": (jobs.stage_event_anomalies, stages.STAGE_EVENT_ANOMALIES_SQL),
    "series_technology": (jobs.series_technology, analytics.SERIES_TECHNOLOGY_SQL),
    "series_year": (jobs.series_year, analytics.SERIES_YEAR_SQL),
    "series_yoe_band": (jobs.series_yoe_band, analytics.SERIES_YOE_BAND_SQL),
    "series_avg_scores": (jobs.series_avg_scores, analytics.SERIES_AVG_SCORES_SQL),
    "unpivot_avg_scores": (jobs.unpivot_avg_scores, analytics.UNPIVOT_AVG_SCORES_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique_keys": (jobs.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    "check_hired_domain": (jobs.check_hired_domain, quality.CHECK_HIRED_DOMAIN_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "mart_integrity_report": (jobs.mart_integrity_report, quality.MART_INTEGRITY_REPORT_SQL),
    "country_spelling_audit": (jobs.country_spelling_audit, profiling.COUNTRY_SPELLING_AUDIT_SQL),
    "duplicate_file_deliveries": (jobs.duplicate_file_deliveries, profiling.DUPLICATE_FILE_DELIVERIES_SQL),
    "raw_column_profile": (jobs.raw_column_profile, profiling.RAW_COLUMN_PROFILE_SQL),
    "late_applications": (jobs.late_applications, profiling.LATE_APPLICATIONS_SQL),
    "new_vs_returning_applicants": (jobs.new_vs_returning_applicants,
                                    profiling.NEW_VS_RETURNING_APPLICANTS_SQL),
    "file_arrival_lag": (jobs.file_arrival_lag, profiling.FILE_ARRIVAL_LAG_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    fn, sql = CASES[name]
    df = fn(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cols, expected = run_sql(folder, sql)
    assert df.columns == cols
    assert got == expected
