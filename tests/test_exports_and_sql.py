"""Exports, SQL over the mart and chart series, with values worked out by hand."""

from __future__ import annotations

import os

import pytest

from starmart.operators import analytics
from starmart.plans import jobs
from starmart.plans.reports import read_csv_output
from starmart.sources.tables import MART_SCHEMAS


@pytest.fixture()
def tables(spark, scratch) -> str:
    """Five facts of two technologies and seniorities, made up for the test."""
    rows = {
        "dim_technology": [(1, "Go"), (2, "Rust")], "dim_seniority": [(1, "Junior"), (2, "Senior")],
        "dim_country": [(1, "Peru")], "dim_candidate": [(1, "Ana", "Ruiz", "ana@x.org")],
        "dim_date": [(20240105, None, 5, 1, "January", 1, 2024)],
        "fact_hiring": [(i, 1, tech, sen, 1, 20240105, 4, 8.0, 7.5, hired) for i, (tech, sen, hired) in
                        enumerate([(1, 1, 1), (1, 2, 0), (2, 2, 1), (2, 2, 1), (2, 1, 0)], 1)],
    }
    for name, schema in MART_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables"


def test_an_export_replaces_the_earlier_one(spark, tables, scratch):
    for _ in range(2):
        results, counts = jobs.export_kpis(spark, tables, f"{scratch}/out")
    assert set(results) == set(analytics.KPIS) and {r.output: r.rows for r in counts.collect()}["hires_by_technology"] == 2
    found = read_csv_output(spark, f"{scratch}/out", "hires_by_technology")
    assert found.columns == ["technology", "hires", "total_candidates", "hire_rate_pct", "position"]
    assert [tuple(r) for r in found.collect()] == [("Rust", "2", "3", "66.67", "1"), ("Go", "1", "2", "50.0", "2")]
    parts = [name for name in os.listdir(f"{scratch}/out/hires_by_technology") if name.startswith("part-")]
    assert len(parts) == 1


def test_charts_and_refresh(spark, tables, scratch):
    jobs.export_chart_datasets(spark, tables, f"{scratch}/charts").collect()
    series = read_csv_output(spark, f"{scratch}/charts", "series_seniority").collect()
    assert [r[0] for r in series] == ["Senior", "Junior"]
    counts = jobs.refresh_hiring_mart(spark, tables, load=False, out_dir=f"{scratch}/all").collect()
    assert {r.output for r in counts} == set(analytics.KPIS) | set(analytics.CHARTS)


def test_series_seniority(spark, tables):
    assert [tuple(r)[:2] for r in jobs.series_seniority(spark, tables).collect()] == [("Senior", 2), ("Junior", 1)]


def test_any_sql_over_the_mart(spark, tables):
    assert [tuple(r) for r in jobs.mart_sql(spark, tables).collect()] == [("Peru", 2024, 1, 3, 4.0, 7.75)]
    assert jobs.mart_sql(spark, tables, "SELECT sum(hired) FROM FactHiring").first()[0] == 3
