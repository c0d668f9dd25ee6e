"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.keys import with_sequence_ids
from starmart.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf001):
    plan = _plan(jobs.clean_applications(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    assert "Exchange hashpartitioning" not in plan


def test_kpi_reads_only_needed_fact_columns(spark, sf001):
    plan = jobs.hires_by_technology(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    fact_scans = [line for line in plan.splitlines() if "fact_hiring" in line and "FileScan" in line]
    assert fact_scans
    for line in fact_scans:
        assert "technology_id" in line and "hired" in line
        assert "candidate_id" not in line and "code_challenge_score" not in line


def test_focus_filter_reaches_the_dimension_scan(spark, sf001):
    plan = jobs.hires_by_country_over_years_focus(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    dim_scans = [line for line in plan.splitlines() if "dim_country" in line and "FileScan" in line]
    assert dim_scans and all("PushedFilters: [In(country" in line or "In(country" in line for line in dim_scans)


def test_fact_aggregation_happens_before_the_dimension_join(spark, sf001):
    plan = jobs.hires_by_technology(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join" in line)
    agg_below = [line for line in lines[join_at:] if "Aggregate" in line]
    assert agg_below, "facts should be aggregated on their key before joining the dimension"


def test_sequence_ids_broadcast_only_partition_offsets(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("k"), F.col("id"))
    out = with_sequence_ids(df, ["k", "id"], "seq", 1, num_partitions=4)
    assert sorted(r["seq"] for r in out.collect()) == list(range(1, 1001))
    # The per-partition offsets (one row per partition) are broadcast to the numbered rows.
    assert "BroadcastHashJoin" in _plan(out)
