"""Physical-plan checks: native evaluation, partial aggregation, limits and pushdown."""

import pytest

from opslog.plans import chat_jobs, ingest_jobs, kpi_jobs, monitor_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "MapInPandas", "MapInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    kpi_jobs.kpi_daily, kpi_jobs.kpi_distinct_keywords, kpi_jobs.daily_breach_trend,
    kpi_jobs.late_arrivals, ingest_jobs.verify_signatures, ingest_jobs.mask_pii,
    ingest_jobs.conform_requests, ingest_jobs.quarantine_report, chat_jobs.top_terms,
    chat_jobs.weekly_kpi_history, chat_jobs.morning_briefing, monitor_jobs.job_run_summary,
])
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_kpi_aggregates_partially_before_shuffle(spark, sf0001):
    plan = _plan(kpi_jobs.kpi_daily(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_top_terms_limits_each_group_before_shuffle(spark, sf0001):
    plan = chat_jobs.top_terms(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = chat_jobs.load_chat_range(spark, sf0001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(group_name), IsNotNull(saved_on), EqualTo(group_name" in plan
    assert "GreaterThanOrEqual(saved_on" in plan
    scan = kpi_jobs.kpi_daily(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<date_gst:timestamp_ntz,group_name:string,sla_breaches:bigint>" in scan
