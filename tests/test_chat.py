import datetime as dt

import pytest

from opslog.operators import chat as CH
from opslog.operators import clean as C
from opslog.plans import chat_jobs as J
from opslog.plans import clean_jobs as CJ
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", [
    (J.top_terms, CH.TOP_TERMS_SQL),
    (J.duplicate_chat_saves, CH.DUPLICATE_CHAT_SAVES_SQL),
    (J.hourly_chat_load, CH.HOURLY_CHAT_LOAD_SQL),
    (J.sender_response_times, CH.SENDER_RESPONSE_TIMES_SQL),
    (J.weekly_kpi, J.WEEKLY_KPI_SQL),
    (J.monthly_kpi, J.MONTHLY_KPI_SQL),
    (J.weekly_kpi_history, J.WEEKLY_KPI_HISTORY_SQL),
    (J.monthly_kpi_history, J.MONTHLY_KPI_HISTORY_SQL),
    (J.morning_briefing, J.MORNING_BRIEFING_SQL),
    (J.append_kpi_summary, J.APPEND_KPI_SUMMARY_SQL),
    (J.load_chat_range, J.LOAD_CHAT_RANGE_SQL),
    (J.search_chat, J.SEARCH_CHAT_SQL),
    (J.search_chat_like, J.SEARCH_CHAT_LIKE_SQL),
    (CJ.normalize_chat, C.NORMALIZE_CHAT_SQL),
    (CJ.silver_sla_log, C.SILVER_SLA_LOG_SQL),
    (CJ.refresh_messages_silver, C.REFRESH_MESSAGES_SILVER_SQL),
    (CJ.partition_keys, C.PARTITION_KEYS_SQL),
])
def test_matches_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_period_kpi_of_a_past_period(spark, sf001, con):
    assert_same(J.weekly_kpi(spark, sf001, "2026-03-02"), con, J.weekly_kpi_sql(dt.date(2026, 3, 2)))
    assert_same(J.monthly_kpi(spark, sf001, "2026-03-01"), con, J.monthly_kpi_sql(dt.date(2026, 3, 1)))


def test_published_report_files_match_rendered_text(spark, sf001, tmp_path):
    import os
    reports = J.publish_period_reports(spark, sf001, out_dir=str(tmp_path)).collect()
    groups = spark.read.parquet(os.path.join(sf001, "chat_messages.parquet")).select("group_name").distinct().count()
    assert len(reports) == 3 * groups == len({(r.folder, r.period) for r in reports})
    out = str(tmp_path)
    for r in reports:
        folder = os.path.join(out, "reports", f"folder={r.folder}", f"period={r.period}")
        part, = [f for f in os.listdir(folder) if f.startswith("part-")]
        with open(os.path.join(folder, part), encoding="utf-8") as f:
            assert f.read() == r.markdown + "\n"
    summary = spark.read.parquet(os.path.join(out, "kpi_summary"))
    assert summary.select("period").distinct().count() == 2
