import pytest

from opslog.operators import kpi as K
from opslog.operators import clean as C
from opslog.plans import kpi_jobs as J
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", [
    (J.kpi_daily, K.KPI_DAILY_SQL),
    (J.group_weekly_breach_trend, K.GROUP_WEEKLY_BREACH_TREND_SQL),
    (J.daily_breach_trend, K.DAILY_BREACH_TREND_SQL),
    (J.group_breach_ranking, K.GROUP_BREACH_RANKING_SQL),
    (J.breach_details, K.BREACH_DETAILS_SQL),
    (J.keyword_frequency, K.KEYWORD_FREQUENCY_SQL),
    (J.sender_frequency, K.SENDER_FREQUENCY_SQL),
    (J.late_arrivals, K.LATE_ARRIVALS_SQL),
    (J.recent_kpi, K.RECENT_KPI_SQL),
    (J.recent_logs, K.RECENT_LOGS_SQL),
    (J.logs_per_day, C.LOGS_PER_DAY_SQL),
    (J.breach_totals, C.BREACH_TOTALS_SQL),
])
def test_matches_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)
