"""KPI and analysis jobs over the accepted-log store and the silver messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslog.operators import kpi as K
from opslog.operators.clean import silver_messages
from opslog.sources.tables import read_table


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_store")


def kpi_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: logs and SLA breaches per group per event day."""
    return K.kpi_daily(_store(spark, base_dir))


def query_kpi(spark: SparkSession, base_dir: str, date_from: str | None = "2026-03-01 08:00",
              date_to: str | None = "2026-04-30", group: str | None = "Site Crew") -> DataFrame:
    return K.query_kpi(K.kpi_daily(_store(spark, base_dir)), date_from, date_to, group)


def kpi_by_ingest_window(spark: SparkSession, base_dir: str, since="2026-02-01 00:00:00",
                         until="2026-05-31", group: str | None = "harbor") -> DataFrame:
    return K.kpi_by_ingest_window(_store(spark, base_dir), since, until, group)


def kpi_exact_group(spark: SparkSession, base_dir: str, since="2026-03-01 00:00:00",
                    group: str | None = "[OPS] Harbor Control", limit: int = 1000) -> DataFrame:
    return K.kpi_exact_group(_store(spark, base_dir), since, group, limit)


def kpi_distinct_keywords(spark: SparkSession, base_dir: str, date_from=None, date_to=None,
                          group=None) -> DataFrame:
    return K.kpi_distinct_keywords(_store(spark, base_dir), date_from, date_to, group)


def daily_breach_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.daily_breach_trend(_store(spark, base_dir))


def group_breach_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.group_breach_ranking(_store(spark, base_dir))


def breach_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.breach_details(_store(spark, base_dir))


def recent_logs(spark: SparkSession, base_dir: str, limit: int = 10, since=None,
                group=None) -> DataFrame:
    return K.recent_logs(_store(spark, base_dir), limit, since, group)


def recent_kpi(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return K.recent_kpi(K.kpi_daily(_store(spark, base_dir)), n)


def keyword_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.keyword_frequency(_store(spark, base_dir))


def sender_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.sender_frequency(_store(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.late_arrivals(_store(spark, base_dir))


def logs_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.logs_per_day(silver_messages(read_table(spark, base_dir, "bronze_records")))


def breach_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.breach_totals(silver_messages(read_table(spark, base_dir, "bronze_records")))


def group_weekly_breach_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.group_weekly_breach_trend(_store(spark, base_dir))


_KPI = K.KPI_DAILY_SQL

# Reference SQL (DuckDB) for the filtered KPI jobs at their default parameters.
QUERY_KPI_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date DESC, group_name) AS INTEGER) AS rank, * FROM ({_KPI})
WHERE date BETWEEN DATE '2026-03-01' AND DATE '2026-04-30' AND group_name LIKE '%Site Crew%'
"""

KPI_BY_INGEST_WINDOW_SQL = """
SELECT CAST(date_gst AS DATE) AS date, group_name, COUNT(*)::BIGINT AS logs_count,
       SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_sla_breaches, NULL::BIGINT AS unique_keywords_count
FROM log_store
WHERE created_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND translate(group_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%harbor%'
GROUP BY 1, 2
"""

KPI_EXACT_GROUP_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date DESC, group_name) AS INTEGER) AS rank, * FROM (
  SELECT CAST(date_gst AS DATE) AS date, group_name, COUNT(*)::BIGINT AS logs_count,
         SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_sla_breaches
  FROM log_store WHERE date_gst >= TIMESTAMP '2026-03-01 00:00:00' AND group_name = '[OPS] Harbor Control'
  GROUP BY 1, 2) ORDER BY date DESC, group_name LIMIT 1000
"""

KPI_DISTINCT_KEYWORDS_SQL = """
SELECT CAST(date_gst AS DATE) AS date, group_name, COUNT(*)::BIGINT AS logs_count,
       SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_sla_breaches,
       COUNT(DISTINCT top_keywords)::BIGINT AS unique_keywords_count
FROM log_store GROUP BY 1, 2
"""


def sla_breach_aging(spark: SparkSession, base_dir: str, hours: int = 24, as_of=None) -> DataFrame:
    return K.sla_breach_aging(read_table(spark, base_dir, "log_store"),
                              read_table(spark, base_dir, "log_followups"), hours, as_of)
