"""Chat-log jobs: ranges, search, top terms, period KPIs, briefings and reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslog.functions.text import group_slug
from opslog.operators import chat as CH
from opslog.operators.clean import DEFAULT_SECRET
from opslog.session import work_dir
from opslog.sources import files as S
from opslog.sources import versions
from opslog.sources.tables import read_table

DEFAULT_GROUP = "[OPS] Harbor Control"


def _chat(spark, base_dir):
    return read_table(spark, base_dir, "chat_messages")


def load_chat_range(spark: SparkSession, base_dir: str, group: str = DEFAULT_GROUP,
                    start="2026-03-01", end="2026-03-31") -> DataFrame:
    return CH.load_chat_range(_chat(spark, base_dir), group, start, end)


def search_chat(spark: SparkSession, base_dir: str, group: str = DEFAULT_GROUP,
                start="2026-01-01", end="2026-06-30", keyword: str = "Crane") -> DataFrame:
    return CH.search_chat(_chat(spark, base_dir), group, start, end, keyword)


def search_chat_like(spark: SparkSession, base_dir: str, group: str = DEFAULT_GROUP,
                     start: str = "2026-02-01", end: str = "2026-05-31",
                     pattern: str = "ETA%berth") -> DataFrame:
    return CH.search_chat_like(_chat(spark, base_dir), group, start, end, pattern)


def top_terms(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return CH.top_terms(_chat(spark, base_dir), k)


def weekly_kpi(spark: SparkSession, base_dir: str, week_start=None,
               out_dir: str | None = None) -> DataFrame:
    """Seven-day KPI of every group, by default of the current week, appended to the KPI summary history."""
    out_dir = out_dir or work_dir(spark, "weekly")
    kpi = CH.weekly_kpi(_chat(spark, base_dir), week_start)
    kpi.write.mode("append").parquet(os.path.join(out_dir, "kpi_summary"))
    return kpi


def monthly_kpi(spark: SparkSession, base_dir: str, month_start=None,
                out_dir: str | None = None) -> DataFrame:
    """Calendar-month KPI of every group, by default of the current month, appended to the KPI summary history."""
    out_dir = out_dir or work_dir(spark, "monthly")
    kpi = CH.monthly_kpi(_chat(spark, base_dir), month_start)
    kpi.write.mode("append").parquet(os.path.join(out_dir, "kpi_summary"))
    return kpi


def weekly_kpi_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.kpi_history(_chat(spark, base_dir), "week")


def monthly_kpi_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.kpi_history(_chat(spark, base_dir), "month")


def morning_briefing(spark: SparkSession, base_dir: str, day="2026-03-10",
                     cutoff: str | None = "07:00") -> DataFrame:
    return CH.morning_briefing(_chat(spark, base_dir), day, cutoff)


def _report_lines(chat: DataFrame, day, weekly: DataFrame, monthly: DataFrame) -> DataFrame:
    briefing = CH.briefing_lines(CH.morning_briefing(chat, day), day, groups=chat)
    return briefing.unionByName(CH.kpi_lines(weekly)).unionByName(CH.kpi_lines(monthly))


def render_reports(spark: SparkSession, base_dir: str, day="2026-03-10",
                   week_start="2026-03-02", month_start="2026-03-01") -> DataFrame:
    """Markdown briefing, weekly and monthly report text of every group."""
    chat = _chat(spark, base_dir)
    return CH.render_reports(_report_lines(chat, day, CH.weekly_kpi(chat, week_start), CH.monthly_kpi(chat, month_start)))


def publish_period_reports(spark: SparkSession, base_dir: str, day="2026-03-10",
                           week_start="2026-03-02", month_start="2026-03-01",
                           out_dir: str | None = None) -> DataFrame:
    """Write every group's report texts, one file per group and period, and its KPI rows.

    Each report has its own folder; a hash of the group name keeps groups apart
    whose names give the same slug.
    """
    out_dir = out_dir or work_dir(spark, "reports")
    chat = _chat(spark, base_dir)
    weekly, monthly = CH.weekly_kpi(chat, week_start), CH.monthly_kpi(chat, month_start)
    weekly.unionByName(monthly).write.mode("append").parquet(os.path.join(out_dir, "kpi_summary"))
    name = F.coalesce("group_name", F.lit(""))
    reports = CH.render_reports(_report_lines(chat, day, weekly, monthly)).withColumn(
        "folder", F.concat_ws("-", group_slug(name, "chat"), F.substring(F.md5(name.cast("binary")), 1, 8)))
    path = os.path.join(out_dir, "report_texts")
    reports.write.mode("overwrite").parquet(path)
    done = spark.read.parquet(path)
    (done.select("folder", "period", "markdown").write.mode("overwrite").partitionBy("folder", "period")
     .text(os.path.join(out_dir, "reports")))
    return done


SAVED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("group_name", T.StringType()),
    T.StructField("msg_id", T.StringType()), T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()), T.StructField("sender", T.StringType()),
    T.StructField("sender_role", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("tags", T.StringType()), T.StructField("sla_breach", T.IntegerType()),
    T.StructField("attachments", T.StringType()),
    T.StructField("group_slug", T.StringType()), T.StructField("saved_on", T.DateType()),
    T.StructField("period", T.StringType()),
])


def save_chat_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise and append chat rows under group slug, save day and period.

    The group name is stored with the rows, so groups whose slugs collide stay
    apart.  The latest batch of each group is also written as CSV.
    """
    out_dir = out_dir or work_dir(spark, "chatlog")
    store = os.path.join(out_dir, "chat_log")
    S.save_chat_log(_chat(spark, base_dir), store, os.path.join(out_dir, "latest_csv"))
    back = spark.read.schema(SAVED_SCHEMA).parquet(store)
    return back.select("seq", "group_name", F.coalesce("group_slug", F.lit("")).alias("group_slug"),
                       "saved_on", "period", "msg_id", "sla_breach")


def append_kpi_summary(spark: SparkSession, base_dir: str, week_start="2026-03-02",
                       month_start="2026-03-01", out_dir: str | None = None) -> DataFrame:
    """Append weekly and monthly KPI rows to a history table and read it back."""
    out_dir = out_dir or work_dir(spark, "kpi-summary")
    path = os.path.join(out_dir, "kpi_summary")
    chat = _chat(spark, base_dir)
    rows = CH.weekly_kpi(chat, week_start).unionByName(CH.monthly_kpi(chat, month_start))
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*CH.KPI_SUMMARY_COLUMNS)


def _yesterday(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


def weekly_kpi_sql(start: dt.date) -> str:
    return CH.period_kpi_sql(str(start), str(start + dt.timedelta(days=6)), "weekly")


def monthly_kpi_sql(start: dt.date) -> str:
    return CH.period_kpi_sql(str(start), str(CH.month_end_of(start)), "monthly")


WEEKLY_KPI_SQL = weekly_kpi_sql(CH.week_start_of(dt.date.today()))
MONTHLY_KPI_SQL = monthly_kpi_sql(dt.date.today().replace(day=1))
WEEKLY_KPI_HISTORY_SQL = CH.kpi_history_sql("week")
MONTHLY_KPI_HISTORY_SQL = CH.kpi_history_sql("month")
MORNING_BRIEFING_SQL = CH.morning_briefing_sql("2026-03-10", _yesterday("2026-03-10"))
APPEND_KPI_SUMMARY_SQL = ("SELECT * FROM (" + weekly_kpi_sql(dt.date(2026, 3, 2)) + ") UNION ALL SELECT * FROM ("
                          + monthly_kpi_sql(dt.date(2026, 3, 1)) + ")")
LOAD_CHAT_RANGE_SQL = """
SELECT seq,
  CASE WHEN msg_id IS NOT NULL AND msg_id <> '' THEN msg_id ELSE
    md5(COALESCE(date, '') || ' ' || COALESCE(time, '') || '|' || COALESCE(sender, '') || '|' ||
        COALESCE(substring(message, 1, 64), '')) END AS msg_id,
  date, time, sender, sender_role, message, tags, COALESCE(sla_breach, 0)::INTEGER AS sla_breach,
  attachments, saved_on, period
FROM chat_messages
WHERE group_name = '[OPS] Harbor Control' AND saved_on BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
"""
SEARCH_CHAT_SQL = """
SELECT seq, date, time, sender, message, attachments FROM chat_messages
WHERE group_name = '[OPS] Harbor Control' AND saved_on BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  AND contains(lower(message), lower('Crane'))
"""
SEARCH_CHAT_LIKE_SQL = """
SELECT seq, date, time, sender, message, attachments FROM chat_messages
WHERE group_name = '[OPS] Harbor Control' AND date BETWEEN '2026-02-01' AND '2026-05-31'
  AND translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%eta%berth%'
"""


def duplicate_chat_saves(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.duplicate_chat_saves(_chat(spark, base_dir))


def hourly_chat_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.hourly_chat_load(_chat(spark, base_dir))


def sender_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return CH.sender_response_times(_chat(spark, base_dir), read_table(spark, base_dir, "chat_replies"))


def submit_chat_summaries(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          secret: str = DEFAULT_SECRET) -> DataFrame:
    """Write one signed log request for each group and day of saved chat, and say what they hold.

    A request keeps its id from run to run, so ingest takes it once.
    """
    out_dir = out_dir or work_dir(spark, "chat-requests")
    summaries = versions.publish(CH.daily_summaries(_chat(spark, base_dir)), os.path.join(out_dir, "summaries"))
    versions.publish(CH.signed_requests(summaries, secret), os.path.join(out_dir, "log_requests"))
    return summaries
