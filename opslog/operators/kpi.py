"""Daily SLA KPIs and the analysis queries over the accepted-log store.

All of these are hash aggregations: Spark combines partial counts on the map
side, so a group holding a large share of the rows adds work to many tasks
rather than to a single one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslog.functions.dates import gst_day
from opslog.functions.ranking import with_global_rank
from opslog.functions.text import like_contains

KPI_COLUMNS = ["date", "group_name", "logs_count", "total_sla_breaches"]


def _breaches(col: str = "sla_breaches") -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint")


def breach_pct(total_breaches: Column, total_logs: Column) -> Column:
    """100 * breaches / logs rounded half up to 2 places, in exact integer arithmetic."""
    num = total_breaches.cast("decimal(38,0)") * F.lit(20000) + total_logs.cast("decimal(38,0)")
    den = total_logs.cast("decimal(38,0)") * F.lit(2)
    return (F.floor(num / den).cast("double") / F.lit(100.0))


def kpi_daily(logs: DataFrame, date_col: str = "date_gst", names=("logs_count", "total_sla_breaches"),
              null_sum_as_zero: bool = True) -> DataFrame:
    """Per (event day, group): number of logs and summed breaches (null as 0).

    ``names=("logs", "sla_breaches"), null_sum_as_zero=False`` gives the
    scaffold layout, where a day whose counts are all null keeps a null sum.
    """
    total = F.sum(_breaches()) if null_sum_as_zero else F.sum(F.col("sla_breaches"))
    return (logs.groupBy(F.to_date(F.col(date_col)).alias("date"), F.col("group_name"))
            .agg(F.count(F.lit(1)).alias(names[0]), total.cast("bigint").alias(names[1])))


def _first_word(bound: str | None) -> str | None:
    if bound is None:
        return None
    head = bound.split(" ")[0]
    return head or None


def _as_date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def query_kpi(kpi: DataFrame, date_from: str | None = None, date_to: str | None = None,
              group: str | None = None) -> DataFrame:
    """Inclusive date range (text after a space ignored) and a case-sensitive
    group substring with LIKE wildcards; ranked newest day first, then group."""
    lo, hi = _as_date(_first_word(date_from)), _as_date(_first_word(date_to))
    cond = like_contains(F.col("group_name"), group)
    if lo is not None:
        cond = cond & (F.col("date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("date") <= F.lit(hi))
    kept = kpi.where(cond)
    ranked = with_global_rank(kept, [F.col("date").desc(), F.col("group_name").asc()])
    return ranked.select("rank", *KPI_COLUMNS)


def _to_ts(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value))


def _to_utc(value) -> dt.datetime:
    """A time as an instant; without an offset it is UTC."""
    time = _to_ts(value)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def kpi_by_ingest_window(logs: DataFrame, since=None, until=None,
                         group: str | None = None) -> DataFrame:
    """Filter on UTC ingest time (a date-only ``until`` covers its whole day),
    group on the event day; unique_keywords_count is a typed null."""
    cond = like_contains(F.col("group_name"), group, ascii_fold=True)
    created = F.col("created_at")
    if since is not None:
        cond = cond & (created >= F.lit(_to_utc(since)))
    if until is not None:
        date_only = ((isinstance(until, dt.date) and not isinstance(until, dt.datetime))
                     or (isinstance(until, str) and len(until.strip()) == 10))
        bound = _to_utc(until)
        cond = cond & (created < F.lit(bound + dt.timedelta(days=1)) if date_only else created <= F.lit(bound))
    return (kpi_daily(logs.where(cond))
            .withColumn("unique_keywords_count", F.lit(None).cast("bigint")))


def kpi_exact_group(logs: DataFrame, since=None, group: str | None = None,
                    limit: int = 1000) -> DataFrame:
    """Event time >= since, exact group; the newest ``limit`` rows (a top-k)."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col("date_gst") >= F.lit(_to_ts(since)).cast("timestamp_ntz"))
    if group:
        cond = cond & (F.col("group_name") == F.lit(group))
    top = (kpi_daily(logs.where(cond))
           .orderBy(F.col("date").desc(), F.col("group_name").asc()).limit(limit))
    w = Window.orderBy(F.col("date").desc(), F.col("group_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *KPI_COLUMNS)


def kpi_distinct_keywords(logs: DataFrame, date_from=None, date_to=None,
                          group: str | None = None) -> DataFrame:
    """Daily KPI plus the number of distinct whole keyword lists (order and case count)."""
    cond = like_contains(F.col("group_name"), group)
    day = F.to_date(F.col("date_gst"))
    lo, hi = _as_date(_first_word(date_from)), _as_date(_first_word(date_to))
    if lo is not None:
        cond = cond & (day >= F.lit(lo))
    if hi is not None:
        cond = cond & (day <= F.lit(hi))
    return (logs.where(cond)
            .groupBy(day.alias("date"), F.col("group_name"))
            .agg(F.count(F.lit(1)).alias("logs_count"),
                 F.sum(_breaches()).cast("bigint").alias("total_sla_breaches"),
                 F.count_distinct(F.col("top_keywords")).alias("unique_keywords_count")))


def daily_breach_trend(logs: DataFrame) -> DataFrame:
    """Logs, breaches and exact breach percentage per event day."""
    agg = (logs.groupBy(F.to_date("date_gst").alias("day"))
           .agg(F.count(F.lit(1)).alias("total_logs"),
                F.sum(_breaches()).cast("bigint").alias("total_breaches")))
    return agg.withColumn("breach_pct", breach_pct(F.col("total_breaches"), F.col("total_logs")))


def group_breach_ranking(logs: DataFrame) -> DataFrame:
    """Groups ranked by breach percentage, then breaches, then name."""
    agg = (logs.groupBy("group_name")
           .agg(F.count(F.lit(1)).alias("total_logs"),
                F.sum(_breaches()).cast("bigint").alias("total_breaches"))
           .withColumn("breach_pct", breach_pct(F.col("total_breaches"), F.col("total_logs"))))
    ranked = with_global_rank(agg, [F.col("breach_pct").desc(), F.col("total_breaches").desc(),
                                    F.col("group_name").asc_nulls_first()])
    return ranked.select("rank", "group_name", "total_logs", "total_breaches", "breach_pct")


def breach_details(logs: DataFrame) -> DataFrame:
    """Every log with breaches, newest event first (seq breaks ties)."""
    kept = logs.where(F.col("sla_breaches") > 0).select(
        "seq", "date_gst", "group_name", "summary", "top_keywords", "sla_breaches", "top_senders")
    ranked = with_global_rank(kept, [F.col("date_gst").desc(), F.col("seq").asc()])
    return ranked.select("rank", "seq", "date_gst", "group_name", "summary", "top_keywords",
                         "sla_breaches", "top_senders")


def recent_logs(logs: DataFrame, limit: int = 10, since=None, group: str | None = None) -> DataFrame:
    """Newest ingested logs (limit 1..200), optionally since a time and for matching groups."""
    if not 1 <= int(limit) <= 200:
        raise ValueError("limit must be from 1 to 200")
    cond = like_contains(F.col("group_name"), group, ascii_fold=True)
    if since is not None:
        cond = cond & (F.col("created_at") >= F.lit(_to_utc(since)))
    cols = ["seq", "id", "date_gst", "group_name", "summary", "top_keywords", "sla_breaches",
            "attachments", "created_at"]
    order = [F.col("created_at").desc(), F.col("seq").desc()]
    top = logs.where(cond).select(*cols).orderBy(*order).limit(int(limit))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def recent_kpi(kpi: DataFrame, n: int = 10) -> DataFrame:
    """First n daily KPI rows, newest day first, then group."""
    order = [F.col("date").desc(), F.col("group_name").asc()]
    top = kpi.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *KPI_COLUMNS)


def _items(df: DataFrame, col: str) -> Column:
    """Items of a list column: an array as stored, or text split on ',' (no trim)."""
    if df.schema[col].dataType.simpleString().startswith("array"):
        return F.col(col)
    return F.split(F.col(col), ",")


def keyword_frequency(logs: DataFrame, col: str = "top_keywords") -> DataFrame:
    """Occurrences of each stored keyword, exactly as stored (no trim or case folding)."""
    return (logs.select(F.explode(_items(logs, col)).alias("keyword"))
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("count")))


def sender_frequency(logs: DataFrame, col: str = "top_senders") -> DataFrame:
    """Occurrences of each top sender across logs."""
    return (logs.select(F.explode(_items(logs, col)).alias("sender"))
            .groupBy("sender").agg(F.count(F.lit(1)).alias("log_count")))


def late_arrivals(logs: DataFrame) -> DataFrame:
    """Per event day: logs, and those ingested after the day ended in GST."""
    day = F.to_date("date_gst")
    late = gst_day(F.col("created_at")) > day
    return (logs.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("logs"),
                 F.count_if(late).alias("late"),
                 F.sum(F.when(late, _breaches()).otherwise(F.lit(0))).cast("bigint")
                 .alias("late_breaches")))


def logs_per_day(messages: DataFrame) -> DataFrame:
    """Silver messages per date text (null kept as its own date)."""
    return messages.groupBy("date").agg(F.count(F.lit(1)).alias("n"))


def breach_totals(messages: DataFrame) -> DataFrame:
    """Breach sum per group over messages that have breaches."""
    return (messages.where(F.col("sla_breaches") > 0).groupBy("group_name")
            .agg(F.sum("sla_breaches").cast("bigint").alias("breaches")))


# Reference SQL (DuckDB) for the daily KPI over the accepted-log store.
KPI_DAILY_SQL = """
SELECT CAST(date_gst AS DATE) AS date, group_name,
       COUNT(*)::BIGINT AS logs_count,
       SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_sla_breaches
FROM log_store GROUP BY 1, 2
"""

DAILY_BREACH_TREND_SQL = """
SELECT CAST(date_gst AS DATE) AS day, COUNT(*)::BIGINT AS total_logs,
       SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_breaches,
       ((20000 * SUM(COALESCE(sla_breaches, 0))::HUGEINT + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS breach_pct
FROM log_store GROUP BY 1
"""

GROUP_BREACH_RANKING_SQL = """
WITH g AS (
  SELECT group_name, COUNT(*)::BIGINT AS total_logs,
         SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_breaches,
         ((20000 * SUM(COALESCE(sla_breaches, 0))::HUGEINT + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS breach_pct
  FROM log_store GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY breach_pct DESC, total_breaches DESC, group_name ASC NULLS FIRST) AS INTEGER) AS rank,
       group_name, total_logs, total_breaches, breach_pct
FROM g
"""

BREACH_DETAILS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_gst DESC, seq ASC) AS INTEGER) AS rank,
       seq, date_gst, group_name, summary, top_keywords, sla_breaches, top_senders
FROM log_store WHERE sla_breaches > 0
"""

KEYWORD_FREQUENCY_SQL = """
SELECT keyword, COUNT(*)::BIGINT AS count
FROM (SELECT UNNEST(top_keywords) AS keyword FROM log_store) GROUP BY 1
"""

SENDER_FREQUENCY_SQL = """
SELECT sender, COUNT(*)::BIGINT AS log_count
FROM (SELECT UNNEST(top_senders) AS sender FROM log_store WHERE top_senders IS NOT NULL) GROUP BY 1
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(date_gst AS DATE) AS day, COUNT(*)::BIGINT AS logs,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', created_at) + INTERVAL 4 HOUR AS DATE) > CAST(date_gst AS DATE))::BIGINT AS late,
       COALESCE(SUM(COALESCE(sla_breaches, 0)) FILTER (WHERE CAST(timezone('UTC', created_at) + INTERVAL 4 HOUR AS DATE) > CAST(date_gst AS DATE)), 0)::BIGINT AS late_breaches
FROM log_store GROUP BY 1
"""

RECENT_KPI_SQL = """
WITH k AS (""" + KPI_DAILY_SQL + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date DESC, group_name ASC) AS INTEGER) AS rank, *
FROM k ORDER BY date DESC, group_name ASC LIMIT 10
"""

RECENT_LOGS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, seq DESC) AS INTEGER) AS rank,
       seq, id, date_gst, group_name, summary, top_keywords, sla_breaches, attachments, created_at
FROM log_store ORDER BY created_at DESC, seq DESC LIMIT 10
"""


def group_weekly_breach_trend(logs: DataFrame) -> DataFrame:
    """Per group and Monday-Sunday week of event days: logs, breaches, exact breach %."""
    week = F.trunc(F.to_date("date_gst"), "week")
    agg = (logs.groupBy("group_name", week.alias("week_start"))
           .agg(F.count(F.lit(1)).alias("total_logs"),
                F.sum(_breaches()).cast("bigint").alias("total_breaches")))
    return agg.withColumn("breach_pct", breach_pct(F.col("total_breaches"), F.col("total_logs")))


GROUP_WEEKLY_BREACH_TREND_SQL = """
SELECT group_name, CAST(date_trunc('week', CAST(date_gst AS DATE)) AS DATE) AS week_start,
       COUNT(*)::BIGINT AS total_logs, SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_breaches,
       ((20000 * SUM(COALESCE(sla_breaches, 0))::HUGEINT + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS breach_pct
FROM log_store GROUP BY 1, 2
"""


def sla_breach_aging(logs: DataFrame, followups: DataFrame, hours: int = 24, as_of=None) -> DataFrame:
    """Logs with breaches that had no follow-up within ``hours``, ranked per group from the oldest.

    ``as_of`` is the latest ``created_at`` by default; later follow-ups are not
    known yet.  ``followed_up_at`` is null while a log is still open.
    """
    now = F.lit(as_of).cast("timestamp") if as_of is not None else F.timestamp_micros(
        F.lit(logs.agg(F.unix_micros(F.max("created_at"))).first()[0]).cast("bigint"))
    due = F.col("created_at") + F.make_dt_interval(hours=F.lit(hours))
    first = (followups.where(F.col("posted_at") <= now).groupBy(F.col("log_id").alias("id"))
             .agg(F.min("posted_at").alias("followed_up_at")))
    late = (logs.where((F.col("sla_breaches") > 0) & (due <= now)).join(first, "id", "left")
            .where(F.col("followed_up_at").isNull() | (F.col("followed_up_at") > due)))
    # A place in the order of all groups, less the group's first one: no group is ranked in one task.
    ranked = with_global_rank(late, [F.col("group_name"), F.col("created_at"), F.col("seq")], "_place")
    starts = ranked.groupBy(F.col("group_name").alias("_group")).agg(F.min("_place").alias("_start"))
    age = (F.unix_micros(now) - F.unix_micros("created_at")) / F.lit(3_600_000_000)
    return ranked.join(starts, F.col("group_name").eqNullSafe(F.col("_group"))).select(
        "group_name", (F.col("_place") - F.col("_start") + 1).cast("int").alias("rank"), "seq", "id", "date_gst",
        "created_at", "sla_breaches", "followed_up_at", F.floor(age).cast("bigint").alias("age_hours"))


SLA_BREACH_AGING_SQL = """
WITH n AS (SELECT MAX(created_at) AS now FROM log_store),
f AS (SELECT log_id, MIN(posted_at) AS at FROM log_followups, n WHERE posted_at <= now GROUP BY 1)
SELECT group_name, CAST(ROW_NUMBER() OVER (PARTITION BY group_name ORDER BY created_at, seq) AS INTEGER) AS rank, seq, id,
       date_gst, created_at, sla_breaches, f.at AS followed_up_at,
       CAST(floor((epoch_us(now) - epoch_us(created_at)) / 3600000000) AS BIGINT) AS age_hours
FROM n, log_store s LEFT JOIN f ON f.log_id = s.id
WHERE sla_breaches > 0 AND created_at + INTERVAL 24 HOUR <= now AND (f.at IS NULL OR f.at > created_at + INTERVAL 24 HOUR)
"""
