"""Monitoring jobs: queue status, queue view, store counts, job runs, table sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslog.functions.text import EMAIL_PATTERN, PHONE_PATTERN
from opslog.operators import kpi as K
from opslog.operators import monitor as M
from opslog.sources.tables import TABLES, read_table


def queue_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.queue_status_counts(read_table(spark, base_dir, "retry_queue"))


def retry_queue_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.retry_queue_view(read_table(spark, base_dir, "retry_queue"))


def store_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.store_counts(read_table(spark, base_dir, "log_store"), read_table(spark, base_dir, "jobs"))


def job_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.job_run_summary(read_table(spark, base_dir, "jobs"))


def largest_tables(spark: SparkSession, base_dir: str, n: int = 10,
                   tables=TABLES) -> DataFrame:
    """Row counts of the readable tables, largest first; unreadable ones skipped."""
    layers = {}
    for name in tables:
        try:
            layers[name] = read_table(spark, base_dir, name)
        except Exception:
            continue
    if not layers:
        return spark.createDataFrame([], "rank int, table_name string, n_rows bigint")
    counts = M.layer_counts(layers).select(F.col("layer").alias("table_name"),
                                           F.col("n").alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col("table_name").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "table_name", "n_rows")


def dashboard_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue status counts, the 10 newest logs and the 10 newest KPI rows as one frame."""
    queue = M.queue_status_counts(read_table(spark, base_dir, "retry_queue"))
    stack = F.explode(F.array(*[F.struct(F.lit(s).alias("ref"), F.col(s).alias("n"))
                                for s in M.QUEUE_STATUSES])).alias("_s")
    q = queue.select(stack).select(F.lit("queue").alias("part"), "_s.ref", "_s.n")
    store = read_table(spark, base_dir, "log_store")
    recent = K.recent_logs(store, 10).select(
        F.lit("recent").alias("part"), F.col("seq").cast("string").alias("ref"),
        F.col("rank").cast("bigint").alias("n"))
    kpi = K.recent_kpi(K.kpi_daily(store), 10).select(
        F.lit("kpi").alias("part"),
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(" "), F.col("group_name")).alias("ref"),
        F.col("logs_count").alias("n"))
    return q.unionByName(recent).unionByName(kpi)


LARGEST_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS n_rows FROM {t}" for t in TABLES)
LARGEST_TABLES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, table_name) AS INTEGER) AS rank, table_name, n_rows
FROM ({LARGEST_TABLES_SQL}) ORDER BY n_rows DESC, table_name LIMIT 10
"""

RETRY_QUEUE_VIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY next_try DESC NULLS LAST, enqueued DESC NULLS LAST,
         type NULLS FIRST, status NULLS FIRST, attempt NULLS FIRST, max_attempts NULLS FIRST,
         last_error NULLS FIRST, idempotency_key NULLS FIRST) AS BIGINT) AS rank,
       type, status, attempt, max_attempts, next_try, enqueued, last_error, idempotency_key
FROM (SELECT type, status, attempt, max_attempts,
  CASE WHEN regexp_full_match(next_try_at_gst, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(replace(next_try_at_gst, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS next_try,
  CASE WHEN regexp_full_match(enqueued_at_gst, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(replace(enqueued_at_gst, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS enqueued,
  last_error, idempotency_key FROM retry_queue)
"""

DASHBOARD_SNAPSHOT_SQL = """
WITH q AS (""" + M.QUEUE_STATUS_COUNTS_SQL + """),
k AS (""" + K.RECENT_KPI_SQL + """),
r AS (""" + K.RECENT_LOGS_SQL + """)
SELECT 'queue' AS part, 'queued' AS ref, queued AS n FROM q
UNION ALL SELECT 'queue', 'retrying', retrying FROM q
UNION ALL SELECT 'queue', 'deadletter', deadletter FROM q
UNION ALL SELECT 'queue', 'done', done FROM q
UNION ALL SELECT 'recent', CAST(seq AS VARCHAR), rank::BIGINT FROM r
UNION ALL SELECT 'kpi', strftime(date, '%Y-%m-%d') || ' ' || group_name, logs_count FROM k
"""


STORED_TEXTS = {"log_store": "summary", "bronze_records": "summary", "raw_chat_lines": "message",
                "chat_messages": "message"}


def pii_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per table and group whose stored text still holds a phone number or an e-mail address."""
    texts = None
    for table, text in STORED_TEXTS.items():
        own = read_table(spark, base_dir, table).select(
            F.lit(table).alias("table_name"), "group_name", F.coalesce(text, F.lit("")).alias("text"))
        texts = own if texts is None else texts.unionByName(own)
    found = texts.select("table_name", "group_name", F.col("text").rlike(PHONE_PATTERN).alias("phone"),
                         F.col("text").rlike(EMAIL_PATTERN).alias("email"))
    return found.groupBy("table_name", "group_name").agg(
        F.count("*").alias("n_rows"), F.count_if("phone").alias("with_phone"), F.count_if("email").alias("with_email"),
        F.count_if(F.col("phone") | F.col("email")).alias("with_any"))
