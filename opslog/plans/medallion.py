"""The medallion refresh (raw -> silver -> daily KPI -> CSV) and its companions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslog.operators import clean as C
from opslog.operators import kpi as K
from opslog.operators import monitor as M
from opslog.session import checkpoint_root, work_dir
from opslog.sources import files as S
from opslog.sources import parts
from opslog.sources.tables import read_table

KPI_CSV_SCHEMA = "date DATE, group_name STRING, logs_count BIGINT, total_sla_breaches BIGINT"


def run_medallion_from(spark: SparkSession, raw: DataFrame, root: str,
                       view_name: str = "v_kpi_daily") -> DataFrame:
    return _refresh(spark, raw, root, view_name)[0]


def _refresh(spark: SparkSession, raw: DataFrame, root: str, view_name: str):
    """Full refresh from raw chat lines; returns (daily KPI, layer counts).

    Writes raw and silver (partitioned by date and group), publishes the KPI
    as a small table with a temp view over it, records reconciled layer
    counts and exports the KPI CSV.  The KPI is computed from the silver plan
    (the same rows that were written); the written silver is read back once,
    for the reconciliation count.  An empty input writes nothing.
    """
    if raw.isEmpty():
        return spark.createDataFrame([], KPI_CSV_SCHEMA), None
    raw_path = os.path.join(root, "raw_logs")
    silver_path = os.path.join(root, "sla_log")
    kpi_path = os.path.join(root, "kpi_daily")
    raw.write.mode("overwrite").parquet(raw_path)
    raw_t = spark.read.parquet(raw_path)
    silver = C.silver_sla_log(raw_t).withColumn("date", F.to_date("date_gst"))
    S.write_silver(silver, silver_path, ("date", "group_name"))
    K.kpi_daily(silver).write.mode("overwrite").parquet(kpi_path)
    kpi = spark.read.parquet(kpi_path)
    kpi.createOrReplaceTempView(view_name)
    counts = M.layer_counts({"raw": raw_t, "silver": C.silver_sla_log(raw_t),
                             "parquet": spark.read.parquet(silver_path)})
    counts.write.mode("overwrite").parquet(os.path.join(root, "layer_counts"))
    S.write_single_csv(kpi, os.path.join(root, "kpi_csv"),
                       [F.col("date").desc(), F.col("group_name").asc()])
    return kpi, spark.read.parquet(os.path.join(root, "layer_counts"))


def run_medallion(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or work_dir(spark, "medallion")
    return run_medallion_from(spark, read_table(spark, base_dir, "raw_chat_lines"), root)


def layer_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw, silver and written-silver row counts of one medallion run."""
    root = out_dir or work_dir(spark, "medallion")
    _, counts = _refresh(spark, read_table(spark, base_dir, "raw_chat_lines"), root, "v_kpi_daily")
    if counts is None:
        return spark.createDataFrame([("raw", 0), ("silver", 0), ("parquet", 0)], "layer string, n bigint")
    return counts


CHANGED_DAYS_SCHEMA = ("date DATE, group_name STRING, logs_before BIGINT, breaches_before BIGINT, "
                       "logs_count BIGINT, total_sla_breaches BIGINT")


def refresh_days(logs: DataFrame, root: str) -> DataFrame:
    """Add new logs to the tables ``sla_log`` and ``kpi_daily`` under ``root``, both kept in event days.

    Only the days of the new logs are written again, however long ago they are,
    and both tables change at once.  Returns the KPI before and now for each day
    and group with new logs.  Without new logs nothing is written.
    """
    spark = logs.sparkSession
    new = logs.withColumn("date", F.to_date("date_gst"))
    days = {r[0] for r in new.select(parts.part_name(F.col("date"))).distinct().collect()}
    if not days:
        return spark.createDataFrame([], CHANGED_DAYS_SCHEMA)
    silver, kpi = (parts.read_parts(spark, root, table, days) for table in ("sla_log", "kpi_daily"))
    none = F.lit(0).cast("bigint")
    counts = K.kpi_daily(new).withColumns({"logs_before": none, "breaches_before": none, "_new": F.lit(True)})
    if kpi is not None:
        counts = counts.unionByName(kpi.withColumns({
            "logs_before": F.col("logs_count"), "breaches_before": F.col("total_sla_breaches"), "_new": F.lit(False)}))
    names = ("logs_before", "breaches_before", "logs_count", "total_sla_breaches")
    checkpoint_root(spark)
    revised = counts.groupBy("date", "group_name").agg(
        *(F.sum(c).alias(c) for c in names), F.max("_new").alias("_new")).checkpoint()
    parts.replace_parts(spark, root, {
        "sla_log": (new if silver is None else silver.unionByName(new), F.col("date")),
        "kpi_daily": (revised.select("date", "group_name", *names[2:]), F.col("date"))})
    return revised.where("_new").select("date", "group_name", *names)


def refresh_changed_days(spark: SparkSession, base_dir: str, since: str = "2026-06-01T08:00:00Z",
                         out_dir: str | None = None) -> DataFrame:
    """Bring silver logs and daily KPIs up to date with the logs that were stored from ``since`` on.

    A new ``out_dir`` first gets the logs stored before.
    """
    root = out_dir or work_dir(spark, "days")
    logs = read_table(spark, base_dir, "log_store")
    earlier = F.coalesce(F.col("created_at") < F.lit(since).cast("timestamp"), F.lit(False))
    if not parts.listed_parts(spark, root):
        refresh_days(logs.where(earlier), root)
    return refresh_days(logs.where(~earlier), root)


REFRESH_CHANGED_DAYS_SQL = """
SELECT CAST(date_gst AS DATE) AS date, group_name,
       COUNT(*) FILTER (earlier) AS logs_before,
       COALESCE(SUM(sla_breaches) FILTER (earlier), 0)::BIGINT AS breaches_before,
       COUNT(*) AS logs_count, COALESCE(SUM(sla_breaches), 0)::BIGINT AS total_sla_breaches
FROM (SELECT *, COALESCE(created_at < TIMESTAMPTZ '2026-06-01 08:00:00+00', FALSE) AS earlier FROM log_store)
GROUP BY ALL
HAVING COUNT(*) FILTER (NOT earlier) > 0
"""


def export_kpi_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   names=("date", "group_name", "logs_count", "total_sla_breaches"),
                   line_sep: str = "\n") -> DataFrame:
    """Daily KPI as one headed CSV, newest day first; read back with line numbers.

    ``names`` renames the four columns in the file (for instance
    ``("date", "group_name", "logs", "sla_breaches")``) and ``line_sep`` sets
    the line ending (``"\r\n"`` for CRLF files).
    """
    path = os.path.join(out_dir or work_dir(spark, "kpi-csv"), "kpi_csv")
    kpi = K.kpi_daily(read_table(spark, base_dir, "log_store")).toDF(*names)
    S.write_single_csv(kpi, path, [F.col(names[0]).desc(), F.col(names[1]).asc()], line_sep)
    back = S.read_csv_lines(spark, path, KPI_CSV_SCHEMA, line_sep)
    return back.select("line", "date", "group_name", "logs_count", "total_sla_breaches")


def export_log_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unaggregated logs with breach counts, newest event first; read back with line numbers."""
    path = os.path.join(out_dir or work_dir(spark, "log-csv"), "log_csv")
    rows = read_table(spark, base_dir, "log_store").select(
        "seq", "date_gst", "group_name", "sla_breaches", "created_at")
    S.write_single_csv(rows, path, [F.col("date_gst").desc(), F.col("seq").asc()])
    schema = ("seq BIGINT, date_gst TIMESTAMP_NTZ, group_name STRING, sla_breaches BIGINT, "
              "created_at TIMESTAMP")
    return S.read_csv_lines(spark, path, schema).select(
        "line", "seq", "date_gst", "group_name", "sla_breaches", "created_at")


DEFAULT_TRANSFORM = """
SELECT b.group_name,
       COUNT(*) AS bronze_rows,
       COUNT(DISTINCT COALESCE(b.id, b.request_id)) AS bronze_ids,
       SUM(COALESCE(b.sla_breaches, 0)) AS bronze_breaches,
       MAX(s.store_rows) AS store_rows
FROM bronze_records b
LEFT JOIN (SELECT group_name, COUNT(*) AS store_rows FROM log_store GROUP BY group_name) s
  ON s.group_name = b.group_name
GROUP BY b.group_name
"""


def run_transform_sql(spark: SparkSession, script: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run a Spark SQL script over the given tables registered as temp views.

    The result is that of the last statement.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    body = script.strip().rstrip(";")
    if ";" in body and not body.upper().startswith("BEGIN"):
        body = f"BEGIN\n{body}\n;\nEND"
    return spark.sql(body)


def run_transform(spark: SparkSession, base_dir: str, script: str = DEFAULT_TRANSFORM) -> DataFrame:
    tables = {n: read_table(spark, base_dir, n) for n in ("bronze_records", "log_store")}
    return run_transform_sql(spark, script, tables)


RUN_MEDALLION_SQL = """
SELECT CAST(ts AS DATE) AS date, group_name, COUNT(*)::BIGINT AS logs_count,
       SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_sla_breaches
FROM (SELECT *, CASE WHEN regexp_full_match(date_gst, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(date_gst, '%Y-%m-%d %H:%M') END AS ts FROM raw_chat_lines)
WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LAYER_COUNTS_SQL = """
WITH s AS (SELECT COUNT(*) AS n FROM raw_chat_lines
           WHERE CASE WHEN regexp_full_match(date_gst, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(date_gst, '%Y-%m-%d %H:%M') END IS NOT NULL)
SELECT 'raw' AS layer, COUNT(*)::BIGINT AS n FROM raw_chat_lines
UNION ALL SELECT 'silver', n::BIGINT FROM s
UNION ALL SELECT 'parquet', n::BIGINT FROM s
"""

EXPORT_KPI_CSV_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date DESC, group_name) AS BIGINT) AS line, * FROM (
SELECT CAST(date_gst AS DATE) AS date, group_name, COUNT(*)::BIGINT AS logs_count,
       SUM(COALESCE(sla_breaches, 0))::BIGINT AS total_sla_breaches FROM log_store GROUP BY 1, 2)
"""

EXPORT_LOG_CSV_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_gst DESC, seq) AS BIGINT) AS line,
       seq, date_gst, group_name, sla_breaches, created_at FROM log_store
"""

RUN_TRANSFORM_SQL = """
SELECT b.group_name, COUNT(*)::BIGINT AS bronze_rows,
       COUNT(DISTINCT COALESCE(b.id, b.request_id))::BIGINT AS bronze_ids,
       SUM(COALESCE(b.sla_breaches, 0))::BIGINT AS bronze_breaches,
       MAX(s.store_rows)::BIGINT AS store_rows
FROM bronze_records b
LEFT JOIN (SELECT group_name, COUNT(*) AS store_rows FROM log_store GROUP BY group_name) s
  ON s.group_name = b.group_name
GROUP BY b.group_name
"""
