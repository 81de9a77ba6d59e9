"""Live daily KPIs: a streaming aggregation whose changed rows update the sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslog.operators.kpi import kpi_daily
from opslog.session import work_dir
from opslog.streaming.common import file_stream, path_exists, run_stream

LOG_STORE_SCHEMA = ("seq BIGINT, id STRING, request_id STRING, date_gst TIMESTAMP_NTZ, "
                    "group_name STRING, summary STRING, top_keywords ARRAY<STRING>, "
                    "top_senders ARRAY<STRING>, sla_breaches BIGINT, attachments ARRAY<STRING>, "
                    "created_at TIMESTAMP, processed_status STRING")
UPDATES_SCHEMA = "date DATE, group_name STRING, logs_count BIGINT, total_sla_breaches BIGINT, batch BIGINT"


def _latest_snapshot(spark: SparkSession, sink: str):
    """(upto batch, path) of the newest compacted snapshot, or (None, None)."""
    from opslog.streaming.common import path_exists
    root = os.path.join(sink, "snapshots")
    if not path_exists(spark, root):
        return None, None
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(hroot)
            if st.getPath().getName().startswith("upto=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    if not done:
        return None, None
    upto = max(done)
    return upto, os.path.join(root, f"upto={upto}")


def _updates(spark: SparkSession, sink: str) -> DataFrame:
    """The rows of all batches so far; none before the first logs arrive."""
    path = os.path.join(sink, "updates")
    if not path_exists(spark, path):
        return spark.createDataFrame([], UPDATES_SCHEMA)
    return spark.read.schema(UPDATES_SCHEMA).parquet(path)


def current_kpi(spark: SparkSession, sink: str) -> DataFrame:
    """The sink as a table: the newest snapshot overlaid with later batches' rows."""
    upto, snap = _latest_snapshot(spark, sink)
    updates = _updates(spark, sink)
    parts = []
    if snap is not None:
        updates = updates.where(F.col("batch") > upto)
        parts.append(spark.read.parquet(snap).withColumn("batch", F.lit(upto)))
    rows = updates
    for p in parts:
        rows = rows.unionByName(p)
    latest = F.max_by(F.struct("logs_count", "total_sla_breaches"), F.col("batch"))
    return (rows.groupBy("date", "group_name").agg(latest.alias("_r"))
            .select("date", "group_name", "_r.logs_count", "_r.total_sla_breaches"))


def compact_kpi_sink(spark: SparkSession, sink: str) -> int | None:
    """Fold every batch so far into a new snapshot folder; returns its batch number.

    The snapshot goes to a fresh ``snapshots/upto=<n>`` folder, so readers of
    the previous snapshot are never disturbed; later reads start from it and
    only scan batches after ``n``.
    """
    batches = _updates(spark, sink).agg(F.max("batch")).first()[0]
    if batches is None:
        return None
    snapshot = os.path.join(sink, "snapshots", f"upto={batches}")
    if not path_exists(spark, os.path.join(snapshot, "_SUCCESS")):
        current_kpi(spark, sink).write.mode("errorifexists").parquet(snapshot)
    return int(batches)


def start_kpi_stream(logs: DataFrame, sink: str, checkpoint: str, every: str | None = "60 seconds"):
    """Aggregate arriving logs per (event day, group) with no watermark, so a late
    row always revises its own day; each trigger writes only the changed rows."""
    agg = kpi_daily(logs)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, "updates", f"batch={batch_id}"))

    writer = (agg.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, every)


def stream_kpi_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     every: str | None = None) -> DataFrame:
    """Keep daily KPIs current from the log-store files of ``base_dir``."""
    root = out_dir or work_dir(spark, "kpi-stream")
    logs = file_stream(spark, base_dir, LOG_STORE_SCHEMA, "log_store*.parquet")
    start_kpi_stream(logs, os.path.join(root, "sink"), os.path.join(root, "checkpoint"), every)
    return current_kpi(spark, os.path.join(root, "sink"))
