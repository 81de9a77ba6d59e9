"""Monitoring: retry-queue counts and view, store counts, job runs, layer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslog.functions.dates import parse_second_ts, parse_utc_iso
from opslog.functions.ranking import with_global_rank

QUEUE_STATUSES = ("queued", "retrying", "deadletter", "done")
QUEUE_VIEW_COLUMNS = ("type", "status", "attempt", "max_attempts", "next_try", "enqueued",
                      "last_error", "idempotency_key")


def queue_status_counts(queue: DataFrame) -> DataFrame:
    """One row of exact-status line counts; zeros for an empty queue."""
    return queue.agg(*[F.count_if(F.col("status") == F.lit(s)).alias(s) for s in QUEUE_STATUSES])


def retry_queue_view(queue: DataFrame) -> DataFrame:
    """Parsed times, latest next try first then latest enqueue, nulls last."""
    cols = {c: (F.col(c) if c in queue.columns else F.lit(None)) for c in
            ("type", "status", "attempt", "max_attempts", "last_error", "idempotency_key")}
    parsed = queue.select(
        cols["type"].alias("type"), cols["status"].alias("status"),
        cols["attempt"].alias("attempt"), cols["max_attempts"].alias("max_attempts"),
        parse_second_ts(F.col("next_try_at_gst")).alias("next_try"),
        parse_second_ts(F.col("enqueued_at_gst")).alias("enqueued"),
        cols["last_error"].alias("last_error"), cols["idempotency_key"].alias("idempotency_key"))
    order = [F.col("next_try").desc_nulls_last(), F.col("enqueued").desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in QUEUE_VIEW_COLUMNS
              if c not in ("next_try", "enqueued")]
    ranked = with_global_rank(parsed, order, dtype="bigint")
    return ranked.select("rank", *QUEUE_VIEW_COLUMNS)


def store_counts(logs: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row: processed logs and jobs waiting in state 'queued'."""
    tagged = logs.select(F.lit(1).alias("_p"), F.lit(0).alias("_q")).unionByName(
        jobs.select(F.lit(0).alias("_p"), (F.col("state") == "queued").cast("int").alias("_q")))
    return tagged.agg(F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("processed"),
                      F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("queue_depth"))


def job_run_summary(jobs: DataFrame) -> DataFrame:
    """Per state: runs, finished runs, and summed queue and run seconds."""
    q, s, f = (parse_utc_iso(F.col(c)) for c in ("queued_at", "started_at", "finished_at"))
    wait = F.unix_seconds(s) - F.unix_seconds(q)
    run = F.unix_seconds(f) - F.unix_seconds(s)
    return jobs.groupBy("state").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("finished_at").isNotNull()).alias("finished"),
        F.sum(wait).cast("bigint").alias("wait_s"),
        F.sum(run).cast("bigint").alias("run_s"))


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One (layer, n) row per named layer, counted in one union plan."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("layer"), "n")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


QUEUE_STATUS_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE status = 'queued')::BIGINT AS queued,
       COUNT(*) FILTER (WHERE status = 'retrying')::BIGINT AS retrying,
       COUNT(*) FILTER (WHERE status = 'deadletter')::BIGINT AS deadletter,
       COUNT(*) FILTER (WHERE status = 'done')::BIGINT AS done
FROM retry_queue
"""

STORE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM log_store)::BIGINT AS processed,
       (SELECT COUNT(*) FROM jobs WHERE state = 'queued')::BIGINT AS queue_depth
"""

JOB_RUN_SUMMARY_SQL = """
WITH j AS (SELECT state, finished_at,
  epoch(try_strptime(queued_at, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])) AS q,
  epoch(try_strptime(started_at, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])) AS s,
  epoch(try_strptime(finished_at, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])) AS f FROM jobs)
SELECT state, COUNT(*)::BIGINT AS runs, COUNT(finished_at)::BIGINT AS finished,
       SUM(s - q)::BIGINT AS wait_s, SUM(f - s)::BIGINT AS run_s
FROM j GROUP BY state
"""
