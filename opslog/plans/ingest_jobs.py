"""Ingest jobs over submitted requests: validation, signatures, ids, dedup, sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslog.functions.dates import parse_minute_ts, utc_day, utc_text
from opslog.functions.text import mask_pii as mask_expr
from opslog.operators import clean as C
from opslog.operators import dedup as D
from opslog.session import checkpoint_root, work_dir
from opslog.sources import files as S
from opslog.sources import parts, versions
from opslog.sources.tables import read_table


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "log_requests")


def _store(spark, base_dir):
    return read_table(spark, base_dir, "log_store")


def validate_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted/quarantined split; quarantined rows are written with their errors."""
    out_dir = out_dir or work_dir(spark, "validate")
    checked = C.validate_requests(_requests(spark, base_dir))
    checked.where(~F.col("valid")).write.mode("append").parquet(os.path.join(out_dir, "quarantine"))
    return checked.select("seq", "valid", "errors")


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests breaking each validation rule, per submitted group name."""
    checked = C.validate_requests(_requests(spark, base_dir))
    return (checked.select("group_name", F.explode("errors").alias("rule"))
            .groupBy("group_name", "rule").agg(F.count(F.lit(1)).alias("n")))


def verify_signatures(spark: SparkSession, base_dir: str, secret: str = C.DEFAULT_SECRET,
                      fallback: bool = False) -> DataFrame:
    return C.verify_signatures(_requests(spark, base_dir), secret, fallback).select("seq", "ok")


def signature_audit(spark: SparkSession, base_dir: str, secret: str = C.DEFAULT_SECRET) -> DataFrame:
    """Per UTC arrival day: total, valid, missing and bad signatures."""
    checked = C.verify_signatures(_requests(spark, base_dir), secret, False)
    missing = F.col("header_signature").isNull() | (F.col("header_signature") == "")
    return (checked.groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("ok")).alias("valid"),
                 F.count_if(missing).alias("missing"),
                 F.count_if(~missing & ~F.col("ok")).alias("bad")))


def conform_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.conform_requests(_requests(spark, base_dir))


def mask_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    return _requests(spark, base_dir).select("seq", mask_expr(F.col("summary")).alias("masked"))


def dedup_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """First wins per request id; non-duplicates are appended to a store copy."""
    out_dir = out_dir or work_dir(spark, "dedup")
    marked = D.dedup_requests(_requests(spark, base_dir), _store(spark, base_dir))
    store_path = os.path.join(out_dir, "log_store_appended")
    C.conform_requests(marked.where(~F.col("is_duplicate"))).write.mode("append").parquet(store_path)
    return marked.select("seq", "is_duplicate")


def idempotent_receipts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve idempotency keys; one new receipt is written per unseen key."""
    out_dir = out_dir or work_dir(spark, "receipts")
    resolved = D.idempotent_receipts(_requests(spark, base_dir), read_table(spark, base_dir, "receipts"))
    D.new_receipts(resolved).write.mode("append").parquet(os.path.join(out_dir, "receipts_new"))
    return resolved.select("seq", "key", "known", "response", "first_seq")


def upsert_log_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Last write wins per id; the merged store is written as a new snapshot."""
    out_dir = out_dir or work_dir(spark, "upsert")
    snapshot = os.path.join(out_dir, "log_store_snapshot")
    D.upsert_log_store(_store(spark, base_dir), _requests(spark, base_dir)) \
        .write.mode("errorifexists").parquet(snapshot)
    return spark.read.parquet(snapshot)


def append_journal(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid request journaled as CSV (duplicates kept), read back."""
    out_dir = out_dir or work_dir(spark, "journal")
    path = os.path.join(out_dir, "journal")
    valid = C.validate_requests(_requests(spark, base_dir)).where(F.col("valid"))
    rows = valid.select("seq", "date_gst", "group_name", "summary", "top_keywords", "sla_breaches",
                        "attachments", F.col("received_at").alias("created_at"), "request_id",
                        F.lit("ok").alias("processed_status"))
    S.append_journal(rows, path)
    return S.read_journal(spark, path).select(
        "seq", "date_gst", "group_name", "summary", "top_keywords", "sla_breaches",
        "attachments", "request_id", "processed_status")


def run_ingest(spark: SparkSession, requests: DataFrame, store: DataFrame, out_dir: str,
               secret: str = C.DEFAULT_SECRET, tag: str | None = None, classified: DataFrame | None = None) -> DataFrame:
    """Classify a batch of requests and write every sink from one materialised copy.

    ``classified`` may give the requests with their ``outcome`` and ``errors`` instead.

    Sinks: quarantine (invalid + errors), journal (valid and signed, duplicates
    included), log store (accepted) and bronze JSON lines (accepted), with
    summaries masked before every sink.  ``tag`` names the batch folder so a
    replayed batch overwrites its own output instead of adding to it.
    """
    classified = D.ingest_outcomes(requests, store, secret) if classified is None else classified
    # The body repeats the summary unmasked, so it goes once the id has been made from it.
    classified = (classified.withColumn("id", C.store_id()).drop("raw_body")
                  .withColumn("summary", mask_expr(F.col("summary"))))
    sub = f"batch={tag}" if tag is not None else "batch=all"
    stage = os.path.join(out_dir, "classified", sub)
    classified.write.mode("overwrite").parquet(stage)
    done = spark.read.parquet(stage)

    done.where(F.col("outcome") == "invalid").write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine", sub))
    signed_valid = done.where(F.col("outcome").isin("accepted", "duplicate"))
    journal_rows = signed_valid.select(
        "seq", "date_gst", "group_name", "summary", "top_keywords", "sla_breaches", "attachments",
        F.col("received_at").alias("created_at"), "request_id", F.lit("ok").alias("processed_status"))
    S.write_journal(journal_rows, os.path.join(out_dir, "journal", sub), mode="overwrite")
    accepted = C.conform_requests(done.where(F.col("outcome") == "accepted"))
    (accepted.withColumn("date_gst", parse_minute_ts(F.col("date_gst")))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "log_store", sub)))
    S.write_bronze(accepted.select("seq", "id", "request_id", "date_gst", "group_name", "summary",
                                   "top_keywords", "sla_breaches", "attachments",
                                   utc_text(F.col("created_at")).alias("created_at")),
                   os.path.join(out_dir, "bronze", sub), mask=False, mode="overwrite")
    return done.select("seq", "outcome", "errors")


def ingest_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, verify, deduplicate and land every submitted summary."""
    out_dir = out_dir or work_dir(spark, "ingest")
    return run_ingest(spark, _requests(spark, base_dir), _store(spark, base_dir), out_dir)


def receipt_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.receipt_conflicts(_requests(spark, base_dir))


def restore_log_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the log store from the landed records and publish it as a new version.

    Records without a real event time are set aside in a quarantine table.
    """
    out_dir = out_dir or work_dir(spark, "restore")
    store, unreadable = D.restore_log_store(read_table(spark, base_dir, "bronze_records"))
    versions.publish(unreadable, os.path.join(out_dir, "quarantine"))
    return versions.publish(store, os.path.join(out_dir, "log_store"))


def upsert_buckets(logs: DataFrame, root: str, buckets: int = 256) -> None:
    """Merge logs into the store under ``root``, which is kept in buckets of ids.

    ``logs`` come from ``stored_logs`` or ``requested_logs``.  Only buckets that
    get logs are read and written again.  The number of buckets is fixed by the
    first call; choose it so that a bucket suits one task.
    """
    spark = logs.sparkSession
    bucket = F.concat_ws("-of-", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("string"), F.lit(str(buckets)))
    if any(not part.endswith(f"-of-{buckets}") for _, part in parts.listed_parts(spark, root)):
        raise ValueError(f"the store under {root} has another number of buckets")
    checkpoint_root(spark)
    logs = logs.checkpoint()        # signatures are checked once
    touched = {r[0] for r in logs.select(bucket).distinct().collect()}
    if not touched:
        return
    held = parts.read_parts(spark, root, "log_store", touched)
    merged = D.last_wins(logs if held is None else D.stored_logs(held).unionByName(logs))
    parts.replace_parts(spark, root, {"log_store": (merged.drop("source"), bucket)})


def upsert_bucketed_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the requests into a store that rewrites only the buckets they touch; returns the new store."""
    root = out_dir or work_dir(spark, "log-store")
    upsert_buckets(D.stored_logs(_store(spark, base_dir)), root)
    upsert_buckets(D.requested_logs(_requests(spark, base_dir)), root)
    return parts.read_parts(spark, root, "log_store")


UPSERT_BUCKETED_STORE_SQL = f"SELECT * EXCLUDE (source) FROM ({D.UPSERT_LOG_STORE_SQL})"
