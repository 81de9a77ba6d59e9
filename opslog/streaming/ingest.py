"""Continuous request ingestion with deduplication that never expires."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opslog.operators import dedup as D
from opslog.plans.ingest_jobs import run_ingest
from opslog.session import work_dir
from opslog.streaming.common import file_stream, run_stream

LOG_REQUESTS_SCHEMA = ("seq BIGINT, request_id STRING, idempotency_key STRING, date_gst STRING, "
                       "group_name STRING, summary STRING, top_keywords ARRAY<STRING>, "
                       "top_senders ARRAY<STRING>, sla_breaches BIGINT, attachments ARRAY<STRING>, "
                       "signature STRING, header_signature STRING, raw_body STRING, "
                       "received_at TIMESTAMP")


def first_of_each_id(remember: str | None):
    """Mark requests whose id an earlier one had, by way of one state per id.

    Rows without a ``_row`` only tell that an id is stored.  ``remember`` limits
    how long an id is kept after it was last met, as in ``"30 days"``; by default
    it is kept for good.
    """
    kept = int(pd.Timedelta(remember).total_seconds() * 1000) if remember else None

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen, first = state.exists, None
        for rows in frames:
            stored = rows["_row"].isna()
            seen, rows = seen or bool(stored.any()), rows[~stored]
            if first is not None:
                rows = pd.concat([first, rows])
            if not seen and len(rows):      # the least seq so far waits for the next rows
                rows = rows.sort_values("seq", kind="stable")
                first, rows = rows.iloc[:1], rows.iloc[1:]
            else:
                first = None
            yield pd.DataFrame({"_row": rows["_row"], "_earlier": True})
        if first is not None:
            yield pd.DataFrame({"_row": first["_row"], "_earlier": False})
        if key[0].startswith(_ID):
            state.update((True,))
            if kept:
                state.setTimeoutDuration(kept)

    return run


_ID = "id "     # before a state's key; requests that can't be duplicates have keys of their own


def start_ingest_stream(spark: SparkSession, requests: DataFrame, store: DataFrame, root: str, checkpoint: str,
                        every: str | None = "10 seconds", remember: str | None = None):
    """Classify arriving requests and write them to per-batch folders of every sink.

    The ids accepted so far are Spark's own streaming state: a batch looks up its
    own ids only, and a restart or replay finds the state as it was.  ``store``
    holds ids accepted elsewhere.  As a stream of its files it is read once, into
    the same state; as a table it is read again for every batch.
    """
    checked = D.check_requests(requests)
    received = checked.withColumn("received_at", F.unix_micros("received_at"))
    competes = (F.size("errors") == 0) & F.col("_signed") & F.col("request_id").isNotNull()
    rows = received.select(
        F.when(competes, F.concat(F.lit(_ID), F.col("request_id")))
         .otherwise(F.concat(F.lit("seq "), F.coalesce(F.col("seq").cast("string"), F.lit("")))).alias("_key"),
        "seq", F.to_json(F.struct("*")).alias("_row"))
    if store.isStreaming:
        rows = rows.unionByName(store.where("request_id is not null").select(
            F.concat(F.lit(_ID), F.col("request_id")).alias("_key"), F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("string").alias("_row")))
    marked = rows.groupBy("_key").applyInPandasWithState(
        first_of_each_id(remember), "_row string, _earlier boolean", "seen boolean", "append",
        GroupStateTimeout.ProcessingTimeTimeout if remember else GroupStateTimeout.NoTimeout)

    def process(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(F.from_json("_row", received.schema).alias("r"), "_earlier").select("r.*", "_earlier")
        found = found.withColumn("received_at", F.timestamp_micros("received_at"))
        duplicate = F.col("_earlier")
        if not store.isStreaming:
            known = store.select(F.col("request_id").alias("_k")).where("_k is not null").distinct()
            found = found.join(known, F.col("request_id") == F.col("_k"), "left")
            duplicate = duplicate | F.col("_k").isNotNull()
        done = found.withColumn("outcome", D.outcome(duplicate & F.col("request_id").isNotNull()))
        run_ingest(spark, requests, store, root, tag=str(batch_id), classified=done.select(
            *requests.columns, "errors", "outcome"))

    writer = marked.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    # Old ids are forgotten along with the next requests.  Batches of their own for that would never
    # let a run over what is available end.
    empty_batches = "spark.sql.streaming.noDataMicroBatches.enabled"
    usual = spark.conf.get(empty_batches)
    spark.conf.set(empty_batches, "false" if remember else usual)
    try:
        return run_stream(writer, every)
    finally:
        spark.conf.set(empty_batches, usual)


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "classified")).select("seq", "outcome", "errors")


def stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  every: str | None = None) -> DataFrame:
    """Ingest the request files of ``base_dir`` as a stream; returns every outcome."""
    root = out_dir or work_dir(spark, "ingest-stream")
    # Files of one table have no order by seq, so all that are there make up one batch.
    requests = file_stream(spark, base_dir, LOG_REQUESTS_SCHEMA, "log_requests*.parquet")
    store = file_stream(spark, base_dir, "request_id STRING", "log_store*.parquet")
    start_ingest_stream(spark, requests, store, root, os.path.join(root, "checkpoint"), every)
    return outcomes(spark, root)
