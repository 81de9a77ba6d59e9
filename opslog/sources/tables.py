"""Named Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("log_requests", "log_store", "receipts", "bronze_records", "raw_chat_lines",
          "chat_messages", "message_vectors", "search_requests", "retry_queue", "jobs")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet scans prune columns and push filters down."""
    return spark.read.parquet(table_path(base_dir, name))
