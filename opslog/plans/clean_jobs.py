"""Projection jobs: partition keys, list decoding, chat normalisation, silver tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslog.functions.dates import utc_text
from opslog.operators import clean as C
from opslog.session import work_dir
from opslog.sources import files as S
from opslog.sources.tables import read_table


def partition_keys(spark: SparkSession, base_dir: str, style: str = "bronze") -> DataFrame:
    return C.partition_keys(read_table(spark, base_dir, "log_store"), style)


def decode_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.decode_lists(read_table(spark, base_dir, "raw_chat_lines"))


def normalize_chat(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.normalize_chat(read_table(spark, base_dir, "chat_messages"))


def silver_sla_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.silver_sla_log(read_table(spark, base_dir, "raw_chat_lines"))


def refresh_messages_silver(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed messages from bronze, written as a table partitioned by date and group."""
    out_dir = out_dir or work_dir(spark, "messages")
    path = os.path.join(out_dir, "messages")
    messages = C.silver_messages(read_table(spark, base_dir, "bronze_records"))
    S.write_silver(messages, path)
    return messages


def write_bronze(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the store as masked bronze JSON lines and read the folder back."""
    out_dir = out_dir or work_dir(spark, "bronze")
    path = os.path.join(out_dir, "bronze")
    store = read_table(spark, base_dir, "log_store")
    S.write_bronze(store.select("seq", "id", "request_id",
                                F.date_format("date_gst", "yyyy-MM-dd HH:mm").alias("date_gst"),
                                "group_name", "summary",
                                "top_keywords", "sla_breaches", "attachments",
                                utc_text(F.col("created_at")).alias("created_at")), path)
    back = S.read_bronze_folder(spark, path, S.BRONZE_SCHEMA)
    return back.select("seq", "year", "month", "day", "group_slug", "summary")
