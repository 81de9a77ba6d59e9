"""Continuous, restartable indexing of arriving bronze records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opslog.operators.clean import silver_messages
from opslog.plans.search_jobs import append_new_vectors
from opslog.session import work_dir
from opslog.sources.files import BRONZE_SCHEMA
from opslog.sources.tables import read_table
from opslog.streaming.common import file_stream, read_batches_before, run_stream


def start_index_stream(spark: SparkSession, bronze: DataFrame, base_vectors: DataFrame, root: str,
                       checkpoint: str, every: str | None = "30 seconds", encoder=None):
    """Each batch's vec_ids continue from the base table plus all earlier batches."""
    table = os.path.join(root, "vectors")

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches_before(spark, table, batch_id, "vec_id BIGINT")
        base = base_vectors.count() + (earlier.count() if earlier is not None else 0)
        append_new_vectors(spark, silver_messages(batch), table, base, None, str(batch_id), encoder)

    writer = bronze.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return run_stream(writer, every)


def stream_index(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 every: str | None = None) -> DataFrame:
    """Index the bronze files of ``base_dir`` as a stream; returns the new vector rows."""
    root = out_dir or work_dir(spark, "index-stream")
    # Files of one table have no order by seq, so all that are there make up one batch.
    bronze = file_stream(spark, base_dir, BRONZE_SCHEMA, "bronze_records*.parquet")
    start_index_stream(spark, bronze, read_table(spark, base_dir, "message_vectors"), root,
                       os.path.join(root, "checkpoint"), every)
    return spark.read.parquet(os.path.join(root, "vectors")).select("vec_id", "id", "embedding")
