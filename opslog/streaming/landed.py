"""The messages table and its vector index, kept current from landed JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslog.functions.ranking import with_global_rank
from opslog.operators.clean import silver_messages
from opslog.operators.search import embed_texts
from opslog.sources.files import BRONZE_SCHEMA
from opslog.streaming.common import read_batches_before, run_stream


def one_record(line: Column, schema: T.StructType = BRONZE_SCHEMA) -> Column:
    """The record of a line that is one complete JSON object, else null.

    Read as the only item of a list: a line with two objects, or with anything
    behind its object, would otherwise pass for its first one.
    """
    items = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(schema))
    return F.when(line.rlike(r"\A\s*\{") & (F.size(items) == 1), items[0])


def landed_lines(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of the JSON-lines files under ``folder``, nested ones too, as a stream with the ``file`` of each."""
    reader = (spark.readStream.schema("value string").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.{jsonl,json}"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.text(folder).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


def start_landed_stream(lines: DataFrame, root: str, checkpoint: str, every: str | None = "30 seconds", encoder=None):
    """Append each batch's messages, their vectors and its damaged lines to tables under ``root``.

    Vector ids go on from the batches before.  Every table has one folder for each
    batch, and a batch that runs again gives the same rows and ids and replaces
    its own folders, so a restart neither loses nor repeats anything.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def land(rows: DataFrame, table: str) -> None:
            rows.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")

        earlier = read_batches_before(spark, f"{root}/vectors", batch_id, "vec_id BIGINT")
        read = batch.where(F.trim("line") != "").withColumn("record", one_record(F.col("line")))
        order = [F.col("record.seq"), F.col("file"), F.sha2("line", 256)]
        rows = with_global_rank(read.where("record is not null"), order, "vec_id",
                                start=earlier.count() if earlier is not None else 0, dtype="bigint")
        messages = silver_messages(rows.select("record.*", "vec_id"), keep=("vec_id",))
        land(read.where("record is null").select("line", "file"), "damaged")
        land(messages, "messages")
        land(embed_texts(messages.select("vec_id", "id", "body"), "body", encoder=encoder).drop("body"), "vectors")

    return run_stream(lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), every)
