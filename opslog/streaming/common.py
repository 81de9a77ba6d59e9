"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_batches_before(spark: SparkSession, path: str, batch_id: int,
                        schema: str) -> DataFrame | None:
    """Rows of batch folders ``path/batch=<n>`` with n < batch_id, or None.

    ``schema`` names the columns to read, so that a folder in which a first
    batch broke off before it wrote a file reads as empty.
    """
    if not path_exists(spark, path):
        return None
    df = spark.read.schema(f"{schema}, batch BIGINT").parquet(path)
    return df.where(df["batch"] < batch_id).drop("batch")


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a fixed schema, optionally limited to matching files.

    A matching folder, as Spark writes a table, is read with all files in it.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if file_glob:
        folder = f"{folder}/{file_glob}"
    return reader.parquet(folder)


def run_stream(writer, trigger_every: str | None):
    """Start a stream; ``None`` processes what is available now and stops."""
    if trigger_every is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger_every).start()
