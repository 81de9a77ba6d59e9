"""Tables published as complete versions, so that readers never see a half-written one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the version folders under ``path``, and whether each was written to its end."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
    found = [n for n in names if n.startswith("version=")]
    done = {n: fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS")) for n in found}
    return {int(n.removeprefix("version=")): bool(ok) for n, ok in done.items()}


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``path`` and read it back.

    Earlier versions stay as they are, so ``rows`` may be made from them, and
    ``current`` returns them until the new one is complete.
    """
    spark = rows.sparkSession
    at = f"{path}/version={max(_versions(spark, path), default=0) + 1}"
    rows.write.mode("errorifexists").parquet(at)
    return spark.read.parquet(at)


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of the table at ``path``, or None."""
    done = [n for n, ok in _versions(spark, path).items() if ok]
    return spark.read.parquet(f"{path}/version={max(done)}") if done else None
