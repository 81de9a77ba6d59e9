"""Tables kept in parts, such as days or key buckets, where an update writes just the parts it changes.

An update writes its parts into a folder of its own and then publishes a new list
of where each part of each table lies.  Readers follow the latest complete list:
they see all of an update or nothing of it, and one that was cut off changed nothing
and can run again.  Files of other parts stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslog.sources.files import by_output_keys
from opslog.sources.versions import current, publish


def part_name(value: Column) -> Column:
    """The folder name of a part given by a date or a whole number; null has one of its own."""
    return F.coalesce(value.cast("string"), F.lit("none"))


def listed_parts(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    """The folder of each (table, part) under ``root``: one entry for each part, whatever its size."""
    found = current(spark, f"{root}/parts")
    return {(r["table"], r["part"]): r["folder"] for r in found.collect()} if found is not None else {}


def read_parts(spark: SparkSession, root: str, table: str, only: Collection[str] | None = None) -> DataFrame | None:
    """A table's rows, or those of the parts named in ``only``; None if there are none."""
    at = [f"{root}/{folder}" for (name, part), folder in sorted(listed_parts(spark, root).items())
          if name == table and (only is None or part in only)]
    return spark.read.parquet(*at) if at else None


def replace_parts(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, Column]]) -> None:
    """Publish new contents for the parts that the given rows belong to, in all tables at once.

    ``tables`` has for each table the rows, which must be all rows that those
    parts shall hold, and the column that names a row's part.
    """
    listed, update = listed_parts(spark, root), uuid.uuid4().hex
    for table, (rows, part) in tables.items():
        at = f"updates/{update}/{table}"
        by_output_keys(rows.withColumn("_part", part_name(part)), "_part").write.partitionBy("_part").parquet(f"{root}/{at}")
        files = spark.read.schema("_part string").parquet(f"{root}/{at}")
        listed |= {(table, r["_part"]): f"{at}/_part={r['_part']}" for r in files.distinct().collect()}
    rows = [(table, part, folder) for (table, part), folder in listed.items()]
    publish(spark.createDataFrame(rows, "table string, part string, folder string").coalesce(1), f"{root}/parts")
