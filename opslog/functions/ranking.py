"""Global ranks and dense ids without a single-partition window.

A window with no PARTITION BY moves every row into one task.  Here the data
is range-sorted across many partitions, each row gets its position within its
partition, and a small table of per-partition counts (one row per partition,
so bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslog.session import checkpoint_root

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                     start: int = 1, dtype: str = "int") -> DataFrame:
    """Add ``name`` = position of each row in ``order`` (which must be a total order).

    The sorted rows are checkpointed to the shared checkpoint folder so the
    per-partition counts and the numbering see the very same partitions.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_rid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_rid"), _LOW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    pos = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_MASK)) + F.lit(start)
    return ranked.withColumn(name, pos.cast(dtype)).drop("_rid", "_part", "_offset")


def with_dense_ids(df: DataFrame, key: str, name: str, offset: Column | int = 0,
                   max_buckets: int = 16384) -> DataFrame:
    """Add ``name`` = offset + 0-based rank of the unique integer ``key``.

    Rows are cut into key ranges of equal width; since keys are unique, a range
    of width w holds at most w rows, so every window partition is bounded.  The
    per-range counts (at most ``max_buckets`` rows) are prefix-summed and
    broadcast.
    """
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // max_buckets))
    bucket = F.floor((F.col(key) - F.lit(lo)) / F.lit(width)).cast("long")
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    base = offset if isinstance(offset, Column) else F.lit(offset)
    return (keyed.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (base + F.col("_before") + within).cast("bigint"))
            .drop("_bucket", "_before"))
