"""Assign records to shards by way of fixed virtual slots.

A record's slot is a hash of its values and never changes.  Which shard holds a
slot is written in a small versioned map.  Rebalancing adds up the bytes of each
slot and edits the map: only the slots that it moves change their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opslog.session import checkpoint_root

SLOTS = 8192


def slot_of(*values: Column) -> Column:
    """The virtual slot of a record, from 0 to ``SLOTS`` - 1."""
    return F.pmod(F.xxhash64(*values), F.lit(SLOTS)).cast("int")


def slot_bytes(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> np.ndarray:
    """Bytes in each slot; at most ``SLOTS`` sums come to the driver."""
    found = np.zeros(SLOTS, np.int64)
    for row in records.groupBy(slot).agg(F.sum(size).alias("bytes")).collect():
        found[row[slot]] = row["bytes"] or 0
    return found


def rebalance(shards: np.ndarray, loads: np.ndarray, count: int) -> np.ndarray:
    """Edit a slot-to-shard map so that ``count`` shards hold about as many bytes each.

    Moves one slot at a time from the fullest to the emptiest shard, the one
    that comes closest to evening them out, until no move helps.  Shards beyond
    those in the map start empty.
    """
    shards = shards.copy()
    full = np.bincount(shards, loads, count).astype(np.int64)
    while True:
        high, low = int(full.argmax()), int(full.argmin())
        apart = full[high] - full[low]
        slots = np.flatnonzero((shards == high) & (loads > 0) & (loads < apart))
        if not len(slots):
            return shards
        slot = slots[np.abs(2 * loads[slots] - apart).argmin()]
        shards[slot] = low
        full[high] -= loads[slot]
        full[low] += loads[slot]


def write_map(spark: SparkSession, path: str, version: int, shards: np.ndarray) -> None:
    """Store one version of the map; fails if the version is there already."""
    rows = spark.createDataFrame([(i, int(s)) for i, s in enumerate(shards)], "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the map: virtual_slot, shard."""
    return spark.read.parquet(f"{path}/version={version}")


def shard_records(records: DataFrame, path: str, count: int, size: str = "size") -> DataFrame:
    """Add ``virtual_slot``, ``shard`` (0 to ``count`` - 1, near equal in bytes) and ``slot``.

    ``slot`` is the record's place in its shard, from 0 without gaps.  The map is
    kept under ``path``: version 1 deals the slots out evenly, version 2 is
    balanced by their bytes.  Equal rows share a slot; nulls are hashed like values.
    Columns of ``records`` named like the new ones are replaced.
    """
    spark = records.sparkSession
    records = records.drop("virtual_slot", "shard", "slot")
    checkpoint_root(spark)
    rows = (records.withColumn("virtual_slot", slot_of(*(F.col(f"`{c}`") for c in records.columns)))
            .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    even = np.arange(SLOTS) % count
    write_map(spark, path, 1, even)
    write_map(spark, path, 2, rebalance(even, slot_bytes(rows, size=size), count))
    placed = rows.join(F.broadcast(read_map(spark, path, 2)), "virtual_slot").withColumn("_part", F.shiftright("_at", 33))
    # Places are counted within each partition of the written rows, then shifted by what stands before it.
    before = placed.groupBy("_part", "shard").count().withColumn("_before", F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    own = F.row_number().over(Window.partitionBy("_part", "shard").orderBy("_at"))
    return (placed.withColumn("_own", own).join(before.drop("count"), ["_part", "shard"])
            .withColumn("slot", F.col("_own") + F.col("_before") - 1).drop("_part", "_own", "_before", "_at"))
