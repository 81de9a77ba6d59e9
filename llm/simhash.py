"""Near-duplicate groups from 64-bit SimHash fingerprints.

Links are found by pigeonring filtering.  The bits of a fingerprint form a ring
of segments.  If two fingerprints differ in at most ``distance`` bits, then from
some segment on, every chain of ``l`` consecutive segments differs in at most
``l * distance / segments`` bits.  While that budget is below one, the chain
must agree exactly, so its bits serve as a join key; longer chains prune the
pairs that the join makes before the full Hamming distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.components import component_roots
from llm.hashing import texts
from opslog.session import checkpoint_root


def fingerprint(data: bytes, words: int = 3) -> int:
    """SimHash over the shingles of ``words`` words, repeats included; 0 for a text without words."""
    own = data.lower().split()      # of bytes: ASCII letters and ASCII white space only
    if not own:
        return 0
    joined = b" ".join(own)
    end = np.cumsum([len(w) + 1 for w in own]) - 1
    start = [0, *(end[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(start, end[min(words, len(own)) - 1:].tolist())], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Columns of ``docs`` other than ``text``, and ``_fingerprint`` as a signed long."""
    others = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("_row"),
                       F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.tobytes(), words) for x in texts(batch, "_text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(found.view(np.int64))],
                                             ["_row", "_fingerprint"])

    schema = f"_row {rows.schema['_row'].dataType.simpleString()}, _fingerprint long"
    return rows.mapInArrow(run, schema).select("_row.*", "_fingerprint").drop("_")


def _chain_masks(segments: int) -> list[tuple[int, list[int]]]:
    """For each segment, where it starts, and the widths of the chains that start there."""
    edges = [round(i * 64 / segments) for i in range(segments + 1)]
    widths = [b - a for a, b in zip(edges, edges[1:])]
    return [(edges[i], np.cumsum([widths[(i + j) % segments] for j in range(segments)]).tolist())
            for i in range(segments)]


def _turned(value: Column, start: int) -> Column:
    """The bits of ``value`` read around the ring from ``start`` on."""
    if not start:
        return value
    return F.shiftrightunsigned(value, start).bitwiseOR(F.shiftleft(value, 64 - start))


def _low_bits(value: Column, width: int) -> Column:
    return value if width == 64 else value.bitwiseAND(F.lit((1 << width) - 1))


def near_links(prints: DataFrame, distance: int = 2, segments: int = 5, crowded: int = 256) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``distance`` bits of one another.

    ``prints`` has a column ``_fingerprint`` without repeats.  Where more than
    ``crowded`` fingerprints share a chain, listing their pairs would grow with
    the square of their number.  Those fingerprints are linked by way of the
    values one flipped bit away (for ``distance`` 2: two fingerprints are within
    2 bits if and only if they meet at such a value), which needs 65 rows for
    each; every link that the pairs would give is also given, if not directly,
    then by way of others.
    """
    exact = max(n for n in range(1, segments + 1) if n * distance < segments)
    chains = _chain_masks(segments)
    keys = [F.struct(F.lit(i).alias("chain"), _low_bits(_turned(F.col("_fingerprint"), start), widths[exact - 1]).alias("key"))
            for i, (start, widths) in enumerate(chains)]
    rows = prints.select("_fingerprint", F.inline(F.array(*keys)))
    sizes = rows.groupBy("chain", "key").count().where("count > 1").checkpoint()
    shared = rows.join(sizes, ["chain", "key"]).checkpoint()
    few = shared.where(F.col("count") <= crowded).drop("count")
    left, right = few.withColumnRenamed("_fingerprint", "a"), few.withColumnRenamed("_fingerprint", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for i, (start, widths) in enumerate(chains):
        turned, own = _turned(differ, start), F.col("chain") == i
        for n in range(exact + 1, segments + 1):
            own = own & (F.bit_count(_low_bits(turned, widths[n - 1])) <= n * distance // segments)
        within = within | own
    links = left.join(right, ["chain", "key"]).where((F.col("a") < F.col("b")) & within).select("a", "b")
    if sizes.where(F.col("count") > crowded).isEmpty():
        return links.distinct()
    many = shared.where(F.col("count") > crowded).select("_fingerprint").distinct()
    return links.union(_links_by_flips(many, distance)).distinct()


def _links_by_flips(prints: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints that meet at a value at most ``distance / 2`` flipped bits from each."""
    if distance != 2:
        raise ValueError("crowded chains are supported for a distance of 2 bits")
    own = F.col("_fingerprint")
    around = F.array(own, *(own.bitwiseXOR(F.lit((1 << i) - ((1 << 64) if i == 63 else 0))) for i in range(64)))
    # At most 65 fingerprints meet at one value, so the lists are short.
    met = (prints.select("_fingerprint", F.explode(around).alias("value"))
           .groupBy("value").agg(F.sort_array(F.collect_list("_fingerprint")).alias("all")).where(F.size("all") > 1))
    return met.select(F.col("all")[0].alias("a"), F.explode(F.slice("all", 2, 64)).alias("b"))


def near_duplicates(docs: DataFrame, text: str = "text", row_id: str = "doc_id",
                    words: int = 3, distance: int = 2) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the least id that can be reached over links of at most
    ``distance`` differing bits, the row's own included.  Null and empty texts
    have the fingerprint 0 and are linked like any other.  Rows without an id
    get the component of their fingerprint; it is null if no row there has an id.
    """
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprints(docs.select(F.col(row_id), F.col(text).alias("_text")), "_text", words).checkpoint()
    prints = rows.groupBy("_fingerprint").agg(F.min(row_id).alias("_first")).checkpoint()
    roots = component_roots(near_links(prints.select("_fingerprint"), distance))
    placed = prints.join(roots, F.col("_fingerprint") == F.col("node"), "left").select(
        "_fingerprint", "_first", F.coalesce("root", "_fingerprint").alias("_root")).checkpoint()
    least = placed.groupBy("_root").agg(F.min("_first").alias("component_id")).checkpoint()
    # Written first, so that a fingerprint shared by very many rows can be split in the join.
    components = placed.join(least, "_root").select("_fingerprint", "component_id").checkpoint()
    return rows.join(components, "_fingerprint").select(
        row_id, F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
