"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  The leaves of a group (a source, say) are put in order and
joined in runs of 16, level by level, until one digest is left; the groups'
digests are joined the same way into the root.  Every node is stored as a row
with its parent and the digests of its children.

A proof is checked from below: a recursive query climbs from each run of leaves
to the root, takes along the digests beside its way, and folds the received
leaves with them.  Leaves of one run have the same way above it, so they climb
as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslog.functions.ranking import with_global_rank
from opslog.session import work_dir

FANOUT = 16


def row_digest(*values: Column) -> Column:
    """Digest of a row: for each value ``-`` if it is null, else its bytes, a colon and itself."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)).cast("binary"), 256)


def _beside(children: str, place: str) -> tuple[str, str]:
    """SQL for the digests before and after the one at ``place`` (from 0)."""
    return (f"array_join(slice({children}, 1, {place}), '')",
            f"array_join(slice({children}, {place} + 2, {FANOUT}), '')")


def _node_id(tree: Column | str, level: int, at: Column) -> Column:
    tree = F.lit(tree) if isinstance(tree, str) else tree.cast("string")
    return F.concat_ws("/", tree, F.lit(str(level)), at.cast("string"))


def _run(at: str = "at") -> Column:
    return F.floor(F.col(at) / FANOUT).cast("long")


def _digest_of(children: Column) -> Column:
    return F.sha2(F.array_join(children, "").cast("binary"), 256)


def _write_levels(nodes: DataFrame, path: str, top: Column | None, place: Column) -> list[DataFrame]:
    """Join the nodes of each tree level by level, and link every node to its parent.

    ``nodes`` has ``tree``, ``at``, the ``count`` of the tree's nodes on this
    level, ``digest`` and ``children``.  ``top`` and ``place`` link a tree's last node.
    """
    spark, levels = nodes.sparkSession, []
    name = F.col("tree")
    while True:
        level = len(levels) + 1
        nodes.write.parquet(f"{path}-{level}")
        nodes = spark.read.parquet(f"{path}-{level}")
        more = F.col("count") > 1
        levels.append(nodes.select(
            "*", _node_id(name, level, F.col("at")).alias("node"),
            F.when(more, _node_id(name, level + 1, _run())).otherwise(top).alias("parent"),
            F.when(more, F.col("at") % FANOUT).otherwise(place).cast("int").alias("place")))
        if nodes.where(more).isEmpty():
            return levels
        nodes = nodes.where(more).groupBy("tree", _run().alias("run")).agg(
            F.ceil(F.first("count") / FANOUT).cast("long").alias("count"),
            F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("c")).select(
            "tree", F.col("run").alias("at"), "count", _digest_of(F.col("c.digest")).alias("digest"),
            F.col("c.digest").alias("children"))


def build_manifest(rows: DataFrame, path: str, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> None:
    """Write the manifest of ``rows`` under ``path``, a folder that doesn't exist yet.

    ``rows`` has the digest ``leaf`` of each row.  Groups are ordered by name
    (null first, then by bytes), leaves by ``order`` (null first) and, where it
    is the same, by digest; repeated rows are leaves of their own.  Writes

    - ``runs``: up to 16 leaves each, with all columns of ``rows``, the node made
      of them, and the digest ``subroot`` of their group
    - ``nodes``: every node with its ``parent``, its ``place`` among the parent's
      children, its ``digest`` and its ``children``'s digests; the root has no parent

    Without rows both are empty.
    """
    spark = rows.sparkSession
    held = rows.select(F.col(group).alias("_group"), F.col(order).alias("_order"), F.col(leaf).alias("digest"),
                       F.struct("*").alias("row"))
    ranked = with_global_rank(held, [F.asc_nulls_first("_group"), F.asc_nulls_first("_order"), F.col("digest")],
                              "_at", start=0, dtype="long")
    groups = ranked.groupBy("_group").agg(F.min("_at").alias("_start"), F.count("*").alias("_leaves"))
    # A written table has a known size: Spark sends it to all tasks while it is small, and joins by group beyond that.
    with_global_rank(groups, [F.asc_nulls_first("_group")], "tree", start=0, dtype="long").write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups").withColumnRenamed("_group", "_name")
    several = groups.count() > 1
    placed = ranked.join(groups, F.col("_group").eqNullSafe(F.col("_name"))).withColumn("at", F.col("_at") - F.col("_start"))
    first = placed.groupBy("tree", _run().alias("run")).agg(
        F.first("_leaves").alias("leaves"), F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("c"))
    # A lone leaf is no part of a run: it stands for its group as it is.
    first = first.select("tree", F.col("run").alias("at"), F.ceil(F.col("leaves") / FANOUT).cast("long").alias("count"),
                         F.when(F.col("leaves") == 1, F.col("c")[0]["digest"]).otherwise(_digest_of(F.col("c.digest"))).alias("digest"),
                         F.col("c.digest").alias("children"), "leaves", F.col("c.row").alias("rows"))
    above = _node_id("root", 1, _run("tree")) if several else F.lit(None)
    levels = _write_levels(first, f"{path}/group-level", above, F.col("tree") % FANOUT)
    made = ["node", "parent", "place", "digest", "children"]
    nodes = levels[0].select(made)
    for level in levels[1:]:
        nodes = nodes.union(level.select(made))
    last = levels[0].where("count = 1").select("tree", "digest")
    for level in levels[1:]:
        last = last.union(level.where("count = 1").select("tree", "digest"))
    if several:
        subroots = last.withColumns({"at": F.col("tree"), "tree": F.lit("root")}).crossJoin(
            F.broadcast(groups.agg(F.count("*").alias("count"))))
        tops = subroots.groupBy("tree", _run().alias("run")).agg(
            F.ceil(F.first("count") / FANOUT).cast("long").alias("count"),
            F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("c")).select(
            "tree", F.col("run").alias("at"), "count", _digest_of(F.col("c.digest")).alias("digest"),
            F.col("c.digest").alias("children"))
        for level in _write_levels(tops, f"{path}/root-level", F.lit(None), F.lit(0)):
            nodes = nodes.union(level.select(made))
    nodes.write.parquet(f"{path}/nodes")
    last.withColumnRenamed("digest", "subroot").write.parquet(f"{path}/subroots")
    (levels[0].join(spark.read.parquet(f"{path}/subroots"), "tree")
     .select("node", "parent", "place", "leaves", "children", "rows", "subroot").write.parquet(f"{path}/runs"))


_CLIMB = """
WITH RECURSIVE climb AS (
    SELECT node AS run, parent, place, folded, '' AS beside FROM {{start}}
    UNION ALL
    SELECT run, above.parent, above.place,
           transform(folded, x -> sha2(concat({0}, x, {1}), 256)), concat(beside, {0}, {1})
    FROM climb JOIN {{nodes}} AS above ON above.node = climb.parent)
SELECT run, folded, beside FROM climb WHERE parent IS NULL""".format(*_beside("above.children", "climb.place"))


def verify_rows(spark: SparkSession, path: str, received: str = "received") -> DataFrame:
    """Fold the digest ``received`` of each row of a manifest with the digests beside its way to the root.

    ``received`` is a column of the rows that the manifest was built of.  Returns
    those columns, ``subroot``, ``root``, ``proof_sha256`` (digest of all digests
    beside the way, from the leaf's neighbours up), ``folded_root`` and
    ``verified``: whether it is the root.
    """
    nodes, runs = spark.read.parquet(f"{path}/nodes"), spark.read.parquet(f"{path}/runs")
    before, after = _beside("children", "i")
    fold = f"transform(rows.{received}, (x, i) -> if(leaves = 1, x, sha2(concat({before}, x, {after}), 256)))"
    start = runs.select("node", "parent", "place", F.expr(fold).alias("folded"))
    root = nodes.where("parent IS NULL").select("digest").first()
    # The query runs here, as Spark by default ends a recursion after a million rows.
    limit, at = "spark.sql.cteRecursionRowLimit", work_dir(spark, "proofs")
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        spark.sql(_CLIMB, start=start, nodes=nodes.select("node", "parent", "place", "children")).write.parquet(at)
    finally:
        spark.conf.set(limit, usual)
    found = runs.join(spark.read.parquet(at), F.col("node") == F.col("run"))
    each = found.select("children", "folded", "beside", "subroot", F.posexplode("rows").alias("i", "row"))
    return each.select("row.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"),
                       F.expr(f"sha2(concat({before}, {after}, beside), 256)").alias("proof_sha256"),
                       F.expr("folded[i]").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
