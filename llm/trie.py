"""Prefix trie of conversations: how many share each beginning, and what sharing it saves.

A conversation is the sequence of digests of its turns.  Sorted, conversations
with a common beginning stand side by side, and the turns that neighbours have
in common are the edges of a union-find.  Edges are taken by falling depth:
joining two components makes (or widens) the branching node at that depth, and
the turns between a component's former top and the new node become nodes with
the same members.

Each task does this for its own range of the order.  Nodes on its first and last
path may go on in the neighbouring ranges, so these two paths are all that it
leaves open, contracted to one row each with what hangs from them.  The same
step then runs over the rows left open, until one range is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslog.session import work_dir

WIDTH = 16              # bytes of a turn's digest
RANGE = 1 << 13         # paths that a task joins at once, about
NO_ENDS = hashlib.sha256(b"").hexdigest()

# What is known of a node on a path so far: members, the least of them, children, leaves and bytes saved below.
_PARTS = "parts array<struct<depth:int, n:long, conv:long, children:long, leaves:long, saved:long, ends:string>>"
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, own binary, parent binary")
_PATHS = f"path binary, sizes array<long>, {_PARTS}"


def turn_digest(role: Column, text: Column) -> Column:
    """``WIDTH`` bytes, in hexadecimal digits, that stand for a turn; role and text can't run into each other."""
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.sha2(whole.cast("binary"), 256), 1, 2 * WIDTH)


def distinct_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns once, with its members' number, the least of them and a digest of all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = turns.select("conv_id", F.struct("turn", turn_digest(role, text).alias("digest"),
                                           F.octet_length(text).cast("long").alias("size")).alias("t"))
    paths = own.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))
    every = conversations.distinct().join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes"))
    at = work_dir(turns.sparkSession, "paths")
    every.withColumn("key", F.substring(F.unhex(F.sha2("path", 256)), 1, WIDTH)).write.parquet(at)
    every = turns.sparkSession.read.parquet(at)
    once = every.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv"), F.min("path").alias("path"),
                                    F.min("sizes").alias("sizes"))
    # Ids are joined to long strings where they lie in order; only these meet in the task of a very common path.
    joined = (every.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
              .mapInArrow(_joined_ids, "key binary, first long, ids string"))
    ends = (joined.repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(_digests_of_ids, "key binary, ends string"))
    part = F.struct(F.expr(f"int(length(path) / {WIDTH})").alias("depth"), "n", "conv", F.lit(0).cast("long").alias("children"),
                    F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"), "ends")
    return once.join(ends, "key").select("path", "sizes", F.array(part).alias("parts"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with one key as one row each: the first id, and all ids joined by commas."""
    for batch in batches:
        keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1])]
        if keys:
            parts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array([keys[a] for a in cuts], pa.binary()),
                                              pa.array([ids[a] for a in cuts], pa.int64()), pa.array(parts)],
                                             ["key", "first", "ids"])


def _digests_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of a key, read part by part."""
    key, digest = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if own == key:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = own, hashlib.sha256(ids.encode())
        yield _ends(done)
    if digest:
        yield _ends([(key, digest.hexdigest())])


def _ends(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())],
                                      ["key", "ends"])


class _Node:
    """A node in the making: sums over its members so far, and its finished children that wait for its id."""
    __slots__ = ("n", "conv", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self) -> None:
        self.n = self.children = self.leaves = self.saved = 0
        self.conv = self.ends = None
        self.waiting: list[list] = []

    def add(self, other: _Node | dict) -> None:
        """Count what another part of the same node holds."""
        own = other if isinstance(other, dict) else {k: getattr(other, k) for k in self.__slots__[:-1]}
        for name in ("n", "children", "leaves", "saved"):
            setattr(self, name, getattr(self, name) + own[name])
        self.conv = min((c for c in (self.conv, own["conv"]) if c is not None), default=None)
        self.ends = self.ends or own["ends"]
        if isinstance(other, _Node):
            few, many = sorted((self.waiting, other.waiting), key=len)
            many.extend(few)
            self.waiting = many


class _Component:
    """Neighbouring paths that share their first ``depth`` turns; ``node`` is the one at that depth."""
    __slots__ = ("first", "last", "depth", "node", "above")

    def __init__(self, at: int, depth: int, parts: dict[int, dict]) -> None:
        self.first = self.last = at
        self.depth, self.above, self.node = depth, parts, _Node()
        if depth in parts:
            self.node.add(parts.pop(depth))


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // WIDTH
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(differ.argmax()) // WIDTH


def join_paths(paths: list[tuple[bytes, list[int], list[dict]]], whole: bool, named: bool) -> tuple[list[list], list[tuple]]:
    """Nodes of the trie of sorted ``paths``, and the paths that stay open unless these are the ``whole`` trie.

    ``named``: give each node a key, by which children that were finished earlier find it.
    """
    nodes: list[list] = []
    end = len(paths) - 1
    open_parts: dict[int, list[dict]] = {0: [], end: []}
    of = [_Component(i, len(sizes), {p["depth"]: p for p in parts}) for i, (_, sizes, parts) in enumerate(paths)]

    def climb(c: _Component, to: int) -> None:
        """Finish the nodes of a component down to the one at depth ``to``."""
        path, sizes, _ = paths[c.first]
        while c.depth > to:
            up = _Node()
            if c.depth - 1 in c.above:
                up.add(c.above.pop(c.depth - 1))
            finish(c, path, sizes, up)
            c.node, c.depth = up, c.depth - 1

    def finish(c: _Component, path: bytes, sizes: list[int], up: _Node | None) -> None:
        node, depth = c.node, c.depth
        if not whole and (c.first == 0 or c.last == end):
            # It may have more members in the neighbouring ranges.
            own = path[:WIDTH * depth]
            for row in node.waiting:
                row[-1] = hashlib.blake2b(own, digest_size=WIDTH).digest()
            open_parts[0 if c.first == 0 else end].append(
                {"depth": depth} | {k: getattr(node, k) for k in _Node.__slots__[:-1]})
            return
        saved = node.saved + (node.n - 1) * (sizes[depth - 1] if depth else 0)
        leaves = node.leaves if node.children else 1
        for row in node.waiting:
            row[2] = node.conv
        row = [node.conv, depth, None, node.n, node.children, leaves, saved, node.ends or NO_ENDS,
               hashlib.blake2b(path[:WIDTH * depth], digest_size=WIDTH).digest() if named else None, None]
        nodes.append(row)
        if up:
            up.n, up.children, up.leaves, up.saved = up.n + node.n, up.children + 1, up.leaves + leaves, up.saved + saved
            up.conv = node.conv if up.conv is None else min(up.conv, node.conv)
            up.waiting.append(row)

    shared = np.array([shared_turns(a[0], b[0]) for a, b in zip(paths, paths[1:])], np.int64)
    leader = list(range(len(paths)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    for i in np.argsort(-shared, kind="stable").tolist():
        left, right = find(i), find(i + 1)
        a, b = of[left], of[right]
        climb(a, int(shared[i]))
        climb(b, int(shared[i]))
        a.node.add(b.node)
        a.last = b.last
        few, many = sorted((a.above, b.above), key=len)
        for depth, part in few.items():
            if depth in many:
                both = _Node()
                both.add(many[depth])
                both.add(part)
                part = {"depth": depth} | {k: getattr(both, k) for k in _Node.__slots__[:-1]}
            many[depth] = part
        a.above, leader[right], of[right] = many, left, None
    top = of[find(0)]
    climb(top, 0)
    finish(top, paths[0][0], paths[0][1], None)
    return nodes, [] if whole else [(*paths[i][:2], parts) for i, parts in open_parts.items() if parts]


def _trie_rows(whole: bool, named: bool, size: int):
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                        ("ends_sha256", pa.string()), ("own", pa.binary()), ("parent", pa.binary())])
    part = pa.struct([("depth", pa.int32()), *((n, pa.int64()) for n in ("n", "conv", "children", "leaves", "saved")),
                      ("ends", pa.string())])
    paths = pa.schema([("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("parts", pa.list_(part))])

    def rows(held: list) -> Iterator[pa.RecordBatch]:
        nodes, left = join_paths(held, whole, named)
        for at in range(0, len(nodes), 10_000):
            columns = [pa.array(c, f.type) for c, f in zip(zip(*nodes[at:at + 10_000]), schema)]
            nothing = [pa.nulls(len(columns[0]), f.type) for f in paths]
            yield pa.RecordBatch.from_arrays([*columns, *nothing], [*schema.names, *paths.names])
        if left:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*left), paths)]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(left), f.type) for f in schema), *columns],
                                             [*schema.names, *paths.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            held += zip(*(batch.column(c).to_pylist() for c in paths.names))
            if len(held) >= size and not whole:
                yield from rows(held)
                held = []
        if held:
            yield from rows(held)
    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: int = RANGE) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id``, ``turn`` (their order), ``role`` and ``text``; a
    null role or text is empty.  ``conversations`` may list further ``conv_id``
    without turns.  Turns with equal ``turn`` are ordered by their digests; rows
    without a ``conv_id`` are left out, other columns are ignored, and an empty
    table gives an empty result.  A conversation's digests (24 bytes a turn) must
    fit into one task; its texts need not.

    ``conv_id`` is the least member, ``parent_conv_id`` that of the node above,
    ``n_convs`` the number of members, ``n_children`` and ``n_leaves`` count the
    nodes right below and the childless ones in the subtree, ``saved_tokens``
    adds up over the subtree what one shared copy of each node's last text saves
    (in bytes), and ``ends_sha256`` digests the ids of the members that end here.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id is not null")
    every = turns.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.select("conv_id").where("conv_id is not null"))
    paths = distinct_paths(turns, every)
    done, whole = [], False
    while not whole:
        at = work_dir(spark, "open-paths")
        paths.write.parquet(at)
        paths = spark.read.parquet(at)
        count = paths.count()
        whole = count <= size
        dealt = paths.repartition(1) if whole else paths.repartitionByRange(-(-count // size), "path")
        at = work_dir(spark, "trie")
        dealt.sortWithinPartitions("path").mapInArrow(_trie_rows(whole, bool(done), size), f"{_NODES}, {_PATHS}").write.parquet(at)
        found = spark.read.parquet(at)
        done.append(found.where("depth is not null").drop("path", "sizes", "parts"))
        paths = found.where("path is not null").select("path", "sizes", "parts")
    nodes = reduce(DataFrame.union, done)
    # A finished node below an open path learns its parent's id once that is finished too.
    above = nodes.where("own is not null").select(F.col("own").alias("parent"), F.col("conv_id").alias("_above"))
    late = nodes.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("_above"))
    names = [c.split()[0] for c in _NODES.split(", ")[:-2]]
    return nodes.where("parent is null").select(names).union(late.select(names))
