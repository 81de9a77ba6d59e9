"""Find byte strings of a given length that occur more than once in a corpus.

Three steps keep the work in proportion to the text:

1. *Anchors.*  Every window of ``length`` bytes names one of its grams (the one
   with the smallest hash), so two equal windows name the same gram.  Windows
   whose gram occurs once in the corpus cannot repeat and are done.
2. *Stretches.*  Neighbouring windows with the same anchor form one stretch of
   text.  Equal stretches are sent once, with a mark if they have copies.
3. *Interval expansion.*  All stretches with one anchor meet in one block.  A
   Burrows-Wheeler transform of the block is extended backwards, breadth first:
   level ``l`` visits the intervals of strings of ``l`` bytes and so finds every
   place where neighbouring suffixes share exactly ``l`` bytes.  It stops at
   ``length``; suffixes not told apart by then share at least ``length`` bytes.

Stretches of an anchor with very many occurrences go to no block, so no task
grows with the number of texts that share a passage.  Their windows are compared
by counting hashes, range by range: of the windows that hold the anchor at
neighbouring places, none repeats if the bytes they all share occur once, and all
do if the bytes that they cover together occur again.  Only the other ranges, as
at the edge of a passage, are cut into smaller ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.hashing import BASE, MASK, U, mix, spans, texts
from opslog.session import checkpoint_root, work_dir

GRAM = 48            # bytes of an anchor's gram
PIECE = 1 << 23      # windows of one text looked at in one go
BLOCK = 60_000       # suffixes after which a block is closed
HEAD = 8             # symbols that the sort compares for the first levels of the expansion
HOT = 4096           # occurrences from which an anchor's windows are compared by counting
WIDTHS = (32, 8, 1)  # windows in a range that is counted, from the first step to the last
CONTENTS = "_group long, _id long, _twice int, _offset int, _bytes binary"


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes, from hashes of runs of 1, 2, 4, ... bytes."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, U)
    run, width, power = data.astype(U), 1, BASE
    out, done = None, 0
    while True:
        if size & width:
            out = run if out is None else out[:len(data) - done - width + 1] * U(power) + run[done:]
            done += width
        if done == size:
            return mix(out[:count])
        run = run[:-width] * U(power) + run[width:]
        width, power = 2 * width, power * power & MASK


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def stretches(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first window, number of windows and anchor offset of each stretch of one text."""
    return _stretches(data, length, gram)[:4]


def _stretches(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The stretches of one text, and whether windows of one stretch may equal each other.

    Equal windows that share an anchor lie in periodic text, so the first window holds its gram twice.
    """
    found = []
    reach = length - gram + 1
    for at in range(0, len(data) - length + 1, PIECE):
        hashes = gram_hashes(data[at:at + PIECE + length - 1], gram)
        places = np.arange(len(hashes), dtype=U)
        # The last of the smallest grams of each window.
        least = sliding_min((hashes & U(~0xFFFFFF & MASK)) | (U(0xFFFFFF) - places), reach)
        last = (U(0xFFFFFF) - (least & U(0xFFFFFF))).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], least[1:] >> U(24) != least[:-1] >> U(24))))
        # An anchor is kept while it is in the window; an equal gram takes over only then.
        starts, now, end = [first], first, np.append(first[1:], len(least))
        while len(now):
            later = last[now] + 1
            now, end = later[later < end], end[later < end]
            starts.append(now)
        first = np.sort(np.concatenate(starts))
        end = np.append(first[1:], len(least))
        anchor = last[first]
        before = np.minimum.reduceat(hashes, np.stack([first, anchor], 1).ravel())[::2]
        periodic = (before >> U(24) == hashes[anchor] >> U(24)) & (anchor > first) & (end - first > 1)
        found.append((hashes[anchor], first + at, end - first, anchor - first, periodic))
    if not found:
        return np.zeros(0, U), *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found))


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(U, copy=False).view(np.int64)


def _content_ids(data: np.ndarray, first: np.ndarray, size: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """A 64-bit id of each stretch's bytes together with its anchor's place in it."""
    value = spans(data.astype(U) + U(1), first, first + size)
    return mix(value + (size * 1024 + offset).astype(U))


# One number for a stretch's place: first window, number of windows, anchor offset, many copies or not.
def _pack(first, count, offset):
    return (first << 20) | (count << 11) | (offset << 2)


def _unpack(place: np.ndarray):
    return place >> 20, (place >> 11) & 511, (place >> 2) & 511, (place & 1).astype(bool)


def _anchor_rows(length: int, gram: int, whole: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            rows: list[list[np.ndarray]] = [[], [], [], []]
            held = 0
            for key, data in zip(keys, texts(batch, "_text")):
                anchor, first, count, offset, periodic = _stretches(data, length, gram)
                if not len(anchor):
                    continue
                # Counted twice, a stretch that may repeat itself is looked at without any other.
                rows[0].append(_signed(anchor if whole else np.concatenate([anchor, anchor[periodic]])))
                if whole:
                    rows[1].append(_signed(_content_ids(data, first, count + length - 1, offset)))
                    rows[2].append(np.full(len(anchor), key, np.int64))
                    rows[3].append(_pack(first, count, offset))
                held += len(anchor)
                if held > 1 << 18:
                    yield _rows(rows, whole)
                    rows, held = [[], [], [], []], 0
            if held:
                yield _rows(rows, whole)
    return run


def _rows(rows, whole):
    names = ["_anchor", "_id", "_key", "_place"][:4 if whole else 1]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in rows[:len(names)]], names)


def _suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the rotations of ``text`` by their first ``depth`` symbols, by prefix doubling.

    Also returns where a rotation's first ``HEAD`` symbols differ from those of the one before.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    new = np.concatenate(([True], np.diff(text[order]) != 0))
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(new)
    done, head = 1, new
    while done < depth and not new.all():
        # In the order of what follows their first `done` symbols; then, stably, by those.
        order = order - done
        order[order < 0] += n
        own = rank[order]
        order = order[np.argsort(own.astype(np.uint16), kind="stable")]
        if n >= 1 << 16:
            order = order[np.argsort((rank[order] >> 16).astype(np.uint16), kind="stable")]
        later = order + done
        later[later >= n] -= n
        own, rest = rank[order], rank[later]
        new = np.ones(n, bool)
        new[1:] = (own[1:] != own[:-1]) | (rest[1:] != rest[:-1])
        rank[order] = np.cumsum(new)
        done *= 2
        if done <= HEAD:
            head = new
    return order, head


def long_matches(text: np.ndarray, twice: np.ndarray, length: int) -> np.ndarray:
    """Mark the places of ``text`` whose next ``length`` symbols also start at another place.

    ``text`` holds strings that each end with the symbol 0.  Strings under
    ``twice`` (0 or 1 for each place) count as standing in the text two times.
    """
    order, head = _suffix_order(text, length)
    stop = text[order] == 0
    if twice.any():
        copies = 1 + twice[order]
        order, stop = np.repeat(order, copies), np.repeat(stop, copies)
        first = np.cumsum(copies) - copies
        known = np.zeros(len(order), bool)
        known[first[head]] = True
    else:
        known = head.copy()
    n = len(order)
    before = text[order - 1]
    # Where each place goes when its preceding symbol is put in front of it.
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, np.int32)
    step[by_symbol] = np.arange(n, dtype=np.int32)
    following, earlier = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following[by_symbol[:-1]] = np.where(same, by_symbol[1:], n)
    earlier[by_symbol[1:]] = np.where(same, by_symbol[:-1], -1)
    # open[i]: suffixes i - 1 and i are not yet told apart.  The sort has told apart what
    # differs in its first HEAD symbols; ends of strings differ from one another.
    open_ = np.ones(n + 1, bool)
    known[stop] = True
    known[1:] |= stop[:-1]
    open_[:-1] = ~known
    open_[n] = False
    low = high = np.flatnonzero(stop)
    for level in range(1, length):
        if level == HEAD:
            low = np.flatnonzero(~open_[:-1])
            high = np.append(low[1:], n) - 1
        size = high - low + 1
        total = int(size.sum())
        at = np.arange(total) + np.repeat(low - (np.cumsum(size) - size), size)
        last = step[at[np.flatnonzero(following[at] > np.repeat(high, size))]]
        first = step[at[np.flatnonzero(earlier[at] < np.repeat(low, size))]]
        last.sort()
        first.sort()
        # An interval whose end was known has been visited; before level HEAD the sort knew it too.
        new = np.flatnonzero(open_[last + 1]) if level >= HEAD else slice(None)
        low, high = first[new].astype(np.int64), last[new].astype(np.int64)
        open_[high + 1] = False
        if level > HEAD and not len(high):
            break
    found = np.zeros(len(text), bool)
    found[order[open_[:-1] | open_[1:]]] = True
    return found


class _Block:
    """Stretches of whole groups that are compared together; equal ones are held once."""

    def __init__(self) -> None:
        self.texts: dict[bytes, int] = {}
        self.twice: list[int] = []
        self.members: list[tuple[int, int]] = []    # text, id
        self.size = 0

    def add(self, content_id: int, twice: int, data: bytes) -> None:
        at = self.texts.setdefault(data, len(self.twice))
        if at == len(self.twice):
            self.twice.append(twice)
            self.size += len(data) + 1
        else:
            self.twice[at] = 1
        self.members.append((at, content_id))

    def runs(self, length: int) -> pa.RecordBatch:
        """Runs of repeated windows: stretch id, first and last window."""
        sizes = np.array([len(x) + 1 for x in self.texts])
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"\0".join(self.texts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
        text[ends - 1] = 0
        found = long_matches(text, np.repeat(np.array(self.twice), sizes), length)
        edge = np.diff(np.concatenate(([0], found.view(np.int8), [0])))
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        owner = np.searchsorted(ends, low, side="right")
        start = (ends - sizes)[owner]
        # Each member gets the runs of its text.
        member, ids = (np.array(x, np.int64) for x in zip(*self.members))
        first, last = np.searchsorted(owner, member), np.searchsorted(owner, member, side="right")
        many = last - first
        run = np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)
        columns = np.repeat(ids, many), (low - start)[run], (high - start)[run]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["_id", "_low", "_high"])


def _match_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, group = _Block(), None
        for batch in batches:
            for own, *row in zip(*(batch.column(c).to_pylist() for c in ("_group", "_id", "_twice", "_bytes"))):
                if block.size >= BLOCK and own != group:
                    yield block.runs(length)
                    block = _Block()
                group = own
                block.add(*row)
        if block.members:
            yield block.runs(length)
    return run


def _content_rows(length: int, gram: int):
    """Bytes of the stretches that a text stands for, each under the group it is compared in.

    Hot ones are compared in no group; their ids spread them evenly.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            held = 0
            wanted = zip(batch.column("_places").to_pylist(), batch.column("_ids").to_pylist(),
                         batch.column("_copies").to_pylist())
            for data, (places, ids, copies) in zip(texts(batch, "_text"), wanted):
                raw = data.tobytes()
                for a, n, off, hot, i, twice in zip(*(x.tolist() for x in _unpack(np.array(places, np.int64))), ids, copies):
                    group = i if hot else xxhash.xxh3_64_intdigest(raw[a + off:a + off + gram]) - (1 << 63)
                    for column, value in zip(out, (group, i, twice, off, raw[a:a + n + length - 1])):
                        column.append(value)
                    held += n + length
                if held > 1 << 24:
                    yield _contents(out)
                    out, held = [[], [], [], [], []], 0
            if out[0]:
                yield _contents(out)
    return run


def _contents(out):
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(out, kinds)],
                                      ["_group", "_id", "_twice", "_offset", "_bytes"])


def _common_rows(length: int, gram: int, common: np.ndarray):
    """Bytes of the stretches with one of the ``common`` anchors (sorted), straight from the texts.

    Equal stretches of a batch make one row; ``_twice`` is their number.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, data in enumerate(texts(batch, "_text")):
                anchor, *stretch = stretches(data, length, gram)
                own = _signed(anchor)
                hot = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own
                if hot.any():
                    first, count, offset = (x[hot] for x in stretch)
                    found.append((np.full(len(first), row), _signed(_content_ids(data, first, count + length - 1, offset)),
                                  _pack(first, count, offset) | 1))
            if found:
                rows, ids, place = (np.concatenate(x) for x in zip(*found))
                _, first, copies = np.unique(ids, return_index=True, return_counts=True)
                order = np.argsort(first)
                first, copies = first[order], copies[order]
                held, start = np.unique(rows[first], return_index=True)
                ends = pa.array(np.append(start, len(first)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_text").take(pa.array(held)),
                     *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (place[first], ids[first], copies))],
                    ["_text", "_places", "_ids", "_copies"])

    return lambda batches: _content_rows(length, gram)(places(batches))


def _range_rows(length: int, gram: int, width: int):
    """Keys of ranges of windows: of the bytes that a range's windows share, and of those they cover together.

    A range holds the windows whose anchor stands ``_range`` to ``_range + width - 1``
    bytes behind their start.  ``_left`` are the wider ranges to look at; null means all.
    """
    def ranges(left: list[int] | None, before: int, low: int, high: int) -> list[int]:
        first = range(low // width * width, high + 1, width)
        return [j for j in first if left is None or any(r <= j < r + before for r in left)]

    before = ([0, *WIDTHS])[WIDTHS.index(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                rows = []
                for i, twice, off, data, left in zip(*(c.to_pylist() for c in whole.slice(at, 1000).columns)):
                    own = data[off:off + gram]
                    again = [p for p in (data.rfind(own, 0, off + gram - 1), data.find(own, off + 1)) if p >= 0]
                    for j in ranges(left, before, off - (len(data) - length), off):
                        far = min(j + width - 1, length - gram)
                        low, high = off - far, off - j      # first and last window of the range
                        single = far == j
                        # Where the anchor's gram stands twice, an equal window may name the other one.
                        unclear = width > 1 and any(low <= p <= high + length - gram for p in again)
                        shared = xxhash.xxh3_128_digest(data[high:low + length])
                        rows.append((shared, i, j, low, high, single and not unclear, 2 if unclear else 1 + twice))
                        if not single and not unclear and low >= 0 and high + length <= len(data):
                            rows.append((xxhash.xxh3_128_digest(data[low:high + length]), i, j, low, high, True, 1 + twice))
                if rows:
                    kinds = (pa.binary(), *[pa.int64()] * 4, pa.bool_(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                                                     ["_bytes_key", "_id", "_range", "_low", "_high", "_whole", "_times"])
    return run


def _merged_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of one stretch that overlap or follow each other: stretch id, first and last window."""
    for batch in batches:
        rows: list[list[int]] = []
        for i, runs in zip(batch.column("_id").to_pylist(), batch.column("_runs").to_pylist()):
            own: list[list[int]] = []
            for low, high in sorted((r["_low"], r["_high"]) for r in runs):
                if own and low <= own[-1][2] + 1:
                    own[-1][2] = max(own[-1][2], high)
                else:
                    own.append([i, low, high])
            rows += own
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["_id", "_low", "_high"])


def _counted_runs(hot: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of repeated windows of the stretches with common anchors: stretch id, first and last window."""
    spark, runs = hot.sparkSession, None
    rows = hot.withColumn("_left", F.lit(None).cast("array<bigint>"))
    for width in WIDTHS:
        at = work_dir(spark, "ranges")
        rows.select("_id", "_twice", "_offset", "_bytes", "_left").mapInArrow(
            _range_rows(length, gram, width), "_bytes_key binary, _id long, _range long, _low long, _high long, "
                                              "_whole boolean, _times long").write.parquet(at)
        keys = spark.read.parquet(at)
        # Dealt anew, so that the join shuffles both sides and Spark can split a very common key.
        common = (keys.groupBy("_bytes_key").agg(F.sum("_times").alias("_times"), F.min("_id").alias("_first"))
                  .where("_times > 1").select("_bytes_key", "_first").repartition(F.xxhash64("_bytes_key")))
        met = keys.join(common, "_bytes_key")
        found = met.where("_whole").select("_id", "_low", "_high")
        runs = found if runs is None else runs.union(found)
        # One of the ranges that repeat as a whole goes on: a narrower part of it may be all that another text shares.
        left = met.groupBy("_id", "_range").agg(
            F.max("_whole").alias("_whole"), F.max(F.expr("_whole and _id = _first")).alias("_stays")).where("not _whole or _stays")
        rows = hot.join(left.groupBy("_id").agg(F.collect_list("_range").alias("_left")), "_id")
    # A stretch may stand in very many texts, so each of its runs goes on as one row.
    return runs.groupBy("_id").agg(F.collect_set(F.struct("_low", "_high")).alias("_runs")).mapInArrow(
        _merged_runs, "_id long, _low long, _high long")


def repeated_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of repeated windows of each ``_text``, by ``_key``: array of (first, last window)."""
    keyed = docs.select("_key", "_text")
    anchors = keyed.mapInArrow(_anchor_rows(length, gram, False), "_anchor long")
    repeated = (anchors.groupBy("_anchor").count().where("count > 1")
                .select("_anchor", (F.col("count") > HOT).cast("long").alias("_many")).checkpoint())
    whole = keyed.mapInArrow(_anchor_rows(length, gram, True), "_anchor long, _id long, _key long, _place long")
    seen = (whole.join(repeated, "_anchor")
            .select("_id", "_key", (F.col("_place") + F.col("_many")).alias("_place")).checkpoint())
    distinct = seen.where("_place & 1 = 0").groupBy("_id").agg(
        F.min(F.struct("_key", "_place")).alias("_at"), (F.count("*") > 1).cast("int").alias("_copies"))
    wanted = distinct.groupBy("_at._key").agg(
        F.collect_list("_at._place").alias("_places"), F.collect_list("_id").alias("_ids"),
        F.collect_list("_copies").alias("_copies"))
    # All columns of the texts go along, so that this join and the last one share one shuffle of them.
    contents = docs.join(wanted, "_key").select(*docs.columns, "_places", "_ids", "_copies").mapInArrow(
        _content_rows(length, gram), CONTENTS).repartition("_group")
    runs = contents.sortWithinPartitions("_group").mapInArrow(_match_rows(length), "_id long, _low long, _high long")
    # At most one anchor for every HOT stretches of the corpus, so they can be sent to all tasks.  To get the bytes
    # from the texts where they lie costs less than to shuffle the texts once more.
    common = repeated.where("_many = 1").select("_anchor").toArrow().column(0).to_numpy()
    if len(common):
        at = work_dir(docs.sparkSession, "common-stretches")
        (keyed.mapInArrow(_common_rows(length, gram, np.sort(common)), CONTENTS)
         .groupBy("_id").agg((F.sum("_twice") > 1).cast("int").alias("_twice"), F.first("_offset").alias("_offset"),
                             F.first("_bytes").alias("_bytes")).write.parquet(at))
        runs = runs.union(_counted_runs(docs.sparkSession.read.parquet(at), length, gram))
    first = F.shiftright("_place", 20)
    return (seen.join(runs, "_id")
            .groupBy("_key").agg(F.collect_set(F.struct((first + F.col("_low")).alias("low"),
                                                        (first + F.col("_high")).alias("high"))).alias("_runs")))


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures, kept = [], []
            for data, runs in zip(texts(batch, "_text"), batch.column("_runs").to_pylist()):
                raw, parts, at, removed, count = data.tobytes(), [], 0, 0, 0
                end = -1
                for low, high in sorted((r["low"], r["high"] + length) for r in runs or ()):
                    if low > end:
                        count += 1
                        parts.append(raw[at:low])
                        removed += high - low
                    elif high > end:
                        removed += high - end
                    at = end = max(end, high)
                parts.append(raw[at:])
                kept.append(b"".join(parts))
                figures.append((len(raw), removed, count))
            columns = [batch.column("_row"), *(pa.array(x, pa.int64()) for x in zip(*figures)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 200, gram: int = GRAM,
                   text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Remove from every text each byte that a repeated string of ``length`` bytes covers.

    Texts are UTF-8 bytes; a null text is empty.  A string repeats if it starts
    at two places of the corpus, in one text or in two; a row that stands in the
    table twice therefore repeats itself.  Returns the columns of ``docs`` other
    than ``text``, and ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the other bytes, joined); columns of those names in
    ``docs`` are replaced.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    made = ("n_bytes", "n_removed", "n_spans", "kept")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *made)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("_row"),
                       F.coalesce(F.col(text), F.lit("")).alias("_text"),
                       F.xxhash64(F.col(row_id), F.col(text)).alias("_key"))
    found = rows.join(repeated_runs(rows, length, gram), "_key", "left").select("_row", "_text", "_runs")
    schema = f"_row {found.schema['_row'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    cut = found.mapInArrow(_cut(length), schema)
    return cut.select("_row.*", *made).drop("_")
