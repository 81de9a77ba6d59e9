"""The prefix trie against a brute-force one, on turns made up for the tests."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from llm.trie import prefix_trie


def brute_force(convs):
    """Nodes of the trie: as rows of ``prefix_trie``, counted."""
    members, ends, below = (collections.defaultdict(list) for _ in range(3))
    for c, turns in convs.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for k in members:
        if k:
            below[k[:-1]].append(k)
    rows = {}
    for k in sorted(members, key=len, reverse=True):
        leaves = sum(rows[x][5] for x in below[k]) or 1
        saved = sum(rows[x][6] for x in below[k]) + (len(members[k]) - 1) * (len(k[-1][1].encode()) if k else 0)
        ids = ",".join(map(str, sorted(ends[k]))).encode()
        rows[k] = (min(members[k]), len(k), min(members[k[:-1]]) if k else None, len(members[k]), len(below[k]), leaves,
                   saved, hashlib.sha256(ids).hexdigest())
    return collections.Counter(rows.values())


@pytest.mark.parametrize("size", [8192, 40, 7])
def test_trie_equals_brute_force(spark, size):
    rng = random.Random(8)
    convs = {c: tuple((rng.choice(["user", "é", ""]), rng.choice(["", "ab", "ü"])) for _ in range(rng.choice([0, 1, 2, 3, 5])))
             for c in range(5, 300)}
    convs[301] = convs[302] = tuple(("user", f"turn {i}") for i in range(500))
    rows = [(c, None if i == 0 else i, r or None, t or None, "clash") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(4)
    every = spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")
    got = prefix_trie(turns, every, size).collect()
    assert collections.Counter(map(tuple, got)) == brute_force(convs)


def test_no_conversations(spark):
    turns = spark.range(0).select(F.col("id").alias("conv_id"), F.col("id").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    assert prefix_trie(turns).count() == 0
