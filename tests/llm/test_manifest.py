"""The Merkle manifest and its proofs against plain Python, on rows made up for the tests."""

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from llm.manifest import build_manifest, row_digest, verify_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def beside(tree, at):
    for nodes in tree[:-1]:
        first = at // 16 * 16
        yield nodes[first:at], nodes[at + 1:first + 16]
        at //= 16


def value(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


@pytest.mark.parametrize("sizes", [{None: 17, "é": 1, "a": 300, "B": 16}, {"a": 1}, {"a": 40}, {f"s{i}": 2 for i in range(40)}, {}])
def test_manifest_and_proofs(spark, sizes):
    rows = [(i if i else None, source, "Ab" if i % 3 else None) for source, n in sizes.items() for i in range(n)]
    rows += rows[:1]        # a repeated row
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, children string, tree int")
    received = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    frame = frame.select("*", row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"),
                         row_digest(F.col("doc_id"), F.col("source"), received).alias("received")).repartition(3)
    groups = collections.defaultdict(list)
    for i, source, text in rows:
        back = text.lower() if text and i and i % 5 == 0 else text
        groups[source].append((i is not None, i or 0, digest(*map(value, (i, source, text))), digest(*map(value, (i, source, back)))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([leaf for _, _, leaf, _ in sorted(groups[n])]) for n in names]
    top = levels([t[-1][0] for t in trees])
    expected = collections.Counter()
    for place, (name, tree) in enumerate(zip(names, trees)):
        for at, (_, _, leaf, folded) in enumerate(sorted(groups[name])):
            way = [*beside(tree, at), *beside(top, place)]
            for before, after in way:
                folded = digest(*before, folded, *after)
            expected[leaf, tree[-1][0], top[-1][0], digest(*(d for a, b in way for d in a + b)), folded, folded == top[-1][0]] += 1
    path = spark.sparkContext.getCheckpointDir() + f"/manifest-{len(rows)}-{len(sizes)}"
    build_manifest(frame, path)
    got = verify_rows(spark, path)
    assert collections.Counter(tuple(r) for r in got.select(
        "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()) == expected
