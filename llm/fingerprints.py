"""Order-independent document fingerprints that can be edited in place.

A fingerprint is the sum of one wide vector per paragraph.  The vector of a
paragraph holds the bits of its hash, one in each 32-bit lane; lanes are packed
two to a long.  An array has fewer than 2**31 paragraphs, so no lane fills up
and no sum passes the largest long.  Equal multisets of paragraphs have equal
sums in any order, a paragraph is inserted by adding its vector and deleted by
subtracting it, and the lanes of the difference of two fingerprints tell how
many paragraphs differ.  Everything is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANE = 0x0000000100000001       # the lowest bit of each of the two lanes of a long
HASHES = 2                      # 64 lanes for each
LANES = 64 * HASHES


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text: sentences and lines, trimmed, without empty ones."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[.!?]\s+|\n")
    return F.filter(F.transform(parts, F.trim), lambda p: p != "")


def paragraph_hashes(text: Column) -> Column:
    """For each paragraph its ``HASHES`` hashes; a text without paragraphs has one empty paragraph."""
    own = paragraphs(text)
    own = F.when(F.size(own) == 0, F.array(F.lit(""))).otherwise(own)
    return F.transform(own, lambda p: F.struct(*(F.xxhash64(p, F.lit(i)).alias(f"h{i}") for i in range(HASHES))))


def multiset_sum(hashes: Column) -> Column:
    """Sum of the paragraphs' vectors: 32 longs for each hash, and the number of paragraphs."""
    def lanes(name: str, bit: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, p: total + F.shiftrightunsigned(
            p[name], bit).bitwiseAND(F.lit(LANE)))

    return F.array(*(lanes(f"h{i}", bit) for i in range(HASHES) for bit in range(32)), F.size(hashes).cast("long"))


def inserted(total: Column, added: Column) -> Column:
    """The fingerprint after inserting the paragraphs that ``added`` is the sum of."""
    return F.zip_with(total, added, lambda a, b: a + b)


def deleted(total: Column, removed: Column) -> Column:
    """The fingerprint after deleting the paragraphs that ``removed`` is the sum of."""
    return F.zip_with(total, removed, lambda a, b: a - b)


def as_text(total: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each long."""
    return F.lower(F.array_join(F.transform(total, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two texts have in common, from 0 to 1; 1 for equal fingerprints.

    With the bits of a paragraph counted as plus or minus one, products of two
    texts' lanes estimate how many pairs of equal paragraphs they have, and
    squares do the same for a text with itself.
    """
    def lane(x: Column, i: int, many: Column) -> Column:
        return 2 * F.shiftrightunsigned(x, 32 * i).bitwiseAND(F.lit(0xFFFFFFFF)).cast("double") - many

    def products(x: Column, y: Column) -> Column:
        m, n = F.element_at(x, -1), F.element_at(y, -1)
        each = F.zip_with(F.slice(x, 1, LANES // 2), F.slice(y, 1, LANES // 2), lambda p, q:
                          lane(p, 0, m) * lane(q, 0, n) + lane(p, 1, m) * lane(q, 1, n))
        return F.aggregate(each, F.lit(0.0), lambda total, v: total + v)

    near = 2 * products(a, b) / (products(a, a) + products(b, b))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))
