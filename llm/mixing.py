"""Rates that mix documents to target token shares of soft domains.

A document need not belong to one domain: a classifier learnt from a labelled
table gives it a posterior over all domains, and its tokens count towards each
by that share.  Non-negative rates (how often a document is used) are then
fitted by projected-gradient least squares, so that the expected tokens of every
domain match its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.hashing import U, column_texts, texts, words
from llm.toxicity import fit_ftrl, training_rows
from opslog.session import checkpoint_root

BITS = 18
TRAINING_ROWS = 20_000      # labelled rows that the classifier is fitted on, at most
GRID = 1000                 # posteriors are multiples of 1 / GRID
STEPS = 200                 # gradient steps, at most


def traits(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Hashed words and shape of a text as coordinates below 2**BITS, each once, and its number of words."""
    own = words(data)[0]
    size = max(len(data), 1)
    kinds = np.bincount(_KIND[data], minlength=5)
    new = np.unique(own >> U(64 - BITS)).astype(np.int64)
    shape = [*(kinds / size * 32).astype(int), int(np.log2(size)), int(len(new) / max(len(own), 1) * 16),
             int(size / max(len(own), 1))]
    shape = [i * 64 + min(x, 63) for i, x in enumerate(shape)]
    return np.union1d(new, shape), len(own)


# Letters and bytes beyond ASCII, digits, white space, common stops, other signs.
_KIND = np.array([0 if b >= 128 or chr(b).isalpha() else 1 if chr(b).isdigit() else 2 if chr(b).isspace()
                  else 3 if chr(b) in ".,;:!?'\"-()" else 4 for b in range(256)])


def fit_domains(docs: DataFrame, labels: DataFrame, domain: str = "domain", text: str = "text",
                row_id: str = "doc_id", max_rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """Weights of one logistic regression per domain of the labelled table.

    Fits on the ``max_rows`` labelled rows whose ids have the smallest hashes.
    Rows without a domain or a document are left out.
    """
    chosen = (labels.where(F.col(domain).isNotNull())
              .select(F.col(row_id).alias("_id"), F.col(domain).cast("string").alias("_domain"))
              .orderBy(F.xxhash64("_id"), "_domain").limit(max_rows))
    rows = (docs.select(F.col(row_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
            .join(F.broadcast(chosen), "_id").dropDuplicates(["_id"]).withColumn("_id", F.xxhash64("_id")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [traits(x)[0].astype(np.int32) for x in texts(batch, "_text")]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_domain"), pa.array(found, pa.list_(pa.int32()))],
                                             ["_id", "_domain", "_found"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = training_rows(batches, "_domain")
        for name in sorted({d for _, d in rows}):
            weights = fit_ftrl([(found, int(d == name)) for found, d in rows], 1 << BITS)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(weights[at])],
                                             ["domain", "at", "weight"])
        rows.clear()
        pa.default_memory_pool().release_unused()       # the worker goes on to other tasks

    model: dict[str, np.ndarray] = {}
    found = rows.mapInArrow(read, "_id long, _domain string, _found array<int>").repartition(1)
    for row in found.mapInArrow(fit, "domain string, at long, weight double").collect():
        model.setdefault(row["domain"], np.zeros((1 << BITS) + 1))[row["at"]] = row["weight"]
    return model


def domain_posteriors(docs: DataFrame, model: dict[str, np.ndarray], domains: list[str],
                      text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``row_id``, ``tokens`` (words) and ``posterior``: a share for each of ``domains``, in sum 1."""
    sparse = [(np.flatnonzero(w), w[np.flatnonzero(w)]) for w in (model.get(d, np.zeros(1)) for d in domains)]

    @F.arrow_udf("tokens long, posterior array<int>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros((len(domains), (1 << BITS) + 1))
        for own, (at, weight) in zip(table, sparse):
            own[at] = weight
        for column in columns:
            tokens, total = np.empty(len(column), np.int64), np.empty((len(column), len(domains)))
            for i, value in enumerate(column_texts(column)):
                found, tokens[i] = traits(value)
                total[i] = table[:, found].sum(1) + table[:, -1]
            share = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            share = np.rint(share / share.sum(1, keepdims=True) * GRID).astype(np.int32)
            share[np.arange(len(share)), share.argmax(1)] += GRID - share.sum(1)
            ends = pa.array(np.arange(len(share) + 1, dtype=np.int32) * len(domains))
            yield pa.StructArray.from_arrays([pa.array(tokens), pa.ListArray.from_arrays(ends, pa.array(share.ravel()))],
                                             ["tokens", "posterior"])

    scored = docs.select(F.col(row_id), score(F.col(text)).alias("_s"))
    return scored.select(row_id, "_s.tokens", F.transform("_s.posterior", lambda x: x / GRID).alias("posterior"))


def fit_rates(rows: DataFrame, shares: list[float], least: float = 1.0, room: float = 1.02,
              close: float = 1e-3) -> DataFrame:
    """Add ``rate``, at least ``least``, so that expected domain tokens come close to ``shares``.

    ``rows`` has ``tokens`` and ``posterior``.  The total grows until no domain
    needs less than ``least`` times its tokens, times ``room``; so no document is
    lost.  What each document gets beyond ``least`` is found by projected
    gradient steps on the squared gap to the targets.  The gap is measured by the
    second moments of the posteriors, so one step closes it unless a rate would
    fall below zero; few steps, each a pass over the data, are left.  Documents with one
    posterior take the same steps, so they are added up first, and every step
    runs over those sums.
    """
    target = np.array(shares) / np.sum(shares)
    sums = rows.groupBy("posterior").agg(F.sum("tokens").alias("tokens")).checkpoint()
    size = range(len(target))
    own = [F.col("posterior")[i] for i in size]
    parts = sums.agg(*(F.sum(F.col("tokens") * own[i]) for i in size),
                     *(F.sum(F.col("tokens") * own[i] * own[j]) for i in size for j in size)).first()
    if parts[0] is None or not sum(parts[:len(target)]):
        return rows.withColumn("rate", F.lit(float(least)))
    have = np.array(parts[:len(target)]) * least
    want = target * float(np.max(have / target)) * room - have
    step = np.linalg.pinv(np.array(parts[len(target):]).reshape(len(target), -1), rcond=1e-9, hermitian=True)

    gaps: list[list[float]] = []

    def beyond(posterior):
        """The non-negative part of a rate after the steps so far."""
        walked = F.array(*(F.array(*map(F.lit, g)) for g in gaps))
        return F.aggregate(walked, F.lit(0.0), lambda x, g: F.greatest(
            F.lit(0.0), x - F.aggregate(F.zip_with(posterior, g, lambda p, q: p * q), F.lit(0.0), lambda a, b: a + b)))

    gap = -want
    while len(gaps) < STEPS and np.abs(gap).max() > close * want.sum():
        gaps.append([float(x) for x in step @ gap])
        now = sums.withColumn("x", beyond(F.col("posterior"))).agg(
            *(F.sum(F.col("x") * F.col("tokens") * own[i]) for i in size)).first()
        before, gap = gap, np.array(now) - want
        if np.abs(gap - before).max() < close / 20 * want.sum():
            break       # as close as documents without a pure domain allow
    return rows.withColumn("rate", F.lit(float(least)) + (beyond(F.col("posterior")) if gaps else F.lit(0.0)))


def mixing_rates(docs: DataFrame, labels: DataFrame, shares: dict[str, float], domain: str = "domain",
                 text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """For each document ``tokens``, ``posterior`` (in the order of ``shares``) and its fitted ``rate``.

    ``shares`` names each domain and its target share of all tokens, above 0.  A
    null text has no tokens.  Without labelled rows all posteriors are equal.
    """
    checkpoint_root(docs.sparkSession)
    names = list(shares)
    rows = domain_posteriors(docs, fit_domains(docs, labels, domain, text, row_id), names, text, row_id)
    return fit_rates(rows.checkpoint(), [shares[n] for n in names])


def copies(rate, row_id: str):
    """How often a row with ``rate`` is used: the whole part, and one more by chance fixed by its id."""
    chance = F.pmod(F.xxhash64(F.col(row_id), F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
