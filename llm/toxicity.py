"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are the words, word pairs and pairs with one word between them that a
text holds, each counted once.  Weights are learnt with FTRL-proximal: every
coordinate has its own learning rate, and the L1 term keeps weights at exactly
zero until a feature has earned one, so the model is a short list of indices
and weights that can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.hashing import U, column_texts, mix, texts, words

BITS = 20               # features are hashed into 2**BITS coordinates; one more is the intercept
TRAINING_ROWS = 20_000  # labelled rows that a model is fitted on, at most
PASSES = 6
STEMS = (5, 7)          # leading bytes of longer words, so that inflected forms share a feature


def coordinates(data: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Coordinates of the words, stems, pairs and skip pairs of a text, repeats included."""
    one, *stems = words(data, STEMS)
    two = mix(one[:-1] * U(3) + one[1:])
    skip = mix(one[:-2] * U(5) + one[2:])
    return (np.concatenate((one, two, skip, *(x + U(1) for x in stems))) >> U(64 - bits)).astype(np.int64)


def fit_ftrl(rows: list[tuple[np.ndarray, int]], size: int, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 6.0, l2: float = 0.1, passes: int = PASSES) -> np.ndarray:
    """Weights of a logistic regression; the last coordinate is the intercept, free of L1."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        own = z[at]
        shrunk = np.sign(own) * np.maximum(np.abs(own) - np.where(at == size, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for found, label in rows:
            at = np.append(found, size)
            w = weights(at)
            slope = _logistic(w.sum()) - label
            step = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope * slope
    return weights(np.arange(size + 1))


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(coordinates(x)).astype(np.int32) for x in texts(batch, "_text")]
        yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_toxic"), pa.array(found, pa.list_(pa.int32()))],
                                         ["_id", "_toxic", "_found"])


def training_rows(batches: Iterator[pa.RecordBatch], label: str) -> list[tuple[np.ndarray, object]]:
    """Coordinates and label of all rows in the order of ``_id``: weights depend on the order, which a shuffle doesn't keep."""
    rows = [row for b in batches for row in zip(b.column("_id").to_pylist(), b.column("_found").to_numpy(zero_copy_only=False),
                                                b.column(label).to_pylist())]
    return [row[1:] for row in sorted(rows, key=lambda row: row[0])]


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = fit_ftrl(training_rows(batches, "_toxic"), 1 << BITS)
    pa.default_memory_pool().release_unused()       # the worker goes on to other tasks
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["at", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 row_id: str = "doc_id", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Fit a model: rows (at, weight) of the non-zero weights, at most 2**BITS + 1.

    Fits on ``max_rows`` rows of ``labels``, those whose ids have the smallest
    hashes, so the training task has the same size on any corpus.  Rows without
    a label or a document are left out, a null text is empty, and of documents
    with one id one is used.  Without any row the model has no weights and
    scores every text 0.5.
    """
    chosen = (labels.where(F.col(label).isNotNull())
              .select(F.col(row_id).alias("_id"), F.col(label).cast("int").alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_toxic").limit(max_rows))
    rows = docs.select(F.col(row_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    found = (rows.join(F.broadcast(chosen), "_id").dropDuplicates(["_id"]).withColumn("_id", F.xxhash64("_id"))
             .mapInArrow(_feature_rows, "_id long, _toxic int, _found array<int>"))
    return found.repartition(1).mapInArrow(_fit_rows, "at long, weight double")


def toxicity_scores(docs: DataFrame, model: DataFrame, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 if score >= threshold, else 0).

    Every row of ``docs`` is kept and whole texts are read; a null text is empty
    and gets the score of a text without known words.  Columns of ``docs`` named
    like the new ones are replaced.
    """
    rows = model.collect()      # at most 2**BITS + 1 short rows; L1 leaves some hundreds
    at, weight = np.array([r["at"] for r in rows], np.int64), np.array([r["weight"] for r in rows])

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros((1 << BITS) + 1)
        table[at] = weight
        known = table != 0
        for column in columns:
            total = np.full(len(column), table[-1])
            for i, value in enumerate(column_texts(column)):
                own = coordinates(value)
                total[i] += table[np.unique(own[np.flatnonzero(known[own])])].sum()
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    scored = docs.withColumn("score", score(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
