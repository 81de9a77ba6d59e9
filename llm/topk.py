"""Exact top-k search by inner product with MaxScore.

Dimensions are terms and vectors are their postings.  For one query, each term
has an upper bound on what it can add to a score.  Terms are taken by falling
bound: the essential ones are scored for every vector; the bounds of the others
together cannot lift a vector that is too far behind the k-th best score so
far, so they are looked up only for vectors that still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048        # queries sent to the tasks at once
PROBED = 8          # terms looked up before vectors are dropped again


def whole_vectors(rows: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """``vector`` as floor(scale * x); rows whose vector is null or holds a null, NaN or infinity are left out."""
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return rows.where((F.size(x) > 0) & sound).withColumn(
        vector, F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def best_of(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int,
            low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``ids`` (rising) and scores of the k best vectors, ties to smaller ids, without the query's own row.

    ``low`` and ``high`` are the least and greatest value of each dimension of ``vectors``.
    """
    bound = np.maximum(query * low, query * high)
    terms = np.argsort(-(bound - np.minimum(query * low, query * high)), kind="stable")
    rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)        # what the terms from here on can add
    place = np.flatnonzero(ids != query_id)
    if len(place) > k:
        # A first threshold: the k-th best whole score among the leaders of the essential terms.
        essential = max(PROBED, len(terms) // 4)
        score = vectors[:, terms[:essential]] @ query[terms[:essential]]
        score = score[place]
        leaders = place[np.argpartition(-score, k - 1)[:k]]
        least = (vectors[leaders] @ query).min()
        at = essential
        while True:
            keep = np.flatnonzero(score + rest[at] >= least)
            place, score = place[keep], score[keep]
            if at >= len(terms):
                break
            own = terms[at:at + PROBED]
            score = score + vectors[np.ix_(place, own)] @ query[own]
            at += len(own)
    else:
        score = vectors[place] @ query
    order = np.lexsort((ids[place], -score))[:k]
    return place[order], score[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, row_id: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """For each query its ``k`` best vectors by integer inner product: query_id, rank, ``row_id``, score.

    Values are floor(``scale`` * x).  Ties go to the smaller id.  A query's own row
    (the same id) is no candidate; with fewer candidates than ``k`` all are given.
    Of queries with one id the least vector is asked.  Null and empty vectors, and those that hold a null or a value that is not finite, take
    no part.  All vectors have one length.  Queries are read in blocks of
    ``BLOCK``, so memory does not depend on their number, and vectors stay where
    they are: each task returns its own best ``k``, and these are merged.
    """
    rows = whole_vectors(vectors.select(row_id, vector), vector, scale).where(F.col(row_id).isNotNull())
    asked = (whole_vectors(queries.select(row_id, vector), vector, scale).where(F.col(row_id).isNotNull())
             .groupBy(row_id).agg(F.min(vector).alias(vector)))
    parts = asked.select(F.count("*")).first()[0] // BLOCK + 1
    found = None
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64(row_id), F.lit(parts)) == part).toPandas()
        if len(block):
            own = rows.mapInArrow(_search(block[row_id].to_numpy(), np.stack(block[vector]).astype(np.float64),
                                          k, row_id, vector), f"query_id long, {row_id} long, score long")
            found = own if found is None else found.union(own)
    if found is None:
        found = rows.select(F.col(row_id).alias("query_id"), row_id, F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), row_id)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", row_id, "score"))


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int, row_id: str, vector: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(row_id).to_numpy()
            values = batch.column(vector).flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
            order = np.argsort(ids, kind="stable")
            ids, values = ids[order], values[order]
            low, high = values.min(0), values.max(0)
            out = [(i, *best_of(ids, values, i, q, k, low, high)) for i, q in zip(query_ids, queries)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, [len(x[1]) for x in out])),
                 pa.array(np.concatenate([ids[x[1]] for x in out])),
                 pa.array(np.concatenate([x[2] for x in out]).astype(np.int64))], ["query_id", row_id, "score"])
    return run
