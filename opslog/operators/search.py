"""Keyword matching, embeddings, exact and approximate top-k, and hybrid search.

Keyword search looks up the rarest word of each query (or a token prefix of the
same length) and checks the other terms where it is found.  It goes through the
messages in growing ranges of ``seq``, each only for queries that still lack hits.  Vector scoring never materialises all
(query, vector) pairs as rows: queries and vectors are cut into blocks, each
block pair is scored with one matrix product in a pandas task, and only each
block's local top-k survives the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslog.functions.ranking import with_dense_ids, with_global_rank
from opslog.functions.text import word_tokens
from opslog.session import checkpoint_root, work_dir

DIM = 384
HIT_SCHEMA = "query_id long, vec_id long, score double"
FIRST_RANGE = 20_000    # messages in the first range that a keyword search goes through


# ------------------------------------------------------------ full text

def query_words(requests: DataFrame) -> DataFrame:
    """Words of each request's query: (query_id, term, word_pos, word, prefix, n_words).

    Terms are double-quoted phrases or whitespace-separated words; a term
    ending in '*' matches any token starting with its last word.  A term that
    tokenises to several words must match them consecutively.
    """
    terms = requests.select(
        "query_id",
        F.posexplode(F.regexp_extract_all(F.col("q"), F.lit(r'"[^"]*"|[^\s"]+'), 0))
         .alias("term", "raw"))
    terms = terms.select("query_id", "term", word_tokens(F.col("raw")).alias("words"),
                         (F.endswith(F.col("raw"), F.lit("*"))
                          & ~F.startswith(F.col("raw"), F.lit('"'))).alias("is_prefix"))
    terms = terms.where(F.size("words") > 0)
    words = terms.select("query_id", "term", "is_prefix", F.size("words").alias("n_words"),
                         F.posexplode("words").alias("word_pos", "word"))
    prefix = F.col("is_prefix") & (F.col("word_pos") == F.col("n_words") - 1)
    return words.select("query_id", "term", "word_pos", "word", "n_words",
                        F.when(prefix, F.length("word")).otherwise(F.lit(0)).alias("plen"))


def message_keys(messages: DataFrame, prefix_lengths: list[int], *columns: Column) -> DataFrame:
    """(columns, plen, key): each distinct token of a message (plen 0) and its prefixes of the given lengths."""
    tokens = F.array_distinct(word_tokens(F.col("body")))
    keys = [F.transform(tokens, lambda t: F.struct(F.lit(0).alias("plen"), t.alias("key")))]
    keys += [F.transform(F.filter(tokens, lambda t: F.length(t) >= n),
                         lambda t: F.struct(F.lit(n).alias("plen"), F.substring(t, 1, n).alias("key"))) for n in prefix_lengths]
    return messages.select(*columns, F.inline(F.array_distinct(F.concat(*keys))))


def _seq_ranges(messages: DataFrame) -> list[Column]:
    """Conditions that part the messages into ranges of ``seq``, each about four times as long as all before it."""
    count = messages.count()
    shares = [FIRST_RANGE * 5 ** i / count for i in range(20) if FIRST_RANGE * 5 ** i < count / 2]
    ends = sorted(set(messages.agg(F.percentile_approx("seq", shares)).first()[0] or ())) if shares else []
    low = [F.col("seq").isNotNull(), *(F.col("seq") > x for x in ends)]
    return [a & b for a, b in zip(low, [*(F.col("seq") <= x for x in ends), F.lit(True)])]


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows written and read back, so that they are made once and Spark knows their size."""
    at = work_dir(rows.sparkSession, label)
    rows.write.parquet(at)
    return rows.sparkSession.read.schema(rows.schema).parquet(at)


def fulltext_match(messages: DataFrame, requests: DataFrame, limit: int = 500) -> DataFrame:
    """(query_id, seq, id): the first ``limit`` matching messages by seq per request.

    Requests with the same query and group are answered once.  Only the word of
    a query that the fewest messages have is looked up; the query's other terms are
    then looked for in the messages that have it.  A query with ``limit`` hits in
    the earlier ranges of ``seq`` takes no part in the later ones.  The queries are
    sent to all messages, whatever their number: messages have a row for each of
    their words here, so moving those would cost many times the table.
    """
    checkpoint_root(messages.sparkSession)
    keyed = requests.select("query_id", "q", F.coalesce("group_name", F.lit("")).alias("_g"))
    asked = keyed.groupBy("q", "_g").agg(F.min("query_id").alias("_ask")).checkpoint()
    words = _stored(query_words(asked.select(F.col("_ask").alias("query_id"), "q")), "query-words")
    lengths = [int(r[0]) for r in words.where(F.col("plen") > 0).select("plen").distinct().collect()]
    keys = message_keys(messages, lengths)
    counts = keys.join(F.broadcast(words.select(F.col("word").alias("key"), "plen").distinct()), ["key", "plen"]).groupBy(
        "key", "plen").agg(F.count(F.lit(1)).alias("_n"))
    # A word that no message has counts as the rarest; then nothing is found, as it should be.
    rarest = words.join(counts.withColumnRenamed("key", "word"), ["word", "plen"], "left").groupBy("query_id").agg(
        F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("_n"), "plen", F.col("word").alias("key"))).alias("_r"))
    pattern = F.concat(F.lit(" "), F.array_join(F.sort_array(F.collect_list(F.struct("word_pos", "word")))["word"], " "),
                       F.when(F.max("plen") > 0, "").otherwise(" "))
    terms = words.groupBy("query_id", "term").agg(pattern.alias("_p")).groupBy("query_id").agg(F.collect_set("_p").alias("_terms"))
    wanted = _stored(rarest.join(terms, "query_id").join(asked.select(F.col("_ask").alias("query_id"), "_g"), "query_id")
                     .where("_r._n > 0").select("query_id", "_g", "_terms", "_r.plen", "_r.key"), "queries")
    spaced = F.concat(F.lit(" "), F.array_join(word_tokens(F.col("body")), " "), F.lit(" "))
    first = F.row_number().over(Window.partitionBy("query_id").orderBy("seq"))

    def first_hits(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_r", first).where(F.col("_r") <= limit).drop("_r")

    hits, left = None, wanted
    for within in _seq_ranges(messages):
        if hits is not None:
            full = hits.groupBy("query_id").count().where(F.col("count") >= limit)
            left = _stored(wanted.join(full, "query_id", "left_anti"), "queries")
        keys = message_keys(messages.where(within).withColumn("_words", spaced), lengths,
                            F.col("seq"), F.col("id"), F.col("group_name").alias("_mg"), F.col("_words"))
        found = keys.join(F.broadcast(left), ["key", "plen"]).where(
            ((F.col("_g") == "") | (F.col("_g") == F.col("_mg"))) & F.forall("_terms", lambda t: F.contains(F.col("_words"), t)))
        found = _stored(first_hits(found.select("query_id", "seq", "id")), "keyword-hits")
        hits = found if hits is None else hits.union(found)
    best = first_hits(hits).withColumnRenamed("query_id", "_ask")
    return keyed.join(asked, ["q", "_g"]).join(best, "_ask").select("query_id", "seq", "id")


def search_any_none(messages: DataFrame, all_of=(), any_of=(), none_of=(), group: str | None = None) -> DataFrame:
    """Messages with every term of ``all_of``, one of ``any_of`` and none of ``none_of``.

    Terms are words, ``prefix*`` or quoted phrases, as in ``fulltext_match``; an
    empty list, or one of terms without letters and digits, sets no condition.
    """
    spaced = F.concat(F.lit(" "), F.array_join(word_tokens(F.col("body")), " "), F.lit(" "))

    def hits(terms):
        for term in terms:
            words = F.array_join(word_tokens(F.lit(term)), " ")
            end = "" if term.endswith("*") and not term.startswith('"') else " "
            yield words != "", F.contains(F.col("_words"), F.concat(F.lit(" "), words, F.lit(end)))

    keep = F.col("body").isNotNull()
    for real, hit in hits(all_of):
        keep = keep & (~real | hit)
    for real, hit in hits(none_of):
        keep = keep & ~(real & hit)
    some, blank = F.lit(False), F.lit(True)
    for real, hit in hits(any_of):
        some, blank = some | (real & hit), blank & ~real
    if group:
        messages = messages.where(F.col("group_name") == group)
    return messages.withColumn("_words", spaced).where(keep & (some | blank)).select(*MESSAGE_COLUMNS)


# ------------------------------------------------------------ embeddings

def _hashed_buckets(text: Column, dim: int) -> Column:
    """Signed feature-hash bucket of each token: +-(bucket + 1)."""
    toks = word_tokens(F.coalesce(text, F.lit("")))
    return F.transform(toks, lambda t: (F.pmod(F.xxhash64(t), F.lit(dim)) + 1)
                       * F.when(F.pmod(F.xxhash64(F.concat(t, F.lit("#"))), F.lit(2)) == 0, 1)
                       .otherwise(-1))


def _buckets_to_unit(dim: int):
    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def dense(buckets: pa.Array) -> pa.Array:
        n = len(buckets)
        out = np.zeros((n, dim), dtype=np.float64)
        lens = buckets.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = buckets.flatten().to_numpy(zero_copy_only=False)
        np.add.at(out, (np.repeat(np.arange(n), lens), np.abs(flat) - 1), np.sign(flat))
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * dim, out.astype(np.float32).ravel())
    return dense


_LOADED_ENCODERS: dict = {}


class LazyEncoder:
    """An encoder built from ``factory`` on first use in each Python worker.

    Only the factory (for instance ``lambda: SentenceTransformer(path).encode``)
    is shipped with the tasks; the model is loaded once per worker process and
    reused by every batch that worker handles.
    """

    def __init__(self, factory, name: str):
        self.factory = factory
        self.name = name

    def __call__(self, texts):
        fn = _LOADED_ENCODERS.get(self.name)
        if fn is None:
            fn = _LOADED_ENCODERS[self.name] = self.factory()
        return fn(texts)


def embed_texts(df: DataFrame, text_col: str, out_col: str = "embedding", encoder=None,
                dim: int = DIM) -> DataFrame:
    """Add a unit-length embedding of ``text_col`` (null text encodes as empty).

    ``encoder`` is any callable mapping a list of strings to an (n, dim) array
    (a sentence-transformer's ``encode``, for instance); it is called on Arrow
    batches inside the tasks.  Wrap heavy models in ``LazyEncoder`` so they
    load once per worker.  Without one, a signed feature-hashing encoder
    over the folded word tokens is used: lexical, not semantic.
    """
    if encoder is None:
        return df.withColumn(out_col, _buckets_to_unit(dim)(_hashed_buckets(F.col(text_col), dim)))

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(texts: pd.Series) -> pd.Series:
        mat = np.asarray(encoder(texts.fillna("").tolist()), dtype=np.float64)
        norms = np.linalg.norm(mat, axis=1, keepdims=True)
        mat = np.divide(mat, norms, out=np.zeros_like(mat), where=norms > 0)
        return pd.Series(list(mat.astype(np.float32)))
    return df.withColumn(out_col, encode(F.col(text_col)))


def unit_length(col: Column) -> Column:
    """Divide each value by the Euclidean length; an all-zero vector stays zero."""
    norm = F.sqrt(F.aggregate(col, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(col, lambda x: (x / norm).cast("float"))).otherwise(
        F.transform(col, lambda x: x.cast("float")))


def build_vector_table(vectors: DataFrame, order_col: str = "vec_id") -> DataFrame:
    """Unit vectors with dense ids 0..n-1 in ``order_col`` order."""
    ranked = with_dense_ids(vectors, order_col, "new_vec_id")
    return ranked.select("new_vec_id", "id", unit_length(F.col("embedding")).alias("embedding"))


# ------------------------------------------------------------ top-k

def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _task_hits(query_ids: np.ndarray, ks: np.ndarray, queries: np.ndarray, rows: int):
    """The best hits of each query among all vectors of a task, scored ``rows`` vectors at a time.

    Once a query has k hits, only scores that reach its k-th best are looked at.
    """
    def best(q, v, s):
        order = np.lexsort((v, -s, q))
        q, v, s = q[order], v[order], s[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place < ks[q]
        last = place == ks[q] - 1
        return q[keep], v[keep], s[keep], q[last], s[last]

    def run(batches):
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        least = np.full(len(ks), -np.inf)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                ids, vectors = part.column("vec_id").to_numpy(), part.column("embedding").flatten()
                scores = queries @ vectors.to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64).T
                scores[np.isnan(scores)] = -np.inf
                top = int(ks.max())
                if top < len(ids) and np.isinf(least).any():
                    least = np.maximum(least, np.partition(scores, len(ids) - top, axis=1)[:, len(ids) - top])
                q, v = np.nonzero(scores >= least[:, None])
                *found, full, kth = best(*map(np.concatenate, zip(found, (q, ids[v], scores[q, v]))))
                least[full] = kth
        q, v, s = found
        for at in range(0, len(q), 100_000):
            some = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (query_ids[q], v, s)],
                                             names=["query_id", "vec_id", "score"])
    return run


def block_topk(vectors: DataFrame, queries: DataFrame, vector_block: int = 2_000,
               query_block: int = 1_000) -> DataFrame:
    """Exact per-query top-k by inner product.

    ``vectors``: (vec_id, embedding); ``queries``: (query_id, embedding, k).
    Vectors stay where they are: one block of queries at a time (at most about
    ``query_block`` rows) is sent to all tasks, each task scores its vectors in
    blocks and sends at most k rows per query on, and a per-query window keeps
    the best k overall (ties by smaller vec_id).  A query with k = 0 gets no rows.
    """
    checkpoint_root(queries.sparkSession)
    wanted = queries.select("query_id", "embedding", "k").where("k > 0").checkpoint()
    nq = _block_count(wanted.count(), query_block)
    local = None
    for part in range(nq):
        block = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(nq)) == part).toArrow()
        if len(block):
            matrix = np.stack([np.asarray(e, dtype=np.float64) for e in block["embedding"].to_pylist()])
            hits = _task_hits(block["query_id"].to_numpy(), block["k"].to_numpy(), matrix, vector_block)
            found = vectors.select("vec_id", "embedding").where("embedding is not null").mapInArrow(hits, HIT_SCHEMA)
            local = found if local is None else local.unionByName(found)
    if local is None:
        local = queries.sparkSession.createDataFrame([], HIT_SCHEMA)
    ks = queries.select("query_id", "k")
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id").asc())
    return (local.join(ks, "query_id").withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.col("k"))
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def request_k(requests: DataFrame, pool: int | None = None) -> DataFrame:
    """(query_id, embedding, k) for requests with an embedding; k = top_k or 5,
    raised to ``pool`` when given."""
    k = F.coalesce(F.col("top_k"), F.lit(5))
    if pool is not None:
        k = F.greatest(k, F.lit(pool))
    return requests.where(F.col("embedding").isNotNull()).select(
        "query_id", "embedding", k.cast("int").alias("k"))


def cosine_topk(vectors: DataFrame, requests: DataFrame, pool: int | None = None) -> DataFrame:
    """Exact top-k vectors per search request (k = top_k, null as 5)."""
    return block_topk(vectors.select("vec_id", "embedding"), request_k(requests, pool))


def restrict_hits(hits: DataFrame, vectors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Hits whose vector's message id is a keyword candidate of the same request."""
    ids = hits.join(vectors.select("vec_id", "id"), "vec_id")
    kept = ids.join(candidates.select("query_id", "id").distinct(), ["query_id", "id"], "left_semi")
    return kept.select("query_id", "rank", "vec_id", "score")


def resolve_ids(hits: DataFrame, vectors: DataFrame) -> DataFrame:
    """Hits mapped to message ids; hits without a vector row are dropped."""
    return hits.join(vectors.select("vec_id", "id"), "vec_id").select(
        "query_id", "rank", "vec_id", "id", "score")


MESSAGE_COLUMNS = ("seq", "id", "date_gst", "group_name", "sender", "body")


def fetch_messages(hits: DataFrame, messages: DataFrame) -> DataFrame:
    """Full message rows for id-resolved hits, keeping rank and score."""
    return hits.join(messages.select(*MESSAGE_COLUMNS), "id").select(
        "query_id", "rank", "score", "seq", "id", "date_gst", "group_name", "sender", "body")


def _rerank(hits: DataFrame, k_col: str = "k") -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id").asc())
    return hits.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= F.col(k_col))


def hybrid_search(messages: DataFrame, vectors: DataFrame, requests: DataFrame,
                  pool: int | None = 100, limit: int = 500) -> DataFrame:
    """Keyword candidates ranked by vector similarity, else global vector search.

    With candidates: the global top max(k, pool) hits restricted to the
    candidates, cut to k (``pool=None`` scores every candidate vector
    instead).  Without candidates: the global top k, group ignored.
    """
    cands = fulltext_match(messages, requests, limit)
    has = cands.groupBy("query_id").agg(F.count(F.lit(1)).alias("_nc"))
    reqs = request_k(requests)
    vec = vectors.select("vec_id", "id", "embedding")
    if pool is not None:
        hits = block_topk(vec.select("vec_id", "embedding"), request_k(requests, pool))
    else:
        hits = block_topk(vec.select("vec_id", "embedding"), reqs)
    hits = (hits.join(vec.select("vec_id", "id"), "vec_id")
            .join(reqs.select("query_id", "k"), "query_id")
            .join(has, "query_id", "left"))
    fallback = hits.where(F.col("_nc").isNull() & (F.col("rank") <= F.col("k")))
    if pool is not None:
        restricted = hits.where(F.col("_nc").isNotNull()).join(
            cands.select("query_id", "id").distinct(), ["query_id", "id"], "left_semi")
    else:
        cand_vecs = (cands.select("query_id", "id").distinct().join(vec, "id")
                     .join(reqs.select("query_id", F.col("embedding").alias("_q"), "k"), "query_id"))
        restricted = cand_vecs.select(
            "query_id", "vec_id", "id", "k",
            F.aggregate(F.zip_with("embedding", "_q", lambda a, b: a.cast("double") * b),
                        F.lit(0.0).cast("double"), lambda acc, x: acc + x).alias("score"))
    kept = _rerank(restricted.select("query_id", "vec_id", "id", "score", "k"))
    top = fallback.select("query_id", "rank", "vec_id", "id", "score").unionByName(
        kept.select("query_id", "rank", "vec_id", "id", "score"))
    rows = top.join(messages.select(*MESSAGE_COLUMNS), "id")
    return rows.select("query_id", "rank", "vec_id", "score", "seq", "id", "date_gst",
                       "group_name", "sender", "body")


def repair_index(messages: DataFrame, vectors: DataFrame, encoder=None) -> DataFrame:
    """One vector for each message id: (vec_id, id, old_vec_id, embedding).

    An id's vector with the smallest ``vec_id`` is kept as it is; vectors without
    a message and repeated ones are dropped.  Ids without a vector get one of the
    body of their first message (by ``seq``).  New ``vec_id`` run from 0: kept
    vectors in their old order, then the new ones by that ``seq``.  Repairing the
    result changes nothing.
    """
    ids = messages.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("seq").alias("seq"))
    held = vectors.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("vec_id").alias("old_vec_id"))
    order = [F.asc_nulls_last("old_vec_id"), F.asc_nulls_first("seq"), F.col("id")]
    ranked = with_global_rank(ids.join(held, "id", "left"), order, "new_id", start=0, dtype="long").checkpoint()
    # Only ids were sorted; each vector and text is joined to its place once.
    kept = (ranked.where(F.col("old_vec_id").isNotNull())
            .join(vectors.select(F.col("vec_id").alias("old_vec_id"), "id", "embedding"), ["id", "old_vec_id"])
            .dropDuplicates(["id"]))
    missing = (ranked.where(F.col("old_vec_id").isNull())
               .join(messages.select("id", "seq", "body"), ["id", "seq"]).dropDuplicates(["id"]))
    columns = [F.col("new_id").alias("vec_id"), "id", "old_vec_id", "embedding"]
    return kept.select(*columns).unionByName(embed_texts(missing, "body", encoder=encoder).select(*columns))


def index_coverage(messages: DataFrame, vectors: DataFrame) -> DataFrame:
    """One row reconciling the vector index with the messages."""
    mids = messages.where(F.col("id").isNotNull()).select("id").distinct().withColumn("_m", F.lit(1))
    vagg = vectors.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.forall("embedding", lambda x: x == 0)).alias("_z"))
    j = mids.join(vagg, "id", "full_outer")
    return j.agg(
        F.count_if(F.col("_m") == 1).alias("messages"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("vectors"),
        F.count_if((F.col("_m") == 1) & F.col("_n").isNull()).alias("unindexed"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
         .alias("orphans"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated"),
        F.coalesce(F.sum("_z"), F.lit(0)).cast("bigint").alias("zero"))


COSINE_TOPK_SQL = """
WITH q AS (SELECT query_id, CAST(embedding AS DOUBLE[]) AS e, COALESCE(top_k, 5) AS k
           FROM search_requests WHERE embedding IS NOT NULL),
s AS (SELECT q.query_id, v.vec_id, list_dot_product(q.e, CAST(v.embedding AS DOUBLE[])) AS score, q.k
      FROM q, message_vectors v),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM s)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, score FROM r WHERE rank <= k
"""

RESOLVE_IDS_SQL = """
WITH h AS (""" + COSINE_TOPK_SQL + """)
SELECT h.query_id, h.rank, h.vec_id, v.id, h.score FROM h JOIN message_vectors v USING (vec_id)
"""

BUILD_VECTOR_TABLE_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY vec_id) - 1)::BIGINT AS new_vec_id, id,
  CASE WHEN sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x))) > 0
       THEN list_transform(embedding, lambda x: (x / sqrt(list_sum(list_transform(embedding, lambda y: y::DOUBLE * y))))::FLOAT)
       ELSE embedding END AS embedding
FROM message_vectors
"""

INDEX_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT COALESCE(id, request_id) AS id FROM bronze_records WHERE COALESCE(id, request_id) IS NOT NULL)
SELECT (SELECT COUNT(*) FROM m)::BIGINT AS messages,
       (SELECT COUNT(*) FROM message_vectors)::BIGINT AS vectors,
       (SELECT COUNT(*) FROM m WHERE id NOT IN (SELECT id FROM message_vectors))::BIGINT AS unindexed,
       (SELECT COUNT(*) FROM message_vectors WHERE id NOT IN (SELECT id FROM m))::BIGINT AS orphans,
       (SELECT COUNT(*) - COUNT(DISTINCT id) FROM message_vectors)::BIGINT AS repeated,
       (SELECT COUNT(*) FROM message_vectors WHERE list_bool_and(list_transform(embedding, lambda x: x = 0)))::BIGINT AS zero
"""


# ------------------------------------------------------------ approximate top-k

def quantize_vectors(vectors: DataFrame) -> DataFrame:
    """int8 codes of each vector with its scale: (vec_id, scale, codes binary).

    The code table is a quarter of the float table, so a scan of it moves a
    quarter of the bytes; it is built once and reused by every search.
    """
    @F.pandas_udf(T.StructType([T.StructField("scale", T.DoubleType()),
                                T.StructField("codes", T.BinaryType())]))
    def encode(emb: pd.Series) -> pd.DataFrame:
        if emb.empty:
            return pd.DataFrame({"scale": pd.Series([], dtype="float64"), "codes": []})
        mat = np.stack(emb.map(lambda e: np.asarray(e, dtype=np.float64)).to_list())
        peak = np.abs(mat).max(axis=1)
        scale = np.where(peak > 0, peak / 127.0, 0.0)
        safe = np.where(scale > 0, scale, 1.0)[:, None]
        codes = np.rint(mat / safe).astype(np.int8)
        return pd.DataFrame({"scale": scale, "codes": [row.tobytes() for row in codes]})
    return vectors.select("vec_id", encode(F.col("embedding")).alias("_q")).select(
        "vec_id", "_q.scale", "_q.codes")


def _shortlist_blocks(oversample: int, extra: int):
    def score(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query_id": [], "vec_id": []})
        qm = np.stack(q["embedding"].map(lambda e: np.asarray(e, dtype=np.float32)).to_list())
        codes = np.stack(v["codes"].map(lambda b: np.frombuffer(b, dtype=np.int8)).to_list())
        approx = (qm @ codes.T.astype(np.float32)) * v["scale"].to_numpy(dtype=np.float32)
        vid = v["vec_id"].to_numpy()
        out_q, out_v = [], []
        for i, (qid, k) in enumerate(zip(q["query_id"].to_numpy(), q["k"].to_numpy())):
            m = int(min(len(vid), k * oversample + extra))
            row = approx[i]
            pick = np.argpartition(-row, m - 1)[:m] if m < len(vid) else np.arange(len(vid))
            out_q.append(np.full(len(pick), qid))
            out_v.append(vid[pick])
        return pd.DataFrame({"query_id": np.concatenate(out_q).astype(np.int64),
                             "vec_id": np.concatenate(out_v).astype(np.int64)})
    return score


def approx_topk(vectors: DataFrame, queries: DataFrame, codes: DataFrame | None = None,
                oversample: int = 4, extra: int = 16, vector_block: int = 100_000,
                query_block: int = 1_000) -> DataFrame:
    """Approximate per-query top-k: a compressed scan, then an exact re-rank.

    Stage one scores int8 codes block by block and keeps the best
    ``k * oversample + extra`` per query and block; stage two joins only those
    candidates back to the float vectors and ranks them by their true inner
    product, so every returned score is exact and exactly k rows come back
    whenever the table has k vectors.  The result may miss a true neighbour
    only when quantisation error pushes it out of every shortlist.
    """
    codes = codes if codes is not None else quantize_vectors(vectors)
    nv = _block_count(vectors.count(), vector_block)
    nq = _block_count(queries.count(), query_block)
    vb = codes.select("vec_id", "scale", "codes",
                      F.pmod(F.xxhash64("vec_id"), F.lit(nv)).alias("_vb"),
                      F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("_qb"))
    qb = queries.select("query_id", "embedding", "k",
                        F.pmod(F.xxhash64("query_id"), F.lit(nq)).alias("_qb"),
                        F.explode(F.sequence(F.lit(0), F.lit(nv - 1))).alias("_vb"))
    shortlist = (qb.groupBy("_qb", "_vb").cogroup(vb.groupBy("_qb", "_vb"))
                 .applyInPandas(_shortlist_blocks(oversample, extra), "query_id long, vec_id long"))
    cand = (shortlist.join(vectors.select("vec_id", "embedding"), "vec_id")
            .join(queries.select("query_id", F.col("embedding").alias("_q"), "k"), "query_id"))
    scored = cand.select(
        "query_id", "vec_id", "k",
        F.aggregate(F.zip_with("embedding", "_q", lambda a, b: a.cast("double") * b.cast("double")),
                    F.lit(0.0).cast("double"), lambda acc, x: acc + x).alias("score"))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k"))
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def approx_cosine_topk(vectors: DataFrame, requests: DataFrame, **kw) -> DataFrame:
    """Approximate top-k vectors per search request (k = top_k, null as 5)."""
    return approx_topk(vectors.select("vec_id", "embedding"), request_k(requests), **kw)

FETCH_MESSAGES_SQL = """
WITH h AS (""" + RESOLVE_IDS_SQL + """),
m AS (SELECT seq, COALESCE(id, request_id) AS id,
             CASE WHEN regexp_full_match(date_gst, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                  THEN try_strptime(date_gst, '%Y-%m-%d %H:%M') END AS date_gst,
             group_name, sender, summary AS body FROM bronze_records)
SELECT h.query_id, h.rank, h.score, m.seq, m.id, m.date_gst, m.group_name, m.sender, m.body
FROM h JOIN m ON m.id = h.id
"""


# Reference SQL (DuckDB) for keyword matching and the hybrid search chain.
FULLTEXT_MATCH_SQL = r"""
WITH m AS (
  SELECT seq, COALESCE(id, request_id) AS id, group_name,
         regexp_extract_all(strip_accents(lower(summary)), '[\p{L}\p{N}]+') AS toks
  FROM bronze_records WHERE summary IS NOT NULL),
r AS (SELECT query_id, group_name AS g, regexp_extract_all(q, '"[^"]*"|[^\s"]+') AS terms FROM search_requests),
t AS (SELECT query_id, g, ti, raw,
             regexp_extract_all(strip_accents(lower(raw)), '[\p{L}\p{N}]+') AS words,
             ends_with(raw, '*') AND NOT starts_with(raw, '"') AS is_prefix
      FROM (SELECT query_id, g, UNNEST(terms) AS raw, generate_subscripts(terms, 1) AS ti FROM r)),
t2 AS (SELECT * FROM t WHERE len(words) > 0),
nt AS (SELECT query_id, COUNT(*) AS n FROM t2 GROUP BY 1),
tm AS (
  SELECT t2.query_id, t2.ti, m.seq, m.id FROM t2 JOIN m
    ON (t2.g IS NULL OR t2.g = '' OR t2.g = m.group_name)
  WHERE len(list_filter(range(1, len(m.toks) - len(t2.words) + 2), lambda p:
        list_bool_and(list_transform(range(1, len(t2.words) + 1), lambda i:
          CASE WHEN t2.is_prefix AND i = len(t2.words) THEN starts_with(m.toks[p + i - 1], t2.words[i])
               ELSE m.toks[p + i - 1] = t2.words[i] END)))) > 0),
hits AS (SELECT tm.query_id, tm.seq, tm.id FROM tm GROUP BY 1, 2, 3
         HAVING COUNT(DISTINCT tm.ti) = (SELECT n FROM nt WHERE nt.query_id = tm.query_id))
SELECT query_id, seq, id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY seq) AS rn FROM hits) WHERE rn <= 500
"""

_SCORED = r"""
cand AS (""" + FULLTEXT_MATCH_SQL + r"""),
q AS (SELECT query_id, CAST(embedding AS DOUBLE[]) AS e, COALESCE(top_k, 5) AS k
      FROM search_requests WHERE embedding IS NOT NULL),
s AS (SELECT q.query_id, v.vec_id, v.id, list_dot_product(q.e, CAST(v.embedding AS DOUBLE[])) AS score, q.k
      FROM q, message_vectors v),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rk FROM s),
nc AS (SELECT query_id, COUNT(*) AS n FROM cand GROUP BY 1),
msgs AS (SELECT seq, COALESCE(id, request_id) AS id,
                CASE WHEN regexp_full_match(date_gst, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
                     THEN try_strptime(date_gst, '%Y-%m-%d %H:%M') END AS date_gst,
                group_name, sender, summary AS body FROM bronze_records)
"""

RESTRICT_HITS_SQL = "WITH " + _SCORED + r"""
SELECT query_id, CAST(rk AS INTEGER) AS rank, vec_id, score FROM r
WHERE rk <= greatest(k, 100)
  AND EXISTS (SELECT 1 FROM cand c WHERE c.query_id = r.query_id AND c.id = r.id)
"""


def _hybrid_sql(pool: bool) -> str:
    pooled = "AND r.rk <= greatest(r.k, 100)" if pool else ""
    return "WITH " + _SCORED + f""",
fallback AS (SELECT r.* FROM r LEFT JOIN nc USING (query_id) WHERE nc.n IS NULL AND r.rk <= r.k),
kept AS (SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.query_id ORDER BY r.score DESC, r.vec_id) AS rk2
         FROM r JOIN nc USING (query_id)
         WHERE EXISTS (SELECT 1 FROM cand c WHERE c.query_id = r.query_id AND c.id = r.id) {pooled}),
top AS (SELECT query_id, rk AS rank, vec_id, id, score FROM fallback
        UNION ALL SELECT query_id, rk2, vec_id, id, score FROM kept WHERE rk2 <= k)
SELECT top.query_id, CAST(top.rank AS INTEGER) AS rank, top.vec_id, top.score, m.seq, m.id,
       m.date_gst, m.group_name, m.sender, m.body
FROM top JOIN msgs m ON m.id = top.id
"""


HYBRID_SEARCH_SQL = _hybrid_sql(pool=True)
HYBRID_SEARCH_FULL_POOL_SQL = _hybrid_sql(pool=False)
