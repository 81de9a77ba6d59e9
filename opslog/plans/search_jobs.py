"""Search and indexing jobs over bronze messages, the vector table and requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslog.functions.ranking import with_dense_ids
from opslog.operators import search as V
from opslog.operators.clean import silver_messages
from opslog.session import work_dir
from opslog.sources import versions
from opslog.sources.tables import read_table


def _messages(spark, base_dir):
    return silver_messages(read_table(spark, base_dir, "bronze_records"))


def _vectors(spark, base_dir):
    return read_table(spark, base_dir, "message_vectors")


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "search_requests")


def fulltext_match(spark: SparkSession, base_dir: str, limit: int = 500) -> DataFrame:
    return V.fulltext_match(_messages(spark, base_dir), _requests(spark, base_dir), limit)


def embed_messages(spark: SparkSession, base_dir: str, encoder=None) -> DataFrame:
    """Vectors of every message body and every search query text, one encoder for both."""
    msgs = V.embed_texts(_messages(spark, base_dir), "body", encoder=encoder).select(
        F.lit("message").alias("kind"), F.col("seq").alias("key"), "embedding")
    qs = V.embed_texts(_requests(spark, base_dir), "q", encoder=encoder).select(
        F.lit("query").alias("kind"), F.col("query_id").alias("key"), "embedding")
    return msgs.unionByName(qs)


def build_vector_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.build_vector_table(_vectors(spark, base_dir))


def cosine_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.cosine_topk(_vectors(spark, base_dir), _requests(spark, base_dir))


def restrict_hits(spark: SparkSession, base_dir: str, pool: int = 100, limit: int = 500) -> DataFrame:
    vectors, requests = _vectors(spark, base_dir), _requests(spark, base_dir)
    hits = V.cosine_topk(vectors, requests, pool)
    cands = V.fulltext_match(_messages(spark, base_dir), requests, limit)
    return V.restrict_hits(hits, vectors, cands)


def resolve_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    vectors = _vectors(spark, base_dir)
    return V.resolve_ids(V.cosine_topk(vectors, _requests(spark, base_dir)), vectors)


def fetch_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    vectors = _vectors(spark, base_dir)
    hits = V.resolve_ids(V.cosine_topk(vectors, _requests(spark, base_dir)), vectors)
    return V.fetch_messages(hits, _messages(spark, base_dir))


def hybrid_search(spark: SparkSession, base_dir: str, pool: int = 100) -> DataFrame:
    return V.hybrid_search(_messages(spark, base_dir), _vectors(spark, base_dir),
                           _requests(spark, base_dir), pool)


def hybrid_search_full_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.hybrid_search(_messages(spark, base_dir), _vectors(spark, base_dir),
                           _requests(spark, base_dir), pool=None)


def index_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.index_coverage(_messages(spark, base_dir), _vectors(spark, base_dir))


def index_messages(messages: DataFrame, offset: int = 0, encoder=None) -> DataFrame:
    """Vector rows for messages: vec_id = offset + rank by seq, with the seq kept as cursor."""
    ranked = with_dense_ids(messages.select("seq", "id", "body"), "seq", "vec_id", offset)
    return V.embed_texts(ranked, "body", encoder=encoder).select("vec_id", "id", "embedding", "seq")


def build_message_index(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        encoder=None) -> DataFrame:
    """Embed every message and write the vector table (ids and vectors together)."""
    messages = _messages(spark, base_dir)
    if messages.isEmpty():
        return spark.createDataFrame([], "vec_id bigint, id string, embedding array<float>")
    path = os.path.join(out_dir or work_dir(spark, "index"), "vectors")
    index_messages(messages, 0, encoder).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("vec_id", "id", "embedding")


def append_new_vectors(spark: SparkSession, messages: DataFrame, table_path: str, base_count: int,
                       last_seq: int | None, batch: str, encoder=None) -> DataFrame:
    """Append vectors for messages with seq > last_seq into ``table_path/batch=<batch>``.

    The batch folder holds the vectors and their seq, so the cursor (the
    largest indexed seq) advances exactly when the vectors land; rewriting the
    same batch replaces it instead of adding a second copy.
    """
    new = messages if last_seq is None else messages.where(F.col("seq") > F.lit(last_seq))
    rows = index_messages(new, base_count, encoder)
    rows.write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch}"))
    return rows


def index_new_messages(spark: SparkSession, base_dir: str, last_seq: int | None = None,
                       out_dir: str | None = None, encoder=None) -> DataFrame:
    """Vectors for messages past the cursor, continuing ids after the current table."""
    path = os.path.join(out_dir or work_dir(spark, "index-new"), "vectors")
    base = _vectors(spark, base_dir).count()
    messages = _messages(spark, base_dir)
    if (messages if last_seq is None else messages.where(F.col("seq") > last_seq)).isEmpty():
        return spark.createDataFrame([], "vec_id bigint, id string, embedding array<float>")
    append_new_vectors(spark, messages, path, base, last_seq, "0", encoder)
    return spark.read.parquet(path).select("vec_id", "id", "embedding")


def approx_cosine_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.approx_cosine_topk(_vectors(spark, base_dir), _requests(spark, base_dir))


def search_by_text(spark: SparkSession, base_dir: str, pool: int = 100, limit: int = 500,
                   out_dir: str | None = None, encoder=None) -> DataFrame:
    """Answer the text of each request over an index built here; one encoder serves both sides."""
    index = build_message_index(spark, base_dir, out_dir, encoder)
    requests = V.embed_texts(_requests(spark, base_dir).drop("embedding"), "q", encoder=encoder)
    return V.hybrid_search(_messages(spark, base_dir), index, requests, pool, limit)


def search_any_none(spark: SparkSession, base_dir: str, all_of=("crane",), any_of=("delay", "지연", "dam*"),
                    none_of=("cleared", '"gate pass"'), group: str | None = None) -> DataFrame:
    return V.search_any_none(_messages(spark, base_dir), all_of, any_of, none_of, group)


def repair_message_index(spark: SparkSession, base_dir: str, out_dir: str | None = None, encoder=None) -> DataFrame:
    """Repair the vector table after crashes and publish it as a new version.

    Until that is complete, readers of ``versions.current`` get the old index.
    """
    path = os.path.join(out_dir or work_dir(spark, "index-repair"), "vectors")
    before = versions.current(spark, path)
    vectors = _vectors(spark, base_dir) if before is None else before
    return versions.publish(V.repair_index(_messages(spark, base_dir), vectors, encoder), path)
