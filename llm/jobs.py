"""Jobs that apply the operators of this package to the tables of a folder.

Each takes ``(spark, base_dir)``; ``base_dir`` holds one ``<table>.parquet`` per
table.  Results hold one short row per document (or piece, or query), so they
can be compared and joined without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.fingerprints import as_text, likeness, multiset_sum, paragraph_hashes
from llm.html_text import extract_text
from llm.mixing import mixing_rates
from llm.packing import pack_documents
from llm.pieces import decode_pieces, encode_pieces
from llm.repeats import remove_repeats
from llm.sharding import shard_records
from llm.simhash import near_duplicates
from llm.topk import top_k
from llm.toxicity import fit_toxicity, toxicity_scores
from opslog.functions.ranking import with_global_rank
from opslog.session import work_dir
from opslog.sources.tables import read_table


def held_out(doc_id: Column) -> Column:
    """Rows kept apart from training: one third, by the CRC-32 of the id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document, how many of them repeated 200-byte strings cover, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies that it belongs to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document; labels of held-out documents are not learnt from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity_scores(docs, document_toxicity_model(spark, base_dir))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "score", "predicted")


def document_toxicity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights learnt from the labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, base_dir, "documents"), labels)


def domain_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that nine tenths of all tokens are of high quality."""
    labels = read_table(spark, base_dir, "labels")
    return mixing_rates(read_table(spark, base_dir, "documents"), quality_domains(labels), QUALITY_SHARES)


QUALITY_SHARES = {"high": 0.9, "low": 0.1}


def quality_domains(labels: DataFrame) -> DataFrame:
    """The domain of each document with a quality label."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "high").when(F.col("quality") == 0, "low").alias("domain"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents dealt to eight shards of near equal bytes."""
    docs = read_table(spark, base_dir, "documents")
    records = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                          F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shard_records(records, work_dir(spark, "slot-map"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited text, and how alike they are.

    In the edited text the second half is replaced by as many characters from
    the start of the next document, by falling id; after the last comes the
    first.  Rows with the same id and text count as one in that order.
    """
    rows = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("_key", F.xxhash64("doc_id", "text"))
    keys = rows.groupBy("_key").agg(F.first("doc_id").alias("doc_id"), F.first(F.length("text")).alias("n_chars"))
    ranked = with_global_rank(keys, [F.desc_nulls_last("doc_id"), F.col("_key")], "rank", dtype="long").checkpoint()
    last = ranked.count()
    pairs = ranked.select(F.col("_key").alias("_to"), "doc_id", F.expr("n_chars div 2").cast("int").alias("_half"),
                          (F.pmod("rank", F.lit(max(last, 1))) + 1).alias("rank")).join(
        ranked.select("rank", "_key"), "rank").select("_key", "_to", "doc_id", "_half")
    # Both joins read the same two columns by the same key, so texts are shuffled once.
    texts = rows.select("_key", "text")
    # Repeated rows have one key; the document before them is followed by one of them.
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_to"))
    following = (texts.join(pairs, "_key").withColumn("_copy", copy).where("_copy = 1")
                 .withColumn("_hashes", paragraph_hashes(F.col("text")))
                 .select(F.col("_to").alias("_key"), "doc_id", "_half",
                         F.substring("text", F.lit(1), F.col("_half")).alias("_head"),
                         multiset_sum(F.col("_hashes")).alias("_next")))
    both = texts.join(following, "_key").withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("_half")).cast("int")), "_head")
    found = (both.withColumn("_edited", edited)
             .withColumn("_hashes", paragraph_hashes(F.col("text")))
             .withColumn("_edited_hashes", paragraph_hashes(F.col("_edited")))
             .select("doc_id", "n_chars", F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"), "_next",
                     multiset_sum(F.col("_hashes")).alias("_own"), multiset_sum(F.col("_edited_hashes")).alias("_new")))
    return found.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("_own")).alias("fingerprint"),
                        as_text(F.col("_new")).alias("edited_fingerprint"),
                        likeness(F.col("_own"), F.col("_new")).alias("near_edited"),
                        likeness(F.col("_own"), F.col("_next")).alias("near_next"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and a digest of the text read back from them."""
    encoded = encode_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_pieces(encoded).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                         F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                                         F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
