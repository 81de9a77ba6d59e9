"""Prepare a document corpus for training, from filtering to packed sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that the
stage before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.jobs import QUALITY_SHARES, document_toxicity_model, quality_domains
from llm.mixing import copies, mixing_rates
from llm.packing import pack_documents
from llm.repeats import remove_repeats
from llm.simhash import near_duplicates
from llm.toxicity import toxicity_scores
from opslog.session import work_dir
from opslog.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    scored = toxicity_scores(docs, document_toxicity_model(spark, base_dir))
    return scored.where("predicted = 0").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies; rows without an id stay.

    Different texts under one id are different documents.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text")))
    keyed = docs.withColumn("_row", row)
    kept = near_duplicates(keyed, row_id="_row").where("_row = component_id").select("_row").distinct()
    return (keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"])
            .unionByName(keyed.where("_row is null")).select(docs.columns))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove text that repeated strings of 200 bytes cover; a character cut in two goes as well."""
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    whole = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    cut = remove_repeats(docs).withColumn("text", whole)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents by their fitted rates, which are never below one."""
    labels = quality_domains(read_table(spark, base_dir, "labels"))
    rates = mixing_rates(docs, labels, QUALITY_SHARES).select(
        "doc_id", copies(F.col("rate"), "doc_id").alias("_copies")).where("_copies > 1").dropDuplicates(["doc_id"])
    times = F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1))))
    return docs.join(rates, "doc_id", "left").withColumn("_copy", times).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
