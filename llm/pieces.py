"""SentencePiece ids of whole texts by way of a table of distinct words.

In vocabularies whose pieces never hold a white-space marker behind another
character, no piece crosses the start of a marked word.  A text's ids are then
those of its marked words in a row.  So words are counted over all documents,
the common ones are segmented once, in a table that is sent to every task, and
each text is put together from the table by position.  Words too rare for the
table are segmented where they stand.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.hashing import texts
from opslog.session import work_dir

MARK = "▁"
TABLE = 1 << 18         # words in the table, at most
LONGEST = 64            # characters of a word in the table, at most
HELD = 1 << 18          # distinct words that a task counts at once, about
RARE = 1 << 17          # words beside the table that a task remembers

# A marked word: white space before it, of which the first marker is left out here, and its other characters.
_marked_words = re.compile(" ( *[^ ]*)").findall


def marked_words(text: str) -> list[str]:
    """Marked words of a text without their first marker; a marker alone is an empty string."""
    return _marked_words(" " + text.replace(MARK, " ")) if text else []


@cache
def piece_model(path: str):
    """One model for each worker process.  Fails if its pieces can cross a white-space marker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    crossing = [p for p in map(model.id_to_piece, range(model.vocab_size())) if MARK in p.lstrip(MARK)]
    if crossing or model.encode("a") == model.encode(" a") or model.normalize("a  ①") != f"{MARK}a{MARK}{MARK}①":
        raise ValueError(f"texts can't be cut into marked words for {path}")
    return model


def segment(model, words: list[str]) -> list[bytes]:
    """The ids of each marked word, as 32-bit integers."""
    alone = np.array([model.piece_to_id(MARK)], np.int32).tobytes()
    found = model.encode(words, num_threads=1) if words else []
    return [np.array(ids, np.int32).tobytes() if word else alone for word, ids in zip(words, found)]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each marked word occurs in all texts: word, times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = Counter(), 0
        for batch in batches:
            for data in texts(batch, "_text"):
                found.update(marked_words(data.tobytes().decode()))
                size += len(data)
                if len(found) > HELD or size > 1 << 26:
                    yield _counts(found)
                    found, size = Counter(), 0
        if found:
            yield _counts(found)

    parts = docs.select(F.col(text).alias("_text")).mapInArrow(run, "word string, times long")
    return parts.groupBy("word").agg(F.sum("times").alias("times"))


def _counts(found: Counter) -> pa.RecordBatch:
    short = [(w, n) for w, n in found.items() if len(w) <= LONGEST]
    return pa.RecordBatch.from_arrays([pa.array([w for w, _ in short], pa.string()),
                                       pa.array([n for _, n in short], pa.int64())], ["word", "times"])


def word_table(docs: DataFrame, model: str, text: str = "text", size: int = TABLE) -> dict[str, bytes]:
    """Ids of the most common words, each segmented once: as many as ``size`` has room for.

    Words are taken by falling frequency, in steps of an eighth of a power of
    two, while all of a step fit; a word that occurs once is left out.
    """
    at = work_dir(docs.sparkSession, "words")
    count_words(docs, text).where("times > 1").write.parquet(at)
    counted = docs.sparkSession.read.parquet(at).withColumn("step", F.floor(F.log2("times") * 8))
    least, room = math.inf, size
    for step, words in sorted(counted.groupBy("step").count().collect(), reverse=True):
        room -= words
        if room < 0:
            break
        least = step

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("word")
            yield pa.RecordBatch.from_arrays([own, pa.array(segment(piece_model(model), own.to_pylist()), pa.binary())],
                                             ["word", "ids"])

    common = counted.where(F.col("step") >= F.lit(float(least))).select("word").mapInArrow(run, "word string, ids binary")
    found = common.toArrow()
    return dict(zip(found["word"].to_pylist(), found["ids"].to_pylist()))


def encode_pieces(docs: DataFrame, model: str | None = None, text: str = "text", table: int = TABLE) -> DataFrame:
    """Columns of ``docs`` other than ``text``, and ``ids``: its ids, without begin and end ids.

    They equal those of the sentencepiece library over the whole text.  A null
    text is empty and has no ids.  A column ``ids`` of ``docs`` is replaced.
    ``model`` is a file that every executor can read; by default
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.  Every row is kept, repeated
    rows too; an empty table gives an empty result.
    """
    path = model or default_model()
    known = docs.sparkSession.sparkContext.broadcast(word_table(docs, path, text, table))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "ids")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("_row"), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = dict(known.value), 0    # and rarer words as they come
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                found = []
                for data in texts(batch, "_text"):
                    words = marked_words(data.tobytes().decode())
                    new = list(set(words).difference(own))
                    own.update(zip(new, segment(piece_model(path), new)))
                    found.append(b"".join(map(own.__getitem__, words)))
                    held += sum(map(len, new))
                    if len(own) > len(known.value) + RARE or held > 1 << 24:
                        own, held = dict(known.value), 0
                ends = np.cumsum([0, *(len(x) // 4 for x in found)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("_row"), ids], ["_row", "ids"])

    schema = f"_row {rows.schema['_row'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(run, schema).select("_row.*", "ids").drop("_")


def decode_pieces(rows: DataFrame, model: str | None = None, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add ``text``, which the library reads from each row's whole ``ids``; null ids give an empty text."""
    path = model or default_model()

    @F.arrow_udf("string")
    def read(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = piece_model(path).decode
        for column in columns:
            ends = column.offsets.to_numpy()
            every = column.values.to_numpy()
            yield pa.array([decode(every[a:b].tolist()) if b > a else "" for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return rows.withColumn(text, read(F.col(ids)))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
