"""Pack tokenised documents into training sequences of a fixed length.

Pieces are placed by the sum-of-squares rule: of the open sequences (and a new
one), take the residual gap that makes the sum of the squared numbers of open
sequences per gap smallest.  That keeps the gaps varied, so a later piece finds
one that it fills.  Longer pieces go first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.hashing import texts
from opslog.session import checkpoint_root

GROUP = 50_000      # pieces packed by one task, about
KEPT = 300_000      # new words after which a worker forgets those not met since as many words ago


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit values.

    For tokenizers that ignore case, drop white space and part letters from other
    signs: a text's ids are then those of its words in a row, and a word's ids are
    those of its letters and of the signs behind them.  Each is encoded once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}     # whole words
        self.parts: dict[bytes, bytes] = {}     # their letters, and the signs behind them
        self.older: tuple[dict, dict] = {}, {}  # both, as they were before the last KEPT words

    def ids(self, data: bytes) -> bytes:
        own = data.split()
        try:
            return b"".join(map(self.known.__getitem__, own))
        except KeyError:
            pass
        if len(self.known) > KEPT:
            self.older = self.known, self.parts
            self.known, self.parts = {}, {}
        known, parts = self.older
        new = [w for w in dict.fromkeys(own) if w not in self.known]
        self.known.update((w, known[w]) for w in new if w in known)
        split = {w: _letters_and_signs(w) for w in new if w not in known}
        new = [p for p in dict.fromkeys(x for pair in split.values() for x in pair) if p and p not in self.parts]
        self.parts.update((p, parts[p]) for p in new if p in parts)
        self._learn([p for p in new if p not in parts])
        for word, (letters, signs) in split.items():
            self.known[word] = self.parts[letters] + (self.parts[signs] if signs else b"")
        return b"".join(map(self.known.__getitem__, own))

    def _learn(self, new: list[bytes]) -> None:
        """Encode all parts as one text; a token belongs to the part that it starts in."""
        if not new:
            return
        words = [w.decode() for w in new]
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = np.searchsorted([start for start, _ in found.offsets], ends).tolist()
        at = 0
        for word, end in zip(new, cuts):
            self.parts[word] = ids[4 * at:4 * end]
            at = end


def _letters_and_signs(word: bytes) -> tuple[bytes, bytes]:
    """Letters and the signs that follow them, if the word is made up of just these; else the word and nothing."""
    letters = word.rstrip(b"!#$%&)*,.:;?")
    if letters.isalpha():
        return letters.lower(), word[len(letters):]
    # As the tokenizer sees them: some letters end in a combining mark in lower case, which joins the signs.
    if letters and len(letters) < len(word) and normalize("NFC", letters.decode()).lower().isalpha():
        return letters, word[len(letters):]
    return word, b""


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that tasks share the words it knows."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", row_id: str = "doc_id",
                 length: int = 4096, end: int = 1) -> DataFrame:
    """Cut each document's ids, closed by the id ``end``, into pieces of at most ``length``.

    Returns ``row_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``
    of the piece's ids as little-endian unsigned 32-bit values.  A null text is empty.
    """
    rows = docs.select(F.col(row_id).alias("_id"), F.col(text).alias("_text"))
    close = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            row, found = [], []
            for i, data in enumerate(texts(batch, "_text")):
                ids = words.ids(data.tobytes()) + close
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    row.append(i)
                    found.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(x, k) for x, k in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if row:
                yield pa.RecordBatch.from_arrays([batch.column("_id").take(pa.array(row)), *columns],
                                                 ["_id", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["_id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"_id {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("_id", row_id))


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, packed in the given order by the sum-of-squares rule."""
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]     # by residual gap
    count = np.zeros(size + 1, np.int64)
    bins, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i, need in enumerate(lengths.tolist()):
        # The change in the sum of squares is 2 * (count[gap - need] - count[gap] + 1) for an
        # open bin, where a bin that is filled leaves the sum, and 2 * count[size - need] + 1 for a new one.
        gaps = np.flatnonzero(count[need:]) + need
        change = 2 * (count[gaps - need] - count[gaps]) + 2
        change[gaps == need] -= 1
        best = int(change.argmin()) if len(gaps) else -1
        if best >= 0 and change[best] <= 2 * count[size - need] + 1:
            gap = int(gaps[best])
            to = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, to, made = size, made, made + 1
        bins[i], offset[i] = to, size - gap
        if gap > need:
            open_bins[gap - need].append(to)
            count[gap - need] += 1
    return bins, offset


def pack_documents(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                   row_id: str = "doc_id", length: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns the columns of ``token_pieces``, ``sequence_id`` and ``offset`` (the
    piece's place there).  Every piece is placed once; pieces of one sequence
    follow each other without gaps.  ``tokenizer`` is a tokenizer file that every
    executor can read; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path, text, row_id, length).checkpoint()
    groups = -(-pieces.count() // GROUP) or 1
    group = F.pmod(F.xxhash64(row_id, "piece", "ids_crc32"), F.lit(groups))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", ascending=False, kind="stable")
        bins, offset = place(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=rows.pop("_group") * 2**32 + bins, offset=offset)

    schema = f"{row_id} {pieces.schema[row_id].dataType.simpleString()}, piece int, start long, length long, " \
             "ids_crc32 long, sequence_id long, offset long"
    return pieces.withColumn("_group", group).groupBy("_group").applyInPandas(pack, schema)
