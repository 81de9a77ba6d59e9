"""SentencePiece ids and texts against the library, on texts made up for the tests."""

import os

import pytest

from llm.pieces import decode_pieces, default_model, encode_pieces, piece_model

TEXTS = ["", " ", "  a", "a  b ", "a\tb\nc", "ﬁ①", "a▁b", "▁▁ ▁x", "\x00a", "</s> <0x0A>", "a\xa0b", "　全角 ＡＢ", "é é  ",
         "x" * 5000, "全" * 3000, "so it goes, " * 3000, None, "so it goes, on and on", "so it goes, on and on"]


@pytest.mark.parametrize("table", [1 << 18, 2])
def test_ids_and_texts_equal_the_library(spark, table):
    rows = [(i, t, 7, "clash") for i, t in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, _row string").repartition(3)
    model = piece_model(default_model())
    got = decode_pieces(encode_pieces(docs, table=table)).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = model.encode(TEXTS[r.doc_id] or "")
        assert (r.ids, r.text, r._row) == (ids, model.decode(ids), "clash")
    assert encode_pieces(docs.limit(0)).count() == 0
    assert os.environ["TOKENIZER_DIR"]
