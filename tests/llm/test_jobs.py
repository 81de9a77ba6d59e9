"""Jobs and pipeline stages over small tables made up for the tests, against plain Python."""

import collections
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from llm import jobs, toxicity
from llm.html_text import main_path, text_blocks, text_under
from llm.packing import WordTokenizer, token_pieces
from llm.sharding import shard_records

WORDS = ["so", "it", "goes,", "VERİ.", "İ", "é", "é!", "naïve?", "ﬁn", "don't", "A.B.", "12%", "ΣΑΣ.", "x" * 30, "  ", "\n", "全角"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(30, 90)) + ["vile"] * (i % 5 == 0)) + ".\nEnd.", "en", f"s{i % 3}", 1)
            for i in range(300)]
    rows += [(300 + i, rows[i + 1][1], "en", "s0", 1) for i in range(3)] + [(400, None, None, None, None), (401, "", "en", "s1", 0)]
    rows += [rows[7], rows[7]]
    at = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{at}/documents.parquet")
    labels = [(i, int(i % 2), int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    return at, rows


def test_edited_texts_and_repeated_rows(spark, folder):
    at, rows = folder
    got = jobs.edited_fingerprints(spark, at).collect()
    assert collections.Counter(r.doc_id for r in got) == collections.Counter(r[0] for r in rows)
    texts = {r[0]: r[1] or "" for r in rows}
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, [*ids[1:], ids[0]]))
    for r in got:
        own, after = texts[r.doc_id], texts[following[r.doc_id]]
        half = len(own) // 2
        assert r.n_chars == len(own)
        if r.doc_id != 7:       # a repeated row follows itself
            assert r.edited_sha256 == hashlib.sha256((own[:len(own) - half] + after[:half]).encode()).hexdigest()


def test_fingerprints_equal_the_definition(spark, folder):
    at, rows = folder
    got = {r.doc_id: r.fingerprint for r in jobs.near_duplicate_groups(spark, at).collect()}
    for i, text, *_ in rows:
        own = (text or "").lower().split()
        parts = [" ".join(own[j:j + 3]) for j in range(max(len(own) - 2, 1))] if own else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i] == f"{bits:016x}"


def test_held_out_labels_are_not_learnt_from(spark, folder, tmp_path):
    at, _ = folder
    docs, labels = (spark.read.parquet(f"{at}/{t}.parquet") for t in ("documents", "labels"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    held = jobs.held_out(labels["doc_id"])
    labels.withColumn("toxic", jobs.F.when(held, 1 - jobs.F.col("toxic")).otherwise(jobs.F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    first, second = ({r.doc_id: (r.held_out, r.score) for r in jobs.toxicity(spark, d).collect()} for d in (at, str(tmp_path)))
    assert first == second
    assert all(held == (zlib.crc32(str(i).encode()) % 3 == 1) for i, (held, _) in first.items())


def test_token_ids_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, own, rng = Tokenizer.from_file(path), WordTokenizer(path), random.Random(3)
    texts = ["VERİ.", "İ!", *(rng.choice(["", " "]).join(rng.choices(WORDS, k=rng.randint(1, 12))) for _ in range(1500))]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.ids(text.encode()), "<u4").tolist() == ids, text
    pieces = token_pieces(spark.createDataFrame([(1, " ".join(texts))], "doc_id long, text string"), path, length=100).collect()
    ids = np.array([*whole.encode(" ".join(texts), add_special_tokens=False).ids, 1], "<u4")
    for r in pieces:
        assert r.start == 100 * r.piece and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    assert sum(r.length for r in pieces) == len(ids)


def test_shards_of_records_with_clashing_columns(spark):
    rows = spark.range(50).selectExpr("id as doc_id", "id + 1 as size", "'x' as shard", "0 as slot", "1 as virtual_slot")
    got = shard_records(rows, jobs.work_dir(spark, "clash"), 4).collect()
    assert {r.shard for r in got} == {0, 1, 2, 3}


BODY = [f"Paragraph {i} of the text" for i in range(20)]
TEXT = "".join(f"<p>{x}</p>" for x in BODY)


@pytest.mark.parametrize("page, path", [
    (f"<form id=page action=/><div class=post>{TEXT}</div><input name=q></form>", None),
    (f"<div class=teaser><p>Read on</div><div class=post>{TEXT}</div>", "html>body>div.teaser"),
    (f"<div class=post><button>{TEXT}</div>", None),
])
def test_page_text_survives(page, path):
    html = f"<html><body><nav>Home</nav>{page}"
    path = path and ">" + path      # a host's path that only holds a teaser here
    lines = text_under(text_blocks(html), path or main_path(text_blocks(html))[0]).split("\n")
    assert [x for x in lines if x != "Read on"] == BODY


@pytest.mark.parametrize("part", ["<a ", "<button>", "<!", "<div class='x "])
def test_unclosed_tags_take_little_time(part):
    began = time.process_time()
    text_blocks(part * (300_000 // len(part)))
    assert time.process_time() - began < 5


def test_stages(spark, folder):
    at, rows = folder
    docs = spark.read.parquet(f"{at}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, at)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert sum(i % 5 == 0 for i in left if i < 300) <= 3 and sum(i % 5 != 0 for i in left if i < 300) >= 237
    once = corpus_pipeline.keep_one_of_near_copies(spark, docs, at).collect()
    assert len(once) == 301 and {r.doc_id for r in once}.isdisjoint({300, 301, 302, 401})
    reused = spark.createDataFrame([(7, "one text of a reused id", "en", "s", 9), (7, "and quite another text", "en", "s", 9),
                                    (7, "and quite another text", "en", "s", 9), (8, "and quite another text", "en", "s", 9),
                                    (None, "a text without an id", "en", "s", 9)], docs.schema)
    once = corpus_pipeline.keep_one_of_near_copies(spark, reused, at).collect()
    assert sorted((r.doc_id or 0, r.text[:3]) for r in once) == [(0, "a t"), (7, "and"), (7, "one")]
    passage = "This passage was made up to stand in two texts. " * 8
    two = spark.createDataFrame([(i, f"{i} {passage}{i * 11}", "en", "s", 9) for i in range(2)], docs.schema)
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_strings(spark, two, at).collect()}
    assert [len(cut[i].text) == cut[i].n_chars < 40 for i in range(2)] == [True, True]
    mixed = corpus_pipeline.mix_domains(spark, docs.dropDuplicates(["doc_id"]), at)
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == {r[0] for r in rows}
    packed = corpus_pipeline.pack(spark, docs, at).collect()
    assert collections.Counter(r.doc_id for r in packed) == collections.Counter(r[0] for r in rows)


def test_model_does_not_depend_on_row_order(spark, folder):
    at, _ = folder
    docs, labels = (spark.read.parquet(f"{at}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.dropDuplicates(["doc_id"])
    first, again = (toxicity.fit_toxicity(docs.repartition(n, key), labels).collect() for n, key in ((3, "n_chars"), (7, "text")))
    assert first and sorted(first) == sorted(again)
