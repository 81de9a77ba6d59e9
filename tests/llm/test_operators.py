"""Each operator against a brute-force version or a round trip, on small rows made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from llm import repeats, simhash
from llm.components import component_roots
from llm.fingerprints import deleted, inserted, likeness, multiset_sum, paragraph_hashes
from llm.html_text import extract_text, main_path, text_blocks, text_under
from llm.mixing import fit_rates
from llm.packing import pack_documents
from llm.sharding import rebalance, shard_records
from llm.topk import top_k
from llm.toxicity import fit_toxicity, toxicity_scores
from llm.url_lists import judge_captures


def odd_documents(seed=1):
    """Texts with copies, near copies, shared passages, a long run of one sign, null, empty and white space."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    texts += texts[:4] + [t + " tail" for t in texts[4:8]] + [f"{i} {passage} {t}" for i, t in enumerate(texts[8:20])]
    texts += [f"{t[:50]}{'=-' * 150}{t[50:90]}{'=-' * 120}{i}" for i, t in enumerate(texts[20:30])]
    return list(enumerate([*texts, None, "", "  \n", "x" * 900, "Ab c"])) + [(3, texts[3])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in odd_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, _text int").repartition(3)


def without_repeats(rows, length):
    """How often each row of figures is due, by a count of all strings of ``length`` bytes."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = collections.Counter(t[a:a + length] for _, t in texts for a in range(len(t) - length + 1))
    expected = collections.Counter()
    for i, t in texts:
        keep = [True] * len(t)
        for a in range(len(t) - length + 1):
            if seen[t[a:a + length]] > 1:
                keep[a:a + length] = [False] * length
        kept = bytes(b for b, k in zip(t, keep) if k)
        runs = sum(not k and (a == 0 or keep[a - 1]) for a, k in enumerate(keep))
        expected[i, len(t), len(t) - len(kept), runs, hashlib.sha256(kept).hexdigest()] += 1
    return expected


def figures(rows):
    return collections.Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows)


@pytest.mark.parametrize("hot", [4096, 2])
def test_repeated_strings(spark, docs, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    assert figures(repeats.remove_repeats(docs, 200).collect()) == without_repeats(odd_documents(), 200)


@pytest.mark.parametrize("hot", [4096, 1])
def test_strings_that_repeat_within_a_short_run_or_at_the_edge_of_a_passage(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    rng = random.Random(6)
    passages = ["".join(rng.choices("abcdefghij", k=400)) for _ in range(2)]
    texts = ["abc" * 80, "x" * 205, f"{passages[0][:30]}{'no' * 130}"]      # each repeats only itself
    for i in range(40):
        cut = passages[i % 2][rng.randint(0, 90):rng.randint(310, 400)]
        texts.append("".join(rng.choices("abcdefghij", k=rng.randint(0, 60))) + cut + "ab" * rng.randint(0, 120))
    rows = list(enumerate(texts))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert figures(got) == without_repeats(rows, 200)


def test_common_passages_do_not_shuffle_the_texts_again(spark, monkeypatch):
    """Only the last join, which is not run here, may shuffle whole texts; each is long and holds one short passage."""
    monkeypatch.setattr(repeats, "HOT", 4)
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefghij", k=300))
    rows = [(i, "".join(rng.choices("abcdefghij", k=20_000)) + passage) for i in range(40)]
    docs = spark.createDataFrame(rows, "_key long, _text string")
    written = []
    parquet = DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        written.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    runs = repeats.repeated_runs(docs, 200, 48)
    assert written and not any("Join" in plan and "_text" in plan for plan in written)
    assert {r._key: [tuple(x) for x in r._runs] for r in runs.collect()}.keys() == set(range(40))


def test_a_run_of_equal_signs_makes_few_stretches():
    for text in (b"x" * 100_000, b"=-" * 50_000, b"a" + b"x" * 500 + b"b"):
        anchor, first, count, offset = repeats.stretches(np.frombuffer(text, np.uint8), 200, 48)
        assert len(anchor) <= len(text) / 70 + 8
        assert (np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)).tolist() \
            == list(range(len(text) - 199))
        assert 0 <= offset.min() and offset.max() <= 152 and (count - 1 <= offset).all()


def test_texts_that_share_a_passage_do_not_meet_in_one_group():
    rng = random.Random(4)
    passage = rng.randbytes(300)
    texts = [rng.randbytes(200) + passage for _ in range(50)]
    # 100 windows from 50 bytes before the passage on, with an anchor inside it; the last bit marks a common anchor.
    place = (150 << 20) | (100 << 11) | (100 << 2) | 1
    batch = pa.RecordBatch.from_pydict({"_text": texts, "_places": [[place]] * 50, "_ids": [[i] for i in range(50)],
                                        "_copies": [[0]] * 50})
    groups = collections.Counter(g for b in repeats._content_rows(200, 48)([batch]) for g in b.column("_group").to_pylist())
    assert max(groups.values()) == 1


@pytest.mark.parametrize("crowded", [256, 1])
def test_near_links_join_what_brute_force_joins(spark, crowded):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(4)}
    values = sorted(prints)
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                parent[find(a)] = find(b)
    signed = {v: v - (1 << 64) * (v >> 63) for v in values}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "_fingerprint long")
    roots = {r.node: r.root for r in component_roots(simhash.near_links(frame, crowded=crowded)).collect()}
    groups = collections.defaultdict(set)
    for v in values:
        groups[find(v)].add(roots.get(signed[v], signed[v]))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_near_duplicates_of_odd_texts(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    empty = [i for i, t in odd_documents() if not (t or "").split()]
    assert {got[i].fingerprint for i in empty} == {"0" * 16}
    assert {got[i].component_id for i in empty} == {min(empty)}
    assert got[40].component_id == 0


def test_packing_is_whole_and_gapless(spark, docs):
    rows = pack_documents(docs, length=64).collect()
    placed = collections.defaultdict(list)
    for r in rows:
        placed[r.sequence_id].append((r.offset, r.length))
    for parts in placed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert {r.doc_id for r in rows} == {i for i, _ in odd_documents()}
    total = sum(r.length for r in rows)
    assert len(placed) <= total / 64 * 1.05 + 2


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["vile"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame, frame.where("doc_id < 600"))
    got = toxicity_scores(frame.where("doc_id >= 600"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.97
    empty = toxicity_scores(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first()
    assert 0 <= empty.score <= 1 and empty.predicted == 0


def test_rates_meet_targets(spark):
    rows = spark.createDataFrame([(10, [0.9, 0.1]), (30, [0.2, 0.8]), (5, [0.5, 0.5])], "tokens long, posterior array<double>")
    got = fit_rates(rows, [0.5, 0.5], room=1.2).collect()
    total = [sum(r.rate * r.tokens * r.posterior[i] for r in got) for i in (0, 1)]
    assert min(r.rate for r in got) >= 1 and abs(total[0] / sum(total) - 0.5) < 0.01


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    values = np.vstack([rng.normal(size=(300, 12)), np.ones((20, 12))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [float("nan")] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(frame, frame.where("vec_id % 50 = 0"), 5).collect()}
    whole = np.floor(values.astype(np.float64) * 256).astype(np.int64)
    expected = set()
    for q in range(0, 320, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(320), -score)) if i != q][:5]
        expected |= {(q, n + 1, int(i), int(score[i])) for n, i in enumerate(order)}
    assert got == expected


def test_shards(spark, tmp_path):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size")).repartition(5)
    got = shard_records(rows, str(tmp_path / "map"), 8).collect()
    load = collections.Counter()
    for r in got:
        load[r.shard] += r["size"]
    assert len(got) == 2000 and max(load.values()) - min(load.values()) < 100
    for shard in range(8):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    old, loads = np.arange(100) % 4, np.full(100, 7)
    new = rebalance(old, loads, 5)
    assert set(new[new != old]) == {4}


def test_fingerprints_are_edited_in_place(spark):
    row = spark.createDataFrame([("One two. Three\nfour", "four\nThree\nOne two", "Three", "One two\nfour")], "a string, b string, c string, d string")
    sums = row.select(*(multiset_sum(paragraph_hashes(F.col(c))).alias(c) for c in "abcd"))
    got = sums.select(F.col("a") == F.col("b"), deleted(F.col("a"), F.col("c")) == F.col("d"),
                      inserted(F.col("d"), F.col("c")) == F.col("b"), likeness(F.col("a"), F.col("d"))).first()
    assert got[:3] == (True, True, True) and 0.5 < got[3] < 1


def test_fingerprints_of_very_many_equal_lines(spark):
    rows = spark.createDataFrame([("x\n" * 100_000, "x\n" * 50_000)], "a string, b string")
    hashes = rows.select(*(paragraph_hashes(F.col(c)).alias(c) for c in "ab"))
    sums = hashes.select(*(multiset_sum(F.col(c)).alias(c) for c in "ab"))
    got = sums.select(deleted(F.col("a"), F.col("b")) == F.col("b"), likeness(F.col("a"), F.col("b"))).first()
    assert got[0] and got[1] == pytest.approx(0.8)      # 2ab / (aa + bb)


def test_page_text(spark):
    page = ("<html><body><header>Site</header><nav><a href=/>Home</a></nav><div class='post-{i}'><h1>Title {i}</h1>"
            "<p>First &amp; <b>bold</b>\n text<p>Second</div><div class=comments><p>Nice!</div><footer>End</footer>")
    rows = [(i, "http://a.org/x", page.replace("{i}", str(i))) for i in range(3)] + [(9, None, None), (10, "http://a.org", "")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Title 1\nFirst & bold text\nSecond" and got[9] == got[10] == ""


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Lead</p><div class='entry-content'>{}</div></article>",
    "<div class=post><h1>Title</h1><p>Lead</p><div class='entry'>{}</div></div>",
    "<div class='content with-sidebar'><article><h1>Title</h1><p>Lead</p>{}</article><div class=sidebar>More</div></div>",
    "<div class='no-sidebar'><h1>Title</h1><p>Lead</p>{}</div><div class=sidebar>More</div>",
    "<article><h1>Title</h1><p>Lead</p><div class='text with-ads'>{}<div class=ads>Buy</div></div></article>",
])
def test_page_text_is_whole(page):
    body = [f"Paragraph {i} of the text" for i in range(20)]
    html = f"<html><body><nav>Home</nav>{page.format(''.join(f'<p>{x}</p>' for x in body))}<div class=comments><p>Nice!</div>"
    blocks = text_blocks(html)
    assert text_under(blocks, main_path(text_blocks(html))[0]).split("\n") == ["Title", "Lead", *body]


def test_list_entries_keep_the_case_of_paths(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('A.org/Spam/', 'spam', timestamp'2025-01-01', true)
        AS t(pattern, category, changed_at, listed)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://a.Org/Spam/X', timestamp'2025-01-02'),
        (2, 'http://a.org/spam/X', timestamp'2025-01-02') AS t(id, url, fetched_at)""")
    assert sorted((r.id, r.blocked) for r in judge_captures(captures, entries).collect()) == [(1, True), (2, False)]


def test_lists_count_as_of_the_fetch(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('bad.org', 'spam', timestamp'2025-01-02', true),
        ('bad.org', 'spam', timestamp'2025-01-05', false), ('ok.org/x/', 'adult', timestamp'2025-01-01', true)
        AS t(pattern, category, changed_at, listed)""")
    captures = spark.sql("""SELECT * FROM VALUES (1, 'http://www.Bad.org/a', timestamp'2025-01-01'),
        (2, 'http://www.bad.org/a', timestamp'2025-01-02'), (3, 'http://bad.org', timestamp'2025-01-05'),
        (4, 'https://ok.org/x/y?z', timestamp'2025-01-09'), (5, 'https://ok.org/y', timestamp'2025-01-09'),
        (6, null, timestamp'2025-01-09'), (2, 'http://www.bad.org/a', timestamp'2025-01-02')
        AS t(id, url, fetched_at)""")
    got = sorted((r.id, r.blocked) for r in judge_captures(captures, entries).collect())
    assert got == [(1, False), (2, True), (2, True), (3, False), (4, True), (5, False), (6, False)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert pack_documents(none).count() == 0
    assert os.environ["TOKENIZER_DIR"]
