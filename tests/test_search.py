import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest

from opslog.operators import search as V
from opslog.plans import search_jobs as J
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", [
    (J.cosine_topk, V.COSINE_TOPK_SQL),
    (J.resolve_ids, V.RESOLVE_IDS_SQL),
    (J.index_coverage, V.INDEX_COVERAGE_SQL),
    (J.fulltext_match, V.FULLTEXT_MATCH_SQL),
    (J.restrict_hits, V.RESTRICT_HITS_SQL),
    (J.hybrid_search, V.HYBRID_SEARCH_SQL),
    (J.hybrid_search_full_pool, V.HYBRID_SEARCH_FULL_POOL_SQL),
])
def test_matches_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_build_vector_table(spark, sf001, con):
    got = {r.new_vec_id: (r.id, np.array(r.embedding)) for r in J.build_vector_table(spark, sf001).collect()}
    exp = con.execute(V.BUILD_VECTOR_TABLE_SQL).fetchall()
    assert len(got) == len(exp)
    for nid, i, e in exp:
        assert got[nid][0] == i
        assert np.allclose(got[nid][1], np.array(e, dtype=float), atol=1e-6)


def _tokens(text):
    text = unicodedata.normalize("NFD", text.lower())
    text = "".join(c for c in text if not unicodedata.category(c).startswith("M"))
    return re.findall(r"[^\W_]+", text)


def _matches(q, toks):
    terms = re.findall(r'"[^"]*"|[^\s"]+', q)
    any_term = False
    for raw in terms:
        words = _tokens(raw)
        if not words:
            continue
        any_term = True
        prefix = raw.endswith("*") and not raw.startswith('"')
        ok = False
        for p in range(len(toks) - len(words) + 1):
            good = True
            for i, w in enumerate(words):
                t = toks[p + i]
                if prefix and i == len(words) - 1:
                    good = t.startswith(w)
                else:
                    good = t == w
                if not good:
                    break
            if good:
                ok = True
                break
        if not ok:
            return False
    return any_term


def _brute_candidates(spark, sf001, limit=500):
    msgs = [r for r in spark.read.parquet(f"{sf001}/bronze_records.parquet").orderBy("seq").collect()]
    reqs = spark.read.parquet(f"{sf001}/search_requests.parquet").collect()
    out = {}
    for q in reqs:
        found = []
        for m in msgs:
            if m.summary is None:
                continue
            if q.group_name and m.group_name != q.group_name:
                continue
            if _matches(q.q, _tokens(m.summary)):
                found.append((m.seq, m.id if m.id is not None else m.request_id))
        out[q.query_id] = found[:limit]
    return out


def test_fulltext_brute_force(spark, sf001):
    exp = _brute_candidates(spark, sf001)
    got = {}
    for r in J.fulltext_match(spark, sf001).collect():
        got.setdefault(r.query_id, []).append((r.seq, r.id))
    for qid, rows in exp.items():
        assert sorted(got.get(qid, [])) == rows, qid
    assert any(exp.values())


def _brute_hybrid(spark, sf001, pool):
    cands = _brute_candidates(spark, sf001)
    vecs = spark.read.parquet(f"{sf001}/message_vectors.parquet").collect()
    reqs = spark.read.parquet(f"{sf001}/search_requests.parquet").collect()
    out = {}
    for q in reqs:
        if q.embedding is None:
            continue
        k = q.top_k if q.top_k is not None else 5
        qe = np.array(q.embedding, dtype=float)
        scored = sorted(((float(qe @ np.array(v.embedding, dtype=float)), v.vec_id, v.id) for v in vecs),
                        key=lambda t: (-t[0], t[1]))
        ids = {i for _, i in cands[q.query_id]}
        if not ids:
            top = scored[:k]
        elif pool is None:
            top = [s for s in scored if s[2] in ids][:k]
        else:
            top = [s for s in scored[:max(k, pool)] if s[2] in ids][:k]
        out[q.query_id] = [(rank + 1, vid) for rank, (_, vid, _) in enumerate(top)]
    return out


@pytest.mark.parametrize("pool", [100, None])
def test_hybrid_brute_force(spark, sf001, pool):
    exp = _brute_hybrid(spark, sf001, pool)
    job = J.hybrid_search if pool else J.hybrid_search_full_pool
    got = {}
    msgs = spark.read.parquet(f"{sf001}/bronze_records.parquet").collect()
    by_id = {}
    for m in msgs:
        by_id.setdefault(m.id if m.id is not None else m.request_id, []).append(m.seq)
    for r in job(spark, sf001).collect():
        got.setdefault(r.query_id, set()).add((r.rank, r.vec_id, r.seq))
    vec_id_to_id = {v.vec_id: v.id for v in spark.read.parquet(f"{sf001}/message_vectors.parquet").collect()}
    for qid, hits in exp.items():
        want = {(rank, vid, seq) for rank, vid in hits for seq in by_id.get(vec_id_to_id[vid], [])}
        assert got.get(qid, set()) == want, qid


def test_index_jobs(spark, sf001):
    built = J.build_message_index(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/bronze_records.parquet").count()
    assert sorted(r.vec_id for r in built) == list(range(n))
    for r in built:
        norm = float(np.linalg.norm(np.array(r.embedding, dtype=float)))
        assert len(r.embedding) == 384 and (abs(norm - 1) < 1e-5 or norm == 0)
    base = spark.read.parquet(f"{sf001}/message_vectors.parquet").count()
    new = J.index_new_messages(spark, sf001).collect()
    assert sorted(r.vec_id for r in new) == list(range(base, base + n))


def test_approx_topk_recall(spark, sf001):
    exact = {}
    for r in J.cosine_topk(spark, sf001).collect():
        exact.setdefault(r.query_id, set()).add(r.vec_id)
    got = {}
    vecs = {v.vec_id: np.array(v.embedding, dtype=float)
            for v in spark.read.parquet(f"{sf001}/message_vectors.parquet").collect()}
    reqs = {q.query_id: q for q in spark.read.parquet(f"{sf001}/search_requests.parquet").collect()}
    for r in J.approx_cosine_topk(spark, sf001).collect():
        got.setdefault(r.query_id, []).append(r)
        q = np.array(reqs[r.query_id].embedding, dtype=float)
        assert abs(float(q @ vecs[r.vec_id]) - r.score) < 1e-5
    recalls = []
    for qid, ex in exact.items():
        rows = sorted(got.get(qid, []), key=lambda r: r.rank)
        assert len(rows) == len(ex)
        scores = [r.score for r in rows]
        assert scores == sorted(scores, reverse=True)
        recalls.append(len({r.vec_id for r in rows} & ex) / len(ex))
    assert sum(recalls) / len(recalls) >= 0.9


def test_queries_with_enough_hits_leave_the_later_ranges(spark, monkeypatch):
    """Messages and queries here are made up for the test."""
    messages = spark.range(4000).selectExpr(
        "id as seq", "concat('m', id) as id", "if(id % 2 = 0, 'A', 'B') as group_name",
        "concat('crane ', if(id % 900 = 7, 'Pilot boat', 'fuel')) as body")
    asked = [(1, "crane", None), (2, "pil* crane", None), (3, '"crane fuel"', "B"), (4, "absent", None), (5, "crane", None)]
    requests = spark.createDataFrame(asked, "query_id long, q string, group_name string")
    stored = []
    real = V._stored
    monkeypatch.setattr(V, "FIRST_RANGE", 100)
    monkeypatch.setattr(V, "_stored", lambda rows, label: stored.append((label, real(rows, label))) or stored[-1][1])
    got = sorted((r.query_id, r.seq) for r in V.fulltext_match(messages, requests, limit=10).collect())
    first = [(q, s) for q in (1, 5) for s in range(10)]
    rare = [(2, s) for s in range(7, 4000, 900)]
    odd = [(3, s) for s in [s for s in range(1, 40, 2) if s % 900 != 7][:10]]
    assert got == sorted(first + rare + odd)
    hits = [rows.count() for label, rows in stored if label == "keyword-hits"]
    assert len(hits) > 2 and sum(hits) == 10 + len(rare) + 10


def test_a_task_sends_at_most_k_hits_per_query_whatever_its_batches():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (500, 4)).astype(np.float32)     # made up; few values, so many ties
    queries, ks = rng.integers(-3, 4, (7, 4)).astype(np.float64), np.array([1, 2, 3, 5, 8, 40, 600])
    ids = rng.permutation(500)
    batches = [pa.RecordBatch.from_pydict({"vec_id": ids[i:i + 60], "embedding": list(vectors[i:i + 60])})
               for i in range(0, 500, 60)]
    got = pa.Table.from_batches(V._task_hits(np.arange(7) + 10, ks, queries, 25)(batches)).to_pylist()
    scores = queries @ vectors.T
    want = [(q + 10, ids[v], scores[q, v]) for q in range(7) for v in np.lexsort((ids, -scores[q]))[:ks[q]]]
    assert sorted((h["query_id"], h["vec_id"], h["score"]) for h in got) == sorted(want)


def test_keyword_search_never_shuffles_the_words_of_messages(spark, sf0001):
    messages, requests = J._messages(spark, sf0001), J._requests(spark, sf0001)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")       # as if there were very many queries
    plans, stored = [], V._stored
    V._stored = lambda rows, label: plans.append((label, rows._jdf.queryExecution().executedPlan().toString())) or stored(rows, label)
    try:
        V.fulltext_match(messages, requests)
    finally:
        V._stored = stored
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    found = [plan for label, plan in plans if label == "keyword-hits"]
    assert found and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in found)
