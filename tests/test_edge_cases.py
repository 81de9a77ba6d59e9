"""Edge cases on small rows built here; names, numbers and addresses are made up."""

import datetime as dt

from pyspark.sql import functions as F

from opslog.functions.dates import clock_minutes, parse_minute_ts
from opslog.functions.lists import decode_list
from opslog.functions.text import group_slug, mask_pii
from opslog.operators import chat as CH
from opslog.operators import clean as C
from opslog.operators import dedup as D
from opslog.operators import kpi as K
from opslog.operators import search as V


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


def test_mask_pii_quirks(spark):
    cases = {
        "call +971 50 123 4567 now": "call +**** now",
        "due 2025-03-04 09:55": "due ****:55",
        "12345678@x.io": "****@x.io",
        "ref 1234567": "ref 1234567",
        "mail josé.martín@exemple.fr today": "mail **** today",
        "번호01012345678입니다": "번호01012345678입니다",
        "": "",
    }
    for text, want in cases.items():
        assert _one(spark, mask_pii, text) == want, text
    assert _one(spark, mask_pii, None) is None


def test_minute_timestamp_strictness(spark):
    good = _one(spark, parse_minute_ts, "2026-02-28 23:59")
    assert good == dt.datetime(2026, 2, 28, 23, 59)
    for bad in ["2026-02-30 10:00", "2026-1-5 09:00", "2026-01-05 09:00\n", "2026-01-05 09:00:00",
                "2026/01/05 09:00", "2026-01-05T09:00", "2026-01-05 24:00", None]:
        assert _one(spark, parse_minute_ts, bad) is None, bad
    assert _one(spark, parse_minute_ts, "2024-02-29 00:00") == dt.datetime(2024, 2, 29)


def test_clock_minutes(spark):
    assert _one(spark, clock_minutes, "7:00") == 420
    assert _one(spark, clock_minutes, "07:01") == 421
    for bad in ["07:00:00", "", None, "25:00", "7h"]:
        assert _one(spark, clock_minutes, bad) is None


def test_decode_lists_four_encodings(spark):
    cases = {
        '["a", "B c"]': ["a", "B c"],
        "['x', 'y']": ["x", "y"],
        "a, b ,,c": ["a", "b", "c"],
        "": [],
        "   ": [],
        "[broken": None,
    }
    for text, want in cases.items():
        assert _one(spark, decode_list, text) == want, text
    assert _one(spark, decode_list, None) == []


def test_group_slugs(spark):
    name = "  [OPS] Harbor / Côte — 007  "
    assert _one(spark, lambda c: group_slug(c, "bronze"), name) == "OPS-Harbor-C-te-007"
    assert _one(spark, lambda c: group_slug(c, "chat"), name) == "_OPS_Harbor_C_te_007"
    assert _one(spark, lambda c: group_slug(c, "simple"), "a b") == "a_b"
    assert _one(spark, lambda c: group_slug(c, "bronze"), "한국어") == ""
    assert _one(spark, lambda c: group_slug(c, "chat"), "x" * 80) == "x" * 64


def test_breach_pct_exact_rounding(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (5, 2), (1, 8)], "b long, n long")
    got = [r.p for r in df.select(K.breach_pct(F.col("b"), F.col("n")).alias("p")).collect()]
    assert got == [1.01, 33.33, 66.67, 250.0, 12.5]


def test_validation_boundaries(spark):
    rows = [(1, "2026-01-01 00:00", "g" * 200, "s" * 5000, 0),
            (2, "2026-01-01 00:00", "g" * 201, "s" * 5001, -1),
            (3, None, "", "", None),
            (4, "2026-02-30 00:00", "가" * 200, None, 3)]
    df = spark.createDataFrame(rows, "seq long, date_gst string, group_name string, summary string, sla_breaches long")
    got = {r.seq: list(r.errors) for r in C.validate_requests(df).collect()}
    assert got == {1: [], 2: ["group_name", "summary", "sla_breaches"], 3: ["date_gst"],
                   4: ["date_gst", "summary"]}


def test_dedup_null_and_empty_keys(spark):
    reqs = spark.createDataFrame(
        [(1, None), (2, None), (3, ""), (4, ""), (5, "a"), (6, "A"), (7, "a"), (8, "s")],
        "seq long, request_id string")
    store = spark.createDataFrame([("s",)], "request_id string")
    got = {r.seq: r.is_duplicate for r in D.dedup_requests(reqs, store).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: False, 6: False, 7: True, 8: True}


def test_distinct_keyword_lists_order_matters(spark):
    rows = [(dt.datetime(2026, 1, 1, 9), "g", ["a", "b"], None),
            (dt.datetime(2026, 1, 1, 10), "g", ["b", "a"], None),
            (dt.datetime(2026, 1, 1, 11), "g", ["a", "b"], None),
            (dt.datetime(2026, 1, 1, 12), "g", [], None)]
    df = spark.createDataFrame(rows, "date_gst timestamp_ntz, group_name string, top_keywords array<string>, sla_breaches long")
    r = K.kpi_distinct_keywords(df).first()
    assert (r.logs_count, r.total_sla_breaches, r.unique_keywords_count) == (4, 0, 3)


def _chat(spark, rows):
    return spark.createDataFrame(rows, "seq long, date string, time string, sender string, message string, "
                                       "tags string, sla_breach int, group_name string, saved_on date")


def test_briefing_window_and_sections(spark):
    day = dt.date(2026, 3, 10)
    y = day - dt.timedelta(days=1)
    rows = [(1, "2026-03-10", "07:00", "s", "in", "ACTION, URGENT", 1, "g", day),
            (2, "2026-03-10", "07:01", "s", "out", "ACTION", 0, "g", day),
            (3, "2026-03-10", "7:05:00", "s", "bad time kept", "IMPORTANT", 2, "g", day),
            (4, "2026-03-09", "23:00", "s", "yesterday", None, None, "g", y),
            (5, "03/09/2026", "09:00", "s", "bad date kept", "urgent", 1, "g", day),
            (6, "2026-03-11", "01:00", "s", "future", "ACTION", 1, "g", day),
            (7, "2026-03-08", "01:00", "s", "old save", "ACTION", 1, "g", dt.date(2026, 3, 8))]
    got = sorted((r.seq, r.section) for r in CH.morning_briefing(_chat(spark, rows), day).collect())
    assert got == [(1, 2), (1, 4), (1, 5), (3, 3), (4, 1), (5, 5)]
    assert CH.morning_briefing(_chat(spark, rows[:0]), day).count() == 0


def test_weekly_kpi_empty_range_and_ties(spark):
    rows = [(1, "2026-03-02", "09:00", "bob", "crane crane lift", "URGENT", 1, "g", dt.date(2026, 3, 2)),
            (2, "2026-03-08", "09:00", "amy", "lift", "NOT_URGENT", None, "g", dt.date(2026, 3, 8)),
            (3, "2026-03-09", "09:00", "amy", "late", None, 1, "g", dt.date(2026, 3, 9)),
            (4, "2026-03-01", "09:00", "zed", "other group", None, 0, "h", dt.date(2026, 3, 1))]
    got = {r.group_name: r for r in CH.weekly_kpi(_chat(spark, rows), "2026-03-02").collect()}
    g, h = got["g"], got["h"]
    assert (g.total_messages, g.urgent_count, g.sla_breach_count) == (2, 2, 1)
    assert g.top_keywords == "crane, lift" and g.top_senders == "amy, bob"
    assert (h.total_messages, h.top_keywords, h.top_senders) == (0, "", "")
    assert (g.start_date, g.end_date) == (dt.date(2026, 3, 2), dt.date(2026, 3, 8))
    m = CH.monthly_kpi(_chat(spark, rows), "2024-02-01").first()
    assert m.end_date == dt.date(2024, 2, 29)


def test_topk_ties_and_zero_vectors(spark):
    vecs = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [0.6, 0.8])],
                                 "vec_id long, embedding array<float>")
    qs = spark.createDataFrame([(9, [1.0, 0.0], 3), (8, [0.0, 1.0], 10)],
                               "query_id long, embedding array<float>, k int")
    got = sorted((r.query_id, r.rank, r.vec_id) for r in V.block_topk(vecs, qs, vector_block=2).collect())
    assert got[:3] == [(8, 1, 3), (8, 2, 0), (8, 3, 1)]
    assert len([g for g in got if g[0] == 8]) == 4
    assert [g for g in got if g[0] == 9] == [(9, 1, 0), (9, 2, 1), (9, 3, 3)]


def test_vector_table_normalises_and_keeps_zero(spark):
    vecs = spark.createDataFrame([(10, "a", [3.0, 4.0]), (5, "b", [0.0, 0.0]), (7, "a", [0.0, 2.0])],
                                 "vec_id long, id string, embedding array<float>")
    got = {r.new_vec_id: (r.id, [round(x, 6) for x in r.embedding])
           for r in V.build_vector_table(vecs).collect()}
    assert got == {0: ("b", [0.0, 0.0]), 1: ("a", [0.0, 1.0]), 2: ("a", [0.6, 0.8])}


def test_fulltext_phrase_prefix_and_accents(spark):
    msgs = spark.createDataFrame(
        [(1, "m1", "g", "Heavy wind at the Quay"), (2, "m2", "g", "wind heavy"),
         (3, "m3", "h", "Météo: DAMAGED crane"), (4, "m4", "g", None)],
        "seq long, id string, group_name string, body string")
    reqs = spark.createDataFrame(
        [(1, '"heavy wind"', None), (2, "heavy wind", ""), (3, "meteo dam*", None),
         (4, "dam*", "g"), (5, "nothingmatches", None)],
        "query_id long, q string, group_name string")
    got = sorted((r.query_id, r.seq) for r in V.fulltext_match(msgs, reqs).collect())
    assert got == [(1, 1), (2, 1), (2, 2), (3, 3)]


def test_kpi_csv_variant_and_retry_queue_reader(spark, sf001, tmp_path):
    from opslog.plans.medallion import export_kpi_csv
    from opslog.sources import files as S
    out = export_kpi_csv(spark, sf001, str(tmp_path / "k"),
                         names=("date", "group_name", "logs", "sla_breaches"), line_sep="\r\n")
    rows = sorted(out.collect(), key=lambda r: r.line)
    assert [(r.date, r.group_name) for r in rows] == sorted(
        [(r.date, r.group_name) for r in rows], key=lambda t: (-t[0].toordinal(), t[1]))
    text = open([str(p) for p in (tmp_path / "k" / "kpi_csv").glob("*.csv")][0], newline="").read()
    assert text.startswith("date,group_name,logs,sla_breaches\r\n")
    q = tmp_path / "queue"
    q.mkdir()
    # made-up queue lines for the test, one of them malformed
    (q / "a.jsonl").write_text('{"type": "kpi", "status": "queued", "max_attempts": 3}\n{broken\n'
                               '{"type": "log", "status": "done", "attempt": 2, "max_attempts": 5}\n')
    got = S.scan_retry_queue(spark, str(q)).collect()
    assert sorted(r.status for r in got) == ["done", "queued"]
    assert S.scan_retry_queue(spark, str(tmp_path / "missing")).count() == 0


def test_quantized_codes_round_trip(spark):
    import numpy as np
    vecs = spark.createDataFrame([(1, [0.5, -1.0, 0.25]), (2, [0.0, 0.0, 0.0])],
                                 "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in V.quantize_vectors(vecs).collect()}
    codes = np.frombuffer(got[1].codes, dtype=np.int8)
    assert list(codes) == [64, -127, 32] and abs(got[1].scale - 1 / 127) < 1e-12
    assert got[2].scale == 0.0 and list(np.frombuffer(got[2].codes, dtype=np.int8)) == [0, 0, 0]


def test_every_group_gets_one_ordered_briefing(spark):
    day = dt.date(2026, 3, 10)
    rows = [(i, "2026-03-09", "08:00", "s", f"msg {i}", "ACTION", 0, "g", day) for i in range(10)]
    chat = _chat(spark, rows + [(10, "2026-01-01", "08:00", "s", "old", "", 0, "quiet", dt.date(2026, 1, 1))])
    lines = CH.briefing_lines(CH.morning_briefing(chat, day), day, groups=chat)
    texts = {r.group_name: r.markdown for r in CH.render_reports(lines).collect()}
    assert set(texts) == {"g", "quiet"} and "- " not in texts["quiet"]
    assert [ln for ln in texts["g"].splitlines() if ln.startswith("- ")] == [f"- msg {i}" for i in range(10)] * 2
    assert texts["g"].startswith("# 2026-03-10 morning briefing (g)")


def test_keyword_frequency_on_text_lists_keeps_spaces_and_case(spark):
    df = spark.createDataFrame([("a, b,a",), ("Crane,crane",)], "top_keywords string")
    got = {r.keyword: r["count"] for r in K.keyword_frequency(df).collect()}
    assert got == {"a": 2, " b": 1, "Crane": 1, "crane": 1}


def test_pluggable_lazy_encoder(spark):
    import numpy as np

    def factory():
        return lambda texts: np.array([[len(t), 1.0, 0.0] for t in texts])

    df = spark.createDataFrame([(1, "abcd"), (2, None)], "seq long, body string")
    out = {r.seq: r.embedding for r in V.embed_texts(df, "body", encoder=V.LazyEncoder(factory, "len3")).collect()}
    assert np.allclose(out[1], np.array([4, 1, 0]) / np.sqrt(17), atol=1e-6)
    assert np.allclose(out[2], [0, 1, 0])
