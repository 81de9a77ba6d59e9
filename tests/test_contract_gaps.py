"""Cases at the edges of what the jobs promise, on rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from opslog.functions.dates import utc_text
from opslog.functions.lists import decode_list
from opslog.functions.text import case_folded, word_tokens
from opslog.operators import dedup as D
from opslog.operators import kpi as K
from opslog.operators import search as V
from opslog.plans import ingest_jobs, kpi_jobs, monitor_jobs, search_jobs
from opslog.plans.medallion import run_transform_sql
from opslog.sources import files as S
from opslog.streaming.common import read_batches_before
from tests.oracle import assert_same, duck


def one(spark, column, value):
    return spark.createDataFrame([(value,)], "x string").select(column(F.col("x"))).first()[0]


def test_accents_go_in_all_scripts(spark):
    assert one(spark, word_tokens, "Cảng Αθήνα École") == ["cang", "αθηνα", "ecole"]


def test_full_case_folding(spark):
    assert one(spark, case_folded, "Straße ΣΑΣ ﬁn") == "Straße ΣΑΣ ﬁn".casefold()


def test_lists_end_with_their_bracket(spark):
    assert one(spark, decode_list, '["a"] junk') is None
    assert one(spark, decode_list, r"['a\xa0b', 'c']") == ["a\xa0b", "c"]


def test_script_of_two_statements(spark):
    got = run_transform_sql(spark, "-- made up\nCREATE OR REPLACE TEMP VIEW v AS SELECT 1 AS x; SELECT x + 1 AS y FROM v;", {})
    assert [tuple(r) for r in got.collect()] == [(2,)]


def test_no_sink_holds_unmasked_text(spark, sf0001, tmp_path):
    ingest_jobs.ingest_requests(spark, sf0001, str(tmp_path)).count()
    mail = r"[\w.+-]+@[\w-]+\.\w+"
    for sink in ("classified", "quarantine", "log_store"):
        rows = spark.read.parquet(os.path.join(tmp_path, sink))
        assert "raw_body" not in rows.columns
        assert rows.where(F.to_json(F.struct("*")).rlike(mail)).count() == 0


def test_first_batch_that_broke_off_reads_as_empty(spark, tmp_path):
    (tmp_path / "log_store" / "batch=0" / "_temporary").mkdir(parents=True)
    assert read_batches_before(spark, str(tmp_path / "log_store"), 0, "request_id STRING").count() == 0


def test_top_zero_gives_no_rows_and_vectors_stay(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(6)], "vec_id long, embedding array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 2)], "query_id long, embedding array<float>, k int")
    got = V.block_topk(vectors, queries)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got.collect()) == [(2, 1, 5), (2, 2, 4)]


def test_bronze_is_read_back(spark, sf0001, tmp_path):
    from opslog.plans import clean_jobs
    clean_jobs.write_bronze(spark, sf0001, str(tmp_path)).count()
    assert S.scan_jsonl(spark, str(tmp_path)).count() > 0


def test_ingest_time_reaches_the_scan(spark, sf0001):
    logs = spark.read.parquet(os.path.join(sf0001, "log_store.parquet"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = K.kpi_by_ingest_window(logs, since="2026-02-01T04:00:00+04:00", until="2026-03-01")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(created_at,2026-02-01" in plan and "LessThan(created_at,2026-03-02" in plan
    late = logs.where(F.col("created_at") >= F.lit(dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc))).count()
    got = K.kpi_by_ingest_window(logs, since="2026-02-01T04:00:00+04:00").agg(F.sum("logs_count")).first()[0]
    assert got == late


def test_recent_logs_rejects_other_limits(spark, sf0001):
    with pytest.raises(ValueError):
        K.recent_logs(spark.read.parquet(os.path.join(sf0001, "log_store.parquet")), limit=201)


def test_journal_keeps_text_like_its_null_marker(spark, tmp_path):
    texts = ["\\N", "\\\\N", "", None, "plain"]
    rows = spark.createDataFrame([(i, "2026-01-01 00:00", "g", t, ["a"], 0, ["b"], dt.datetime(2026, 1, 1), t, "ok")
                                  for i, t in enumerate(texts)],
                                 "seq long, date_gst string, group_name string, summary string, top_keywords array<string>, "
                                 "sla_breaches long, attachments array<string>, created_at timestamp, request_id string, "
                                 "processed_status string")
    S.append_journal(rows, str(tmp_path / "j"))
    back = S.read_journal(spark, str(tmp_path / "j")).orderBy("seq").collect()
    assert [r.summary for r in back] == texts == [r.request_id for r in back]


def test_bronze_times_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Dubai")
    try:
        got = spark.range(1).select(utc_text(F.timestamp_micros(F.lit(1_767_225_600_000_005)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2026-01-01T00:00:00.000005Z"


def test_hot_and_missing_keys(spark):
    rows = [(i, None if i % 2 else "hot") for i in range(1000)] + [(1000, "stored")]
    got = D.dedup_requests(spark.createDataFrame(rows, "seq long, request_id string"),
                           spark.createDataFrame([("stored",)], "request_id string"))
    assert {r.seq for r in got.collect() if not r.is_duplicate} == {0, *range(1, 1000, 2)}
    assert got.count() == 1001


def test_silver_is_read_back_with_exact_group_names(spark, tmp_path):
    names = ["007", "[OPS] a/b & c=d %", "Équipe", "équipe"]
    rows = spark.createDataFrame([(i, dt.date(2026, 1, 1), g) for i, g in enumerate(names)],
                                 "seq long, date date, group_name string")
    S.write_silver(rows, str(tmp_path / "parts"))
    rows.write.parquet(str(tmp_path / "single"))
    for kind in ("parts", "single"):
        back = S.scan_silver(spark, str(tmp_path / kind)).orderBy("seq").collect()
        assert [r.group_name for r in back] == names and back[0].date == dt.date(2026, 1, 1)


def test_search_with_any_and_none(spark):
    bodies = ["Crane delay", "crane DAMAGE cleared", "cräne damaged", "crane gate pass delay", "crane", None]
    rows = spark.createDataFrame([(i, str(i), None, "g", "s", b) for i, b in enumerate(bodies)],
                                 "seq long, id string, date_gst timestamp_ntz, group_name string, sender string, body string")
    def found(*terms, **more):
        return sorted(r.seq for r in V.search_any_none(rows, *terms, **more).collect())
    assert found(["crane"], ["delay", "dam*"], ["cleared", '"gate pass"']) == [0, 2]
    assert found() == [0, 1, 2, 3, 4] and found(["crane"], group="h") == []


def test_text_search_stays_within_its_candidates(spark, sf0001):
    hits = search_jobs.search_by_text(spark, sf0001).cache()
    words = {r.query_id: r.ids for r in search_jobs.fulltext_match(spark, sf0001).groupBy("query_id")
             .agg(F.collect_set("id").alias("ids")).collect()}
    rows = hits.collect()
    assert rows and all(r.id in words[r.query_id] for r in rows if r.query_id in words)
    assert all(-1.0001 <= r.score <= 1.0001 for r in rows)


def test_overdue_logs_match_sql(spark, sf001):
    assert_same(kpi_jobs.sla_breach_aging(spark, sf001), duck(sf001), K.SLA_BREACH_AGING_SQL)


def test_audit_counts_every_row(spark, sf0001):
    got = monitor_jobs.pii_audit(spark, sf0001).groupBy("table_name").agg(F.sum("n_rows").alias("n"), F.sum("with_any").alias("a"))
    for r in got.collect():
        assert r.n == spark.read.parquet(os.path.join(sf0001, r.table_name + ".parquet")).count() and r.a > 0
