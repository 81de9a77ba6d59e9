"""Recovery of the log store and the vector index, against plain Python."""

import collections
import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslog.operators.search import repair_index
from opslog.plans import ingest_jobs, search_jobs
from opslog.sources import versions


def event_time(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M") if text and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", text) else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_store_has_the_last_record_of_each_log(spark, data_root, tmp_path, folder):
    base = f"{data_root}/{folder}"
    bronze = [r.asDict() for r in spark.read.parquet(f"{base}/bronze_records.parquet").collect()]
    last = {}
    for r in bronze:
        if event_time(r["date_gst"]):
            told = tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in r.items() if k != "seq")
            key = r["id"] or r["request_id"] or told
            if key not in last or (r["seq"] or -1) > (last[key]["seq"] or -1):
                last[key] = r
    got = ingest_jobs.restore_log_store(spark, base, str(tmp_path)).collect()
    assert len(got) == len({r.id for r in got}) == len(last)
    expected = collections.Counter((r["seq"], k if isinstance(k, str) else None, event_time(r["date_gst"]), r["sla_breaches"] or 0,
                                    tuple(r["attachments"] or ())) for k, r in last.items())
    assert collections.Counter((r.seq, None if r.id.startswith("restored-") else r.id, r.date_gst, r.sla_breaches,
                                tuple(r.attachments)) for r in got) == expected
    aside = versions.current(spark, f"{tmp_path}/quarantine").count()
    assert aside == sum(event_time(r["date_gst"]) is None for r in bronze)
    again = ingest_jobs.restore_log_store(spark, base, str(tmp_path))
    assert {r.id for r in again.collect()} == {r.id for r in got}


def test_creation_times_in_all_forms(spark):
    from opslog.operators.dedup import restore_log_store
    texts = ["2025-01-02 03:04:05", "2025-01-02T03:04:05", "2025-01-02T03:04:05.000006Z", "2025-01-02T03:04:05Z", "soon", None]
    rows = [(i, str(i), None, "2025-01-02 03:04", "g", "s", None, None, None, t) for i, t in enumerate(texts)]
    bronze = spark.createDataFrame(rows, "seq long, id string, request_id string, date_gst string, group_name string, "
                                         "summary string, top_keywords array<string>, sla_breaches long, attachments array<string>, created_at string")
    got = {r.seq: r.t for r in restore_log_store(bronze)[0].select("seq", F.unix_micros("created_at").alias("t")).collect()}
    second = 1735787045 * 1_000_000
    assert [got[i] for i in range(6)] == [second, second, second + 6, None, None, None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_index_has_one_vector_for_each_message(spark, data_root, tmp_path, folder):
    base = f"{data_root}/{folder}"
    bronze = spark.read.parquet(f"{base}/bronze_records.parquet").collect()
    ids = {r.id if r.id is not None else r.request_id for r in bronze} - {None}
    old = {}
    for r in spark.read.parquet(f"{base}/message_vectors.parquet").collect():
        if r.id in ids and (r.id not in old or r.vec_id < old[r.id].vec_id):
            old[r.id] = r
    first = search_jobs.repair_message_index(spark, base, str(tmp_path))
    got = sorted(first.collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in got] == list(range(len(ids))) and {r.id for r in got} == ids
    kept = [r for r in got if r.old_vec_id is not None]
    assert kept == got[:len(kept)] and [r.old_vec_id for r in kept] == sorted(r.vec_id for r in old.values())
    for r in got:
        if r.id in old:
            assert r.embedding == old[r.id].embedding
        else:
            length = np.linalg.norm(r.embedding)
            assert len(r.embedding) == 384 and (length == 0 or abs(length - 1) < 1e-5)
    again = search_jobs.repair_message_index(spark, base, str(tmp_path))
    assert sorted((r.vec_id, r.id, r.embedding) for r in again.collect()) == [(r.vec_id, r.id, r.embedding) for r in got]


def test_the_old_version_is_read_until_the_new_one_is_complete(spark, tmp_path):
    path = str(tmp_path / "t")
    assert versions.current(spark, path) is None
    versions.publish(spark.range(3), path)
    (tmp_path / "t" / "version=2").mkdir()      # as a crash leaves it
    assert versions.current(spark, path).count() == 3
    versions.publish(versions.current(spark, path).union(spark.range(1)), path)
    assert versions.current(spark, path).count() == 4


def test_no_messages_or_vectors(spark):
    messages = spark.createDataFrame([(1, "a", None)], "seq long, id string, body string")
    vectors = spark.createDataFrame([(5, "x", [1.0])], "vec_id long, id string, embedding array<float>")
    assert repair_index(messages.limit(0), vectors).count() == 0
    row = repair_index(messages, vectors).first()
    assert (row.vec_id, row.id, row.old_vec_id, set(row.embedding)) == (0, "a", None, {0.0})
