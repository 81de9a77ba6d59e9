"""Chat summaries as log requests: what they hold, and that ingest takes them once."""

import collections
import datetime as dt
import re

import pytest

from opslog.plans import chat_jobs, ingest_jobs
from opslog.sources import versions


def day_of(text):
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def most_frequent(values):
    return [v for v, _ in sorted(collections.Counter(values).items(), key=lambda x: (-x[1], x[0].encode()))[:5]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_count_each_message_once(spark, data_root, tmp_path, folder):
    base = f"{data_root}/{folder}"
    days = collections.defaultdict(set)
    for r in spark.read.parquet(f"{base}/chat_messages.parquet").collect():
        if day_of(r.date):
            days[r.group_name, day_of(r.date)].add(tuple(v for k, v in r.asDict().items() if k not in ("seq", "saved_on", "period")))
    names = [c for c in spark.read.parquet(f"{base}/chat_messages.parquet").columns if c not in ("seq", "saved_on", "period")]
    got = {(r.group_name, r.day): r for r in chat_jobs.submit_chat_summaries(spark, base, str(tmp_path)).collect()}
    assert got.keys() == days.keys() and len({r.request_id for r in got.values()}) == len(got)
    for key, rows in days.items():
        own = [dict(zip(names, r)) for r in rows]
        r = got[key]
        assert r.sla_breaches == sum(m["sla_breach"] or 0 for m in own)
        assert r.top_keywords == most_frequent(w for m in own for w in (m["message"] or "").split())
        assert r.top_senders == most_frequent(m["sender"] for m in own if m["sender"] is not None)
        assert r.attachments == sorted({f.strip(" ") for m in own for f in (m["attachments"] or "").split(",")} - {""})
        assert 1 <= len(r.summary) <= 5000


def test_ingest_takes_each_summary_once(spark, sf0001, tmp_path):
    store = spark.createDataFrame([], "request_id string")
    for run, outcome in enumerate(["accepted", "duplicate"]):
        chat_jobs.submit_chat_summaries(spark, sf0001, str(tmp_path / "chat"))
        requests = versions.current(spark, str(tmp_path / "chat" / "log_requests"))
        got = ingest_jobs.run_ingest(spark, requests, store, str(tmp_path / f"run{run}")).collect()
        assert got and {r.outcome for r in got} == {outcome}
        store = store.union(spark.read.parquet(str(tmp_path / f"run{run}" / "log_store")).select("request_id"))
