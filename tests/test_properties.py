"""Properties on generated rows: totals, idempotence and partition independence."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opslog.operators import dedup as D
from opslog.operators import kpi as K
from opslog.plans.ingest_jobs import run_ingest
from opslog.sources.tables import read_table

GROUPS = ["[OPS] Harbor Control", "Site Crew 001", "007", "한국 팀", "Côte / Quai"]

log_rows = st.lists(
    st.tuples(st.integers(0, 200), st.sampled_from(GROUPS), st.one_of(st.none(), st.integers(0, 5))),
    min_size=0, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=log_rows)
def test_kpi_counts_sum_to_rows_and_ignore_partitioning(spark, rows):
    base = dt.datetime(2026, 1, 1)
    data = [(i, base + dt.timedelta(hours=h), g, b) for i, (h, g, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, date_gst timestamp_ntz, group_name string, sla_breaches long")
    one = sorted(map(tuple, K.kpi_daily(df.coalesce(1)).collect()))
    many = sorted(map(tuple, K.kpi_daily(df.repartition(7)).collect()))
    assert one == many
    assert sum(r[2] for r in one) == len(rows)
    assert sum(r[3] for r in one) == sum(b or 0 for _, _, b in rows)


keys = st.lists(st.one_of(st.none(), st.sampled_from(["", "a", "b", "A", "a "])), max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ks=keys)
def test_dedup_first_wins_and_reingest_changes_nothing(spark, ks):
    reqs = spark.createDataFrame(list(enumerate(ks)), "seq long, request_id string")
    marks = {r.seq: r.is_duplicate for r in D.dedup_requests(reqs).collect()}
    seen = set()
    for seq, k in enumerate(ks):
        assert marks[seq] == (k is not None and k in seen)
        if k is not None:
            seen.add(k)
    accepted = reqs.join(spark.createDataFrame([(s,) for s, d in marks.items() if not d] or [(-1,)],
                                               "seq long"), "seq")
    again = D.dedup_requests(reqs, accepted)
    keyed_again = [r for r in again.collect() if r.request_id is not None]
    assert all(r.is_duplicate for r in keyed_again)


def test_replayed_ingest_batch_overwrites_its_own_output(spark, sf0001, tmp_path):
    reqs = read_table(spark, sf0001, "log_requests")
    store = read_table(spark, sf0001, "log_store")
    root = str(tmp_path / "ingest")
    first = sorted(map(tuple, run_ingest(spark, reqs, store, root, tag="0").collect()))
    again = sorted(map(tuple, run_ingest(spark, reqs, store, root, tag="0").collect()))
    assert first == again
    outcomes = spark.read.parquet(os.path.join(root, "classified"))
    assert outcomes.count() == reqs.count()
    accepted = spark.read.parquet(os.path.join(root, "log_store"))
    assert accepted.count() == sum(1 for r in first if r[1] == "accepted")
    bronze = spark.read.json(os.path.join(root, "bronze"))
    assert bronze.count() == accepted.count()
    assert accepted.where(F.col("summary").rlike(r"(?U)[\w.-]+@[\w.-]+\.\w+")).count() == 0


def test_incremental_index_equals_full_build(spark, sf001):
    from opslog.operators.clean import silver_messages
    from opslog.plans.search_jobs import index_messages
    msgs = silver_messages(read_table(spark, sf001, "bronze_records"))
    mid = msgs.approxQuantile("seq", [0.5], 0.0)[0]
    full = index_messages(msgs, 0)
    first = index_messages(msgs.where(F.col("seq") <= mid), 0)
    n_first = first.count()
    second = index_messages(msgs.where(F.col("seq") > mid), n_first)
    key = lambda r: r.vec_id
    a = sorted(full.collect(), key=key)
    b = sorted(first.unionByName(second).collect(), key=key)
    assert [(r.vec_id, r.id, r.seq, list(r.embedding)) for r in a] == \
           [(r.vec_id, r.id, r.seq, list(r.embedding)) for r in b]
