import os

import pytest
from pyspark.sql import functions as F

from opslog.operators import kpi as K
from opslog.plans import ingest_jobs as IJ
from opslog.plans.search_jobs import index_new_messages
from opslog.sources.tables import read_table
from opslog.streaming import index as SI
from opslog.streaming import ingest as SG
from opslog.streaming import kpi as SK
from opslog.streaming.common import file_stream
from tests.oracle import rows_of_spark


def _split(spark, df, folder, name, parts):
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        sub = df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part{i}")
        sub.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, target, name):
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(paths):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(target, f"{name}_{i:03d}.parquet"))


def test_stream_kpi_matches_batch(spark, sf001):
    out = SK.stream_kpi_daily(spark, sf001)
    exp = K.kpi_daily(read_table(spark, sf001, "log_store"))
    assert sorted(rows_of_spark(out)) == sorted(rows_of_spark(exp))


@pytest.mark.parametrize("remember, streamed", [(None, True), ("30 days", True), (None, False)])
def test_stream_ingest_restart_matches_batch(spark, sf001, tmp_path, remember, streamed):
    reqs = read_table(spark, sf001, "log_requests")
    parts = _split(spark, reqs, str(tmp_path / "parts"), "log_requests", 3)
    src = str(tmp_path / "src")
    root = str(tmp_path / "root")
    ckpt = str(tmp_path / "ckpt")

    def store():
        return file_stream(spark, sf001, "request_id STRING", "log_store*.parquet") if streamed \
            else read_table(spark, sf001, "log_store")

    _move_in(parts[:2], src, "log_requests")
    stream = file_stream(spark, src, SG.LOG_REQUESTS_SCHEMA, "log_requests*.parquet", 1)
    SG.start_ingest_stream(spark, stream, store(), root, ckpt, None, remember)
    _move_in(parts[2:], src + "_late", "log_requests")
    os.link(os.path.join(src + "_late", "log_requests_000.parquet"),
            os.path.join(src, "log_requests_002.parquet"))
    stream = file_stream(spark, src, SG.LOG_REQUESTS_SCHEMA, "log_requests*.parquet", 1)
    SG.start_ingest_stream(spark, stream, store(), root, ckpt, None, remember)
    got = sorted(rows_of_spark(SG.outcomes(spark, root)))
    exp = sorted(rows_of_spark(IJ.ingest_requests(spark, sf001)))
    assert got == exp
    accepted = spark.read.parquet(os.path.join(root, "log_store")).count()
    assert accepted == sum(1 for r in exp if r[1] == "accepted")


def test_stream_index_dense_and_restartable(spark, sf001, tmp_path):
    bronze = read_table(spark, sf001, "bronze_records")
    parts = _split(spark, bronze, str(tmp_path / "parts"), "bronze_records", 2)
    src, root, ckpt = str(tmp_path / "src"), str(tmp_path / "root"), str(tmp_path / "ckpt")
    base = read_table(spark, sf001, "message_vectors")
    _move_in(parts[:1], src, "bronze_records")
    from opslog.sources.files import BRONZE_SCHEMA
    SI.start_index_stream(spark, file_stream(spark, src, BRONZE_SCHEMA, "bronze_records*.parquet", 1),
                          base, root, ckpt, None)
    _move_in(parts[1:], src + "_late", "bronze_records")
    os.link(os.path.join(src + "_late", "bronze_records_000.parquet"),
            os.path.join(src, "bronze_records_001.parquet"))
    SI.start_index_stream(spark, file_stream(spark, src, BRONZE_SCHEMA, "bronze_records*.parquet", 1),
                          base, root, ckpt, None)
    got = spark.read.parquet(os.path.join(root, "vectors")).collect()
    n0, n = base.count(), bronze.count()
    assert sorted(r.vec_id for r in got) == list(range(n0, n0 + n))
    by_seq = sorted(got, key=lambda r: r.seq)
    assert [r.vec_id for r in by_seq] == list(range(n0, n0 + n))


def test_kpi_sink_compaction_keeps_the_same_rows(spark, sf001, tmp_path):
    logs = read_table(spark, sf001, "log_store")
    parts = _split(spark, logs, str(tmp_path / "parts"), "log_store", 3)
    src, root = str(tmp_path / "src"), str(tmp_path / "root")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    _move_in(parts[:2], src, "log_store")
    SK.start_kpi_stream(file_stream(spark, src, SK.LOG_STORE_SCHEMA, "log_store*.parquet", 1),
                        sink, ckpt, None)
    upto = SK.compact_kpi_sink(spark, sink)
    assert upto is not None
    _move_in(parts[2:], src + "_late", "log_store")
    os.link(os.path.join(src + "_late", "log_store_000.parquet"), os.path.join(src, "log_store_002.parquet"))
    SK.start_kpi_stream(file_stream(spark, src, SK.LOG_STORE_SCHEMA, "log_store*.parquet", 1),
                        sink, ckpt, None)
    got = sorted(rows_of_spark(SK.current_kpi(spark, sink)))
    assert got == sorted(rows_of_spark(K.kpi_daily(logs)))


@pytest.fixture(scope="module")
def tables_in_folders(spark, sf0001, tmp_path_factory):
    """Tables as Spark writes them: folders of files, here with the last rows in the first file."""
    base = tmp_path_factory.mktemp("tables")
    for name in ("log_requests", "log_store", "bronze_records", "message_vectors"):
        rows = read_table(spark, sf0001, name)
        rows.repartitionByRange(3, F.desc(rows.columns[0])).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


def test_index_stream_reads_a_table_in_a_folder(spark, sf0001, tables_in_folders):
    got = SI.stream_index(spark, tables_in_folders).select("vec_id", "id")
    assert sorted(rows_of_spark(got), key=str) == sorted(
        rows_of_spark(index_new_messages(spark, sf0001).select("vec_id", "id")), key=str)


def test_ingest_stream_reads_a_table_in_a_folder(spark, sf0001, tables_in_folders):
    got = SG.stream_ingest(spark, tables_in_folders)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(IJ.ingest_requests(spark, sf0001)))


def test_kpi_stream_reads_a_table_in_a_folder(spark, sf0001, tables_in_folders):
    got = SK.stream_kpi_daily(spark, tables_in_folders)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(K.kpi_daily(read_table(spark, sf0001, "log_store"))))


def test_kpi_sink_is_empty_until_logs_arrive(spark, tmp_path):
    src, sink = str(tmp_path / "src"), str(tmp_path / "sink")
    os.makedirs(src)
    SK.start_kpi_stream(file_stream(spark, src, SK.LOG_STORE_SCHEMA), sink, str(tmp_path / "ckpt"), None)
    assert SK.current_kpi(spark, sink).collect() == []
    assert SK.compact_kpi_sink(spark, sink) is None
