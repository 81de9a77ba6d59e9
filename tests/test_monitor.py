import pytest

from opslog.operators import monitor as M
from opslog.plans import medallion as MD
from opslog.plans import monitor_jobs as J
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", [
    (J.queue_status_counts, M.QUEUE_STATUS_COUNTS_SQL),
    (J.store_counts, M.STORE_COUNTS_SQL),
    (J.job_run_summary, M.JOB_RUN_SUMMARY_SQL),
    (J.largest_tables, J.LARGEST_TABLES_SQL),
    (MD.run_medallion, MD.RUN_MEDALLION_SQL),
    (MD.layer_counts, MD.LAYER_COUNTS_SQL),
    (MD.export_kpi_csv, MD.EXPORT_KPI_CSV_SQL),
    (MD.export_log_csv, MD.EXPORT_LOG_CSV_SQL),
])
def test_matches_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_retry_queue_view_order(spark, sf001, con):
    got = J.retry_queue_view(spark, sf001)
    assert_same(got.drop("rank"), con, "SELECT * EXCLUDE (rank) FROM (" + J.RETRY_QUEUE_VIEW_SQL + ")")
    rows = sorted(got.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.next_try is None, r.next_try, r.enqueued is None) for r in rows]
    nts = [r.next_try for r in rows if r.next_try is not None]
    assert nts == sorted(nts, reverse=True)
    first_null = next(i for i, r in enumerate(rows) if r.next_try is None)
    assert all(r.next_try is None for r in rows[first_null:])


def test_dashboard_snapshot(spark, sf001):
    rows = J.dashboard_snapshot(spark, sf001).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.part, []).append(r)
    assert len(parts["queue"]) == 4 and len(parts["recent"]) == 10 and len(parts["kpi"]) == 10


def test_run_transform(spark, sf001):
    out = MD.run_transform(spark, sf001).collect()
    assert out and all(r.bronze_rows > 0 for r in out)
    multi = MD.run_transform(spark, sf001, "BEGIN\n  CREATE TEMPORARY VIEW t AS SELECT 1 AS x;\n  SELECT x + 1 AS y FROM t;\nEND")
    assert multi.collect()[0].y == 2
