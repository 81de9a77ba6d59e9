"""Tables kept in parts: updates change what they touch and nothing else."""

import collections

import pytest
from pyspark.sql import functions as F

from opslog.operators import dedup, kpi
from opslog.plans import ingest_jobs, medallion
from opslog.sources import parts
from tests.oracle import assert_same, duck


def rows(df):
    return collections.Counter(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changed_days_match_a_full_refresh(spark, data_root, tmp_path, folder):
    base, root = f"{data_root}/{folder}", str(tmp_path)
    logs = spark.read.parquet(f"{base}/log_store.parquet")
    got = medallion.refresh_changed_days(spark, base, out_dir=root)
    assert_same(got, duck(base), medallion.REFRESH_CHANGED_DAYS_SQL)
    silver = parts.read_parts(spark, root, "sla_log")
    assert rows(silver) == rows(logs.withColumn("date", F.to_date("date_gst")))
    assert rows(parts.read_parts(spark, root, "kpi_daily")) == rows(kpi.kpi_daily(logs))


def test_refresh_leaves_other_days_alone(spark, sf0001, tmp_path):
    root, logs = str(tmp_path), spark.read.parquet(f"{sf0001}/log_store.parquet")
    medallion.refresh_days(logs, root)
    before = parts.listed_parts(spark, root)
    assert medallion.refresh_days(logs.limit(0), root).count() == 0
    assert parts.listed_parts(spark, root) == before
    late = logs.where("date_gst is not null").orderBy("date_gst", "seq").limit(1)
    day = str(late.first().date_gst.date())
    assert medallion.refresh_days(late, root).count() == 1
    after = parts.listed_parts(spark, root)
    assert {key for key in after if after[key] != before.get(key)} == {("sla_log", day), ("kpi_daily", day)}


def test_update_that_fails_changes_nothing(spark, sf0001, tmp_path):
    root, logs = str(tmp_path), spark.read.parquet(f"{sf0001}/log_store.parquet").withColumn("day", F.to_date("date_gst"))
    parts.replace_parts(spark, root, {"a": (logs, F.col("day")), "b": (logs, F.col("day"))})
    before, held = parts.listed_parts(spark, root), rows(parts.read_parts(spark, root, "a"))
    broken = logs.withColumn("summary", F.raise_error(F.lit("made up for the test")))
    with pytest.raises(Exception, match="made up for the test"):
        parts.replace_parts(spark, root, {"a": (logs.limit(5), F.col("day")), "b": (broken, F.col("day"))})
    assert parts.listed_parts(spark, root) == before and rows(parts.read_parts(spark, root, "a")) == held


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bucketed_store_equals_the_whole_upsert(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(ingest_jobs.upsert_bucketed_store(spark, base), duck(base), ingest_jobs.UPSERT_BUCKETED_STORE_SQL)


def test_upsert_writes_only_touched_buckets(spark, sf0001, tmp_path):
    root, store = str(tmp_path), dedup.stored_logs(spark.read.parquet(f"{sf0001}/log_store.parquet"))
    ingest_jobs.upsert_buckets(store, root, buckets=16)
    before = parts.listed_parts(spark, root)
    changed = store.orderBy("id").limit(1).withColumns({"_prio": F.lit(1), "summary": F.lit("changed")})
    ingest_jobs.upsert_buckets(changed, root, buckets=16)
    after = parts.listed_parts(spark, root)
    assert sum(after[key] != before[key] for key in before) == 1 and after.keys() == before.keys()
    assert parts.read_parts(spark, root, "log_store").where("summary = 'changed'").count() == 1
    with pytest.raises(ValueError, match="number of buckets"):
        ingest_jobs.upsert_buckets(changed, root, buckets=8)
