from pyspark.sql import types as T

from opslog.sources import files as S


def test_many_small_files_are_listed_by_few_tasks(spark, tmp_path):
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(most + 5):
        (tmp_path / f"log_{i:04d}.json").write_text(f'{{"seq": {i}}}')       # made up
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")                # a task for every file
    try:
        files = S.listed_files(spark, str(tmp_path), "*.json")
        assert files.rdd.getNumPartitions() <= most and files.count() == most + 5
        got = S.scan_latest_json(spark, str(tmp_path), T.StructType([T.StructField("seq", T.LongType())]), 3)
        assert sorted(r.seq for r in got.collect()) == [most + 2, most + 3, most + 4]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
