"""Streams keep few state partitions, and a lookup reads one dimension, whose size Spark knows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlake.operators.dims import DIM_TRADEMARK, SKU_TABLES
from martlake.sinks.files import list_dirs
from martlake.streaming import jobs


def test_state_partitions_follow_the_cores(spark, tmp_path):
    spark.createDataFrame([(1,), (1,), (2,)], "k bigint").write.parquet(f"{tmp_path}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run = jobs.StreamRun(spark, f"{tmp_path}/out")
        counts = spark.readStream.schema("k bigint").parquet(f"{tmp_path}/in").groupBy("k").count()
        run.to_batches(counts, "counts", lambda batch, _: batch.write.parquet(f"{tmp_path}/counts"), mode="update")
        run.wait()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = [d for d in list_dirs(spark, f"{run.checkpoint('counts')}/state/0") if d.rsplit("/", 1)[1].isdigit()]
    assert len(kept) == 2 * spark.sparkContext.defaultParallelism
    assert {r["k"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/counts").collect()} == {1: 2, 2: 1}


def test_large_files_among_many_small_ones_go_to_several_tasks(spark, tmp_path):
    keys = F.xxhash64("id").alias("k")
    spark.range(120_000).repartition(6).select(keys).write.parquet(f"{tmp_path}/in")
    spark.range(18).repartition(18).select(keys).write.mode("append").parquet(f"{tmp_path}/in")
    run = jobs.StreamRun(spark, f"{tmp_path}/out")
    run.to_batches(spark.readStream.schema("k bigint").parquet(f"{tmp_path}/in"), "rows",
                   lambda batch, _: batch.groupBy(F.spark_partition_id().alias("task")).count().write.parquet(f"{tmp_path}/tasks"))
    run.wait()
    counts = [r["count"] for r in spark.read.parquet(f"{tmp_path}/tasks").collect()]
    assert sum(counts) == 120_018 and max(counts) <= 60_000


EVENT = ("seq bigint, common struct<mid:string,uid:string,ch:string,vc:string,ar:string,is_new:string>, "
         "page struct<page_id:string,last_page_id:string>, start struct<entry:string>, displays array<struct<item:string>>, err struct<msg:string>, ts bigint")


@pytest.mark.parametrize("start, name", [(jobs.start_daily_first_visit, "daily_visit"), (jobs.start_bounces, "bounce")])
def test_page_views_are_staged_without_impressions_and_errors(spark, tmp_path, start, name):
    event = (1, ("m", None, "c", "v", "a", "0"), ("home", None), None, [("7",)], ("made up for this test",), 1_709_856_000_000)
    spark.createDataFrame([event], EVENT).write.parquet(f"{tmp_path}/in")
    run = jobs.StreamRun(spark, f"{tmp_path}/out")
    start(run, spark.readStream.schema(EVENT).parquet(f"{tmp_path}/in"))
    run.wait()
    assert set(spark.read.parquet(run.path(f"{name}/stage")).columns) - {"prior_max"} == {"seq", "common", "page", "ts", "batch"}
