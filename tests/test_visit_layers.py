"""The visitor report moves only what it reads of each page view."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from martlake.operators import visits
from martlake.plans.layers import Layers

PAGES = ("seq bigint, ts bigint, common struct<mid:string,vc:string,md:string>, page struct<page_id:string,last_page_id:string>, "
         "start struct<entry:string>, displays array<struct<item:string>>, err struct<error_code:bigint>")


def test_shared_page_views_leave_out_impressions_and_errors(spark, tmp_path):
    row = (1, 10, ("a", "v1", "m"), ("home", None), None, [("7",)], None)
    schema = PAGES.replace("md:string", "is_new:string")
    spark.createDataFrame([row], schema).write.parquet(f"{tmp_path}/app_log.parquet")
    pages = Layers(spark, str(tmp_path)).pages_repaired
    assert pages.columns == ["seq", "common", "page", "ts"]
    assert [r["common"]["is_new"] for r in pages.collect()] == ["1"]


def test_next_page_is_found_across_buckets_and_few_entries_look_there(spark, tmp_path):
    edge = visits.NEXT_PAGE_BUCKET_MS
    rows = [(1, edge - 2_000, ("a", "v1", "m"), ("home", None)), (2, edge + 1_000, ("a", "v1", "m"), ("good_list", "home")),
            (3, edge + 100_000, ("a", "v2", "m"), ("home", "")), (4, edge + 105_000, ("a", "v2", "m"), ("mine", "home"))]
    spark.createDataFrame([(*r, None, None, None) for r in rows], PAGES).write.parquet(f"{tmp_path}/pages")
    found = visits.bounces(spark.read.parquet(f"{tmp_path}/pages")).select("seq", F.col("common.vc").alias("vc"))
    assert [tuple(r) for r in found.collect()] == [(3, "v2")]
    read = re.findall(r"ReadSchema: (\S+)", found._jdf.queryExecution().executedPlan().toString())
    assert read and not any("md:" in schema for schema in read)
