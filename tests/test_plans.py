"""Physical plans: no Python in batch plans, no cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

import os

import pytest

from martlake.plans import batch

HEAVY = ["visitor_stats_job", "product_stats_job", "province_stats_job", "order_wide_job", "payment_wide_job",
         "user_jump_detail_job", "daily_unique_visitor_job", "late_log_events", "dim_upsert_job",
         "search_keyword_stats_job", "dwd_log_split_job", "product_keyword_stats_job"]


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", HEAVY)
def test_batch_plan_stays_in_the_jvm(spark, data_dir, name):
    plan = plan_of(getattr(batch, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = batch.search_terms(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    scan = plan.split(") Scan parquet")[1].split("\n\n")[0]
    pushed = scan.split("PushedFilters:")[1].split("\n")[0]
    assert "IsNotNull(page)" in pushed and "IsNull(start)" in pushed and "EqualTo(page.page_id,good_list)" in pushed
    read = scan.split("ReadSchema:")[1].split("\n")[0]
    assert "displays" not in read and "common:struct<mid:string>" in read
