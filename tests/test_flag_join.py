"""The repaired new-visitor flag joins events without sorting them."""

from __future__ import annotations

from martlake.operators import logs


def test_repaired_flag_is_joined_without_sorting_events(spark):
    events = spark.createDataFrame([(1, 10, ("a",)), (2, 5, ("a",)), (3, 7, (None,))], "seq bigint, ts bigint, common struct<mid:string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = logs.repair_is_new(events)
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r["seq"]: r["is_new"] for r in flagged.collect()} == {1: "0", 2: "1", 3: "0"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
