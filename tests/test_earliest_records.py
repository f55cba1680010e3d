"""First events and first visits on streams: decided once, with one small state row for each key."""

from __future__ import annotations

from martlake.streaming import jobs

EVENTS = ("seq bigint, common struct<ar:string,ba:string,ch:string,is_new:string,md:string,mid:string,os:string,uid:string,vc:string>, "
          "page struct<page_id:string,last_page_id:string,item:string,item_type:string,during_time:bigint,source_type:string>, "
          "start struct<entry:string>, displays array<struct<display_type:string,item:string,item_type:string,order:bigint,pos_id:bigint>>, ts bigint")
DAY = 86_400_000


def view(seq, mid, ts):
    return (seq, (None, None, "web", "1", None, mid, None, None, "v1"), ("home", None, None, None, 1, None), None, None, ts)


# Made up for the test: device a's earliest view arrives last of its first batch's delay, in the second batch.
FIRST = [view(0, "a", DAY + 5_000), view(1, "a", DAY + 6_000), view(2, "b", DAY + 1_000), view(3, None, DAY + 9_500)]
SECOND = [view(4, "a", DAY + 4_000), view(5, "b", DAY + 9_000), view(6, "a", 2 * DAY + 1_000), view(7, "z", 3 * DAY)]


def replay(spark, tmp_path, start):
    operators = []
    for number, rows in enumerate((FIRST, SECOND)):
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(f"{tmp_path}/in/part={number}")
        run = jobs.StreamRun(spark, f"{tmp_path}/out")
        start(run, spark.readStream.schema(EVENTS).parquet(f"{tmp_path}/in/part=*"))
        query = run.started[-1]
        run.wait()
        operators.append([(o.operatorName, o.numRowsTotal) for o in query.recentProgress[0].stateOperators])
    return operators


def test_new_visitor_flag_keeps_one_state_row_for_each_device(spark, tmp_path):
    operators = replay(spark, tmp_path, jobs.start_log_split)
    assert operators == [[("stateStoreSave", 3)], [("stateStoreSave", 4)]]  # no device is a key of its own
    detail = spark.read.parquet(f"{tmp_path}/out/log_detail").collect()
    assert sorted((r["seq"], r["is_new"]) for r in detail) == [(0, "0"), (1, "0"), (2, "1"), (3, "0"), (4, "1"), (5, "0"), (6, "0")]


def test_first_visit_of_a_day_is_emitted_once(spark, tmp_path):
    operators = replay(spark, tmp_path, jobs.start_daily_first_visit)
    assert [o[0][0] for o in operators] == ["stateStoreSave"] * 2
    visits = spark.read.parquet(f"{tmp_path}/out/daily_visits").collect()
    assert sorted((r["mid"], str(r["dt"]), r["seq"]) for r in visits) == [("a", "1970-01-02", 4), ("a", "1970-01-03", 6), ("b", "1970-01-02", 2)]
