"""The running change-record router: nothing that arrives is lost, nothing is routed twice."""

from __future__ import annotations

import json

from martlake.sinks.files import current_snapshot_version, publish_snapshot, read_snapshot
from martlake.streaming import jobs

RULES = [(1, "cart_info", "insert", "kafka", "dwd_cart", "id,sku_num", None, None, True),
         (2, "favor_info", "insert", "kafka", "dwd_favor", "id,sku_num", None, None, True)]
RULE_COLUMNS = ("seq long, source_table string, operate_type string, sink_type string, sink_table string, sink_columns string, "
                "sink_pk string, sink_extend string, is_add boolean")
CHANGE_COLUMNS = "seq long, database string, `table` string, type string, ts long, xid long, commit boolean, data string, old string"


def _change(seq: int, table: str, ts: int) -> tuple:
    return seq, "shop", table, "insert", ts, 1, True, json.dumps({"id": seq, "sku_num": 10}), None


def test_old_records_are_routed_and_repeated_ones_once(spark, tmp_path):
    spark.createDataFrame(RULES, RULE_COLUMNS).write.parquet(f"{tmp_path}/rules")
    now = 1_710_000_000
    arrivals = [[_change(1, "cart_info", now)], [_change(2, "cart_info", now - 7200), _change(1, "cart_info", now)], [_change(3, "favor_info", now - 90_000)]]
    for batch in arrivals:  # each is one run, resumed from the checkpoint
        spark.createDataFrame(batch, CHANGE_COLUMNS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run = jobs.StreamRun(spark, f"{tmp_path}/out", available_now=True)
        jobs.start_route_cdc(run, spark.readStream.schema(CHANGE_COLUMNS).parquet(f"{tmp_path}/in"), f"{tmp_path}/rules")
        run.wait()
    facts = spark.read.parquet(run.path("route/facts"))
    assert sorted((r["seq"], r["sink_table"]) for r in facts.collect()) == [(1, "dwd_cart"), (2, "dwd_cart"), (3, "dwd_favor")]


def test_a_snapshot_stays_current_until_the_next_is_complete(spark, tmp_path):
    root = f"{tmp_path}/dim"
    publish_snapshot(spark.range(3), root, "7")
    spark.range(9).write.parquet(f"{root}/v=8")  # a publisher that stopped before its pointer
    assert current_snapshot_version(spark, root) == "7" and read_snapshot(spark, root).count() == 3
    publish_snapshot(spark.range(5), root, "8")
    assert current_snapshot_version(spark, root) == "8" and read_snapshot(spark, root).count() == 5


def test_carts_get_the_attributes_known_when_they_were_captured(spark, tmp_path):
    rules = [(1, "cart_info", "insert", "kafka", "dwd_cart", "id,sku_id", None, None, True),
             (2, "sku_info", "insert", "hbase", "dim_sku_info", "id,sku_name,price,spu_id", None, None, True),
             (3, "spu_info", "insert", "hbase", "dim_spu_info", "id,spu_name", None, None, True)]
    spark.createDataFrame(rules, RULE_COLUMNS).write.parquet(f"{tmp_path}/rules")

    def row(seq, table, **data):
        return seq, "shop", table, "insert", 1_710_000_000, 1, True, json.dumps(data), None

    def cart(seq):
        return row(seq, "cart_info", id=seq, sku_id=7, create_time="2024-03-08 10:00:00")

    changes = [cart(1), row(2, "sku_info", id=7, sku_name="old", price=5, spu_id=3), cart(3), row(4, "spu_info", id=3, spu_name="lamp"),
               cart(5), row(6, "sku_info", id=7, sku_name="new", price=6.5, spu_id=3), cart(7), cart(7)]
    want = [(1, None, None, None), (3, "old", 5.0, None), (5, "old", 5.0, "lamp"), (7, "new", 6.5, "lamp")]
    for name, size in (("one", 8), ("many", 3)):  # the same rows whatever the batches, each a run resumed from the checkpoint
        for at in range(0, len(changes), size):
            spark.createDataFrame(changes[at:at + size], CHANGE_COLUMNS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/in")
            run = jobs.StreamRun(spark, f"{tmp_path}/{name}/out", available_now=True)
            jobs.start_cart_enrich(run, spark.readStream.schema(CHANGE_COLUMNS).parquet(f"{tmp_path}/{name}/in"), f"{tmp_path}/rules")
            run.wait()
        carts = spark.read.parquet(run.path("cart_enrich/carts")).orderBy("seq").collect()
        assert [(r["seq"], r["sku_name"], r["price"] and float(r["price"]), r["spu_name"]) for r in carts] == want
