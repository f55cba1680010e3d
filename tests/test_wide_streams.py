"""The streaming wide tables: every record is accounted for, and dimensions are those in force when a row is made."""

from __future__ import annotations

import json

from martlake.streaming import jobs

MONEY = "total_amount decimal(20,2), activity_reduce_amount decimal(20,2), coupon_reduce_amount decimal(20,2), original_total_amount decimal(20,2), freight_fee decimal(20,2)"
ORDER = f"id bigint, user_id bigint, province_id bigint, order_status string, {MONEY}, expire_time string, create_time string, operate_time string"
LINE = ("id bigint, order_id bigint, sku_id bigint, sku_num bigint, sku_name string, order_price decimal(20,2), split_total_amount decimal(20,2), "
        "split_activity_amount decimal(20,2), split_coupon_amount decimal(20,2), create_time string")
PAYMENT = "id bigint, order_id bigint, payment_type string, subject string, create_time string, callback_time string"
END = "2100-01-01 00:00:00"  # ends every wait


def _order(key: int, time: str | None) -> tuple:
    return key, 1, 2, "1001", *[None] * 5, None, time, None


def _line(key: int, order: int, time: str | None) -> tuple:
    return key, order, 7, 1, "as ordered", *[None] * 4, time


class Inputs:
    """Three input folders; each call of run() is one more arrival, picked up from the checkpoints."""

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root

    def run(self, orders=(), lines=(), payments=()) -> str:
        run = jobs.StreamRun(self.spark, f"{self.root}/out", available_now=True)
        streams = {}
        for name, rows, schema in (("orders", orders, ORDER), ("lines", lines, LINE), ("payments", payments, PAYMENT)):
            self.spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")
            streams[name] = self.spark.readStream.schema(schema).parquet(f"{self.root}/{name}")
        jobs.start_order_wide(run, streams["orders"], streams["lines"], f"{self.root}/dims", "2024-03-11")
        run.wait()
        schema = self.spark.read.parquet(run.path("order_wide")).schema
        jobs.start_payment_wide(run, streams["payments"], self.spark.readStream.schema(schema).parquet(run.path("order_wide")))
        run.wait()
        return run.out_root


def test_joins_keep_only_what_the_wide_tables_take(spark, tmp_path, monkeypatch):
    joined, start = {}, jobs.StreamRun.to_batches
    monkeypatch.setattr(jobs.StreamRun, "to_batches", lambda run, df, name, *rest, **more: joined.update({name: df.columns}) or start(run, df, name, *rest, **more))
    order = "2024-03-08 10:00:00"
    monkeypatch.setattr(f"{__name__}.ORDER", f"{ORDER}, delivery_address string")
    Inputs(spark, str(tmp_path)).run(orders=[(*_order(1, order), "made-up street")], lines=[_line(11, 1, order)])
    assert "o_user_id" in joined["order_wide"] and "o_delivery_address" not in joined["order_wide"]
    assert "split_total_amount" in joined["payment_wide"] and "category3_name" not in joined["payment_wide"]
