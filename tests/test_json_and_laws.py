"""JSON read exactly, and laws that tie the analyses to the jobs they build on."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martlake.functions import jsonx
from martlake.operators import cdc
from martlake.plans import batch


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column).first()[0]


@pytest.mark.parametrize("text", ['{"id": 12345} x', '{"id": 12345}{"id": 2}', '{"id": 12345}, 3', '{"id": 012345}', '{"id": 12345', "", None])
def test_text_that_is_not_one_object_as_a_whole(spark, text):
    assert _one(spark, text, jsonx.compact_length_without_nulls("t")) is None


def test_numbers_keep_their_spelling(spark):
    text = '{"a": 1.10, "b": 249.0, "c": 12345678901234567.89, "d": "1.0 \\" 2.50", "e": null, "f": {"g": 7}, "h": -1e5}'
    assert _one(spark, text, jsonx.as_text_map("t")) == {
        "a": "1.10", "b": "249.0", "c": "12345678901234567.89", "d": '1.0 " 2.50', "e": None, "f": '{"g":7}', "h": "-1e5"}


def test_payload_length_counts_numbers_as_written(spark):
    rows = [(k, "shop", "t", "insert", data, 0) for k, data in enumerate(['{"id":12.0}', '{"id":123}', '{"id":1234}', '{"id" : 123, "x":null}'])]
    changes = spark.createDataFrame(rows, "seq long, database string, table string, type string, data string, ts long")
    assert sorted(r["seq"] for r in cdc.clean_cdc(changes).collect()) == [0, 2]


def test_length_condition_equals_the_measured_length(spark):
    texts = ['{"a":1,"b":2}', '{"":1,"a":2}', '{"":1,"":2}', '{"a":null,"b":2,"c":null}', '{"abcdef":12}', '{"abcde":123,"x":null}', '{"a":"1234"}', '{"a":"123"}',
             '{}', '[1,2,3,4,5,6,7]', '{"a":1,"b":2} x', '{"a":{"b":1}}', '{"a":01,"b":2}', '{ "a" : 1 }', "", None, '{"a":1e999,"b":123456789012345678901234567890123456789012}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", jsonx.compact_text_is_longer("t", 10).alias("got"), F.coalesce(jsonx.compact_length_without_nulls("t") > 10, F.lit(False)).alias("want")).collect()
    assert {r["t"]: r["got"] for r in rows} == {r["t"]: r["want"] for r in rows}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_open_periods_of_the_history_are_the_current_dimensions(spark, folder):
    history = batch.dim_history_job(spark, folder).filter("to_seq IS NULL").select("sink_table", "pk", "column", "value")
    assert Counter(history.collect()) == Counter(batch.dim_upsert_job(spark, folder).collect())


def test_daily_dimension_changes_follow_the_snapshots(spark, folder):
    states = defaultdict(lambda: defaultdict(dict))
    for day, table, pk, column, value in batch.dim_daily_snapshots(spark, folder).collect():
        row = states[table][day].setdefault(pk, {})
        if value is not None:
            row[column] = value
    want = set()
    for table, days in states.items():
        before = {}
        for day in sorted(days):
            inserted = len(days[day].keys() - before.keys())
            changed = sum(before[pk] != days[day][pk] for pk in before)
            if inserted or changed:
                want.add((day, table, inserted, changed))
            before = days[day]
    assert {tuple(r) for r in batch.dim_changes_per_day(spark, folder).collect()} == want


def test_overview_agrees_with_visitors_and_orders(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    days = {r["day"]: r for r in batch.daily_overview_job(spark, folder).collect()}
    visitors = Counter(r["dt"] for r in batch.daily_unique_visitor_job(spark, folder).collect())
    orders = {(r["create_date"], r["order_id"]) for r in batch.order_wide_job(spark, folder).collect()}
    assert {d: r["uv_ct"] for d, r in days.items() if r["uv_ct"]} == visitors
    assert {str(d): r["order_ct"] for d, r in days.items() if r["order_ct"]} == Counter(d for d, _ in orders)
    assert all(r["bounce_rate"] is None or 0 <= r["bounce_rate"] <= 1 for r in days.values())
