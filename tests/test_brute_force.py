"""Jobs without reference SQL, checked against direct Python computations over the collected rows."""

from __future__ import annotations

import datetime
import json
import os
from collections import Counter, defaultdict

import regex

from martlake.plans import batch

WORD = regex.compile(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", regex.V1)


def test_keyword_tokens_match_python_segmentation(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    searches = batch.search_terms(spark, base).collect()
    want = Counter()
    for r in searches:
        for w in dict.fromkeys(WORD.findall(r["keyword"].lower())):
            want[(r["seq"], w)] += 1
    got = Counter((r["seq"], r["keyword"]) for r in batch.keyword_tokens(spark, base).collect())
    assert got == want


def test_search_report_counts_searches_per_word(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tokens = batch.keyword_tokens(spark, base).collect()
    ts = {r["seq"]: r["ts"] for r in batch.search_terms(spark, base).collect()}
    want = Counter((ts[r["seq"]] // 10000, r["keyword"]) for r in tokens)
    report = batch.search_keyword_stats_job(spark, base).collect()
    assert sum(r["ct"] for r in report) == sum(want.values())
    assert len(report) == len(want)


def test_approximate_counts_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    approx = {(r["day"], r["ch"]): r["visitors"] for r in batch.approx_daily_visitors(spark, base).collect()}
    pages = batch.typed_page_view(spark, base).collect()
    exact = defaultdict(set)
    for r in pages:
        if r["mid"] is not None:
            exact[(r["et"].date(), r["ch"])].add(r["mid"])
    for key, mids in exact.items():
        assert abs(approx[key] - len(mids)) <= 0.05 * len(mids)
    orders = {(r["day"], r["province_id"]): r for r in batch.approx_province_order_count(spark, base).collect()}
    wide_rows = batch.order_wide_job(spark, base).collect()
    exact_orders = defaultdict(set)
    for r in wide_rows:
        day = datetime.date.fromisoformat(r["create_date"])
        exact_orders[(day, r["province_id"])].add(r["order_id"])
    assert set(orders) == set(exact_orders)
    for key, ids in exact_orders.items():
        assert abs(orders[key]["orders"] - len(ids)) <= 0.05 * len(ids)


def test_page_json_round_trip(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    values = {r["seq"]: json.loads(r["value"]) for r in batch.log_records_to_json(spark, base).collect()}
    flags = {r["seq"]: r["is_new"] for r in batch.repair_is_new(spark, base).collect()}
    events = spark.read.parquet(os.path.join(base, "app_log.parquet")).filter("page is not null and start is null")
    for r in events.collect():
        v = values[r["seq"]]
        assert v["ts"] == r["ts"]
        expected_common = {k: x for k, x in r["common"].asDict().items() if x is not None}
        expected_common["is_new"] = flags[r["seq"]]
        assert v["common"] == expected_common
        assert v["page"] == {k: x for k, x in r["page"].asDict().items() if x is not None}
    assert len(values) == events.count()


def test_raw_archive_keeps_every_line(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(base, "log_lines.parquet")).collect()
    got = {r["offset"]: (r["dt"], r["line"]) for r in batch.raw_log_archive(spark, base).collect()}
    assert len(got) == len(lines)
    for r in lines:
        assert got[r["offset"]] == (r["recv_time"].strftime("%Y-%m-%d"), r["line"])


def test_reconciliation_amounts_agree(spark, data_dir):
    rows = batch.report_reconciliation(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows
    for r in rows:
        assert r["wide_amount"] == r["product_amount"] == r["province_amount"]


def test_invariants_of_log_layer(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    flags = batch.repair_is_new(spark, base).collect()
    per_device = Counter(r["mid"] for r in flags if r["is_new"] == "1")
    assert all(n == 1 for n in per_device.values())
    assert set(per_device) == {r["mid"] for r in flags if r["mid"] is not None}
    strict = {r["seq"] for r in batch.user_jump_timeout_only_job(spark, base).collect()}
    loose = {r["seq"] for r in batch.user_jump_detail_job(spark, base).collect()}
    entries = {r["seq"] for r in batch.session_entries(spark, base).collect()}
    assert strict <= loose <= entries


def _validated(line):
    text = line.strip(" \t\r\n")
    if text.startswith("﻿"):
        text = text[1:].strip(" \t\r\n")
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if not isinstance(v, dict) or not isinstance(v.get("common"), dict):
        return None
    ts = v.get("ts")
    if not isinstance(ts, int) or isinstance(ts, bool):
        return None
    page = v.get("page") if isinstance(v.get("page"), dict) else {}
    shown = v.get("displays")

    def text_or_none(x):
        return x if isinstance(x, str) else None

    return (text_or_none(v["common"].get("mid")), text_or_none(v["common"].get("uid")), ts,
            text_or_none(page.get("page_id")), isinstance(v.get("start"), dict),
            len(shown) if isinstance(shown, list) else 0)


def test_log_validation_matches_python_json(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(base, "log_lines.parquet")).select("offset", "line").collect()
    want = Counter()
    for r in lines:
        parsed = _validated(r["line"])
        want[(r["offset"], True, *parsed) if parsed else (r["offset"], False, None, None, None, None, None, None)] += 1
    got = Counter(tuple(r) for r in batch.log_parse_validate(spark, base).collect())
    assert got == want


def test_fact_payloads_keep_keys_found_in_column_list(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = {r["seq"]: r["data"] for r in spark.read.parquet(os.path.join(base, "db_changes.parquet")).collect()}
    want = {}
    for r in batch.route_cdc(spark, base).collect():
        if r["sink_type"] == "kafka":
            kept = {k: v for k, v in json.loads(raw[r["seq"]]).items() if k in r["sink_columns"]}
            want[r["seq"]] = (r["table"], r["sink_table"], kept)
    got = {r["seq"]: (r["source_table"], r["sink_table"], json.loads(r["data"]))
           for r in batch.dwd_db_route_job(spark, base).collect()}
    assert got == want


def test_dimension_declarations_follow_rule_order(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    current = {}
    for r in spark.read.parquet(os.path.join(base, "table_process.parquet")).orderBy("seq").collect():
        if r["is_add"]:
            current[(r["source_table"], r["operate_type"])] = r
    by_table = defaultdict(list)
    for r in current.values():
        if r["sink_type"] == "hbase":
            by_table[r["sink_table"]].append(r)
    want = {}
    for table, rules in by_table.items():
        rules.sort(key=lambda r: r["seq"])
        columns = []
        for r in rules:
            for c in (c.strip() for c in r["sink_columns"].split(",")):
                if c and c not in columns:
                    columns.append(c)
        first = rules[0]
        pk = [p.strip() for p in first["sink_pk"].split(",")] if first["sink_pk"] is not None else ["id"]
        want[table] = (columns, pk, first["sink_extend"])
    got = {r["sink_table"]: (list(r["columns"]), list(r["pk"]), r["extend"])
           for r in batch.ensure_dim_tables(spark, base).collect()}
    assert got == want


def test_last_daily_snapshot_is_the_current_dimension(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    snaps = batch.dim_daily_snapshots(spark, base)
    last = snaps.agg({"snapshot_date": "max"}).first()[0]
    got = Counter((r["sink_table"], r["pk"], r["column"], r["value"])
                  for r in snaps.filter(snaps.snapshot_date == last).collect())
    want = Counter(tuple(r) for r in batch.dim_upsert_job(spark, base).collect())
    assert got == want


def test_product_keywords_credit_full_counts_to_each_word(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    want = Counter()
    for r in batch.product_stats_job(spark, base).collect():
        if r["sku_name"] is None:
            continue
        for source, ct in (("click", r["click_ct"]), ("order", r["order_ct"]), ("cart", r["cart_ct"])):
            if ct > 0:
                for w in dict.fromkeys(WORD.findall(r["sku_name"].lower())):
                    want[(r["stt"], r["edt"], w, source)] += ct
    got = {(r["stt"], r["edt"], r["keyword"], r["source"]): r["ct"]
           for r in batch.product_keyword_stats_job(spark, base).collect()}
    assert got == dict(want)


def test_every_daily_snapshot_is_the_upsert_of_records_up_to_that_day(spark, data_dir):
    from pyspark.sql import functions as F

    from martlake.operators import cdc, dims

    base = os.path.join(data_dir, "odd")
    changes = spark.read.parquet(os.path.join(base, "db_changes.parquet"))
    rules = cdc.current_rules(spark.read.parquet(os.path.join(base, "table_process.parquet")))
    snaps = batch.dim_daily_snapshots(spark, base)
    days = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    assert days == [days[0] + datetime.timedelta(n) for n in range(len(days))]
    for day in days:
        upto = changes.filter(F.to_date(F.timestamp_seconds("ts")) <= F.lit(day))
        want = Counter(tuple(r) for r in dims.upsert_dims(cdc.route_cdc(cdc.clean_cdc(upto), rules)).collect())
        got = Counter((r["sink_table"], r["pk"], r["column"], r["value"])
                      for r in snaps.filter(F.col("snapshot_date") == F.lit(day)).collect())
        assert got == want, day
