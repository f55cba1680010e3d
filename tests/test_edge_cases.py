"""Small hand-built inputs with known answers, including odd rows (nulls, ties, edges)."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from martlake.functions import times
from martlake.functions.text import words
from martlake.operators import cdc, dims, keywords, logs, measures, stats, visits, wide

APP_LOG_SCHEMA = (
    "seq bigint, common struct<ar:string,ba:string,ch:string,is_new:string,md:string,mid:string,os:string,"
    "uid:string,vc:string>, page struct<page_id:string,last_page_id:string,item:string,item_type:string,"
    "during_time:bigint,source_type:string>, start struct<entry:string,loading_time:bigint,open_ad_id:bigint,"
    "open_ad_ms:bigint,open_ad_skip_ms:bigint>, displays array<struct<display_type:string,item:string,"
    "item_type:string,order:bigint,pos_id:bigint>>, ts bigint")


def common(mid, is_new="1", ch="web", vc="v1", ar="10"):
    return Row(ar=ar, ba=None, ch=ch, is_new=is_new, md=None, mid=mid, os=None, uid=None, vc=vc)


def page(page_id, last=None, item=None, item_type=None, during=None):
    return Row(page_id=page_id, last_page_id=last, item=item, item_type=item_type, during_time=during,
               source_type=None)


START = Row(entry="icon", loading_time=1, open_ad_id=None, open_ad_ms=None, open_ad_skip_ms=None)


def events(spark, rows):
    return spark.createDataFrame(rows, APP_LOG_SCHEMA)


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def random_visits(seed: int, devices: int = 12, views: int = 40) -> list[tuple]:
    """Made-up page views (seq, device, entry, ts) with many equal times and gaps around five seconds."""
    own = random.Random(seed)
    rows, at = [], {d: own.randrange(100_000) for d in range(devices)}
    for seq in own.sample(range(10_000), devices * views):
        device = own.randrange(devices)
        at[device] += own.choice([0, 1, 700, 4_999, 5_000, 5_001, 9_000, 60_000])
        rows.append((seq, f"device {device}", own.random() < 0.4, at[device]))
    return rows


def bounced(rows: list[tuple], timeout_only: bool) -> list[int]:
    """Entries whose device shows no ordinary page (any page with ``timeout_only``) within five seconds, one by one."""
    found = []
    for device in {r[1] for r in rows}:
        own = sorted((ts, seq, entry) for seq, d, entry, ts in rows if d == device)
        for (ts, seq, entry), following in zip(own, [*own[1:], None], strict=True):
            if entry and (following is None or following[0] - ts >= 5_000 or following[2] and not timeout_only):
                found.append(seq)
    return sorted(found)


@pytest.mark.parametrize("timeout_only", [False, True])
def test_bounces_equal_a_plain_search(spark, timeout_only):
    rows = random_visits(8)
    views = events(spark, [(seq, common(device), page("home", None if entry else "home"), None, None, ts) for seq, device, entry, ts in rows])
    assert seqs(visits.bounces(logs.page_events(views), timeout_only=timeout_only)) == bounced(rows, timeout_only)


def test_bounce_gap_of_exactly_five_seconds_counts(spark):
    df = logs.page_events(events(spark, [
        (1, common("d"), page("home"), None, None, 4000),
        (2, common("d"), page("good_list", "home"), None, None, 9000),
        (3, common(None), page("home", ""), None, None, 1),
    ]))
    assert seqs(visits.bounces(df, timeout_only=True)) == [1, 3]


def test_repair_is_new_flags_single_earliest_event(spark):
    df = events(spark, [
        (1, common("d", "1"), None, START, None, 1000),
        (2, common("d", "1"), page("home"), None, None, 2000),
        (3, common("e", "0"), page("home"), None, None, 5000),
        (4, common("e", "1"), page("home"), None, None, 5000),
        (5, common(None, "1"), page("home"), None, None, 1),
    ])
    got = {r["seq"]: r["is_new"] for r in logs.repair_is_new(df).collect()}
    assert got == {1: "1", 2: "0", 3: "1", 4: "0", 5: "0"}


def test_split_log_start_wins_and_displays_without_page(spark):
    shown = [Row(display_type="promo", item="1", item_type="sku_id", order=1, pos_id=5), None,
             Row(display_type="query", item="2", item_type="sku_id", order=2, pos_id=6)]
    df = events(spark, [
        (1, common("d"), page("home"), START, shown, 1000),
        (2, common("d"), page("good_detail", "home", "7", "sku_id"), None, shown, 2000),
        (3, common("d"), None, None, shown[:1], 3000),
        (4, common("d"), None, None, None, 4000),
    ])
    out = logs.split_log(logs.repair_is_new(df)).collect()
    got = sorted((r["kind"], r["seq"], r["pos"], r["item"]) for r in out)
    assert got == [("display", 2, 1, "7"), ("display", 2, 3, "7"), ("display", 3, 1, "1"),
                   ("page", 2, 0, "7"), ("start", 1, 0, None)]


def test_explode_displays_page_item_wins(spark):
    shown = [Row(display_type="promo", item="1", item_type="sku_id", order=1, pos_id=5),
             Row(display_type="promo", item="2", item_type=None, order=2, pos_id=6)]
    df = events(spark, [(1, common("d"), page("good_detail", None, "7", None), None, shown, 1000)])
    got = sorted((r["pos"], r["item"], r["item_type"]) for r in logs.explode_displays(df).collect())
    assert got == [(1, "7", "sku_id"), (2, "7", None)]
    own = sorted(r["item"] for r in logs.explode_displays(df, page_wins=False).collect())
    assert own == ["1", "2"]


def test_daily_first_visit_by_time_not_arrival(spark):
    day = 1709942399000  # 2024-03-08 23:59:59 UTC
    df = logs.page_events(events(spark, [
        (1, common("d"), page("home"), None, None, day),
        (2, common("d"), page("home"), None, None, day - 1000),
        (3, common("d"), page("home"), None, None, day + 1000),
        (4, common("d"), page("home"), None, None, day - 1000),
    ]))
    assert seqs(visits.daily_first_visit(df)) == [2, 3]


def test_strict_text_times(spark):
    df = spark.createDataFrame([("2024-03-08 10:00:00",), ("2024-03-08T10:00:00",), ("2024-03-08 10:00:00.0",),
                                ("2024-02-30 10:00:00",), ("",), (None,), (" 2024-03-08 10:00:00",)], "t string")
    got = [r[0] for r in df.select(times.text_time_millis("t")).collect()]
    assert got == [1709892000000, None, None, None, None, None, None]


def test_windows_split_at_boundary(spark):
    df = spark.createDataFrame([(4999,), (5000,)], "ts bigint")
    got = [tuple(r) for r in df.select(*times.window_labels("ts", 5000)).collect()]
    assert got == [("1970-01-01 00:00:00", "1970-01-01 00:00:05"), ("1970-01-01 00:00:05", "1970-01-01 00:00:10")]


def test_words_lowercase_distinct_and_han_runs(spark):
    df = spark.createDataFrame([("Red red widget",), ("Phone  case",), ("智能手机 旗舰X2",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(words("t")).collect()]
    assert got == [["red", "widget"], ["phone", "case"], ["智能手机", "旗舰", "x2"], [], []]


def test_unpivot_counts_keeps_positive(spark):
    df = spark.createDataFrame([("a", "b", 1, 2, 0, 1)], "stt string, edt string, sku_id bigint, click_ct bigint, "
                                                          "order_ct bigint, cart_ct bigint")
    got = sorted((r["source"], r["ct"]) for r in keywords.unpivot_counts(df).collect())
    assert got == [("cart", 1), ("click", 2)]


CHANGE_SCHEMA = "seq bigint, database string, table string, type string, ts bigint, data string"
RULE_SCHEMA = ("seq bigint, source_table string, operate_type string, sink_type string, sink_table string, "
               "sink_columns string, sink_pk string, sink_extend string, is_add boolean")


def test_clean_cdc_types_and_payload_length(spark):
    df = spark.createDataFrame([
        (1, "shop", "t", "bootstrap-insert", 0, '{"id":1234}'),
        (2, "shop", "t", "update", 0, '{"id":1234}'),
        (3, "shop", "t", "delete", 0, '{"id":1234}'),
        (4, "shop", "t", "bootstrap-start", 0, '{"id":1234}'),
        (5, "shop", "t", None, 0, '{"id":1234}'),
        (6, "shop", "t", "insert", 0, '{"id":123}'),
        (7, "shop", "t", "insert", 0, '{"id":123,"x":null}'),
        (8, "shop", "t", "insert", 0, '[1,2,3,4,5,6,7,8,9]'),
        (9, "shop", "t", "insert", 0, '{"n":"bootstrap-x"}'),
        (9, "shop", "t", "insert", 0, '{"n":"bootstrap-x"}'),
    ], CHANGE_SCHEMA)
    got = sorted((r["seq"], r["type"], r["data"]) for r in cdc.clean_cdc(df).collect())
    assert got == [(1, "insert", '{"id":1234}'), (2, "update", '{"id":1234}'), (9, "insert", '{"n":"bootstrap-x"}')]


def test_rules_last_add_wins_and_retraction_ignored(spark):
    rules = spark.createDataFrame([
        (1, "t", "insert", "kafka", "dwd_t", "a", None, None, True),
        (2, "t", "insert", "kafka", "dwd_t2", "a,b", None, None, True),
        (3, "t", "insert", "kafka", "dwd_t3", "a", None, None, False),
        (4, "u", "insert", "hbase", "dim_u", "id,name", None, " SALT", True),
    ], RULE_SCHEMA)
    got = sorted((r["source_table"], r["sink_table"]) for r in cdc.current_rules(rules).collect())
    assert got == [("t", "dwd_t2"), ("u", "dim_u")]


def test_payload_fields_by_substring_and_exact(spark):
    routed = spark.createDataFrame([(1, "dwd_x", '{"id":1,"name":"n","user_id":2,"price":null}', "user_id,sku_name")],
                                   "seq bigint, sink_table string, data string, sink_columns string")
    r = cdc.payload_fields(routed).first()
    assert r["kept_fields"] == ["id", "name", "user_id"]
    assert r["exact_fields"] == ["user_id"]


def test_dimension_upsert_last_record_wins_with_missing_field(spark):
    changes = spark.createDataFrame([
        (1, "shop", "u", "insert", 0, '{"id":1,"name":"first"}'),
        (2, "shop", "u", "update", 0, '{"id":"1","other":"x"}'),
        (3, "shop", "u", "insert", 0, '{"name":"no key here"}'),
    ], CHANGE_SCHEMA)
    rules = spark.createDataFrame([(1, "u", "insert", "hbase", "dim_u", "id, name", None, None, True),
                                   (2, "u", "update", "hbase", "dim_u", "id,name", None, None, True)], RULE_SCHEMA)
    routed = cdc.route_cdc(cdc.clean_cdc(changes), cdc.current_rules(rules))
    got = sorted(tuple(r) for r in dims.upsert_dims(routed).collect())
    assert got == [("dim_u", "1", "id", "1"), ("dim_u", "1", "name", None)]


ORDER_SCHEMA = ("id bigint, user_id bigint, province_id bigint, order_status string, total_amount decimal(20,2), "
                "activity_reduce_amount decimal(20,2), coupon_reduce_amount decimal(20,2), "
                "original_total_amount decimal(20,2), freight_fee decimal(20,2), expire_time string, "
                "create_time string, operate_time string")
DETAIL_SCHEMA = ("id bigint, order_id bigint, sku_id bigint, sku_name string, order_price decimal(20,2), "
                 "sku_num bigint, create_time string, split_total_amount decimal(20,2), "
                 "split_activity_amount decimal(20,2), split_coupon_amount decimal(20,2)")


def _order(spark, oid, t):
    return spark.createDataFrame([(oid, 1, 1, "1001", None, None, None, None, None, None, t, None)], ORDER_SCHEMA)


def test_order_detail_interval_ends_included(spark):
    orders = _order(spark, 1, "2024-03-08 10:00:10")
    details = spark.createDataFrame([
        (i, 1, 7, "x", None, 1, t, None, None, None) for i, t in
        [(1, "2024-03-08 09:59:59"), (2, "2024-03-08 10:00:00"), (3, "2024-03-08 10:00:20"),
         (4, "2024-03-08 10:00:21"), (5, "2024-03-08T10:00:10"), (6, "2024-03-08 10:00:10"),
         (6, "2024-03-08 10:00:10")]], DETAIL_SCHEMA)
    got = sorted(r["d_id"] for r in wide.order_detail_join(orders, details).collect())
    assert got == [2, 3, 6]


def test_payment_interval_ends_included(spark):
    wide_rows = spark.createDataFrame([(1, 10, 1000 * 1_000_000, "2024")],
                                      "order_id bigint, detail_id bigint, create_ms bigint, create_time string")
    base = datetime.datetime(1970, 1, 12, 13, 46, 40)  # 1,000,000 s after the epoch

    def at(seconds):
        return (base + datetime.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")

    payments = spark.createDataFrame(
        [(i, 1, "t", "s", at(s), None) for i, s in [(1, -11), (2, -10), (3, 2700), (4, 2701)]],
        "id bigint, order_id bigint, payment_type string, subject string, create_time string, callback_time string")
    got = sorted(r["payment_id"] for r in wide.payment_wide(payments, wide_rows).collect())
    assert got == [2, 3]


def test_comments_good_codes_and_refund_amounts(spark):
    facts = spark.createDataFrame([
        (1, "comment_info", '{"sku_id":5,"appraise":"1203","create_time":"2024-03-08 00:00:01"}'),
        (2, "comment_info", '{"sku_id":"5","appraise":1204,"create_time":"2024-03-08 00:00:02"}'),
        (3, "comment_info", '{"sku_id":5,"appraise":"1205","create_time":"2024-03-08 00:00:03"}'),
        (4, "comment_info", '{"sku_id":5,"appraise":null,"create_time":"2024-03-08 00:00:04"}'),
        (5, "comment_info", '{"sku_id":"sku_5","appraise":"1205","create_time":"2024-03-08 00:00:04"}'),
        (6, "refund_payment", '{"sku_id":5,"order_id":"9","total_amount":12.5,"create_time":"2024-03-08 00:00:05"}'),
        (7, "refund_payment", '{"sku_id":5,"create_time":"2024-03-08 00:00:06"}'),
    ], "seq bigint, source_table string, data string")
    c = measures.product_comments(facts).collect()
    assert (len(c), sum(r["good_comment_ct"] for r in c)) == (4, 2)
    r = sorted((x["seq"], x["order_id"], str(x["refund_amount"])) for x in measures.product_refunds(facts).collect())
    assert r == [(6, 9, "12.50"), (7, None, "0.00")]


def test_distinct_orders_count_once_per_sku(spark):
    orders = spark.createDataFrame([(7, 1000, 1), (7, 1001, 1), (7, 1002, 2), (8, 1003, None)],
                                   "sku_id bigint, ts bigint, order_id bigint")
    empty = spark.createDataFrame([], "sku_id bigint, ts bigint, order_id bigint")
    got = sorted((r["sku_id"], r["order_ct"]) for r in
                 stats.distinct_order_counts(stats.order_id_measures(orders, empty, empty)).collect())
    assert got == [(7, 2), (8, 0)]


def test_user_age_is_days_over_365(spark):
    orders = spark.createDataFrame([(1, 7)], "order_id bigint, user_id bigint")
    changes = spark.createDataFrame([(1, "shop", "user_info", "insert", 0,
                                      '{"id":7,"gender":"F","birthday":"2000-01-01"}')], CHANGE_SCHEMA)
    rules = spark.createDataFrame([(1, "user_info", "insert", "hbase", "dim_user_info", "id,gender,birthday",
                                    None, None, True)], RULE_SCHEMA)
    routed = cdc.route_cdc(cdc.clean_cdc(changes), cdc.current_rules(rules))
    current = dims.current_dimensions(routed)
    r = wide.enrich_user(orders, current, "2020-12-27").first()
    assert (r["user_gender"], r["user_age"]) == ("F", 21)
    missing = wide.enrich_user(spark.createDataFrame([(2, None)], "order_id bigint, user_id bigint"), current,
                               "2020-12-27").first()
    assert (missing["user_gender"], missing["user_age"]) == (None, None)


def test_dictionary_segmentation_longest_match_first(spark):
    searches = spark.createDataFrame([(1, "智能手机壳 red"), (2, "手机"), (3, "机壳壳")], "seq bigint, keyword string")
    dictionary = spark.createDataFrame([("智能",), ("手机",), ("智能手机",), ("机壳",), ("壳",)], "w string")
    got = sorted((r["seq"], r["keyword"]) for r in keywords.keyword_tokens(searches, dictionary).collect())
    assert got == [(1, "red"), (1, "壳"), (1, "智能手机"), (2, "手机"), (3, "壳"), (3, "机壳")]
    plain = sorted((r["seq"], r["keyword"]) for r in keywords.keyword_tokens(searches).collect())
    assert plain == [(1, "red"), (1, "智能手机壳"), (2, "手机"), (3, "机壳壳")]
