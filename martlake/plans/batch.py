"""Batch jobs of the warehouse, one function per published table or check.

Each function takes a session and the folder of input tables and returns the
job's result as a lazy DataFrame with a fixed set of columns.  Jobs that also
deliver their rows somewhere (a stream, a store, a snapshot) have writers in
:mod:`martlake.sinks`; :mod:`martlake.plans.backfill` runs them all together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, cdc, dims, journeys, keywords, logs, measures, order_checks, rawlog, sales, stats, visits, wide
from .layers import Layers


# ---------------------------------------------------------------- change records

def clean_cdc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable insert and update change records, bootstrap prefix stripped from the type."""
    return Layers(spark, base_dir).cleaned.select("seq", "database", "table", "type", "data")


def current_routing_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The routing rule in force per source table and operation."""
    return Layers(spark, base_dir).rules.select(*cdc.RULE_COLUMNS)


def route_cdc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned change records with the rule that routes them."""
    return Layers(spark, base_dir).routed.select(
        "seq", "database", "table", "type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend")


def prune_payload_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payload keys each routed record keeps, by substring and by exact name."""
    return cdc.payload_fields(Layers(spark, base_dir).routed)


def split_by_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed records tagged as fact-stream or dimension records."""
    return cdc.split_by_sink(Layers(spark, base_dir).routed).select("seq", "side", "sink_table", "table")


def cdc_unmatched_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned records without a routing rule, exposed instead of silently lost."""
    layers = Layers(spark, base_dir)
    return cdc.unmatched_records(layers.cleaned, layers.rules)


def dwd_db_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact records of the change-record router: seq, source_table, sink_table, pruned data."""
    return Layers(spark, base_dir).facts


def dim_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current dimension rows as (sink_table, pk, column, value) cells."""
    return dims.upsert_dims(Layers(spark, base_dir).routed)


def ensure_dim_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declarations of the dimension tables from the routing rules."""
    return dims.dim_table_specs(Layers(spark, base_dir).inputs.table_process)


def dim_daily_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dimension as it stood at the end of each day."""
    return dims.daily_dim_snapshots(Layers(spark, base_dir).routed)


def sku_dimension_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current skus with product, brand and category names."""
    return Layers(spark, base_dir).sku_flat


# ---------------------------------------------------------------- raw and detail log

def raw_log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw log line unchanged with its arrival day."""
    return rawlog.archive_rows(Layers(spark, base_dir).inputs.log_lines)


def log_parse_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines parsed and checked against the event schema."""
    parsed = rawlog.parse_lines(Layers(spark, base_dir).inputs.log_lines)
    return parsed.select("offset", "valid", "mid", "uid", "ts", "page_id", "has_start", "n_displays")


def quarantined_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines that are not valid events, with offset, arrival time and the line as received."""
    return rawlog.quarantine(rawlog.parse_lines(Layers(spark, base_dir).inputs.log_lines))


def repair_is_new(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired new-visitor flag of every event."""
    events = Layers(spark, base_dir).events
    return logs.repair_is_new(events).select("seq", F.col("common.mid").alias("mid"), "ts", "is_new")


def dwd_log_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start, page and impression detail records with the repaired flag."""
    return logs.split_log(logs.repair_is_new(Layers(spark, base_dir).events)).select(*logs.SPLIT_COLUMNS)


def explode_displays(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat record per impression."""
    return logs.explode_displays(Layers(spark, base_dir).events)


def session_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry page views (session starts)."""
    return logs.session_entries(Layers(spark, base_dir).events)


def typed_page_view(spark: SparkSession, base_dir: str, view_name: str = "dwd_page_view") -> DataFrame:
    """Page views as a flat typed table, also registered as a temporary view for SQL."""
    df = logs.typed_page_view(Layers(spark, base_dir).events)
    df.createOrReplaceTempView(view_name)
    return df


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search events with their text."""
    return logs.search_terms(Layers(spark, base_dir).events)


def keyword_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words of every search text."""
    return keywords.keyword_tokens(logs.search_terms(Layers(spark, base_dir).events))


def log_records_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page detail records as compact JSON text."""
    return logs.page_records_json(Layers(spark, base_dir).events)


def daily_unique_visitor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first page view of each device and day."""
    return visits.daily_first_visit(Layers(spark, base_dir).pages).select(
        "mid", "dt", "seq", "ts", "page_id", "ch", "vc", "ar", "uid")


def user_jump_detail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounces: entries with no next page within 5 s, or whose next page is another entry."""
    return visits.bounces(Layers(spark, base_dir).pages).select("seq", "mid", "ts", "page_id")


def user_jump_timeout_only_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict bounces: entries with no page at all within the next 5 s."""
    return visits.bounces(Layers(spark, base_dir).pages, timeout_only=True).select("seq", "mid", "ts", "page_id")


def late_log_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views that arrive after their visitor window closed."""
    return visits.late_page_events(Layers(spark, base_dir).events)


def approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per day and channel."""
    return approx.approx_daily_visitors(Layers(spark, base_dir).events)


# ---------------------------------------------------------------- wide tables

def parse_order_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders' creation time as date, hour and epoch milliseconds; unusable times left out."""
    parsed = wide.parse_order_times(Layers(spark, base_dir).inputs.order_info)
    return parsed.filter("usable").select("id", "create_date", "create_hour", "create_ts")


def rejected_order_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose creation time is unusable, set aside instead of silently dropped."""
    orders = wide.with_create_ms(wide.distinct_by_id(Layers(spark, base_dir).inputs.order_info))
    return orders.filter(F.col("create_ms").isNull()).select("id", "user_id", "province_id", "create_time")


def order_detail_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines paired with their order within 10 seconds."""
    layers = Layers(spark, base_dir)
    pairs = wide.order_detail_join(layers.inputs.order_info, layers.inputs.order_detail)
    return pairs.select(
        F.col("d_id").alias("detail_id"), F.col("o_id").alias("order_id"),
        *[F.col(f"d_{c}").alias(c) for c in ("sku_id", "sku_name", "sku_num", "order_price", "split_total_amount",
                                             "split_activity_amount", "split_coupon_amount")],
        *[F.col(f"o_{c}").alias(c) for c in ("user_id", "province_id", "order_status", "total_amount",
                                             "create_time")])


def enrich_user_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with the buyer's gender and age from the current user dimension."""
    layers = Layers(spark, base_dir)
    orders = wide.distinct_by_id(layers.inputs.order_info).select(F.col("id").alias("order_id"), "user_id")
    return wide.enrich_user(orders, layers.dims, layers.as_of)


def enrich_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with province name and codes from the current province dimension."""
    layers = Layers(spark, base_dir)
    orders = wide.distinct_by_id(layers.inputs.order_info).select(F.col("id").alias("order_id"), "province_id")
    return wide.enrich_province(orders, layers.dims)


def enrich_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with current sku, product, brand and category attributes."""
    layers = Layers(spark, base_dir)
    lines = wide.distinct_by_id(layers.inputs.order_detail).select(
        F.col("id").alias("detail_id"), "sku_id", "sku_name")
    return wide.enrich_sku(lines, layers.dims).select(
        "detail_id", "sku_id", "sku_name", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
        "category3_name")


def order_wide_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order wide table."""
    return Layers(spark, base_dir).order_wide.select(*wide.ORDER_WIDE_COLUMNS)


def payment_wide_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment wide table."""
    return Layers(spark, base_dir).payment_wide.select(*wide.PAYMENT_WIDE_COLUMNS)


def approx_province_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct orders and exact amount per day and province."""
    return approx.approx_province_orders(Layers(spark, base_dir).order_wide)


# ---------------------------------------------------------------- measures

def product_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product detail views as click measures."""
    return logs.product_clicks(Layers(spark, base_dir).events)


def product_displays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions as display measures."""
    return logs.product_displays(Layers(spark, base_dir).events)


def product_favorites(spark: SparkSession, base_dir: str) -> DataFrame:
    """New favourites as favourite measures."""
    return measures.product_favorites(Layers(spark, base_dir).fact_payloads)


def product_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart additions as cart measures."""
    return measures.product_carts(Layers(spark, base_dir).fact_payloads)


def product_refunds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds as refund measures."""
    return measures.product_refunds(Layers(spark, base_dir).fact_payloads)


def product_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments and good comments as measures."""
    return measures.product_comments(Layers(spark, base_dir).fact_payloads)


def product_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered quantities and amounts from the order wide table."""
    return measures.product_orders(Layers(spark, base_dir).order_wide)


def product_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid amounts from the payment wide table."""
    return measures.product_payments(Layers(spark, base_dir).payment_wide)


def distinct_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct ordered, paid and refunded orders per sku and 5-second window."""
    layers = Layers(spark, base_dir)
    m = stats.order_id_measures(measures.product_orders(layers.order_wide),
                                measures.product_payments(layers.payment_wide),
                                measures.product_refunds(layers.fact_payloads))
    return stats.distinct_order_counts(m)


# ---------------------------------------------------------------- reports

def visitor_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitor report per 5-second window and visitor attributes."""
    return Layers(spark, base_dir).visitor_stats


def product_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product report per 5-second window and sku."""
    return Layers(spark, base_dir).product_stats


def province_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province report per 5-second window and province."""
    return Layers(spark, base_dir).province_stats


def search_keyword_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search keyword report per 10-second window."""
    return Layers(spark, base_dir).search_keyword_stats


def active_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product report rows with click, order or cart activity."""
    return keywords.active_products(Layers(spark, base_dir).product_stats).select(
        "stt", "edt", "sku_id", "sku_name", "click_ct", "order_ct", "cart_ct")


def unpivot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click, order and cart counts as labelled rows."""
    return keywords.unpivot_counts(Layers(spark, base_dir).product_stats)


def product_keyword_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product keyword report: activity credited to the words of product names."""
    return Layers(spark, base_dir).product_keyword_stats


def report_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, order amounts of the order wide table and of the product and province reports."""
    layers = Layers(spark, base_dir)
    return stats.reconcile_amounts(layers.order_wide, layers.product_stats, layers.province_stats)


def daily_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per day: traffic, visitors, bounces, orders, payments and refunds."""
    layers = Layers(spark, base_dir)
    return stats.daily_overview(layers.visitor_stats, layers.product_stats, layers.order_wide, layers.payment_wide)


# ---------------------------------------------------------------- analyses and checks

def session_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visit: where it began and ended, its pages and its time."""
    return journeys.session_summary(Layers(spark, base_dir).events)


def impression_click_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions per sku and day, and how many led straight to the product's page."""
    return journeys.impression_clicks(Layers(spark, base_dir).events)


def visitor_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many devices first seen on a day come back on later days, by channel."""
    return journeys.visitor_retention(visits.daily_first_visit(Layers(spark, base_dir).pages))


def purchase_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per day from viewing a product to cart, order and payment."""
    layers = Layers(spark, base_dir)
    return journeys.purchase_funnel(layers.events, layers.fact_payloads, layers.inputs.order_info, layers.inputs.payment_info)


def log_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late log lines reach each collector, to choose the streams' allowed delays."""
    return journeys.log_delays(rawlog.parse_lines(Layers(spark, base_dir).inputs.log_lines))


def dim_changes_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys inserted and changed per day and dimension table."""
    return dims.dim_changes_per_day(Layers(spark, base_dir).routed)


def dim_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dimension column's successive values with the time each was in force."""
    return dims.dim_history(Layers(spark, base_dir).routed)


def order_wide_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines left out of the order wide table, with the reason."""
    inputs = Layers(spark, base_dir).inputs
    return order_checks.order_wide_rejects(inputs.order_info, inputs.order_detail)


def payment_wide_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments left out of the payment wide table, with the reason."""
    inputs = Layers(spark, base_dir).inputs
    return order_checks.payment_wide_unmatched(inputs.payment_info, inputs.order_info, inputs.order_detail)


def payment_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was due, paid and refunded for every order."""
    layers = Layers(spark, base_dir)
    return order_checks.payment_reconciliation(layers.inputs.order_info, layers.inputs.payment_info,
                                               measures.product_refunds(layers.fact_payloads))


def order_price_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines charged at a price other than the sku's price at that time."""
    layers = Layers(spark, base_dir)
    return order_checks.order_price_audit(layers.inputs.order_detail, layers.routed)


def sku_affinity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together, compared with chance."""
    return order_checks.sku_affinity(Layers(spark, base_dir).inputs.order_detail)


def sales_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per day for every combination of province, category and brand, with all subtotals."""
    return sales.sales_cube(Layers(spark, base_dir).order_wide)


def order_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product view that led to each order line."""
    inputs = Layers(spark, base_dir).inputs
    lines = wide.order_detail_join(inputs.order_info, inputs.order_detail).select(
        F.col("d_id").alias("detail_id"), F.col("o_id").alias("order_id"), F.col("d_sku_id").alias("sku_id"),
        F.col("o_user_id").alias("user_id"), F.col("d_split_total_amount").alias("split_total_amount"), F.col("o_create_ms").alias("create_ms"))
    return sales.credited_views(lines, inputs.app_log)


def release_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start-up time, errors and affected devices of each app version per day."""
    return sales.release_health(Layers(spark, base_dir).events)
