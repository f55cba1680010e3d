"""Windowed reports: visitors, products and provinces.

Every report places rows in epoch-aligned tumbling windows ``[stt, edt)`` of
their own event time, labelled as UTC ``yyyy-MM-dd HH:mm:ss`` text, and
aggregates with a single grouped shuffle (partial sums are combined map-side).
Each report row carries ``ts``, the wall clock at emission.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import emission_time, millis_to_date, millis_to_text, window_start_millis
from .logs import is_entry

VISITOR_WINDOW_MS = 5_000
PRODUCT_WINDOW_MS = 5_000
PROVINCE_WINDOW_MS = 5_000

VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
PRODUCT_SUMS = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_amount",
                "payment_amount", "refund_amount", "comment_ct", "good_comment_ct"]
MONEY = "decimal(20,2)"
MONEY_MEASURES = {"order_amount", "payment_amount", "refund_amount"}


def _windowed(df: DataFrame, size_ms: int) -> DataFrame:
    return df.withColumn("__wstart", window_start_millis("ts", size_ms))


def _labels(size_ms: int) -> list:
    return [millis_to_text("__wstart").alias("stt"), millis_to_text(F.col("__wstart") + F.lit(size_ms)).alias("edt")]


def union_measures(frames: list[DataFrame], measures: list[str]) -> DataFrame:
    """``UNION ALL`` of sparse measure frames; a measure a frame lacks is 0."""
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    for m in measures:
        zero = F.lit(0).cast(MONEY) if m in MONEY_MEASURES else F.lit(0).cast("bigint")
        combined = combined.withColumn(m, F.coalesce(F.col(m), zero))
    return combined


def visitor_measures(pages: DataFrame, daily_visits: DataFrame, bounce_rows: DataFrame, carry: tuple = ("ts",)) -> DataFrame:
    """The visitor report's inputs in one shape: the columns ``carry``, vc, ch, ar, is_new and the five measures.

    ``pages`` are page views with the repaired flag in ``common.is_new``; a page
    view gives ``pv_ct`` = 1, ``dur_sum`` = its time on page and ``sv_ct`` = 1 when it
    is an entry.  Each daily visitor gives ``uv_ct`` = 1 and each bounce ``uj_ct`` = 1.
    """
    views = pages.select(
        *carry, *[F.col(f"common.{k}").alias(k) for k in VISITOR_KEYS],
        F.lit(1).cast("bigint").alias("pv_ct"),
        F.coalesce(F.col("page.during_time"), F.lit(0).cast("bigint")).alias("dur_sum"),
        is_entry().cast("bigint").alias("sv_ct"))
    visits = daily_visits.select(*carry, *VISITOR_KEYS, F.lit(1).cast("bigint").alias("uv_ct"))
    jumps = bounce_rows.select(*carry, *VISITOR_KEYS, F.lit(1).cast("bigint").alias("uj_ct"))
    return union_measures([views, visits, jumps], VISITOR_MEASURES)


def visitor_stats(measures: DataFrame, size_ms: int = VISITOR_WINDOW_MS) -> DataFrame:
    """Visitor report per window, version, channel, area and new-visitor flag.

    The four attributes are grouped as separate columns (NULL is a value of its own).
    """
    w = _windowed(measures, size_ms)
    agg = w.groupBy("__wstart", *VISITOR_KEYS).agg(*[F.sum(m).alias(m) for m in VISITOR_MEASURES])
    return agg.select(*_labels(size_ms), *VISITOR_KEYS, *VISITOR_MEASURES, emission_time().alias("ts"))


def product_measures(displays, clicks, favorites, carts, orders, payments, refunds, comments,
                     size_ms: int = PRODUCT_WINDOW_MS) -> DataFrame:
    """The eight product inputs in one shape: sku_id, ts and the summed measures.

    Each distinct order of a window and sku adds one row counting 1, so distinct orders are
    found among the order rows alone, not among the far more numerous impressions.
    """
    def distinct_orders(lines, count):
        return (lines.filter(F.col("order_id").isNotNull())
                .select("sku_id", window_start_millis("ts", size_ms).alias("ts"), "order_id").distinct()
                .select("sku_id", "ts", F.lit(1).cast("bigint").alias(count)))

    frames = [
        displays.select("sku_id", "ts", "display_ct"),
        clicks.select("sku_id", "ts", "click_ct"),
        favorites.select("sku_id", "ts", "favor_ct"),
        carts.select("sku_id", "ts", "cart_ct"),
        orders.select("sku_id", "ts", "order_sku_num", "order_amount"),
        payments.select("sku_id", "ts", "payment_amount"),
        refunds.select("sku_id", "ts", "refund_amount"),
        comments.select("sku_id", "ts", "comment_ct", "good_comment_ct"),
        distinct_orders(orders, "order_ct"), distinct_orders(payments, "paid_order_ct"),
        distinct_orders(refunds, "refund_order_ct"),
    ]
    return union_measures(frames, [*PRODUCT_SUMS, *DISTINCT_ORDER_COUNTS])


def order_id_measures(orders, payments, refunds) -> DataFrame:
    """Ordered, paid and refunded lines in one shape: sku_id, ts, order_id, paid_order_id, refund_order_id."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        orders.select("sku_id", "ts", "order_id"),
        payments.select("sku_id", "ts", F.col("order_id").alias("paid_order_id")),
        refunds.select("sku_id", "ts", F.col("order_id").alias("refund_order_id"))])


DISTINCT_ORDER_COUNTS = {"order_ct": "order_id", "paid_order_ct": "paid_order_id", "refund_order_ct": "refund_order_id"}


def _distinct_count_aggs() -> list:
    # Exact distinct counts; Spark plans several distinct aggregates with one Expand and
    # a two-level aggregation, so the order ids are never gathered into one task.
    return [F.count_distinct(F.col(src)).alias(name) for name, src in DISTINCT_ORDER_COUNTS.items()]


def distinct_order_counts(measures: DataFrame, size_ms: int = PRODUCT_WINDOW_MS) -> DataFrame:
    """Exact distinct ordered, paid and refunded orders per window and sku."""
    w = _windowed(measures, size_ms)
    agg = w.groupBy("__wstart", "sku_id").agg(*_distinct_count_aggs())
    return agg.select(*_labels(size_ms), "sku_id", *DISTINCT_ORDER_COUNTS)


def product_stats(measures: DataFrame, sku_flat: DataFrame, size_ms: int = PRODUCT_WINDOW_MS) -> DataFrame:
    """Product report per window and sku, with product attributes added after aggregation."""
    w = _windowed(measures, size_ms)
    agg = w.groupBy("__wstart", "sku_id").agg(*[F.sum(m).alias(m) for m in (*PRODUCT_SUMS, *DISTINCT_ORDER_COUNTS)])
    for m in MONEY_MEASURES:
        agg = agg.withColumn(m, F.col(m).cast(MONEY))
    attrs = sku_flat.select("sku_id", "sku_name", F.col("price").alias("sku_price"), "spu_id", "spu_name",
                            "tm_id", "tm_name", "category3_id", "category3_name")
    joined = agg.join(attrs, "sku_id", "left")
    return joined.select(*_labels(size_ms), "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id",
                         "tm_name", "category3_id", "category3_name", *PRODUCT_SUMS, *DISTINCT_ORDER_COUNTS,
                         emission_time().alias("ts"))


PROVINCE_KEYS = [("province_id", "province_id"), ("province_name", "province_name"),
                 ("province_area_code", "area_code"), ("province_iso_code", "iso_code"),
                 ("province_3166_2_code", "iso_3166_2")]


def province_stats(order_wide: DataFrame, size_ms: int = PROVINCE_WINDOW_MS) -> DataFrame:
    """Province report per window and province: order_amount and distinct order_count."""
    rows = order_wide.select(F.col("create_ms").alias("ts"), "order_id", "split_total_amount",
                             *[F.col(src).alias(dst) for src, dst in PROVINCE_KEYS])
    keys = [dst for _, dst in PROVINCE_KEYS]
    agg = (_windowed(rows, size_ms).groupBy("__wstart", *keys)
           .agg(F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
                F.count_distinct("order_id").alias("order_count")))
    return agg.select(*_labels(size_ms), *keys, "order_count", "order_amount", emission_time().alias("ts"))


def reconcile_amounts(order_wide: DataFrame, product_report: DataFrame, province_report: DataFrame) -> DataFrame:
    """Per day: order amounts of the order wide table and of the product and province reports.

    Days are those of the order wide rows (by order creation); each report is
    reduced to one row per day before the joins, so the joins are tiny.
    """
    wide_days = order_wide.groupBy(millis_to_date("create_ms").alias("day")).agg(
        F.sum("split_total_amount").alias("wide_amount"))
    product_days = product_report.groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day")).agg(
        F.sum("order_amount").alias("product_amount"))
    province_days = province_report.groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day")).agg(
        F.sum("order_amount").alias("province_amount"))
    joined = wide_days.join(product_days, "day", "left").join(province_days, "day", "left")
    return joined.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)
                                  for c in ("wide_amount", "product_amount", "province_amount")])


def daily_overview(visitors: DataFrame, products: DataFrame, order_wide: DataFrame, payment_wide: DataFrame) -> DataFrame:
    """One line per day from the visitor and product reports and the wide tables.

    Each input is reduced to its days before the union, so the last grouping is tiny.
    """
    label_day = F.to_date(F.substring("stt", 1, 10)).alias("day")
    counts = ["pv_ct", "uv_ct", "sv_ct", "uj_ct", "dur_sum", "order_ct", "paid_order_ct"]
    amounts = ["order_amount", "payment_amount", "refund_amount"]
    frames = [
        visitors.groupBy(label_day).agg(*[F.sum(m).alias(m) for m in counts[:5]]),
        products.groupBy(label_day).agg(*[F.sum(m).alias(m) for m in amounts]),
        order_wide.groupBy(millis_to_date("create_ms").alias("day")).agg(F.count_distinct("order_id").alias("order_ct")),
        payment_wide.groupBy(millis_to_date("payment_ms").alias("day")).agg(F.count_distinct("order_id").alias("paid_order_ct")),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).groupBy("day").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in counts],
        *[F.coalesce(F.sum(m), F.lit(0)).cast(MONEY).alias(m) for m in amounts])
    return days.select(
        "day", *counts[:4], F.try_divide("uj_ct", "sv_ct").alias("bounce_rate"), F.try_divide("dur_sum", "pv_ct").alias("avg_page_ms"),
        *counts[5:], *amounts)
