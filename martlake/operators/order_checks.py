"""Checks on orders: what the wide tables leave out, unpaid orders, wrong prices, products bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonx import as_text_map, field_text
from .dims import DIM_SKU, keyed_dim_records
from .wide import (ORDER_DETAIL_UPPER_MS, PAYMENT_ORDER_LOWER_MS, PAYMENT_ORDER_UPPER_MS, distinct_by_id,
                   order_detail_join, with_create_ms)

MONEY = "decimal(20,2)"


def order_wide_rejects(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order lines without an order wide row, each with the first reason that holds.

    ``line_time`` and ``order_time``: the time is unusable; ``no_order``: the order is unknown;
    ``interval``: line and order were created more than 10 s apart.
    """
    lines = with_create_ms(distinct_by_id(details, "order_id"))
    known = with_create_ms(distinct_by_id(orders), out="order_ms").select(
        F.col("id").alias("known_id"), F.col("create_time").alias("order_create_time"), "order_ms")
    reason = (F.when(F.col("create_ms").isNull(), "line_time").when(F.col("known_id").isNull(), "no_order")
              .when(F.col("order_ms").isNull(), "order_time")
              .when(F.abs(F.col("create_ms") - F.col("order_ms")) > ORDER_DETAIL_UPPER_MS, "interval"))
    return (lines.join(known, lines["order_id"] == known["known_id"], "left").withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(F.col("id").alias("detail_id"), "order_id", "sku_id", "split_total_amount", "create_time",
                    "order_create_time", "reason"))


def payment_wide_unmatched(payments: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Payments without a payment wide row, each with the first reason that holds.

    ``payment_time``: the time is unusable; ``no_order``: the order has no order wide row;
    ``interval``: the order was placed too long before or after, by ``delay_s`` seconds.
    """
    paid = with_create_ms(distinct_by_id(payments))
    placed = order_detail_join(orders, details).select(F.col("o_id").alias("known_id"), F.col("o_create_ms").alias("order_ms")).distinct()
    delay = F.col("create_ms") - F.col("order_ms")
    reason = (F.when(F.col("create_ms").isNull(), "payment_time").when(F.col("known_id").isNull(), "no_order")
              .when((delay > -PAYMENT_ORDER_LOWER_MS) | (delay < -PAYMENT_ORDER_UPPER_MS), "interval"))
    return (paid.join(placed, paid["order_id"] == placed["known_id"], "left").withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(F.col("id").alias("payment_id"), "order_id", "total_amount", "create_time", "reason",
                    F.when(F.col("reason") == "interval", (delay / 1000).cast("bigint")).alias("delay_s")))


def payment_reconciliation(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """What was due, paid and refunded for every order, in one grouping of all three inputs by order."""
    due = distinct_by_id(orders).select(F.col("id").alias("order_id"), F.col("total_amount").alias("order_amount"))
    paid = distinct_by_id(payments).select("order_id", F.lit(1).alias("payments"), F.col("total_amount").alias("paid_amount"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [due, paid, refunds.select("order_id", "refund_amount")])

    def total(name, kind):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    sums = rows.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("order_amount").alias("order_amount"), total("payments", "bigint"), total("paid_amount", MONEY), total("refund_amount", MONEY))
    state = (F.when(F.col("order_amount").isNull(), "no_order").when(F.col("payments") == 0, "unpaid")
             .when(F.col("paid_amount") < F.col("order_amount"), "underpaid")
             .when(F.col("paid_amount") > F.col("order_amount"), "overpaid").otherwise("paid"))
    return sums.withColumn("state", state)


def sku_prices(routed: DataFrame) -> DataFrame:
    """Each sku's successive prices: pk, price_in_force, valid_from and valid_to (epoch seconds, NULL: still valid).

    At any time the record with the largest seq among those committed so far is in force.
    """
    records = keyed_dim_records(routed.filter(F.col("sink_table") == DIM_SKU))
    named = F.array_contains(F.transform(F.split("sink_columns", ","), lambda c: F.trim(c)), "price")
    price = F.when(named, field_text(as_text_map("data"), "price")).try_cast(MONEY)
    by_time = records.groupBy("pk", "ts").agg(F.max(F.struct("seq", price.alias("price"))).alias("r"))
    keys = Window.partitionBy("pk").orderBy("ts")
    states = by_time.select("pk", F.col("ts").alias("valid_from"),
                            F.max("r").over(keys.rowsBetween(Window.unboundedPreceding, 0)).getField("price").alias("price_in_force"))
    keys = Window.partitionBy("pk").orderBy("valid_from")
    changes = (states.withColumn("before", F.lag("price_in_force").over(keys))
               .filter(~F.col("price_in_force").eqNullSafe(F.col("before"))).drop("before"))
    return changes.withColumn("valid_to", F.lead("valid_from").over(keys))


def order_price_audit(details: DataFrame, routed: DataFrame) -> DataFrame:
    """Order lines whose price differs from the sku's price in force when the line was created."""
    lines = with_create_ms(distinct_by_id(details)).filter(F.col("create_ms").isNotNull())
    prices = sku_prices(routed)
    at = F.floor(F.col("create_ms") / 1000)
    in_force = ((F.col("sku_id").cast("string") == F.col("pk")) & (at >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    return (lines.join(prices, in_force).filter(F.col("order_price") != F.col("price_in_force"))
            .select(F.col("id").alias("detail_id"), "order_id", "sku_id", "create_time", "order_price", "price_in_force",
                    (F.col("order_price") - F.col("price_in_force")).cast(MONEY).alias("difference")))


def sku_affinity(details: DataFrame) -> DataFrame:
    """How many orders hold each pair of skus, and how that compares with chance (``lift``).

    Pairs are formed inside an order, so their number follows the lines of single orders.
    """
    held = details.select("order_id", "sku_id").distinct()
    number = held.select(F.count_distinct("order_id").alias("n")).scalar()
    popular = held.groupBy("sku_id").agg(F.count("*").alias("orders"))
    pairs = (held.withColumnRenamed("sku_id", "sku_a").join(held.withColumnRenamed("sku_id", "sku_b"), "order_id")
             .filter(F.col("sku_a") < F.col("sku_b")).groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders")))
    for side in ("a", "b"):
        pairs = pairs.join(popular.select(F.col("sku_id").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")), f"sku_{side}")
    lift = F.col("orders") * number.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", lift.alias("lift"))
