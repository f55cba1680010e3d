"""Sparse measure rows for the product and visitor reports.

Each input is mapped to one narrow shape (sku or visitor attributes, a few
measures, an event time ``ts`` in epoch milliseconds); the reports union them
and aggregate once, which needs a single shuffle however many inputs there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonx import as_text_map, field_text, integer_text
from ..functions.times import text_time_millis

# Comment appraisal codes counted as good: four and five stars.
GOOD_APPRAISE_CODES = ("1204", "1205")

FAVOR_TABLE = "favor_info"
CART_TABLE = "cart_info"
REFUND_TABLE = "refund_payment"
COMMENT_TABLE = "comment_info"


def _facts_of(facts: DataFrame, source_table: str) -> DataFrame:
    """Fact stream records of one source table with the payload's values as text (``p``),
    and typed ``sku_id`` and ``ts``.

    An id counts when its text is all digits: a JSON integer, or a string of digits.
    """
    rows = facts.filter(F.col("source_table") == source_table).withColumn("p", as_text_map("data"))
    return (rows.withColumn("sku_id", integer_text(field_text("p", "sku_id")))
            .withColumn("ts", text_time_millis(field_text("p", "create_time")))
            .filter(F.col("sku_id").isNotNull() & F.col("ts").isNotNull()))


def product_favorites(facts: DataFrame) -> DataFrame:
    """New favourites: seq, sku_id, favor_ct, ts."""
    return _facts_of(facts, FAVOR_TABLE).select("seq", "sku_id", F.lit(1).cast("bigint").alias("favor_ct"), "ts")


def product_carts(facts: DataFrame) -> DataFrame:
    """Cart additions, one per record whatever the quantity: seq, sku_id, cart_ct, ts."""
    return _facts_of(facts, CART_TABLE).select("seq", "sku_id", F.lit(1).cast("bigint").alias("cart_ct"), "ts")


def product_refunds(facts: DataFrame) -> DataFrame:
    """Refunds: seq, sku_id, order_id, refund_amount, ts."""
    rows = _facts_of(facts, REFUND_TABLE)
    return rows.select(
        "seq", "sku_id", integer_text(field_text("p", "order_id")).alias("order_id"),
        F.coalesce(field_text("p", "total_amount").try_cast("decimal(20,2)"),
                   F.lit(0).cast("decimal(20,2)")).alias("refund_amount"), "ts")


def product_comments(facts: DataFrame) -> DataFrame:
    """Comments: seq, sku_id, comment_ct, good_comment_ct (four or five stars), ts."""
    rows = _facts_of(facts, COMMENT_TABLE)
    good = F.coalesce(field_text("p", "appraise").isin(*GOOD_APPRAISE_CODES), F.lit(False))
    return rows.select("seq", "sku_id", F.lit(1).cast("bigint").alias("comment_ct"),
                       good.cast("bigint").alias("good_comment_ct"), "ts")


def product_orders(order_wide: DataFrame) -> DataFrame:
    """Ordered lines: detail_id, order_id, sku_id, order_sku_num, order_amount, ts (order time)."""
    return order_wide.select(
        "detail_id", "order_id", "sku_id", F.coalesce("sku_num", F.lit(0).cast("bigint")).alias("order_sku_num"),
        F.coalesce("split_total_amount", F.lit(0).cast("decimal(20,2)")).alias("order_amount"),
        F.col("create_ms").alias("ts"))


def product_payments(payment_wide: DataFrame) -> DataFrame:
    """Paid lines: payment_id, detail_id, order_id, sku_id, payment_amount, ts (payment time)."""
    return payment_wide.select(
        "payment_id", "detail_id", "order_id", "sku_id",
        F.coalesce("split_total_amount", F.lit(0).cast("decimal(20,2)")).alias("payment_amount"),
        F.col("payment_ms").alias("ts"))
