"""Order and payment wide tables.

Order lines are paired with their order when both were created within 10
seconds of each other, then enriched with the buyer, the province and the
product attributes from the current dimensions.  Payments are paired with the
order wide rows of the order they pay when the order was placed up to 45 minutes
before the payment (and up to 10 seconds after it).

Both pairings are equi-joins on the order id with a range condition on the
times, so Spark shuffles both sides by order id once and checks the range
inside each key; an order has few lines, so no key grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_text_date, text_time_millis
from .dims import DIM_PROVINCE, DIM_USER, dimension, typed_skus, with_sku_names

ORDER_DETAIL_LOWER_MS = -10_000
ORDER_DETAIL_UPPER_MS = 10_000
PAYMENT_ORDER_LOWER_MS = -45 * 60_000
PAYMENT_ORDER_UPPER_MS = 10_000
DAYS_PER_YEAR_OF_AGE = 365


def distinct_by_id(df: DataFrame, partition_col: str | None = None) -> DataFrame:
    """One row per ``id``: repeated deliveries are identical copies.

    With ``partition_col`` (a column equal on all copies, such as the order id
    of an order line) the rows are first hash-partitioned by it, so the
    deduplication and a later join on that column share a single shuffle.
    """
    if partition_col is None:
        return df.dropDuplicates(["id"])
    return df.repartition(partition_col).dropDuplicates([partition_col, "id"])


def with_create_ms(df: DataFrame, text_col: str = "create_time", out: str = "create_ms") -> DataFrame:
    return df.withColumn(out, text_time_millis(text_col))


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Orders with typed creation time: id, create_date, create_hour, create_ts, plus ``usable``.

    Rows with ``usable`` false have an unusable ``create_time`` and belong to the reject output.
    """
    typed = with_create_ms(distinct_by_id(orders), out="create_ts")
    return typed.select(
        "id", F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"), "create_ts",
        F.col("create_ts").isNotNull().alias("usable"))


def timed_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders with a usable creation time, with ``create_ms``."""
    return with_create_ms(distinct_by_id(orders)).filter(F.col("create_ms").isNotNull())


def order_detail_join(orders: DataFrame, details: DataFrame,
                      lower_ms: int = ORDER_DETAIL_LOWER_MS, upper_ms: int = ORDER_DETAIL_UPPER_MS) -> DataFrame:
    """Order lines paired with their order when the line time lies in [order + lower, order + upper].

    Both ends are included.  Returns the line's columns prefixed ``d_`` and the
    order's prefixed ``o_``, plus both creation times in milliseconds.
    """
    o = timed_orders(orders)
    d = with_create_ms(distinct_by_id(details, "order_id")).filter(F.col("create_ms").isNotNull())
    o = o.select(*[F.col(c).alias(f"o_{c}") for c in o.columns])
    d = d.select(*[F.col(c).alias(f"d_{c}") for c in d.columns])
    cond = ((d["d_order_id"] == o["o_id"])
            & (d["d_create_ms"] >= o["o_create_ms"] + F.lit(lower_ms))
            & (d["d_create_ms"] <= o["o_create_ms"] + F.lit(upper_ms)))
    return d.join(o, cond, "inner")


def enrich_user(df: DataFrame, dims: DataFrame, as_of: str | Column, user_col: str = "user_id") -> DataFrame:
    """Adds ``user_gender`` and ``user_age`` from the current user dimension (``dims`` as in
    :func:`martlake.operators.dims.current_dimensions`).

    Age is whole days from birthday to ``as_of`` divided by 365, truncated (not
    calendar age).  A missing user or an invalid birthday gives NULLs; rows are kept.
    """
    users = dimension(dims, DIM_USER, ["gender", "birthday"]).select(
        F.col("pk").alias("__user_pk"), F.col("gender").alias("user_gender"),
        (F.datediff(F.lit(as_of).cast("date"), parse_text_date("birthday")) / F.lit(DAYS_PER_YEAR_OF_AGE))
        .cast("int").alias("user_age"))
    return df.join(users, F.col(user_col).cast("string") == F.col("__user_pk"), "left").drop("__user_pk")


def enrich_province(df: DataFrame, dims: DataFrame, province_col: str = "province_id") -> DataFrame:
    """Adds province name, area code, ISO code and ISO 3166-2 code from the current province dimension."""
    provinces = dimension(dims, DIM_PROVINCE, ["name", "area_code", "iso_code", "iso_3166_2"]).select(
        F.col("pk").alias("__prov_pk"), F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"), F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"))
    return df.join(provinces, F.col(province_col).cast("string") == F.col("__prov_pk"), "left").drop("__prov_pk")


def enrich_sku(df: DataFrame, dims: DataFrame, sku_col: str = "sku_id", name_col: str = "sku_name") -> DataFrame:
    """Adds current sku, product, brand and category attributes.

    The sku dimension's name replaces the row's own ``name_col``, which is kept
    only when the sku row is missing.  Each small dimension joins the rows on its own,
    so Spark sees its size and can broadcast it.
    """
    skus = typed_skus(dims).select(F.col("sku_id").alias("__sku_pk"), F.col("sku_name").alias("__dim_sku_name"),
                                   "spu_id", "tm_id", "category3_id")
    joined = with_sku_names(df.join(skus, F.col(sku_col) == F.col("__sku_pk"), "left"), dims)
    return (joined.withColumn(name_col, F.when(F.col("__sku_pk").isNull(), F.col(name_col))
                              .otherwise(F.col("__dim_sku_name")))
            .drop("__sku_pk", "__dim_sku_name"))


ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "sku_num", "province_id", "user_id", "spu_id", "tm_id", "category3_id",
    "user_age", "order_price", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
    "original_total_amount", "freight_fee", "split_freight_fee", "split_activity_amount", "split_coupon_amount",
    "split_total_amount", "sku_name", "order_status", "expire_time", "create_time", "operate_time", "create_date",
    "create_hour", "province_name", "province_area_code", "province_iso_code", "province_3166_2_code",
    "user_gender", "spu_name", "tm_name", "category3_name"]


def order_wide(orders: DataFrame, details: DataFrame, dims: DataFrame, as_of: str) -> DataFrame:
    """The order wide table: order lines with their order, buyer, province and product attributes.

    Also carries ``create_ms``, the order's creation time in epoch milliseconds.
    """
    return wide_rows(order_detail_join(orders, details), dims, as_of)


# What the order wide table takes from an order and from an order line, besides their times.
PAIRED_ORDER_COLUMNS = ("id", "province_id", "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount",
                        "original_total_amount", "freight_fee", "order_status", "expire_time", "create_time", "operate_time")
PAIRED_LINE_COLUMNS = ("id", "order_id", "sku_id", "sku_num", "order_price", "split_activity_amount", "split_coupon_amount",
                       "split_total_amount", "sku_name")


def wide_rows(pairs: DataFrame, dims: DataFrame, as_of: str | Column) -> DataFrame:
    """Order wide rows from lines (``d_``) joined with their orders (``o_``) and the current dimensions.

    ``split_freight_fee`` has no source and is always NULL.
    """
    rows = pairs.select(
        F.col("d_id").alias("detail_id"), F.col("o_id").alias("order_id"), F.col("d_sku_id").alias("sku_id"),
        F.col("d_sku_num").alias("sku_num"), F.col("o_province_id").alias("province_id"),
        F.col("o_user_id").alias("user_id"), F.col("d_order_price").alias("order_price"),
        *[F.col(f"o_{c}").alias(c) for c in ("total_amount", "activity_reduce_amount", "coupon_reduce_amount",
                                             "original_total_amount", "freight_fee")],
        F.lit(None).cast("decimal(20,2)").alias("split_freight_fee"),
        *[F.col(f"d_{c}").alias(c) for c in ("split_activity_amount", "split_coupon_amount", "split_total_amount",
                                             "sku_name")],
        *[F.col(f"o_{c}").alias(c) for c in ("order_status", "expire_time", "create_time", "operate_time")],
        F.substring("o_create_time", 1, 10).alias("create_date"),
        F.substring("o_create_time", 12, 2).alias("create_hour"),
        F.col("o_create_ms").alias("create_ms"))
    enriched = enrich_sku(enrich_user(enrich_province(rows, dims), dims, as_of), dims)
    return enriched.select(*ORDER_WIDE_COLUMNS, "create_ms")


PAYMENT_WIDE_COLUMNS = [
    "payment_id", "detail_id", "order_id", "sku_id", "user_id", "province_id", "total_amount",
    "split_total_amount", "payment_type", "subject", "payment_create_time", "callback_time", "order_create_time"]


def payment_wide(payments: DataFrame, wide: DataFrame,
                 lower_ms: int = PAYMENT_ORDER_LOWER_MS, upper_ms: int = PAYMENT_ORDER_UPPER_MS) -> DataFrame:
    """Each payment with the order wide rows of its order placed in [payment + lower, payment + upper].

    The order's user and amounts are kept, not the payment's.  Also carries
    ``payment_ms`` (the payment's creation time) and every other order wide column.
    """
    p = with_create_ms(distinct_by_id(payments, "order_id"), out="payment_ms").filter(
        F.col("payment_ms").isNotNull()).select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"), "payment_type", "subject",
        F.col("create_time").alias("payment_create_time"), "callback_time", "payment_ms")
    cond = ((p["p_order_id"] == wide["order_id"])
            & (wide["create_ms"] >= p["payment_ms"] + F.lit(lower_ms))
            & (wide["create_ms"] <= p["payment_ms"] + F.lit(upper_ms)))
    joined = p.join(wide, cond, "inner").withColumn("order_create_time", F.col("create_time"))
    return joined.drop("p_order_id")
