"""Journeys of devices and users through the shop: sessions, clicked impressions, returns, purchases, log delay.

A device can send a large share of all events, so its events are ordered within hours: what an
hour needs to know of the others is one row per device and hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonx import as_text_map, field_text, integer_text
from ..functions.times import millis_to_date
from .logs import is_entry, page_events
from .measures import product_carts
from .wide import distinct_by_id, with_create_ms

HOUR_MS = 3_600_000
PAGE_OF_PRODUCT = "good_detail"


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: a device's page views from an entry page to just before the next one.

    Views before a device's first entry page form a session of their own.
    """
    views = page_events(events).filter(F.col("common.mid").isNotNull()).select(
        F.col("common.mid").alias("mid"), "ts", "seq", F.floor(F.col("ts") / HOUR_MS).alias("hour"),
        F.col("page.page_id").alias("page_id"), F.coalesce("page.during_time", F.lit(0)).alias("during"),
        F.when(is_entry(), F.struct("ts", "seq")).alias("entry"))
    before = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = views.groupBy("mid", "hour").agg(F.max("entry").alias("last")).select("mid", "hour", F.max("last").over(before).alias("earlier"))
    so_far = Window.partitionBy("mid", "hour").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = (views.withColumn("session", F.max("entry").over(so_far)).join(earlier, ["mid", "hour"])
              .withColumn("session", F.coalesce("session", "earlier")))
    view = F.struct("ts", "seq", "page_id")
    ends = placed.groupBy("mid", "session").agg(
        F.min(view).alias("first"), F.max(view).alias("last"), F.count("*").alias("pages"), F.sum("during").alias("during_ms"))
    return ends.select(
        F.col("first.seq").alias("session_seq"), "mid", F.col("session").isNotNull().alias("has_entry"),
        F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"), "pages",
        F.col("first.page_id").alias("landing_page"), F.col("last.page_id").alias("exit_page"), "during_ms")


def impression_clicks(events: DataFrame) -> DataFrame:
    """Impressions of each sku and day, and how many the device followed at once to the product's page."""
    page = F.col("page")
    opened = F.when((page["page_id"] == PAGE_OF_PRODUCT) & (page["item_type"] == "sku_id"), integer_text(page["item"]))
    skus = F.transform(F.filter("displays", lambda d: d["item_type"] == "sku_id"), lambda d: integer_text(d["item"]))
    rows = events.filter(F.col("start").isNull() & (page.isNotNull() | F.col("displays").isNotNull())).select(
        F.col("common.mid").alias("mid"), "ts", F.floor(F.col("ts") / HOUR_MS).alias("hour"),
        F.when(page.isNotNull(), F.struct("ts", "seq", opened.alias("sku_id"))).alias("view"),
        F.filter(skus, lambda s: s.isNotNull()).alias("shown"))
    known = rows.filter(F.col("mid").isNotNull())
    # Latest first, so that "all later views" is a running minimum.
    later_hours = Window.partitionBy("mid").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = known.groupBy("mid", "hour").agg(F.min("view").alias("v")).select("mid", "hour", F.min("v").over(later_hours).alias("later"))
    later_views = Window.partitionBy("mid", "hour").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, -1)
    followed = (known.withColumn("next", F.min("view").over(later_views)).join(later, ["mid", "hour"])
                .select("ts", "shown", F.coalesce("next", "later").getField("sku_id").alias("next_sku")))
    nameless = rows.filter(F.col("mid").isNull()).select("ts", "shown", F.lit(None).cast("bigint").alias("next_sku"))
    return (followed.unionByName(nameless).select(millis_to_date("ts").alias("day"), "next_sku", F.explode("shown").alias("sku_id"))
            .groupBy("day", "sku_id")
            .agg(F.count("*").alias("display_ct"), F.count_if(F.col("next_sku") == F.col("sku_id")).alias("click_ct")))


def visitor_retention(daily_visits: DataFrame) -> DataFrame:
    """Devices first seen on a day, and how many of them came back on each later day, by first channel."""
    first = daily_visits.groupBy("mid").agg(F.min(F.struct("dt", "ch")).alias("first"))
    returns = daily_visits.select("mid", "dt").join(first, "mid").groupBy(
        F.col("first.dt").alias("cohort_day"), F.col("first.ch").alias("ch"),
        F.date_diff("dt", F.col("first.dt")).alias("day_offset")).agg(F.count("*").alias("devices"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("devices"))).over(Window.partitionBy("cohort_day", "ch"))
    return returns.withColumn("cohort_size", size)


def purchase_funnel(events: DataFrame, facts: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per day, users who viewed a product, and those of them who also filled a cart, ordered and paid."""
    orders = with_create_ms(distinct_by_id(orders)).select("id", "user_id", "create_ms")
    carts = facts.join(product_carts(facts).select("seq", F.col("ts").alias("cart_ms")), "seq")
    paid = with_create_ms(payments, out="paid_ms").select("order_id", "paid_ms").join(orders, F.col("order_id") == F.col("id"))
    steps = {
        "viewers": page_events(events).filter(F.col("page.page_id") == PAGE_OF_PRODUCT).select(
            F.col("ts").alias("at"), integer_text("common.uid").alias("user")),
        "carters": carts.select(F.col("cart_ms").alias("at"), integer_text(field_text(as_text_map("data"), "user_id")).alias("user")),
        "buyers": orders.select(F.col("create_ms").alias("at"), F.col("user_id").alias("user")),
        "payers": paid.select(F.col("paid_ms").alias("at"), F.col("user_id").alias("user")),
    }
    rows = reduce(DataFrame.unionByName, [
        df.select(millis_to_date("at").alias("day"), "user", *[F.lit(name == step).alias(name) for name in steps])
        for step, df in steps.items()])
    users = rows.filter(F.col("day").isNotNull() & F.col("user").isNotNull()).groupBy("day", "user").agg(
        *[F.max(name).alias(name) for name in steps])
    reached, counts = F.lit(True), []
    for name in steps:
        reached = reached & F.col(name)
        counts.append(F.count_if(reached).alias(name))
    return users.groupBy("day").agg(*counts).filter("viewers > 0")


def log_delays(parsed: DataFrame, allowed_s: tuple[int, ...] = (3, 5, 20)) -> DataFrame:
    """How late lines reach each collector per day: exact percentiles of the delay, and lines later than allowed.

    Lines are first counted per delay, so no group holds more rows than there are different delays.
    """
    delay = F.when(F.col("valid"), F.unix_millis("recv_time") - F.col("ts"))
    counted = parsed.groupBy(F.to_date("recv_time").alias("day"), "collector", delay.alias("delay")).agg(F.count("*").alias("n"))
    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    group = Window.partitionBy("day", "collector")
    running = (counted.withColumn("upto", F.sum(known).over(group.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("valid", F.sum(known).over(group)))

    def percentile(p):
        return F.min(F.when(F.col("upto") * 100 >= F.col("valid") * p, F.col("delay"))).alias(f"p{p}_ms")

    return running.groupBy("day", "collector").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("invalid"),
        *[percentile(p) for p in (50, 95, 99)],
        *[F.coalesce(F.sum(F.when(F.col("delay") > s * 1000, F.col("n"))), F.lit(0)).alias(f"late_{s}s") for s in allowed_s])
