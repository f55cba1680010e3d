"""Who and what sold: sales by every combination of dimensions, the view behind each order line, the health of releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonx import integer_text
from .logs import product_clicks

#: The dimensions of the sales cube: their id and name columns.
CUBE = {"province": ("province_id", "province_name"), "category": ("category3_id", "category3_name"), "brand": ("tm_id", "tm_name")}


def sales_cube(order_wide: DataFrame) -> DataFrame:
    """Orders, buyers and amount per day for every combination of province, category and brand.

    ``level`` names the dimensions of a row; those it leaves out are NULL.  Orders and buyers are distinct
    within each row, so they cannot be added up over rows, but the amounts can.
    """
    rows = order_wide.select(
        F.to_date("create_date").alias("day"), *[F.struct(*columns).alias(name) for name, columns in CUBE.items()],
        "order_id", "user_id", "split_total_amount")
    names = list(CUBE)
    sets = [["day", *[name for k, name in enumerate(names) if bits >> k & 1]] for bits in range(1 << len(names))]
    level = F.concat_ws(",", *[F.when(F.grouping(name) == 0, name) for name in names])
    cube = rows.groupingSets(sets, "day", *names).agg(
        level.alias("level"), F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"))
    return cube.select("day", F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"),
                       *[f"{name}.{column}" for name, columns in CUBE.items() for column in columns], "orders", "buyers", "amount")


def credited_views(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Order lines with the buyer's last view of the product before the order: view_seq, view_ts, source_type, ch.

    ``lines`` have detail_id, order_id, sku_id, user_id, split_total_amount and create_ms.  Views and lines of one
    buyer and product lie in one window in the order of their times, and each line takes the latest view so far.
    Lines without a view, a buyer or a product stay, with NULLs.
    """
    clicks = product_clicks(events.filter(F.col("common.uid").isNotNull())).select("seq", "sku_id")
    seen = events.select("seq", "ts", integer_text("common.uid").alias("user_id"), F.col("page.source_type").alias("source_type"),
                         F.col("common.ch").alias("ch")).filter(F.col("user_id").isNotNull()).join(clicks, "seq")
    view = F.struct("ts", (-F.col("seq")).alias("earlier"), "source_type", "ch")
    views = seen.select("user_id", "sku_id", F.col("ts").alias("at"), F.lit(0).alias("kind"), view.alias("view"))
    line = F.struct("detail_id", "order_id", "split_total_amount")
    ordered = lines.select("user_id", "sku_id", F.col("create_ms").alias("at"), F.lit(1).alias("kind"), line.alias("line"))
    known = F.col("user_id").isNotNull() & F.col("sku_id").isNotNull()
    so_far = Window.partitionBy("user_id", "sku_id").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    both = views.unionByName(ordered.filter(known), allowMissingColumns=True).withColumn("view", F.max("view").over(so_far))
    credited = both.filter("kind = 1").unionByName(ordered.filter(~known), allowMissingColumns=True)
    return credited.select("line.detail_id", "line.order_id", "sku_id", "user_id", "line.split_total_amount",
                           (-F.col("view.earlier")).alias("view_seq"), F.col("view.ts").alias("view_ts"), "view.source_type", "view.ch")


def release_health(events: DataFrame) -> DataFrame:
    """Per day and app version: devices, start-up times, errors and the devices that had one, and the most frequent error.

    Start-up times are values that occurred, at 50 and 95 percent; of equally frequent errors the smaller code counts.
    """
    failed = F.col("err").isNotNull()
    return events.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"), F.col("common.vc").alias("vc")).agg(
        F.count_distinct("common.mid").alias("devices"), F.count("start").alias("starts"),
        *[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY start.loading_time)").cast("bigint").alias(name)
          for share, name in ((0.5, "load_p50_ms"), (0.95, "load_p95_ms"))],
        F.count_if(failed).alias("errors"), F.count_distinct(F.when(failed, F.col("common.mid"))).alias("error_devices"),
        F.mode("err.error_code", deterministic=True).alias("top_error_code"))
