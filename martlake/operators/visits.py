"""Per-device sequence analysis of page views: daily visitors, bounces, late events.

These look at a device's page views in time order.  A plain window partitioned
by device would put a device that sends a large share of all events into one
task, so each operator is written so that its groups are bounded by time:

* the first visit of a day is a grouped minimum per (device, day), combined map-side;
* the next page after an entry is searched for within the entry's ten-minute
  bucket and the following one, so windows are partitioned by (device, bucket);
* lateness uses the two-level running maximum of :mod:`martlake.operators.arrival`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import millis_to_date, window_start_millis
from .arrival import late_flag, with_prior_max
from .logs import is_entry, page_events

BOUNCE_WITHIN_MS = 5_000
# Most entries find their next page in a bucket of this length; only a bucket's last view needs the next bucket.
NEXT_PAGE_BUCKET_MS = 600_000


def daily_first_visit(pages: DataFrame) -> DataFrame:
    """Per device and UTC day, the page view with the smallest ts (ties: smaller seq).

    Columns: mid, dt, seq, ts, page_id, ch, vc, ar, uid, plus ``is_new`` and
    ``last_page_id``/``during_time`` so the row can feed the visitor report.
    """
    keyed = pages.filter(F.col("common.mid").isNotNull()).select(
        F.col("common.mid").alias("mid"), millis_to_date("ts").alias("dt"),
        F.struct(F.col("ts").alias("k_ts"), F.col("seq").alias("k_seq"), "seq", "ts",
                 F.col("page.page_id").alias("page_id"), F.col("common.ch").alias("ch"),
                 F.col("common.vc").alias("vc"), F.col("common.ar").alias("ar"),
                 F.col("common.uid").alias("uid"), F.col("common.is_new").alias("is_new")).alias("r"))
    first = keyed.groupBy("mid", "dt").agg(F.min("r").alias("r"))
    return first.select("mid", "dt", "r.seq", "r.ts", "r.page_id", "r.ch", "r.vc", "r.ar", "r.uid", "r.is_new")


def _with_next_page(pages: DataFrame, within_ms: int) -> DataFrame:
    """Entry page views with the ts and entry flag of the device's next page view.

    The next view is only needed when it lies less than ``within_ms`` later, so it is looked for in
    the entry's bucket and the next bucket, which are no shorter than that.  The device attributes
    travel as columns of their own, and for entries alone: what a caller does not read is not moved.
    """
    size_ms = max(within_ms, NEXT_PAGE_BUCKET_MS)
    attributes = {name: f"__common_{name}" for name in pages.schema["common"].dataType.names}
    seqd = pages.select(
        "seq", F.col("common.mid").alias("mid"), "ts", F.when(is_entry(), F.col("page.page_id")).alias("page_id"),
        *[F.when(is_entry(), F.col(f"common.{name}")).alias(column) for name, column in attributes.items()],
        is_entry().alias("entry"), (window_start_millis("ts", size_ms) / F.lit(size_ms)).cast("bigint").alias("bucket"))
    w = Window.partitionBy("mid", "bucket").orderBy("ts", "seq")
    inside = (seqd.withColumn("next_ts", F.lead("ts").over(w))
              .withColumn("next_entry", F.lead("entry").over(w))
              .filter("entry"))
    heads = (seqd.groupBy("mid", "bucket")
             .agg(F.min(F.struct("ts", "seq", "entry")).alias("h"))
             .select(F.col("mid").alias("h_mid"), (F.col("bucket") - 1).alias("h_bucket"),
                     F.col("h.ts").alias("h_ts"), F.col("h.entry").alias("h_entry")))
    last_in_bucket = inside.filter(F.col("next_ts").isNull())
    joined = last_in_bucket.join(
        heads, last_in_bucket["mid"].eqNullSafe(heads["h_mid"]) & (last_in_bucket["bucket"] == heads["h_bucket"]),
        "left")
    columns = ["seq", "mid", "ts", "page_id", *attributes.values()]
    filled = joined.select(*columns, F.col("h_ts").alias("next_ts"), F.col("h_entry").alias("next_entry"))
    followed = inside.filter(F.col("next_ts").isNotNull()).select(*columns, "next_ts", "next_entry")
    return followed.unionByName(filled).select(
        "seq", "mid", "ts", "page_id", F.struct(*[F.col(column).alias(name) for name, column in attributes.items()]).alias("common"),
        "next_ts", "next_entry")


def bounces(pages: DataFrame, within_ms: int = BOUNCE_WITHIN_MS, timeout_only: bool = False) -> DataFrame:
    """Entry page views that bounce: seq, mid, ts, page_id, and the view's ``common``.

    An entry bounces when the device shows no further page within ``within_ms``
    (a gap of exactly ``within_ms`` counts), or, unless ``timeout_only``, when
    the next page is itself another entry.  Page views are ordered per device
    by (ts, seq).
    """
    n = _with_next_page(pages, within_ms)
    timed_out = F.col("next_ts").isNull() | (F.col("next_ts") - F.col("ts") >= F.lit(within_ms))
    keep = timed_out if timeout_only else (timed_out | F.col("next_entry"))
    return n.filter(keep).select("seq", "mid", "ts", "page_id", "common")


def late_page_events(events: DataFrame, size_ms: int = 5_000, delay_ms: int = 20_000) -> DataFrame:
    """Page views whose window had closed when they arrived: seq, mid, ts, lag_ms.

    The watermark at a view is the largest ts among page views that arrived
    earlier (smaller seq) minus ``delay_ms``; a view is late when the end of its
    ``size_ms`` window is at or below it.
    """
    pages = page_events(events).select("seq", F.col("common.mid").alias("mid"), "ts")
    marked = with_prior_max(pages)
    window_end = window_start_millis("ts", size_ms) + F.lit(size_ms)
    return (marked.filter(late_flag("prior_max", window_end, delay_ms))
            .select("seq", "mid", "ts", (F.col("prior_max") - F.col("ts")).alias("lag_ms")))
