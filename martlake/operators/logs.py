"""Behaviour-log detail layer: split events, repair the new-visitor flag, flatten impressions.

An app event carries ``common`` (device attributes), optionally ``start`` (an
app start), ``page`` (a page view) and ``displays`` (impressions on the page),
and ``ts`` in epoch milliseconds.  Arrival order is ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonx import integer_text

SPLIT_COLUMNS = ["kind", "seq", "pos", "mid", "ts", "is_new", "page_id", "last_page_id", "item", "item_type",
                 "display_type", "pos_id"]
RECORD_ARRAY = ("array<struct<kind:string,pos:int,item:string,item_type:string,display_type:string,"
                "pos_id:bigint>>")
COMMON_FIELDS = ["ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc"]
PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "during_time", "source_type"]


def page_events(events: DataFrame) -> DataFrame:
    """Page views: events with a page and no app start."""
    return events.filter(F.col("page").isNotNull() & F.col("start").isNull())


def is_entry(page_col: str = "page") -> F.Column:
    """An entry page has no previous page: ``last_page_id`` NULL or empty."""
    last = F.col(f"{page_col}.last_page_id")
    return last.isNull() | (last == "")


def first_seq() -> F.Column:
    """Aggregate: the ``seq`` of the earliest record by (ts, seq).

    Both numbers share one decimal, which Spark aggregates by hash, where a struct would need a sort.
    """
    step = F.lit(10 ** 18).cast("decimal(19,0)")
    return F.pmod(F.min(F.col("ts").cast("decimal(19,0)") * step + F.col("seq")), step).cast("bigint")


def first_event_seq(events: DataFrame) -> DataFrame:
    """Per device, the ``seq`` of its earliest event by (ts, seq): columns ``mid``, ``first_seq``.

    A grouped minimum is combined map-side, so a device sending a large share of
    all events does not load one task.
    """
    return (events.filter(F.col("common.mid").isNotNull())
            .groupBy(F.col("common.mid").alias("mid"))
            .agg(first_seq().alias("first_seq")))


def repair_is_new(events: DataFrame) -> DataFrame:
    """Events with ``is_new``: "1" on each device's single earliest event, "0" on all others.

    The incoming flag is ignored.  The earliest event is found per device and
    joined back on the unique ``seq``, which spreads evenly however skewed the
    devices are.  The join looks the few first events up by hash, so the events are
    not sorted.  Events without a device are "0".
    """
    firsts = first_event_seq(events).select(F.col("first_seq").alias("seq"), F.lit("1").alias("__new")).hint("shuffle_hash")
    return (events.join(firsts, "seq", "left")
            .withColumn("is_new", F.coalesce(F.col("__new"), F.lit("0")))
            .drop("__new"))


def with_repaired_common(events: DataFrame) -> DataFrame:
    """Events whose ``common.is_new`` holds the repaired flag."""
    return (repair_is_new(events)
            .withColumn("common", F.col("common").withField("is_new", F.col("is_new")))
            .drop("is_new"))


def _page_field(name: str) -> F.Column:
    return F.col(f"page.{name}")


def explode_displays(events: DataFrame, page_wins: bool = True) -> DataFrame:
    """One row per impression of events without an app start.

    ``item`` and ``item_type`` are, field by field, the page's value when the
    page holds one, else the impression's (``page_wins=False`` reverses this).
    ``pos`` is the 1-based place in the list; NULL elements give no row.
    """
    src = events.filter(F.col("start").isNull() & F.col("displays").isNotNull())
    exploded = src.select("*", F.posexplode("displays").alias("__pos", "d")).filter(F.col("d").isNotNull())

    def pick(field):
        page_value, own = _page_field(field), F.col(f"d.{field}")
        return F.coalesce(page_value, own) if page_wins else F.coalesce(own, page_value)

    return exploded.select(
        "seq", (F.col("__pos") + 1).cast("int").alias("pos"),
        F.col("common.mid").alias("mid"), F.col("common.ch").alias("ch"),
        F.col("common.vc").alias("vc"), F.col("common.ar").alias("ar"),
        "ts", _page_field("page_id").alias("page_id"),
        pick("item").alias("item"), pick("item_type").alias("item_type"),
        F.col("d.display_type").alias("display_type"), F.col("d.order").alias("display_order"),
        F.col("d.pos_id").alias("pos_id"))


def split_log(events: DataFrame) -> DataFrame:
    """The log detail records: one ``start`` record per app start, otherwise one
    ``page`` record per page and one ``display`` record per impression.

    Events must carry ``is_new`` (see :func:`repair_is_new`).  Columns: kind, seq,
    pos, mid, ts, is_new, page_id, last_page_id, item, item_type, display_type,
    pos_id, then the device's ch, vc, ar, uid and the page's during_time for the
    reports built on the detail records.

    Each event is turned into an array of its records and exploded once, so the
    events are read in a single pass (no union of filtered copies).
    """
    def record(kind, pos, item, item_type, display_type, pos_id):
        return F.struct(F.lit(kind).alias("kind"), pos.cast("int").alias("pos"), item.alias("item"),
                        item_type.alias("item_type"), display_type.cast("string").alias("display_type"),
                        pos_id.cast("bigint").alias("pos_id"))

    none = F.lit(None)
    start_rec = record("start", F.lit(0), _page_field("item"), _page_field("item_type"), none, none)
    page_rec = record("page", F.lit(0), _page_field("item"), _page_field("item_type"), none, none)
    shown = F.filter(
        F.transform("displays", lambda d, i: F.when(d.isNotNull(), record(
            "display", i + 1, F.coalesce(_page_field("item"), d["item"]),
            F.coalesce(_page_field("item_type"), d["item_type"]), d["display_type"], d["pos_id"]))),
        lambda r: r.isNotNull())
    empty = F.array().cast(RECORD_ARRAY)
    records = F.when(F.col("start").isNotNull(), F.array(start_rec)).otherwise(
        F.concat(F.when(F.col("page").isNotNull(), F.array(page_rec)).otherwise(empty),
                 F.coalesce(shown, empty)))
    exploded = events.select("*", F.explode(records).alias("r"))
    return exploded.select(
        F.col("r.kind").alias("kind"), "seq", F.col("r.pos").alias("pos"), F.col("common.mid").alias("mid"), "ts",
        "is_new", _page_field("page_id").alias("page_id"), _page_field("last_page_id").alias("last_page_id"),
        F.col("r.item").alias("item"), F.col("r.item_type").alias("item_type"),
        F.col("r.display_type").alias("display_type"), F.col("r.pos_id").alias("pos_id"),
        F.col("common.ch").alias("ch"), F.col("common.vc").alias("vc"), F.col("common.ar").alias("ar"),
        F.col("common.uid").alias("uid"), _page_field("during_time").alias("during_time"))


def session_entries(events: DataFrame) -> DataFrame:
    """Entry page views, the only notion of a session start: seq, mid, ts, page_id."""
    return (page_events(events).filter(is_entry())
            .select("seq", F.col("common.mid").alias("mid"), "ts", _page_field("page_id").alias("page_id")))


def typed_page_view(events: DataFrame) -> DataFrame:
    """Page views as a flat typed table with event time ``et``."""
    return page_events(events).select(
        "seq", *[F.col(f"common.{c}").alias(c) for c in ("mid", "uid", "ch", "vc", "ar", "is_new")],
        *[_page_field(c).alias(c) for c in ("page_id", "last_page_id", "item", "item_type", "during_time")],
        "ts", F.timestamp_millis("ts").alias("et"))


def search_terms(events: DataFrame) -> DataFrame:
    """Searches: page views of the result list with a keyword item: seq, mid, ts, keyword."""
    return (page_events(events)
            .filter((_page_field("page_id") == "good_list") & (_page_field("item_type") == "keyword")
                    & _page_field("item").isNotNull())
            .select("seq", F.col("common.mid").alias("mid"), "ts", _page_field("item").alias("keyword")))


def page_records_json(events: DataFrame) -> DataFrame:
    """Page views with the repaired flag as compact JSON text (null fields left out): seq, value."""
    pages = page_events(with_repaired_common(events))
    value = F.to_json(F.struct(
        F.struct(*[F.col(f"common.{c}").alias(c) for c in COMMON_FIELDS]).alias("common"),
        F.struct(*[_page_field(c).alias(c) for c in PAGE_FIELDS]).alias("page"),
        F.col("ts")))
    return pages.select("seq", value.alias("value"))


def product_clicks(events: DataFrame) -> DataFrame:
    """Product detail views as click measures: seq, sku_id, click_ct, ts."""
    return (page_events(events)
            .filter((_page_field("page_id") == "good_detail") & (_page_field("item_type") == "sku_id"))
            .select("seq", integer_text(_page_field("item")).alias("sku_id"), F.lit(1).cast("bigint").alias("click_ct"), "ts")
            .filter(F.col("sku_id").isNotNull()))


def product_displays(events: DataFrame) -> DataFrame:
    """Impressions as display measures: seq, pos, sku_id, display_ct, ts.

    The item is the page's when it has one (impressions on a product page credit
    that product); only plain integer items count, whatever their type says.
    """
    return (explode_displays(events)
            .select("seq", "pos", integer_text("item").alias("sku_id"), F.lit(1).cast("bigint").alias("display_ct"), "ts")
            .filter(F.col("sku_id").isNotNull()))
