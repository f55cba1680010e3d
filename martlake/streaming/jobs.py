"""The warehouse jobs as Structured Streaming queries.

Each ``start_*`` function starts the queries of one job over input folders (or
any streaming DataFrames) and returns them.  Outputs and checkpoints live under
``out_root``: ``out_root/<output>`` and ``out_root/_checkpoints/<query>``, so a
job resumes where it stopped.  With ``available_now=True`` the queries process
what is available and stop (a scheduled replay); otherwise they run
continuously with ``trigger_interval``.

Jobs that judge lateness per record run in two steps (see
:mod:`martlake.streaming.stage`): a staging query that drops late records
exactly, then the stateful query on the staged records.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import words
from ..functions.times import millis_to_date, text_time_millis, window_start_millis
from ..operators import cdc, keywords, logs, measures, rawlog, wide
from ..operators.dims import LOOKUP_COLUMNS, SKU_TABLES, keyed_dim_records, lookup_values, sku_attributes_as_of, sku_dimension_flat
from ..operators.logs import is_entry, page_events
from ..operators.stats import (MONEY, PRODUCT_SUMS, VISITOR_KEYS, VISITOR_MEASURES, union_measures,
                               visitor_measures)
from ..sinks.batches import write_batch
from ..sinks.files import list_dirs, make_dirs, path_exists
from .dim_store import ROW_COLUMNS, DimStore
from .earliest import EarliestRecords, earliest_by_key
from .stage import BATCH_COLUMN, DeliveredOnce, LatenessStage, stage_schema

# What opening a file counts for when files are shared out among tasks.  Spark's 4 MB suit large files; the
# batches of a stage have many small ones, and the largest of them would all go to one task.
FILE_OPEN_COST = "4k"

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DAY_MS = 86_400_000
LOG_SPLIT_DELAY_MS = 8_000
DAILY_VISIT_DELAY_MS = 8_000
BOUNCE_DELAY_MS = 3_000
BOUNCE_WITHIN_MS = 5_000
SEARCH_DELAY_MS = 3_000
SEARCH_WINDOW_MS = 10_000
VISITOR_DELAY_MS = 20_000
VISITOR_WINDOW_MS = 5_000
WIDE_DELAY_MS = 3_000
REPORT_DELAY_MS = 5_000
REPORT_WINDOW_MS = 5_000


@dataclass
class StreamRun:
    """Where a job keeps its outputs and checkpoints, and how it is triggered.

    Every batch writes each partition of a query's state to files, also when nothing in it changed.  So a
    query starts with two partitions for each core, or the session's number when that is smaller;
    ``state_partitions`` sets another number.  A checkpoint keeps the number that it began with.
    """

    spark: SparkSession
    out_root: str
    available_now: bool = True
    trigger_interval: str = "3 seconds"
    state_partitions: int | None = None
    started: list = field(default_factory=list)

    def path(self, name: str) -> str:
        return f"{self.out_root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")

    def _trigger(self, writer):
        return writer.trigger(availableNow=True) if self.available_now else writer.trigger(
            processingTime=self.trigger_interval)

    def _start(self, writer) -> StreamingQuery:
        """Start a query with the run's number of state partitions; a query copies the settings when it starts.

        Files are shared out by their sizes.  A file stream asks the session itself for that, so it stays set.
        """
        conf, key = self.spark.conf, "spark.sql.shuffle.partitions"
        before = conf.get(key)
        conf.set("spark.sql.files.openCostInBytes", FILE_OPEN_COST)
        conf.set(key, str(self.state_partitions or min(int(before), 2 * self.spark.sparkContext.defaultParallelism)))
        try:
            q = self._trigger(writer).start()
        finally:
            conf.set(key, before)
        self.started.append(q)
        return q

    def to_files(self, df: DataFrame, name: str, fmt: str = "parquet", mode: str = "append",
                 partition_by: tuple = ()) -> StreamingQuery:
        """Exactly-once file sink (Spark's file sink commits each batch in its metadata log)."""
        writer = (df.writeStream.format(fmt).outputMode(mode).option("path", self.path(name))
                  .option("checkpointLocation", self.checkpoint(name)))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return self._start(writer)

    def to_batches(self, df: DataFrame, name: str, fn, mode: str = "append") -> StreamingQuery:
        writer = (df.writeStream.foreachBatch(fn).outputMode(mode)
                  .option("checkpointLocation", self.checkpoint(name)))
        return self._start(writer)

    def wait(self) -> None:
        """Block until every started query stops (replays stop by themselves)."""
        for q in self.started:
            q.awaitTermination()
        self.started.clear()


def use_state_store(spark: SparkSession) -> None:
    """RocksDB keeps keyed state off the JVM heap and checkpoints it incrementally."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _event_time(df: DataFrame, ms_col: str = "ts") -> DataFrame:
    return df.withColumn("et", F.timestamp_millis(ms_col))


def _staged(run: StreamRun, source: DataFrame, name: str, stage: LatenessStage, with_batch: bool = False) -> DataFrame:
    """Start the staging query of a job and return its stage folder as a stream, if wanted with each record's batch.

    A replay finishes staging before the stateful query starts; a continuous
    job runs both side by side.
    """
    make_dirs(run.spark, stage.stage_path)
    run.to_batches(source, f"{name}_stage", stage)
    if run.available_now:
        run.wait()
    staged = run.spark.readStream.schema(stage_schema(source.schema)).parquet(stage.stage_path)
    return staged if with_batch else staged.drop(BATCH_COLUMN)


def _page_views(events: DataFrame) -> DataFrame:
    """Page views without their impressions and errors, by far the largest part of an event."""
    return page_events(events).select("seq", "common", "page", "ts")


# ---------------------------------------------------------------- raw log

def start_raw_log_landing(run: StreamRun, lines: DataFrame) -> None:
    """Land raw lines: text archive per arrival day, and the raw log stream (offset, dt, line)."""
    rows = rawlog.archive_rows(lines)
    run.to_files(rows.select("dt", "line"), "raw_log_archive", fmt="text", partition_by=("dt",))
    run.to_files(rows, "raw_log_stream")


def start_log_parse_validate(run: StreamRun, lines: DataFrame) -> None:
    """Parse raw lines: the validation result, valid events, and quarantined invalid lines."""
    parsed = rawlog.parse_lines(lines)
    run.to_files(parsed.select("offset", "valid", "mid", "uid", "ts", "page_id", "has_start", "n_displays"),
                 "parsed_log")
    run.to_files(rawlog.valid_events(parsed), "log_events")
    run.to_files(rawlog.quarantine(parsed), "log_quarantine")


# ---------------------------------------------------------------- log detail layer

def start_log_split(run: StreamRun, events: DataFrame, delay_ms: int = LOG_SPLIT_DELAY_MS) -> None:
    """The log detail job: repaired new-visitor flag, then start, page and display records.

    A device's earliest event is held until no earlier one can come; its other events are known not to
    be new at once.  Devices stay in the state without expiry.  Output ``log_detail`` is partitioned by
    ``kind`` within each batch; late events go to ``log_split/late``.
    """
    use_state_store(run.spark)
    stage = LatenessStage(run.path("log_split"), delay_ms)
    staged = _staged(run, events, "log_split", stage, with_batch=True)
    mid = F.col("common.mid")

    def publish(rows: DataFrame, batch_id: int) -> None:
        flagged = rows.withColumn("is_new", F.when(F.col("first"), "1").otherwise("0"))
        write_batch(logs.split_log(flagged), run.path("log_detail"), batch_id, ("kind",))

    make_dirs(run.spark, run.path("log_detail"))
    run.to_batches(earliest_by_key(staged, mid.alias("mid")), "log_detail", EarliestRecords(
        stage.stage_path, events.schema, run.path("log_split/earliest"), delay_ms, {"mid": mid}, publish), mode="update")


def start_daily_first_visit(run: StreamRun, events: DataFrame, delay_ms: int = DAILY_VISIT_DELAY_MS) -> None:
    """Daily visitors: per device and day the first page view, emitted once (``daily_visits``).

    A device's state of a day is cleared when the watermark passes the end of the day.
    """
    use_state_store(run.spark)
    pages = _page_views(events)
    stage = LatenessStage(run.path("daily_visit"), delay_ms)
    staged = _event_time(_staged(run, pages, "daily_visit", stage, with_batch=True)).withWatermark("et", f"{delay_ms} milliseconds")
    mid = F.col("common.mid")
    earliest = earliest_by_key(staged, mid.alias("mid"), F.window("et", "1 day").alias("w")).withColumn("day", F.unix_millis("w.start"))

    def publish(rows: DataFrame, batch_id: int) -> None:
        visits = rows.filter("first").select(
            mid.alias("mid"), millis_to_date("ts").alias("dt"), "seq", "ts", F.col("page.page_id").alias("page_id"),
            *[F.col(f"common.{c}").alias(c) for c in ("ch", "vc", "ar", "uid", "is_new")])
        write_batch(visits.dropDuplicates(["mid", "dt"]), run.path("daily_visits"), batch_id)

    make_dirs(run.spark, run.path("daily_visits"))
    run.to_batches(earliest, "daily_visits", EarliestRecords(
        stage.stage_path, pages.schema, run.path("daily_visit/earliest"), delay_ms,
        {"mid": mid, "day": window_start_millis("ts", DAY_MS)}, publish), mode="update")


def bounce_decisions(pages: DataFrame, within_ms: int = BOUNCE_WITHIN_MS, timeout_only: bool = False) -> DataFrame:
    """Bounces of a watermarked stream of page views, decided per (device, window).

    Windows of twice ``within_ms`` sliding by ``within_ms`` collect a device's
    views of two consecutive buckets; an entry of the first bucket bounces when
    the next view (by ts, seq) is missing, is an entry (unless ``timeout_only``),
    or lies ``within_ms`` or more later.  Each window closes once the watermark passes its end, and each
    entry is decided in exactly one window, so every bounce is emitted once.
    Groups are bounded by a device's views in ten seconds, however busy the device.
    Only entries can bounce, so the state keeps no more than the times of the other views.
    """
    views = pages.select(
        F.col("common.mid").alias("mid"), "et",
        F.struct("ts", "seq", is_entry().alias("entry"), F.when(is_entry(), F.col("page.page_id")).alias("page_id"),
                 F.when(is_entry(), F.col("common")).alias("common")).alias("v"))
    size = f"{2 * within_ms} milliseconds"
    slide = f"{within_ms} milliseconds"
    grouped = (views.groupBy("mid", F.window("et", size, slide).alias("w"))
               .agg(F.array_sort(F.collect_list("v")).alias("vs")))
    start_ms = F.unix_millis(F.col("w.start"))
    paired = grouped.select("mid", start_ms.alias("start_ms"), F.transform(
        "vs", lambda v, i: F.struct(v.alias("v"), F.try_element_at("vs", i + 2).alias("nxt"))).alias("ps"))
    def bounced(p):
        timed_out = p["nxt"].isNull() | (p["nxt"]["ts"] - p["v"]["ts"] >= F.lit(within_ms))
        return timed_out if timeout_only else (timed_out | p["nxt"]["entry"])

    decided = paired.select("mid", F.explode(F.filter(
        "ps", lambda p: p["v"]["entry"] & (p["v"]["ts"] < F.col("start_ms") + F.lit(within_ms)) & bounced(p)))
        .alias("p"))
    return decided.select(F.col("p.v.seq").alias("seq"), "mid", F.col("p.v.ts").alias("ts"),
                          F.col("p.v.page_id").alias("page_id"), F.col("p.v.common").alias("common"))


def start_bounces(run: StreamRun, events: DataFrame, delay_ms: int = BOUNCE_DELAY_MS,
                  within_ms: int = BOUNCE_WITHIN_MS, timeout_only: bool = False) -> None:
    """Bounce detection on page views with a timeout (``bounces``)."""
    pages = _page_views(events)
    stage = LatenessStage(run.path("bounce"), delay_ms)
    staged = _event_time(_staged(run, pages, "bounce", stage)).withWatermark("et", f"{delay_ms} milliseconds")
    run.to_files(bounce_decisions(staged, within_ms, timeout_only), "bounces")


def start_search_keyword_stats(run: StreamRun, events: DataFrame, delay_ms: int = SEARCH_DELAY_MS,
                               window_ms: int = SEARCH_WINDOW_MS) -> None:
    """Search keyword report, each window emitted once when closed (``search_keyword_stats``)."""
    pages = _page_views(events)
    searching = ((F.col("page.page_id") == "good_list") & (F.col("page.item_type") == "keyword")
                 & F.col("page.item").isNotNull())
    stage = LatenessStage(run.path("search"), delay_ms, window_ms=window_ms, target=searching)
    staged = _event_time(_staged(run, pages, "search", stage)).withWatermark("et", f"{delay_ms} milliseconds")
    searches = staged.filter(searching).select("et", F.explode(words(F.col("page.item"))).alias("keyword"))
    counted = searches.groupBy(F.window("et", f"{window_ms} milliseconds").alias("w"), "keyword").count()
    report = counted.select(
        F.date_format("w.start", "yyyy-MM-dd HH:mm:ss").alias("stt"),
        F.date_format("w.end", "yyyy-MM-dd HH:mm:ss").alias("edt"), "keyword",
        F.lit(keywords.SEARCH_SOURCE).alias("source"), F.col("count").alias("ct"),
        F.unix_millis(F.current_timestamp()).alias("ts"))
    run.to_files(report, "search_keyword_stats")


def start_visitor_stats(run: StreamRun, events: DataFrame, flagged_pages: DataFrame, daily_visits: DataFrame,
                        bounce_rows: DataFrame, delay_ms: int = VISITOR_DELAY_MS,
                        window_ms: int = VISITOR_WINDOW_MS) -> None:
    """Visitor report over page views, daily visitors and bounces (``visitor_stats``).

    Every page view of ``events`` counts unless its window had closed when it arrived; those go
    to the side output ``visitor/late``.  ``flagged_pages`` are the page records of the log split,
    whose new-visitor flag is joined by ``seq``; views that the split set aside count as known
    visitors.  Each window is emitted once, after the watermark passes its end.
    """
    stage = LatenessStage(run.path("visitor"), delay_ms, window_ms=window_ms)
    staged = _staged(run, _page_views(events), "visitor", stage)

    def timed(rows: DataFrame) -> DataFrame:
        # A view in an open window may lie a window's length further back than the delay.
        return _event_time(rows).withWatermark("et", f"{delay_ms + window_ms} milliseconds")

    measures = visitor_measures(timed(staged), timed(daily_visits), timed(bounce_rows), carry=("seq", "et")).drop("is_new")
    # Few views are new, and only those need to be kept.  The condition reads the event time, so that Spark
    # applies it after the watermark, which then moves on with every view.
    flags = timed(flagged_pages).filter((F.col("is_new") == "1") | F.col("et").isNull()).select(
        F.col("seq").alias("flag_seq"), F.col("et").alias("flag_et"), "is_new")
    flagged = measures.join(flags, (F.col("seq") == F.col("flag_seq")) & (F.col("et") == F.col("flag_et")), "left").select(
        "et", "vc", "ch", "ar", F.coalesce("is_new", F.lit("0")).alias("is_new"), *VISITOR_MEASURES)
    agg = (flagged.groupBy(F.window("et", f"{window_ms} milliseconds").alias("w"), *VISITOR_KEYS)
           .agg(*[F.sum(m).alias(m) for m in VISITOR_MEASURES]))
    run.to_files(agg.select(*_report_labels(), *VISITOR_KEYS, *VISITOR_MEASURES,
                            F.unix_millis(F.current_timestamp()).alias("ts")), "visitor_stats")


# ---------------------------------------------------------------- change records

@dataclass
class RouteBatch:
    """``foreachBatch`` of the change-record router.

    Rules are read again for every batch, so an edited rule applies without a restart.  Facts are
    written per batch and fact stream.  Dimension records are merged into the store, whose tables
    follow their rules.  A batch that is tried again finds what it wrote and writes the rest.
    """

    rules_path: str
    out_root: str
    partitions: int

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rule_changes = batch.sparkSession.read.parquet(self.rules_path)
        rules = cdc.current_rules(rule_changes)
        once = DeliveredOnce(f"{self.out_root}/_delivered", self.partitions)
        fresh = once.fresh(batch, batch_id).persist()
        # Cleaning parses each payload; finding its rule again costs little.
        cleaned = cdc.clean_cdc(fresh).persist()
        routed = cdc.route_cdc(cleaned, rules)
        try:
            write_batch(cdc.fact_records(routed), f"{self.out_root}/facts", batch_id, ("sink_table",))
            write_batch(cdc.unmatched_records(cleaned, rules), f"{self.out_root}/unmatched", batch_id)
            store = DimStore(f"{self.out_root}/dims")
            if store.merge(keyed_dim_records(routed)):
                store.declare(rule_changes)
            once.finish(fresh, batch_id)
        finally:
            cleaned.unpersist()
            fresh.unpersist()


def start_route_cdc(run: StreamRun, changes: DataFrame, rules_path: str, partitions: int = 1) -> None:
    """The running change-record router: facts per batch under ``route/facts``, dimensions in the
    store ``route/dims`` (see :class:`~martlake.streaming.dim_store.DimStore`).

    ``partitions`` is the number by which ``seq`` tells the partitions of its topic apart
    (``sources.topics.MAX_PARTITIONS`` for Kafka).
    """
    run.to_batches(changes, "route", RouteBatch(rules_path, run.path("route"), partitions))


@dataclass
class CartBatch:
    """``foreachBatch`` adding the product attributes in force to cart additions.

    Attributes come from the catalogue as the last batch left it and from this batch's own
    changes.  The carts are written before the catalogue, so a batch that is tried again either
    finds its carts or still finds the catalogue as it was before it.
    """

    rules_path: str
    out_root: str
    partitions: int

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        catalogue = DimStore(f"{self.out_root}/catalogue")
        once = DeliveredOnce(f"{self.out_root}/_delivered", self.partitions)
        fresh = once.fresh(batch, batch_id).persist()
        routed = cdc.route_cdc(cdc.clean_cdc(fresh), cdc.current_rules(spark.read.parquet(self.rules_path))).persist()
        try:
            changed = keyed_dim_records(routed.filter(F.col("sink_table").isin(*SKU_TABLES))).select(*ROW_COLUMNS)
            facts = routed.filter(F.col("sink_type") == cdc.FACT_SINK).select("seq", F.col("table").alias("source_table"), "data")
            carts = measures.product_carts(facts).select("seq", "sku_id", "ts")
            write_batch(sku_attributes_as_of(carts, catalogue.rows(spark).unionByName(changed)), f"{self.out_root}/carts", batch_id)
            catalogue.merge(changed)
            once.finish(fresh, batch_id)
        finally:
            routed.unpersist()
            fresh.unpersist()


def start_cart_enrich(run: StreamRun, changes: DataFrame, rules_path: str, partitions: int = 1) -> None:
    """Cart additions with the product attributes known when each was captured (``cart_enrich/carts``)."""
    run.to_batches(changes, "cart_enrich", CartBatch(rules_path, run.path("cart_enrich"), partitions))


# ---------------------------------------------------------------- wide tables and reports

def _created(run: StreamRun, records: DataFrame, name: str, columns: tuple) -> DataFrame:
    """Records by creation time, each id once, without those that come too late for the wide tables' joins.

    Only ``columns`` and the times ``ts`` and ``et`` go on: a join keeps whatever it is given in its state.

    Late ones go to the side output ``wide/<name>/late``; ones without a usable time stay in the stage.
    """
    timed = records.withColumn("ts", text_time_millis("create_time"))
    stage = LatenessStage(run.path(f"wide/{name}"), WIDE_DELAY_MS, by_record=False)
    staged = _event_time(_staged(run, timed, f"wide_{name}", stage).select(*columns, "ts")).filter(F.col("ts").isNotNull())
    return staged.withWatermark("et", f"{WIDE_DELAY_MS} milliseconds").dropDuplicatesWithinWatermark(["id"])


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def _within(row: str, of: str, lower_ms: int, upper_ms: int) -> Column:
    """Whether one event time lies in an interval around another; written so that Spark can bound the join's state."""
    return (F.col(row) >= F.col(of) + F.expr(f"INTERVAL '{lower_ms / 1000}' SECOND")) & (
        F.col(row) <= F.col(of) + F.expr(f"INTERVAL '{upper_ms / 1000}' SECOND"))


def _current_lookups(spark: SparkSession, dims_root: str, tables) -> tuple[DataFrame, list[DataFrame]]:
    """The looked-up dimensions of a store, and the cached frames to release after use.

    Each dimension is cached by itself and counted, so that Spark knows its size when it plans a lookup: a
    batch of a stateful query is not planned anew while it runs.  Small dimensions are then sent to the
    rows; a shuffle by brand or category would bring most rows to a few tasks.
    """
    rows, cached = DimStore(dims_root).rows(spark), {}
    for table in tables:
        cached[table] = lookup_values(rows.filter(F.col("sink_table") == table)).drop("sink_table").persist()
        cached[table].count()
    return (reduce(DataFrame.unionByName, [part.withColumn("sink_table", F.lit(table)) for table, part in cached.items()]),
            list(cached.values()))


@dataclass
class OrderWideBatch:
    """``foreachBatch`` that turns joined lines and orders into order wide rows.

    The dimensions are read again for every batch, so a changed product or buyer shows in the next
    rows without a restart.  Lines and orders that found no partner in time go to a side output.
    """

    dims_root: str
    out_root: str
    as_of: str | None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pairs = batch.persist()
        dims, cached = _current_lookups(batch.sparkSession, self.dims_root, LOOKUP_COLUMNS)
        try:
            alone = F.when(F.col("o_id").isNull(), F.struct(F.lit("order_lines").alias("input"), F.col("d_id").alias("id"))).when(
                F.col("d_id").isNull(), F.struct(F.lit("orders").alias("input"), F.col("o_id").alias("id")))
            write_batch(pairs.select(alone.alias("r")).filter("r IS NOT NULL").select("r.*"), f"{self.out_root}/wide/alone_orders", batch_id)
            matched = pairs.filter("o_id IS NOT NULL AND d_id IS NOT NULL")
            as_of = F.current_date() if self.as_of is None else self.as_of
            write_batch(wide.wide_rows(matched, dims, as_of), f"{self.out_root}/order_wide", batch_id)
        finally:
            for part in cached:
                part.unpersist()
            pairs.unpersist()


def start_order_wide(run: StreamRun, orders: DataFrame, details: DataFrame, dims_root: str, as_of: str | None = None) -> None:
    """Order wide table as a stream-stream interval join, its state bounded by the interval and the
    watermarks, enriched with the dimensions as they stand in the store ``dims_root`` (``order_wide``).

    ``as_of`` is the date at which a buyer's age is measured (default: today).  See :func:`wide_late_rows`
    for what does not reach the table.
    """
    o = _prefixed(_created(run, orders, "orders", wide.PAIRED_ORDER_COLUMNS).withColumn("create_ms", F.col("ts")), "o_")
    d = _prefixed(_created(run, details, "order_lines", wide.PAIRED_LINE_COLUMNS), "d_")
    near = _within("d_et", "o_et", wide.ORDER_DETAIL_LOWER_MS, wide.ORDER_DETAIL_UPPER_MS)
    pairs = d.join(o, (F.col("d_order_id") == F.col("o_id")) & near, "full_outer")
    make_dirs(run.spark, run.path("order_wide"))
    run.to_batches(pairs, "order_wide", OrderWideBatch(dims_root, run.out_root.rstrip("/"), as_of))


@dataclass
class PaymentWideBatch:
    """``foreachBatch`` that separates payments with an order from those that found none in time."""

    out_root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            alone = rows.filter("order_id IS NULL").select(F.lit("payments").alias("input"), F.col("payment_id").alias("id"))
            write_batch(alone, f"{self.out_root}/wide/alone_payments", batch_id)
            write_batch(rows.filter("order_id IS NOT NULL").select(*wide.PAYMENT_WIDE_COLUMNS, "payment_ms"), f"{self.out_root}/payment_wide", batch_id)
        finally:
            rows.unpersist()


def start_payment_wide(run: StreamRun, payments: DataFrame, order_wide: DataFrame) -> None:
    """Payment wide table: payments joined with the order wide stream of the 45 minutes before (``payment_wide``)."""
    paid = ("id", "order_id", "payment_type", "subject", "create_time", "callback_time")
    p = _created(run, payments, "payments", paid).select(
        F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"), "payment_type", "subject",
        F.col("create_time").alias("payment_create_time"), "callback_time", F.col("ts").alias("payment_ms"), F.col("et").alias("p_et"))
    # An order may wait for its lines, and trail newer orders by the delay and the width of that join.
    trail = WIDE_DELAY_MS + wide.ORDER_DETAIL_UPPER_MS - wide.ORDER_DETAIL_LOWER_MS
    kept = [c for c in wide.PAYMENT_WIDE_COLUMNS if c in order_wide.columns]
    w = order_wide.select(*kept, "create_time", "create_ms").withColumn("w_et", F.timestamp_millis("create_ms")).withWatermark("w_et", f"{trail} milliseconds")
    near = _within("w_et", "p_et", wide.PAYMENT_ORDER_LOWER_MS, wide.PAYMENT_ORDER_UPPER_MS)
    joined = p.join(w, (F.col("p_order_id") == F.col("order_id")) & near, "left_outer").withColumn("order_create_time", F.col("create_time"))
    make_dirs(run.spark, run.path("payment_wide"))
    run.to_batches(joined, "payment_wide", PaymentWideBatch(run.out_root.rstrip("/")))


WIDE_INPUTS = ("orders", "order_lines", "payments")


def wide_late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """What the streaming wide tables leave out, once per record: input, id, order_id, create_time, reason.

    Reasons: ``late`` (came after its input's watermark), ``no_time`` (no usable creation time) and
    ``no_match`` (nothing to join with came in time).  Every other record is in a wide table or still
    waits for its partner.  A late repeat of a record that was in time is not listed.
    """
    frames = []
    for name in WIDE_INPUTS:
        root = f"{out_root.rstrip('/')}/wide"
        if not list_dirs(spark, f"{root}/{name}/stage"):
            continue
        order = F.col("id") if name == "orders" else F.col("order_id")
        columns = [F.lit(name).alias("input"), "id", order.alias("order_id"), "create_time"]
        staged, late = (spark.read.parquet(f"{root}/{name}/{kind}") for kind in ("stage", "late"))
        joined_at = f"{root}/alone_{'payments' if name == 'payments' else 'orders'}"
        frames.append(late.select(*columns, F.lit("late").alias("reason")).join(staged.select("id"), "id", "left_anti").select("input", "id", "order_id", "create_time", "reason"))
        frames.append(staged.filter("ts IS NULL").select(*columns, F.lit("no_time").alias("reason")))
        if list_dirs(spark, joined_at):
            alone = spark.read.parquet(joined_at).filter(F.col("input") == name).select("id")
            frames.append(staged.join(alone, "id", "left_semi").select(*columns, F.lit("no_match").alias("reason")))
    empty = spark.createDataFrame([], "input string, id bigint, order_id bigint, create_time string, reason string")
    return reduce(DataFrame.unionByName, frames, empty).dropDuplicates(["input", "id"])


def _report_labels(window_col: str = "w") -> list:
    return [F.date_format(f"{window_col}.start", "yyyy-MM-dd HH:mm:ss").alias("stt"),
            F.date_format(f"{window_col}.end", "yyyy-MM-dd HH:mm:ss").alias("edt")]


def _in_open_windows(run: StreamRun, rows: DataFrame, name: str, inputs: tuple = ()) -> DataFrame:
    """Rows whose report window was still open on arrival; the others go to the side output ``<name>/late``.

    With ``inputs``, the column ``input`` tells several inputs apart: a window stays open until the
    last of them has passed it.
    """
    stage = LatenessStage(run.path(name), REPORT_DELAY_MS, window_ms=REPORT_WINDOW_MS, by_record=False,
                          source=F.col("input") if inputs else None)
    staged = _event_time(_staged(run, rows, name, stage))
    # A row in an open window may lie a window's length further back than the delay.
    trail = f"{REPORT_DELAY_MS + REPORT_WINDOW_MS} milliseconds"
    parts = [staged.filter(F.col("input") == one) for one in inputs] or [staged]
    return reduce(DataFrame.unionByName, [part.withWatermark("et", trail) for part in parts])


def start_province_stats(run: StreamRun, order_wide: DataFrame) -> None:
    """Province report on the order wide stream, 5-second windows closed by a 5-second watermark."""
    keys = {"province_id": "province_id", "province_name": "province_name", "province_area_code": "area_code",
            "province_iso_code": "iso_code", "province_3166_2_code": "iso_3166_2"}
    rows = _in_open_windows(run, order_wide.select(
        F.col("create_ms").alias("ts"), "order_id", "split_total_amount", *[F.col(c).alias(k) for c, k in keys.items()]), "province")
    agg = (rows.groupBy(F.window("et", f"{REPORT_WINDOW_MS} milliseconds").alias("w"), *keys.values())
           .agg(F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
                # Exact distinct orders; streams accept a set's size where they reject count(distinct).
                F.size(F.collect_set("order_id")).cast("bigint").alias("order_count")))
    report = agg.select(*_report_labels(), *keys.values(), "order_count", "order_amount",
                        F.unix_millis(F.current_timestamp()).alias("ts"))
    run.to_files(report, "province_stats")


@dataclass
class ProductReportBatch:
    """``foreachBatch`` that adds the product attributes in force to closed report windows."""

    dims_root: str
    out_root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dims, cached = _current_lookups(batch.sparkSession, self.dims_root, SKU_TABLES)
        try:
            skus = sku_dimension_flat(dims).withColumnRenamed("price", "sku_price")
            write_batch(batch.join(skus, "sku_id", "left").select(
                "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id",
                "category3_name", *PRODUCT_SUMS, *PRODUCT_ORDER_COUNTS.values(), F.unix_millis(F.current_timestamp()).alias("ts")),
                f"{self.out_root}/product_stats", batch_id)
        finally:
            for part in cached:
                part.unpersist()


PRODUCT_ORDER_COUNTS = {"order_id": "order_ct", "paid_order_id": "paid_order_ct", "refund_order_id": "refund_order_ct"}


def start_product_stats(run: StreamRun, events: DataFrame, facts: DataFrame, order_wide: DataFrame,
                        payment_wide: DataFrame, dims_root: str) -> None:
    """Product report over eight input streams, 5-second windows closed by a 5-second watermark (``product_stats``).

    Attributes come from the dimension store ``dims_root`` when a window closes.  The helper order-id
    sets are not stored.
    """
    frames = {
        "displays": logs.product_displays(events), "clicks": logs.product_clicks(events),
        "favorites": measures.product_favorites(facts), "carts": measures.product_carts(facts),
        "orders": measures.product_orders(order_wide),
        "payments": measures.product_payments(payment_wide).withColumnRenamed("order_id", "paid_order_id"),
        "refunds": measures.product_refunds(facts).withColumnRenamed("order_id", "refund_order_id"),
        "comments": measures.product_comments(facts)}
    wanted = ["sku_id", "ts", *PRODUCT_SUMS, *PRODUCT_ORDER_COUNTS]
    merged = union_measures([frame.select(F.lit(name).alias("input"), *[c for c in wanted if c in frame.columns])
                             for name, frame in frames.items()], PRODUCT_SUMS)
    timely = _in_open_windows(run, merged, "product", tuple(frames))
    agg = (timely.groupBy(F.window("et", f"{REPORT_WINDOW_MS} milliseconds").alias("w"), "sku_id")
           .agg(*[F.sum(c).alias(c) for c in PRODUCT_SUMS],
                *[F.size(F.collect_set(ids)).cast("bigint").alias(name) for ids, name in PRODUCT_ORDER_COUNTS.items()]))
    make_dirs(run.spark, run.path("product_stats"))
    run.to_batches(agg.select(*_report_labels(), "sku_id", *PRODUCT_SUMS, *PRODUCT_ORDER_COUNTS.values()),
                   "product_stats", ProductReportBatch(dims_root, run.out_root.rstrip("/")))


@dataclass
class KeywordUpsert:
    """``foreachBatch`` keeping the keyword report store as one row per key.

    The store is partitioned by the hour of ``stt``; a batch rewrites only the
    hours it touches (dynamic partition overwrite) with the previous rows of those
    hours minus the updated keys, plus the updated totals.
    """

    store: str
    staging: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = ["stt", "edt", "keyword", "source"]
        updates = batch.select(*keys, "ct", "ts", F.substring("stt", 1, 13).alias("hour"))
        # The hours a batch touches: a handful around the watermark.
        hours = [r[0] for r in updates.select("hour").distinct().collect()]
        if not hours:
            return
        stage_dir = f"{self.staging}/batch={batch_id}"
        # A batch that is tried again publishes what it staged: the store may already be half rewritten.
        if not path_exists(spark, f"{stage_dir}/_SUCCESS"):
            if path_exists(spark, self.store):
                old = spark.read.parquet(self.store).filter(F.col("hour").isin(hours))
                kept = old.join(updates.select(*keys), keys, "left_anti")
                merged = kept.unionByName(updates)
            else:
                merged = updates
            merged.write.mode("overwrite").parquet(stage_dir)
        (spark.read.parquet(stage_dir).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour").parquet(self.store))


def start_product_keyword_upsert(run: StreamRun, product_stats: DataFrame, window_ms: int = 5_000) -> None:
    """Product keyword report kept as upserted totals in ``product_keyword_store``.

    The watermark trails by three windows, so a key's state outlives the end of its window by two.
    """
    active = keywords.active_products(product_stats).withColumn("__words", words("sku_name"))
    credited = keywords.unpivot_counts(active, keys=("stt", "edt", "__words"))
    per_word = credited.select("stt", "edt", F.explode("__words").alias("keyword"), "source", "ct")
    timed = per_word.withColumn("stt_et", F.to_timestamp("stt", "yyyy-MM-dd HH:mm:ss")).withWatermark(
        "stt_et", f"{3 * window_ms} milliseconds")
    totals = (timed.groupBy("stt_et", "stt", "edt", "keyword", "source").agg(F.sum("ct").alias("ct"))
              .select("stt", "edt", "keyword", "source", "ct", F.unix_millis(F.current_timestamp()).alias("ts")))
    run.to_batches(totals, "product_keyword_upsert",
                   KeywordUpsert(run.path("product_keyword_store"), run.path("_keyword_staging")), mode="update")
