"""The warehouse's layers over one folder of input tables.

:class:`Layers` builds each layer lazily from the inputs and from the layers
below it (detail records, dimensions, wide tables, reports).  Spark plans each
chain at once, pruning columns and pushing filters down to the Parquet scans.

Layers that several later steps read (the routed change records, the page
views with their repaired flag, the order wide table) are written once as
Parquet tables under the session's checkpoint folder and read back.  Without
that, one report's plan would repeat the same scan, JSON parsing and joins in
every branch that needs them; with it, each is computed once, later scans
still prune columns and push filters, and the lineage a lost executor has to
recompute ends at the written table.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc, keywords, logs, measures, stats, visits, wide
from ..operators.dims import current_dimensions, sku_dimension_flat
from ..session import new_work_dir, use_warehouse_settings
from ..sinks.files import list_dirs
from ..sources.tables import Inputs

# Date the buyer's age is measured at when a job is not given one: the end of the loaded data.
DEFAULT_AS_OF = "2024-03-11"


class Layers:
    """Lazily built layers of the warehouse over the input tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, materialize: bool = True):
        use_warehouse_settings(spark)
        self.spark = spark
        self.inputs = Inputs(spark, base_dir)
        self.as_of = as_of
        self.materialize = materialize

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        """A layer read by several steps: written once under the checkpoint folder and read back."""
        if not self.materialize:
            return df
        path = new_work_dir(self.spark, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # change records
    @cached_property
    def cleaned(self) -> DataFrame:
        return cdc.clean_cdc(self.inputs.db_changes)

    @cached_property
    def rules(self) -> DataFrame:
        return cdc.current_rules(self.inputs.table_process)

    @cached_property
    def routed(self) -> DataFrame:
        return self._shared("routed", cdc.route_cdc(self.cleaned, self.rules))

    @cached_property
    def facts(self) -> DataFrame:
        """The fact stream records, payloads pruned to the rule's columns."""
        return cdc.fact_records(self.routed)

    @cached_property
    def fact_payloads(self) -> DataFrame:
        """Fact records with their whole payload, for measures (no pruning and re-serialising)."""
        return (self.routed.filter(F.col("sink_type") == cdc.FACT_SINK)
                .select("seq", F.col("table").alias("source_table"), "sink_table", "data"))

    @cached_property
    def dims(self) -> DataFrame:
        """Current rows of the looked-up dimensions, one table for every lookup.

        Each dimension lies in its own folder: a lookup reads that folder alone, and Spark
        broadcasts it by its own size, however large the user dimension is.
        """
        current = current_dimensions(self.routed)
        if not self.materialize:
            return current
        path = new_work_dir(self.spark, "dims")
        current.write.partitionBy("sink_table").parquet(path)
        parts = [self.spark.read.parquet(folder).withColumn("sink_table", F.lit(folder.rsplit("=", 1)[1]))
                 for folder in list_dirs(self.spark, path)]
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], current.schema))

    @cached_property
    def sku_flat(self) -> DataFrame:
        return sku_dimension_flat(self.dims)

    # behaviour log
    @cached_property
    def events(self) -> DataFrame:
        return self.inputs.app_log

    @cached_property
    def pages_repaired(self) -> DataFrame:
        """Page views whose ``common.is_new`` is the repaired flag, with the columns that visits and reports read."""
        flagged = logs.page_events(logs.with_repaired_common(self.events))
        return self._shared("pages_repaired", flagged.select("seq", "common", "page", "ts"))

    @cached_property
    def pages(self) -> DataFrame:
        return logs.page_events(self.events)

    @cached_property
    def daily_visits(self) -> DataFrame:
        return visits.daily_first_visit(self.pages_repaired)

    @cached_property
    def bounces(self) -> DataFrame:
        """Bounces among page views, carrying the view's ``common`` with the repaired flag."""
        return visits.bounces(self.pages_repaired)

    # wide tables
    @cached_property
    def order_wide(self) -> DataFrame:
        return self._shared("order_wide", wide.order_wide(self.inputs.order_info, self.inputs.order_detail,
                                                          self.dims, self.as_of))

    @cached_property
    def payment_wide(self) -> DataFrame:
        return wide.payment_wide(self.inputs.payment_info, self.order_wide)

    # measures and reports
    @cached_property
    def product_measures(self) -> DataFrame:
        return stats.product_measures(
            logs.product_displays(self.events), logs.product_clicks(self.events),
            measures.product_favorites(self.fact_payloads), measures.product_carts(self.fact_payloads),
            measures.product_orders(self.order_wide), measures.product_payments(self.payment_wide),
            measures.product_refunds(self.fact_payloads), measures.product_comments(self.fact_payloads))

    @cached_property
    def product_stats(self) -> DataFrame:
        return stats.product_stats(self.product_measures, self.sku_flat)

    @cached_property
    def province_stats(self) -> DataFrame:
        return stats.province_stats(self.order_wide)

    @cached_property
    def visitor_stats(self) -> DataFrame:
        bounce_rows = self.bounces.select("ts", "common.vc", "common.ch", "common.ar", "common.is_new")
        return stats.visitor_stats(stats.visitor_measures(self.pages_repaired, self.daily_visits, bounce_rows))

    @cached_property
    def search_keyword_stats(self) -> DataFrame:
        return keywords.search_keyword_stats(logs.search_terms(self.events))

    @cached_property
    def product_keyword_stats(self) -> DataFrame:
        return keywords.product_keyword_stats(self.product_stats)
