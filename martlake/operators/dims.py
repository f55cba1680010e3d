"""Dimension tables maintained from routed change records.

A dimension row is the latest routed record (largest ``seq``) per table and
key, restricted to the columns its rule names, every value kept as text.  The
key is the record's values of the rule's ``sink_pk`` names, joined by ','; a
quoted id and a bare number with the same digits are the same key.  Deletes are
never routed here, so rows are never removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonx import as_text_map, field_text
from ..functions.once import with_once
from .cdc import DIM_SINK, current_rules

DIM_USER = "dim_user_info"
DIM_PROVINCE = "dim_base_province"
DIM_SKU = "dim_sku_info"
DIM_SPU = "dim_spu_info"
DIM_TRADEMARK = "dim_base_trademark"
DIM_CATEGORY3 = "dim_base_category3"


def _names(list_col) -> F.Column:
    """Trimmed, non-empty, distinct names of a comma-separated list."""
    return F.array_distinct(F.filter(F.transform(F.split(list_col, ","), lambda c: F.trim(c)), lambda c: c != ""))


def keyed_dim_records(routed: DataFrame) -> DataFrame:
    """Records routed to dimensions with their key ``pk``; records lacking a key value are dropped."""
    dims = with_once(routed.filter(F.col("sink_type") == DIM_SINK), __payload=as_text_map("data"))
    parts = F.transform(_names(F.coalesce(F.col("sink_pk"), F.lit("id"))), lambda n: field_text("__payload", n))
    pk = F.when(~F.exists(parts, lambda p: p.isNull()) & (F.size(parts) > 0), F.array_join(parts, ","))
    return dims.withColumn("pk", pk).drop("__payload").filter(F.col("pk").isNotNull())


def latest_dim_rows(routed: DataFrame) -> DataFrame:
    """Per dimension table and key, the routed record with the largest seq: sink_table, pk, seq, data, sink_columns.

    A grouped maximum, combined map-side before the shuffle.
    """
    keyed = keyed_dim_records(routed)
    return (keyed.groupBy("sink_table", "pk")
            .agg(F.max_by(F.struct("seq", "data", "sink_columns"), F.col("seq")).alias("r"))
            .select("sink_table", "pk", "r.seq", "r.data", "r.sink_columns"))


def dim_cells(rows: DataFrame, keep: tuple = ()) -> DataFrame:
    """Dimension rows as (sink_table, pk, column, value) cells, one per column of the row's rule.

    ``keep`` names further columns of ``rows`` to carry onto every cell.
    """
    return rows.select(*keep, "sink_table", "pk", F.explode(row_values(F.col("sink_columns"), F.col("data"))).alias("column", "value"))


def upsert_dims(routed: DataFrame) -> DataFrame:
    """Every dimension table as (sink_table, pk, column, value) cells of its current rows."""
    return dim_cells(latest_dim_rows(routed))


# Columns of each dimension that the wide tables and reports look up.
LOOKUP_COLUMNS = {
    DIM_USER: ["gender", "birthday"],
    DIM_PROVINCE: ["name", "area_code", "iso_code", "iso_3166_2"],
    DIM_SKU: ["sku_name", "price", "spu_id", "tm_id", "category3_id"],
    DIM_SPU: ["spu_name"],
    DIM_TRADEMARK: ["tm_name"],
    DIM_CATEGORY3: ["name"],
}


def current_dimensions(routed: DataFrame, lookup: dict[str, list[str]] = LOOKUP_COLUMNS) -> DataFrame:
    """The current rows of several dimensions in one table: sink_table, pk and every looked-up column as text.

    One grouped maximum over all dimension records and one parse of each
    winning payload serve every lookup.  A column is NULL on rows of tables
    that do not look it up, and where the winning record's rule does not name it.
    """
    rows = latest_dim_rows(routed.filter(F.col("sink_table").isin(*lookup)))
    return lookup_values(rows, lookup).drop("seq")


def lookup_values(rows: DataFrame, lookup: dict[str, list[str]] = LOOKUP_COLUMNS) -> DataFrame:
    """Dimension records (sink_table, pk, seq, data, sink_columns) with the looked-up columns in place of the payload."""
    names = _names(F.col("sink_columns"))
    payload = F.col("__payload")
    columns = sorted({c for cols in lookup.values() for c in cols})

    def value(c):
        wanted = F.col("sink_table").isin(*[t for t, cols in lookup.items() if c in cols])
        return F.when(wanted & F.array_contains(names, c), field_text(payload, c)).alias(c)

    return (rows.withColumn("__payload", as_text_map("data"))
            .select("sink_table", "pk", "seq", *[value(c) for c in columns]))


def dimension(dims: DataFrame, sink_table: str, columns: list[str]) -> DataFrame:
    """One dimension from :func:`current_dimensions`: ``pk`` and the requested columns."""
    return dims.filter(F.col("sink_table") == sink_table).select("pk", *columns)


def dim_table_specs(rule_changes: DataFrame) -> DataFrame:
    """Declarations of the dimension tables: sink_table, columns, pk, extend.

    ``columns`` lists the names of all current 'hbase' rules of the table, each
    once, in order of first appearance with rules taken by ascending seq; ``pk``
    and ``extend`` come from the earliest of those rules.
    """
    rules = current_rules(rule_changes).filter(F.col("sink_type") == DIM_SINK)
    placed = rules.select("sink_table", "rule_seq", F.posexplode(_names(F.col("sink_columns"))).alias("pos", "column"))
    firsts = placed.groupBy("sink_table", "column").agg(F.min(F.struct("rule_seq", "pos")).alias("first"))
    columns = (firsts.groupBy("sink_table")
               .agg(F.sort_array(F.collect_list(F.struct("first", "column"))).alias("cs"))
               .select("sink_table", F.transform("cs", lambda c: c["column"]).alias("columns")))
    head = (rules.groupBy("sink_table")
            .agg(F.min_by(F.struct("sink_pk", "sink_extend"), F.col("rule_seq")).alias("h"))
            .select("sink_table",
                    F.when(F.col("h.sink_pk").isNull(), F.array(F.lit("id")))
                     .otherwise(_names(F.col("h.sink_pk"))).alias("pk"),
                    F.col("h.sink_extend").alias("extend")))
    return columns.join(head, "sink_table")


def _daily_states(routed: DataFrame) -> DataFrame:
    """Each dimension row at the end of every day on which it has records: sink_table, pk, day, state."""
    per_day = (keyed_dim_records(routed).groupBy("sink_table", "pk", F.to_date(F.timestamp_seconds("ts")).alias("day"))
               .agg(F.max_by(F.struct("seq", "data", "sink_columns"), F.col("seq")).alias("r")))
    so_far = Window.partitionBy("sink_table", "pk").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("sink_table", "pk", "day", F.max("r").over(so_far).alias("state"))


def row_values(sink_columns, data) -> F.Column:
    """A dimension row as ``map<column, value>``, from one parse of its payload."""
    named = F.map_from_arrays(_names(sink_columns), _names(sink_columns))
    both = F.map_zip_with(named, as_text_map(data), lambda c, name, value: F.struct(name.alias("name"), value.alias("value")))
    return F.transform_values(F.map_filter(both, lambda c, b: b["name"].isNotNull()), lambda c, b: b["value"])


def dim_changes_per_day(routed: DataFrame) -> DataFrame:
    """Per day and dimension table, the keys that appeared and the keys whose values changed.

    Days are compared by their final state, so changes undone on the same day do not count.
    """
    known = F.array_sort(F.map_entries(F.map_filter(row_values(F.col("state.sink_columns"), F.col("state.data")),
                                                    lambda c, v: v.isNotNull())))
    rows = _daily_states(routed).select("sink_table", "pk", "day", known.alias("row"))
    before = F.lag("row").over(Window.partitionBy("sink_table", "pk").orderBy("day"))
    return (rows.withColumn("before", before).groupBy("day", "sink_table")
            .agg(F.count_if(F.col("before").isNull()).alias("inserted"), F.count_if(F.col("row") != F.col("before")).alias("changed"))
            .filter("inserted > 0 OR changed > 0"))


def dim_history(routed: DataFrame) -> DataFrame:
    """Every period during which a column of a dimension row kept one value.

    Columns: sink_table, pk, column, value, from_seq, valid_from, to_seq, valid_to.  Only changed
    columns of a version leave its row, so unchanged versions cost nothing further.
    """
    versions = keyed_dim_records(routed).select(
        "sink_table", "pk", "seq", F.timestamp_seconds("ts").alias("at"), row_values(F.col("sink_columns"), F.col("data")).alias("row"))
    none = F.create_map().cast("map<string,string>")
    before = F.coalesce(F.lag("row").over(Window.partitionBy("sink_table", "pk").orderBy("seq")), none)

    def change(c):
        return F.struct(c.alias("column"), F.map_contains_key("row", c).alias("named"), F.element_at("row", c).alias("value"))

    columns = F.array_union(F.map_keys("row"), F.map_keys("before"))
    differs = F.filter(columns, lambda c: (F.map_contains_key("row", c) != F.map_contains_key("before", c))
                       | ~F.element_at("row", c).eqNullSafe(F.element_at("before", c)))
    changes = (versions.withColumn("before", before)
               .select("sink_table", "pk", "seq", "at", F.explode(F.transform(differs, change)).alias("c"))
               .select("sink_table", "pk", "seq", "at", "c.*"))
    following = Window.partitionBy("sink_table", "pk", "column").orderBy("seq")
    return (changes.withColumn("to_seq", F.lead("seq").over(following)).withColumn("valid_to", F.lead("at").over(following))
            .filter("named").select("sink_table", "pk", "column", "value", F.col("seq").alias("from_seq"),
                                    F.col("at").alias("valid_from"), "to_seq", "valid_to"))


def daily_dim_snapshots(routed: DataFrame) -> DataFrame:
    """Each dimension as it stood at the end of every day: snapshot_date, sink_table, pk, column, value.

    Records are dated by the UTC day of their commit time.  Per key, the best
    record of each day with changes is found by a grouped maximum, a running
    maximum over those days (a window per key, whose size is the number of days
    with changes) gives the state after each of them, and the state is repeated
    for the following days without changes up to the last day of all records.
    """
    states = _daily_states(routed)
    last_day = states.agg(F.max("day")).first()[0]
    next_day = F.lead("day").over(Window.partitionBy("sink_table", "pk").orderBy("day"))
    states = states.withColumn("until", F.coalesce(F.date_sub(next_day, 1), F.lit(last_day).cast("date")))
    cells = dim_cells(states.select("sink_table", "pk", "day", "until", "state.data", "state.sink_columns"), keep=("day", "until"))
    return cells.select(F.explode(F.sequence("day", "until")).alias("snapshot_date"), "sink_table", "pk", "column", "value")


def sku_dimension_flat(dims: DataFrame) -> DataFrame:
    """The current sku dimension joined with product, brand and category names.

    ``dims`` comes from :func:`current_dimensions`.  Columns: sku_id, sku_name,
    price, spu_id, spu_name, tm_id, tm_name, category3_id, category3_name.
    Missing rows give NULLs.
    """
    return with_sku_names(typed_skus(dims), dims).select(
        "sku_id", "sku_name", "price", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")


SKU_TABLES = (DIM_SKU, DIM_SPU, DIM_TRADEMARK, DIM_CATEGORY3)


def sku_attributes_as_of(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Adds sku_name, price, spu_name, tm_name and category3_name as they stood when each row's ``seq`` was captured.

    ``rows`` have seq and sku_id; ``records`` are records of the four catalogue dimensions (sink_table,
    pk, seq, data, sink_columns).  A record is in force for later rows up to the next one of its key.
    Every row is kept; what was not known by then is NULL.
    """
    following = Window.partitionBy("sink_table", "pk").orderBy("seq")
    versions = lookup_values(records).withColumn("to_seq", F.lead("seq").over(following))

    def in_force(df: DataFrame, table: str, key: str, columns: dict[str, Column]) -> DataFrame:
        known = versions.filter(F.col("sink_table") == table).select(
            F.col("pk").try_cast("bigint").alias("__key"), F.col("seq").alias("__from"), F.col("to_seq").alias("__to"),
            *[value.alias(name) for name, value in columns.items()])
        at = (F.col(key) == F.col("__key")) & (F.col("seq") > F.col("__from")) & (F.col("__to").isNull() | (F.col("seq") <= F.col("__to")))
        return df.join(known, at, "left").drop("__key", "__from", "__to")

    ids = {name: F.col(name).try_cast("bigint") for name in ("spu_id", "tm_id", "category3_id")}
    out = in_force(rows, DIM_SKU, "sku_id", {"sku_name": F.col("sku_name"), "price": F.col("price").try_cast("decimal(20,2)"), **ids})
    out = in_force(out, DIM_SPU, "spu_id", {"spu_name": F.col("spu_name")})
    out = in_force(out, DIM_TRADEMARK, "tm_id", {"tm_name": F.col("tm_name")})
    return in_force(out, DIM_CATEGORY3, "category3_id", {"category3_name": F.col("name")}).drop(*ids)


def typed_skus(dims: DataFrame) -> DataFrame:
    """The current sku dimension: sku_id, sku_name, price, spu_id, tm_id, category3_id."""
    return dimension(dims, DIM_SKU, ["sku_name", "price", "spu_id", "tm_id", "category3_id"]).select(
        F.col("pk").try_cast("bigint").alias("sku_id"), "sku_name",
        F.col("price").try_cast("decimal(20,2)").alias("price"),
        F.col("spu_id").try_cast("bigint").alias("spu_id"), F.col("tm_id").try_cast("bigint").alias("tm_id"),
        F.col("category3_id").try_cast("bigint").alias("category3_id"))


def with_sku_names(df: DataFrame, dims: DataFrame) -> DataFrame:
    """Adds spu_name, tm_name and category3_name by spu_id, tm_id and category3_id."""
    spu = dimension(dims, DIM_SPU, ["spu_name"]).select(
        F.col("pk").try_cast("bigint").alias("spu_id"), "spu_name")
    tm = dimension(dims, DIM_TRADEMARK, ["tm_name"]).select(
        F.col("pk").try_cast("bigint").alias("tm_id"), "tm_name")
    cat = dimension(dims, DIM_CATEGORY3, ["name"]).select(
        F.col("pk").try_cast("bigint").alias("category3_id"), F.col("name").alias("category3_name"))
    return df.join(spu, "spu_id", "left").join(tm, "tm_id", "left").join(cat, "category3_id", "left")
