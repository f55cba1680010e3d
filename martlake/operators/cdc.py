"""Change-record routing: clean captured row changes and route them by the rule table.

A change record has ``seq`` (capture offset; a redelivered record repeats its
whole row), ``database``, ``table``, ``type`` and ``data`` (the row after the
change, as JSON text).  The rule table is a change log of routing rules keyed
by ``(source_table, operate_type)``: ``sink_type`` 'kafka' sends matching
records to the fact stream ``sink_table``, 'hbase' upserts them into the
dimension table ``sink_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonx import as_variant_map, compact_text_is_longer

FACT_SINK = "kafka"
DIM_SINK = "hbase"
BOOTSTRAP_PREFIX = "bootstrap-"
ROUTED_TYPES = ("insert", "update")
CAPTURED_TYPES = ROUTED_TYPES + tuple(BOOTSTRAP_PREFIX + t for t in ROUTED_TYPES)
MIN_PAYLOAD_LENGTH = 10
RULE_COLUMNS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"]


def distinct_records(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies repeat the whole row, so any copy will do."""
    return changes.dropDuplicates(["seq"])


def strip_bootstrap(type_col) -> F.Column:
    """The operation with one leading ``bootstrap-`` removed (snapshot rows count as inserts)."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.when(t.startswith(BOOTSTRAP_PREFIX), F.substring(t, len(BOOTSTRAP_PREFIX) + 1, 1 << 30)).otherwise(t)


def clean_cdc(changes: DataFrame) -> DataFrame:
    """Usable insert and update records: seq, database, table, type, data, ts.

    The prefix is stripped from ``type`` only.  A record needs database, table
    and data, and its data must be a JSON object whose compact text without
    null-valued fields is longer than 10 characters.  Copies of a record are alike,
    so the filters come first and only usable records are shuffled.
    """
    usable = (changes
              .filter(F.col("database").isNotNull() & F.col("table").isNotNull() & F.col("data").isNotNull()
                      & F.col("type").isin(*CAPTURED_TYPES))
              .filter(compact_text_is_longer("data", MIN_PAYLOAD_LENGTH)))
    return distinct_records(usable.select("seq", "database", "table", strip_bootstrap("type").alias("type"), "data", "ts"))


def current_rules(rule_changes: DataFrame) -> DataFrame:
    """The rule in force per (source_table, operate_type): the added row with the largest seq.

    Retractions are ignored, so a retracted rule stays in force in its last added version.
    Also carries ``rule_seq``, the seq of that row.
    """
    added = rule_changes.filter(F.col("is_add") == F.lit(True))
    latest = (added.groupBy("source_table", "operate_type")
              .agg(F.max_by(F.struct(*RULE_COLUMNS[2:], F.col("seq").alias("rule_seq")), F.col("seq")).alias("r")))
    return latest.select("source_table", "operate_type", "r.*")


def route_cdc(cleaned: DataFrame, rules: DataFrame) -> DataFrame:
    """Cleaned records matched to their rule on table = source_table and type = operate_type.

    The rule table is small and of fixed size (one row per source table and
    operation), so it is broadcast and the records are never shuffled for the
    match.  ``sink_pk`` NULL becomes 'id'.  Unmatched records give no row.
    """
    r = F.broadcast(rules.select(*RULE_COLUMNS))
    joined = cleaned.join(r, (cleaned["table"] == r["source_table"]) & (cleaned["type"] == r["operate_type"]), "inner")
    return joined.select("seq", "database", "table", "type", "data", "ts", "sink_type", "sink_table", "sink_columns",
                         F.coalesce(F.col("sink_pk"), F.lit("id")).alias("sink_pk"), "sink_extend")


def unmatched_records(cleaned: DataFrame, rules: DataFrame) -> DataFrame:
    """Cleaned records that no rule routes: seq, database, table, type."""
    r = F.broadcast(rules.select("source_table", "operate_type"))
    return (cleaned.join(r, (cleaned["table"] == r["source_table"]) & (cleaned["type"] == r["operate_type"]), "left_anti")
            .select("seq", "database", "table", "type"))


def _column_names(sink_columns) -> F.Column:
    return F.transform(F.split(sink_columns, ","), lambda c: F.trim(c))


def payload_fields(routed: DataFrame) -> DataFrame:
    """Which payload keys each routed record keeps: seq, sink_table, kept_fields, exact_fields.

    ``kept_fields`` are the keys found anywhere inside the rule's column list
    text (so 'id' is kept by 'user_id'); ``exact_fields`` equal one trimmed name
    of the list.  Both sorted.
    """
    keys = F.array_distinct(F.json_object_keys("data"))
    cols = F.col("sink_columns")
    return routed.select(
        "seq", "sink_table",
        F.array_sort(F.filter(keys, lambda k: F.instr(cols, k) > 0)).alias("kept_fields"),
        F.array_sort(F.array_intersect(keys, _column_names(cols))).alias("exact_fields"))


def prune_payload(routed: DataFrame, exact: bool = False) -> DataFrame:
    """Routed records whose ``data`` keeps only the rule's columns.

    By default a key is kept when it occurs anywhere inside the column list text;
    ``exact=True`` keeps only keys equal to one of the listed names.  Values are
    unchanged (numbers as written, nulls kept).
    """
    payload = as_variant_map("data")
    cols = F.col("sink_columns")
    if exact:
        names = _column_names(cols)
        kept = F.map_filter(payload, lambda k, v: F.array_contains(names, k))
    else:
        kept = F.map_filter(payload, lambda k, v: F.instr(cols, k) > 0)
    return routed.withColumn("data", F.to_json(kept))


def split_by_sink(routed: DataFrame) -> DataFrame:
    """Routed records tagged ``side`` 'fact' (sink 'kafka') or 'dim' (sink 'hbase'); others dropped."""
    side = (F.when(F.col("sink_type") == FACT_SINK, F.lit("fact"))
             .when(F.col("sink_type") == DIM_SINK, F.lit("dim")))
    return routed.withColumn("side", side).filter(F.col("side").isNotNull())


def fact_records(routed: DataFrame) -> DataFrame:
    """The fact stream records: seq, source_table, sink_table, data (pruned by substring)."""
    facts = routed.filter(F.col("sink_type") == FACT_SINK)
    return prune_payload(facts).select("seq", F.col("table").alias("source_table"), "sink_table", "data")
