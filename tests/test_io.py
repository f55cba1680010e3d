"""Round trips through the writers and readers: topics, routed streams, archives, snapshots, tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martlake.sinks import files
from martlake.sources import topics


def test_topic_round_trip_leaves_nulls_out(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", None), (2, None, 5)], "seq bigint, s string, n bigint")
    path = str(tmp_path / "topic")
    files.write_topic(df, path)
    lines = sorted(r["value"] for r in topics.read_text_topic(spark, path).collect())
    assert lines == ['{"seq":1,"s":"a"}', '{"seq":2,"n":5}']
    back = topics.read_json_topic(spark, path, "seq bigint, s string, n bigint")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", None), (2, None, 5)]


def test_json_table_adds_event_time_and_view(spark):
    topic = spark.createDataFrame([('{"ts":1000,"x":"a"}',), ('{"ts":2000}',)], "value string")
    typed = topics.json_table(topic, "ts bigint, x string", F.timestamp_millis("ts"), view_name="typed_topic")
    assert typed.columns == ["ts", "x", "et"]
    assert spark.sql("SELECT count(*) FROM typed_topic WHERE x IS NULL").first()[0] == 1


def test_routed_streams_one_folder_per_sink_table(spark, tmp_path):
    facts = spark.createDataFrame([(1, "cart_info", "dwd_cart_info", '{"id":1}'),
                                   (2, "favor_info", "dwd_favor_info", '{"id":2}')],
                                  "seq bigint, source_table string, sink_table string, data string")
    root = str(tmp_path / "facts")
    files.write_routed(facts, root)
    assert sorted(d for d in os.listdir(root) if d.startswith("sink_table=")) == [
        "sink_table=dwd_cart_info", "sink_table=dwd_favor_info"]
    back = spark.read.text(os.path.join(root, "sink_table=dwd_cart_info")).first()["value"]
    assert back == '{"id":1}'


def test_archive_keeps_lines_per_day(spark, tmp_path):
    # Made-up raw lines for the test, one with a carriage return kept inside.
    rows = spark.createDataFrame([("2024-03-08", '{"a":1}\r'), ("2024-03-09", "not json")], "dt string, line string")
    root = str(tmp_path / "archive")
    files.archive_lines(rows, root)
    day = spark.read.text(os.path.join(root, "dt=2024-03-09")).collect()
    assert [r["value"] for r in day] == ["not json"]


def test_snapshot_publish_switches_atomically(spark, tmp_path):
    root = str(tmp_path / "dim")
    assert files.read_snapshot(spark, root, "pk string") .count() == 0
    files.publish_snapshot(spark.createDataFrame([("1",)], "pk string"), root, "1")
    files.publish_snapshot(spark.createDataFrame([("1",), ("2",)], "pk string"), root, "2")
    assert files.current_snapshot_version(spark, root) == "2"
    assert files.read_snapshot(spark, root).count() == 2


def test_report_append_drops_helper_columns(spark, tmp_path):
    path = str(tmp_path / "report")
    df = spark.createDataFrame([("a", 1, [7])], "stt string, ct bigint, order_ids array<bigint>")
    files.append_report(df, path, exclude=("order_ids",))
    files.append_report(df, path, exclude=("order_ids",))
    back = spark.read.parquet(path)
    assert back.columns == ["stt", "ct"] and back.count() == 2


def test_report_store_takes_corrections(spark, tmp_path):
    path, schema, keys = str(tmp_path / "report"), "stt string, ch string, ct bigint, ts bigint", ("stt", "ch")

    def run(*rows):
        days = files.upsert_report(spark.createDataFrame([(*r, 1_000 + len(written)) for r in rows], schema), path, keys)
        written.append(days)
        return days, sorted((r["stt"], r["ch"] or "", r["ct"]) for r in spark.read.parquet(path).collect())

    written = []
    first = [("2024-03-08 00:00:00", None, 5), ("2024-03-08 00:00:00", "x", 2), ("2024-03-09 00:00:00", "x", 7)]
    assert run(*first) == (["2024-03-08", "2024-03-09"], [("2024-03-08 00:00:00", "", 5), ("2024-03-08 00:00:00", "x", 2), ("2024-03-09 00:00:00", "x", 7)])
    made = {f: os.path.getmtime(f) for f in map(str, tmp_path.rglob("*.parquet"))}
    assert run(*first)[0] == [] and {f: os.path.getmtime(f) for f in map(str, tmp_path.rglob("*.parquet"))} == made
    # More data for one row, a new key, and a row that the run does not have.
    assert run(("2024-03-08 00:00:00", None, 9), ("2024-03-08 00:00:05", None, 1), first[2]) == (
        ["2024-03-08"], [("2024-03-08 00:00:00", "", 9), ("2024-03-08 00:00:00", "x", 2), ("2024-03-08 00:00:05", "", 1), ("2024-03-09 00:00:00", "x", 7)])


def test_text_folders_take_less_space_than_their_lines(spark, tmp_path):
    line = "the same made-up line again " * 4
    rows = spark.range(5_000).select(F.lit("2024-03-08").alias("dt"), F.lit(line).alias("line"))
    root = str(tmp_path / "archive")
    files.archive_lines(rows, root)
    assert spark.read.text(root).filter(F.col("value") == line).count() == 5_000
    stored = sum(f.stat().st_size for f in (tmp_path / "archive").rglob("part-*"))
    assert stored < 5_000 * len(line) / 10
