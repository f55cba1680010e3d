"""Writers for the warehouse's outputs.

* Topics (detail streams such as the page detail stream) are written as keyless
  compact JSON values; on a cluster with the Kafka connector the same frame goes
  to :func:`write_kafka`.
* Routed facts go to one stream per ``sink_table``.
* Raw log lines are archived as compressed text, one folder per arrival day.
* Reports are appended to a report store (Parquet, or a JDBC table), or brought up to date in it.
* Dimensions are published as whole snapshots behind a pointer file, so readers
  see either the old or the new snapshot, never a mix.

Every writer takes its target path or URL as an argument.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir

REPORT_FLUSH_ROWS = 1024
# Text folders are compressed; Spark's readers see the same lines.
TEXT_COMPRESSION = "gzip"


def as_json_values(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows as compact JSON text in ``value`` (NULL fields left out), with an optional ``key``."""
    cols = [F.to_json(F.struct(*[F.col(c) for c in df.columns if c != key])).alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as keyless JSON lines to a topic folder."""
    as_json_values(df).write.mode(mode).text(path, compression=TEXT_COMPRESSION)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write rows as keyless JSON values to a Kafka topic (needs the Kafka connector on the classpath).

    Spark's Kafka sink is at-least-once; consumers that need exactly-once
    dedupe on the record's own id (``seq``).
    """
    (as_json_values(df).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def write_routed(facts: DataFrame, root: str, mode: str = "append") -> None:
    """Write each fact record's payload to the stream named by its ``sink_table`` (one
    JSON-lines folder per sink table under ``root``), as the fact topics carry it."""
    facts.select("sink_table", F.col("data").alias("value")).write.mode(mode).partitionBy("sink_table").text(
        root, compression=TEXT_COMPRESSION)


def archive_lines(rows: DataFrame, root: str, mode: str = "append") -> None:
    """Write raw lines unchanged as text, one folder per arrival day (``dt=yyyy-MM-dd``)."""
    rows.select("dt", "line").write.mode(mode).partitionBy("dt").option("lineSep", "\n").text(root, compression=TEXT_COMPRESSION)


def append_report(df: DataFrame, path: str, exclude: tuple = ()) -> None:
    """Append report rows to a Parquet report store, leaving helper columns out."""
    df.drop(*exclude).write.mode("append").parquet(path)


def upsert_report(df: DataFrame, path: str, keys: tuple, made_at: str = "ts") -> list[str]:
    """Bring a report store up to date with recomputed rows; returns the days rewritten.

    A row takes the place of the stored one with the same keys, rows with new keys are added and all others
    stay.  The store has a folder for each day of ``stt``; only days with a difference other than in
    ``made_at``, the time a row was made, are rewritten, so an unchanged run changes nothing.
    """
    spark, day = df.sparkSession, "day"
    new_at = new_work_dir(spark, "report-new")
    df.withColumn(day, F.substring("stt", 1, 10)).write.parquet(new_at)
    new = spark.read.parquet(new_at)
    stored = (spark.read.schema(new.schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], new.schema)).select(*new.columns)
    # One row for each day of the report.
    days = sorted(r[0] for r in new.drop(made_at).exceptAll(stored.drop(made_at)).select(day).distinct().collect())
    if days:
        new, stored = (rows.filter(F.col(day).isin(days)) for rows in (new, stored))
        same_keys = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
        kept = stored.join(new.select(*[F.col(k).alias(f"__{k}") for k in keys]), same_keys, "left_anti")
        merged_at = new_work_dir(spark, "report-merged")
        kept.unionByName(new).write.partitionBy(day).parquet(merged_at)
        (spark.read.schema(new.schema).parquet(merged_at).repartition(day).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path))
    return days


def append_report_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       exclude: tuple = ()) -> None:
    """Append report rows to a JDBC table in batches of 1,024 rows."""
    (df.drop(*exclude).write.mode("append").option("batchsize", REPORT_FLUSH_ROWS)
     .jdbc(url, table, properties=properties or {}))


# ---------------------------------------------------------------- published snapshots

def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.mkdirs(p)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster file system (rename into place)."""
    fs, p = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.delete(p, False)
    fs.rename(tmp, p)


def read_small_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def publish_snapshot(df: DataFrame, root: str, version: str, partition_by: tuple = ()) -> str:
    """Write ``df`` as snapshot ``version`` under ``root`` and make it the current one.

    The data is written completely first; only then does a new pointer file appear in
    ``root/_current``.  Readers follow the pointer with the highest number and none is ever
    replaced, so at every moment, also after a crash, they see the old snapshot or the new one.
    Rewriting an existing version is idempotent.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/v={version}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    number = max(_pointer_numbers(spark, root), default=0) + 1
    write_small_text(spark, f"{root.rstrip('/')}/_current/{number:012d}", json.dumps({"version": version, "path": path}))
    return path


def _pointer_numbers(spark: SparkSession, root: str) -> list[int]:
    folder = f"{root.rstrip('/')}/_current"
    if not path_exists(spark, folder):
        return []
    fs, p = file_system(spark, folder)
    return [int(name) for st in fs.listStatus(p) if (name := st.getPath().getName()).isdigit()]


def _current_snapshot(spark: SparkSession, root: str) -> dict | None:
    numbers = _pointer_numbers(spark, root)
    return json.loads(read_small_text(spark, f"{root.rstrip('/')}/_current/{max(numbers):012d}")) if numbers else None


def current_snapshot_version(spark: SparkSession, root: str) -> str | None:
    current = _current_snapshot(spark, root)
    return current["version"] if current else None


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (none when it does not exist)."""
    if not path_exists(spark, path):
        return []
    fs, p = file_system(spark, path)
    return [str(st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory()]


def current_snapshot_path(spark: SparkSession, root: str) -> str | None:
    current = _current_snapshot(spark, root)
    return current["path"] if current else None


def read_snapshot(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The current snapshot under ``root``; ``schema`` gives an empty frame when none is published yet."""
    path = current_snapshot_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(path)
