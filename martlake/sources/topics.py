"""Readers for topics (streams of JSON text) and for relational stores.

In production the raw inputs arrive on Kafka topics; offline, a topic is a
folder of text or Parquet files with the same ``value`` column, so every job
can be replayed from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


MAX_PARTITIONS = 4096  # of a topic


def read_kafka_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                      starting_offsets: str = "latest") -> DataFrame:
    """Committed messages of one or many topics as a stream: topic, value (text), seq.

    ``seq`` joins offset and partition, so it is unique in a topic and grows within each partition.
    Needs the Kafka connector on the classpath.  ``read_committed`` skips
    records of aborted producer transactions.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .option("kafka.isolation.level", "read_committed")
           .load())
    return raw.select("topic", F.col("value").cast("string").alias("value"), (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("seq"))


def read_text_topic(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """A topic kept as text files: one ``value`` per line."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path)


def read_json_topic(spark: SparkSession, path: str, schema: StructType | str, stream: bool = False) -> DataFrame:
    """A topic of JSON lines read with a declared schema (never inferred)."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).json(path)


def json_table(topic: DataFrame, schema: StructType | str, event_time=None, view_name: str | None = None,
               value_col: str = "value") -> DataFrame:
    """A JSON topic as a typed table: the declared fields of each value, plus ``et`` when
    ``event_time`` (a column expression over those fields) is given; registered as a
    temporary view for SQL when ``view_name`` is given.  Works on batch and streaming frames.
    """
    typed = topic.select(F.from_json(F.col(value_col), schema).alias("__v")).select("__v.*")
    if event_time is not None:
        typed = typed.withColumn("et", event_time)
    if view_name:
        typed.createOrReplaceTempView(view_name)
    return typed


def read_table_stream(spark: SparkSession, path: str, schema: StructType | str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              where: str | None = None, properties: dict | None = None) -> DataFrame:
    """A relational table as a DataFrame, read in parallel ranges of ``partition_column``.

    ``where`` is pushed to the database as part of the query, so only the
    wanted rows (for example the dimension rows of a batch's keys) travel.
    """
    if partition_column and (lower_bound is None or upper_bound is None):
        raise ValueError("a partition column needs a lower and an upper bound")
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("query", f"SELECT * FROM {table} WHERE {where}") if where else reader.option("dbtable", table)
    if partition_column:
        if where:
            reader = (spark.read.format("jdbc").option("url", url)
                      .option("dbtable", f"(SELECT * FROM {table} WHERE {where}) filtered"))
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
