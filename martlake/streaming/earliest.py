"""The earliest record of each key on a stream, such as a device's first event.

A record can arrive after a later one, so a key's earliest record is certain only once the watermark
has passed its time.  All other records are certain at once: something came before them.

Spark's own aggregation keeps the state, one small row for each key.  It combines records before it
shuffles them, so a key with a large share of all records does not load one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.logs import first_seq
from ..sinks.batches import Notes, write_batch
from .stage import BATCH_COLUMN


def earliest_by_key(staged: DataFrame, *keys: Column) -> DataFrame:
    """The earliest ``seq`` and ``ts`` of every key, the latest ``ts``, and the last batch of the stage that had the key."""
    return staged.groupBy(*keys).agg(first_seq().alias("seq"), F.min("ts").alias("ts"), F.max("ts").alias("latest"),
                                     F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


@dataclass
class EarliestRecords:
    """``foreachBatch`` on the updates of :func:`earliest_by_key` that passes on the staged records themselves.

    ``publish`` gets the records that are certain, with ``first`` telling whether they are their key's
    earliest, and the batch id.  Earliest records that are not certain yet are held under ``root`` until
    a later batch.  ``keys`` gives the key columns of a record by their names in the updates; records
    with a NULL in the first of them are never ``first``.  A batch that is tried again does the same again.
    """

    stage_path: str
    schema: StructType
    root: str
    delay_ms: int
    keys: dict[str, Column]
    publish: Callable[[DataFrame, int], None]

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark, notes = updates.sparkSession, Notes(f"{self.root}/done")
        before = notes.last(spark, before=batch_id)
        updates = updates.persist()
        try:
            latest, staged = updates.agg(F.max("latest"), F.max(BATCH_COLUMN)).first()
            if staged is None:
                return
            new = range(before["staged"] + 1 if before else 0, staged + 1)
            rows = spark.read.schema(self.schema).parquet(*[f"{self.stage_path}/{BATCH_COLUMN}={k}" for k in new])
            earliest = updates.select(*self.keys, "seq", "ts")
            if before:
                latest = max(latest, before["latest"])
                held = spark.read.schema(self.schema).parquet(f"{self.root}/held/{BATCH_COLUMN}={before['number']}")
                rows = rows.unionByName(held)
                # What the watermark had passed before is published; a held record gives way to an earlier one.
                earliest = (earliest.filter(F.col("ts") > before["latest"] - self.delay_ms)
                            .unionByName(held.select(*[key.alias(name) for name, key in self.keys.items()], "seq", "ts"))
                            .groupBy(*self.keys).agg(first_seq().alias("seq"), F.min("ts").alias("ts")))
            certain = earliest.filter(F.col(next(iter(self.keys))).isNotNull()).select(
                "seq", (F.col("ts") <= latest - self.delay_ms).alias("__certain"))
            told = rows.join(certain.hint("shuffle_hash"), "seq", "left").filter(F.coalesce("__certain", F.lit(True)))
            self.publish(told.withColumn("first", F.col("__certain").isNotNull()).drop("__certain"), batch_id)
            write_batch(rows.join(certain.filter(~F.col("__certain")), "seq", "left_semi"), f"{self.root}/held", batch_id)
            notes.add(spark, batch_id, staged=staged, latest=latest)
        finally:
            updates.unpersist()
