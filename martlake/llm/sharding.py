"""Contiguous shards whose largest size is as small as whole groups allow.

Groups of equal texts stay together.  They are laid out in the order of their text's hash,
and consecutive groups form a shard.  A capacity is feasible if filling shards one after the
other, each up to that capacity, needs no more shards than asked for; a binary search finds
the smallest feasible capacity, and the greedy fill at that capacity gives the cuts.

A group over the average size of a shard gets a shard of its own.  It sets the largest size in any
case, and the other shards then stay near equal beside it.

The driver never holds the groups.  It sees the layout through a bounded number of
intervals, searches with the bounds they give, and has the intervals in which a cut may lie
divided further until the answer is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.session import new_work_dir

def text_size(text: str = "text", overhead: int = 16) -> Column:
    """UTF-8 bytes of the text (none for null) and a fixed overhead per row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def group_key(text: str = "text") -> Column:
    """Where the group of a text lies in the layout; null counts as the empty text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def assign_shards(docs: DataFrame, shards: int, text: str = "text", id_column: str = "doc_id", max_cells: int = 100_000) -> DataFrame:
    """(id, size, text_crc32, shard, slot): every row in one of ``shards`` shards of near equal size.

    ``slot`` numbers a shard's rows from 0 without gaps.  Rows with a null text form the group of
    the empty text; a repeated row is placed each time it occurs, in the same shard.
    """
    rows = docs.select(F.col(id_column).alias("id"), text_size(text).alias("size"),
                       F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"), group_key(text).alias("key"))
    groups_at = new_work_dir(docs.sparkSession, "groups")
    rows.groupBy("key").agg(F.sum("size").alias("size")).write.parquet(groups_at)
    groups = docs.sparkSession.read.parquet(groups_at)
    alone = over_average(groups, shards)
    cuts = smallest_cuts(groups.where(~F.col("key").isin(alone)), shards - len(alone), max_cells)
    shard = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c <= F.col("key"))) if cuts else F.lit(0)
    for k, key in enumerate(alone):
        shard = F.when(F.col("key") == key, shards - 1 - k).otherwise(shard)
    return number_slots(rows.withColumn("shard", shard).drop("key"))


def over_average(groups: DataFrame, shards: int) -> list[int]:
    """The keys of the groups that are larger than an equal share of what is left for each other shard."""
    left, found = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], []
    for row in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if row["size"] * (shards - len(found)) <= left:
            break
        found.append(row["key"])
        left -= row["size"]
    return found


def smallest_cuts(groups: DataFrame, shards: int, max_cells: int = 100_000) -> list[int]:
    """The first key of every shard but the first, from groups of (key, size)."""
    spark = groups.sparkSession
    ends_at = new_work_dir(spark, "ends")
    groups = groups.withColumn("block", F.shiftright("key", 52))  # 4096 stretches of the order
    blocks = groups.groupBy("block").agg(F.sum("size").alias("sum")).withColumn("before", F.coalesce(
        F.sum("sum").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    groups.join(F.broadcast(blocks), "block").select(
        "key", (F.sum("size").over(Window.partitionBy("block").orderBy("key")) + F.col("before")).alias("end")).write.parquet(ends_at)
    ends = spark.read.parquet(ends_at)  # where each group ends in the layout
    total, most = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    if not total:
        return []

    low, high = max(most, -(-total // shards)), most + -(-total // shards)
    windows = [(0, total)]
    while True:
        cells = _cells(ends, windows, max_cells)
        low = _first(low, high, lambda c: fill(cells, c, total, shards, True)[-1] == total)
        high = _first(low, high, lambda c: fill(cells, c, total, shards, False)[-1] == total)
        nearest, furthest = fill(cells, low, total, shards, False), fill(cells, high, total, shards, True)
        if low == high and nearest == furthest:
            break
        # a cut lies between where the smallest capacity may put it and where the largest may
        windows = _joined(list(zip(nearest, furthest, strict=True)))
    inner = sorted({x for x in nearest if x < total})
    return sorted(row["key"] + 1 for row in ends.where(F.col("end").isin(inner)).collect()) if inner else []


def _cells(ends: DataFrame, windows: list[tuple[int, int]], max_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last end in each of about ``max_cells`` intervals that cover the windows."""
    width = max(1, -(-sum(b - a for a, b in windows) // max_cells))
    inside = F.lit(False)
    for a, b in windows:
        inside |= F.col("end").between(a, b)
    cells = ends.where(inside).groupBy(F.expr(f"end div {width}").alias("cell")).agg(
        F.min("end").alias("first"), F.max("end").alias("last")).toPandas().sort_values("first")
    return cells["first"].to_numpy(np.int64), cells["last"].to_numpy(np.int64)


def fill(cells: tuple[np.ndarray, np.ndarray], capacity: int, total: int, shards: int, hopeful: bool) -> list[int]:
    """Where each shard ends if it takes whole groups up to the capacity; the last end is ``total`` if all fit.

    Where an interval hides the true end, a hopeful fill takes the furthest possible one, else the nearest.
    """
    first, last = cells
    ends, at = [], 0
    for _ in range(shards):
        reach = at + capacity
        if reach >= total:
            at = total
        else:
            k = int(np.searchsorted(first, reach, side="right")) - 1
            known = int(last[k]) if last[k] <= reach else reach if hopeful else int(first[k])
            at = max(at, known)
        ends.append(at)
    return ends


def _first(low: int, high: int, feasible: Callable[[int], bool]) -> int:
    """The smallest feasible capacity from low to high; high if none below it is."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


def _joined(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(windows):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def number_slots(rows: DataFrame, per_block: int = 50_000) -> DataFrame:
    """Add ``slot``, a number from 0 without gaps within each shard, in blocks of ids so that no shard is one task."""
    spark = rows.sparkSession
    at = new_work_dir(spark, "shards")
    rows.write.parquet(at)
    rows = spark.read.parquet(at)
    sizes = rows.groupBy("shard").count()
    parts = max(8, -(-(sizes.agg(F.max("count")).first()[0] or 0) // per_block))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    by_part = rows.groupBy("shard", "part").count()
    offsets = by_part.withColumn("offset", F.sum("count").over(
        Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).select(
        "shard", "part", F.coalesce("offset", F.lit(0)).alias("offset"))
    return rows.withColumn("within", F.row_number().over(Window.partitionBy("shard", "part").orderBy("id"))).join(
        offsets, ["shard", "part"]).select(
        "id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("offset") + F.col("within") - 1).cast("long").alias("slot"))
