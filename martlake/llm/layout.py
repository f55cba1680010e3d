"""Rows of large groups laid end to end: where each row begins in its group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lay_out(rows: DataFrame, group: str, part: str, order: list[str], size: Column) -> DataFrame:
    """Add ``before``, the sizes of the rows before this one in its group, and ``total``, those of the whole group.

    ``part`` cuts every group into stretches that follow each other in the order, so that a
    group of any size is spread over many tasks.  Group and part must not be null; part is dropped.
    """
    whole = Window.partitionBy(group)
    earlier = (Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, part).agg(F.sum(size).alias("sum")).select(
        group, part, F.coalesce(F.sum("sum").over(whole.orderBy(part).rowsBetween(*earlier)), F.lit(0)).alias("start"),
        F.sum("sum").over(whole).alias("total"))
    within = F.sum(size).over(Window.partitionBy(group, part).orderBy(*order).rowsBetween(*earlier))
    return rows.withColumn("before", F.coalesce(within, F.lit(0))).join(parts, [group, part]).withColumn(
        "before", F.col("before") + F.col("start")).drop("start", part)
