"""Costly columns that later steps read several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once for each row.

    Spark moves a filter below the columns that it reads and writes their expressions out in it,
    once for every mention; a text is then parsed many times for each row.  It moves no filter below
    an exploded array, so the columns pass through an array of one element.
    """
    one = F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    return df.select("*", F.explode(one).alias("__once")).select("*", "__once.*").drop("__once")
