"""Mix the sources of a corpus to target weights, repeating small sources a bounded number of times.

The mix is made of blocks of equally many words.  Sainte-Laguë's rule gives each block to the
source with the highest quotient of its target and 1, 3, 5, ... for the blocks it already has.
The first blocks given fill the first shard, and so on; so each source has a whole number of
blocks in each shard, and the mix keeps to its targets from the first shard to any later one.

A seed puts the documents of each source in order and so decides what its blocks hold.  A shard
takes the next blocks of each source; after the last document the first one follows again.
Documents therefore stay whole, but for those at the edge of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.layout import lay_out
from martlake.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """How many words a text has; none if it is null."""
    each = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", ".")
    return F.when(F.col(text).rlike(WORD), F.length(each)).otherwise(0).cast("long")


def target_sizes(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Share the sum of the sizes by weight; no source gets over ``most`` times its size, the others share the rest."""
    targets, open_ = np.zeros(len(sizes)), (weights > 0) & (sizes > 0)
    left = float(sizes.sum())
    while open_.any():
        shares = np.where(open_, left * weights / weights[open_].sum(), 0.0)
        full = open_ & (shares > most * sizes)
        if not full.any():
            return targets + shares
        targets[full] = most * sizes[full]
        left -= targets[full].sum()
        open_ &= ~full
    return targets


def apportion(targets: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Sainte-Laguë: seats one by one to the highest quotient target / (2 * won + 1), none beyond a source's limit.

    Of equal quotients the first comes first.  Rounding the shares gives the outcome for about as
    many seats; at most one step per source then leads to the exact number.
    """
    seats = min(seats, int(limits[targets > 0].sum()))
    if not seats:
        return np.zeros(len(targets), np.int64)
    won = np.minimum(np.floor(targets * (seats / targets.sum()) + 0.5).astype(np.int64), limits)
    while won.sum() < seats:
        won[np.argmax(np.where(won < limits, targets / (2 * won + 1), -1.0))] += 1
    while won.sum() > seats:
        last = np.where(won > 0, targets / np.maximum(2 * won - 1, 1), np.inf)[::-1]
        won[len(won) - 1 - np.argmin(last)] -= 1
    return won


def mix_sources(docs: DataFrame, weights: dict[str | None, float], shards: int = 40, most_repeats: int = 3, most_block_words: int = 1024,
                seed: int = 0, text: str = "text", source: str = "source", id_column: str = "doc_id") -> DataFrame:
    """(id, source, size, source_size, target, parts): what a mix as large as the corpus takes of each document.

    ``parts`` lists (shard, first, words): the words of the document, from ``first`` (0 is its first
    word), that a shard takes.  No word is taken more than ``most_repeats`` times.  A source without a
    weight takes no part.  Blocks are smaller than ``most_block_words`` where the smallest target would
    else have fewer than 200.  Null texts and texts without words have no parts; repeated rows are
    documents of their own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    at = new_work_dir(spark, "sizes")
    docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"),
                F.xxhash64(F.lit(seed), id_column, text).alias("place")).write.parquet(at)
    sized = spark.read.parquet(at)
    # one row for each source, as the weights have
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy("source").collect()
    sizes = np.array([row["size"] for row in found], np.int64)
    targets = target_sizes(sizes, np.array([weights.get(row["source"], 0.0) for row in found]), most_repeats)
    words = int(max(1, min(most_block_words, targets[targets > 0].min(initial=200 * most_block_words) // 200)))
    blocks, limits = int(sizes.sum()) // words, most_repeats * sizes // words
    edges = np.array([apportion(targets, blocks * k // shards, limits) for k in range(shards + 1)]) * words
    plan = spark.createDataFrame(
        [(_key(row["source"]), float(t), own.tolist()) for row, t, own in zip(found, targets, edges.T, strict=True)],
        "source_key string, target double, edges array<long>")

    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    laid = lay_out(sized.withColumns({"source_key": key, "part": F.shiftright("place", 52)}),
                   "source_key", "part", ["place", "id", "size"], F.col("size"))
    return laid.join(F.broadcast(plan), "source_key").select(
        "id", "source", "size", F.col("total").alias("source_size"), "target", _parts(shards, most_repeats).alias("parts"))


def _key(source: str | None) -> str:
    return "" if source is None else "=" + source


def _parts(shards: int, most_repeats: int) -> Column:
    """The stretches that the shards take of a document, each time its source comes round."""
    def in_shard(begin: Column, shard: Column) -> Column:
        first = F.greatest(F.get("edges", shard), begin)
        return F.struct(shard.alias("shard"), (first - begin).alias("first"),
                        (F.least(F.get("edges", shard + 1), begin + F.col("size")) - first).alias("words"))

    def in_round(turn: Column) -> Column:
        begin = F.col("before") + turn * F.col("total")
        taken = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: (F.get("edges", k) < begin + F.col("size")) & (F.get("edges", k + 1) > begin))
        return F.transform(taken, lambda shard: in_shard(begin, shard))

    rounds = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), in_round))
    return F.filter(rounds, lambda part: part["words"] > 0)


def shard_texts(docs: DataFrame, mixed: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(shard, id, text): the texts of the mix, from documents with unique ids; cut texts have one space between words."""
    parts = mixed.select("id", "size", F.explode("parts").alias("part"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), (F.col("part.first") + 1).cast("int"), F.col("part.words").cast("int")), " ")
    return parts.join(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "id").select(
        "part.shard", "id", F.when(F.col("part.words") == F.col("size"), F.col("text")).otherwise(cut).alias("text"))
