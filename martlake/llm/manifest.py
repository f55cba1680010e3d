"""A Merkle manifest of a dataset: one digest for all records, and for each record the proof that it belongs.

The records of a tree lie in a fixed order.  Two neighbours' digests give the digest above
them, up to the tree's top; the tops of all trees, in the order of the trees' names, give the
root in the same way.  A level whose number of nodes is odd ends with a node on its own.

2**levels neighbours form a superblock.  Superblocks are first reduced to their tops, and these
again, until a tree is left with one node.  On the way back each superblock meets the one outer
node that stands for it: what lies beside the path from its top to the root.  The task that has
both finishes the levels inside, completes every node's proof and folds it.  No task holds more
than one superblock, whatever the size of a tree.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.layout import lay_out
from martlake.session import new_work_dir

_NODE = "id string, tree string, pos long, size long, digest string, current string"
_PROVED = "id string, tree string, pos long, digest string, proof array<string>, subroot string, root string, folded string"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order: each its length in bytes, a colon and its value, or a dash if null."""
    def written(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)).cast("binary"), 256)


def build_manifest(records: DataFrame, id_column: str, tree: str, digest: Column, current: Column | None = None, levels: int = 12) -> DataFrame:
    """(id, leaf, subroot, root, proof, folded) for every record; records lie in the order of their ids.

    ``digest`` is the recorded digest of a row and ``current`` that of the same record as it is now
    (default: unchanged).  ``folded`` is the root that follows from ``current`` and the proof: it
    equals ``root`` exactly if the record is as recorded.

    A proof lists what lies beside the way to the root, from the bottom: "L" or "R" (the side) and
    a digest, or "" where a node is on its own.  Null is a tree of its own and comes first; so does
    a null id.  2**levels leaves are one task's work.  Repeated rows are separate leaves; an empty table has an empty manifest.
    """
    spark = records.sparkSession
    at = new_work_dir(spark, "leaves")
    name = F.col(tree).cast("string")
    records.select(F.col(id_column).alias("key"), F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
                   digest.alias("digest"), (digest if current is None else current).alias("current")).write.parquet(at)
    leaves, largest = _placed(spark.read.parquet(at), "key", "digest")
    leaves = leaves.withColumn("id", F.col("key").cast("string"))
    proved = _prove(leaves, largest, levels, lambda subroots: _join_trees(subroots, levels))
    return proved.select(F.col("id").cast(records.schema[id_column].dataType).alias("id"), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded")


def _placed(nodes: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Number each tree's nodes (pos, from 0), add their number (size), and find the largest tree."""
    spark = nodes.sparkSession
    at = new_work_dir(spark, "nodes")
    nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).write.parquet(at)
    placed = lay_out(spark.read.parquet(at), "tree", "part", list(order), F.lit(1)).withColumnsRenamed({"before": "pos", "total": "size"})
    return placed, spark.read.parquet(at).groupBy("tree").count().agg(F.max("count")).first()[0] or 0


def _above(size: int, levels: int) -> int:
    """How many superblocks so many nodes form."""
    return -(-size // (1 << levels))


def _prove(nodes: DataFrame, largest: int, levels: int, beyond: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give every node its proof; ``beyond`` proves the nodes that are left, one for each tree."""
    spark = nodes.sparkSession
    nodes = nodes.select("id", "tree", "pos", "size", "digest", "current", F.shiftright("pos", levels).alias("block"))
    at = new_work_dir(spark, "tops")
    nodes.groupBy("tree", "block").applyInPandas(
        lambda block: _top(block, levels), _NODE).write.parquet(at)
    tops = spark.read.parquet(at)
    outer = beyond(tops) if largest <= 1 << levels else _prove(tops, _above(largest, levels), levels, beyond)
    return nodes.groupBy("tree", "block").cogroup(
        outer.withColumn("block", F.col("pos")).groupBy("tree", "block")).applyInPandas(
        lambda block, top: _finish(block, top, levels), _PROVED)


def _join_trees(subroots: DataFrame, levels: int) -> DataFrame:
    """The proofs of the trees' tops, which form one more tree."""
    named = subroots.select(F.col("tree").alias("id"), F.lit("").alias("tree"), "digest", "current")
    placed, number = _placed(named, "id")
    return _prove(placed, number, levels, _roots).select(
        F.lit(None).cast("string").alias("id"), F.col("id").alias("tree"), F.lit(0).cast("long").alias("pos"), "digest", "proof",
        F.col("digest").alias("subroot"), "root", "folded")


def _roots(tops: DataFrame) -> DataFrame:
    """The root itself: nothing lies beside or above it."""
    return tops.select("id", "tree", "pos", "digest", F.array().cast("array<string>").alias("proof"),
                       F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.col("digest").alias("folded"))


def joined(*digests: str) -> str:
    """The digest above neighbouring digests."""
    return sha256("".join(digests).encode()).hexdigest()


def rows_of(digests: list[str], size: int, levels: int) -> list[list[str]]:
    """The digests of a superblock level by level, in a tree that has ``size`` nodes on the lowest one."""
    rows = [digests]
    while size > 1 and len(rows) <= levels:
        below = rows[-1]
        rows.append([joined(*below[i:i + 2]) for i in range(0, len(below), 2)])
        size = (size + 1) // 2
    return rows


def fold(digest: str, proof: list[str]) -> str:
    """The root that follows from a digest and its proof."""
    for step in proof:
        digest = joined(step[1:], digest) if step.startswith("L") else joined(digest, step[1:])
    return digest


def _top(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    block = block.sort_values("pos")
    size = int(block["size"].iloc[0])
    top = rows_of(block["digest"].tolist(), size, levels)[-1][0]
    return pd.DataFrame({"id": [None], "tree": block["tree"].iloc[:1].tolist(), "pos": block["block"].iloc[:1].tolist(),
                         "size": [_above(size, levels)], "digest": [top], "current": [top]})


def _finish(block: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Complete the proofs of a superblock's nodes with what its outer node has, and fold them."""
    block = block.sort_values("pos")
    beyond = list(outer["proof"].iloc[0])
    rows = rows_of(block["digest"].tolist(), int(block["size"].iloc[0]), levels)[:-1]
    proofs = []
    for place in range(len(block)):
        proof = []
        for row in rows:
            beside = place ^ 1
            proof.append(("L" if beside < place else "R") + row[beside] if beside < len(row) else "")
            place >>= 1
        proofs.append(proof + beyond)
    return pd.DataFrame({
        "id": block["id"], "tree": block["tree"], "pos": block["pos"], "digest": block["digest"], "proof": proofs,
        "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0],
        "folded": [fold(own, proof) for own, proof in zip(block["current"], proofs, strict=True)]})
