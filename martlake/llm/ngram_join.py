"""Join documents whose word n-grams overlap: Jaccard similarity over 5-word shingles.

In scripts without spaces, such as Chinese, each character counts as a word.

Texts with the same words are one class and take part once.  Every class gets an LSH
forest: in each of several trees its path is a sequence of MinHash values.  Classes meet in a
tree where their paths share a prefix.  The prefix starts at the full path and is shortened
in all trees together until two texts at the threshold meet with the target probability.
All that meet are then compared exactly, on their whole shingle sets.

A node with many classes is split into blocks, and each pair of blocks is compared by its own
task.  Tasks return counts and links to one member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import bytetext as bt
from martlake.llm.components import connected
from martlake.session import new_work_dir


@dataclass(frozen=True)
class Settings:
    words: int = 5
    threshold: float = 0.8
    trees: int = 16
    longest: int = 12  # MinHash values of a full path
    recall: float = 0.995
    block: int = 200  # classes of a node that one task compares with as many others
    broadcast_ids: int = 2_000_000  # up to so many ids go to all workers, else the join shuffles

    @property
    def depth(self) -> int:
        """The longest prefix at which texts at the threshold meet in some tree with the target recall."""
        depth = self.longest
        while depth > 1 and 1 - (1 - self.threshold ** depth) ** self.trees < self.recall:
            depth -= 1
        return depth


def _shingles(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(row, hashes of the distinct shingles, hash of all words) of each text; fewer words than n make one shingle."""
    held, parts, seen = -1, [], []

    def whole() -> tuple[int, np.ndarray, int]:
        if len(parts) == 1:
            return held, parts[0], seen[0]
        return held, np.unique(np.concatenate(parts)), int(bt.prefix_sums(np.array(seen, np.uint64))[-1])

    for piece in bt.pieces(pc.utf8_lower(texts), overlap=n - 1):
        starts, ends = bt.text_words(piece.data)
        sums = bt.prefix_sums(bt.span_hashes(bt.byte_sums(piece.data), starts, ends))
        bounds = np.searchsorted(starts, piece.starts)
        runs = bt.span_hashes(sums, np.arange(max(0, len(starts) - n + 1)), np.arange(n, max(n, len(starts) + 1)))
        content = bt.span_hashes(sums, bounds[:-1], bounds[1:])
        for k, row in enumerate(piece.rows):
            a, b = int(bounds[k]), int(bounds[k + 1])
            own = np.unique(runs[a:b - n + 1]) if b - a >= n else content[k:k + 1] if b > a else runs[:0]
            if row != held and held >= 0:
                yield whole()
            if row != held:
                held, parts, seen = int(row), [], []
            parts.append(own)
            seen.append(int(content[k]))
    if held >= 0:
        yield whole()


def _paths(sets: list[np.ndarray], settings: Settings) -> np.ndarray:
    """One hash per text and tree: the prefix of the text's MinHash path."""
    values = np.concatenate(sets)
    low = (values >> np.uint64(32)).astype(np.uint32)
    firsts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    random = np.random.default_rng(5)
    paths = np.zeros((len(sets), settings.trees), np.uint64)
    for tree in range(settings.trees):
        for _ in range(settings.depth):
            factor, mask = random.integers(1, 2**31, 2, dtype=np.uint32)
            hashed = (low ^ mask) * (factor * np.uint32(2) + np.uint32(1))
            hashed ^= hashed >> np.uint32(15)
            hashed *= np.uint32(0x2C1B3C6D)
            paths[:, tree] = bt.mixed(paths[:, tree] * np.uint64(31) + np.minimum.reduceat(hashed, firsts))
        paths[:, tree] += np.uint64(tree)
    return bt.mixed(paths)


def _signed(docs: DataFrame, settings: Settings) -> DataFrame:
    """(id, content, nodes): which words a text has, and its node in each tree (none for a text without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple[int, np.ndarray, int]] = []
            size = 0
            for one in _shingles(batch.column("text"), settings.words):
                held.append(one)
                size += len(one[1])
                if size > 100_000:
                    yield written(batch, held)
                    held, size = [], 0
            if held:
                yield written(batch, held)

    def written(batch: pa.RecordBatch, held: list[tuple[int, np.ndarray, int]]) -> pa.RecordBatch:
        full = [k for k, one in enumerate(held) if len(one[1])]
        nodes: list[np.ndarray] = [np.empty(0, np.int64)] * len(held)
        if full:
            for k, path in zip(full, _paths([held[k][1] for k in full], settings).view(np.int64), strict=True):
                nodes[k] = path
        content = np.array([one[2] if len(one[1]) else 0 for one in held], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column("id").take(pa.array([one[0] for one in held])), pa.array(content), pa.array(nodes, pa.list_(pa.int64()))], ["id", "content", "nodes"])

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(sign, "id long, content long, nodes array<long>")


def similar_documents(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per document: (id, class_id, links, copy_of).

    ``docs`` has (id, text).  ``copy_of`` is the smallest id with the same words, ``links`` the number of
    different texts at the threshold or above, and ``class_id`` the smallest id of all documents connected
    by copies and links (its own id for a document alone).  Texts without words, null included, are copies
    of each other; a repeated row is a copy of itself and has the same result.
    """
    spark = docs.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    signed = kept(_signed(docs, settings), "signed")
    texts = signed.groupBy("content").agg(F.min("id").alias("id"), F.first("nodes").alias("nodes"))
    members = kept(texts.select("id", F.explode("nodes").alias("node")), "members")
    # a node that holds the same classes as another is compared once
    nodes = members.groupBy("node").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("who")).where(
        F.col("size") > 1).groupBy("size", "who").agg(F.min("node").alias("node"))
    shared = kept(members.join(nodes.select("node", "size"), "node").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("node", "size"))).alias("nodes")), "shared")
    found = kept(_compared(docs, shared, settings), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(found.where(F.col("id") != F.col("other")).select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = links.join(groups, links["id"] == groups["node"], "left").select(
        F.col("id").alias("copy_of"), "links", F.coalesce("component", "id").alias("class_id"))
    known = texts.select("content", F.col("id").alias("copy_of")).join(classes, "copy_of", "left")
    return signed.select("id", "content").join(known, "content").select(
        "id", F.coalesce("class_id", "copy_of").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copy_of")


def _compared(docs: DataFrame, shared: DataFrame, settings: Settings) -> DataFrame:
    """(id, other, links): for each class and task, the number of links found and the smallest class that they lead to."""
    near = F.broadcast(shared) if shared.count() <= settings.broadcast_ids // settings.trees else shared
    texts = docs.select(F.col("id").cast("long"), "text").join(near, "id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [s.tobytes() for _, s, _ in _shingles(batch.column("text"), settings.words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("nodes"), pa.array(values, pa.binary())], ["id", "nodes", "shingles"])

    members = texts.select("id", "nodes", "text").mapInArrow(sets, "id long, nodes array<struct<node:long,size:long>>, shingles binary").select(
        "id", F.col("nodes.node").alias("nodes"), "shingles", F.explode("nodes").alias("at"))
    blocks = F.ceil(F.col("at.size") / settings.block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    tasks = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        F.xxhash64("at.node", F.least("own", "other"), F.greatest("own", "other")).alias("task"), F.col("at.node").alias("node"),
        (F.col("own") == F.col("other")).alias("within"), "own", "id", "nodes", "shingles")
    ordered = tasks.repartition("task").sortWithinPartitions("task")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ids = batch.column("task").to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]))
            found = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if held and held[0].column("task")[0].as_py() != ids[a]:
                    found.append(links(held))
                    held = []
                held.append(batch.slice(a, b - a))
            yield joined(found)
        if held:
            yield joined([links(held)])

    def links(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(parts)
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)  # a repeated row counts once
        table = table.take(first)
        values = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
        near = similar(values, settings.threshold)
        side = table["own"].to_numpy()
        if not table["within"][0].as_py():
            near &= side[:, None] != side
        earlier: dict[int, list[int]] = {}
        for k, nodes in enumerate(table["nodes"].to_pylist()):
            for node in nodes:
                if node >= table["node"][0].as_py():
                    break
                earlier.setdefault(node, []).append(k)
        for both in earlier.values():  # compared at an earlier node
            if len(both) > 1:
                near[np.ix_(both, both)] = False
        number = near.sum(1)
        some = number > 0
        ids, near = ids[some], near[np.ix_(some, some)] | np.eye(int(some.sum()), dtype=bool)
        least = ids
        while len(ids):  # the smallest id that links lead to within this task
            further = np.where(near, least, np.iinfo(np.int64).max).min(1)
            if (further == least).all():
                break
            least = further
        return ids, least, number[some]

    def joined(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["id", "other", "links"])

    return ordered.mapInArrow(compare, "id long, other long, links long")


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of distinct values have at least the given Jaccard similarity; none with itself."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        common[1] = common[1, ::-1]
    else:
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        use = times[column] > 1
        dense = np.cumsum(times > 1) - 1
        row, column = row[use], dense[column[use]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (start, start + 4096))
            held = np.zeros((len(sets), 4096), np.float32)
            held[row[a:b], column[a:b] - start] = 1
            common += held @ held.T
    near = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(near, False)
    return near
