"""Exact search for the vectors with the highest integer inner products, by MaxScore.

A query's terms are the dimensions of its vector.  Within a shard each term has an upper
bound on what it can add to a score.  The weakest terms, which together cannot lift a
vector to the query's current k-th best score, are non-essential: only the components of
essential terms are traversed, for queries with similar ones at a time, and the others are looked
up only for vectors that can still compete.  Each shard returns its best k per query, and the
shards' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 2048  # vectors scored at once
BLOCK = 1024  # queries scored at once
ALIKE = 64  # queries with similar essential terms that traverse the vectors together
_NONE = -np.inf


def quantised(vectors: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """(id, v): each component as floor(scale * x).

    Vectors that are null, or that hold a null or non-finite component, are left out.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull()).where(~bad).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, max_queries: int = 50_000) -> DataFrame:
    """The k best vectors for each query: (query_id, rank, vec_id, score).

    Both inputs are (id, v) as from quantised(); a query's own id is no candidate for it, ties
    go to the smaller id, and missing trailing components count as 0.  A repeated query id
    counts once.  Queries are sent to the workers in blocks of about ``max_queries``; more
    queries mean more passes over the vectors, not larger blocks.
    """
    queries = queries.dropDuplicates(["id"])
    number, width = queries.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    passes = max(1, -(-number // max_queries))
    found = reduce(DataFrame.unionAll, (
        _pass(vectors, queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == p), width, k) for p in range(passes)))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _pass(vectors: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    rows = queries.orderBy("id").toPandas()
    block = rows["id"].to_numpy(np.int64), _matrix(pa.array(rows["v"], pa.list_(pa.int64())), width)
    shared = vectors.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms = shared.value
        shard = [Best(ids[i:i + BLOCK], terms[i:i + BLOCK], k) for i in range(0, len(ids), BLOCK)]
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                own = part.column("id").to_numpy(), _matrix(part.column("v"), width)
                for best in shard:
                    best.add(*own)
        for best in shard:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.found], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` integers; shorter lists are filled with 0, components past the width meet no query term."""
    lengths = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == width * len(lists) and (lengths == width).all():
        return flat.reshape(len(lists), width)
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), lengths)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[column < width], column[column < width]] = flat[column < width]
    return out


class Best:
    """The best k vectors so far for each query of a block."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, k: int) -> None:
        self.ids, self.terms, self.k = ids, terms, k
        self.bar = np.full(len(ids), _NONE)  # the k-th best score so far
        self.traversed = self.possible = 0  # components read for queries, and all there were
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, vec_ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(vec_ids) or not len(self.ids):
            return
        limit = float(np.abs(self.terms).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
        kind = np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64  # each of them exact here
        terms, across = self.terms.astype(kind), vectors.astype(kind).T
        bounds = np.maximum(0, np.maximum(terms * across.max(1), terms * across.min(1))).astype(np.float64)
        weakest = np.argsort(bounds, axis=1)
        together = np.cumsum(np.take_along_axis(bounds, weakest, 1), axis=1)
        idle = np.zeros(terms.shape, bool)  # the non-essential terms
        np.put_along_axis(idle, weakest, together < self.bar[:, None], 1)
        scores = self._traversed(np.where(idle, 0, terms), ~idle, across)
        reach = self.bar - np.where(idle, bounds, 0).sum(1)
        query, column = np.nonzero((scores >= reach[:, None]) & (self.ids[:, None] != vec_ids))
        others = np.where(idle, terms, 0)
        if len(query) * 8 > scores.size:  # most still compete: look the other terms up for all of them
            exact = (scores + self._traversed(others, idle & (terms != 0), across))[query, column]
        else:
            exact = scores[query, column]
            for at in range(0, len(query), 1 << 16):
                some = slice(at, at + (1 << 16))
                exact[some] += np.einsum("ij,ij->i", others[query[some]], across.T[column[some]])
        good = exact >= self.bar[query]
        self._keep(self.ids[query[good]], vec_ids[column[good]], exact[good].astype(np.int64))

    def _traversed(self, terms: np.ndarray, used: np.ndarray, across: np.ndarray) -> np.ndarray:
        """Sums over the used terms; terms that no query of a group uses are not touched."""
        scores = np.empty((len(terms), across.shape[1]), terms.dtype)
        alike = np.lexsort(used[:, np.argsort(used.sum(0))].T) if used.size else np.arange(len(terms))
        for start in range(0, len(alike), ALIKE):
            group = alike[start:start + ALIKE]
            some = np.flatnonzero(used[group].any(0))
            scores[group] = terms[np.ix_(group, some)] @ across[some]
            self.traversed += len(group) * len(some) * across.shape[1]
        self.possible += terms.size * across.shape[1]
        return scores

    def _keep(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec, score = (np.concatenate(x) for x in zip(self.found, (query, vec, score), strict=True))
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = tuple(x[rank < self.k] for x in (query, vec, score))
        last = rank == self.k - 1
        self.bar[np.searchsorted(self.ids, query[last])] = score[last]
