"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its hashed 2- to 4-byte n-grams, scaled to length 1.  The
texts of a language are clustered, and each cluster's mean direction is a centroid.  A text
gets the language of the centroid with the highest cosine; it is rejected when that cosine is
below what almost all texts of the cluster reach.

Document frequencies are counted over all texts.  Only the clustering uses a sample, of at
most ``max_texts`` texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.llm import bytetext as bt

#: ASCII characters other than letters become spaces.
LETTERS = np.where(bt.NOT_WORD | (np.arange(256) < 58), 32, np.arange(256)).astype(np.uint8)


@dataclass(frozen=True)
class Settings:
    bits: int = 12  # 2**bits hashed n-grams
    sizes: tuple[int, ...] = (2, 3, 4)
    clusters: int = 4  # centroids per language
    max_texts: int = 800  # texts per language that are clustered, at most
    steps: int = 10  # of the clustering
    tail: float = 0.005  # share of a cluster's texts that the rejection distance leaves out


@dataclass(frozen=True)
class Model:
    settings: Settings
    idf: np.ndarray
    centroids: np.ndarray  # one row each, of length 1
    languages: list[str]  # of each centroid
    least: np.ndarray  # cosine below which a text is rejected


def _counts(texts: pa.Array, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, counts of each hashed n-gram): a row for each text or part of a long one."""
    shift, wide = np.uint64(64 - settings.bits), 1 << settings.bits
    for piece in bt.pieces(pc.utf8_lower(texts)):
        data = LETTERS[piece.data]
        sums = bt.byte_sums(data)
        gaps = np.concatenate(([0], np.cumsum(bt.WHITE[data], dtype=np.int32)))
        cells = np.zeros(len(piece.rows) * wide, np.int64)
        part = np.repeat(np.arange(len(piece.rows)) * wide, np.diff(piece.starts))
        for n in settings.sizes:
            if len(data) <= n:
                continue
            at = np.flatnonzero(gaps[n - 1:len(data) - 1] == gaps[1:len(data) - n + 1])  # a gap may begin or end an n-gram only
            cells += np.bincount((bt.span_hashes(sums, at, at + n) >> shift).astype(np.int64) + part[at], minlength=len(cells))
        yield piece.rows, cells.reshape(-1, wide)


def _by_text(texts: pa.Array, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, counts of each hashed n-gram), long texts whole."""
    held_row, held = -1, None
    for rows, counts in _counts(texts, settings):
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        rows, counts = rows[first], np.add.reduceat(counts, first, axis=0)
        if held is not None:
            if rows[0] == held_row:
                counts[0] += held
            else:
                yield np.array([held_row]), held[None]
        held_row, held = int(rows[-1]), counts[-1]
        if len(rows) > 1:
            yield rows[:-1], counts[:-1]
    if held is not None:
        yield np.array([held_row]), held[None]


def _vectors(texts: pa.Array, idf: np.ndarray, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, TF-IDF vectors of length 1)."""
    for rows, counts in _by_text(texts, settings):
        weights = np.log1p(counts, dtype=np.float32) * idf
        yield rows, weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def fit(known: DataFrame, settings: Settings = Settings()) -> Model:
    """Learn from columns ``id``, ``text`` and ``language``; rows with a null text or language are left out."""
    known = known.where(F.col("text").isNotNull() & F.col("language").isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(1 << settings.bits, np.int64), 0
        for batch in batches:
            for _, counts in _by_text(batch.column("text"), settings):
                total += (counts > 0).sum(0)
                texts += len(counts)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(-1, len(total)), "texts": np.concatenate(([texts], total))})

    cells = known.select("text").mapInArrow(frequencies, "cell long, texts long").groupBy("cell").agg(F.sum("texts").alias("texts")).toPandas()
    frequency = np.zeros((1 << settings.bits) + 1)
    frequency[cells["cell"] + 1] = cells["texts"]
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])).astype(np.float32) + np.float32(0.1)

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.concatenate([v for _, v in _vectors(pa.array(group["text"], pa.string()), idf, settings)])
        centroids, least = cluster(vectors, settings)
        return pd.DataFrame({"language": group["language"].iloc[0], "centroid": list(centroids), "least": least})

    # Ids first, so that no text takes part in the sort; each task passes on at most max_texts of a language.
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("id"), "id"))
    ids = known.select("id", "language").withColumn("place", place).where(F.col("place") <= settings.max_texts).select("id")
    rows = known.join(F.broadcast(ids.distinct()), "id", "left_semi").groupBy("language").applyInPandas(
        clustered, "language string, centroid array<float>, least double").toPandas().sort_values("language", kind="stable")
    if rows.empty:
        return Model(settings, idf, np.zeros((0, 1 << settings.bits), np.float32), [], np.zeros(0))
    return Model(settings, idf, np.stack(rows["centroid"].to_numpy()).astype(np.float32), list(rows["language"]), rows["least"].to_numpy())


def cluster(vectors: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Mean directions of the clusters of some vectors of length 1, and the cosine that almost all members reach."""
    random = np.random.default_rng(3)
    centroids = vectors[random.permutation(len(vectors))[:settings.clusters]]
    for _ in range(settings.steps):
        nearest = (vectors @ centroids.T).argmax(1)
        means = [vectors[nearest == k].mean(0) for k in np.unique(nearest)]
        centroids = np.stack([m / max(np.linalg.norm(m), 1e-9) for m in means])
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(1)
    own = cosines.max(1)
    return centroids, np.array([np.quantile(own[nearest == k], settings.tail) if (nearest == k).any() else 1.0 for k in range(len(centroids))])


def identify(docs: DataFrame, model: Model, column: str = "text") -> DataFrame:
    """Add ``language``, ``cosine`` (0 to 1) and ``accepted`` to every row.

    A text without a letter, or null, has the language ``und`` and is not accepted; so does every text
    when the model knows no language.  A rejected text keeps the nearest language's name.  Columns of these
    names are replaced.
    """
    docs = docs.drop("language", "cosine", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # centroids of fixed size

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            best, cosine = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if own.languages:
                for rows, vectors in _vectors(batch.column(column), own.idf, own.settings):
                    found = vectors @ own.centroids.T
                    best[rows], cosine[rows] = found.argmax(1), np.clip(found.max(1), 0, 1)
            names = pa.array(own.languages or ["und"]).take(pa.array(best))
            near = cosine >= (own.least[best] if own.languages else 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, names, pa.array(cosine), pa.array(near)], [*batch.schema.names, "language", "cosine", "accepted"])

    out = docs.mapInArrow(add, docs.withColumns({"language": F.lit(""), "cosine": F.lit(0.0), "accepted": F.lit(True)}).schema)
    lettered = F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))
    return out.withColumns({"language": F.when(lettered, F.col("language")).otherwise("und"), "accepted": F.col("accepted") & lettered})
