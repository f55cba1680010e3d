"""A text classifier over hashed word and character n-gram vectors.

Every word and every 3- to 5-byte n-gram of a text owns a learned vector (found by
hash).  A text is the average of its vectors, a linear softmax turns the average into
class probabilities, and vectors and softmax are learned together by stochastic
gradient descent.  Words never seen in training still share n-grams with known ones.

Only fitting uses a sample: up to ``max_texts`` labelled texts, half of each class where
there are enough, chosen by a hash of their id, so the driver holds a bounded amount.
Scoring reads every text whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import bytetext as bt

REPEATED = 0  # the bucket of a word that follows itself


@dataclass(frozen=True)
class Settings:
    bits: int = 18  # 2**bits hashed vectors
    dim: int = 8
    sizes: tuple[int, ...] = (3, 4, 5)  # bytes of a character n-gram
    fold_case: bool = True
    max_texts: int = 4000  # labelled texts used for fitting, at most
    steps: int = 12_000  # of the gradient descent, one text each
    rate: float = 0.1
    prior: float | None = None  # share of class 1 that the probabilities assume; None: its share of all labels


@dataclass(frozen=True)
class Model:
    """What scoring needs: the softmax applied to each hashed vector, 2**bits numbers."""

    settings: Settings
    weights: np.ndarray
    slope: float
    intercept: float


def _features(piece: bt.Piece, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, parts) of all words, of repeated words, and of each n-gram size."""
    data = bt.LOWER[piece.data] if settings.fold_case else piece.data
    shift = np.uint64(64 - settings.bits)
    sums = bt.byte_sums(data)
    starts, ends = bt.words(data)
    hashes = bt.span_hashes(sums, starts, ends)
    owner = np.searchsorted(piece.starts, starts, side="right") - 1
    yield (hashes >> shift).astype(np.int32), owner
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    yield np.full(len(again), REPEATED, np.int32), owner[again]
    # n-grams may begin or end with white space, which marks a word's edge, but not hold it inside
    white_before = np.concatenate(([0], np.cumsum(bt.WHITE[data], dtype=np.int32)))
    part = np.repeat(np.arange(len(piece.rows)), np.diff(piece.starts))
    for n in settings.sizes:
        if len(data) <= n:
            continue
        at = np.flatnonzero(white_before[n - 1:len(data) - 1] == white_before[1:len(data) - n + 1])
        yield (bt.span_hashes(sums, at, at + n) >> shift).astype(np.int32), part[at]


def _bags(texts: pa.Array, settings: Settings) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, distinct buckets, their counts) of each part of each text."""
    for piece in bt.pieces(texts):
        found = list(_features(piece, settings))
        keys, counts = np.unique(np.concatenate([(p.astype(np.int64) << 32) | b for b, p in found]), return_counts=True)
        at = np.searchsorted(keys >> 32, np.arange(len(piece.rows) + 1))
        for k, row in enumerate(piece.rows):
            own = slice(at[k], at[k + 1])
            yield int(row), (keys[own] & 0xFFFFFFFF).astype(np.int32), counts[own].astype(np.int32)


def fit(texts: DataFrame, labels: DataFrame, settings: Settings) -> Model:
    """Fit on ``texts`` (id, text) and ``labels`` (id, label); labels other than 0 and 1 are left out.

    With no labelled text, or one class only, the model gives every text that class's share.
    """
    known = labels.where(F.col("label").isin(0, 1)).select(F.col("id").cast("long"), F.col("label").cast("long"))
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(settings.max_texts // 2) for label in (0, 1)]
    sample = texts.select(F.col("id").cast("long"), "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "id")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, buckets, counts in _bags(batch.column("text"), settings):
                yield pa.RecordBatch.from_pydict({
                    "id": [batch.column("id")[row].as_py()], "label": [batch.column("label")[row].as_py()],
                    "buckets": [buckets.tobytes()], "counts": [np.minimum(counts, 65535).astype(np.uint16).tobytes()]})

    rows = sample.mapInArrow(
        bags, "id long, label long, buckets binary, counts binary").toPandas().sort_values("id", kind="stable")
    prior = known.agg(F.avg("label")).first()[0] if settings.prior is None else settings.prior
    return train([np.frombuffer(b, np.int32) for b in rows["buckets"]], [np.frombuffer(c, np.uint16) for c in rows["counts"]],
                 rows["label"].to_numpy(), settings, prior)


def train(buckets: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, settings: Settings,
          prior: float | None = 0.5) -> Model:
    """Stochastic gradient descent, one text a step; a fifth of the texts sets the scale of the scores."""
    share = float(labels.mean()) if len(labels) else 0.5
    nothing = np.zeros(1 << settings.bits, np.float32)
    if share in (0.0, 1.0) or len(labels) < 2:
        return Model(settings, nothing, 0.0, float(np.log((share + 0.01) / (1.01 - share))))
    random = np.random.default_rng(11)
    vectors = (random.random((1 << settings.bits, settings.dim), dtype=np.float32) - 0.5) / settings.dim
    softmax = np.zeros((settings.dim, 2), np.float32)
    bias = np.zeros(2, np.float32)
    seen_vectors, seen_softmax = np.full(1 << settings.bits, 1e-8, np.float32), 1e-8
    order = random.permutation(len(labels))
    held, used = (order[::5], np.setdiff1d(order, order[::5])) if len(labels) >= 50 else (order, order)
    for _ in range(-(-settings.steps // len(used))):
        for k in random.permutation(used):
            own, share_of = buckets[k], _shares(counts[k])
            if not len(own):
                continue
            mean = share_of @ vectors[own]
            z = mean @ softmax + bias
            off = np.exp(z - z.max())
            off /= off.sum()
            off[labels[k]] -= 1
            pull = softmax @ off
            step = share_of[:, None] * pull
            seen_vectors[own] += (share_of ** 2) * float(pull @ pull) / settings.dim
            vectors[own] -= settings.rate * step / np.sqrt(seen_vectors[own])[:, None]
            turn = np.outer(mean, off)
            seen_softmax += float((turn ** 2).mean())
            softmax -= settings.rate * turn / np.sqrt(seen_softmax)
            bias -= 0.01 * off
    weights = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32) * 10
    raw = np.array([float(_shares(counts[k]) @ weights[buckets[k]]) / 10 for k in held])
    slope, intercept = _scale(raw, labels[held], prior)
    return Model(settings, weights, slope, intercept)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Ten times the share of each count."""
    return counts.astype(np.float32) * np.float32(10 / max(1, int(counts.sum(dtype=np.int64))))


def _scale(raw: np.ndarray, labels: np.ndarray, prior: float) -> tuple[float, float]:
    """Logistic regression of the label on one number; class 1 has the weight ``prior``."""
    spread = float(raw.std()) or 1.0
    x = np.stack([(raw - raw.mean()) / spread, np.ones(len(raw))], 1)
    weight = np.where(labels == 1, prior / max(1, (labels == 1).sum()), (1 - prior) / max(1, (labels == 0).sum()))
    a = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        a -= np.linalg.solve(hessian, x.T @ (weight * (p - labels)) + 1e-3 * a * [1, 0])
    return float(a[0] / spread), float(a[1] - a[0] * raw.mean() / spread)


def score(docs: DataFrame, model: Model, column: str = "text", into: str = "score") -> DataFrame:
    """Add ``into``, the probability of class 1, to every row; a column of that name is replaced.

    A text without words, or null, gets the probability of a text whose vectors say nothing.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**bits floats, whatever the corpus

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            total, number = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for piece in bt.pieces(batch.column(column)):
                n = len(piece.rows)
                for buckets, part in _features(piece, own.settings):
                    np.add.at(total, piece.rows, np.bincount(part, own.weights[buckets], n))
                    np.add.at(number, piece.rows, np.bincount(part, minlength=n))
            z = own.slope * total / np.maximum(number, 1) + own.intercept
            yield batch.append_column(into, pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30)))))

    return docs.mapInArrow(add, docs.withColumn(into, F.lit(0.0)).schema)
