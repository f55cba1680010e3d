"""Find benchmark passages in documents, also where single words were replaced.

A spaced seed looks at some positions of a run of words and ignores the others, so a run
still matches when a replaced word falls on an ignored position.  The seeds' hashes of all
benchmark texts are looked up with those of every document.  Around each hit, document and
benchmark text are compared word by word; a passage counts if it is long enough and at
least ``similarity`` of its words agree.  In scripts without spaces, such as Chinese, each
character counts as a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm import bytetext as bt

SEEDS = ("11111", "1101011", "1011011", "110010011", "101000111", "100110101")


@dataclass(frozen=True)
class Settings:
    least_words: int = 12  # of a passage; a shorter benchmark text counts if it occurs whole
    similarity: float = 0.8
    shortest: int = 5  # benchmark texts with fewer words are not looked for; too_short() lists them
    block_words: int = 2_000_000  # benchmark words sent to the workers at once


def _word_hashes(piece: bt.Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = bt.text_words(piece.data)
    return bt.span_hashes(bt.byte_sums(piece.data), starts, ends), starts, ends


def _seeded(words: np.ndarray, seed: str) -> np.ndarray:
    """The hash of the seed's positions for each place where it fits."""
    n = len(words) - len(seed) + 1
    out = np.full(max(0, n), len(seed), np.uint64)
    for k, used in enumerate(seed):
        if used == "1" and n > 0:
            out = (out + words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
    return bt.mixed(out)


class Passages:
    """The seeds of some benchmark texts, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str | None]], settings: Settings) -> None:
        self.settings = settings
        self.items: list[tuple[int, np.ndarray]] = []
        found = defaultdict(list)
        for item, text in items:
            words = np.concatenate([_word_hashes(p)[0] for p in bt.pieces(pc.utf8_lower(pa.array([text], pa.string())))])
            if len(words) < settings.shortest:
                continue
            for seed in SEEDS if len(words) >= settings.least_words else ("1" * len(words),):
                hashes = _seeded(words, seed)
                found[seed].append((hashes, np.full(len(hashes), len(self.items)), np.arange(len(hashes))))
            self.items.append((item, words))
        self.seeds = {}
        for seed, parts in found.items():
            hashes, item, place = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            coarse = np.zeros(1 << 20, bool)  # rules out most places with one look
            coarse[hashes >> np.uint64(44)] = True
            self.seeds[seed] = coarse, hashes[order], item[order], place[order]

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """(part, item, offset of the item's first word among the words) of every hit."""
        out = set()
        for seed, (coarse, hashes, item, place) in self.seeds.items():
            own = _seeded(words, seed)
            at = np.flatnonzero(coarse[own >> np.uint64(44)])
            first, last = np.searchsorted(hashes, own[at]), np.searchsorted(hashes, own[at], side="right")
            part = np.searchsorted(bounds, at, side="right") - 1
            hit = last > first
            for a, k, i, j in zip(at[hit], part[hit].tolist(), first[hit], last[hit], strict=True):
                out.update((k, *x) for x in zip(item[i:j].tolist(), (a - place[i:j]).tolist(), strict=True))
        return out

    def overlaps(self, words: np.ndarray, begin: int, end: int, item: int, offset: int) -> tuple[int, int, float] | None:
        """The best passage of words[begin:end] along an offset that is long enough: (first word, end, similarity)."""
        own = self.items[item][1]
        low, high = max(begin, offset), min(end, offset + len(own))
        least = min(self.settings.least_words, len(own))
        if high - low < least:
            return None
        same = words[low:high] == own[low - offset:high - offset]
        # agreeing words pay for others at the rate that the similarity allows
        level = np.concatenate(([0.0], np.cumsum(np.where(same, 1 - self.settings.similarity, -self.settings.similarity) + 1e-9)))
        gain = level[least:] - np.minimum.accumulate(level)[:high - low + 1 - least]  # of the best start for each end
        best = int(gain.argmax())
        if gain[best] < 0:
            return None
        first, last = int(level[:best + 1].argmin()), best + least
        return low + first, low + last, float(same[first:last].mean())


def find_passages(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Benchmark passages in documents: (id, item, words, similarity, passage), the longest of each pair.

    ``docs`` has (id, text) and ``benchmark`` (item, text).  Null and empty texts hold no passage, repeated
    rows count once.  A benchmark larger than ``block_words`` is looked up block by block, each in its own
    pass, so what a worker holds does not grow with it.
    """
    texts = benchmark.where(F.col("text").isNotNull()).select("item", "text")
    size = texts.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    blocks = max(1, int(-(-size // settings.block_words)))
    found = [_in_block(docs, texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b), settings) for b in range(blocks)]
    return reduce(DataFrame.unionAll, found).groupBy("id", "item").agg(
        F.max(F.struct("words", "similarity", "passage")).alias("best")).select("id", "item", "best.*")


def too_short(benchmark: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(item, text, words): the benchmark texts that find_passages() leaves out, as they occur everywhere."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.zeros(batch.num_rows, np.int64)
            for piece in bt.pieces(batch.column("text")):
                np.add.at(number, piece.rows, np.diff(np.searchsorted(bt.text_words(piece.data)[0], piece.starts)))
            yield batch.append_column("words", pa.array(number))

    return benchmark.select("item", "text").mapInArrow(count, benchmark.select("item", "text", F.lit(0).cast("long").alias("words")).schema).where(
        F.col("words") < settings.shortest)


def _in_block(docs: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    rows = [(r["item"], r["text"]) for r in texts.select(F.col("item").cast("long"), "text").collect()]  # bounded by block_words
    shared = docs.sparkSession.sparkContext.broadcast(Passages(rows, settings))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            best: dict[tuple[int, int], tuple] = {}  # repetitive texts have very many passages
            ids = batch.column("id")
            for piece in bt.pieces(pc.utf8_lower(batch.column("text")), overlap=500):
                words, starts, ends = _word_hashes(piece)
                bounds = np.searchsorted(starts, piece.starts)
                for part, item, offset in own.candidates(words, bounds):
                    hit = own.overlaps(words, int(bounds[part]), int(bounds[part + 1]), item, offset)
                    if hit:
                        key, value = (int(piece.rows[part]), own.items[item][0]), (hit[1] - hit[0], hit[2])
                        if key not in best or value > best[key][:2]:
                            best[key] = *value, piece.data[starts[hit[0]]:ends[hit[1] - 1]].tobytes().decode("utf-8", "replace")
            out = [(ids[row].as_py(), item, *value) for (row, item), value in best.items()]
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "item", "words", "similarity", "passage"])

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(search, "id long, item long, words long, similarity double, passage string")
