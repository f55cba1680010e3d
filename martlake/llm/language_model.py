"""Score texts by a bigram model whose counts live in a log-frequency Bloom filter.

A count is stored as a level, the logarithm of the count: an n-gram of level 3 is entered in
the filter as (n-gram, 1), (n-gram, 2) and (n-gram, 3).  Reading a count back probes level
after level until one is missing.  The probability of a word after another is

    (1 - b) * count(both) / count(first) + b * (count(word) + 1) / (N + V + 1)

where b is the share of training words that follow a word of the first one's level in a pair
seen only once: how often words like it are followed by something new.

The filter grows with the corpus.  Each part of it is built by its own task, and the parts are
sent to the workers in blocks of at most ``block_bytes``; with more parts than fit one block,
the texts are read again for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martlake.llm import bytetext as bt
from martlake.session import new_work_dir

END = np.uint64(0x51ED270B7F4A7C15)  # stands for the end of a text, and for what precedes its first word
_PAIR, _LEVEL = np.uint64(0xA24BAED4963EE407), 0x9FB21C651E98DF25


@dataclass(frozen=True)
class Settings:
    base: float = 1.5  # of the logarithm
    bits: int = 12  # of the filter per entry
    probes: int = 4  # bits that an entry sets
    part_bytes: int = 6 << 20  # of training text for each part of the filter
    block_bytes: int = 320 << 20  # of filter and counts that a worker holds


def levels(counts: np.ndarray, base: float) -> np.ndarray:
    """1 for a count of 1, and one more for each factor ``base``."""
    return 1 + np.floor(np.log(counts) / np.log(base) + 1e-9).astype(np.int64)


def typical(base: float) -> np.ndarray:
    """The count that a level stands for: the middle of the whole numbers with that level; 0 for level 0."""
    edges = np.ceil(base ** np.arange(256, dtype=np.float64).clip(max=100) - 1e-9)
    return np.concatenate(([0.0], np.maximum(edges[:-1], (edges[:-1] + edges[1:] - 1) / 2)))


def _tokens(piece: bt.Piece, ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a piece, with an END after each part that ends its text, and where each part begins."""
    data = bt.LOWER[piece.data]
    starts, ends = bt.words(data)
    words = bt.span_hashes(bt.byte_sums(data), starts, ends)
    bounds = np.searchsorted(starts, piece.starts)
    return np.insert(words, bounds[1:][ended], END), bounds + np.concatenate(([0], np.cumsum(ended)))


def _token_lists(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, tokens, the token before each, where each row's tokens begin), piece by piece."""
    before, held = END, None
    for piece in _ahead(bt.pieces(texts)):
        this, following = piece
        ended = np.append(np.diff(this.rows) != 0, following is None or following.rows[0] != this.rows[-1])
        tokens, bounds = _tokens(this, ended)
        previous = np.concatenate(([END], tokens[:-1]))
        if held == this.rows[0] and len(tokens):
            previous[0] = before
        held = None if ended[-1] else this.rows[-1]
        before = tokens[-1] if len(tokens) else before
        yield this.rows, tokens, previous, bounds


def _ahead(items: Iterator) -> Iterator[tuple]:
    held = next(items, None)
    for item in items:
        yield held, item
        held = item
    if held is not None:
        yield held, None


def _keys(tokens: np.ndarray, previous: np.ndarray) -> np.ndarray:
    return bt.mixed(previous * _PAIR + tokens)


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def train(texts: DataFrame, settings: Settings = Settings()) -> tuple[DataFrame, int, int, int]:
    """The parts of the filter, their number, the number of training tokens N and of distinct ones V.

    ``texts`` has the column ``text``; a null text is empty, and has its end as its only token.
    A part holds ``words`` and ``counts`` (exact, sorted) and the ``bits`` of its stretch of hashes.
    """
    spark = texts.sparkSession
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // settings.part_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, tokens, previous, _ in _token_lists(batch.column("text")):
                held.append((tokens, _keys(tokens, previous)))
                if sum(len(x) for x, _ in held) > 800_000:
                    yield counted(held)
                    held = []
        if held:
            yield counted(held)

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        rows = []
        for pair in (0, 1):
            keys, counts = np.unique(np.concatenate([x[pair] for x in held]), return_counts=True)
            edges = np.searchsorted(_part_of(keys, parts), np.arange(parts + 1))
            rows += [(k, pair, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
                     for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["part", "pair", "keys", "counts"])

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = _summed(rows[rows["pair"] == 0])
        pairs, pair_counts = _summed(rows[rows["pair"] == 1])
        bits = _filled(np.concatenate((words, pairs)), np.concatenate((counts, pair_counts)), settings)
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "words": [words.tobytes()], "counts": [counts.tobytes()],
                             "bits": [bits.tobytes()], "tokens": [int(counts.sum())], "distinct": [len(words)]})

    path = new_work_dir(spark, "ngrams")
    texts.select("text").mapInArrow(count, "part long, pair long, keys binary, counts binary").groupBy("part").applyInPandas(
        build, "part long, words binary, counts binary, bits binary, tokens long, distinct long").write.parquet(path)
    built = spark.read.parquet(path)
    tokens, distinct = built.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    return built, parts, tokens, distinct


def _summed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    if not len(rows):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in rows["keys"]])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64)


def _places(keys: np.ndarray, level: int, probe: int, sizes: np.ndarray | int) -> np.ndarray:
    entry = bt.mixed(keys + np.uint64(level * _LEVEL % 2**64))
    return (entry + np.uint64(probe) * (bt.mixed(entry) | np.uint64(1))) % sizes


def _filled(keys: np.ndarray, counts: np.ndarray, settings: Settings) -> np.ndarray:
    """The bits of all entries; their number is a multiple of 8 that follows that of the entries."""
    level = levels(counts, settings.base)
    size = max(1, int(level.sum()) * settings.bits // 8) * 8
    full = np.zeros(size, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        keys, level = keys[level >= k], level[level >= k]
        for start in range(0, len(keys), 1 << 18):
            for probe in range(settings.probes):
                full[_places(keys[start:start + (1 << 18)], k, probe, np.uint64(size))] = True
    return np.packbits(full, bitorder="little")


class Block:
    """Some consecutive parts of the filter, as a worker holds them."""

    def __init__(self, rows: Iterable[Row], parts: int, settings: Settings) -> None:
        self.parts, self.settings = parts, settings
        self.sizes, self.begins = np.zeros(parts, np.uint64), np.zeros(parts, np.uint64)
        bits, words, counts = bytearray(), [np.full(1, 2**64 - 1, np.uint64)], [np.zeros(1, np.int64)]
        for row in rows:
            self.begins[row["part"]], self.sizes[row["part"]] = len(bits) * 8, len(row["bits"]) * 8
            bits += row["bits"]
            words.append(np.frombuffer(row["words"], np.uint64))
            counts.append(np.frombuffer(row["counts"], np.int64))
        self.bits = np.frombuffer(bits or b"\0", np.uint8)
        order = np.argsort(words := np.concatenate(words))
        counts = np.concatenate(counts)[order]
        self.words, self.counts = words[order], counts.astype(np.uint32) if counts.max() < 2**32 else counts

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Counts of sorted words; 0 for words of other blocks too."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Probe each n-gram's levels one after the other until one is missing."""
        found = np.zeros(len(keys), np.uint8)
        part = _part_of(keys, self.parts)
        left = np.flatnonzero(self.sizes[part])
        size, begin, keys = self.sizes[part[left]], self.begins[part[left]], keys[left]
        level = 1
        while len(left) and level < 255:
            for probe in range(self.settings.probes):
                place = _places(keys, level, probe, size) + begin
                there = (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                left, keys, size, begin = left[there], keys[there], size[there], begin[there]
            found[left] = level
            level += 1
        return found


def _blocks(built: DataFrame, settings: Settings) -> list[tuple[int, int]]:
    """First and last part of each block that a worker can hold."""
    blocks, held = [(0, -1)], 0
    for row in built.select("part", (F.octet_length("bits") + F.octet_length("words") * 1.5).alias("size")).orderBy("part").collect():
        held += row["size"]
        if held > settings.block_bytes and blocks[-1][1] >= blocks[-1][0]:
            blocks.append((row["part"], row["part"]))
            held = row["size"]
        else:
            blocks[-1] = blocks[-1][0], row["part"]
    return blocks


def score(docs: DataFrame, training: str = "training", settings: Settings = Settings()) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs`` (id, text, training).

    The model learns from the rows whose boolean column ``training`` is true.  ``base_score`` is the log10
    probability under exact add-one word counts, ``score`` that of the bigram model.  A null text counts as
    empty; with nothing to learn from, every probability is that of an unknown word.
    """
    spark = docs.sparkSession
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    built, parts, total, distinct = train(docs.where("training"), settings)
    state = docs.withColumns({"n_known": F.lit(0).cast("long"), "known": F.lit(0.0), "levels": F.lit(b"")})
    blocks = _blocks(built, settings)
    for first, last in blocks:
        rows = built.where(F.col("part").between(first, last)).toLocalIterator()  # one part at a time
        path = new_work_dir(spark, "levels")
        read = _read(state, spark.sparkContext.broadcast(Block(rows, parts, settings)))
        (read.drop("text") if (first, last) == blocks[-1] else read).write.parquet(path)
        state = spark.read.parquet(path)
    return _scored(state, total, distinct, settings)


def _read(state: DataFrame, shared: Broadcast) -> DataFrame:
    """Add what a block knows: the levels of each text's words, then of its pairs, and the sum for the exact word counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            single: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
            double: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
            number, known = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for rows, tokens, previous, bounds in _token_lists(batch.column("text")):
                words, at = np.unique(tokens, return_inverse=True)
                counts = block.exact(words)
                np.add.at(number, rows, bt.sums_by_part((counts > 0)[at], bounds))
                np.add.at(known, rows, bt.sums_by_part(np.log10(counts + 1.0)[at], bounds))
                of_words, of_pairs = block.levels(words)[at], block.levels(_keys(tokens, previous))
                for k, row in enumerate(rows):
                    own = slice(bounds[k], bounds[k + 1])
                    single[row].append(of_words[own].tobytes())
                    double[row].append(of_pairs[own].tobytes())
            found = [b"".join(a + b) for a, b in zip(single, double, strict=True)]
            if batch.num_rows and batch.column("levels")[0].as_py():  # from the blocks before
                found = [np.maximum(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)).tobytes()
                         for a, b in zip(found, batch.column("levels").to_pylist(), strict=True)]
            new = {"n_known": pa.array(number + batch.column("n_known").to_numpy()), "known": pa.array(known + batch.column("known").to_numpy()),
                   "levels": pa.array(found, pa.binary())}
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)

    return state.mapInArrow(read, state.schema)


def _split(levels_of_text: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels of the words, of the word before each (the first follows an END, as the last is one), and of the pairs."""
    both = np.frombuffer(levels_of_text.as_buffer(), np.uint8)
    words = both[:len(both) // 2]
    return words, np.roll(words, 1), both[len(both) // 2:]


def _scored(state: DataFrame, total: int, distinct: int, settings: Settings) -> DataFrame:
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, once = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for batch in batches:
            for text in batch.column("levels"):
                _, before, pairs = _split(text)
                seen += np.bincount(before, minlength=256)
                once += np.bincount(before[pairs <= 1], minlength=256)
        yield pa.RecordBatch.from_pydict({"level": np.arange(256), "seen": seen, "once": once})

    shares = state.where("training").select("levels").mapInArrow(tally, "level long, seen long, once long").groupBy("level").agg(
        (F.sum("once") / F.greatest(F.sum("seen"), F.lit(1))).alias("share"), F.sum("seen").alias("seen")).where("seen > 0").toPandas()
    new = np.ones(256)
    new[shares["level"]] = np.clip(shares["share"], 1e-3, 1)
    new[0] = 1  # nothing is known of what follows an unknown word
    count, size = typical(settings.base), total + distinct + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, numbers = [], []
            for text in batch.column("levels"):
                words, before, pairs = _split(text)
                follows = np.minimum(1, count[pairs] / np.maximum(1, count[before]))
                chance = (1 - new[before]) * follows + new[before] * (count[words] + 1) / size
                scores.append(float(np.log10(chance).sum()))
                numbers.append(len(words))
            base = batch.column("known").to_numpy() - np.array(numbers) * np.log10(size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(numbers, pa.int64()), batch.column("n_known"), pa.array(np.full(len(numbers), total)),
                 pa.array(base), pa.array(scores, pa.float64())], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = state.schema["id"].dataType.simpleString()
    return state.select("id", "n_known", "known", "levels").mapInArrow(
        add, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
