"""Encode texts into the pieces of a SentencePiece BPE vocabulary, and decode them.

Pieces never cross from one marked word to the next, so each distinct word is encoded once
per task.  The distinct words are sorted, which walks their trie depth first: the forward
state of a prefix is kept on a stack and reused by all words that begin with it.

The state of a prefix is the last piece of its best path.  Merging by priority leaves exactly
one path in which every two neighbours would stay apart if merged on their own, so a piece
extends the one path whose last piece it is stable with.  Characters outside the vocabulary
become the pieces of their UTF-8 bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
CHUNK = 1 << 20  # characters handled at once
KEPT_WORDS = 400_000  # encoded words that a task remembers


class Vocabulary:
    """The pieces of a model and the forward pass over words; ``model`` is the content of its file."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self._load()

    def __getstate__(self) -> bytes:
        return self.model

    def __setstate__(self, model: bytes) -> None:
        self.model = model
        self._load()

    def _load(self) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        size = self.processor.get_piece_size()
        self.names = [self.processor.id_to_piece(k) for k in range(size)]
        plain = [k for k in range(size) if not (self.processor.is_byte(k) or self.processor.is_control(k) or self.processor.is_unknown(k))]
        self.ids = {self.names[k]: k for k in plain}
        self.scores = {self.names[k]: self.processor.get_score(k) for k in plain}
        self.bytes = {int(self.names[k][3:5], 16): k for k in range(size) if self.processor.is_byte(k)}
        if any(MARK in name.lstrip(MARK) for name in self.ids):
            raise ValueError("the vocabulary has pieces that reach into a next word")
        self.edges: dict[str, tuple] = {}
        self.stable: dict[str, dict[str, bool]] = {}
        self.words: dict[str, int] = {}
        self.encoded: list[bytes] = []
        # what each piece adds to a text: its bytes, with marks as spaces
        text = [bytes([int(n[3:5], 16)]) if self.processor.is_byte(k) else b"" if self.processor.is_control(k)
                else " ⁇ ".encode() if self.processor.is_unknown(k) else n.replace(MARK, " ").encode() for k, n in enumerate(self.names)]
        self.text_ends = np.cumsum([len(t) for t in text])
        self.text_lengths = np.array([len(t) for t in text])
        self.text = np.frombuffer(b"".join(text), np.uint8)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by priority until no two form a piece."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda k: self.scores.get(parts[k] + parts[k + 1], -np.inf))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _edges(self, piece: str) -> tuple[list[tuple[str, float, float]], list[tuple[str, float, float]]]:
        """The parts that stand at the left and at the right edge of a piece while it is merged, each with
        the times at which it is made and used up; time runs through the priorities."""
        known = self.edges.get(piece)
        if known is None:
            spans = [(c, -np.inf) for c in piece]
            left, right = [[spans[0]]], [[spans[-1]]]
            while len(spans) > 1:
                best = max(range(len(spans) - 1), key=lambda k: self.scores.get(spans[k][0] + spans[k + 1][0], -np.inf))
                (a, made_a), (b, made_b) = spans[best:best + 2]
                if a + b not in self.scores:
                    raise ValueError(f"{piece!r} is not made by merging")
                spans[best:best + 2] = [(a + b, max(made_a, made_b, -self.scores[a + b]))]
                if best == 0:
                    left.append([spans[0]])
                if best == len(spans) - 1:
                    right.append([spans[-1]])
            known = self.edges[piece] = tuple(
                [(*part[0], then) for part, then in zip(side, [*(x[0][1] for x in side[1:]), np.inf], strict=True)] for side in (left, right))
        return known

    def stays_apart(self, before: str, piece: str) -> bool:
        """Whether merging ``before + piece`` gives just these two pieces."""
        for a, made_a, used_a in self._edges(before)[1]:
            for b, made_b, used_b in self._edges(piece)[0]:
                score = self.scores.get(a + b)
                if score is not None and max(made_a, made_b) < min(used_a, used_b) and -score < used_a and -score <= used_b:
                    return False  # the two parts would merge across the border first
        return True

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with its piece ids, in sorted order."""
        ids, stable = self.ids, self.stable
        path, last = "", [""]  # last[i]: the last piece of the best path to path[:i]
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - 1, -1, -1):
                    piece = word[begin:end]
                    if begin == end - 1 or piece in ids:
                        before = last[begin]
                        follows = stable.get(before)
                        if follows is None:
                            follows = stable[before] = {}
                        fits = follows.get(piece)
                        if fits is None:
                            fits = follows[piece] = not before or self.stays_apart(before, piece)
                        if fits:
                            break
                else:
                    raise ValueError(f"no path of pieces leads to {word[:end]!r}")
                last.append(piece)
            path = word
            pieces: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                pieces += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            yield word, pieces[::-1]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The piece ids of each text; null and empty texts have none."""
        ids, numbers = [], np.zeros(len(texts), np.int64)
        held: list[tuple[int, list[str]]] = []
        size = 0
        for row, text in enumerate(texts):
            for part in _parts(self.processor.normalize(text or "")):
                held.append((row, _WORD.findall(part)))
                size += len(part)
                if size > CHUNK:
                    ids.append(self._looked_up(held, numbers))
                    held, size = [], 0
        ids.append(self._looked_up(held, numbers))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(numbers))).astype(np.int32)), pa.array(np.concatenate(ids)))

    def _looked_up(self, held: list[tuple[int, list[str]]], numbers: np.ndarray) -> np.ndarray:
        if len(self.words) > KEPT_WORDS:
            self.words, self.encoded = {}, []
        new = {word for _, words in held for word in words if word not in self.words}
        for word, pieces in self.encode_words(list(new)):
            self.words[word] = len(self.encoded)
            self.encoded.append(array("i", pieces).tobytes())
        at = np.fromiter((self.words[word] for _, words in held for word in words), np.int64)
        used, at = np.unique(at, return_inverse=True)
        pool = [self.encoded[k] for k in used]
        lengths = np.fromiter(map(len, pool), np.int64, len(pool)) // 4
        flat = np.frombuffer(b"".join(pool), np.int32)
        own = lengths[at]
        rows = np.repeat([row for row, _ in held], [len(words) for _, words in held]) if held else np.empty(0, np.int64)
        np.add.at(numbers, rows, own)
        return _spread(flat, np.cumsum(lengths)[at] - own if len(at) else own, own)

    def decode(self, lists: pa.ListArray) -> list[str | None]:
        """The text of each list of piece ids; a null list gives null."""
        out: list[str | None] = []
        for pieces in lists:
            if not pieces.is_valid:
                out.append(None)
                continue
            ids = pieces.values.to_numpy(zero_copy_only=False)
            lengths = self.text_lengths[ids]
            text = _spread(self.text, self.text_ends[ids] - lengths, lengths).tobytes().decode("utf-8", "replace")
            out.append(text.removeprefix(" "))
        return out


_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def _parts(marked: str) -> Iterator[str]:
    """A long text in parts that end where a word ends."""
    start = 0
    while len(marked) - start > CHUNK:
        end = marked.find(MARK, start + CHUNK)
        while end > 0 and marked[end - 1] == MARK:
            end = marked.find(MARK, end + 1)
        if end < 0:
            break
        yield marked[start:end]
        start = end
    yield marked[start:]


def _spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def encode_column(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces", number: str = "n_pieces",
                  exact: str = "exact") -> DataFrame:
    """Add the piece ids of a text column, their number, and whether they decode to exactly the text.

    Columns of these names are replaced.  A null text has no pieces and counts as empty.
    """
    docs = docs.drop(into, number, exact)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, text):
                texts = part.column(text).to_pylist()
                pieces = shared.value.encode(texts)
                same = pa.array([(own or "") == back for own, back in zip(texts, shared.value.decode(pieces), strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pieces, pieces.value_lengths().cast(pa.int64()), same], [*part.schema.names, into, number, exact])

    return docs.mapInArrow(add, docs.withColumns(
        {into: F.array().cast("array<int>"), number: F.lit(0).cast("long"), exact: F.lit(True)}).schema)


def decode_column(docs: DataFrame, model: bytes, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """Add the text of a column of piece ids to every row; a column of that name is replaced."""
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(into, pa.array(shared.value.decode(batch.column(pieces)), pa.string()))

    return docs.mapInArrow(add, docs.withColumn(into, F.lit("")).schema)


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about CHUNK * 4 bytes of text, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    edges = np.flatnonzero(np.diff(sizes // (CHUNK * 4), prepend=0)) if len(sizes) else []
    for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        if b > a:
            yield batch.slice(a, b - a)
