"""Vectorised word and n-gram hashing over UTF-8 text, for use inside Arrow-batched tasks.

A batch of texts is cut into pieces of about a megabyte, so that the memory a task
needs does not depend on the number or length of its texts.  Every span of a piece
(a word, a character n-gram) gets its 64-bit hash from one array of prefix sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Space and the control characters 9 to 13.
WHITE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_SPACE = re.compile(rb"[\t-\r ]")  # the same characters
#: Every ASCII character but letters and digits; bytes of other characters belong to words.
NOT_WORD = (_BYTES < 128) & ~((_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 65) & (_BYTES <= 90) | (_BYTES >= 97) & (_BYTES <= 122))
#: Lower-cases A to Z and keeps every other byte.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Piece:
    """Whole texts, or parts of a long one, laid end to end; a newline ends each part."""

    rows: np.ndarray  # the batch row of each part
    data: np.ndarray  # uint8
    starts: np.ndarray  # where each part begins; one more entry holds the end


def pieces(texts: pa.Array, size: int = PIECE_BYTES, overlap: int = 0) -> Iterator[Piece]:
    """Cut a batch of texts (null counts as empty) into pieces of about ``size`` bytes.

    A text longer than that is cut at white space, and each further part repeats the
    last ``overlap`` words, so that no run of ``overlap + 1`` words is lost.
    """
    parts: list[bytes] = []
    rows: list[int] = []
    held = 0

    def piece() -> Piece:
        lengths = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
        return Piece(np.array(rows), np.frombuffer(b"\n".join(parts) + b"\n", np.uint8), np.concatenate(([0], np.cumsum(lengths))))

    for row, text in enumerate(each_text(texts)):
        for part in _parts(text, size, overlap):
            if parts and held + len(part) > size:
                yield piece()
                parts, rows, held = [], [], 0
            parts.append(part)
            rows.append(row)
            held += len(part) + 1
    if parts:
        yield piece()


def each_text(texts: pa.Array) -> Iterator[bytes]:
    """The texts one by one, without a second copy of the batch."""
    plain = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(plain):
        ends = np.frombuffer(plain.buffers()[1], np.int64, len(plain) + 1, plain.offset * 8).tolist()
        data = memoryview(plain.buffers()[2] or b"")
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            yield data[a:b].tobytes()


def _parts(text: bytes, size: int, overlap: int) -> Iterator[bytes]:
    start = done = 0  # where the next part begins, and how far the parts before it reach
    while len(text) - start > size:
        at = np.flatnonzero(WHITE[np.frombuffer(text, np.uint8, size, start)])
        end = start + int(at[-1]) if len(at) else 0
        if end <= done:  # one word fills the piece: it stays whole
            space = _SPACE.search(text, done + 1)
            end = space.start() if space else len(text)
        yield text[start:end]
        if end == len(text):
            return
        done = end
        if overlap:
            white = WHITE[np.frombuffer(text, np.uint8, end - start, start)]
            before = np.flatnonzero(white[:-1] & ~white[1:])  # the space before each word
            start += int(before[-overlap]) if len(before) >= overlap else 0
        else:
            start = end
    yield text[start:]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse; kept for the next call."""
    global _POWERS
    if len(_POWERS[0]) < n:
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _POWERS = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS[0][:n], _POWERS[1][:n]


_POWERS = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which span_hashes() takes the hash of any span of the values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][:-1], out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_VALUES[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span [start, end): it depends on the span's content alone."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words(data: np.ndarray, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a piece."""
    apart = separators[data]
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    if len(apart) and not apart[0]:
        edges = np.concatenate(([0], edges))
    return edges[::2], edges[1::2]


def text_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters and digits; in scripts without spaces each character is a word.

    These are Chinese and Japanese characters, Thai, Lao, Burmese and Khmer.
    """
    starts, ends = words(data, NOT_WORD)
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return starts, ends
    lead, following = data[at], data[np.minimum(at + 1, len(data) - 1)]
    wide = (lead == 0xF0) & (following >= 0xA0) & (following < 0xB0)
    alone = wide | (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (following >= 0xB8) & (following <= 0xBB) | (
        lead == 0xE1) & ((following >= 0x80) & (following <= 0x82) | (following >= 0x9E) & (following <= 0x9F))
    cuts = np.unique(np.concatenate((at[alone], at[alone] + 3 + wide[alone])))
    word = np.searchsorted(starts, cuts, side="right") - 1
    cuts = cuts[(cuts > starts[word]) & (cuts < ends[word])] if len(starts) else cuts[:0]
    return np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))


def sums_by_part(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the values between each entry of ``firsts`` and the next (0 for an empty span)."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[firsts[1:]] - total[firsts[:-1]]
