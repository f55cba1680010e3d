"""Find stretches of a text that repeat the same words over and over, and take the repetitions out.

A run is a longest stretch in which words ``period`` apart are equal.  Blocks of 1, 2, 4, ... words
serve as catchers: once a block of b words is complete, it is compared with the last b words of the
text as further words come in, at distances from 2 b - 1 to 4 b - 2.  Of each size two catchers are in
reach of any new word, so every new word costs two comparisons a size, and every distance belongs to one size.
Equal blocks one after the other at the same distance are squares that belong together: they merge into
one run, whose ends are then set to the word.

Texts are worked on in groups, and the comparisons of all words of a group with one catcher size are a
single numpy operation.  Memory depends on the size of a group or the longest text, not on the repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martlake.llm import bytetext as bt

_RUN = "struct<start:long,length:long,period:long>"


def find_runs(words: np.ndarray, least_periods: int = 4, least_words: int = 6, longest: int | None = None) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence of word hashes, by start, then period.

    A run has at least ``least_periods`` periods (3 or more) and ``least_words`` words; its period is the
    smallest one.  ``longest`` bounds the length of a run where it is known.
    """
    if least_periods < 3:
        raise ValueError("runs of less than three periods are not looked for")
    words = np.ascontiguousarray(words, np.uint64)
    n, size = len(words), 1
    longest = n if longest is None else longest
    runs = np.zeros((0, 3), np.int64)
    names = words  # names[i] stands for the block of ``size`` words at i
    while (2 * size - 1) * least_periods <= longest and len(names) > 2 * size - 1:
        caught = [run for nearest in (2 * size - 1, 3 * size - 1) for run in _caught(words, names, size, nearest, least_periods, runs)]
        if caught:
            new = np.array(caught, np.int64)
            new = new[new[:, 1] >= np.maximum(least_words, least_periods * new[:, 2])]
            runs = np.concatenate((runs, new))
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]  # of equal stretches the smallest period is first
            runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs
        names = bt.mixed(names[:-size] * np.uint64(0x9E3779B97F4A7C15) + bt.mixed(names[size:] + np.uint64(size))) if len(names) > size else names[:0]
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _caught(words: np.ndarray, names: np.ndarray, size: int, nearest: int, least_periods: int, known: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs that catchers of one size find at ``size`` distances from ``nearest`` on."""
    if len(names) <= nearest:
        return
    compared = names[nearest:]
    equal = compared == np.repeat(names[::size], size)[:len(compared)]
    if not equal.any():
        return
    # a column for each distance, with an empty cell below it, so that merged catchers are runs of ones
    blocks = -(-len(equal) // size)
    table = np.zeros((size, blocks + 1), bool)
    table[:, :-1] = np.append(equal, np.zeros(blocks * size - len(equal), bool)).reshape(blocks, size).T
    edges = np.flatnonzero(np.diff(table.ravel(), prepend=False))
    first, last = edges[::2], edges[1::2]
    period = nearest + first // (blocks + 1)
    merged = last - first
    start = first % (blocks + 1) * size
    long_enough = merged >= ((least_periods - 1) * period - size + 1) // size
    start, period, merged = start[long_enough], period[long_enough], merged[long_enough]
    if len(known) and len(start):  # a multiple of a known run's period
        reach = np.maximum.accumulate(known[:, 0] + known[:, 1])
        before = np.searchsorted(known[:, 0], start, side="right") - 1
        new = (before < 0) | (reach[before] < start + merged * size + period)
        start, period, merged = start[new], period[new], merged[new]
    for a, p, blocks_equal in zip(start.tolist(), period.tolist(), merged.tolist(), strict=True):
        b = a + blocks_equal * size
        if not np.array_equal(words[a:b], words[a + p:b + p]):  # different blocks of the same name
            continue
        low = max(0, a - size)
        unequal = np.flatnonzero(words[low:a] != words[low + p:a + p])
        begin = low + int(unequal[-1]) + 1 if len(unequal) else low
        beyond = words[b + p:b + p + size]
        unequal = np.flatnonzero(words[b:b + len(beyond)] != beyond)
        end = b + p + (int(unequal[0]) if len(unequal) else len(beyond))
        yield begin, end - begin, p


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed", words: str = "n_words",
                  least_periods: int = 4, least_words: int = 6) -> DataFrame:
    """Add the runs of each text, the text with one period left of each run, and its number of words.

    Runs are listed by start, then period, in word numbers from 0.  The words left have one space between
    them.  A null text has no words, no runs and collapses to the empty text.  Columns of these names are replaced.
    """
    docs = docs.drop(runs, collapsed, words)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _groups(batch.column(text)):
                part = batch.slice(a, b - a)
                found, left, number = _collapse(part.column(text), least_periods, least_words)
                yield pa.RecordBatch.from_arrays([*part.columns, found, left, number], [*part.schema.names, runs, collapsed, words])

    schema = docs.selectExpr("*", f"cast(array() as array<{_RUN}>) as `{runs}`", f"'' as `{collapsed}`", f"0L as `{words}`").schema
    return docs.mapInArrow(add, schema)


def _groups(texts: pa.Array, size: int = bt.PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Stretches of rows with about ``size`` bytes of text, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    edges = (np.flatnonzero(np.diff(sizes // size, prepend=0)) if len(sizes) else np.zeros(0, np.int64)).tolist()
    for a, b in zip([0, *edges], [*edges, len(texts)], strict=True):
        if b > a:
            yield a, b


def _collapse(texts: pa.Array, least_periods: int, least_words: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    rows = len(texts)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends_of_rows = np.cumsum(sizes + 1)
    data = np.frombuffer(b"".join(text + b"\n" for text in bt.each_text(texts)), np.uint8)
    hashes, starts, ends = _words(data)
    row = np.searchsorted(ends_of_rows, starts, side="right")
    number = np.bincount(row, minlength=rows)
    first = np.concatenate(([0], np.cumsum(number)))

    # a word of its own between two texts, so that no run crosses it
    walls = bt.mixed(np.arange(rows, dtype=np.uint64) + np.uint64(0xA5A5A5A5A5A5))
    runs = find_runs(np.insert(hashes, first[1:], walls), least_periods, least_words, int(number.max(initial=0)))
    of = np.searchsorted(first[1:] + np.arange(rows) + 1, runs[:, 0], side="right")
    begin = runs[:, 0] - of  # without the walls

    dropped = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(dropped, begin + runs[:, 2], 1)
    np.add.at(dropped, begin + runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0

    struct = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (begin - first[of], runs[:, 1], runs[:, 2])], ["start", "length", "period"])
    offsets = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=rows)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), struct), _joined(data, starts[kept], ends[kept], row[kept], rows), pa.array(number, pa.int64())


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of each word, worked out a piece at a time."""
    hashes, starts, ends, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for piece in bt.pieces(pa.array([data.tobytes()], pa.large_binary())):
        a, b = bt.words(piece.data)
        added = np.searchsorted(piece.starts, a, side="right") - 1 - done  # each part has a newline added
        hashes.append(bt.span_hashes(bt.byte_sums(piece.data), a, b))
        starts.append(a - added)
        ends.append(b - added)
        done += len(piece.data) - len(piece.rows)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """The words of each row with one space between them."""
    last = np.append(row[1:] != row[:-1], True)[:len(row)]
    edges = np.zeros(len(data) + 2, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + ~last, -1)  # the space after a word belongs to it, but for the last
    spaced = data.copy()
    spaced[ends] = 32
    offsets = np.concatenate(([0], np.cumsum(np.bincount(row, ends - starts + ~last, rows)))).astype(np.int64)
    out = spaced[np.cumsum(edges[:len(data)], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out.tobytes())).cast(pa.string())
