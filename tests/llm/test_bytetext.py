"""Cutting long texts into pieces."""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
import pytest

from martlake.llm import bytetext as bt


def _parts(text, size, overlap):
    """The words of each part; a text never needs as many pieces as are looked at here."""
    found = list(islice(bt.pieces(pa.array([text]), size, overlap), 200))
    assert len(found) < 200
    return [piece.data[a:b].tobytes().decode().split() for piece in found for a, b in zip(piece.starts[:-1], piece.starts[1:], strict=True)]


@pytest.mark.parametrize("overlap", [0, 4, 500])
def test_a_word_longer_than_a_piece_after_a_short_one(overlap):
    words = ["short", "x" * (2 << 20)]
    parts = _parts(" ".join(words), bt.PIECE_BYTES, overlap)
    assert parts[-1][-1] == words[1] and {w for part in parts for w in part} == set(words)


@pytest.mark.parametrize("overlap", [0, 1, 4])
def test_parts_hold_every_run_of_words(overlap):
    words = [f"w{k}" + "x" * (9000 if k % 17 == 5 else 150 if k % 7 == 3 else 0) for k in range(100)]
    for text in (" ".join(words), "\n \n" + " \t".join(words) + "  "):
        runs = {tuple(part[k:k + overlap + 1]) for part in _parts(text, 100, overlap) for k in range(len(part) - overlap)}
        assert runs == {tuple(words[k:k + overlap + 1]) for k in range(len(words) - overlap)}
