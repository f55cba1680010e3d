"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import random

import numpy as np
from made_texts import ODD, prose

from martlake.llm import periodic_runs


def _plain(words, least_periods, least_words):
    """(start, length, period) of every longest stretch, tried period by period; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(least_words, least_periods * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive(own, size):
    words = [own.randrange(own.choice([1, 2, 3])) for _ in range(size)]
    if size and own.random() < 0.7:
        a = own.randrange(size)
        p = own.randint(1, 1 + (size - a) // own.randint(2, 6))
        words = [words[i] if i < a else words[a + (i - a) % p] for i in range(size)]
    return words


def test_runs_equal_a_search_over_every_period():
    own = random.Random(5)
    for _ in range(1500):
        words, periods, least = _repetitive(own, own.randint(0, 90)), own.choice([3, 4, 5]), own.choice([1, 6])
        got = periodic_runs.find_runs(np.array(words, np.uint64) + np.uint64(9), periods, least)
        assert [tuple(r) for r in got.tolist()] == _plain(words, periods, least)


def test_texts_of_a_column_keep_to_themselves(spark):
    own = random.Random(6)
    texts = [" ".join(f"w{w}" for w in _repetitive(own, own.randint(0, 60))) for _ in range(400)]
    texts += [*ODD, "a b " * 3, "a b " * 3, " a  b\ta b\na b a b  c ", "short " + "x" * 3_000_000 + " tail", prose(1)]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "id long, text string, runs string")
    for row in periodic_runs.collapse_runs(docs.coalesce(2)).collect():
        words = [w for w in (row["text"] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        want = _plain(words, 4, 6) if len(words) < 5000 else [(0, len(words), 2)]
        assert [tuple(r) for r in row["runs"]] == want and row["n_words"] == len(words)
        dropped = {w for s, n, p in want for w in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "id long, text string")).count() == 0
