"""Mixing sources: the rule of highest quotients seat by seat, and what shards take word by word."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from martlake.llm import source_mix


def _one_by_one(targets, seats, limits):
    won = [0] * len(targets)
    for _ in range(seats):
        open_ = [k for k in range(len(targets)) if won[k] < limits[k] and targets[k] > 0]
        won[max(open_, key=lambda k: (targets[k] / (2 * won[k] + 1), -k))] += 1
    return won


def test_seats_go_to_the_highest_quotients():
    own = random.Random(3)
    for _ in range(300):
        targets = np.array([own.choice([0.0, 5.0, 5.0, own.random() * 50]) for _ in range(own.randint(1, 8))] + [1.0])
        limits = np.array([own.randint(5, 60) for _ in targets])
        before = np.zeros(len(targets), int)
        for seats in range(0, int(limits[targets > 0].sum()) + 1, 7):
            now = source_mix.apportion(targets, seats, limits)
            assert now.tolist() == _one_by_one(targets, seats, limits)
            assert (now >= before).all()  # more blocks never take one away
            before = now


def test_targets_stop_at_the_most_and_share_the_rest():
    sizes, weights = np.array([10, 1000, 1000]), np.array([3.0, 1.0, 2.0])
    assert source_mix.target_sizes(sizes, weights, 3).tolist() == pytest.approx([30, 1980 / 3, 1980 * 2 / 3])


def _documents(spark):
    own = random.Random(4)
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(own.randint(0, 40))), own.choice(["a", "a", "a", "b", "c", None])) for k in range(600)]
    rows += [(1000, None, "a"), (1001, " \t\n ", "b"), (1002, "", "only empty"), (1003, "one  two 　x\n", "b"), (1003, "one  two 　x\n", "b")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def test_shards_take_what_the_targets_ask(spark):
    rows, docs = _documents(spark)
    mixed = source_mix.mix_sources(docs, {"a": 1.0, "b": 4.0, None: 2.0}, shards=5)
    got = mixed.collect()
    assert sorted(r["id"] for r in got) == sorted(r[0] for r in rows)
    sizes = {key: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text, _ in rows}
    taken, shards = Counter(), Counter()
    for row in got:
        assert row["size"] == sizes[row["id"]]
        covered = Counter(w for part in row["parts"] for w in range(part["first"], part["first"] + part["words"]))
        assert max(covered.values(), default=0) <= 3 and all(0 <= w < row["size"] for w in covered)
        if covered:
            assert max(covered.values()) - min(covered[w] for w in range(row["size"])) <= 1
        taken[row["source"]] += sum(part["words"] for part in row["parts"])
        for part in row["parts"]:
            shards[part["shard"]] += part["words"]
    for source, target in {(r["source"], r["target"]) for r in got}:
        assert abs(taken[source] - target) <= max(1, target / 100)
    assert max(shards.values()) - min(shards.values()) <= 0.01 * sum(shards.values())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mix.mix_sources(
        docs.repartition(7), {"a": 1.0, "b": 4.0, None: 2.0}, shards=5).collect()))


def test_shard_texts_hold_the_words_taken(spark):
    rows, docs = _documents(spark)
    docs = docs.dropDuplicates(["doc_id"])
    mixed = source_mix.mix_sources(docs, {"a": 1.0, "b": 4.0}, shards=3)
    texts = {key: (text or "").split() for key, text, _ in rows if key < 1000}
    got = Counter((r["shard"], r["id"], tuple(r["text"].split())) for r in source_mix.shard_texts(docs, mixed).collect() if r["id"] < 1000)
    want = Counter((p["shard"], r["id"], tuple(texts[r["id"]][p["first"]:p["first"] + p["words"]]))
                   for r in mixed.collect() if r["id"] < 1000 for p in r["parts"])
    assert got == want


def test_tables_with_nothing_to_mix(spark):
    names = "doc_id long, text string, source string, size long, edges string, place long"
    assert source_mix.mix_sources(spark.createDataFrame([], names), {"a": 1.0}).count() == 0
    rows = source_mix.mix_sources(spark.createDataFrame([(1, None, "a", 5, "", 1), (2, "x y", "b", 5, "", 1)], names), {"a": 1.0}).collect()
    assert all(r["parts"] == [] and r["target"] == 0 for r in rows)
