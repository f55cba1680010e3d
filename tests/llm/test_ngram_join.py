"""The Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from made_texts import ODD, prose, replaced

from martlake.llm import ngram_join
from martlake.llm.components import connected


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _joined(spark, rows, **settings):
    docs = spark.createDataFrame([(*row, "extra", 1) for row in rows], "id long, text string, class_id string, links int")
    return {r["id"]: r for r in ngram_join.similar_documents(docs, ngram_join.Settings(**settings)).collect()}


def test_all_links_above_the_threshold_are_found(spark):
    rows = [(10 * k, prose(k)) for k in range(12)]
    rows += [(10 * k + j, replaced(prose(k), *range(j, 3 * j, 2))) for k in range(6) for j in range(1, 5)]
    found = _joined(spark, rows, block=3)  # groups are larger than a block
    near = {i: 0 for i, _ in rows}
    root = {i: i for i, _ in rows}
    for (i, a), (j, b) in combinations(rows, 2):
        a, b = _shingles(a), _shingles(b)
        if len(a & b) >= 0.8 * len(a | b):
            near[i] += 1
            near[j] += 1
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = {k: new if r == old else r for k, r in root.items()}
    assert sum(near.values()) > 10
    assert {i: r["links"] for i, r in found.items()} == near
    assert {i: r["class_id"] for i, r in found.items()} == root


def test_copies_odd_texts_and_repeated_rows(spark):
    rows = list(enumerate(ODD)) + [(100 + k, prose(1)) for k in range(500)] + [(5, ODD[5])]
    found = _joined(spark, rows)
    assert {found[k]["class_id"] for k in range(100, 600)} == {100}
    assert found[100]["links"] == 0
    assert [found[k]["class_id"] for k in range(len(ODD))] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


def test_near_copies_in_scripts_without_spaces(spark):
    """Random Chinese characters; one text is another with two of them replaced."""
    own = random.Random(2)
    text = "".join(chr(own.randrange(0x4E00, 0x9000)) for _ in range(150))
    rows = [(1, text), (2, text[:40] + "變" + text[41:100] + "變" + text[101:]), (3, text[::-1])]
    assert {k: (r["class_id"], r["links"]) for k, r in _joined(spark, rows).items()} == {1: (1, 1), 2: (1, 1), 3: (3, 0)}


def test_empty_table(spark):
    assert _joined(spark, []) == {}


def test_prefixes_shorten_until_the_target_recall():
    depths = [ngram_join.Settings(recall=r).depth for r in (0.5, 0.9, 0.995, 0.99999)]
    assert depths == sorted(depths, reverse=True) and depths[0] > depths[-1] >= 1


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 60)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}
