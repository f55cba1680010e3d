"""The Merkle manifest against a plain one built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martlake.llm import manifest


def _above(digest, *more):
    return sha256("".join((digest, *more)).encode()).hexdigest()


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_above(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _beside(levels, place):
    found = []
    for level in levels[:-1]:
        found.append(level[place ^ 1] if place ^ 1 < len(level) else "")
        place //= 2
    return found


def _plain(rows):
    """(id, leaf) -> (subroot, root, what lies beside the way) for rows (id, tree, leaf)."""
    trees = {}
    for key, tree, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(tree, []).append((key, leaf))
    own = {tree: _levels([leaf for _, leaf in leaves]) for tree, leaves in trees.items()}
    top = _levels([levels[-1][0] for levels in own.values()])
    return {(key, leaf): (own[tree][-1][0], top[-1][0], _beside(own[tree], k) + _beside(top, t))
            for t, (tree, leaves) in enumerate(trees.items()) for k, (key, leaf) in enumerate(leaves)}


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_a_plain_tree(spark, levels):  # with small superblocks most trees need several exchanges
    rows = [(k, f"t{min(k % 40, 5)}" if k % 7 else None, f"text {k}") for k in range(60)] + [(100, "alone", None), (100, "alone!", ""), (None, "t1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    digest = manifest.record_digest(F.col("doc_id"), F.col("text"))
    changed = F.when(F.col("doc_id") % 9 == 0, F.sha2(F.lit("other").cast("binary"), 256)).otherwise(digest)
    got = manifest.build_manifest(docs, "doc_id", "lang", digest, changed, levels).collect()
    want = _plain([(r["doc_id"], r["lang"], r["d"]) for r in docs.withColumn("d", digest).collect()])
    assert len(got) == len(rows)
    for row in got:
        subroot, root, beside = want[row["id"], row["leaf"]]
        assert (row["subroot"], row["root"], [step[1:] for step in row["proof"]]) == (subroot, root, beside)
        assert manifest.fold(row["leaf"], row["proof"]) == root
        assert (row["folded"] == root) == (row["id"] is None or row["id"] % 9 != 0)


def test_fields_are_told_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "c"), ("", "c"), ("-", "c"), ("é", None)]
    docs = spark.createDataFrame(rows, "a string, b string").select(manifest.record_digest(F.col("a"), F.col("b")).alias("d"))
    written = ["1:a2:bc", "2:ab1:c", "-1:c", "0:1:c", "1:-1:c", "2:é-"]
    assert [r["d"] for r in docs.collect()] == [sha256(w.encode()).hexdigest() for w in written]


def test_empty_table_and_clashing_names(spark):
    names = "doc_id long, lang string, digest string, pos long, part string, size long, key string"
    digest = manifest.record_digest(F.col("doc_id"))
    assert manifest.build_manifest(spark.createDataFrame([], names), "doc_id", "lang", digest).count() == 0
    one = manifest.build_manifest(spark.createDataFrame([(1, "en", "", 5, "", 6, "")] * 2, names), "doc_id", "lang", digest).collect()
    assert len(one) == 2 and all(r["folded"] == r["root"] for r in one)
