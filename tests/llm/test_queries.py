"""The corpus queries over whole tables: their columns recomputed row by row."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from martlake.llm import queries

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
            "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _fold(key: int, parts: int) -> int:
    return crc32(str(key).encode()) % parts


def _documents(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def _rows(frame, docs):
    rows = frame.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    return rows


@pytest.mark.parametrize("query, parts, held, least", [(queries.quality_scores, 4, 2, 0.7), (queries.toxicity_scores, 5, 0, 0.5)])
def test_classifier_columns(spark, folder, query, parts, held, least):
    for row in _rows(query(spark, folder), _documents(spark, folder)):
        assert row["held_out"] == (_fold(row["doc_id"], parts) == held)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= least)


def test_language_columns(spark, folder):
    docs = _documents(spark, folder)
    known = {r["lang"] for r in docs.values() if r["lang"] is not None}
    for row in _rows(queries.document_languages(spark, folder), docs):
        text = docs[row["doc_id"]]["text"] or ""
        assert row["held_out"] == (_fold(row["doc_id"], 5) == 0) and 0 <= row["score"] <= 1
        assert row["lang_pred"] in known if any(c.isalpha() for c in text) else row["lang_pred"] == "und"


def test_language_model_columns(spark, folder):
    docs = _documents(spark, folder)
    tokens = {key: [*re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (r["text"] or "").encode())), None] for key, r in docs.items()}
    counts = Counter(t for key, own in tokens.items() if _fold(key, 7) != 2 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for row in _rows(queries.language_model_scores(spark, folder), docs):
        own = tokens[row["doc_id"]]
        assert row["held_out"] == (_fold(row["doc_id"], 7) == 2)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert row["base_score"] == pytest.approx(base, rel=1e-6)
        assert row["score"] < 0


def test_shard_columns(spark, folder):
    docs = _documents(spark, folder)
    shards = {}
    for row in _rows(queries.document_shards(spark, folder), docs):
        text = (docs[row["doc_id"]]["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(text) + 16, crc32(text), "bytes", None)
        shards.setdefault(row["shard"], []).append((row["slot"], text))
    assert set(shards) <= set(range(40))
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())
    assert sum(len({text for _, text in rows}) for rows in shards.values()) == len({text for rows in shards.values() for _, text in rows})


def test_personal_data_columns(spark, folder):
    docs = _documents(spark, folder)
    for row in _rows(queries.personal_data_report(spark, folder), docs):
        found = []
        for place, (kind, pattern) in enumerate(PATTERNS.items()):
            for match in re.finditer(pattern, docs[row["doc_id"]]["text"] or ""):
                digits = re.sub("[^0-9]", "", match[0])
                doubled = sum(d * 2 - 9 * (d > 4) if k % 2 else d for k, d in enumerate(map(int, reversed(digits))))
                if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                        "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                    found.append((match.start(), place, f"{kind}:{match.start()}:{match.end()}"))
        written = [span for _, _, span in sorted(found)]
        assert row["base_sha256"] == sha256(",".join(written).encode()).hexdigest()
        assert {k: row[f"n_{k}"] for k in PATTERNS} == {k: sum(s.startswith(k) for s in written) for k in PATTERNS}
        assert set(written) <= set(row["spans"].split(","))
