"""Held-out accuracy of the subword classifier and the language identifier on made-up texts."""

from __future__ import annotations

import pytest
from made_texts import ODD, prose

from martlake.llm import language_id
from martlake.llm import subword_classifier as subwords

SMALL = subwords.Settings(bits=14, max_texts=200, steps=1500, prior=0.5)


@pytest.fixture(scope="module")
def texts(spark):
    """Class 1 holds words with a stem that class 0 lacks, never the same word twice."""
    rows = [(k, prose(k) + (f" zork{prose(1000 + k, 1)}" * 4 if k % 2 else ""), k % 2) for k in range(300)]
    return spark.createDataFrame(rows, "id long, text string, label long")


def test_unseen_spellings_are_recognised(texts):
    model = subwords.fit(texts.select("id", "text"), texts.where("id < 200").select("id", "label"), SMALL)
    held = subwords.score(texts.where("id >= 200"), model).collect()
    assert sum((r["score"] >= 0.5) == r["label"] for r in held) >= 97


def test_every_odd_text_gets_a_score(spark, texts):
    model = subwords.fit(texts.select("id", "text"), texts.select("id", "label"), SMALL)
    odd = spark.createDataFrame([(k, t, "old") for k, t in enumerate(ODD)], "id long, text string, score string")
    scored = subwords.score(odd, model).collect()
    assert len(scored) == len(ODD) and all(0 <= r["score"] <= 1 for r in scored)
    assert subwords.score(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("label, expected", [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_without_two_classes_the_score_is_the_share(spark, label, expected):
    labels = spark.createDataFrame([(1, label)], "id long, label long")
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "id long, text string")
    scores = [r["score"] for r in subwords.score(docs, subwords.fit(docs, labels, SMALL)).collect()]
    assert scores == pytest.approx([expected] * 2, abs=0.02)


def test_languages_are_told_apart_and_strange_texts_rejected(spark):
    alphabets = {"xa": "abcdefg", "xb": "efghijk", "xc": "éèçàùâê"}
    rows = [(i * 1000 + k, prose(i * 1000 + k, 40, letters), name) for i, (name, letters) in enumerate(alphabets.items()) for k in range(60)]
    known = spark.createDataFrame([*rows, (9000, None, "xa"), (9001, "abc", None)], "id long, text string, language string")
    model = language_id.fit(known.where("id % 1000 < 40"))
    found = language_id.identify(known.where("id % 1000 >= 40").withColumnRenamed("language", "truth"), model).collect()
    assert len(found) == 60 and all(r["language"] == r["truth"] and 0 <= r["cosine"] <= 1 for r in found)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 34 !?"), (3, "wxyz wyxz zzyx xyzw " * 9), (4, "abc " * 200_000)], "id long, text string")
    odd = {r["id"]: r for r in language_id.identify(odd, model).collect()}
    assert [odd[k]["language"] for k in (0, 1, 2)] == ["und"] * 3
    assert not any(odd[k]["accepted"] for k in range(4)) and odd[4]["language"] == "xa"


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([], "id long, text string, language string")
    docs = spark.createDataFrame([(1, "text")], "id long, text string")
    assert [r["language"] for r in language_id.identify(docs, language_id.fit(nothing)).collect()] == ["und"]
