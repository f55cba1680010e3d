"""Sharding, vector search, personal data, piece encoding, passages and the language model against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from made_texts import ODD, prose, replaced

from martlake.llm import decontamination, language_model, personal_data, piece_encoding, sharding, vector_search


def _docs(spark, texts, names="id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), names)


# --- sharding


def _least_capacity(sizes, shards):
    def needed(capacity):
        number, held = 1, 0
        for size in sizes:
            number, held = (number + 1, size) if held + size > capacity else (number, held + size)
        return number

    capacity = max(max(sizes), -(-sum(sizes) // shards))
    while needed(capacity) > shards:
        capacity += 1
    return capacity


@pytest.mark.parametrize("max_cells", [15, 100_000])
def test_capacity_is_the_smallest_possible(spark, max_cells):
    own = random.Random(2)
    texts = ["a" * own.randint(0, 60) + str(k) for k in range(400)] + ["copy"] * 30 + [None, ""]
    rows = _docs(spark, texts, "doc_id long, text string")
    placed = sharding.assign_shards(rows, 7, max_cells=max_cells).toPandas()
    assert sorted(placed["id"]) == list(range(len(texts)))
    groups = rows.select(sharding.group_key().alias("key"), sharding.text_size().alias("size")).groupBy("key").sum("size").orderBy("key").collect()
    assert placed.groupby("shard")["size"].sum().max() == _least_capacity([r["sum(size)"] for r in groups], 7)
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert placed[placed["id"].between(400, 429)]["shard"].nunique() == 1


def test_a_common_text_has_its_own_shard_and_the_others_are_near_equal(spark):
    own = random.Random(12)
    texts = ["a" * own.randint(0, 60) + str(k) for k in range(2400)] + ["a common text of some length that is repeated"] * 600
    placed = sharding.assign_shards(_docs(spark, texts, "doc_id long, text string"), 40).toPandas()
    common = set(placed[placed["id"] >= 2400]["shard"])
    sizes = placed.groupby("shard")["size"].sum().drop(list(common))
    assert len(common) == 1 and len(sizes) == 39
    assert sizes.sort_values().iloc[1] > 0.9 * sizes.max()  # what is left over makes one smaller


def test_shards_of_an_empty_table(spark):
    assert sharding.assign_shards(_docs(spark, [], "doc_id long, text string"), 4).count() == 0


# --- vector search


def test_top_k_equals_a_full_comparison(spark):
    random_ = np.random.default_rng(1)
    vectors = [[float(x) for x in random_.normal(size=8).round(2)] for _ in range(300)]
    vectors[10] = vectors[20] = vectors[30]  # ties
    bad = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [float("inf")] * 8)]
    table = spark.createDataFrame([*enumerate(vectors), *bad], "vec_id long, embedding array<float>")
    whole = vector_search.quantised(table, "vec_id", "embedding")
    found = vector_search.top_k(whole, whole.where("id % 10 = 0"), max_queries=12).collect()
    exact = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    for query in range(0, 300, 10):
        scores = exact @ exact[query]
        best = sorted((k for k in range(300) if k != query), key=lambda k: (-scores[k], k))[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(n + 1, k, scores[k]) for n, k in enumerate(best)]
    assert vector_search.top_k(whole.limit(0), whole.limit(0)).count() == 0


def test_components_of_weak_terms_are_skipped():
    """Each query has a few strong terms; once good vectors are known, the rest is not traversed."""
    random_ = np.random.default_rng(3)
    strong = np.repeat(np.arange(8), 8)[:, None] == np.arange(64) // 8
    queries = np.where(strong, 200, 1) * random_.integers(1, 4, (64, 64))
    vectors = np.concatenate((queries, random_.integers(0, 40, (6000, 64))))
    best = vector_search.Best(np.arange(64), queries, 5)
    for start in range(0, len(vectors), 500):
        best.add(np.arange(start, min(start + 500, len(vectors))), vectors[start:start + 500])
    assert best.traversed < 0.4 * best.possible
    scores = queries @ vectors.T
    for query in range(64):
        want = sorted((k for k in range(len(vectors)) if k != query), key=lambda k: (-scores[query, k], k))[:5]
        own = best.found[0] == query
        assert best.found[1][own].tolist() == want and best.found[2][own].tolist() == scores[query, want].tolist()


# --- personal data (numbers and addresses are made up)

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            good = {"email": True, "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                    "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((match.start(), place, kind, match.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_spans_equal_those_of_the_plain_patterns(spark):
    own = random.Random(4)
    texts = ["".join(own.choice("ab@.. -+_12345 ()é😀") for _ in range(80)) for _ in range(400)]
    texts += ["a@b.c_x@y.zz", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111, +49 (0) 30 1234567", "1.1.1." * 2000, *ODD]
    rows = personal_data.find_personal_data(_docs(spark, texts)).collect()
    for row in rows:
        if row["text"] and len(row["text"]) > 20_000:  # the plain patterns take too long on these
            assert not row["personal_data"]
            continue
        own_spans = [(s["kind"], s["start"], s["end"]) for s in row["personal_data"] if s["kind"] in PATTERNS]
        assert own_spans == _plain_spans(row["text"])


def test_checksums_and_context_decide_on_further_kinds(spark):
    texts = ["account GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "my ssn is 123-45-6789", "part 123-45-6789", None]
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(_docs(spark, texts))).orderBy("id").collect()
    assert [r["text"] for r in masked] == ["account <iban>", texts[1], "my ssn is <ssn>", texts[3], None]


def test_a_text_full_of_numbers_takes_time_in_proportion(spark):
    parts = [(f"10.0.{k % 300}.{k % 256}", "gap" if k % 3 else "é, x@y.zz") for k in range(60_000)]
    text = " ".join(f"{ip} {gap}" for ip, gap in parts)
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(_docs(spark, [text]))).first()["text"]
    assert masked == " ".join(f"{'<ip>' if int(ip.split('.')[2]) < 256 else ip} {gap.replace('x@y.zz', '<email>')}" for ip, gap in parts)


def test_accounts_are_found_whatever_follows(spark):
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32",
                "NO93 8601 1117 947", "DE89370400440532013000", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]  # published examples
    after = ["", " Thank you", " BANK", " I am", " 2024", ", 12", "\nBIC ABCD"]
    texts = [f"{a}{b}" for a in accounts for b in after] + [" ".join(accounts), "ES91 2100 0418 4502 0005", "BE69 5390 0754 7034 BANK"]
    masked = [r["text"] for r in personal_data.mask_personal_data(personal_data.find_personal_data(_docs(spark, texts))).orderBy("id").collect()]
    assert masked == [f"<iban>{b}" for _ in accounts for b in after] + [" ".join(["<iban>"] * len(accounts)), *texts[-2:]]


def test_a_context_word_counts_for_all_numbers_of_a_list(spark):
    numbers = [f"{k}23-45-678{k}" for k in range(1, 9)]
    texts = ["SSN: " + ", ".join(numbers), "SSN: 123-45-6789 (old), 987-65-4321", "SSN: 123-45-6789 and 987-65-4321",
             "SSN: 123-45-6789, then a longer stretch of other words, part 987-65-4321", "parts " + ", ".join(numbers)]
    masked = [r["text"] for r in personal_data.mask_personal_data(personal_data.find_personal_data(_docs(spark, texts))).orderBy("id").collect()]
    assert masked == ["SSN: " + ", ".join(["<ssn>"] * 8), "SSN: <ssn> (old), <ssn>", "SSN: <ssn> and <ssn>",
                      "SSN: <ssn>, then a longer stretch of other words, part 987-65-4321", texts[4]]


# --- piece encoding


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = piece_encoding.Vocabulary(model).processor
    own = random.Random(3)
    texts = ["".join(own.choice("etaoin shrdlu  \n.,19é") for _ in range(200)) for _ in range(100)]
    texts += ["aaaaaaaaaaaaa", "  two  spaces ", "def f(x):\n\treturn x**2", *ODD]
    docs = _docs(spark, texts).selectExpr("*", "'old' as pieces", "1 as decoded")
    rows = piece_encoding.decode_column(piece_encoding.encode_column(docs, model), model).collect()
    for row in rows:
        assert row["pieces"] == library.encode(row["text"] or "") and row["n_pieces"] == len(row["pieces"])
        assert row["decoded"] == (row["text"] or "")
    assert piece_encoding.encode_column(docs.limit(0), model).count() == 0
    assert all(row["exact"] == (row["decoded"] == (row["text"] or "")) for row in rows)


# --- benchmark passages


def test_passages_are_found_despite_replaced_words(spark):
    items = [prose(k, 30) for k in range(8)] + ["short benchmark text of seven words only", None, "two words"]
    benchmark = _docs(spark, items, "item long, text string")
    texts = [f"{prose(50 + k)} {replaced(items[k], 6, 15, 22)} {prose(70 + k)}" for k in range(8)]
    texts += [f"{prose(90)}\n{items[8].upper()}! {prose(91)}", prose(92), " ".join(items[0].split()[:9]), *ODD]
    for block_words in (60, 10_000):
        found = decontamination.find_passages(_docs(spark, texts), benchmark, decontamination.Settings(block_words=block_words)).collect()
        assert {(r["id"], r["item"]) for r in found} == {(k, k) for k in range(9)}
        assert all(r["similarity"] >= 0.8 and r["words"] >= 7 for r in found)
    assert decontamination.find_passages(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_passages_in_scripts_without_spaces(spark):
    """The Chinese characters are drawn at random: the texts mean nothing."""
    own = random.Random(13)
    items = ["".join(chr(own.randrange(0x4E00, 0x9000)) for _ in range(60)) for _ in range(3)] + ["yes", "一二"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item long, text string")
    changed = items[1][:20] + "變" + items[1][21:]
    texts = [f"前文{items[0]}後文", f"text {changed[5:45]} text", "".join(reversed(items[2])), "yes 一二"]
    found = decontamination.find_passages(_docs(spark, texts), benchmark).collect()
    assert sorted((r["id"], r["item"], r["words"]) for r in found) == [(0, 0, 60), (1, 1, 40)]
    assert [(r["item"], r["words"]) for r in decontamination.too_short(benchmark).orderBy("item").collect()] == [(3, 1), (4, 2)]


def test_short_passages_are_found_wherever_words_are_replaced(spark):
    cases = [(12, (k,)) for k in range(12)] + [(12, pair) for pair in combinations(range(12), 2)]
    cases += [(16, (k, 14)) for k in range(14)] + [(20, (1, k, 18)) for k in range(2, 18)] + [(20, (0, 1, 18, 19))]
    benchmark = _docs(spark, [prose(k, k) for k in range(21)], "item long, text string").where("item in (12, 16, 20)")
    texts = [f"{prose(100 + k, 40)} {replaced(prose(n, n), *places)} {prose(300 + k, 40)}" for k, (n, places) in enumerate(cases)]
    texts.append(f"{prose(98, 40)} {replaced(prose(12, 12), 2, 6, 10)} {prose(99, 40)}")  # 9 of 12 words agree
    found = decontamination.find_passages(_docs(spark, texts), benchmark).collect()
    assert sorted((r["id"], r["item"]) for r in found) == [(k, n) for k, (n, _) in enumerate(cases)]
    assert all(r["similarity"] >= 0.8 and r["words"] >= 12 for r in found)


# --- language model


@pytest.mark.parametrize("settings", [{}, {"part_bytes": 4000, "block_bytes": 30_000}])
def test_exact_word_counts_and_better_scores_for_known_runs(spark, settings):
    texts = [prose(k, 60) for k in range(30)] + [prose(3, 60), prose(3, 60).upper(), None, "", "new words here"]
    docs = _docs(spark, texts).selectExpr("*", "id < 30 or id = 32 as training")
    found = {r["id"]: r for r in language_model.score(docs, settings=language_model.Settings(**settings)).collect()}
    split = [[*(t or "").lower().split(), "<end>"] for t in texts]
    counts = Counter(w for k, words in enumerate(split) if k < 30 or k == 32 for w in words)
    total = sum(counts.values())
    for k, words in enumerate(split):
        row = found[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row["score"] <= 0
    assert found[30]["score"] == found[31]["score"]


def test_levels_read_back_what_was_entered():
    settings = language_model.Settings()
    keys, counts = np.arange(1, 5000, dtype=np.uint64) * np.uint64(7919), np.arange(1, 5000)
    row = {"part": 0, "words": b"", "counts": b"", "bits": language_model._filled(keys, counts, settings).tobytes()}
    found = language_model.Block([row], 1, settings).levels(keys)
    true = language_model.levels(counts, settings.base)
    assert (found >= true).all() and (found > true).mean() < 0.03


def test_model_without_training_texts(spark):
    docs = _docs(spark, ["a b", None]).selectExpr("*", "false as training")
    assert [(r["n_tokens"], r["train_tokens"], r["score"]) for r in language_model.score(docs).collect()] == [(3, 0, 0.0), (1, 0, 0.0)]
