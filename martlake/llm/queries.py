"""The corpus operators applied to whole tables: each function takes (spark, folder) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import decontamination, language_id, language_model, manifest, ngram_join, periodic_runs, personal_data, piece_encoding
from martlake.llm import sharding, source_mix, vector_search
from martlake.llm import subword_classifier as subwords


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int, held: int) -> Column:
    """Whether a document is held out from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held


def _classified(spark: SparkSession, folder: str, label: str, held_out: Column, least: float, settings: subwords.Settings) -> DataFrame:
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    model = subwords.fit(docs.withColumnRenamed("doc_id", "id"), labels, settings)
    return subwords.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is well written; learned from three quarters of the labels."""
    return _classified(spark, folder, "quality", _fold(4, 2), 0.7, QUALITY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; learned from four fifths of the labels."""
    return _classified(spark, folder, "toxic", _fold(5, 0), 0.5, TOXICITY)


QUALITY = subwords.Settings(fold_case=False, rate=0.3, prior=0.5)  # capitals tell shouting from prose
TOXICITY = subwords.Settings(prior=0.3)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    return sharding.assign_shards(_table(spark, folder, "documents"), 40).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth vector, by exact search over all."""
    vectors = vector_search.quantised(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the four pattern-defined kinds, their digest, and all spans."""
    docs = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    defined = ("email", "ip", "card", "phone")
    found = docs.select("doc_id", "personal_data")
    return found.select(
        "doc_id", *[F.size(personal_data.of_kinds(F.col("personal_data"), k)).cast("long").alias(f"n_{k}") for k in defined],
        F.sha2(personal_data.written(personal_data.of_kinds(F.col("personal_data"), *defined)), 256).alias("base_sha256"),
        personal_data.written(F.col("personal_data")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; learned from four fifths of the documents whose language is known."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(~_fold(5, 0)).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language")))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", _fold(5, 0).alias("held_out"), F.col("language").alias("lang_pred"), F.col("cosine").alias("score"), "accepted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text: one row per document and text."""
    return decontamination.find_passages(
        _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"),
        _table(spark, folder, "benchmark").select(F.col("item_id").alias("item"), "text")).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "words", "similarity", "passage")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document, and how many different texts it is linked with."""
    found = ngram_join.similar_documents(_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "links", "copy_of")


def vocabulary_file(name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to exactly its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return piece_encoding.encode_column(docs, vocabulary_file()).select("doc_id", "n_pieces", "pieces", "exact")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a model of six sevenths of them."""
    docs = _table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", (~_fold(7, 2)).alias("training"))
    return language_model.score(docs).withColumnRenamed("id", "doc_id").select(
        "doc_id", _fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much a mix takes of each document if the sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names."""
    docs = _table(spark, folder, "documents")
    names = sorted((row["source"] for row in docs.select("source").distinct().collect()), key=lambda name: (name is None, name))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda sum_, part: sum_ + part["words"])
    return source_mix.mix_sources(docs, {name: k % 3 + 1 for k, name in enumerate(names)}).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "parts")


def verified_manifest(docs: DataFrame, n_chars_now: Column) -> DataFrame:
    """The manifest of ``documents``, a tree for each language, and whether each document is still as recorded.

    ``n_chars_now`` is what a document says of its length now; its other columns are unchanged.
    """
    recorded, now = (manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
                     for n_chars in (F.col("n_chars"), n_chars_now))
    beside = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return manifest.build_manifest(docs, "doc_id", "lang", recorded, now).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in each document, the one with most repetitions, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    # length / period compared exactly, by products
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
