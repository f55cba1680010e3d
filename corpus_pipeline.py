"""Prepare a corpus for training: STAGES in order, each on all that the one before it kept.

Every stage takes (spark, docs, folder) with the columns of ``documents`` and returns a
DataFrame; run() writes each result as Parquet and reads it back for the next stage.  Extra
columns of the documents pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import decontamination, ngram_join, personal_data, piece_encoding, queries
from martlake.llm import subword_classifier as subwords
from martlake.session import new_work_dir

BROADCAST_IDS = 2_000_000  # up to so many ids go to all workers, else the join shuffles


def _unused(docs: DataFrame, name: str) -> str:
    """A name like the given one that no column has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _ids(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    return docs.select(F.col(key).alias("id"), "text")


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that tells their rows apart: doc_id, or row numbers where it is null or repeated."""
    if not docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").limit(1).count():
        return docs, "doc_id"
    path, key = new_work_dir(docs.sparkSession, "numbered"), _unused(docs, "row_number")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), key


def _without(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The documents whose key is not among the ids (id)."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "rejected")
    ids.select(F.col("id").alias(key)).distinct().write.parquet(path)
    ids = spark.read.parquet(path)
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier learned from ``labels.toxic`` finds toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    score = _unused(docs, "toxicity")
    return subwords.score(docs, subwords.fit(_ids(docs), labels, queries.TOXICITY), into=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, whatever ids different texts have."""
    keyed, key = _keyed(docs)
    path = new_work_dir(spark, "classes")
    ngram_join.similar_documents(_ids(keyed, key)).select("id", "class_id").write.parquet(path)
    return _without(keyed, spark.read.parquet(path).where("id != class_id"), key).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of ``benchmark``."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("item"), "text")
    keyed, key = _keyed(docs)
    return _without(keyed, decontamination.find_passages(_ids(keyed, key), benchmark), key).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind; n_chars follows the new text."""
    found = _unused(docs, "personal_data")
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(docs, into=found), found=found)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of each text, their number, and whether they decode to exactly the text."""
    pieces, number, exact = (_unused(docs, name) for name in ("pieces", "n_pieces", "exact"))
    return piece_encoding.encode_column(docs, queries.vocabulary_file(), into=pieces, number=number, exact=exact)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
