"""Keyword reports: words of search texts and of the names of active products.

Segmentation (:func:`martlake.functions.text.words`) is a built-in regular
expression evaluated inside Spark's generated code; each text yields its
distinct words, exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import words
from ..functions.times import emission_time, millis_to_text, window_start_millis

SEARCH_WINDOW_MS = 10_000
SEARCH_SOURCE = "search"
# Product activity sources and the count each one credits.
ACTIVITY_SOURCES = [("click", "click_ct"), ("order", "order_ct"), ("cart", "cart_ct")]


def explode_keywords(df: DataFrame, column: str, keys: list[str], dictionary: DataFrame | None = None,
                     out: str = "keyword") -> DataFrame:
    """One row per row of ``df`` (identified by ``keys``) and distinct word of its text ``column``.

    With a ``dictionary`` (a one-column frame of words) Han runs are further
    split into dictionary words, see :func:`segment_han_runs`.
    """
    tokens = df.select(*keys, F.explode(words(column)).alias(out))
    if dictionary is None:
        return tokens
    return segment_han_runs(tokens, out, dictionary).dropDuplicates([*keys, out])


def keyword_tokens(searches: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """One row per search and distinct word of its text: seq, keyword."""
    return explode_keywords(searches, "keyword", ["seq"], dictionary)


HAN_RUN = r"\A\p{IsHan}+\z"


def segment_han_runs(df: DataFrame, word_col: str, dictionary: DataFrame) -> DataFrame:
    """Split each Han word of ``word_col`` into dictionary words, longest match first, left to right.

    Characters that start no dictionary word become words of their own; other
    words pass through unchanged.  Each distinct Han run is segmented once: its
    substrings up to the longest dictionary word are joined to the dictionary
    (an equi-join, so Spark picks the strategy from the sizes), the longest match
    at every position is kept, and an ``aggregate`` walks the positions greedily.
    """
    vocab = dictionary.select(F.lower(F.col(dictionary.columns[0])).alias("w")).filter(F.length("w") >= 2).distinct()
    longest = vocab.agg(F.max(F.length("w"))).first()[0] or 1
    han = F.col(word_col).rlike(HAN_RUN)
    runs = df.filter(han).select(F.col(word_col).alias("run")).distinct()
    starts = runs.select("run", F.explode(F.sequence(F.lit(0), F.length("run") - 1)).alias("i"))
    pieces = starts.select("run", "i", F.explode(F.sequence(
        F.lit(2), F.least(F.lit(longest), F.length("run") - F.col("i")))).alias("n")).filter(F.col("n") >= 2)
    hits = (pieces.join(vocab, F.substring("run", F.col("i") + 1, F.col("n")) == F.col("w"))
            .groupBy("run", "i").agg(F.max("n").alias("n")))
    spans = hits.groupBy("run").agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("at"))
    walked = runs.join(spans, "run", "left").select("run", F.aggregate(
        F.sequence(F.lit(0), F.length("run") - 1),
        F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("out")),
        lambda acc, i: F.when(i == acc["next"], F.struct(
            (i + F.coalesce(F.element_at(F.coalesce("at", F.create_map().cast("map<int,int>")), i), F.lit(1)))
            .alias("next"),
            F.concat(acc["out"], F.array(F.substring("run", i + 1, F.coalesce(
                F.element_at(F.coalesce("at", F.create_map().cast("map<int,int>")), i), F.lit(1))))).alias("out")))
        .otherwise(acc)).getField("out").alias("parts"))
    split = (df.filter(han).join(walked, F.col(word_col) == F.col("run"))
             .withColumn(word_col, F.explode("parts")).drop("run", "parts"))
    return df.filter(~han).unionByName(split)


def search_keyword_stats(searches: DataFrame, size_ms: int = SEARCH_WINDOW_MS,
                         dictionary: DataFrame | None = None) -> DataFrame:
    """Per window and word, the number of searches containing the word; source 'search'."""
    timed = searches.select("seq", "keyword", window_start_millis("ts", size_ms).alias("__wstart"))
    tokens = explode_keywords(timed, "keyword", ["seq", "__wstart"], dictionary)
    agg = tokens.groupBy("__wstart", "keyword").agg(F.count(F.lit(1)).alias("ct"))
    return agg.select(millis_to_text("__wstart").alias("stt"),
                      millis_to_text(F.col("__wstart") + F.lit(size_ms)).alias("edt"),
                      "keyword", F.lit(SEARCH_SOURCE).alias("source"), "ct", emission_time().alias("ts"))


def active_products(product_stats: DataFrame) -> DataFrame:
    """Product report rows with any click, order or cart activity."""
    return product_stats.filter((F.col("click_ct") > 0) | (F.col("order_ct") > 0) | (F.col("cart_ct") > 0))


def unpivot_counts(product_stats: DataFrame, keys=("stt", "edt", "sku_id")) -> DataFrame:
    """One row per row and activity source with a positive count: keys, source, ct."""
    stacked = product_stats.select(
        *keys, F.explode(F.array(*[F.struct(F.lit(src).alias("source"), F.col(c).cast("bigint").alias("ct"))
                                   for src, c in ACTIVITY_SOURCES])).alias("u"))
    return stacked.select(*keys, "u.source", "u.ct").filter(F.col("ct") > 0)


def product_keyword_stats(product_stats: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Clicks, orders and cart adds credited to each word of the product names, per window.

    Each active row credits its full count to every distinct word of its
    ``sku_name``; credits are summed per (stt, edt, keyword, source).
    """
    credited = unpivot_counts(active_products(product_stats), keys=("stt", "edt", "sku_id", "sku_name"))
    per_word = explode_keywords(credited, "sku_name", ["stt", "edt", "sku_id", "source", "ct"], dictionary)
    agg = per_word.groupBy("stt", "edt", "keyword", "source").agg(F.sum("ct").alias("ct"))
    return agg.select("stt", "edt", "keyword", "source", "ct", emission_time().alias("ts"))
