"""Keyword segmentation of search texts and product names.

A text is lower-cased, then split into maximal runs of Han characters and
maximal runs of other letters or digits; everything else separates words.  Each
word counts once per text.  Without a dictionary a Han run stays one word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Han runs, or runs of letters and digits that are not Han (Java regex syntax).
WORD_PATTERN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def words(text) -> Column:
    """Distinct words of a text as an array, in order of first appearance; empty for NULL."""
    t = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(F.lower(t), F.lit(WORD_PATTERN), 0)
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))
