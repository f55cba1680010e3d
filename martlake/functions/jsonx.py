"""JSON expressions for schemaless change-record payloads.

Spark's JSON parsers stop at the end of the first value and spell numbers anew
(``1.10`` becomes ``1.1``, long decimals lose digits).  The expressions here accept
a text only when it is one JSON value as a whole, and keep numbers as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
DIGITS = r"\A[0-9]+\z"
# The next number outside strings, after whatever precedes it.  An invalid number ends the matching.
NEXT_NUMBER = (r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
               r'(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?![\w.+-])')
FLAT_OBJECT = r"\A[^{\[]*\{[^{\[]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_json(text) -> Column:
    """A text as VARIANT; NULL unless all of it is one JSON value.

    The text is parsed as the first of two array elements, so anything after its value shows.
    The checks read the parsed pair as a lambda's argument, which Spark evaluates once.
    """
    t = _col(text)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), F.length(t), F.lit("]"))).try_cast("array<variant>")

    def first(p):
        ends_there = F.try_variant_get(F.try_element_at(p, F.lit(2)), "$", "int") == F.length(t)
        return F.when((F.size(p) == 2) & ends_there, F.try_element_at(p, F.lit(1)))

    return F.element_at(F.transform(F.array(pair), first), 1)


def quoted_numbers(text) -> Column:
    """A JSON text whose numbers are strings, spelled as written."""
    return F.regexp_replace(_col(text), NEXT_NUMBER, '$1"$2"')


def as_variant_map(text) -> Column:
    """A JSON object text as ``map<string, variant>``; NULL for anything but an object."""
    return whole_json(text).try_cast("map<string,variant>")


def drop_null_fields(variant_map) -> Column:
    """Entries of a payload map whose value is not JSON null."""
    return F.map_filter(_col(variant_map), lambda k, v: ~F.is_variant_null(v))


def compact_length_without_nulls(text) -> Column:
    """Length of a JSON object's compact text without its null-valued fields, numbers as written.

    NULL when the text is not a JSON object.
    """
    quoted = quoted_numbers(text)
    quotes = F.length(quoted) - F.length(_col(text))
    return F.length(F.to_json(drop_null_fields(as_variant_map(quoted)))) - quotes


def compact_text_is_longer(text, length: int) -> Column:
    """Whether a JSON object's compact text without its null-valued fields has more characters than ``length`` (up to 10).

    Two fields with a value are enough, as ``{"":1,"a":2}`` has 12; only the few other texts are measured.
    """
    if length > 10:
        raise ValueError("two fields may have no more than 11 characters")
    several = F.size(drop_null_fields(as_variant_map(text))) >= 2
    return F.when(several, F.lit(True)).otherwise(F.coalesce(compact_length_without_nulls(text) > length, F.lit(False)))


def as_text_map(text) -> Column:
    """A JSON object text as ``map<string, string>``: strings without quotes, numbers and
    nested values as their JSON text (``1.10`` stays ``1.10``), NULL for JSON null."""
    plain, quoted = (F.from_json(t, "map<string,string>") for t in (_col(text), quoted_numbers(text)))
    nested_too = F.map_zip_with(plain, quoted, lambda k, as_is, q: F.when(as_is.rlike(r"\A[{\[]"), as_is).otherwise(q))
    return F.when(_col(text).rlike(FLAT_OBJECT), quoted).otherwise(nested_too)


def field_text(text_map, key) -> Column:
    """Text of one payload field of a :func:`as_text_map` map."""
    return F.element_at(_col(text_map), key if isinstance(key, Column) else F.lit(key))


def integer_text(text) -> Column:
    """A plain decimal integer text (ASCII digits only) as bigint; NULL otherwise or on overflow."""
    t = _col(text)
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))
