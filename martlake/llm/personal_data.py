"""Personal data in text, found with Spark SQL functions alone.

Patterns propose spans, checks confirm them (parts of an address, number of digits, the Luhn
sum of card numbers, the mod-97 sum of bank accounts), and words just before a span raise its
score.  E-mail addresses, IP addresses, card and phone numbers count whenever their check
passes; kinds that only context can tell from other numbers count from a score of 0.5.

Every pattern is written so that it never scans a character more than a few times: it begins
where a run of its first characters begins (or where the last match ended) and gives nothing
back, so very long runs of letters or digits cost no more than other text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE = 1024  # characters that a page of a text has while spans are masked
CONTEXT = 40  # characters before a span in which a context word counts, also for the rest of a list that begins there
_LISTED = r"^\s*+(?:[,;/|&]\s*+)?(?:(?:and|or)\s++)?$"  # what lies between neighbours in a list


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    needs: str  # characters of which every match holds one
    base: float  # score of a confirmed span
    context: str  # words that add 0.4
    always: bool  # counts whatever its score


def _from_run(characters: str, rest: str) -> str:
    """A run of the characters from its beginning, or from the end of the last match."""
    return rf"(?:\G|(?<![{characters}]))[{characters}]++{rest}"


#: Countries by the length of their bank account numbers (IBAN).
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT GW HN HU LB MA MG ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _account() -> str:
    """An account number, whole or in groups of four; its country says where it ends, whatever follows."""
    def rest(length: int) -> str:
        groups, left = divmod(length - 4, 4)
        return rf"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (rf" ?[A-Z0-9]{{{left}}}" if left else "")

    each = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, countries in ACCOUNTS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{each})\b"


KINDS = (
    Kind("email", _from_run("A-Za-z0-9._%+-", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"), "@", 0.9, "mail|contact|write", True),
    Kind("ip", _from_run("0-9", r"\.[0-9]++\.[0-9]++\.[0-9]++"), "0-9", 0.6, r"\bip\b|address|host|server", True),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", "0-9", 0.8, "card|visa|credit|pay", True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, "phone|tel|call|mobile|fax", True),
    Kind("iban", _account(), "0-9", 0.9, "iban|account|bank", False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "0-9", 0.2, r"\bssn\b|social security", False),
)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right doubles, less 9 if over 9; the sum is a multiple of 10."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _mod97(account: Column) -> Column:
    """The account with its first four characters last and letters as 10 to 35 leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), lambda left, c: F.coalesce(
        left * 10 + c.try_cast("int"), left * 100 + F.ascii(c) - 55) % 97) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)"), F.lit(256)) <= 255)
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & _luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return _mod97(match)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times but compute it once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, kind: str, join: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """Each value joined with all values before it, where the join is associative.

    Appending to an array copies it, so only arrays of a block's length, and one of all blocks, grow step by step.
    """
    def grown(part: Column) -> Column:
        return F.aggregate(part, F.array().cast(f"array<{kind}>"), lambda done, x: F.array_append(
            done, F.when(F.size(done) == 0, x).otherwise(join(F.try_element_at(done, F.lit(-1)), x)).cast(kind)))

    def finished(parts: Column, so_far: Column) -> Column:
        return F.flatten(F.transform(parts, lambda part, k: F.when(k == 0, part).otherwise(
            F.transform(part, lambda x: join(F.get(so_far, k - 1), x).cast(kind)))))

    def blocks(all_values: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.size(all_values) - 1, F.lit(block)), lambda at: grown(F.slice(all_values, at + 1, F.lit(block))))
        return _with(parts, lambda own: _with(grown(F.transform(own, lambda part: F.element_at(part, -1))), lambda so_far: finished(own, so_far)))

    return _with(values, lambda v: F.when(F.size(v) == 0, F.array().cast(f"array<{kind}>")).when(F.size(v) <= block, grown(v)).otherwise(blocks(v)))


def _end(text: Column) -> Column:
    return F.substring(text, -CONTEXT, CONTEXT)


def _spans(text: Column, kind: Kind, place: int) -> Column:
    """array<struct<start, place, kind, end, score, always>> of the kind's confirmed spans, in code points.

    Splitting a text at the matches gives what lies between them, and so where each match begins.
    """
    between = F.split(text, kind.pattern, -1).alias("gap")
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match")

    def steps(pairs: Column, tails: Column) -> Column:
        """The length of each gap and match, and whether it has context: 1 yes, -1 no, 0 as the match before it in its list."""
        def step(pair: Column, k: Column) -> Column:
            past = F.array_join(F.slice(tails, F.greatest(k - CONTEXT // 2, F.lit(0)) + 1, F.least(k, F.lit(CONTEXT // 2))), "")  # a match has 2 characters or more
            near = F.lower(_end(F.concat(past, _end(pair["gap"])))).rlike(kind.context)
            return F.struct((F.length(pair["gap"]) + F.length(pair["match"])).alias("end"),
                            F.when(near, 1).when(pair["gap"].rlike(_LISTED), 0).otherwise(-1).alias("near"))

        return F.transform(pairs, step)

    def reached(pairs: Column) -> Column:
        """Where each match ends, and whether it has context."""
        tails = F.transform(pairs, lambda p: _end(F.concat(_end(p["gap"]), _end(p["match"]))))
        return _running(_with(tails, lambda t: steps(pairs, t)), "struct<end:int,near:int>", lambda a, b: F.struct(
            (a["end"] + b["end"]).alias("end"), F.when(b["near"] == 0, a["near"]).otherwise(b["near"]).alias("near")))

    def span(pair: Column, reach: Column) -> Column:
        end = reach["end"]
        score = F.lit(kind.base) + F.when(reach["near"] == 1, 0.4).otherwise(0.0)
        counts = _confirmed(kind.name, pair["match"]) & (F.lit(kind.always) | (score >= 0.5))
        return F.when(pair.isNotNull() & counts, F.struct(
            (end - F.length(pair["match"])).alias("start"), F.lit(place).alias("place"), F.lit(kind.name).alias("kind"),
            end.alias("end"), F.least(score, F.lit(1.0)).cast("double").alias("score")))

    pairs = F.filter(F.arrays_zip(between, matches), lambda p: p["match"].isNotNull())
    found = F.filter(_with(pairs, lambda p: F.zip_with(p, reached(p), span)), lambda s: s.isNotNull())
    possible = F.contains(text, F.lit(kind.needs)) if kind.needs == "@" else text.rlike(rf"[{kind.needs}]")
    return F.when(possible, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


_SPAN = "struct<start:int,place:int,kind:string,end:int,score:double>"


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add the column ``into``: all spans of a text by start, then by kind in the order of KINDS.

    A span is (start, place, kind, end, score), counted in code points, the end not included.
    Matches of one kind do not overlap; a null text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(into, F.array_sort(F.concat(*[_spans(whole, kind, k) for k, kind in enumerate(KINDS)])))


def mask_personal_data(docs: DataFrame, text: str = "text", found: str = "personal_data") -> DataFrame:
    """Replace each span by its kind in angle brackets; of overlapping spans the first is named."""
    def masked(pages: Column) -> Column:
        """The text from its pages of PAGE characters, so that no cut has to count from the text's beginning."""
        def between(a: Column, b: Column) -> Column:
            def of_page(k: Column) -> Column:
                first = F.greatest(a - k * PAGE, F.lit(0))
                return F.substring(F.get(pages, k), first + 1, F.least(b - k * PAGE, F.lit(PAGE)) - first)

            numbers = F.sequence(F.floor(a / PAGE).cast("int"), F.floor((b - 1) / PAGE).cast("int"))
            return F.when(b <= a, "").otherwise(F.array_join(F.transform(numbers, of_page), ""))

        def written(span: Column, reach: Column) -> Column:
            return F.when(span["start"] < reach, "").otherwise(F.concat(between(reach, span["start"]), F.lit("<"), span["kind"], F.lit(">")))

        def with_reaches(ends: Column) -> Column:
            before = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
            return F.concat(F.array_join(F.zip_with(found, before, written), ""), between(F.element_at(ends, -1), F.length(text)))

        return _with(_running(F.transform(found, lambda span: span["end"]), "int", lambda a, b: F.greatest(a, b)), with_reaches)

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    return docs.withColumn(text, F.when(F.size(found) > 0, _with(pages, masked)).otherwise(F.col(text)))


def written(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *names: str) -> Column:
    return F.filter(spans, lambda s: reduce(Column.__or__, (s["kind"] == n for n in names)))
