"""Time expressions: strict text times, epoch milliseconds and tumbling windows.

Text times in the shop's records use exactly ``yyyy-MM-dd HH:mm:ss``.  Anything
else (ISO ``T``, a ``.0`` suffix, impossible dates such as 30 February, empty
text) is unusable rather than guessed at.  All of it assumes the session time
zone is UTC (see :mod:`martlake.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every text time in the shop's records and reports.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The same layout as a whole-string pattern, checked before parsing.
TEXT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_time(text) -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss`` text, NULL when unusable."""
    t = _col(text)
    return F.when(t.rlike(TEXT_TIME_PATTERN),
                  F.try_to_timestamp(t, F.lit(TEXT_TIME_FORMAT)))


def text_time_millis(text) -> Column:
    """Epoch milliseconds of a text time, NULL when unusable."""
    return F.unix_millis(parse_text_time(text))


def parse_text_date(text) -> Column:
    """Date of a ``yyyy-MM-dd`` text, NULL when it is not a valid date."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def millis_to_text(ms) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(F.timestamp_millis(_col(ms)), TEXT_TIME_FORMAT)


def millis_to_date(ms) -> Column:
    """Calendar day of epoch milliseconds."""
    return F.to_date(F.timestamp_millis(_col(ms)))


def window_start_millis(ms, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``.

    Floor division keeps times before 1970 in the right window.
    """
    m = _col(ms)
    return m - F.pmod(m, F.lit(size_ms))


def window_labels(ms, size_ms: int) -> list[Column]:
    """``stt`` and ``edt`` text labels of the window ``[stt, edt)`` holding ``ms``."""
    start = window_start_millis(ms, size_ms)
    return [millis_to_text(start).alias("stt"), millis_to_text(start + F.lit(size_ms)).alias("edt")]


def emission_time() -> Column:
    """Wall clock at emission in epoch milliseconds, the ``ts`` of report rows."""
    return F.unix_millis(F.current_timestamp())
