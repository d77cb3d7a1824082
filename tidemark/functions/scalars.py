"""Scalar Column functions shared by all jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value, or NULL where it is NaN or plus or minus infinity."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None)).otherwise(c)


def number(c) -> Column:
    """The value, or NULL where it is NaN; infinities stay."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def _in_calendar(unix_ms) -> Column:
    """Epoch milliseconds, or NULL where they lie outside years 1 to 9999 (a time in another unit)."""
    c = _col(unix_ms)
    return F.when(c.between(-62_135_596_800_000, 253_402_300_799_999), c)


def utc_day(unix_ms) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone; NULL outside years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_in_calendar(unix_ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_text(unix_ms) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction dropped.

    NULL outside years 1 to 9999.  Needs the session zone pinned to UTC
    (``tidemark.session.use_utc``).
    """
    return F.date_format(F.timestamp_millis(_in_calendar(unix_ms)), "yyyy-MM-dd HH:mm:ss")


DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day(text) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; NULL when absent or not a real day."""
    text = _col(text)
    return F.when(text.rlike(DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))


def rate_of_change(current, previous) -> Column:
    """(current - previous) / previous as a fraction; NULL when undefined."""
    current, previous = _col(current), _col(previous)
    return F.try_divide(current - previous, previous)


def round_half_even(c, places: int = 3) -> Column:
    """Round to ``places`` decimals, halves to even: rint(x * 10^p) / 10^p."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def breach_fixed(level, threshold) -> Column:
    """Strict ``level > threshold``; a NULL on either side is no breach."""
    return F.coalesce(_col(level) > _col(threshold), F.lit(False))


def breach_sigma(level, threshold) -> Column:
    """``|level| > |threshold|``; a NULL on either side is no breach."""
    return F.coalesce(F.abs(_col(level)) > F.abs(_col(threshold)), F.lit(False))


def percent_encode(text) -> Column:
    """Percent-encode every UTF-8 byte except ``A-Z a-z 0-9 - . _ ~``.

    ``url_encode`` follows form encoding, so its three differences are undone:
    a space becomes ``%20`` instead of ``+``, ``*`` is encoded and ``~`` is not.
    """
    encoded = F.url_encode(_col(text))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
