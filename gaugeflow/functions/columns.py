"""Scalar column functions: event-time parsing, flags, epochs and percentages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event times arrive as text with no zone, in this exact form.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Two-digit fields, a 'T' separator, nothing before or after, not even a line end.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A reading of 99999 means the gauge reported no value; the row is still valid.
MISSING_SENTINEL = 99999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss`` text as a timestamp in the session zone.

    Null when the text is null, has any other shape (blanks, a zone, a
    fraction, one-digit fields, another separator) or names a date or time
    that does not exist. Never raises, so bad rows can be quarantined.

    Text of this shape means the same to a cast, which takes a fraction of the
    time of a parser that is given the format.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_SHAPE), c.try_cast("timestamp"))


def event_time_text(c: str | Column) -> Column:
    """An event time as the text that ``parse_event_time`` read it from."""
    return F.date_format(_col(c), EVENT_TIME_FORMAT)


def event_time_of(df: DataFrame) -> Column:
    """The event time of raw rows: as already parsed, or else from their date text."""
    return F.col("eventtime") if "eventtime" in df.columns else parse_event_time("date")


def split_attributes(c: str | Column) -> Column:
    """Split flags at every comma, untrimmed; '' gives [''] and null stays null."""
    return F.split(_col(c), ",", -1)


def epoch_millis(c: str | Column) -> Column:
    """Whole seconds since the epoch, times 1000."""
    return F.unix_seconds(_col(c)) * F.lit(1000)


def event_day(c: str | Column) -> Column:
    """The day of an event time in the session zone (UTC)."""
    return F.to_date(_col(c))


def is_missing(c: str | Column, sentinels: Iterable[int] = (MISSING_SENTINEL,)) -> Column:
    """True when a reading equals a missing-value sentinel."""
    return _col(c).isin(list(sentinels))


def guarded_percent(part: str | Column, whole: str | Column) -> Column:
    """``part * 100 / whole`` as a double; 0.0 when the whole is 0 or null."""
    return F.coalesce(F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole)), F.lit(0.0))


def percent(part: str | Column, whole: str | Column) -> Column:
    """``part * 100 / whole`` as a double; null when the whole is 0."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole))
