"""Parsing of delivered text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A delivered date is `yyyy-MM-dd`, optionally followed by one space and
# `HH:mm:ss.SSS`.  Any other shape is not a date.
TEXT_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}\.\d{3}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_timestamp(c: Column | str) -> Column:
    """Text date to timestamp_ntz; NULL for NULL, empty, other shapes or impossible days.

    The shape is checked by pattern; a try_cast then reads the value, so an
    impossible day such as 2021-02-30 gives NULL instead of an error, and the
    result does not depend on the session time zone.
    """
    s = _col(c)
    return F.when(s.rlike(TEXT_DATE_PATTERN), s.try_cast("timestamp_ntz"))


def date_key(c: Column | str) -> Column:
    """yyyyMMdd of a date or timestamp, as an int."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
