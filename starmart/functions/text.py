"""Text predicates used by checks and repairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, or empty once leading and trailing spaces are trimmed."""
    s = _col(c)
    return s.isNull() | (F.trim(s) == F.lit(""))


def is_empty(c: Column | str) -> Column:
    """NULL or exactly the empty string (no trimming)."""
    s = _col(c)
    return s.isNull() | (s == F.lit(""))


def key_text(*cols: str) -> Column:
    """Key values as text joined by '|', NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def text_digest(*cols: str) -> Column:
    """16 bytes that stand for these texts together; NULL differs from the empty text."""
    return F.unhex(F.md5(F.concat_ws("|", *[
        F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in cols])))


def same_or_both_null(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)
