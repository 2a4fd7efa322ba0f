"""Numbers delivered as text with currency signs, separators and percent signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_DECIMAL = "decimal(38,10)"


def clean_decimal(c: Column | str) -> Column:
    """Drop every '$', ',' and '%' and surrounding spaces, then read a decimal.

    Empty remainders and text that is not a number give NULL (try_cast, so a
    bad cell never fails the job).
    """
    s = F.col(c) if isinstance(c, str) else c
    stripped = F.trim(F.regexp_replace(s, r"[$,%]", ""))
    return F.when(stripped != F.lit(""), stripped.try_cast(NUMBER_DECIMAL))


def clean_double(c: Column | str) -> Column:
    return clean_decimal(c).cast("double")


def clean_whole(c: Column | str) -> Column:
    """A cleaned number as a long, NULL when it has a fractional part."""
    d = clean_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))
