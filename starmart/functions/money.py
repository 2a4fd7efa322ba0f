"""Exact money arithmetic: compute on decimals, hand out doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,6)"
RATE = "decimal(12,8)"
QUANTITY = "decimal(12,0)"
AMOUNT = "decimal(38,6)"


def to_price(c: Column | str) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    return s.cast(PRICE)


def to_rate(c: Column | str) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    return s.cast(RATE)


def line_amount(price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price x quantity x (1 - discount) on decimals, so sums and ranks are exact."""
    gross = price.cast(PRICE) * quantity.cast(QUANTITY)
    return (gross * (F.lit(1).cast("decimal(1,0)") - discount.cast(RATE))).cast(AMOUNT)
