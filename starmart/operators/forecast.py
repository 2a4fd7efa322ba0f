"""Units sold per product category in the coming months."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_text_timestamp
from starmart.operators.keys import greatest_per_key

HALF_LIVES = (6.0, 12.0, 24.0)  # months after which a month counts half as much for the trend
SEASONS = (0.0, 0.5, 1.0)  # how much of the measured season is believed


def monthly_units(order_details: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """category_id, month (its first day) and units. Each order line and header counts as its last
    batch has it; lines without a known date, product or category are left out."""
    lines = greatest_per_key(order_details, ["order_id", "product_id"], ["batch_no", "quantity", "unit_price", "discount"])
    headers = greatest_per_key(order_headers, ["order_id"], ["batch_no", *(c for c in order_headers.columns if c != "batch_no")])
    dated = headers.select("order_id", F.trunc(F.to_date(parse_text_timestamp("order_date")), "month").alias("month"))
    return (lines.select("order_id", "product_id", "quantity").join(dated.where("month IS NOT NULL"), "order_id")
            .join(products.select("product_id", "category_id").where("category_id IS NOT NULL"), "product_id")
            .groupBy("category_id", "month").agg(F.sum("quantity").cast("long").alias("units")))


def days_in(months: pd.PeriodIndex) -> np.ndarray:
    return months.days_in_month.to_numpy().astype(float)


def projected(rates: np.ndarray, months: np.ndarray, ahead: int, half_life: float, season: float) -> np.ndarray:
    """Daily units in the ``ahead`` months after ``rates``: a straight trend that weighs late months
    more, times what is usual for the time of year. ``months`` is each one's number from 0 to 11."""
    time = np.arange(len(rates))
    slope, start = np.polyfit(time, rates, 1, w=np.sqrt(0.5 ** ((len(rates) - 1 - time) / half_life)))
    trend = start + slope * np.arange(len(rates) + ahead)
    usable = trend[:len(rates)] > 0.1 * max(rates.mean(), 1e-9)
    factors = np.ones(12)
    for month in range(12):
        seen = usable & (months[:len(rates)] == month)
        if seen.sum() >= 2:
            factors[month] = 1 + season * (np.mean(rates[seen] / trend[:len(rates)][seen]) - 1)
    return np.maximum(trend[len(rates):] * factors[months[len(rates):]], 0)


def forecast_category(units: pd.Series, ahead: int) -> np.ndarray:
    """Units in the ``ahead`` months after those in ``units``, which a monthly period indexes. How fast
    the past fades and how much season to believe is settled by forecasting the last year's
    quarters from what was known before each."""
    index = units.index.append(pd.period_range(units.index[-1] + 1, periods=ahead, freq="M"))
    rates, months, days = units.to_numpy(float) / days_in(units.index), index.month.to_numpy() - 1, days_in(index)
    if len(rates) < 3:
        return np.full(ahead, rates.mean()) * days[-ahead:]

    def missed(choice: tuple[float, float]) -> float:
        ends = [end for end in range(len(rates) - 12, len(rates), 3) if end >= 12]
        return sum(float(np.abs(projected(rates[:end], months[:end + 3], 3, *choice) - rates[end:end + 3]).sum()) for end in ends)

    best = min(product(HALF_LIVES, SEASONS), key=missed)  # the first of equals
    return projected(rates, months, ahead, *best) * days[-ahead:]


def forecast_units(units: DataFrame, categories: DataFrame, first_month: dt.date, ahead: int = 3) -> DataFrame:
    """category_id, year, month, units_forecast for ``ahead`` months from ``first_month``, from the
    monthly ``units`` before it. A category that never sold gets 0. A task sees one row per
    month of a category, in order of time, so equal input gives equal forecasts."""
    def forecast(group: pd.DataFrame) -> pd.DataFrame:
        target = pd.period_range(first_month, periods=ahead, freq="M")
        known = group.dropna(subset=["month"])
        result = np.zeros(ahead)
        if len(known):
            series = pd.Series(known["units"].to_numpy(), pd.PeriodIndex(pd.to_datetime(known["month"]), freq="M")).sort_index()
            series = series.reindex(pd.period_range(series.index[0], target[0] - 1, freq="M"), fill_value=0)
            result = forecast_category(series, ahead)
        return pd.DataFrame({"category_id": group["category_id"].iloc[0], "year": target.year, "month": target.month,
                             "units_forecast": result})

    known = units.where(F.col("month") < F.lit(first_month))
    return (categories.select("category_id").join(known, "category_id", "left").groupBy("category_id")
            .applyInPandas(forecast, "category_id long, year int, month int, units_forecast double"))


# What monthly_units returns, with the month as two numbers
MONTHLY_UNITS_SQL = """
WITH lines AS (
    SELECT order_id, product_id, quantity, row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY batch_no DESC, quantity DESC NULLS LAST, unit_price DESC, discount DESC) AS place
    FROM order_details
), headers AS (
    SELECT order_id, order_date, row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC, customer_id DESC NULLS LAST,
        employee_id DESC NULLS LAST, order_date DESC NULLS LAST) AS place
    FROM order_headers
)
SELECT category_id, year(day) AS year, month(day) AS month, sum(quantity) AS units
FROM (SELECT *, try_cast(order_date AS timestamp) AS day FROM lines JOIN headers USING (order_id) JOIN products USING (product_id)
      WHERE lines.place = 1 AND headers.place = 1)
WHERE day IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
"""
