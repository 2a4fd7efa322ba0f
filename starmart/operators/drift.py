"""Lasting shifts in the quality of incoming orders, found week by week."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.dates import parse_text_timestamp
from starmart.functions.text import is_blank
from starmart.operators.keys import greatest_per_key

LEAST_GAIN = 12.0  # in natural log-likelihood


def week_of(text_date: str) -> F.Column:
    """The Monday of a delivered date's week."""
    return F.trunc(F.to_date(parse_text_timestamp(text_date)), "week")


def weekly_hits(order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """indicator, week, hits and rows: blank values per column of the order headers, and impossible
    quantities and prices of the lines by the week of their order. Undated rows are left out."""
    def counted(rows: DataFrame, hits: dict[str, F.Column]) -> DataFrame:
        weekly = rows.where("week IS NOT NULL").groupBy("week").agg(
            F.count(F.lit(1)).alias("rows"), *(F.count_if(hit).alias(name) for name, hit in hits.items()))
        return weekly.unpivot(["week", "rows"], list(hits), "indicator", "hits")

    blank = {f.name: is_blank(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).isNull()
             for f in order_headers.schema if f.name not in ("order_id", "order_date", "batch_no")}
    dated = greatest_per_key(order_headers, ["batch_no", "order_id"]).select("batch_no", "order_id", week_of("order_date").alias("week"))
    lines = order_details.select("batch_no", "order_id", "quantity", "unit_price").join(dated, ["batch_no", "order_id"])
    return counted(order_headers.withColumn("week", week_of("order_date")), blank).unionByName(
        counted(lines, {"quantity<=0": F.col("quantity") <= 0, "unit_price<0": F.col("unit_price") < 0})).select(
        "indicator", "week", "hits", "rows")


def log_likelihood(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of so many hits among so many rows, at the rate that makes them likeliest."""
    rate = hits / rows
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(hits > 0, hits * np.log(rate), 0) + np.where(hits < rows, (rows - hits) * np.log1p(-rate), 0)


def shifts(hits: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, float, float]]:
    """(week of the alarm, first week after the shift, rate before, rate after), as positions.

    In each week, all splits of the weeks so far are compared with no split. If the best gains
    enough, the shift is reported and what came before it forgotten.
    """
    found, start = [], 0
    hits, rows = np.append(0, np.cumsum(hits)), np.append(0, np.cumsum(rows))
    for now in range(1, len(hits)):
        splits = np.arange(start + 1, now)
        if not len(splits):
            continue
        before = hits[splits] - hits[start], rows[splits] - rows[start]
        after = hits[now] - hits[splits], rows[now] - rows[splits]
        gain = log_likelihood(*before) + log_likelihood(*after) - log_likelihood(hits[now] - hits[start], rows[now] - rows[start])
        best = int(gain.argmax())
        if gain[best] > LEAST_GAIN:
            start = int(splits[best])
            found.append((now - 1, start, before[0][best] / before[1][best], after[0][best] / after[1][best]))
    return found


def indicator_drift(weekly: DataFrame) -> DataFrame:
    """Every lasting shift of an indicator: when it was noticed, since when, and from which rate to
    which. A task sees one row per week of an indicator."""
    def detect(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("week")
        weeks = group["week"].to_list()
        return pd.DataFrame([(group["indicator"].iloc[0], weeks[alarm], weeks[shift], before, after) for alarm, shift, before, after
                             in shifts(group["hits"].to_numpy(), group["rows"].to_numpy())],
                            columns=["indicator", "alarm_week", "shift_week", "rate_before", "rate_after"])

    return weekly.groupBy("indicator").applyInPandas(
        detect, "indicator string, alarm_week date, shift_week date, rate_before double, rate_after double")
