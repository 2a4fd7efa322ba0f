"""Typing of raw rows against the declared column types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import parse_text_timestamp
from starmart.functions.numbers import clean_decimal, clean_double, clean_whole
from starmart.functions.text import is_blank
from starmart.specs import DATE_TEXT_COLUMNS, NUMERIC_TEXT_COLUMNS


def conform_order_headers(df: DataFrame) -> DataFrame:
    """Order headers with the three text dates parsed to timestamp_ntz; all else unchanged."""
    return df.withColumns({c: parse_text_timestamp(c) for c in DATE_TEXT_COLUMNS["order_headers"]})


def conform_employees(df: DataFrame) -> DataFrame:
    return df.withColumns({c: parse_text_timestamp(c) for c in DATE_TEXT_COLUMNS["employees"]})


def conform_country_facts(df: DataFrame) -> DataFrame:
    """Country statistics with numeric text cleaned of '$', ',' and '%' and typed."""
    return df.select(
        "country", "largest_city",
        clean_whole("population").alias("population"),
        clean_double("density").alias("density"),
        clean_double("land_area").alias("land_area"),
        clean_double("gdp").alias("gdp"),
        F.col("life_expectancy").cast("double").alias("life_expectancy"),
        clean_double("minimum_wage").alias("minimum_wage"),
        clean_double("unemployment_rate").alias("unemployment_rate"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def conform_all(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every raw table with its declared types (text dates and numbers converted)."""
    out = dict(raw)
    if "order_headers" in out:
        out["order_headers"] = conform_order_headers(out["order_headers"])
    if "employees" in out:
        out["employees"] = conform_employees(out["employees"])
    if "country_facts" in out:
        cf = out["country_facts"]
        out["country_facts"] = cf.withColumns({
            c: (clean_whole(c) if c == "population" else clean_double(c))
            for c in NUMERIC_TEXT_COLUMNS["country_facts"]})
    return out


def conversion_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per converted column: rows, blank values and non-blank values that fail to convert.

    One aggregate per table, so each table is scanned once.
    """
    parts = []
    converters = [(t, c, parse_text_timestamp) for t, cols in DATE_TEXT_COLUMNS.items() for c in cols]
    converters += [(t, c, clean_decimal) for t, cols in NUMERIC_TEXT_COLUMNS.items() for c in cols]
    by_table: dict[str, list] = {}
    for table, column, fn in converters:
        by_table.setdefault(table, []).append((column, fn))
    for table, cols in by_table.items():
        if table not in raw:
            continue
        df = raw[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for column, fn in cols:
            value = fn(column)
            if fn is clean_decimal and column == "population":
                value = clean_whole(column)
            aggs.append(F.count_if(is_blank(column)).alias(f"b_{column}"))
            aggs.append(F.count_if(~is_blank(column) & value.isNull()).alias(f"f_{column}"))
        row = df.agg(*aggs)
        structs = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                            F.col("_rows").alias("rows"), F.col(f"b_{column}").alias("blank"),
                            F.col(f"f_{column}").alias("failed")) for column, _ in cols]
        parts.append(row.select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fitted_columns(schema: StructType, delivered: Iterable[str]) -> tuple[list[Column], list[Column]]:
    """How to fit delivered text columns to a declared schema, and how to count what doesn't fit.

    A bad value becomes NULL instead of failing the job, a declared column that wasn't
    delivered a typed NULL; undeclared columns are left out. The second list has one
    aggregate per column, the number of non-blank values that fail to convert.
    """
    delivered = set(delivered)
    columns, failures = [], []
    for field in schema.fields:
        name, dtype = field.name, field.dataType.simpleString()
        if name not in delivered:
            columns.append(F.lit(None).cast(dtype).alias(name))
            continue
        text = F.col(name)
        if dtype == "string":
            value = text
        elif dtype in ("double", "float"):
            value = F.coalesce(text.try_cast(dtype), clean_decimal(text).cast(dtype))
        elif dtype in ("bigint", "int", "smallint", "tinyint"):
            value = clean_whole(text).try_cast(dtype)
        else:
            value = text.try_cast(dtype)
        columns.append(value.alias(name))
        failures.append(F.count_if(~is_blank(text) & value.isNull()).alias(name))
    return columns, failures
