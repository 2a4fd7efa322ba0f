"""Outliers, forecasts and column profiles against plain Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import profile
from starmart.operators.forecast import MONTHLY_UNITS_SQL, forecast_units
from starmart.operators.outliers import measure_outliers, placed_values
from starmart.plans.store import Store
from starmart.session import new_workspace


def test_outliers_equal_a_plain_version(spark, small_dir):
    found = {tuple(r) for r in jobs.measure_outliers(spark, small_dir).collect()}
    raw = jobs.raw_tables(spark, small_dir)
    rows = {("quantity", r["batch_no"], r["order_id"], r["product_id"], r["quantity"]) for r in raw["order_details"].collect()}
    rows |= {("freight", r["batch_no"], r["order_id"], r["ship_via"], r["freight"]) for r in raw["order_headers"].collect()}
    groups = defaultdict(list)
    for measure, _, _, group, value in rows:
        if value is not None:
            groups[measure, group].append(value)
    expected = set()
    ranges = {}
    for key, values in groups.items():
        q1, q3 = pd.Series(values, dtype=float).quantile([0.25, 0.75])
        ranges[key] = (q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
    for row in rows:
        if row[4] is not None and not ranges[row[0], row[3]][0] <= row[4] <= ranges[row[0], row[3]][1]:
            expected.add(row)
    assert {r[:5] for r in found} == expected and expected
    assert all(r[5:] == pytest.approx(ranges[r[0], r[3]]) for r in found)


def test_places_of_a_group_spread_over_partitions(spark):
    values = spark.range(20_000).select(F.lit("freight").alias("measure"), F.lit(None).cast("long").alias("group_id"),
                                        (F.col("id") % 7_000).cast("double").alias("value"))
    placed = placed_values(values).orderBy("value").collect()
    assert [r["first"] for r in placed] == [1, *(r["last"] + 1 for r in placed[:-1])]
    assert placed[-1]["last"] == 20_000 == placed[0]["size"]


def test_values_on_a_bound_are_usual(spark):
    values = [0.1, 0.2, 0.3, 0.4, 0.5, 1.0, 1.1]  # quartiles 0.25 and 0.75, so up to 2.25
    rows = [("freight", 1, k, 3, v) for k, v in enumerate(values)]
    found = measure_outliers(spark.createDataFrame(rows, "measure string, batch_no int, order_id long, group_id long, value double"))
    assert found.collect() == []


def forecast_errors(spark, folder):
    forecast = jobs.demand_forecast(spark, folder).collect()
    con = duckdb.connect()
    for name in ("order_details", "order_headers", "products", "categories"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    actual = {r[:3]: r[3] for r in con.sql(MONTHLY_UNITS_SQL).fetchall()}
    con.execute("CREATE OR REPLACE VIEW order_details AS SELECT * FROM '%s/order_details.parquet' WHERE batch_no < 3" % folder)
    con.execute("CREATE OR REPLACE VIEW order_headers AS SELECT * FROM '%s/order_headers.parquet' WHERE batch_no < 3" % folder)
    before = Counter()
    for category, year, month, units in con.sql(MONTHLY_UNITS_SQL).fetchall():
        before[category] += units / 3 if year == 2024 and month in (7, 8, 9) else 0
    keys = [(r["category_id"], r["year"], r["month"]) for r in forecast]
    assert len(keys) == len(set(keys)) == 3 * len(con.sql("SELECT * FROM categories").fetchall())
    missed = sum(abs(r["units_forecast"] - actual.get(k, 0)) for k, r in zip(keys, forecast))
    return missed, sum(abs(before[k[0]] - actual.get(k, 0)) for k in keys), sum(actual.get(k, 0) for k in keys), forecast


def test_forecast_is_close_and_repeats_exactly(spark, mid_dir):
    missed, _, total, first = forecast_errors(spark, mid_dir)
    assert missed <= 0.2 * total
    assert sorted(first) == sorted(jobs.demand_forecast(spark, mid_dir).collect())
    missed, naive, total, _ = forecast_errors(spark, mid_dir.replace("sf0.01", "sf0.1"))
    assert missed <= 0.2 * total and missed < naive


def test_forecast_of_short_and_empty_series(spark):
    units = spark.createDataFrame([(1, dt.date(2024, 8, 1), 31), (1, dt.date(2024, 9, 1), 30), (2, dt.date(2024, 10, 1), 99)],
                                  "category_id long, month date, units long")
    categories = spark.createDataFrame([(1,), (2,)], "category_id long")
    found = {(r[0], r[2]): r[3] for r in forecast_units(units, categories, dt.date(2024, 10, 1)).collect()}
    assert found == pytest.approx({(1, 10): 31, (1, 11): 30, (1, 12): 31, (2, 10): 0, (2, 11): 0, (2, 12): 0})


def test_profile_and_its_merge(spark, small_dir):
    tables = {n: jobs.raw_tables(spark, small_dir)[n] for n in ("customers", "order_details", "categories", "products")}
    store = Store(spark, new_workspace(spark, "profile"))
    found = profile.summarise_tables(tables, store)
    whole = profile.column_profile(found, ("table_name", "column_name"))
    for result in (profile.column_profile(found).collect(), whole.collect()):
        for r in result:
            df = tables[r["table_name"]]
            if "batch_no" in df.columns and "batch_no" in r:
                df = df.where(F.col("batch_no") == r["batch_no"])
            values = [v[0] for v in df.select(r["column_name"]).collect()]
            filled = [v for v in values if v is not None]
            assert (r["rows"], r["nulls"]) == (len(values), len(values) - len(filled))
            assert abs(r["distinct_estimate"] - len(set(map(str, filled)))) <= 0.05 * len(set(map(str, filled)))
            numeric = filled and type(filled[0]) in (int, float)
            if numeric:
                assert (r["min_number"], r["max_number"]) == (min(filled), max(filled))
                assert r["mean_number"] == pytest.approx(sum(filled) / len(filled))
                median = r["median_estimate"]
                assert median in filled and max(sum(v < median for v in filled), sum(v > median for v in filled)) <= 0.51 * len(filled)
            else:
                assert r["min_number"] is r["median_estimate"] is r["mean_number"] is None
            if filled and isinstance(filled[0], str):
                assert (r["min_text"], r["max_text"], r["max_length"]) == (min(filled), max(filled), max(map(len, filled)))
            else:
                assert r["min_text"] is r["max_text"] is r["max_length"] is None
