"""Dimensions of the star schema, built from the accepted integrity layer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, parse_text_timestamp
from starmart.functions.geo import standardize_country
from starmart.operators.keys import assign_surrogate_keys
from starmart.sources.conform import conform_country_facts, conform_employees

# Calendar labels, in Spanish as the published reports show them.
MONTH_NAMES = ("Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre")
# Day names from Sunday (Spark's dayofweek 1) to Saturday (7).
DAY_NAMES = ("Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado")

MAX_CALENDAR_DAYS = 10_000
SECONDS_PER_YEAR = 31_557_600

GEOGRAPHY_FIELDS = ("address", "city", "region", "postal_code", "country")


def dim_date(order_headers: DataFrame, fallback: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """One row per day from the first to the last order date.

    A span over 10,000 days ends ten years after the first day; with no dates the
    calendar is the single fallback day.  The span comes from one global
    min/max, and the days are generated from it (at most 10,000 rows).
    """
    dates = order_headers.select(F.to_date(parse_text_timestamp("order_date")).alias("d"))
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    lo = F.coalesce(F.col("lo"), F.lit(fallback))
    hi = F.coalesce(F.col("hi"), F.lit(fallback))
    hi = F.when(F.datediff(hi, lo) > MAX_CALENDAR_DAYS,
                F.add_months(lo, 120)).otherwise(hi)
    days = bounds.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date"))
    return calendar_rows(days)


def calendar_rows(days: DataFrame) -> DataFrame:
    """The calendar's columns for the days in ``date``."""
    month_names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    day_names = F.array(*[F.lit(d) for d in DAY_NAMES])
    dow = F.dayofweek("date")
    return days.select(
        date_key("date").alias("date_sk"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.quarter("date").alias("quarter"),
        F.element_at(month_names, F.month("date")).alias("month_name"),
        F.element_at(day_names, dow).alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_customer_initial(customers: DataFrame, load_date: dt.date) -> DataFrame:
    """First type 2 version of each accepted customer, current from ``load_date``."""
    base = customers.select(
        "customer_id", "company_name", "contact_name", "contact_title", "address", "city",
        "region", "postal_code", standardize_country("country").alias("country"))
    keyed = assign_surrogate_keys(base, ["customer_id"], "customer_sk")
    return keyed.select(
        "customer_sk", "customer_id", "company_name", "contact_name", "contact_title", "address",
        "city", "region", "postal_code", "country",
        F.lit(load_date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))


def dim_shipper(shippers: DataFrame) -> DataFrame:
    keyed = assign_surrogate_keys(shippers.select("shipper_id", "company_name", "phone"),
                                  ["shipper_id"], "shipper_sk")
    return keyed.select("shipper_sk", "shipper_id", "company_name", "phone")


def dim_product(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products with category and supplier attributes; unknown references give NULLs."""
    cats = categories.select("category_id", "category_name",
                             F.col("description").alias("category_description"))
    sups = suppliers.select(F.col("supplier_id"), F.col("company_name").alias("supplier_name"),
                            standardize_country("country").alias("supplier_country"))
    joined = (products.join(cats, "category_id", "left").join(sups, "supplier_id", "left")
              .select("product_id", "product_name", "quantity_per_unit",
                      F.col("unit_price").cast("double").alias("unit_price"), "category_name",
                      "category_description", "supplier_name", "supplier_country",
                      "discontinued"))
    keyed = assign_surrogate_keys(joined, ["product_id"], "product_sk")
    return keyed.select("product_sk", "product_id", "product_name", "quantity_per_unit",
                        "unit_price", "category_name", "category_description", "supplier_name",
                        "supplier_country", "discontinued")


def dim_employee(employees: DataFrame) -> DataFrame:
    """Employees with full name, manager's name and whole-year age at hire.

    ``employees`` are accepted rows whose dangling manager references are already
    cleared; the manager is found by a self join on employee_id.
    """
    typed = conform_employees(employees)
    full_name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    people = typed.select(
        "employee_id", full_name.alias("full_name"), "title",
        F.to_date("birth_date").alias("birth_date"), F.to_date("hire_date").alias("hire_date"),
        F.floor(F.timestamp_diff("SECOND", F.col("birth_date"), F.col("hire_date"))
                / F.lit(SECONDS_PER_YEAR)).cast("int").alias("age_at_hire"),
        "city", "region", standardize_country("country").alias("country"), "reports_to")
    managers = people.select(F.col("employee_id").alias("_mgr_id"),
                             F.col("full_name").alias("manager_name"))
    joined = people.join(managers, people["reports_to"] == managers["_mgr_id"], "left")
    keyed = assign_surrogate_keys(joined.drop("_mgr_id", "reports_to"), ["employee_id"],
                                  "employee_sk")
    return keyed.select("employee_sk", "employee_id", "full_name", "title", "birth_date",
                        "hire_date", "age_at_hire", "city", "region", "country", "manager_name")


def geography_candidates(accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Address tuples of customers, employees, suppliers and order ship-to points,
    countries recoded, text otherwise as delivered."""
    def party(df: DataFrame) -> DataFrame:
        return df.select("address", "city", "region", "postal_code",
                         standardize_country("country").alias("country"))

    ship_to = accepted["order_headers"].select(
        F.col("ship_address").alias("address"), F.col("ship_city").alias("city"),
        F.col("ship_region").alias("region"), F.col("ship_postal_code").alias("postal_code"),
        standardize_country("ship_country").alias("country"))
    parts = [party(accepted["customers"]).distinct(), party(accepted["employees"]).distinct(),
             party(accepted["suppliers"]).distinct(), ship_to.distinct()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_geography(accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct address tuples with country statistics, keyed in field order, NULLs first."""
    tuples = (geography_candidates(accepted).distinct()
              .filter(F.col("address").isNotNull() | F.col("city").isNotNull()
                      | F.col("country").isNotNull()))
    facts = conform_country_facts(accepted["country_facts"]).select(
        F.col("country").alias("_cf_country"), "density", "gdp", "life_expectancy")
    # The country table has a fixed size, so it is broadcast.
    joined = tuples.join(F.broadcast(facts), tuples["country"] == facts["_cf_country"], "left")
    keyed = assign_surrogate_keys(joined.drop("_cf_country"), list(GEOGRAPHY_FIELDS),
                                  "geography_sk")
    return keyed.select("geography_sk", *GEOGRAPHY_FIELDS, "density", "gdp", "life_expectancy")
