"""The sales fact at order-line grain."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, parse_text_timestamp
from starmart.functions.geo import standardize_country
from starmart.functions.money import PRICE, RATE, line_amount
from starmart.functions.text import text_digest
from starmart.operators.dimensions import GEOGRAPHY_FIELDS

FACT_KEYS = ("customer_sk", "product_sk", "employee_sk", "date_sk", "geography_sk", "shipper_sk")

# Stored fact columns: money stays decimal so sums and ranks are exact.
FACT_COLUMNS = ("order_id", "product_id", "customer_sk", "product_sk", "employee_sk", "date_sk",
                "geography_sk", "shipper_sk", "unit_price", "quantity", "discount", "freight",
                "amount")

WIDE_PLACE = 1000  # geography rows from which the facts of a place are dealt to several tasks
SPREAD = 64


def _ship_to(headers: DataFrame) -> DataFrame:
    return headers.select(
        "order_id", "customer_id", "employee_id", "ship_via",
        date_key(parse_text_timestamp("order_date")).alias("date_sk"),
        F.col("freight").cast(PRICE).alias("freight"),
        F.col("ship_address").alias("g_address"), F.col("ship_city").alias("g_city"),
        F.col("ship_region").alias("g_region"), F.col("ship_postal_code").alias("g_postal_code"),
        standardize_country("ship_country").alias("g_country"))


def geography_lookup(orders: DataFrame, dim_geography: DataFrame, listed: bool = False) -> DataFrame:
    """Replace the ship-to texts by geography_sk: the row equal on all five fields (NULL equals
    NULL), else the lowest key equal on address, city and country, else NULL.  One match per order.

    Addresses are long, so orders travel with digests of them.  ``listed`` says that
    ``dim_geography`` was built from these orders; then no second lookup is needed.
    """
    place = GEOGRAPHY_FIELDS[0], GEOGRAPHY_FIELDS[1], GEOGRAPHY_FIELDS[4]
    ship_to = [f"g_{c}" for c in GEOGRAPHY_FIELDS]
    exact = dim_geography.select(text_digest(*GEOGRAPHY_FIELDS).alias("_address"), F.col("geography_sk").alias("_geo_exact"))
    keyed = orders.withColumn("_address", text_digest(*ship_to))
    if listed:
        return (keyed.drop(*ship_to).join(exact, "_address", "left").drop("_address")
                .withColumnRenamed("_geo_exact", "geography_sk"))
    # A place with a NULL equals no other, and its orders are spread by their whole address.
    known = reduce(and_, (F.col(f"g_{c}").isNotNull() for c in place))
    keyed = keyed.withColumn("_place", F.when(known, text_digest(*[f"g_{c}" for c in place])).otherwise(F.col("_address")))
    loose = (places(dim_geography).select(text_digest(*[f"g_{c}" for c in place]).alias("_place"), F.col("place").alias("_geo_loose")))
    return (keyed.drop(*ship_to).join(exact, "_address", "left").join(loose, "_place", "left")
            .withColumn("geography_sk", F.coalesce("_geo_exact", "_geo_loose"))
            .drop("_address", "_place", "_geo_exact", "_geo_loose"))


def places(dim_geography: DataFrame) -> DataFrame:
    """Each address, city and country without a NULL, named by its lowest geography key."""
    return (dim_geography.where("address IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL")
            .groupBy(F.col("address").alias("g_address"), F.col("city").alias("g_city"), F.col("country").alias("g_country"))
            .agg(F.min("geography_sk").alias("place"), F.count(F.lit(1)).alias("rows")))


def fan_out_places(facts: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """The legacy lookup: each fact once for every geography row of its ``place``, or once with a
    NULL key if it has none.

    Much-used addresses have many spellings of region and postal code, so their facts grow with
    the square of their orders. The facts of such a place are dealt to many tasks, each with a copy
    of its keys, and no row is shuffled after it has been multiplied.
    """
    found = places(dim_geography)
    wide = F.broadcast(found.where(F.col("rows") >= WIDE_PLACE).select("place", F.lit(True).alias("wide")))
    keys = (dim_geography.select("geography_sk", F.col("address").alias("g_address"), F.col("city").alias("g_city"),
                                 F.col("country").alias("g_country"))
            .join(found, ["g_address", "g_city", "g_country"]).select("place", "geography_sk", (F.col("rows") >= WIDE_PLACE).alias("wide"))
            .select("place", "geography_sk", F.explode(F.sequence(F.lit(0), F.when(F.col("wide"), SPREAD - 1).otherwise(0))).alias("part")))
    dealt = F.when(F.col("wide") | F.col("place").isNull(), F.pmod(F.xxhash64("order_id", "product_id"), F.lit(SPREAD)).cast("int"))
    # A fixed number of partitions, since the few bytes read say nothing about the rows made of them.
    n = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (facts.join(wide, "place", "left").withColumn("part", F.coalesce(dealt, F.lit(0))).drop("wide")
            .repartition(n, "place", "part")
            .join(keys.repartition(n, "place", "part").hint("shuffle_hash"), ["place", "part"], "left").drop("place", "part"))


def order_lookups(headers: DataFrame, dims: Mapping[str, DataFrame],
                  by_place: bool = False, listed: bool = False) -> DataFrame:
    """Dimension keys of each order header, resolved once per order rather than per line.

    ``dims['dim_customer']`` must hold the versions to use (normally the current ones).
    With ``by_place``, geography_sk is the ``place`` of the ship-to.  ``listed`` is that of
    :func:`geography_lookup`.
    """
    orders = _ship_to(headers)
    customers = dims["dim_customer"].select("customer_id", "customer_sk")
    employees = dims["dim_employee"].select("employee_id", "employee_sk")
    shippers = dims["dim_shipper"].select(F.col("shipper_id").alias("ship_via"), "shipper_sk")
    # The address goes first, so that the other joins don't carry it.
    placed = (orders.join(places(dims["dim_geography"]).withColumnRenamed("place", "geography_sk").drop("rows"),
                          ["g_address", "g_city", "g_country"], "left").drop(*[f"g_{c}" for c in GEOGRAPHY_FIELDS]) if by_place
              else geography_lookup(orders, dims["dim_geography"], listed))
    return (placed.join(customers, "customer_id", "left")
            .join(employees, "employee_id", "left")
            .join(F.broadcast(shippers), "ship_via", "left"))


def fact_rows(lines: DataFrame, lookups: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Join order lines to the product key and to their order's keys; compute the amount."""
    products = dim_product.select("product_id", "product_sk")
    joined = (lines.select("order_id", "product_id", "unit_price", "quantity", "discount")
              .join(products, "product_id", "left")
              .join(lookups, "order_id", "inner"))
    return joined.select(
        "order_id", "product_id", "customer_sk", "product_sk", "employee_sk", "date_sk",
        "geography_sk", "shipper_sk",
        F.col("unit_price").cast(PRICE).alias("unit_price"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("discount").cast(RATE).alias("discount"),
        "freight",
        line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("amount"))


def facts_by_place(lines: DataFrame, headers: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Sales facts with the ``place`` of their ship-to instead of a geography key."""
    return fact_rows(lines, order_lookups(headers, dims, by_place=True), dims["dim_product"]).withColumnRenamed("geography_sk", "place")


def fact_sales(lines: DataFrame, headers: DataFrame, dims: Mapping[str, DataFrame],
               fan_out: bool = False, listed: bool = False) -> DataFrame:
    """Sales facts of accepted lines whose order header is accepted.  ``listed`` says that the
    geography dimension was built from these headers."""
    if fan_out:
        return fan_out_places(facts_by_place(lines, headers, dims), dims["dim_geography"]).select(*FACT_COLUMNS)
    return fact_rows(lines, order_lookups(headers, dims, listed=listed), dims["dim_product"])


def fact_output(facts: DataFrame) -> DataFrame:
    """Published fact columns: money as doubles."""
    return facts.select(
        "order_id", "product_id", "customer_sk", "product_sk", "employee_sk", "date_sk",
        "geography_sk", "shipper_sk",
        F.col("unit_price").cast("double").alias("unit_price"),
        "quantity",
        F.col("discount").cast("double").alias("discount"),
        F.col("freight").cast("double").alias("freight"),
        F.col("amount").cast("double").alias("amount"))
