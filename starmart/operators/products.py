"""Published data products over the merged warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import AMOUNT
from starmart.operators.keys import rank_within


MONTHLY_KEYS = ("year", "month", "category_name", "country")


def monthly_sales_exact(facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                        dim_geography: DataFrame) -> DataFrame:
    """Sales by year, month, category and country as exact decimals (``total_exact``).

    Nearly every fact has a date, product and place of its own, so summing them by key first
    would only shuffle them once more.
    """
    joined = (facts.select("date_sk", "product_sk", "geography_sk", "amount")
              .join(dim_geography.select("geography_sk", "country"), "geography_sk")
              .join(dim_product.select("product_sk", "category_name"), "product_sk")
              .join(dim_date.select("date_sk", "year", "month"), "date_sk")
              .filter(F.col("category_name").isNotNull() & F.col("country").isNotNull()))
    return (joined.groupBy(F.col("year").cast("int").alias("year"),
                           F.col("month").cast("int").alias("month"), "category_name", "country")
            .agg(F.sum("amount").cast(AMOUNT).alias("total_exact")))


def monthly_sales(facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                  dim_geography: DataFrame) -> DataFrame:
    """Sales by year, month, product category and ship-to country."""
    return published_monthly(monthly_sales_exact(facts, dim_date, dim_product, dim_geography))


def published_monthly(exact: DataFrame) -> DataFrame:
    return exact.select(*MONTHLY_KEYS, F.col("total_exact").cast("double").alias("total_sales"))


def monthly_sales_delta(changes: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                        dim_geography: DataFrame) -> DataFrame:
    """Change of monthly sales caused by a delivery.  ``changes`` are those of its fact merge, so
    the work follows the size of the delivery and no other facts are read."""
    return monthly_sales_exact(changes, dim_date, dim_product, dim_geography)


def merge_monthly(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta to exact monthly sales; corrections replace, they do not pile up."""
    joined = current.join(delta.withColumnRenamed("total_exact", "_delta"), list(MONTHLY_KEYS),
                          "full")
    return joined.select(*MONTHLY_KEYS, (F.coalesce("total_exact", F.lit(0).cast(AMOUNT))
                                         + F.coalesce("_delta", F.lit(0).cast(AMOUNT)))
                         .cast(AMOUNT).alias("total_exact"))


def employee_performance(facts: DataFrame, dim_date: DataFrame,
                         dim_employee: DataFrame) -> DataFrame:
    """Quarterly orders, sales, products, customers and sales rank per named employee.

    The rank is computed on exact decimal sums; ties share a rank.
    """
    people = dim_employee.filter(F.col("full_name").isNotNull()).select(
        "employee_sk", "full_name", "title", "age_at_hire", "city", "country")
    quarter = ["year", "quarter", "employee_sk"]
    n = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (facts.join(dim_date.select("date_sk", "year", "quarter"), "date_sk")
             .join(people.select("employee_sk"), "employee_sk")
             .select(*quarter, "amount", "order_id", "product_sk", "customer_sk").repartition(n, *quarter))
    # The first row of each order, product and customer is marked. Sorts can spill, while several
    # distinct counts at once would hold each line up to four times in memory before the shuffle.
    # The number of partitions is fixed, since merged ones would be sorted by few tasks.
    for c in ("order_id", "product_sk", "customer_sk"):
        first = F.row_number().over(Window.partitionBy(*quarter, c).orderBy(c)) == 1
        lines = lines.withColumn(f"_first_{c}", F.col(c).isNotNull() & first)
    grouped = (lines.groupBy(*quarter)
               .agg(F.count_if("_first_order_id").alias("orders"),
                    F.sum("amount").cast(AMOUNT).alias("_sales"),
                    F.count_if("_first_product_sk").alias("distinct_products"),
                    F.count_if("_first_customer_sk").alias("distinct_customers")))
    ranked = rank_within(grouped, ["year", "quarter"], "_sales", "sales_rank")
    return (ranked.join(people, "employee_sk")
            .select(F.col("year").cast("int"), F.col("quarter").cast("int"), "employee_sk",
                    "full_name", "title", "age_at_hire", "city", "country", "orders",
                    F.col("_sales").cast("double").alias("total_sales"),
                    (F.col("_sales").cast("double") / F.col("orders")).alias("sales_per_order"),
                    "distinct_products", "distinct_customers", "sales_rank"))


def shipper_logistics(facts: DataFrame, dim_date: DataFrame, dim_shipper: DataFrame,
                      dim_geography: DataFrame) -> DataFrame:
    """Freight cost and volume per quarter, shipper and destination, with cost and
    volume ranks within the quarter.  Order freight counts once per line."""
    shippers = dim_shipper.filter(F.col("company_name").isNotNull()).select(
        "shipper_sk", F.col("company_name").alias("shipper_name"),
        F.col("phone").alias("shipper_phone"))
    geo = dim_geography.filter(F.col("country").isNotNull()).select(
        "geography_sk", "country", "region", "city", "density", "gdp")
    lines = (facts.filter(F.col("freight") > 0)
             .join(dim_date.select("date_sk", "year", "quarter"), "date_sk")
             .join(F.broadcast(shippers), "shipper_sk")
             .join(geo, "geography_sk"))
    grouped = (lines.groupBy("year", "quarter", "shipper_sk", "shipper_name", "shipper_phone",
                             "country", "region", "city")
               .agg(F.count_distinct("order_id").alias("shipments"),
                    F.sum("freight").alias("_freight"),
                    F.sum("quantity").alias("units"),
                    F.sum("amount").alias("_sales"),
                    F.avg("density").alias("avg_density"),
                    F.avg("gdp").alias("avg_gdp"))
               .checkpoint())  # both ranks and the result read it
    freight = F.col("_freight").cast("double")
    sales = F.col("_sales").cast("double")
    pct = F.when(F.col("_sales") > 0, F.lit(100.0) * freight / sales).otherwise(F.lit(0.0))
    with_pct = grouped.withColumn("freight_pct", pct)
    with_pct = rank_within(with_pct, ["year", "quarter"], "freight_pct", "cost_rank", descending=False)
    with_pct = rank_within(with_pct, ["year", "quarter"], "units", "volume_rank")
    return with_pct.select(
        F.col("year").cast("int"), F.col("quarter").cast("int"), "shipper_sk", "shipper_name",
        "shipper_phone", "country", "region", "city", "shipments",
        freight.alias("total_freight"),
        (freight / F.col("shipments")).alias("freight_per_shipment"),
        F.col("units").cast("bigint").alias("units"),
        sales.alias("total_sales"), "freight_pct", "avg_density", "avg_gdp", "cost_rank",
        "volume_rank")


def top_products_by_units(facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                          top: int = 10) -> DataFrame:
    """Products with the most units sold per year; ties at the boundary are all kept."""
    per_product = (facts.groupBy("date_sk", "product_sk").agg(F.sum("quantity").alias("q"))
                   .join(dim_date.select("date_sk", "year"), "date_sk")
                   .join(dim_product.select("product_sk", "product_id", "product_name"),
                         "product_sk")
                   .groupBy("year", "product_id", "product_name")
                   .agg(F.sum("q").cast("bigint").alias("units")))
    return (rank_within(per_product, ["year"], "units", "product_rank")
            .filter(F.col("product_rank") <= top)
            .select(F.col("year").cast("int"), "product_id", "product_name", "units",
                    "product_rank"))


def territory_coverage(employees: DataFrame, bridge: DataFrame, territories: DataFrame) -> DataFrame:
    """Sales territories and regions covered per employee (accepted rows), employees
    without territories included with zero.  The region list per employee is bounded
    by the fixed territory table."""
    terr = territories.select("territory_id", F.trim("region_description").alias("region"))
    covered = (bridge.join(F.broadcast(terr), "territory_id")
               .groupBy("employee_id")
               .agg(F.count_distinct("territory_id").alias("territories"),
                    F.count_distinct("region").alias("regions"),
                    F.concat_ws(", ", F.array_sort(F.collect_set("region"))).alias("region_names")))
    people = employees.select("employee_id",
                              F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"))
    return (people.join(covered, "employee_id", "left")
            .select("employee_id", "full_name",
                    F.coalesce("territories", F.lit(0)).cast("bigint").alias("territories"),
                    F.coalesce("regions", F.lit(0)).cast("bigint").alias("regions"),
                    F.coalesce("region_names", F.lit("")).alias("region_names")))


DASHBOARD_AXES = ("month", "category_name", "country", "shipper_name")


def sales_dashboard(facts: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, customers, units and sales for every subset of month, category, country and shipper.

    A value that a fact lacks is a group of its own. Amounts are summed to one row per
    combination before subtotals are made of them. Orders and customers can't be added up: all rows
    of one go to one task, which finds the groups that it occurs in, so that only counts per group
    are shuffled, not every order once for each of the 16 subsets.
    """
    names = {"product": "category_name", "geography": "country", "shipper": F.col("company_name").alias("shipper_name"),
             "customer": "customer_id"}
    sales = facts
    for name, value in names.items():
        sales = sales.join(dims[f"dim_{name}"].select(f"{name}_sk", value), f"{name}_sk", "left")
    sales = sales.withColumn("month", F.trunc(F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd"), "month"))
    axes = list(DASHBOARD_AXES)
    kept = [F.col("left_out").bitwiseAND(1 << (len(axes) - 1 - k)) == 0 for k in range(len(axes))]

    totals = (sales.groupBy(*axes).agg(F.sum("quantity").alias("units"), F.sum("amount").alias("amount"))
              .cube(*axes).agg(F.grouping_id().cast("int").alias("left_out"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                               F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("total_sales")))
    for name, key in (("orders", "order_id"), ("customers", "customer_id")):
        occurs = (sales.select(*axes, key).distinct().repartition(key)
                  .withColumn("left_out", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(axes) - 1))))
                  .select(key, "left_out", *(F.when(keep, F.col(axis)).alias(f"_{axis}") for keep, axis in zip(kept, axes, strict=True)))
                  .distinct())
        counts = (occurs.groupBy("left_out", *(f"_{axis}" for axis in axes)).agg(F.count(key).alias(name))
                  .withColumnRenamed("left_out", "_left_out"))
        same = F.col("left_out") == F.col("_left_out")
        for axis in axes:
            same = same & F.col(axis).eqNullSafe(F.col(f"_{axis}"))
        totals = totals.join(counts, same).drop(*(c for c in counts.columns if c != name))
    shown = F.concat_ws(",", *(F.when(keep, F.lit(axis)) for keep, axis in zip(kept, axes, strict=True)))
    return totals.where(F.col("orders") > 0).select(shown.alias("axes"), *axes, "orders", "customers", F.col("units").cast("bigint"), "total_sales")
