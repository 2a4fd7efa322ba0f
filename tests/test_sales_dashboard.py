from pyspark.sql import functions as F

from starmart.operators.products import DASHBOARD_AXES, sales_dashboard


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_does_not_shuffle_each_order_once_per_subset(spark):
    facts = spark.range(4).select(
        F.col("id").alias("order_id"), F.lit(20240101).alias("date_sk"), F.lit(1).alias("quantity"),
        F.lit(2).cast("decimal(18,6)").alias("amount"), *(F.lit(1).alias(f"{d}_sk") for d in ("product", "geography", "shipper", "customer")))
    dims = {f"dim_{d}": spark.createDataFrame([(1, "x")], f"{d}_sk int, {c} string") for d, c in (
        ("product", "category_name"), ("geography", "country"), ("shipper", "company_name"), ("customer", "customer_id"))}
    found = sales_dashboard(facts, dims)
    assert _plan(found).count("Expand ") == 1  # the subtotals of amounts, which are summed before
    total = found.where("axes = ''").first()
    assert (total.orders, total.customers, total.units, total.total_sales) == (4, 1, 4, 8.0)
    assert found.count() == 2 ** len(DASHBOARD_AXES)
