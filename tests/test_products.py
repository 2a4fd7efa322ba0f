from decimal import Decimal

from starmart.operators import products


def _tables(spark):
    """Four sales of one quarter, made up for these tests; the third lacks a customer."""
    facts = spark.createDataFrame(
        [(1, 1, 1), (1, 2, 1), (2, 2, None), (3, 2, 1)], "order_id long, product_sk long, customer_sk long").selectExpr(
        "*", "20240101 AS date_sk", "1L AS employee_sk", "1L AS shipper_sk", "1L AS geography_sk", "2L AS quantity",
        "CAST(5 AS DECIMAL(18,6)) AS freight", "CAST(10 AS DECIMAL(38,6)) AS amount")
    one = spark.range(1)
    return (facts, one.selectExpr("20240101 AS date_sk", "2024 AS year", "1 AS month", "1 AS quarter"),
            one.selectExpr("1L AS geography_sk", "'Spain' AS country", "'' AS region", "'City' AS city", "1D AS density", "2D AS gdp"))


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_monthly_sales_sum_once(spark):
    facts, dates, places = _tables(spark)
    goods = spark.createDataFrame([(1, "Tea"), (2, "Rice")], "product_sk long, category_name string")
    found = products.monthly_sales_exact(facts, dates, goods, places)
    assert sorted(map(tuple, found.collect())) == [(2024, 1, "Rice", "Spain", Decimal(30)), (2024, 1, "Tea", "Spain", Decimal(10))]
    assert _plan(found).count("Aggregate [") == 1


def test_employee_counts_need_no_copies_of_the_sales(spark):
    facts, dates, _ = _tables(spark)
    people = spark.range(1).selectExpr("1L AS employee_sk", "'A B' AS full_name", "'' AS title", "30 AS age_at_hire", "'' AS city", "'' AS country")
    found = products.employee_performance(facts, dates, people)
    assert [(r.orders, r.distinct_products, r.distinct_customers, r.total_sales) for r in found.collect()] == [(3, 2, 1, 40.0)]
    assert "Expand" not in _plan(found)


def test_shipper_ranks_share_one_summary(spark):
    facts, dates, places = _tables(spark)
    shippers = spark.range(1).selectExpr("1L AS shipper_sk", "'S' AS company_name", "'' AS phone")
    found = products.shipper_logistics(facts, dates, shippers, places)
    assert [(r.shipments, r.units, r.cost_rank, r.volume_rank) for r in found.collect()] == [(3, 8, 1, 1)]
    assert "order_id" not in _plan(found)
