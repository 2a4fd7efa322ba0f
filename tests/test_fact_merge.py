from pyspark.sql import functions as F

from starmart.operators.facts import fact_sales, order_lookups
from starmart.operators.merge import apply_fact_batch, delta_order_headers, marked_facts
from starmart.plans.store import Store


def test_merge_shuffles_only_facts_of_delivered_orders(spark):
    facts = spark.range(1000).withColumnRenamed("id", "order_id")
    near = marked_facts(facts, spark.createDataFrame([(5,), (5,), (7000,), (64,)], "order_id long")).where("_near")
    assert sorted(r.order_id for r in near.collect()) == [5, 64]


def _star(spark):
    """Dimensions with one customer, and two rows of one street, made up for these tests."""
    frame = spark.createDataFrame
    return {
        "dim_date": frame([(20240101,)], "date_sk int"), "dim_customer": frame([("AAA", 1)], "customer_id string, customer_sk long"),
        "dim_product": frame([(10, 1)], "product_id long, product_sk long"), "dim_employee": frame([(5, 1)], "employee_id long, employee_sk long"),
        "dim_shipper": frame([(1, 1)], "shipper_id long, shipper_sk long"),
        "dim_geography": frame([(1, "1 St", "City", None, "100", "Spain"), (2, "1 St", "City", "", "100", "Spain"), (3, None, "City", None, None, "Spain")],
                               "geography_sk long, address string, city string, region string, postal_code string, country string")}


def _headers(spark, places):
    return spark.createDataFrame(
        [(i, "AAA", 5, "2024-01-01", 1, 1.0, *place) for i, place in enumerate(places, 1)],
        "order_id long, customer_id string, employee_id long, order_date string, ship_via long, freight double, ship_address string, "
        "ship_city string, ship_region string, ship_postal_code string, ship_country string")


def test_orders_find_their_address_without_carrying_it(spark):
    headers = _headers(spark, [("1 St", "City", None, "100", "Spain"), ("1 St", "City", "", "100", "Spain"), ("1 St", "City", "x", None, "Spain"),
                               (None, "City", None, None, "Spain"), (None, "City", None, "1", "Spain"), ("1 StCity", "", None, "100", "Spain")])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        found = order_lookups(headers, _star(spark))
        assert {r.order_id: r.geography_sk for r in found.collect()} == {1: 1, 2: 2, 3: 1, 4: 3, 5: None, 6: None}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(" in plan and not [p for p in plan.split("hashpartitioning(")[1:] if "g_address" in p.split("]")[0]]


def test_merge_matches_lines_with_facts_once(spark, tmp_path):
    store, dims = Store(spark, str(tmp_path)), _star(spark)
    headers = _headers(spark, [("1 St", "City", None, "100", "Spain")] * 2)
    lines = spark.createDataFrame([(1, 10, 2.0, 1, 0.0), (2, 10, 2.0, 4, 0.5)],
                                  "order_id long, product_id long, unit_price double, quantity long, discount double")
    facts = fact_sales(lines.where("order_id = 1"), headers, dims)
    out = apply_fact_batch(facts, lines.withColumn("quantity", F.col("quantity") + 1), headers, dims, 2, store.put)
    assert [(r.order_id, r.quantity, r.amount) for r in out.updated.collect()] == [(1, 2, 4.0)]
    assert sorted((r.order_id, r.quantity) for r in out.facts.collect()) == [(1, 2), (2, 5)]
    assert "Join" not in out.updated._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.date_sk, r.product_sk, r.geography_sk, r.amount) for r in out.changes.collect()) == [(20240101, 1, 1, 2), (20240101, 1, 1, 5)]
    assert "Join" not in out.changes._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_headers_are_compared(spark):
    headers = spark.createDataFrame([(1, "a", 2), (2, "b", 2), (2, "b", 2), (3, "c", 2), (3, None, 2), (3, "d", 2), (4, "e", 3), (None, "f", 2)],
                                    "order_id long, ship_name string, batch_no int")
    found = delta_order_headers(headers, 2)
    assert sorted(map(tuple, found.collect())) == [(1, "a", 2), (2, "b", 2), (3, "d", 2)]
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()
