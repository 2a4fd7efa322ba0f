"""Edge cases of the integrity split, dimensions, facts, merges and products, on small
tables built here (names, ids and addresses are made up for the tests)."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from starmart.operators import dimensions as D
from starmart.operators import products as P
from starmart.operators.integrity import integrity_split, manager_reference_cleanup
from starmart.operators.keys import assign_surrogate_keys, greatest_per_key
from starmart.operators.merge import apply_customer_batch, apply_fact_batch, detect_changes
from starmart.operators.remediation import scd2_repair_dates

CUSTOMER = ("customer_id string, company_name string, contact_name string, contact_title string, "
            "address string, city string, region string, postal_code string, country string, "
            "phone string, fax string")
HEADER = ("order_id long, customer_id string, employee_id long, order_date string, "
          "required_date string, shipped_date string, ship_via long, freight double, "
          "ship_name string, ship_address string, ship_city string, ship_region string, "
          "ship_postal_code string, ship_country string")


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def _tables(spark, **over):
    base = {
        "categories": _empty(spark, "category_id long, category_name string, description string, picture binary"),
        "suppliers": _empty(spark, "supplier_id long, company_name string, country string"),
        "shippers": _empty(spark, "shipper_id long, company_name string, phone string"),
        "customers": _empty(spark, CUSTOMER),
        "employees": _empty(spark, "employee_id long, last_name string, first_name string, reports_to long"),
        "territories": _empty(spark, "territory_id string, territory_description string, region_id long"),
        "employee_territories": _empty(spark, "employee_id long, territory_id string"),
        "products": _empty(spark, "product_id long, product_name string, supplier_id long, category_id long"),
        "order_headers": _empty(spark, HEADER),
        "order_details": _empty(spark, "order_id long, product_id long, unit_price double, quantity long, discount double"),
    }
    for k, v in over.items():
        base[k] = spark.createDataFrame(*v)
    return base


def test_integrity_reasons_and_cascade(spark):
    t = _tables(
        spark,
        suppliers=([(1, "S1", "UK"), (2, None, "UK")], "supplier_id long, company_name string, country string"),
        products=([(10, "P10", 1, None), (11, "P11", 2, None), (12, "P12", None, None),
                   (13, "P13", 1, None), (13, "P13b", 1, None), (13, "P13b", 1, None),
                   (None, "P?", 1, None)],
                  "product_id long, product_name string, supplier_id long, category_id long"),
    )
    result = integrity_split(t)
    accepted = sorted(r[0] for r in result.accepted["products"].select("product_id").collect())
    assert accepted == [10, 12]
    rejects = {(r["table_name"], r["row_key"]): (r["reason"], r["rows"]) for r in result.rejects.collect()}
    assert rejects == {("suppliers", "2"): ("not_null", 1),
                       ("products", "11"): ("orphan:supplier_id", 1),
                       ("products", "13"): ("duplicate_key", 2),
                       ("products", ""): ("null_key", 1)}


def test_manager_cleanup(spark):
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 99), (4, 4)], "employee_id long, reports_to long")
    got = {r[0]: (r[1], r[2]) for r in manager_reference_cleanup(emp).select(
        "employee_id", "reports_to", "cleared").collect()}
    assert got == {1: (None, False), 2: (1, False), 3: (None, True), 4: (4, False)}


def test_calendar_weekends(spark):
    headers = spark.createDataFrame([(1, "1996-07-06 00:00:00.000"), (2, "1996-07-08")],
                                    "order_id long, order_date string")
    rows = D.dim_date(headers).orderBy("date").collect()
    assert [(r["date_sk"], r["is_weekend"], r["day_name"]) for r in rows] == [
        (19960706, True, "Sábado"), (19960707, True, "Domingo"), (19960708, False, "Lunes")]
    empty = spark.createDataFrame([(1, "")], "order_id long, order_date string")
    only = D.dim_date(empty).collect()
    assert [(r["date"], r["day_name"], r["quarter"]) for r in only] == [(dt.date(2024, 1, 1), "Lunes", 1)]


def test_age_at_hire(spark):
    emp = spark.createDataFrame(
        [(1, "Davolio", "Nancy", "Rep", "1948-12-08 00:00:00.000", "1992-05-01 00:00:00.000",
          "c", None, "USA", None),
         (2, "X", "Y", "Rep", "2000-01-01", "2001-01-01", "c", None, "UK", 1)],
        "employee_id long, last_name string, first_name string, title string, birth_date string, "
        "hire_date string, city string, region string, country string, reports_to long")
    rows = {r["employee_id"]: r for r in D.dim_employee(emp).collect()}
    assert rows[1]["age_at_hire"] == 43
    assert rows[2]["age_at_hire"] == 1 and rows[2]["manager_name"] == "Nancy Davolio"
    assert rows[2]["country"] == "United Kingdom"


def test_surrogate_keys_ignore_partitioning(spark):
    df = spark.createDataFrame([(f"K{i:04d}", i) for i in range(500)], "k string, v long")
    a = assign_surrogate_keys(df.repartition(7), ["k"], "sk", partitions=5)
    b = assign_surrogate_keys(df.orderBy(F.rand(3)).repartition(3), ["k"], "sk", start=10, partitions=9)
    ka = {r["k"]: r["sk"] for r in a.collect()}
    kb = {r["k"]: r["sk"] for r in b.collect()}
    assert sorted(ka.values()) == list(range(1, 501))
    assert all(kb[k] == ka[k] + 10 for k in ka)
    assert ka["K0000"] == 1 and ka["K0499"] == 500


def test_greatest_row_per_key(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, "a", "x"), (2, None, "z"), (2, "b", None)],
                               "k long, s string, t string")
    got = {r["k"]: (r["s"], r["t"]) for r in greatest_per_key(df, ["k"]).collect()}
    assert got == {1: ("a", "x"), 2: ("b", None)}


def _dim(spark, rows):
    df = spark.createDataFrame(rows, CUSTOMER)
    return D.dim_customer_initial(df, dt.date(2024, 7, 1))


def test_scd2_change_detection(spark):
    dim = _dim(spark, [("AAA", "Co", "N", "T", "1 St", "City", None, "1", "UK", "p", "f"),
                       ("BBB", "Co", "N", "T", "2 St", "City", "R", "2", "Spain", "p", "f"),
                       ("CCC", "Co", "N", "T", "3 St", "City", "R", "3", "Spain", "p", "f")])
    delta = spark.createDataFrame(
        [("AAA", "Co", "N", "T", "1 St", "City", "", "1", "United Kingdom", "p", "f"),
         ("BBB", "Other Co", "N", "T", "2 St", "City", "R", "2", "Spain", "p", "f"),
         ("CCC", "Co", "N", "T", "3 St", "Town", "R", "3", "Spain", "p", "f"),
         ("DDD", "New", "N", "T", "4 St", "City", "R", "4", "Spain", "p", "f")], CUSTOMER)
    changed = {r["customer_id"]: r["changed_columns"] for r in detect_changes(dim, delta).collect()}
    assert changed == {"CCC": "city"}
    merged = apply_customer_batch(dim, delta, dt.date(2024, 10, 1), 3)
    versions = merged.dim_customer.orderBy("customer_sk").collect()
    assert [(r["customer_sk"], r["customer_id"], r["is_current"], r["valid_to"]) for r in versions] == [
        (1, "AAA", True, None), (2, "BBB", True, None), (3, "CCC", False, dt.date(2024, 9, 30)),
        (4, "CCC", True, None), (5, "DDD", True, None)]
    again = apply_customer_batch(merged.dim_customer, delta, dt.date(2024, 10, 1), 5)
    assert again.new_versions.count() == 0


def test_same_day_merge_inverts_and_repair(spark):
    dim = _dim(spark, [("AAA", "Co", "N", "T", "1 St", "City", "R", "1", "UK", "p", "f")])
    delta = spark.createDataFrame([("AAA", "Co", "N", "T", "9 St", "City", "R", "1", "UK", "p", "f")], CUSTOMER)
    merged = apply_customer_batch(dim, delta, dt.date(2024, 7, 1), 1).dim_customer
    closed = merged.filter("NOT is_current").first()
    assert closed["valid_to"] == dt.date(2024, 6, 30)
    repaired, changes = scd2_repair_dates(merged)
    assert changes.first()["new_valid_to"] == dt.date(2024, 7, 2)
    assert repaired.filter("valid_to < valid_from").count() == 0


def _star_inputs(spark):
    dims = {
        "dim_customer": spark.createDataFrame([(1, "AAA")], "customer_sk long, customer_id string"),
        "dim_employee": spark.createDataFrame([(1, 5)], "employee_sk long, employee_id long"),
        "dim_shipper": spark.createDataFrame([(1, 1)], "shipper_sk long, shipper_id long"),
        "dim_geography": spark.createDataFrame(
            [(1, "1 St", "City", None, "100", "Spain"), (2, "1 St", "City", None, "200", "Spain")],
            "geography_sk long, address string, city string, region string, postal_code string, country string"),
        "dim_product": spark.createDataFrame([(1, 10)], "product_sk long, product_id long"),
        "dim_date": D.dim_date(spark.createDataFrame([(1, "2024-01-01")], "order_id long, order_date string")),
    }
    return dims


def test_fact_geography_one_match_per_line(spark):
    from starmart.operators.facts import fact_sales
    dims = _star_inputs(spark)
    headers = spark.createDataFrame(
        [(1, "AAA", 5, "2024-01-01", None, None, 1, 10.0, "n", "1 St", "City", None, "300", "Spain")], HEADER)
    lines = spark.createDataFrame([(1, 10, 2.0, 1, 0.0), (1, 11, 3.0, 1, 0.0), (1, 12, 4.0, 1, 0.0)],
                                  "order_id long, product_id long, unit_price double, quantity long, discount double")
    facts = fact_sales(lines, headers, dims)
    assert facts.count() == 3
    assert {r["geography_sk"] for r in facts.collect()} == {1}
    assert fact_sales(lines, headers, dims, fan_out=True).count() == 6
    pub = P.shipper_logistics(facts, dims["dim_date"],
                              spark.createDataFrame([(1, 1, "Ship", "555")],
                                                    "shipper_sk long, shipper_id long, company_name string, phone string"),
                              dims["dim_geography"].withColumn("density", F.lit(1.0)).withColumn("gdp", F.lit(2.0)))
    row = pub.first()
    assert (row["total_freight"], row["shipments"], row["freight_per_shipment"]) == (30.0, 1, 30.0)


def test_fact_merge_rules(spark):
    from starmart.operators.facts import fact_sales
    dims = _star_inputs(spark)
    headers = spark.createDataFrame(
        [(1, "AAA", 5, "2024-01-01", None, None, 1, 10.0, "n", "1 St", "City", None, "100", "Spain")], HEADER)
    lines = spark.createDataFrame([(1, 10, 2.0, 1, 0.0)],
                                  "order_id long, product_id long, unit_price double, quantity long, discount double")
    facts = fact_sales(lines, headers, dims)
    delta_lines = spark.createDataFrame(
        [(1, 10, 2.0, 3, 0.5), (2, 10, 1.0, 1, 0.0), (3, 10, 1.0, 1, 0.0), (4, 10, 1.0, 1, 0.0),
         (5, 99, 1.0, 1, 0.0)],
        "order_id long, product_id long, unit_price double, quantity long, discount double")
    delta_headers = spark.createDataFrame(
        [(2, "AAA", 5, "2024-01-01", None, None, 1, 1.0, "n", "x", "y", None, "1", "Spain"),
         (3, "ZZZ", 5, "2024-01-01", None, None, 1, 1.0, "n", "x", "y", None, "1", "Spain"),
         (4, "AAA", 5, "2025-06-01", None, None, 1, 1.0, "n", "x", "y", None, "1", "Spain"),
         (5, "AAA", 5, "2024-01-01", None, None, 1, 1.0, "n", "x", "y", None, "1", "Spain")], HEADER)
    out = apply_fact_batch(facts, delta_lines, delta_headers, dims, 2)
    upd = out.updated.first()
    assert (upd["quantity"], upd["amount"]) == (3, 3.0)
    assert [(r["order_id"], r["customer_id"]) for r in out.inserted.collect()] == [(2, "AAA")]
    reasons = {r["order_id"]: r["reason"] for r in out.rejects.collect()}
    assert reasons == {3: "unknown_customer", 4: "date_outside_calendar", 5: "unknown_product"}
    merged = {r["order_id"]: r["amount"] for r in out.facts.collect()}
    assert merged == {1: decimal.Decimal("3.000000"), 2: decimal.Decimal("1.000000")}


def test_sales_rank_ties(spark):
    dim_date = D.dim_date(spark.createDataFrame([(1, "2024-01-01")], "order_id long, order_date string"))
    facts = spark.createDataFrame(
        [(1, 1, 1, 20240101, decimal.Decimal("10")), (2, 2, 1, 20240101, decimal.Decimal("10")),
         (3, 3, 1, 20240101, decimal.Decimal("5"))],
        "order_id long, employee_sk long, product_sk long, date_sk int, amount decimal(38,6)"
    ).withColumn("customer_sk", F.lit(1).cast("long"))
    emps = spark.createDataFrame([(i, f"E{i}", "t", 30, "c", "x") for i in (1, 2, 3)],
                                 "employee_sk long, full_name string, title string, age_at_hire int, city string, country string")
    ranks = {r["employee_sk"]: r["sales_rank"] for r in P.employee_performance(facts, dim_date, emps).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}
