"""Repairs on small rows built here (countries, cities and ids are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators import remediation as rem
from starmart.plans.remediation_run import RemediationInput, run_repairs

COUNTRY_FACTS = ("country string, largest_city string, gdp string, minimum_wage string")


def _facts(spark):
    return spark.createDataFrame([("Iceland", "Reykjavik", "$60,000", None),
                                  ("Germany", "Berlin", "50,000", None),
                                  ("Utopia", "Metro 9", "20,000", ""),
                                  ("Nowhere", "Ghost", "5,000", None),
                                  ("Nada", None, None, None),
                                  ("Richland", "Gold", "$1,000", "$7.25")], COUNTRY_FACTS)


def test_region_tiers(spark):
    customers = spark.createDataFrame(
        [("A", "Germany", "Bonn", None), ("B", "Russian Federation", "Omsk", ""),
         ("C", "Icelandia", "Reykjavik", None), ("D", None, None, None),
         ("E", "Atlantis", "Metro 9", ""), ("F", "Spain", "X", "Set")],
        "customer_id string, country string, city string, region string")
    got = {r["customer_id"]: (r["region"], r["method"])
           for r in rem.region_cascade(customers, _facts(spark)).collect()}
    assert got == {"A": ("Western Europe", "exact"), "B": ("North America", "substring"),
                   "C": ("Global Region", "country_table"), "D": ("International Region", "default"),
                   "E": ("Global Region", "country_table")}


def test_wage_tiers(spark):
    got = {r["country"]: r["minimum_wage"] for r in rem.impute_min_wage(_facts(spark)).collect()}
    assert got == {"Iceland": 18.0, "Germany": 10.0, "Utopia": 2.0, "Nowhere": 1.0}


def test_report_grades(spark):
    def report(categories):
        rows = [(c, "e", str(i), "x", None, "v", "m") for i, c in enumerate(categories)]
        audit = spark.createDataFrame(rows, rem.AUDIT_SCHEMA)
        return {r["category"]: r for r in rem.remediation_report(audit).collect()}["all"]
    assert report(["scd2", "region", "shipping", "geographic", "contact"])["status"] == "SUCCESS"
    assert report(["scd2", "region", "shipping"])["status"] == "PARTIAL_SUCCESS"
    assert report(["scd2", "region"])["status"] == "FAILED"
    empty = spark.createDataFrame([], rem.AUDIT_SCHEMA)
    row = {r["category"]: r for r in rem.remediation_report(empty).collect()}["all"]
    assert (row["status"], row["fixes"], row["improvement"]) == ("NO_ISSUES", 0, 0.0)


CUSTOMER = ("customer_id string, company_name string, contact_name string, contact_title string, "
            "address string, city string, region string, postal_code string, country string, "
            "phone string, fax string, batch_no int")
HEADER = ("order_id long, customer_id string, employee_id long, order_date string, "
          "required_date string, shipped_date string, ship_via long, freight double, "
          "ship_name string, ship_address string, ship_city string, ship_region string, "
          "ship_postal_code string, ship_country string, batch_no int")


def _input(spark):
    dim = spark.createDataFrame(
        [(1, "AAA", "Co", "N", "T", "a", "c", "R", "1", "Spain", dt.date(2024, 7, 1), dt.date(2024, 6, 30), False),
         (2, "AAA", "Co", "N", "T", "b", "c", "R", "1", "Spain", dt.date(2024, 7, 1), None, True)],
        "customer_sk long, customer_id string, company_name string, contact_name string, "
        "contact_title string, address string, city string, region string, postal_code string, "
        "country string, valid_from date, valid_to date, is_current boolean")
    raw_customers = spark.createDataFrame(
        [("AAA", "Co", "N", "T", "a", "c", None, "9", "USA", "p", None, 2),
         ("BBB", "Co", "N", "T", "a", "c", "", "8", "Atlantis", "p", "f", 3)], CUSTOMER)
    raw_headers = spark.createDataFrame(
        [(1, "AAA", 1, "2024-08-01", None, None, 1, 1.0, "n", "a", "c", None, None, "USA", 2),
         (2, "BBB", 1, "2024-08-01", None, "2024-08-02", 1, 1.0, "n", "a", "c", "R", None, "X", 3)],
        HEADER)
    batch1 = spark.createDataFrame([("CCC", "Co", "N", "T", "a", "c", None, "1", "Germany", "p", "", 1)],
                                   CUSTOMER).drop("batch_no")
    orders = spark.createDataFrame([(5, "CCC", 1, "2024-01-01", None, None, 1, 1.0, "n", "a", "c", None,
                                     "1", "Germany", 1)], HEADER).drop("batch_no")
    suppliers = spark.createDataFrame([(1, "A & B Co.", None, "UK", None, None)],
                                      "supplier_id long, company_name string, region string, "
                                      "country string, fax string, home_page string")
    employees = spark.createDataFrame([(1, "", "Mexico")], "employee_id long, region string, country string")
    return RemediationInput(dim, rem.delta_customer_rows(raw_customers),
                            rem.delta_header_rows(raw_headers), batch1, orders, suppliers,
                            employees, _facts(spark))


def test_repair_run_audit_and_rerun(spark):
    result = run_repairs(_input(spark))
    audit = {(r["entity"], r["row_key"], r["column_name"]): (r["new_value"], r["method"])
             for r in result.audit.collect()}
    assert audit[("dim_customer", "1", "valid_to")] == ("2024-07-02", "end_after_start")
    assert audit[("customers:batch_2", "AAA", "region")] == ("North America", "map_exact")
    assert audit[("customers:batch_3", "BBB", "region")] == ("Unknown Region", "default")
    assert audit[("order_headers:batch_2", "1", "ship_region")] == ("North America", "inherit_customer")
    assert audit[("order_headers:batch_2", "1", "ship_postal_code")] == ("9", "inherit_customer")
    assert audit[("order_headers:batch_2", "1", "shipped_date")] == (None, "pending")
    assert audit[("order_headers:batch_3", "2", "ship_postal_code")] == ("8", "inherit_customer")
    assert audit[("customers", "CCC", "region")] == ("Western Europe", "exact")
    assert audit[("order_headers", "5", "ship_region")] == ("Western Europe", "inherit_customer")
    assert audit[("suppliers", "1", "home_page")][0].startswith("http://www.aandbco.")
    assert audit[("suppliers", "1", "fax")] == ("+44-XXX-XXX-XXXX (Generated)", "country_mask")
    assert audit[("customers", "CCC", "fax")] == ("+49-XXX-XXXXXXX (Auto-generated)", "country_mask")
    assert audit[("employees", "1", "region")] == ("North America", "map_exact")
    assert audit[("country_facts", "Utopia", "minimum_wage")] == ("2.00", "gdp_tier")
    assert result.audit.count() == len(audit)
    verify = {r["check"]: r["status"] for r in result.verify.collect()}
    assert verify["inverted_scd2"] == "PASS" and verify["overall"] == "PASS"
    again = run_repairs(result.repaired)
    assert again.audit.count() == 0
