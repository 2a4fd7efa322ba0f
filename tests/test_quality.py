"""Grading thresholds of the checks, each tested on both sides."""

import datetime as dt

from starmart.operators import quality as q


def _status(df, entity=None):
    rows = df.collect()
    if entity is not None:
        rows = [r for r in rows if r["entity"] == entity]
    return [(r["status"], r["severity"]) for r in rows]


def test_completeness_ladder(spark):
    def table(filled, total=100):
        rows = [("x" if i < filled else None,) for i in range(total)]
        return spark.createDataFrame(rows, "v string")
    grades = [_status(q.check_completeness({"t": table(n)}, {"t": ("v",)}))[0] for n in (95, 80, 79)]
    assert grades == [("PASS", "LOW"), ("WARNING", "MEDIUM"), ("FAIL", "HIGH")]
    empty = spark.createDataFrame([], "v string")
    row = q.check_completeness({"t": empty}, {"t": ("v",)}).first()
    assert (row["status"], row["value"]) == ("WARNING", 0.0)
    blanks = spark.createDataFrame([("  ",), ("a",)], "v string")
    assert q.check_completeness({"t": blanks}, {"t": ("v",)}).first()["failed_rows"] == 1


def test_format_and_domain_shares(spark):
    def ids(bad):
        return spark.createDataFrame([("abc" if i < bad else "ABCD", "x" if i < bad else "Owner")
                                      for i in range(100)], "customer_id string, contact_title string")
    fmt = [q.check_format({"customers": ids(b)}, [("customers", "customer_id", "customer_id")]).first()
           for b in (4, 5, 0)]
    assert [(r["status"], r["failed_rows"]) for r in fmt] == [("WARNING", 4), ("FAIL", 5), ("PASS", 0)]
    dom = [_status(q.check_domain(ids(b)), "customers.contact_title")[0] for b in (4, 5)]
    assert dom == [("WARNING", "MEDIUM"), ("FAIL", "HIGH")]
    nothing = spark.createDataFrame([("  ",), (None,)], "customer_id string")
    row = q.check_format({"customers": nothing}, [("customers", "customer_id", "customer_id")]).first()
    assert (row["status"], row["severity"], row["value"]) == ("WARNING", "LOW", 0.0)


def test_format_uses_unicode_classes(spark):
    df = spark.createDataFrame([("Ñandú 1",), ("12",)], "postal_code string")
    row = q.check_format({"c": df}, [("c", "postal_code", "postal_code")]).first()
    assert row["failed_rows"] == 1


def test_unique_key_and_duplicate_rows(spark):
    rows = [(i, "a") for i in range(199)] + [(0, "a")]
    df = spark.createDataFrame(rows, "k long, v string")
    uk = q.check_unique_key({"t": df}, {"t": ("k",)}).first()
    assert (uk["failed_rows"], uk["value"], uk["status"]) == (2, 1.0, "FAIL")
    dup = q.check_duplicate_rows({"t": df}).first()
    assert (dup["failed_rows"], dup["value"], dup["status"]) == (1, 0.5, "WARNING")
    with_null = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b")], "k long, v string")
    assert q.check_unique_key({"t": with_null}, {"t": ("k",)}).first()["total_rows"] == 1


def test_freshness_hours(spark):
    as_of = dt.datetime(2025, 1, 1)
    def grade(hours):
        newest = as_of - dt.timedelta(hours=hours)
        df = spark.createDataFrame([(newest.strftime("%Y-%m-%d %H:%M:%S.000"),), ("2024-01-01",)],
                                   "order_date string")
        r = q.check_freshness(df, as_of).first()
        return r["status"], r["value"]
    assert grade(24) == ("PASS", 24.0)
    assert grade(72) == ("WARNING", 72.0)
    assert grade(73)[0] == "FAIL"
    none = spark.createDataFrame([("",)], "order_date string")
    r = q.check_freshness(none, as_of).first()
    assert (r["status"], r["severity"], r["value"]) == ("WARNING", "MEDIUM", None)


def test_null_profile_and_blank_rate(spark):
    def nulls(n):
        return spark.createDataFrame([(None if i < n else "x", "y") for i in range(100)],
                                     "a string, b string")
    assert _status(q.null_profile({"t": nulls(14)})) == [("WARNING", "MEDIUM")]
    assert _status(q.null_profile({"t": nulls(15)})) == [("FAIL", "HIGH")]
    assert q.null_profile({"t": nulls(0)}).count() == 0

    def blanks(n):
        c = spark.createDataFrame([(" " if i < n else "R",) for i in range(100)], "region string")
        o = spark.createDataFrame([(None, "1", "2024-01-01")] * 10,
                                  "ship_region string, ship_postal_code string, shipped_date string")
        return q.check_blank_rate(c, o)
    nine = _status(blanks(9).filter("check = 'blank_rate'"), "customers.region")
    ten = _status(blanks(10).filter("check = 'blank_rate'"), "customers.region")
    assert (nine, ten) == ([("WARNING", "MEDIUM")], [("FAIL", "HIGH")])
    impact = {r["entity"]: r["status"] for r in blanks(0).filter("check = 'business_impact'").collect()}
    assert impact == {"customers.region": "PASS", "order_headers.ship_region": "CRITICAL",
                      "order_headers.ship_postal_code": "WARNING",
                      "order_headers.shipped_date": "WARNING"}


def test_referential_counts_set_values_only(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (9,), (9,)], "p long")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    r = q.check_referential({"c": child, "p": parent}, [("c", "p", "p", "id")]).first()
    assert (r["failed_rows"], r["total_rows"], r["status"], r["severity"]) == (2, 4, "FAIL", "CRITICAL")


def test_range_bounds_inclusive(spark):
    lines = spark.createDataFrame([(0.0, 1, 0.0), (-0.01, 1000, 1.0), (5.0, 0, 5.0), (None, 1001, None)],
                                  "unit_price double, quantity long, discount double")
    got = {r["entity"]: r["failed_rows"] for r in q.check_range(lines).collect()}
    assert got == {"order_details.unit_price": 1, "order_details.quantity": 2,
                   "order_details.discount": 1}
