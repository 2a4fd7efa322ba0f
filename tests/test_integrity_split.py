"""Large tables are split as small ones are, without shuffling all of their rows."""

from starmart.operators.integrity import _split_large_table, _split_table, _suspects
from starmart.specs import SPEC_BY_NAME


def test_only_suspect_rows_are_shuffled(spark):
    header = "order_id long, customer_id string, employee_id long, ship_via long, freight double"
    rows = [(k, f"C{k % 50}", k % 5, None if k % 7 == 0 else k % 3, 1.0) for k in range(1000)]
    odd = [(3, "C3", 3, 0, 1.0), (4, "C4", 4, 1, 2.0), (None, "C1", 1, 1, 1.0), (None, "C2", 1, 1, 1.0), (2000, "lost", 1, 1, 1.0),
           (2001, "C1", 77, 1, 1.0), (2002, None, None, None, None)]
    orders = spark.createDataFrame(rows + odd, header)
    accepted = {"customers": spark.createDataFrame([(f"C{k}",) for k in range(50)], "customer_id string"),
                "employees": spark.range(5).withColumnRenamed("id", "employee_id"),
                "shippers": spark.range(3).withColumnRenamed("id", "shipper_id")}
    spec = SPEC_BY_NAME["order_headers"]
    near = _suspects(spec, orders, accepted).where("_near").collect()
    assert sorted(r.order_id or 0 for r in near) == [0, 0, 3, 3, 4, 4, 2000, 2001]
    known = lambda df: sorted(map(str, df.select(*orders.columns, "_reason").collect()))
    assert known(_split_large_table(spec, orders, accepted)) == known(_split_table(spec, orders, accepted))

    lines = spark.createDataFrame([(1, 1, 2.0, 1, 0.0), (1, 1, 2.0, 1, 0.0), (1, 2, None, 1, 0.0), (2, None, 1.0, 1, 0.0), (9, 1, 1.0, 1, 0.0),
                                   (2, 1, 1.0, 1, 0.0), (2, 1, 1.0, 2, 0.0)],
                                  "order_id long, product_id long, unit_price double, quantity long, discount double")
    accepted = {"order_headers": spark.createDataFrame([(1,), (2,)], "order_id long"), "products": spark.createDataFrame([(1,), (2,)], "product_id long")}
    spec = SPEC_BY_NAME["order_details"]
    reasons = lambda df: sorted((str(r[:2]), r["_reason"] or "") for r in df.select("order_id", "product_id", "_reason").collect())
    assert reasons(_split_large_table(spec, lines, accepted)) == reasons(_split_table(spec, lines, accepted))
