"""Plan properties: no Python on the row path, filters and projections at the scan,
and results independent of partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart import jobs
from starmart.operators.integrity import integrity_split
from starmart.operators.keys import greatest_per_key
from starmart.plans.pipeline import product_frames
from starmart.sources.raw import first_batch_view


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_on_the_row_path(spark, small_dir):
    for job in (jobs.fact_sales_job, jobs.monthly_sales, jobs.employee_performance,
                jobs.shipper_logistics, jobs.staging_suite, jobs.integrity_rejects,
                jobs.remediation_audit, jobs.late_shipment_model):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_batch_filter_and_columns_reach_the_scan(spark, small_dir):
    raw = jobs.raw_tables(spark, small_dir)
    lines = first_batch_view(raw, 1)["order_details"].select("order_id", "quantity")
    plan = _plan(lines)
    assert "PushedFilters: [IsNotNull(batch_no), EqualTo(batch_no,1)]" in plan
    assert "ReadSchema: struct<order_id:bigint,quantity:bigint,batch_no:int>" in plan
    monthly = _plan(product_frames(jobs.warehouse(spark, small_dir).merged.star)["monthly_sales"])  # what is then written
    assert "ReadSchema: struct<product_sk:bigint,date_sk:int,geography_sk:bigint,amount:decimal(38,6)>" in monthly


ROWS = st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None]),
                          st.integers(0, 3)), min_size=0, max_size=30)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_greatest_row_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, s string, v long")
    a = {tuple(r) for r in greatest_per_key(df, ["k"]).collect()}
    b = {tuple(r) for r in greatest_per_key(df.repartition(parts), ["k"]).collect()}
    assert a == b
    want = {}
    for k, s, v in rows:
        key = (s is not None, s or "", v)
        if k not in want or key > want[k][0]:
            want[k] = (key, (k, s, v))
    assert a == {row for _, row in want.values()}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["P", None]),
                          st.sampled_from([1, 2, None, 9])), max_size=20))
def test_accepted_plus_rejected_is_the_input(spark, product_rows):
    empty = {
        "categories": spark.createDataFrame([(1, "C", None, None)], "category_id long, category_name string, description string, picture binary"),
        "suppliers": spark.createDataFrame([(1, "S", "UK"), (2, "T", "UK")], "supplier_id long, company_name string, country string"),
        "shippers": spark.createDataFrame([], "shipper_id long, company_name string, phone string"),
        "customers": spark.createDataFrame([], "customer_id string, company_name string"),
        "employees": spark.createDataFrame([], "employee_id long, last_name string, first_name string, reports_to long"),
        "territories": spark.createDataFrame([], "territory_id string, territory_description string, region_id long"),
        "employee_territories": spark.createDataFrame([], "employee_id long, territory_id string"),
        "order_headers": spark.createDataFrame([], "order_id long, customer_id string, employee_id long, ship_via long"),
        "order_details": spark.createDataFrame([], "order_id long, product_id long, unit_price double, quantity long, discount double"),
    }
    products = spark.createDataFrame([(p, n, s, 1) for p, n, s in product_rows],
                                     "product_id long, product_name string, supplier_id long, category_id long")
    result = integrity_split({**empty, "products": products})
    accepted = result.accepted["products"].count()
    rejected = (result.rejects.filter("table_name = 'products'").agg({"rows": "sum"}).first()[0] or 0)
    assert accepted + rejected == len(set(product_rows))
