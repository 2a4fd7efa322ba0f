import datetime as dt

from starmart.operators import mart

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def test_run_log_one_row_per_run(spark):
    events = [
        mart.run_event(spark, "r1", "load", "start", T0, "RUNNING"),
        mart.run_event(spark, "r1", "load", "stage", T0 + dt.timedelta(seconds=5), "RUNNING",
                       "staged"),
        # The end event shares its time with the stage event; the end wins.
        mart.run_event(spark, "r1", "load", "end", T0 + dt.timedelta(seconds=5), "SUCCESS",
                       "done"),
        mart.run_event(spark, "r2", "merge", "start", T0, "RUNNING", "began"),
    ]
    log = events[0]
    for e in events[1:]:
        log = log.unionByName(e)
    got = {r.run_id: r for r in mart.run_log(log).collect()}
    assert set(got) == {"r1", "r2"}
    assert (got["r1"].process, got["r1"].status, got["r1"].comment) == ("load", "SUCCESS", "done")
    assert got["r1"].started_at == T0
    assert got["r1"].duration_s == 5.0
    assert got["r2"].ended_at is None and got["r2"].duration_s is None
    assert (got["r2"].status, got["r2"].comment) == ("RUNNING", "began")


def test_catalog_view_keeps_last_registration(spark):
    first = mart.registrations(spark, [("dim_customer", "customers v1", "warehouse"),
                                       ("fact_sales", "sales lines", "warehouse")],
                               T0, user="loader")
    again = mart.registrations(spark, [("dim_customer", "customers v2", "warehouse")],
                               T0 + dt.timedelta(hours=1), user="loader")
    # Same time as the first batch; the higher sequence number decides.
    same_time = mart.registrations(spark, [("fact_sales", "sales lines, decimal", "warehouse")],
                                   T0, seq_start=5, user="loader")
    view = {r.entity: r.description
            for r in mart.catalog_view(first.unionByName(again).unionByName(same_time)).collect()}
    assert view == {"dim_customer": "customers v2", "fact_sales": "sales lines, decimal"}


def test_layer_census_statuses_and_totals(spark):
    def rows(n):
        return spark.range(n).toDF("id")

    census = mart.layer_census({
        ("staging", "customers"): rows(3),
        ("staging", "regions"): rows(0),
        ("warehouse", "dim_customer"): rows(3),
        ("warehouse", "fact_sales"): rows(0),
        ("warehouse", "dim_date"): None,
    })
    got = {(r.layer, r.table_name): (r.rows, r.status) for r in census.collect()}
    assert got == {
        ("staging", "customers"): (3, "PASS"),
        ("staging", "regions"): (0, "WARNING"),
        ("staging", "*"): (3, "WARNING"),
        ("warehouse", "dim_customer"): (3, "PASS"),
        ("warehouse", "fact_sales"): (0, "FAIL"),
        ("warehouse", "dim_date"): (None, "FAIL"),
        ("warehouse", "*"): (3, "FAIL"),
    }
