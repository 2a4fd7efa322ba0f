"""What jobs write besides their result: published tables, indicators, runs, repaired tables."""

import os

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import products
from starmart.operators.mart import catalog_view
from starmart.plans.pipeline import publish_product
from starmart.plans.store import Store


def beside(spark, result, name):
    """The store that ``result`` was written to as table ``name``."""
    return Store(spark, result.inputFiles()[0].rsplit(f"/{name}/", 1)[0])


def test_products_are_published_registered_and_recorded(spark, small_dir):
    store = jobs.warehouse(spark, small_dir).store
    for name in ("monthly_sales", "employee_performance", "shipper_logistics"):
        result = getattr(jobs, name)(spark, small_dir)
        assert result.count() == store.get(f"products/{name}").count() > 0
        assert catalog_view(store.get("mart/catalog_registrations")).where(F.col("entity") == name).count() == 1
        runs = store.get("mart/run_events").where(F.col("process") == f"publish_{name}")
        assert runs.where("status = 'SUCCEEDED'").count() >= 1


def test_publishing_a_table_computes_no_other(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(products, "rank_within", None)  # monthly sales have no ranks, the other tables do
    star = jobs.warehouse(spark, small_dir).merged.star
    assert publish_product(spark, Store(spark, str(tmp_path)), star, "monthly_sales").count() > 0


def test_suites_are_logged_with_their_run(spark, small_dir):
    for suite in (jobs.staging_suite, jobs.delta_suite):
        result = suite(spark, small_dir)
        store = beside(spark, result, "checks")
        logged = store.get("mart/indicators")
        assert logged.count() == result.count()
        assert [r[0] for r in logged.select("run_id").distinct().collect()] == [
            r[0] for r in store.get("mart/run_events").where("status = 'SUCCEEDED'").select("run_id").collect()]


def test_a_missing_table_fails_alone(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name not in ("employees.parquet", "shippers.parquet"):
            os.symlink(f"{small_dir}/{name}", tmp_path / name)
    (tmp_path / "shippers.parquet").write_bytes(b"not a table")
    report = jobs.stage_raw_batches(spark, str(tmp_path))
    assert {r["table_name"] for r in report.collect()} == {"order_headers", "country_facts"}
    store = beside(spark, report, "conversions")
    end = store.get("mart/run_events").where("event = 'end'").first()
    assert end["status"] == "PARTIAL" and "employees" in end["comment"] and "shippers" in end["comment"]
    assert store.get("staging/order_headers").count() > 0


def test_repairs_leave_a_report(spark, small_dir):
    jobs.delta_remediation_run(spark, small_dir)
    store = jobs.warehouse(spark, small_dir).store
    run = store.get("mart/run_events").where("process = 'delta_remediation' AND status = 'SUCCEEDED'").first()
    assert store.get("mart/remediation_reports").where(F.col("run_id") == run["run_id"]).count() > 0
    assert store.get("mart/indicators").where(F.col("run_id") == run["run_id"]).count() > 0
    assert jobs.scd2_repair_dates(spark, small_dir).count() > 0
    filled = jobs.fill_delta_region(spark, small_dir)
    assert filled.count() > 0
