"""Delivered CSV files with mixed encodings, and whole runs. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import  StringType, StructField, StructType

from starmart import jobs
from starmart.plans.full_run import run_full
from starmart.plans.pipeline import Recorder
from starmart.plans.store import Store
from starmart.session import new_workspace


def text(*names):
    return StructType([StructField(n, StringType()) for n in names])


@pytest.fixture
def delivery(tmp_path):
    """Writes files given as {"table/file.csv": bytes} and returns their folder."""
    def write(files):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(content)
        return str(tmp_path)
    return write


def test_an_error_ends_its_run_as_failed(spark):
    store = Store(spark, new_workspace(spark, "failed-run"))
    recorder = Recorder(spark, store)
    run_id = recorder.start("load")
    with pytest.raises(ValueError), recorder.failures(run_id, "load"):
        raise ValueError("no such table")
    last = store.get("mart/run_events").filter(F.col("status") == "FAILED").collect()
    assert len(last) == 1 and "no such table" in str(last[0])


def test_full_run_merges_repaired_regions(spark, small_dir):
    loaded = run_full(spark, jobs.raw_tables(spark, small_dir), new_workspace(spark, "full-run"))
    repaired = loaded.store.get("remediation/delta_customers").select("customer_id", "region", "batch_no")
    last = repaired.groupBy("customer_id").agg(F.max_by("region", "batch_no").alias("repaired"))
    current = loaded.merged.star.dims["dim_customer"].filter("is_current").join(last, "customer_id")
    assert current.count() > 0
    assert current.filter(F.col("region").isNull() | (F.col("region") == "")).count() == 0
    audit = loaded.store.get("remediation/audit")
    assert audit.groupBy("entity", "row_key", "column_name").count().filter("count > 1").count() == 0
