"""The whole scheduled run: stage, integrity, gate, star load, repairs, two delta
merges and the published products, with the run log and quality mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import mart
from starmart.plans.pipeline import (LoadedWarehouse, Recorder, initial_load, merge_deltas,
                                     publish_products)
from starmart.plans.remediation_run import (history_for_repair, record_repairs, remediation_input, run_repairs,
                                            with_repaired_deltas)
from starmart.plans.store import Store
from starmart.sources.raw import batch_rows


def run_full(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> LoadedWarehouse:
    """Run every stage into ``root``; a rerun on the same root resumes finished steps."""
    store = Store(spark, root)
    rec = Recorder(spark, store)
    integrity, star = initial_load(spark, raw, store, recorder=rec)
    run_id = rec.start("remediation")
    with rec.failures(run_id, "remediation"):
        history = store.put("remediation_input/dim_customer",
                            history_for_repair(star.dims["dim_customer"], raw))
        repairs = run_repairs(remediation_input(raw, history), store)
        record_repairs(rec, run_id, repairs)
        rec.end(run_id, "remediation", "SUCCEEDED")
    merged = merge_deltas(spark, with_repaired_deltas(raw, repairs.repaired), store, star, recorder=rec)
    publish_products(spark, store, merged.star, recorder=rec)
    return LoadedWarehouse(store, integrity, star, merged)


def census(loaded: LoadedWarehouse, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table of the staging, integrity, warehouse and product layers."""
    store = loaded.store
    tables: dict = {}
    for name in raw:
        staged = store.read_or_none(f"staging/{name}")
        tables[("staging", name)] = (batch_rows(staged, 1) if staged is not None and "batch_no" in staged.columns
                                     else staged)
    for name, df in loaded.integrity.accepted.items():
        tables[("integrity", name)] = df
    final = loaded.merged.star if loaded.merged else loaded.initial
    for name, df in final.dims.items():
        tables[("warehouse", name)] = df
    tables[("warehouse", "fact_sales")] = final.facts
    for name in ("monthly_sales", "employee_performance", "shipper_logistics"):
        tables[("product", name)] = store.read_or_none(f"products/{name}")
    return mart.layer_census(tables)
