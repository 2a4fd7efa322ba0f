"""Delta merges in which every batch is repaired before it reaches the warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import remediation as repairs
from starmart.operators import suites
from starmart.operators.quality import union_all
from starmart.plans.ledger import Ledger
from starmart.plans.pipeline import Recorder
from starmart.plans.store import Store
from starmart.plans.warehouse import DELTA_AS_OF, Star, current_star, merge_batch


def repaired_batch(raw: Mapping[str, DataFrame], batch_no: int) -> tuple[dict[str, DataFrame], DataFrame]:
    """The raw tables with this batch's customers and order headers repaired, and the customers with
    what was filled."""
    customers = repairs.fill_delta_region(repairs.delta_customer_rows(raw["customers"], (batch_no,)))
    headers = repairs.inherit_shipping(repairs.delta_header_rows(raw["order_headers"], (batch_no,)), customers)
    as_delivered = lambda df, name: df.select(*(F.col(f.name).cast(f.dataType) for f in raw[name].schema))
    return {**raw, "customers": as_delivered(customers.withColumn("country", F.col("delivered_country")), "customers"),
            "order_headers": as_delivered(headers, "order_headers")}, customers


def merge_repaired_batches(spark: SparkSession, raw: Mapping[str, DataFrame], store: Store, star: Star,
                           as_of: Mapping[int, dt.date] = DELTA_AS_OF, recorder: Recorder | None = None) -> Star:
    """Repairs and merges the delta batches in order, starting from ``star``.

    A region that a repair filled also replaces that of the customer's current version, in
    place, so it never counts as a change. Each batch's customer dimension and facts become
    current together, by the ledger under ``repaired/``; batches that it lists are skipped.
    """
    ledger, recorder = Ledger(store, "repaired/ledger"), recorder or Recorder(spark, store)
    for batch_no in sorted(as_of):
        if ledger.applied(batch_no):
            continue
        process, folder = f"repaired_merge_{batch_no}", f"repaired/batch_{batch_no}"
        run_id = recorder.start(process)
        with recorder.failures(run_id, process):
            now = current_star(ledger, star)
            repaired, customers = repaired_batch(raw, batch_no)
            filled = store.put(f"{folder}/filled_regions", customers.where("region_filled").select(
                "customer_id", "region", "region_method"))
            dim_customer, audit = repairs.replace_current_regions(now.dims["dim_customer"], filled)
            store.put(f"{folder}/audit", audit)
            now.dims["dim_customer"] = store.put(f"{folder}/customers_with_regions", dim_customer)
            merged, result = merge_batch(now, repaired, batch_no, as_of[batch_no],
                                         lambda name, df: store.put(f"repaired/{name}", df))
            facts = store.put(f"{folder}/fact_sales", merged.facts)
            store.put(f"{folder}/line_rejects", result.facts.rejects)
            ledger.commit(batch_no, {"dim_customer": f"{folder}/dim_customer", "fact_sales": f"{folder}/fact_sales"})
            recorder.indicators(run_id, "post_update", union_all([
                suites.post_update_suite(facts, merged.dims["dim_customer"]), suites.check_scd2(merged.dims["dim_customer"])]))
            recorder.end(run_id, process, "SUCCEEDED")
    return current_star(ledger, star)
