"""Takes a delivery batch back out of the merged warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.facts import fact_output
from starmart.plans.ledger import Ledger
from starmart.plans.pipeline import Recorder, publish_products
from starmart.plans.store import Store
from starmart.plans.warehouse import DELTA_AS_OF, Star, current_star, merge_batch


def withdraw_batch(spark: SparkSession, raw: Mapping[str, DataFrame], ledger: Ledger, before: Star, batch_no: int,
                   as_of: Mapping[int, dt.date] = DELTA_AS_OF, recorder: Recorder | None = None,
                   published: Store | None = None) -> Star:
    """The warehouse as if ``batch_no`` had never come.

    ``before`` holds the tables from before that batch. Later batches are merged into them again,
    so their lines are judged without what the batch brought; lines left out are written with their
    reasons. The new customer dimension and facts become current together, and the published
    products (in ``published``, by default the ledger's store) are made anew. Withdrawing a batch
    again changes nothing.
    """
    store, recorder = ledger.store, recorder or Recorder(spark, ledger.store)
    parts = ledger.parts()
    gone = {r["batch_no"] for r in store.get(parts["withdrawn"][0]).collect()} if "withdrawn" in parts else set()
    if batch_no in gone:
        return current_star(ledger, before)
    run_id = recorder.start("withdraw_batch")
    with recorder.failures(run_id, "withdraw_batch"):
        folder, star = f"{ledger.name}_withdrawals/{len(ledger.entries())}", before
        put = lambda name, df: store.put(f"{folder}/{name}", df)
        for later in sorted(b for b in as_of if b > batch_no and b not in gone):
            star, result = merge_batch(star, raw, later, as_of[later], put)
            put(f"batch_{later}/line_rejects", result.facts.rejects)
            star.facts = put(f"batch_{later}/fact_sales", star.facts)
            tables = {name: f"{folder}/batch_{later}/{name}" for name in ("dim_customer", "fact_sales")}
        if star is before:  # no later batch has written them
            tables = {name: f"{folder}/{name}" for name in ("dim_customer", "fact_sales")}
            put("dim_customer", star.dims["dim_customer"])
            put("fact_sales", star.facts)
        put("withdrawn", spark.createDataFrame([(b,) for b in sorted(gone | {batch_no})], "batch_no int"))
        ledger.commit(ledger.entries()[-1]["batch_no"], tables | {"withdrawn": f"{folder}/withdrawn"})
        star = current_star(ledger, before)
        publish_products(spark, published or store, star, recorder)
        recorder.end(run_id, "withdraw_batch", "SUCCEEDED", f"batch {batch_no}")
    return star


def facts_with_customers(star: Star) -> DataFrame:
    """Facts that name their customer version by its id and first day instead of its key."""
    versions = star.dims["dim_customer"].select("customer_sk", "customer_id", F.col("valid_from").alias("customer_valid_from"))
    return fact_output(star.facts).join(versions, "customer_sk", "left").select(
        "order_id", "product_id", "customer_id", "customer_valid_from", "date_sk", "unit_price", "quantity", "discount",
        "freight", "amount")
