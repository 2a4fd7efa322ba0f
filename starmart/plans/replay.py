"""Another look at order lines that were left out of the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_text_timestamp
from starmart.functions.money import line_amount
from starmart.operators.dimensions import calendar_rows
from starmart.operators.keys import greatest_per_key, only_near
from starmart.operators.merge import as_new_facts, judge_lines
from starmart.plans.ledger import Ledger
from starmart.plans.pipeline import Recorder
from starmart.plans.warehouse import Star, current_star

LINE = ["order_id", "product_id"]


def extended_calendar(dim_date: DataFrame, order_headers: DataFrame) -> DataFrame:
    """The calendar with every order date that can be read, whatever its batch."""
    ordered = order_headers.select(F.to_date(parse_text_timestamp("order_date")).alias("date")).where("date IS NOT NULL").distinct()
    return dim_date.unionByName(calendar_rows(ordered.join(dim_date.select("date"), "date", "left_anti")))


def replay_rejected_lines(spark: SparkSession, raw: Mapping[str, DataFrame], ledger: Ledger, star: Star,
                          rejects: DataFrame, recorder: Recorder | None = None) -> DataFrame:
    """Judges the lines in ``rejects`` (order_id, product_id) again and makes facts of those that can
    be. Returns the lines added by this run.

    The calendar first grows to all order dates. A line is taken from its last batch, and so is
    its order header. New facts are written as one more part of the fact table, and become
    current together with the calendar and with the queue of lines that still fail, each with
    its reason. The next run judges that queue, so it adds nothing unless headers, customers
    or products have come since.
    """
    store, recorder = ledger.store, recorder or Recorder(spark, ledger.store)
    run_id = recorder.start("reject_replay")
    with recorder.failures(run_id, "reject_replay"):
        tables, parts = current_star(ledger, star), ledger.parts()
        folder = f"{ledger.name}_replays/{len(ledger.entries())}"
        calendar = store.put(f"{folder}/dim_date", extended_calendar(tables.dims["dim_date"], raw["order_headers"]))
        queue = store.get(parts["waiting_lines"][0]) if "waiting_lines" in parts else rejects
        queued = queue.select(*LINE).distinct()
        waiting = store.put(f"{folder}/lines_to_judge", queued.join(only_near(tables.facts.select(*LINE), queued, LINE), LINE, "left_anti"))
        lines = greatest_per_key(only_near(raw["order_details"], waiting, LINE).join(waiting, LINE, "left_semi"), LINE,
                                 ["batch_no", "quantity", "unit_price", "discount"])
        headers = only_near(raw["order_headers"], waiting, ["order_id"]).join(waiting.select("order_id").distinct(), "order_id", "left_semi")
        headers = greatest_per_key(headers, ["order_id"], ["batch_no", *(c for c in headers.columns if c != "batch_no")])
        judged = store.put(f"{folder}/judged_lines", judge_lines(
            lines.withColumnRenamed("batch_no", "line_batch"), headers.drop("batch_no"),
            tables.current_dims() | {"dim_date": calendar}))
        store.put(f"{folder}/new_facts", as_new_facts(judged))
        left = store.put(f"{folder}/waiting_lines", judged.where("_reason IS NOT NULL").select(
            F.col("line_batch").alias("batch_no"), *LINE, F.col("_reason").alias("reason")))
        ledger.commit(ledger.entries()[-1]["batch_no"], parts | {
            "dim_date": f"{folder}/dim_date", "waiting_lines": f"{folder}/waiting_lines",
            "fact_sales": [*parts["fact_sales"], f"{folder}/new_facts"]})
        recorder.end(run_id, "reject_replay", "SUCCEEDED", f"{left.count()} lines still wait")
    return judged.where("_reason IS NULL").select(
        *LINE, F.col("line_batch").cast("int").alias("batch_no"), "customer_id", "date_sk",
        F.col("quantity").cast("bigint").alias("quantity"),
        line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).cast("double").alias("amount"))
