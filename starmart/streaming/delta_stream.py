"""Delta deliveries as file streams, applied batch by batch.

Rows of customers, order headers and order lines land as Parquet files in one
folder per table.  One streaming query per table copies each micro-batch into a
``received`` area (the micro-batch id names its folder, so a replayed
micro-batch overwrites itself instead of duplicating rows).  Rows arrive in
``batch_no`` order, so a delivery batch is complete once every table has shown
a later batch, or once the producer declares the delivery finished.  Complete
batches are applied in order; each application writes its new tables and then
appends one row to the ledger, which is the commit point.  A restart reads the
stream checkpoints and the ledger, so no micro-batch is lost and no delivery
batch is applied twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.plans.store import Store
from starmart.session import path_exists as _fs_exists

STREAMED_TABLES = ("customers", "order_headers", "order_details")
LEDGER_SCHEMA = "batch_no int, applied_at timestamp_ntz"


@dataclass
class StreamLayout:
    """Where a delta stream keeps its state, under one root folder."""
    root: str

    def checkpoint(self, table: str) -> str:
        return f"{self.root}/checkpoints/{table}"

    def received(self, table: str) -> str:
        return f"{self.root}/received/{table}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"


def _land(layout: StreamLayout, table: str):
    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{layout.received(table)}/epoch={epoch}")
    return sink


def drain(streams: Mapping[str, DataFrame], layout: StreamLayout) -> None:
    """Copy what each stream has available into ``received``."""
    queries = [stream.writeStream.foreachBatch(_land(layout, table))
               .option("checkpointLocation", layout.checkpoint(table))
               .trigger(availableNow=True).start() for table, stream in streams.items()]
    for q in queries:
        q.awaitTermination()


def receive(spark: SparkSession, sources: Mapping[str, str], schemas: Mapping[str, StructType],
            layout: StreamLayout) -> None:
    """Drain what is available on each table's landing folder into ``received``."""
    drain({t: spark.readStream.schema(schemas[t]).parquet(sources[t]) for t in STREAMED_TABLES}, layout)


def received_rows(spark: SparkSession, layout: StreamLayout, table: str,
                  schema: StructType) -> DataFrame:
    path = layout.received(table)
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def applied_batches(spark: SparkSession, layout: StreamLayout) -> set[int]:
    if not _fs_exists(spark, layout.ledger):
        return set()
    return {r["batch_no"] for r in spark.read.parquet(layout.ledger).select("batch_no").distinct().collect()}


def complete_batches(spark: SparkSession, layout: StreamLayout, schemas: Mapping[str, StructType],
                     finished: bool) -> list[int]:
    """Delivery batches whose rows have all arrived (a small set of batch numbers)."""
    seen: dict[str, set[int]] = {}
    for table in STREAMED_TABLES:
        rows = received_rows(spark, layout, table, schemas[table])
        seen[table] = {r["batch_no"] for r in rows.select("batch_no").distinct().collect()}
    everything = set().union(*seen.values())
    if finished:
        return sorted(everything)
    return sorted(b for b in everything if all(any(x > b for x in s) for s in seen.values()))


def run_delta_stream(spark: SparkSession, sources: Mapping[str, str],
                     schemas: Mapping[str, StructType], layout: StreamLayout,
                     apply_batch: Callable[[int, Mapping[str, DataFrame]], None],
                     finished: bool = False, clock=dt.datetime.now) -> list[int]:
    """Receive available rows, then apply each complete, not yet applied batch in order.

    ``apply_batch(batch_no, rows)`` gets the received rows of the three tables
    (all batches; it filters its own) and must write its results before it
    returns; the ledger row follows.  Returns the batches applied by this call.
    """
    receive(spark, sources, schemas, layout)
    done = applied_batches(spark, layout)
    rows = {t: received_rows(spark, layout, t, schemas[t]) for t in STREAMED_TABLES}
    applied = []
    for b in complete_batches(spark, layout, schemas, finished):
        if b in done:
            continue
        apply_batch(b, rows)
        spark.createDataFrame([(b, clock())], LEDGER_SCHEMA).write.mode("append").parquet(layout.ledger)
        applied.append(b)
    return applied


class WarehouseStream:
    """Keeps the fact table, customer history and published monthly sales current
    as delta batches complete.  State lives in a :class:`Store`; the current star
    after batch ``b`` is under ``stream/batch_<b>/``."""

    def __init__(self, spark: SparkSession, store: Store, initial_star, as_of: Mapping[int, dt.date],
                 on_checks: Callable[[int, DataFrame], None] | None = None):
        from starmart.plans.warehouse import Star
        self.spark = spark
        self.store = store
        self.as_of = dict(as_of)
        self.on_checks = on_checks
        self._initial = initial_star
        self._Star = Star

    def current(self, applied: set[int]):
        """The star after the highest applied batch (the initial star if none)."""
        if not applied:
            return self._initial
        last = max(applied)
        dims = dict(self._initial.dims)
        dims["dim_customer"] = self.store.get(f"stream/batch_{last}/dim_customer")
        return self._Star(dims, self.store.get(f"stream/batch_{last}/fact_sales"))

    def monthly_sales(self, applied: set[int]) -> DataFrame:
        if not applied:
            return self.store.get("stream/monthly_sales_initial")
        return self.store.get(f"stream/batch_{max(applied)}/monthly_sales")

    def start(self) -> None:
        from starmart.operators.products import monthly_sales_exact
        s = self._initial
        self.store.put("stream/monthly_sales_initial",
                       monthly_sales_exact(s.facts, s.dims["dim_date"], s.dims["dim_product"],
                                           s.dims["dim_geography"]))

    def apply(self, batch_no: int, rows: Mapping[str, DataFrame], applied_before: set[int]) -> None:
        from starmart.operators.products import monthly_sales_delta, merge_monthly
        from starmart.operators.suites import delta_suite
        from starmart.plans.warehouse import merge_batch
        star = self.current(applied_before)
        prefix = f"stream/batch_{batch_no}"
        new_star, result = merge_batch(star, rows, batch_no, self.as_of[batch_no],
                                       lambda name, df: self.store.put(f"{prefix}/{name.split('/')[-1]}", df))
        self.store.put(f"{prefix}/fact_sales", new_star.facts)
        self.store.put(f"{prefix}/line_rejects", result.facts.rejects)
        d = star.dims
        delta = monthly_sales_delta(result.facts.changes, d["dim_date"], d["dim_product"], d["dim_geography"])
        self.store.put(f"{prefix}/monthly_sales", merge_monthly(self.monthly_sales(applied_before), delta))
        if self.on_checks is not None:
            self.on_checks(batch_no, delta_suite(rows, batch_no))
