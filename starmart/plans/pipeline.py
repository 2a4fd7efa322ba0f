"""The scheduled warehouse jobs with their quality records.

``initial_load`` stages batch 1, splits it, runs the staging and integrity
suites, blocks on the ingestion gate and writes the star schema.
``merge_deltas`` applies the delta batches with history and fact upserts and
post-checks.  ``publish_products`` rebuilds the three published aggregates.
Each job writes its layers through a :class:`Store`, appends run events,
indicators, metrics and catalogue registrations, and can be rerun on the same
folder to resume after a stop.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import mart, products, suites
from starmart.operators.integrity import IntegrityResult
from starmart.operators.quality import count_reconcile, union_all
from starmart.plans.parallel import in_parallel
from starmart.plans.store import Store
from starmart.plans.warehouse import (DELTA_AS_OF, LOAD_DATE, MergedWarehouse, Star,
                                      stored_integrity, stored_star, merge_batches)
from starmart.sources.conform import conversion_report
from starmart.sources.raw import first_batch_view

WAREHOUSE_ENTRIES = (
    ("dim_date", "Calendar, one row per day of the order span", "warehouse"),
    ("dim_customer", "Customers with type 2 history", "warehouse"),
    ("dim_product", "Products with category and supplier", "warehouse"),
    ("dim_employee", "Employees with manager and age at hire", "warehouse"),
    ("dim_geography", "Distinct addresses with country statistics", "warehouse"),
    ("dim_shipper", "Shipping companies", "warehouse"),
    ("fact_sales", "Sales at order-line grain", "warehouse"),
)
MART_ENTRIES = (
    ("runs", "One record per process run", "quality"),
    ("indicators", "Check results per run", "quality"),
    ("entity_metrics", "Row and merge counts per run", "quality"),
)
PRODUCT_ENTRIES = (
    ("monthly_sales", "Sales by month, category and ship-to country", "product"),
    ("employee_performance", "Quarterly performance per employee", "product"),
    ("shipper_logistics", "Freight cost and volume per quarter, shipper and destination",
     "product"),
)
DASHBOARD_ENTRIES = (("sales_dashboard", "Sales for any mix of month, category, country and shipper", "product"),
                     ("quality_dashboard", "How each suite's checks ended per table, with a decision", "product"))


class GateFailed(RuntimeError):
    """The ingestion gate found blocking problems; no star table was written."""


@dataclass
class LoadedWarehouse:
    store: Store
    integrity: IntegrityResult
    initial: Star
    merged: MergedWarehouse | None = None


class Recorder:
    """Appends run events, indicators, metrics and registrations to the mart."""

    def __init__(self, spark: SparkSession, store: Store, clock=None):
        self.spark = spark
        self.store = store
        self.clock = clock or dt.datetime.now
        self._seq = 0

    def start(self, process: str) -> str:
        run_id = f"{process}-{uuid.uuid4().hex[:12]}"
        self.store.append("mart/run_events", mart.run_event(self.spark, run_id, process, "start",
                                                            self.clock(), "IN_PROGRESS"))
        return run_id

    def end(self, run_id: str, process: str, status: str, comment: str = "") -> None:
        self.store.append("mart/run_events", mart.run_event(self.spark, run_id, process, "end",
                                                            self.clock(), status, comment))

    @contextmanager
    def failures(self, run_id: str, process: str):
        """Ends the run as FAILED, with the error, if what it encloses raises one."""
        try:
            yield
        except GateFailed:  # already recorded with its reason
            raise
        except Exception as error:
            self.end(run_id, process, "FAILED", f"{type(error).__name__}: {error}"[:500])
            raise

    def indicators(self, run_id: str, stage: str, checks: DataFrame) -> None:
        self.store.append("mart/indicators", mart.indicator_rows(checks, run_id, stage))

    def metrics(self, run_id: str, metrics: DataFrame) -> None:
        self.store.append("mart/entity_metrics", mart.metric_rows(metrics, run_id))

    def register(self, entries) -> None:
        regs = mart.registrations(self.spark, entries, self.clock(), self._seq)
        self._seq += len(entries)
        self.store.append("mart/catalog_registrations", regs)


def initial_load(spark: SparkSession, raw: Mapping[str, DataFrame], store: Store,
                 load_date: dt.date = LOAD_DATE, recorder: Recorder | None = None
                 ) -> tuple[IntegrityResult, Star]:
    """Batch 1 from raw tables to the star schema, stopping on a failed gate."""
    rec = recorder or Recorder(spark, store)
    run_id = rec.start("initial_load")
    with rec.failures(run_id, "initial_load"):
        batch1 = first_batch_view(raw, 1)
        staged = in_parallel({
            "conversions": lambda: rec.metrics(run_id, conversion_report(batch1).select(
                F.concat_ws(".", "table_name", "column_name").alias("entity"),
                F.lit("failed_conversions").alias("metric"), F.col("failed").alias("value"))),
            "staging": lambda: rec.indicators(run_id, "staging", suites.staging_suite(batch1)),
            "integrity": lambda: stored_integrity(raw, store),
            "staged": lambda: stage_tables(spark, raw, store, rec, run_id),
        })
        integrity = staged["integrity"]
        failed = [f"{name} {status}" for name, status in staged["staged"].items() if status != "STAGED"]
        accepted = integrity.accepted
        sources = {name: batch1[name] for name in
                   ("customers", "order_headers", "order_details", "products", "suppliers",
                    "employees", "employee_territories", "territories", "categories", "shippers")}
        checked = in_parallel({
            "integrity": lambda: rec.indicators(run_id, "integrity", union_all([
                suites.integrity_suite(accepted), count_reconcile(sources, accepted)])),
            "gate": lambda: store.put("checks/ingestion_gate", suites.ingestion_gate(accepted)),
            "counts": lambda: rec.metrics(run_id, mart.row_count_metrics(
                {f"accepted.{n}": accepted[n] for n in sources})),
        })
        gate = checked["gate"]
        rec.indicators(run_id, "gate", gate)
        if not suites.gate_passed(gate):
            rec.end(run_id, "initial_load", "FAILED", "ingestion gate failed")
            raise GateFailed("ingestion gate failed; the star schema was not loaded")
        star = stored_star(accepted, store, load_date)
        in_parallel({
            "integration": lambda: rec.indicators(
                run_id, "integration", suites.integration_suite(star.facts, accepted["order_details"])),
            "counts": lambda: rec.metrics(run_id, mart.row_count_metrics(
                {**star.dims, "fact_sales": star.facts})),
        })
        rec.register(WAREHOUSE_ENTRIES + MART_ENTRIES)
        rec.end(run_id, "initial_load", "PARTIAL" if failed else "SUCCEEDED",
                "; ".join(failed))
        return integrity, star


def merge_counts(merged: MergedWarehouse) -> DataFrame:
    parts = []
    for b in merged.batches:
        entity = f"batch_{b.batch_no}"
        versions = b.customers.new_versions
        parts += [
            versions.agg(F.count_if(F.col("kind") == "changed").alias("value"))
            .select(F.lit(entity).alias("entity"), F.lit("customers_changed").alias("metric"), "value"),
            versions.agg(F.count_if(F.col("kind") == "new").alias("value"))
            .select(F.lit(entity).alias("entity"), F.lit("customers_new").alias("metric"), "value"),
            b.facts.updated.agg(F.count(F.lit(1)).alias("value"))
            .select(F.lit(entity).alias("entity"), F.lit("facts_updated").alias("metric"), "value"),
            b.facts.inserted.agg(F.count(F.lit(1)).alias("value"))
            .select(F.lit(entity).alias("entity"), F.lit("facts_inserted").alias("metric"), "value"),
        ]
    return union_all(parts).withColumn("value", F.col("value").cast("double"))


def merge_deltas(spark: SparkSession, raw: Mapping[str, DataFrame], store: Store, star: Star,
                 as_of: Mapping[int, dt.date] = DELTA_AS_OF,
                 recorder: Recorder | None = None) -> MergedWarehouse:
    """Apply the delta batches in order, with availability and post-merge checks."""
    rec = recorder or Recorder(spark, store)
    run_id = rec.start("incremental_merge")
    with rec.failures(run_id, "incremental_merge"):
        availability = store.put("checks/delta_availability", suites.delta_availability(raw, tuple(as_of)))
        rec.indicators(run_id, "availability", availability.select(
            F.lit("availability").alias("check"),
            F.concat("table_name", F.lit(":batch_"), F.col("batch_no").cast("string")).alias("entity"),
            "status", F.when(F.col("status") == "PASS", "LOW").otherwise("MEDIUM").alias("severity"),
            F.lit(0).cast("bigint").alias("failed_rows"), F.col("rows").alias("total_rows"),
            F.col("rows").cast("double").alias("value"), F.lit("rows delivered").alias("details")))
        tasks = {f"suite_{b}": (lambda b=b: rec.indicators(run_id, f"delta_batch_{b}",
                                                           suites.delta_suite(raw, b)))
                 for b in sorted(as_of)}
        tasks["merge"] = lambda: merge_batches(star, raw, as_of, store)
        merged = in_parallel(tasks)["merge"]
        final = merged.star
        in_parallel({
            "post": lambda: rec.indicators(run_id, "post_update", union_all([
                suites.post_update_suite(final.facts, final.dims["dim_customer"]),
                suites.check_scd2(final.dims["dim_customer"])])),
            "merge_counts": lambda: rec.metrics(run_id, merge_counts(merged)),
            "row_counts": lambda: rec.metrics(run_id, mart.row_count_metrics(
                {**final.dims, "fact_sales": final.facts})),
        })
        rec.register(WAREHOUSE_ENTRIES)
        rec.end(run_id, "incremental_merge", "SUCCEEDED")
        return merged


def product_frames(star: Star, names: Collection[str] | None = None) -> dict[str, DataFrame]:
    """The published tables, or those named.  Ranks are computed as soon as a frame is made, so
    only ask for what is needed."""
    d = star.dims
    makers = {
        "monthly_sales": lambda: products.monthly_sales(star.facts, d["dim_date"], d["dim_product"],
                                                        d["dim_geography"]),
        "employee_performance": lambda: products.employee_performance(star.facts, d["dim_date"],
                                                                      d["dim_employee"]),
        "shipper_logistics": lambda: products.shipper_logistics(star.facts, d["dim_date"],
                                                                d["dim_shipper"], d["dim_geography"]),
        "sales_dashboard": lambda: products.sales_dashboard(star.facts, d),
    }
    return {name: make() for name, make in makers.items() if names is None or name in names}


def publish_product(spark: SparkSession, store: Store, star: Star, name: str,
                    recorder: Recorder | None = None) -> DataFrame:
    """Overwrite one published table, register it and record the run; returns what was written."""
    rec = recorder or Recorder(spark, store)
    run_id = rec.start(f"publish_{name}")
    with rec.failures(run_id, f"publish_{name}"):
        product_frames(star, [name])[name].write.mode("overwrite").parquet(store.path(f"products/{name}"))
        written = store.get(f"products/{name}")
        rec.register([e for e in PRODUCT_ENTRIES + DASHBOARD_ENTRIES if e[0] == name])
        rec.end(run_id, f"publish_{name}", "SUCCEEDED", f"{written.count()} rows")
    return written


def publish_products(spark: SparkSession, store: Store, star: Star,
                     recorder: Recorder | None = None) -> DataFrame:
    """Publish the three sales, staff and logistics tables. Returns (table_name, row_count) of what was written."""
    rec = recorder or Recorder(spark, store)
    counts = [(name, publish_product(spark, store, star, name, rec).count()) for name, *_ in PRODUCT_ENTRIES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], root: str,
                    merge: bool = True) -> LoadedWarehouse:
    """Initial load and (optionally) the delta merges into ``root``; resumes finished steps."""
    store = Store(spark, root)
    rec = Recorder(spark, store)
    integrity, star = initial_load(spark, raw, store, recorder=rec)
    loaded = LoadedWarehouse(store, integrity, star)
    if merge:
        loaded.merged = merge_deltas(spark, raw, store, star, recorder=rec)
    return loaded


def stage_tables(spark: SparkSession, raw: Mapping[str, DataFrame], store: Store,
                 recorder: Recorder, run_id: str) -> dict[str, str]:
    """Write every raw table with its declared types under ``staging/``, batched tables
    partitioned by ``batch_no``.  A table that cannot be read or written fails alone;
    row counts per staged table are appended as metrics.  Returns a status per table."""
    from starmart.sources.conform import conform_all
    typed = conform_all(raw)

    def write(name: str) -> str:
        df = typed[name]
        try:
            parts = ("batch_no",) if "batch_no" in df.columns else ()
            store.put(f"staging/{name}", df, partition_by=parts)
            return "STAGED"
        except Exception as error:
            return f"FAILED, {type(error).__name__}: {error}"[:300]

    statuses = in_parallel({name: (lambda n=name: write(n)) for name in typed})
    staged = {f"staging.{n}": store.get(f"staging/{n}") for n, s in statuses.items() if s == "STAGED"}
    if staged:
        recorder.metrics(run_id, mart.row_count_metrics(staged))
    return statuses
