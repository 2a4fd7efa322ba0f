"""Entry points: one function per job, each taking a session and the folder holding
the delivered tables (one ``<name>.parquet`` per table) and returning a DataFrame.

Jobs that need the loaded warehouse build it once per session and input folder
into a fresh folder under the cluster's checkpoint root, then read their tables
from there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import integrity as integ
from starmart.operators.mart import row_count_metrics
from starmart.operators import products, quality, suites
from starmart.operators.facts import fact_output, facts_by_place, fan_out_places
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.merge import delta_customers, detect_changes
from starmart.plans.ledger import Ledger
from starmart.plans.parallel import in_parallel
from starmart.plans.pipeline import (DASHBOARD_ENTRIES, GateFailed, LoadedWarehouse, Recorder, build_warehouse, merge_counts,
                                     publish_product, publish_products, stage_tables)
from starmart.plans.store import Store
from starmart.plans.warehouse import merge_batches, stored_integrity, stored_star
from starmart.session import new_workspace
from starmart.sources.conform import conform_country_facts, conform_order_headers, conversion_report
from starmart.sources.raw import Tables, first_batch_view, read_tables, read_what_exists
from starmart.specs import DECLARED_REFERENCES

_BUILT: dict[tuple[str, str], LoadedWarehouse] = {}


def raw_tables(spark: SparkSession, root: str) -> Tables:
    return read_tables(spark, root)


def warehouse(spark: SparkSession, root: str) -> LoadedWarehouse:
    """The loaded and merged warehouse for ``root``, built once per session."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _BUILT:
        _BUILT[key] = build_warehouse(spark, raw_tables(spark, root),
                                      new_workspace(spark, "warehouse"))
    return _BUILT[key]


# --- warehouse -----------------------------------------------------------------------

def initial_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Batch 1 through staging, integrity, gate and star load; returns the facts."""
    return fact_output(warehouse(spark, root).initial.facts)


def incremental_warehouse_merge(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after delta batches 2 and 3, as the ledger has it."""
    return fact_output(Ledger(warehouse(spark, root).store).current()["fact_sales"])


def repaired_warehouse_merge(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension after both delta batches, each repaired before it was merged."""
    from starmart.plans.repaired_merge import merge_repaired_batches
    wh = warehouse(spark, root)
    return merge_repaired_batches(spark, raw_tables(spark, root), wh.store, wh.initial).dims["dim_customer"]


def fact_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_output(warehouse(spark, root).initial.facts)


def fact_sales_geography_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Facts with the legacy geography lookup on address, city and country only."""
    wh = warehouse(spark, root)
    dims = dict(wh.initial.dims)
    accepted = wh.integrity.accepted
    facts = facts_by_place(accepted["order_details"], accepted["order_headers"], dims).select(
        "order_id", "product_id", "place", "customer_sk", "product_sk", "date_sk", "quantity",
        F.col("freight").cast("double").alias("freight"), F.col("amount").cast("double").alias("amount"))
    return fan_out_places(facts, dims["dim_geography"]).select(
        "order_id", "product_id", "geography_sk", "customer_sk", "product_sk", "date_sk", "quantity", "freight", "amount")


def _dim(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, root: str) -> DataFrame:
        return warehouse(spark, root).initial.dims[name]
    job.__name__ = name
    job.__doc__ = f"The {name} table of the initial load."
    return job


dim_date = _dim("dim_date")
dim_customer_initial = _dim("dim_customer")
dim_product = _dim("dim_product")
dim_employee = _dim("dim_employee")
dim_geography = _dim("dim_geography")
dim_shipper = _dim("dim_shipper")


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys for every customer id: batch-1 ids first, later ids continue batch by batch,
    code-point order within a batch."""
    customers = raw_tables(spark, root)["customers"]
    first = (customers.filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("batch_no").cast("int").alias("first_batch")))
    keyed = assign_surrogate_keys(first, ["first_batch", "customer_id"], "sk")
    return keyed.select("customer_id", "first_batch", "sk")


def scd2_detect_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    delta = delta_customers(raw_tables(spark, root)["customers"], 2)
    return detect_changes(wh.initial.dims["dim_customer"], delta).select(
        "customer_id", "changed_columns")


def scd2_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).merged.star.dims["dim_customer"]


def fact_update(spark: SparkSession, root: str) -> DataFrame:
    return quality.union_all([b.facts.updated for b in warehouse(spark, root).merged.batches])


def fact_insert(spark: SparkSession, root: str) -> DataFrame:
    return quality.union_all([b.facts.inserted for b in warehouse(spark, root).merged.batches])


def delta_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return quality.union_all([b.facts.rejects for b in warehouse(spark, root).merged.batches])


def rejected_line_replay(spark: SparkSession, root: str) -> DataFrame:
    """Delta lines that become facts once the calendar has all order dates. They go to a branch of the
    warehouse, so that its own tables stay as the merges left them."""
    from starmart.plans.replay import replay_rejected_lines
    wh = warehouse(spark, root)
    branch = Ledger(wh.store).branch(f"replay/{uuid.uuid4().hex}")
    return replay_rejected_lines(spark, raw_tables(spark, root), branch, wh.merged.star, delta_line_rejects(spark, root))


# --- products ------------------------------------------------------------------------

def _final(spark: SparkSession, root: str):
    return warehouse(spark, root).merged.star


def _product(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, root: str) -> DataFrame:
        wh = warehouse(spark, root)
        if wh.store.finished(f"products/{name}"):
            return wh.store.get(f"products/{name}")
        return publish_product(spark, wh.store, wh.merged.star, name)
    job.__name__ = name
    job.__doc__ = f"The published {name} table, written and registered if the warehouse has none yet."
    return job


monthly_sales = _product("monthly_sales")
employee_performance = _product("employee_performance")
shipper_logistics = _product("shipper_logistics")


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    s = _final(spark, root)
    return products.top_products_by_units(s.facts, s.dims["dim_date"], s.dims["dim_product"])


def publish_data_products(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    return publish_products(spark, wh.store, wh.merged.star)


# --- integrity and staging -----------------------------------------------------------

def integrity_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected keys of batch 1 with their reason, read from the written integrity layer."""
    return warehouse(spark, root).integrity.rejects


def manager_reference_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return integ.manager_reference_cleanup(raw_tables(spark, root)["employees"]).select(
        "employee_id", "reports_to", "cleared")


def territory_bridge_filter(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_tables(spark, root)
    return integ.territory_bridge_filter(raw["employee_territories"], raw["employees"],
                                         raw["territories"])


def country_standardize(spark: SparkSession, root: str) -> DataFrame:
    return integ.country_standardize_report(raw_tables(spark, root))


def country_mismatch(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_tables(spark, root)
    return integ.country_mismatch(raw, raw["country_facts"])


def conform_order_headers_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_order_headers(raw_tables(spark, root)["order_headers"])


def conform_country_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return conform_country_facts(raw_tables(spark, root)["country_facts"])


def stage_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stages every delivered table with its declared types and reports, per typed text column, what
    failed to convert. A table that can't be read fails alone and makes the run partial."""
    raw, errors = read_what_exists(spark, root)
    store, recorder = _mart(spark, "raw-staging")
    run_id = recorder.start("raw_staging")
    with recorder.failures(run_id, "raw_staging"):
        errors |= {n: s for n, s in stage_tables(spark, raw, store, recorder, run_id).items() if s != "STAGED"}
        report = store.put("conversions", conversion_report({n: df for n, df in raw.items() if n not in errors}))
        recorder.end(run_id, "raw_staging", "PARTIAL" if errors else "SUCCEEDED",
                     "; ".join(f"{name} {error}" for name, error in errors.items())[:500])
    return report


def delta_stage_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and distinct keys staged per delta batch and table. Each batch of a table is
    written to a table of its own, and the delta suite grades each batch."""
    from starmart.plans.parallel import in_parallel
    raw = raw_tables(spark, root)
    store, recorder = _mart(spark, "delta-staging")
    run_id = recorder.start("delta_staging")
    with recorder.failures(run_id, "delta_staging"):
        typed = {"customers": raw["customers"], "order_headers": conform_order_headers(raw["order_headers"]),
                 "order_details": raw["order_details"]}
        in_parallel({f"{name}_{b}": lambda n=name, df=df, b=b: store.put(f"staging/{n}_{b}", df.where(F.col("batch_no") == b))
                     for name, df in typed.items() for b in (2, 3)})
        for b in (2, 3):
            recorder.indicators(run_id, f"delta_batch_{b}", suites.delta_suite(raw, b))
        recorder.end(run_id, "delta_staging", "SUCCEEDED")
    keys = {"customers": ("customer_id",), "order_headers": ("order_id",),
            "order_details": ("order_id", "product_id")}
    grid = spark.createDataFrame([(b, t) for b in (2, 3) for t in keys],
                                 "batch_no int, table_name string")
    parts = []
    for table, key in keys.items():
        df = quality.union_all([store.get(f"staging/{table}_{b}") for b in (2, 3)])
        rows = df.groupBy("batch_no").agg(F.count(F.lit(1)).alias("rows"))
        distinct_rows = df.distinct().groupBy("batch_no").agg(F.count(F.lit(1)).alias("distinct_rows"))
        present = df
        for k in key:
            present = present.filter(F.col(k).isNotNull())
        distinct_keys = (present.select("batch_no", *key).distinct().groupBy("batch_no")
                         .agg(F.count(F.lit(1)).alias("distinct_keys")))
        parts.append(rows.join(distinct_rows, "batch_no", "left").join(distinct_keys, "batch_no", "left")
                     .withColumn("table_name", F.lit(table)))
    counts = quality.union_all(parts)
    return (grid.join(counts, ["batch_no", "table_name"], "left")
            .select("batch_no", "table_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "distinct_rows", "distinct_keys")]))


# --- checks --------------------------------------------------------------------------

def _raw_named(raw, names):
    return {n: raw[n] for n in names}


ALL_RAW = ("customers", "order_headers", "order_details", "products", "suppliers", "employees",
           "employee_territories", "territories", "categories", "shippers", "country_facts")


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_row_count(_raw_named(raw_tables(spark, root), ALL_RAW))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(raw_tables(spark, root))


def check_referential(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_referential(raw_tables(spark, root), DECLARED_REFERENCES)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    lines = raw_tables(spark, root)["order_details"]
    return quality.check_range(lines.filter(F.col("batch_no").isin(2, 3)))


def check_completeness(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_tables(spark, root)
    return quality.check_completeness(_raw_named(raw, ("customers", "order_headers", "suppliers",
                                                       "employees", "products")))


FORMAT_PAIRS = (("customers", "customer_id", "customer_id"),
                ("customers", "postal_code", "postal_code"),
                ("suppliers", "phone", "phone"),
                ("country_facts", "currency_code", "currency"),
                ("employees", "hire_date", "date"))


def check_format(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_format(raw_tables(spark, root), FORMAT_PAIRS)


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_tables(spark, root)
    b1 = first_batch_view(raw, 1)
    return quality.check_unique_key(_raw_named(b1, ("customers", "order_headers", "order_details",
                                                    "products", "suppliers", "employees")))


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_freshness(raw_tables(spark, root)["order_headers"],
                                   dt.datetime(2025, 1, 1))


def check_cross_field(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_cross_field(raw_tables(spark, root)["order_headers"])


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domain(raw_tables(spark, root)["customers"])


def check_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicate_rows(_raw_named(raw_tables(spark, root), ALL_RAW))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    b1 = first_batch_view(raw_tables(spark, root), 1)
    return quality.null_profile(_raw_named(b1, ("customers", "order_headers", "order_details",
                                                "products", "suppliers", "employees")))


def check_blank_rate(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_tables(spark, root)
    return quality.check_blank_rate(raw["customers"].filter(F.col("batch_no").isin(2, 3)),
                                    raw["order_headers"].filter(F.col("batch_no").isin(2, 3)))


def check_value_rules(spark: SparkSession, root: str) -> DataFrame:
    b1 = first_batch_view(raw_tables(spark, root), 1)
    return quality.check_value_rules(b1["order_details"], b1["products"], b1["order_headers"])


def count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    b1 = first_batch_view(raw_tables(spark, root), 1)
    names = ALL_RAW[:-1]
    return quality.count_reconcile(_raw_named(b1, names), wh.integrity.accepted).unionByName(
        quality.lines_to_facts(wh.integrity.accepted["order_details"], wh.initial.facts))


def _logged(spark: SparkSession, process: str, checks: Callable[[], DataFrame]) -> DataFrame:
    """Runs checks once, appends them to the indicator log under their own run, and returns them."""
    store, recorder = _mart(spark, process)
    run_id = recorder.start(process)
    with recorder.failures(run_id, process):
        found = store.put("checks", checks())
        recorder.indicators(run_id, process, found)
        recorder.end(run_id, process, "SUCCEEDED")
    return found


def staging_suite(spark: SparkSession, root: str) -> DataFrame:
    return _logged(spark, "staging_suite", lambda: suites.staging_suite(first_batch_view(raw_tables(spark, root), 1)))


def delta_suite(spark: SparkSession, root: str) -> DataFrame:
    return _logged(spark, "delta_suite", lambda: suites.delta_suite(raw_tables(spark, root), 2))


def integrity_suite(spark: SparkSession, root: str) -> DataFrame:
    return suites.integrity_suite(warehouse(spark, root).integrity.accepted)


def ingestion_gate(spark: SparkSession, root: str) -> DataFrame:
    return suites.ingestion_gate(warehouse(spark, root).integrity.accepted)


def integration_suite(spark: SparkSession, root: str) -> DataFrame:
    wh = warehouse(spark, root)
    return suites.integration_suite(wh.initial.facts, wh.integrity.accepted["order_details"])


def delta_availability(spark: SparkSession, root: str) -> DataFrame:
    return suites.delta_availability(raw_tables(spark, root))


def post_update_suite(spark: SparkSession, root: str) -> DataFrame:
    s = _final(spark, root)
    return suites.post_update_suite(s.facts, s.dims["dim_customer"])


def check_scd2(spark: SparkSession, root: str) -> DataFrame:
    return suites.check_scd2(_final(spark, root).dims["dim_customer"])


# --- quality mart --------------------------------------------------------------------

def entity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the merged warehouse tables and merge counts per batch."""
    wh = warehouse(spark, root)
    s = wh.merged.star
    rows = row_count_metrics({**s.dims, "fact_sales": s.facts})
    return rows.unionByName(merge_counts(wh.merged))


# --- repairs -------------------------------------------------------------------------

def _repair_input(spark: SparkSession, root: str):
    from starmart.plans.remediation_run import history_for_repair, remediation_input
    raw = raw_tables(spark, root)
    wh = warehouse(spark, root)
    history = wh.store.put("remediation_input/dim_customer",
                           history_for_repair(wh.initial.dims["dim_customer"], raw))
    return raw, remediation_input(raw, history)


_REPAIRED: dict[tuple[str, str], object] = {}


def _repair_run(spark: SparkSession, root: str):
    from starmart.plans.remediation_run import run_repairs
    key = (spark.sparkContext.applicationId, root)
    if key not in _REPAIRED:
        _, inp = _repair_input(spark, root)
        _REPAIRED[key] = run_repairs(inp, warehouse(spark, root).store)
    return _REPAIRED[key]


def scd2_repair_dates(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose dates were repaired; the repaired dimension and its audit trail are written."""
    from starmart.operators import remediation as rem
    _, inp = _repair_input(spark, root)
    repaired, changes = rem.scd2_repair_dates(inp.dim_customer)
    store = Store(spark, new_workspace(spark, "repaired-dates"))
    store.put("dim_customer", repaired)
    store.put("audit", rem.audit(changes, "scd2", "dim_customer", F.col("customer_sk"), "valid_to", F.col("old_valid_to"),
                                 F.col("new_valid_to"), "day_after_start"))
    return changes


def fill_delta_region(spark: SparkSession, root: str) -> DataFrame:
    """Regions filled for delta customers; those of a customer's last batch are also written to its
    current version, in a new copy of the dimension with its audit trail."""
    from starmart.operators import remediation as rem
    from starmart.operators.keys import greatest_per_key
    filled = rem.fill_delta_region(rem.delta_customer_rows(raw_tables(spark, root)["customers"]))
    last = greatest_per_key(filled.select("customer_id", "batch_no", "region", "region_method", "region_filled"), ["customer_id"],
                            ["batch_no"])
    dim_customer, audit = rem.replace_current_regions(_final(spark, root).dims["dim_customer"], last.where("region_filled"))
    store = Store(spark, new_workspace(spark, "filled-regions"))
    store.put("dim_customer", dim_customer)
    store.put("audit", audit)
    return rem.fill_delta_region_view(filled)


def inherit_shipping(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import remediation as rem
    raw = raw_tables(spark, root)
    filled = rem.fill_delta_region(rem.delta_customer_rows(raw["customers"]))
    return rem.inherit_shipping_view(rem.inherit_shipping(rem.delta_header_rows(raw["order_headers"]),
                                                          filled))


def region_cascade(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import remediation as rem
    raw = raw_tables(spark, root)
    return rem.region_cascade(raw["customers"].filter(F.col("batch_no") == 1),
                              raw["country_facts"]).drop("old_region")


def fill_party_region(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import remediation as rem
    raw = raw_tables(spark, root)
    return rem.fill_party_region(raw["suppliers"], raw["employees"]).select(
        "entity", "party_id", "country", "new_region")


def propagate_ship_region(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import remediation as rem
    raw = raw_tables(spark, root)
    customers = raw["customers"].filter(F.col("batch_no") == 1).drop("batch_no")
    cascade = rem.region_cascade(customers, raw["country_facts"])
    return rem.propagate_ship_region(raw["order_headers"].filter(F.col("batch_no") == 1),
                                     customers, cascade)


def country_alias_table(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import remediation as rem
    return rem.country_alias_table(raw_tables(spark, root)["country_facts"])


def fill_fax(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import remediation as rem
    raw = raw_tables(spark, root)
    return rem.fill_fax(raw["suppliers"], raw["customers"].filter(F.col("batch_no") == 1)).select(
        "entity", "party_key", "country", "new_fax", "synthetic")


def fill_homepage(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import remediation as rem
    return rem.fill_homepage(raw_tables(spark, root)["suppliers"]).select(
        "supplier_id", "slug", "home_page", "synthetic")


def impute_min_wage(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import remediation as rem
    return rem.impute_min_wage(raw_tables(spark, root)["country_facts"]).select(
        "country", "gdp", "minimum_wage")


def remediation_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    from starmart.plans.remediation_run import diagnostics
    _, inp = _repair_input(spark, root)
    return diagnostics(inp)


def remediation_verify(spark: SparkSession, root: str) -> DataFrame:
    return _repair_run(spark, root).verify


def remediation_report(spark: SparkSession, root: str) -> DataFrame:
    return _repair_run(spark, root).report


def remediation_audit(spark: SparkSession, root: str) -> DataFrame:
    return _repair_run(spark, root).audit


def delta_remediation_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole repair run; returns its audit trail. Repaired tables, the report and what is left
    are written."""
    from starmart.plans.remediation_run import record_repairs
    recorder = Recorder(spark, warehouse(spark, root).store)
    run_id = recorder.start("delta_remediation")
    with recorder.failures(run_id, "delta_remediation"):
        repairs = _repair_run(spark, root)
        record_repairs(recorder, run_id, repairs)
        recorder.end(run_id, "delta_remediation", "SUCCEEDED")
    return repairs.audit


# --- analyses ------------------------------------------------------------------------

def approx_distinct_customers_quarter(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.analytics import approx_distinct_customers
    return approx_distinct_customers(raw_tables(spark, root)["order_headers"])


def freight_quantiles_by_shipper(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.analytics import freight_quantiles
    return freight_quantiles(raw_tables(spark, root)["order_headers"])


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.analytics import heavy_hitters
    return heavy_hitters(raw_tables(spark, root)["order_details"])


def late_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators import analytics
    return analytics.late_order_arrivals(raw_tables(spark, root)["order_headers"])


def employee_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.analytics import reporting_chain
    return reporting_chain(raw_tables(spark, root)["employees"])


def late_shipment_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on orders first delivered in batch 1; score orders first delivered in batch 3."""
    from starmart.operators.analytics import score_lateness, train_lateness_model
    headers = raw_tables(spark, root)["order_headers"]
    return score_lateness(headers, train_lateness_model(headers), 3)


# --- mart, census and whole runs -----------------------------------------------------

def _published(spark: SparkSession, root: str) -> LoadedWarehouse:
    wh = warehouse(spark, root)
    if not all(wh.store.finished(f"products/{name}") for name in
               ("monthly_sales", "employee_performance", "shipper_logistics")):
        publish_products(spark, wh.store, wh.merged.star)
    return wh


def catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after the load, merge and publish registrations: one row per entity."""
    from starmart.operators.mart import catalog_view
    wh = _published(spark, root)
    return catalog_view(wh.store.get("mart/catalog_registrations"))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.mart import run_log as runs
    return runs(_published(spark, root).store.get("mart/run_events"))


def indicator_log(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).store.get("mart/indicators")


def layer_census(spark: SparkSession, root: str) -> DataFrame:
    from starmart.plans.full_run import census
    return census(_published(spark, root), raw_tables(spark, root))


def full_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Every stage in a fresh folder; returns that run's log (one row per process)."""
    from starmart.operators.mart import run_log as runs
    from starmart.plans.full_run import run_full
    loaded = run_full(spark, raw_tables(spark, root), new_workspace(spark, "full-run"))
    return runs(loaded.store.get("mart/run_events"))


def reject_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per delivery batch, table and reason: batch 1 from the integrity
    split, later batches from the order lines that neither updated nor became facts.
    Shows whether deliveries get cleaner batch over batch."""
    wh = warehouse(spark, root)
    first = (wh.integrity.rejects.groupBy("table_name", "reason")
             .agg(F.sum("rows").alias("rows"))
             .select(F.lit(1).alias("batch_no"), "table_name", "reason", "rows"))
    later = (delta_line_rejects(spark, root).groupBy("batch_no", "reason")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select("batch_no", F.lit("order_details").alias("table_name"), "reason", "rows"))
    return first.unionByName(later).select(F.col("batch_no").cast("int"), "table_name", "reason",
                                           F.col("rows").cast("bigint"))


def employee_territory_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Territories and regions each accepted employee covers after the bridge filter."""
    acc = warehouse(spark, root).integrity.accepted
    return products.territory_coverage(acc["employees"], acc["employee_territories"],
                                       acc["territories"])


def uncovered_territories(spark: SparkSession, root: str) -> DataFrame:
    """Territories that no accepted employee covers, per sales region."""
    from starmart.operators import coverage
    raw = raw_tables(spark, root)
    return coverage.uncovered_territories(raw["territories"], raw["employee_territories"],
                                          warehouse(spark, root).integrity.accepted["employees"])


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Delivered sales value by batch and outcome; the quality mart gets a warning for each
    batch whose loaded amount differs from the delivered one."""
    from starmart.operators import coverage
    wh = warehouse(spark, root)
    found = Store(spark, new_workspace(spark, "reconciliation")).put("revenue", coverage.revenue_reconciliation(
        raw_tables(spark, root)["order_details"], wh.merged.star.facts, wh.integrity.rejects,
        delta_line_rejects(spark, root)))
    recorder = Recorder(spark, wh.store)
    run_id = recorder.start("revenue_reconciliation")
    with recorder.failures(run_id, "revenue_reconciliation"):
        recorder.indicators(run_id, "reconciliation", found.where(
            "outcome = 'loaded' AND delivered_amount != loaded_amount").selectExpr(
            "'revenue_reconciliation' AS check", "concat('batch_', batch_no) AS entity", "'WARNING' AS status",
            "'HIGH' AS severity", "lines AS failed_rows", "lines AS total_rows",
            "loaded_amount - delivered_amount AS value", "'loaded less delivered amount' AS details"))
        recorder.end(run_id, "revenue_reconciliation", "SUCCEEDED")
    return found


def customer_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer version from the change feed, written beside the changes set aside
    for want of a usable date."""
    from starmart.operators import history
    store = Store(spark, new_workspace(spark, "customer-history"))
    dated, undated = history.dated_changes(read_tables(spark, root, ["customer_changes"])["customer_changes"])
    store.put("quarantine/customer_changes", undated)
    return store.put("customer_history", history.customer_history(dated))


def customer_version_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every sales fact with the customer version valid on its order date."""
    from starmart.operators.history import facts_as_of
    star = warehouse(spark, root).merged.star
    return facts_as_of(star.facts, star.dims["dim_customer"], customer_change_history(spark, root))


def field_change_memory(spark: SparkSession, root: str) -> DataFrame:
    """Every field of customers, orders and order lines that a later batch changed."""
    from starmart.operators.history import remember_changes
    return remember_changes(raw_tables(spark, root), warehouse(spark, root).store)


def _mart(spark: SparkSession, name: str) -> tuple[Store, Recorder]:
    store = Store(spark, new_workspace(spark, name))
    return store, Recorder(spark, store)


def measure_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Order quantities and freight charges far outside what is usual for their product or shipper.
    The mart gets the share of outliers per measure."""
    from starmart.operators import outliers
    raw = raw_tables(spark, root)
    store, recorder = _mart(spark, "outliers")
    run_id = recorder.start("measure_outliers")
    with recorder.failures(run_id, "measure_outliers"):
        values = store.put("values", outliers.measured_values(raw["order_details"], raw["order_headers"]))
        found = store.put("outliers", outliers.measure_outliers(values))
        counts = values.groupBy("measure").agg(F.count(F.lit(1)).alias("total_rows")).join(
            found.groupBy("measure").agg(F.count(F.lit(1)).alias("failed_rows")), "measure", "left").fillna(0)
        recorder.indicators(run_id, "ingestion", counts.select(
            F.lit("measure_outliers").alias("check"), F.col("measure").alias("entity"),
            F.when(F.col("failed_rows") == 0, "PASS").otherwise("WARNING").alias("status"), F.lit("LOW").alias("severity"),
            "failed_rows", "total_rows", (F.col("failed_rows") / F.col("total_rows")).alias("value"),
            F.lit("share of outliers").alias("details")))
        recorder.end(run_id, "measure_outliers", "SUCCEEDED")
    return found


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units per category for the last quarter of 2024, from what the first two batches tell."""
    from starmart.operators.forecast import forecast_units, monthly_units
    raw = raw_tables(spark, root)
    known = {name: raw[name].where("batch_no <= 2") for name in ("order_details", "order_headers")}
    units = monthly_units(known["order_details"], known["order_headers"], raw["products"])
    return forecast_units(units, raw["categories"], dt.date(2024, 10, 1))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Figures of every column of every delivered table and batch, also appended to the entity metrics."""
    from starmart.operators import profile
    store, recorder = _mart(spark, "profile")
    run_id = recorder.start("column_profile")
    with recorder.failures(run_id, "column_profile"):
        found = store.put("column_profile", profile.column_profile(profile.summarise_tables(
            read_tables(spark, root, (*ALL_RAW, "customer_changes")), store)))
        recorder.metrics(run_id, profile.profile_metrics(found))
        recorder.end(run_id, "column_profile", "SUCCEEDED")
    return found


def indicator_drift(spark: SparkSession, root: str) -> DataFrame:
    """Lasting shifts in the blank and impossible values of incoming orders. The indicator log gets all
    weekly rates, and a warning for each shift."""
    from starmart.operators import drift
    raw = raw_tables(spark, root)
    store, recorder = _mart(spark, "drift")
    run_id = recorder.start("indicator_drift")
    with recorder.failures(run_id, "indicator_drift"):
        weekly = store.put("weekly", drift.weekly_hits(raw["order_headers"], raw["order_details"]))
        found = store.put("shifts", drift.indicator_drift(weekly))
        recorder.indicators(run_id, "weekly", weekly.selectExpr(
            "'weekly_rate' AS check", "indicator AS entity", "'PASS' AS status", "'LOW' AS severity", "hits AS failed_rows",
            "rows AS total_rows", "hits / rows AS value", "concat('week of ', week) AS details"))
        recorder.indicators(run_id, "drift", found.selectExpr(
            "'indicator_drift' AS check", "indicator AS entity", "'WARNING' AS status", "'MEDIUM' AS severity",
            "CAST(NULL AS BIGINT) AS failed_rows", "CAST(NULL AS BIGINT) AS total_rows", "rate_after AS value",
            "concat('since ', shift_week, ', before ', rate_before) AS details"))
        recorder.end(run_id, "indicator_drift", "SUCCEEDED")
    return found


def sales_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Orders, customers, units and sales for any mix of month, category, country and shipper."""
    wh = warehouse(spark, root)
    if wh.store.finished("products/sales_dashboard"):
        return wh.store.get("products/sales_dashboard")
    return publish_product(spark, wh.store, wh.merged.star, "sales_dashboard")


def quality_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per suite and table, how its checks ended and whether to process it; published and registered.
    A failed gate doesn't stop it: the warehouse is then built for these checks alone."""
    raw = raw_tables(spark, root)
    store, recorder = _mart(spark, "quality-dashboard")
    run_id = recorder.start("quality_dashboard")
    with recorder.failures(run_id, "quality_dashboard"):
        try:
            wh = warehouse(spark, root)
            accepted, initial, final = wh.integrity.accepted, wh.initial, wh.merged.star
        except GateFailed:
            accepted = stored_integrity(raw, store).accepted
            initial = stored_star(accepted, store)
            final = merge_batches(initial, raw, store=store).star
        found = {
            "staging_suite": suites.staging_suite(first_batch_view(raw, 1)),
            "integrity_suite": suites.integrity_suite(accepted),
            "ingestion_gate": suites.ingestion_gate(accepted),
            "integration_suite": suites.integration_suite(initial.facts, accepted["order_details"]),
            "post_update_suite": suites.post_update_suite(final.facts, final.dims["dim_customer"]),
            "delta_suite:2": suites.delta_suite(raw, 2), "delta_suite:3": suites.delta_suite(raw, 3)}
        written = in_parallel({name: (lambda n=name, df=df: store.put(f"checks/{n.replace(':', '_')}", df))
                               for name, df in found.items()})
        published = store.put("products/quality_dashboard", suites.quality_dashboard(quality.union_all(
            [df.select(F.lit(name).alias("suite"), "check", "entity", "status", "severity") for name, df in written.items()])))
        recorder.register([e for e in DASHBOARD_ENTRIES if e[0] == "quality_dashboard"])
        recorder.end(run_id, "quality_dashboard", "SUCCEEDED")
    return published


def withdraw_delta_batch(spark: SparkSession, root: str) -> DataFrame:
    """The facts without the first delta batch. This happens on a branch of the warehouse, so that its own
    tables and products stay as the merges left them."""
    from starmart.plans.withdrawal import facts_with_customers, withdraw_batch
    wh = warehouse(spark, root)
    branch = Ledger(wh.store).branch(f"withdrawal/{uuid.uuid4().hex}")
    return facts_with_customers(withdraw_batch(spark, raw_tables(spark, root), branch, wh.initial, 2,
                                               published=Store(spark, wh.store.path(f"{branch.name}_published"))))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the delivered tables that determine others, exactly or nearly."""
    from starmart.plans.dependency_search import search_tables
    names = ("customers", "customer_changes", "order_headers", "order_details", "products", "suppliers", "employees",
             "territories", "country_facts")
    return search_tables(spark, read_tables(spark, root, names), Store(spark, new_workspace(spark, "dependencies")))
