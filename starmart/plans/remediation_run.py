"""The repair run: fixed-order repairs of delta and staging gaps with an audit trail.

Order: history dates, delta regions, delta shipping, customer region inference,
supplier and employee regions, batch-1 ship regions, fax, home page, minimum
wage; then verification and the summary report.  Later repairs see what earlier
ones filled.  Repaired tables are written; rerunning on them finds nothing left
to repair and adds no audit rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import remediation as rem
from starmart.operators.merge import apply_customer_batch, delta_customers
from starmart.functions.text import is_empty
from starmart.operators.quality import union_all
from starmart.plans.parallel import in_parallel
from starmart.plans.warehouse import LOAD_DATE
from starmart.sources.raw import batch_rows


@dataclass
class RemediationInput:
    """What the repairs read: the customer history to repair, delta customers and
    headers (one row per batch and key), batch-1 customers and order headers,
    suppliers, employees and country statistics."""
    dim_customer: DataFrame
    delta_customers: DataFrame
    delta_headers: DataFrame
    customers: DataFrame
    order_headers: DataFrame
    suppliers: DataFrame
    employees: DataFrame
    country_facts: DataFrame


@dataclass
class RemediationResult:
    audit: DataFrame
    verify: DataFrame
    report: DataFrame
    diagnostics: DataFrame
    repaired: RemediationInput


def history_for_repair(dim_customer_initial: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """The customer history as a same-day merge leaves it: batch 2 applied on the load
    date, so every closed version ends the day before it starts."""
    top = dim_customer_initial.agg(F.max("customer_sk")).first()[0] or 0
    merged = apply_customer_batch(dim_customer_initial, delta_customers(raw["customers"], 2),
                                  LOAD_DATE, int(top))
    return merged.dim_customer


def remediation_input(raw: Mapping[str, DataFrame], dim_customer: DataFrame) -> RemediationInput:
    return RemediationInput(
        dim_customer=dim_customer,
        delta_customers=rem.delta_customer_rows(raw["customers"]),
        delta_headers=rem.delta_header_rows(raw["order_headers"]),
        customers=batch_rows(raw["customers"], 1),
        order_headers=batch_rows(raw["order_headers"], 1),
        suppliers=raw["suppliers"], employees=raw["employees"],
        country_facts=raw["country_facts"])


def diagnostics(inp: RemediationInput) -> DataFrame:
    inverted = inp.dim_customer.filter(F.col("valid_to") < F.col("valid_from"))
    return rem.remediation_counts(inp.dim_customer.sparkSession, inverted, inp.delta_customers,
                                  inp.delta_headers)


def run_repairs(inp: RemediationInput, store=None) -> RemediationResult:
    spark: SparkSession = inp.dim_customer.sparkSession
    put = (lambda name, df: store.put(f"remediation/{name}", df)) if store is not None else (
        lambda name, df: df)
    before = diagnostics(inp)
    audits = []

    dim_fixed, date_fixes = rem.scd2_repair_dates(inp.dim_customer)
    audits.append(rem.audit(date_fixes, "scd2", "dim_customer", F.col("customer_sk"), "valid_to",
                            F.col("old_valid_to"), F.col("new_valid_to"), "end_after_start"))

    filled = rem.fill_delta_region(inp.delta_customers)
    audits.append(rem.audit(filled.filter(F.col("region_filled")), "region",
                            F.concat(F.lit("customers:batch_"), F.col("batch_no").cast("string")),
                            F.col("customer_id"), "region", F.col("old_region"), F.col("region"),
                            F.col("region_method")))
    delta_customers_fixed = filled.drop("old_region", "region_filled", "region_method")

    shipped = rem.inherit_shipping(inp.delta_headers, delta_customers_fixed)
    entity = F.concat(F.lit("order_headers:batch_"), F.col("batch_no").cast("string"))
    for column in ("ship_region", "ship_postal_code"):
        audits.append(rem.audit(
            shipped.filter(F.col(f"old_{column}").isNull() & F.col(column).isNotNull()),
            "shipping", entity, F.col("order_id"), column, F.col(f"old_{column}"), F.col(column),
            "inherit_customer"))
    audits.append(rem.audit(shipped.filter(F.col("newly_pending")), "shipping", entity,
                            F.col("order_id"), "shipped_date", F.col("shipped_date"),
                            F.lit(None).cast("string"), "pending"))
    delta_headers_fixed = shipped.drop("old_ship_region", "old_ship_postal_code", "had_gap",
                                       "newly_pending")

    cascade = put("region_cascade", rem.region_cascade(inp.customers, inp.country_facts))
    one_per_customer = (cascade.groupBy("customer_id")
                        .agg(F.min_by(F.struct("region", "method", "old_region"),
                                      F.struct("country", "city")).alias("r"))
                        .select("customer_id", "r.*"))
    audits.append(rem.audit(one_per_customer, "geographic", "customers", F.col("customer_id"),
                            "region", F.col("old_region"), F.col("region"), F.col("method")))

    parties = rem.fill_party_region(inp.suppliers, inp.employees)
    audits.append(rem.audit(parties, "geographic", F.col("entity"), F.col("party_id"), "region",
                            F.col("old_region"), F.col("new_region"), F.col("method")))

    ship_regions = rem.propagate_ship_region(inp.order_headers, inp.customers, cascade)
    audits.append(rem.audit(ship_regions, "geographic", "order_headers", F.col("order_id"),
                            "ship_region", F.lit(None).cast("string"), F.col("ship_region"),
                            "inherit_customer"))

    faxes = rem.fill_fax(inp.suppliers, inp.customers)
    # A customer delivered with several countries has a fax for each, but one audit row
    one_fax = (faxes.groupBy("entity", "party_key")
               .agg(F.min_by(F.struct("old_fax", "new_fax"), F.struct("country", "new_fax")).alias("r"))
               .select("entity", "party_key", "r.*"))
    audits.append(rem.audit(one_fax, "contact", F.col("entity"), F.col("party_key"), "fax",
                            F.col("old_fax"), F.col("new_fax"), "country_mask"))
    pages = rem.fill_homepage(inp.suppliers)
    audits.append(rem.audit(pages, "contact", "suppliers", F.col("supplier_id"), "home_page",
                            F.col("old_home_page"), F.col("home_page"), "company_slug"))

    wages = rem.impute_min_wage(inp.country_facts)
    audits.append(rem.audit(wages, "world_data", "country_facts", F.col("country"),
                            "minimum_wage", F.col("old_minimum_wage"), F.col("_wage_text"),
                            "gdp_tier"))
    frames = {
        "audit": union_all(audits),
        "dim_customer": dim_fixed,
        "delta_customers": delta_customers_fixed,
        "delta_headers": delta_headers_fixed,
        "customers": _apply_customers(inp.customers, cascade, faxes),
        "order_headers": _apply_orders(inp.order_headers, ship_regions),
        "suppliers": _apply_suppliers(inp.suppliers, parties, faxes, pages),
        "employees": _apply_employees(inp.employees, parties),
        "country_facts": _apply_wages(inp.country_facts, wages),
    }
    written = in_parallel({name: (lambda n=name, df=df: put(n, df)) for name, df in frames.items()})
    audit_rows = written["audit"]
    repaired = RemediationInput(**{k: written[k] for k in (
        "dim_customer", "delta_customers", "delta_headers", "customers", "order_headers",
        "suppliers", "employees", "country_facts")})
    after = diagnostics(repaired)
    verify = rem.remediation_verify(after)
    report = rem.remediation_report(audit_rows)
    return RemediationResult(audit_rows, verify, report, before, repaired)


def _apply_customers(customers: DataFrame, cascade: DataFrame, faxes: DataFrame) -> DataFrame:
    reg = cascade.select(F.col("customer_id").alias("_id"), F.col("country").alias("_c"),
                         F.col("city").alias("_city"), F.col("region").alias("_region"))
    fx = faxes.filter(F.col("entity") == "customers").select(
        F.col("party_key").alias("_fid"), F.col("country").alias("_fc"), F.col("new_fax").alias("_fax"))
    out = customers.join(reg, (customers["customer_id"] == reg["_id"])
                         & customers["country"].eqNullSafe(reg["_c"])
                         & customers["city"].eqNullSafe(reg["_city"]), "left")
    out = out.join(fx, (out["customer_id"] == fx["_fid"]) & out["country"].eqNullSafe(fx["_fc"]), "left")
    cols = customers.columns
    return out.select(*[
        (F.when(is_empty("region"), F.coalesce("_region", "region")).otherwise(F.col("region"))
         .alias("region") if c == "region" else
         F.when(is_empty("fax"), F.coalesce("_fax", "fax")).otherwise(F.col("fax")).alias("fax")
         if c == "fax" else F.col(c)) for c in cols])


def _apply_orders(orders: DataFrame, ship_regions: DataFrame) -> DataFrame:
    fix = ship_regions.select(F.col("order_id").alias("_oid"), F.col("ship_region").alias("_r"))
    out = orders.join(fix, orders["order_id"] == fix["_oid"], "left")
    return out.select(*[F.coalesce("ship_region", "_r").alias(c) if c == "ship_region" else F.col(c)
                        for c in orders.columns])


def _apply_suppliers(suppliers: DataFrame, parties: DataFrame, faxes: DataFrame,
                     pages: DataFrame) -> DataFrame:
    reg = parties.filter(F.col("entity") == "suppliers").select(
        F.col("party_id").alias("_rid"), F.col("new_region").alias("_region"))
    fx = faxes.filter(F.col("entity") == "suppliers").select(
        F.col("party_key").alias("_fid"), F.col("new_fax").alias("_fax"))
    pg = pages.select(F.col("supplier_id").alias("_pid"), F.col("home_page").alias("_page"))
    out = (suppliers.join(reg, suppliers["supplier_id"] == reg["_rid"], "left")
           .join(fx, suppliers["supplier_id"].cast("string") == fx["_fid"], "left")
           .join(pg, suppliers["supplier_id"] == pg["_pid"], "left"))
    repl = {"region": "_region", "fax": "_fax", "home_page": "_page"}
    return out.select(*[F.when(is_empty(c), F.coalesce(repl[c], c)).otherwise(F.col(c)).alias(c)
                        if c in repl else F.col(c) for c in suppliers.columns])


def _apply_employees(employees: DataFrame, parties: DataFrame) -> DataFrame:
    reg = parties.filter(F.col("entity") == "employees").select(
        F.col("party_id").alias("_rid"), F.col("new_region").alias("_region"))
    out = employees.join(reg, employees["employee_id"] == reg["_rid"], "left")
    return out.select(*[F.when(is_empty("region"), F.coalesce("_region", "region"))
                        .otherwise(F.col("region")).alias(c) if c == "region" else F.col(c)
                        for c in employees.columns])


def _apply_wages(country_facts: DataFrame, wages: DataFrame) -> DataFrame:
    fix = wages.select(F.col("country").alias("_c"), F.col("_wage_text").alias("_w"))
    out = country_facts.join(fix, country_facts["country"] == fix["_c"], "left")
    return out.select(*[F.coalesce("_w", "minimum_wage").alias(c) if c == "minimum_wage" else F.col(c)
                        for c in country_facts.columns])


def with_repaired_deltas(raw: Mapping[str, DataFrame], repaired: RemediationInput) -> dict[str, DataFrame]:
    """The raw tables with the later batches of customers and order headers as repaired."""
    def later(name: str, rows: DataFrame) -> DataFrame:
        first = raw[name].filter(F.col("batch_no") == 1)
        return first.unionByName(rows.select(*(F.col(f.name).cast(f.dataType) for f in raw[name].schema)))

    customers = repaired.delta_customers.withColumn("country", F.col("delivered_country"))
    return {**raw, "customers": later("customers", customers),
            "order_headers": later("order_headers", repaired.delta_headers)}


def record_repairs(recorder, run_id: str, repairs: RemediationResult) -> None:
    """Appends what is left after the repairs to the indicators, and the report to that of former runs."""
    recorder.indicators(run_id, "remediation", repairs.verify.selectExpr(
        "'remediation_verify' AS check", "check AS entity", "status",
        "CASE WHEN status = 'FAIL' THEN 'HIGH' ELSE 'LOW' END AS severity",
        "remaining AS failed_rows", "CAST(NULL AS BIGINT) AS total_rows",
        "CAST(remaining AS DOUBLE) AS value", "'left after repairs' AS details"))
    recorder.store.append("mart/remediation_reports", repairs.report.select(F.lit(run_id).alias("run_id"), "*"))
