"""Quality suites: the checks each stage of a load runs, and the blocking gate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_text_timestamp
from starmart.operators import quality as q
from starmart.specs import DECLARED_REFERENCES

STAGING_FORMAT_PAIRS = (("customers", "customer_id", "customer_id"),
                        ("customers", "postal_code", "postal_code"))
DELTA_TABLES = ("customers", "order_headers", "order_details")


def staging_suite(batch1: Mapping[str, DataFrame]) -> DataFrame:
    """Advisory checks over batch-1 staging (batched tables already cut to batch 1).

    Value rules, NULL profile, completeness and formats share one aggregate per
    table; key uniqueness and date logic group on their own keys.
    """
    profiled = {t: batch1[t] for t in ("customers", "order_headers", "order_details", "products",
                                       "suppliers", "employees")}
    fz = q.Fused()
    q.plan_value_rules(fz, batch1["order_details"], batch1["products"], batch1["order_headers"])
    q.plan_null_profile(fz, profiled)
    q.plan_completeness(fz, {t: batch1[t] for t in ("customers", "order_headers", "suppliers",
                                                     "employees", "products")})
    q.plan_format(fz, batch1, STAGING_FORMAT_PAIRS)
    fz.add_frame(q.check_unique_key(profiled))
    fz.add_frame(q.check_cross_field(batch1["order_headers"].withColumn("batch_no", F.lit(1))))
    return fz.frame()


def delta_suite(raw: Mapping[str, DataFrame], batch_no: int) -> DataFrame:
    """Advisory checks over one delta batch of customers, order headers and lines.

    Row counts, completeness, blank rates and ranges share one aggregate per table."""
    rows = {t: raw[t].filter(F.col("batch_no") == F.lit(batch_no)) for t in DELTA_TABLES}
    fz = q.Fused()
    q.plan_row_count(fz, rows)
    q.plan_completeness(fz, rows)
    q.plan_blank_rate(fz, rows["customers"], rows["order_headers"])
    q.plan_range(fz, rows["order_details"])
    fz.add_frame(q.check_unique_key(rows))
    fz.add_frame(q.check_cross_field(rows["order_headers"]).filter(
        F.col("entity") == F.lit(f"order_headers:batch_{batch_no}")))
    return fz.frame()


INTEGRITY_NOT_NULL = {
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "products": ("product_id",),
    "employees": ("employee_id",),
    "order_details": ("quantity",),
}


def integrity_suite(accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Reference and NOT NULL checks over the accepted layer, with one rolled-up verdict."""
    refs = [r for r in DECLARED_REFERENCES if not (r[0] == "employees" and r[1] == "reports_to")]
    checks = q.union_all([q.check_referential(accepted, refs),
                          q.check_not_null(accepted, INTEGRITY_NOT_NULL)])
    return checks.unionByName(q.rollup(checks, "integrity_rollup", "integrity_layer"))


GATE_KEYS = (("order_headers", "order_id"), ("order_details", "order_id"),
             ("products", "product_id"), ("customers", "customer_id"),
             ("employees", "employee_id"))


def ingestion_gate(accepted: Mapping[str, DataFrame]) -> DataFrame:
    """The blocking check before the star load: NULL keys and negative line values."""
    parts = []
    for table, key in GATE_KEYS:
        row = accepted[table].agg(F.count(F.lit(1)).alias("_n"),
                                  F.count_if(F.col(key).isNull()).alias("_f"))
        status, severity = q.grade_any(F.col("_f"))
        parts.append(q.explode_results(row, [q.result("null_key", table, status, severity,
                                                      F.col("_f"), F.col("_n"), F.col("_f"),
                                                      f"NULL {key}")]))
    lines = accepted["order_details"].agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if((F.col("unit_price") < 0) | (F.col("quantity") < 0)).alias("_f"))
    status, severity = q.grade_any(F.col("_f"))
    parts.append(q.explode_results(lines, [q.result(
        "negative_values", "order_details", status, severity, F.col("_f"), F.col("_n"),
        F.col("_f"), "unit_price < 0 or quantity < 0")]))
    checks = q.union_all(parts)
    gate = q.rollup(checks, "gate", "ingestion", "FAIL", "CRITICAL")
    return checks.unionByName(gate)


def gate_passed(gate: DataFrame) -> bool:
    """Read the gate's one verdict row (a single value reaches the driver)."""
    row = gate.filter((F.col("check") == "gate")).select("status").first()
    return row is not None and row["status"] == "PASS"


def integration_suite(facts: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    keys = ("customer_sk", "product_sk", "employee_sk", "date_sk", "geography_sk", "shipper_sk")
    return q.fact_key_nulls(facts, keys).unionByName(q.lines_to_facts(accepted_lines, facts))


def post_update_suite(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    refs = q.check_referential({"fact_sales": facts, "dim_customer": dim_customer},
                               [("fact_sales", "customer_sk", "dim_customer", "customer_sk")])
    refs = refs.withColumn("entity", F.lit("fact_sales.customer_sk->dim_customer"))
    nulls = facts.agg(F.count(F.lit(1)).alias("_n"),
                      F.count_if(F.col("customer_sk").isNull()).alias("_c"),
                      F.count_if(F.col("date_sk").isNull()).alias("_d"))
    structs = []
    for col, alias in (("customer_sk", "_c"), ("date_sk", "_d")):
        status, severity = q.grade_any(F.col(alias))
        structs.append(q.result("not_null", f"fact_sales.{col}", status, severity, F.col(alias),
                                F.col("_n"), F.col(alias), "NULL keys"))
    counts = q.check_row_count({"dim_customer": dim_customer, "fact_sales": facts})
    return q.union_all([refs, q.explode_results(nulls, structs), counts])


def check_scd2(dim_customer: DataFrame) -> DataFrame:
    per_customer = dim_customer.groupBy("customer_id").agg(
        F.count_if(F.col("is_current")).alias("_cur"))
    multi = per_customer.agg(F.count(F.lit(1)).alias("_n"),
                             F.count_if(F.col("_cur") > 1).alias("_f"))
    inverted = dim_customer.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from")))
        .alias("_f"))
    parts = []
    for check, row, note in (("multiple_current", multi, "customers with several current versions"),
                             ("inverted_interval", inverted, "versions ending before they start")):
        status, severity = q.grade_any(F.col("_f"))
        parts.append(q.explode_results(row, [q.result(check, "dim_customer", status, severity,
                                                      F.col("_f"), F.col("_n"), F.col("_f"),
                                                      note)]))
    return q.union_all(parts)


def delta_availability(raw: Mapping[str, DataFrame], batches=(2, 3)) -> DataFrame:
    """Rows per delta table and batch (empty: WARNING) and the span of delta order dates."""
    spark = raw["customers"].sparkSession
    grid = spark.createDataFrame([(b, t) for b in batches for t in DELTA_TABLES],
                                 "batch_no int, table_name string")
    parts = []
    for t in DELTA_TABLES:
        df = raw[t].filter(F.col("batch_no").isin(list(batches)))
        if t == "order_headers":
            d = F.to_date(parse_text_timestamp("order_date"))
            aggs = [F.count(F.lit(1)).alias("rows"), F.min(d).alias("first_order_date"),
                    F.max(d).alias("last_order_date"), F.count(d).alias("dated_orders")]
        else:
            aggs = [F.count(F.lit(1)).alias("rows"),
                    F.lit(None).cast("date").alias("first_order_date"),
                    F.lit(None).cast("date").alias("last_order_date"),
                    F.lit(None).cast("bigint").alias("dated_orders")]
        parts.append(df.groupBy("batch_no").agg(*aggs).withColumn("table_name", F.lit(t)))
    counts = q.union_all(parts)
    joined = grid.join(counts, ["batch_no", "table_name"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("batch_no").cast("int"), "table_name", rows.alias("rows"),
        F.when(rows > 0, "PASS").otherwise("WARNING").alias("status"),
        "first_order_date", "last_order_date",
        F.when(F.col("table_name") == "order_headers",
               F.coalesce(F.col("dated_orders"), F.lit(0))).cast("bigint").alias("dated_orders"))


def quality_dashboard(checks: DataFrame) -> DataFrame:
    """How each suite's checks ended per table, and whether to process the table.

    ``checks`` are rows of several suites with the suite's name in ``suite``. Roll-ups over other
    checks don't count. A critical check rejects the table, and any other failure lets only part of it pass.
    """
    return (checks.where(~F.col("check").isin("integrity_rollup", "gate"))
            .groupBy("suite", F.regexp_extract("entity", "^[A-Za-z0-9_]*", 0).alias("table_name"))
            .agg(F.count(F.lit(1)).alias("checks"), F.count_if(F.col("status") == "PASS").alias("passed"),
                 F.count_if(F.col("status") == "WARNING").alias("warnings"),
                 F.count_if(F.col("status").isin("FAIL", "CRITICAL", "ERROR")).alias("failed"),
                 F.count_if(F.col("severity") == "CRITICAL").alias("_critical"))
            .withColumn("decision", F.when(F.col("_critical") > 0, "reject").when(F.col("failed") > 0, "partial")
                        .otherwise("process")).drop("_critical"))
