"""Repairs of gaps in delta and staging tables, each set-based and audited.

Each repair returns the rows it changed with before and after values; the audit
trail is one row per repaired cell:
category, entity, row_key, column_name, old_value, new_value, method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.geo import (HOME_PAGE_DOMAINS, fax_mask, region_for_country,
                                    region_map_frame, standardize_country)
from starmart.functions.numbers import clean_decimal
from starmart.functions.text import is_empty
from starmart.operators.keys import greatest_per_key

AUDIT_SCHEMA = ("category string, entity string, row_key string, column_name string, "
                "old_value string, new_value string, method string")
CATEGORIES = ("scd2", "region", "shipping", "geographic", "contact", "world_data")
ISSUE_BASELINE = 181


def _as_col(v: Column | str) -> Column:
    return F.lit(v) if isinstance(v, str) else v


def audit(df: DataFrame, category: str, entity: Column | str, row_key: Column,
          column_name: str, old: Column, new: Column, method: Column | str) -> DataFrame:
    return df.select(F.lit(category).alias("category"), _as_col(entity).alias("entity"),
                     row_key.cast("string").alias("row_key"), F.lit(column_name).alias("column_name"),
                     old.cast("string").alias("old_value"), new.cast("string").alias("new_value"),
                     _as_col(method).alias("method"))


# --- history ---------------------------------------------------------------------------

def scd2_repair_dates(dim_customer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versions starting after they end get valid_to = valid_from + 1 day.

    Returns the repaired dimension and one row per repaired version."""
    inverted = F.col("valid_to").isNotNull() & (F.col("valid_from") > F.col("valid_to"))
    repaired = dim_customer.withColumn(
        "valid_to", F.when(inverted, F.date_add("valid_from", 1)).otherwise(F.col("valid_to")))
    changes = dim_customer.filter(inverted).select(
        "customer_sk", "customer_id", "valid_from", F.col("valid_to").alias("old_valid_to"),
        F.date_add("valid_from", 1).alias("new_valid_to"))
    return repaired, changes


# --- delta customers and orders --------------------------------------------------------

def delta_customer_rows(customers: DataFrame, batches=(2, 3)) -> DataFrame:
    """One delta customer per (batch, customer_id), chosen on recoded countries, keeping
    the delivered country in ``delivered_country``."""
    rows = (customers.filter(F.col("batch_no").isin(list(batches)) & F.col("customer_id").isNotNull())
            .withColumn("delivered_country", F.col("country"))
            .withColumn("country", standardize_country("country")))
    return greatest_per_key(rows, ["batch_no", "customer_id"])


def delta_header_rows(order_headers: DataFrame, batches=(2, 3)) -> DataFrame:
    rows = order_headers.filter(F.col("batch_no").isin(list(batches)) & F.col("order_id").isNotNull())
    return greatest_per_key(rows, ["batch_no", "order_id"])


def fill_delta_region(delta_customers: DataFrame, default: str = "Unknown Region") -> DataFrame:
    """Delta customers with an empty region filled from the exact country map.

    Adds ``old_region``, ``region_filled`` and ``region_method`` ('map_exact' or 'default')."""
    empty = is_empty("region")
    mapped = region_for_country("delivered_country")
    return (delta_customers
            .withColumn("old_region", F.col("region"))
            .withColumn("region_filled", empty)
            .withColumn("region_method", F.when(empty, F.when(mapped.isNotNull(), "map_exact")
                                                .otherwise("default")))
            .withColumn("region", F.when(empty, F.coalesce(mapped, F.lit(default)))
                        .otherwise(F.col("region"))))


def fill_delta_region_view(filled: DataFrame) -> DataFrame:
    return filled.filter(F.col("region_filled")).select(
        F.col("batch_no").cast("int"), "customer_id", F.col("delivered_country").alias("country"),
        "old_region", F.col("region").alias("new_region"))


def replace_current_regions(dim_customer: DataFrame, filled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Puts each filled region (customer_id, region, region_method) into the customer's current
    version, in place. Returns the dimension and one audit row per region that this changed."""
    incoming = filled.select(F.col("customer_id").alias("_filled_id"), F.col("region").alias("_filled"), "region_method")
    joined = dim_customer.join(incoming, F.col("is_current") & (F.col("customer_id") == F.col("_filled_id")), "left")
    changes = joined.filter(F.col("_filled").isNotNull() & ~F.col("region").eqNullSafe(F.col("_filled")))
    return (joined.withColumn("region", F.coalesce("_filled", "region")).select(*dim_customer.columns),
            audit(changes, "region", "dim_customer", F.col("customer_sk"), "region", F.col("region"), F.col("_filled"),
                  F.col("region_method")))


def inherit_shipping(delta_headers: DataFrame, delta_customers: DataFrame) -> DataFrame:
    """NULL ship region and postal code come from the same batch's delta customer;
    unshipped orders are flagged pending (the date stays NULL).  ``newly_pending``
    marks flags not already set by an earlier run."""
    cust = delta_customers.select(F.col("batch_no").alias("_cb"), F.col("customer_id").alias("_cid"),
                                  F.col("region").alias("_c_region"),
                                  F.col("postal_code").alias("_c_postal"))
    joined = delta_headers.join(
        cust, (F.col("batch_no") == F.col("_cb")) & (F.col("customer_id") == F.col("_cid")),
        "left").drop("_cb")
    already = F.col("pending") if "pending" in delta_headers.columns else F.lit(False)
    return (joined
            .withColumn("newly_pending", F.col("shipped_date").isNull() & ~already)
            .withColumn("old_ship_region", F.col("ship_region"))
            .withColumn("old_ship_postal_code", F.col("ship_postal_code"))
            .withColumn("had_gap", F.col("ship_region").isNull() | F.col("ship_postal_code").isNull()
                        | F.col("shipped_date").isNull())
            .withColumn("ship_region", F.coalesce("ship_region", "_c_region"))
            .withColumn("ship_postal_code", F.coalesce("ship_postal_code", "_c_postal"))
            .withColumn("pending", F.col("shipped_date").isNull())
            .drop("_cid", "_c_region", "_c_postal"))


def inherit_shipping_view(inherited: DataFrame) -> DataFrame:
    return inherited.filter(F.col("had_gap")).select(
        F.col("batch_no").cast("int"), "order_id", "ship_region", "ship_postal_code", "pending")


# --- geographic inference --------------------------------------------------------------

def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def infer_regions(places: DataFrame, country_facts: DataFrame) -> DataFrame:
    """Region of each distinct (country, city) through four tiers.

    'exact' map entry; 'substring', the first map entry whose upper-cased name
    contains or is contained in the upper-cased country; 'country_table', the
    first country-table row by name whose country contains the country or whose
    largest city contains the city, mapped (else 'Global Region'); 'default'
    'International Region'.  Only distinct places are resolved; the map and the
    country table have fixed sizes and are broadcast for the theta joins.
    """
    spark = places.sparkSession
    distinct = places.select("country", "city").distinct()
    countries = distinct.select("country").distinct().filter(_nonempty(F.col("country")))
    region_map = region_map_frame(spark)
    up_c, up_m = F.upper(F.col("country")), F.upper(F.col("map_country"))
    substring = (countries.join(F.broadcast(region_map), up_m.contains(up_c) | up_c.contains(up_m))
                 .groupBy("country")
                 .agg(F.min_by("map_region", "position").alias("_substring")))
    cf = country_facts.select(F.col("country").alias("cf_country"),
                              F.col("largest_city").alias("cf_city"))
    cond = ((_nonempty(F.col("country")) & F.upper(F.col("cf_country")).contains(F.upper(F.col("country"))))
            | (_nonempty(F.col("city")) & F.upper(F.col("cf_city")).contains(F.upper(F.col("city")))))
    table = (distinct.join(F.broadcast(cf), cond)
             .groupBy(F.col("country").alias("_t_country"), F.col("city").alias("_t_city"))
             .agg(F.min("cf_country").alias("_cf_country")))
    resolved = (distinct.join(substring, "country", "left")
                .join(table, F.col("country").eqNullSafe(F.col("_t_country"))
                      & F.col("city").eqNullSafe(F.col("_t_city")), "left")
                .drop("_t_country", "_t_city"))
    exact = F.when(_nonempty(F.col("country")), region_for_country("country"))
    from_table = F.when(F.col("_cf_country").isNotNull(),
                        F.coalesce(region_for_country("_cf_country"), F.lit("Global Region")))
    region = F.coalesce(exact, F.col("_substring"), from_table, F.lit("International Region"))
    method = (F.when(exact.isNotNull(), "exact").when(F.col("_substring").isNotNull(), "substring")
              .when(from_table.isNotNull(), "country_table").otherwise("default"))
    return resolved.select("country", "city", region.alias("region"), method.alias("method"))


def region_cascade(customers: DataFrame, country_facts: DataFrame) -> DataFrame:
    """Batch-1 customers with an empty region: inferred region and tier per
    distinct (customer_id, country, city)."""
    gaps = (customers.filter(is_empty("region"))
            .groupBy("customer_id", "country", "city").agg(F.min("region").alias("old_region")))
    inferred = infer_regions(gaps, country_facts).select(
        F.col("country").alias("_i_country"), F.col("city").alias("_i_city"), "region", "method")
    return gaps.join(inferred, F.col("country").eqNullSafe(F.col("_i_country"))
                     & F.col("city").eqNullSafe(F.col("_i_city")), "left").select(
        "customer_id", "country", "city", "region", "method", "old_region")


def fill_party_region(suppliers: DataFrame, employees: DataFrame) -> DataFrame:
    """Suppliers and employees with an empty region: exact map, else a per-party default."""
    parts = []
    for entity, df, key, default in (("suppliers", suppliers, "supplier_id", "Business Region"),
                                      ("employees", employees, "employee_id", "Corporate Region")):
        mapped = region_for_country("country")
        parts.append(df.filter(is_empty("region")).select(
            F.lit(entity).alias("entity"), F.col(key).cast("bigint").alias("party_id"), "country",
            F.coalesce(mapped, F.lit(default)).alias("new_region"),
            F.col("region").alias("old_region"),
            F.when(mapped.isNotNull(), "map_exact").otherwise("default").alias("method")))
    return parts[0].unionByName(parts[1])


def propagate_ship_region(order_headers: DataFrame, customers: DataFrame,
                          cascade: DataFrame) -> DataFrame:
    """Batch-1 orders with NULL ship region take their customer's region (delivered if
    set, else inferred); orders whose customer is missing or ambiguous are left alone."""
    inferred = cascade.select(F.col("customer_id").alias("_cid"), F.col("country").alias("_cc"),
                              F.col("city").alias("_ccity"), F.col("region").alias("_inferred"))
    cust = customers.join(inferred, (customers["customer_id"] == inferred["_cid"])
                          & customers["country"].eqNullSafe(inferred["_cc"])
                          & customers["city"].eqNullSafe(inferred["_ccity"]), "left")
    regions = (cust.select("customer_id",
                           F.when(is_empty("region"), F.col("_inferred"))
                           .otherwise(F.col("region")).alias("_region"))
               .groupBy("customer_id")
               .agg(F.count_distinct("_region").alias("_n"), F.count_if(F.col("_region").isNull()).alias("_nulls"),
                    F.min("_region").alias("_region")))
    single = regions.filter((F.col("_n") == 1) & (F.col("_nulls") == 0))
    orders = order_headers.filter(F.col("ship_region").isNull()).select("order_id", "customer_id")
    filled = orders.join(single, "customer_id", "inner")
    per_order = (filled.groupBy("order_id")
                 .agg(F.count_distinct("customer_id", "_region").alias("_k"),
                      F.min("customer_id").alias("customer_id"), F.min("_region").alias("ship_region")))
    return per_order.filter(F.col("_k") == 1).select("order_id", "customer_id", "ship_region")


def country_alias_table(country_facts: DataFrame) -> DataFrame:
    norm = F.trim(F.upper(F.col("country")))
    region = (F.when(norm.isin("UNITED STATES", "USA", "US"), "North America")
              .when(norm.isin("UNITED KINGDOM", "UK", "ENGLAND", "SCOTLAND", "WALES"), "Western Europe")
              .otherwise("Unknown"))
    return (country_facts.filter(F.col("country").isNotNull())
            .select(norm.alias("country_norm"), F.col("country").alias("country_original"),
                    region.alias("inferred_region")).distinct())


# --- contact data ----------------------------------------------------------------------

def fill_fax(suppliers: DataFrame, customers: DataFrame) -> DataFrame:
    sup = suppliers.filter(is_empty("fax")).select(
        F.lit("suppliers").alias("entity"), F.col("supplier_id").cast("string").alias("party_key"),
        "country", F.concat(fax_mask("country"), F.lit(" (Generated)")).alias("new_fax"),
        F.col("fax").alias("old_fax"))
    cus = (customers.filter(is_empty("fax")).select("customer_id", "country", "fax")
           .groupBy("customer_id", "country").agg(F.min("fax").alias("old_fax"))
           .select(F.lit("customers").alias("entity"), F.col("customer_id").alias("party_key"),
                   "country", F.concat(fax_mask("country"), F.lit(" (Auto-generated)")).alias("new_fax"),
                   "old_fax"))
    return sup.unionByName(cus).withColumn("synthetic", F.lit(True))


def company_slug(name: Column, key: Column) -> Column:
    cleaned = F.replace(F.replace(F.replace(F.lower(name), F.lit(" "), F.lit("")),
                                  F.lit("&"), F.lit("and")), F.lit("."), F.lit(""))
    return F.when(name.isNull(), F.concat(F.lit("supplier"), key.cast("string"))).otherwise(
        F.substring(cleaned, 1, 15))


def fill_homepage(suppliers: DataFrame) -> DataFrame:
    """Suppliers without a home page get http://www.<slug>.<domain>; the domain is
    fixed per supplier_id by a hash, so reruns agree."""
    domains = F.array(*[F.lit(d) for d in HOME_PAGE_DOMAINS])
    slug = company_slug(F.col("company_name"), F.col("supplier_id"))
    domain = F.element_at(domains, (F.pmod(F.xxhash64("supplier_id"), F.lit(len(HOME_PAGE_DOMAINS)))
                                    + 1).cast("int"))
    return suppliers.filter(is_empty("home_page")).select(
        "supplier_id", slug.alias("slug"),
        F.concat(F.lit("http://www."), slug, F.lit("."), domain).alias("home_page"),
        F.lit(True).alias("synthetic"), F.col("home_page").alias("old_home_page"))


# --- world data ------------------------------------------------------------------------

WAGE_TIERS = ((50_000, "0.0003"), (20_000, "0.0002"), (5_000, "0.0001"))


def impute_min_wage(country_facts: DataFrame) -> DataFrame:
    """Missing minimum wages from GDP tiers, rounded to cents on exact decimals."""
    gdp = clean_decimal("gdp")
    wage = clean_decimal("minimum_wage")
    tiers = None
    for floor_value, rate in WAGE_TIERS:
        step = F.round(gdp * F.lit(rate).cast("decimal(10,4)"), 2)
        tiers = (F.when(gdp > floor_value, step) if tiers is None
                 else tiers.when(gdp > floor_value, step))
    imputed = tiers.otherwise(F.lit(1).cast("decimal(3,2)"))
    return country_facts.filter(wage.isNull() & gdp.isNotNull()).select(
        "country", gdp.cast("double").alias("gdp"), imputed.cast("double").alias("minimum_wage"),
        F.col("minimum_wage").alias("old_minimum_wage"),
        imputed.cast("decimal(38,2)").cast("string").alias("_wage_text"))


# --- run-level views -------------------------------------------------------------------

def remediation_counts(spark: SparkSession, inverted: DataFrame, delta_customers: DataFrame,
                       delta_headers: DataFrame) -> DataFrame:
    """Counts of the gaps the repairs address (issue, count), plus 'total'."""
    inv = inverted.agg(F.count(F.lit(1)).alias("c")).select(F.lit("inverted_scd2").alias("issue"), "c")
    reg = delta_customers.agg(F.count_if(is_empty("region")).alias("c")).select(
        F.lit("empty_region").alias("issue"), "c")
    hdr = delta_headers.agg(F.count_if(F.col("ship_region").isNull()).alias("a"),
                            F.count_if(F.col("ship_postal_code").isNull()).alias("b"),
                            F.count_if(F.col("shipped_date").isNull()).alias("s"))
    ship = hdr.select(F.inline(F.array(
        F.struct(F.lit("null_ship_region").alias("issue"), F.col("a").alias("c")),
        F.struct(F.lit("null_ship_postal_code").alias("issue"), F.col("b").alias("c")),
        F.struct(F.lit("null_shipped_date").alias("issue"), F.col("s").alias("c")))))
    counts = inv.unionByName(reg).unionByName(ship)
    total = (counts.filter(F.col("issue") != "null_shipped_date")
             .agg(F.sum("c").alias("c")).select(F.lit("total").alias("issue"), "c"))
    return counts.unionByName(total).select("issue", F.col("c").cast("bigint").alias("count"))


def remediation_verify(counts: DataFrame) -> DataFrame:
    """Grade what the repairs left: inverted history fails, empty regions are partial,
    shipping gaps are informational; 'overall' fails only on inverted history."""
    def issue(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("issue") == name, F.col("count"))), F.lit(0))

    c = counts.agg(issue("inverted_scd2").alias("inv"), issue("empty_region").alias("reg"),
                   (issue("null_ship_region") + issue("null_ship_postal_code")).alias("gaps"))

    def row(check: str, status: Column, remaining: Column) -> Column:
        return F.struct(F.lit(check).alias("check"), status.alias("status"),
                        remaining.cast("bigint").alias("remaining"))

    inv, reg, gaps = F.col("inv"), F.col("reg"), F.col("gaps")
    return c.select(F.inline(F.array(
        row("inverted_scd2", F.when(inv > 0, "FAIL").otherwise("PASS"), inv),
        row("empty_region", F.when(reg > 0, "PARTIAL").otherwise("PASS"), reg),
        row("shipping_gaps", F.when(gaps > 0, "INFO").otherwise("PASS"), gaps),
        row("overall", F.when(inv > 0, "FAIL").otherwise("PASS"), inv))))


def remediation_report(audit_rows: DataFrame, baseline: int = ISSUE_BASELINE) -> DataFrame:
    spark = audit_rows.sparkSession
    cats = spark.createDataFrame([(c,) for c in CATEGORIES], "category string")
    per = audit_rows.groupBy("category").agg(F.count(F.lit(1)).alias("fixes"))
    rows = cats.join(per, "category", "left").select(
        "category", F.coalesce(F.col("fixes"), F.lit(0)).cast("bigint").alias("fixes"))
    summary = rows.agg(F.sum("fixes").alias("total"), F.count_if(F.col("fixes") > 0).alias("hit"))
    rate = F.lit(100.0) * F.col("hit") / F.lit(len(CATEGORIES))
    status = (F.when(F.col("total") == 0, "NO_ISSUES").when(rate >= 83, "SUCCESS")
              .when(rate >= 50, "PARTIAL_SUCCESS").otherwise("FAILED"))
    all_row = summary.select(F.lit("all").alias("category"), F.col("total").cast("bigint").alias("fixes"),
                             rate.alias("resolution_rate"), status.alias("status"),
                             (F.lit(100.0) * F.col("total") / F.lit(baseline)).alias("improvement"))
    per_rows = rows.select("category", "fixes", F.lit(None).cast("double").alias("resolution_rate"),
                           F.lit(None).cast("string").alias("status"),
                           F.lit(None).cast("double").alias("improvement"))
    return per_rows.unionByName(all_row)
