"""Incremental maintenance: type 2 customer history and fact upserts per delta batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.geo import standardize_country
from starmart.functions.money import AMOUNT, PRICE, RATE, line_amount
from starmart.operators.facts import FACT_COLUMNS, order_lookups
from starmart.operators.keys import assign_surrogate_keys, greatest_per_key, mark_near
from starmart.specs import CUSTOMER_COLUMNS, TRACKED_CUSTOMER_COLUMNS

DIM_CUSTOMER_COLUMNS = ("customer_sk",) + CUSTOMER_COLUMNS[:-2] + ("valid_from", "valid_to",
                                                                     "is_current")


def delta_customers(customers: DataFrame, batch_no: int) -> DataFrame:
    """One delivered row per customer_id of a batch, countries recoded; exact repeats
    count once and the greatest of differing rows (columns in table order) stands."""
    rows = (customers.filter(F.col("batch_no") == F.lit(batch_no))
            .filter(F.col("customer_id").isNotNull())
            .withColumn("country", standardize_country("country")))
    return greatest_per_key(rows, ["customer_id"])


def delta_order_headers(order_headers: DataFrame, batch_no: int) -> DataFrame:
    rows = (order_headers.filter(F.col("batch_no") == F.lit(batch_no))
            .filter(F.col("order_id").isNotNull()))
    # Headers are wide and few come twice, so only those that may are compared.
    repeated = rows.groupBy("order_id").count().where("count > 1")
    marked = mark_near(rows, repeated, ["order_id"])
    return (marked.where(~F.col("_near")).drop("_near")
            .unionByName(greatest_per_key(marked.where("_near").drop("_near"), ["order_id"])))


def delta_order_lines(order_details: DataFrame, batch_no: int) -> DataFrame:
    """One line per (order_id, product_id): the greatest by quantity, unit_price, discount."""
    rows = (order_details.filter(F.col("batch_no") == F.lit(batch_no))
            .filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()))
    return greatest_per_key(rows, ["order_id", "product_id"],
                            ["quantity", "unit_price", "discount"])


def _differs(a: str, b: str) -> F.Column:
    return F.coalesce(F.col(a), F.lit("")) != F.coalesce(F.col(b), F.lit(""))


def detect_changes(dim_customer: DataFrame, delta: DataFrame,
                   tracked: tuple[str, ...] = TRACKED_CUSTOMER_COLUMNS) -> DataFrame:
    """Current versions whose tracked attributes differ in the delta (NULL equals '').

    Returns customer_sk of the current version, the delta row's columns and
    ``changed_columns`` (names joined by ',').
    """
    current = dim_customer.filter(F.col("is_current")).select(
        "customer_sk", "customer_id", *[F.col(c).alias(f"_old_{c}") for c in tracked])
    joined = current.join(delta, "customer_id", "inner")
    names = F.concat_ws(",", *[F.when(_differs(f"_old_{c}", c), F.lit(c)) for c in tracked])
    return (joined.withColumn("changed_columns", names)
            .filter(F.col("changed_columns") != F.lit(""))
            .drop(*[f"_old_{c}" for c in tracked]))


@dataclass
class CustomerMerge:
    dim_customer: DataFrame
    changed: DataFrame       # customer_id, changed_columns
    new_versions: DataFrame  # the versions added, with ``kind`` 'changed' or 'new'


def apply_customer_batch(dim_customer: DataFrame, delta: DataFrame, as_of: dt.date,
                         start_key: int) -> CustomerMerge:
    """Close changed current versions the day before ``as_of`` and open new ones from
    ``as_of`` with all delta attributes; customers with no version at all get a first
    one.  New keys continue from ``start_key`` in customer_id order."""
    changed = detect_changes(dim_customer, delta)
    closing = changed.select(F.col("customer_sk").alias("_closing_sk"))
    closed = (dim_customer.join(closing, dim_customer["customer_sk"] == closing["_closing_sk"],
                                "left")
              .withColumn("_closes", F.col("_closing_sk").isNotNull())
              .withColumn("valid_to", F.when(F.col("_closes"), F.date_sub(F.lit(as_of), 1))
                          .otherwise(F.col("valid_to")))
              .withColumn("is_current", F.when(F.col("_closes"), F.lit(False))
                          .otherwise(F.col("is_current")))
              .select(*DIM_CUSTOMER_COLUMNS))
    known = dim_customer.select("customer_id").distinct()
    fresh = delta.join(known, "customer_id", "left_anti").withColumn("kind", F.lit("new"))
    revised = (changed.drop("customer_sk", "changed_columns")
               .withColumn("kind", F.lit("changed")))
    attrs = [c for c in CUSTOMER_COLUMNS if c not in ("phone", "fax")]
    incoming = fresh.select(*attrs, "kind").unionByName(revised.select(*attrs, "kind"))
    keyed = assign_surrogate_keys(incoming, ["customer_id"], "customer_sk", start=start_key)
    new_versions = keyed.select(
        "customer_sk", *attrs, F.lit(as_of).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"), "kind")
    merged = closed.unionByName(new_versions.drop("kind"))
    return CustomerMerge(merged, changed.select("customer_id", "changed_columns"), new_versions)


def judge_lines(candidates: DataFrame, headers: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Order lines with the dimension keys of their header, and in ``_reason`` why they can't be
    facts, or NULL. ``dims['dim_customer']`` holds the current versions."""
    lookups = order_lookups(headers, dims)
    calendar = dims["dim_date"].select(F.col("date_sk").alias("_cal_sk"))
    products = dims["dim_product"].select("product_id", "product_sk")
    checked = (candidates
               .join(products, "product_id", "left")
               .join(lookups.withColumn("_has_header", F.lit(True)), "order_id", "left")
               .join(calendar, F.col("date_sk") == F.col("_cal_sk"), "left"))
    reason = (F.when(F.col("_has_header").isNull(), F.lit("no_order_header"))
              .when(F.col("customer_sk").isNull(), F.lit("unknown_customer"))
              .when(F.col("product_sk").isNull(), F.lit("unknown_product"))
              .when(F.col("_cal_sk").isNull(), F.lit("date_outside_calendar")))
    return checked.withColumn("_reason", reason).drop("_has_header", "_cal_sk")


def as_new_facts(judged: DataFrame) -> DataFrame:
    """The fact rows of judged lines without a reason against them."""
    return judged.filter(F.col("_reason").isNull()).select(
        "order_id", "product_id", "customer_sk", "product_sk", "employee_sk", "date_sk",
        "geography_sk", "shipper_sk", F.col("unit_price").cast(PRICE).alias("unit_price"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("discount").cast(RATE).alias("discount"), "freight",
        line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias("amount"))


def marked_facts(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Facts with ``_near``: false if no line has their order."""
    return mark_near(facts, lines, ["order_id"])


@dataclass
class FactMerge:
    facts: DataFrame
    updated: DataFrame    # batch_no, order_id, product_id, unit_price, quantity, discount, amount
    inserted: DataFrame   # batch_no, order_id, product_id, customer_id, date_sk, quantity, amount
    rejects: DataFrame    # batch_no, order_id, product_id, reason
    changes: DataFrame    # date_sk, product_sk, geography_sk and by how much the amount changed


def apply_fact_batch(facts: DataFrame, lines: DataFrame, headers: DataFrame,
                     dims: Mapping[str, DataFrame], batch_no: int, persist=None) -> FactMerge:
    """Update facts whose key has a delta line; insert lines that are not facts yet
    when header, current customer, product and calendar day are known; list the rest.

    ``dims['dim_customer']`` holds the versions current after this batch's customer
    changes.  An incoming value replaces the stored one even when NULL.
    ``persist(name, df) -> df``, when given, writes the lines, their match with the facts and the
    judged candidates once, so that all that follows from them is read from one computation. Only facts of orders
    that the lines may touch are shuffled; the others are copied as they are.
    """
    if persist is not None:
        lines = persist("lines", lines)
    marked = marked_facts(facts, lines)
    untouched, facts = marked.where(~F.col("_near")), marked.where("_near").drop("_near")
    incoming = lines.select("order_id", "product_id",
                            F.col("unit_price").alias("_new_price"),
                            F.col("quantity").alias("_new_qty"),
                            F.col("discount").alias("_new_disc"),
                            F.lit(True).alias("_matched"))
    matched = facts.withColumn("_is_fact", F.lit(True)).join(incoming, ["order_id", "product_id"], "full")
    if persist is not None:
        matched = persist("matched_lines", matched)
    joined = matched.where("_is_fact")
    hit = F.col("_matched").isNotNull()
    new_price = F.col("_new_price").cast(PRICE)
    new_disc = F.col("_new_disc").cast(RATE)
    new_amount = line_amount(F.col("_new_price"), F.col("_new_qty"), F.col("_new_disc"))
    updated_facts = joined.select(
        "order_id", "product_id", "customer_sk", "product_sk", "employee_sk", "date_sk",
        "geography_sk", "shipper_sk",
        F.when(hit, new_price).otherwise(F.col("unit_price")).alias("unit_price"),
        F.when(hit, F.col("_new_qty").cast("bigint")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(hit, new_disc).otherwise(F.col("discount")).alias("discount"),
        "freight",
        F.when(hit, new_amount).otherwise(F.col("amount")).alias("amount"))
    updated = joined.where("_matched").select(
        F.lit(batch_no).alias("batch_no"), "order_id", "product_id",
        F.col("_new_price").cast("double").alias("unit_price"),
        F.col("_new_qty").cast("bigint").alias("quantity"),
        F.col("_new_disc").cast("double").alias("discount"),
        new_amount.cast("double").alias("amount"))

    candidates = matched.where("_is_fact IS NULL").select(
        "order_id", "product_id", F.col("_new_price").alias("unit_price"), F.col("_new_qty").alias("quantity"),
        F.col("_new_disc").alias("discount"))
    judged = judge_lines(candidates, headers, dims)
    if persist is not None:
        judged = persist("judged_lines", judged)
    rejects = judged.filter(F.col("_reason").isNotNull()).select(
        F.lit(batch_no).alias("batch_no"), "order_id", "product_id",
        F.col("_reason").alias("reason"))
    accepted = judged.filter(F.col("_reason").isNull()).withColumn(
        "amount", line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")))
    inserted = accepted.select(F.lit(batch_no).alias("batch_no"), "order_id", "product_id",
                               "customer_id", "date_sk", F.col("quantity").cast("bigint").alias("quantity"),
                               F.col("amount").cast("double").alias("amount"))
    sold = ["date_sk", "product_sk", "geography_sk"]
    none = F.lit(0).cast(AMOUNT)
    changes = (joined.where("_matched").select(*sold, (F.coalesce(new_amount, none) - F.coalesce("amount", none)).cast(AMOUNT).alias("amount"))
               .unionByName(as_new_facts(judged).select(*sold, F.coalesce("amount", none).cast(AMOUNT).alias("amount"))))
    merged = (untouched.select(*FACT_COLUMNS).unionByName(updated_facts.select(*FACT_COLUMNS))
              .unionByName(as_new_facts(judged).select(*FACT_COLUMNS)))
    return FactMerge(merged, updated, inserted, rejects, changes)
