"""The warehouse jobs: initial star load from batch 1 and the merge of delta batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims_ops
from starmart.operators.facts import fact_sales
from starmart.operators.integrity import IntegrityResult, integrity_split
from starmart.operators.merge import (CustomerMerge, FactMerge, apply_customer_batch,
                                      apply_fact_batch, delta_customers, delta_order_headers,
                                      delta_order_lines)
from starmart.plans.ledger import Ledger
from starmart.plans.parallel import in_parallel
from starmart.sources.raw import first_batch_view

LOAD_DATE = dt.date(2024, 7, 1)
DELTA_AS_OF = {2: dt.date(2024, 10, 1), 3: dt.date(2025, 1, 1)}

DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_employee", "dim_geography",
              "dim_shipper")


@dataclass
class Star:
    """Dimensions and facts (facts keep decimal money columns)."""
    dims: dict[str, DataFrame]
    facts: DataFrame

    def current_dims(self) -> dict[str, DataFrame]:
        out = dict(self.dims)
        out["dim_customer"] = self.dims["dim_customer"].filter(F.col("is_current"))
        return out


@dataclass
class BatchResult:
    batch_no: int
    customers: CustomerMerge
    facts: FactMerge


@dataclass
class MergedWarehouse:
    star: Star
    batches: list[BatchResult] = field(default_factory=list)


def integrity_layer(raw: Mapping[str, DataFrame], persist=None) -> IntegrityResult:
    """The integrity split of delivery batch 1."""
    return integrity_split(first_batch_view(raw, 1), persist)


def build_star(accepted: Mapping[str, DataFrame], load_date: dt.date = LOAD_DATE,
               persist=None) -> Star:
    """Six dimensions and the fact table from the accepted integrity layer.

    ``persist(name, df) -> df``, when given, writes each dimension before the facts
    are built from it.
    """
    dims = {
        "dim_date": dims_ops.dim_date(accepted["order_headers"]),
        "dim_customer": dims_ops.dim_customer_initial(accepted["customers"], load_date),
        "dim_product": dims_ops.dim_product(accepted["products"], accepted["categories"],
                                            accepted["suppliers"]),
        "dim_employee": dims_ops.dim_employee(accepted["employees"]),
        "dim_geography": dims_ops.dim_geography(accepted),
        "dim_shipper": dims_ops.dim_shipper(accepted["shippers"]),
    }
    if persist is not None:
        dims = in_parallel({name: (lambda n=name, df=df: persist(n, df)) for name, df in dims.items()})
    facts = fact_sales(accepted["order_details"], accepted["order_headers"], dims, listed=True)
    if persist is not None:
        facts = persist("fact_sales", facts)
    return Star(dims, facts)


def current_star(ledger: Ledger, initial: Star) -> Star:
    """``initial`` with the tables that the ledger lists as current."""
    tables = ledger.current()
    return Star({name: tables.get(name, df) for name, df in initial.dims.items()}, tables.get("fact_sales", initial.facts))


def merge_batch(star: Star, raw: Mapping[str, DataFrame], batch_no: int,
                as_of: dt.date, persist=None) -> tuple[Star, BatchResult]:
    """Apply one delta batch: customer history first, then fact updates and inserts.

    With ``persist``, the new customer dimension is written before the facts use it.
    """
    delta = delta_customers(raw["customers"], batch_no)
    top = star.dims["dim_customer"].agg(F.max("customer_sk")).first()[0] or 0
    customers = apply_customer_batch(star.dims["dim_customer"], delta, as_of, int(top))
    if persist is not None:
        customers.new_versions = persist(f"batch_{batch_no}/customer_versions_added",
                                         customers.new_versions)
        customers.dim_customer = persist(f"batch_{batch_no}/dim_customer",
                                         customers.dim_customer)
    dims = dict(star.dims)
    dims["dim_customer"] = customers.dim_customer
    lookup_dims = dict(dims)
    lookup_dims["dim_customer"] = customers.dim_customer.filter(F.col("is_current"))
    facts = apply_fact_batch(star.facts, delta_order_lines(raw["order_details"], batch_no),
                             delta_order_headers(raw["order_headers"], batch_no), lookup_dims,
                             batch_no,
                             None if persist is None else
                             (lambda name, df: persist(f"batch_{batch_no}/{name}", df)))
    return Star(dims, facts.facts), BatchResult(batch_no, customers, facts)


def merge_batches(star: Star, raw: Mapping[str, DataFrame],
                  as_of: Mapping[int, dt.date] = DELTA_AS_OF, store=None) -> MergedWarehouse:
    """Apply the delta batches in order.  With a store, each batch's dimension and
    facts are written (new folders beside the old) and become current together before the
    next batch starts."""
    merged = MergedWarehouse(star)
    ledger = Ledger(store) if store is not None else None
    persist = store.put if store is not None else None
    for batch_no in sorted(as_of):
        star, result = merge_batch(star, raw, batch_no, as_of[batch_no], persist)
        if store is not None:
            outputs = {"fact_sales": star.facts, "facts_updated": result.facts.updated,
                       "facts_inserted": result.facts.inserted,
                       "line_rejects": result.facts.rejects}
            written = in_parallel({
                name: (lambda n=name, df=df: store.put(f"batch_{batch_no}/{n}", df))
                for name, df in outputs.items()})
            result.facts.updated = written["facts_updated"]
            result.facts.inserted = written["facts_inserted"]
            result.facts.rejects = written["line_rejects"]
            star = Star(star.dims, written["fact_sales"])
            if not ledger.applied(batch_no):
                ledger.commit(batch_no, {name: f"batch_{batch_no}/{name}" for name in ("dim_customer", "fact_sales")})
        merged.star = star
        merged.batches.append(result)
    return merged


def stored_star(accepted: Mapping[str, DataFrame], store, load_date: dt.date = LOAD_DATE) -> Star:
    """Build and write the star schema, each table once, under ``initial/``."""
    return build_star(accepted, load_date, lambda name, df: store.put(f"initial/{name}", df))


def stored_integrity(raw: Mapping[str, DataFrame], store) -> IntegrityResult:
    """Split batch 1 and write accepted and rejected rows under ``integrity/``."""
    result = integrity_layer(raw, lambda name, df: store.put(f"integrity/{name}", df))
    return result
