"""Merges of repaired batches: against plain Python, and stopped between dimension and facts."""

import datetime as dt

import pytest

from starmart import jobs
from starmart.functions.geo import COUNTRY_REGIONS, COUNTRY_STANDARD_NAMES
from starmart.plans.ledger import Ledger
from starmart.plans.repaired_merge import merge_repaired_batches
from starmart.plans.store import Store
from starmart.plans.warehouse import current_star
from starmart.session import new_workspace
from starmart.specs import CUSTOMER_COLUMNS, TRACKED_CUSTOMER_COLUMNS

COLUMNS = CUSTOMER_COLUMNS[:-2]


def plain_history(customers, first):
    """Versions after both batches, from rows of the customers table and the first versions."""
    versions = [dict(v, **{"valid_to": None}) for v in first]
    top = max(v["customer_sk"] for v in versions)
    for batch, as_of in ((2, dt.date(2024, 10, 1)), (3, dt.date(2025, 1, 1))):
        chosen = {}
        for row in customers:
            if row["batch_no"] == batch:
                new = dict(row, delivered=row["country"], country=COUNTRY_STANDARD_NAMES.get(row["country"], row["country"]))
                rank = [(new[c] is not None, new[c] or "") for c in CUSTOMER_COLUMNS]
                if row["customer_id"] not in chosen or rank > chosen[row["customer_id"]][0]:
                    chosen[row["customer_id"]] = (rank, new)
        for customer_id, (_, new) in sorted(chosen.items()):
            now = next((v for v in versions if v["customer_id"] == customer_id and v["is_current"]), None)
            if not new["region"]:
                new["region"] = dict(COUNTRY_REGIONS).get(new["delivered"], "Unknown Region")
                if now:
                    now["region"] = new["region"]
            if now and all((now[c] or "") == (new[c] or "") for c in TRACKED_CUSTOMER_COLUMNS):
                continue
            if now:
                now |= {"valid_to": as_of - dt.timedelta(1), "is_current": False}
            top += 1
            versions.append({c: new[c] for c in COLUMNS} | {
                "customer_sk": top, "valid_from": as_of, "valid_to": None, "is_current": True})
    return versions


def test_history_equals_plain_python_and_a_stop_changes_nothing(spark, small_dir):
    raw, loaded = jobs.raw_tables(spark, small_dir), jobs.warehouse(spark, small_dir)
    store = Store(spark, new_workspace(spark, "repaired"))
    ledger = Ledger(store, "repaired/ledger")

    class Stopped(Store):
        def put(self, name, df, partition_by=()):
            if name == "repaired/batch_3/fact_sales":
                raise RuntimeError("stopped before the facts")
            return super().put(name, df, partition_by)

    with pytest.raises(RuntimeError):
        merge_repaired_batches(spark, raw, Stopped(spark, store.root), loaded.initial)
    assert store.finished("repaired/batch_3/dim_customer") and [e["batch_no"] for e in ledger.entries()] == [2]
    between = current_star(ledger, loaded.initial)
    assert between.dims["dim_customer"].where("valid_from = '2025-01-01'").count() == 0

    final = merge_repaired_batches(spark, raw, store, loaded.initial)
    first = [r.asDict() for r in loaded.initial.dims["dim_customer"].collect()]
    expected = plain_history([r.asDict() for r in raw["customers"].collect()], first)
    fields = ["customer_sk", *COLUMNS, "valid_from", "valid_to", "is_current"]
    found = [tuple(r[c] for c in fields) for r in final.dims["dim_customer"].collect()]
    assert sorted(found) == sorted((tuple(v[c] for c in fields) for v in expected), key=lambda v: v[0])
    assert store.get("repaired/batch_2/audit").count() > 0
    events = store.get("mart/run_events")
    assert events.where("status = 'FAILED'").count() == 1 and events.where("status = 'SUCCEEDED'").count() == 2

    merge_repaired_batches(spark, raw, store, loaded.initial)
    assert len(ledger.entries()) == 2 and store.get("mart/run_events").count() == events.count()
