"""Customer history, versions as of an order, remembered field changes, and what is left out,
against plain Python versions over whole deliveries."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from starmart import jobs
from starmart.functions.geo import COUNTRY_STANDARD_NAMES
from starmart.specs import TRACKED_CUSTOMER_COLUMNS


def day_of(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d\.\d{3})?", text or ""):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def lowest_null(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def history_by_hand(rows):
    standing = {}
    for row in rows:
        day = day_of(row["effective_date"])
        if day:
            at = (row["customer_id"], day)
            standing[at] = max(standing.get(at, row), row, key=lambda r: lowest_null(r.values()))
    versions, current = [], {}
    for (customer, day), row in sorted(standing.items()):
        state = tuple((COUNTRY_STANDARD_NAMES.get(row[c], row[c]) if c == "country" else row[c]) or ""
                      for c in TRACKED_CUSTOMER_COLUMNS)
        before = current.get(customer)
        if row["operation"] != "delete" and before and before["state"] == state:
            continue
        if before:
            before["to"] = day - dt.timedelta(days=1)
            del current[customer]
        if row["operation"] != "delete":
            current[customer] = {"id": customer, "from": day, "to": None, "state": state}
            versions.append(current[customer])
    return sorted((v["id"], v["from"], str(v["to"]), v["state"]) for v in versions)


def test_customer_history_matches_a_plain_version(spark, small_dir):
    changes = spark.read.parquet(f"{small_dir}/customer_changes.parquet")
    found = jobs.customer_change_history(spark, small_dir).collect()
    assert sorted((r["customer_id"], r["valid_from"], str(r["valid_to"]),
                   tuple(r[c] or "" for c in TRACKED_CUSTOMER_COLUMNS)) for r in found) == history_by_hand(
        [r.asDict() for r in changes.collect()])
    assert all(r["is_current"] == (r["valid_to"] is None) for r in found)


def test_facts_take_the_version_of_their_date(spark, small_dir):
    versions = defaultdict(list)
    for v in jobs.customer_change_history(spark, small_dir).collect():
        versions[v["customer_id"]].append(v)
    found = jobs.customer_version_as_of(spark, small_dir).collect()
    assert len(found) == jobs.incremental_warehouse_merge(spark, small_dir).count()
    for r in found:
        valid = [v for v in versions[r["customer_id"]] if r["order_date"] and v["valid_from"] <= r["order_date"]
                 and (v["valid_to"] is None or v["valid_to"] >= r["order_date"])]
        assert [r["version_from"]] == ([v["valid_from"] for v in valid] or [None])
    assert any(r["version_from"] for r in found)


def test_delivered_value_is_accounted_for(spark, small_dir):
    found = jobs.revenue_reconciliation(spark, small_dir).collect()
    lines = spark.read.parquet(f"{small_dir}/order_details.parquet")
    facts = jobs.incremental_warehouse_merge(spark, small_dir)
    assert sum(r["lines"] for r in found) == lines.select("order_id", "product_id").distinct().count()
    assert "unexplained" not in {r["outcome"] for r in found}
    loaded = [r for r in found if r["outcome"] == "loaded"]
    assert sum(r["lines"] for r in loaded) == facts.count()
    assert all(r["delivered_amount"] == r["loaded_amount"] for r in loaded)
    total = sum(Decimal(str(r["amount"] or 0)) for r in facts.collect())
    assert float(total) == pytest.approx(sum(r["loaded_amount"] for r in loaded))


def test_uncovered_territories_match_a_plain_version(spark, small_dir):
    employees = {r[0] for r in jobs.warehouse(spark, small_dir).integrity.accepted["employees"].select("employee_id").collect()}
    covered = {r["territory_id"] for r in spark.read.parquet(f"{small_dir}/employee_territories.parquet").collect()
               if r["employee_id"] in employees}
    expected = defaultdict(list)
    for r in spark.read.parquet(f"{small_dir}/territories.parquet").collect():
        expected[r["region_id"], r["region_description"]].append(r["territory_id"])
    found = {(r["region_id"], r["region_description"]): (r["territories"], r["uncovered"], r["uncovered_ids"])
             for r in jobs.uncovered_territories(spark, small_dir).collect()}
    assert found == {k: (len(ids), len(set(ids) - covered), ",".join(sorted(set(ids) - covered))) for k, ids in expected.items()}
