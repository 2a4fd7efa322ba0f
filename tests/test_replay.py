"""Replay of rejected order lines against plain Python, and a second run."""

import datetime as dt

from starmart import jobs
from starmart.plans.ledger import Ledger
from starmart.plans.replay import replay_rejected_lines


def rank(row, columns):
    return [(row[c] is not None, row[c] if row[c] is not None else 0) for c in columns]


def readable(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S.%f" if " " in (text or "") else "%Y-%m-%d")
    except ValueError:
        return None


def test_replay_adds_what_a_plain_version_does_and_only_once(spark, small_dir):
    loaded, raw = jobs.warehouse(spark, small_dir), jobs.raw_tables(spark, small_dir)
    star, rejects = loaded.merged.star, jobs.delta_line_rejects(spark, small_dir)
    current = {r["customer_id"] for r in star.dims["dim_customer"].where("is_current").collect()}
    products = {r["product_id"] for r in star.dims["dim_product"].collect()}
    facts = {(r["order_id"], r["product_id"]) for r in star.facts.collect()}
    waiting = {(r["order_id"], r["product_id"]) for r in rejects.collect()} - facts
    headers, lines = {}, {}
    for r in raw["order_headers"].collect():
        columns = ["batch_no", *(c for c in r.asDict() if c != "batch_no")]
        if r["order_id"] not in headers or rank(r, columns) > rank(headers[r["order_id"]], columns):
            headers[r["order_id"]] = r
    for r in raw["order_details"].collect():
        key, columns = (r["order_id"], r["product_id"]), ["batch_no", "quantity", "unit_price", "discount"]
        if key in waiting and (key not in lines or rank(r, columns) > rank(lines[key], columns)):
            lines[key] = r
    expected = set()
    for (order, product), line in lines.items():
        header = headers.get(order)
        day = header and readable(header["order_date"])
        if day and header["customer_id"] in current and product in products:
            expected.add((order, product, line["batch_no"], header["customer_id"], int(day.strftime("%Y%m%d")), line["quantity"]))

    ledger = Ledger(loaded.store).branch("replay-test/ledger")
    added = replay_rejected_lines(spark, raw, ledger, star, rejects)
    assert {tuple(r)[:6] for r in added.collect()} == expected and expected
    judged = [n for n in loaded.store.written if n.endswith("/lines_to_judge")]  # found once, then read
    assert {(r["order_id"], r["product_id"]) for r in loaded.store.get(judged[0]).collect()} == waiting
    assert ledger.current()["fact_sales"].count() == len(facts) + len(expected)
    left = ledger.current()["waiting_lines"].collect()
    assert {(r["order_id"], r["product_id"]) for r in left} == set(lines) - {e[:2] for e in expected}
    assert all(r["reason"] for r in left)
    assert ledger.current()["dim_date"].count() > star.dims["dim_date"].count()

    assert replay_rejected_lines(spark, raw, ledger, star, rejects).count() == 0
    assert ledger.current()["fact_sales"].count() == len(facts) + len(expected)
    assert Ledger(loaded.store).current()["fact_sales"].count() == len(facts)
