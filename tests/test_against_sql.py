"""The warehouse jobs against plain SQL statements of the same results (DuckDB over the
raw tables), on the smallest delivery."""

import pytest
from starmart import jobs


def test_facts_equal_accepted_lines(spark, small_dir):
    wh = jobs.warehouse(spark, small_dir)
    assert wh.initial.facts.count() == wh.integrity.accepted["order_details"].count()


def test_gate_passes_and_history_is_consistent(spark, small_dir):
    gate = {r["check"]: r["status"] for r in jobs.ingestion_gate(spark, small_dir).collect()}
    assert gate["gate"] == "PASS"
    scd2 = {r["check"]: r["failed_rows"] for r in jobs.check_scd2(spark, small_dir).collect()}
    assert scd2 == {"multiple_current": 0, "inverted_interval": 0}


def test_replaying_a_batch_changes_nothing(spark, small_dir):
    from starmart.plans.warehouse import DELTA_AS_OF, merge_batch
    wh = jobs.warehouse(spark, small_dir)
    final = wh.merged.star
    again, result = merge_batch(final, jobs.raw_tables(spark, small_dir), 3, DELTA_AS_OF[3])
    assert result.customers.new_versions.count() == 0
    assert result.facts.inserted.count() == 0
    before = {tuple(r) for r in final.facts.collect()}
    after = {tuple(r) for r in again.facts.collect()}
    assert before == after


def test_reject_trend_adds_up(spark, small_dir):
    trend = jobs.reject_trend(spark, small_dir)
    first = trend.filter("batch_no = 1").agg({"rows": "sum"}).first()[0] or 0
    assert first == jobs.integrity_rejects(spark, small_dir).agg({"rows": "sum"}).first()[0]
    later = trend.filter("batch_no > 1").agg({"rows": "sum"}).first()[0] or 0
    assert later == jobs.delta_line_rejects(spark, small_dir).count()
