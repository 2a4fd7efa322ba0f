"""The legacy geography lookup, whose result grows with the square of a much-used address."""

import pytest

from starmart.operators import facts as facts_ops


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("wide_from", [2, 1000])
def test_fan_out_multiplies_last_and_deals_wide_places(spark, monkeypatch, wide_from):
    monkeypatch.setattr(facts_ops, "WIDE_PLACE", wide_from)
    geography = spark.createDataFrame(
        [(1, "1 St", "City", "Spain"), (2, "1 St", "City", "Spain"), (3, "2 St", "City", "Spain"), (4, None, "City", "Spain")],
        "geography_sk long, address string, city string, country string")
    facts = spark.createDataFrame([(1, 10, 1), (1, 11, 1), (2, 10, 3), (3, 10, None)], "order_id long, product_id long, place long")
    found = facts_ops.fan_out_places(facts, geography)
    rows = sorted((r.order_id, r.product_id, r.geography_sk or 0) for r in found.collect())
    assert rows == [(1, 10, 1), (1, 10, 2), (1, 11, 1), (1, 11, 2), (2, 10, 3), (3, 10, 0)]
    plan = _plan(facts_ops.fan_out_places(facts, geography))
    assert "Exchange" not in plan[:plan.index("Join")]  # nothing is shuffled once it has been multiplied
