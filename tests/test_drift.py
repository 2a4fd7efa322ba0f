"""Drift of weekly indicators against a plain version, and on made-up histories."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from starmart import jobs
from starmart.operators.drift import shifts


def readable(text):
    for form in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text or "", form).date()
        except ValueError:
            pass


def likelihood(hits, rows):
    return sum(n * math.log(n / rows) for n in (hits, rows - hits) if n)


def plain_shifts(weeks):
    """weeks: (week, hits, rows) in order."""
    found, kept = [], []
    for week in weeks:
        kept.append(week)
        best = (12, None)
        total = [sum(w[k] for w in kept) for k in (1, 2)]
        for at in range(1, len(kept)):
            parts = [[sum(w[k] for w in part) for k in (1, 2)] for part in (kept[:at], kept[at:])]
            gain = sum(likelihood(*p) for p in parts) - likelihood(*total)
            if gain > best[0]:
                best = (gain, at, [h / n for h, n in parts])
        if best[1]:
            found.append((week[0], kept[best[1]][0], *best[2]))
            kept = kept[best[1]:]
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_equals_a_plain_version(spark, small_dir, scale):
    folder = small_dir.replace("sf0.001", scale)
    raw = jobs.raw_tables(spark, folder)
    counts, headers = defaultdict(lambda: [0, 0]), {}

    def count(indicator, day, hit):
        if day:
            week = counts[indicator, day - dt.timedelta(day.weekday())]
            week[0] += bool(hit)
            week[1] += 1

    columns = raw["order_headers"].columns
    for r in raw["order_headers"].collect():
        day = readable(r["order_date"])
        for name in set(columns) - {"order_id", "order_date", "batch_no"}:
            count(name, day, r[name] is None or isinstance(r[name], str) and not r[name].strip(" "))
        rank, key = [(r[c] is not None, r[c] if r[c] is not None else 0) for c in columns], (r["batch_no"], r["order_id"])
        if key not in headers or rank > headers[key][0]:
            headers[key] = (rank, day)
    for r in raw["order_details"].collect():
        day = headers.get((r["batch_no"], r["order_id"]), (None, None))[1]
        count("quantity<=0", day, r["quantity"] is not None and r["quantity"] <= 0)
        count("unit_price<0", day, r["unit_price"] is not None and r["unit_price"] < 0)
    expected = []
    for indicator in {k[0] for k in counts}:
        weeks = sorted((week, *n) for (name, week), n in counts.items() if name == indicator)
        expected += [(indicator, *found) for found in plain_shifts(weeks)]
    found = sorted(tuple(r) for r in jobs.indicator_drift(spark, folder).collect())
    assert [f[:3] for f in found] == [e[:3] for e in sorted(expected)]
    assert [f[3:] for f in found] == [pytest.approx(e[3:]) for e in sorted(expected)]


def test_a_planted_shift_is_dated_and_a_stable_history_is_quiet():
    rows = np.full(80, 100)
    steady = np.tile([3, 2, 4, 3], 20)
    assert shifts(steady, rows) == []
    risen = np.where(np.arange(80) < 50, steady, steady + 20)
    [(alarm, since, before, after)] = shifts(risen, rows)
    assert since == 50 and alarm <= 52 and before == pytest.approx(0.03, abs=0.002) and after > 0.2
    assert shifts(np.array([0, 100]), np.array([100, 100])) == [(1, 1, 0.0, 1.0)]
    assert shifts(np.array([], int), np.array([], int)) == []
