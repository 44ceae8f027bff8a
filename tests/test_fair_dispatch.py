"""Leads shared out among competing plans: the laws of a fair hand-out, checked lead by lead."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from leadlake import jobs
from leadlake.plans import fair_dispatch as E
from tests.conftest import data_dir


def limit(text):
    if text is None:
        return float("inf")
    return int(text) if text and text.isascii() and text.isdigit() else 0


def check(given, fits, limits):
    """``given`` is lead to plan, ``fits`` lead to plans."""
    totals = Counter(given.values())
    assert all(totals[p] <= limits[p] for p in totals)
    for lead, plans in fits.items():
        open_ = [p for p in plans if totals[p] < limits[p]]
        if lead not in given:
            assert not open_
            continue
        mine = totals[given[lead]]
        assert given[lead] in plans
        assert not any(mine - totals[p] >= 2 and mine - totals[p] > 0.1 * mine for p in open_)
    assert set(given) <= set(fits)


@pytest.mark.parametrize("folder, task_sets", [("odd", 50_000), ("sf0.01", 50_000), ("sf0.01", 300)])
def test_assignments_are_fair(spark, folder, task_sets):
    d = data_dir(folder)
    fits = defaultdict(set)
    for r in jobs.all_plan_audience_leads(spark, d).collect():
        fits[r.id].add(r.downplancode)
    limits = {r["downplancode"]: limit(r["downcount"]) for r in pq.read_table(f"{d}/dp_down_plan.parquet").to_pylist()}
    leads, plans = jobs._leads(spark, d), jobs._plans(spark, d)
    rows = E.dispatch_assignments(leads, plans, task_sets).collect()
    given = {r.id: r.downplancode for r in rows}
    assert len(given) == len(rows) > 0
    check(given, fits, limits)


def test_leads_are_given_out_once(spark):
    d = data_dir("sf0.001")
    leads, plans = jobs._leads(spark, d), jobs._plans(spark, d)
    given = jobs.plan_dispatch_assignments(spark, d)
    pool = E.dispatched_pool(leads, given)
    ids = {r.id for r in given.collect()}
    before = {r.id: r.asDict() for r in leads.collect()}
    after = {r.id: r.asDict() for r in pool.collect()}
    assert after == {i: r | ({"downstate": "1"} if i in ids else {}) for i, r in before.items()}
    assert not ids & {r.id for r in E.dispatch_assignments(pool, plans).collect()}


def test_levels():
    rng = np.random.default_rng(6)
    for _ in range(500):
        k = rng.integers(1, 6)
        others, limits, n = rng.integers(0, 20, k), rng.integers(0, 25, k), int(rng.integers(0, 60))
        expected, totals = np.zeros(k, int), others.copy()
        for _ in range(n):
            open_ = np.flatnonzero(totals < limits)
            if len(open_):
                best = open_[np.argmin(totals[open_])]
                expected[best] += 1
                totals[best] += 1
        got = E.fill_level(others, limits, n)
        assert got.sum() == expected.sum()
        assert sorted(others + got) == sorted(totals)
