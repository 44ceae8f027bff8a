"""Estimated audiences of draft plans against exact counts."""

import pytest

from leadlake import jobs
from leadlake.plans import draft_audience as Q
from tests.conftest import data_dir


@pytest.mark.parametrize("folder, bits", [("odd", 16), ("sf0.1", 13)])
def test_estimates_keep_their_error(spark, folder, bits):
    d = data_dir(folder)
    leads, plans = jobs._leads(spark, d), jobs._plans(spark, d)
    exact = {r.downplancode: r.n_leads for r in jobs.plan_audience_counts(spark, d).collect()}
    rows = Q.draft_audiences(Q.criterion_sketches(leads, bits), leads, plans, bits, rel_error=0.1).collect()
    assert {r.downplancode for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        n = exact[r.downplancode]
        assert abs(r.n_leads_est - n) <= (0 if r.counted else max(0.1 * n, 20))
    assert not all(r.counted for r in rows)
    if bits == 16:
        # Sketches that hold all leads are exact.
        assert all(r.n_leads_est == exact[r.downplancode] and not r.counted for r in rows)
