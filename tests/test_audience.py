"""Laws of the plan queries, and the criteria one at a time."""

import pytest
from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.functions.criteria import CRITERIA, CRITERIA_CELLS
from leadlake.plans import audience as A
from leadlake.schemas import LEAD_COLUMNS, PLAN_COLUMNS
from leadlake.sources.tables import read_table
from tests.conftest import data_dir


def _lead(**cells):
    base = {c: None for c in LEAD_COLUMNS}
    base.update(isblack="N", isptninput="N", string1="N", downstate="0", zyoutdate=None)
    base.update(cells)
    return tuple(base[c] for c in LEAD_COLUMNS)


def _plan(code, **cells):
    base = {c: None for c in PLAN_COLUMNS}
    base["downplancode"] = code
    base.update(cells)
    return tuple(base[c] for c in PLAN_COLUMNS)


def _frames(spark, leads, plans):
    ls = ", ".join(f"{c} string" for c in LEAD_COLUMNS)
    ps = ", ".join(f"{c} string" for c in PLAN_COLUMNS)
    return spark.createDataFrame(leads, ls), spark.createDataFrame(plans, ps)


def test_each_criterion_alone(spark):
    leads, plans = [], []
    for i, (pc, lc) in enumerate(CRITERIA):
        plans.append(_plan(f"P{i:02d}", **{pc: f"v{i}"}))
        leads.append(_lead(id=f"hit{i}", **{lc: f"v{i}"}))
        leads.append(_lead(id=f"case{i}", **{lc: f"V{i}"}))
        leads.append(_lead(id=f"pad{i}", **{lc: f" v{i}"}))
    l, p = _frames(spark, leads, plans)
    got = {r.downplancode: r.n_leads for r in A.plan_audience_counts(l, p).collect()}
    for i, (pc, lc) in enumerate(CRITERIA):
        # string9 drives two rules (string7 and string9 must both hold it); any
        # isptninput other than exactly N makes the lead ineligible.
        expected = 0 if pc in ("string9", "isptninput") else 1
        assert got[f"P{i:02d}"] == expected, pc


def test_eligibility_flags_and_nulls(spark):
    leads = [
        _lead(id="ok"),
        _lead(id="black", isblack="Y"),
        _lead(id="null_flag", isblack=None),
        _lead(id="lower", string1="n"),
        _lead(id="padded", isptninput=" N"),
        _lead(id="sent", downstate="1"),
        _lead(id="exited", zyoutdate="2026-01-01"),
        _lead(id="empty_exit", zyoutdate=""),
    ]
    l, p = _frames(spark, leads, [_plan("P")])
    assert [r.id for r in A.eligible_leads(l).collect()] == ["ok"]
    reasons = {r.reason: (r.n_leads, r.n_only) for r in A.ineligible_reason_counts(l).collect()}
    assert reasons == {"isblack": (2, 2), "isptninput": (1, 1), "string1": (1, 1), "downstate": (1, 1), "zyoutdate": (2, 2)}


def test_empty_string_and_null_lead_values(spark):
    leads = [_lead(id="a", comcode=""), _lead(id="b", comcode=None), _lead(id="c", comcode="x")]
    l, p = _frames(spark, leads, [_plan("E", comcode=""), _plan("N"), _plan("S", comcode="1 or 1=1")])
    got = {r.downplancode: r.n_leads for r in A.plan_audience_counts(l, p).collect()}
    assert got == {"E": 1, "N": 3, "S": 0}


def test_single_plan_count_equals_all_plan_counts(spark):
    d = data_dir("odd")
    counts = {r.downplancode: r.n_leads for r in jobs.plan_audience_counts(spark, d).collect()}
    for code in sorted(counts)[:: max(1, len(counts) // 12)]:
        assert jobs.plan_audience_count(spark, d, code).collect()[0].n_leads == counts[code]
        assert jobs.plan_audience_leads(spark, d, code).count() == counts[code]


def test_unknown_plan_is_refused(spark):
    d = data_dir("sf0.001")
    with pytest.raises(A.UnknownPlanError):
        jobs.plan_audience_count(spark, d, "no such plan")
    assert jobs.plan_lookup(spark, d, "no such plan").count() == 0


def test_adding_a_criterion_never_raises_a_count(spark):
    d = data_dir("sf0.01")
    leads = read_table(spark, d, "dp_list_cust")
    plans = read_table(spark, d, "dp_down_plan")
    before = {r.downplancode: r.n_leads for r in A.plan_audience_counts(leads, plans).collect()}
    tighter = plans.withColumn("infotype", F.coalesce(F.col("infotype"), F.lit("01")))
    after = {r.downplancode: r.n_leads for r in A.plan_audience_counts(leads, tighter).collect()}
    assert all(after[k] <= before[k] for k in before)


def test_shuffle_join_fallback_agrees_with_broadcast(spark):
    d = data_dir("sf0.01")
    leads = read_table(spark, d, "dp_list_cust")
    plans = read_table(spark, d, "dp_down_plan")
    a = sorted(tuple(r) for r in A.plan_matches(leads, plans).collect())
    b = sorted(tuple(r) for r in A.plan_matches(leads, plans, max_broadcast_plans=0).collect())
    assert a == b


def test_plan_counts_laws(spark):
    d = data_dir("odd")
    counts = {r.downplancode: r.n_leads for r in jobs.plan_audience_counts(spark, d).collect()}
    per_lead = jobs.lead_plan_match_counts(spark, d).agg(F.sum("n_plans")).collect()[0][0]
    assert per_lead == sum(counts.values())
    pairs = jobs.all_plan_audience_leads(spark, d).groupBy("downplancode").count().collect()
    assert {r.downplancode: r["count"] for r in pairs} == {k: v for k, v in counts.items() if v > 0}
    prov = jobs.plan_audience_by_province(spark, d).groupBy("downplancode").agg(F.sum("n_leads").alias("n")).collect()
    assert {r.downplancode: r.n for r in prov} == {k: v for k, v in counts.items() if v > 0}


def test_approximate_counts_within_bounds(spark):
    d = data_dir("sf0.01")
    leads = read_table(spark, d, "dp_list_cust")
    plans = read_table(spark, d, "dp_down_plan")
    exact = {r.downplancode: r.n_leads for r in A.plan_audience_counts(leads, plans).collect()}
    # A small sample target forces the sampled path on this table.
    est = {r.downplancode: r.n_leads_est for r in A.approx_plan_audience_counts(leads, plans, fraction=0.01).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 20), k


def test_active_criteria(spark):
    l, p = _frames(spark, [], [_plan("A", string9="1", labelfor="", isptninput="Y"), _plan("B")])
    rows = {r.downplancode: r for r in A.plan_active_criteria(p).collect()}
    assert rows["A"].criteria == ["isptninput", "labelfor", "string9"]
    assert rows["A"].n_rules == 4 and rows["A"].contradicts is True
    assert rows["B"].criteria == [] and rows["B"].n_rules == 0 and rows["B"].contradicts is False
    assert len(CRITERIA_CELLS) == 19
