"""Reports over the current records, and jobs on small rows, against plain Python."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.plans import audience as A
from leadlake.plans import records as R
from leadlake.plans import uploads as U
from leadlake.schemas import LEAD_COLUMNS, PLAN_COLUMNS, TOPICS
from tests.brute import contract_error, distinct_messages, final_table, read_log
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def current():
    """The current records of every topic; sales leads start from their base table."""
    folder = data_dir("odd")
    log = read_log(folder)
    tables = {t: {k: rec for k, (_, rec) in final_table(log, t).items()} for t in TOPICS}
    base = {r["id"]: r for r in pq.read_table(f"{folder}/xiaoshou_base.parquet").to_pylist()}
    tables["xiaoshou"] = base | tables["xiaoshou"]
    return {t: list(rows.values()) for t, rows in tables.items()}


def _counts(rows, *fields):
    return Counter(tuple(r[f] for f in fields) for r in rows)


def test_counts_of_current_records(spark, current):
    d = data_dir("odd")
    got = {tuple(r)[:2]: r.n_leads for r in jobs.xiaoshou_current_by_source(spark, d).collect()}
    assert got == _counts(current["xiaoshou"], "shujulaiyuan", "yewumoshi")
    got = {tuple(r)[:3]: r.n_plans for r in jobs.jihua_current_by_month(spark, d).collect()}
    assert got == _counts(current["jihua"], "huodongyue", "xiafasheng", "xiafafangshi")


def test_giveaway_leads_by_city(spark, current):
    phones = defaultdict(set)
    for r in current["zengxian"]:
        phones[r["dataprovince"], r["datacity"]].add(r["phone"])
    n = _counts(current["zengxian"], "dataprovince", "datacity")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.zengxian_current_by_city(spark, data_dir("odd")).collect()}
    assert got == {k: (n[k], len(v - {None})) for k, v in phones.items()}


def test_phones_in_both_lead_tables(spark, current):
    gifts, sales = _counts(current["zengxian"], "phone"), _counts(current["xiaoshou"], "shoujihaoma")
    got = {(r.phone,): (r.n_zengxian, r.n_xiaoshou) for r in jobs.phone_overlap_zengxian_xiaoshou(spark, data_dir("odd")).collect()}
    assert got == {k: (gifts[k], sales[k]) for k in gifts.keys() & sales.keys() if k != (None,)}


def test_strategy_quantities_by_month(spark, current):
    expected = defaultdict(lambda: [0, 0, 0])
    for r in current["celue"]:
        quantity = r["xiafaliang"]
        plain = bool(quantity) and quantity.isascii() and quantity.isdigit()
        sums = expected[r["huodongyue"], r["xiafasheng"]]
        sums[0] += 1
        sums[1] += int(quantity) if plain else 0
        sums[2] += not plain
    got = {tuple(r)[:2]: list(r)[2:] for r in jobs.celue_monthly_dispatch(spark, data_dir("odd")).collect()}
    assert got == expected


def test_estimated_phones_by_city(spark):
    phones = defaultdict(set)
    for r in pq.read_table(f"{data_dir('sf0.01')}/dp_list_cust.parquet").to_pylist():
        phones[r["dataprovince"], r["datacity"]].add(r["phone"])
    got = {tuple(r)[:2]: r.n_phones_est for r in jobs.approx_distinct_phones_by_city(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == phones.keys()
    assert all(abs(got[k] - len(v - {None})) <= max(2, 0.05 * len(v)) for k, v in phones.items())


def test_fail_fast_stops_topics_with_invalid_messages(spark):
    bad = {t for (t, *_), r in distinct_messages(read_log(data_dir("odd"))).items() if contract_error(t, r["value"])}
    rows = jobs.ingest_fail_fast(spark, data_dir("odd")).collect()
    assert {r.topic for r in rows} == set(TOPICS)
    assert {r.topic for r in rows if r.stopped} == bad
    assert all(r.n_rows == 0 and r.error for r in rows if r.stopped)


def _strings(spark, columns, rows):
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def test_leads_without_a_plan(spark):
    fit = {"isblack": "N", "isptninput": "N", "string1": "N", "downstate": "0"}
    leads = _strings(spark, LEAD_COLUMNS, [
        fit | {"id": "1", "datacity": "x"}, fit | {"id": "2", "datacity": "y"}, fit | {"id": "3"}, {"id": "4"},
    ])
    plans = _strings(spark, PLAN_COLUMNS, [{"downplancode": "a", "datacity": "x"}, {"downplancode": "b", "datacity": "x", "comcode": "9"}])
    assert {r.id for r in A.unmatched_eligible_leads(leads, plans).collect()} == {"2", "3"}
    assert {tuple(r) for r in A.lead_plan_match_counts(leads, plans).collect()} == {("1", 1), ("2", 0), ("3", 0)}
    assert {r.id for r in A.unmatched_eligible_leads(leads, plans.limit(0)).collect()} == {"1", "2", "3"}


def test_phones_twice_in_one_batch(spark):
    rows = [("g", 1, "10"), ("g", 1, "10"), ("g", 4, "10"), ("g", 2, "11"), ("h", 3, "10"), ("g", 5, None), ("g", 6, None)]
    lines = spark.createDataFrame(rows, "guidenum string, line_no long, mphone string")
    assert [tuple(r) for r in U.upload_lines_duplicate_phones(lines).collect()] == [("g", "10", 2, 1, 4)]


def test_one_upload_batch(spark):
    d = data_dir("odd")
    for job in (jobs.upload_batch_count, jobs.upload_batch_lookup, jobs.upload_batch_route, jobs.batch_field_layout):
        every = job(spark, d)
        number = every.agg(F.min("guidenum")).first()[0]
        expected = {tuple(r) for r in every.where(F.col("guidenum") == number).collect()}
        assert {tuple(r) for r in job(spark, d, guidenum=number).collect()} == expected


def test_quantities_of_any_length(spark):
    quantities = {"a": ["7", "0" * 40 + "5", " 4", None], "b": ["9" * 20], "c": ["9" * 40, "1"], "d": ["x"], "e": ["9" * 18] * 3}
    rows = [(month, None, q) for month, texts in quantities.items() for q in texts]
    got = R.celue_monthly_dispatch(spark.createDataFrame(rows, "huodongyue string, xiafasheng string, xiafaliang string"))
    assert {r.huodongyue: tuple(r)[2:] for r in got.collect()} == {
        "a": (4, 12, 2), "b": (1, None, 0), "c": (2, None, 0), "d": (1, 0, 1), "e": (3, 3 * (10**18 - 1), 0),
    }
