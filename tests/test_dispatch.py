"""Split plan quantities, capped plan lists and timed strategies."""

from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.plans import audience as A
from leadlake.plans import dispatch as D
from leadlake.schemas import TOPIC_FIELDS
from leadlake.sources.tables import read_table
from tests.conftest import data_dir


def _jihua(spark, rows):
    fields = TOPIC_FIELDS["jihua"]
    full = []
    for r in rows:
        base = {f: None for f in fields}
        base.update(r)
        full.append(tuple(base[f] for f in fields))
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in fields))


def test_split_parts_sum_to_quantity(spark):
    df = _jihua(spark, [
        {"id": "a", "shifouchaijie": "是", "chaijiefenshu": "3", "xiafaliang": "10"},
        {"id": "b", "shifouchaijie": "否", "chaijiefenshu": "3", "xiafaliang": "10"},
        {"id": "c", "shifouchaijie": "Y", "chaijiefenshu": "0", "xiafaliang": "7"},
        {"id": "d", "shifouchaijie": "是", "chaijiefenshu": " 2", "xiafaliang": "7"},
        {"id": "e", "shifouchaijie": "是", "chaijiefenshu": "4", "xiafaliang": "450条"},
        {"id": "f", "shifouchaijie": "是", "chaijiefenshu": "3000000000", "xiafaliang": "5"},
    ])
    rows = D.jihua_split_dispatch(df).collect()
    parts = defaultdict(list)
    for r in rows:
        parts[r.id].append((r.first_part, r.n_with_size, r.part_quantity))
    assert sorted(parts["a"]) == [(1, 1, 4), (2, 2, 3)]
    assert parts["b"] == [(1, 1, 10)] and parts["c"] == [(1, 1, 7)] and parts["d"] == [(1, 1, 7)]
    assert parts["e"] == [(1, 4, None)]
    assert sorted(parts["f"]) == [(1, 5, 1), (6, 2999999995, 0)]


def test_capped_lists_take_the_lowest_ids(spark):
    d = data_dir("sf0.01")
    leads = read_table(spark, d, "dp_list_cust")
    plans = read_table(spark, d, "dp_down_plan")
    as_of = date(2026, 11, 1)
    got = defaultdict(list)
    for r in D.plan_dispatch_capped(leads, plans, as_of).collect():
        got[r.downplancode].append(r.id)
    full = defaultdict(list)
    for r in A.plan_matches(leads, plans, ["id"]).collect():
        full[r.downplancode].append(r.id)
    for p in plans.collect():
        lo = p.smakedate if p.smakedate and len(p.smakedate) == 10 else None
        hi = p.emakedate if p.emakedate and len(p.emakedate) == 10 else None
        active = (lo is None or lo <= "2026-11-01") and (hi is None or "2026-11-01" <= hi)
        cap = int(p.downcount) if p.downcount and p.downcount.isdigit() else None
        expected = sorted(full[p.downplancode]) if active else []
        if cap is not None:
            expected = expected[:cap]
        assert sorted(got[p.downplancode]) == expected, p.downplancode


def test_timer_times(spark):
    times = spark.createDataFrame([("09:00",), ("0 30 13 * * ?",), ("每日",), ("9:00",), (None,)], "t string")
    secs = [r.s for r in times.select(D.timer_time(F.col("t")).alias("s")).collect()]
    assert secs == [9 * 3600, 13 * 3600 + 30 * 60, 0, None, None]
