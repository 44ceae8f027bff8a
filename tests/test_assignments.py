"""Leads given to timed strategies, against a run-by-run simulation."""

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from leadlake import jobs
from leadlake.plans import assignments as G
from leadlake.schemas import LEAD_COLUMNS, TOPIC_FIELDS
from tests.brute import final_table, read_log
from tests.conftest import data_dir

FREE = {"isblack": "N", "isptninput": "N", "string1": "N", "downstate": "0", "zyoutdate": None}


def _day(text):
    try:
        return date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def _digits(text):
    return bool(text) and text.isascii() and text.isdigit()


def _minute(timer):
    timer = timer or ""
    if len(timer) == 5 and timer[2] == ":":
        return int(timer[:2]) * 60 + int(timer[3:])
    parts = timer.split(" ")
    return int(parts[2]) * 60 + int(parts[1]) if len(parts) == 6 and parts[0] == "0" else 0


def simulate(strategies, leads):
    free = {}
    for r in sorted((r for r in leads if all(r[c] == v for c, v in FREE.items())), key=lambda r: r["id"]):
        free.setdefault(tuple(r[c] for c in G.FIT), []).append(r["id"])
    runs = []
    for s in strategies:
        first, last = _day(s["youxiaoqiqishi"]), _day(s["youxiaoqijiezhi"])
        if first and last and _digits(s["xiafaliang"]):
            p = s["youxianji"]
            rank = (0, 0) if p == "高" else (1, int(p)) if _digits(p) else (2, 0)
            for i in range((last - first).days + 1):
                runs.append((first + timedelta(i), _minute(s["dingshiqi"]), rank, s["id"], s))
    taken = {}
    for day, _, _, key, s in sorted(runs, key=lambda r: r[:4]):
        group = tuple(s[f] for f in G.FIT.values())
        left = free.get(group, []) if None not in group else []
        for lead in left[: int(s["xiafaliang"])]:
            taken[lead] = (key, day)
        del left[: int(s["xiafaliang"])]
    return taken


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_assignments_of_the_tables(spark, folder):
    d = data_dir(folder)
    strategies = [r for _, r in final_table(read_log(d), "celue").values()]
    expected = simulate(strategies, pq.read_table(f"{d}/dp_list_cust.parquet").to_pylist())
    rows = jobs.celue_timer_dispatch_assignments(spark, d).collect()
    assert len(rows) == len(expected)
    assert {r.id: (r.strategy_id, r.run_date) for r in rows} == expected
    taken = Counter(expected.values())
    for day in sorted({day for _, day in taken})[::40]:
        schedule = jobs.celue_timer_dispatch(spark, d, as_of=day).collect()
        assert {(r.id, day): r.n_dispatched for r in schedule if r.n_dispatched} == {k: n for k, n in taken.items() if k[1] == day}
        assert [r.run_at for r in schedule] == sorted(r.run_at for r in schedule)
        assert all(r.run_at.date() == day for r in schedule)


def test_strategies_compete_for_one_group(spark, monkeypatch):
    monkeypatch.setattr(G, "STRETCH", 3)
    place = {"infotype": "t", "dataprovince": "p", "datacity": "c"}
    leads = [dict.fromkeys(LEAD_COLUMNS) | FREE | place | {"id": f"{i:03d}"} for i in range(100)]
    leads.append(leads[0] | {"id": "no city", "datacity": None})
    fit = dict(zip(G.FIT.values(), place.values(), strict=True))

    def strategy(key, first, last, quantity, timer=None, priority=None):
        return dict.fromkeys(TOPIC_FIELDS["celue"]) | fit | {
            "id": key, "youxiaoqiqishi": first, "youxiaoqijiezhi": last, "xiafaliang": quantity,
            "dingshiqi": timer, "youxianji": priority,
        }

    strategies = [
        strategy("a", "2026-01-02", "9999-12-31", "7", "09:00", "10"),
        strategy("b", "2026-01-01", "2026-01-04", "4", "0 30 8 * * ?", "2"),
        strategy("c", "2026-01-02", "2026-01-03", "5", "09:00", "9"),
        strategy("d", "2026-01-03", "2026-01-03", "1", "09:00", "高"),
        strategy("e", "2026-01-03", "2026-01-03", "2", "每日", "low"),
        strategy("f", "2026-01-05", "2026-01-04", "50"),
        strategy("g", "2026-02-30", "2026-03-04", "50"),
        strategy("h", "2026-01-01", "2026-01-09", "0"),
        strategy("i", "2026-01-01", "2026-01-09", "5 "),
        strategy("j", "2026-01-06", "2026-01-06", "9" * 30, "10:00"),
    ]

    def frame(rows, columns):
        return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))

    got = G.strategy_assignments(frame(strategies, TOPIC_FIELDS["celue"]), frame(leads, LEAD_COLUMNS)).collect()
    # Years are cut to what the simulation can list; the leads are gone long before.
    strategies[0]["youxiaoqijiezhi"] = "2026-12-31"
    assert {r.id: (r.strategy_id, r.run_date) for r in got} == simulate(strategies, leads)
    assert len(got) == 100

    schedule = G.day_schedule(frame(strategies, TOPIC_FIELDS["celue"]), frame(leads, LEAD_COLUMNS), date(2026, 1, 3))
    got = [(r.id, r.run_at.strftime("%H:%M"), r.n_available, r.n_dispatched) for r in schedule.collect()]
    assert got == [
        ("e", "00:00", 80, 2), ("b", "08:30", 78, 4), ("d", "09:00", 74, 1), ("c", "09:00", 73, 5), ("a", "09:00", 68, 7),
    ]
