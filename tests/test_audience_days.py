"""Daily plan audiences from the stream against a pool refreshed anew for every midnight."""

from datetime import timedelta
from functools import lru_cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.functions.criteria import CRITERIA
from leadlake.plans import contacts as C
from leadlake.schemas import ENVELOPE_SCHEMA, LEAD_COLUMNS
from leadlake.streaming import audience_days as W
from tests.brute import decoded, read_log
from tests.conftest import data_dir, norm_rows, spark_rows
from tests.test_contacts import number

FREE = {"isblack": "N", "isptninput": "N", "string1": "N", "downstate": "0", "zyoutdate": None}


def expected_days(folder):
    pool, base, plans = (
        pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("dp_list_cust", "xiaoshou_base", "dp_down_plan")
    )
    black = {number(r["phone"]) for r in pool if r["isblack"] == "Y"} - {None}
    log = read_log(folder)
    arrivals = sorted(((ts, part, offset), r) for (part, offset), (ts, r) in decoded(log, "xiaoshou").items())
    days = [r["msg_ts"].date() for r in log if r["topic"] == "xiaoshou"]

    @lru_cache(maxsize=None)
    def audience(values):
        lead = dict(zip(LEAD_COLUMNS, values, strict=True))
        if any(lead[c] != v for c, v in FREE.items()):
            return frozenset()
        return frozenset(p["downplancode"] for p in plans if all(p[c] is None or p[c] == lead[column] for c, column in CRITERIA))

    def audiences(day):
        """Each plan's leads at the start of a day."""
        leads = {r["id"]: {c: r[c] for c in LEAD_COLUMNS} for r in pool}
        sales = {r["id"]: r for r in base} | {r["id"]: r for (ts, *_), r in arrivals if ts.date() < day}
        for key, r in sales.items():
            new = dict.fromkeys(LEAD_COLUMNS) | {
                "id": key, "isptninput": "N", "string1": "N", "downstate": "0",
                "isblack": "Y" if number(r["shoujihaoma"]) in black else "N",
            }
            leads[key] = leads.get(key, new) | {c: r[f] for c, f in C.POOL_FROM_SALES.items()}
        found = {p["downplancode"]: set() for p in plans}
        for key, lead in leads.items():
            for plan in audience(tuple(lead.values())):
                found[plan].add(key)
        return found

    rows, before = [], audiences(min(days))
    for i in range((max(days) - min(days)).days + 1):
        day = min(days) + timedelta(i)
        now = audiences(day + timedelta(1))
        rows += [(p, day, len(ids), len(ids - before[p]), len(before[p] - ids)) for p, ids in now.items()]
        before = now
    return norm_rows(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_plan_audience_daily(spark, folder):
    got = jobs.plan_audience_daily(spark, data_dir(folder))
    assert got.columns == ["downplancode", "day", "n_leads", "n_joined", "n_left"]
    rows = spark_rows(got)
    assert any(r[3] for r in rows) and any(r[4] for r in rows)
    assert rows == expected_days(data_dir(folder))


@pytest.mark.parametrize("entries", [3, W.STATE_ENTRIES])
def test_slices_replays_and_late_messages(spark, tmp_path, monkeypatch, entries):
    """The log lands in shuffled slices, some of them twice, with a stop between them. Few state entries hold many ids each."""
    monkeypatch.setattr(W, "STATE_ENTRIES", entries)
    folder = data_dir("sf0.001")
    log = jobs._log(spark, folder).where("topic = 'xiaoshou'")
    tables = jobs._leads(spark, folder), jobs._t(spark, folder, "xiaoshou_base"), jobs._plans(spark, folder)
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    for part in (1, 0, 1, 2):
        log.where(F.col("msg_offset") % 3 == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        if part != 0:
            stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(str(tmp_path / "log"))
            W.start_audience_days(stream, *tables, result, checkpoint, {"availableNow": True}).awaitTermination()
    assert spark_rows(W.read_audience_days(spark, result, *tables)) == expected_days(folder)
