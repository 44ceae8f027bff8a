"""Contact list, pool refresh, corrected sales leads and upload import against plain Python."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.plans import contacts as C
from leadlake.plans import uploads as U
from leadlake.schemas import LEAD_COLUMNS, TOPIC_FIELDS
from tests.brute import final_table, read_log
from tests.conftest import data_dir


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def number(phone):
    digits = "".join(c for c in phone or "" if c in "0123456789")
    return (digits[2:] if len(digits) == 13 and digits.startswith("86") else digits) or None


def _sales(folder, log):
    """Current sales leads by id: arrival (None in the base table) and record."""
    return {r["id"]: (None, r) for r in _rows(folder, "xiaoshou_base")} | final_table(log, "xiaoshou")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_contact_master(spark, folder):
    d = data_dir(folder)
    log, pool = read_log(d), _rows(d, "dp_list_cust")
    black = {number(r["phone"]) for r in pool if r["isblack"] == "Y"}
    counts = {"pool": Counter(number(r["phone"]) for r in pool)}
    fit = {"isblack": "N", "isptninput": "N", "string1": "N", "downstate": "0", "zyoutdate": None}
    counts["eligible"] = Counter(number(r["phone"]) for r in pool if all(r[c] == v for c, v in fit.items()))
    names = {}
    for topic, rows in {
        "zengxian": final_table(log, "zengxian"), "xiaoshou": _sales(d, log), "xiuzheng": final_table(log, "xiuzheng"),
    }.items():
        phone, name = C.CONTACT_FIELDS[topic]
        counts[topic] = Counter(number(r[phone]) for _, r in rows.values())
        for key, (at, r) in rows.items():
            order = (1, at[0], topic, at[1], at[2]) if at else (0, key)
            if r[name] is not None:
                names.setdefault(number(r[phone]), []).append((order, r[name]))
    numbers = {n for c in counts.values() for n in c} - {None}
    expected = {
        n: (max(names[n])[1] if n in names else None, *(counts[k][n] for k in ("pool", "eligible", "zengxian", "xiaoshou")), n in black)
        for n in numbers
    }
    rows = jobs.contact_master(spark, d).collect()
    assert len(rows) == len(expected)
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pool_refresh(spark, folder):
    d = data_dir(folder)
    pool = {r["id"]: r for r in _rows(d, "dp_list_cust")}
    black = {number(r["phone"]) for r in pool.values() if r["isblack"] == "Y"} - {None}
    expected = dict(pool)
    sales = {k: r for k, (_, r) in _sales(d, read_log(d)).items()}
    for key, r in sales.items():
        new = dict.fromkeys(LEAD_COLUMNS) | {
            "id": key, "isptninput": "N", "string1": "N", "downstate": "0",
            "isblack": "Y" if number(r["shoujihaoma"]) in black else "N",
        }
        expected[key] = pool.get(key, new) | {c: r[f] for c, f in C.POOL_FROM_SALES.items()}
    refreshed = jobs.pool_refresh(spark, d)
    rows = refreshed.collect()
    assert refreshed.columns == list(LEAD_COLUMNS)
    assert len(rows) == len(expected)
    assert {r.id: r.asDict() for r in rows} == expected
    again = C.refreshed_pool(refreshed, jobs._sales_leads(spark, d)).collect()
    assert {r.id: r.asDict() for r in again} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_upload_import(spark, folder):
    d = data_dir(folder)
    routed = {r.guidenum for r in jobs.upload_batch_route(spark, d).collect()}
    lines = {(r["guidenum"], r["line_no"]): r for r in _rows(d, "upload_lines") if r["guidenum"] in routed}
    known, seen, expected = {number(r["phone"]) for r in _rows(d, "dp_list_cust")}, set(), {}
    for key in sorted(lines):
        n = number(lines[key]["mphone"])
        outcome = "no_phone" if n is None else "repeated" if n in seen else "known" if n in known else "new"
        seen.add(n)
        expected[key] = (n, outcome)
    rows = jobs.upload_import(spark, d).collect()
    assert len(rows) == len(expected)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected


def test_upload_outcomes_of_one_number_in_many_spellings(spark):
    uploads = spark.createDataFrame(
        [(g, "1", "f", None, None, "CC") for g in ("a", "b")],
        "guidenum string, uplpadstate string, filepath string, operator string, csvmodel string, datapurpose string",
    )
    phones = [("b", 1, "+86 10012345678"), ("a", 9, " 100-1234-5678"), ("a", 3, "-"), ("a", 4, None), ("b", 2, "7"), ("c", 1, "8")]
    lines = spark.createDataFrame([(g, n, None, p, None) for g, n, p in phones], "guidenum string, line_no long, citycode string, mphone string, ptnname string")
    leads = spark.createDataFrame([("(7)",), (None,)], "phone string")
    got = {(r.guidenum, r.line_no): r.outcome for r in U.upload_outcomes(uploads, lines, leads).collect()}
    assert got == {("a", 9): "new", ("b", 1): "repeated", ("a", 3): "no_phone", ("a", 4): "no_phone", ("b", 2): "known"}


def test_corrections_by_id_and_by_phone(spark):
    def frame(topic, rows):
        fields = TOPIC_FIELDS[topic]
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ", ".join(f"{f} string" for f in fields))

    sales = frame("xiaoshou", [
        {"id": "1", "xingming": "a", "shoujihaoma": "10"}, {"id": "2", "xingming": "b", "shoujihaoma": "2-0"}, {"id": "3"},
    ])
    corrections = frame("xiuzheng", [
        {"id": "1", "xingming": "A"}, {"id": "8", "xingming": "x", "shoujihaoma": "20"}, {"id": "9", "xingming": "B", "shoujihaoma": "20"},
    ])
    # The correction with id 9 has the greater id, but 8 arrived after it.
    arrival = F.when(F.col("id") == "8", 2).otherwise(1)
    corrections = corrections.select("*", arrival.alias("msg_ts"), F.lit(0).alias("msg_partition"), F.lit(0).alias("msg_offset"))
    got = {r.id: (r.xingming, r.shoujihaoma, r.corrected_by) for r in C.corrected_sales_leads(sales, corrections).collect()}
    assert got == {"1": ("A", "10", "id"), "2": ("x", "20", "phone"), "3": (None, None, None)}
