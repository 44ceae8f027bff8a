"""Persons behind records, conversions and mistyped phones against plain Python; names and numbers are made up."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from leadlake import jobs
from leadlake.operators.groups import linked_groups
from leadlake.plans import persons as P
from leadlake.schemas import TOPIC_FIELDS
from tests.brute import decoded, final_table, read_log
from tests.conftest import data_dir, norm_rows, spark_rows
from tests.test_contacts import number


def near(a, b):
    """Equal, or equal after changing, adding or removing one digit."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def person_groups(gifts, sales):
    def details(name, phone, birthday):
        digits = "".join(c for c in birthday or "" if c in "0123456789")
        return "".join((name or "").split()), number(phone), digits if len(digits) == 8 else None

    records = {("zengxian", r["id"]): details(r["name"], r["phone"], r["birth"]) for r in gifts}
    records |= {("xiaoshou", r["id"]): details(r["xingming"], r["shoujihaoma"], r["shengri"]) for r in sales}
    first = {r: r for r in records}

    def root(r):
        while first[r] != r:
            r = first[r]
        return r

    by_name = defaultdict(list)
    for r, (name, *_) in records.items():
        if name:
            by_name[name].append(r)
    for same in by_name.values():
        for i, a in enumerate(same):
            for b in same[:i]:
                (_, phone_a, born_a), (_, phone_b, born_b) = records[a], records[b]
                if (born_a and born_a == born_b) or (phone_a and phone_b and near(phone_a, phone_b)):
                    first[root(a)] = root(b)
    members = defaultdict(list)
    for r in records:
        members[root(r)].append(r)
    return norm_rows([(*r, min(":".join(m) for m in group), len(group)) for group in members.values() for r in group])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_person_groups(spark, folder):
    log = read_log(data_dir(folder))
    sales = {r["id"]: r for r in pq.read_table(f"{data_dir(folder)}/xiaoshou_base.parquet").to_pylist()}
    sales |= {k: r for k, (_, r) in final_table(log, "xiaoshou").items()}
    expected = person_groups([r for _, r in final_table(log, "zengxian").values()], sales.values())
    got = jobs.person_groups(spark, data_dir(folder))
    assert got.columns == ["source", "id", "person", "n_records"]
    assert spark_rows(got) == expected


def test_numbers_a_digit_apart(spark):
    people = [
        ("1", "Li An", "10012345678", None), ("2", "Li　An", "1001234567", None), ("3", "LiAn", "10012345679", "1980-01-02"),
        ("4", "LiAn", "77", "19800102"), ("5", "LiAn", None, "1980"), ("6", "Li", "10012345678", None), ("7", None, "10012345678", "19800102"),
        # These two lack different digits of 5556, which nobody has.
        ("8", "Bo", "556", None), ("9", "Bo", "55556", None), ("10", "Bo", "5565", None), ("11", "Bo", "5", None), ("12", "Bo", "7", None),
    ]
    gifts = [dict.fromkeys(TOPIC_FIELDS["zengxian"]) | dict(zip(("id", "name", "phone", "birth"), p, strict=True)) for p in people]
    frame = spark.createDataFrame([tuple(r.values()) for r in gifts], ", ".join(f"{f} string" for f in TOPIC_FIELDS["zengxian"]))
    none = spark.createDataFrame([], ", ".join(f"{f} string" for f in TOPIC_FIELDS["xiaoshou"]))
    got = spark_rows(P.person_groups(frame, none))
    assert got == person_groups(gifts, [])
    assert sorted(Counter(r[2] for r in got).values()) == [1, 1, 1, 1, 2, 2, 4]


def test_long_chains_and_stars(spark):
    links = [(f"{i:03d}", f"{i + 1:03d}") for i in range(90)] + [("x0", f"x{i}") for i in range(50)] + [("z", "z"), ("y", "x7"), ("x7", "y")]
    got = {r.node: r.first for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"{i:03d}": "000" for i in range(91)} | {f"x{i}": "x0" for i in range(50)} | {"y": "x0"}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_zengxian_conversion(spark, folder):
    log = read_log(data_dir(folder))
    base = {number(r["shoujihaoma"]) for r in pq.read_table(f"{data_dir(folder)}/xiaoshou_base.parquet").to_pylist()}
    sold, gifts = {}, {}
    for ts, r in decoded(log, "xiaoshou").values():
        n = number(r["shoujihaoma"])
        sold[n] = min(ts, sold.get(n, ts))
    for ts, r in decoded(log, "zengxian").values():
        if n := number(r["phone"]):
            key = (r["partners"], r["theme"], n)
            gifts[key] = min(ts, gifts.get(key, ts))
    groups = defaultdict(list)
    for (partner, theme, n), ts in gifts.items():
        known = n in base or (n in sold and sold[n] <= ts)
        groups[partner, theme].append((known, None if known or n not in sold else (sold[n] - ts).total_seconds() / 3600))
    expected = {}
    for key, rows in groups.items():
        hours = [h for _, h in rows if h is not None]
        expected[key] = (len(rows), sum(k for k, _ in rows), len(hours), pytest.approx(sum(hours) / len(hours)) if hours else None)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.zengxian_conversion(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_upload_mistyped_phones(spark, folder):
    known = Counter(number(r["phone"]) for r in pq.read_table(f"{data_dir(folder)}/dp_list_cust.parquet").to_pylist())
    del known[None]
    new = [r for r in jobs.upload_import(spark, data_dir(folder)).collect() if r.outcome == "new"]
    expected = [(r.guidenum, r.line_no, r.number, k, n) for r in new for k, n in known.items() if near(r.number, k)]
    got = jobs.upload_mistyped_phones(spark, data_dir(folder))
    assert got.columns == ["guidenum", "line_no", "number", "known_number", "n_leads"]
    assert spark_rows(got) == norm_rows(expected)
