"""Log statistics and keyed-table reports against brute-force versions."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

from leadlake import jobs
from leadlake.schemas import TOPIC_FIELDS, TOPICS
from tests.brute import contract_error, decoded, distinct_messages, final_table, read_log
from tests.conftest import data_dir


def _naive(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _valid_ids(rows):
    out = defaultdict(list)
    for t in TOPICS:
        for (p, o), (ts, rec) in decoded(rows, t).items():
            out[(t, rec["id"])].append(_naive(ts))
    return out


def test_key_update_counts_and_top_keys(spark):
    d = data_dir("odd")
    rows = read_log(d)
    ids = _valid_ids(rows)
    got = {(r.topic, r.id): (r.n_updates, _naive(r.first_ts), _naive(r.last_ts)) for r in jobs.key_update_counts(spark, d).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in ids.items()}
    top = {(r.topic, r.rank): (r.id, r.n_updates) for r in jobs.top_updated_keys(spark, d).collect()}
    for t in TOPICS:
        ranked = sorted(((-len(v), k[1]) for k, v in ids.items() if k[0] == t))[:10]
        for i, (neg, key) in enumerate(ranked, start=1):
            assert top[(t, i)] == (key, -neg)


def test_final_row_counts_and_estimates(spark):
    d = data_dir("odd")
    rows = read_log(d)
    exact = {t: len(final_table(rows, t)) for t in TOPICS}
    got = {r.topic: r.n_keys for r in jobs.final_table_row_counts(spark, d).collect()}
    assert got == exact
    est = {r.topic: r.n_keys_est for r in jobs.approx_distinct_keys_by_topic(spark, d).collect()}
    for t in TOPICS:
        assert abs(est[t] - exact[t]) <= 0.05 * exact[t]


def test_heavy_hitters(spark):
    d = data_dir("odd")
    ids = _valid_ids(read_log(d))
    totals = Counter()
    for (t, k), v in ids.items():
        totals[t] += len(v)
    got = {(r.topic, r.id): r.n_updates_est for r in jobs.approx_top_updated_keys(spark, d).collect()}
    for (t, k), v in ids.items():
        share = len(v) / totals[t]
        if share >= 0.01:
            assert abs(got[(t, k)] - len(v)) <= 0.02 * len(v)
        if share < 0.005:
            assert (t, k) not in got


def test_invalid_counts_by_topic(spark):
    d = data_dir("odd")
    expected = Counter()
    for (t, p, o), r in distinct_messages(read_log(d)).items():
        expected[(t, contract_error(t, r["value"]) or "valid")] += 1
    got = {(r.topic, r.outcome): r.n_messages for r in jobs.invalid_counts_by_topic(spark, d).collect()}
    assert got == dict(expected)


def test_stale_resend_winners(spark):
    d = data_dir("odd")
    rows = read_log(d)
    expected = set()
    for t in TOPICS:
        fields = TOPIC_FIELDS[t]
        by_id = defaultdict(list)
        for (p, o), (ts, rec) in decoded(rows, t).items():
            by_id[rec["id"]].append(((ts, p, o), tuple(rec[f] for f in fields)))
        for k, msgs in by_id.items():
            msgs.sort()
            (wat, wval) = msgs[-1]
            earlier = msgs[:-1]
            for i, (at, val) in enumerate(earlier):
                if val == wval and any(v != wval for _, v in earlier[i + 1:]):
                    expected.add((t, k, wat[1], wat[2]))
                    break
    got = {(r.topic, r.id, r.msg_partition, r.msg_offset) for r in jobs.stale_resend_winners(spark, d).collect()}
    assert got == expected


def test_xiaoshou_as_of_laws(spark):
    d = data_dir("odd")
    base = {r["id"]: r for r in pq.read_table(f"{d}/xiaoshou_base.parquet").to_pylist()}
    fields = TOPIC_FIELDS["xiaoshou"]
    before = {r.id: r.asDict() for r in jobs.xiaoshou_as_of(spark, d, t=datetime(2000, 1, 1)).collect()}
    assert before == {k: {f: v[f] for f in fields} for k, v in base.items()}
    merged = {r.id: r.asDict() for r in jobs.keyed_upsert_xiaoshou(spark, d).collect()}
    after = {r.id: r.asDict() for r in jobs.xiaoshou_as_of(spark, d, t=datetime(2100, 1, 1)).collect()}
    assert after == merged
    expected = {k: {f: v[f] for f in fields} for k, v in base.items()}
    for k, (at, rec) in final_table(read_log(d), "xiaoshou").items():
        expected[k] = rec
    assert merged == expected


def test_changes_between(spark):
    d = data_dir("odd")
    t1, t2 = datetime(2026, 11, 4), datetime(2026, 11, 6)
    a = {r.id: r.asDict() for r in jobs.xiaoshou_as_of(spark, d, t=t1).collect()}
    b = {r.id: r.asDict() for r in jobs.xiaoshou_as_of(spark, d, t=t2).collect()}
    expected = {k: ("insert" if k not in a else "update") for k in b if k not in a or a[k] != b[k]}
    got = {r.id: r.change for r in jobs.xiaoshou_changes_between(spark, d, t1, t2).collect()}
    assert got == expected
