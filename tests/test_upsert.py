"""Keyed upsert and latest-row-per-key."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from leadlake.operators.latest import latest_per_key
from leadlake.operators.upsert import keyed_upsert

T0 = datetime(2026, 11, 2)


def test_hand_written_upsert(spark):
    target = spark.createDataFrame([("9", "Z", "900", "9")], "id string, xingming string, shoujihaoma string, hanghao string")
    # (batch, offset, id, xingming, shoujihaoma, hanghao), made up for the test.
    updates = [
        (0, 0, "1", "A", "100", "1"),
        (0, 1, "2", "B", "200", "2"),
        (0, 2, "1", "A2", "101", "1"),
        (1, 3, "2", "B", None, "2"),
        (1, 4, "3", "C", "300", "3"),
    ]
    u = spark.createDataFrame(
        [(T0 + timedelta(seconds=o), 0, o, i, x, s, h) for _, o, i, x, s, h in updates],
        "msg_ts timestamp, msg_partition int, msg_offset long, id string, xingming string, shoujihaoma string, hanghao string",
    )
    order = ["msg_ts", "msg_partition", "msg_offset"]
    once = keyed_upsert(target, u, "id", order)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [("1", "A2", "101", "1"), ("2", "B", None, "2"), ("3", "C", "300", "3"), ("9", "Z", "900", "9")]
    twice = keyed_upsert(once, u, "id", order)
    assert sorted(tuple(r) for r in twice.collect()) == rows


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", " a", ""]), st.integers(0, 3), st.one_of(st.none(), st.text(max_size=3))),
        max_size=25,
    )
)
def test_latest_equals_dictionary_fold(spark, events):
    rows = [(k, T0 + timedelta(seconds=sec), i, v) for i, (k, sec, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "id string, msg_ts timestamp, msg_offset long, v string")
    got = {r.id: r.v for r in latest_per_key(df, "id", ["msg_ts", "msg_offset"], ["v"]).collect()}
    fold = {}
    for k, ts, off, v in sorted(rows, key=lambda r: (r[1], r[2])):
        fold[k] = v
    assert got == fold
    doubled = df.unionByName(df)
    again = {r.id: r.v for r in latest_per_key(doubled, "id", ["msg_ts", "msg_offset"], ["v"]).collect()}
    assert again == fold
