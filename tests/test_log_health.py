"""Offset ranges, schema drift, update intervals and feed sessions against plain Python."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from leadlake import jobs
from leadlake.plans import log_health as K
from leadlake.schemas import ENVELOPE_SCHEMA, TOPIC_FIELDS, TOPICS
from leadlake.streaming import sessions as N
from tests.brute import contract_error, decoded, distinct_messages, read_log
from tests.conftest import data_dir, spark_rows, norm_rows


def offset_ranges(log):
    partitions = defaultdict(dict)
    for (topic, part, offset), r in distinct_messages(log).items():
        partitions[topic, part][offset] = r["msg_ts"]
    rows = []
    for key, at in partitions.items():
        last = None
        for offset in sorted(at):
            if offset - 1 in at:
                rows[-1][3], rows[-1][5] = offset, at[offset]
            else:
                rows.append([*key, offset, offset, at[offset], at[offset], None if last is None else offset - last - 1])
            last = offset
    return norm_rows([tuple(r) for r in rows])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_log_offset_ranges(spark, folder):
    got = jobs.log_offset_ranges(spark, data_dir(folder))
    assert got.columns == ["topic", "msg_partition", "first_offset", "last_offset", "first_ts", "last_ts", "n_missing"]
    assert spark_rows(got) == offset_ranges(read_log(data_dir(folder)))


def _envelopes(spark, rows):
    """Messages (topic, partition, offset, seconds) with bodies that are left out."""
    start = datetime(2026, 11, 2, tzinfo=timezone.utc)
    rows = [(t, p, o, start + timedelta(seconds=s), None, None) for t, p, o, s in rows]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA), [dict(zip(ENVELOPE_SCHEMA.names, r, strict=True)) for r in rows]


def test_losses_at_block_borders(spark):
    offsets = [0, 1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 16, 17, 20, 23, 24, 25, 40]
    frame, log = _envelopes(spark, [("celue", p, o, o) for p in (0, 1) for o in offsets[p:]] + [("celue", 0, 9, 9)])
    assert spark_rows(K.log_offset_ranges(frame.repartition(5), block=4)) == offset_ranges(log)


TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_message_schema_drift(spark, folder):
    counts = Counter()
    for (topic, _, _), r in distinct_messages(read_log(data_dir(folder))).items():
        if contract_error(topic, r["value"]) in ("malformed", "not_object"):
            continue
        types = {k: TYPES[type(v)] for k, v in json.loads(r["value"]).items()}
        types |= {f: "missing" for f in TOPIC_FIELDS[topic] if f not in types}
        counts.update((topic, r["msg_ts"].date(), k, t) for k, t in types.items())
    expected = [
        (*k, n, k[2] in TOPIC_FIELDS[k[0]] and k[3] in ("string", "null") and k[2:] != ("id", "null")) for k, n in counts.items()
    ]
    got = jobs.message_schema_drift(spark, data_dir(folder))
    assert got.columns == ["topic", "day", "key", "type", "n_messages", "expected"]
    assert spark_rows(got) == norm_rows(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_update_interval_quantiles(spark, folder):
    log, intervals = read_log(data_dir(folder)), defaultdict(list)
    for topic in TOPICS:
        arrivals = defaultdict(list)
        for (part, offset), (ts, record) in decoded(log, topic).items():
            arrivals[record["id"]].append((ts, part, offset))
        for at in arrivals.values():
            at.sort()
            for before, now in zip(at, at[1:]):
                for day in (now[0].date(), None):
                    intervals[topic, day].append((now[0] - before[0]).total_seconds())
    rows = {(r.topic, r.day): r for r in jobs.update_interval_quantiles(spark, data_dir(folder)).collect()}
    assert {k: r.n_intervals for k, r in rows.items()} == {k: len(v) for k, v in intervals.items()}
    for key, values in intervals.items():
        row = rows[key]
        assert row.p50 <= row.p90 <= row.p99
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert sum(v < p for v in values) <= (q + 0.01) * len(values)
            assert sum(v <= p for v in values) >= (q - 0.01) * len(values)


def feed_sessions(log, gap):
    times = defaultdict(list)
    for (topic, _, _), r in distinct_messages(log).items():
        times[topic].append(r["msg_ts"])
    rows = []
    for topic, at in times.items():
        last = None
        for ts in sorted(at):
            if last is None or ts - last > timedelta(seconds=gap):
                rows.append([topic, ts, ts, 0])
            rows[-1][2], rows[-1][3], last = ts, rows[-1][3] + 1, ts
    return norm_rows([tuple(r) for r in rows])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_feed_sessions(spark, folder):
    assert spark_rows(jobs.feed_sessions(spark, data_dir(folder))) == feed_sessions(read_log(data_dir(folder)), 60)


def test_late_messages_join_sessions_across_restarts(spark, tmp_path):
    """The second slice lands after a stop, repeats messages and fills a silence."""
    slices = [
        [("celue", 0, 1, 0), ("celue", 0, 2, 10), ("celue", 0, 3, 30), ("jihua", 0, 1, 5)],
        [("celue", 0, 2, 10), ("celue", 1, 1, 20), ("celue", 0, 4, 40.001), ("jihua", 0, 1, 5)],
    ]
    seen = []
    for number, rows in enumerate(slices):
        frame, log = _envelopes(spark, rows)
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        seen += log
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(str(tmp_path / "log"))
        N.start_feed_sessions(stream, str(tmp_path / "result"), str(tmp_path / "checkpoint"), 10, {"availableNow": True}).awaitTermination()
        got = spark_rows(N.read_feed_sessions(spark, str(tmp_path / "result")))
        assert got == feed_sessions(seen, 10)
        assert len(got) == (3, 3)[number]
