"""Stream ingestion into keyed tables, restarts, replays, fail-fast and the arrival monitor."""

import os
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlake import jobs
from leadlake.schemas import ENVELOPE_SCHEMA, TOPIC_FIELDS, TOPICS
from leadlake.sources.topics import envelope_from_kafka, topic_source
from leadlake.streaming import arrivals as S
from leadlake.streaming import ingest as I
from leadlake.streaming import keyed_table
from leadlake.streaming.keyed_table import compact, write_delta
from tests.brute import contract_error, distinct_messages, final_table, read_log
from tests.conftest import data_dir

BACKFILL = {"availableNow": True}


def _slices(tables_dir, n):
    t = pq.read_table(f"{tables_dir}/lead_messages.parquet")
    size = -(-t.num_rows // n)
    return [t.slice(i * size, size) for i in range(n)]


def _land(folder, table, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _table(spark, root, topic):
    fields = TOPIC_FIELDS[topic]
    return {r.id: {f: r[f] for f in fields} for r in I.read_topic_table(spark, root, topic).collect()}


def _expected(rows, topic):
    return {k: rec for k, (at, rec) in final_table(rows, topic).items()}


def _run(spark, log_dir, topics, root, ckpt, mode="quarantine"):
    src = topic_source(spark, topics, path=log_dir, options={"maxFilesPerTrigger": "1"})
    q = I.start_ingest(src, topics, root, ckpt, trigger=BACKFILL, mode=mode)
    q.awaitTermination()
    return q


def test_batches_restart_and_replay(spark, tmp_path):
    d = data_dir("odd")
    rows = read_log(d)
    parts = _slices(d, 6)
    log_dir, root, ckpt = str(tmp_path / "log"), str(tmp_path / "tables"), str(tmp_path / "ckpt")
    for i, p in enumerate(parts[:3]):
        _land(log_dir, p, f"part-{i}.parquet")
    _run(spark, log_dir, list(TOPICS), root, ckpt)
    first = pa.concat_tables(parts[:3]).to_pylist()
    for t in TOPICS:
        assert _table(spark, root, t) == _expected(first, t)
    # Restart from the checkpoint after more of the log has landed, with an
    # empty slice and a replayed slice among the new files.
    for i, p in enumerate(parts[3:], start=3):
        _land(log_dir, p, f"part-{i}.parquet")
    _land(log_dir, parts[0].slice(0, 0), "part-empty.parquet")
    _land(log_dir, parts[1], "part-1-again.parquet")
    _run(spark, log_dir, list(TOPICS), root, ckpt)
    for t in TOPICS:
        assert _table(spark, root, t) == _expected(rows, t)
    # Folding the deltas into a snapshot does not change the table.
    for t in TOPICS:
        compact(spark, I.table_folder(root, t), TOPIC_FIELDS[t])
        assert _table(spark, root, t) == _expected(rows, t)


def test_a_fresh_checkpoint_replays_the_whole_log_harmlessly(spark, tmp_path):
    d = data_dir("odd")
    rows = read_log(d)
    log_dir, root = str(tmp_path / "log"), str(tmp_path / "tables")
    for i, p in enumerate(_slices(d, 3)):
        _land(log_dir, p, f"part-{i}.parquet")
    _run(spark, log_dir, ["celue"], root, str(tmp_path / "c1"))
    _run(spark, log_dir, ["celue"], root, str(tmp_path / "c2"))
    assert _table(spark, root, "celue") == _expected(rows, "celue")


def test_quarantine_holds_the_rejects(spark, tmp_path):
    d = data_dir("odd")
    rows = read_log(d)
    log_dir, root = str(tmp_path / "log"), str(tmp_path / "tables")
    for i, p in enumerate(_slices(d, 2)):
        _land(log_dir, p, f"part-{i}.parquet")
    _run(spark, log_dir, ["jihua"], root, str(tmp_path / "ckpt"))
    got = {(r.topic, r.msg_partition, r.msg_offset): r.error for r in I.read_quarantine(spark, root).collect()}
    expected = {
        k: contract_error(k[0], r["value"])
        for k, r in distinct_messages(rows).items()
        if k[0] == "jihua" and contract_error(k[0], r["value"]) is not None
    }
    assert got == expected


def test_fail_fast_stops_before_writing(spark, tmp_path):
    d = data_dir("odd")
    log_dir, root = str(tmp_path / "log"), str(tmp_path / "tables")
    _land(log_dir, pq.read_table(f"{d}/lead_messages.parquet"), "part-0.parquet")
    with pytest.raises(Exception) as err:
        _run(spark, log_dir, ["celue"], root, str(tmp_path / "ckpt"), mode="fail")
    assert "is invalid" in str(err.value)
    assert I.read_topic_table(spark, root, "celue").count() == 0


def test_ingest_all_topics_reports_winning_envelopes(spark):
    d = data_dir("odd")
    rows = read_log(d)
    got = {
        (r.topic, r.id): (r.msg_ts.replace(tzinfo=None) if r.msg_ts.tzinfo else r.msg_ts, r.msg_partition, r.msg_offset)
        for r in jobs.ingest_all_topics(spark, d).collect()
    }
    expected = {}
    for t in TOPICS:
        for k, (at, rec) in final_table(rows, t).items():
            ts, p, o = at
            expected[(t, k)] = (ts.replace(tzinfo=None) if ts.tzinfo else ts, p, o)
    assert got == expected


def test_single_topic_job_matches_batch_final_table(spark):
    d = data_dir("sf0.01")
    rows = read_log(d)
    df = jobs.ingest_xiuzheng(spark, d)
    assert df.columns == list(TOPIC_FIELDS["xiuzheng"])
    got = {r.id: r.asDict() for r in df.collect()}
    assert got == _expected(rows, "xiuzheng")


def test_arrivals_per_minute(spark, tmp_path):
    d = data_dir("odd")
    rows = read_log(d)
    log_dir = str(tmp_path / "log")
    parts = _slices(d, 3)
    for i, p in enumerate(parts):
        _land(log_dir, p, f"part-{i}.parquet")
    src = topic_source(spark, list(TOPICS), path=log_dir, options={"maxFilesPerTrigger": "1"})
    q = S.start_arrivals(src, str(tmp_path / "result"), str(tmp_path / "ckpt"), trigger=BACKFILL)
    q.awaitTermination()
    counts = defaultdict(lambda: [0, 0])
    for (t, p, o), r in distinct_messages(rows).items():
        ts = r["msg_ts"].replace(tzinfo=None, second=0, microsecond=0)
        counts[(t, ts)][0] += 1
        counts[(t, ts)][1] += contract_error(t, r["value"]) is not None
    got = {}
    for r in S.read_arrivals(spark, str(tmp_path / "result")).collect():
        ts = r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start
        got[(r.topic, ts)] = [r.n_messages, r.n_invalid]
    assert got == dict(counts)


def test_replaying_the_end_with_a_new_checkpoint_changes_nothing(spark, tmp_path):
    d = data_dir("odd")
    rows, parts = read_log(d), _slices(d, 4)
    log_dir, end_dir, root = (str(tmp_path / x) for x in ("log", "end", "tables"))
    for i, p in enumerate(parts):
        _land(log_dir, p, f"part-{i}.parquet")
    _land(end_dir, parts[-1], "part-end.parquet")
    _run(spark, log_dir, ["xiuzheng"], root, str(tmp_path / "ckpt"))
    folder, fields = I.table_folder(root, "xiuzheng"), TOPIC_FIELDS["xiuzheng"]
    expected = _expected(rows, "xiuzheng")
    rejected = I.read_quarantine(spark, root).count()
    _run(spark, end_dir, ["xiuzheng"], root, str(tmp_path / "second"))
    assert _table(spark, root, "xiuzheng") == expected
    assert I.read_quarantine(spark, root).count() == rejected
    compact(spark, folder, fields)
    _run(spark, end_dir, ["xiuzheng"], root, str(tmp_path / "third"))
    assert _table(spark, root, "xiuzheng") == expected


def test_an_unfinished_snapshot_is_ignored_and_made_anew(spark, tmp_path):
    d = data_dir("odd")
    log_dir, root = str(tmp_path / "log"), str(tmp_path / "tables")
    _land(log_dir, pq.read_table(f"{d}/lead_messages.parquet"), "part.parquet")
    _run(spark, log_dir, ["xiuzheng"], root, str(tmp_path / "ckpt"))
    folder, fields = I.table_folder(root, "xiuzheng"), TOPIC_FIELDS["xiuzheng"]
    expected = _expected(read_log(d), "xiuzheng")
    os.makedirs(f"{folder}/snapshots/000000000001/rows")
    assert _table(spark, root, "xiuzheng") == expected
    assert os.path.basename(compact(spark, folder, fields)).startswith("000000000002-")
    assert _table(spark, root, "xiuzheng") == expected
    shutil.rmtree(f"{folder}/deltas")
    assert _table(spark, root, "xiuzheng") == expected


def test_reads_look_for_later_deltas_only(spark, tmp_path, monkeypatch):
    """Many batches of one writer, folded twice on the way: folders that were folded whole are not listed again."""
    monkeypatch.setattr(keyed_table, "DELTAS_IN_FOLDER", 4)
    table, schema = str(tmp_path / "table"), keyed_table.stored_schema(["id", "name"])
    listed, committed = [], keyed_table.committed_dirs
    monkeypatch.setattr(keyed_table, "committed_dirs", lambda s, path, *a: listed.append(path) or committed(s, path, *a))
    start = datetime(2026, 11, 2)
    for batch in range(11):
        rows = [(0, batch, start + timedelta(seconds=batch), str(key), f"{key} in {batch}") for key in (batch % 3, 9)]
        write_delta(spark.createDataFrame(rows, schema), table, "writer", batch)
        if batch in (5, 8):
            compact(spark, table, ["id", "name"])
    listed.clear()
    snapshot, folded, later = keyed_table._stored(spark, table)
    assert (folded, sorted(later)) == ({"writer": 8}, [("writer", 9), ("writer", 10)])
    assert [p for p in listed if "/deltas/" in p] == [f"{table}/deltas/writer-{2:012d}"]
    names = {r.id: r.name for r in keyed_table.read_keyed_table(spark, table, ["id", "name"]).collect()}
    assert names == {"0": "0 in 9", "1": "1 in 10", "2": "2 in 8", "9": "9 in 10"}


def test_a_running_stream_leaves_large_parts_as_they_are(spark, tmp_path):
    table, schema = str(tmp_path / "table"), keyed_table.stored_schema(["id", "name"])
    start, expected = datetime(2026, 11, 2), {}
    sizes = []
    for batch, n in enumerate([40, 3, 3, 3, 20]):
        rows = [(0, batch, start + timedelta(seconds=batch), str(key), f"{key} in {batch}") for key in range(batch, batch + n)]
        expected |= {r[3]: r[4] for r in rows}
        write_delta(spark.createDataFrame(rows, schema), table, "writer", batch)
        compact(spark, table, ["id", "name"], whole=False)
        sizes.append([n for _, n in keyed_table._stored(spark, table)[0]])
        assert {r.id: r.name for r in keyed_table.read_keyed_table(spark, table, ["id", "name"]).collect()} == expected
    # Changes are folded among themselves while the old part is more than twice as large.
    assert sizes == [[40], [40, 3], [40, 4], [40, 5], [40]]
    write_delta(spark.createDataFrame([(0, 9, start + timedelta(9), "0", "last")], schema), table, "writer", 5)
    compact(spark, table, ["id", "name"], whole=False)
    assert len(keyed_table._stored(spark, table)[0]) == 2
    newest = compact(spark, table, ["id", "name"])
    assert compact(spark, table, ["id", "name"]) == newest
    assert [n for _, n in keyed_table._stored(spark, table)[0]] == [40]


def test_compaction_reads_stored_rows_once(spark, tmp_path, monkeypatch):
    """A snapshot's rows are counted while they are written, also when there are none."""
    table, schema = str(tmp_path / "table"), keyed_table.stored_schema(["id", "name"])
    read, stored = [], keyed_table._read_stored
    monkeypatch.setattr(keyed_table, "_read_stored", lambda *a: read.append(a[3:]) or stored(*a))
    write_delta(spark.createDataFrame([], schema), table, "writer", 0)
    compact(spark, table, ["id", "name"], whole=False)
    assert [n for _, n in keyed_table._stored(spark, table)[0]] == [0]
    at = datetime(2026, 11, 2)
    rows = [(0, 1, at, "a", "first"), (0, 2, at, "a", "second"), (None, None, at, None, None), (0, 3, at, "b", None)]
    write_delta(spark.createDataFrame(rows, schema), table, "writer", 1)
    compact(spark, table, ["id", "name"])
    assert [n for _, n in keyed_table._stored(spark, table)[0]] == [3]
    assert [deltas for _, deltas in read] == [[("writer", 0)], [("writer", 1)]]


def test_envelopes_are_read_without_the_records(spark, tmp_path):
    root, at = str(tmp_path), datetime(2026, 11, 2)
    rows = [(0, 1, at, "a", "x", "1", "y"), (0, 2, at, "a", None, "1", "y"), (None, None, at, None, None, None, None)]
    rows = spark.createDataFrame(rows, keyed_table.stored_schema(TOPIC_FIELDS["xiuzheng"]))
    write_delta(rows, I.table_folder(root, "xiuzheng"), "writer", 0)
    found = I.read_topic_envelopes(spark, root, "xiuzheng")
    assert {tuple(r) for r in found.collect()} == {("xiuzheng", "a", 0, 2, at), ("xiuzheng", None, None, None, at)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "id" in plan and "shoujihaoma" not in plan


def test_kafka_rows_become_envelopes(spark):
    kafka = spark.createDataFrame(
        [
            (bytearray(b"k"), bytearray('{"id": "\u4e00"}'.encode()), "celue", 3, 2**40, datetime(2026, 11, 2), 0),
            (None, None, "jihua", 0, 0, None, 0),
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = envelope_from_kafka(kafka)
    assert got.schema.simpleString() == ENVELOPE_SCHEMA.simpleString()
    assert [tuple(r) for r in got.collect()] == [
        ("celue", 3, 2**40, datetime(2026, 11, 2), "k", '{"id": "\u4e00"}'), ("jihua", 0, 0, None, None, None),
    ]
