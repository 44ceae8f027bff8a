"""The change history of the record tables, and compaction with its report."""

from collections import defaultdict

import pytest

from leadlake import jobs
from leadlake.operators.messages import checked
from leadlake.schemas import TOPICS
from leadlake.streaming import ingest
from tests.brute import decoded, final_table, read_log
from tests.conftest import data_dir


def _plain(ts):
    return ts.replace(tzinfo=None) if ts else ts


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_record_history(spark, folder):
    d = data_dir(folder)
    log, expected = read_log(d), {}
    for topic in TOPICS:
        by_id = defaultdict(list)
        for (p, o), (ts, record) in decoded(log, topic).items():
            by_id[record["id"]].append(((ts, p, o), record))
        for key, messages in by_id.items():
            versions = []
            for at, record in sorted(messages, key=lambda m: m[0]):
                if not versions or versions[-1][1] != record:
                    versions.append((at, record))
            for i, ((ts, p, o), record) in enumerate(versions):
                end = _plain(versions[i + 1][0][0]) if i + 1 < len(versions) else None
                changed = sorted(f for f in record if i and versions[i - 1][1][f] != record[f])
                expected[topic, key, i + 1] = (p, o, _plain(ts), end, changed)
    rows = jobs.record_history(spark, d).collect()
    assert len(rows) == len(expected)
    got = {tuple(r)[:3]: (r[3], r[4], _plain(r[5]), _plain(r[6]), r[7]) for r in rows}
    assert got == expected


def test_compaction_report(spark):
    d = data_dir("odd")
    log = read_log(d)
    rows = {r.topic: (r.rows_before, r.rows_after) for r in jobs.compact_keyed_tables(spark, d).collect()}
    assert rows.keys() == set(TOPICS)
    for topic, (before, after) in rows.items():
        assert after == len(final_table(log, topic))
        assert after <= before <= len(decoded(log, topic))
    assert any(before > after for before, after in rows.values()), "the last batches are folded at the end"


def test_parts_of_a_batch_are_bounded(spark, tmp_path, monkeypatch):
    """However large a micro-batch is, a task holds a bounded number of its messages."""
    sizes = []

    def seen(batch):
        sizes.append(max(batch.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()))
        return checked(batch)

    monkeypatch.setattr(ingest, "MESSAGES_IN_TASK", 10)
    monkeypatch.setattr(ingest, "checked", seen)
    log = jobs._log(spark, data_dir("sf0.001"))
    ingest.batch_writer(["jihua"], str(tmp_path), "writer")(log, 0)
    assert log.where("topic = 'jihua'").count() > 10 * spark.sparkContext.defaultParallelism
    assert 0 < sizes[0] <= 20
