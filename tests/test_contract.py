"""The strict message contract, decoding and quarantine."""

import pytest
from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.operators.messages import checked, decode_records, validate_messages
from leadlake.schemas import ENVELOPE_SCHEMA, TOPIC_FIELDS
from tests.brute import contract_error, decoded, distinct_messages, read_log
from tests.conftest import data_dir

# Made-up message bodies for a two-field record, one per contract rule.
CASES = [
    ('{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c"}', None),
    ('{"id":"1","xingming":"张三","shoujihaoma":null,"hanghao":"c"}', None),
    (' \n{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c"}\t ', None),
    ('{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c","z":1}', None),
    ('{"id":"1","xingming":"a","xingming":"b","shoujihaoma":"b","hanghao":"c"}', None),
    ('{"id":"1","xingming":7,"xingming":"b","shoujihaoma":"b","hanghao":"c"}', None),
    ('{"id":"1","xingming":"a","xingming":7,"shoujihaoma":"b","hanghao":"c"}', "non_string"),
    ('{"id":"","xingming":"a","shoujihaoma":"b","hanghao":"c"}', None),
    ('{"id":"1","xingming":"\\u5f20","shoujihaoma":"b","hanghao":"c"}', None),
    ('{"id":"1","xingming":"a","shoujihaoma":"b"}', "missing_field"),
    ('{"ID":"1","xingming":"a","shoujihaoma":"b","hanghao":"c"}', "missing_field"),
    ('{"id":"1","xingming":7,"shoujihaoma":"b","hanghao":"c"}', "non_string"),
    ('{"id":"1","xingming":true,"shoujihaoma":"b","hanghao":"c"}', "non_string"),
    ('{"id":"1","xingming":{"a":1},"shoujihaoma":"b","hanghao":"c"}', "non_string"),
    ('{"id":"1","xingming":["a"],"shoujihaoma":"b","hanghao":"c"}', "non_string"),
    ('{"id":null,"xingming":"a","shoujihaoma":"b","hanghao":"c"}', "null_key"),
    ('[{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c"}]', "not_object"),
    ("null", "not_object"),
    ('"text"', "not_object"),
    ("{'id':'1','xingming':'a','shoujihaoma':'b','hanghao':'c'}", "malformed"),
    ('{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c"} junk', "malformed"),
    ('{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c"}] junk', "malformed"),
    ('{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c"}} junk', "malformed"),
    ('{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c"}{"id":"2"}', "malformed"),
    ('{"id":"1",', "malformed"),
    ('{"id":"1","xingming":NaN,"shoujihaoma":"b","hanghao":"c"}', "malformed"),
    ('{"id":"1","xingming":"a","shoujihaoma":"b","hanghao":"c",}', "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    (None, "malformed"),
]


def _frame(spark, values, topic="xiuzheng"):
    from datetime import datetime

    rows = [(topic, 0, i, datetime(2026, 11, 2), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_hand_written_cases(spark):
    df = _frame(spark, [v for v, _ in CASES])
    got = {r.msg_offset: r.error for r in validate_messages(df).collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[i] == expected, value
        assert contract_error("xiuzheng", value) == expected, value


def test_repeated_key_decodes_to_last_value(spark):
    df = _frame(spark, ['{"id":"1","xingming":"a","xingming":"b","shoujihaoma":null,"hanghao":"c"}'])
    r = decode_records(df, "xiuzheng").collect()[0]
    assert (r.id, r.xingming, r.shoujihaoma, r.hanghao) == ("1", "b", None, "c")


def test_unknown_topic_is_flagged(spark):
    df = _frame(spark, ['{"id":"1"}'], topic="other")
    assert validate_messages(df).collect()[0].error == "unknown_topic"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_equals_brute_force(spark, folder):
    d = data_dir(folder)
    rows = read_log(d)
    expected = {k: contract_error(k[0], r["value"]) for k, r in distinct_messages(rows).items()}
    got = {(r.topic, r.msg_partition, r.msg_offset): r.error for r in jobs.validate_messages(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("topic", sorted(TOPIC_FIELDS))
def test_decode_equals_brute_force(spark, topic):
    d = data_dir("odd")
    expected = decoded(read_log(d), topic)
    df = jobs.decode(spark, d, topic)
    fields = list(TOPIC_FIELDS[topic])
    assert df.columns == ["msg_partition", "msg_offset", "msg_ts"] + fields
    got = {(r.msg_partition, r.msg_offset): {f: r[f] for f in fields} for r in df.collect()}
    assert got == {k: rec for k, (ts, rec) in expected.items()}


def test_quarantine_and_valid_partition_the_log(spark):
    d = data_dir("odd")
    q = jobs.invalid_message_quarantine(spark, d)
    assert q.columns == ["topic", "msg_partition", "msg_offset", "msg_ts", "value", "error"]
    rows = read_log(d)
    msgs = distinct_messages(rows)
    bad = {k for k, r in msgs.items() if contract_error(k[0], r["value"]) is not None}
    got = {(r.topic, r.msg_partition, r.msg_offset): (r.value, r.error) for r in q.collect()}
    assert set(got) == bad
    for k, (value, error) in got.items():
        assert value == msgs[k]["value"]
        assert error == contract_error(k[0], value)


def test_single_topic_check_agrees_with_all_topic_check(spark):
    d = data_dir("odd")
    from leadlake.sources.tables import read_table

    log = read_table(spark, d, "lead_messages")
    every = checked(log).select("topic", "msg_partition", "msg_offset", "error")
    one = checked(log, "celue").select("topic", "msg_partition", "msg_offset", "error")
    a = sorted(tuple(r) for r in every.where(F.col("topic") == "celue").collect())
    b = sorted(tuple(r) for r in one.collect())
    assert a == b
