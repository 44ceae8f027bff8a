"""Plain-Python versions of the message contract and the keyed tables, for checking."""

import json

import pyarrow.parquet as pq

from leadlake.schemas import TOPIC_FIELDS


def _reject_constant(name):
    raise ValueError(name)


def contract_error(topic, value):
    """The first contract rule a message breaks, or None, by Python's strict json module."""
    if value is None or value.strip(" \t\n\r") == "":
        return "malformed"
    try:
        obj = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    fields = TOPIC_FIELDS[topic]
    if any(f not in obj for f in fields):
        return "missing_field"
    if any(not (obj[f] is None or isinstance(obj[f], str)) for f in fields):
        return "non_string"
    if obj["id"] is None:
        return "null_key"
    return None


def read_log(tables_dir):
    return pq.read_table(f"{tables_dir}/lead_messages.parquet").to_pylist()


def distinct_messages(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["msg_partition"], r["msg_offset"]), r)
    return seen


def decoded(rows, topic):
    """Distinct valid messages of a topic: {(partition, offset): (ts, record dict)}."""
    out = {}
    for (t, p, o), r in distinct_messages(rows).items():
        if t == topic and contract_error(t, r["value"]) is None:
            obj = json.loads(r["value"])
            out[(p, o)] = (r["msg_ts"], {f: obj[f] for f in TOPIC_FIELDS[topic]})
    return out


def final_table(rows, topic):
    """Latest valid record per id by arrival order (msg_ts, partition, offset)."""
    best = {}
    for (p, o), (ts, rec) in decoded(rows, topic).items():
        k = rec["id"]
        at = (ts, p, o)
        if k not in best or at > best[k][0]:
            best[k] = (at, rec)
    return best
