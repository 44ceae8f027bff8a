"""A keyed table kept as an append-only log of per-batch deltas.

Parquet cannot update rows in place, and rewriting a whole table every five
seconds would cost the table each time.  Instead each micro-batch writes one
delta - its latest row per key - under ``<table>/deltas``, and the table is defined as the latest row per key over all deltas, by the
arrival order of the message each row came from.  Because the winner is
decided by arrival order rather than by write order:

* a replayed batch rewrites its own delta folder with the same rows;
* cutting the log into different batches gives the same table;
* identical copies of a message collapse.

The writer is the stream's checkpoint. A new checkpoint counts its batches from
zero again, but as another writer it never overwrites what an earlier one stored.

``compact`` folds the deltas into a snapshot at a new path and records the last
batch of each writer that it folded; reads then take the snapshot and all later deltas.
A snapshot may consist of several parts, each more than twice as large as the next newer one. A running
stream folds only parts that are small beside what is new, so a large table is not rewritten for a few
changes: a row is written anew about as often as the table doubles.
Deltas lie in one folder per thousand batches of a writer, and folders that are folded whole are
not looked into again, so a read costs the same however long the table has been kept. Deltas and
snapshots count only once their write was finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.operators.latest import latest_per_key
from leadlake.schemas import ARRIVAL_ORDER
from leadlake.session import committed_dirs, list_dirs

ENVELOPE_TYPES = {
    "msg_partition": T.IntegerType(),
    "msg_offset": T.LongType(),
    "msg_ts": T.TimestampType(),
}


DELTAS_IN_FOLDER = 1000
FOLDED_SCHEMA = "writer string, last_batch long"
PARTS_SCHEMA = "name string, n_rows long"


def stored_schema(fields) -> T.StructType:
    """Schema of the rows of a delta or snapshot: the arrival envelope, then the record."""
    envelope = [T.StructField(n, t, True) for n, t in ENVELOPE_TYPES.items()]
    return T.StructType(envelope + [T.StructField(f, T.StringType(), True) for f in fields])


def _delta(writer: str, batch_id: int) -> str:
    """The place of a batch's delta under the table's ``deltas``."""
    return f"{writer}-{batch_id // DELTAS_IN_FOLDER:012d}/{batch_id % DELTAS_IN_FOLDER:03d}"


def write_delta(rows: DataFrame, table_path: str, writer: str, batch_id: int, key: str = "id") -> None:
    """Write one batch's latest row per key as the batch's delta (replaces the same writer's replayed one)."""
    fields = [c for c in rows.columns if c not in ENVELOPE_TYPES]
    latest = latest_per_key(rows, key, ARRIVAL_ORDER, list(ENVELOPE_TYPES) + [f for f in fields if f != key])
    folder = f"{table_path}/deltas/{_delta(writer, batch_id)}"
    latest.select(*ENVELOPE_TYPES, *fields).write.mode("overwrite").parquet(folder)


def _stored(
    spark: SparkSession, table_path: str
) -> tuple[list[tuple[str, int]], dict[str, int], list[tuple[str, int]]]:
    """The newest finished snapshot's parts, each writer's last batch in it, and the finished batches that it does not hold.

    Parts are named after the snapshot that they were written for and come with their numbers of rows, oldest first.
    """
    snapshots = f"{table_path}/snapshots"
    finished = committed_dirs(spark, snapshots, "folded/_SUCCESS")
    parts, folded = [], {}
    if finished:
        snapshot = f"{snapshots}/{max(finished)}"
        parts = sorted(tuple(part) for part in spark.read.schema(PARTS_SCHEMA).parquet(f"{snapshot}/parts").collect())
        folded = dict(spark.read.schema(FOLDED_SCHEMA).parquet(f"{snapshot}/folded").collect())
    later = []
    for folder in list_dirs(spark, f"{table_path}/deltas"):
        writer, number = folder.rsplit("-", 1)
        first, last = int(number) * DELTAS_IN_FOLDER, folded.get(writer, -1)
        if last < first + DELTAS_IN_FOLDER - 1:
            batches = (first + int(name) for name in committed_dirs(spark, f"{table_path}/deltas/{folder}"))
            later += [(writer, batch) for batch in batches if batch > last]
    return parts, folded, later


def _read_stored(spark: SparkSession, table_path: str, fields, parts, deltas) -> DataFrame:
    schema = stored_schema(fields)
    folders = [f"{table_path}/snapshots/{name}/rows" for name, _ in parts]
    folders += [f"{table_path}/deltas/{_delta(*d)}" for d in deltas]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_rows(spark: SparkSession, table_path: str, fields) -> DataFrame:
    """Every stored row (newest snapshot and the deltas beside it), envelope included."""
    parts, _, deltas = _stored(spark, table_path)
    return _read_stored(spark, table_path, fields, parts, deltas)


def stored_versions(spark: SparkSession, table_path: str, fields) -> int:
    """How many record versions the table stores: one per message that it still holds a row of."""
    return read_rows(spark, table_path, fields).select("msg_partition", "msg_offset").distinct().count()


def _latest(rows: DataFrame, fields, key: str) -> DataFrame:
    carry = list(ENVELOPE_TYPES) + [f for f in fields if f != key]
    return latest_per_key(rows, key, ARRIVAL_ORDER, carry).select(*ENVELOPE_TYPES, *fields)


def read_table_with_envelope(spark: SparkSession, table_path: str, fields, key: str = "id") -> DataFrame:
    """The keyed table with the envelope of the message each row holds."""
    return _latest(read_rows(spark, table_path, fields), fields, key)


def read_keyed_table(spark: SparkSession, table_path: str, fields, key: str = "id") -> DataFrame:
    """The keyed table: one row per key holding its latest record."""
    return read_table_with_envelope(spark, table_path, fields, key).select(*fields)


def compact(spark: SparkSession, table_path: str, fields, key: str = "id", whole: bool = True) -> str | None:
    """Fold the table into a snapshot at a new path; returns the newest snapshot's path.

    With ``whole``, the snapshot holds one row per key. Otherwise parts of the last snapshot that are more than
    twice as large as all that is newer stay as they are, and the new one refers to them.
    The snapshot carries the envelope so other deltas still compare by
    arrival order.  The list of folded batches is written last and finishes it: an interrupted
    compaction leaves a folder that no read uses, and the next one starts anew.
    Older deltas and snapshots are left in place.
    """
    kept, folded, deltas = _stored(spark, table_path)
    if not deltas and (len(kept) < 2 or not whole):
        return f"{table_path}/snapshots/{kept[-1][0]}" if kept else None
    anew = []
    if whole:
        anew, kept = kept, []
    elif kept:
        n_new = _read_stored(spark, table_path, fields, [], deltas).count()
        while kept and kept[-1][1] <= 2 * n_new:
            anew.append(kept.pop())
            n_new += anew[-1][1]
    # Names ascend, also past folders that an interrupted compaction left. Two compactions at once
    # write two snapshots; reads take one of them and all deltas that it did not fold.
    taken = [int(name.split("-")[0]) for name in list_dirs(spark, f"{table_path}/snapshots")]
    name = f"{max(taken, default=0) + 1:012d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_path}/snapshots/{name}"
    rows = _latest(_read_stored(spark, table_path, fields, anew, deltas), fields, key)
    # The rows are counted while they are written.
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{path}/rows")
    parts = [*kept, (name, written.get["n_rows"])]
    spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1).write.parquet(f"{path}/parts")
    # A writer's batches are stored one after the other, so the last one tells which are folded.
    last = folded | dict(sorted(deltas))
    spark.createDataFrame(list(last.items()), FOLDED_SCHEMA).coalesce(1).write.parquet(f"{path}/folded")
    return path
