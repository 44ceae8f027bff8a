"""Token ids of documents in ORC files, in ascending order of document id.

ORC stores integer arrays with run-length and bit-packed encoding, keeps minima and maxima
of every stripe and of every row group, and adds Bloom filters on the document ids. A
lookup of a few ids therefore skips most stripes, and a full read splits files by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.llm.encoding import ENCODED_BYTES, shared_encoder
from leadlake.llm.texts import count_blocks, sliced

ORC_OPTIONS = {
    "orc.compress": "ZSTD",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_ids(docs: DataFrame, path: str, definition: str, end_id: int, file_bytes: int = 32 << 20) -> None:
    """Encode every document's text, append ``end_id`` and write the ids as ORC files.

    The files follow each other in ascending document id, null first; rows that share an id
    are ordered by a hash of the text. Each row holds its file's number, the number of ids before it in that
    file, its own number of ids, and the ids. A null or empty text has the end id alone.
    ``file_bytes`` is the size of the texts that a file covers, so files grow in number, not size.
    Columns of ``docs`` other than ``doc_id`` and ``text`` are not written.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, file_no = shared_encoder(definition), 0, TaskContext.get().partitionId()
        # Ids take more room than their texts, so a batch is encoded and handed on in slices.
        for batch in (part for whole in batches for part in sliced(whole, "text", ENCODED_BYTES)):
            ids, counts = encoder.encode(batch.column("text"))
            ends = np.cumsum(counts)
            ids, counts = np.insert(ids, ends, end_id), counts + 1
            offsets = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(counts), file_no, np.int32)),
                    pa.array(before + offsets[:-1]),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                ],
                ["doc_id", "file_no", "file_start", "n_tokens", "ids"],
            )
            before += int(offsets[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text")
        .repartitionByRange(count_blocks(docs, block_bytes=file_bytes), *order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, f"doc_id {kind}, file_no int, file_start long, n_tokens long, ids array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before this one, over all files. It comes from
    one total per file, for which only the counts are read.
    """
    return _with_starts(spark.read.orc(path), path).select("doc_id", "start", "n_tokens", "ids")


def _with_starts(rows: DataFrame, path: str) -> DataFrame:
    """Add ``start`` to rows of the files at ``path``."""
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.sparkSession.read.orc(path).groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("files_before"))
    return rows.join(files, "file_no").withColumn("start", F.col("files_before") + F.col("file_start"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place, number of ids, and the CRC-32 of the ids as little-endian 32-bit integers.

    The ids are digested where they are read and not shuffled.
    """
    names = ["doc_id", "file_no", "file_start", "n_tokens"]
    rows = spark.read.orc(path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            values = np.ascontiguousarray(column.values.to_numpy(zero_copy_only=False), "<u4")
            ends = column.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, file_no int, file_start long, n_tokens long, ids_crc32 long"
    digests = _with_starts(rows.select(*names, "ids").mapInArrow(digest, schema), path)
    return digests.select("doc_id", "start", "n_tokens", "ids_crc32")
