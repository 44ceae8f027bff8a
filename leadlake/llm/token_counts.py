"""Exact token totals for any context limit, from a histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.encoding import shared_encoder


def token_lengths(docs: DataFrame, definition: str) -> DataFrame:
    """The number of tokens of every document's whole text, as column ``n_tokens``; null or empty text has 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(encoder.count(batch.column("text")))], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each document length that occurs, with the sums that answer every context limit.

    ``n_documents`` have exactly ``n_tokens`` tokens. ``n_longer`` documents are longer.
    ``tokens_up_to`` is what all documents up to this length hold together, and
    ``tokens_truncated`` the total left when every document is cut to this length. ``share_up_to``
    is the share of documents up to this length, so the smallest length with a share of at
    least q is the q-quantile. A limit between two rows has the truncated total of the lower
    row plus (limit - n_tokens) * n_longer. No documents give no rows.

    Only the histogram, which has one row per distinct length, is put in order; the
    documents themselves are counted where they are read.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    whole = longer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_documents")
    sums = counts.select(
        "n_tokens",
        "n_documents",
        F.coalesce(F.sum("n_documents").over(longer), F.lit(0)).alias("n_longer"),
        (F.sum(tokens).over(whole) - F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("tokens_up_to"),
        F.sum("n_documents").over(whole).alias("n_all"),
    )
    return sums.select(
        "n_tokens",
        "n_documents",
        "n_longer",
        "tokens_up_to",
        (F.col("tokens_up_to") + F.col("n_tokens") * F.col("n_longer")).alias("tokens_truncated"),
        (1 - F.col("n_longer") / F.col("n_all")).alias("share_up_to"),
    )
