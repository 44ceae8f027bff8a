"""Intermediate tables in the cluster's shared folder.

A job that reads a result several times, or whose lineage would grow with every round,
writes it here. A written table survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new shared folder and read it from there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds.

    A null id counts as empty text, which lies in fold 0.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
