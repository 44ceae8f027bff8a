"""Batch tables: the reader, and tables that jobs write on the way.

Tables live in one folder, one Parquet dataset per table named
``<table>.parquet`` (a file or a folder of part files).  They are read with
their declared schema, never inferred, so a column missing from the files
reads as null instead of changing the result's shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.schemas import TABLE_SCHEMAS
from leadlake.session import new_work_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as a table of their own in the shared work folder, and read it."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
