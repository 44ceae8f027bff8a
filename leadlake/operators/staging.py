"""The CSV duplicate-removal staging table.

``temp_duplicate_removal_csv_<purpose>(citycode, mphone, ptnname)`` is keyed
on ``citycode`` alone and stored in 4 hash buckets on that key.  Resetting
drops and re-creates it empty, at a fresh location under the given root, so
it succeeds whether or not the table exists and never reuses old files.
An upsert merges new lines by key and swaps in the merged rows through a
written copy, because a table cannot be overwritten from a plan that reads it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.latest import latest_per_key
from leadlake.operators.upsert import keyed_upsert
from leadlake.schemas import STAGING_COLUMNS

STAGING_PREFIX = "temp_duplicate_removal_csv_"
STAGING_KEY = "citycode"
STAGING_BUCKETS = 4

_IDENT = re.compile(r"^[A-Za-z0-9_]+$")


def staging_table_name(purpose: str) -> str:
    """The staging table of a data purpose; the purpose must be a plain identifier."""
    if not purpose or not _IDENT.match(purpose):
        raise ValueError(f"data purpose {purpose!r} cannot name a table")
    return STAGING_PREFIX + purpose


def staging_table_reset(spark: SparkSession, purpose: str, root: str) -> str:
    """Drop and re-create the empty staging table of ``purpose``; returns its name."""
    name = staging_table_name(purpose)
    location = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} (citycode STRING, mphone STRING, ptnname STRING) USING parquet "
        f"CLUSTERED BY ({STAGING_KEY}) INTO {STAGING_BUCKETS} BUCKETS LOCATION '{location}'"
    )
    return name


def staging_upsert(spark: SparkSession, name: str, lines: DataFrame, order_by, root: str) -> DataFrame:
    """Upsert lines into a staging table on ``citycode``; the greatest ``order_by`` line wins.

    ``lines`` carries ``citycode, mphone, ptnname`` and the ordering columns;
    lines without a city code are not loaded.  Returns the table.
    """
    latest = latest_per_key(
        lines.where(F.col(STAGING_KEY).isNotNull()), STAGING_KEY, list(order_by), ["mphone", "ptnname"]
    )
    merged = keyed_upsert(spark.table(name).select(*STAGING_COLUMNS), latest.select(*STAGING_COLUMNS), STAGING_KEY)
    copy = f"{root.rstrip('/')}/{name}-merge-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(copy)
    spark.read.parquet(copy).select(*STAGING_COLUMNS).write.insertInto(name, overwrite=True)
    return spark.table(name)
