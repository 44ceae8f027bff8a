"""Order within keys, whatever a key's share of the rows.

A window over a key puts all its rows in one task.  Here rows are first cut into ranges of
similar size by (key, order), so a large key fills many ranges and a range is one task's work.
What a range needs to know of those before it is then found from one row per key and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.session import new_work_dir


def stored_in_ranges(rows: DataFrame, by, name: str) -> DataFrame:
    """The rows with the number of their ``range`` by the columns ``by``.

    They are written to the shared work folder, so that ranges stay the same when a task is repeated.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, name)
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(n_ranges, *by).withColumn("range", F.spark_partition_id()).write.parquet(path)
    return spark.read.parquet(path)


def with_positions(ranged: DataFrame, keys, order: str) -> DataFrame:
    """Add ``position``, from 1 within each key by ``order``, to rows stored in ranges by both; keys are not null."""
    part = [*keys, "range"]
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy(order))
    placed = ranged.withColumn("_place", within).join(before, part)
    return placed.withColumn("position", F.col("_before") + F.col("_place")).drop("_before", "_place", "range")
