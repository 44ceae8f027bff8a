"""A training corpus from raw documents: classify, deduplicate, decontaminate, mix and write token ids.

Each stage takes what the one before it kept. Its result is written as Parquet in the shared
folder and read again, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm import stages
from leadlake.llm.tables import saved
from leadlake.sources.tables import table_path

STAGES = [
    ("quality", stages.good_documents),
    ("near duplicates", stages.one_of_each_group),
    ("decontamination", stages.clean_of_benchmark),
    ("mixing", stages.mixed_sources),
    ("token ids", stages.token_id_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "stage")
    return docs
