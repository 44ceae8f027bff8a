"""Stages that turn raw documents into a training corpus.

Each takes (spark, docs, tables_dir) and returns a frame. All but the last return documents
with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm import decontamination, mixing, near_duplicates, quality, token_files
from leadlake.llm.encoding import tokenizer_json
from leadlake.llm.tables import saved
from leadlake.session import new_work_dir
from leadlake.sources.tables import table_path

#: The id that ends a document in token files.
END_ID = 2


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a classifier learned from the folder's quality labels rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    features = saved(quality.document_features(docs), "features")
    return quality.keep_good(docs, quality.learn_quality(features, labels))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and all documents without a word."""
    return near_duplicates.one_of_each(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the folder's benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


def token_id_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids as ORC files and return where each document lies in them."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_ids(docs, path, tokenizer_json(), END_ID)
    return token_files.token_digests(spark, path)
