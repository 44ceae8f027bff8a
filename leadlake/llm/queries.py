"""The operators applied to a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm import (
    decontamination,
    lattice,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_text,
    search,
    secrets,
    token_counts,
    token_files,
)
from leadlake.llm.encoding import tokenizer_json
from leadlake.llm.tables import fold, saved
from leadlake.session import new_work_dir
from leadlake.sources.tables import table_path

#: The id that ends a document in token files.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; documents in fold 0 of 5 stay out of the training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold("doc_id", 5) == 0
    features = saved(quality.document_features(docs), "features")
    model = quality.learn_quality(features.filter(~held_out), labels.filter(~held_out))
    scores = quality.quality_scores(features, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document, counted by kind."""

    def joined(spans):
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.concat_ws(",", texts)

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    spans = secrets.secret_spans(_table(spark, tables_dir, "documents"))
    return spans.select(
        "doc_id",
        *(count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC files and read back where each document lies."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_ids(_table(spark, tables_dir, "documents"), path, tokenizer_json(), END_ID)
    return token_files.token_digests(spark, path)


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents have each length in tokens, with totals for every context limit."""
    lengths = token_counts.token_lengths(_table(spark, tables_dir, "documents"), tokenizer_json())
    return token_counts.length_histogram(lengths)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the sources' target weights and tell how many words of each are taken."""
    units = saved(mixing.document_units(_table(spark, tables_dir, "documents")), "sizes")
    copies = mixing.balanced_copies(units)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return copies.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with other numbers, names or units."""
    docs, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return decontamination.benchmark_matches(docs, benchmark).drop("doc_key")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of 5-word shingles are at least 80% similar."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.withColumnRenamed("n_grams", "n_shingles")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove what 400-byte strings that occur more than once cover, from all documents."""
    cut = repeated_text.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's text with a subword model; documents in fold 0 of 10 stay out of the training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 10) == 0
    scores = lattice.text_log_probabilities(docs, ~held_out, lattice.piece_vocabulary(), F.col("lang"))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item by the words that they share."""
    return search.ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 1024 tokens as possible and tell where each piece lies."""
    pieces = packing.document_pieces(_table(spark, tables_dir, "documents"), packing.tokenizer_ranks(), END_ID)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
