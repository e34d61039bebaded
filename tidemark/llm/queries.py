"""One job for each corpus operator, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, disclosure, fill_in_middle, jaccard, licenses, packing,
                          proximity_graph, quality_rules, repeats, sharding, token_counts, url_rules)
from tidemark.sources.files import table_path

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the words that give it away."""
    return disclosure.personal_data(_table(spark, folder, "documents"))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontamination.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    return packing.packed_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return repeats.without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token counts of every document."""
    docs = _table(spark, folder, "documents")
    return token_counts.token_counts(docs, token_counts.estimated_vocabulary(docs, _tokenizer("piece_bpe_32k.model")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents"), width=3, percent=90)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to shards of equal weight."""
    return sharding.sharded_documents(_table(spark, folder, "documents"), [1.0] * SHARDS)


def scanned_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scanned_licenses(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return url_rules.judged_urls(_table(spark, folder, "pages"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and verdicts for every document."""
    return quality_rules.judged_documents(_table(spark, folder, "documents"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut in three with the middle moved to the end, as digests of the new and the restored text."""
    cut = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    rows = _table(spark, folder, "embeddings")
    return proximity_graph.nearest(rows, rows.where("vec_id % 100 = 0"))
