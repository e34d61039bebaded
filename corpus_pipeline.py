"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
its predecessor kept and the folder of tables.  All but the last return
documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import uncontaminated
from tidemark.llm.disclosure import sanitised
from tidemark.llm.jaccard import distinct_documents
from tidemark.llm.packing import packed_documents
from tidemark.llm.quality_rules import good_documents
from tidemark.llm.storage import Scratch, passing_tables
from tidemark.sources.files import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; a null or empty text does."""
    return good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows."""
    return distinct_documents(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; blank items are in none."""
    return uncontaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def take_out_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, in the texts; null texts stay null."""
    return sanitised(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences; a null text is a single token."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("personal data", take_out_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again by the next.

    Tables that no later stage reads are deleted on the way; the last result stays.
    """
    docs, before = spark.read.parquet(table_path(sf_dir, "documents")), None
    for name, stage in STAGES:
        scratch = Scratch(spark, f"pipeline-{name.replace(' ', '-')}")
        with passing_tables():
            docs = scratch.keep(stage(spark, docs, sf_dir), "result")
        if before:
            before.delete()
        before = scratch
    return docs
