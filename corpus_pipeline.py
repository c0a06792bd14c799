"""Corpus pipeline: quality filtering, deduplication, benchmark decontamination and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of input tables. Every stage except the last filters rows and preserves the schema.

The first stage drops null, empty and blank texts, and the second drops duplicate rows. Nulls in any other column,
including the id, are preserved. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.exact_dedup import drop_exact_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality import drop_low_quality
from ledgerlake.llm.queries import read_corpus_table, get_abusive_terms
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the documents and drop those it flags as low quality or abusive."""
    return drop_low_quality(docs, get_abusive_terms(docs, sf_dir))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact duplicates."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch space."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
