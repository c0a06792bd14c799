"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.abusive_terms import learn_abusive_terms
from ledgerlake.llm.decontamination import contamination_report
from ledgerlake.llm.exact_dedup import find_exact_duplicate_groups
from ledgerlake.llm.html_extraction import extract_main_text
from ledgerlake.llm.language import identify_languages, train_dictionaries
from ledgerlake.llm.lexicons import INSULTS
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.pseudonyms import pseudonymise
from ledgerlake.llm.quality import QualityClassifier
from ledgerlake.llm.secret_scan import (
    BASE_RULES,
    RANDOM_STRING_RULE,
    RULES,
    scan_secrets,
)
from ledgerlake.llm.simhash import find_near_duplicate_groups
from ledgerlake.llm.token_counts import length_histogram
from ledgerlake.sources import files
from ledgerlake.sources.inputs import table_path

PSEUDONYM_SECRET_SETTING = "spark.ledgerlake.pseudonyms.secret"
_PUBLIC_DEMO_SECRET = "for trials only"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_abusive_terms(documents: DataFrame, data_dir: str) -> frozenset[str]:
    """Return the built-in insults, plus terms learned from toxic documents if a ``labels`` table exists."""
    spark = documents.sparkSession
    if not files.exists(spark, table_path(data_dir, "labels")):
        return INSULTS
    return INSULTS | learn_abusive_terms(
        documents, read_corpus_table(spark, data_dir, "labels")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with format-preserving pseudonyms.

    The key is read from ``spark.ledgerlake.pseudonyms.secret``. If it is unset, the query logs a warning and falls
    back to a publicly known key, which is only suitable for demos.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is unset, so anyone can undo the pseudonyms.", PSEUDONYM_SECRET_SETTING
        )
    pseudonymised = pseudonymise(
        read_corpus_table(spark, data_dir), secret or _PUBLIC_DEMO_SECRET
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets: counts and a digest of the base rule matches, and a list of all spans.

    Offsets cover the full match, so an assignment runs from its variable name to the end of its value.
    """
    kinds = F.lit([rule.kind for rule in RULES])

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def to_sortable_entry(span: Column) -> Column:
        label = F.concat_ws(":", span.kind, span.match_start, span.end)
        return F.struct(
            span.match_start, F.array_position(kinds, span.kind), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != RANDOM_STRING_RULE.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per token length, with totals, quantiles and the tokens retained at each context limit."""
    return length_histogram(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's quality, using a model trained on heuristic labels of the same corpus."""
    documents = read_corpus_table(spark, data_dir)
    return QualityClassifier.fit(
        documents, insults=get_abusive_terms(documents, data_dir)
    ).score(documents)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names or units."""
    return contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    groups = find_exact_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token ids."""
    return pack_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag near ties, training on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_languages(
        documents, train_dictionaries(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_guess").alias("lang_pred"),
        "score",
        "margin",
        (F.col("language") != F.col("best_guess")).alias("rejected"),
    )
