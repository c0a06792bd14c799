"""Helpers for selecting document text, building document keys and filtering by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.runtime import materialize, unique_name


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null composite key from ``doc_id`` and a text hash that distinguishes rows with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("edition"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each row."""
    return documents.select(document_key().alias("key"), text_or_empty().alias("text"))


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against the ``key`` column of ``excluded_df``."""
    return _filter_by_key(documents, excluded_df, "left_anti")


def select_retained_documents(
    documents: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return one row per retained document, given each document's ``key``, ``kept`` flag and ``rows`` count."""
    dropped_or_duplicated_df = materialize(
        decisions_df.filter("NOT kept OR rows > 1").select("key", "kept")
    )
    key_col = unique_name("key")
    duplicates_df = _filter_by_key(
        documents, dropped_or_duplicated_df.filter("kept"), "left_semi"
    ).withColumn(key_col, document_key())
    return exclude_documents(documents, dropped_or_duplicated_df).union(
        duplicates_df.dropDuplicates([key_col]).drop(key_col)
    )


def _filter_by_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter by key. Materializing the keys lets Spark broadcast them when small enough, avoiding a text shuffle."""
    join_key = unique_name("key")
    return documents.join(
        materialize(keys_df.select(F.col("key").alias(join_key))),
        document_key() == F.col(join_key),
        how,
    )
