"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Texts are normalized to templates, in which each number, name and unit is a typed placeholder. Token windows from a
document's template are hash-joined to the benchmark's windows, and aligned windows form a passage. A passage matches
only if its slot substitutions are consistent: a repeated item value always maps to the same document value, and
distinct names map to distinct names.

Names are detected by capitalization, which is lost if a copy changes case, so windows of the lowercased words
are joined too. Each task emits only windows that pass a Bloom filter of the benchmark; no text is shuffled.

A document's *excerpt* is the set of its windows that occur in the benchmark. Documents with the same excerpt contain
the same items, so each distinct excerpt is checked once. This avoids a many-to-many join explosion on common phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import (
    document_key,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from ledgerlake.llm.expressions import let
from ledgerlake.llm.template_windows import (
    KIND_MASK,
    NAME,
    build_document_windows,
    build_item_windows,
)
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize, ensure_parallelism

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_matched: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    Output columns are ``doc_id``, ``item_id``, ``matched_tokens`` (out of ``item_tokens``), ``reparameterised``
    (whether any slot value changed) and the document's ``key``. A document matches an item if consistent passages
    cover at least ``min_matched`` of the item's tokens, or all tokens of a shorter item. Case, punctuation and
    whitespace are ignored.

    Texts with fewer than five tokens, including null and empty texts, never match. Long texts are not truncated.
    Duplicate rows in either table count once, and a null id is a valid id. Other columns are ignored. The result
    is empty if either table is empty.
    """
    doc_excerpts_df, matches_df = _match_excerpts(
        documents, benchmark, window, min_matched
    )
    doc_matches_df = HotKeys.find(doc_excerpts_df, "excerpt").salted_join(
        doc_excerpts_df, matches_df, spread_by="key"
    )
    return doc_matches_df.select(
        "key.doc_id",
        "item_id",
        "matched_tokens",
        "item_tokens",
        "reparameterised",
        "key",
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_matched: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Return each input row's ``doc_id``, a ``contaminated`` flag, the matched ``item_ids``, the maximum
    ``matched_tokens`` across those items, and whether any match was ``reparameterised``.
    """
    doc_excerpts_df, matches_df = _match_excerpts(
        documents, benchmark, window, min_matched
    )
    summaries_df = materialize(
        matches_df.groupBy("excerpt").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    contaminated_df = (
        HotKeys.find(doc_excerpts_df, "excerpt")
        .salted_join(doc_excerpts_df, summaries_df, spread_by="key")
        .drop("excerpt")
    )
    return (
        documents.select(document_key().alias("key"))
        .join(materialize(contaminated_df), "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("item_ids").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_matched: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    doc_excerpts_df, matches_df = _match_excerpts(
        documents, benchmark, window, min_matched
    )
    contaminated_excerpts_df = materialize(matches_df.select("excerpt").distinct())
    return exclude_documents(
        documents,
        HotKeys.find(doc_excerpts_df, "excerpt").lookup(
            doc_excerpts_df, contaminated_excerpts_df
        ),
    )


def _match_excerpts(
    documents: DataFrame, benchmark: DataFrame, window: int, min_matched: int
) -> tuple[DataFrame, DataFrame]:
    """Return (``key``, ``excerpt``) for documents with an excerpt, and the item matches for each distinct excerpt."""
    item_key = F.struct("item_id", F.xxhash64(text_or_empty()).alias("edition"))
    items_df = benchmark.select(
        item_key.alias("key"), text_or_empty().alias("text")
    ).distinct()
    item_windows_df = materialize(build_item_windows(items_df, window))
    excerpts_df = materialize(_build_excerpts(documents, item_windows_df))
    excerpt_windows_df = excerpts_df.dropDuplicates(["excerpt"]).select(
        "excerpt", F.inline("windows")
    )
    return excerpts_df.select("key", "excerpt"), _held_items(
        excerpt_windows_df, item_windows_df, min_matched
    )


def _build_excerpts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Collect matching ``windows`` per ``key``, with positions relative to the first, and hash them as ``excerpt``."""
    doc_windows_df = build_document_windows(
        ensure_parallelism(select_keyed_texts(documents)), wanted
    )
    sorted_windows = F.sort_array(
        F.collect_set(F.struct("position", "hash", "width", "slots"))
    )

    def normalize_positions(windows: Column) -> Column:
        return F.transform(
            windows,
            lambda w: w.withField("position", w["position"] - windows[0]["position"]),
        )

    return (
        doc_windows_df.join(wanted, ["hash", "width"], "left_semi")
        .groupBy("key")
        .agg(let(sorted_windows, normalize_positions).alias("windows"))
        .withColumn("excerpt", F.sha2(F.col("windows").cast("string"), 256))
    )


def _held_items(found: DataFrame, wanted: DataFrame, min_matched: int) -> DataFrame:
    """Find the items each ``excerpt`` contains by aligning their windows and aggregating the consistent passages."""
    column_mapping = {
        "key": "item",
        **{name: f"item_{name}" for name in ("position", "tokens", "slots")},
    }
    substitutions = F.arrays_zip("item_slots", "slots")
    positions = F.sequence("first", "last")
    passages_df = (
        found.join(wanted.withColumnsRenamed(column_mapping), ["hash", "width"])
        .groupBy(
            "excerpt",
            "item",
            "item_tokens",
            F.expr("position - item_position").alias("alignment"),
        )
        .agg(
            _collect_distinct_elements(substitutions).alias("fillings"),
            _collect_distinct_elements(positions).alias("positions"),
        )
    )
    has_changed_slot = F.exists(
        "fillings", lambda pair: pair["item_slots"] != pair["slots"]
    )
    return (
        passages_df.filter(_is_consistent_substitution(F.col("fillings")))
        .groupBy("excerpt", "item", "item_tokens")
        .agg(
            F.size(_collect_distinct_elements(F.col("positions"))).alias(
                "matched_tokens"
            ),
            F.bool_or(has_changed_slot).alias("reparameterised"),
        )
        .filter(F.col("matched_tokens") >= F.least("item_tokens", F.lit(min_matched)))
        .select(
            "excerpt",
            "item.item_id",
            "matched_tokens",
            "item_tokens",
            "reparameterised",
        )
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    """Collect the distinct array elements per group. Each group covers one item, so its length bounds the result."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that each item value maps to a single replacement and that distinct names have distinct replacements."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_substitutions = F.filter(
        substitutions, lambda pair: pair["item_slots"].bitwiseAND(KIND_MASK) == NAME
    )
    return all_distinct(substitutions["item_slots"]) & all_distinct(
        name_substitutions["slots"]
    )
