"""Compute corpus token budgets from an exact histogram of document lengths.

The corpus is tokenized once and only partial counts are shuffled. Totals, quantiles and truncation statistics are
then derived from suffix sums over the histogram, without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import text_or_empty
from ledgerlake.llm.tokens import Vocabulary
from ledgerlake.runtime import materialize, ensure_parallelism

# A text has under 2**31 tokens, so no window partition exceeds 2**16 rows, and at most 2**16 bands are broadcast.
_BAND_BITS = 15


def length_histogram(
    documents: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return one row per distinct token ``length``, with its count of ``documents`` and cumulative statistics.

    ``documents_from`` and ``tokens_from`` cover documents of at least that length; ``total_documents`` and
    ``total_tokens`` cover the corpus. ``quantile`` is the fraction of documents of at most that length.
    ``truncated_tokens`` is the corpus token count if every document is truncated to that length. ``previous_length``
    is the next shorter length in the histogram.

    Every row is counted, including duplicates and regardless of id. Null, empty and blank texts count at their token
    length, which is zero if the tokenizer drops whitespace, and long texts are never truncated. Other columns are
    ignored; empty input gives an empty histogram.
    """
    encoded_df = (vocabulary or Vocabulary.load()).encode(
        ensure_parallelism(documents.select(text_or_empty().alias("text")))
    )
    counts = encoded_df.groupBy(F.col("tokens").alias("length")).agg(
        F.count("*").alias("documents")
    )
    return with_suffix_sums(materialize(counts))


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative statistics to ``length`` and ``documents`` rows, summing within and then across length bands."""
    banded_df = counts.withColumns(
        {
            "band": F.shiftright("length", _BAND_BITS),
            "tokens": F.col("length") * F.col("documents"),
        }
    )
    band_window = Window.orderBy("band")
    later_bands = band_window.rowsBetween(1, Window.unboundedFollowing)
    all_bands = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = ("documents", "tokens")
    band_totals = banded_df.groupBy("band").agg(
        F.max("length").alias("last"), *(F.sum(name).alias(name) for name in measures)
    )
    band_totals = band_totals.select(
        "band",
        F.lag("last").over(band_window).alias("length_before"),
        *(
            F.coalesce(F.sum(name).over(later_bands), F.lit(0)).alias(f"later_{name}")
            for name in measures
        ),
        *(F.sum(name).over(all_bands).alias(f"total_{name}") for name in measures),
    )
    length_desc_window = Window.partitionBy("band").orderBy(F.desc("length"))
    suffix_sums = banded_df.join(F.broadcast(band_totals), "band").select(
        "length",
        "documents",
        *(
            (F.sum(name).over(length_desc_window) + F.col(f"later_{name}")).alias(
                f"{name}_from"
            )
            for name in measures
        ),
        "total_documents",
        "total_tokens",
        F.coalesce(F.lead("length").over(length_desc_window), "length_before").alias(
            "previous_length"
        ),
    )
    return suffix_sums.withColumns(
        {
            "quantile": F.expr(
                "(total_documents - documents_from + documents) / total_documents"
            ),
            "truncated_tokens": F.expr(
                "total_tokens - tokens_from + length * documents_from"
            ),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the ``tokens_kept``, ``tokens_lost`` and ``documents_cut`` counts for each ``context_limit``."""
    context_limits = F.lit(sorted(set(limits))).cast("array<long>")
    is_longest = F.col("documents_from") == F.col("documents")
    limits_in_bin = F.filter(
        context_limits,
        lambda limit: (limit > F.coalesce("previous_length", F.lit(-1)))
        & ((limit <= F.col("length")) | is_longest),
    )
    tokens_lost = F.expr("tokens_from - least(context_limit, length) * documents_from")
    return histogram.withColumn("context_limit", F.explode(limits_in_bin)).select(
        "context_limit",
        (F.col("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        F.expr("documents_from - IF(context_limit < length, 0, documents)").alias(
            "documents_cut"
        ),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share`` in [0, 1], return the smallest ``length`` covering at least that fraction of documents."""
    probability_array = F.lit(
        [Decimal(str(p)) for p in sorted(set(probabilities))]
    ).cast("array<decimal(16, 15)>")
    num_shorter = F.col("total_documents") - F.col("documents_from")

    def is_in_bin(probability):
        rank = F.greatest(F.ceil(probability * F.col("total_documents")), F.lit(1))
        return rank.between(num_shorter + 1, num_shorter + F.col("documents"))

    quantiles = histogram.select(
        F.explode(F.filter(probability_array, is_in_bin)).alias("share"), "length"
    )
    return quantiles.withColumn("share", F.col("share").cast("double"))
