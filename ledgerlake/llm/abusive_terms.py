"""Learn corpus-specific abusive terms, in any language, from a sample of moderator-labelled documents.

The terms extend the lexicon used by the quality classifier's civility heuristics. A word is a candidate if nearly
all labelled texts containing it are toxic and the association is statistically significant. Each toxic text then votes
for its top-scoring candidates, and a word is selected if a minimum share of its toxic texts vote for it. This excludes
ordinary words from a toxic text that was edited and reposted many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import select_keyed_texts
from ledgerlake.llm.expressions import is_bottom_k_candidate
from ledgerlake.llm.labellers import get_distinct_words
from ledgerlake.llm.lexicons import FUNCTION_WORDS
from ledgerlake.llm.tasks import map_texts
from ledgerlake.runtime import materialize, materialize_measured, ensure_parallelism

MAX_SAMPLE_LABELS = 20_000
TERMS_PER_TEXT = 5
MIN_TOXIC_SHARE = 0.8
MIN_COVERAGE_SHARE = 0.1
# In nats. A word unrelated to abuse reaches this threshold with probability below exp(-9).
MIN_LOG_LIKELIHOOD_RATIO = 9.0


def learn_abusive_terms(
    documents: DataFrame, labels: DataFrame, sample_labels: int = MAX_SAMPLE_LABELS
) -> frozenset[str]:
    """Return the lowercase words associated with documents marked toxic in ``labels`` (``doc_id``, ``toxic``).

    Samples up to ``sample_labels`` labelled ids by lowest hash. Each text contributes at most ``TERMS_PER_TEXT``
    words, with ties broken alphabetically. Texts are not truncated, and those with the same words are deduplicated.
    Null ids, null or conflicting labels, texts without words and extra columns are ignored. Returns an empty set
    if the sample lacks either toxic or non-toxic texts, for example when either table is empty.
    """
    labelled_df = (
        select_keyed_texts(documents)
        .select("key.doc_id", "text")
        .join(_sample_labels(labels, sample_labels), "doc_id")
    )
    tokenized_df = map_texts(
        ensure_parallelism(labelled_df.drop("doc_id")),
        lambda text: (get_distinct_words(text),),
        "words array<string>",
    )
    toxic_word_count = F.sum(F.size("words") * F.col("toxic").cast("int"))
    texts_df, base_rate = materialize_measured(
        tokenized_df.distinct(), F.try_divide(toxic_word_count, F.sum(F.size("words")))
    )
    if base_rate in (None, 0, 1):
        return frozenset()

    occurrences_df = ensure_parallelism(texts_df).withColumn(
        "text", F.xxhash64("words")
    )
    occurrences_df = occurrences_df.select(
        "text", "toxic", F.explode("words").alias("word")
    )
    ranked_candidates = F.sort_array(
        F.collect_list(F.struct(-F.col("evidence"), "word", "toxic_texts"))
    )
    selected_terms_df = (
        occurrences_df.filter("toxic")
        .join(materialize(_score_candidate_terms(occurrences_df, base_rate)), "word")
        .groupBy("text")
        .agg(F.slice(ranked_candidates, 1, TERMS_PER_TEXT).alias("terms"))
        .select(F.inline("terms"))
        .groupBy("word", "toxic_texts")
        .count()
        .filter(F.col("count") >= MIN_COVERAGE_SHARE * F.col("toxic_texts"))
    )
    return (
        frozenset(row["word"] for row in selected_terms_df.collect()) - FUNCTION_WORDS
    )


def _sample_labels(labels: DataFrame, sample_labels: int) -> DataFrame:
    """Sample up to ``sample_labels`` rows of (``doc_id``, ``toxic``). The limit makes the result safe to broadcast."""
    non_null_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    doc_labels_df = non_null_df.groupBy("doc_id").agg(
        F.bool_and("toxic").alias("toxic"), F.bool_or("toxic").alias("ever_toxic")
    )
    consistent_df, label_count = materialize_measured(
        doc_labels_df.filter("toxic = ever_toxic").drop("ever_toxic"), F.count("*")
    )
    id_hash = F.xxhash64("doc_id")
    candidates_df = consistent_df.filter(
        is_bottom_k_candidate(id_hash, sample_labels, F.lit(label_count))
    )
    return F.broadcast(candidates_df.orderBy(id_hash, "doc_id").limit(sample_labels))


def _score_candidate_terms(occurrences_df: DataFrame, base_rate: float) -> DataFrame:
    """Return candidate words with ``evidence``, the log-likelihood ratio of their toxic share against ``base_rate``."""
    toxic_count = F.col("toxic_texts")
    non_toxic_count = F.col("civil_texts")
    toxic_share = toxic_count / (toxic_count + non_toxic_count)
    log_likelihood_ratio = toxic_count * F.ln(toxic_share / base_rate) + F.zeroifnull(
        non_toxic_count * F.ln((1 - toxic_share) / (1 - base_rate))
    )
    return (
        occurrences_df.groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic_texts"),
            F.count_if(~F.col("toxic")).alias("civil_texts"),
        )
        .filter(
            (toxic_share >= max(MIN_TOXIC_SHARE, base_rate))
            & (log_likelihood_ratio >= MIN_LOG_LIKELIHOOD_RATIO)
        )
        .select("word", "toxic_texts", log_likelihood_ratio.alias("evidence"))
    )
