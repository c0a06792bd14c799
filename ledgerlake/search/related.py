"""Find each document's exact nearest neighbours without comparing all pairs.

Three lossless optimizations reduce the work:

1. Documents that agree on every term found in more than one document form a group (``family``), which is compared
   once. Duplicates therefore never form pairs, even if each has its own serial number.
2. Prefix filtering: groups are paired only on their rarer terms, up to the point where the remaining, more frequent
   terms carry too little weight to reach the threshold.
3. Groups are compared locally in the task that pairs them (see ``meetings``). Only pairs that may be in the top k of
   either side are materialized and scored, however many near-duplicates a document has.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import (
    repartition_by_row_count,
    materialize,
    materialize_measured,
)
from ledgerlake.search.index import Corpus, count_postings, with_idf
from ledgerlake.search.meetings import find_candidate_pairs
from ledgerlake.search.ranking import DEFAULT_HITS, RANK_DECIMALS, RANK_STEP, best_first

_NUMBERING_LANES = 4096
# Broadcast each hash bucket's most frequent terms: at most about 100,000 short terms, whatever the vocabulary size.
_BROADCAST_TERMS_PER_LANE = 25
_MAX_BROADCAST_TERM_BYTES = 100
_PAIRS_PER_TASK = 50_000


def find_related_documents(
    corpus: Corpus, threshold: float = 0.8, k: int = DEFAULT_HITS
) -> DataFrame:
    """Return up to ``k`` other documents per ``file`` with a cosine ``score`` of at least ``threshold``, best first."""
    if not RANK_STEP < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    document_vectors = materialize(_build_document_vectors(corpus, threshold))
    # Keep k + 1 results throughout, since a document appears among its own group's nearest neighbours.
    groups = materialize(_build_group_vectors(document_vectors, k + 1))
    neighbours = materialize(
        _find_neighbour_groups(groups, threshold - RANK_STEP, k, corpus.size)
    )

    # Group members with the same norm have the same scores, so they share one shortlist.
    shortlist_keys = ["family", "length"]
    candidates = (
        HotKeys.find(document_vectors, "family", at_most=corpus.size)
        .salted_join(
            document_vectors.select(shortlist_keys).distinct(),
            neighbours,
            spread_by="length",
        )
        .select(
            *shortlist_keys,
            "dot",
            F.inline("contenders").alias("related_length", "related_file"),
        )
        .withColumn(
            "score",
            F.least(
                F.col("dot") / (F.col("length") * F.col("related_length")), F.lit(1.0)
            ),
        )
        .filter(F.round("score", RANK_DECIMALS) >= threshold)
    )
    entries = F.sort_array(F.collect_list(F.struct("rank", "related_file", "score")))
    shortlists = (
        best_first(candidates, shortlist_keys, k + 1, "related_file")
        .groupBy(shortlist_keys)
        .agg(entries.alias("shortlist"))
    )

    related = F.slice(
        F.filter("shortlist", lambda entry: entry["related_file"] != F.col("file")),
        1,
        k,
    )
    return (
        HotKeys.find(document_vectors, *shortlist_keys, at_most=corpus.size)
        .lookup(document_vectors.select("file", *shortlist_keys), shortlists)
        .select("file", F.posexplode(related).alias("place", "entry"))
        .select(
            "file",
            (F.col("place") + 1).cast("long").alias("rank"),
            "entry.related_file",
            "entry.score",
        )
    )


def _assign_term_ids(vocabulary: DataFrame) -> DataFrame:
    """Assign each shared term an ID (``number``), cheaper to shuffle than its text, and flag the ``common`` terms."""
    bucket = F.pmod(F.hash("term"), F.lit(_NUMBERING_LANES))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(F.desc("df"), "term"))
    term_id = F.when(F.col("df") > 1, rank * _NUMBERING_LANES + bucket)
    is_common = (rank <= _BROADCAST_TERMS_PER_LANE) & (
        F.octet_length("term") <= _MAX_BROADCAST_TERM_BYTES
    )
    return vocabulary.withColumns({"number": term_id, "common": is_common})


def _counts_with_term_ids(corpus: Corpus) -> DataFrame:
    """Return weighted counts with term IDs (``number``). Most rows are for common terms and are not shuffled."""
    vocabulary, rare_term_count = materialize_measured(
        _assign_term_ids(corpus.vocabulary), F.count_if(~F.col("common"))
    )
    common_terms = F.broadcast(vocabulary.filter("common"))
    if not rare_term_count:
        return replace(corpus, vocabulary=common_terms).weighted_counts()
    rare_postings = corpus.counts.join(common_terms, "term", "left_anti")
    rare_corpus = replace(
        corpus, counts=rare_postings, vocabulary=vocabulary.filter("NOT common")
    )
    return corpus.counts.join(common_terms, "term").unionByName(
        rare_corpus.weighted_counts()
    )


def _build_document_vectors(corpus: Corpus, threshold: float) -> DataFrame:
    """Return each document's group key (``family``), L2 norm (``length``), shared ``terms`` and their ``weights``.

    Terms are sorted rarest first. Documents with no shared terms are dropped.
    """
    tfidf = F.col("term_count") * F.col("idf")
    is_shared = F.col("df") > 1
    entry = F.struct("df", F.col("number").alias("term"), tfidf.alias("raw"))
    # IDF is derived from document frequency, so compute it after the shuffle instead of shuffling it.
    counts = _counts_with_term_ids(corpus).select("file", "term_count", "df", "number")
    documents = (
        with_idf(
            repartition_by_row_count(counts, count_postings(corpus.vocabulary), "file"),
            corpus.size,
        )
        .groupBy("file")
        .agg(
            F.sort_array(F.collect_list(F.when(is_shared, entry))).alias("shared"),
            F.sum(
                F.when(~is_shared, F.col("term_count") * F.col("term_count")).otherwise(
                    0
                )
            ).alias("own_mass"),
        )
        .filter(F.size("shared") > 0)
    )
    unique_idf_squared = (math.log((1 + corpus.size) / 2) + 1) ** 2
    squared_norm = unique_idf_squared * F.col("own_mass") + _sum_of_squares(
        F.col("shared.raw")
    )
    # Within a group, a smaller norm means a higher score. In very long documents the effect of one more unique
    # term may be lost when scores are rounded, so those are only grouped if their norms are equal.
    is_very_long = F.col("squared") > unique_idf_squared * threshold / (10 * RANK_STEP)
    signature = F.struct(
        "shared.term", "shared.raw", F.when(is_very_long, F.col("own_mass"))
    )
    return documents.withColumn("squared", squared_norm).select(
        "file",
        F.sha2(F.to_json(signature), 256).alias("family"),
        F.sqrt("squared").alias("length"),
        F.col("shared.term").alias("terms"),
        F.col("shared.raw").alias("weights"),
    )


def _build_group_vectors(document_vectors: DataFrame, max_candidates: int) -> DataFrame:
    """Return each group's compact ``id``, ``terms``, ``weights`` and the members that can be nearest neighbours."""
    norm_window = Window.partitionBy("family").orderBy("length", F.desc("file"))
    return (
        document_vectors.withColumn("place", F.row_number().over(norm_window))
        .filter(F.col("place") <= max_candidates)
        .groupBy("family")
        .agg(
            F.first("terms").alias("terms"),
            F.first("weights").alias("weights"),
            F.min("length").alias("shortest"),
            F.collect_list(F.struct("length", "file")).alias("contenders"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _find_neighbour_groups(
    groups: DataFrame, min_score: float, k: int, at_most: int
) -> DataFrame:
    """Return the ``dot`` product and ``contenders`` of each group's candidate neighbours, including itself."""
    representative = F.array_max(
        F.filter("contenders", lambda member: member["length"] == F.col("shortest"))
    )
    vectors = groups.withColumn("closest", representative).select(
        "id", "closest.file", "closest.length", "terms", "weights"
    )
    both_directions = F.array(
        F.struct("family", F.col("other_contenders").alias("contenders")),
        F.struct(F.col("other_family").alias("family"), "contenders"),
    )
    inter_group = _score_pairs(
        find_candidate_pairs(vectors, min_score, k, at_most), groups, at_most
    )
    intra_group = groups.filter(F.size("contenders") > 1).withColumn(
        "dot", _sum_of_squares(F.col("weights"))
    )
    return inter_group.select("dot", F.inline(both_directions)).unionByName(
        intra_group.select("dot", "family", "contenders")
    )


def _score_pairs(pairs: DataFrame, groups: DataFrame, at_most: int) -> DataFrame:
    """Join each (``id``, ``other_id``) pair to both of its groups and compute their ``dot`` product."""
    pairs, pair_count = materialize_measured(pairs, F.count("*"))
    weights = F.map_from_arrays("terms", "weights").alias("weights")
    vectors = groups.select("id", "family", "shortest", "contenders", weights)
    joined = pairs
    if pair_count > _PAIRS_PER_TASK:
        # ID pairs are small but expensive to score, so partitioning by size in bytes would give too few tasks.
        joined = pairs.repartition(
            math.ceil(pair_count / _PAIRS_PER_TASK), "id", "other_id"
        )
    for prefix, opposite_prefix in (("", "other_"), ("other_", "")):
        hot_keys = HotKeys.find(pairs, f"{prefix}id", at_most=min(pair_count, at_most))
        joined = hot_keys.salted_join(
            joined,
            vectors.toDF(*(prefix + name for name in vectors.columns)),
            f"{opposite_prefix}id",
        )
    products = F.map_values(
        F.map_zip_with("weights", "other_weights", lambda _, x, y: F.zeroifnull(x * y))
    )
    return joined.withColumn(
        "dot", F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    )


def _sum_of_squares(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
