"""Score and rank documents for a table of questions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import (
    repartition_by_row_count,
    materialize,
    materialize_measured,
    run_concurrently,
)
from ledgerlake.search.index import SearchIndex, count_postings

DEFAULT_HITS = 2
MAX_HITS = 1000
ANSWER_LENGTH = 900
MIN_QUESTION_LENGTH = 3
NO_MATCH = "No matching policy found."

# Scores are rounded to this many decimals for ranking, so floating-point summation order can't affect a rank.
RANK_DECIMALS = 6
RANK_STEP = 10.0**-RANK_DECIMALS

BROADCAST_TERMS_SETTING = "spark.ledgerlake.search.maxBroadcastTerms"
DEFAULT_BROADCAST_TERMS = 1_000_000

# Spark pushes IN lists of up to this many values down to Parquet. Longer lists are pushed only as a min/max range.
_PUSHED_VALUES = 10
_MAX_PUSHED_LISTS = 5


def best_first(
    rows: DataFrame, per: Sequence[str], k: int, name: str = "file"
) -> DataFrame:
    """Return the top ``k`` rows of each ``per`` group with their ``rank``, by score then ``name``, both descending.

    Spark applies the rank filter in every task before the shuffle, so no group is shuffled in full.
    """
    # Spark's round() converts to decimal, which is too slow to run on every scored pair.
    rounded = F.floor(F.col("score") * 10**RANK_DECIMALS + 0.5)
    window = Window.partitionBy(*per).orderBy(rounded.desc(), F.desc(name))
    ranked = rows.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked.withColumn("rank", F.col("rank").cast("long"))


@dataclass(frozen=True)
class _QueryVectors:
    """Materialized query vectors, as rows of ``question_id``, ``term`` and query weight (``asked``).

    ``size`` is their row count, and ``matches`` is the row count of their join with the postings.
    """

    terms: DataFrame
    size: int
    matches: int

    @classmethod
    def of(cls, index: SearchIndex, questions: DataFrame) -> _QueryVectors:
        vectors = index.question_vectors(questions).withColumnRenamed("weight", "asked")
        terms, size = materialize_measured(vectors, F.count("*"))
        return cls(terms, size, count_postings(terms.join(index.vocabulary, "term")))

    def reshaped(self, terms: DataFrame) -> _QueryVectors:
        """Return a copy with new ``terms`` for the same questions. They must be no larger than the original."""
        return _QueryVectors(terms, self.size, self.matches)

    @property
    def are_few(self) -> bool:
        return self.size <= int(
            self.terms.sparkSession.conf.get(
                BROADCAST_TERMS_SETTING, str(DEFAULT_BROADCAST_TERMS)
            )
        )

    def meet(self, documents: DataFrame, on: str = "term") -> DataFrame:
        """Join the query terms to document rows, with a broadcast join if they fit and a salted join otherwise."""
        if self.are_few:
            return _push_down_in_filter(documents, on, self.terms, self.size).join(
                F.broadcast(self.terms), on
            )
        return HotKeys.find(documents, on).salted_join(
            documents, self.terms, spread_by="file"
        )

    def meet_in_portions(self, postings: DataFrame) -> DataFrame:
        """Join like ``meet``, but bound the matches per task and co-locate each question-file pair for aggregation."""
        if not self.are_few:
            return repartition_by_row_count(
                self.meet(postings), self.matches, "question_id", "file"
            )
        matching_postings = postings.join(F.broadcast(self.terms), "term", "left_semi")
        return self.meet(
            repartition_by_row_count(matching_postings, self.matches, "file")
        )


def _push_down_in_filter(
    table: DataFrame, name: str, keys_df: DataFrame, size: int
) -> DataFrame:
    """Push the ``name`` values of ``keys_df`` down to the table scan, if its row count ``size`` is small enough."""
    if not 0 < size <= _PUSHED_VALUES * _MAX_PUSHED_LISTS:
        return table
    values = sorted({row[name] for row in keys_df.select(name).collect()})
    return table.filter(
        reduce(
            or_, (F.col(name).isin(*batch) for batch in batched(values, _PUSHED_VALUES))
        )
    )


def _compute_term_scores(matches: DataFrame) -> DataFrame:
    return matches.select(
        "question_id", "file", (F.col("asked") * F.col("weight")).alias("score")
    )


def _sum_term_scores(term_scores: DataFrame) -> DataFrame:
    return term_scores.groupBy("question_id", "file").agg(
        F.least(F.sum("score"), F.lit(1.0)).alias("score")
    )


def _top_k_hits(scores: DataFrame, k: int) -> DataFrame:
    return best_first(scores, ["question_id"], k).select(
        "question_id", "rank", "file", "score"
    )


def _validate_k(k: int) -> None:
    if not 1 <= k <= MAX_HITS:
        raise ValueError(f"A question can have 1 to {MAX_HITS} hits, not {k}.")


def cosine_scores(index: SearchIndex, questions: DataFrame) -> DataFrame:
    """Return the cosine ``score`` of every question-document pair that shares a term."""
    return _sum_term_scores(
        _compute_term_scores(
            _QueryVectors.of(index, questions).meet_in_portions(index.postings)
        )
    )


def top_documents(
    index: SearchIndex, questions: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Return the top ``k`` documents for each question. Documents with no matching term rank with score 0."""
    _validate_k(k)
    # Ties at zero are broken by descending file name, so only the last k names can ever pad the results.
    query_vectors, last_files = run_concurrently(
        lambda: _QueryVectors.of(index, questions),
        lambda: index.documents.select("file").orderBy(F.desc("file")).take(k),
    )
    padding_files = F.explode(
        F.lit([row.file for row in last_files]).cast("array<string>")
    )
    zero_scores = questions.select(
        "question_id", padding_files.alias("file"), F.lit(0.0).alias("score")
    )
    hits = _top_k_hits(
        _sum_term_scores(
            _compute_term_scores(query_vectors.meet_in_portions(index.postings))
        ),
        k,
    ).drop("rank")
    # At most 2 * k rows per question remain, so the last two steps can share one shuffle.
    return _top_k_hits(
        _sum_term_scores(hits.unionByName(zero_scores).repartition("question_id")), k
    )


def answer_questions(
    index: SearchIndex,
    questions: DataFrame,
    k: int = DEFAULT_HITS,
    min_score: float = 0.0,
) -> DataFrame:
    """Answer each question with the start of its top document, and list its top ``k`` documents as ``sources``.

    Null and too-short questions are dropped. Questions with no hit scoring at least ``min_score`` get ``NO_MATCH``.
    """
    questions = questions.filter(F.length("question") >= MIN_QUESTION_LENGTH).select(
        "question_id", "question"
    )
    hits = top_documents(index, questions, k).filter(F.col("score") >= min_score)
    sorted_hits = F.sort_array(F.collect_list(F.struct("rank", "file", "score")))
    best_hits, answered_count = materialize_measured(
        hits.groupBy("question_id").agg(
            F.array_join(sorted_hits["file"], ", ").alias("sources"),
            *(F.get(sorted_hits, 0)[name].alias(name) for name in ("file", "score")),
        ),
        F.count("*"),
    )
    documents = _push_down_in_filter(index.documents, "file", best_hits, answered_count)
    excerpts = documents.select(
        "file", F.left("text", F.lit(ANSWER_LENGTH)).alias("answer")
    )
    answers = HotKeys.find(best_hits, "file", at_most=answered_count).lookup(
        best_hits, excerpts
    )
    return questions.join(answers, "question_id", "left").select(
        "question_id",
        "question",
        F.coalesce("answer", F.lit(NO_MATCH)).alias("answer"),
        "sources",
        "score",
    )


def answer_sources(
    index: SearchIndex, questions: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Return each question's top ``k`` documents with their full text. Null and too-short questions are dropped."""
    hits = top_documents(
        index, questions.filter(F.length("question") >= MIN_QUESTION_LENGTH), k
    )
    hits, hit_count = materialize_measured(hits, F.count("*"))
    documents = _push_down_in_filter(index.documents, "file", hits, hit_count)
    sources = HotKeys.find(hits, "file", at_most=hit_count).salted_join(
        hits, documents, spread_by="question_id"
    )
    return sources.select("question_id", "rank", "title", "file", "text", "score")


def pruned_top_documents(
    index: SearchIndex, questions: DataFrame, k: int = DEFAULT_HITS, slack: float = 0.0
) -> DataFrame:
    """Return the top ``k`` matching documents per question, scoring only those that could be among them.

    Scores are always exact. With no ``slack`` the ranking is exact too; otherwise pruning is more aggressive,
    and a missed document outscores the last hit by at most that fraction.
    """
    return _top_k_hits(pruned_cosine_scores(index, questions, k, slack), k)


def pruned_cosine_scores(
    index: SearchIndex, questions: DataFrame, k: int = DEFAULT_HITS, slack: float = 0.0
) -> DataFrame:
    """Return the ``cosine_scores`` that remain after top-``k`` MaxScore pruning (Turtle and Flood, 1995).

    The champion lists give a score threshold that k documents are known to reach. The most frequent terms, whose
    combined contribution can't reach it, generate no candidates, which skips the longest posting lists. Partial scores
    on the other terms then tighten the threshold, and only candidates whose upper bound reaches it are fully scored.
    """
    _validate_k(k)
    index = index.with_champions() if index.champions is None else index
    query_vectors = _QueryVectors.of(index, questions)
    postings = index.postings
    champion_matches = materialize(query_vectors.meet(index.champions))
    initial_hits = _top_k_hits(
        _sum_term_scores(_compute_term_scores(champion_matches)), k
    )
    cutoffs = query_vectors.reshaped(
        _compute_term_cutoffs(
            champion_matches.filter("rank = 1"),
            index.vocabulary,
            _compute_score_thresholds(initial_hits, k, slack),
        )
    )

    # Assuming every other weight is at its cutoff, a document scores the threshold plus its excess over the cutoffs.
    upper_bound = F.max("bar") + F.sum(
        F.col("asked") * (F.col("weight") - F.col("cut"))
    )
    candidates = materialize(
        cutoffs.meet_in_portions(postings)
        .filter("weight >= cut")
        .groupBy("question_id", "file")
        .agg(
            F.sum(F.col("asked") * F.col("weight")).alias("score"),
            upper_bound.alias("ceiling"),
        )
    )
    refined_thresholds = query_vectors.reshaped(
        _compute_score_thresholds(_top_k_hits(candidates, k), k)
    )
    final_candidates = (
        refined_thresholds.meet(candidates, on="question_id")
        .filter("ceiling >= bar")
        .select("question_id", "file")
    )
    if slack:
        # The documents that set the initial threshold may have been pruned.
        final_candidates = final_candidates.unionByName(
            initial_hits.select("question_id", "file")
        ).distinct()
    candidate_terms = materialize(
        query_vectors.meet(final_candidates, on="question_id")
    )
    matching_postings = query_vectors.reshaped(
        query_vectors.terms.select("term").distinct()
    ).meet(postings)
    return _sum_term_scores(
        _compute_term_scores(matching_postings.join(candidate_terms, ["file", "term"]))
    )


def _compute_score_thresholds(hits: DataFrame, k: int, slack: float = 0.0) -> DataFrame:
    """Return a threshold (``bar``) per question: just below its k-th score plus slack, or 0 with fewer than k hits."""
    threshold = F.when(F.count("*") == k, F.min("score") * (1 + slack) - 2 * RANK_STEP)
    return hits.groupBy("question_id").agg(
        F.greatest(threshold, F.lit(0.0)).alias("bar")
    )


def _compute_term_cutoffs(
    max_weights: DataFrame, vocabulary: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Allocate each question's score threshold (``bar``) across its terms, most frequent first.

    A document whose weights are all below their term's cutoff (``cut``) scores below the threshold. Terms whose
    cutoff exceeds their maximum posting weight are dropped.
    """
    max_score = F.col("asked") * F.col("weight")
    frequency_window = Window.partitionBy("question_id").orderBy(F.desc("df"), "term")
    remaining = F.greatest(
        F.col("bar") - (F.sum(max_score).over(frequency_window) - max_score), F.lit(0.0)
    )
    terms = (
        max_weights.join(vocabulary, "term")
        .join(thresholds, "question_id")
        .withColumn("cut", remaining / F.col("asked"))
    )
    return terms.filter("cut <= weight").select(
        "question_id", "term", "asked", "cut", "bar"
    )
