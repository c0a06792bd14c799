"""Generate nearest-neighbor candidate pairs of term vectors without materializing all pairs.

Uses prefix filtering (after Anastasiu and Karypis, "L2AP", 2014): two vectors can only be similar if their prefixes
share a term. A prefix holds a vector's rarest terms, up to where the remaining weight can't reach the threshold. Each
vector is replicated to the buckets of its prefix terms. Vectors that share a term are compared tile by tile within the
task, which emits only each vector's top neighbors. Shuffle size therefore scales with vectors rather than pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.skew import HotKeys, hot_key_threshold
from ledgerlake.runtime import repartition_by_row_count, materialize_measured
from ledgerlake.search.ranking import RANK_STEP

_MIN_BUCKETS = 128
_VECTORS_PER_BUCKET = 40_000
# Number of (term, weight) array entries that take as much space as one narrow row.
_ENTRIES_PER_ROW = 8
_TILE = 512
_MAX_FOLDED_WIDTH = 4096
_FOLDING_ERROR = 1e-3
# Scores equal to this many decimals differ only because of floating-point summation order.
_TIE_DECIMALS = 12


def find_candidate_pairs(
    vectors: DataFrame, min_score: float, k: int, max_vectors: int
) -> DataFrame:
    """Return pairs (``id`` < ``other_id``) that include each vector's top ``k`` neighbors scoring ``min_score`` or more.

    ``max_vectors`` is an upper bound on the row count of ``vectors``. Each row has an ``id``, integer ``terms`` in a
    global rarest-first order, their ``weights``, the norm ``length``, and a ``file`` that breaks ties (descending).
    """
    vectors, num_prefix_terms = materialize_measured(
        vectors.withColumns(
            {
                "rare": _prefix_length(min_score),
                "weights": F.col("weights").cast("array<float>"),
            }
        ),
        F.zeroifnull(F.sum("rare")),
    )
    num_buckets = max(_MIN_BUCKETS, math.ceil(num_prefix_terms / _VECTORS_PER_BUCKET))
    prefix_buckets = F.transform(
        F.slice("terms", 1, F.col("rare")), lambda term: term % num_buckets
    )
    buckets = F.array_distinct(prefix_buckets)
    (shuffle_rows,) = vectors.select(
        F.zeroifnull(F.sum(F.size(buckets) / _ENTRIES_PER_ROW * F.size("terms")))
    ).first()
    skew_threshold = 2 * hot_key_threshold(vectors.sparkSession)
    bucket = F.explode(buckets).alias("bucket")
    hot_buckets = HotKeys.find(
        vectors.select(bucket), "bucket", at_most=max_vectors, min_rows=skew_threshold
    )

    # Salt hot buckets, with one group per pair of salts so that every pair of vectors still shares a group.
    num_salts = F.when(hot_buckets.matches(), hot_buckets.lanes).otherwise(1)
    copies = (
        repartition_by_row_count(vectors, shuffle_rows, "id")
        .withColumn("route", prefix_buckets)
        .select("*", bucket)
        .transform(_trim_terms_before_bucket)
        .withColumn("lanes", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .withColumn(
            "lanes", F.sort_array(F.array("lanes", F.pmod(F.xxhash64("id"), num_salts)))
        )
        .withColumn("lanes", F.col("lanes")[0] * hot_buckets.lanes + F.col("lanes")[1])
    )
    # Allow for ties after rounding. A longer document with the same weights has smaller scores, so its ties are wider.
    margin = 2 * RANK_STEP / min_score
    neighbors = (
        repartition_by_row_count(copies, shuffle_rows, "bucket", "lanes")
        .groupBy("bucket", "lanes")
        .applyInArrow(
            _make_bucket_matcher(num_buckets, min_score, k, margin),
            "id long, other_id long, score double",
        )
        .groupBy("id", "other_id")
        .agg(F.max("score").alias("score"))
    )
    cutoff = (
        F.nth_value("score", k).over(Window.partitionBy("id").orderBy(F.desc("score")))
        - margin
    )
    return (
        neighbors.withColumn("bar", F.zeroifnull(cutoff))
        .filter("score >= bar")
        .select(
            F.least("id", "other_id").alias("id"),
            F.greatest("id", "other_id").alias("other_id"),
        )
        .distinct()
    )


def _trim_terms_before_bucket(copies: DataFrame) -> DataFrame:
    """Drop each copy's terms before the first one that maps to its ``bucket``, since that bucket never reads them."""
    start = F.array_position("route", F.col("bucket")).cast("int")
    trimmed_columns = {
        name: F.slice(name, start, F.size(name)) for name in ("terms", "weights")
    }
    return copies.withColumns(
        {**trimmed_columns, "rare": F.col("rare") - start + 1}
    ).drop("route")


def _prefix_length(min_score: float) -> Column:
    """Count the leading terms whose suffix norm is large enough to reach ``min_score`` (Cauchy-Schwarz bound)."""

    def accumulate(acc: Column, weight: Column) -> Column:
        sq_norm = acc["rest"] + F.pow(weight / F.col("length"), 2)
        return F.struct(
            sq_norm.alias("rest"),
            (acc["rare"] + (sq_norm >= min_score**2).cast("int")).alias("rare"),
        )

    return F.aggregate(
        F.reverse("weights"),
        F.struct(F.lit(0.0).alias("rest"), F.lit(0).alias("rare")),
        accumulate,
    )["rare"]


def _make_bucket_matcher(
    num_buckets: int, min_score: float, k: int, margin: float
) -> Callable[[pa.Table], pa.Table]:
    """Build the per-bucket matching function. It is a closure so that executors don't need the package installed.

    A *suffix* is a vector from one of its prefix terms onwards. The suffixes at a pair's first shared term give its
    full score and later ones give less, so a neighbor is only pruned when ``k`` others really rank higher.
    """

    def expand_ranges(
        starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        range_idx = np.repeat(np.arange(len(sizes)), sizes)
        return (
            range_idx,
            np.arange(len(range_idx)) + (starts + sizes - np.cumsum(sizes))[range_idx],
        )

    def split_tiles(items: np.ndarray) -> list[np.ndarray]:
        return [items[start : start + _TILE] for start in range(0, len(items), _TILE)]

    def match_bucket(bucket: pa.Table) -> pa.Table:
        terms, weights = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("terms", "weights")
        )
        sizes = pc.list_value_length(bucket["terms"]).to_numpy()
        vec_idx, starts = expand_ranges(
            np.cumsum(sizes) - sizes, bucket["rare"].to_numpy()
        )
        in_bucket = terms[starts] % num_buckets == bucket["bucket"][0].as_py()
        vec_idx, starts = vec_idx[in_bucket], starts[in_bucket]
        ends = np.cumsum(sizes)[vec_idx]
        norms = bucket["length"].to_numpy()[vec_idx]
        ids = bucket["id"].to_numpy()[vec_idx]
        file_ranks = pc.rank(bucket["file"]).to_numpy().astype(int)[vec_idx]
        suffix_norms = (
            np.sqrt(
                np.add.reduceat(
                    np.append(weights, 0.0) ** 2, np.c_[starts, ends].ravel()
                )[::2]
            )
            / norms
        )

        def hash_features(suffixes: np.ndarray, width: int) -> np.ndarray:
            """Hash terms into ``width`` dimensions, merging collisions so that dot products upper-bound the score."""
            row, offsets = expand_ranges(
                starts[suffixes], ends[suffixes] - starts[suffixes]
            )
            squares = np.bincount(
                row * width + terms[offsets] % width,
                weights[offsets] ** 2,
                len(suffixes) * width,
            )
            return (np.sqrt(squares).reshape(-1, width) / norms[suffixes, None]).astype(
                "f4"
            )

        def to_dense(
            suffixes: np.ndarray,
            row: np.ndarray,
            offsets: np.ndarray,
            term_ids: np.ndarray,
        ) -> np.ndarray:
            column = np.searchsorted(term_ids[:-1], terms[offsets])
            matched = term_ids[column] == terms[offsets]
            matrix = np.zeros((len(suffixes), len(term_ids)))
            matrix[row[matched], column[matched]] = weights[offsets[matched]]
            return matrix / norms[suffixes, None]

        def compute_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_idx, right_idx = (
                expand_ranges(starts[side], ends[side] - starts[side])
                for side in (left, right)
            )
            term_tiles = split_tiles(
                np.intersect1d(terms[left_idx[1]], terms[right_idx[1]])
            )
            scores = sum(
                to_dense(left, *left_idx, tile) @ to_dense(right, *right_idx, tile).T
                for tile in term_tiles
            )
            return np.where(left[:, None] == right, 0, scores)

        def select_top_k(
            left: np.ndarray, right: np.ndarray, scores: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            cutoffs = (
                np.partition(scores, -k)[:, [-k]] - margin
                if len(right) > k
                else min_score
            )
            row, column = np.nonzero(scores >= np.maximum(cutoffs, min_score))
            return merge_top_k(
                [(left[row], right[column], scores[row, column].round(_TIE_DECIMALS))]
            )

        def merge_top_k(
            matches: list[tuple[np.ndarray, ...]],
        ) -> tuple[np.ndarray, ...]:
            """Keep each suffix's neighbors down to ``margin`` below its k-th score. Exact ties keep the last k files."""
            suffix, neighbor, score = map(np.concatenate, zip(*matches))
            order = np.lexsort((-file_ranks[neighbor], -score, suffix))
            suffix = suffix[order]
            neighbor = neighbor[order]
            score = score[order]
            idx = np.arange(len(suffix))
            kth = np.searchsorted(suffix, suffix) + k - 1
            in_margin = (score >= score[np.minimum(kth, idx)] - margin) & (
                score != score[np.maximum(idx - k, 0)]
            )
            keep_mask = (idx <= kth) | in_margin
            return suffix[keep_mask], neighbor[keep_mask], score[keep_mask]

        neighbors = [(starts[:0], starts[:0], suffix_norms[:0])]
        by_term = np.lexsort((-suffix_norms, terms[starts]))
        for term_group in np.split(
            by_term, np.flatnonzero(np.diff(terms[starts[by_term]])) + 1
        ):
            if len(term_group) < 2:
                continue
            width = min(
                2
                ** int(
                    1.5 * np.mean(ends[term_group] - starts[term_group])
                ).bit_length(),
                _MAX_FOLDED_WIDTH,
            )
            tiles, matches = [
                (suffixes, hash_features(suffixes, width))
                for suffixes in split_tiles(term_group)
            ], []
            for tile_idx, (left, left_hashed) in enumerate(tiles):
                for right, right_hashed in tiles[tile_idx:]:
                    if (
                        suffix_norms[left[0]] * suffix_norms[right[0]]
                        < min_score - _FOLDING_ERROR
                    ):
                        break
                    is_candidate = (
                        left_hashed @ right_hashed.T >= min_score - _FOLDING_ERROR
                    )
                    if left is right:
                        np.fill_diagonal(is_candidate, False)
                    if is_candidate.any():
                        left_subset = left[is_candidate.any(axis=1)]
                        right_subset = right[is_candidate.any(axis=0)]
                        scores = compute_scores(left_subset, right_subset)
                        matches.append(select_top_k(left_subset, right_subset, scores))
                        if left is not right:
                            matches.append(
                                select_top_k(right_subset, left_subset, scores.T)
                            )
                matches = matches and [merge_top_k(matches)]
            neighbors += matches
        suffix, neighbor, score = map(np.concatenate, zip(*neighbors))
        return pa.table({"id": ids[suffix], "other_id": ids[neighbor], "score": score})

    return match_bucket
