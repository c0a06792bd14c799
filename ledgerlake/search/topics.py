"""Discover the topics of a corpus, and how many there are, from all its documents and all their shared terms.

Documents are clustered by spherical k-means, starting from far more centroids than there are topics. Clusters of the
same topic are merged, and the worst-fitting documents seed new centroids, so small topics are found too. Clustering
uses feature hashing into fixed-length vectors, which bounds the size of the centroids without dropping any term.
Topic term weights and document topic mixtures are then computed as tables over the original, unhashed terms.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.runtime import repartition_by_row_count, materialize
from ledgerlake.search.index import Corpus, count_postings, normalize_tfidf
from ledgerlake.search.topic_centres import Clusters

_DIMENSIONS = 2**15
_TOP_TERMS_PER_TOPIC = 8
_SEEDS_PER_ROUND = 128
_MIN_ROUNDS = 2
_BROADCAST_PULLS = 1_000_000


@dataclass(frozen=True)
class TopicModel:
    topics: DataFrame
    """Each ``topic`` and its ``leading_terms``."""
    mixes: DataFrame
    """Each ``file`` and its ``topic_mix``: proportions that sum to 1, or null if the document has no shared terms."""

    def document_topics(self) -> DataFrame:
        """Return each document's dominant topic, that topic's share and top terms, and the full topic mixture."""
        share = F.array_max("topic_mix")
        dominant_topic = (F.array_position("topic_mix", share) - 1).cast("int")
        documents = self.mixes.withColumns({"topic": dominant_topic, "share": share})
        # The broadcast table has one row per topic.
        joined = documents.join(F.broadcast(self.topics), "topic", "left")
        return joined.select("file", "topic", "share", "leading_terms", "topic_mix")

    def coverage(self) -> DataFrame:
        """Count documents by dominant topic, to help find coverage gaps."""
        counts = self.document_topics().groupBy("topic").count()
        return self.topics.join(counts, "topic", "left").select(
            "topic", "leading_terms", F.zeroifnull("count").alias("documents")
        )


def discover_topics(
    corpus: Corpus, seed: int = 0, max_topics: int | None = None
) -> TopicModel:
    """Fit a topic model, numbering topics by descending size. Stop when a round of reseeding finds no new topic.

    Every discovered topic is kept. If ``max_topics`` is set and more are found, the closest ones are merged
    and a warning is logged. No document loses its topic mixture.
    """
    if max_topics is not None and max_topics < 1:
        raise ValueError(f"max_topics must be positive, not {max_topics}.")
    spark = corpus.counts.sparkSession
    shared_postings = (
        corpus.weighted_counts()
        .filter("df > 1")
        .withColumn("idf", F.ln((1 + corpus.size) / F.col("df")))
    )
    posting_count = count_postings(corpus.vocabulary.filter("df > 1"))
    if not posting_count:
        empty_topics = spark.createDataFrame([], "topic int, leading_terms string")
        return TopicModel(
            empty_topics,
            corpus.documents.selectExpr(
                "file", "CAST(NULL AS array<double>) AS topic_mix"
            ),
        )

    vectors = materialize(
        _build_hashed_vectors(
            repartition_by_row_count(shared_postings, posting_count, "file")
        )
    )
    assigned = vectors.withColumn("fit", F.lit(0.0))
    centroids = np.zeros((0, _DIMENSIONS), "f4")
    rounds = 0
    previous_count = -1
    while rounds < _MIN_ROUNDS or len(centroids) > previous_count:
        previous_count = len(centroids)
        rounds = rounds + 1
        jitter = (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(rounds), "file"), F.lit(2**20)) / 2**20
        )
        initial_centroids = np.vstack(
            [centroids, _sample_outlier_vectors(assigned, jitter)]
        )
        assigned = _assign_clusters(
            vectors,
            _aggregate_clusters(
                _assign_clusters(vectors, initial_centroids)
            ).directions(),
        )
        clusters = _aggregate_clusters(assigned).merged()
        centroids = clusters.directions()
    if max_topics is not None and len(centroids) > max_topics:
        logging.getLogger(__name__).warning(
            "%d subjects must share max_topics=%d topics.", len(centroids), max_topics
        )
        centroids = clusters.merged(max_topics).directions()
    topic_assignments = materialize(
        _assign_clusters(vectors, centroids).select(
            "file", F.col("cluster").alias("topic")
        )
    )
    return _build_topic_model(corpus, posting_count, topic_assignments, len(centroids))


def _build_hashed_vectors(postings: DataFrame) -> DataFrame:
    """Hash each file's unit vector into sparse (index, value) ``entries``. Random signs make collisions cancel out."""
    weights = normalize_tfidf(
        postings.withColumn("term_count", 1 + F.ln("term_count")), "file"
    )
    sign = F.when(F.xxhash64("term") < 0, -1).otherwise(1)
    feature_index = F.pmod(F.xxhash64("term"), F.lit(_DIMENSIONS)).cast("int")
    entry = F.struct(
        feature_index.alias("place"),
        (sign * F.col("weight")).cast("float").alias("value"),
    )
    return weights.groupBy("file").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )


def _sample_outlier_vectors(assigned: DataFrame, jitter: Column) -> np.ndarray:
    """Sample vectors of poorly fitting documents. The random ``jitter`` keeps one topic from dominating the sample."""
    sampled = assigned.orderBy(
        (F.greatest("fit", F.lit(0.0)) + 0.01) * (1 + jitter), "file"
    ).limit(_SEEDS_PER_ROUND)
    sparse_vectors = sampled.select("entries").toArrow()["entries"]
    seeds = np.zeros((len(sparse_vectors), _DIMENSIONS), "f4")
    for vector, entries in zip(seeds, sparse_vectors):
        np.add.at(
            vector,
            entries.values.field("place").to_numpy(),
            entries.values.field("value").to_numpy(),
        )
    return seeds


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each vector's nearest centroid as ``cluster`` and its cosine similarity as ``fit``, without materializing."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(centroids.T)
    )

    # Nested so that it is pickled by value and executors don't need the package installed.
    def assign_nearest_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, values = (
                batch["entries"].flatten().field(name).to_numpy()
                for name in ("place", "value")
            )
            end_offsets = np.cumsum(batch["entries"].value_lengths().to_numpy())
            rows = zip(
                np.split(indices, end_offsets[:-1]), np.split(values, end_offsets[:-1])
            )
            cosines = np.array(
                [
                    weights @ broadcast_centroids.value[row_indices]
                    for row_indices, weights in rows
                ]
            )
            clusters = pa.array(cosines.argmax(axis=1), pa.int32())
            scores = pa.array(cosines.max(axis=1), pa.float32())
            yield batch.append_column("cluster", clusters).append_column("fit", scores)

    return vectors.mapInArrow(
        assign_nearest_centroid, f"{vectors.schema.toDDL()}, cluster int, fit float"
    )


def _aggregate_clusters(assigned: DataFrame) -> Clusters:
    """Sum each cluster's vectors in Spark. An extra dimension, set to 1 in every vector, gives the cluster size."""
    count_entry = F.struct(
        F.lit(_DIMENSIONS).alias("place"), F.lit(1).cast("float").alias("value")
    )
    entries = assigned.select(
        "cluster", F.inline(F.concat("entries", F.array(count_entry)))
    )
    clusters, feature_indices, values = (
        entries.groupBy("cluster", "place").sum("value").toArrow().columns
    )
    cluster_ids, cluster_indices = np.unique(clusters.to_numpy(), return_inverse=True)
    sums = np.zeros((len(cluster_ids), _DIMENSIONS + 1), "f4")
    sums[cluster_indices, feature_indices.to_numpy()] = values.to_numpy()
    return Clusters(sums[:, :-1], sums[:, -1])


def _build_topic_model(
    corpus: Corpus, posting_count: int, topic_assignments: DataFrame, topic_count: int
) -> TopicModel:
    """Compute top terms and topic mixtures. A term counts towards the topics that use it, more so if they are few."""
    frequencies = (
        corpus.counts.join(topic_assignments, "file")
        .groupBy("term", "topic")
        .agg(F.count("*").alias("holders"))
    )
    sizes = dict(topic_assignments.groupBy("topic").count().collect())
    rate = (
        F.col("holders")
        / F.lit([sizes.get(topic, 0) + 1.0 for topic in range(topic_count)])[
            F.col("topic")
        ]
    )
    term_window = Window.partitionBy("term")
    weights = materialize(
        frequencies.withColumn("df", F.sum("holders").over(term_window))
        .filter("df > 1")
        .withColumn("rate", rate)
        .withColumn("share", F.col("rate") / F.sum("rate").over(term_window))
        .withColumn(
            "pull", F.col("share") * F.sum(F.col("share") ** 2).over(term_window)
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(
            F.expr("round(rate * share, 9)").desc(), "term"
        )
    )
    top_terms = (
        weights.withColumn("place", rank)
        .filter(F.col("place") <= _TOP_TERMS_PER_TOPIC)
        .groupBy("topic")
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]

    topic_weights = materialize(
        weights.groupBy("term", "df").agg(
            F.collect_list(F.struct("topic", "pull")).alias("pulls")
        )
    )
    topic_scores = (
        _join_topic_weights(
            corpus.counts,
            topic_weights,
            topic_count,
            max(posting_count, corpus.size * topic_count),
        )
        .select("file", "term_count", F.inline("pulls"))
        .groupBy("file", "topic")
        .agg(F.sum(F.col("term_count") * F.col("pull")).alias("mass"))
        .groupBy("file")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("topic", "mass"))).alias(
                "masses"
            ),
            F.sum("mass").alias("all"),
        )
    )
    topic_ids = F.lit(list(range(topic_count)))
    mixture = F.transform(
        topic_ids, lambda topic: F.zeroifnull(F.col("masses")[topic]) / F.col("all")
    )
    return TopicModel(
        materialize(
            top_terms.agg(F.array_join(sorted_terms, ", ").alias("leading_terms"))
        ),
        corpus.documents.select("file").join(
            topic_scores.select("file", mixture.alias("topic_mix")), "file", "left"
        ),
    )


def _join_topic_weights(
    counts: DataFrame, topic_weights: DataFrame, topic_count: int, row_count: int
) -> DataFrame:
    """Join term ``counts`` to their topic weights (``pulls``), partitioned by file for ``row_count`` downstream rows.

    Common terms have the most postings and the longest weight lists, so their lists are broadcast and joined after the
    shuffle. Only the short lists of rare terms are shuffled with their postings, which avoids a skewed join.
    """
    common_weights = materialize(
        topic_weights.orderBy(F.desc("df"), "term")
        .limit(_BROADCAST_PULLS // topic_count)
        .drop("df")
    )
    common_terms = F.broadcast(common_weights.select("term"))
    rare_postings = counts.join(common_terms, "term", "left_anti").join(
        topic_weights.selectExpr("term", "pulls AS carried"), "term"
    )
    postings = counts.join(common_terms, "term", "left_semi").unionByName(
        rare_postings, allowMissingColumns=True
    )
    return (
        repartition_by_row_count(postings, row_count, "file")
        .join(F.broadcast(common_weights), "term", "left")
        .select("file", "term_count", F.coalesce("pulls", "carried").alias("pulls"))
    )
