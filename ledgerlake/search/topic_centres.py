"""Cluster centroids used while fitting a topic model. They are small: one fixed-length vector per cluster."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIN_DOCUMENTS = 2
_MERGE_THRESHOLD = 1 / 3
# A topic must be at least this many times the size of a cluster for that cluster to count as its outliers.
_DOCUMENTS_PER_OUTLIER = 50


@dataclass(frozen=True)
class Clusters:
    """Per-cluster ``sums`` of document unit vectors, and document counts (``sizes``)."""

    sums: np.ndarray
    sizes: np.ndarray

    def directions(self) -> np.ndarray:
        return self.sums / np.maximum(
            np.linalg.norm(self.sums, axis=1, keepdims=True), 1e-12
        )

    def merged(self, max_clusters: float = np.inf) -> Clusters:
        """Merge clusters that belong to the same topic, drop singletons, and sort by descending size.

        Two clusters are merged if their mean inter-cluster similarity is at least a third of the lower intra-cluster
        similarity. Unlike the cosine similarity of the centroids, this measure doesn't depend on cluster size.
        A singleton is measured against itself, and dropped only if it merges with no other cluster: a small topic
        splits into singletons when all of its documents are chosen as seeds at once.
        Outlier clusters are dropped too: a few documents from one or two much larger topics that miss the threshold
        only by sampling noise, as short texts and their near-duplicates may. Their number grows with the corpus.
        While there are more than ``max_clusters`` clusters, the closest two are merged regardless of the threshold.
        """
        min_size = min(_MIN_DOCUMENTS, self.sizes.max(initial=0))
        groups, sizes = [
            [cluster] for cluster in range(len(self.sizes))
        ], self.sizes.astype(float)
        dot_products = (self.sums @ self.sums.T).astype(float)
        while len(groups) > 1:
            affinity = _affinities(dot_products, sizes, min_size)
            affinity[np.tril_indices_from(affinity)] = -np.inf
            i, j = np.unravel_index(affinity.argmax(), affinity.shape)
            if affinity[i, j] < _MERGE_THRESHOLD and len(groups) <= max_clusters:
                break
            groups[i] += groups.pop(j)
            sizes[i] += sizes[j]
            dot_products[i] += dot_products[j]
            dot_products[:, i] += dot_products[:, j]
            sizes, dot_products = np.delete(sizes, j), np.delete(
                np.delete(dot_products, j, 0), j, 1
            )
        is_much_larger = sizes >= _DOCUMENTS_PER_OUTLIER * sizes[:, None]
        top_two_affinity = np.sort(
            _affinities(dot_products, sizes, min_size) * is_much_larger
        )[:, -2:].sum(axis=1)
        is_outlier = top_two_affinity > _MERGE_THRESHOLD * (1 - sizes**-0.5)
        order = [
            idx
            for idx in np.argsort(-sizes, kind="stable")
            if sizes[idx] >= min_size and not is_outlier[idx]
        ]
        return Clusters(
            np.array([self.sums[groups[idx]].sum(axis=0) for idx in order]),
            sizes[order],
        )


def _affinities(
    dot_products: np.ndarray, sizes: np.ndarray, min_size: float
) -> np.ndarray:
    """Return each cluster pair's mean inter-cluster cosine similarity divided by the lower intra-cluster mean."""
    intra_similarity = np.maximum(
        (dot_products.diagonal() - sizes) / np.maximum(sizes * (sizes - 1), 1), 1e-6
    )
    intra_similarity[sizes < min_size] = 1
    return (
        dot_products
        / np.outer(sizes, sizes)
        / np.minimum.outer(intra_similarity, intra_similarity)
    )
