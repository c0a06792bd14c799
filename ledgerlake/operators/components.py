"""Connected components by randomized graph contraction, repeated until no edges remain.

Each iteration merges every node into its leader, the lowest-hash node it is known to be connected to, and drops
self-loops. Reseeding the hash per iteration removes a constant fraction of the nodes regardless of topology,
so even a long chain takes a logarithmic number of iterations, each smaller than the last (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Each iteration is materialized to shared scratch storage,
which truncates lineage and limits recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize, materialize_measured
from ledgerlake.schemas import LONG, columns


def connected_components(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Label each non-isolated ``node`` with its component's minimum node (``group_id``) and size (``group_size``)."""
    edges, edge_count = _build_edges(pairs, one, other)
    contractions: list[tuple[DataFrame, HotKeys]] = []
    while edge_count or not contractions:
        leaders, hot_nodes = _choose_leaders(edges, seed=len(contractions))
        contractions.append(
            (leaders, HotKeys.find(leaders, "leader", at_most=edge_count + 1))
        )
        for endpoint in ("a", "b"):
            edges = hot_nodes.named(endpoint).lookup(
                edges, leaders.toDF(endpoint, f"leader_of_{endpoint}")
            )
        edges, edge_count = _build_edges(edges, "leader_of_a", "leader_of_b")

    members, node_count = materialize_measured(
        _resolve_final_leaders(contractions), F.count("*")
    )
    groups = members.groupBy("step", "leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    hot_groups = HotKeys.from_counts(
        groups, "group_size", "step", "leader", at_most=node_count
    )
    return hot_groups.lookup(members, groups).select("node", "group_id", "group_size")


def _build_edges(pairs: DataFrame, one: str, other: str) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges (``a``, ``b``), excluding self-loops, and their count."""
    edges = pairs.select(
        F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    )
    return materialize_measured(edges.filter("a != b").distinct(), F.count("*"))


def _choose_leaders(edges: DataFrame, seed: int) -> tuple[DataFrame, HotKeys]:
    """Return the ``leader`` that each ``node`` merges into, and the high-degree nodes as hot keys."""
    node_type = edges.schema["a"].dataType
    candidate_schema = columns(
        node=node_type, degree=LONG, leader_hash=LONG, leader=node_type
    )

    # Nested so it is pickled by value and executors don't need the package installed.
    def find_candidate_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """For each node, find the lowest-hash node in its connected component within the batch."""
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            nodes = endpoints.dictionary
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(nodes), np.int64)
            hashes[codes] = np.concatenate([batch["a_hash"], batch["b_hash"]])
            hash_order = np.argsort(hashes)
            ranks = np.argsort(hash_order)[codes].reshape(2, -1)
            parents = np.arange(len(nodes))
            while ((roots := parents[ranks])[0] != roots[1]).any():
                np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
            root_idx = hash_order[parents]
            candidates = [
                nodes.take(hash_order),
                np.bincount(codes)[hash_order],
                hashes[root_idx],
                nodes.take(root_idx),
            ]
            yield pa.record_batch(candidates, names=candidate_schema.names)

    hashed_edges = edges.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    min_hash_leader = F.min(F.struct("leader_hash", "leader"))["leader"]
    leaders, max_degree = materialize_measured(
        hashed_edges.mapInArrow(find_candidate_leaders, candidate_schema)
        .groupBy("node")
        .agg(min_hash_leader.alias("leader"), F.sum("degree").alias("degree")),
        F.max("degree"),
    )
    return leaders.drop("degree"), HotKeys.from_counts(
        leaders, "degree", "node", at_most=max_degree or 0
    )


def _resolve_final_leaders(contractions: list[tuple[DataFrame, HotKeys]]) -> DataFrame:
    """Map each original ``node`` to its final ``leader`` and the ``step`` at which its component fully contracted.

    The contractions are joined in reverse order, so only the final join processes the full node set.
    """
    labels = None
    for step, (leaders, hot_leaders) in reversed(list(enumerate(contractions))):
        label = F.struct(F.lit(step).alias("step"), "leader")
        if labels is not None:
            leader_labels = (materialize(labels) if hot_leaders else labels).toDF(
                "leader", "label"
            )
            leaders = hot_leaders.lookup(leaders, leader_labels, "left")
            label = F.coalesce("label", label)
        labels = leaders.select("node", label.alias("label"))
    return labels.select("node", "label.*")
