"""PageRank over the transfer graph, to find accounts where money accumulates.

Each score has two parts: contributions from incoming transfers, and a base score common to all accounts. The base
is stored on a virtual node, the pool. Each iteration then needs one join and one sum, with no separate pass to
redistribute the score of dangling nodes, so several iterations can run between materializations.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import money_sum
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import from_records, materialize, materialize_measured
from ledgerlake.schemas import DOUBLE, TEXT, columns

_ITERATIONS_PER_STEP = 5
# Prefix account IDs so they cannot collide with the pool node's ID.
_POOL, _ACCOUNT_PREFIX = "pool", ":"


def transfer_rank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's amount-weighted PageRank ``score`` and in-degree (``senders``)."""
    endpoints = [
        F.concat(F.lit(_ACCOUNT_PREFIX), endpoint).alias(endpoint)
        for endpoint in ("sender", "receiver")
    ]
    flows = materialize(
        transfers.groupBy(*endpoints).agg(money_sum("amount").alias("amount"))
    )
    nodes, node_count = materialize_measured(_aggregate_node_flows(flows), F.count("*"))
    uniform_prob = 1 / max(node_count, 1)
    hot_senders = HotKeys.from_counts(
        nodes, "receivers", "node", at_most=node_count
    ).named("sender")
    edges = materialize(
        _build_transition_edges(flows, nodes, hot_senders, uniform_prob, damping)
    )
    hot_nodes = HotKeys.find(edges, "node", at_most=node_count + 1)

    teleport_score = F.when(
        F.col("target") == _POOL, (1 - damping) * uniform_prob
    ).otherwise(0.0)
    next_score = F.sum(F.col("held") * F.col("share")) + teleport_score
    scores = from_records(
        transfers.sparkSession,
        [{"node": _POOL, "held": uniform_prob}],
        columns(node=TEXT, held=DOUBLE),
    )
    for iteration_batch in batched(range(iterations), _ITERATIONS_PER_STEP):
        for _ in iteration_batch:
            contributions = hot_nodes.salted_join(edges, scores, spread_by="target")
            scores = (
                contributions.groupBy("target").agg(next_score).toDF("node", "held")
            )
        scores = materialize(scores)

    base_score = scores.filter(F.col("node") == _POOL).first().held
    account_id = F.substr("node", F.lit(len(_ACCOUNT_PREFIX) + 1))
    return nodes.join(scores, "node", "left").select(
        account_id.alias("account_id"),
        (F.zeroifnull("held") + base_score).alias("score"),
        "senders",
    )


def _aggregate_node_flows(flows: DataFrame) -> DataFrame:
    """Compute the total amount ``sent``, out-degree (``receivers``) and in-degree (``senders``) per ``node``."""
    endpoints = flows.select(F.col("sender").alias("node"), "amount").unionByName(
        flows.select(F.col("receiver").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        money_sum("amount").alias("sent"),
        F.count("amount").alias("receivers"),
        F.count_if(F.isnull("amount")).alias("senders"),
    )


def _build_transition_edges(
    flows: DataFrame,
    nodes: DataFrame,
    hot_senders: HotKeys,
    uniform_prob: float,
    damping: float,
) -> DataFrame:
    """Build edges weighted by the ``share`` of its score that a ``node`` contributes to a ``target`` per iteration."""
    sender_totals = nodes.select(F.col("node").alias("sender"), "sent")
    transfer_edges = hot_senders.lookup(flows, sender_totals).select(
        F.col("sender").alias("node"),
        F.col("receiver").alias("target"),
        (damping * (F.col("amount") / F.col("sent"))).alias("share"),
    )
    dangling_node_edges = nodes.filter("receivers = 0").select(
        "node",
        F.lit(_POOL).alias("target"),
        F.lit(damping * uniform_prob).alias("share"),
    )
    # An account's base score is stored on the pool but follows the same edges, so also emit each edge from the pool.
    node_and_pool = F.explode(F.array("node", F.lit(_POOL)))
    edges = transfer_edges.unionByName(dangling_node_edges).withColumn(
        "node", node_and_pool
    )
    # A zero-weight self-loop gives the pool a row in every iteration, even if it has no other incoming edges.
    pool_self_loop = from_records(
        flows.sparkSession,
        [{"node": _POOL, "target": _POOL, "share": 0.0}],
        edges.schema,
    )
    return (
        edges.unionByName(pool_self_loop)
        .groupBy("node", "target")
        .agg(F.sum("share").alias("share"))
    )
