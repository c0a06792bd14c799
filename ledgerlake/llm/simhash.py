"""Near-duplicate detection with SimHash fingerprints, using a covering code to generate candidate pairs.

The join keys, or *anchors*, are the codewords of a Hamming code. Its covering radius is 1, so each point has exactly
one *home* anchor at most one bit away. If two points differ in ``d`` bits or fewer, each one's home anchor is within
``1 + d`` bits of the other point. Fingerprints are therefore bucketed by home anchor, and each probes only the buckets
within that radius (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012).

A fingerprint is mapped to a point by XOR-folding its 64 bits to the code length. Folding never increases the Hamming
distance, so no match is missed; candidates are verified on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import select_keyed_texts, select_retained_documents
from ledgerlake.llm.tasks import map_texts
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import (
    from_records,
    materialize,
    materialize_measured,
    ensure_parallelism,
    shuffle_partitions,
)
from ledgerlake.schemas import LONG, columns

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TILE_SIZE = 128
MAX_OFFSETS = 1_000_000
MAX_EXPECTED_BUCKET_SIZE = 32
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class HammingCode:
    """A perfect Hamming code with ``order`` parity bits.

    At distance 2, order 5 has 67 million anchors, of which 156 are within a point's probe radius. Order 6 has so many
    that only similar fingerprints become candidates, but 652 are within the radius.
    """

    order: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.order <= 6:
            raise ValueError("The order of the code must be between 2 and 6.")

    @classmethod
    def suited_to(cls, num_fingerprints: int, max_distance: int) -> HammingCode:
        """Choose order 5 unless random collisions would overfill its buckets, to keep the comparison count linear."""
        short_code, long_code = cls(5), cls(6)
        exceeds_capacity = num_fingerprints > MAX_EXPECTED_BUCKET_SIZE * 2 ** (
            short_code.length - short_code.order
        )
        return (
            long_code
            if exceeds_capacity
            and long_code.points_within(1 + max_distance) <= MAX_OFFSETS
            else short_code
        )

    @property
    def length(self) -> int:
        return 2**self.order - 1

    def points_within(self, radius: int) -> int:
        return sum(math.comb(self.length, weight) for weight in range(radius + 1))

    def fold(self, fingerprint: Column) -> Column:
        parts = [
            F.shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        ]
        return reduce(lambda acc, x: acc.bitwiseXOR(x), parts).bitwiseAND(
            2**self.length - 1
        )

    def syndrome(self, point: Column) -> Column:
        """Return the XOR of the 1-based positions of a point's set bits, which is zero for an anchor."""
        positions = range(1, self.length + 1)
        masks = [
            sum(1 << (pos - 1) for pos in positions if pos >> parity_bit & 1)
            for parity_bit in range(self.order)
        ]
        parities = [
            F.bit_count(point.bitwiseAND(mask)) % 2 * 2**parity_bit
            for parity_bit, mask in enumerate(masks)
        ]
        return reduce(add, parities).cast("long")

    def home(self, point: Column, syndrome: Column) -> Column:
        """Return the nearest anchor by flipping the bit indicated by the point's syndrome."""
        flip_masks = F.array(
            *(F.lit(1 << pos >> 1).cast("long") for pos in range(self.length + 1))
        )
        return point.bitwiseXOR(flip_masks[syndrome])

    def offsets(self, spark: SparkSession, radius: int) -> DataFrame:
        """For each ``syndrome``, list every XOR ``offset`` of at most ``radius`` set bits that yields an anchor."""
        if self.points_within(radius) > MAX_OFFSETS:
            raise ValueError(
                "Too many anchors are in reach. Choose a smaller distance or a code of lower order."
            )
        records = [
            {
                "syndrome": reduce(xor, positions, 0),
                "offset": sum(1 << (pos - 1) for pos in positions),
            }
            for weight in range(radius + 1)
            for positions in combinations(range(1, self.length + 1), weight)
        ]
        return from_records(spark, records, columns(syndrome=LONG, offset=LONG))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    code: HammingCode | None = None,
) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits, directly or transitively.

    Returns one row per document: ``doc_id``, its ``fingerprint`` as a signed long, its group's smallest id as
    ``component_id``, a ``kept`` flag, its ``key``, and the number of input ``rows`` with that key. ``code`` affects
    only performance, never the groups; by default it is chosen from the number of fingerprints.

    All shingles are used, and a text with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank
    texts have fingerprint zero and are matched like any other. A null id is kept only if its group has no non-null id,
    and ties on id are broken by the lower text hash. Other columns are ignored; empty input gives empty output.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance can't be negative."
        )
    texts = ensure_parallelism(select_keyed_texts(documents))
    hashed_df = map_texts(
        texts, partial(_compute_fingerprint, shingle_words), "fingerprint long"
    )
    doc_fingerprints = materialize(
        hashed_df.groupBy("key", "fingerprint").agg(F.count("*").alias("rows"))
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_fingerprints, num_fingerprints = materialize_measured(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("documents")
        ),
        F.count("*"),
    )
    code = code or HammingCode.suited_to(num_fingerprints, max_distance)
    components = connected_components(
        find_fingerprint_edges(distinct_fingerprints, max_distance, code),
        "one",
        "other",
    )
    representatives = _find_group_representatives(
        distinct_fingerprints,
        components.select(F.col("node").alias("fingerprint"), "group_id"),
    )
    return (
        HotKeys.from_counts(distinct_fingerprints, "documents", "fingerprint")
        .lookup(doc_fingerprints, representatives)
        .select(
            "key.doc_id",
            "fingerprint",
            F.col("leader.doc_id").alias("component_id"),
            (F.col("key") == F.col("leader")).alias("kept"),
            "key",
            "rows",
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest ``doc_id`` from each group."""
    return select_retained_documents(
        documents, find_near_duplicate_groups(documents, shingle_words, max_distance)
    )


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Return edges (``one``, ``other``) that transitively connect all fingerprints within ``max_distance`` bits.

    A pair would be found at both of its home anchors, so only the lower one is probed. Oversized buckets are split
    into tiles, and Spark's skew join handling distributes their probes across tasks.
    """
    points = (
        distinct_fingerprints.select(
            "fingerprint", code.fold(F.col("fingerprint")).alias("point")
        )
        .withColumn("syndrome", code.syndrome(F.col("point")))
        .withColumn("home", code.home(F.col("point"), F.col("syndrome")))
    )
    parallelism = distinct_fingerprints.sparkSession.sparkContext.defaultParallelism
    points = materialize(
        points.repartition(
            max(parallelism, shuffle_partitions(distinct_fingerprints.sparkSession)),
            "fingerprint",
        )
    )
    probes = (
        points.join(
            F.broadcast(
                code.offsets(distinct_fingerprints.sparkSession, 1 + max_distance)
            ),
            "syndrome",
        )
        .withColumn("anchor", F.col("point").bitwiseXOR(F.col("offset")))
        .filter("anchor <= home")
        .select("anchor", "fingerprint")
    )
    candidates = probes.join(_build_anchor_tiles(points), "anchor").select(
        "fingerprint", "residents"
    )
    return candidates.mapInArrow(
        partial(_compare_fingerprints, max_distance), "one long, other long"
    )


def _compute_fingerprint(shingle_words: int, text: str) -> tuple[int]:
    """Compute the SimHash: the bits set in over half of the shingle hashes. Lowercasing and splitting are ASCII-only."""
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item(),)


def _build_anchor_tiles(points: DataFrame) -> DataFrame:
    """Collect each ``anchor``'s fingerprints into ``residents`` arrays of up to roughly ``TILE_SIZE`` elements."""
    oversized_buckets = materialize(
        points.groupBy("home").count().filter(F.col("count") > TILE_SIZE)
    )
    num_tiles = F.coalesce(F.ceil(F.col("count") / TILE_SIZE), F.lit(1))
    return materialize(
        points.join(oversized_buckets, "home", "left")
        .groupBy(
            F.col("home").alias("anchor"),
            F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("tile"),
        )
        .agg(F.collect_list("fingerprint").alias("residents"))
    )


def _compare_fingerprints(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with a tile of candidates. Per batch, emit one edge from each non-root node to its root."""
    for batch in batches:
        candidates = batch["residents"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(),
            batch["residents"].value_lengths().to_numpy(),
        )
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        ) & (probes != candidates)
        nodes, endpoints = np.unique(
            np.concatenate([probes[is_match], candidates[is_match]]),
            return_inverse=True,
        )
        parent = np.arange(len(nodes))
        while ((roots := parent[endpoints.reshape(2, -1)])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_non_root = nodes != nodes[parent]
        yield pa.record_batch(
            [nodes[is_non_root], nodes[parent][is_non_root]], names=["one", "other"]
        )


def _find_group_representatives(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each ``fingerprint`` to ``leader``, the key of the first document in its group."""
    fingerprint_groups = materialize(
        distinct_fingerprints.join(
            materialize(components), "fingerprint", "left"
        ).select(
            "fingerprint",
            "first",
            F.coalesce("group_id", "fingerprint").alias("group_id"),
        )
    )
    representatives = materialize(
        fingerprint_groups.groupBy("group_id").agg(
            F.min("first")["key"].alias("leader")
        )
    )
    return materialize(
        fingerprint_groups.join(representatives, "group_id").select(
            "fingerprint", "leader"
        )
    )
