"""Exact deduplication by deterministic block ID assignment, using only DataFrame functions.

Each text is split into fixed-size blocks, which are sorted so that equal blocks get the same integer ID. Adjacent IDs
are then paired and assigned new IDs in the same way until one ID remains (Karp, Miller and Rosenberg, 1972). IDs come
from comparing contents, so two texts share an identity only if they are equal: hash collisions cannot merge them.
The text is shuffled once, in blocks of bounded size. Each later level holds only integers and half as many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import select_keyed_texts, select_retained_documents
from ledgerlake.llm.expressions import let
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize, materialize_measured

BLOCK_BYTES = 2048
BUCKET_BITS = 40
_RANK_BITS = 23


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicate_groups(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Group documents whose texts are equal after whitespace normalisation.

    Returns one row per document: ``doc_id``, the group's smallest ID as ``keep_id``, ``group_size``, a ``kept`` flag,
    the ``text_sha256`` of its normalised text, its ``identity`` within this run, its ``key``, and the number of
    input ``rows`` it appears in. Neither ``block_bytes`` nor ``bucket_bits`` affects the grouping.

    Null and empty texts form one group, and whitespace-only texts another. Texts are compared in full regardless of
    length. A null ID is kept only if its group has no other ID, and ties on ID go to the lower hash of the raw text.
    Other columns are ignored, and empty input gives an empty result.
    """
    if block_bytes < 1 or not 0 <= bucket_bits <= BUCKET_BITS:
        raise ValueError(
            f"block_bytes must be positive, and bucket_bits between 0 and {BUCKET_BITS}."
        )
    identities = _compute_document_identities(
        _split_into_blocks(select_keyed_texts(documents), block_bytes), bucket_bits
    )
    first_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    groups = materialize(
        identities.groupBy("identity").agg(
            first_key.alias("first"), F.count("*").alias("group_size")
        )
    )
    return (
        HotKeys.from_counts(groups, "group_size", "identity")
        .lookup(identities, groups)
        .select(
            "key.doc_id",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            (F.col("key") == F.col("first")).alias("kept"),
            "text_sha256",
            "identity",
            "key",
            "rows",
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by normalised text, keeping one row with the smallest ``doc_id`` per group."""
    return select_retained_documents(documents, find_exact_duplicate_groups(documents))


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``width`` blocks, each with its ``content`` and ``position``. Empty texts get one block."""
    encoded = texts.select(
        "key", normalise_whitespace(F.col("text")).cast("binary").alias("bytes")
    )
    num_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast(
        "int"
    )
    with_metadata = encoded.withColumns(
        {"width": num_blocks, "text_sha256": F.sha2("bytes", 256)}
    )
    starts = F.sequence(F.lit(1), F.col("width") * block_bytes, F.lit(block_bytes))
    # Bind the column once: referencing it directly would copy the whole text for every block.
    block_array = let(
        F.col("bytes"),
        lambda data: F.transform(
            starts, lambda start: F.substring(data, start, block_bytes)
        ),
    )
    blocks = with_metadata.select(
        "key",
        "width",
        "text_sha256",
        F.posexplode(block_array).alias("position", "content"),
    )
    return blocks.withColumns(
        {
            "text_sha256": F.when(F.col("position") == 0, F.col("text_sha256")),
            "rows": F.lit(1),
        }
    )


def _compute_document_identities(blocks: DataFrame, bucket_bits: int) -> DataFrame:
    """Compute each document's ``identity``: the level at which it reduces to a single content ID, and that ID."""
    level_results: list[DataFrame] = []
    pending = blocks
    max_width = 2
    may_be_skewed = True
    while max_width > 1:
        pending = pending.withColumn(
            "bucket", F.xxhash64("content").bitwiseAND(2**bucket_bits - 1)
        )
        # A pair is no more frequent than its halves, so skew detection stops at the first level without hot keys.
        hot_keys = (
            HotKeys.dominant(pending, "bucket")
            if may_be_skewed
            else HotKeys(("bucket",))
        )
        pairs, max_width = materialize_measured(
            _pair_adjacent_ids(_assign_content_ids(pending, hot_keys)),
            F.coalesce(F.max("width"), F.lit(0)),
        )
        identity = F.struct(
            F.lit(len(level_results)).alias("level"),
            F.col("content.left").alias("name"),
        )
        level_results.append(
            pairs.filter("width = 1").select(
                "key", "text_sha256", "rows", identity.alias("identity")
            )
        )
        pending = pairs.filter("width > 1").withColumn(
            "width", F.shiftright(F.col("width") + 1, 1)
        )
        may_be_skewed = bool(hot_keys)
    return reduce(lambda acc, df: acc.unionByName(df), level_results)


def _assign_content_ids(blocks: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each ``content`` with an ID, ``name``, built from its bucket and its dense rank within that bucket.

    The bucket hash only determines the partition in which a content is sorted. For hot buckets, only the distinct
    contents are sorted and their IDs are broadcast-joined back. The broadcast is small: the number of hot buckets
    is bounded, and each has one or very few IDs.
    """
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    checked_rank = F.when(rank < 2**_RANK_BITS, rank).otherwise(
        F.raise_error("Too many contents share a bucket.")
    )
    content_id = F.shiftleft("bucket", _RANK_BITS) + checked_rank
    hot_blocks, other_blocks = hot_keys.split(blocks)
    with_ids = other_blocks.withColumn("name", content_id)
    if hot_keys:
        id_lookup = (
            hot_blocks.select("bucket", "content")
            .distinct()
            .withColumn("name", content_id)
        )
        with_ids = with_ids.unionByName(
            hot_blocks.join(F.broadcast(id_lookup), ["bucket", "content"])
        )
    return with_ids.drop("bucket", "content")


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level's ``content``. An unpaired last ID is padded with 0, never a valid ID."""
    is_left = F.col("position") % 2 == 0
    left = F.max(F.when(is_left, F.col("name")))
    right = F.max(F.when(is_left, 0).otherwise(F.col("name")))
    return content_ids.groupBy(
        "key", "width", F.shiftright("position", 1).alias("position")
    ).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("content"),
        F.max("text_sha256").alias("text_sha256"),
        F.sum(F.when(is_left, F.col("rows"))).alias("rows"),
    )
