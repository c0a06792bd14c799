"""Pack documents into training sequences, so that related documents share a context window.

Token ids are the search terms, and term statistics are computed over the whole corpus. Documents are partitioned by
their top TF-IDF term into shards of roughly equal token count, which co-locates likely neighbours. Each shard builds
a BM25 inverted index of its documents. A window starts with a seed document; the index ranks the unused documents
using all of the seed's terms as the query, and they fill the window in that order. The document that overflows is
split and seeds the next window, so only a shard's last window can be incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import select_keyed_texts
from ledgerlake.llm.tasks import map_slices, cache_per_worker, slices
from ledgerlake.llm.tokens import Vocabulary
from ledgerlake.runtime import from_records, materialize, ensure_parallelism
from ledgerlake.schemas import LONG, columns

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
SHARD_WINDOWS = 512
BM25_SATURATION = 1.2
BM25_LENGTH_WEIGHT = 0.75

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, score double, "
    "token_ids binary"
)
_SEQUENCE_BITS = 32
_COMMON_SHARE = 1 / 8


@dataclass(frozen=True)
class Bm25:
    """Corpus-wide BM25 statistics shared by all shards."""

    idf: np.ndarray
    mean_tokens: float

    def weights(
        self, terms: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's BM25 weight, given its term frequency and the document length in tokens."""
        length_norm = BM25_SATURATION * (
            1 - BM25_LENGTH_WEIGHT + BM25_LENGTH_WEIGHT * doc_lengths / self.mean_tokens
        )
        return (
            self.idf[terms]
            * term_freqs
            * (BM25_SATURATION + 1)
            / (term_freqs + length_norm)
        )


class ShardIndex:
    """Inverted index over one shard's documents. Searches return only documents that are still ``unused``.

    Rare terms use sparse posting lists of documents and weights. Common terms use dense rows with a weight for every
    document, which take about the same memory and are much faster to sum.
    """

    def __init__(self, documents: list[np.ndarray], bm25: Bm25):
        self.unused = np.ones(len(documents), bool)
        self._terms_of, term_freqs = zip(*map(_count_terms, documents))
        doc_indices = np.repeat(
            np.arange(len(documents)), [len(terms) for terms in self._terms_of]
        )
        terms = np.concatenate(self._terms_of, dtype=np.intp)
        weights = bm25.weights(
            terms,
            np.concatenate(term_freqs),
            np.array([len(ids) for ids in documents])[doc_indices],
        )

        doc_freqs = np.bincount(terms, minlength=len(bm25.idf))
        is_common = doc_freqs > len(documents) * _COMMON_SHARE
        self._row_of = np.cumsum(is_common) * is_common
        self._rows = np.zeros((is_common.sum() + 1, len(documents)), np.float32)
        self._rows[self._row_of[terms], doc_indices] = weights
        self._rows[0] = 0

        sparse_postings = np.flatnonzero(~is_common[terms])
        sparse_postings = sparse_postings[np.argsort(terms[sparse_postings])]
        self._holders = doc_indices[sparse_postings]
        self._weights = weights[sparse_postings]
        self._sizes = doc_freqs * ~is_common
        self._ends = np.cumsum(self._sizes)

    def neighbours(self, seed: int) -> Iterator[tuple[int, float]]:
        """Yield each unused document's index and BM25 score against all of the seed's terms, highest score first."""
        terms = self._terms_of[seed]
        sizes = self._sizes[terms]
        postings = np.repeat(self._ends[terms] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        query = np.zeros(len(self._rows), np.float32)
        query[self._row_of[terms]] = 1
        scores = query @ self._rows + np.bincount(
            self._holders[postings], self._weights[postings], len(self.unused)
        )
        scores[~self.unused] = -1
        while scores[best := int(scores.argmax())] >= 0:
            yield best, float(scores[best])
            scores[best] = -1


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary | None = None,
    window: int = WINDOW_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    shard_windows: int = SHARD_WINDOWS,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split them into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence, its BM25 retrieval ``score`` (null for a seed), and its
    ``token_ids`` as little-endian unsigned 32-bit integers. Every token belongs to exactly one piece.

    A shard holds about ``shard_windows`` sequences. Larger shards give more similar neighbours and less padding, but
    slower searches.

    Null, empty or blank text is encoded as just ``end_id``, and long text spans multiple sequences. Rows are
    deduplicated by id and text. Score ties are broken by ascending id, nulls last. Other columns are ignored, and
    empty input returns an empty result.
    """
    vocabulary = vocabulary or Vocabulary.load()
    if window < 1 or shard_windows < 1 or not 0 <= end_id < vocabulary.size:
        raise ValueError(
            "window and shard_windows must be positive, and end_id an id of the vocabulary."
        )
    encoded_df = materialize(_encode(documents, vocabulary, end_id))
    bm25 = cache_per_worker(
        documents.sparkSession, Bm25, *_compute_term_statistics(encoded_df, vocabulary)
    )
    sharded_df, num_shards = _assign_shards(
        encoded_df, bm25, vocabulary.id_type, window * shard_windows
    )
    id_type = vocabulary.id_type

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, bm25(), id_type, window)

    num_partitions = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_shards / 4),
    )
    return (
        sharded_df.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Assemble pieces into one row per ``sequence_id``, with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda ids, piece: F.concat(ids, piece)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _encode(documents: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    end_token = F.lit(np.array([end_id], vocabulary.id_type).tobytes())
    encoded_df = vocabulary.encode(ensure_parallelism(select_keyed_texts(documents)))
    return encoded_df.withColumns(
        {"ids": F.concat("ids", end_token), "tokens": F.col("tokens") + 1}
    )


def _count_terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's distinct terms and their frequencies, excluding the trailing end-of-document id."""
    sorted_ids = ids.astype(np.int32)
    sorted_ids[-1] = -1
    sorted_ids.sort()
    run_starts = (sorted_ids[1:] != sorted_ids[:-1]).nonzero()[0] + 1
    return (
        sorted_ids[run_starts],
        np.concatenate([run_starts[1:], [len(sorted_ids)]]) - run_starts,
    )


def _compute_term_statistics(
    encoded_df: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, float]:
    """Return the inverse document frequency of each vocabulary id and the mean document length in tokens."""
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for part in slices(batches, "ids"):
            for ids in part["ids"].to_pylist():
                # NumPy increments a repeated index only once, so each term counts once per document.
                doc_freqs[np.frombuffer(ids, id_type)[:-1]] += 1
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]],
            names=["term", "holders"],
        )

    doc_counts = encoded_df.select("ids").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    doc_counts = (
        doc_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(vocab_size)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["holders"].to_numpy()
    num_docs, mean_tokens = encoded_df.agg(F.count("*"), F.avg("tokens")).first()
    return (
        np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        mean_tokens or 1.0,
    )


def _assign_shards(
    encoded_df: DataFrame, bm25: Callable[[], Bm25], id_type: str, shard_tokens: int
) -> tuple[DataFrame, int]:
    """Return the documents with a ``shard`` column, and the number of shards.

    Each topic gets a contiguous offset range sized by its total token count, and the combined range is split into
    equal shards. A document is hashed to an offset within its topic's range, so even a skewed topic or a large group
    of duplicates is distributed evenly. The number of topics is bounded by the vocabulary size.
    """
    schema = columns(encoded_df.schema, topic=LONG)
    topics_df = map_slices(
        encoded_df, "ids", partial(_add_topics, bm25, id_type), schema
    )
    ranges, total_tokens = [], 0
    for topic, topic_tokens in sorted(
        topics_df.groupBy("topic").sum("tokens").collect()
    ):
        ranges.append(
            {"topic": topic, "topic_start": total_tokens, "topic_tokens": topic_tokens}
        )
        total_tokens += topic_tokens
    num_shards = max(math.ceil(total_tokens / shard_tokens), 1)
    ranges_df = from_records(
        encoded_df.sparkSession,
        ranges,
        columns(topic=LONG, topic_start=LONG, topic_tokens=LONG),
    )
    shard = F.expr(
        f"(topic_start + pmod(xxhash64(key), topic_tokens)) DIV {total_tokens // num_shards + 1}"
    ).cast("int")
    return (
        topics_df.join(F.broadcast(ranges_df), "topic").select(
            shard.alias("shard"), "key.*", "ids"
        ),
        num_shards,
    )


def _add_topics(
    bm25: Callable[[], Bm25], id_type: str, part: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Append a ``topic`` column containing each document's top TF-IDF term."""
    idf = bm25().idf

    def get_top_term(ids: bytes) -> int:
        terms, term_freqs = _count_terms(np.frombuffer(ids, id_type))
        return terms[(term_freqs * idf[terms]).argmax()] if len(terms) else -1

    yield part.append_column(
        "topic",
        pa.array(np.fromiter(map(get_top_term, part["ids"].to_pylist()), np.int64)),
    )


def _pack_shard(shard: pa.Table, bm25: Bm25, id_type: str, window: int) -> pa.Table:
    first_sequence_id = shard["shard"][0].as_py() << _SEQUENCE_BITS
    shard = shard.sort_by(
        [("doc_id", "ascending"), ("edition", "ascending")]
    ).to_pydict()
    deduplicated = dict(zip(zip(shard["doc_id"], shard["edition"]), shard["ids"]))
    doc_ids = [doc_id for doc_id, _ in deduplicated]
    documents = [np.frombuffer(ids, id_type) for ids in deduplicated.values()]
    pieces = [
        {
            "doc_id": doc_ids[doc_idx],
            "start": start,
            "length": length,
            "doc_tokens": len(documents[doc_idx]),
            "sequence_id": first_sequence_id + shard_offset // window,
            "offset": shard_offset % window,
            "score": score,
            "token_ids": documents[doc_idx][start : start + length]
            .astype("<u4")
            .tobytes(),
        }
        for doc_idx, start, length, shard_offset, score in _fill_windows(
            documents, bm25, window
        )
    ]
    column_types = dict.fromkeys(pieces[0], pa.int64()) | {
        "score": pa.float64(),
        "token_ids": pa.binary(),
    }
    return pa.Table.from_pylist(pieces, pa.schema(column_types))


def _fill_windows(
    documents: list[np.ndarray], bm25: Bm25, window: int
) -> Iterator[tuple]:
    """Yield (document index, start, length, token offset in the shard, score) for each piece, in packing order."""
    index = ShardIndex(documents, bm25)
    neighbours: Iterator[tuple[int, float]] = iter([(0, 0.0)])
    shard_offset = 0
    for _ in documents:
        doc_idx, score = next(neighbours)
        index.unused[doc_idx] = False
        start = 0
        while start < len(documents[doc_idx]):
            if shard_offset % window == 0:
                neighbours = index.neighbours(seed=doc_idx)
                score = None
            length = min(
                len(documents[doc_idx]) - start, window - shard_offset % window
            )
            yield doc_idx, start, length, shard_offset, score
            start = start + length
            shard_offset = shard_offset + length
