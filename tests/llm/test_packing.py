from __future__ import annotations

import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.packing import pack_documents, assemble_sequences
from ledgerlake.llm.queries import packed_pieces
from ledgerlake.llm.tokens import Vocabulary
from tests.llm.prose import prose


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def sum_contiguous_tokens(pieces: list, group_col: str, offset_col: str) -> dict:
    """Return the token count per group, asserting that its pieces are non-empty and contiguous from offset 0."""
    spans_by_group = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        spans_by_group[piece[group_col]].append((piece[offset_col], piece["length"]))
    for spans in spans_by_group.values():
        starts, lengths = zip(*spans)
        assert list(starts) == [0, *accumulate(lengths)][:-1] and min(lengths) > 0
    return {key: sum(spans[-1]) for key, spans in spans_by_group.items()}


def test_packs_each_token_exactly_once_into_full_sequences(
    spark, data_dir, given, encode
):
    tokens_by_doc = {row["doc_id"]: encode(row["text"]) for row in given("documents")}
    pieces = packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(
                tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )
    assert sum_contiguous_tokens(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert set(
        sorted(sum_contiguous_tokens(pieces, "sequence_id", "offset").values())[1:]
    ) == {2048}


def test_fills_windows_with_top_unused_bm25_neighbours_of_seed(corpus, encode):
    rows = [(doc_id, prose(doc_id, 5 + doc_id % 9)) for doc_id in range(60)]
    term_freqs = {doc_id: Counter(encode(text)[:-1]) for doc_id, text in rows}
    doc_freqs = Counter(term for terms in term_freqs.values() for term in terms)
    avg_doc_length = sum(terms.total() + 1 for terms in term_freqs.values()) / len(rows)

    def bm25(seed_id: int, candidate_id: int) -> float:
        length_norm = 1.2 * (
            0.25 + 0.75 * (term_freqs[candidate_id].total() + 1) / avg_doc_length
        )
        idf = {
            term: math.log(
                1 + (len(rows) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in term_freqs[seed_id]
        }
        return sum(
            weight
            * term_freqs[candidate_id][term]
            * 2.2
            / (term_freqs[candidate_id][term] + length_norm)
            for term, weight in idf.items()
        )

    unused_ids, num_retrieved = set(term_freqs), 0
    for piece in (
        pack_documents(corpus(*rows), window=100)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        if piece.offset == 0:
            seed_id = piece.doc_id
            assert piece.score is None
        else:
            assert piece.score == pytest.approx(bm25(seed_id, piece.doc_id))
            assert piece.score == pytest.approx(
                max(bm25(seed_id, candidate_id) for candidate_id in unused_ids)
            )
            num_retrieved += 1
        unused_ids.discard(piece.doc_id)
    assert not unused_ids and num_retrieved > 50


def test_splits_large_duplicate_group_into_balanced_shards(corpus):
    rows = [(doc_id, prose(doc_id if doc_id % 2 else 0, 12)) for doc_id in range(1200)]
    pieces = pack_documents(corpus(*rows), window=128, shard_windows=25).collect()
    shard_sizes = Counter(
        sequence_id >> 32
        for sequence_id in sum_contiguous_tokens(pieces, "sequence_id", "offset")
    )
    assert len(shard_sizes) > 5 and max(shard_sizes.values()) < 40
    assert sorted(pieces) == sorted(
        pack_documents(
            corpus(*rows[::-1]).repartition(5), window=128, shard_windows=25
        ).collect()
    )


def test_edge_case_rows_round_trip_through_sequences(corpus, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "same"),
        (4, "same"),
        (4, "other"),
        (None, "no id"),
        (5, prose(3, 9000)),
    ]
    pieces_df = pack_documents(corpus(*rows), window=64)
    stream = b"".join(
        row.token_ids
        for row in assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    )
    expected = b"".join(pack_token_ids(encode(text)) for _, text in set(rows))
    assert sorted(stream.split(pack_token_ids([1]))) == sorted(
        expected.split(pack_token_ids([1]))
    )
    assert Counter(
        row.doc_id for row in pieces_df.filter("start = 0").collect()
    ) == Counter(row[0] for row in set(rows))


def test_handles_empty_input_and_empty_texts(corpus):
    assert pack_documents(corpus()).count() == 0
    assert [
        piece.offset for piece in pack_documents(corpus((1, None), (2, ""))).collect()
    ] == [0, 1]
