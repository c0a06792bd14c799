from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from ledgerlake.llm.queries import near_duplicates
from ledgerlake.llm.simhash import (
    HammingCode,
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from ledgerlake.schemas import LONG, columns
from tests.compare import assert_rows, to_row_tuples
from tests.llm.prose import prose


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits_by_position = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bits_by_position),
        2,
    )


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def reference_simhash_clusters(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (src, dst)
        for (src, src_hash), (dst, dst_hash) in pairs
        if (src_hash ^ dst_hash).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_query_matches_brute_force_reference(spark, given, tmp_path):
    rows = given("documents")
    rows += [
        row | {"doc_id": -1 - row["doc_id"], "text": f"{row['text']} end"}
        for row in rows[:200]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    fingerprints = {row["doc_id"]: simhash(row["text"]) for row in rows}
    clusters = reference_simhash_clusters(fingerprints)
    assert len(set(clusters.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, component_id == doc_id)
        for doc_id, component_id in clusters.items()
    ]
    assert_rows(near_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("order", "max_distance"), [(5, 2), (6, 2), (4, 3), (2, 2), (5, 0)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    table, as_if_large, order, max_distance
):
    rng = random.Random(order)
    fingerprints = {0, 2**63, 2**64 - 1, 2**63 - 1}
    for _ in range(150):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre,
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))),
        }
    fingerprints |= {centre ^ rng.getrandbits(11) << 27 for _ in range(150)}
    fingerprints_df = table(
        columns(fingerprint=LONG),
        *((to_signed_int64(value),) for value in fingerprints),
    )
    edges = to_row_tuples(
        find_fingerprint_edges(fingerprints_df, max_distance, HammingCode(order))
    )
    expected = reference_simhash_clusters(
        {to_signed_int64(value): value for value in fingerprints}, max_distance
    )
    assert reference_connected_components(expected, edges) == expected


def test_handles_edge_case_texts(corpus):
    long_text = prose(1, 70_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "one two",
        "É a b",
        "é a b",
        "a\xa0b c",
        "a b c d",
    ]
    texts += [long_text, long_text + " end"]
    fingerprints = dict(enumerate(map(simhash, texts)))
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_id)
        for doc_id, component_id in reference_simhash_clusters(fingerprints).items()
    ]
    groups_df = find_near_duplicate_groups(corpus(*enumerate(texts)))
    assert_rows(groups_df.select("doc_id", "fingerprint", "component_id"), expected)


def test_keeps_one_row_per_near_duplicate_group(corpus, as_if_large):
    text = prose(2, 5000)
    duplicates = [(doc_id, text) for doc_id in range(10, 30)]
    documents_df = corpus(
        (5, text + " more"),
        (5, text + " more"),
        (None, text),
        (5, "other"),
        (None, "third"),
        *duplicates,
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(5, text + " more"), (5, "other"), (None, "third")],
    )


def test_handles_empty_input(corpus):
    assert find_near_duplicate_groups(corpus()).count() == 0


def test_selects_longer_hamming_code_to_limit_bucket_size():
    assert [
        HammingCode.suited_to(count, 2).order for count in (0, 10**9, 10**10, 10**12)
    ] == [5, 5, 6, 6]
    assert HammingCode.suited_to(10**12, 4).order == 5
