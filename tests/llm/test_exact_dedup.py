from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from ledgerlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from ledgerlake.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.prose import prose

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        exact_duplicates(spark, data_dir), EXACT_DUPLICATES_SQL, data_dir
    )


def test_hash_collisions_do_not_merge_distinct_texts(corpus, as_if_large):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab \n", k=rng.randint(0, 9))) for _ in range(300)]
    texts += [
        None,
        "",
        " ",
        "\t\x0b\x0c\r\n",
        "a\xa0b",
        "a\x1fb",
        "é😀é",
        "é😀e",
        "a\0",
        "a\0\0",
        "abab" * 3,
        "abab" * 4,
    ]
    rows = list(enumerate(texts, -5))
    assert_rows(
        find_exact_duplicate_groups(corpus(*rows), block_bytes=2, bucket_bits=3).select(
            *RESULT_COLUMNS
        ),
        reference_exact_dedup(rows),
    )


def test_handles_long_texts_and_skewed_groups(corpus):
    long_text = prose(0, 40_000)
    texts = [
        long_text,
        long_text.replace(" ", "\n "),
        long_text + "x",
        long_text[:100_000] + "x" + long_text[100_001:],
        *["same"] * 600,
    ]
    rows = list(enumerate(texts))
    assert_rows(
        find_exact_duplicate_groups(corpus(*rows)).select(*RESULT_COLUMNS),
        reference_exact_dedup(rows),
    )


def test_handles_duplicate_rows_shared_ids_and_null_ids(corpus):
    documents_df = corpus(
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (3, "d e"),
        (3, "d  e"),
    )
    groups_df = find_exact_duplicate_groups(documents_df).select(
        "doc_id", "keep_id", "group_size", "kept", "rows"
    )
    expected = [
        (1, 1, 1, True, 2),
        (1, 1, 3, True, 1),
        (2, 1, 3, False, 1),
        (None, 1, 3, False, 1),
    ]
    assert_rows(
        groups_df,
        [*expected, (None, None, 1, True, 1), (3, 3, 2, True, 1), (3, 3, 2, False, 1)],
    )
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows(
        deduped_df.selectExpr("doc_id", "left(text, 1)"),
        [(1, "a"), (1, "b"), (None, "c"), (3, "d")],
    )


def test_handles_empty_input(corpus):
    assert_rows(find_exact_duplicate_groups(corpus()).select(*RESULT_COLUMNS), [])
