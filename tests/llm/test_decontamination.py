from __future__ import annotations

import re
from unittest import mock

import pytest

from ledgerlake.llm import decontamination
from ledgerlake.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from ledgerlake.llm.queries import benchmark_contamination
from ledgerlake.schemas import LONG, TEXT, columns
from tests.compare import assert_rows
from tests.llm.conftest import with_clashing_columns
from tests.llm.prose import prose

# Synthetic benchmark questions for testing.
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to meet {3}, and {4} walks {5} {6} back. How far did {7} walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 5, "miles", "Ana", "Tom", 3, "miles", "Tom"
)
LONG_BENCHMARK_ITEM = prose(1, 48)
SHORT_BENCHMARK_ITEM = "Which gas do green plants absorb?"


@pytest.fixture
def items(table):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, LONG_BENCHMARK_ITEM),
        (3, SHORT_BENCHMARK_ITEM),
    ]
    rows += [(4, None), (5, "of the"), (None, prose(2, 20))]
    return with_clashing_columns(table(columns(item_id=LONG, text=TEXT), *rows))


def embedded(passage: str, words: int = 60) -> str:
    return f"{prose(10, words)} {passage}\n{prose(11)}"


def test_query_matches_brute_force_ngram_overlap(spark, data_dir, given):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    ngrams_by_item = {
        row["item_id"]: extract_ngrams(row["text"]) for row in given("benchmark")
    }
    ngrams_by_doc = {
        row["doc_id"]: extract_ngrams(row["text"]) for row in given("documents")
    }
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id in ngrams_by_item
                if ngrams_by_item[item_id] & doc_ngrams
            ],
        )
        for doc_id, doc_ngrams in ngrams_by_doc.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        benchmark_contamination(spark, data_dir).select("doc_id", "item_ids"), expected
    )


def test_detects_reparameterised_questions_with_consistent_substitutions(
    corpus, items, as_if_large
):
    expected_by_passage = {
        ORIGINAL_QUESTION: ([1], False),
        ORIGINAL_QUESTION.lower(): ([1], False),
        ORIGINAL_QUESTION.upper().replace(" ", "  "): ([1], False),
        QUESTION_TEMPLATE.format(
            "Priya", "12.5", "km", "Omar", "Priya", "seven", "km", "Priya"
        ): ([1], True),
        QUESTION_TEMPLATE.format(
            "Ana", 4, "meters", "Tom", "Ana", 4, "meters", "Ana"
        ): ([1], True),
        QUESTION_TEMPLATE.format(
            "Mary Ann", "twenty-five", "km", "Li Wei", "Mary Ann", 9, "km", "Mary Ann"
        ): ([1], True),
        QUESTION_TEMPLATE.format("Priya", 12, "km", "Omar", "Omar", 7, "km", "Lee"): (
            [],
            False,
        ),
        QUESTION_TEMPLATE.format(
            "Priya", 12, "km", "Priya", "Priya", 7, "km", "Priya"
        ): ([], False),
        QUESTION_TEMPLATE.format(
            "Priya", 12, "km", "Omar", "Priya", 7, "hours", "Priya"
        ): ([], False),
        QUESTION_TEMPLATE.format(
            "Priya", "many", "km", "nobody", "Priya", "some", "km", "Priya"
        ): ([], False),
        " ".join(LONG_BENCHMARK_ITEM.split()[20:33]): ([2], False),
        " ".join(LONG_BENCHMARK_ITEM.split()[20:32]): ([], False),
        " ".join(
            [
                *LONG_BENCHMARK_ITEM.split()[:10],
                "inserted",
                *LONG_BENCHMARK_ITEM.split()[10:20],
            ]
        ): ([2], False),
        f"{SHORT_BENCHMARK_ITEM} {LONG_BENCHMARK_ITEM}": ([2, 3], False),
    }
    documents_df = corpus(*enumerate(map(embedded, expected_by_passage)))
    report_df = contamination_report(documents_df, items).select(
        "doc_id", "contaminated", "item_ids", "reparameterised"
    )
    assert_rows(
        report_df,
        [
            (doc_id, bool(expected[0]), *expected)
            for doc_id, expected in enumerate(expected_by_passage.values())
        ],
    )


def test_phrase_shared_by_many_documents_and_items_is_checked_once(
    corpus, table, as_if_large
):
    phrase = "which of the following statements best describes the main idea"
    questions = [
        (item_id, f"{phrase} {prose(500 + item_id, 12).lower()}")
        for item_id in range(40)
    ]
    phrase_only_docs = [
        (doc_id, f"{prose(doc_id, 12 + doc_id)} Consider {phrase} thereof.")
        for doc_id in range(60)
    ]
    contaminated_docs = [
        (100 + i, f"{prose(i, 24)} {questions[7][1]}") for i in range(20)
    ]
    with mock.patch.object(
        decontamination, "_held_items", wraps=decontamination._held_items
    ) as match_spy:
        matches_df = find_contamination(
            corpus(*phrase_only_docs, *contaminated_docs),
            table(columns(item_id=LONG, text=TEXT), *questions),
        )
    assert_rows(
        matches_df.select("doc_id", "item_id", "matched_tokens"),
        [(doc_id, 7, 22) for doc_id, _ in contaminated_docs],
    )
    phrase_window_count, question_window_count = 3, 15
    assert (
        match_spy.call_args.args[0].count()
        == phrase_window_count + question_window_count
    )


def test_drop_contaminated_handles_edge_case_rows(corpus, items):
    item_halves = " ".join(SHORT_BENCHMARK_ITEM.split()[:3]), " ".join(
        SHORT_BENCHMARK_ITEM.split()[3:]
    )
    clean_docs = [
        (1, None),
        (2, ""),
        (3, item_halves[0]),
        (4, item_halves[1]),
        (5, "clean"),
        (5, "clean"),
        (None, prose(5)),
    ]
    contaminated_docs = [
        (5, ORIGINAL_QUESTION),
        (6, ORIGINAL_QUESTION),
        (6, ORIGINAL_QUESTION),
        (None, embedded(ORIGINAL_QUESTION, 60_000)),
        (7, prose(2, 20)),
    ]
    documents_df = corpus(*clean_docs, *contaminated_docs)
    result_df = drop_contaminated(documents_df, items)
    assert result_df.columns == documents_df.columns
    assert_rows(result_df.select("doc_id", "text"), clean_docs)


def test_contamination_report_handles_empty_tables(corpus, items):
    assert contamination_report(corpus(), items).count() == 0
    assert_rows(
        contamination_report(corpus((1, ORIGINAL_QUESTION)), items.limit(0)),
        [(1, False, [], 0, False)],
    )
