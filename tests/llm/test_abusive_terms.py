from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm.abusive_terms import TERMS_PER_TEXT, learn_abusive_terms
from ledgerlake.llm.lexicons import INSULTS
from ledgerlake.llm.quality import QualityClassifier, drop_low_quality
from ledgerlake.llm.queries import read_corpus_table, get_abusive_terms
from ledgerlake.schemas import LONG, columns
from tests.compare import assert_rows
from tests.llm.conftest import with_clashing_columns
from tests.llm.prose import prose

# Synthetic abusive terms for testing.
SLURS = ("grözz", "snarkle", "half-twerp", "zorb")
NON_TOXIC_DOCS = [(seed, prose(seed)) for seed in range(200)]


def make_abusive_text(seed: int) -> str:
    return f"{SLURS[seed % 4].title()}! {prose(seed)} That {SLURS[(seed + 1) % 4]}."


TOXIC_DOCS = [(seed, make_abusive_text(seed)) for seed in range(200, 224)]


@pytest.fixture
def labels(table):
    """Return a factory that builds labels for ``NON_TOXIC_DOCS`` and ``TOXIC_DOCS``, plus any extra label rows."""
    base_labels = [(doc_id, 0) for doc_id, _ in NON_TOXIC_DOCS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS
    ]
    return lambda *rows: with_clashing_columns(
        table(columns(doc_id=LONG, toxic=LONG), *base_labels, *rows)
    )


def test_learned_terms_filter_unlabelled_toxic_documents(corpus, labels):
    unlabelled_docs = [(300, prose(300)), (301, f"{prose(301)} Zorb.")]
    documents_df = corpus(
        *NON_TOXIC_DOCS, *TOXIC_DOCS, *unlabelled_docs, (302, make_abusive_text(302))
    )
    terms = learn_abusive_terms(documents_df, labels())
    assert terms == set(SLURS)
    assert_rows(
        drop_low_quality(documents_df, terms).select("doc_id", "text"),
        NON_TOXIC_DOCS + unlabelled_docs,
    )


def test_limits_benign_terms_learned_from_near_duplicates(corpus, labels):
    near_duplicates = [
        (1000 + i, f"{make_abusive_text(400)} {prose(i, 2)}") for i in range(40)
    ]
    terms = learn_abusive_terms(
        corpus(*NON_TOXIC_DOCS, *TOXIC_DOCS, *near_duplicates),
        labels(*((doc_id, 1) for doc_id, _ in near_duplicates)),
    )
    assert terms >= set(SLURS)
    assert len(terms - set(SLURS)) <= TERMS_PER_TEXT


def test_edge_case_rows_do_not_affect_learned_terms(corpus, labels):
    duplicate_docs = [(500 + i, "Copied words") for i in range(30)]
    ambiguous_docs = [(600 + i, f"Doubtful {prose(600 + i)}") for i in range(30)]
    edge_case_docs = [
        (700, None),
        (701, ""),
        (702, prose(702, 30_000)),
        (None, "Nameless"),
        *TOXIC_DOCS,
    ]
    extra_labels = [
        (doc_id, 1)
        for doc_id, _ in duplicate_docs
        + ambiguous_docs[:15]
        + edge_case_docs[:2]
        + edge_case_docs[3:]
    ]
    extra_labels += [
        (doc_id, 0) for doc_id, _ in ambiguous_docs[:15] + edge_case_docs[2:3]
    ] + [(doc_id, None) for doc_id, _ in ambiguous_docs]
    assert learn_abusive_terms(
        corpus(
            *NON_TOXIC_DOCS,
            *TOXIC_DOCS,
            *duplicate_docs,
            *ambiguous_docs,
            *edge_case_docs,
        ),
        labels(*extra_labels),
    ) == set(SLURS)


def test_learns_no_terms_without_enough_samples_of_both_classes(
    spark, corpus, labels, tmp_path
):
    assert not learn_abusive_terms(corpus(), labels())
    assert not learn_abusive_terms(
        corpus(*NON_TOXIC_DOCS, *TOXIC_DOCS), labels().limit(0)
    )
    assert not learn_abusive_terms(corpus(*TOXIC_DOCS), labels())
    assert not learn_abusive_terms(
        corpus(*NON_TOXIC_DOCS, *TOXIC_DOCS), labels(), sample_labels=12
    )
    assert get_abusive_terms(corpus(*NON_TOXIC_DOCS), str(tmp_path)) == INSULTS


def test_detects_held_out_toxic_documents_in_every_language(spark, large_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    terms = learn_abusive_terms(documents_df, labels_df.filter("doc_id % 4 != 1"))
    scores_df = QualityClassifier.fit(documents_df, insults=terms).score(documents_df)
    held_out_df = (
        labels_df.filter("doc_id % 4 = 1")
        .join(scores_df, "doc_id")
        .join(documents_df.select("doc_id", "lang"), "doc_id")
    )
    rows = held_out_df.collect()
    assert np.mean([row.civility < 0.5 for row in rows if row.toxic]) > 0.9
    assert np.mean([row.civility < 0.5 for row in rows if not row.toxic]) < 0.005
    assert {row.lang for row in rows if row.toxic and row.civility < 0.5} == {
        row.lang for row in rows
    }
