from __future__ import annotations

import re
import shutil

import numpy as np
import pytest

from ledgerlake.llm.lexicons import INSULTS
from ledgerlake.llm.quality import LabelModel, QualityClassifier, drop_low_quality
from ledgerlake.llm.queries import quality_scores
from tests.compare import assert_rows
from tests.llm.prose import prose

NATURAL_TEXTS = [
    "The river rose by 3.5 metres overnight, and the town's only bridge was closed. Nobody was hurt.",
    '"Is it far?" she asked. NASA said the probe would arrive in 2031 (if all goes well).',
    "Река за ночь поднялась на три метра, и единственный мост закрыли. Никто не пострадал.",
    "河水一夜之间上涨了三米，镇上唯一的桥被关闭了。没有人受伤。",
]


def make_low_quality_texts(seed: int) -> list[str]:
    """Generate synthetic texts that are deliberately corrupted or toxic."""
    words = prose(seed).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        " ".join(word for word in words[:8] for _ in range(15)),
        " ".join(words[:12] * 20),
        " ".join([*words[:30], "stupid", *words[30:], "moron"]),
        " ".join([*words[:30], "**stupid**", *words[30:], "#moron"]),
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_predictions_match_held_out_labels(spark, data_dir, given, tmp_path):
    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    scores = {row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()}
    labels = given("labels")
    assert len(scores) == len(given("documents"))
    assert (
        np.mean(
            [
                scores[row["doc_id"]].kept
                for row in labels
                if row["quality"] and not row["toxic"]
            ]
        )
        > 0.99
    )
    assert (
        np.mean([scores[row["doc_id"]].kept for row in labels if not row["quality"]])
        < 0.05
    )

    # Some documents are labelled toxic because of synthetic words, which no heuristic can detect.
    words_by_doc = {
        row["doc_id"]: re.findall(r"\w+", row["text"].lower())
        for row in given("documents")
    }
    toxic_ids = [
        row["doc_id"]
        for row in labels
        if sum(word in INSULTS for word in words_by_doc[row["doc_id"]]) > 1
    ]
    assert len(toxic_ids) > 20 and not any(scores[doc_id].kept for doc_id in toxic_ids)
    assert all(row["toxic"] for row in labels if scores[row["doc_id"]].civility < 0.5)


def test_drops_low_quality_and_empty_texts_and_preserves_other_rows(corpus):
    clean_rows = list(
        enumerate(
            [
                *map(prose, range(60)),
                *NATURAL_TEXTS,
                prose(60, 50_000),
                prose(61) + " Take the trash out.",
            ]
        )
    )
    clean_rows += [
        clean_rows[0],
        (None, prose(62)),
        (99, f"A clown came. {prose(63, 3000)} Take the trash out."),
    ]
    low_quality_rows = list(
        enumerate(
            [
                None,
                "",
                " \n",
                *(
                    text
                    for seed in range(70, 74)
                    for text in make_low_quality_texts(seed)
                ),
            ]
        )
    )
    documents_df = corpus(*clean_rows, *low_quality_rows)
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_classifier_ignores_row_order_and_duplicates_and_scores_unseen_texts(corpus):
    rows = list(
        enumerate(
            [
                *map(prose, range(80)),
                *(
                    text
                    for seed in range(80, 88)
                    for text in make_low_quality_texts(seed)
                ),
            ]
        )
    )
    classifier = QualityClassifier.fit(corpus(*rows), sample_documents=100)
    refitted = QualityClassifier.fit(
        corpus(*rows[::-1], *rows[-1:] * 200), sample_documents=100
    )
    assert np.array_equal(classifier.weights, refitted.weights)
    assert all(
        0.5 <= accuracy < 1 for accuracy in classifier.labeller_accuracies().values()
    )
    unseen_rows = list(enumerate([prose(100), *make_low_quality_texts(101)]))
    assert_rows(
        classifier.score(corpus(*unseen_rows)).select("doc_id", "kept"),
        [(doc_id, doc_id == 0) for doc_id, _ in unseen_rows],
    )


def test_retains_all_rows_in_clean_corpus(corpus):
    assert drop_low_quality(corpus(*enumerate(map(prose, range(5))))).count() == 5
    assert drop_low_quality(corpus()).count() == 0
