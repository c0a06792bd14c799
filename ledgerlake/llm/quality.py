"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labellers vote on every document. Expectation-maximisation uses their agreement across the
corpus to estimate each labeller's accuracy, and from that the probability that each document is good (Dawid and
Skene, 1979; Ratner et al., "Data programming", 2016). These soft labels train a linear scorer on hashed features,
which generalises to documents where the labellers abstain or disagree.
"""

from __future__ import annotations

import math
from collections.abc import Set
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import select_keyed_texts, text_or_empty
from ledgerlake.llm.expressions import is_bottom_k_candidate
from ledgerlake.llm.labellers import (
    LABELLERS_BY_ASPECT,
    BAD,
    FEATURE_BITS,
    GOOD,
    WordReader,
    extract_hashed_features,
)
from ledgerlake.llm.lexicons import INSULTS
from ledgerlake.llm.tasks import filter_by_text, map_texts, cache_per_worker
from ledgerlake.runtime import materialize_measured, ensure_parallelism

MAX_SAMPLE_DOCUMENTS = 10_000
MIN_SCORE = 0.5

# Prior on labeller accuracy, as pseudo-counts: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MAX_EM_STEPS = 500
_MIN_UPDATES = 20_000
_MIN_EPOCHS, _MAX_EPOCHS = 3, 50
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labeller's accuracy, assuming labeller errors are independent."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation over the patterns in ``votes``, weighted by ``doc_counts``."""
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        for _ in range(_MAX_EM_STEPS):
            good_counts = doc_counts * model.posterior(votes)
            correct_votes = good_counts @ (votes == GOOD) + (
                doc_counts - good_counts
            ) @ (votes == BAD)
            accuracies = (correct_votes + _PRIOR_RIGHT) / (
                doc_counts @ np.abs(votes) + _PRIOR_VOTES
            )
            # Floor accuracy at 0.5: a labeller may be uninformative, but its votes are never inverted.
            previous = model
            model = cls(
                (good_counts.sum() + 1) / (doc_counts.sum() + 2),
                accuracies.clip(0.5, 0.999),
            )
            if np.abs(model.accuracies - previous.accuracies).max() < 1e-7:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        return _sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityClassifier:
    """One label model per quality aspect, each with a row of feature ``weights`` trained on its posteriors."""

    label_models: dict[str, LabelModel]
    weights: np.ndarray
    insults: Set[str]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        sample_documents: int = MAX_SAMPLE_DOCUMENTS,
        insults: Set[str] = INSULTS,
    ) -> QualityClassifier:
        """Fit the label models on all distinct texts, and train the scorer on at most ``sample_documents`` of them.

        The sample is the texts with the lowest hashes, so fitting is deterministic. Duplicates count once, and texts
        with no words are excluded. If ``insults`` is empty, only fluency is evaluated.
        """
        encoder = cache_per_worker(documents.sparkSession, WordReader, insults)

        def apply_labellers(text: str) -> tuple:
            words = encoder().read(text)
            return tuple(
                words and [labeller(words) for labeller in labellers]
                for labellers in LABELLERS_BY_ASPECT.values()
            )

        texts_df = ensure_parallelism(select_keyed_texts(documents)).select(
            F.col("key.edition").alias("draw"), "text"
        )
        raw_votes_df = map_texts(
            texts_df,
            apply_labellers,
            ", ".join(f"{aspect} array<byte>" for aspect in LABELLERS_BY_ASPECT),
        )
        votes_df, num_docs = materialize_measured(
            raw_votes_df.dropna().distinct(), F.count("*")
        )
        label_models = {
            aspect: _fit_label_model(votes_df, aspect) for aspect in LABELLERS_BY_ASPECT
        }

        candidates_df = votes_df.filter(
            is_bottom_k_candidate(F.col("draw"), sample_documents, F.lit(num_docs))
        )
        sample_rows = candidates_df.orderBy("draw").take(sample_documents)
        sample_df = texts_df.filter(
            F.col("draw") <= sample_rows[-1]["draw"] if sample_rows else F.lit(False)
        ).distinct()
        features_df = map_texts(
            sample_df.repartition(
                documents.sparkSession.sparkContext.defaultParallelism
            ),
            lambda text: (
                extract_hashed_features(words)
                if (words := encoder().read(text))
                else (None, None)
            ),
            "buckets array<int>, values array<float>",
        )
        features_by_hash = {
            text_hash.as_py(): (buckets.values.to_numpy(), values.values.to_numpy())
            for text_hash, buckets, values in zip(
                *features_df.dropna().toArrow().columns
            )
        }
        examples = [features_by_hash[row["draw"]] for row in sample_rows]
        targets = [
            model.posterior(_build_vote_matrix(sample_rows, aspect))
            for aspect, model in label_models.items()
        ]
        return cls(
            label_models,
            np.array([_train_scorer(examples, target) for target in targets]),
            insults,
        )

    def labeller_accuracies(self) -> dict[str, float]:
        return {
            labeller.__name__: float(accuracy)
            for aspect, model in self.label_models.items()
            for labeller, accuracy in zip(LABELLERS_BY_ASPECT[aspect], model.accuracies)
        }

    def score(self, documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return each row's ``doc_id``, ``score``, ``kept`` flag, ``fluency`` and ``civility``.

        The score is the lower of the two aspect probabilities, and a row is kept if it scores at least ``min_score``.
        Null, empty or blank text scores 0. A classifier fitted on an empty corpus scores all other text 0.5.
        Long text is not truncated. Duplicate rows and null ids are preserved. Other columns are ignored, and empty
        input returns an empty result.
        """
        scorer = cache_per_worker(
            documents.sparkSession, _Scorer, self.weights, self.insults
        )
        texts_df = ensure_parallelism(select_keyed_texts(documents)).select(
            "key.doc_id", "text"
        )
        scores_schema = ", ".join(f"{aspect} double" for aspect in LABELLERS_BY_ASPECT)
        scored_df = map_texts(
            texts_df, lambda text: scorer().probabilities(text), scores_schema
        )
        score = F.least(*LABELLERS_BY_ASPECT)
        return scored_df.select(
            "doc_id",
            score.alias("score"),
            (score >= min_score).alias("kept"),
            *LABELLERS_BY_ASPECT,
        )

    def keep(self, documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to the rows that ``score`` marks as kept, preserving all columns. Does not shuffle."""
        scorer = cache_per_worker(
            documents.sparkSession, _Scorer, self.weights, self.insults
        )
        return filter_by_text(
            documents,
            lambda text: min(scorer().probabilities(text)) >= min_score,
            text_or_empty(),
        )


def drop_low_quality(documents: DataFrame, insults: Set[str] = INSULTS) -> DataFrame:
    """Fit a classifier on ``documents`` and use it to filter out their low-quality rows."""
    return QualityClassifier.fit(documents, insults=insults).keep(documents)


class _Scorer:
    def __init__(self, weights: np.ndarray, insults: Set[str]):
        self._weights = np.ascontiguousarray(weights.T)
        self._reader = WordReader(insults)

    def probabilities(self, text: str) -> tuple[float, ...]:
        if not (words := self._reader.read(text)):
            return (0.0,) * len(LABELLERS_BY_ASPECT)
        buckets, values = extract_hashed_features(words)
        return tuple(_sigmoid(values @ self._weights[buckets]).tolist())


def _fit_label_model(votes_df: DataFrame, aspect: str) -> LabelModel:
    """Fit a label model on document counts per vote pattern. With k labellers there are at most 3**k patterns."""
    patterns = sorted(votes_df.groupBy(aspect).count().collect())
    return LabelModel.fit(
        _build_vote_matrix(patterns, aspect),
        np.array([row["count"] for row in patterns], float),
    )


def _build_vote_matrix(rows: list, aspect: str) -> np.ndarray:
    return np.array([row[aspect] for row in rows], float).reshape(
        len(rows), len(LABELLERS_BY_ASPECT[aspect])
    )


def _train_scorer(
    examples: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> np.ndarray:
    """Train logistic regression on soft labels, using SGD with linear learning rate decay."""
    weights = np.zeros(2**FEATURE_BITS)
    rng = np.random.default_rng(0)
    epochs = min(
        max(math.ceil(_MIN_UPDATES / max(len(examples), 1)), _MIN_EPOCHS), _MAX_EPOCHS
    )
    for epoch in range(epochs):
        learning_rate = _LEARNING_RATE * (1 - epoch / epochs)
        for i in rng.permutation(len(examples)):
            buckets, values = examples[i]
            error = targets[i] - _sigmoid(values @ weights[buckets])
            if abs(error) > 1e-3:
                np.add.at(weights, buckets, learning_rate * error * values)
    return weights


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probabilities):
    return np.log(probabilities / (1 - probabilities))
