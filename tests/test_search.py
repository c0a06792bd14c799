from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.queries.search import (
    APPROX_SEARCH_TOP_K_SQL,
    RELATED_POLICIES_SQL,
    approx_search_top_k,
)
from ledgerlake.runtime import ROWS_PER_TASK_SETTING, temporary_settings
from ledgerlake.schemas import POLICY_FILES, QUESTIONS, STOP_WORDS
from ledgerlake.search import ranking, related
from ledgerlake.search.index import Corpus, SearchIndex
from ledgerlake.search.live_index import LiveIndex
from ledgerlake.search.topic_centres import Clusters
from ledgerlake.search.topics import discover_topics
from ledgerlake.sources.inputs import read_tables
from ledgerlake.sources.policies import parse_policy_documents
from tests.compare import assert_matches_sql, assert_rows, to_row_tuples
from tests.odd_tables import write_tables

POLICIES = {
    "0.md": "fraud alert fraud review",
    "1.md": "the member privacy review",
    "2.md": "daily reporting",
}


@pytest.fixture
def documents(table):
    return lambda texts: parse_policy_documents(table(POLICY_FILES, *texts.items()))


@pytest.fixture
def stop_words(table):
    return table(STOP_WORDS, ("the",))


def test_search_returns_expected_scores_and_answers(table, documents, stop_words):
    index = Corpus.scan(documents(POLICIES), stop_words).index()
    questions = table(
        QUESTIONS, (1, "fraud review"), (2, "privacy zebra"), (3, "the zebra")
    )
    expected = [
        (1, 1, "0.md", 0.868934),
        (1, 2, "1.md", 0.286711),
        (2, 1, "1.md", 0.622766),
        (2, 2, "2.md", 0.0),
    ]
    expected += [(3, 1, "2.md", 0.0), (3, 2, "1.md", 0.0)]
    assert_rows(ranking.top_documents(index, questions), expected, tolerance=1e-6)

    answers = ranking.answer_questions(index, questions, min_score=0.3).select(
        "question_id", "answer", "sources"
    )
    assert_rows(
        answers,
        [
            (1, POLICIES["0.md"], "0.md"),
            (2, POLICIES["1.md"], "1.md"),
            (3, ranking.NO_MATCH, None),
        ],
    )


@pytest.fixture
def all_matching(spark, table, documents, stop_words):
    """Yield an index and questions that produce 20,000 matches, with a target of 1,000 rows per task."""
    with temporary_settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        corpus = Corpus.scan(
            documents({f"{i:03d}.md": "account" for i in range(1000)}), stop_words
        )
        yield corpus.index(), table(QUESTIONS, *((i, "account") for i in range(20)))


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_ranking_partition_sizes_are_bounded(all_matching, monkeypatch):
    captured, original_fn = [], ranking.best_first
    monkeypatch.setattr(
        ranking,
        "best_first",
        lambda df, *args: captured.append(df) or original_fn(df, *args),
    )
    hits = ranking.top_documents(*all_matching)
    assert_rows(
        hits,
        [(i, *hit, 1.0) for i in range(20) for hit in ((1, "999.md"), (2, "998.md"))],
    )
    partition_sizes = count_rows_per_partition(captured[0])
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2000


def test_scoring_partition_sizes_are_bounded(all_matching):
    partition_sizes = count_rows_per_partition(ranking.cosine_scores(*all_matching))
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2000


def test_saved_index_is_reused_until_rebuilt(spark, documents, stop_words, tmp_path):
    path = str(tmp_path)
    other_docs = documents({"only.md": "another text"})
    with pytest.raises(FileNotFoundError):
        SearchIndex.load(spark, path)
    assert (
        SearchIndex.load_or_build(
            documents(POLICIES), stop_words, path
        ).documents.count()
        == 3
    )
    with pytest.raises(ValueError, match="no documents"):
        SearchIndex.build(documents({}), stop_words, path)
    assert (
        SearchIndex.load_or_build(other_docs, stop_words, path).documents.count() == 3
    )
    assert_rows(
        SearchIndex.build(other_docs, stop_words, path).summary(),
        [(1, 0, 2, 2, 2**0.5)],
    )


def test_live_index_matches_full_rebuild_after_upserts(
    spark, documents, stop_words, tmp_path
):
    batches = [
        POLICIES,
        {"1.md": "member fraud", "2.md": "", "3.md": "the"},
        {"2.md": "daily alert"},
    ]
    live_index = LiveIndex(spark, str(tmp_path))
    latest = {}
    for i, batch in enumerate([*batches, batches[-1]]):
        live_index.deliver(documents(batch), f"delivery {i}")
        latest |= batch
    live_index.deliver(documents(POLICIES), "delivery 0")
    incremental = live_index.corpus(stop_words).index()
    rebuilt = Corpus.scan(documents(latest), stop_words).index()
    for table_name in ("documents", "vocabulary", "postings"):
        assert_rows(
            getattr(incremental, table_name),
            to_row_tuples(getattr(rebuilt, table_name)),
        )


def test_pruned_search_scores_few_candidates_and_slack_bounds_score_error(
    spark, data_dir
):
    files, questions, stop_words = read_tables(
        spark, data_dir, "policy_files", "policy_questions", "stop_words"
    )
    index = Corpus.scan(parse_policy_documents(files), stop_words).index()
    assert (
        ranking.pruned_cosine_scores(index, questions).count()
        < 0.2 * ranking.cosine_scores(index, questions).count()
    )

    exact_scores = {
        (hit.question_id, hit.rank): hit.score
        for hit in ranking.top_documents(index, questions).collect()
    }
    approx_hits = ranking.pruned_top_documents(index, questions, slack=0.5).collect()
    assert len(approx_hits) == sum(score > 0 for score in exact_scores.values())
    assert all(
        1.5 * hit.score >= exact_scores[hit.question_id, hit.rank]
        for hit in approx_hits
    )


@pytest.mark.parametrize("k", [1, 7])
def test_pruned_top_k_is_exact_with_low_initial_threshold(spark, odd_dir, k):
    files, questions, stop_words = read_tables(
        spark, odd_dir, "policy_files", "policy_questions", "stop_words"
    )
    index = Corpus.scan(parse_policy_documents(files), stop_words).index()
    expected = ranking.top_documents(index, questions, k).filter("score > 0")
    assert_rows(
        ranking.pruned_top_documents(index.with_champions(per_term=1), questions, k),
        to_row_tuples(expected),
    )


def test_approx_search_finds_best_document_when_duplicates_dominate_rare_term(
    spark, tmp_path
):
    files = {f"copy {i}.md": "escrow schedule" for i in range(300)}
    files |= {f"other {i}.md": "account" for i in range(700)} | {
        "best.md": "escrow account account"
    }
    tables = {
        "policy_files": [{"file": file, "text": text} for file, text in files.items()],
        "policy_questions": [{"question_id": 1, "question": "escrow account"}],
        "stop_words": [{"word": "the"}],
    }
    input_dir = write_tables(tmp_path, tables)
    hits = approx_search_top_k(spark, input_dir)
    assert_rows(hits.select("rank", "file"), [(1, "best.md"), (2, "copy 99.md")])
    assert_matches_sql(hits, APPROX_SEARCH_TOP_K_SQL, input_dir)


@pytest.mark.parametrize("threshold", [0.8, 0.35])
def test_related_documents_match_all_pairs_comparison(
    documents, stop_words, tmp_path, threshold
):
    rng = Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for length in (1, 2, 3, 5, 10, 40, 150, 900):
        original = rng.choices(words, [1 / rank for rank in range(1, 401)], k=length)
        for edit_rate in (0, 0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.5):
            edited = [
                word if rng.random() > edit_rate else f"w{rng.randrange(3000)}"
                for word in original
            ]
            texts.append(" ".join(edited))
    # These texts are so long that adding or removing one word leaves scores unchanged to six decimal places.
    texts += ["clause " * 20_000 + f"mark{i} " * (i % 3) for i in range(7)]
    files = {f"{rng.random():.6f}.md": text for text in texts}
    tables = {
        "policy_files": [{"file": f, "text": t} for f, t in files.items()],
        "stop_words": [{"word": "the"}],
    }

    related_df = related.find_related_documents(
        Corpus.scan(documents(files), stop_words), threshold
    )
    assert_matches_sql(
        related_df,
        RELATED_POLICIES_SQL.replace("0.8", str(threshold)),
        write_tables(tmp_path, tables),
    )


def test_numbered_duplicates_generate_no_candidate_pairs(
    documents, stop_words, monkeypatch
):
    results = []
    original_fn = related.materialize_measured
    monkeypatch.setattr(
        related,
        "materialize_measured",
        lambda *args: results.append(original_fn(*args)) or results[-1],
    )
    duplicates = {
        f"{i:04d}.md": f"{'wire limit review ' * 30} serial{i}" for i in range(3000)
    }
    related_df = related.find_related_documents(
        Corpus.scan(documents(duplicates | POLICIES), stop_words)
    )
    assert Counter(row.related_file for row in related_df.collect()) == {
        "2999.md": 2999,
        "2998.md": 2999,
        "2997.md": 2,
    }
    assert {pair_count for _, pair_count in results} == {0}


def test_near_duplicates_are_ranked_exactly_with_few_candidate_pairs(
    documents, stop_words, tmp_path, monkeypatch
):
    results = []
    original_fn = related.materialize_measured
    monkeypatch.setattr(
        related,
        "materialize_measured",
        lambda *args: results.append(original_fn(*args)) or results[-1],
    )
    rng = Random(5)
    base_text = " ".join(f"w{i}" for i in range(80)) + " "
    edits = [
        " ".join(f"edit{rng.randrange(150)}" for _ in range(rng.randint(1, 4)))
        for _ in range(300)
    ]
    files = {f"{i}.md": base_text * 4 + edit for i, edit in enumerate(edits)}
    tables = {
        "policy_files": [{"file": f, "text": t} for f, t in files.items()],
        "stop_words": [{"word": "the"}],
    }
    related_df = related.find_related_documents(
        Corpus.scan(documents(files), stop_words)
    )
    assert_matches_sql(related_df, RELATED_POLICIES_SQL, write_tables(tmp_path, tables))
    assert related_df.count() == 2 * len(files) and sum(
        pair_count for _, pair_count in results
    ) < 20 * len(files)


def test_long_texts_and_tied_near_duplicates_need_few_pairs(
    spark, documents, stop_words, tmp_path, monkeypatch
):
    results = []
    original_fn = related.materialize_measured
    monkeypatch.setattr(
        related,
        "materialize_measured",
        lambda *args: results.append(original_fn(*args)) or results[-1],
    )
    monkeypatch.setattr("ledgerlake.search.meetings._TILE", 32)
    rng = Random(7)
    base_text = " ".join(f"clause{i}" for i in range(30)) + " "
    texts = [" ".join(f"w{rng.randrange(700)}" for _ in range(2700)) for _ in range(40)]
    texts += [f"{base_text * 4} edit{i} edit{(i + 1) % 100}" for i in range(100)]
    files = {f"{rng.random():.6f}.md": text for text in texts}
    tables = {
        "policy_files": [{"file": f, "text": t} for f, t in files.items()],
        "stop_words": [{"word": "the"}],
    }
    with temporary_settings(spark, {"spark.ledgerlake.hotKeyRows": "25"}):
        related_df = related.find_related_documents(
            Corpus.scan(documents(files), stop_words)
        )
    assert_matches_sql(related_df, RELATED_POLICIES_SQL, write_tables(tmp_path, tables))
    assert sum(pair_count for _, pair_count in results) < 3 * len(files)


def test_term_counts_are_shuffled_once_without_term_text(
    documents, stop_words, as_if_large, capsys
):
    related._build_document_vectors(
        Corpus.scan(documents(POLICIES), stop_words), 0.8
    ).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert [set(re.findall(r"(\w+)#", cols)) for cols in shuffles] == [
        {"file", "term_count", "df", "number"}
    ]


def test_similarity_includes_terms_beyond_broadcast_limit(
    documents, stop_words, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(related, "_NUMBERING_LANES", 2)
    rng = Random(8)
    originals = [[f"w{rng.randrange(300)}" for _ in range(40)] for _ in range(6)]
    texts = [
        " ".join(["bank", *words[offset:], f"own{rng.random()}"])
        for words in originals
        for offset in (0, 2, 5)
    ]
    files = [
        (f"{i}.md", text) for i, text in enumerate([*texts, texts[0], None, "", "the"])
    ]
    files.append((None, texts[1]))
    tables = {
        "policy_files": [{"file": f, "text": t} for f, t in files],
        "stop_words": [{"word": "the"}],
    }
    corpus = Corpus.scan(documents(dict(files)), stop_words)
    assert (
        related._assign_term_ids(corpus.vocabulary).filter("common").count()
        == 2 * related._BROADCAST_TERMS_PER_LANE
    )
    assert_matches_sql(
        related.find_related_documents(corpus),
        RELATED_POLICIES_SQL,
        write_tables(tmp_path, tables),
    )


def test_rows_with_same_file_name_are_treated_as_one_document(table, stop_words):
    files = table(
        POLICY_FILES,
        ("a.md", "wire limit"),
        ("a.md", "daily review"),
        ("b.md", "daily wire limit review"),
    )
    related_df = related.find_related_documents(
        Corpus.scan(parse_policy_documents(files), stop_words)
    )
    assert_rows(related_df, [("a.md", 1, "b.md", 1.0), ("b.md", 1, "a.md", 1.0)])


def test_documents_without_terms_have_no_related_documents(documents, stop_words):
    assert related.find_related_documents(
        Corpus.scan(documents({"a.md": "", "b.md": "the"}), stop_words)
    ).isEmpty()


@pytest.mark.parametrize("sizes", [[40] * 3, [*[150] * 8, 25]])
def test_discovers_one_topic_per_subject_regardless_of_size(
    documents, stop_words, sizes
):
    rng = Random(2)
    texts = {
        f"{subject} {i}.md": " ".join(
            f"s{subject}_{rng.randrange(400)}" for _ in range(60)
        )
        + " bank"
        for subject, size in enumerate(sizes)
        for i in range(size)
    }
    model = discover_topics(
        Corpus.scan(documents(texts | {"stray.md": "bank holiday"}), stop_words)
    )
    topics = dict(to_row_tuples(model.document_topics().select("file", "topic")))
    assert topics.pop("stray.md") is not None
    assert (
        len({(file.split()[0], topic) for file, topic in topics.items()})
        == len(set(topics.values()))
        == len(sizes)
    )


def test_topic_count_scales_with_subject_count(documents, stop_words):
    rng = Random(6)
    texts = {
        f"{subject} {i}.md": " ".join(
            f"s{subject}_{rng.randrange(20)}" for _ in range(40)
        )
        for subject in range(300)
        for i in range(6)
    }
    model = discover_topics(Corpus.scan(documents(texts), stop_words))
    assignments = {
        (file.split()[0], topic)
        for file, topic in to_row_tuples(
            model.document_topics().select("file", "topic")
        )
    }
    assert len(assignments) == len({topic for _, topic in assignments}) == 300


@pytest.mark.parametrize("broadcast_pulls", [1000, 50])
def test_near_duplicate_outliers_do_not_form_a_topic(
    documents, stop_words, monkeypatch, broadcast_pulls
):
    monkeypatch.setattr("ledgerlake.search.topics._BROADCAST_PULLS", broadcast_pulls)
    rng, texts = Random(8), {}
    for subject in range(2):
        words = [f"s{subject}_{i}" for i in range(60)]
        texts |= {
            f"{subject} {i}.md": " ".join(rng.sample(words, 30)) for i in range(200)
        }
        for outlier in range(4):
            text = " ".join(
                rng.sample(words, 20)
                + [f"own{subject}_{outlier}_{i}" for i in range(6)]
            )
            texts |= {
                f"{subject} stray {outlier} {variant}.md": f"{text} {words[variant]}"
                for variant in range(2)
            }
    model = discover_topics(Corpus.scan(documents(texts), stop_words))
    mixture_counts = Counter(
        (file.split()[0], *mixture) for file, mixture in to_row_tuples(model.mixes)
    )
    assert sorted((key[1:], count) for key, count in mixture_counts.items()) == [
        ((0.0, 1.0), 208),
        ((1.0, 0.0), 208),
    ]


def test_merge_drops_outlier_cluster_but_keeps_small_distinct_cluster():
    sizes = np.array([5000, 4000, 6, 5], "f4")
    centroids = np.array(
        [[0.4, 0, 0, 0], [0, 0.4, 0, 0], [0.06, 0.06, 0.6, 0], [0.02, 0.02, 0, 0.6]],
        "f4",
    )
    assert Clusters(centroids * sizes[:, None], sizes).merged().sizes.tolist() == [
        5000,
        4000,
        5,
    ]


def test_subjects_share_topics_when_max_topics_is_exceeded(
    documents, stop_words, caplog
):
    rng = Random(3)
    texts = {
        f"{subject} {i}.md": " ".join(
            f"s{subject}_{rng.randrange(30)}" for _ in range(40)
        )
        for subject in range(5)
        for i in range(60)
    }
    model = discover_topics(Corpus.scan(documents(texts), stop_words), max_topics=3)
    assignments = {
        (file.split()[0], topic)
        for file, topic in to_row_tuples(
            model.document_topics().select("file", "topic")
        )
    }
    assert len(assignments) == 5 and {topic for _, topic in assignments} == {0, 1, 2}
    assert "5 subjects must share max_topics=3" in caplog.text


def test_recovers_topics_and_mixtures_from_synthetic_corpus(documents, stop_words):
    rng = Random(1)
    labels = ["card", "loan", "wire", "audit"]

    def sample_words(label: str, count: int) -> list[str]:
        return [f"{label}_{rng.randrange(25)}" for _ in range(count)]

    texts = {
        f"{label} {i}.md": " ".join(sample_words(label, 40) + ["bank", "the"])
        for label in labels
        for i in range(40)
    }
    texts |= {
        "mixed.md": " ".join(sample_words("card", 60) + sample_words("loan", 30)),
        "empty.md": "the",
    }
    model = discover_topics(Corpus.scan(documents(texts), stop_words))

    topic_labels = {}
    for topic, top_terms in to_row_tuples(
        model.topics.select("topic", "leading_terms")
    ):
        (topic_labels[topic],) = {term.split("_")[0] for term in top_terms.split(", ")}
    assert sorted(topic_labels.values()) == sorted(labels)
    mixtures = {
        file: mixture and Counter(dict(zip(map(topic_labels.get, range(4)), mixture)))
        for file, mixture in to_row_tuples(model.mixes)
    }
    mixed_doc_weights = mixtures.pop("mixed.md")
    assert (mixed_doc_weights["card"], mixed_doc_weights["loan"]) == pytest.approx(
        (2 / 3, 1 / 3), abs=0.1
    )
    assert mixtures.pop("empty.md") is None
    assert len(mixtures) == 160 and all(
        mixture[file.split()[0]] > 0.9 for file, mixture in mixtures.items()
    )
    assert all(mixture.total() == pytest.approx(1) for mixture in mixtures.values())
    coverage = {
        topic_labels[row.topic]: row.documents for row in model.coverage().collect()
    }
    assert coverage == dict.fromkeys(labels, 40) | {"card": 41}


def test_documents_without_shared_terms_have_no_topics(documents, stop_words):
    model = discover_topics(
        Corpus.scan(documents({"a.md": "one", "b.md": "two"}), stop_words)
    )
    assert_rows(
        model.document_topics(),
        [(file, None, None, None, None) for file in ("a.md", "b.md")],
    )
