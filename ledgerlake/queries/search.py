"""TF-IDF indexing, search and question answering over policy documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.queries.sql_parts import TFIDF_CTES
from ledgerlake.runtime import new_scratch_path
from ledgerlake.search import ranking
from ledgerlake.search.index import Corpus, SearchIndex, build_vocabulary, count_terms
from ledgerlake.search.related import find_related_documents
from ledgerlake.search.topics import discover_topics
from ledgerlake.sources.inputs import read_table
from ledgerlake.sources.policies import parse_policy_documents

_SCORES_CTES = rf"""{TFIDF_CTES},
question_terms AS (
    SELECT question_id, unnest(regexp_extract_all(lower(question), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
    FROM policy_questions),
question_vectors AS (
    SELECT question_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY question_id)) AS weight
    FROM (SELECT question_id, term, count(*) * max(idf) AS raw
          FROM question_terms JOIN vocabulary USING (term) GROUP BY question_id, term)),
scores AS (
    SELECT question_id, file, sum(q.weight * d.weight) AS score
    FROM question_vectors q JOIN weights d USING (term) GROUP BY question_id, file),
ranking AS (
    SELECT question_id,
           row_number() OVER (PARTITION BY question_id ORDER BY round(coalesce(score, 0), 6) DESC, file DESC) AS rank,
           file, coalesce(score, 0) AS score
    FROM (SELECT question_id, unnest((SELECT list(file) FROM markdown)) AS file FROM policy_questions)
    LEFT JOIN scores USING (question_id, file)),
hits AS (FROM ranking WHERE rank <= 2)"""


def knowledge_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each Markdown policy file into a document.

    Line endings are normalized and surrounding whitespace is stripped. The title is derived from the file name.
    """
    return parse_policy_documents(read_table(spark, data_dir, "policy_files"))


KNOWLEDGE_SCAN_SQL = f"WITH {TFIDF_CTES} SELECT * FROM markdown"


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per document.

    A term is a lowercased token of two or more letters, numbers or underscores. Stop words are excluded.
    """
    return count_terms(
        knowledge_scan(spark, data_dir),
        "file",
        "text",
        read_table(spark, data_dir, "stop_words"),
    )


SEARCH_TERM_COUNTS_SQL = f"WITH {TFIDF_CTES} SELECT * FROM term_counts"


def search_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary with each term's document frequency and smoothed IDF.

    Rare terms are more discriminative and get higher weights. No minimum or maximum document frequency is applied.
    """
    return build_vocabulary(
        search_term_counts(spark, data_dir), knowledge_scan(spark, data_dir).count()
    )


SEARCH_IDF_SQL = f"WITH {TFIDF_CTES} SELECT * FROM vocabulary"


def search_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each document.

    Normalization prevents scores from being biased toward longer documents.
    """
    return _load_corpus(spark, data_dir).index().postings


SEARCH_TFIDF_SQL = f"WITH {TFIDF_CTES} SELECT file, term, weight FROM weights"


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the search index, then return size statistics read from the saved copy.

    Subsequent searches use the saved index without rereading the policies.
    """
    documents_df = knowledge_scan(spark, data_dir)
    stop_words_df = read_table(spark, data_dir, "stop_words")
    return SearchIndex.build(
        documents_df, stop_words_df, new_scratch_path(spark, "search_index")
    ).summary()


SEARCH_INDEX_BUILD_SQL = f"""
WITH {TFIDF_CTES}
SELECT (SELECT count(*) FROM markdown) AS documents,
       (SELECT count(*) FROM markdown) - count(DISTINCT file) AS empty_documents,
       count(DISTINCT term) AS terms, count(*) AS postings, coalesce(sum(weight), 0) AS weight_sum
FROM weights"""


def search_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's TF-IDF vector using the corpus vocabulary.

    Out-of-vocabulary terms are dropped first because they cannot match any document.
    """
    return (
        _load_corpus(spark, data_dir)
        .index()
        .question_vectors(_read_questions(spark, data_dir))
    )


SEARCH_QUERY_VECTORS_SQL = f"WITH {_SCORES_CTES} SELECT * FROM question_vectors"


def search_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for each question-document pair that shares a term.

    Pairs with no shared terms would score 0 and are omitted.
    """
    return ranking.cosine_scores(
        _load_corpus(spark, data_dir).index(), _read_questions(spark, data_dir)
    )


SEARCH_COSINE_SQL = f"WITH {_SCORES_CTES} SELECT * FROM scores"


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two documents for each question.

    Results are padded with zero-score documents if needed. Ties are broken by descending file name.
    """
    return ranking.top_documents(
        _load_corpus(spark, data_dir).index(), _read_questions(spark, data_dir)
    )


SEARCH_TOP_K_SQL = f"WITH {_SCORES_CTES} SELECT * FROM hits"


def approx_search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two matching documents per question, pruning candidates to avoid scoring every match.

    Intended for large corpora, where common terms match nearly every document. Any candidate that could still rank
    in the top two is fully scored, so the hits and their scores are exact.
    """
    index = _load_or_build_index(spark, data_dir).with_champions()
    return ranking.pruned_top_documents(index, _read_questions(spark, data_dir))


APPROX_SEARCH_TOP_K_SQL = f"""
WITH {_SCORES_CTES}
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, file DESC) AS rank,
       file, score
FROM scores QUALIFY rank <= 2"""


def search_answer(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Return an answer and two sources per question from the index at ``index_path``, building it if missing.

    The answer is the first 900 characters of the top-ranked policy. Questions under three characters are rejected.
    """
    return ranking.answer_questions(
        _load_or_build_index(spark, data_dir, index_path),
        _read_questions(spark, data_dir),
    )


SEARCH_ANSWER_SQL = f"""
WITH {_SCORES_CTES}
SELECT question_id, question, first(substr(text, 1, 900) ORDER BY rank) AS answer,
       string_agg(file, ', ' ORDER BY rank) AS sources, first(score ORDER BY rank) AS score
FROM policy_questions JOIN hits USING (question_id) JOIN markdown USING (file)
WHERE length(question) >= 3 GROUP BY question_id, question"""


def search_answer_sources(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Return the title, file, full text and score of the top three sources for each answer.

    The sources let users verify the answer. They are read from the saved index, which is built if missing.
    """
    return ranking.answer_sources(
        _load_or_build_index(spark, data_dir, index_path),
        _read_questions(spark, data_dir),
        k=3,
    )


SEARCH_ANSWER_SOURCES_SQL = f"""
WITH {_SCORES_CTES}
SELECT question_id, rank, title, file, text, score
FROM policy_questions JOIN ranking USING (question_id) JOIN markdown USING (file)
WHERE length(question) >= 3 AND rank <= 3"""


def related_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each policy's two nearest neighbors with a cosine similarity of at least 0.8.

    Helps editors find near-duplicates and conflicting versions, which make search answers arbitrary.
    """
    return find_related_documents(_load_corpus(spark, data_dir))


RELATED_POLICIES_SQL = f"""
WITH {TFIDF_CTES},
pairs AS (
    SELECT a.file, b.file AS related_file, sum(a.weight * b.weight) AS score
    FROM weights a JOIN weights b ON a.term = b.term AND a.file != b.file GROUP BY a.file, b.file)
SELECT file, row_number() OVER (PARTITION BY file ORDER BY round(score, 6) DESC, related_file DESC) AS rank,
       related_file, score
FROM pairs WHERE round(score, 6) >= 0.8 QUALIFY rank <= 2"""


def policy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's topic distribution, its dominant topic and that topic's top terms.

    Supports browsing policies by topic and identifying topics with few documents.
    """
    return discover_topics(_load_corpus(spark, data_dir)).document_topics()


def _load_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.scan(
        knowledge_scan(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def _load_or_build_index(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> SearchIndex:
    documents_df = knowledge_scan(spark, data_dir)
    stop_words_df = read_table(spark, data_dir, "stop_words")
    return SearchIndex.load_or_build(
        documents_df, stop_words_df, path or new_scratch_path(spark, "search_index")
    )


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policy_questions")
