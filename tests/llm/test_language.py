from __future__ import annotations

import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlake.llm.language import identify_languages, train_dictionaries
from ledgerlake.llm.queries import predicted_languages
from tests.compare import assert_rows
from tests.llm.prose import prose

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": "sko vin dra ulf het gri".split(),
    "south": "añe lío ça mué zo bé".split(),
}


def examples() -> list[tuple]:
    return [
        (seed, prose(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]


def test_predicts_held_out_documents_without_label_leakage(
    spark, data_dir, given, tmp_path
):
    documents = given("documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    predictions = predicted_languages(spark, data_dir).collect()
    assert len(predictions) == len(documents) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.held_out} == held_out.keys()
    assert sum(
        held_out.get(row.doc_id) == row.lang_pred for row in predictions
    ) >= 0.99 * len(held_out)

    relabelled = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row for row in documents
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert_rows(predicted_languages(spark, str(tmp_path)), predictions)


def test_handles_edge_case_texts_and_low_confidence_predictions(corpus):
    dictionaries = train_dictionaries(
        corpus(*examples(), (90, None, "west"), (91, "12", "west"), (92, "word", None))
    )
    assert list(dictionaries) == ["north", "south"]
    north, south = (prose(99, 60, syllables) for syllables in SYLLABLES.values())
    mostly_south = prose(7, 2000, SYLLABLES["north"]) + prose(
        8, 30_000, SYLLABLES["south"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … 34!"),
        (4, north),
        (4, north),
        (None, south.upper()),
        (5, mostly_south),
    ]
    predictions_df = identify_languages(corpus(*rows, (6, "ЖЖ")), dictionaries)
    undetermined = [(doc_id, "und", "und", 0.0) for doc_id in (1, 2, 3)]
    confident = [
        (doc_id, lang, lang, 1.0)
        for doc_id, lang in [(4, "north"), (4, "north"), (None, "south"), (5, "south")]
    ]
    expected = [*undetermined, *confident, (6, "north", "und", 0.5)]
    assert_rows(
        predictions_df.select("doc_id", "best_guess", "language", "score"),
        expected,
        tolerance=1e-3,
    )


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(corpus):
    limits = {"sample_documents": 5, "dictionary_bytes": 300}
    dictionaries = train_dictionaries(corpus(*examples()), **limits)
    assert [len(content) for content in dictionaries.values()] == [300, 300]
    assert dictionaries == train_dictionaries(
        corpus(*examples()[::-1], *examples()[:15] * 3), **limits
    )


def test_handles_empty_inputs(corpus):
    assert train_dictionaries(corpus()) == {}
    assert identify_languages(corpus(), {}).count() == 0
    assert_rows(
        identify_languages(corpus((1, "word")), {}).select("best_guess", "score"),
        [("und", 0.0)],
    )
