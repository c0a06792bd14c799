from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from ledgerlake.runtime import materialize
from tests.llm.prose import prose

BENCHMARK_ITEM = prose(900, 30)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, corpus, folder):
    long_text = prose(0, 20_000)
    clean_rows = [
        (0, long_text),
        (None, prose(50)),
        *((seed, prose(seed)) for seed in range(1, 30)),
    ]
    dropped_by_stage = [
        [
            (100, None),
            (101, ""),
            (102, "!! ".join(prose(60).upper().split())),
            (103, "buy " * 80),
        ],
        [(110, prose(1)), (111, prose(2).replace(" ", " \n")), (3, prose(3))],
        [(120, long_text + " Ending.")],
        [(130, f"{prose(70)} {BENCHMARK_ITEM}")],
    ]
    documents_df = corpus(
        *clean_rows, *(row for rows in dropped_by_stage for row in rows)
    )
    for (_, stage), expected_dropped in zip(STAGES, dropped_by_stage):
        filtered_df = materialize(stage(spark, documents_df, folder))
        assert filtered_df.columns == documents_df.columns
        dropped = Counter(
            map(
                tuple,
                documents_df.exceptAll(filtered_df).select("doc_id", "text").collect(),
            )
        )
        assert dropped == Counter(
            expected_dropped
        ) and filtered_df.count() == documents_df.count() - len(expected_dropped)
        documents_df = filtered_df
    pieces_df = STAGES[-1][1](spark, documents_df, folder)
    assert {piece.doc_id for piece in pieces_df.collect()} == {
        doc_id for doc_id, _ in clean_rows
    }


def test_handles_empty_corpus(spark, corpus, folder):
    corpus().write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).count() == 0


def test_packs_most_documents_in_typical_corpus(spark, small_dir):
    num_documents = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert (
        0.5 * num_documents
        < run(spark, small_dir).filter("start = 0").count()
        < num_documents
    )
