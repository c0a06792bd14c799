from __future__ import annotations

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm.tasks import BoundedCache
from ledgerlake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)
from ledgerlake.llm.tokens import Encoder, Vocabulary
from ledgerlake.llm.word_table import WordEncodingCache
from ledgerlake.schemas import LONG, columns
from tests.compare import assert_rows
from tests.llm.prose import prose

LETTERS = [
    "It",
    "'s",
    "'",
    "É",
    "ß",
    "ÿ",
    "Ÿ",
    "İ",
    "ΟΣ",
    "J",
    "\u030c",
    "\u0301",
    "\u212a",
]
SIGNS = [
    "12",
    ".",
    ",",
    "!!",
    ")",
    "#",
    "×",
    "÷",
    "😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
SPACES = [" ", "\n", "\x0b", "\x1c", "\x85", "\xa0", "\u2003"]
TEXTS = st.lists(
    st.sampled_from(LETTERS + SIGNS + SPACES) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Vocabulary, Encoder, Tokenizer]:
    vocabulary = Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], request.param)))
    return (
        vocabulary,
        Encoder(vocabulary.definition, vocabulary.id_type),
        Tokenizer.from_str(vocabulary.definition),
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoder_matches_reference_tokenizer(encoders, texts):
    _, encoder, tokenizer = encoders
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_small_word_cache_handles_collisions_and_resets():
    rng = random.Random(0)
    words = [
        bytes(rng.choices(b"ab\0", [30, 1, 1], k=rng.randint(1, 30)))
        for _ in range(3000)
    ]
    ends = np.cumsum([len(word) for word in words])
    ids, counts = WordEncodingCache(list, "H", slot_bits=7).ids(
        b"".join(words), np.append(0, ends[:-1]), ends
    )
    assert ids.tolist() == list(b"".join(words)) and counts.tolist() == [
        len(word) for word in words
    ]


def test_bounded_cache_returns_correct_values_within_size_limits():
    cache = BoundedCache(str.upper, entries=8)
    for word in ["long" * 100, *(f"word{i % 30}" for i in range(100))]:
        assert cache[word] == word.upper()
        assert len(cache) <= 8 and "long" * 100 not in cache


def test_histogram_counts_every_row_by_token_length(corpus, encoders):
    vocabulary, _, tokenizer = encoders
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (4, "two words"),
        (None, prose(1)),
        (5, prose(2, 20_000)),
    ]
    lengths = Counter(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    )
    assert_rows(
        length_histogram(corpus(*rows), vocabulary).select("length", "documents"),
        lengths.items(),
    )


def test_computes_totals_quantiles_and_truncation_from_suffix_sums(table):
    lengths = [0, 0, 3, 7, 7, 7, 32_767, 32_768, 40_000, 500_000]
    histogram_df = with_suffix_sums(
        table(columns(length=LONG, documents=LONG), *Counter(lengths).items())
    )

    def count_retained_tokens(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    expected = [
        (
            limit,
            sum(lengths),
            sum(length <= limit for length in lengths) / 10,
            count_retained_tokens(limit),
        )
        for limit in set(lengths)
    ]
    assert_rows(
        histogram_df.select("length", "total_tokens", "quantile", "truncated_tokens"),
        expected,
    )
    limits = [0, 1, 7, 8, 2048, 32_768, 39_999, 500_000, 10**7]
    expected = [
        (
            limit,
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
            sum(length > limit for length in lengths),
        )
        for limit in limits
    ]
    assert_rows(truncated_totals(histogram_df, limits), expected)
    quantiles = [0.0, 0.2, 0.21, 0.3, 0.5, 0.7, 0.99, 1.0]
    expected = [
        (quantile, lengths[max(math.ceil(round(quantile * 10, 9)), 1) - 1])
        for quantile in quantiles
    ]
    assert_rows(length_quantiles(histogram_df, quantiles), expected)


def test_handles_empty_input(corpus):
    histogram_df = length_histogram(corpus())
    assert histogram_df.count() == 0
    assert (
        truncated_totals(histogram_df, [8]).count()
        == length_quantiles(histogram_df, [0.5]).count()
        == 0
    )
