"""Extract hashed sliding windows of tokens from texts, both verbatim and as templates with typed placeholders."""

from __future__ import annotations

import struct
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerlake.llm.lexicons import (
    FUNCTION_WORDS,
    NUMBER_WORDS,
    PRONOUNS,
    UNIT_NAMES,
    UNIT_SIGNS,
)
from ledgerlake.llm.tasks import BoundedCache, map_slices, cache_per_worker
from ledgerlake.schemas import LONG, columns

MIN_ITEM_TOKENS = 5

# A token is encoded as a 64-bit hash of its case-folded text, with its kind in the two lowest bits.
WORD, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

_TOKEN = regex.compile(
    r"\d+(?:[.,:/]\d+)*|[\p{Han}\p{Hiragana}\p{Katakana}]|\p{L}[\p{L}\p{M}]*|[$€£¥%°]"
)
_MIN_TEMPLATE_WORDS = 2
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
# The Bloom filter gets one 64-bit word per window, within these bounds. Overfilling it only adds false positives.
_MIN_FILTER_BITS, _MAX_FILTER_BITS = 16, 22


def build_item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return all windows for each ``key`` and ``text``. A text shorter than ``window_size`` gives one narrower window.

    A window has a ``hash``, a ``width`` and a ``position``. ``first`` and ``last`` are its inclusive token offsets,
    ``tokens`` is the text's token count, and ``slots`` lists its placeholder values.
    """
    return _windows(
        items, range(min(MIN_ITEM_TOKENS, window_size), window_size + 1), None
    )


def build_document_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the windows for each ``key`` and ``text`` that pass a Bloom filter built from ``item_windows``.

    Each hash sets two bits in one word of the filter. Spark aggregates the words, which take at most 32 MB.
    """
    num_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    index_bits = min(max(num_windows.bit_length(), _MIN_FILTER_BITS), _MAX_FILTER_BITS)
    bit_mask = F.expr(
        "shiftleft(1L, int(hash >> 26 & 63)) | shiftleft(1L, int(hash >> 32 & 63))"
    )
    filter_words = (
        item_windows.groupBy(F.shiftrightunsigned("hash", 64 - index_bits))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bloom_filter = np.zeros(2**index_bits, np.int64)
    bloom_filter[filter_words[0].to_numpy()] = filter_words[1].to_numpy()
    return _windows(texts, sorted(widths), bloom_filter)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    index_bits = len(bloom_filter).bit_length() - 1
    words = bloom_filter[(hashes >> (64 - index_bits)) & (2**index_bits - 1)]
    return ((words >> (hashes >> 26 & 63)) & (words >> (hashes >> 32 & 63)) & 1).astype(
        bool
    )


def _windows(
    texts: DataFrame, widths: Sequence[int], bloom_filter: np.ndarray | None
) -> DataFrame:
    get_extractor = cache_per_worker(
        texts.sparkSession, _WindowExtractor, widths, bloom_filter
    )
    numeric_fields = dict.fromkeys(
        ["hash", "width", "position", "first", "last", "tokens"], LONG
    )
    schema = columns(
        key=texts.schema["key"].dataType, **numeric_fields, slots=ArrayType(LONG)
    )
    return map_slices(texts, "text", lambda batch: get_extractor().cut(batch), schema)


def _encode_tokens(word: str) -> bytes:
    stripped = word.rstrip(".,")
    is_latin_word = stripped.isalpha() and (stripped.isascii() or max(stripped) <= "ÿ")
    tokens = (
        [stripped]
        if is_latin_word
        else _TOKEN.findall(unicodedata.normalize("NFKC", word))
    )
    return struct.pack(f"{len(tokens)}Q", *map(_encode_token, tokens))


def _encode_token(token: str) -> int:
    normalised = token.casefold()
    if normalised in PRONOUNS:
        # Substituting a name can change its pronouns, so map them all to the same token.
        normalised, kind = "they", WORD
    elif token[0].isdigit() or normalised in NUMBER_WORDS:
        kind = NUMBER
    elif (
        normalised in UNIT_SIGNS
        or normalised in UNIT_NAMES
        or normalised.removesuffix("s") in UNIT_NAMES
    ):
        kind = UNIT
    else:
        kind = NAME if token[0].isupper() and normalised not in FUNCTION_WORDS else WORD
    return xxhash.xxh3_64_intdigest(normalised.encode()) & ~KIND_MASK | kind


@dataclass(frozen=True)
class _EncodedTexts:
    """A batch of texts as one flat array of ``symbols``. ``origins`` holds the index of each symbol's first token."""

    symbols: np.ndarray
    origins: np.ndarray
    slot_places: np.ndarray
    slot_values: np.ndarray
    is_template: bool

    @classmethod
    def literal(cls, codes: np.ndarray) -> _EncodedTexts:
        return cls(
            codes & ~KIND_MASK,
            np.arange(len(codes) + 1),
            codes[:0],
            codes[:0],
            is_template=False,
        )

    @classmethod
    def template(cls, codes: np.ndarray, text_starts: np.ndarray) -> _EncodedTexts:
        """Keep plain words and collapse each run of another kind ("Mary Ann", "twenty five") into one placeholder."""
        kinds = codes & KIND_MASK
        is_symbol_start = np.concatenate(
            [[True], (kinds[1:] == WORD) | (kinds[1:] != kinds[:-1]), [True]]
        )
        is_symbol_start[text_starts] = True
        origins = np.flatnonzero(is_symbol_start)
        symbols = np.add.reduceat(codes - kinds, origins[:-1])
        kinds = kinds[origins[:-1]]
        slot_positions = np.flatnonzero(kinds)
        slot_values = symbols[slot_positions] | kinds[slot_positions]
        symbols[slot_positions] = kinds[slot_positions]
        return cls(symbols, origins, slot_positions, slot_values, is_template=True)

    def window_hashes(self, width: int) -> np.ndarray:
        hashes = np.zeros(max(len(self.symbols) - width + 1, 0), np.int64)
        for offset in range(width):
            hashes += self.symbols[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes


class _WindowExtractor:
    """Extracts windows from benchmark items or, when given a Bloom filter of item windows, from documents."""

    def __init__(self, widths: Sequence[int], bloom_filter: np.ndarray | None):
        self._widths = widths
        self._bloom_filter = bloom_filter
        self._codes = BoundedCache(_encode_tokens)

    def cut(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        packed_codes = [
            b"".join(map(self._codes.__getitem__, text.split()))
            for text in batch["text"].to_pylist()
        ]
        codes = np.frombuffer(b"".join(packed_codes), np.int64)
        text_starts = np.cumsum([0, *map(len, packed_codes)]) // codes.itemsize
        if len(codes):
            for encoded in (
                _EncodedTexts.literal(codes),
                _EncodedTexts.template(codes, text_starts),
            ):
                yield from (
                    self._windows(batch["key"], text_starts, encoded, width)
                    for width in self._widths
                )

    def _windows(
        self,
        keys: pa.Array,
        text_starts: np.ndarray,
        encoded: _EncodedTexts,
        width: int,
    ) -> pa.RecordBatch:
        hashes = encoded.window_hashes(width)
        bounds = np.searchsorted(encoded.origins, text_starts)
        is_benchmark = self._bloom_filter is None
        positions = (
            np.arange(len(hashes))
            if is_benchmark
            else np.flatnonzero(_might_contain(self._bloom_filter, hashes))
        )
        row_indices = np.searchsorted(bounds, positions, side="right") - 1
        first_slots = np.searchsorted(encoded.slot_places, positions)
        slot_counts = (
            np.searchsorted(encoded.slot_places, positions + width) - first_slots
        )

        is_valid = positions + width <= bounds[row_indices + 1]
        if is_benchmark:
            is_valid &= (
                np.minimum(np.diff(bounds)[row_indices], max(self._widths)) == width
            )
        if encoded.is_template:
            # A template with no slots duplicates the literal window, and one with too few words would match any table.
            is_valid &= (slot_counts > 0) & (width - slot_counts >= _MIN_TEMPLATE_WORDS)
        positions = positions[is_valid]
        row_indices = row_indices[is_valid]
        first_slots = first_slots[is_valid]
        slot_counts = slot_counts[is_valid]

        offsets = np.concatenate([[0], np.cumsum(slot_counts)])
        slot_values = encoded.slot_values[
            np.repeat(first_slots - offsets[:-1], slot_counts) + np.arange(offsets[-1])
        ]
        return pa.record_batch(
            {
                "key": keys.take(row_indices),
                "hash": hashes[positions],
                "width": np.full(len(positions), width),
                "position": positions - bounds[row_indices],
                "first": encoded.origins[positions] - text_starts[row_indices],
                "last": encoded.origins[positions + width]
                - 1
                - text_starts[row_indices],
                "tokens": np.diff(text_starts)[row_indices],
                "slots": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), slot_values
                ),
            }
        )
