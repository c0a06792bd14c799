"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlake.llm.tasks import map_slices, cache_per_worker
from ledgerlake.llm.word_table import WordEncodingCache
from ledgerlake.schemas import LONG, columns

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Normalizer and pre-tokenizer config that identifies a tokenizer that lowercases its input and drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_MARKER = re.compile(r"<[\w|/]+>")
_IS_CLOSING_MARK = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))
_SMALL_LATIN_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
# Leading bytes of special tokens and combining accents. Text containing them is unsafe to lowercase up front.
_CASE_SENSITIVE_BYTES = b"<\xcc\xcd"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and vocabulary size."""

    definition: str
    size: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Executors don't need it."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = file.read_text(encoding="utf-8")
        return cls(
            definition, max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        )

    @property
    def id_type(self) -> str:
        """The type code of the smallest unsigned integer type that fits every token id."""
        return "H" if self.size <= 2**16 else "I"

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``ids`` (packed as ``id_type``) and ``tokens`` (the token count)."""
        get_encoder = cache_per_worker(
            texts.sparkSession, Encoder, self.definition, self.id_type
        )

        def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            encoded = get_encoder().encode(
                batch["text"].cast(pa.large_binary()).to_pylist()
            )
            ids = pa.array([ids.tobytes() for ids in encoded])
            token_counts = pa.array(map(len, encoded), pa.int64())
            yield batch.drop_columns("text").append_column("ids", ids).append_column(
                "tokens", token_counts
            )

        return map_slices(
            texts,
            "text",
            encode_batch,
            columns(texts.drop("text").schema, ids=BinaryType(), tokens=LONG),
        )


class Encoder:
    """Encodes UTF-8 texts to the same ids as the tokenizer, without adding special tokens.

    A tokenizer that drops whitespace encodes words independently, so encodings are cached per distinct word,
    which is many times faster. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str, id_type: str):
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        only_markers = all(
            _MARKER.fullmatch(token["content"]) for token in config["added_tokens"]
        )
        can_cache_words = (
            normalizers == _WORD_NORMALIZERS
            and pre_tokenizers == _WORD_SPLITTERS
            and only_markers
        )
        self._words = (
            WordEncodingCache(self._encode_word, id_type) if can_cache_words else None
        )
        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._id_type = id_type
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_spelling = {
            code: pre_tokenize(chr(code))[0][0]
            for code in range(ord("a"), ord("ÿ") + 1)
        }

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._words is None:
            return [
                np.array(self._encode_whole(text.decode()), self._id_type)
                for text in texts
            ]
        lowercased = [
            (
                text
                if any(byte in text for byte in _CASE_SENSITIVE_BYTES)
                else text.lower()
            )
            for text in texts
        ]
        data = b" ".join([b"", *lowercased, b""])
        starts, ends = _word_spans(np.frombuffer(data, np.uint8))
        ids, token_counts = self._words.ids(data, starts, ends)
        word_offsets = np.searchsorted(
            starts, np.cumsum([len(text) + 1 for text in texts[:-1]], dtype=np.int64)
        )
        return np.split(
            ids, np.concatenate([[0], np.cumsum(token_counts)])[word_offsets]
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word_bytes: bytes) -> list[int]:
        """Encode one word. Lowercase Latin letters need only the byte-level mapping before the BPE merges."""
        word = word_bytes.decode()
        if not _SMALL_LATIN_LETTERS.fullmatch(lowercased := word.lower()):
            return self._encode_whole(word)
        byte_level_word = (
            lowercased
            if lowercased.isascii()
            else lowercased.translate(self._byte_spelling)
        )
        return [token.id for token in self._merge(byte_level_word)]


def _word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word. ``data`` must begin and end with a space.

    The tokenizer also splits between a letter and a punctuation mark. Doing so here leaves fewer distinct words.
    """
    previous, current = data[:-1], data[1:]
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    follows_letter = (previous >= ord("a")) & (previous <= ord("z"))
    # U+00C0 to U+00FF have the UTF-8 lead byte C3. Exclude the two non-letters, which end in 97 and B7.
    follows_letter[1:] |= (previous[:-1] == 0xC3) & (previous[1:] | 0x20 != 0xB7)
    splits = follows_letter & _IS_CLOSING_MARK.take(current)
    starts = splits | (is_space[:-1] > is_space[1:])
    ends = splits | (is_space[:-1] < is_space[1:])
    return np.flatnonzero(starts) + 1, np.flatnonzero(ends) + 1
