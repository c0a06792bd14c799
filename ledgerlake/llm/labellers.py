"""Heuristic labelling functions and hashed text features for the quality classifier."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Set
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import regex

from ledgerlake.llm.lexicons import FUNCTION_WORDS
from ledgerlake.llm.tasks import BoundedCache

GOOD, ABSTAIN, BAD = 1, 0, -1
FEATURE_BITS = 18
PASSAGE_WORDS = 200
MAX_WORD_LENGTH = 64

# Each word is encoded as an integer: the low bits hold these flags, and the remaining bits a hash of the word.
PLAIN, SHOUTED, SYMBOLIC, CAPITALISED, ENDS_SENTENCE, FUNCTION_WORD, INSULT = (
    1 << bit for bit in range(7)
)
_FLAG_BITS = 7
_SHAPE_MASK = PLAIN | SHOUTED | SYMBOLIC | CAPITALISED | ENDS_SENTENCE

_PUNCTUATION = "\"'()[].,:;!?¡¿«»“”„‘’…—–-。，、：；！？।"
# Strip symbols too, so that insults still match inside Markdown emphasis or hashtags.
_STRIP_CHARS = _PUNCTUATION + string.punctuation
_SENTENCE_ENDS = tuple(".!?。！？।")
_PLAIN_TOKEN = re.compile(r"(([A-ZÀ-ÖØ-Þ]?)[a-zß-öø-ÿ]+)(\.?)(?:(?<!\.),)?")
_WORD_OR_NUMBER = regex.compile(
    r"[\p{L}\p{M}]+(?:[-'’.][\p{L}\p{M}]+)*|\p{Sc}?\d+(?:[-.,:/]\d+)*(?:%|\p{L}{1,3})?"
)
# In scripts written without spaces, each character is treated as a word.
_UNSPACED_SCRIPT_CHAR = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}][\p{M}。，、：；！？]*"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """The integer-encoded words of a text. Always contains at least one word."""

    codes: np.ndarray

    def __len__(self) -> int:
        return len(self.codes)

    def count(self, flag: int) -> int:
        return np.count_nonzero(self.codes & flag)

    def share(self, flag: int) -> float:
        return self.count(flag) / len(self)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.codes >> _FLAG_BITS

    @cached_property
    def echoes(self) -> np.ndarray:
        """Boolean mask of the words that repeat the previous word."""
        return np.concatenate([[False], self.hashes[1:] == self.hashes[:-1]])

    @cached_property
    def fresh_share(self) -> float:
        """The ratio of distinct word trigrams to all word trigrams."""
        trigrams = np.sort(
            self.hashes[2:] ^ self.hashes[1:-1] << 15 ^ self.hashes[:-2] << 30
        )
        return 1 - np.count_nonzero(trigrams[1:] == trigrams[:-1]) / max(
            len(trigrams), 1
        )

    @cached_property
    def insults(self) -> list[int]:
        return self.hashes[self.codes & INSULT > 0].tolist()

    @cached_property
    def outburst(self) -> list[int]:
        """The insults in the densest ``PASSAGE_WORDS``-word window, so isolated ones in a long text don't add up."""
        if len(self.insults) < 2:
            return self.insults
        positions = np.flatnonzero(self.codes & INSULT)
        window_ends = np.searchsorted(positions, positions + PASSAGE_WORDS)
        start = (window_ends - np.arange(len(positions))).argmax()
        return self.insults[start : window_ends[start]]


class WordReader:
    """Tokenises text and encodes each word as an integer."""

    def __init__(self, insults: Set[str]):
        self._insults = insults
        self._listed = FUNCTION_WORDS | insults
        self._codes = BoundedCache(self._code)

    def read(self, text: str) -> EncodedWords | None:
        """Encode the words of ``text``, or return None if it has none."""
        codes = b"".join(map(self._codes.__getitem__, text.split()))
        return EncodedWords(np.frombuffer(codes, "<i8")) if codes else None

    def _code(self, token: str) -> bytes:
        """Encode a token, fast-pathing the common case: a non-lexicon Latin word with at most a full stop or comma."""
        if plain_match := _PLAIN_TOKEN.fullmatch(token):
            stripped, capital, full_stop = plain_match.groups()
            if (lower := stripped.lower()) not in self._listed:
                flags = (
                    PLAIN
                    | (CAPITALISED if capital else 0)
                    | (ENDS_SENTENCE if full_stop else 0)
                )
                return (zlib.crc32(lower.encode()) << _FLAG_BITS | flags).to_bytes(
                    8, "little"
                )
        return b"".join(
            [
                self._code_word(word).to_bytes(8, "little")
                for word in _split_token(token)
            ]
        )

    def _code_word(self, word: str) -> int:
        stripped = word.strip(_PUNCTUATION)
        lower = stripped.lower()
        if (
            len(word) - len(stripped) > 4
            or "!!" in word
            or not (stripped.isalpha() or _WORD_OR_NUMBER.fullmatch(stripped))
        ):
            flags = SYMBOLIC
        else:
            flags = 0
        flags = (flags | SHOUTED * (len(stripped) > 1 and stripped.isupper())) or PLAIN
        flags |= CAPITALISED * stripped.istitle() | ENDS_SENTENCE * word.rstrip(
            "\"')”»"
        ).endswith(_SENTENCE_ENDS)
        flags |= FUNCTION_WORD * (lower in FUNCTION_WORDS) | INSULT * (
            lower.strip(_STRIP_CHARS) in self._insults
        )
        return zlib.crc32((lower or word).encode()) << _FLAG_BITS | flags


def get_distinct_words(text: str) -> list[str]:
    """Return the sorted distinct words of ``text``, normalised as for the insult lookup in ``WordReader``."""
    terms = {
        word.strip(_STRIP_CHARS).lower()
        for token in set(text.split())
        for word in _split_token(token)
    }
    return sorted(
        term for term in terms if term[:1].isalpha() and len(term) <= MAX_WORD_LENGTH
    )


def _split_token(token: str) -> list[str]:
    return (
        [token]
        if token.isascii() or max(token) < "\u0e00"
        else _UNSPACED_SCRIPT_CHAR.sub(r" \g<0> ", token).split()
    )


def _vote(good: bool = False, bad: bool = False) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


def running_prose(words: EncodedWords) -> int:
    """Vote on the fraction of plain words that differ from the previous word, scaled by the distinct trigram ratio."""
    score = (
        np.count_nonzero(words.codes & PLAIN > words.echoes)
        / len(words)
        * words.fresh_share
    )
    return _vote(good=score >= 0.7, bad=score < 0.6)


def sentence_rhythm(words: EncodedWords) -> int:
    """Vote on whether sentence-ending plain words occur at a rate typical of prose."""
    is_sentence_end = words.codes & (PLAIN | ENDS_SENTENCE) == PLAIN | ENDS_SENTENCE
    num_sentences = np.count_nonzero(is_sentence_end & ~words.echoes)
    is_typical = len(words) / 50 <= num_sentences <= len(words) / 2 + 1
    return _vote(
        good=is_typical and words.share(PLAIN) * words.fresh_share >= 0.7,
        bad=num_sentences < len(words) // 150,
    )


def grammar_words(words: EncodedWords) -> int:
    """Vote on whether the function word ratio is typical of prose. Abstains for languages not in the lexicon."""
    ratio = np.count_nonzero(
        words.codes & (PLAIN | FUNCTION_WORD) == PLAIN | FUNCTION_WORD
    ) / len(words)
    return _vote(
        good=0.12 <= ratio <= 0.65 and words.share(PLAIN) * words.fresh_share >= 0.7
    )


def symbol_noise(words: EncodedWords) -> int:
    return _vote(bad=words.share(SYMBOLIC) > 0.25)


def few_plain_words(words: EncodedWords) -> int:
    return _vote(bad=words.share(PLAIN) < 0.7)


def shouting(words: EncodedWords) -> int:
    return _vote(bad=words.share(SHOUTED) > 0.4)


def stuttering(words: EncodedWords) -> int:
    return _vote(bad=np.count_nonzero(words.echoes) > 1 + 0.2 * len(words))


def looping(words: EncodedWords) -> int:
    return _vote(bad=words.fresh_share < 0.35)


def repeated_insults(words: EncodedWords) -> int:
    return _vote(good=not words.insults, bad=len(words.outburst) > 1)


def varied_insults(words: EncodedWords) -> int:
    return _vote(good=len(words.outburst) < 2, bad=len(set(words.outburst)) > 1)


def dense_insults(words: EncodedWords) -> int:
    return _vote(
        good=len(words.insults) < len(words) / 5000,
        bad=len(words.insults) > max(1, len(words) / 200),
    )


# A text must pass every aspect. They are modelled separately, since abuse can be fluent and low-quality text polite.
LABELLERS_BY_ASPECT: dict[str, tuple[Callable[[EncodedWords], int], ...]] = {
    "fluency": (
        running_prose,
        sentence_rhythm,
        grammar_words,
        symbol_noise,
        few_plain_words,
        shouting,
        stuttering,
        looping,
    ),
    "civility": (repeated_insults, varied_insults, dense_insults),
}


def extract_hashed_features(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature hash buckets and values. Each feature group has L2 norm at most 1 for any text length."""
    shapes = (words.codes & _SHAPE_MASK) * 2 + words.echoes
    feature_groups = [
        _sqrt_frequencies(words.hashes, scale=0.25),
        _sqrt_frequencies(shapes),
        _sqrt_frequencies(shapes[1:] << 8 | shapes[:-1]),
        (np.array([int(10 * words.fresh_share)]), np.ones(1)),
        (np.array([min(len(words.outburst), 2)]), np.ones(1)),
        (np.array([min(len(set(words.outburst)), 2)]), np.ones(1)),
    ]
    feature_ids = np.concatenate(
        [
            ids * len(feature_groups) + index
            for index, (ids, _) in enumerate(feature_groups)
        ]
    )
    buckets = feature_ids.astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(
        64 - FEATURE_BITS
    )
    return buckets.astype(np.int32), np.concatenate(
        [values for _, values in feature_groups], dtype=np.float32
    )


def _sqrt_frequencies(
    feature_ids: np.ndarray, scale: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    sorted_ids = np.sort(feature_ids)
    is_boundary = np.ones(len(feature_ids) + 1, bool)
    is_boundary[1:-1] = sorted_ids[1:] != sorted_ids[:-1]
    (boundaries,) = is_boundary.nonzero()
    return sorted_ids[boundaries[:-1]], scale * np.sqrt(
        (boundaries[1:] - boundaries[:-1]) / max(len(feature_ids), 1)
    )
