"""Compression-based language identification.

Each language gets a zstandard raw-content dictionary of its most frequent words. A text is compressed once with every
dictionary and assigned the language that compresses it best. If the margin over the runner-up is too small, the
prediction is rejected. Classification requires no shuffle.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Mapping

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import select_keyed_texts, text_or_empty
from ledgerlake.llm.expressions import is_bottom_k_candidate
from ledgerlake.llm.tasks import BoundedCache, map_texts, cache_per_worker
from ledgerlake.runtime import from_records, materialize, ensure_parallelism
from ledgerlake.schemas import LONG, TEXT, columns

UNDETERMINED = "und"
MAX_SAMPLE_DOCUMENTS = 1000
DICTIONARY_BYTES = 2**16
MAX_LANGUAGES = 256
MIN_MARGIN = 0.02

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_COMPRESSION_LEVEL = 5
_MIN_MATCH_LENGTH = 4
_FRAME_BYTES = 4096
# Very short texts would be stored uncompressed, at the same size for every dictionary. This padding always compresses.
_TAIL_PADDING = bytes(40)
# The difference in compressed bytes that makes one language e times as likely as another.
_BYTES_PER_NAT = 1.5


def train_dictionaries(
    labelled: DataFrame,
    sample_documents: int = MAX_SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Train one dictionary per ``lang``, each from up to ``sample_documents`` distinct ``text`` values.

    The sample takes the texts with the lowest hashes, so it is deterministic and counts duplicates once. Rows with
    a null ``lang`` or no letters are ignored. The most frequent words go at the end of the dictionary, where matches
    are cheapest to encode.
    """
    spark = labelled.sparkSession
    examples = labelled.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    examples = examples.withColumn("draw", F.xxhash64("text")).filter(
        F.col("text").rlike(r"\p{L}")
    )
    thresholds = F.broadcast(_compute_sampling_thresholds(examples, sample_documents))
    sample = (
        examples.join(thresholds, "lang")
        .filter("draw <= bar")
        .select("lang", "text")
        .distinct()
    )

    repartitioned = sample.repartition(spark.sparkContext.defaultParallelism)
    words = map_texts(
        repartitioned, lambda text: (sorted(set(_words(text))),), "words array<string>"
    )
    counts = (
        words.select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    word_bytes = F.octet_length("word") + 1
    with_offsets = counts.withColumn(
        "before", F.sum(word_bytes).over(frequency_window) - word_bytes
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("before", "word")), asc=False)[
        "word"
    ]
    contents = (
        with_offsets.filter(F.col("before") < dictionary_bytes)
        .groupBy("lang")
        .agg(F.array_join(sorted_words, " "))
    )
    return {
        lang: f" {content} ".encode()[-dictionary_bytes:]
        for lang, content in sorted(contents.collect())
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return ``doc_id``, ``best_guess``, ``score``, ``margin`` and the accepted ``language`` for each row.

    The margin is the fraction of bytes the best dictionary saves over the runner-up. Below ``min_margin`` the
    prediction is rejected and the language is ``und``. The score, from 0 to 1, is the best guess's softmax weight
    across all languages. Ties go to the language that sorts first. If a text is null or has no letters, or there are
    no dictionaries, the best guess is also ``und``, with score 0. Long texts are compressed in full. Duplicate rows
    and null IDs are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    get_classifier = cache_per_worker(
        documents.sparkSession, _LanguageClassifier, dict(dictionaries)
    )
    texts = ensure_parallelism(select_keyed_texts(documents)).select(
        "key.doc_id", "text"
    )
    predictions = map_texts(
        texts,
        lambda text: get_classifier().guess(text),
        "best_guess string, score double, margin double",
    )
    accepted = F.when(F.col("margin") >= min_margin, F.col("best_guess"))
    return predictions.withColumn("language", accepted.otherwise(UNDETERMINED))


def _compute_sampling_thresholds(
    examples: DataFrame, sample_documents: int
) -> DataFrame:
    """Return the highest sampled hash (``draw``) per ``lang`` as ``bar``. Allows up to ``MAX_LANGUAGES`` languages."""
    hashes = materialize(examples.select("lang", "draw").distinct())
    totals = [
        row.asDict() for row in hashes.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    ]
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    return (
        hashes.join(
            F.broadcast(
                from_records(
                    examples.sparkSession, totals, columns(lang=TEXT, count=LONG)
                )
            ),
            "lang",
        )
        .filter(is_bottom_k_candidate(F.col("draw"), sample_documents, F.col("count")))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= sample_documents)
        .groupBy("lang")
        .agg(F.max("draw").alias("bar"))
    )


def _words(text: str) -> list[str]:
    """Tokenise text into lowercase runs of letters. Digits, punctuation and case carry little language signal."""
    return _LETTERS.findall(unicodedata.normalize("NFC", text).lower())


def _normalise_token(token: str) -> bytes:
    stripped = token.rstrip(".,").lower()
    return (
        f"{stripped} ".encode()
        if stripped.isalpha()
        else "".join(f"{word} " for word in _words(token)).encode()
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self._compressors = {
            lang: self._compressor(content) for lang, content in dictionaries.items()
        }
        self._letters = BoundedCache(_normalise_token)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        # zstandard ignores dictionaries shorter than eight bytes, and never looks for a match in the last eight.
        content += b"\1" * 8
        parameters = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_FRAME_BYTES,
            dict_size=len(content),
            min_match=_MIN_MATCH_LENGTH,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )

    def guess(self, text: str) -> tuple[str, float, float]:
        normalised = b"".join(map(self._letters.__getitem__, text.split()))
        if not normalised or not self._compressors:
            return UNDETERMINED, 0.0, 0.0
        # Use short frames: in one long frame the text would act as its own dictionary, so only its start would count.
        frames = [
            b" " + normalised[offset : offset + _FRAME_BYTES] + _TAIL_PADDING
            for offset in range(0, len(normalised), _FRAME_BYTES)
        ]
        sizes = sorted(
            (sum(map(len, map(compressor.compress, frames))), lang)
            for lang, compressor in self._compressors.items()
        )
        min_size, lang = sizes[0]
        score = 1 / sum(
            math.exp((min_size - size) / _BYTES_PER_NAT) for size, _ in sizes
        )
        return lang, score, 1 - min_size / sizes[1][0] if len(sizes) > 1 else 1.0
