"""Text cleaning, tokenization and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace ends at U+3000. Exclude the separator controls U+001C to U+001F, which isspace() also accepts.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

# Two or more letters, numbers or underscores in any script. Java's \w only matches ASCII.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def clean_text(col_name: str) -> Column:
    """Normalize line endings to LF and trim leading and trailing whitespace."""
    return F.btrim(F.regexp_replace(col_name, r"\r\n?", "\n"), F.lit(WHITE_SPACE))


def terms(col_name: str) -> Column:
    """Tokenize text into lowercase search terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(col_name), F.lit(TERM_PATTERN), 0)


def count_sorted_terms(col_name: str) -> Column:
    """Return each distinct ``term`` in a sorted array with its ``term_count``."""
    sorted_terms = F.col(col_name)
    size = F.array_size(col_name)
    run_boundaries = F.filter(
        F.sequence(F.lit(0), size),
        lambda i: ~F.get(sorted_terms, i).eqNullSafe(F.get(sorted_terms, i - 1)),
    )

    def run_length_encode(boundaries: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            return F.struct(
                F.get(sorted_terms, end - 1).alias("term"),
                (end - F.get(boundaries, index)).alias("term_count"),
            )

        return F.transform(F.slice(boundaries, 2, size), encode_run)

    # Wrap the boundaries in a single-element array so they are evaluated once instead of once per run.
    return F.get(F.transform(F.array(run_boundaries), run_length_encode), 0).cast(
        "array<struct<term:string,term_count:bigint>>"
    )


def mask_string(col_name: str, visible_chars: int = 4) -> Column:
    """Mask all but the last ``visible_chars`` characters with ``*``. Strings that long or shorter are fully masked."""
    length = F.length(col_name)
    suffix_length = F.when(length > visible_chars, visible_chars).otherwise(0)
    return F.concat(
        F.repeat(F.lit("*"), length - suffix_length), F.right(col_name, suffix_length)
    )
