"""Detect credentials in text, using only DataFrame functions.

Three regex rules match secrets with a recognisable format. In addition, every long token that could be an encoded
key is tested for randomness and reported unless randomness is rejected. Only the matches are materialized and
shuffled, never the full texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import select_keyed_texts
from ledgerlake.llm.expressions import let
from ledgerlake.llm.randomness import with_randomness_rejection, with_randomness_tests
from ledgerlake.runtime import materialize

FALSE_DISCOVERY_RATE = 0.05


@dataclass(frozen=True)
class Rule:
    """A regex rule. The secret's capture ``group`` must end the match and have at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RANDOM_STRING_RULE = Rule("random", r"[A-Za-z0-9+/_-]{20,}+={0,2}")
RULES = (*BASE_RULES, RANDOM_STRING_RULE)

# Require mixed character classes: plain numbers and single-case words can't be distinguished from keys.
_MIXED_CHARS_PATTERN = (
    r"[0-9][+/_-]*+[A-Za-z]|[A-Za-z][+/_-]*+[0-9]|[a-z][A-Z]++[a-z]++[A-Z]"
)


def scan_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans``, sorted by start offset and then by rule order.

    A span has a ``kind``, a ``start`` and exclusive ``end`` as zero-based code point offsets, and the ``encoding`` and
    randomness ``p_value`` of its value, if an encoding matches. ``match_start`` is the start of the full regex match,
    which for an assignment is the variable name. Base rule spans are always reported. A span of kind ``random`` is
    added for a token if no base span covers it and its randomness isn't rejected. ``false_discovery_rate`` bounds
    the fraction of real keys among the rejected tokens; lowering it reports more spans.

    Null and empty texts have no spans, and long texts are scanned in full. Rows with the same id and text are
    deduplicated, and a null id is treated like any other id. Other columns are ignored; empty input gives empty output.
    """
    matches = materialize(
        with_randomness_tests(_find_matches(select_keyed_texts(documents)))
    )
    is_candidate = F.col("rule") == RULES.index(RANDOM_STRING_RULE)
    candidates = with_randomness_rejection(
        matches.filter(is_candidate & F.col("value").rlike(_MIXED_CHARS_PATTERN)),
        false_discovery_rate,
    )
    random_matches = candidates.filter("NOT orderly AND NOT covered").drop("orderly")
    base_matches = matches.withColumn("rule", F.when(~is_candidate, F.col("rule")))

    kinds = F.lit([rule.kind for rule in RULES])
    fields = ("start", "end", "encoding", "p_value", "match_start")
    unsorted_spans = F.collect_list(
        F.when(F.col("rule").isNotNull(), F.struct("start", "rule", *fields[1:]))
    )
    spans = F.transform(
        F.sort_array(unsorted_spans),
        lambda span: F.struct(
            kinds[span["rule"]].alias("kind"),
            *(span[name].alias(name) for name in fields),
        ),
    )
    return (
        base_matches.unionByName(random_matches)
        .groupBy("key")
        .agg(spans.alias("spans"))
        .select("key.doc_id", "spans")
    )


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return each match's ``rule``, ``value``, ``match_start``, ``start``, ``end`` and ``covered`` flag.

    ``covered`` is true if a base rule span contains the value. ``rule`` is null for a match that is too short, and in
    the single row emitted for a text without matches.
    """
    all_matches = F.concat(
        *(
            _matches_with_offset_deltas(rule_index, rule)
            for rule_index, rule in enumerate(RULES)
        )
    )
    match_deltas = (
        texts.select("key", F.inline_outer(all_matches)).distinct().repartition("key")
    )
    end = F.sum("advance").over(Window.partitionBy("key", "rule").orderBy("number"))
    meets_min_length = (
        F.length("value") >= F.lit([rule.min_length for rule in RULES])[F.col("rule")]
    )
    match_offsets = match_deltas.withColumn("end", end).withColumns(
        {
            "match_start": F.col("end") - F.col("match_length"),
            "start": F.col("end") - F.length("value"),
            "rule": F.when(meets_min_length, F.col("rule")),
        }
    )
    base_end = F.when(F.col("rule") < len(BASE_RULES), F.col("end"))
    max_base_end = F.max(base_end).over(Window.partitionBy("key").orderBy("start"))
    is_covered = F.coalesce(max_base_end >= F.col("end"), F.lit(False))
    return match_offsets.select(
        "key",
        "rule",
        "value",
        "match_start",
        "start",
        "end",
        is_covered.alias("covered"),
    )


def _matches_with_offset_deltas(rule_index: int, rule: Rule) -> Column:
    """Return a rule's matches in order. ``advance`` is the distance in code points between consecutive match ends."""

    def build_match_struct(match: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            match_index.alias("number"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"]).alias("match_length"),
            F.regexp_extract(match["whole"], rule.pattern, rule.group).alias("value"),
        )

    def build_match_array(full_matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(full_matches))
        pairs = F.zip_with(
            gaps,
            full_matches,
            lambda gap, match: F.struct(gap.alias("gap"), match.alias("whole")),
        )
        return F.when(
            F.size(full_matches) > 0, F.transform(pairs, build_match_struct)
        ).otherwise(F.array())

    return let(F.regexp_extract_all("text", F.lit(rule.pattern), 0), build_match_array)
