"""Infer each host's page template from equivalence classes of tokens.

A token is an element or a text block, qualified by its role (DOM path). Tokens generated by the same part of a
template occur equally often on every page, so they share an occurrence vector and form an equivalence class (Arasu
and Garcia-Molina, "Extracting structured data from web pages", 2003). Each vector is fingerprinted as three sums of
counts weighted by page hashes, so Spark can use partial aggregation and no task needs all of a host's pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.page_outline import parse_outline
from ledgerlake.llm.tasks import map_texts
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import materialize

MIN_PAGES = 3
# Minimum number of pages that must share a paragraph for it to count as fixed when others in the same role vary.
MIN_PAGES_FOR_PARAGRAPH = 8
# Classes on at least this fraction of a host's pages are attached to all of its pages. Rarer classes are joined only
# to the pages that contain them.
_COMMON_SHARE = 0.05

ROOT = 0
BOX, FLOW, TEXT = range(3)
_TOKEN_COUNTS_SCHEMA = "tokens array<struct<token: long, parent: long, kind: byte, count: long, chars: long>>"
_NODE_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "fixed": pa.bool_(),
        "in_record": pa.bool_(),
        "slot_chars": pa.float64(),
    }
)
_TEMPLATES_SCHEMA = pa.schema(
    {"host": pa.int64(), "draw": pa.int64(), "template": pa.list_(_NODE_TYPE)}
)


class Templates(NamedTuple):
    of_hosts: DataFrame
    """One ``template`` per ``host``, built from its common classes. At most 20 times the size of its average page."""
    of_pages: DataFrame
    """The full ``template`` of each page with a rare class, keyed by ``host`` and ``draw``. No larger than the page."""


def infer_templates(pages: DataFrame) -> Templates:
    """Infer templates, as lists of nodes, from rows of ``host``, ``html`` and ``draw`` (a hash of the HTML).

    A node is a ``token`` of a valid class. ``fixed`` marks static template text. For an element, ``slot_chars`` is the
    mean length of the variable text directly inside it, and ``in_record`` indicates whether it belongs to a repeated
    group of fields, such as a comment or a teaser.

    Every class found on at least ``MIN_PAGES`` pages is included, regardless of host size, unless those pages are all
    duplicates.
    """
    tokens_df = materialize(
        map_texts(
            pages.select("host", "html", "draw"),
            _count_tokens,
            _TOKEN_COUNTS_SCHEMA,
            "html",
        )
    )
    counts_df = tokens_df.select("host", "draw", F.inline("tokens"))
    classes_df = materialize(_find_equivalence_classes(counts_df))
    hosts_df = classes_df.where(F.col("token") == ROOT).select(
        "host", F.col("pages").alias("host_pages")
    )
    class_stats_df = classes_df.join(hosts_df, "host")
    is_common = F.col("pages") >= _COMMON_SHARE * F.col("host_pages")

    rare_df = materialize(class_stats_df.where(~is_common).select("host", "token"))
    roles_df = counts_df.where(F.col("kind") != TEXT).select("host", "draw", "token")
    rare_pages_df = materialize(
        roles_df.join(rare_df, ["host", "token"], "left_semi")
        .select("host", "draw")
        .distinct()
    )
    page_roles_df = materialize(
        roles_df.join(rare_pages_df, ["host", "draw"], "left_semi").distinct()
    )
    page_classes_df = HotKeys.find(page_roles_df, "host", "token").salted_join(
        page_roles_df, classes_df, spread_by="draw"
    )
    common_df = class_stats_df.where(is_common).withColumn(
        "draw", F.lit(None).cast("long")
    )
    return Templates(
        materialize(_build_templates(common_df).drop("draw")),
        materialize(_build_templates(page_classes_df)),
    )


def _find_equivalence_classes(counts_df: DataFrame) -> DataFrame:
    """Return frequent classes containing an element, with their ``members``, keyed by the smallest element ``token``.

    A page contains either all members of a class or none, so one token suffices as the join key to its pages and no
    class is larger than a page.
    """
    weighted_sums = [
        F.sum(F.col("count") * F.shiftright("draw", shift).bitwiseAND(2**20 - 1))
        for shift in (0, 20, 40)
    ]
    return (
        counts_df.groupBy("host", "token", "parent", "kind")
        .agg(
            F.xxhash64(F.count("*"), F.sum("count"), *weighted_sums).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("count").alias("occurrences"),
            F.sum("chars").alias("chars"),
            (F.min("draw") == F.max("draw")).alias("only_copies"),
        )
        .where((F.col("pages") >= MIN_PAGES) & ~F.col("only_copies"))
        .groupBy("host", "vector", "pages", "occurrences")
        .agg(
            F.collect_list(F.struct("token", "parent", "kind", "chars")).alias(
                "members"
            ),
            F.min(F.when(F.col("kind") != TEXT, F.col("token"))).alias("token"),
        )
        .where(F.isnotnull("token"))
    )


def _build_templates(classes_df: DataFrame) -> DataFrame:
    class_list = F.collect_list(F.struct("pages", "occurrences", "members")).alias(
        "classes"
    )
    return (
        classes_df.groupBy("host", "draw")
        .agg(class_list)
        .mapInArrow(_build_template_batches, from_arrow_schema(_TEMPLATES_SCHEMA))
    )


def _count_tokens(html: str) -> tuple[list[tuple]]:
    """Count each token's occurrences on the page and the non-link characters directly inside it."""
    page = parse_outline(html)
    token_stats: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    element_keys = [
        (
            element.role,
            page.elements[max(element.parent, 0)].role,
            FLOW if element.flow else BOX,
        )
        for element in page.elements
    ]
    for key in element_keys:
        token_stats[key][0] += 1
    for block in page.blocks:
        text_stats = token_stats[
            page.token(block), page.elements[block.element].role, TEXT
        ]
        text_stats[0] += 1
        text_stats[1] += len(block.text) - block.linked
        token_stats[element_keys[block.element]][1] += len(block.text) - block.linked
    return ([(*key, *stats) for key, stats in token_stats.items()],)


def _build_template_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, classes in zip(
            batch.select(["host", "draw"]).to_pylist(), batch["classes"]
        ):
            yield pa.RecordBatch.from_pylist(
                [{**key, "template": _build_template_tree(classes.as_py())}],
                _TEMPLATES_SCHEMA,
            )


def _build_template_tree(classes: list[dict]) -> list[dict]:
    """Build the template's nodes by nesting valid classes, starting from the root.

    A class is valid if it has a container (``BOX``) element. Text and paragraphs that recur without one are just
    repeated data, such as a duplicated article or a popular line. A valid class's text belongs to the template if it
    is nested in an element of that class, so that the two always co-occur.
    """
    children = defaultdict(list)
    for class_idx, eq_class in enumerate(classes):
        for member in eq_class["members"]:
            children[member["parent"] if member["token"] != ROOT else None].append(
                (class_idx, member)
            )
    kind_counts = [
        Counter(member["kind"] for member in eq_class["members"])
        for eq_class in classes
    ]

    nodes = []
    stack = [
        (class_idx, root, frozenset(), False) for class_idx, root in children[None]
    ]
    while stack:
        class_idx, element, enclosing, in_record = stack.pop()
        num_pages = classes[class_idx]["pages"]
        if kind_counts[class_idx][BOX]:
            enclosing |= {class_idx}
            in_record |= (
                classes[class_idx]["occurrences"] > num_pages
                and kind_counts[class_idx][BOX] + kind_counts[class_idx][FLOW] > 1
            )
        slot_chars = element["chars"]
        for child_idx, member in children[element["token"]]:
            if member["kind"] != TEXT:
                stack.append((child_idx, member, enclosing, in_record))
            elif child_idx in enclosing and (
                child_idx == class_idx
                or classes[child_idx]["pages"] >= MIN_PAGES_FOR_PARAGRAPH
            ):
                nodes.append(
                    {
                        "token": member["token"],
                        "fixed": True,
                        "in_record": in_record,
                        "slot_chars": 0.0,
                    }
                )
                slot_chars -= member["chars"]
        nodes.append(
            {
                "token": element["token"],
                "fixed": False,
                "in_record": in_record,
                "slot_chars": slot_chars / num_pages,
            }
        )
    return nodes
