"""Extract the main text of web pages from their slots: the text blocks left after removing the host's template.

Not every slot belongs to the article, since adverts, teasers and comments also vary between pages. The article is the
part of the template whose slots hold the most text across the host, so a short article is still found next to long
comments. Tags and names such as ``nav`` or ``comments`` also exclude slots, which covers hosts that have too few pages
to infer a template.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.corpus import text_or_empty
from ledgerlake.llm.page_outline import Block, Outline, parse_outline
from ledgerlake.llm.page_templates import infer_templates
from ledgerlake.llm.tasks import map_slices
from ledgerlake.operators.skew import HotKeys
from ledgerlake.runtime import ensure_parallelism

_WRAPPER_TAGS = ("article", "div", "form", "section")
_TABLE_TAGS = ("table", "tbody", "td", "tfoot", "th", "thead", "tr")
_RECORD_WEIGHT = 0.2
_HEADLINE_WEIGHT = 5
_MAX_LINK_DENSITY = 0.8
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class Template:
    """A host's template: its ``fixed`` text tokens, the roles inside ``records``, and the mean slot length per role."""

    fixed: frozenset[int] = frozenset()
    records: frozenset[int] = frozenset()
    slot_chars: dict[int, float] = field(default_factory=dict)

    @classmethod
    def of(cls, nodes: list[dict]) -> Template:
        return cls(
            frozenset(node["token"] for node in nodes if node["fixed"]),
            frozenset(node["token"] for node in nodes if node["in_record"]),
            {node["token"]: node["slot_chars"] for node in nodes if not node["fixed"]},
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from ``html`` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. The text is empty if the HTML is null, empty or has no article. Malformed markup is parsed on a
    best-effort basis. Pages with a null or hostless URL are treated as one host. Pages are parsed in full regardless
    of length or depth, and ties between article candidates go to the first. Duplicate rows and null IDs are
    preserved. Other columns are ignored, and empty input gives an empty result.
    """
    host = F.xxhash64(
        F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)
    ).alias("host")
    source = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    keyed_pages = ensure_parallelism(source).select(
        "*", host, F.xxhash64("html").alias("draw")
    )
    host_templates, page_templates = infer_templates(keyed_pages)
    with_page_templates = keyed_pages.join(
        page_templates.withColumnRenamed("template", "own_template"),
        ["host", "draw"],
        "left",
    )
    with_templates = HotKeys.find(source.select(host), "host").salted_join(
        with_page_templates, host_templates, "page_id", "left"
    )
    return map_slices(
        with_templates, "html", _extract_batch, "page_id long, url string, text string"
    )


def extract_page_text(html: str, template: Template = Template()) -> str:
    """Extract the article text of a single page using its host's template."""
    page = parse_outline(html)
    content_blocks = _get_content_blocks(page)
    slots = [
        block for block in content_blocks if page.token(block) not in template.fixed
    ]
    if len(slots) < len(content_blocks) and _is_all_fixed(
        page, _select_article_blocks(page, content_blocks, Template()), slots, template
    ):
        slots, template = content_blocks, Template()
    return "\n".join(
        block.text for block in _select_article_blocks(page, slots, template)
    )


def _extract_batch(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    hosts = pages["host"].to_pylist()
    nodes_by_host = dict(zip(hosts, pages["template"]))
    templates = {
        host: Template.of(nodes.as_py() or []) for host, nodes in nodes_by_host.items()
    }
    texts = [
        extract_page_text(
            html,
            Template.of(page_nodes.as_py()) if page_nodes.is_valid else templates[host],
        )
        for host, page_nodes, html in zip(
            hosts, pages["own_template"], pages["html"].to_pylist()
        )
    ]
    yield pa.record_batch(
        [pages["page_id"], pages["url"], pa.array(texts, pa.string())],
        ["page_id", "url", "text"],
    )


def _is_all_fixed(
    page: Outline, candidate_blocks: list[Block], slots: list[Block], template: Template
) -> bool:
    """Return whether the article was mistaken for template text because the host repeats it on every page."""
    if any(page.token(block) not in template.fixed for block in candidate_blocks):
        return False
    articles = [
        index for index, element in enumerate(page.elements) if element.tag == "article"
    ]
    in_article = bool(candidate_blocks) and any(
        page.contains(index, candidate_blocks[-1].element) for index in articles
    )
    return in_article or not slots and not any(template.slot_chars.values())


def _get_content_blocks(page: Outline) -> list[Block]:
    """Return the blocks that are not inside an element flagged as boilerplate (``chrome``).

    The flag is ignored for wrappers, such as a form around the whole page, and for the article's own headline.
    """
    elements = page.elements
    wrappers = _find_wrappers(page)
    excluded = [False] * len(elements)
    in_article = [False] * len(elements)
    for index, element in enumerate(elements[1:], 1):
        parent = elements[element.parent]
        is_headline = (
            element.tag == "h1"
            and parent.tag in ("header", "div")
            and in_article[parent.parent]
        )
        excluded[index] = not is_headline and (
            excluded[element.parent] or element.chrome and index not in wrappers
        )
        in_article[index] = not excluded[index] and (
            element.article or in_article[element.parent]
        )
    return [block for block in page.blocks if not excluded[block.element]]


def _find_wrappers(page: Outline) -> set[int]:
    """Find the containers enclosing ``main``, or else those enclosing the first headline and most of the page text."""
    elements = page.elements
    mains = [index for index, element in enumerate(elements) if element.tag == "main"]
    headlines = [index for index, element in enumerate(elements) if element.tag == "h1"]
    headlines = [
        index for index in headlines if not elements[elements[index].parent].chrome
    ] or headlines
    chars = [0.0] * len(elements)
    for block in page.blocks:
        chars[block.element] += len(block.text) - block.linked
    chars = _sum_over_subtrees(page, chars)

    ancestors = page.ancestry(next(iter(mains + headlines), 0))
    return {
        index
        for index in ancestors
        if mains or elements[index].tag in _WRAPPER_TAGS and 2 * chars[index] > chars[0]
    }


def _sum_over_subtrees(
    page: Outline, values: list[float], only_flow: bool = False
) -> list[float]:
    """Sum ``values`` over each element's subtree. With ``only_flow``, only flow elements add to their parent."""
    totals = values.copy()
    for index in range(len(totals) - 1, 0, -1):
        if page.elements[index].flow or not only_flow:
            totals[page.elements[index].parent] += totals[index]
    return totals


def _select_article_blocks(
    page: Outline, slots: list[Block], template: Template
) -> list[Block]:
    """Select the headline and the slots in the article body, or in an enclosing element marked as the article."""
    if not slots:
        return []
    bodies = _find_article_bodies(page, slots, template)
    common_ancestors = [
        index for index in page.ancestry(bodies[0]) if page.contains(index, bodies[-1])
    ]
    article_ancestors = [
        index
        for index in common_ancestors
        if page.elements[index].article and page.elements[index].tag != "main"
    ]
    container = (article_ancestors or common_ancestors)[0]
    slot_indices = [
        index
        for index, block in enumerate(slots)
        if page.contains(container, block.element)
    ]
    if not slot_indices:
        return []
    headline = [
        index
        for index in range(slot_indices[-1] + 1)
        if page.elements[slots[index].element].tag == "h1"
    ][-1:]
    is_boilerplate = _flag_embedded_boilerplate(page, container, bodies, template)
    selected = {
        *headline,
        *(index for index in slot_indices if not is_boilerplate[slots[index].element]),
    }
    return [slots[index] for index in sorted(selected)]


def _find_article_bodies(
    page: Outline, slots: list[Block], template: Template
) -> list[int]:
    """Find the container whose own paragraphs score highest, plus any other article sections with the same role.

    A slot's weight is its share of its role's mean text length per page of the host, or its own non-link length if
    the role is unknown. Slots are down-weighted inside records and boosted near the headline. Elements marked as the
    article take precedence.
    """
    elements = page.elements
    role_counts = Counter(elements[block.element].role for block in slots)
    headlines = [
        elements[block.element]
        for block in slots
        if elements[block.element].tag == "h1"
    ]
    weights = [0.0] * len(elements)
    for block in slots:
        role = elements[block.element].role
        mean_chars = template.slot_chars.get(role)
        weight = (
            len(block.text) - block.linked
            if mean_chars is None
            else mean_chars / role_counts[role]
        )
        if (
            headlines
            and page.contains(headlines[0].parent, block.element)
            and elements[block.element].tag != "h1"
        ):
            weight *= _HEADLINE_WEIGHT
        weights[block.element] += weight * (
            _RECORD_WEIGHT if role in template.records else 1
        )
    scores = _sum_over_subtrees(page, weights, only_flow=True)

    in_article = [False] * len(elements)
    for index, element in enumerate(elements[1:], 1):
        in_article[index] = (
            in_article[element.parent]
            or element.article
            and element.role not in template.records
        )
    best = max(
        range(len(elements)),
        key=lambda index: (in_article[index] and scores[index] > 0, scores[index]),
    )
    same_role = [
        index
        for index, element in enumerate(elements)
        if element.role == elements[best].role and scores[index]
    ]
    return same_role if same_role and elements[best].tag != "article" else [best]


def _flag_embedded_boilerplate(
    page: Outline, container: int, bodies: list[int], template: Template
) -> list[bool]:
    """Flag the elements that belong to boilerplate embedded in the article.

    This covers containers and lists with high link density, and containers that are records or hold template text.
    """
    elements = page.elements
    chars, link_chars, fixed_counts = ([0.0] * len(elements) for _ in range(3))
    for block in page.blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += block.linked
        fixed_counts[block.element] += page.token(block) in template.fixed
    chars, link_chars, fixed_counts = (
        _sum_over_subtrees(page, values) for values in (chars, link_chars, fixed_counts)
    )

    body_ancestors = {index for body in bodies for index in page.ancestry(body)}
    is_boilerplate = [False] * len(elements)
    for index in range(container + 1, elements[container].end):
        element = elements[index]
        is_container = not element.flow and element.tag not in _TABLE_TAGS
        is_link_dense = (is_container or element.tag in ("ol", "ul")) and link_chars[
            index
        ] > _MAX_LINK_DENSITY * chars[index]
        is_widget = is_container and (
            fixed_counts[index] > 0 or element.role in template.records
        )
        is_boilerplate[index] = (
            is_boilerplate[element.parent]
            or index not in body_ancestors
            and (is_link_dense or is_widget)
        )
    return is_boilerplate
