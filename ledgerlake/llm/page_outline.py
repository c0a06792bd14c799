"""Parse an HTML page into its block elements and the text blocks between their tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import xxhash

# HTML tags that start a new text block, void tags (no content), and tags that implicitly close an open sibling.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote br button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Elements that form an article's text flow and never wrap a whole article.
_FLOW_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Without a class, id or role, these containers can only be distinguished by sibling position.
_NUMBERED_LABELS = ("div", "td")

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments complementary
    consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    toolbar widget
    """.split())
_ARTICLE_TAGS = ("article", "main")
# Classes with these prefixes describe a layout or a topic, as in "has-sidebar" or "tag-cookies".
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<unread>script|style|title|textarea|noscript|template|iframe|svg|select|object)(?![\w-])"
    rf"{_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unread)\s*>|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Parts of a template element's class or id that vary between pages or rows.
_SERIAL_NUMBER = re.compile(r"[-_]\d{3,}$")
_VOLATILE_NAME = re.compile(r"(?!col).*[-_]\d+|active|current|even|first|last|odd")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """A block element whose ``role`` is a hash of its DOM path of tags and names.

    Its descendants are the elements that follow it, up to index ``end`` (exclusive). ``flow`` is true for text flow
    elements, such as paragraphs and lists, and false for the containers around them.
    """

    tag: str
    role: int
    parent: int
    chrome: bool = False
    article: bool = False
    flow: bool = False
    end: int = 0


@dataclass(slots=True)
class Block:
    """Text directly inside an ``element``. ``linked`` is the number of its characters inside links."""

    element: int
    text: str
    linked: int


@dataclass
class Outline:
    """A page's elements (root first) and text blocks, both in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("", 0, -1)])
    blocks: list[Block] = field(default_factory=list)

    def token(self, block: Block) -> int:
        """Hash a block's text with its element's role, so the same text gets different tokens in different roles."""
        return _hash(f"={block.text}", self.elements[block.element].role)

    def ancestry(self, element: int) -> Iterator[int]:
        """Yield the indices of an element and its ancestors, innermost first."""
        while element >= 0:
            yield element
            element = self.elements[element].parent

    def contains(self, ancestor: int, element: int) -> bool:
        return ancestor <= element < self.elements[ancestor].end


def parse_outline(html: str) -> Outline:
    """Parse HTML leniently, like a browser, tolerating unclosed tags, duplicate closing tags and truncated input."""
    parser, position = _OutlineParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if tag := markup["tag"]:
            if markup["closing"]:
                parser.close(tag.lower())
            else:
                parser.open(tag.lower(), markup["attributes"])
    parser.add_text(html[position:])
    return parser.finish()


class _OutlineParser:
    def __init__(self) -> None:
        self._page = Outline()
        self._path = [0]
        self._open_tags: Counter[str] = Counter()
        self._unnamed_children: Counter[int] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if text and not self._muted_by:
            self._pieces.append(unescape(text))
            self._linked += self._in_link * len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _BLOCK_TAGS:
            self._in_link |= tag == "a"
            has_content = tag not in _VOID_TAGS and tag not in ("html", "body")
            if has_content and (
                tag in self._muted_by or _classify_element(tag, attributes)[1]
            ):
                self._muted_by.append(tag)
            return
        self._end_block()
        if tag in _VOID_TAGS:
            return
        elements = self._page.elements
        while (
            open_tag := elements[self._path[-1]].tag
        ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._pop()
        label, is_boilerplate, is_article = _classify_element(tag, attributes)
        parent = self._path[-1]
        # Treat a bare div as a paragraph until a child block is found.
        is_flow = tag in _FLOW_TAGS or label == "div"
        elements[parent].flow &= elements[parent].tag != "div"
        if label in _NUMBERED_LABELS:
            self._unnamed_children[parent] += 1
            label += f"#{self._unnamed_children[parent]}"
        elements.append(
            Element(
                tag,
                _hash(label, elements[parent].role),
                parent,
                is_boilerplate,
                is_article,
                is_flow,
            )
        )
        self._path.append(len(elements) - 1)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open_tags.get(tag):
                while self._pop() != tag:
                    pass
        else:
            self._in_link &= tag != "a"
            if tag in self._muted_by:
                self._muted_by.remove(tag)

    def finish(self) -> Outline:
        self._end_block()
        for element in self._path:
            self._page.elements[element].end = len(self._page.elements)
        return self._page

    def _pop(self) -> str:
        element = self._page.elements[self._path.pop()]
        element.end = len(self._page.elements)
        self._open_tags[element.tag] -= 1
        self._in_link = False
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (
            text := " ".join(
                "".join(self._pieces).lstrip("\N{BYTE ORDER MARK}").split()
            )
        ):
            self._page.blocks.append(
                Block(self._path[-1], text, min(self._linked, len(text)))
            )
        self._pieces, self._linked, self._muted_by = [], 0, []


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's path label, whether it is boilerplate or hidden, and whether it is marked as the article."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS, tag in _ARTICLE_TAGS
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("role", "class", "id")
    ).split()
    identifiers = [name for name in names if not name.startswith(_DESCRIPTIVE_PREFIXES)]
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or any(
        part.lower() in _BOILERPLATE_NAMES
        for part in _NAME_PART.findall(" ".join(identifiers))
    )
    is_article = (
        tag in _ARTICLE_TAGS
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
    )
    stable_names = [_SERIAL_NUMBER.sub("", name) for name in identifiers[:1]]
    stable_names += [
        name for name in identifiers[1:] if not _VOLATILE_NAME.fullmatch(name)
    ]
    return ".".join([tag, *stable_names]), bool(is_boilerplate or is_hidden), is_article


def _hash(label: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), seed) >> 1
