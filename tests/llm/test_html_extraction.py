from __future__ import annotations

import html
import re
from itertools import product

import pytest

from ledgerlake.llm.html_extraction import extract_main_text, extract_page_text
from ledgerlake.llm.queries import page_texts
from ledgerlake.schemas import LONG, TEXT, columns
from tests.compare import assert_rows
from tests.llm.conftest import with_clashing_columns
from tests.llm.prose import prose


@pytest.fixture
def pages(table):
    return lambda *rows: with_clashing_columns(
        table(columns(page_id=LONG, url=TEXT, html=TEXT), *rows)
    )


def make_article(seed: int) -> list[str]:
    """Generate a headline and up to four paragraphs. Every fifth article is very short; odd seeds add a shared closing line."""
    paragraphs = [
        prose(100 * seed + i, 60 if seed % 5 else 3) for i in range(1 + seed % 4)
    ]
    return [prose(seed + 7000, 5), *paragraphs, *["Thanks for reading."] * (seed % 2)]


def unlabelled_page(seed: int, blocks: list[str]) -> str:
    """Build a synthetic page without semantic layout tags or descriptive class names."""
    comments = "".join(
        f'<div class="k"><div class="u">reader{seed}x{i}</div><p>{prose(9000 + 9 * seed + i, 70)}</p></div>'
        for i in range(seed % 6)
    )
    paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in blocks[1:])
    return f"""<html><body><div class="a"><h1>The Daily Site</h1><p>{prose(1, 400)}</p></div>
    <div class="b">{prose(5000 + seed, 20)}</div>
    <div class="c post-{seed}"><h1>{blocks[0]}</h1><div class="d">{paragraphs}
      <div class="e">Please consider a subscription.</div><p>All rights reserved.</p></div></div>
    <div class="f">{comments}</div><div class="g"><ul><li><a href="/{seed}">{prose(seed + 300, 9)}</a></ul></div>"""


def labelled_page(seed: int, blocks: list[str]) -> str:
    """Build a synthetic page with semantic layout tags and descriptive class names."""
    return f"""<body class="has-sidebar"><form><header><h1>Site</h1><nav><a href="/">Home</a></nav></header>
    <div class="cookieNotice">{prose(seed + 1)}</div><main><article class="tag-cookies">
      <header><h1>{blocks[0]}</h1></header>{"".join(f"<p>{paragraph}" for paragraph in blocks[1:])}
      <div class="ad">{prose(seed + 2)}</div><form><label>Mail</label><button>Go</button></form></article>
    <section id="comments"><article><h1>Re</h1><p>{prose(seed + 3, 500)}</p></article></section></main>
    <aside>{prose(seed + 4)}</aside><footer>{prose(seed + 5)}</footer></form>"""


def test_query_extracts_article_from_each_page(spark, data_dir, given):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in given("pages")
    ]
    assert_rows(page_texts(spark, data_dir), expected)


def test_template_extraction_succeeds_where_single_page_extraction_fails(
    pages, as_if_large
):
    articles = [make_article(max(seed, 12)) for seed in range(36)]
    rows = [
        (seed, f"https://A.example/{seed}", unlabelled_page(seed, blocks))
        for seed, blocks in enumerate(articles)
    ]
    expected = [(seed, "\n".join(blocks)) for seed, blocks in enumerate(articles)]
    assert all(
        extract_page_text(page) != text
        for (_, _, page), (_, text) in zip(rows, expected)
    )
    assert_rows(extract_main_text(pages(*rows)).select("page_id", "text"), expected)


def test_learns_template_for_rare_layout_on_large_host(pages, as_if_large):
    articles = [make_article(max(seed, 12)) for seed in range(1800)]
    rows = [
        (
            seed,
            f"https://a.example/{seed}",
            (unlabelled_page if seed < 36 else labelled_page)(seed, blocks),
        )
        for seed, blocks in enumerate(articles)
    ]
    expected = [(seed, "\n".join(blocks)) for seed, blocks in enumerate(articles)]
    assert_rows(extract_main_text(pages(*rows)).select("page_id", "text"), expected)


def test_duplicate_pages_with_unique_container_do_not_form_template(pages):
    def make_page(body: str) -> str:
        return f'<div class="a">Site</div><div class="b">{body}</div>'

    cases = [
        (make_page(f"<p>{prose(seed, 30)}</p>"), prose(seed, 30)) for seed in range(100)
    ]
    cases += [
        (
            make_page(f'<div class="c"><p>{prose(500, 30)}</p></div><p></p>'),
            prose(500, 30),
        )
    ] * 3
    rows = [
        (page_id, "http://a.example", markup)
        for page_id, (markup, _) in enumerate(cases)
    ]
    expected = [(page_id, text) for page_id, (_, text) in enumerate(cases)]
    assert_rows(extract_main_text(pages(*rows)).select("page_id", "text"), expected)


def test_handles_layouts_with_tables_bare_divs_and_numbered_classes(pages):
    # Synthetic layouts. Each has a menu, a sidebar, an advert within the article, and reader comments.
    layouts = {
        "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{side}<tr><td>{remarks}</table>",
        "bare": "<div>{menu}</div><div><div><h1>{title}</h1>{body}</div><div>{side}</div></div><div>{remarks}</div>",
        "numbered": '<div class="b c1">{menu}</div><div class="b c2">{side}</div><div class="b c3"><h1>{title}</h1>'
        '{body}</div><div class="b c4">{remarks}</div>',
        "main": "{menu}<main><h1>{title}</h1><div class=x>{body}</div><div class=y>{side}</div>{remarks}</main>",
        "article": "{menu}<article><h1>{title}</h1>{body}<div class=y>{remarks}</div></article><div>{side}</div>",
    }
    rows, expected = [], []
    for page_id, (host, seed) in enumerate(product(layouts, range(24))):
        title, first_paragraph, *other_paragraphs = make_article(seed)
        extra_blocks = [
            prose(seed + offset, 4) for offset in (600, 700, 800, 900, 1000)
        ]
        advert = (
            f"<div class=z><h4>Advertisement</h4><p>{prose(seed + 400, 15)}</p></div>"
        )
        extra_markup = (
            "<h2>{}</h2><ul><li>{}<li>{}</ul><table><tr><td>{}<td>{}</table>".format(
                *extra_blocks
            )
        )
        comments = [
            f"<div class=k><h5>r{seed}x{n}</h5><p>{prose(seed + 99 * n + 3, 50)}</div>"
            for n in range(seed % 4)
        ]
        parts = {
            "menu": f'<ul><li><a href="/">Home</a><li><a href="/{seed}">{prose(seed + 300, 3)}</a></ul>',
            "side": f"<p>{prose(seed + 500, 40)}</p>",
            "body": f"<p>{first_paragraph}</p>{advert}{extra_markup}"
            + "".join(f"<p>{paragraph}</p>" for paragraph in other_paragraphs),
            "remarks": "".join(comments),
        }
        rows.append(
            (
                page_id,
                f"http://{host}.example",
                layouts[host].format(title=title, **parts),
            )
        )
        expected.append(
            (
                page_id,
                "\n".join([title, first_paragraph, *extra_blocks, *other_paragraphs]),
            )
        )
    assert_rows(extract_main_text(pages(*rows)).select("page_id", "text"), expected)


def test_handles_single_page_multi_page_and_duplicate_only_hosts(pages):
    hosts = {"one": [1], "two": [2, 3], "many": range(4, 20), "copies": [22] * 10}
    cases = list(
        enumerate(
            (f"http://{host}.example", make_article(seed))
            for host, seeds in hosts.items()
            for seed in seeds
        )
    )
    rows = [
        (page_id, url, labelled_page(page_id, blocks))
        for page_id, (url, blocks) in cases
    ]
    expected = [(page_id, url, "\n".join(blocks)) for page_id, (url, blocks) in cases]
    assert_rows(extract_main_text(pages(*rows)), expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x1F600; &eacute;\n\t<b>c</b>d", "a &lt; b 😀 é cd"),
        ("<P title='a>b'>one<BR>two</P></p></div><p>3 < 4", "one\ntwo\n3 < 4"),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><style>p{}</style><p>yes<script>never closed',
            "yes",
        ),
        (
            '<p>shown<span hidden>no <span>no</span> no</span> too<div style="display: none">no</div>',
            "shown too",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p><a href=x>e</a></article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<div><section><p>first part</section><section><p>second</section></div><div>x</div>",
            "first part\nsecond",
        ),
        ("<nav>only a menu</nav>", ""),
        ('<p>cut <a href="off', "cut"),
        ("plain text", "plain text"),
    ],
)
def test_parses_markup_leniently(page, text):
    assert extract_page_text(page) == text


def test_handles_edge_case_rows(pages):
    paragraphs = [prose(seed, 30) for seed in range(3000)]
    nested_markup = "<div>" * 5000 + "deep"
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "not a url", "<p>x"),
        *[(3, "http://a", nested_markup)] * 3,
    ]
    expected = [
        (1, None, ""),
        (2, "", ""),
        (None, "not a url", "x"),
        *[(3, "http://a", "deep")] * 3,
    ]
    extracted_df = extract_main_text(
        pages(*rows, (4, "http://b", "<p>".join(paragraphs)))
    )
    assert_rows(extracted_df, [*expected, (4, "http://b", "\n".join(paragraphs))])
    assert extract_main_text(pages()).count() == 0
