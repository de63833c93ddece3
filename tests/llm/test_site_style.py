"""Tests for boilerplate removal using a site style tree. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from newsloom.llm.dom import parse
from newsloom.llm.site_style import extract_main_text
from newsloom.schemas import LONG, STRING, record
from tests.llm.corpus import assert_same_rows, documents, prose, collect_results

PAGE_SCHEMA = record(page_id=LONG, url=STRING, html=STRING)


def article(seed, num_paragraphs):
    return [
        prose(f"{seed} title", 5),
        *(prose(f"{seed} {n}", 25) for n in range(num_paragraphs)),
    ]


def render_html_blocks(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])


def make_page_without_semantic_markup(seed, blocks):
    """Build a page with no markup identifying boilerplate and a notice longer than any article."""
    return f"""<div><a href=/>Home</a> <a href=/news>News</a></div>
        <div><p>{prose("long notice", 300)}</p></div>
        <div>{render_html_blocks(blocks)}<div>Tell your friends about this page</div></div>
        <div>{prose(f"advert {seed % 3}", 6)}</div>
        <div>{"".join(f"<div><p>{prose(f'reader {seed} {n}', 30)}</div>" for n in range(3))}</div>
        <div><div>{prose("imprint", 30)}</div><div>Built in {seed} ms</div></div>"""


def extract_page_texts(spark, pages, **options):
    pages_df = documents(spark, pages, PAGE_SCHEMA).withColumn("text", lit(0))
    return collect_results(extract_main_text(pages_df, **options), "page_id", "text")


def test_style_tree_removes_boilerplate_without_markup_hints(spark, many_tasks):
    articles = {page_id: article(page_id, 1 + page_id % 4) for page_id in range(300)}
    hosts = ["https://big.example"] * 290 + [
        "http://Small.example:80",
        "//small.example",
    ] * 5
    pages = [
        (n, f"{hosts[n]}/{n}", make_page_without_semantic_markup(n, blocks))
        for n, blocks in articles.items()
    ]
    expected = [(page_id, "\n\n".join(blocks)) for page_id, blocks in articles.items()]
    assert_same_rows(extract_page_texts(spark, pages, use_markup=False), expected)


def test_markup_hints_remove_boilerplate_that_entropy_misses(spark):
    blocks = article("single", 3)
    extra_blocks = article("more", 2)[1:]
    body = render_html_blocks(blocks)
    extra_html = "".join(f"<p>{block}</p>" for block in extra_blocks)
    aside = prose("aside", 200)
    sources = [
        f"""<header><h1>Site</h1></header><div id=cookie-notice>{aside}</div>
            <div class="page has-sidebar"><div class=text>{body}<div class=ad_slot>Buy</div>{extra_html}
            <form><label>Your mail</label></form></div><div class=sideBar>Short</div></div>
            <section id=comments><article><p>{aside}</article></section><footer>End</footer>""",
        f"""<form><main><article><header><h1>{blocks[0]}</h1></header>
            <section><p>{blocks[1]}<p>{blocks[2]}</section><aside>{aside}</aside>
            <section><ul><li>{blocks[3]}</ul>{extra_html}</section></article></main></form>""",
        f"""<table><tr><td><a href=a>One</a><br><a href=b>Two</a><td>{body}{extra_html}
            <ul><li><a href=c>{prose("related", 9)}</a></ul></table><p>Fine print</p>""",
        "<div>"
        + "".join(f"<div class=part>{block}</div>" for block in blocks + extra_blocks)
        + "</div>",
    ]
    pages = [
        (n, f"https://site{n}.example/", source) for n, source in enumerate(sources)
    ]
    assert_same_rows(
        extract_page_texts(spark, pages),
        [(n, "\n\n".join(blocks + extra_blocks)) for n in range(4)],
    )


def test_extracts_expected_text_from_edge_case_pages(spark):
    duplicate_article = article("copied", 2)
    long_article = article("long", 8000)
    cases = [
        (1, "https://a.example/1", None, ""),
        (2, "https://a.example/2", "", ""),
        (3, "https://a.example/3", "<nav>Only a menu</nav>", ""),
        (4, None, "Bare text", "Bare text"),
        (4, "", "Other text, same id", "Other text, same id"),
        (None, "no url at all", "<div>" * 3000 + "Deep", "Deep"),
        (
            5,
            "https://long.example",
            render_html_blocks(long_article),
            "\n\n".join(long_article),
        ),
        *[
            (
                6,
                "https://copies.example",
                render_html_blocks(duplicate_article),
                "\n\n".join(duplicate_article),
            )
        ]
        * 4,
    ]
    expected = [(page_id, text) for page_id, *_, text in cases]
    assert_same_rows(extract_page_texts(spark, [case[:3] for case in cases]), expected)
    assert not extract_page_texts(spark, [])


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33;&nbsp;\n &eacute;<b>t</b>&#xE9;<br>c",
            ["a &lt; b! été c"],
        ),
        ('<script>var t="</p>";</script><STYLE>p{}</style ><title>t</title>x', ["x"]),
        ("a<!-- <p>hidden</p> -->b<?php ?><![CDATA[x]]>", ["ab"]),
        ("<p><b>one<br><p>two</p>three<hr>four", ["one", "two", "three", "four"]),
        ("<b><p>one</b> block</p>", ["one block"]),
        (
            "1 < 2 <a title='a > b'>and</a> 3 > 2 <p class=\"cut off",
            ["1 < 2 and 3 > 2"],
        ),
        (
            "Read <span class=ad>Buy <span>now</span>!</span>on <button>OK</button>",
            ["Read on"],
        ),
        ("<code><span class=comment># why</span></code>", ["# why"]),
        ("x &#" + "9" * 5000 + "; <script>never closed", ["x �"]),
    ],
)
def test_parses_malformed_html_like_a_browser(source, blocks):
    assert [text for _, text in parse(source).blocks] == blocks


_TAGS = [
    "p",
    "div",
    "li",
    "td",
    "tr",
    "a href",
    "b",
    "nav",
    "svg",
    "span hidden",
    "p class=x",
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")] + ["x"]
        )
    )
)
def test_any_tag_sequence_parses_to_valid_tree_without_losing_text(tokens):
    page = parse("".join(tokens), use_markup=False)
    assert all(node.parent < index for index, node in enumerate(page.nodes) if index)
    assert "".join(text for _, text in page.blocks) == "x" * tokens.count("x")
