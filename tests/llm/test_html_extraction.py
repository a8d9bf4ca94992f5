from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tillhouse.llm import queries
from tillhouse.llm.html_article import extract_article_text
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.html_tree import Page


def make_sentence(seed, num_words=30):
    return " ".join(prose(seed, num_words).split())


def extract_texts(spark, rows):
    rows = [(page_id, *row) for page_id, row in enumerate(rows)]
    pages = create_df(spark, rows, page_id="bigint", url="string", html="string")
    return [
        row.text
        for row in extract_main_text(with_conflicting_columns(pages))
        .orderBy("page_id")
        .collect()
    ]


def test_query_extracts_each_sample_article(spark, medium_data):
    expected = []
    for page_id, url, page in read_sample_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_main_text(spark, medium_data).collect(), expected)


def test_removes_unmarked_boilerplate_per_host(spark):
    banner = "Call our desk today"
    footer = "Please support us."
    quote = "A saying that some stories share."

    def make_page(seed):
        quote_html = f"<p>{quote}</p>" * (seed % 2)
        body = f"<h1>Story {seed}</h1><p>{make_sentence(seed)}</p>{quote_html}<p>{footer}</p>"
        return (
            f'<div class="q"><div class="x{seed}"><b>{banner}</b>\n</div>{body}</div>'
        )

    rows = [
        (f"https://{'News' if n % 3 else 'news'}.example:443/{n}", make_page(n))
        for n in range(10)
    ]
    texts = extract_texts(spark, [*rows, ("https://other.example/", make_page(20))])
    assert texts[:10] == [
        f"Story {n} {make_sentence(n)}" + f" {quote}" * (n % 2) for n in range(10)
    ]
    assert texts[10] == f"{banner} Story 20 {make_sentence(20)} {footer}"


def test_duplicate_and_revised_articles_are_not_boilerplate(spark):
    article = f"<h1>Title</h1><p>{make_sentence(1)}</p>"
    duplicates = [
        ("http://a.example/", f"<div>{article}</div><footer>{n}</footer>")
        for n in range(8)
    ]
    revisions = [
        ("http://b.example/", f"<div>{article}<p>Update {n}</p></div>")
        for n in range(8)
    ]
    expected = [f"Title {make_sentence(1)}"] * 8 + [
        f"Title {make_sentence(1)} Update {n}" for n in range(8)
    ]
    assert extract_texts(spark, duplicates + revisions) == expected


def test_edge_cases_and_empty_tables(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>word" * 30_000
    rows = [
        (None, "<p>no url"),
        ("http://a.example", None),
        ("::", ""),
        *[("http://a.example", nested_html)] * 2,
    ]
    expected = ["no url", "", "", "deep", "deep", ("word " * 30_000).strip()]
    assert extract_texts(spark, [*rows, ("", long_html)]) == expected
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp;x<br>y</p><p>un<b>bro</b>ken",
            "a&b <i> é x y unbroken",
        ),
        (
            '<title>t</title><script>if (a<b) "</p>"</script><!-- <p>x --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1></header>Body</article>",
            "Head Body",
        ),
        (
            '<article><h1>A</h1>B<div class="ad-slot">buy</div>C<ol id="userComments"><li>hi</ol>',
            "A B C",
        ),
        (
            "<article><h1>Short</h1></article><article><p>A teaser that is much longer</article>",
            "Short",
        ),
        (
            '<form class="with-sidebar"><h1>Head</h1><p>Story</p><button>Go</button></form>',
            "Head Story",
        ),
        (
            '<main><p>Seen<span hidden>no</span><p style="display: none">no</main><p>Elsewhere',
            "Seen",
        ),
        (
            "<div><h1>H</h1><p>Story</p><ul><li><a>one</a><li><a>two</a><li><a>three</a></ul></div>",
            "H Story",
        ),
        (
            "<div><div><h1>H</h1></div><div><p>First<p>Second</div></div><div><p>Aside",
            "H First Second",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul><li>f</ul>",
            "a b c d e f",
        ),
    ],
)
def test_extracts_article_from_single_page(page, text):
    assert extract_article_text(Page(page)) == text


@given(
    st.lists(
        st.sampled_from(
            '<|>|</|<!--|-->|=|"|/| |p|a|li|h1|div|main|article|script|&#0;'.split("|")
        )
    )
)
def test_parses_malformed_html(fragments):
    page = Page("".join(fragments))
    page.subtree_hashes()
    text = extract_article_text(page)
    assert text == " ".join(text.split())
