"""Tests for main-text extraction on synthetic HTML pages and the sample data."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidtally.llm.html_blocks import extract_visible_blocks
from bidtally.llm.html_text import extract_main_text
from bidtally.llm.queries import main_text_report
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    random_text,
    read_table_columns,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
GREETING = "Welcome to our little corner of the web"


def extract_texts(spark, rows, **options):
    pages_df = with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


def make_non_semantic_page(page_id):
    menu = "".join(f"<li>{item}" for item in ("Home", "News", "Shop", "About"))
    footer = (
        f"Printed on day {page_id}. No part of this site may be copied without asking"
    )
    article = f"<div>{random_text(page_id, 30)}</div><p>The end</p><p>{page_id}</p>"
    return f"<ul>{menu}</ul><div>{GREETING}</div>{article}<div>{footer}</div>"


def test_removes_host_boilerplate_without_semantic_markup(spark):
    hosts = ["https://www.big.test", "http://WWW.big.test:80"]
    rows = [(i, f"{hosts[i % 2]}/{i}", make_non_semantic_page(i)) for i in range(300)]
    rows += [(300, "https://small.test/", f"<div>{GREETING}</div><div>Hello</div>")]
    expected = [f"{random_text(i, 30)}\nThe end\n{i}" for i in range(300)] + [
        f"{GREETING}\nHello"
    ]
    assert extract_texts(spark, rows) == expected


@pytest.mark.parametrize("pages_per_shard", [1, 16, 1000])
def test_counts_pages_per_host_regardless_of_shard_size(spark, pages_per_shard):
    rows, expected = [], []
    # The boilerplate threshold is 20% of pages. The second host is one page short, and duplicates do not count.
    for host, n_greeting_pages in (("enough.test", 20), ("short.test", 19)):
        for i in [*range(100), *[0] * 30]:
            blocks = [random_text(i, 30), *[GREETING] * (i < n_greeting_pages)]
            rows.append((len(rows), f"https://{host}/{len(rows)}", "<p>".join(blocks)))
            expected.append(blocks[0] if host == "enough.test" else "\n".join(blocks))
    assert extract_texts(spark, rows, pages_per_shard=pages_per_shard) == expected


def test_removes_section_specific_footer_on_large_host(spark):
    rows = [
        (i, "https://big.test/", f"Story {i}<p>{GREETING * (i < 1000)}")
        for i in range(10_000)
    ]
    assert extract_texts(spark, rows) == [f"Story {i}" for i in range(10_000)]


def test_preserves_text_of_duplicate_pages_and_republished_articles(spark):
    article = random_text(1, 40)
    rows = [
        (i, "http://copies.test/", f"<p>{article}</p><p>{GREETING}</p>")
        for i in range(5)
    ]
    rows += [(5 + i, "http://copies.test/", f"<p>{i}</p>") for i in range(3)]
    rows += [
        (8 + i, "http://news.test/", f"<article>{article}</article><p>{i}</p>")
        for i in range(5)
    ]
    rows += [
        (13 + i, "http://ads.test/", f"<p>{article}</p><p class=ad>{i}</p>")
        for i in range(5)
    ]
    assert (
        extract_texts(spark, rows)
        == [f"{article}\n{GREETING}"] * 5 + ["0", "1", "2"] + [article] * 10
    )


def test_handles_markup_entities_whitespace_and_edge_cases(spark):
    cases = {
        "<title>T</title><style>p{}</style><script>a='</p>'</script>"
        "<p> a&amp;b \n &#233;&nbsp;<b>c</b>d<br>e": "a&b é cd\ne",
        "<header>H</header><nav>N</nav><article><header><h1>Title</h1></header><p>One<p>Two<aside>S</aside>"
        "<form><p>F</form><div id='comments'><article>C</article></div></article>"
        "<p>Other<footer>F</footer>": "Title\nOne\nTwo",
        "<body class='sidebar'><div class='has-sidebar'><p class=cookie-notice>N<p>A <span class=ad>X</span>B": "A B",
        "<p>Outside</p><main><p>Inside</p><p hidden>H</p><p style='display: none'>H</p></main>": "Inside",
        "<p><a href=x>Only a link</a></p><p>A line with <a href=x>a link</a> in it</p>": "A line with a link in it",
        "</div></p>1 < 2<![broken><!-- c -->": "1 < 2",
        "<nav>Nothing else</nav>": "",
        "<form><p>Search</p><main><article>Wrapped</article></main></form>": "Wrapped",
        "<div>" * 20_000 + random_text(1, 200_000): random_text(1, 200_000),
        "": "",
        None: "",
    }
    rows = [(i, [None, "", "::"][i % 3], page) for i, page in enumerate(cases)]
    assert extract_texts(spark, [(None, None, "x"), (None, None, "x"), *rows]) == [
        "x",
        "x",
        *cases.values(),
    ]
    assert extract_texts(spark, [(1, "a.test", None)]) == [""]


@given(
    st.lists(st.sampled_from([*'<>/px;=" \n', "<a ", "<![", "<!", "--", "&#", "<nav>"]))
)
def test_arbitrary_markup_yields_trimmed_single_line_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for _, text in extract_visible_blocks("".join(fragments))
    )


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    expected = []
    for page_id, url, page in read_table_columns(
        sample_tables, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        main_text_report(spark, sample_tables).select(
            "page_id", "url", "text", "n_chars"
        ),
        expected,
    )
