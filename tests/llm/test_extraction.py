"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re

import pytest

from cuadre.llm import wrappers
from cuadre.llm.extraction import extract_main_text, induce_wrappers, extract_page_text
from cuadre.llm.page_tree import parse_page
from cuadre.llm.queries import page_texts
from cuadre.llm.wrappers import Slot, match_trees
from cuadre.session import configured
from cuadre.sources.literals import literal_frame
from tests.llm.support import (
    LONG_TEXT,
    generate_text,
    table_rows,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_CONF, assert_rows_equal, get_data_folder, rows


def pages_frame(spark, pages):
    df = literal_frame(spark, pages, "page_id bigint, url string, html string")
    return with_clashing_columns(df).repartition(3)


def make_unmarked_page(page_id):
    """Return HTML with no markup distinguishing article from boilerplate, and the article text."""
    lines = [
        generate_text(page_id, 4),
        *(generate_text(100 * page_id + n, 30) for n in range(2 + page_id % 4)),
    ]
    paragraphs = "".join(f"<p>{line}</p>" for line in lines[1:])
    promo_banner = "<div class=x9>Half price today</div>" * (page_id % 3 > 0)
    markup = (
        f"<div><div>The Daily Example</div><div><a>{generate_text(-page_id, 3)}</a></div></div>{promo_banner}"
        f"<div><div><h1>{lines[0]}</h1><div>Print this page</div>{paragraphs}"
        f"<p>Thank you for reading.</p></div><div>{generate_text(page_id + 500, 6)}</div></div>"
        f"<div><p>{generate_text(999, 400)}</p></div>"
    )
    return markup, "\n".join(lines)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&nbsp;\n <i>c</i>d<br>e<p>f",
            "a &amp; <b> é cd\ne\nf",
        ),
        ('<SCRIPT>x="</p>"</SCRIPT><!-- <p>no --><p title="a>b">1 < 2<style>', "1 < 2"),
        (
            "<article>a<div>b</div>c<button>Like</button><ul><li>d<li>e</ul>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<nav>n</nav><p>a<span class=ad>x</span></p><div id=comments><p>long reply</div>",
            "a",
        ),
        ("<form><main><p>a</main><aside>b</aside></form><p hidden>c", "a"),
        (
            "<header>s</header><article><header><h1>t</h1>by me</header><p>a</article>",
            "t\na",
        ),
        (
            "<h1>t</h1><div class=has-sidebar><p>aaa<p>bbb<ul><li><a>link</a>",
            "t\naaa\nbbb",
        ),
        ("<div class=post><div class=post-header><h1>t</h1>Share</div><p>a", "t\na"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="long references"
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_page_text(markup) == text


def test_tree_matching_pairs_most_similar_subtrees():
    left_tree = Slot.of_page(
        parse_page("<div><p>a</div><div><h1>b</h1><ul><li>c</ul></div><pre>d")
    )
    right_tree = Slot.of_page(
        parse_page("<div><h1>x</h1><ul><li>y</ul></div><ol></ol><pre>z")
    )
    assert [pair[:2] for pair in match_trees(left_tree, right_tree)[1]] == [
        (1, 0),
        (2, 2),
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffle"]
)
def test_removes_boilerplate_shared_across_host_pages(spark, settings):
    pages = [
        (n, f"https://Example.org:80/{n}", make_unmarked_page(n)[0])
        for n in range(1, 41)
    ]
    with configured(spark, settings):
        pages_df = pages_frame(spark, pages)
        assert_rows_equal(
            induce_wrappers(pages_df).select("host", "pages"), [("example.org", 40)]
        )
        assert_rows_equal(
            extract_main_text(pages_df),
            [(n, url, make_unmarked_page(n)[1]) for n, url, _ in pages],
        )
    assert extract_page_text(make_unmarked_page(1)[0]) != make_unmarked_page(1)[1]


def test_boilerplate_threshold_is_one_distinct_text_per_four_pages_on_large_hosts(
    spark,
):
    pages, expected = [], []
    for num_variants in (9, 500, 501):
        for n in range(2000):
            url = f"https://h{num_variants}.example/{n}"
            footer = f"Printed at desk {n % num_variants}"
            pages.append(
                (n, url, f"<h1>Title {n}</h1><p>Story {n}</p><div>{footer}</div>")
            )
            expected.append(
                (n, url, f"Title {n}\nStory {n}" + f"\n{footer}" * (num_variants > 500))
            )
    assert_rows_equal(extract_main_text(pages_frame(spark, pages)), expected)


def make_large_page(page_id, layout):
    """Return HTML with over 400 blocks of boilerplate and content, and the content text."""
    lines = [f"Figure {page_id} of row {row}" for row in range(450 + page_id % 5)]
    body = {
        "list": "".join(f"<div>{line}</div>" for line in lines),
        "grid": "<table>"
        + "".join(f"<tr><td>{line}<td>each" for line in lines)
        + "</table>",
    }[layout]
    markup = f"<div class={layout}><h1>Title {page_id}</h1>{body}<div>Desk {page_id % 3}</div></div>"
    return markup, "\n".join([f"Title {page_id}", *lines])


def test_removes_boilerplate_from_two_large_layouts_regardless_of_input_order(spark):
    pages_by_id = {
        n: make_large_page(n, "list" if n < 45 else "grid") for n in range(75)
    }
    pages = [
        (n, f"https://example.org/{n}", markup)
        for n, (markup, _) in pages_by_id.items()
    ]
    wrappers_df = induce_wrappers(pages_frame(spark, pages))
    expected = [(n, url, pages_by_id[n][1]) for n, url, _ in pages]
    assert_rows_equal(
        extract_main_text(pages_frame(spark, pages), wrappers_df), expected
    )
    assert rows(induce_wrappers(pages_frame(spark, pages[::-1]).coalesce(1))) == rows(
        wrappers_df
    )


def test_wrapper_excludes_page_specific_labels(spark):
    pages = [
        (
            n,
            "https://example.org/",
            f"<h1>Title {n}</h1><h2 id={generate_text(n, 1)}>Part {n}</h2>",
        )
        for n in range(100)
    ]
    ((wrapper,),) = rows(induce_wrappers(pages_frame(spark, pages)).select("wrapper"))
    assert [slot.label for slot in Slot.from_json(wrapper).children] == ["h1"]


def test_vectorized_and_loop_tree_matching_agree(monkeypatch):
    rng = random.Random(0)

    def generate_tree(depth):
        children = [generate_tree(depth - 1) for _ in range(rng.randint(0, 3 * depth))]
        return Slot(
            rng.choice("ab"), 0, 1, 0, set(rng.choices(range(5), k=3)), children
        )

    pairs = [(generate_tree(3), generate_tree(3)) for _ in range(100)]
    loop_results = [match_trees(*pair) for pair in pairs]
    monkeypatch.setattr(wrappers, "_PAIRS_FOR_ARRAYS", 1)
    assert [match_trees(*pair) for pair in pairs] == loop_results


def test_handles_edge_case_pages(spark):
    pages = [
        (1, None, "<p>no host"),
        (2, "not a url", "plain"),
        (3, "http://a.example/", None),
        (4, "http://a.example/", ""),
        (None, "http://a.example/", f"<p>{LONG_TEXT}"),
        *[(6, "http://copies.example/", "<p>same")] * 20,
    ]
    expected = [
        (i, url, (markup or "").removeprefix("<p>")) for i, url, markup in pages
    ]
    assert_rows_equal(extract_main_text(pages_frame(spark, pages)), expected)
    assert_rows_equal(extract_main_text(pages_frame(spark, [])), [])


def test_page_texts_query_returns_article_text(spark):
    expected = []
    for page_id, url, markup in table_rows(
        "pages", "page_id", "url", "html", scale="sf0.1"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, get_data_folder("sf0.1")), expected)
