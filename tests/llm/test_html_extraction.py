"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollscore.llm import queries
from rollscore.llm.html_blocks import parse_page
from rollscore.llm.html_extraction import (
    PAGES_PER_SHARD,
    extract_main_text,
    build_suffix_array,
)
from rollscore.sources.warehouse import read_table
from tests.llm.made_up import sort_null_safe, generate_text, table, values

PAGE_SCHEMA = "page_id long, url string, html string"
TOP = generate_text("top", 12)
BOTTOM = generate_text("bottom", 14)
QUOTE = generate_text("quote", 30)


def extract_allowed_text(markup):
    page = parse_page(markup)
    return " ".join(
        block for block, allowed in zip(page.blocks, page.allowed) if allowed
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b&#233;\n c<b>d</b><br>e<p>f", "a &lt; bé cd e f"),
        (
            '<title>t</title><script>x="</p>"</script>a<style>p{}</style>b<!-- <p>c -->',
            "ab",
        ),
        ("<nav>menu</nav><div>other</div><article><p>a</article><footer>f", "a"),
        (
            "<article><header><h1>t</h1>by x</header>a<aside>s</aside>b<form>f</form>",
            "t a b",
        ),
        (
            '<main>a<section id="userComments"><article>c</article></section></main>',
            "a",
        ),
        (
            '<div class="has-sidebar"><p class="ad">buy<p>a <span class="promo">x</span> b',
            "a b",
        ),
        (
            '<ul><li><a href="/">home</a> | <li><a>news</a></ul><p>see <a>this</a>',
            "see this",
        ),
        (
            '<p title="a>b">1 < 2<span hidden>x</span><div style="display: none">y</div>',
            "1 < 2",
        ),
        ("<form><main><h1>t</h1><article>a</article>more</main></form>", "t a"),
        ('<div id="content-sidebar-wrap"><article><h1>t</h1>a</article>other', "t a"),
        ("<header><h1>site</h1></header><footer>f</footer>", ""),
        ("<div>other</div><article></article>", ""),
        ("<![odd]>a<script>never closed", "a"),
        ("<div>" * 5000 + "deep" + "</b>" * 5000, "deep"),
        (f"a &#{'9' * 5000}; &#{'0' * 5000}65;", "a \N{REPLACEMENT CHARACTER} A"),
        ("<SCRIPT>a<b</Script >x<nav/>y<nav id=n/>z", "x y"),
        ("<textarea><!-- </textarea>a<!-->b<?php c ?>d<p class='never closed", "abd"),
    ],
    ids=range(17),
)
def test_extracts_allowed_text_from_markup(markup, text):
    assert extract_allowed_text(markup) == text


@pytest.mark.parametrize("unclosed", ["<a ", '<a b="', "<p a=b ", "<!--", "</", "<!["])
def test_parses_unclosed_markup_in_linear_time(unclosed):
    start_time = time.process_time()
    assert extract_allowed_text("<p>text" + unclosed * 100_000) == "text"
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>&#;'=/ x", "</", "<![", "<!--", "h1", "p", "nav", "script"]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(
        block == block.strip() != "" for block in parse_page("".join(fragments)).blocks
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1), st.integers(1, 9))
def test_suffixes_are_sorted_and_grouped_by_prefix_up_to_depth(tokens, depth):
    suffixes, intervals = build_suffix_array(np.array(tokens), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffixes]
    assert prefixes == sorted(prefixes)
    assert intervals.tolist() == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


@pytest.mark.parametrize("shard_pages", [PAGES_PER_SHARD, 4])
def test_removes_unmarked_boilerplate_for_any_shard_size(spark, shard_pages):
    rows, expected = [], []

    def add_page(host, markup, expected_text):
        expected.append((len(rows), expected_text))
        rows.append((len(rows), f"https://{host}/{len(rows)}", markup))

    for n in range(30):
        article = [generate_text(n, 20), *[QUOTE] * (n % 3 == 0)]
        blocks = [
            TOP,
            *[generate_text("half", 9)] * (n % 2),
            *article,
            f"{BOTTOM} day {n}",
        ]
        blocks.insert(-2, "Advertisement")
        add_page(
            "Plain.example",
            "".join(f"<div>{block}</div>" for block in blocks),
            " ".join(article),
        )
        article += [QUOTE] * (n % 2)
        add_page(
            "marked.example",
            f"<article><p>{'<p>'.join(article)}<p>{TOP}",
            " ".join(article),
        )
        add_page("copies.example", f"<article>{QUOTE}</article>", QUOTE)
    add_page("plain.example", f"<div>{TOP}</div><div>{BOTTOM}</div>", "")
    add_page("other.example", f"<div>{TOP}</div>", TOP)
    result_df = extract_main_text(
        table(spark, rows, PAGE_SCHEMA), shard_pages=shard_pages
    )
    assert values(result_df, "page_id", "text") == sort_null_safe(expected)


def test_removes_unmarked_comments_and_teasers_but_keeps_full_article(spark):
    def make_page_row(markup):
        return None, None, markup

    body = f"<div><h1>title</h1><div><p>{QUOTE}</div><div><p>more</div></div>"
    sections = f"<article><section><h1>title</h1><p>{QUOTE}</section>more</article>"
    markups = [
        f"<h1><a>site</a></h1><div>teaser</div>{body}<div><p>a reader writes</div>",
        f"<article>teaser</article>{sections}<article>a reader writes</article>",
        f"<div><h1>title</h1></div><div>{QUOTE}</div><div>more</div>",
    ]
    result_df = extract_main_text(
        table(spark, list(map(make_page_row, markups)), PAGE_SCHEMA)
    )
    assert values(result_df, "text") == [(f"title {QUOTE} more",)] * 3


def test_handles_edge_case_pages(spark):
    long_text = generate_text(0, 100_000)
    url = "http://a.example/"
    duplicates = [(4, url, TOP, TOP)] * 5
    cases = [
        (1, url, None, ""),
        (2, url, "", ""),
        (None, url, long_text, long_text),
        *duplicates,
    ]
    cases += [(n, None if n % 2 else "no host", QUOTE, QUOTE) for n in range(10, 30)]
    cases += [(n, "http://blank.example/", None, "") for n in range(30, 35)]
    result_df = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = sort_null_safe((page_id, url, text) for page_id, url, _, text in cases)
    assert values(result_df, "page_id", "url", "text") == expected
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, markup in values(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    result_df = queries.main_texts(spark, sample_dir)
    assert values(result_df, "page_id", "text", "n_chars") == sort_null_safe(expected)
