import html
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from poiscape.llm.page_diff import (
    lcs_mask,
    extract_main_text,
    page_texts,
    parse_text_lines,
)
from tests.llm.corpora import generate_prose, read_sample_rows
from tests.support import assert_same_rows, make_df, collect_tuples


def run_extraction(spark, rows):
    pages_df = make_df(
        spark, "page_id long, url string, html string", rows
    ).repartition(3)
    pages_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("text", "host", "path", "neighbours")}
    )
    return extract_main_text(pages_df).select("page_id", "text")


def make_unmarked_page(site_name, *paragraphs):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Welcome to {site_name}</div><div>{body}</div><div>{site_name} &copy; 2020</div>"


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    lcs_lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = lcs_lengths[i, j] + (left[i] == right[j])
        lcs_lengths[i + 1, j + 1] = max(
            diagonal, lcs_lengths[i, j + 1], lcs_lengths[i + 1, j]
        )
    subsequence = np.array(left, int)[
        lcs_mask(np.array(left, int), np.array(right, int))
    ]
    remaining = iter(right)
    assert len(subsequence) == lcs_lengths[-1, -1] and all(
        item in remaining for item in subsequence
    )


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<p> a\n\t<b>b</b>c &amp;amp; &#233;&lt;i&gt;<p>d<br>e",
            ["a bc &amp; é<i>", "d", "e"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><!-- <p>c</p> -->a<style>p{}</style>',
            ["a"],
        ),
        (
            "</div></p>a<![bogus]>b<ul><li>c<li>d</ul><div hidden>e</div><p",
            ["ab", "c", "d"],
        ),
        ("<div>" * 5_000 + "deep", ["deep"]),
        (
            '<A b="> hidden ">x</A> < y<script /> &#' + "9" * 5_000 + ";",
            ["x < y \ufffd"],
        ),
    ],
    ids=["blocks", "invisible", "broken", "nested", "tricky"],
)
def test_parses_visible_text_lines(markup, lines):
    assert [line.text for line in parse_text_lines(markup)] == lines


def test_diff_against_nearest_path_removes_boilerplate(spark, crowded):
    rows = [
        (
            10 * s + n,
            f"http://{'www.' * (n % 2)}a.example/{name}/{n}#x",
            make_unmarked_page(name, f"{s} {n}"),
        )
        for s, name in enumerate(["blog", "news", "shop"])
        for n in range(9)
    ]
    expected = [(page_id, f"{page_id // 10} {page_id % 10}") for page_id, *_ in rows]
    unpaired_row = (99, "http://b.example/blog/1", make_unmarked_page("blog", "x"))
    unpaired_expected = (99, "Welcome to blog\nx\nblog © 2020")
    assert_same_rows(
        run_extraction(spark, [*rows, unpaired_row]), [*expected, unpaired_expected]
    )


def test_duplicate_page_is_not_used_to_detect_boilerplate(spark):
    text_by_path = {
        "/0": "other",
        "/story": "same",
        "/story?print": "same",
        "/z": "last",
    }
    rows = [
        (1, f"http://a.example{path}", make_unmarked_page("site", text))
        for path, text in text_by_path.items()
    ]
    assert_same_rows(
        run_extraction(spark, rows), [(1, text) for text in text_by_path.values()]
    )


def test_markup_rules_remove_dynamic_boilerplate_and_keep_shared_paragraphs(spark):
    def make_page(n):
        return f"""<body class="has-sidebar"><header>Site {n}</header>
            <div class="top-ad">Buy {n}</div>
            <div>Unmarked {n}</div><article class="tag-cookies"><header><h1>Title {n}</h1></header>
            <p>Both say this.<div>Tell a friend</div><p>Story {n} <a href="/">link</a>
            <form>Sign up {n}</form><section id="comments"><article>First {n}!</article></section>
            </article><aside>More {n}</aside>"""

    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in (1, 2)]
    rows.append(
        (3, "http://a.example/3", f"<form>{make_page(3).replace('body', 'div')}</form>")
    )
    expected = [(n, f"Title {n}\nBoth say this.\nStory {n} link") for n in (1, 2, 3)]
    assert_same_rows(run_extraction(spark, rows), expected)


LAYOUTS = [
    '<div>Top</div><div class="content-sidebar-wrap"><p>{0}<p>{1}<p class="x-promo">{2}</div>End',
    "<form><div>Top</div><p>{0}<p>{1}</p><form>Log in {2}</form></form>",
    "<div><p>{0}<p>{1}</div><article><p>The same teaser is on every page of this site.</article>",
    '<article><section id="binary-search"><p>{0}</section><h2 id="related-work">{1}</h2></article>',
    "<header>Top {2}</header><main><header><h1>{0}</h1></header><p>{1}</main>",
    "<main><p>This site uses cookies.<p>{0}<p>{1}</main>",
    '<p>{0}<p>{1}<div class="comments-area">'
    + "<p>A reader disagrees with page {2}." * 20,
]


def test_locates_main_content_by_page_specific_text(spark):
    articles = [(generate_prose(n, 12), generate_prose(10 + n, 3)) for n in range(3)]
    rows = [
        (10 * host + n, f"http://{host}.example/{n}", layout.format(*article, n))
        for host, layout in enumerate(LAYOUTS)
        for n, article in enumerate(articles)
    ]
    expected = [(page_id, "\n".join(articles[page_id % 10])) for page_id, *_ in rows]
    assert_same_rows(run_extraction(spark, rows), expected)


def test_query_matches_reference_diff_on_unmarked_pages(spark, tmp_path):
    rng, pages = random.Random(5), {}
    for n in range(120):
        host, section = rng.randrange(4), rng.choice("abc")
        page_lines = [
            f"{host}{section * (k % 2)} {k}" for k in range(12) if rng.random() < 0.8
        ]
        page_lines.insert(rng.randrange(len(page_lines)), generate_prose(n, 9))
        pages[f"http://{host}.example/{section}/{n}"] = page_lines
    urls, expected = sorted(pages), []
    for i, url in enumerate(urls):
        adjacent_urls = [other for other in urls[max(i - 1, 0) : i + 2] if other != url]
        nearest = max(adjacent_urls, key=lambda other: len(commonprefix([url, other])))
        # Lines are distinct and consistently ordered, so the LCS contains every shared line.
        expected.append(
            (url, "\n".join(line for line in pages[url] if line not in pages[nearest]))
        )
    rows = [(0, url, "<br>".join(lines)) for url, lines in pages.items()]
    pages_df = make_df(spark, "page_id long, url string, html string", rows)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(page_texts(spark, str(tmp_path)).select("url", "text"), expected)


def test_extraction_handles_edge_case_rows(spark):
    paragraphs = [generate_prose(n, 20) for n in range(3_000)]
    rows = [
        (1, None, "<nav>n</nav>a"),
        (2, "::", ""),
        (None, "http://a.example/0", None),
    ]
    rows += [(3, "http://a.example/1", make_unmarked_page("t", "b"))] * 2
    rows += [(3, "HTTP://A.example:80/2", make_unmarked_page("t", *paragraphs))]
    expected = [
        (1, "a"),
        (2, ""),
        (None, ""),
        (3, "b"),
        (3, "b"),
        (3, "\n".join(paragraphs)),
    ]
    assert_same_rows(run_extraction(spark, rows), expected)
    assert collect_tuples(run_extraction(spark, [])) == []


def test_query_extracts_articles_from_sample(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(sample_dir, "pages"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir).drop("n_shared"), expected)
