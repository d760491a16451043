"""Tests for main text extraction by diffing pages of synthetic sites."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import main_text, queries
from foldwise.llm.differencing import (
    extract_article_lines,
    longest_common_subsequence,
    hash_lines,
)
from foldwise.llm.html_lines import read_page
from foldwise.llm.main_text import extract_main_text
from tests.llm import brute_force
from tests.llm.support import to_sorted_tuples, pages, generate_prose

LINES = st.lists(st.integers(0, 4), max_size=25)
HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<article>",
    "</div>",
    "<h1>",
    "<a ",
    "<nav>",
    '="',
    "<!--",
    *">x&",
]
MALFORMED_PAGES = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=20).map("".join)


def extracted(markup, *neighbours):
    return extract_article_lines(
        read_page(markup), [hash_lines(read_page(n)) for n in neighbours]
    )[0]


def make_non_semantic_page(site, lines):
    """Build a page whose boilerplate can only be identified by repetition across pages."""
    template = [f"<div>{generate_prose(f'{site}/{n}', 30)}</div>" for n in range(4)]
    return "".join(
        [*template[:2], *(f"<div>{line}</div>" for line in lines), *template[2:]]
    )


@settings(deadline=None, max_examples=300)
@given(LINES, LINES)
def test_alignment_is_a_longest_common_subsequence(left, right):
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and all(
        left[index] in right_iter for index in indices
    )
    assert len(indices) == brute_force.lcs_length(left, right)


@settings(deadline=None, max_examples=300)
@given(st.lists(MALFORMED_PAGES, min_size=1, max_size=3))
def test_malformed_html_does_not_raise(html_pages):
    assert all(line == line.strip() != "" for line in extracted(*html_pages))


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<p> a\n <b>b</b>c &amp;lt; &#233;&nbsp;1 < 2<br>d<p>e",
            ["a bc &lt; é 1 < 2", "d", "e"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><!-- <p>y --><P title="a>b">z</P>',
            ["z"],
        ),
        (
            "<p>a<span hidden>b</span><button>c</button><p style='display: none'>d<p>e",
            ["a", "e"],
        ),
        (
            "<nav>m</nav><form><p>f</form><div id=cookieNotice>n</div><footer>f</footer>",
            [],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>head</h1></header>"
            "<ul><li>a<li>b</ul><div class='ad'>buy</div></article>"
            "<div class=comments><article>a long reply</article>",
            ["head", "a", "b"],
        ),
        (
            "<form class=has-sidebar><h1>head</h1><p>a text<aside>x</aside>",
            ["head", "a text"],
        ),
        (
            "<p><a>home</a><div><h1>head</h1><p>a text</div><div>buy</div>",
            ["head", "a text"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "text",
        "code",
        "hidden",
        "furniture",
        "article",
        "wrapper",
        "headline",
        "nesting",
    ],
)
def test_page_without_neighbours_uses_markup_heuristics(markup, lines):
    assert extracted(markup) == lines


SITE_HEADER_HTML = "<header><h1>site</h1></header>"
ARTICLE_HTML = "<h2>head</h2><p>one</p><p>two</p>"


@pytest.mark.parametrize(
    "markup",
    [
        f'{SITE_HEADER_HTML}<article class="post category-social">{ARTICLE_HTML}</article><p class=share-buttons>x',
        f'{SITE_HEADER_HTML}<div class="content has-sidebar">{ARTICLE_HTML}</div><div id=left_sidebar><p>x</div>',
        "<article><h1>head</h1><section id=related-work><p>one</section><p>two</article>",
        "<article><h1>head</h1><h2 id=social-policy>one</h2><h2 id=comments>two</h2></article>",
        "<article><h1>head</h1><ul><li><a>one</a></ul><table><td><a>two</a></table></article>",
        "<ul><li><a>x</a></ul><div><h1>head</h1><p>one<ul><li><a>two</a></ul></div>",
        "<div><h1>head</h1><p>one</div><div><p>two</div><div class=ad-leaderboard><p>x</div>",
    ],
    ids=["category", "wrapper", "section", "headings", "links", "list", "siblings"],
)
def test_attribute_link_and_size_heuristics_preserve_article_text(markup):
    assert extracted(markup) == ["head", "one", "two"]


def test_preserves_short_article_section():
    markup = f"<div><p>{generate_prose(0, 500)}<p>{generate_prose(1, 500)}</div><div><p>the end<ul><li>a</ul></div>"
    assert extracted(markup) == [
        generate_prose(0, 500),
        generate_prose(1, 500),
        "the end",
        "a",
    ]


def test_removes_in_article_notice_only_if_shared_with_neighbours():
    def make_page(title, notice="Subscribe to our newsletter"):
        return f"<article><h1>{title}</h1><p>{generate_prose(title, 30)}<p>{notice}</article>"

    assert extracted(make_page("b"), make_page("a"), make_page("c")) == [
        "b",
        generate_prose("b", 30),
    ]
    assert (
        len(extracted(make_page("b"), make_page("a", "other"), make_page("c", "words")))
        == 3
    )


def test_neighbour_pairing_and_boilerplate_removal_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(main_text, "WINDOW_PAGES", 4)
    rng = random.Random(0)
    sites = {host: {} for host in ("a.example", "b.example", "c.example")}
    for page_id in range(90):
        # Each page gets a random subset of the template lines, so its result depends on its neighbours.
        template = [
            generate_prose(f"template-{n}", 15) for n in range(8) if rng.random() < 0.4
        ]
        lines = [
            *template[:2],
            generate_prose(page_id, 60),
            generate_prose(1000 + page_id, 60),
            *template[2:],
        ]
        sites[rng.choice(list(sites))][f"/{rng.random()}"] = page_id, lines
    rows, expected = [], {}
    for host, site in sites.items():
        paths = sorted(site)
        for index, path in enumerate(paths):
            (page_id, lines), window_paths = (
                site[path],
                paths[max(index - 1, 0) : index + 2],
            )
            neighbour_lines = {
                line
                for other in window_paths
                if other != path
                for line in site[other][1]
            }
            expected[page_id] = "\n".join(
                line for line in lines if line not in neighbour_lines
            )
            rows.append(
                (page_id, f"https://{host}{path}", "".join(f"<p>{x}" for x in lines))
            )
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert dict(result_df.collect()) == expected


def test_keeps_shared_paragraph_but_removes_shared_widget_in_article():
    def make_page(body):
        return f"<p>menu<article><h1>news</h1><p>{body}<p>a quote<div class=x>tell us</article>"

    assert extracted(make_page("one text"), make_page("another")) == [
        "news",
        "one text",
        "a quote",
    ]


def test_removes_boilerplate_per_host_and_preserves_text_of_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(main_text, "WINDOW_PAGES", 3)
    rows, expected = [], []
    sites = [("a.example/blog", 20), ("A.example/shop", 7), ("b.example/blog", 2)]
    for site, n_pages in sites:
        for article_id in range(n_pages):
            lines = [
                generate_prose(f"{site}-{article_id}-{n}", 12 if article_id else 40_000)
                for n in range(2)
            ]
            for suffix in ("", "?copy") if article_id == 5 else ("",):
                url = f"https://{site}/{article_id}{suffix}"
                rows.append((len(rows), url, make_non_semantic_page(site, lines)))
                expected.append((*rows[-1][:2], "\n".join(lines), 4))
    rows += [
        rows[3],
        (None, None, "<p>alone"),
        (90, "http://c.example", None),
        (91, "?", ""),
    ]
    expected += [
        expected[3],
        (None, None, "alone", 0),
        *((*r[:2], "", 0) for r in rows[-2:]),
    ]
    assert to_sorted_tuples(
        extract_main_text(pages(spark, rows)).collect()
    ) == to_sorted_tuples(expected)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_consecutive_duplicates_are_diffed_against_distinct_pages(spark, monkeypatch):
    monkeypatch.setattr(main_text, "WINDOW_PAGES", 3)
    rows, expected = [], []

    def add_page(host, article_id, extra_lines=(), has_distinct_pages=True):
        lines = [
            *(generate_prose(f"{host}-{article_id}-{n}", 40) for n in range(2)),
            *extra_lines,
        ]
        markup = f"<title>{article_id}</title>{make_non_semantic_page(host, lines)}"
        rows.append(
            (len(rows), f"https://{host}/{article_id}?visit={len(rows):03}", markup)
        )
        expected_lines = lines if has_distinct_pages else extracted(markup)
        expected.append(
            (*rows[-1][:2], "\n".join(expected_lines), 4 * has_distinct_pages)
        )

    hosts = {"a.example": (1, 70, 1), "b.example": (2, 1, 2), "c.example": (5, 5)}
    for host, run_lengths in hosts.items():
        for article_id, n_copies in enumerate(run_lengths):
            for _ in range(n_copies):
                add_page(host, article_id)
    for visit in range(6):
        add_page("d.example", 0, has_distinct_pages=False)
        add_page("e.example", 0, [f"visit {visit}"])
    add_page("e.example", 1)
    assert to_sorted_tuples(
        extract_main_text(pages(spark, rows)).collect()
    ) == to_sorted_tuples(expected)


def test_truncated_page_is_not_diffed_against_full_or_truncated_duplicates(spark):
    truncated = [generate_prose(1, 40)]
    full = [generate_prose(1, 40), generate_prose(2, 40)]
    articles = enumerate(
        [truncated, full, truncated, full, truncated, [generate_prose(3, 40)]]
    )
    rows = [
        (n, f"https://a.example/{n}", make_non_semantic_page("a", lines))
        for n, lines in articles
    ]
    actual = sorted(extract_main_text(pages(spark, rows)).collect())
    assert [row[2:] for row in actual[::2]] == [(truncated[0], 4)] * 3


def test_extracts_articles_from_sample_pages(spark, sample):
    def get_article_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    page_rows = queries.read(spark, sample, "pages").collect()
    expected = {row.page_id: get_article_text(row.html) for row in page_rows}
    actual = queries.main_texts(spark, sample).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
