"""Tests for boilerplate removal against a Python reference, and for host and text extraction."""

import html
import random
from collections import Counter

from starspan.llm.jobs import read_corpus_table, pages_without_boilerplate
from starspan.llm.line_dedup import (
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)
from starspan.sources.tables import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, get_final_plan

SCHEMA = "page_id long, host string, text string"


def reference_line_dedup(pages, percent):
    def split_lines(text):
        return [
            stripped
            for line in (text or "").split("\n")
            if (stripped := line.strip(" \t\r\f\v"))
        ]

    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        if host
        for line in set(split_lines(text))
    )
    for page_id, host, text in pages:
        threshold = max(pages_per_host[host] * percent / 100, 1)
        retained_lines = [
            line
            for line in split_lines(text)
            if pages_per_line[host, line] <= threshold
        ]
        yield page_id, host, "\n".join(retained_lines), len(split_lines(text)), len(
            split_lines(text)
        ) - len(retained_lines), "mine"


def test_removes_lines_above_per_host_frequency_threshold(spark, eager_splitting):
    rng = random.Random(8)
    hosts = ["big"] * 12 + ["medium"] * 3 + ["small", None]

    def generate_page():
        lines = (
            f"{' ' * rng.randint(0, 1)}line {int(rng.paretovariate(0.5))}"
            for _ in range(9)
        )
        return rng.choice(["\n", "\r\n\n"]).join(lines)

    texts = (
        [generate_page() for _ in range(300)]
        + EDGE_CASE_TEXTS
        + ["line 1\nown\n" * 20_000]
    )
    pages = [(page_id, rng.choice(hosts), text) for page_id, text in enumerate(texts)]
    pages += [pages[0], (None, "big", "line 1"), (1, "alone", "line 1")]
    # A line whose frequency is exactly at the threshold is retained.
    pages += [(2, "edge", "a\nb")] * 3 + [(3, "edge", "b")] + [(4, "edge", None)] * 11

    result_df = remove_boilerplate(
        with_conflicting_columns(create_literal_df(spark, pages, SCHEMA)), percent=20
    )
    result_df = result_df.select(
        "page_id", "host", "text", "n_lines", "n_removed", "lines"
    )
    assert_rows(result_df, reference_line_dedup(pages, 20))
    assert "Python" not in get_final_plan(result_df)


def test_sample_boilerplate_depends_only_on_percentage_threshold(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    pages = read_corpus_table(spark, data_dir, "pages")
    pages = pages.select(
        "page_id", extract_host("url"), extract_visible_text("html")
    ).collect()
    assert min(Counter(host for _, host, _ in pages).values()) >= 10
    expected, expected_stricter = (
        [row[:5] for row in reference_line_dedup(pages, percent)] for percent in (10, 9)
    )
    assert (
        0 < sum(row[4] for row in expected) < sum(row[4] for row in expected_stricter)
    )
    assert_rows(pages_without_boilerplate(spark, data_dir), expected)


def test_decodes_entities_once_and_ignores_brackets_in_quoted_attributes(spark):
    texts = [
        "caf&eacute; &#8217;&#x1F600;&#X41;",
        "&#38;lt; &&amp; AT&T &bogus; &#0; &#xD800; &",
    ]
    expected = {text: html.unescape(text) for text in texts}
    expected |= {
        "<a title='a>b' x = \"<\">c</a>": "c",
        "<p class='>'>it's<i it's>!": "\nit's!",
    }
    pages_df = create_literal_df(spark, zip(expected), "html string")
    assert_rows(pages_df.select("html", extract_visible_text("html")), expected.items())


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_boilerplate(create_literal_df(spark, [], SCHEMA)), [])


def test_extracts_host_and_visible_text_from_raw_pages(spark):
    # The URLs and HTML are synthetic.
    cases = [
        (
            "https://me@Example.com:80/a?b#c",
            "<P>One <b>bold</b> word<br/>two",
            "example.com",
        ),
        ("//[::1]/x", '<script>t="</p>"</script>a<!-- <p>b --><style>c', "[::1]"),
        ("no address", "1 < 2 &amp;lt; 3 &copy;", None),
        (None, None, None),
    ]
    pages_df = create_literal_df(
        spark, [case[:2] for case in cases], "url string, html string"
    )
    actual = pages_df.select(
        extract_host("url"), extract_visible_text("html")
    ).collect()
    assert [host for host, _ in actual] == [case[2] for case in cases]
    texts = [text and text.strip() for _, text in actual]
    assert texts == ["One bold word\ntwo", "a", "1 < 2 &lt; 3 ©", None]
