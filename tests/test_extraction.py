"""Tests for extracting articles and links from crawled pages. The sites and pages defined here are synthetic."""

import hashlib
import html
import json
import re

import pytest
from hypothesis import given, settings, strategies

from broadsheet.functions.markup import Page
from broadsheet.jobs import ingest
from broadsheet.plans import crawling
from broadsheet.sources.catalog import get_table_path
from broadsheet.sources.logs import ParquetLog
from tests.support import (
    NOW_MS,
    from_epoch_ms,
    records,
    read_table_records,
    values,
    write_tables,
)

SITE = {
    "source": "daily",
    "base_url": "https://daily.example",
    "link_selector": "h3.head a, a.thumb",
    "link_pattern": r"\.html",
    "title_selector": "h1",
    "description_selector": "p.lead",
    "content_selector": "div#story p",
    "skip_marker": "Read on",
    "author_selector": "span.by",
    "category_selector": "ul.trail li a",
    "category_position": 2,
    "time_selector": "span.when",
}
BROKEN_SITE = {
    **SITE,
    "source": "broken",
    "link_pattern": "(unclosed",
    "title_selector": ",",
}

ARTICLE_HTML = """<html><head><meta name="keywords" content=" rain ,, flood,rain"><meta property="og:image" content="i.jpg">
<meta property="article:published_time" content="2025-03-01T00:00:00Z"></head>
<ul class="trail"><li><a>Home</a><li><a>Weather</a></ul><H1>Heavy</H1><h1> </h1><h1>rain</h1>{time}
<div id="story"><p>First&nbsp;part<p>Read on: more<p>Second<br>part</div><p>Footer"""


def make_page(page_id, kind, url, markup, crawl_id=1, source="daily"):
    row = {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "source": source,
        "kind": kind,
        "html": markup,
    }
    return {
        **row,
        "url": f"https://daily.example/{url}",
        "fetched_at": from_epoch_ms(NOW_MS + page_id),
    }


def make_links_html(*hrefs):
    return "".join(f'<a class="thumb" href="{href}">x</a>' for href in hrefs)


@pytest.fixture(scope="module")
def crawl_dir(tmp_path_factory):
    pages = [
        make_page(
            1,
            "listing",
            "",
            make_links_html(
                "/a.html",
                "a.html",
                "b.html",
                "",
                "c.pdf",
                "//o.example/d.html?x=1&amp;y=2",
            ),
        ),
        make_page(2, "article", "a.html", "<h1>Error</h1>"),
        make_page(3, "article", "a.html", ARTICLE_HTML.format(time="")),
        make_page(
            4,
            "article",
            "a.html",
            ARTICLE_HTML.format(time='<span class="when">31/02/2025 10:00</span>'),
        ),
        make_page(5, "article", "b.html", None),
        make_page(
            6,
            "article",
            "unlinked.html",
            ARTICLE_HTML.format(time='<span class="when">1/3/2025 7:01</span>'),
        ),
        make_page(
            7,
            "article",
            "a.html",
            ARTICLE_HTML.format(time='<span class="when">today</span>'),
            crawl_id=2,
        ),
        make_page(
            8,
            "listing",
            "",
            make_links_html(*(f"{n // 2}.html" for n in range(120))),
            crawl_id=2,
        ),
        make_page(9, "article", "a.html", ARTICLE_HTML, source="unknown"),
        make_page(10, "listing", "", make_links_html("a.html"), source="broken"),
        make_page(11, "article", "a.html", ARTICLE_HTML, source="broken"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("crawl"),
        crawl_pages=pages,
        news_sites=[SITE, BROKEN_SITE],
    )


@pytest.mark.parametrize(
    ("markup", "selector", "expected"),
    [
        ("<div><p>a<p>b</div><p>c", "div p", ["a", "b"]),
        ("<p>a<figure>b</figure>c</p>", "p", ["a"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", "li li", ["b"]),
        ("<h1>a</h2>b", "h1", ["a"]),
        ("<p>a<script>'<p>x</p>'</script><!-- <p>y</p> -->b</p>", "p", ["ab"]),
        (
            "<P CLASS='big lead'>a</P><p class=Lead>b</p><p class=leader>c</p>",
            "P.lead",
            ["a"],
        ),
        ("<b id=x>a</b><i>b</i><b class=x>c</b>", "i, b#x, b#x", ["a", "b"]),
        ("<div class=a/><p>x</p>", "div p", ["x"]),
        ("<a>1<a>2</a>", "a", ["1", "2"]),
        ("<table><tr><td>1<td>2<tr><td>3</table>4", "td", ["1", "2", "3"]),
        ("<p> a&amp;b&#8220;\n&nbsp;c<br/>d </p>", "p", ["a&b“ c d"]),
        ("<span><div>a</span>b</div>", "div", ["ab"]),
    ],
)
def test_selectors(markup, selector, expected):
    assert Page(markup).select(selector) == expected


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            ["<p>", "</p>", "<div>", "</div>", "<li>", "<td>", "<!--", "<", "x"]
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    assert len(Page("".join(fragments)).select("div p")) <= fragments.count("<p>")


def test_links_are_absolute_distinct_and_limited(spark, crawl_dir):
    links = values(
        crawling.extract_article_links(spark, crawl_dir), "page_id", "position", "url"
    )
    assert links == [
        (1, 1, "https://daily.example/a.html"),
        (1, 2, "https://daily.example/b.html"),
        (1, 3, "https://o.example/d.html?x=1&y=2"),
        *((8, n + 1, f"https://daily.example/{n}.html") for n in range(50)),
    ]


def test_invalid_calendar_date_does_not_fall_back_to_meta_tag(spark, crawl_dir):
    parsed_df = crawling.parse_publish_times(spark, crawl_dir).filter(
        "source = 'daily'"
    )
    assert values(parsed_df, "page_id", "publish_time", "taken_from") == [
        (2, None, None),
        (3, NOW_MS, "meta"),
        (4, None, None),
        (6, NOW_MS + 60_000, "element"),
        (7, NOW_MS, "meta"),
    ]


def test_crawl_publishes_each_linked_article_once(spark, crawl_dir, tmp_path):
    input_paths = get_table_path(crawl_dir, "crawl_pages"), get_table_path(
        crawl_dir, "news_sites"
    )
    for _ in range(2):
        assert records(ingest.crawl(spark, *input_paths, f"{tmp_path}/log")) == [
            {"source": "daily", "articles_sent": 1}
        ]
    (message,) = records(ParquetLog(spark, f"{tmp_path}/log").read())
    url = "https://daily.example/a.html"
    assert message["message_key"] == hashlib.md5(url.encode()).hexdigest()
    assert json.loads(message["payload"]) == {
        "id": message["message_key"],
        "url": url,
        "title": "Heavy rain",
        "content": "First part Second part",
        "source": "daily",
        "category": "Weather",
        "tags": ["rain", "flood", "rain"],
        "imageUrl": "i.jpg",
        "publishTime": NOW_MS,
        "crawlTime": NOW_MS + 3,
    }


def test_run_report(spark, crawl_dir):
    report_df = crawling.crawl_run_report(spark, crawl_dir)
    assert values(report_df, *report_df.columns) == [
        (1, "broken", 1, 1, 0, 1, 0),
        (1, "daily", 1, 5, 1, 1, 1),
        (1, "unknown", 0, 1, 0, 1, 0),
        (2, "daily", 1, 1, 0, 0, 0),
    ]


def test_extracted_content_matches_regex_reference(spark, data_dir):
    sites = {
        site["source"]: site for site in read_table_records(data_dir, "news_sites")
    }
    pages = {row["page_id"]: row for row in read_table_records(data_dir, "crawl_pages")}
    articles = records(crawling.extract_article_fields(spark, data_dir))
    assert len(articles) > 0.8 * sum(row["kind"] == "article" for row in pages.values())
    for article in articles:
        markup = re.sub(
            r"(?s)<script>.*?</script>|<!--.*?-->",
            "",
            pages[article["page_id"]]["html"],
        )
        body = re.search(r'(?s)(?:-body"|id="story")>(.*?)</(?:div|article)>', markup)[
            1
        ]
        site = sites[article["source"]]
        opening_tag = (
            '<p class="text">' if "p.text" in site["content_selector"] else "<p[^>]*>"
        )
        paragraphs = re.findall(rf"(?s){opening_tag}(.*?)(?=</?p\b|<figure|\Z)", body)
        texts = [
            " ".join(
                html.unescape(re.sub("<[^>]*>", "", p.replace("<br>", " "))).split()
            )
            for p in paragraphs
        ]
        skip_marker = site["skip_marker"]
        assert article["content"] == " ".join(
            t for t in texts if t and not (skip_marker and skip_marker in t)
        )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<div><b><p>one</b> two</p></div>", ["one two"]),
        ("<div><p><i><b>one</i> two</b> three<p>four</div>", ["one two three", "four"]),
        ("<a><div><p>one</a> two</p><p>three</div><p>outside", ["one two", "three"]),
        (
            "<div><template><p>no</p><template></template><p>no</template><p>yes</div>",
            ["yes"],
        ),
        (
            "<div><textarea></div><p>no</p></textarea><p>yes<template>no</template></div>",
            ["yes"],
        ),
    ],
)
def test_misnested_tags_and_inert_containers(markup, expected):
    assert Page(markup).select("div p") == expected


def test_unsupported_selector_is_logged_without_failing_crawl(spark, tmp_path, caplog):
    pages = [make_page(1, "article", "a.html", ARTICLE_HTML)]
    input_dir = write_tables(
        tmp_path,
        news_sites=[{**SITE, "author_selector": "div.b > p"}],
        crawl_pages=pages,
    )
    ingest.crawl(
        spark,
        get_table_path(input_dir, "crawl_pages"),
        get_table_path(input_dir, "news_sites"),
        f"{tmp_path}/log",
    )
    assert [message for message in caplog.messages if "not supported" in message] == [
        "The author_selector of daily is not supported and finds nothing: div.b > p"
    ]
