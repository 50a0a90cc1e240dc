"""Extract articles from fetched pages using a table of per-site rules (``schemas.SITE_RULES``).

Each page is parsed once, in the task that reads it. Everything after selector matching uses column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import times
from broadsheet.functions.markup import (
    absolute_url,
    is_supported_selector,
    select_from_html,
)
from broadsheet.schemas import ARTICLE

MAX_LINKS_PER_PAGE = 50


def unsupported_rules(sites: DataFrame) -> DataFrame:
    """Return the ``source``, ``rule`` and ``selector`` of rules that never match because their CSS is unsupported."""
    rules = sites.unpivot(
        "source",
        [name for name in sites.columns if name.endswith("_selector")],
        "rule",
        "selector",
    )
    return rules.filter(~is_supported_selector("selector"))


def _with_selector_matches(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Join pages that have HTML to their site's rules and add a ``*_found`` array of matches per selector."""
    is_listing = F.col("kind") == "listing"
    is_article = F.col("kind") == "article"
    selectors = {"link": (F.when(is_listing, F.col("link_selector")), F.lit("href"))}
    for name in ("title", "description", "content", "author", "category", "tag"):
        selectors[name] = (F.when(is_article, F.col(f"{name}_selector")), None)
    selectors["time"] = (
        F.when(is_article, F.col("time_selector")),
        F.col("time_attribute"),
    )
    for name, meta in {
        "keywords": "keywords",
        "image": "og:image",
        "meta_time": "article:published_time",
    }.items():
        selectors[name] = (F.when(is_article, f"meta#{meta}"), F.lit("content"))
    site_pages = pages.filter("html IS NOT NULL").join(sites, "source")
    matches = site_pages.withColumn(
        "picked", select_from_html(F.col("html"), list(selectors.values()))
    ).drop("html")
    return matches.selectExpr(
        "*",
        *(f"picked[{index}] AS {name}_found" for index, name in enumerate(selectors)),
    )


def _drop_empty_values(values: Column | str) -> Column:
    return F.array_remove(F.array_compact(values), "")


def _null_if_empty(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def _extract_links(max_links: int) -> Column:
    # An invalid link pattern must only drop that site's links, not fail the job.
    is_valid_pattern = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), "link_pattern"
    ).isNotNull()
    urls = F.transform(
        _drop_empty_values("link_found"),
        lambda href: absolute_url(href, F.col("base_url")),
    )
    matching_urls = F.filter(urls, lambda url: F.regexp_like(url, "link_pattern"))
    return F.when(
        (F.size("link_found") > 0) & is_valid_pattern,
        F.slice(F.array_distinct(matching_urls), 1, max_links),
    )


def _extract_fields() -> dict[str, Column]:
    paragraphs = F.expr(
        "filter(content_found, text -> skip_marker IS NULL OR NOT contains(text, skip_marker))"
    )
    keywords = F.split(F.coalesce(F.get("keywords_found", 0), F.lit("")), ",")
    keywords = F.transform(
        keywords, lambda tag: F.regexp_replace(tag, r"(?U)^\s+|\s+\z", "")
    )
    return {
        "id": F.md5("url"),
        "title": _null_if_empty(F.array_join(_drop_empty_values("title_found"), " ")),
        "description": _null_if_empty(
            F.array_join(_drop_empty_values("description_found"), " ")
        ),
        "content": _null_if_empty(F.array_join(_drop_empty_values(paragraphs), " ")),
        "author": _null_if_empty(F.get("author_found", 0)),
        "category": _null_if_empty(
            F.get("category_found", F.col("category_position") - 1)
        ),
        "tags": _drop_empty_values(
            F.when(F.col("tag_selector").isNull(), keywords).otherwise(
                F.col("tag_found")
            )
        ),
        "image_url": _null_if_empty(F.get("image_found", 0)),
        "crawl_time": F.unix_millis("fetched_at"),
        "element_time": times.extract_timestamp(F.get("time_found", 0)),
        "meta_time": times.extract_timestamp(
            F.get("meta_time_found", 0), (times.ISO_FORMAT,)
        ),
    }


def parse_pages(
    pages: DataFrame, sites: DataFrame, max_links: int = MAX_LINKS_PER_PAGE
) -> DataFrame:
    """Parse each fetched page of a known site into one row: ``links`` for listings, article columns for articles.

    ``time_taken_from`` records whether the publish time came from the site's 'element' or from the 'meta' tag.
    """
    parsed = _with_selector_matches(pages, sites).withColumns(
        {**_extract_fields(), "links": _extract_links(max_links)}
    )
    parsed = parsed.withColumn(
        "publish_time", times.iso_to_millis(F.coalesce("element_time", "meta_time"))
    )
    time_source = "IF(publish_time IS NULL, NULL, IF(element_time IS NULL, 'meta', 'element')) AS time_taken_from"
    return parsed.selectExpr(
        "page_id", "crawl_id", "kind", "links", *ARTICLE, time_source
    )


def explode_article_links(parsed: DataFrame) -> DataFrame:
    """Return one row per link on a listing page, with its 1-based ``position``."""
    links = parsed.select("page_id", "crawl_id", "source", F.posexplode("links"))
    return links.selectExpr(
        "page_id", "col AS url", "crawl_id", "source", "pos + 1 AS position"
    )


def _has_title_and_content() -> Column:
    return F.col("title").isNotNull() & F.col("content").isNotNull()


def extract_articles(parsed: DataFrame) -> DataFrame:
    """Return an article for each parsed page that has both a title and content."""
    return parsed.filter(_has_title_and_content()).select(
        "page_id", "crawl_id", *ARTICLE
    )


def get_crawled_articles(parsed: DataFrame) -> DataFrame:
    """Return the articles a crawl run emits: the first valid fetch of each URL linked from that run's listings."""
    join_keys = ["crawl_id", "source", "url"]
    articles = extract_articles(parsed)
    earliest = articles.groupBy(*join_keys).agg(
        F.min_by(F.struct(*articles.columns), "page_id").alias("row")
    )
    return earliest.join(
        explode_article_links(parsed).select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    ).select("row.*")


def build_run_report(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Count fetched pages, failed fetches, unparsed article pages and articles sent, per crawl run and site."""
    run_keys = ["crawl_id", "source"]
    fetch_counts = pages.groupBy(*run_keys).agg(
        F.expr("count_if(kind = 'listing') AS listing_pages"),
        F.expr("count_if(kind = 'article') AS article_pages"),
        F.expr("count_if(html IS NULL) AS failed_fetches"),
        F.expr("count_if(kind = 'article' AND html IS NOT NULL) AS readable"),
    )
    # Key listings by the URLs they link to and article pages by their own URL, so one pass covers both.
    url = F.explode(F.expr("IF(kind = 'listing', links, array(url))"))
    by_url = (
        parse_pages(pages, sites)
        .withColumn("address", url)
        .groupBy(*run_keys, "address")
    )
    by_url = by_url.agg(
        F.count_if(_has_title_and_content()).alias("found"),
        F.expr("any(kind = 'listing') AS linked"),
    )
    sent_counts = by_url.groupBy(*run_keys).agg(
        F.sum("found").alias("found"), F.expr("count_if(linked AND found > 0) AS sent")
    )
    metrics = (
        "readable - coalesce(found, 0) AS unparsed_pages",
        "coalesce(sent, 0) AS articles_sent",
    )
    return (
        fetch_counts.join(sent_counts, run_keys, "left")
        .selectExpr("*", *metrics)
        .drop("readable", "found", "sent")
    )
