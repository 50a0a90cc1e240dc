"""Queries over crawled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.jobs import ingest
from broadsheet.operators import extraction
from broadsheet.sources.catalog import load, get_table_path
from broadsheet.workspace import allocate_scratch_dir


def _load_parsed_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    pages = load(spark, data_dir, "crawl_pages", spread=True).filter(
        F.col("kind") == kind
    )
    return extraction.parse_pages(pages, load(spark, data_dir, "news_sites"))


def crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return articles linked from a listing page in the same crawl run, deduplicated by URL."""
    pages_path = get_table_path(data_dir, "crawl_pages")
    sites_path = get_table_path(data_dir, "news_sites")
    return ingest.send_crawled_articles(
        spark, pages_path, sites_path, allocate_scratch_dir(spark, "raw-messages")
    )


def extract_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article links to crawl next from each listing page, in page order."""
    return extraction.explode_article_links(
        _load_parsed_pages(spark, data_dir, "listing")
    )


def extract_article_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text fields and metadata from each article page that has a title and content."""
    return extraction.extract_articles(
        _load_parsed_pages(spark, data_dir, "article")
    ).select(
        "page_id",
        "id",
        "url",
        "source",
        "title",
        "description",
        "content",
        "author",
        "category",
        "tags",
        "image_url",
    )


def parse_publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article page's publish time in epoch milliseconds and where on the page it was found."""
    parsed = _load_parsed_pages(spark, data_dir, "article")
    return parsed.selectExpr(
        "page_id", "source", "publish_time", "time_taken_from AS taken_from"
    )


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetched, failed and sent counts per crawl run and site. Many unparsed pages suggest broken site rules."""
    return extraction.build_run_report(
        load(spark, data_dir, "crawl_pages", spread=True),
        load(spark, data_dir, "news_sites"),
    )
