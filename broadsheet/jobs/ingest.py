"""Ingestion jobs that extract articles from fetched pages, then validate and archive their messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.operators import extraction
from broadsheet.operators.messages import (
    decode_messages,
    encode_messages,
    get_rejected_messages,
    get_valid_articles,
)
from broadsheet.sources.logs import ParquetLog, open_log
from broadsheet.sources.raw_zone import RawZone
from broadsheet.sources.tables import Table
from broadsheet.streaming.runner import StreamOptions, StreamingQueryGroup
from broadsheet.workspace import materialize

logger = logging.getLogger(__name__)


def send_crawled_articles(
    spark: SparkSession, pages: str, sites: str, outgoing: str
) -> DataFrame:
    """Extract articles from fetched pages, publish them as messages keyed by id, and return the articles.

    Messages already in a ``ParquetLog`` are skipped, so the job is idempotent for that log type.
    """
    fetched_pages = Table(spark, pages, schemas.FETCHED_PAGE).read(spread=True)
    rules = Table(spark, sites, schemas.SITE_RULES).read()
    for source, rule, selector in extraction.unsupported_rules(rules).toLocalIterator():
        logger.warning(
            "The %s of %s is not supported and finds nothing: %s",
            rule,
            source,
            selector,
        )
    parsed_pages = materialize(extraction.parse_pages(fetched_pages, rules))
    articles = materialize(extraction.get_crawled_articles(parsed_pages))
    messages = encode_messages(
        articles.select(F.col("page_id").alias("message_id"), *schemas.ARTICLE)
    )
    log = open_log(spark, outgoing)
    if isinstance(log, ParquetLog):
        min_page_id, max_page_id = articles.agg(
            F.min("page_id"), F.max("page_id")
        ).first()
        existing_messages = log.read().filter(
            F.col("message_id").between(min_page_id, max_page_id)
        )
        messages = messages.join(
            existing_messages, ["message_id", "message_key"], "left_anti"
        )
    log.append(messages)
    return articles


def crawl(spark: SparkSession, pages: str, sites: str, outgoing: str) -> DataFrame:
    """Convert fetched pages to raw article messages using per-site rules, and return article counts per source."""
    articles = send_crawled_articles(spark, pages, sites, outgoing)
    return articles.groupBy("source").agg(F.count("*").alias("articles_sent"))


def read_validated_stream(
    streams: StreamingQueryGroup,
    messages: str,
    quarantine: str,
    schema: schemas.Schema,
    *message_columns: str,
) -> DataFrame:
    """Return a stream of valid articles from a message log, and start a query that quarantines invalid messages."""
    decoded = decode_messages(
        open_log(streams.spark, messages).read_stream(streams.options.batch_size),
        schema,
    )
    streams.start(
        "quarantine", get_rejected_messages(decoded), Table(streams.spark, quarantine)
    )
    return get_valid_articles(decoded, *message_columns)


def validate(
    spark: SparkSession,
    messages: str,
    raw_table: str,
    quarantine: str,
    stream: StreamOptions,
) -> None:
    """Parse streamed raw messages, append valid ones to the raw table, and quarantine the rest with a reason."""
    with StreamingQueryGroup(spark, stream) as streams:
        articles = read_validated_stream(streams, messages, quarantine, schemas.ARTICLE)
        streams.start("articles", articles, Table(spark, raw_table))
        streams.run()


def archive(
    spark: SparkSession,
    messages: str,
    raw_zone: str,
    quarantine: str,
    stream: StreamOptions,
) -> None:
    """Archive uncleaned raw messages as JSON Lines, partitioned by source and UTC crawl date."""
    with StreamingQueryGroup(spark, stream, default_interval_seconds=60) as streams:
        articles = read_validated_stream(streams, messages, quarantine, schemas.ARTICLE)
        streams.start("archive", articles, RawZone(spark, raw_zone))
        streams.run()
