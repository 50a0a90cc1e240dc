"""Jobs that build the clean table from streamed or archived raw messages and deduplicate articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.times import HOUR_MS
from broadsheet.jobs.ingest import read_validated_stream
from broadsheet.operators import cleaning
from broadsheet.operators.dedup import MAX_FINGERPRINT_DISTANCE
from broadsheet.operators.language import (
    LanguageProfiles,
    count_ngrams,
    train_language_profiles,
    load_profiles,
    with_language,
)
from broadsheet.operators.messages import encode_messages
from broadsheet.sources.logs import open_log
from broadsheet.sources.tables import Table
from broadsheet.streaming import dedup
from broadsheet.streaming.runner import StreamOptions, StreamingQueryGroup

CLEAN_ROW_SCHEMA = {"message_id": "bigint", **schemas.CLEAN_ARTICLE}

_LANGUAGE_EXAMPLE_SCHEMA = {"content": "string", "language": "string"}


def _load_language_profiles(
    spark: SparkSession, language_examples: str
) -> LanguageProfiles:
    table = Table(spark, language_examples)
    if "gram" in (df := table.read()).columns:
        return load_profiles(df)
    return train_language_profiles(
        Table(spark, table.path, _LANGUAGE_EXAMPLE_SCHEMA).read(spread=True)
    )


def build_profiles(
    spark: SparkSession, language_examples: str, profiles_table: str
) -> None:
    """Precompute character n-gram counts per language and overwrite the profiles table.

    Jobs that take ``language_examples`` accept this table in place of labelled articles.
    """
    Table(spark, profiles_table).replace(
        count_ngrams(
            Table(spark, language_examples, _LANGUAGE_EXAMPLE_SCHEMA).read(spread=True)
        )
    )


def detect_languages(
    spark: SparkSession, articles: str, language_examples: str, output: str
) -> None:
    """Write articles with their ``language``, detected using stored profiles or labelled examples."""
    articles_df = Table(spark, articles).read(spread=True)
    Table(spark, output).replace(
        with_language(articles_df, _load_language_profiles(spark, language_examples))
    )


def _finalize_articles(articles: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    return (
        with_language(articles, profiles)
        .withColumn("process_time", F.current_timestamp())
        .select(*CLEAN_ROW_SCHEMA)
    )


def clean(
    spark: SparkSession,
    messages: str,
    language_examples: str,
    clean_table: str,
    outgoing: str,
    quarantine: str,
    stream: StreamOptions,
    min_length: int = cleaning.MIN_CONTENT_LENGTH,
    max_length: int = cleaning.MAX_CONTENT_LENGTH,
) -> None:
    """Validate, clean and deduplicate streamed raw messages into the clean table and an outgoing log.

    ``language_examples`` is a table of stored profiles, or of ``content`` and ``language`` training data. The log is
    fed from the clean table, so each article is cleaned once and both outputs contain the same rows.
    """
    table = Table(spark, clean_table, CLEAN_ROW_SCHEMA)
    with StreamingQueryGroup(spark, stream) as streams:
        articles = cleaning.clean_articles(
            read_validated_stream(streams, messages, quarantine, schemas.ARTICLE)
        )
        publishable = articles.filter(
            cleaning.has_publishable_length(min_length, max_length)
        )
        deduplicated = dedup.deduplicate_by_id(publishable)
        streams.start(
            "table",
            _finalize_articles(
                deduplicated, _load_language_profiles(spark, language_examples)
            ),
            table,
        )
        streams.start_downstream(
            "log", encode_messages(streams.follow(table)), open_log(spark, outgoing)
        )
        streams.run()


def backfill(
    spark: SparkSession,
    raw_table: str,
    clean_table: str,
    refused_table: str,
    language_examples: str | None = None,
    min_length: int = cleaning.MIN_CONTENT_LENGTH,
    max_length: int = cleaning.MAX_CONTENT_LENGTH,
) -> DataFrame:
    """Rebuild the clean table from the raw table, save rejected rows with their verdict, and return counts by verdict.

    Without ``language_examples`` every language is 'unknown'.
    """
    raw = Table(spark, raw_table, schemas.RAW_ARTICLE).read(spread=True)
    validated = cleaning.validate_archive(raw, min_length, max_length)
    profiles = (
        _load_language_profiles(spark, language_examples)
        if language_examples
        else LanguageProfiles.untrained()
    )
    Table(spark, refused_table).replace(validated.filter("verdict != 'accepted'"))
    Table(spark, clean_table).replace(
        _finalize_articles(validated.filter("verdict = 'accepted'"), profiles)
    )
    return validated.groupBy("verdict").count()


def publish(
    spark: SparkSession,
    table: str,
    outgoing: str,
    key: str = "id",
    time: str | None = None,
) -> None:
    """Replay a table as keyed JSON messages to repopulate the log that downstream stages read.

    ``time`` names a column to use as the message timestamp instead of the current time.
    """
    open_log(spark, outgoing).append(
        encode_messages(Table(spark, table).read(spread=True), key, time)
    )


def suppress_repeats(
    spark: SparkSession,
    raw_table: str,
    output: str,
    stream: StreamOptions,
    hours: float = 24,
) -> None:
    """Stream raw articles into a table, deduplicating by id within a window of ``hours``."""
    with StreamingQueryGroup(spark, stream) as streams:
        articles = streams.follow(Table(spark, raw_table, schemas.RAW_ARTICLE))
        deduplicated = dedup.deduplicate_within_window(articles, int(hours * HOUR_MS))
        streams.start("kept", deduplicated, Table(spark, output))
        streams.run()


def drop_near_duplicates(
    spark: SparkSession,
    clean_table: str,
    output: str,
    stream: StreamOptions,
    hours: float = 24,
    max_distance: int = MAX_FINGERPRINT_DISTANCE,
) -> None:
    """Stream clean articles into a table, dropping near-duplicates of articles from the last ``hours``."""
    with StreamingQueryGroup(spark, stream) as streams:
        articles = streams.follow(Table(spark, clean_table, CLEAN_ROW_SCHEMA))
        deduplicated = dedup.drop_near_duplicates(
            articles, max_distance, int(hours * HOUR_MS)
        )
        streams.start("kept", deduplicated, Table(spark, output))
        streams.run()
