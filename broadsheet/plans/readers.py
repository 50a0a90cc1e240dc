"""Queries for reader activity, profiles and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.jobs import serve
from broadsheet.operators import recommendations
from broadsheet.operators.recommendations import LIST_LENGTH
from broadsheet.operators.search import fetch_articles
from broadsheet.plans.common import build_single_run_options
from broadsheet.sources.catalog import load, get_table_path
from broadsheet.streaming.history import open_history_table
from broadsheet.workspace import allocate_scratch_dir


def _load_events_and_articles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "reader_events"), load(
        spark, data_dir, "indexed_articles"
    )


def article_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join reader events to the search table, keeping events whose article is no longer indexed."""
    events, articles = _load_events_and_articles(spark, data_dir)
    return fetch_articles(
        events,
        articles.select("id", "url", "title", "source", "cluster_id"),
        "article_id",
    )


def related_articles(
    spark: SparkSession, data_dir: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the most similar articles for each article in the search table."""
    return recommendations.find_related_articles(
        load(spark, data_dir, "indexed_articles"), limit
    )


def reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile vector representing each reader's interests."""
    return recommendations.build_reader_profiles(
        *_load_events_and_articles(spark, data_dir)
    )


def personalized_recommendations(
    spark: SparkSession, data_dir: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the unread articles most similar to each reader's profile."""
    return recommendations.recommend_personalized(
        *_load_events_and_articles(spark, data_dir), limit
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top trending articles to each reader without a profile vector."""
    return recommendations.recommend_cold_start(
        *_load_events_and_articles(spark, data_dir), limit
    )


def stream_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reader events into the history table and return its contents."""
    scratch_dir = allocate_scratch_dir(spark, "histories")
    table = open_history_table(spark, f"{scratch_dir}/histories")
    serve.track_reading(
        spark,
        get_table_path(data_dir, "reader_events"),
        table.path,
        build_single_run_options(scratch_dir),
    )
    return table.read()
