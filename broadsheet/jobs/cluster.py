"""Jobs that cluster recent articles into topics and enrich streamed articles with their topic."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.times import instant_ms
from broadsheet.jobs.ingest import read_validated_stream
from broadsheet.operators import clustering
from broadsheet.operators.topics import (
    index_topics,
    get_latest_topic_assignments,
    assign_nearest_topics,
    compute_topic_centroids,
    compute_topic_statistics,
)
from broadsheet.operators.vector_index import VectorIndex
from broadsheet.session import get_shuffle_partitions
from broadsheet.sources.stop_words import read_stop_words
from broadsheet.sources.tables import Table
from broadsheet.streaming.runner import StreamOptions, StreamingQueryGroup
from broadsheet.workspace import materialize, materialize_bucketed

logger = logging.getLogger(__name__)


def cluster(
    spark: SparkSession,
    embedding_table: str,
    clustered_table: str,
    statistics_table: str,
    clean_tables: Sequence[str] = (),
    stop_words: str | None = None,
    now: str | None = None,
    hours: float = clustering.RECENT_HOURS,
    clusters: int | None = None,
    algorithm: str = clustering.DEFAULT_ALGORITHM,
    max_iterations: int = clustering.MAX_ITERATIONS,
) -> str | None:
    """Cluster recent articles into topics and overwrite the clustered and statistics tables.

    Uses recent embeddings if available, falling back to TF-IDF features from the first of ``clean_tables`` with
    recent articles. Returns 'embedding' or 'tfidf' accordingly, or None if there are too few articles to cluster, in
    which case nothing is written.
    """
    now_ms = instant_ms(now)

    def filter_recent(df: DataFrame) -> DataFrame:
        return clustering.filter_recent_articles(df, now_ms, hours)

    def build_embedding_features(df: DataFrame) -> DataFrame:
        return clustering.embedding_features(filter_recent(df)).drop("embedding")

    feature_type = "embedding"
    articles = _read_rows_or_none(
        Table(spark, embedding_table, schemas.EMBEDDED_ARTICLE),
        build_embedding_features,
    )
    for path in clean_tables:
        if (
            articles is None
            and (
                clean_articles := _read_rows_or_none(
                    Table(spark, path, schemas.CLEAN_ARTICLE), filter_recent
                )
            )
            is not None
        ):
            feature_type = "tfidf"
            articles = clustering.word_features(
                clean_articles, read_stop_words(spark, stop_words)
            )
    if (
        articles is None
        or (article_count := articles.count()) < clustering.MIN_ARTICLES
    ):
        logger.warning(
            "Under %d recent articles to cluster; the earlier topics stay.",
            clustering.MIN_ARTICLES,
        )
        return None
    clustered = clustering.assign_clusters(
        articles, clusters, algorithm, max_iterations, article_count
    )
    Table(spark, clustered_table).replace(clustered.drop("k"))
    summarize(spark, clustered_table, statistics_table)
    return feature_type


def _read_rows_or_none(
    table: Table, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame | None:
    """Read and transform a table, returning None if the result is empty or the table is missing or unreadable."""
    try:
        df = materialize(transform(table.read()))
    except FileNotFoundError:
        logger.info("There is no table at %s.", table.path)
        return None
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        logger.warning("The table at %s cannot be read.", table.path, exc_info=True)
        return None
    return None if df.isEmpty() else df


def summarize(spark: SparkSession, clustered_table: str, statistics_table: str) -> None:
    """Overwrite the statistics table with per-topic statistics from the clustered table."""
    articles = Table(spark, clustered_table, schemas.CLUSTERED_ARTICLE).read()
    Table(spark, statistics_table).replace(compute_topic_statistics(articles))


def build_topic_index(spark: SparkSession, search_table: str, output: str) -> None:
    """Build and store a vector index of the search table's topic centroids."""
    index_topics(
        compute_topic_centroids(
            Table(spark, search_table, schemas.INDEXED_ARTICLE).read()
        ),
        output,
    )


def assign_topics(
    spark: SparkSession, embedding_table: str, topic_index: str, output: str
) -> None:
    """Look up each embedded article's nearest topic in a stored index and write it, if it is similar enough."""
    articles = (
        Table(spark, embedding_table, schemas.EMBEDDED_ARTICLE)
        .read()
        .select("message_id", "id", "embedding")
    )
    Table(spark, output).replace(
        assign_nearest_topics(
            articles, VectorIndex.load(spark, topic_index), key="message_id"
        )
    )


def attach_topics(
    spark: SparkSession,
    messages: str,
    clustered_table: str,
    output: str,
    quarantine: str,
    stream: StreamOptions,
) -> None:
    """Join streamed articles to their latest topic and append them to the table that feeds the trend streams.

    Topic assignments are bucketed by id so that only the articles are shuffled. Whenever a batch job writes the
    clustered table, the stream restarts from its checkpoint with the new assignments. An article's ``event_time`` is
    the arrival time of its message.
    """
    clustered = Table(spark, clustered_table, schemas.CLUSTERED_ARTICLE)
    needs_refresh = True
    while needs_refresh:
        version = clustered.versions.newest()
        topics = materialize_bucketed(
            get_latest_topic_assignments(clustered.read()),
            "id",
            get_shuffle_partitions(spark),
        )
        with StreamingQueryGroup(spark, stream) as streams:
            articles = read_validated_stream(
                streams, messages, quarantine, schemas.EMBEDDED_PAYLOAD, "arrived_at"
            )
            articles = articles.withColumn("event_time", F.col("arrived_at"))
            enriched = (
                articles.drop("cluster_id")
                .join(topics, "id", "left")
                .select(*schemas.CLUSTERED_ARTICLE)
            )
            streams.start("table", enriched, Table(spark, output))
            needs_refresh = streams.run(
                until=lambda loaded_version=version: clustered.versions.newest()
                != loaded_version
            )
