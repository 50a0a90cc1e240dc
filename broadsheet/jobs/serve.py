"""Batch serving jobs for search, related articles and recommendations."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.models import EmbeddingModel
from broadsheet.jobs.index import open_search_table
from broadsheet.operators import recommendations
from broadsheet.operators import search as searching
from broadsheet.operators.embedding import embed_or_fail
from broadsheet.operators.keyword_index import KeywordIndex
from broadsheet.operators.vector_index import VectorIndex
from broadsheet.sources.tables import Table
from broadsheet.sources.versions import VersionStore
from broadsheet.streaming.history import (
    HISTORY_SCHEMA,
    build_history_increments,
    open_history_table,
    upsert_histories,
)
from broadsheet.streaming.runner import StreamOptions, StreamingQueryGroup
from broadsheet.workspace import materialize

SEARCH_MODES = ("fuzzy", "keyword", "semantic", "hybrid")

logger = logging.getLogger(__name__)


def _open_index(
    spark: SparkSession, index_cls: type, path: str | None, search_table: str
) -> KeywordIndex | VectorIndex | None:
    """Load the index at ``path``, if given, and log a warning if it is older than the search table."""
    if not path:
        return None
    if (
        VersionStore(spark, path).committed_at()
        < VersionStore(spark, search_table).committed_at()
    ):
        logger.warning(
            "The index at %s is older than the search table; run synchronize-indexes.",
            path,
        )
    return index_cls.load(spark, path)


def search(
    spark: SparkSession,
    requests: str,
    search_table: str,
    output: str,
    mode: str = "fuzzy",
    keyword_index: str | None = None,
    vector_index: str | None = None,
    model: str | EmbeddingModel | None = None,
) -> None:
    """Run a table of search requests in 'fuzzy', 'keyword', 'semantic' or 'hybrid' mode and write highlighted hits.

    Uses stored indexes if given; otherwise scans the search table. If ``model`` is set, query embeddings are
    computed from the query text. It must be the same model that embedded the articles.
    """
    if mode not in SEARCH_MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose one of {SEARCH_MODES}.")
    articles = open_search_table(spark, search_table).read(spread=True)
    requests_df = Table(spark, requests, schemas.SEARCH_REQUEST).read()
    if model is not None:
        requests_df = materialize(
            embed_or_fail(requests_df, F.col("query_text"), model)
        )
    paged_requests = searching.with_paging(requests_df, articles.count())
    corpus = _open_index(spark, VectorIndex, vector_index, search_table) or articles
    if mode == "semantic":
        ranking = searching.rank_by_vector(paged_requests, corpus)
    else:
        inverted_index = _open_index(
            spark, KeywordIndex, keyword_index, search_table
        ) or KeywordIndex.of(articles)
        if mode == "hybrid":
            ranking = searching.rank_hybrid(paged_requests, inverted_index, corpus)
        else:
            ranking = searching.rank_by_keywords(
                paged_requests, inverted_index, fuzzy=mode == "fuzzy"
            )
    hits = searching.filter_to_requested_page(ranking, paged_requests)
    Table(spark, output).replace(
        searching.highlight(
            hits, requests_df, articles.drop("embedding", "last_message_id")
        )
    )


def relate(
    spark: SparkSession,
    search_table: str,
    output: str,
    limit: int = recommendations.LIST_LENGTH,
    vector_index: str | None = None,
) -> None:
    """Write the related articles for every article in the search table."""
    articles = open_search_table(spark, search_table).read()
    index = _open_index(spark, VectorIndex, vector_index, search_table)
    Table(spark, output).replace(
        recommendations.find_related_articles(articles, limit, index)
    )


def track_reading(
    spark: SparkSession, events: str, histories: str, stream: StreamOptions
) -> None:
    """Update the reading history table from the stream of reader events, with one upsert per trigger."""
    table = open_history_table(spark, histories)
    table.create()
    with StreamingQueryGroup(spark, stream) as streams:
        staging_table = streams.staging("increments", HISTORY_SCHEMA)
        events_df = streams.follow(Table(spark, events, schemas.READER_EVENT))
        streams.start("histories", build_history_increments(events_df), staging_table)
        streams.run(
            upkeep=lambda: table.take_in(
                staging_table, functools.partial(upsert_histories, table)
            )
        )


def recommend(
    spark: SparkSession,
    histories: str,
    search_table: str,
    output: str,
    limit: int = recommendations.LIST_LENGTH,
    vector_index: str | None = None,
) -> None:
    """Write personalized recommendations for each user, falling back to trending articles for cold-start users.

    ``histories`` is any table with ``user_id`` and ``article_id``, such as the reading histories or the raw events.
    """
    histories_df = Table(
        spark, histories, {"user_id": "string", "article_id": "string"}
    ).read()
    articles = open_search_table(spark, search_table).read()
    index = _open_index(spark, VectorIndex, vector_index, search_table)
    personalized = recommendations.recommend_personalized(
        histories_df, articles, limit, index
    ).withColumn("basis", F.lit("interests"))
    cold_start = recommendations.recommend_cold_start(
        histories_df, articles, limit
    ).withColumn("basis", F.lit("trending"))
    Table(spark, output).replace(
        personalized.unionByName(cold_start, allowMissingColumns=True)
    )
