"""End-to-end pipeline from raw messages to the search table, plus a job to rebuild the search table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.models import DEFAULT_MODEL, EmbeddingModel
from broadsheet.jobs import clean, cluster, embed, index, trending
from broadsheet.operators.documents import DOCUMENT, update_column
from broadsheet.operators.topics import get_latest_topic_assignments
from broadsheet.operators.trends import TRENDING_WINDOW_SCHEMA
from broadsheet.sources import catalog
from broadsheet.sources.logs import open_log
from broadsheet.sources.tables import Table
from broadsheet.streaming.runner import StreamOptions

STAGES = ("clean", "embed", "land", "cluster", "trend", "index", "annotate")


def run_chain(
    spark: SparkSession,
    messages: str,
    language_examples: str,
    lake: str,
    now: str | None = None,
    model: str | EmbeddingModel = DEFAULT_MODEL,
    stages: Sequence[str] = STAGES,
    batch_size: int | None = None,
) -> None:
    """Clean, embed, cluster, score and index all available messages, writing every table under ``lake``.

    Each stage reads upstream output. Streaming stages resume from their checkpoints and batch stages overwrite
    their output, so the pipeline can be rerun after an interruption at any point, or for a subset of ``stages``.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}."
        )

    def get_path(name: str) -> str:
        return catalog.get_table_path(lake, name)

    def make_options(stage: str) -> StreamOptions:
        return StreamOptions(
            f"{lake}/checkpoints/{stage}", once=True, batch_size=batch_size
        )

    cleaned_log = get_path("cleaned_messages")
    embedding_log = get_path("embedding_messages")
    clean_table = get_path("cleaned_articles")
    embedding_table = get_path("embedded_articles")
    clustered_table = get_path("clustered_articles")
    if "clean" in stages:
        clean.clean(
            spark,
            messages,
            language_examples,
            clean_table,
            cleaned_log,
            get_path("raw_quarantine"),
            make_options("clean"),
        )
    if "embed" in stages:
        embed.embed(
            spark,
            cleaned_log,
            embedding_log,
            make_options("embed"),
            from_log=True,
            model=model,
        )
    if "land" in stages:
        embed.land_embeddings(
            spark,
            embedding_log,
            embedding_table,
            get_path("embedding_quarantine"),
            make_options("land"),
        )
    if "cluster" in stages:
        cluster.cluster(
            spark,
            embedding_table,
            clustered_table,
            get_path("cluster_statistics"),
            [clean_table],
            now=now,
        )
    has_topics = Table(spark, clustered_table).exists()
    if "trend" in stages and has_topics:
        trending.trending(spark, clustered_table, get_path("trending_windows"))
    if "index" in stages:
        index.index(
            spark,
            embedding_log,
            get_path("indexed_articles"),
            get_path("index_rejections"),
            make_options("index"),
        )
    if "annotate" in stages and has_topics:
        annotate(
            spark,
            clustered_table,
            get_path("trending_windows"),
            get_path("indexed_articles"),
        )


def rebuild_search(
    spark: SparkSession,
    cleaned_log: str,
    embedding_log: str,
    search_table: str,
    rejected_table: str,
    embed_checkpoint: str,
    index_checkpoint: str,
    model: str | EmbeddingModel = DEFAULT_MODEL,
    batch_size: int | None = None,
) -> dict[str, int]:
    """Rebuild the search table from the cleaned log via the embedding log, and return the row count of each.

    A stage with a new checkpoint reads its log from the start; one with an existing checkpoint resumes. Re-embedding
    from the start requires a new embedding log. Replaying already indexed messages is a no-op.
    Articles are embedded without truncation so that all of their content is searchable.
    """
    embed_options = StreamOptions(embed_checkpoint, once=True, batch_size=batch_size)
    embed.embed(
        spark,
        cleaned_log,
        embedding_log,
        embed_options,
        from_log=True,
        model=model,
        omit_zero_vectors=True,
        whole_content=True,
    )
    index_options = StreamOptions(index_checkpoint, once=True, batch_size=batch_size)
    return {
        "documents": index.index(
            spark, embedding_log, search_table, rejected_table, index_options
        ),
        "cleaned_messages": open_log(spark, cleaned_log).read().count(),
        "embedding_messages": open_log(spark, embedding_log).read().count(),
    }


def annotate(
    spark: SparkSession, clustered_table: str, trending_table: str, search_table: str
) -> None:
    """Update each search document with its topic from the latest clustering run and that topic's peak trending score.

    Cluster ids are not stable across runs, so both columns are set to null for articles outside the latest run.
    """
    clustered = Table(spark, clustered_table, schemas.CLUSTERED_ARTICLE).read()
    windows = Table(spark, trending_table, TRENDING_WINDOW_SCHEMA).read()
    scores = windows.groupBy("cluster_id").agg(
        F.max("trending_score").alias("trending_score")
    )

    def annotate_documents(existing: DataFrame) -> DataFrame:
        unannotated = schemas.conform_to_schema(
            existing.drop("cluster_id", "trending_score"), DOCUMENT
        )
        with_topics = update_column(
            unannotated, get_latest_topic_assignments(clustered), "id", "cluster_id"
        )
        return update_column(with_topics, scores, "cluster_id", "trending_score")

    index.open_search_table(spark, search_table).rewrite(
        annotate_documents, time_ms=F.col("crawl_time")
    )
