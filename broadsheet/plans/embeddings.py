"""Queries that compute article features: embeddings and TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.jobs import embed
from broadsheet.operators.embedding import truncated_article_text
from broadsheet.operators.messages import decode_messages, get_valid_articles
from broadsheet.operators.terms import compute_article_tfidf
from broadsheet.plans.common import build_single_run_options
from broadsheet.sources.catalog import load, get_table_path
from broadsheet.sources.logs import ParquetLog
from broadsheet.sources.tables import Table
from broadsheet.workspace import allocate_scratch_dir


def embed_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the embedding stream and return each cleaned article's input text and published embedding."""
    scratch_dir = allocate_scratch_dir(spark, "embed")
    log = ParquetLog(spark, f"{scratch_dir}/outgoing")
    embed.embed(
        spark,
        get_table_path(data_dir, "cleaned_articles"),
        log.path,
        build_single_run_options(scratch_dir),
    )
    published = get_valid_articles(
        decode_messages(log.read(), schemas.EMBEDDED_PAYLOAD)
    )
    return published.select(
        "id",
        truncated_article_text().alias("embed_text"),
        "embedding",
        "embedding_model",
    )


def embedding_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream embedding messages into the embedding table and return its contents."""
    scratch_dir = allocate_scratch_dir(spark, "land")
    table = Table(spark, f"{scratch_dir}/embedded", schemas.EMBEDDED_ARTICLE)
    messages_path = get_table_path(data_dir, "embedding_messages")
    embed.land_embeddings(
        spark,
        messages_path,
        table.path,
        f"{scratch_dir}/quarantine",
        build_single_run_options(scratch_dir),
    )
    return table.read()


def reembed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed the latest version of each article and return the new embeddings."""
    table = Table(
        spark, allocate_scratch_dir(spark, "reembed"), schemas.EMBEDDED_ARTICLE
    )
    embed.reembed(spark, get_table_path(data_dir, "embedded_articles"), table.path)
    text_length = F.length(truncated_article_text()).alias("text_length")
    return table.read().select(
        "id", "message_id", text_length, "embedding", "embedding_model"
    )


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each cleaned article."""
    articles = load(spark, data_dir, "cleaned_articles", spread=True)
    return compute_article_tfidf(articles, load(spark, data_dir, "stop_words"))
