"""Clean and validate raw articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import text
from broadsheet.operators.barriers import with_column_barrier
from broadsheet.workspace import materialize_parquet

MIN_CONTENT_LENGTH = 100
MAX_CONTENT_LENGTH = 50_000

# Title labels that mark media-only items with no article text.
BLOCKED_TITLE = "(?i)video:|gallery:|infographic:"


def clean_articles(articles: DataFrame) -> DataFrame:
    """Clean title, description and content, and add the content's ``word_count``. Supports streaming DataFrames."""
    cleaned = with_column_barrier(
        articles, "content", text.clean_article_text(F.col("content"))
    )
    return cleaned.withColumns(
        {
            "title": text.clean_article_text(F.col("title")),
            "description": text.clean_article_text(F.col("description")),
            "word_count": text.word_count("content"),
        }
    )


def has_publishable_length(
    min_length: int = MIN_CONTENT_LENGTH, max_length: int = MAX_CONTENT_LENGTH
) -> Column:
    """Check whether the content length is within the inclusive bounds."""
    return F.length("content").between(min_length, max_length)


def validate_archive(
    messages: DataFrame,
    min_length: int = MIN_CONTENT_LENGTH,
    max_length: int = MAX_CONTENT_LENGTH,
) -> DataFrame:
    """Clean and deduplicate messages, and add a ``verdict``: 'accepted' or the first rejection reason."""
    length = F.length("content")
    reason = (
        F.when(F.col("title").isNull() | F.col("content").isNull(), "incomplete")
        .when(length < min_length, "too_short")
        .when(length > max_length, "too_long")
        .when(F.col("title").rlike(BLOCKED_TITLE), "blocked_title")
    )
    cleaned = materialize_parquet(
        clean_articles(messages)
        .withColumn("verdict", reason)
        .dropDuplicates(["message_id"])
    )
    first_valid = (
        cleaned.filter("verdict IS NULL")
        .groupBy("id")
        .agg(F.min("message_id").alias("message_id"))
    )
    validated = cleaned.join(
        first_valid.selectExpr("message_id", "'accepted' AS passed"),
        "message_id",
        "left",
    )
    return validated.withColumn(
        "verdict", F.expr("coalesce(verdict, passed, 'repeat')")
    ).drop("passed")


def split_sentences(articles: DataFrame) -> DataFrame:
    """Explode each article's content into one row per sentence, with its 1-based ``position``."""
    sentences = articles.select("id", F.posexplode(text.sentences("content")))
    return sentences.selectExpr("id", "pos + 1 AS position", "col AS sentence")
