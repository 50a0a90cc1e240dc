"""Term counts, TF-IDF weights and keyword extraction for articles and topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import term_counts, words
from broadsheet.operators.barriers import with_column_barrier
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.ranking import (
    rounded_score_desc,
    collect_in_rank_order,
    top_per_group,
)
from broadsheet.workspace import materialize, materialize_parquet

LABEL_WORDS = 3
LABEL_SEPARATOR = " | "
MIN_KEYWORD_LENGTH = 3


def tokenize_article() -> Column:
    """Tokenize an article's title and content into words."""
    return words(F.concat_ws(" ", "title", "content"))


def _with_tfidf_weight(counts: DataFrame, num_documents: Column) -> DataFrame:
    """Add ``document_count`` and the TF-IDF ``weight`` to per-document (``word``, ``count``) rows."""
    document_frequencies = counts.groupBy("word").agg(
        F.count("*").alias("document_count")
    )
    idf = F.log((num_documents + 1) / (F.col("document_count") + 1))
    return lookup_join(counts, document_frequencies, "word").withColumn(
        "weight", F.col("count") * idf
    )


def compute_article_tfidf(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute the TF-IDF weight of each distinct term in each article, excluding stop words."""
    tokenized = with_column_barrier(articles, "words", F.sort_array(tokenize_article()))
    article_terms = materialize_parquet(
        tokenized.select("id", term_counts("words").alias("runs"))
    )
    counts = (
        article_terms.select("id", F.inline("runs"))
        .toDF("id", "word", "count")
        .join(stop_words, "word", "left_anti")
    )
    tfidf = _with_tfidf_weight(counts, articles.agg(F.count("*")).scalar())
    return tfidf.selectExpr(
        "id", "word AS term", "count AS term_count", "document_count", "weight"
    )


def count_title_words(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the occurrences of each candidate keyword in each topic's titles."""
    tokens = articles.filter("cluster_id IS NOT NULL").select(
        "cluster_id", F.explode(words("title")).alias("word")
    )
    candidates = tokens.filter(F.length("word") >= MIN_KEYWORD_LENGTH).join(
        stop_words, "word", "left_anti"
    )
    return candidates.groupBy("cluster_id", "word").count()


def extract_topic_keywords(
    articles: DataFrame, stop_words: DataFrame, limit: int = LABEL_WORDS
) -> DataFrame:
    """Return each topic's top title ``words`` by descending frequency. Topics with no keywords are omitted."""
    counts = count_title_words(articles, stop_words)
    top_words = top_per_group(counts, ["cluster_id"], [F.desc("count"), "word"], limit)
    return top_words.groupBy("cluster_id").agg(
        collect_in_rank_order("word").alias("words")
    )


def with_keyword_label(
    topics: DataFrame, articles: DataFrame, stop_words: DataFrame, fallback: str
) -> DataFrame:
    """Add each topic's concatenated ``keywords`` and a ``generated_label`` that defaults to the ``fallback`` column."""
    keywords = extract_topic_keywords(articles, stop_words)
    keywords = keywords.select(
        "cluster_id", F.array_join("words", LABEL_SEPARATOR).alias("keywords")
    )
    return topics.join(keywords, "cluster_id", "left").withColumn(
        "generated_label", F.coalesce("keywords", fallback)
    )


def extract_distinctive_words(
    articles: DataFrame, stop_words: DataFrame, limit: int = LABEL_WORDS
) -> DataFrame:
    """Return each topic's top title words by TF-IDF, treating each topic as one document."""
    num_topics = articles.agg(F.count_distinct("cluster_id")).scalar()
    tfidf = _with_tfidf_weight(
        materialize(count_title_words(articles, stop_words)), num_topics
    )
    top_words = top_per_group(
        tfidf, ["cluster_id"], [rounded_score_desc("weight"), "word"], limit
    )
    return top_words.selectExpr(
        "cluster_id", "rank", "word", "count AS occurrences", "weight"
    )
