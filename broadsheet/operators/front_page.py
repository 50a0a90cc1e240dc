"""Build the lists and records served to readers from one row per topic (``trends.get_trending_topics``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators import spikes, windows
from broadsheet.operators.ranking import (
    collect_in_rank_order,
    rank_all,
    top_overall,
    top_per_group,
)
from broadsheet.operators.terms import with_keyword_label
from broadsheet.operators.trends import (
    DEFAULT_RULES,
    TrendRules,
    trend_sort_order,
    get_trending_topics,
)

LIST_LENGTH = 20
MAX_LIST_LENGTH = 100
BREAKING_LIST_LENGTH = 10
BREAKING_VELOCITY = 5.0
TOPICS_PER_CATEGORY = 5
ARTICLES_PER_TOPIC = 10
UNCATEGORISED = "other"

SERVED_TOPIC_COLUMNS = (
    "cluster_id",
    "window_start",
    "article_count",
    "source_count",
    "sources",
    "title",
    "generated_label",
    "category",
    "image_url",
    "earliest_publish",
    "latest_publish",
    "velocity",
    "trending_score",
    "is_spike",
)


def with_spike_flag(
    topics: DataFrame, articles: DataFrame, window_minutes: int = windows.WINDOW_MINUTES
) -> DataFrame:
    """Add ``is_spike``: whether the topic spiked in a tumbling window that overlaps its peak window."""
    spiking = spikes.with_z_score(
        windows.compute_coverage_series(articles, window_minutes)
    ).filter("is_spike")
    spiking = spiking.groupBy("cluster_id").agg(
        F.collect_list(F.unix_seconds("window_start")).alias("spikes")
    )
    overlaps = f"exists(spikes, start -> abs(start - unix_seconds(window_start)) < {60 * window_minutes})"
    flagged = topics.join(spiking, "cluster_id", "left").withColumn(
        "is_spike", F.expr(f"coalesce({overlaps}, false)")
    )
    return flagged.drop("spikes")


def build_served_topics(
    articles: DataFrame, stop_words: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return all trending topics with their label, spike flag and overall ``rank``."""
    topics = with_spike_flag(
        get_trending_topics(articles, rules), articles, rules.window_minutes
    )
    labelled = with_keyword_label(topics, articles, stop_words, fallback="title")
    return rank_all(labelled.select(*SERVED_TOPIC_COLUMNS), [], trend_sort_order())


def get_top_topics(
    topics: DataFrame, limit: int = LIST_LENGTH, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` topics, capped at ``MAX_LIST_LENGTH``."""
    return top_overall(
        topics, trend_sort_order(), min(limit, MAX_LIST_LENGTH), rank_col
    )


def get_top_topics_per_category(
    topics: DataFrame, limit: int = TOPICS_PER_CATEGORY
) -> DataFrame:
    """Return the top topics in each category, including the null category, with their ``category_rank``."""
    return top_per_group(
        topics, ["category"], trend_sort_order(), limit, "category_rank"
    )


def build_filtered_lists(topics: DataFrame, limit: int = LIST_LENGTH) -> DataFrame:
    """Build a ranked topic list for each available ``category_filter``. The empty string means no filter."""
    exploded = topics.withColumn(
        "category_filter",
        F.explode(F.expr("array_distinct(array('', nvl(category, '')))")),
    )
    return top_per_group(
        exploded, ["category_filter"], trend_sort_order(), min(limit, MAX_LIST_LENGTH)
    )


def get_breaking_topics(
    flagged_topics: DataFrame, limit: int = BREAKING_LIST_LENGTH
) -> DataFrame:
    """Return the top topics that are spiking or have a velocity of at least ``BREAKING_VELOCITY``."""
    breaking = flagged_topics.filter(
        F.col("is_spike") | (F.col("velocity") >= BREAKING_VELOCITY)
    )
    return get_top_topics(breaking, limit).withColumn("is_breaking", F.lit(True))


def build_category_sections(
    topics: DataFrame, limit: int = TOPICS_PER_CATEGORY
) -> DataFrame:
    """Build the front page sections by grouping the top ``MAX_LIST_LENGTH`` topics by category."""
    top_topics = get_top_topics(topics, MAX_LIST_LENGTH, "overall_rank").fillna(
        {"category": UNCATEGORISED}
    )
    return get_top_topics_per_category(top_topics, limit)


def get_latest_articles_per_topic(
    articles: DataFrame, limit: int = ARTICLES_PER_TOPIC
) -> DataFrame:
    """Return each topic's most recently published articles, ranked with null publish times last."""
    newest_first = [F.desc_nulls_last("publish_time"), "id"]
    return top_per_group(
        articles.filter("cluster_id IS NOT NULL"), ["cluster_id"], newest_first, limit
    )


def with_latest_articles(
    topics: DataFrame, articles: DataFrame, limit: int = ARTICLES_PER_TOPIC
) -> DataFrame:
    """Add each topic's latest articles as a nested ``articles`` array."""
    nested = collect_in_rank_order(F.struct("id", "title", "publish_time")).alias(
        "articles"
    )
    enriched = topics.join(
        get_latest_articles_per_topic(articles, limit)
        .groupBy("cluster_id")
        .agg(nested),
        "cluster_id",
        "left",
    )
    return enriched.withColumn("articles", F.coalesce("articles", F.array()))
