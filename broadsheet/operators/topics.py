"""Statistics, membership validation, article assignment and merging for topic clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.functions.times import HOUR_MS
from broadsheet.operators import neighbours
from broadsheet.operators.centroids import mean_vectors
from broadsheet.operators.clustering import with_centroid_distance
from broadsheet.operators.components import (
    connected_components,
    spanning_edges,
    with_component,
)
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.matching import hash_word_set, build_word_set_matcher
from broadsheet.operators.radius import find_edges_within_angle, match_within_distance
from broadsheet.operators.terms import extract_topic_keywords
from broadsheet.operators.vector_index import VectorIndex
from broadsheet.workspace import materialize, materialize_parquet

MAX_MEMBER_DISTANCE = 0.5
MIN_TOPIC_SIZE = 3
MERGE_SIMILARITY = 0.8
MERGE_KEYWORDS = 10
SIMILAR_IN_TOPIC_LIMIT = 5

TOPIC_STATISTICS_SCHEMA = {
    "cluster_id": "bigint",
    "cluster_size": "bigint",
    "sources": "array<string>",
    "source_diversity": "bigint",
    "earliest_publish": "bigint",
    "latest_publish": "bigint",
    "cluster_label": "string",
}


def get_latest_topic_assignments(articles: DataFrame) -> DataFrame:
    """Return the latest non-null ``cluster_id`` for each article ``id``."""
    latest_cluster_id = F.max_by(
        "cluster_id", F.coalesce("message_id", F.lit(0))
    ).alias("cluster_id")
    return (
        articles.filter("cluster_id IS NOT NULL").groupBy("id").agg(latest_cluster_id)
    )


def compute_topic_statistics(articles: DataFrame) -> DataFrame:
    """Compute each topic's size, sources, publish time range and label (its first crawled non-empty title)."""
    first_title = F.min(F.struct(F.col("title") == "", "crawl_time", "title"))["title"]
    grouped = articles.filter("cluster_id IS NOT NULL").groupBy("cluster_id")
    return grouped.agg(
        F.count("*").alias("cluster_size"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.size(F.collect_set("source")).cast("bigint").alias("source_diversity"),
        F.min("publish_time").alias("earliest_publish"),
        F.max("publish_time").alias("latest_publish"),
        first_title.alias("cluster_label"),
    )


def get_topic_titles(articles: DataFrame) -> DataFrame:
    """Return one row of statistics per topic and title, since an array of titles per topic would be unbounded."""
    grouped = articles.filter("cluster_id IS NOT NULL").groupBy("cluster_id", "title")
    return grouped.agg(
        F.count("*").alias("title_count"),
        F.count_distinct("source").alias("source_count"),
        F.min("crawl_time").alias("first_crawl"),
    )


def score_topic_quality(topic_stats: DataFrame) -> DataFrame:
    """Score each topic as article count * source count / (publish time span in hours + 1)."""
    metrics = topic_stats.selectExpr(
        "cluster_id",
        "cluster_size",
        "source_diversity AS source_count",
        "latest_publish - earliest_publish AS time_span_ms",
    )
    return metrics.withColumn(
        "quality_score",
        F.expr(f"cluster_size * source_count / (time_span_ms / {HOUR_MS} + 1)"),
    )


def compute_topic_centroids(articles: DataFrame) -> DataFrame:
    """Compute the ``mean`` of each topic's valid embeddings."""
    return mean_vectors(
        articles.filter(vectors.is_valid_vector("embedding")), "cluster_id"
    )


def index_topics(centroids: DataFrame, path: str) -> VectorIndex:
    """Build and store a vector index of the topics' centroids."""
    members = materialize(
        centroids.selectExpr("cluster_id AS member", "mean AS vector")
    )
    return VectorIndex.build(members, path, metric=neighbours.negated_distance)


def assign_nearest_topics(
    articles: DataFrame,
    topics: DataFrame | VectorIndex,
    key: str,
    max_distance: float = MAX_MEMBER_DISTANCE,
) -> DataFrame:
    """Replace ``embedding`` with the nearest topic's ``cluster_id`` and ``distance``, null beyond ``max_distance``.

    The search is exact for a DataFrame of centroids and approximate for an index built by ``index_topics``.
    """
    valid_articles = articles.filter(vectors.is_valid_vector("embedding"))
    probes = valid_articles.selectExpr(
        f"{key} AS probe", "embedding AS vector", "1 AS depth"
    )
    if isinstance(topics, VectorIndex):
        candidates = topics.match(probes, metric=neighbours.negated_distance)
    else:
        members = materialize_parquet(
            topics.selectExpr("cluster_id AS member", "mean AS vector"), "zstd"
        )
        candidates = match_within_distance(probes, members, max_distance)
    nearest = neighbours.rank_candidates(candidates, 1)
    nearest = nearest.selectExpr(
        f"probe AS {key}", "member AS cluster_id", "round(abs(score), 9) AS distance"
    )
    return articles.drop("embedding").join(
        nearest.filter(F.col("distance") <= max_distance), key, "left"
    )


def validate_membership(
    articles: DataFrame,
    max_distance: float = MAX_MEMBER_DISTANCE,
    min_size: int = MIN_TOPIC_SIZE,
) -> DataFrame:
    """Return each clustered article's ``distance`` to its topic centroid and its membership status (``verdict``)."""
    valid_embedding = F.when(
        vectors.is_valid_vector("embedding"), F.col("embedding")
    ).alias("embedding")
    distances = with_centroid_distance(
        articles.filter("cluster_id IS NOT NULL").select(
            "id", "cluster_id", valid_embedding
        )
    )
    distances = materialize(
        distances.select("id", "cluster_id", F.round("distance", 9).alias("distance"))
    )
    inlier_counts = (
        distances.filter(F.col("distance") <= max_distance)
        .groupBy("cluster_id")
        .count()
    )
    verdict = (
        F.when(F.col("distance").isNull(), "no_vector")
        .when(F.col("distance") > max_distance, "too_far")
        .when(F.col("count") < min_size, "small_cluster")
        .otherwise("member")
    )
    return lookup_join(distances, inlier_counts, "cluster_id", "left").select(
        *distances.columns, verdict.alias("verdict")
    )


def similar_in_topic(
    articles: DataFrame, limit: int = SIMILAR_IN_TOPIC_LIMIT
) -> DataFrame:
    """For each article, find the ``limit`` most similar other articles in the same topic by exact search."""
    valid_articles = articles.filter(
        F.col("cluster_id").isNotNull() & vectors.is_valid_vector("embedding")
    )
    probes = valid_articles.selectExpr(
        "cluster_id AS cell",
        "id AS probe",
        "embedding AS vector",
        f"{limit + 1} AS depth",
    )
    members = valid_articles.selectExpr(
        "cluster_id AS cell", "id AS member", "embedding AS vector"
    )
    top_matches = neighbours.rank_candidates(
        neighbours.match_in_tiles(probes, members).filter("probe != member"), limit
    )
    return top_matches.join(
        articles.selectExpr("id AS member", "title"), "member"
    ).selectExpr(
        "probe AS id",
        "rank",
        "member AS similar_id",
        "title AS similar_title",
        "score AS similarity",
    )


def merge_by_centroid(
    articles: DataFrame, min_cosine: float = MERGE_SIMILARITY
) -> DataFrame:
    """Transitively merge topics with similar centroids into the smallest id of each connected component."""
    centroids = materialize_parquet(
        compute_topic_centroids(articles).filter(vectors.is_nonzero("mean")), "zstd"
    )
    edges = find_edges_within_angle(
        centroids.selectExpr("cluster_id AS member", "mean AS vector"), min_cosine
    )
    components = connected_components(spanning_edges(edges))
    return _merge_components(
        _compute_topic_sizes(articles).withColumn("key", F.col("cluster_id")),
        components,
    )


def merge_by_keywords(
    articles: DataFrame,
    stop_words: DataFrame,
    threshold: float = MERGE_SIMILARITY,
    num_keywords: int = MERGE_KEYWORDS,
) -> DataFrame:
    """Transitively merge topics with similar keyword sets into the smallest id of each connected component."""
    topics = _compute_topic_sizes(articles).join(
        extract_topic_keywords(articles, stop_words, num_keywords), "cluster_id", "left"
    )
    singleton_key = F.when(
        F.col("words").isNull(),
        F.concat(F.lit(" "), F.col("cluster_id").cast("string")),
    )
    topics = materialize(
        topics.withColumn("words", F.sort_array("words")).withColumn(
            "key", hash_word_set("words", singleton_key)
        )
    )
    keyword_sets = topics.filter("words IS NOT NULL").select("key", "words").distinct()
    return _merge_components(
        topics, build_word_set_matcher(keyword_sets, threshold).components()
    )


def _compute_topic_sizes(articles: DataFrame) -> DataFrame:
    return articles.filter("cluster_id IS NOT NULL").groupBy("cluster_id").count()


def _merge_components(topics: DataFrame, components: DataFrame) -> DataFrame:
    """Map each topic to its component's smallest topic id, topic count and article count."""
    topic_components = with_component(topics, components)
    component_stats = topic_components.groupBy("component").agg(
        F.min("cluster_id").alias("merged_id"),
        F.count("*").alias("merged_clusters"),
        F.sum("count").alias("merged_articles"),
    )
    return lookup_join(
        topic_components.select("cluster_id", "component"), component_stats, "component"
    ).drop("component")
