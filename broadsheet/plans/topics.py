"""Queries for topic clustering, labelling, validation and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions.times import instant_ms
from broadsheet.jobs import cluster
from broadsheet.operators import clustering, terms, topics
from broadsheet.plans.common import AS_OF, build_single_run_options
from broadsheet.sources.catalog import load, get_table_path
from broadsheet.sources.tables import Table
from broadsheet.workspace import materialize, allocate_scratch_dir

KMEANS_CLUSTERS = 20


def _run_clustering(
    spark: SparkSession, folder: str, embedding_table: str, **settings
) -> DataFrame:
    """Run the clustering job and return its articles with topic statistics and the feature type in ``features``."""
    articles_table = Table(spark, f"{folder}/clustered", schemas.CLUSTERED_ARTICLE)
    stats_table = Table(spark, f"{folder}/statistics", topics.TOPIC_STATISTICS_SCHEMA)
    feature_type = cluster.cluster(
        spark, embedding_table, articles_table.path, stats_table.path, **settings
    )
    articles_table.create()
    stats_table.create()
    return (
        articles_table.read()
        .join(stats_table.read(), "cluster_id")
        .withColumn("features", F.lit(feature_type).cast("string"))
    )


def topic_clustering_job(
    spark: SparkSession, data_dir: str, now: str = AS_OF
) -> DataFrame:
    """Cluster the last day's embedded articles with bisecting k-means and attach topic statistics."""
    clustered_df = _run_clustering(
        spark,
        allocate_scratch_dir(spark, "cluster"),
        get_table_path(data_dir, "embedded_articles"),
        now=now,
    )
    return clustered_df.select(
        "message_id",
        "id",
        "source",
        "cluster_id",
        "cluster_size",
        "source_diversity",
        "cluster_label",
    )


def topic_clustering_fallback_job(
    spark: SparkSession, data_dir: str, now: str = AS_OF
) -> DataFrame:
    """Cluster the last day's cleaned articles on text features, the fallback when the embedding table is missing."""
    scratch_dir = allocate_scratch_dir(spark, "cluster")
    input_paths = {
        "clean_tables": [get_table_path(data_dir, "cleaned_articles")],
        "stop_words": get_table_path(data_dir, "stop_words"),
    }
    clustered_df = _run_clustering(
        spark, scratch_dir, f"{scratch_dir}/embedded", now=now, **input_paths
    )
    return clustered_df.select("id", "features", "cluster_id", "cluster_size")


def cluster_kmeans(
    spark: SparkSession,
    data_dir: str,
    now: str = AS_OF,
    clusters: int = KMEANS_CLUSTERS,
) -> DataFrame:
    """Cluster the last day's embedded articles with k-means (k = ``clusters``) and add centroid distances."""
    recent_df = clustering.filter_recent_articles(
        load(spark, data_dir, "embedded_articles"), instant_ms(now)
    )
    features_df = materialize(
        clustering.embedding_features(recent_df.select("message_id", "id", "embedding"))
    )
    clustered_df = clustering.assign_clusters(features_df, clusters, "kmeans")
    return clustering.with_centroid_distance(clustered_df).select(
        "message_id", "id", "k", "cluster_id", "distance"
    )


def assign_nearest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each newly embedded article to the nearest search table topic within the distance threshold, if any."""
    articles_df = load(spark, data_dir, "embedded_articles", spread=True).select(
        "message_id", "id", "embedding"
    )
    centroids_df = topics.compute_topic_centroids(
        load(spark, data_dir, "indexed_articles")
    )
    return topics.assign_nearest_topics(articles_df, centroids_df, key="message_id")


def assign_nearest_topic_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``assign_nearest_topic`` using a persisted index that prunes most candidate topics."""
    scratch_dir = allocate_scratch_dir(spark, "topic-index")
    cluster.build_topic_index(
        spark, get_table_path(data_dir, "indexed_articles"), f"{scratch_dir}/index"
    )
    cluster.assign_topics(
        spark,
        get_table_path(data_dir, "embedded_articles"),
        f"{scratch_dir}/index",
        f"{scratch_dir}/assigned",
    )
    return Table(spark, f"{scratch_dir}/assigned").read()


def cluster_membership_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate topic membership by centroid distance and the number of members within the distance threshold."""
    return topics.validate_membership(load(spark, data_dir, "indexed_articles"))


def find_similar_in_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's five nearest neighbours within its topic."""
    return topics.similar_in_topic(load(spark, data_dir, "indexed_articles"))


def merge_clusters_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each topic to its merged topic based on centroid similarity."""
    return topics.merge_by_centroid(load(spark, data_dir, "indexed_articles"))


def merge_clusters_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each topic to its merged topic based on title keyword similarity."""
    return topics.merge_by_keywords(*_load_articles_and_stop_words(spark, data_dir))


def cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics table with each topic's size, sources, time span and label."""
    table = Table(
        spark, allocate_scratch_dir(spark, "statistics"), topics.TOPIC_STATISTICS_SCHEMA
    )
    cluster.summarize(spark, get_table_path(data_dir, "clustered_articles"), table.path)
    return table.read()


def cluster_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's distinct titles with their frequency, source count and first crawl time."""
    return topics.get_topic_titles(load(spark, data_dir, "clustered_articles"))


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each topic's quality, favouring more articles and sources over a shorter time span."""
    return topics.score_topic_quality(
        topics.compute_topic_statistics(load(spark, data_dir, "clustered_articles"))
    )


def cluster_keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each topic with its three most frequent title keywords, falling back to a title if it has none."""
    articles_df, stop_words_df = _load_articles_and_stop_words(spark, data_dir)
    labelled_df = terms.with_keyword_label(
        topics.compute_topic_statistics(articles_df),
        articles_df,
        stop_words_df,
        "cluster_label",
    )
    return labelled_df.select("cluster_id", "keywords", "generated_label")


def cluster_tfidf_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top three title words by TF-IDF."""
    return terms.extract_distinctive_words(
        *_load_articles_and_stop_words(spark, data_dir)
    )


def stream_attach_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream that joins valid embedding messages to their latest topic assignment and return its output."""
    scratch_dir = allocate_scratch_dir(spark, "attach")
    table = Table(spark, f"{scratch_dir}/feed", schemas.CLUSTERED_ARTICLE)
    messages_path = get_table_path(data_dir, "embedding_messages")
    clustered_path = get_table_path(data_dir, "clustered_articles")
    cluster.attach_topics(
        spark,
        messages_path,
        clustered_path,
        table.path,
        f"{scratch_dir}/quarantine",
        build_single_run_options(scratch_dir),
    )
    return table.read().select("message_id", "id", "title", "source", "cluster_id")


def _load_articles_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "clustered_articles", spread=True), load(
        spark, data_dir, "stop_words"
    )
