"""Cluster articles into topics with MLlib, using embeddings or, as a fallback, TF-IDF features."""

from __future__ import annotations

import functools
import math

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.functions.times import HOUR_MS
from broadsheet.operators.centroids import mean_vectors
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.operators.terms import tokenize_article
from broadsheet.workspace import materialize

# Use the row solver: the k-means block solver fails when there are fewer distinct points than clusters.
ALGORITHMS = {
    "bisecting-kmeans": BisectingKMeans,
    "kmeans": functools.partial(KMeans, solver="row"),
}
DEFAULT_ALGORITHM = "bisecting-kmeans"
SEED = 42
RECENT_HOURS = 24
MIN_ARTICLES = 3
FEATURE_SLOTS = 1000
MAX_ITERATIONS = 20
MAX_STOP_WORDS = 100_000

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 50_000


def filter_recent_articles(
    articles: DataFrame, now_ms: int, hours: float = RECENT_HOURS
) -> DataFrame:
    """Keep articles crawled after ``now_ms`` minus ``hours``. The predicate is pushed down to the Parquet scan."""
    return articles.filter(F.col("crawl_time") > now_ms - int(hours * HOUR_MS))


def cluster_count(num_articles: int, configured: int | None = None) -> int:
    """Return the configured cluster count, capped at ``num_articles - 1``.

    Defaults to one cluster per five articles, clamped between 3 and 50.
    """
    if configured is None or configured < 1:
        return max(3, min(50, num_articles // 5))
    return min(configured, num_articles - 1)


def embedding_features(articles: DataFrame) -> DataFrame:
    """Keep articles with a well-formed embedding and convert it to a ``features`` vector."""
    return articles.filter(vectors.is_well_formed_vector("embedding")).withColumn(
        "features", array_to_vector("embedding")
    )


def word_features(
    articles: DataFrame, stop_words: DataFrame, num_features: int = FEATURE_SLOTS
) -> DataFrame:
    """Add hashed TF-IDF ``features`` computed from each article's title and content."""
    stop_word_list = [row.word for row in stop_words.take(MAX_STOP_WORDS + 1)]
    if len(stop_word_list) > MAX_STOP_WORDS:
        raise ValueError(
            f"A table of over {MAX_STOP_WORDS} words is not a list of stop words."
        )
    remover = StopWordsRemover(
        inputCol="words", outputCol="kept", stopWords=stop_word_list, caseSensitive=True
    )
    hashing_tf = HashingTF(
        inputCol="kept", outputCol="counts", numFeatures=num_features
    )
    hashed = hashing_tf.transform(
        remover.transform(articles.withColumn("words", tokenize_article()))
    )
    term_counts = materialize(hashed.drop("words", "kept"))
    return (
        IDF(inputCol="counts", outputCol="features")
        .fit(term_counts)
        .transform(term_counts)
        .drop("counts")
    )


def assign_clusters(
    articles: DataFrame,
    num_clusters: int | None = None,
    algorithm: str = DEFAULT_ALGORITHM,
    max_iterations: int = MAX_ITERATIONS,
    num_articles: int | None = None,
) -> DataFrame:
    """Cluster articles, replacing ``features`` with a zero-based ``cluster_id`` and the cluster count ``k``.

    Returns no rows for fewer than ``MIN_ARTICLES`` articles. Pass ``num_articles``, if known, to avoid a count.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"Unknown algorithm {algorithm!r}; choose one of {sorted(ALGORITHMS)}."
        )
    num_articles = articles.count() if num_articles is None else num_articles
    k = cluster_count(num_articles, num_clusters)
    if num_articles < MIN_ARTICLES or k < 2:
        assigned = articles.withColumn("cluster_id", F.lit(0)).filter(
            F.lit(num_articles >= MIN_ARTICLES)
        )
    else:
        estimator = ALGORITHMS[algorithm](
            k=k, seed=SEED, maxIter=max_iterations, predictionCol="cluster_id"
        )
        assigned = estimator.fit(_training_set(articles, num_articles)).transform(
            articles.drop("cluster_id")
        )
    return assigned.withColumns(
        {"cluster_id": F.col("cluster_id").cast("bigint"), "k": F.lit(k)}
    ).drop("features")


def _training_set(articles: DataFrame, num_rows: int) -> DataFrame:
    """Return all features in a deterministic order, in partitions sized for about a hundred short training passes."""
    cores = articles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, math.ceil(num_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )
    id_cols = [name for name in ("id", "message_id") if name in articles.columns]
    keyed = articles.select(F.xxhash64(*id_cols).alias("place"), "features")
    return keyed.repartition(num_partitions, "place").sortWithinPartitions("place")


def with_centroid_distance(articles: DataFrame) -> DataFrame:
    """Add the ``distance`` from each embedding to its cluster centroid. Centroids exclude null embeddings."""
    centroids = mean_vectors(
        articles.filter("embedding IS NOT NULL"), "cluster_id"
    ).drop("count")
    joined = articles.join(
        broadcast_if_small(materialize(centroids)), "cluster_id", "left"
    )
    return joined.withColumn("distance", vectors.distance("embedding", "mean")).drop(
        "mean"
    )
