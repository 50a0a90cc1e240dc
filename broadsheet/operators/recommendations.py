"""Related-article, personalized and cold-start recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.operators import neighbours
from broadsheet.operators.centroids import mean_vectors
from broadsheet.operators.joins import salted_join
from broadsheet.operators.ranking import top_overall
from broadsheet.operators.search import get_searchable_vectors
from broadsheet.operators.vector_index import VectorIndex
from broadsheet.workspace import materialize, allocate_scratch_dir

LIST_LENGTH = 10
MAX_LIST_LENGTH = 50


def _find_candidates(
    probes: DataFrame, articles: DataFrame, index: VectorIndex | None, exact: bool
) -> DataFrame:
    """Score all articles if ``exact``. Otherwise search ``index``, building one tuned for these probes if needed."""
    if exact:
        return neighbours.match(probes, get_searchable_vectors(articles))
    if index is None:
        path = allocate_scratch_dir(articles.sparkSession, "vector-index")
        index = VectorIndex.build(
            get_searchable_vectors(articles), path, typical_probes=probes
        )
    return index.match(probes)


def find_related_articles(
    articles: DataFrame,
    limit: int = LIST_LENGTH,
    index: VectorIndex | None = None,
    exact: bool = False,
) -> DataFrame:
    """Find the most similar other articles for each article with a valid embedding; approximate unless ``exact``."""
    limit = min(limit, MAX_LIST_LENGTH)
    probes = get_searchable_vectors(articles).selectExpr(
        "member AS probe", "vector", f"{limit + 1} AS depth"
    )
    top_k = neighbours.rank_candidates(
        _find_candidates(probes, articles, index, exact).filter("probe != member"),
        limit,
    )
    return top_k.selectExpr(
        "probe AS id", "member AS related_id", "rank", "score AS similarity"
    )


def _get_reading_histories(reads: DataFrame) -> DataFrame:
    return reads.select("user_id", F.col("article_id").alias("member")).distinct()


def _compute_mean_embeddings(histories: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute the ``mean`` and ``count`` of the valid embeddings in each reader's history."""
    members = get_searchable_vectors(articles).withColumn(
        "vector", vectors.pack("vector")
    )
    history_vectors = salted_join(histories, members, "member", ("user_id", "member"))
    return mean_vectors(history_vectors, "user_id", "vector")


def build_reader_profiles(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Build a unit-vector profile per reader from rows of ``user_id`` and ``article_id``; null if unknown."""
    histories = materialize(_get_reading_histories(reads))
    read_counts = histories.groupBy("user_id").agg(
        F.count("member").alias("articles_read")
    )
    mean_embeddings = _compute_mean_embeddings(histories, articles)
    profile = F.when(vectors.is_nonzero("mean"), vectors.unit_at_nine_decimals("mean"))
    profiles = mean_embeddings.select(
        "user_id", F.col("count").alias("articles_used"), profile.alias("profile")
    )
    return read_counts.join(profiles.hint("merge"), "user_id", "left").fillna(
        {"articles_used": 0}
    )


def recommend_personalized(
    reads: DataFrame,
    articles: DataFrame,
    limit: int = LIST_LENGTH,
    index: VectorIndex | None = None,
    exact: bool = False,
) -> DataFrame:
    """Recommend the most similar unread articles to each reader with a profile; approximate unless ``exact``.

    The search over-fetches by the length of each reader's history, then removes read articles with an anti-join, so
    that no history, not even a bot's, has to fit in one row.
    """
    limit = min(limit, MAX_LIST_LENGTH)
    histories = materialize(_get_reading_histories(reads))
    mean_embeddings = _compute_mean_embeddings(histories, articles).filter(
        vectors.is_nonzero("mean")
    )
    probes = materialize(
        mean_embeddings.selectExpr(
            "user_id AS probe", "mean AS vector", f"count + {limit} AS depth"
        )
    )
    already_read = histories.withColumnRenamed("user_id", "probe")
    unread = _find_candidates(probes, articles, index, exact).join(
        already_read, ["probe", "member"], "left_anti"
    )
    top_k = neighbours.rank_candidates(unread, limit)
    return top_k.selectExpr(
        "probe AS user_id", "member AS id", "rank", "score AS similarity"
    )


def recommend_cold_start(
    reads: DataFrame, articles: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top trending articles to readers with no valid embedding in their history."""
    warm_reads = _get_reading_histories(reads).join(
        get_searchable_vectors(articles).select("member"), "member", "left_semi"
    )
    cold_readers = (
        reads.select("user_id")
        .distinct()
        .join(warm_reads.select("user_id").distinct(), "user_id", "left_anti")
    )
    scored = articles.filter(vectors.is_finite(F.col("trending_score"))).select(
        "id", "trending_score"
    )
    top_articles = top_overall(
        scored, [F.desc("trending_score"), "id"], min(limit, MAX_LIST_LENGTH)
    )
    trending = top_articles.agg(
        F.collect_list(F.struct("rank", "id", "trending_score"))
    ).scalar()
    return cold_readers.withColumn("trending", trending).select(
        "user_id", F.inline("trending")
    )
