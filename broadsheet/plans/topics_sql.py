"""DuckDB reference SQL for the queries in ``topics``."""

from __future__ import annotations

from broadsheet.plans.common_sql import (
    message_validation_query,
    mean_vectors_query,
    transitive_closure_query,
    similar_sets_query,
    is_usable_vector,
    words,
)
from broadsheet.schemas import EMBEDDED_PAYLOAD

_CENTROIDS = mean_vectors_query("indexed_articles", "cluster_id")

_WORD_COUNTS = f"""
    SELECT cluster_id, word, count(*) AS occurrences
    FROM (SELECT cluster_id, unnest({words("title")}) AS word FROM clustered_articles)
    WHERE cluster_id IS NOT NULL AND length(word) > 2 AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL"""

RANKED_KEYWORDS = f"""
    SELECT cluster_id, list(word ORDER BY occurrences DESC, word) AS words FROM ({_WORD_COUNTS}) GROUP BY cluster_id"""


def _merged_topics_query(articles_table: str, edges_sql: str) -> str:
    return f"""
        WITH links AS MATERIALIZED ({edges_sql}),
             sizes AS (SELECT cluster_id AS node, count(*) AS size FROM {articles_table} WHERE node IS NOT NULL GROUP BY node)
        SELECT chains.node AS cluster_id, min(peer) AS merged_id, count(*) AS merged_clusters,
               sum(size)::BIGINT AS merged_articles
        FROM ({transitive_closure_query("sizes", "links")}) AS chains JOIN sizes ON sizes.node = peer GROUP BY chains.node"""


TOPIC_STATISTICS = """
    SELECT cluster_id, count(*) AS cluster_size, list(DISTINCT source ORDER BY source) AS sources,
           count(DISTINCT source) AS source_diversity, min(publish_time) AS earliest_publish,
           max(publish_time) AS latest_publish, first(title ORDER BY title = '', crawl_time, title) AS cluster_label
    FROM clustered_articles WHERE cluster_id IS NOT NULL GROUP BY cluster_id"""

TOPIC_TITLES = """
    SELECT cluster_id, title, count(*) AS title_count, count(DISTINCT source) AS source_count,
           min(crawl_time) AS first_crawl
    FROM clustered_articles WHERE cluster_id IS NOT NULL GROUP BY cluster_id, title"""

TOPIC_QUALITY = f"""
    SELECT cluster_id, cluster_size, source_diversity AS source_count,
           latest_publish - earliest_publish AS time_span_ms,
           cluster_size * source_count / (time_span_ms / 3600000 + 1) AS quality_score
    FROM ({TOPIC_STATISTICS})"""

KEYWORD_LABELS = f"""
    SELECT cluster_id, array_to_string(words[:3], ' | ') AS keywords,
           coalesce(keywords, cluster_label) AS generated_label
    FROM ({TOPIC_STATISTICS}) LEFT JOIN ({RANKED_KEYWORDS}) USING (cluster_id)"""

DISTINCTIVE_WORDS = f"""
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY round(weight, 9) DESC, word)::INTEGER AS rank,
           word, occurrences, weight
    FROM (SELECT *, occurrences * ln(((SELECT count(DISTINCT cluster_id) FROM clustered_articles) + 1)
                                     / (count(*) OVER (PARTITION BY word) + 1)) AS weight
          FROM ({_WORD_COUNTS}))
    QUALIFY rank <= 3"""

NEAREST_TOPICS = f"""
    WITH vectors AS MATERIALIZED (SELECT message_id, embedding FROM embedded_articles WHERE {is_usable_vector("embedding")}),
    nearest AS (
        SELECT message_id, cluster_id, round(list_distance(embedding, mean), 9) AS distance
        FROM vectors, ({_CENTROIDS}) WHERE distance <= 0.5
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY distance, cluster_id) = 1)
    SELECT message_id, id, cluster_id, distance FROM embedded_articles LEFT JOIN nearest USING (message_id)"""

MEMBERSHIP_VALIDATION = f"""
    WITH vectors AS MATERIALIZED (SELECT * FROM indexed_articles WHERE {is_usable_vector("embedding")}),
    measured AS (
        SELECT id, round(list_distance(embedding, mean), 9) AS distance
        FROM vectors JOIN ({_CENTROIDS}) USING (cluster_id))
    SELECT id, cluster_id, distance,
           CASE WHEN distance IS NULL THEN 'no_vector' WHEN distance > 0.5 THEN 'too_far'
                WHEN count(*) FILTER (distance <= 0.5) OVER (PARTITION BY cluster_id) < 3 THEN 'small_cluster'
                ELSE 'member' END AS verdict
    FROM indexed_articles LEFT JOIN measured USING (id) WHERE cluster_id IS NOT NULL"""

SIMILAR_IN_TOPIC = f"""
    WITH vectors AS MATERIALIZED (SELECT * FROM indexed_articles WHERE {is_usable_vector("embedding")})
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, similar_id)::INTEGER AS rank,
           similar_id, similar_title, similarity
    FROM (SELECT x.id, y.id AS similar_id, y.title AS similar_title,
                 list_cosine_similarity(x.embedding, y.embedding) AS similarity
          FROM vectors AS x JOIN vectors AS y ON x.cluster_id = y.cluster_id AND x.id != y.id)
    QUALIFY rank <= 5"""

CENTROID_MERGED_TOPICS = _merged_topics_query(
    "indexed_articles",
    f"""WITH centroids AS ({_CENTROIDS})
        SELECT x.cluster_id AS a, y.cluster_id AS b FROM centroids AS x, centroids AS y
        WHERE {is_usable_vector("x.mean")} AND {is_usable_vector("y.mean")} AND list_cosine_similarity(x.mean, y.mean) >= 0.8""",
)

KEYWORD_MERGED_TOPICS = _merged_topics_query(
    "clustered_articles",
    similar_sets_query(
        f"(SELECT cluster_id AS node, words[:10] AS words FROM ({RANKED_KEYWORDS}))", 8
    ),
)

TOPIC_ASSIGNMENTS = f"""
    SELECT message_id, id, title, source, topics.cluster_id
    FROM ({message_validation_query("embedding_messages", EMBEDDED_PAYLOAD)})
    LEFT JOIN (SELECT id, arg_max(cluster_id, message_id) AS cluster_id FROM clustered_articles
               WHERE cluster_id IS NOT NULL GROUP BY id) AS topics USING (id)
    WHERE status = 'valid'"""
