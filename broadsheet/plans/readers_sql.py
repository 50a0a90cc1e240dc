"""DuckDB reference SQL for the ``readers`` queries."""

from __future__ import annotations

from broadsheet.plans.common_sql import mean_vectors_query, is_usable_vector

_READS = """(
    SELECT * FROM (SELECT DISTINCT user_id, article_id FROM reader_events)
    LEFT JOIN indexed_articles ON id = article_id)"""

EVENTS_WITH_ARTICLES = """
    SELECT user_id, article_id, event_type, make_timestamp(epoch_us(event_time)) AS event_time, id IS NOT NULL AS found,
           url, title, source, cluster_id
    FROM reader_events LEFT JOIN indexed_articles ON id = article_id"""

READER_PROFILES = f"""
    SELECT user_id, articles_read, articles_used,
           if(size > 0, list_transform(mean, lambda x: round(x / size, 9)), NULL) AS profile
    FROM (SELECT user_id, count(article_id) AS articles_read, count(*) FILTER ({is_usable_vector("embedding")}) AS articles_used
          FROM {_READS} GROUP BY user_id)
    LEFT JOIN (SELECT *, sqrt(list_dot_product(mean, mean)) AS size FROM ({mean_vectors_query(_READS, "user_id")}))
    USING (user_id)"""

COLD_START_LISTS = f"""
    SELECT user_id, rank, id, trending_score
    FROM (SELECT user_id FROM {_READS} GROUP BY user_id HAVING NOT bool_or({is_usable_vector("embedding")})),
         (SELECT row_number() OVER (ORDER BY trending_score DESC, id)::INTEGER AS rank, id, trending_score
          FROM indexed_articles WHERE isfinite(trending_score) QUALIFY rank <= 10)"""

READING_HISTORIES = """
    SELECT user_id, article_id, count(*) AS event_count, bool_or(event_type = 'LIKE') AS liked,
           make_timestamp(epoch_us(min(event_time))) AS first_read,
           make_timestamp(epoch_us(max(event_time))) AS last_read
    FROM (SELECT DISTINCT * FROM reader_events WHERE article_id IS NOT NULL) GROUP BY user_id, article_id"""
