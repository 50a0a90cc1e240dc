"""DuckDB reference SQL for the queries in ``storage``."""

from __future__ import annotations

from broadsheet.plans.common_sql import (
    NOW_MS,
    message_validation_query,
    is_usable_vector,
)
from broadsheet.plans.trends_sql import TRENDING_TOPICS
from broadsheet.schemas import ARTICLE, EMBEDDED_PAYLOAD, ENRICHED_ARTICLE

_EMBEDDING_IS_NULL_OR_USABLE = f"(embedding IS NULL OR {is_usable_vector('embedding')})"

ARCHIVE_FOLDERS = f"""
    SELECT source, epoch_ms(crawl_time)::DATE AS crawl_date, count(*) AS message_count,
           count(DISTINCT id) AS article_count, sum(length(content))::BIGINT AS content_length
    FROM ({message_validation_query("raw_messages", ARTICLE)}) WHERE status = 'valid' GROUP BY ALL"""

WIDENED_EMBEDDING_TABLE = f"""
    SELECT origin, message_id, id, title, crawl_time, len(embedding)::INTEGER AS dimensions, cluster_id
    FROM (SELECT 'existing' AS origin, * FROM embedded_articles
          UNION ALL BY NAME
          SELECT 'appended' AS origin, * FROM ({message_validation_query("embedding_messages", EMBEDDED_PAYLOAD)})
          WHERE status = 'valid' AND embedding IS NOT NULL)"""

UPSERTED_SEARCH_TABLE = f"""
    SELECT {", ".join(ENRICHED_ARTICLE)}, cluster_id, trending_score, embedding IS NOT NULL AS has_embedding,
           message_id AS last_message_id
    FROM (SELECT * FROM indexed_articles
          UNION ALL BY NAME
          SELECT * FROM ({message_validation_query("embedding_messages", EMBEDDED_PAYLOAD, ["id"])})
          WHERE status = 'valid' AND {_EMBEDDING_IS_NULL_OR_USABLE})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id DESC NULLS LAST) = 1"""

MERGED_SEARCH_TABLE = f"""
    SELECT id, CASE WHEN message_id IS NULL THEN 'untouched'
                    WHEN id IN (SELECT id FROM indexed_articles) THEN 'replaced' ELSE 'inserted' END AS action,
           title, description, content, source, crawl_time, cluster_id, trending_score,
           embedding IS NOT NULL AS has_embedding
    FROM (SELECT * FROM indexed_articles UNION ALL BY NAME SELECT * FROM embedded_articles WHERE {_EMBEDDING_IS_NULL_OR_USABLE})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id DESC NULLS LAST) = 1"""

UPDATED_SCORES = f"""
    SELECT id, a.title, a.cluster_id, a.trending_score AS previous_score,
           coalesce(t.trending_score, a.trending_score) AS trending_score, t.cluster_id IS NOT NULL AS was_updated
    FROM indexed_articles AS a LEFT JOIN ({TRENDING_TOPICS}) AS t ON t.cluster_id = a.cluster_id"""

RETENTION_REPORT = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, {retention_days} AS retention_days, count(*) FILTER (expired) AS rows_deleted,
               count(*) FILTER (NOT expired) AS rows_kept, min(moment) FILTER (NOT expired) AS oldest_kept
        FROM (SELECT {time_expr} AS moment, coalesce(moment < {NOW_MS - retention_days * 86400000}, false) AS expired FROM {layer})"""
    for layer, time_expr, retention_days in (
        ("raw_messages", "epoch_ms(arrived_at)", 7),
        ("raw_articles", "crawl_time", 90),
        ("cleaned_articles", "crawl_time", 365),
        ("embedded_articles", "crawl_time", 90),
        ("indexed_articles", "crawl_time", 30),
    )
)

UNEXPIRED_RECORDS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, {key_column} AS record_key, {time_expr} AS record_time, {body_column} AS body
        FROM {table} WHERE record_time >= {NOW_MS - retention_days * 86400000}"""
    for layer, table, key_column, time_expr, body_column, retention_days in (
        (
            "raw_log",
            "raw_messages",
            "message_key",
            "epoch_us(arrived_at) // 1000",
            "payload",
            7,
        ),
        (
            "cleaned_log",
            "cleaned_articles",
            "id",
            "epoch_us(process_time) // 1000",
            "content",
            30,
        ),
        ("raw_zone", "raw_articles", "id", "crawl_time", "content", 90),
    )
)
