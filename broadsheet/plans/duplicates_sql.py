"""DuckDB reference SQL for the ``duplicates`` queries."""

from __future__ import annotations

from broadsheet.plans.common_sql import (
    transitive_closure_query,
    similar_sets_query,
    is_usable_vector,
    words,
)

_FINGERPRINTS = rf"""
    WITH votes AS (
        SELECT id, ('0x' || md5(word)[:15])::BIGINT AS hash
        FROM (SELECT id, unnest({words("content")}) AS word FROM cleaned_articles)
        WHERE length(regexp_replace(word, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) > 2),
    majorities AS (
        SELECT id, 1::BIGINT << place AS value FROM votes, range(60) AS r(place)
        GROUP BY id, place HAVING 2 * sum((hash >> place) & 1) > count(*))
    SELECT id, source, crawl_time, coalesce(sum(value), 0)::BIGINT AS fingerprint
    FROM cleaned_articles LEFT JOIN majorities USING (id) GROUP BY ALL"""


def _word_sets_query(table: str, text_col: str, id_col: str = "id") -> str:
    return f"(SELECT {id_col} AS node, {words(text_col)} AS words FROM {table})"


def _similarity_groups_query(
    text_col: str, threshold_tenths: int, condition: str
) -> str:
    return f"""
        WITH alike AS MATERIALIZED ({similar_sets_query(_word_sets_query("cleaned_articles", text_col), threshold_tenths)}),
        links AS MATERIALIZED (
            SELECT a, b FROM alike
            JOIN cleaned_articles AS x ON x.id = a JOIN cleaned_articles AS y ON y.id = b WHERE {condition})
        SELECT node AS id, first(id ORDER BY crawl_time, id) AS first_id, count(*) AS group_size,
               count(DISTINCT source) AS source_count
        FROM ({transitive_closure_query(_word_sets_query("cleaned_articles", text_col), "links")}) JOIN cleaned_articles ON id = peer
        GROUP BY node"""


FIRST_DELIVERIES = """
    SELECT id, message_id, url, title, content, source, crawl_time,
           count(DISTINCT message_id) OVER (PARTITION BY id) AS deliveries
    FROM raw_articles QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id) = 1"""

DISTINCT_CONTENTS = """
    SELECT id, md5(content) AS content_hash, title, source, crawl_time, count(*) OVER (PARTITION BY content) AS copies
    FROM cleaned_articles QUALIFY row_number() OVER (PARTITION BY content ORDER BY crawl_time, id) = 1"""

DUPLICATE_VERDICTS = f"""
    WITH messages AS (SELECT DISTINCT message_id, id, url, title, content, crawl_time FROM raw_articles),
    findings AS (
        SELECT x.message_id AS a, y.message_id AS b, 1 AS priority, 'same_url' AS verdict
        FROM messages AS x JOIN messages AS y USING (url)
        UNION ALL SELECT x.message_id, y.message_id, 2, 'same_content'
        FROM messages AS x JOIN messages AS y USING (content) WHERE content != ''
        UNION ALL SELECT a, b, 3, 'similar_title' FROM ({similar_sets_query(_word_sets_query("messages", "title", "message_id"), 7)})),
    firsts AS (
        SELECT a AS message_id, verdict, b AS duplicate_of
        FROM findings JOIN messages AS x ON x.message_id = a JOIN messages AS y ON y.message_id = b
        WHERE (y.crawl_time, b) < (x.crawl_time, a)
        QUALIFY row_number() OVER (PARTITION BY a ORDER BY priority, y.crawl_time, b) = 1)
    SELECT message_id, id, coalesce(verdict, 'kept') AS verdict, duplicate_of
    FROM messages LEFT JOIN firsts USING (message_id)"""

SIMILAR_TITLE_PAIRS = f"""
    SELECT a AS id_a, b AS id_b, similarity FROM ({similar_sets_query(_word_sets_query("cleaned_articles", "title"), 7)}) WHERE a < b"""

SIMILAR_CONTENT_PAIRS = f"""
    SELECT a AS id_a, b AS id_b, similarity
    FROM ({similar_sets_query(_word_sets_query("cleaned_articles", "content"), 9)}) WHERE a < b"""

EVENT_GROUPS = _similarity_groups_query("title", 7, "true")

NEAR_DUPLICATE_GROUPS = f"""
    SELECT id, first_id AS kept_id, group_size, id = first_id AS is_kept
    FROM ({_similarity_groups_query("content", 9, "abs(x.crawl_time - y.crawl_time) <= 86400000")})"""

TITLE_PAIR_COSINES = f"""
    WITH vectors AS MATERIALIZED (SELECT id, embedding FROM indexed_articles WHERE {is_usable_vector("embedding")})
    SELECT a AS id_a, b AS id_b, similarity AS title_similarity,
           list_cosine_similarity(x.embedding, y.embedding) AS cosine
    FROM ({similar_sets_query(_word_sets_query("indexed_articles", "title"), 7)})
    LEFT JOIN vectors AS x ON x.id = a LEFT JOIN vectors AS y ON y.id = b WHERE a < b"""

FINGERPRINT_PAIRS = f"""
    WITH prints AS ({_FINGERPRINTS})
    SELECT x.id AS id_a, y.id AS id_b, bit_count(xor(x.fingerprint, y.fingerprint))::INTEGER AS distance
    FROM prints AS x JOIN prints AS y ON x.id < y.id WHERE distance <= 3"""

DEDUPLICATED_MESSAGES = """
    WITH RECURSIVE kept(id, place) AS (
        SELECT id, min([crawl_time, message_id]) FROM raw_articles GROUP BY id
        UNION ALL
        SELECT id, min([crawl_time, message_id]) FROM kept JOIN raw_articles USING (id)
        WHERE crawl_time > place[1] + 86400000 GROUP BY id)
    SELECT DISTINCT message_id, id, title, crawl_time FROM raw_articles
    WHERE message_id IN (SELECT place[2] FROM kept)"""

DEDUPLICATED_ARTICLES = f"""
    WITH prints AS ({_FINGERPRINTS})
    SELECT * FROM prints AS x WHERE NOT EXISTS (
        SELECT 1 FROM prints AS y
        WHERE (y.crawl_time, y.id) < (x.crawl_time, x.id) AND x.crawl_time - y.crawl_time <= 86400000
          AND bit_count(xor(x.fingerprint, y.fingerprint)) <= 3)"""
