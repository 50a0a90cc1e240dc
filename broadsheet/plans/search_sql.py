"""DuckDB reference SQL for the ``search`` queries."""

from __future__ import annotations

from broadsheet.plans.common_sql import tokens, is_usable_vector

_PAGE_SIZE = "least(coalesce(page_size, 20), 100)"


def _postings_query(articles_table: str) -> str:
    return f"""
        SELECT field, term, id, count(*) AS term_count,
               sum(count(*)) OVER (PARTITION BY field, id)::BIGINT AS field_length,
               count(*) OVER (PARTITION BY field, term) AS document_count
        FROM (SELECT id, field, unnest({tokens("text")}) AS term
              FROM (SELECT id, unnest(['title', 'description', 'content']) AS field,
                           unnest([title, description, content]) AS text FROM {articles_table}))
        GROUP BY field, term, id"""


def _pagination_query(hits_query: str, score_col: str) -> str:
    return f"""
        SELECT request_id,
               row_number() OVER (PARTITION BY request_id ORDER BY round({score_col}, 9) DESC, id)::INTEGER AS rank,
               id, {score_col}
        FROM ({hits_query}) JOIN search_requests USING (request_id) WHERE {_PAGE_SIZE} >= 1
        QUALIFY (rank - 1) // {_PAGE_SIZE} = coalesce(page_number, 0)"""


POSTINGS = _postings_query("indexed_articles")

_KEYWORD_HITS = f"""
    WITH postings AS ({POSTINGS}),
    fields AS (SELECT field, count(DISTINCT id) AS n, sum(term_count) / n AS mean_length FROM postings GROUP BY field),
    asked AS (
        SELECT DISTINCT request_id, source, category, unnest({tokens("query_text")}) AS term FROM search_requests),
    field_scores AS (
        SELECT request_id, id, CASE field WHEN 'title' THEN 3 WHEN 'description' THEN 2 ELSE 1 END
               * sum(ln(1 + (n - document_count + 0.5) / (document_count + 0.5))
                     * 2.2 * term_count / (term_count + 1.2 * (0.25 + 0.75 * field_length / mean_length))) AS score
        FROM asked JOIN postings USING (term) JOIN fields USING (field) JOIN indexed_articles AS a USING (id)
        WHERE coalesce(asked.source, '') IN ('', a.source) AND coalesce(asked.category, '') IN ('', a.category)
        GROUP BY request_id, id, field)
    SELECT request_id, id, max(score) AS score FROM field_scores GROUP BY request_id, id"""

KEYWORD_PAGES = _pagination_query(_KEYWORD_HITS, "score")

RESULT_TOTALS = f"""
    SELECT request_id, count(id) AS total, size AS page_size,
           if(size >= 1, ceil(total / size), NULL)::BIGINT AS total_pages
    FROM (SELECT request_id, {_PAGE_SIZE} AS size FROM search_requests) LEFT JOIN ({_KEYWORD_HITS}) USING (request_id)
    GROUP BY request_id, size"""

VECTOR_PAGES = _pagination_query(
    f"""WITH asked AS MATERIALIZED (SELECT * FROM search_requests WHERE {is_usable_vector("embedding")}),
             vectors AS MATERIALIZED (SELECT * FROM indexed_articles WHERE {is_usable_vector("embedding")})
        SELECT request_id, id, list_cosine_similarity(asked.embedding, vectors.embedding) AS similarity
        FROM asked, vectors""",
    "similarity",
)

CHANGED_TERMS = f"""
    WITH updated AS (
        SELECT id, title, description, content FROM indexed_articles WHERE id NOT IN (SELECT id FROM embedded_articles)
        UNION ALL SELECT id, title, description, content FROM embedded_articles
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id DESC) = 1)
    SELECT field, term, coalesce(x.document_count, 0) AS documents_before,
           coalesce(y.document_count, 0) AS documents_after
    FROM (SELECT DISTINCT field, term, document_count FROM ({POSTINGS})) AS x
    FULL JOIN (SELECT DISTINCT field, term, document_count FROM ({_postings_query("updated")})) AS y USING (field, term)
    WHERE documents_before != documents_after"""

FACETS = """
    SELECT 'source' AS facet, source AS facet_value, count(*) AS article_count
    FROM indexed_articles WHERE source != '' GROUP BY source
    UNION ALL SELECT 'category', category, count(*) FROM indexed_articles WHERE category != '' GROUP BY category
    UNION ALL SELECT 'all', '', count(*) FROM indexed_articles"""

LATEST_PER_TOPIC = """
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY publish_time DESC NULLS LAST, id)::INTEGER AS rank,
           id, title, source, publish_time
    FROM indexed_articles WHERE cluster_id IS NOT NULL QUALIFY rank <= 10"""
