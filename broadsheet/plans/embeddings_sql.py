"""DuckDB reference SQL for the ``embeddings`` queries."""

from __future__ import annotations

from broadsheet.plans.common_sql import message_validation_query, words
from broadsheet.schemas import EMBEDDED_ARTICLE, EMBEDDED_PAYLOAD

LANDED_EMBEDDINGS = f"""
    SELECT {", ".join(EMBEDDED_ARTICLE)} FROM ({message_validation_query("embedding_messages", EMBEDDED_PAYLOAD)})
    WHERE status = 'valid' AND embedding IS NOT NULL"""

TERM_WEIGHTS = f"""
    SELECT id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS document_count,
           term_count * ln(((SELECT count(*) FROM cleaned_articles) + 1) / (document_count + 1)) AS weight
    FROM (SELECT id, unnest({words("title || ' ' || content")}) AS term FROM cleaned_articles)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY id, term"""
