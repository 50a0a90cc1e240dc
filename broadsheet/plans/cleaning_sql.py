"""DuckDB reference SQL for the ``cleaning`` queries."""

from __future__ import annotations

from broadsheet.functions.text import ENTITIES, MOJIBAKE_REPLACEMENTS
from broadsheet.plans.common_sql import message_validation_query
from broadsheet.schemas import ARTICLE, TEXT_FIELDS

_NON_NEWLINE_PATTERN = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_TRIM_PATTERN = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_VIETNAMESE_LETTER_PATTERN = r"'[àáâãèéêìíòóôõùúýăđĩũơư\x{1EA0}-\x{1EF9}]'"


def _replace_all(text: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        text = f"replace({text}, $${old}$$, $${new}$$)"
    return text


def _strip_text(text: str) -> str:
    for prefix, suffix in (
        (r"\[", r"\]"),
        (r"\{", r"\}"),
        (r"\(Ảnh:", r"\)"),
        (r"\(Nguồn:", r"\)"),
    ):
        text = f"regexp_replace({text}, '{prefix}{_NON_NEWLINE_PATTERN}*?{suffix}', '', 'g')"
    for prefix in (">>", "Xem thêm:"):
        text = f"regexp_replace({text}, '{prefix}{_NON_NEWLINE_PATTERN}*', '', 'g')"
    return f"regexp_replace({text}, {_TRIM_PATTERN}, '', 'g')"


def _normalize_text(text: str) -> str:
    text = _replace_all(f"regexp_replace({text}, '<[^>]+>', ' ', 'g')", ENTITIES)
    text = rf"regexp_replace(nfc_normalize({text}), '[\x00-\x08\x0B-\x1F\x7F\x{{200B}}-\x{{200D}}\x{{FEFF}}]', '', 'g')"
    return _replace_all(
        rf"trim(regexp_replace({text}, '[ \t\n]+', ' ', 'g'), ' ')",
        MOJIBAKE_REPLACEMENTS,
    )


_CLEANED_FIELDS = ", ".join(
    f"{_normalize_text(_strip_text(name))} AS {name}" for name in TEXT_FIELDS
)
_WORD_COUNT = "len(regexp_extract_all(content, '[^ ]+'))::INTEGER AS word_count"

STRIPPED_TEXTS = f"""
    SELECT message_id, {", ".join(f"{_strip_text(name)} AS {name}" for name in TEXT_FIELDS)} FROM raw_articles"""

NORMALIZED_TEXTS = f"""
    SELECT message_id, {", ".join(f"{_normalize_text(name)} AS {name}" for name in TEXT_FIELDS)} FROM raw_articles"""

MESSAGE_STATUSES = f"""
    SELECT message_id, status, if(status = 'valid', id, NULL) AS id, if(status = 'valid', source, NULL) AS source,
           if(status = 'valid', crawl_time, NULL) AS crawl_time
    FROM ({message_validation_query("raw_messages", ARTICLE)})"""

CLEAN_TABLE_WITHOUT_LANGUAGE = f"""
    SELECT {", ".join(ARTICLE)}, {_WORD_COUNT}
    FROM (SELECT * REPLACE ({_CLEANED_FIELDS}) FROM ({message_validation_query("raw_messages", ARTICLE)}))
    WHERE status = 'valid' AND length(content) BETWEEN 100 AND 50000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_id) = 1"""

BACKFILL_VERDICTS = f"""
    WITH judged AS (
        SELECT *, CASE WHEN title IS NULL OR content IS NULL THEN 'incomplete'
                       WHEN length(content) < 100 THEN 'too_short'
                       WHEN length(content) > 50000 THEN 'too_long'
                       WHEN regexp_matches(title, '(?i)video:|gallery:|infographic:') THEN 'blocked_title' END AS fault
        FROM (SELECT DISTINCT message_id, id, {_CLEANED_FIELDS} FROM raw_articles))
    SELECT message_id, id,
           coalesce(fault, if(message_id = min(message_id) OVER (PARTITION BY id, fault), 'accepted', 'repeat'))
               AS verdict,
           title, length(content)::INTEGER AS content_length, {_WORD_COUNT}
    FROM judged"""

SENTENCES = f"""
    SELECT id, generate_subscripts(kept, 1)::INTEGER AS position, unnest(kept) AS sentence
    FROM (SELECT id, list_filter(
              list_transform(regexp_split_to_array(content, '[.!?]+'),
                             lambda piece: regexp_replace(piece, {_TRIM_PATTERN}, '', 'g')),
              lambda piece: length(piece) > 10) AS kept
          FROM cleaned_articles)"""

VIETNAMESE_FLAGS = f"""
    SELECT id, language = 'vi' AS is_vietnamese, regexp_matches(lower(title), {_VIETNAMESE_LETTER_PATTERN}) AS title_has_letters,
           regexp_matches(lower(content), {_VIETNAMESE_LETTER_PATTERN}) AS content_has_letters
    FROM cleaned_articles"""
