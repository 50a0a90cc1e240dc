"""Query term highlighting for search results."""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from broadsheet.functions.text import fold_case_and_accents

FRAGMENT_LENGTH = 150
MAX_FRAGMENTS = 3
LEADING_CONTEXT = 40

_WORD = regex.compile(r"[\p{L}\p{N}\p{M}]+")

Span = tuple[int, int, bool]


def _word_spans(text: str, tokens: set[str]) -> list[Span]:
    return [
        (*word.span(), fold_case_and_accents(word[0]) in tokens)
        for word in _WORD.finditer(text)
    ]


def _highlight_fragment(text: str, spans: list[Span], start: int, end: int) -> str:
    parts = []
    for word_start, word_end, is_match in spans:
        if is_match:
            parts += [
                text[start:word_start],
                "<em>",
                text[word_start:word_end],
                "</em>",
            ]
            start = word_end
    return "".join(parts) + text[start:end]


def mark_whole(text: str | None, tokens: list[str]) -> str | None:
    """Return the full text with matching words wrapped in ``<em>`` tags, or None if nothing matches."""
    spans = _word_spans(text or "", set(tokens))
    return (
        _highlight_fragment(text, spans, 0, len(text))
        if any(is_match for *_, is_match in spans)
        else None
    )


def mark_fragments(text: str | None, tokens: list[str]) -> list[str]:
    """Return non-overlapping highlighted fragments around the first matches, in order and cut at word boundaries."""
    spans = _word_spans(text or "", set(tokens))
    fragments, last_end = [], 0
    for match_start, match_end, is_match in spans:
        if (
            not is_match
            or match_start < last_end
            or match_end - match_start > FRAGMENT_LENGTH
        ):
            continue
        start = max(
            last_end, match_start - LEADING_CONTEXT, match_end - FRAGMENT_LENGTH
        )
        fragment_spans = [
            span
            for span in spans
            if span[0] >= start and span[1] <= start + FRAGMENT_LENGTH
        ]
        last_end = fragment_spans[-1][1]
        fragments.append(
            _highlight_fragment(text, fragment_spans, fragment_spans[0][0], last_end)
        )
        if len(fragments) == MAX_FRAGMENTS:
            break
    return fragments


@F.arrow_udf(StringType())
def highlighted(texts: pa.Array, tokens: pa.Array) -> pa.Array:
    """Apply ``mark_whole`` to each row."""
    return pa.array(map(mark_whole, texts.to_pylist(), tokens.to_pylist()), pa.string())


@F.arrow_udf(ArrayType(StringType()))
def highlighted_fragments(texts: pa.Array, tokens: pa.Array) -> pa.Array:
    """Apply ``mark_fragments`` to each row."""
    return pa.array(
        map(mark_fragments, texts.to_pylist(), tokens.to_pylist()),
        pa.list_(pa.string()),
    )
