"""Article text cleaning and tokenization. All column expressions run in the JVM and propagate nulls."""

from __future__ import annotations

import unicodedata

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Editorial markup: bracketed notes, photo and source credits, and "read more" links. No pattern spans lines.
EDITORIAL_PATTERNS = (
    r"\[.*?\]",
    r"\{.*?\}",
    r"\(Ảnh:.*?\)",
    r"\(Nguồn:.*?\)",
    r">>.*",
    r"Xem thêm:.*",
)

# HTML entities to decode, in order. "&amp;" comes early so that a double-encoded "&amp;lt;" becomes "<".
ENTITIES = {
    "&nbsp;": " ",
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&rdquo;": '"',
    "&ldquo;": '"',
    "&#39;": "'",
    "&apos;": "'",
    "&#x27;": "'",
    "&rsquo;": "'",
    "&lsquo;": "'",
    "&ndash;": "–",
    "&mdash;": "—",
    "&hellip;": "...",
}

# Maps mojibake (UTF-8 decoded with a Western code page) to the intended Vietnamese letters.
MOJIBAKE_REPLACEMENTS = {"Ä'": "đ", "Ä": "đ", "Æ°": "ư", "Æ¡": "ơ"}

# Letters used to detect Vietnamese: its seven additional letters, and its twelve vowels with each of five tone marks.
VIETNAMESE_LETTERS = "đăâêôơư" + "".join(
    unicodedata.normalize("NFC", vowel + tone)
    for vowel in "aăâeêioôơuưy"
    for tone in "\u0300\u0301\u0309\u0303\u0323"
)

_INVISIBLE = r"[\x00-\x08\x0B-\x1F\x7F\u200B-\u200D\uFEFF]"
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_COMBINING_MARKS = regex.compile(r"\p{M}+")


def _normalize_unicode(text: Column, method: str) -> Column:
    # Spark SQL has no Unicode normalizer, but Spark bundles ICU. Calling it avoids serializing the text to Python.
    def normalize(value: Column) -> Column:
        normalized = F.reflect(
            F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), value, F.lit(False)
        )
        return F.when(value.isNotNull(), normalized)

    # The array binds the text to a lambda variable, so it is evaluated once for both the null check and the call.
    return F.transform(F.array(text), normalize)[0]


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC, composing letters and accents into single characters where possible."""
    return _normalize_unicode(text, "compose")


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def strip_editorial_markup(text: Column) -> Column:
    """Remove page boilerplate: editorial notes, credits and "read more" links."""
    for pattern in EDITORIAL_PATTERNS:
        text = F.regexp_replace(text, pattern, "")
    return trim_blanks(text)


def decode_entities(text: Column) -> Column:
    """Decode common HTML entities."""
    return _replace_each(text, ENTITIES)


def fix_mojibake(text: Column) -> Column:
    """Restore Vietnamese letters that were decoded with the wrong character set."""
    return _replace_each(text, MOJIBAKE_REPLACEMENTS)


def normalize_text(text: Column) -> Column:
    """Normalize to single-line NFC text without tags, entities, invisible characters or repeated whitespace."""
    nfc_text = normalize_nfc(decode_entities(F.regexp_replace(text, "<[^>]+>", " ")))
    visible_text = F.regexp_replace(nfc_text, _INVISIBLE, "")
    return fix_mojibake(F.trim(F.regexp_replace(visible_text, r"\s{2,}|[\t\n]", " ")))


def clean_article_text(text: Column) -> Column:
    """Strip editorial markup, then normalize. Order matters: normalizing removes the newlines that delimit markup."""
    return normalize_text(strip_editorial_markup(text))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into lowercase tokens, preserving punctuation and accents."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)


def word_set(text: Column | str) -> Column:
    """Return the distinct words in ascending order, so that equal sets produce equal arrays."""
    return F.sort_array(F.array_distinct(words(text)))


def term_counts(sorted_col: str) -> Column:
    """Count the terms in a sorted array column using run-length encoding, which avoids a shuffle.

    Returns an array of structs with ``term`` and ``term_count`` fields.
    """
    run_ends_sql = f"array_compact(transform({sorted_col}, (term, n) -> IF(term <=> get({sorted_col}, n + 1), NULL, n)))"
    term_count_sql = f"struct({sorted_col}[n] AS term, n - coalesce(get(ends, i - 1), -1L) AS term_count)"
    return F.expr(
        f"transform(array({run_ends_sql}), ends -> transform(ends, (n, i) -> {term_count_sql}))[0]"
    )


def word_count(text: Column | str) -> Column:
    """Count the non-empty space-separated tokens."""
    return F.array_size(F.array_remove(F.split(text, " "), ""))


def sentences(text: Column | str, longer_than: int = 10) -> Column:
    """Split text on '.', '!' and '?' into trimmed sentences, keeping those over ``longer_than`` characters."""
    candidates = F.transform(
        F.regexp_extract_all(text, F.lit("[^.!?]+"), 0), trim_blanks
    )
    return F.filter(candidates, lambda sentence: F.length(sentence) > longer_than)


def has_vietnamese_letters(text: Column | str) -> Column:
    """Check whether the text contains any of ``VIETNAMESE_LETTERS``, ignoring case."""
    return F.lower(text).rlike(f"[{VIETNAMESE_LETTERS}]")


def search_tokens(text: Column | str) -> Column:
    """Tokenize text into case- and accent-folded alphanumeric terms for the keyword index."""
    unaccented = F.regexp_replace(
        _normalize_unicode(F.lower(text), "decompose"), r"\p{M}+", ""
    )
    return F.regexp_extract_all(
        _replace_each(unaccented, {"đ": "d"}), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def fold_case_and_accents(text: str) -> str:
    """Lowercase text and strip accents as ``search_tokens`` does, for use in Python-side helpers."""
    lowered = text.lower()
    return (
        lowered
        if lowered.isascii()
        else _COMBINING_MARKS.sub("", unicodedata.normalize("NFD", lowered)).replace(
            "đ", "d"
        )
    )
