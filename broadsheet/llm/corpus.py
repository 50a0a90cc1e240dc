"""Shared helpers and input contract for the corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators may scan it more than once, so it
should be a materialized table. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- When the smallest id takes precedence, null ids sort last, and rows that share an id count as one document.
- Duplicate rows are preserved and get the same result. An empty corpus returns an empty result.
- Other columns pass through regardless of name, unless an output column of the same name overwrites them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.workspace import materialize_parquet

# Join key between annotations and their source rows. The hash distinguishes different texts that share an id.
ROW_KEY = ("doc_id", "text_hash")
ROW_KEY_SCHEMA = "doc_id long, text_hash int"
MAX_DOC_ID = 2**63 - 1

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def _row_key() -> dict[str, Column]:
    return {
        "doc_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        "text_hash": F.hash(text_or_empty()),
    }


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``, all non-null."""
    return docs.select(
        *(expr.alias(name) for name, expr in _row_key().items()),
        text_or_empty().alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    return unique_column_name(df, name) if name.lower() in existing_names else name


def _join_on_row_key(
    docs: DataFrame, annotations_df: DataFrame, how: str
) -> tuple[DataFrame, dict[str, str]]:
    aliases = {name: unique_column_name(docs, name) for name in annotations_df.columns}
    keyed_docs = docs.withColumns(
        {aliases[name]: expr for name, expr in _row_key().items()}
    )
    return (
        keyed_docs.join(
            annotations_df.withColumnsRenamed(aliases),
            [aliases[name] for name in ROW_KEY],
            how,
        ),
        aliases,
    )


def materialize_annotations(annotations_df: DataFrame) -> DataFrame:
    """Materialize corpus-scale annotations. A merge hint prevents broadcasts, as their files understate their size."""
    return materialize_parquet(annotations_df).hint("merge")


def with_annotations(
    docs: DataFrame,
    annotations_df: DataFrame,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join ``annotations_df``, which must be unique on ``ROW_KEY``, filling missing values from ``defaults``."""
    joined, aliases = _join_on_row_key(docs, annotations_df, "left")
    annotation_cols = {
        name: F.col(alias) for name, alias in aliases.items() if name not in ROW_KEY
    }
    annotation_cols |= {
        name: F.coalesce(annotation_cols[name], F.lit(value))
        for name, value in (defaults or {}).items()
    }
    return joined.withColumns(annotation_cols).drop(*aliases.values())


def anti_join_on_row_key(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``annotations_df``."""
    joined, aliases = _join_on_row_key(
        docs, annotations_df.select(*ROW_KEY), "left_anti"
    )
    return joined.drop(*aliases.values())


def select_distinct_matches(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is in ``annotations_df``, deduplicated on that key."""
    joined, aliases = _join_on_row_key(
        docs, annotations_df.select(*ROW_KEY), "left_semi"
    )
    return joined.dropDuplicates(list(aliases.values())).drop(*aliases.values())


def with_text(docs: DataFrame, text: Column, condition: Column) -> DataFrame:
    """Replace ``text`` in rows matching ``condition``, and update their ``n_chars`` if that integer column exists."""
    docs = docs.withColumn("text", F.when(condition, text).otherwise(F.col("text")))
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return docs
    return docs.withColumn(
        "n_chars", F.when(condition, F.length("text")).otherwise(F.col("n_chars"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``, avoiding per-element re-evaluation inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def window_count(count: Column, width: int) -> Column:
    """Count the sliding windows over ``count`` items. Non-empty input shorter than ``width`` counts as one window."""
    return F.greatest(count - width + 1, F.least(count, F.lit(1)))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column) -> Column:
    """Split text on ASCII whitespace without normalizing it."""
    return matches(text, r"\S+")


def terms(text: Column) -> Column:
    """Extract lowercase alphanumeric terms. Thai, Japanese and Chinese have no spaces and are split per character."""
    unspaced_ranges = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
    word_char_class = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{unspaced_ranges}]]"
    # Try ASCII first, as the full character class is slow. Possessive quantifiers avoid stack overflows on long words.
    return matches(
        F.lower(text), rf"(?:[a-z0-9]++|{word_char_class})++|[{unspaced_ranges}]"
    )
