"""Maintain the search table's documents: one per article id, with last-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import vectors
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.operators.ranking import latest_per_key
from broadsheet.schemas import INDEXED_ARTICLE, conform_to_schema
from broadsheet.workspace import materialize

DOCUMENT = {**INDEXED_ARTICLE, "last_message_id": "bigint"}
UNUSABLE_EMBEDDING = "unusable_embedding"


def has_invalid_embedding(embedding_col: str = "embedding") -> Column:
    """Check whether an embedding is present but invalid for search. Null embeddings are allowed."""
    return F.col(embedding_col).isNotNull() & ~vectors.is_valid_vector(embedding_col)


def as_documents(articles: DataFrame) -> DataFrame:
    """Conform articles with a ``message_id`` to the document schema, filling missing columns with null."""
    return conform_to_schema(
        articles.withColumnRenamed("message_id", "last_message_id"), DOCUMENT
    )


def upsert_documents(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert whole documents by id. ``stored`` is not shuffled as long as the incoming ids can be broadcast."""
    ids = broadcast_if_small(materialize(incoming.select("id").distinct()))
    return stored.join(ids, "id", "left_anti").unionByName(
        latest_per_key(incoming, "id", "last_message_id")
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Like ``upsert_documents``, but replace a stored document only if the change comes from a newer message."""
    ids = broadcast_if_small(materialize(changes.select("id").distinct()))
    versions = stored.join(ids, "id", "left_semi").withColumn("is_stored", F.lit(True))
    versions = versions.unionByName(changes.withColumn("is_stored", F.lit(False)))
    # Nulls sort first inside a struct, so a document with no last_message_id counts as the oldest version.
    latest = latest_per_key(
        versions, "id", F.struct("last_message_id", "is_stored")
    ).drop("is_stored")
    return stored.join(ids, "id", "left_anti").unionByName(latest)


def update_column(
    documents: DataFrame, updates: DataFrame, key: str, column: str
) -> DataFrame:
    """Update one column from ``updates``, which has one row per ``key``. Other documents and columns are unchanged."""
    new_values = broadcast_if_small(
        materialize(updates.select(key, F.col(column).alias("fresh")))
    )
    updated = documents.join(new_values, key, "left").withColumn(
        column, F.coalesce("fresh", column)
    )
    return updated.select(*documents.columns)
