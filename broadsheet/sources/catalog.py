"""Catalog of input tables, each stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet import schemas
from broadsheet.sources.tables import Table

TABLE_SCHEMAS = {
    "news_sites": schemas.SITE_RULES,
    "crawl_pages": schemas.FETCHED_PAGE,
    "raw_messages": schemas.MESSAGE,
    "raw_articles": schemas.RAW_ARTICLE,
    "cleaned_articles": schemas.CLEAN_ARTICLE,
    "embedding_messages": schemas.MESSAGE,
    "embedded_articles": schemas.EMBEDDED_ARTICLE,
    "indexed_articles": schemas.INDEXED_ARTICLE,
    "clustered_articles": schemas.CLUSTERED_ARTICLE,
    "stop_words": schemas.STOP_WORD,
    "search_requests": schemas.SEARCH_REQUEST,
    "reader_events": schemas.READER_EVENT,
    "word_vectors": schemas.WORD_VECTOR,
    "documents": schemas.LABELLED_DOCUMENT,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the storage path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> Table:
    """Return the named ``Table`` with its declared schema."""
    return Table(spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name])


def load(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read the named table as a DataFrame; see ``Table.read`` for ``spread``."""
    return table(spark, data_dir, table_name).read(spread)
