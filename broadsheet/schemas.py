"""Table and message payload schemas, defined as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

EMBEDDING_DIMENSIONS = 768
TEXT_FIELDS = ("title", "description", "content")

ARTICLE: Schema = {
    "id": "string",
    "url": "string",
    "title": "string",
    "description": "string",
    "content": "string",
    "author": "string",
    "source": "string",
    "category": "string",
    "tags": "array<string>",
    "image_url": "string",
    "publish_time": "bigint",
    "crawl_time": "bigint",
}
REQUIRED_FIELDS = ("id", "url", "title", "content", "source", "crawl_time")

# Maps column names to JSON payload field names where the two differ.
PAYLOAD_FIELD_NAMES = {
    "image_url": "imageUrl",
    "publish_time": "publishTime",
    "crawl_time": "crawlTime",
}

ENRICHED_ARTICLE: Schema = {**ARTICLE, "language": "string", "word_count": "int"}
EMBEDDING_FIELDS: Schema = {
    "embedding": "array<double>",
    "embedding_model": "string",
    "embedding_time": "string",
}

CLEAN_PAYLOAD: Schema = {**ENRICHED_ARTICLE, "process_time": "string"}
EMBEDDED_PAYLOAD: Schema = {**CLEAN_PAYLOAD, **EMBEDDING_FIELDS, "cluster_id": "bigint"}

MESSAGE: Schema = {
    "message_id": "bigint",
    "message_key": "string",
    "payload": "string",
    "arrived_at": "timestamp",
}
RAW_ARTICLE: Schema = {"message_id": "bigint", **ARTICLE}
CLEAN_ARTICLE: Schema = {**ENRICHED_ARTICLE, "process_time": "timestamp"}
EMBEDDED_ARTICLE: Schema = {
    "message_id": "bigint",
    **ENRICHED_ARTICLE,
    **EMBEDDING_FIELDS,
}
INDEXED_ARTICLE: Schema = {
    **ENRICHED_ARTICLE,
    "cluster_id": "bigint",
    "trending_score": "double",
    "embedding": "array<double>",
}
CLUSTERED_ARTICLE: Schema = {
    "message_id": "bigint",
    "id": "string",
    "cluster_id": "bigint",
    "title": "string",
    "source": "string",
    "category": "string",
    "image_url": "string",
    "publish_time": "bigint",
    "crawl_time": "bigint",
    "event_time": "timestamp",
    "arrived_at": "timestamp",
}
SITE_RULES: Schema = {
    "source": "string",
    "base_url": "string",
    "link_selector": "string",
    "link_pattern": "string",
    "title_selector": "string",
    "description_selector": "string",
    "content_selector": "string",
    "skip_marker": "string",
    "author_selector": "string",
    "category_selector": "string",
    "category_position": "int",
    "tag_selector": "string",
    "time_selector": "string",
    "time_attribute": "string",
}
FETCHED_PAGE: Schema = {
    "page_id": "bigint",
    "crawl_id": "bigint",
    "source": "string",
    "kind": "string",
    "url": "string",
    "fetched_at": "timestamp",
    "html": "string",
}
SEARCH_REQUEST: Schema = {
    "request_id": "bigint",
    "query_text": "string",
    "page_number": "int",
    "page_size": "int",
    "source": "string",
    "category": "string",
    "embedding": "array<double>",
}
READER_EVENT: Schema = {
    "user_id": "string",
    "article_id": "string",
    "event_type": "string",
    "event_time": "timestamp",
}
STOP_WORD: Schema = {"word": "string"}
WORD_VECTOR: Schema = {"token": "string", "embedding": "array<double>"}
LABELLED_DOCUMENT: Schema = {"doc_id": "bigint", "text": "string", "lang": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, in order, filling those missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0), schema).limit(0)
