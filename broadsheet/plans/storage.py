"""Queries that run table write, merge and retention jobs and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.jobs import chain, clean, embed, index, ingest, maintain
from broadsheet.plans.common import AS_OF, build_single_run_options
from broadsheet.sources.catalog import load, get_table_path
from broadsheet.sources.logs import ParquetLog
from broadsheet.sources.raw_zone import RawZone
from broadsheet.sources.tables import Table
from broadsheet.workspace import allocate_scratch_dir

_HAS_EMBEDDING = "embedding IS NOT NULL AS has_embedding"


def raw_zone_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw messages to the raw zone, partitioned by source and date, and return per-partition statistics."""
    scratch_dir = allocate_scratch_dir(spark, "archive")
    raw_zone_path = f"{scratch_dir}/raw"
    ingest.archive(
        spark,
        get_table_path(data_dir, "raw_messages"),
        raw_zone_path,
        f"{scratch_dir}/quarantine",
        build_single_run_options(scratch_dir),
    )
    by_partition = (
        RawZone(spark, raw_zone_path)
        .read()
        .groupBy("source", F.col("date").alias("crawl_date"))
    )
    return by_partition.agg(
        F.count("*").alias("message_count"),
        F.count_distinct("id").alias("article_count"),
        F.sum(F.length("content")).alias("content_length"),
    )


def publish_article_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned articles to a log as keyed JSON messages and return the messages."""
    log = ParquetLog(spark, allocate_scratch_dir(spark, "messages"))
    clean.publish(spark, get_table_path(data_dir, "cleaned_articles"), log.path)
    return log.read().selectExpr(
        "message_key", "payload", "sort_array(json_object_keys(payload)) AS field_names"
    )


def append_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append messages with a new ``cluster_id`` column and return the embedding table with the merged schema."""
    table = Table(spark, allocate_scratch_dir(spark, "embedded"))
    table.replace(load(spark, data_dir, "embedded_articles"))
    embed.append_embeddings(
        spark, get_table_path(data_dir, "embedding_messages"), table.path
    )
    origin_expr = "IF(_metadata.file_path RLIKE '-append/[^/]+$', 'appended', 'existing') AS origin"
    dimensions_expr = "array_size(embedding) AS dimensions"
    return table.read().selectExpr(
        origin_expr,
        "message_id",
        "id",
        "title",
        "crawl_time",
        dimensions_expr,
        "cluster_id",
    )


def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of embedding messages into a copy of the search table and return the result."""
    scratch_dir = allocate_scratch_dir(spark, "index")
    table = index.open_search_table(spark, f"{scratch_dir}/search")
    table.replace(load(spark, data_dir, "indexed_articles"))
    index.index(
        spark,
        get_table_path(data_dir, "embedding_messages"),
        table.path,
        f"{scratch_dir}/rejected",
        build_single_run_options(scratch_dir),
    )
    columns = (
        *schemas.ENRICHED_ARTICLE,
        "cluster_id",
        "trending_score",
        _HAS_EMBEDDING,
        "last_message_id",
    )
    return table.read().selectExpr(*columns)


def search_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the embedding table into a copy of the search table and return each document with its merge action."""
    scratch_dir = allocate_scratch_dir(spark, "merge")
    merged_table = index.open_search_table(spark, f"{scratch_dir}/search")
    incoming_path = get_table_path(data_dir, "embedded_articles")
    existing_path = get_table_path(data_dir, "indexed_articles")
    index.bulk_load(
        spark,
        incoming_path,
        existing_path,
        f"{scratch_dir}/rejected",
        merged_table.path,
    )
    existing_ids = load(spark, data_dir, "indexed_articles").selectExpr(
        "id", "'replaced' AS action"
    )
    action_expr = "IF(last_message_id IS NULL, 'untouched', coalesce(action, 'inserted')) AS action"
    columns = (
        *schemas.TEXT_FIELDS,
        "source",
        "crawl_time",
        "cluster_id",
        "trending_score",
        _HAS_EMBEDDING,
    )
    return (
        merged_table.read()
        .join(existing_ids, "id", "left")
        .selectExpr("id", action_expr, *columns)
    )


def update_trending_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest topic scores to a copy of the search table and return each article's old and new score."""
    updated_table = index.open_search_table(
        spark, allocate_scratch_dir(spark, "search")
    )
    clustered_path = get_table_path(data_dir, "clustered_articles")
    existing_path = get_table_path(data_dir, "indexed_articles")
    updated_clusters = index.update_scores(
        spark, clustered_path, existing_path, updated_table.path
    ).selectExpr("cluster_id", "true AS was_updated")
    previous_scores = load(spark, data_dir, "indexed_articles").selectExpr(
        "id", "trending_score AS previous_score"
    )
    comparison = (
        updated_table.read()
        .join(previous_scores, "id")
        .join(updated_clusters, "cluster_id", "left")
        .fillna({"was_updated": False})
    )
    return comparison.select(
        "id", "title", "cluster_id", "previous_score", "trending_score", "was_updated"
    )


def retention_by_layer(
    spark: SparkSession, data_dir: str, now: str = AS_OF
) -> DataFrame:
    """Write each storage layer without its expired rows and summarize the expired and retained data."""
    return maintain.expire(
        spark, data_dir, allocate_scratch_dir(spark, "retention"), now
    )


def log_and_raw_zone_retention_job(
    spark: SparkSession, data_dir: str, now: str = AS_OF
) -> DataFrame:
    """Apply retention to the raw log, cleaned log and raw zone, and return the remaining records."""
    scratch_dir = allocate_scratch_dir(spark, "log-retention")
    raw_log = ParquetLog(spark, f"{scratch_dir}/raw")
    cleaned_log = ParquetLog(spark, f"{scratch_dir}/cleaned")
    raw_zone = RawZone(spark, f"{scratch_dir}/zone")
    raw_log.append(load(spark, data_dir, "raw_messages"))
    clean.publish(
        spark,
        get_table_path(data_dir, "cleaned_articles"),
        cleaned_log.path,
        time="process_time",
    )
    raw_zone.append(load(spark, data_dir, "raw_articles"))
    maintain.expire_logs(spark, raw_log.path, cleaned_log.path, raw_zone.path, now)

    message_columns = (
        "message_key AS record_key",
        "unix_millis(arrived_at) AS record_time",
    )
    return (
        raw_log.read()
        .selectExpr("'raw_log' AS layer", *message_columns, "payload AS body")
        .union(
            cleaned_log.read().selectExpr(
                "'cleaned_log'",
                *message_columns,
                "from_json(payload, 'content string').content",
            )
        )
        .union(raw_zone.read().selectExpr("'raw_zone'", "id", "crawl_time", "content"))
    )


def search_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search table from the cleaned log, computing embeddings from ``word_vectors``."""
    scratch_dir = allocate_scratch_dir(spark, "rebuild")
    cleaned_path, embedded_path, search_path, *other_paths = (
        f"{scratch_dir}/{name}"
        for name in (
            "cleaned",
            "embedded",
            "search",
            "rejected",
            "embedding",
            "indexing",
        )
    )
    clean.publish(spark, get_table_path(data_dir, "cleaned_articles"), cleaned_path)
    chain.rebuild_search(
        spark,
        cleaned_path,
        embedded_path,
        search_path,
        *other_paths,
        model=get_table_path(data_dir, "word_vectors"),
    )
    return (
        index.open_search_table(spark, search_path)
        .read()
        .drop("cluster_id", "trending_score")
    )


def news_end_to_end_job(
    spark: SparkSession, data_dir: str, now: str = AS_OF
) -> DataFrame:
    """Run the full pipeline on the raw messages and return the search table with topics and trending scores."""
    lake_dir = allocate_scratch_dir(spark, "lake")
    chain.run_chain(
        spark,
        get_table_path(data_dir, "raw_messages"),
        get_table_path(data_dir, "cleaned_articles"),
        lake_dir,
        now,
    )
    table = index.open_search_table(spark, get_table_path(lake_dir, "indexed_articles"))
    return table.read().select(
        "id",
        "title",
        "source",
        "crawl_time",
        "word_count",
        "cluster_id",
        "trending_score",
    )
