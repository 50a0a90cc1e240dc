"""Queries that validate, clean and profile article text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.functions import text
from broadsheet.jobs import clean, ingest
from broadsheet.operators import cleaning, language
from broadsheet.operators.latency import compute_latency_stats
from broadsheet.plans.common import prepare_ordered_run, build_single_run_options
from broadsheet.sources.catalog import load, get_table_path
from broadsheet.sources.tables import Table
from broadsheet.workspace import allocate_scratch_dir


def _transform_text_fields(
    spark: SparkSession, data_dir: str, rewrite: Callable[[Column], Column]
) -> DataFrame:
    raw_articles = load(spark, data_dir, "raw_articles", spread=True)
    return raw_articles.select(
        "message_id",
        *(rewrite(F.col(name)).alias(name) for name in schemas.TEXT_FIELDS),
    )


def strip_editorial_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip bracketed notes, credits and "read more" suffixes from the raw text fields."""
    return _transform_text_fields(spark, data_dir, text.strip_editorial_markup)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up HTML tags, entities, invisible characters, mojibake and repeated whitespace in the raw text fields."""
    return _transform_text_fields(spark, data_dir, text.normalize_text)


def stream_validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming validation job and return the status of each raw message, whether valid or quarantined."""
    scratch_dir = allocate_scratch_dir(spark, "validate")
    valid_table = Table(spark, f"{scratch_dir}/raw", schemas.RAW_ARTICLE)
    quarantine_table = Table(
        spark, f"{scratch_dir}/quarantine", {"message_id": "bigint", "status": "string"}
    )
    ingest.validate(
        spark,
        get_table_path(data_dir, "raw_messages"),
        valid_table.path,
        quarantine_table.path,
        build_single_run_options(scratch_dir),
    )
    valid_messages = valid_table.read().selectExpr(
        "message_id", "'valid' AS status", "id", "source", "crawl_time"
    )
    return valid_messages.unionByName(quarantine_table.read(), allowMissingColumns=True)


def clean_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming cleaning job on the raw messages and return the first publishable article for each id."""
    scratch_dir = allocate_scratch_dir(spark, "clean")
    messages_path, stream_options = prepare_ordered_run(
        spark, data_dir, "raw_messages", ["message_id"], scratch_dir
    )
    table = Table(spark, f"{scratch_dir}/clean", schemas.ENRICHED_ARTICLE)
    training_path = get_table_path(data_dir, "cleaned_articles")
    clean.clean(
        spark,
        messages_path,
        training_path,
        table.path,
        f"{scratch_dir}/outgoing",
        f"{scratch_dir}/quarantine",
        stream_options,
    )
    return table.read()


def clean_articles_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean table from archived messages and return each message's ``verdict``."""
    scratch_dir = allocate_scratch_dir(spark, "backfill")
    schema = {**clean.CLEAN_ROW_SCHEMA, "verdict": "string"}
    accepted_table = Table(spark, f"{scratch_dir}/clean", schema)
    rejected_table = Table(spark, f"{scratch_dir}/refused", schema)
    clean.backfill(
        spark,
        get_table_path(data_dir, "raw_articles"),
        accepted_table.path,
        rejected_table.path,
    )
    results = (
        accepted_table.read()
        .fillna({"verdict": "accepted"})
        .union(rejected_table.read())
    )
    return results.selectExpr(
        "message_id",
        "id",
        "verdict",
        "title",
        "length(content) AS content_length",
        "word_count",
    )


def extract_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cleaned article into ordered sentences."""
    return cleaning.split_sentences(
        load(spark, data_dir, "cleaned_articles", spread=True)
    )


def vietnamese_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each article is labelled Vietnamese and whether its title and content contain Vietnamese letters."""
    return load(spark, data_dir, "cleaned_articles").select(
        "id",
        (F.col("language") == language.VIETNAMESE).alias("is_vietnamese"),
        text.has_vietnamese_letters("title").alias("title_has_letters"),
        text.has_vietnamese_letters("content").alias("content_has_letters"),
    )


def build_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the character profiles used for language detection, trained on the clean table."""
    table = Table(spark, allocate_scratch_dir(spark, "profiles"))
    clean.build_profiles(
        spark, get_table_path(data_dir, "cleaned_articles"), table.path
    )
    return table.read()


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each raw message using profiles trained on the clean table."""
    profiles = language.train_language_profiles(
        load(spark, data_dir, "cleaned_articles", spread=True)
    )
    predictions = language.with_language(
        load(spark, data_dir, "raw_articles", spread=True), profiles
    )
    deduplicated = predictions.select("message_id", "id", "language").distinct()
    return deduplicated.withColumn(
        "is_vietnamese", F.col("language") == language.VIETNAMESE
    )


def language_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the language detector and return the out-of-fold prediction for each labelled document."""
    labelled_docs = load(spark, data_dir, "documents", spread=True).filter(
        "lang IS NOT NULL"
    )
    predictions = language.cross_validate(labelled_docs, "text", "lang")
    return predictions.selectExpr(
        "doc_id", "lang", "predicted", "predicted = lang AS is_correct"
    )


def processing_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-source statistics comparing crawl-to-clean latency with its target."""
    return compute_latency_stats(load(spark, data_dir, "cleaned_articles"))
