"""Queries for article deduplication and near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet import schemas
from broadsheet.functions.fingerprints import simhash32, simhash
from broadsheet.jobs import clean
from broadsheet.operators import dedup
from broadsheet.plans.common import prepare_ordered_run
from broadsheet.sources.catalog import load
from broadsheet.sources.tables import Table
from broadsheet.workspace import allocate_scratch_dir


def _load_cleaned_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cleaned_articles", spread=True)


def _find_similar_pairs(
    spark: SparkSession, data_dir: str, text: str, threshold: float
) -> DataFrame:
    pairs = dedup.similar_pairs(
        _load_cleaned_articles(spark, data_dir).select("id", text), text, threshold
    )
    return pairs.selectExpr("a.id AS id_a", "b.id AS id_b", "similarity")


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw articles by ID, returning the first delivery and the delivery count."""
    raw_articles = load(spark, data_dir, "raw_articles")
    return dedup.deduplicate_by_id(
        raw_articles.select(
            "id", "message_id", "url", "title", "content", "source", "crawl_time"
        )
    )


def dedup_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by exact content, returning the earliest crawled article and the number of copies."""
    articles = load(spark, data_dir, "cleaned_articles").select(
        "id", "title", "source", "crawl_time", "content"
    )
    return dedup.deduplicate_by_content(articles).select(
        "id", "content_hash", "title", "source", "crawl_time", "copies"
    )


def dedup_url_content_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which earlier message, if any, each raw message duplicates by URL, content or title similarity."""
    return dedup.classify_duplicates(load(spark, data_dir, "raw_articles"))


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all article pairs whose title similarity meets the same-event threshold."""
    return _find_similar_pairs(spark, data_dir, "title", dedup.TITLE_SIMILARITY)


def similar_content_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs with near-duplicate content, using signatures that produce no false negatives."""
    return _find_similar_pairs(spark, data_dir, "content", dedup.CONTENT_SIMILARITY)


def same_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles transitively by title similarity, with each group's first article, size and source count."""
    return dedup.similarity_groups(
        _load_cleaned_articles(spark, data_dir), "title", dedup.TITLE_SIMILARITY
    )


def same_event_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indexed article pairs with similar titles, adding embedding cosine similarity as a cross-check."""
    return dedup.score_title_pairs_by_cosine(load(spark, data_dir, "indexed_articles"))


def simhash_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's content SimHash in the legacy 32-bit form and the 60-bit form used for matching."""
    fingerprints = simhash32("content").alias("simhash"), simhash("content").alias(
        "simhash_wide"
    )
    return _load_cleaned_articles(spark, data_dir).select("id", *fingerprints)


def simhash_near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all article pairs whose content fingerprints have a Hamming distance of at most 3."""
    return dedup.fingerprint_pairs(_load_cleaned_articles(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates transitively, linking pairs at most 24 hours apart, and flag the retained article."""
    articles = _load_cleaned_articles(spark, data_dir)
    groups = dedup.similarity_groups(
        articles, "content", dedup.CONTENT_SIMILARITY, dedup.DEDUP_WINDOW_MS
    )
    return groups.selectExpr(
        "id", "first_id AS kept_id", "group_size", "id = first_id AS is_kept"
    )


def stream_dedup_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages after streaming deduplication by ID within a 24-hour window."""
    scratch_dir = allocate_scratch_dir(spark, "repeats")
    input_path, stream_options = prepare_ordered_run(
        spark, data_dir, "raw_articles", ["crawl_time", "message_id"], scratch_dir
    )
    output_table = Table(spark, f"{scratch_dir}/kept", schemas.RAW_ARTICLE)
    clean.suppress_repeats(spark, input_path, output_table.path, stream_options)
    return output_table.read().select("message_id", "id", "title", "crawl_time")


def stream_near_duplicate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned articles after a stream drops near-duplicates of any article from the previous 24 hours."""
    scratch_dir = allocate_scratch_dir(spark, "near-duplicates")
    input_path, stream_options = prepare_ordered_run(
        spark, data_dir, "cleaned_articles", ["crawl_time", "id"], scratch_dir
    )
    output_table = Table(
        spark, f"{scratch_dir}/kept", {**schemas.CLEAN_ARTICLE, "fingerprint": "bigint"}
    )
    clean.drop_near_duplicates(spark, input_path, output_table.path, stream_options)
    return output_table.read().select("id", "source", "crawl_time", "fingerprint")
