"""Test each query that is fully expressible in SQL against its reference SQL."""

import pytest

from broadsheet.plans import (
    cleaning,
    cleaning_sql,
    duplicates,
    duplicates_sql,
    embeddings,
    embeddings_sql,
    readers,
    readers_sql,
    search,
    search_sql,
    storage,
    storage_sql,
    topics,
    topics_sql,
    trends,
    trends_sql,
)
from tests.support import assert_matches_sql

CASES = [
    (cleaning.strip_editorial_markup, cleaning_sql.STRIPPED_TEXTS),
    (cleaning.clean_text, cleaning_sql.NORMALIZED_TEXTS),
    (cleaning.stream_validate_messages, cleaning_sql.MESSAGE_STATUSES),
    (cleaning.clean_articles_backfill, cleaning_sql.BACKFILL_VERDICTS),
    (cleaning.extract_sentences, cleaning_sql.SENTENCES),
    (cleaning.vietnamese_flags, cleaning_sql.VIETNAMESE_FLAGS),
    (duplicates.dedup_by_id, duplicates_sql.FIRST_DELIVERIES),
    (duplicates.dedup_by_content, duplicates_sql.DISTINCT_CONTENTS),
    (duplicates.dedup_url_content_title, duplicates_sql.DUPLICATE_VERDICTS),
    (duplicates.similar_title_pairs, duplicates_sql.SIMILAR_TITLE_PAIRS),
    (duplicates.similar_content_pairs, duplicates_sql.SIMILAR_CONTENT_PAIRS),
    (duplicates.same_event_groups, duplicates_sql.EVENT_GROUPS),
    (duplicates.same_event_pair_similarity, duplicates_sql.TITLE_PAIR_COSINES),
    (duplicates.simhash_near_duplicate_pairs, duplicates_sql.FINGERPRINT_PAIRS),
    (duplicates.near_duplicate_groups, duplicates_sql.NEAR_DUPLICATE_GROUPS),
    (duplicates.stream_dedup_window, duplicates_sql.DEDUPLICATED_MESSAGES),
    (duplicates.stream_near_duplicate_filter, duplicates_sql.DEDUPLICATED_ARTICLES),
    (embeddings.embedding_landing_job, embeddings_sql.LANDED_EMBEDDINGS),
    (embeddings.tfidf_terms, embeddings_sql.TERM_WEIGHTS),
    (topics.assign_nearest_topic, topics_sql.NEAREST_TOPICS),
    (topics.cluster_membership_gate, topics_sql.MEMBERSHIP_VALIDATION),
    (topics.find_similar_in_topic, topics_sql.SIMILAR_IN_TOPIC),
    (topics.merge_clusters_by_centroid, topics_sql.CENTROID_MERGED_TOPICS),
    (topics.merge_clusters_by_keywords, topics_sql.KEYWORD_MERGED_TOPICS),
    (topics.cluster_stats, topics_sql.TOPIC_STATISTICS),
    (topics.cluster_titles, topics_sql.TOPIC_TITLES),
    (topics.cluster_quality, topics_sql.TOPIC_QUALITY),
    (topics.cluster_keyword_labels, topics_sql.KEYWORD_LABELS),
    (topics.cluster_tfidf_labels, topics_sql.DISTINCTIVE_WORDS),
    (topics.stream_attach_topics, topics_sql.TOPIC_ASSIGNMENTS),
    (trends.trending_batch_job, trends_sql.TRENDING_WINDOWS),
    (trends.trend_window_titles, trends_sql.WINDOW_TITLES),
    (trends.trend_multi_horizon, trends_sql.HORIZON_RANKINGS),
    (trends.breaking_news_windows, trends_sql.BREAKING_WINDOWS),
    (trends.spike_zscore, trends_sql.Z_SCORES),
    (trends.spike_moving_average, trends_sql.MOVING_AVERAGES),
    (trends.topic_first_occurrence, trends_sql.OCCURRENCES),
    (trends.rapid_growth, trends_sql.GROWTH_RATES),
    (trends.composite_trend_score, trends_sql.COMPOSITE_SCORES),
    (trends.trend_time_decay, trends_sql.DECAYED_SCORES),
    (trends.trend_boost_and_penalty, trends_sql.ADJUSTED_SCORES),
    (trends.top_trending, trends_sql.TOP_TOPICS),
    (trends.category_trending, trends_sql.TOP_TOPICS_PER_CATEGORY),
    (trends.trending_topics_table, trends_sql.SERVED_TOPICS),
    (trends.trending_lists, trends_sql.FILTERED_LISTS),
    (trends.breaking_topics, trends_sql.BREAKING_TOPICS),
    (trends.topic_details, trends_sql.TOPIC_DETAILS),
    (trends.trending_by_category, trends_sql.CATEGORY_SECTIONS),
    (trends.trending_stream_job, trends_sql.FINALIZED_TRENDING_WINDOWS),
    (trends.stream_trend_updates, trends_sql.LATEST_SCORES),
    (trends.stream_late_articles, trends_sql.COVERAGE_WITH_LATE_ARRIVALS),
    (trends.stream_spike_alerts, trends_sql.SPIKE_ALERTS),
    (search.build_postings, search_sql.POSTINGS),
    (search.update_postings, search_sql.CHANGED_TERMS),
    (search.keyword_search, search_sql.KEYWORD_PAGES),
    (search.search_result_totals, search_sql.RESULT_TOTALS),
    (search.semantic_search, search_sql.VECTOR_PAGES),
    (search.search_facets, search_sql.FACETS),
    (search.articles_by_topic, search_sql.LATEST_PER_TOPIC),
    (readers.article_lookup, readers_sql.EVENTS_WITH_ARTICLES),
    (readers.reader_profiles, readers_sql.READER_PROFILES),
    (readers.cold_start_recommendations, readers_sql.COLD_START_LISTS),
    (readers.stream_reading_history, readers_sql.READING_HISTORIES),
    (storage.raw_zone_archive, storage_sql.ARCHIVE_FOLDERS),
    (storage.append_with_new_columns, storage_sql.WIDENED_EMBEDDING_TABLE),
    (storage.search_index_job, storage_sql.UPSERTED_SEARCH_TABLE),
    (storage.search_table_merge, storage_sql.MERGED_SEARCH_TABLE),
    (storage.update_trending_scores, storage_sql.UPDATED_SCORES),
    (storage.retention_by_layer, storage_sql.RETENTION_REPORT),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0
