"""Queries for trend scoring, topic ranking and spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.times import HOUR_MS, instant_ms
from broadsheet.jobs import trending
from broadsheet.operators import front_page, spikes, trends, windows
from broadsheet.plans.common import AS_OF, prepare_ordered_run, build_single_run_options
from broadsheet.sources import catalog
from broadsheet.sources.catalog import load, get_table_path
from broadsheet.sources.replay import replay_by_period
from broadsheet.sources.tables import Table
from broadsheet.workspace import allocate_scratch_dir

REPLAY_BATCH_HOURS = 6

_SOURCE_TABLE = "clustered_articles"
_COVERAGE_COLUMNS = ("cluster_id", "window_start", "article_count", "source_count")


def _load_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.compute_coverage_series(load(spark, data_dir, _SOURCE_TABLE)).drop(
        "source_count"
    )


def _compute_composite_scores(
    spark: SparkSession, data_dir: str, now: str, *details: str
) -> DataFrame:
    window_ranges_df = trends.find_trending_window_ranges(
        load(spark, data_dir, _SOURCE_TABLE)
    )
    unused_columns = {"sources", "earliest_publish", *windows.LEAD_COLUMNS} - set(
        details
    )
    return trends.with_composite_score(
        window_ranges_df.drop(*unused_columns), instant_ms(now)
    )


def _load_trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.get_trending_topics(load(spark, data_dir, _SOURCE_TABLE))


def trending_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trending table of the top 50 topics per ten-minute window, sliding every minute."""
    table = Table(
        spark, allocate_scratch_dir(spark, "trending"), trends.TRENDING_WINDOW_SCHEMA
    )
    trending.trending(spark, get_table_path(data_dir, _SOURCE_TABLE), table.path)
    return table.read()


def trend_window_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article titles in each topic's trending windows."""
    return trends.get_window_titles(load(spark, data_dir, _SOURCE_TABLE))


def trend_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 topics per 5-, 30- and 120-minute window."""
    ranked_df = trends.rank_topics_per_horizon(load(spark, data_dir, _SOURCE_TABLE))
    count_columns = ("article_count", "source_count")
    return ranked_df.select(
        "horizon_minutes",
        "window_start",
        "cluster_id",
        *count_columns,
        "velocity",
        "trending_score",
        "rank",
    )


def breaking_news_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows where a topic's article count rises sharply compared with the previous ten minutes."""
    return spikes.detect_breaking_windows(load(spark, data_dir, _SOURCE_TABLE)).select(
        "cluster_id",
        "window_start",
        "article_count",
        "previous_count",
        "velocity_change",
        "is_breaking",
    )


def spike_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling z-score of each topic's ten-minute article counts."""
    return spikes.with_z_score(_load_article_counts(spark, data_dir))


def spike_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare short and long moving averages of each topic's ten-minute article counts."""
    return spikes.with_moving_averages(_load_article_counts(spark, data_dir))


def topic_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each topic's active windows chronologically and flag the first."""
    return spikes.with_occurrence(_load_article_counts(spark, data_dir))


def rapid_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's growth rate between consecutive active windows."""
    return spikes.with_growth(_load_article_counts(spark, data_dir))


def composite_trend_score(
    spark: SparkSession, data_dir: str, now: str = AS_OF
) -> DataFrame:
    """Score each trending window by frequency, velocity, source diversity and recency."""
    score_columns = (
        "frequency_score",
        "velocity_score",
        "diversity_score",
        "recency_score",
    )
    return windows.explode_window_ranges(
        _compute_composite_scores(spark, data_dir, now)
    ).select(*_COVERAGE_COLUMNS, *score_columns, "trending_score")


def trend_time_decay(spark: SparkSession, data_dir: str, now: str = AS_OF) -> DataFrame:
    """Apply time decay to each trending window's score based on the age of its latest article."""
    decayed_df = trends.with_time_decay(
        trends.find_trending_window_ranges(load(spark, data_dir, _SOURCE_TABLE)),
        instant_ms(now),
    )
    return windows.explode_window_ranges(decayed_df).select(
        *_COVERAGE_COLUMNS, "trending_score", "hours_old", "decayed_score"
    )


def trend_boost_and_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's ten-minute scores, doubled for spikes and penalized for low source or article counts."""
    adjusted_df = trends.with_adjusted_score(
        windows.compute_coverage_series(load(spark, data_dir, _SOURCE_TABLE))
    )
    return adjusted_df.select(
        *_COVERAGE_COLUMNS, "base_score", "is_spike", "adjusted_score"
    )


def top_trending(spark: SparkSession, data_dir: str, now: str = AS_OF) -> DataFrame:
    """Return the top 20 topics by composite score."""
    top_topics_df = front_page.get_top_topics(
        trends.get_peak_windows(_compute_composite_scores(spark, data_dir, now))
    )
    return top_topics_df.select("rank", *_COVERAGE_COLUMNS, "trending_score")


def category_trending(
    spark: SparkSession, data_dir: str, now: str = AS_OF
) -> DataFrame:
    """Return the top five topics per category by composite score."""
    top_topics_df = front_page.get_top_topics_per_category(
        trends.get_peak_windows(
            _compute_composite_scores(spark, data_dir, now, "category")
        )
    )
    return top_topics_df.select(
        "cluster_id", "category", "category_rank", "window_start", "trending_score"
    )


def trending_topics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table with each trending topic's peak window, label, spike flag and rank."""
    table = Table(spark, allocate_scratch_dir(spark, "topics"))
    trending.serve_topics(
        spark,
        get_table_path(data_dir, _SOURCE_TABLE),
        table.path,
        get_table_path(data_dir, "stop_words"),
    )
    return table.read()


def trending_lists(
    spark: SparkSession, data_dir: str, limit: int = front_page.LIST_LENGTH
) -> DataFrame:
    """Return the overall and per-category trending lists for serving."""
    lists_df = front_page.build_filtered_lists(
        _load_trending_topics(spark, data_dir), limit
    )
    return lists_df.select(
        "category_filter",
        "rank",
        "cluster_id",
        "window_start",
        "article_count",
        "trending_score",
    )


def breaking_topics(
    spark: SparkSession, data_dir: str, limit: int = front_page.BREAKING_LIST_LENGTH
) -> DataFrame:
    """Return the highest-scoring topics that spike or reach five articles per minute."""
    flagged_df = front_page.with_spike_flag(
        _load_trending_topics(spark, data_dir), load(spark, data_dir, _SOURCE_TABLE)
    )
    return front_page.get_breaking_topics(flagged_df, limit).select(
        "rank",
        "cluster_id",
        "window_start",
        "trending_score",
        "velocity",
        "is_spike",
        "is_breaking",
    )


def topic_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trending topic with an array of its ten latest articles."""
    details_df = front_page.with_latest_articles(
        _load_trending_topics(spark, data_dir),
        load(spark, data_dir, "indexed_articles"),
    )
    return details_df.select(
        "cluster_id", "window_start", "article_count", "trending_score", "articles"
    )


def trending_by_category(
    spark: SparkSession, data_dir: str, limit: int = front_page.TOPICS_PER_CATEGORY
) -> DataFrame:
    """Group the top 100 topics by category for the front page, keeping up to ``limit`` per category."""
    sections_df = front_page.build_category_sections(
        _load_trending_topics(spark, data_dir), limit
    )
    return sections_df.select(
        "category", "category_rank", "cluster_id", "overall_rank", "trending_score"
    )


def trending_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trending table with the streaming job, ranking all trending topics in each finalized window."""
    scratch_dir = allocate_scratch_dir(spark, "trending")
    articles_path, stream_options = prepare_ordered_run(
        spark, data_dir, _SOURCE_TABLE, ["event_time", "message_id"], scratch_dir
    )
    table = Table(spark, f"{scratch_dir}/trending", trends.TRENDING_WINDOW_SCHEMA)
    trending.trending_stream(
        spark, articles_path, table.path, f"{scratch_dir}/updates", stream_options
    )
    return table.read()


def stream_trend_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score emitted by the stream for each topic and window, including open windows."""
    scratch_dir = allocate_scratch_dir(spark, "updates")
    articles_path, stream_options = prepare_ordered_run(
        spark, data_dir, _SOURCE_TABLE, ["event_time", "message_id"], scratch_dir
    )
    trending.score_updates(
        spark, articles_path, f"{scratch_dir}/updates", stream_options
    )
    return trending.latest_scores(spark, f"{scratch_dir}/updates")


def stream_late_articles(
    spark: SparkSession, data_dir: str, delivery_hours: int = REPLAY_BATCH_HOURS
) -> DataFrame:
    """Compute topic coverage per finalized window, replaying articles in arrival order and dropping late data."""
    scratch_dir = allocate_scratch_dir(spark, "coverage")
    source_table = catalog.table(spark, data_dir, _SOURCE_TABLE)
    replay = replay_by_period(
        source_table, "arrived_at", delivery_hours * HOUR_MS, f"{scratch_dir}/replay"
    )
    table = Table(spark, f"{scratch_dir}/coverage", trending.WINDOW_COVERAGE)
    trending.count_coverage(
        spark,
        replay.path,
        table.path,
        build_single_run_options(scratch_dir, replay.files_per_batch),
    )
    return table.read()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic spike alerts emitted by the stream for finalized windows."""
    scratch_dir = allocate_scratch_dir(spark, "alerts")
    articles_path, stream_options = prepare_ordered_run(
        spark, data_dir, _SOURCE_TABLE, ["event_time", "message_id"], scratch_dir
    )
    table = Table(spark, f"{scratch_dir}/alerts", trending.SPIKE_ALERT)
    trending.alert_spikes(spark, articles_path, table.path, stream_options)
    return table.read()
