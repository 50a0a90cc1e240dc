"""Batch and streaming jobs that maintain the trend tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet import schemas
from broadsheet.operators import front_page, trends
from broadsheet.operators.messages import encode_messages, with_batch_offsets
from broadsheet.operators.ranking import rank_all
from broadsheet.operators.trends import (
    DEFAULT_RULES,
    TRENDING_WINDOW_SCHEMA,
    TrendRules,
)
from broadsheet.operators.windows import WINDOW_MINUTES
from broadsheet.sources.logs import open_log
from broadsheet.sources.stop_words import read_stop_words
from broadsheet.sources.tables import ProgressMarkers, Table
from broadsheet.streaming import trends as live
from broadsheet.streaming.runner import StreamOptions, StreamingQueryGroup

INTERVAL_SECONDS = 60

WINDOW_COUNT = {
    "cluster_id": "bigint",
    "window_start": "timestamp",
    "article_count": "bigint",
}
WINDOW_COVERAGE = {**WINDOW_COUNT, "source_count": "bigint"}
SCORE_UPDATE = {**WINDOW_COVERAGE, "velocity": "double", "trending_score": "double"}
SPIKE_ALERT = {**WINDOW_COUNT, "z_score": "double"}


def _open_clustered_table(spark: SparkSession, clustered_table: str) -> Table:
    return Table(spark, clustered_table, schemas.CLUSTERED_ARTICLE)


def trending(
    spark: SparkSession,
    clustered_table: str,
    trending_table: str,
    rules: TrendRules = DEFAULT_RULES,
    top: int = trends.TOP_PER_WINDOW,
) -> None:
    """Score topics in sliding windows and overwrite the trending table with the top topics per window."""
    Table(spark, trending_table).replace(
        trends.rank_topics_per_window(
            _open_clustered_table(spark, clustered_table).read(), rules, top
        )
    )


def serve_topics(
    spark: SparkSession,
    clustered_table: str,
    topics_table: str,
    stop_words: str | None = None,
    rules: TrendRules = DEFAULT_RULES,
) -> None:
    """Overwrite the serving table with one labelled, flagged and ranked row per trending topic."""
    articles = _open_clustered_table(spark, clustered_table).read()
    Table(spark, topics_table).replace(
        front_page.build_served_topics(
            articles, read_stop_words(spark, stop_words), rules
        )
    )


def trending_stream(
    spark: SparkSession,
    clustered_table: str,
    trending_table: str,
    updates: str,
    stream: StreamOptions,
    rules: TrendRules = DEFAULT_RULES,
    lateness: str = live.WATERMARK_DELAY,
) -> None:
    """Score topics continuously, publishing score updates and appending ranked, finalized windows to the table.

    Streaming queries do not support ranking, so finalized windows are staged next to the checkpoint. After each
    trigger, those past the table's high-water mark are ranked and committed together with the new mark.
    """
    staging_schema = {
        name: dtype for name, dtype in TRENDING_WINDOW_SCHEMA.items() if name != "rank"
    }
    table = Table(spark, trending_table, TRENDING_WINDOW_SCHEMA)

    def append_ranked(windows: DataFrame, markers: ProgressMarkers) -> None:
        table.append(
            rank_all(windows, ["window_start"], trends.trend_sort_order()).select(
                *TRENDING_WINDOW_SCHEMA
            ),
            markers,
        )

    with StreamingQueryGroup(spark, stream, INTERVAL_SECONDS) as queries:
        articles = queries.follow(_open_clustered_table(spark, clustered_table))
        finalized_windows = rules.apply(
            live.aggregate_finalized_windows(
                articles, rules.window_minutes, lateness=lateness
            )
        )
        staging_table = queries.staging("finished", staging_schema)
        queries.start(
            "windows", finalized_windows.select(*staging_schema), staging_table
        )
        _start_updates(queries, articles, updates, rules, lateness)
        table.create()
        queries.run(upkeep=lambda: table.take_in(staging_table, append_ranked))


def _start_updates(
    queries: StreamingQueryGroup,
    articles: DataFrame,
    updates: str,
    rules: TrendRules,
    lateness: str,
) -> None:
    scored = with_batch_offsets(
        rules.apply(
            live.aggregate_running_windows(articles, rules.window_minutes, lateness)
        )
    )
    queries.start_updates(
        "updates",
        encode_messages(scored, key="cluster_id"),
        open_log(queries.spark, updates),
    )


def score_updates(
    spark: SparkSession,
    clustered_table: str,
    updates: str,
    stream: StreamOptions,
    rules: TrendRules = DEFAULT_RULES,
    lateness: str = live.WATERMARK_DELAY,
) -> None:
    """Publish a message, keyed by topic, whenever a topic's score in a window changes."""
    with StreamingQueryGroup(spark, stream, INTERVAL_SECONDS) as queries:
        _start_updates(
            queries,
            queries.follow(_open_clustered_table(spark, clustered_table)),
            updates,
            rules,
            lateness,
        )
        queries.run()


def latest_scores(spark: SparkSession, updates: str) -> DataFrame:
    """Return the latest update per topic and window. Counts only increase, so the latest is also the maximum."""
    update = F.from_json("payload", schemas.to_ddl(SCORE_UPDATE)).alias("update")
    published = open_log(spark, updates).read().select(update).select("update.*")
    key_cols = ("cluster_id", "window_start")
    return published.groupBy(*key_cols).agg(
        *(F.max(name).alias(name) for name in SCORE_UPDATE if name not in key_cols)
    )


def count_coverage(
    spark: SparkSession,
    clustered_table: str,
    output: str,
    stream: StreamOptions,
    window_minutes: int = WINDOW_MINUTES,
    lateness: str = live.WATERMARK_DELAY,
) -> None:
    """Append article and source counts per topic to a table as each sliding window is finalized."""
    with StreamingQueryGroup(spark, stream, INTERVAL_SECONDS) as queries:
        articles = queries.follow(_open_clustered_table(spark, clustered_table))
        finalized_windows = live.aggregate_finalized_windows(
            articles, window_minutes, lateness=lateness
        )
        queries.start(
            "windows", finalized_windows.select(*WINDOW_COVERAGE), Table(spark, output)
        )
        queries.run()


def alert_spikes(
    spark: SparkSession,
    clustered_table: str,
    alerts_table: str,
    stream: StreamOptions,
    window_minutes: int = WINDOW_MINUTES,
    lateness: str = live.WATERMARK_DELAY,
) -> None:
    """Append an alert to a table whenever a finalized window shows a spike in a topic's article count."""
    window_counts = Table(spark, f"{stream.checkpoint}/series", WINDOW_COUNT)
    with StreamingQueryGroup(spark, stream, INTERVAL_SECONDS) as queries:
        articles = queries.follow(_open_clustered_table(spark, clustered_table))
        finalized_windows = live.aggregate_finalized_windows(
            articles, window_minutes, window_minutes, lateness
        )
        queries.start("windows", finalized_windows.select(*WINDOW_COUNT), window_counts)
        alerts = live.detect_spike_alerts(window_counts.read_stream())
        queries.start_downstream("alerts", alerts, Table(spark, alerts_table))
        queries.run()
