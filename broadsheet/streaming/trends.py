"""Topic coverage aggregations over a stream of clustered articles, windowed by ``event_time``.

A window is finalized once the watermark (the latest event time minus the allowed lateness) reaches its end. A
late article is still counted in any of its windows that remain open.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from broadsheet.operators import spikes, windows

WATERMARK_DELAY = "10 minutes"


def _group_by_window(
    articles: DataFrame,
    minutes: int,
    slide_minutes: int,
    lateness: str,
    window_key_fn: Callable[[str], Column] = F.col,
) -> GroupedData:
    watermarked_df = articles.where("cluster_id IS NOT NULL").withWatermark(
        "event_time", lateness
    )
    windowed_df = watermarked_df.withColumn(
        "window",
        F.window("event_time", f"{minutes} minutes", f"{slide_minutes} minutes"),
    )
    return windowed_df.groupBy(window_key_fn("window"), "cluster_id")


def _get_inclusive_window_end(window: str) -> Column:
    """Return the window's last microsecond, which the watermark passes at the same time as the window end.

    This is a smaller state key than the (start, end) struct, and Spark can sort by it without unpacking rows.
    """
    return F.window_time(window).alias("last_instant")


def _with_window_struct(groups: DataFrame, minutes: int) -> DataFrame:
    end = F.expr("last_instant + INTERVAL 1 MICROSECOND")
    start = F.timestamp_seconds(F.unix_seconds(end) - 60 * minutes)
    return groups.withColumn(
        "window", F.struct(start.alias("start"), end.alias("end"))
    ).drop("last_instant")


def _with_window_bounds(groups: DataFrame) -> DataFrame:
    return groups.withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    ).drop("window")


def aggregate_finalized_windows(
    articles: DataFrame,
    minutes: int = windows.WINDOW_MINUTES,
    slide_minutes: int = 1,
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate coverage per topic and window. Each window is emitted once, when it closes and its state is evicted."""
    groups = _group_by_window(
        articles, minutes, slide_minutes, lateness, _get_inclusive_window_end
    )
    coverage_df = _with_window_struct(
        groups.agg(*windows.build_coverage_aggregates(articles)), minutes
    )
    return _with_window_bounds(windows.with_window_details(coverage_df))


def aggregate_running_windows(
    articles: DataFrame,
    minutes: int = windows.WINDOW_MINUTES,
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Count articles and distinct sources per topic and sliding window, for a query in update mode."""
    source_count = F.size(F.collect_set("source")).cast("bigint").alias("source_count")
    return _with_window_bounds(
        _group_by_window(articles, minutes, 1, lateness).agg(
            F.count("*").alias("article_count"), source_count
        )
    )


def detect_spike_alerts(
    windows_df: DataFrame,
    history_windows: int = spikes.HISTORY_WINDOWS,
    threshold: float = spikes.SPIKE_Z_SCORE,
) -> DataFrame:
    """Return the windows that ``spikes.with_z_score`` would flag, from a stream of finalized tumbling windows."""

    def update_rolling_stats(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        recent_counts = deque(state.get[0] if state.exists else (), history_windows + 1)
        rows = []
        new_windows = (
            pair
            for pdf in batches
            for pair in zip(pdf["start"].tolist(), pdf["article_count"].tolist())
        )
        for start, count in sorted(new_windows):
            recent_counts.append(count)
            rows.append(
                (
                    key[0],
                    start,
                    count,
                    len(recent_counts),
                    sum(recent_counts),
                    sum(n * n for n in recent_counts),
                )
            )
        state.update((list(recent_counts),))
        yield pd.DataFrame(
            rows, columns=["cluster_id", "start", "article_count", "n", "sum", "sum2"]
        )

    counts_df = windows_df.select(
        "cluster_id", F.unix_seconds("window_start").alias("start"), "article_count"
    )
    schema = "cluster_id bigint, start bigint, article_count bigint, n bigint, sum bigint, sum2 bigint"
    moments_df = counts_df.groupBy("cluster_id").applyInPandasWithState(
        update_rolling_stats,
        schema,
        "counts array<bigint>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    stddev = F.expr("sqrt(try_divide(n * sum2 - sum * sum, n * (n - 1)))")
    score = spikes.z_score(F.col("article_count"), F.expr("sum / n"), stddev)
    start = F.timestamp_seconds("start").alias("window_start")
    return moments_df.where(score > threshold).select(
        "cluster_id", start, "article_count", score.alias("z_score")
    )
