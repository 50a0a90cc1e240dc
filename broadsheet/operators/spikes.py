"""Spike detection for topic coverage.

Except for ``detect_breaking_windows``, the transforms take the output of ``windows.compute_coverage_series``, which
has one row per topic and active window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from broadsheet.operators import windows

HISTORY_WINDOWS = 12
SPIKE_Z_SCORE = 2.0
SHORT_WINDOWS = 3
LONG_WINDOWS = 12
SPIKE_RATIO = 1.5
RAPID_GROWTH = 0.5
BREAKING_CHANGE = 2.0

# Added to denominators to avoid division by zero when the history is constant.
_EPSILON = 0.001


def _topic_window_spec() -> WindowSpec:
    return Window.partitionBy("cluster_id").orderBy("window_start")


def z_score(count: Column, mean: Column, stddev: Column) -> Column:
    """Return the number of standard deviations by which ``count`` exceeds the mean."""
    return (count - mean) / (stddev + _EPSILON)


def with_z_score(
    series: DataFrame, lookback: int = HISTORY_WINDOWS, threshold: float = SPIKE_Z_SCORE
) -> DataFrame:
    """Add a rolling z-score over the current and ``lookback`` preceding windows; null for a topic's first window."""
    frame = _topic_window_spec().rowsBetween(-lookback, 0)
    rolling_stats = series.withColumns(
        {
            "rolling_mean": F.avg("article_count").over(frame),
            "rolling_std": F.stddev("article_count").over(frame),
        }
    )
    score = z_score(F.col("article_count"), F.col("rolling_mean"), F.col("rolling_std"))
    return rolling_stats.withColumns({"z_score": score, "is_spike": score > threshold})


def with_moving_averages(
    series: DataFrame,
    short_span: int = SHORT_WINDOWS,
    long_span: int = LONG_WINDOWS,
    threshold: float = SPIKE_RATIO,
) -> DataFrame:
    """Flag sustained rises: windows where the ratio of the short to the long moving average exceeds ``threshold``."""

    def moving_avg(span: int) -> Column:
        return F.avg("article_count").over(
            _topic_window_spec().rowsBetween(1 - span, 0)
        )

    averages = series.withColumns(
        {"short_average": moving_avg(short_span), "long_average": moving_avg(long_span)}
    )
    ratio = F.col("short_average") / (F.col("long_average") + _EPSILON)
    return averages.withColumns({"ratio": ratio, "is_spike": ratio > threshold})


def with_occurrence(series: DataFrame) -> DataFrame:
    """Number each topic's windows from 1 and flag the first."""
    numbered = series.withColumn(
        "occurrence", F.row_number().over(_topic_window_spec())
    )
    return numbered.withColumn("is_first_occurrence", F.col("occurrence") == 1)


def with_growth(series: DataFrame, threshold: float = RAPID_GROWTH) -> DataFrame:
    """Add the growth rate since the topic's previous active window; a new topic's rate is its article count."""
    lagged = series.withColumn(
        "previous_count", F.lag("article_count").over(_topic_window_spec())
    )
    rate = F.expr(
        "coalesce((article_count - previous_count) / previous_count, double(article_count))"
    )
    return lagged.withColumns(
        {"growth_rate": rate, "is_rapid_growth": rate > threshold}
    )


def detect_breaking_windows(
    articles: DataFrame,
    window_minutes: int = windows.WINDOW_MINUTES,
    threshold: float = BREAKING_CHANGE,
) -> DataFrame:
    """Return the sliding windows where a topic's coverage spikes relative to the preceding window of equal length."""
    window_ranges = windows.compute_sliding_counts_with_previous(
        windows.aggregate_minute_panes(articles), window_minutes
    )
    change = F.expr(
        "coalesce((article_count - previous_count) / (previous_count + 1), article_count / 2)"
    )
    spikes = window_ranges.withColumn("velocity_change", change).filter(
        F.col("velocity_change") > threshold
    )
    return windows.explode_window_ranges(spikes).withColumn("is_breaking", F.lit(True))
