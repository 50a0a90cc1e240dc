"""Scoring and ranking topics by their coverage in sliding windows."""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import hours_before, minute_start
from broadsheet.operators import spikes, windows
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.ranking import rounded_score_desc, top_per_group
from broadsheet.workspace import materialize

TOP_PER_WINDOW = 50
HORIZON_MINUTES = (5, 30, 120)
HOURLY_DECAY = 0.9
HOURLY_RECENCY = 0.95
SPIKE_BOOST = 2.0
FEW_SOURCES_PENALTY = 0.5
FEW_ARTICLES_PENALTY = 0.7

TRENDING_WINDOW_SCHEMA = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "cluster_id": "bigint",
    "article_count": "bigint",
    "source_count": "bigint",
    "sources": "array<string>",
    "earliest_publish": "bigint",
    "latest_publish": "bigint",
    "velocity": "double",
    "trending_score": "double",
    "rank": "int",
    "title": "string",
    "category": "string",
    "image_url": "string",
}


@dataclass(frozen=True)
class TrendRules:
    """Thresholds and scoring weights for trending topics in a window."""

    window_minutes: int = windows.WINDOW_MINUTES
    min_articles: int = 3
    min_sources: int = 2
    frequency_weight: float = 0.4
    velocity_weight: float = 0.3
    diversity_weight: float = 0.3

    def qualifies(self) -> Column:
        """Return a predicate for windows that meet the minimum article and source counts."""
        return (F.col("article_count") >= self.min_articles) & (
            F.col("source_count") >= self.min_sources
        )

    def score(self) -> Column:
        """Return the weighted sum of article count, 100 * articles per minute and 10 * source count.

        The terms are scaled to integers and divided once, so mathematically equal scores are also equal as doubles.
        """
        frequency, velocity, diversity = (
            Fraction(weight).limit_denominator(10**6)
            for weight in (
                self.frequency_weight,
                self.velocity_weight,
                self.diversity_weight,
            )
        )
        per_article = frequency + 100 * velocity / self.window_minutes
        per_source = 10 * diversity
        scale = math.lcm(per_article.denominator, per_source.denominator)
        total = F.col("article_count") * float(per_article * scale) + F.col(
            "source_count"
        ) * float(per_source * scale)
        return total / float(scale)

    def apply(self, coverage: DataFrame) -> DataFrame:
        """Filter to qualifying windows and add their ``velocity`` and ``trending_score``."""
        velocity = F.col("article_count") / self.window_minutes
        return coverage.filter(self.qualifies()).withColumns(
            {"velocity": velocity, "trending_score": self.score()}
        )


DEFAULT_RULES = TrendRules()


def trend_sort_order() -> list[Column | str]:
    """Return the sort keys for all trend rankings: descending score, with ties broken by ``cluster_id``."""
    return [rounded_score_desc("trending_score"), "cluster_id"]


def find_trending_window_ranges(
    articles: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return each topic's scored trending windows, as ranges of consecutive windows with identical aggregates."""
    return rules.apply(
        windows.compute_sliding_coverage(
            windows.aggregate_minute_panes(articles), rules.window_minutes
        )
    )


def _top_per_window(window_ranges: DataFrame, top: int) -> DataFrame:
    return top_per_group(
        windows.explode_window_ranges(window_ranges),
        ["window_start"],
        trend_sort_order(),
        top,
    )


def rank_topics_per_window(
    articles: DataFrame, rules: TrendRules = DEFAULT_RULES, top: int = TOP_PER_WINDOW
) -> DataFrame:
    """Return the ``top`` topics per window, conforming to ``TRENDING_WINDOW_SCHEMA``."""
    top_topics = _top_per_window(find_trending_window_ranges(articles, rules), top)
    return windows.with_window_end(top_topics, rules.window_minutes).select(
        *TRENDING_WINDOW_SCHEMA
    )


def rank_topics_per_horizon(
    articles: DataFrame,
    horizons: Sequence[int] = HORIZON_MINUTES,
    rules: TrendRules = DEFAULT_RULES,
    top: int = TOP_PER_WINDOW,
) -> DataFrame:
    """Return the ``top`` topics per window for each window length in ``horizons``, using the same minute panes."""
    panes = windows.aggregate_minute_panes(articles)

    def rank_horizon(minutes: int) -> DataFrame:
        window_ranges = dataclasses.replace(rules, window_minutes=minutes).apply(
            windows.compute_sliding_coverage(panes, minutes)
        )
        return _top_per_window(window_ranges, top).withColumn(
            "horizon_minutes", F.lit(minutes)
        )

    return functools.reduce(DataFrame.unionByName, map(rank_horizon, horizons))


def get_window_titles(
    articles: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return a ``title_count`` row per topic, trending window and title, as an array of titles would be unbounded."""
    minute = windows.crawl_minute().alias("last_start")
    title_ranges = (
        articles.filter("cluster_id IS NOT NULL")
        .groupBy("cluster_id", "title", minute)
        .count()
    )
    title_ranges = title_ranges.repartition("cluster_id", "title")
    title_ranges = title_ranges.withColumn(
        "first_start", F.col("last_start") - (rules.window_minutes - 1)
    )
    join_keys = ["cluster_id", "window_start"]
    title_counts = (
        windows.explode_window_ranges(title_ranges)
        .groupBy(*join_keys, "title")
        .agg(F.sum("count").alias("title_count"))
    )
    trending = windows.explode_window_ranges(
        find_trending_window_ranges(articles, rules)
    ).select(*join_keys, "article_count", "source_count")
    return lookup_join(title_counts, trending, join_keys)


def with_composite_score(window_ranges: DataFrame, now_ms: int) -> DataFrame:
    """Score windows by frequency, velocity, source diversity and recency, weighted equally.

    Frequency is normalized by the global maximum article count. Recency defaults to 50 if there are no publish times.
    """
    window_ranges = materialize(window_ranges)
    max_article_count = window_ranges.agg(F.max("article_count")).scalar()
    recency = 100 * F.pow(HOURLY_RECENCY, hours_before(F.col("latest_publish"), now_ms))
    subscores = {
        "frequency_score": 100 * F.col("article_count") / max_article_count,
        "velocity_score": 10 * F.col("velocity"),
        "diversity_score": 15.0 * F.col("source_count"),
        "recency_score": F.coalesce(recency, F.lit(50.0)),
    }
    return window_ranges.withColumns(subscores).withColumn(
        "trending_score", F.expr(f"({' + '.join(subscores)}) / {len(subscores)}")
    )


def with_time_decay(
    scored_windows: DataFrame, now_ms: int, hourly_decay: float = HOURLY_DECAY
) -> DataFrame:
    """Add a ``decayed_score`` that decays exponentially with the age (``hours_old``) of a window's latest article."""
    hours_old = hours_before(F.col("latest_publish"), now_ms)
    decayed_score = F.col("trending_score") * F.pow(hourly_decay, hours_old)
    return scored_windows.withColumns(
        {"hours_old": hours_old, "decayed_score": decayed_score}
    )


def with_adjusted_score(
    series: DataFrame, rules: TrendRules = DEFAULT_RULES, boost: float = SPIKE_BOOST
) -> DataFrame:
    """Score a coverage time series, boosting spikes and penalizing below-threshold windows instead of dropping them."""
    is_spike = F.coalesce("is_spike", F.lit(False))
    penalty = (
        F.when(F.col("source_count") < rules.min_sources, FEW_SOURCES_PENALTY)
        .when(F.col("article_count") < rules.min_articles, FEW_ARTICLES_PENALTY)
        .otherwise(1.0)
    )
    adjusted_score = rules.score() * F.when(is_spike, boost).otherwise(1.0) * penalty
    columns = {
        "base_score": rules.score(),
        "is_spike": is_spike,
        "adjusted_score": adjusted_score,
    }
    return spikes.with_z_score(series).withColumns(columns)


def get_peak_windows(window_ranges: DataFrame) -> DataFrame:
    """Return each topic's highest-scoring window, breaking ties by latest start."""
    peaks = top_per_group(
        window_ranges,
        ["cluster_id"],
        [rounded_score_desc("trending_score"), F.desc("last_start")],
        1,
    )
    return peaks.withColumn("window_start", minute_start(F.col("last_start"))).drop(
        "rank", "first_start", "last_start"
    )


def get_trending_topics(
    articles: DataFrame, rules: TrendRules = DEFAULT_RULES
) -> DataFrame:
    """Return the peak window of each topic that trended at least once."""
    return get_peak_windows(find_trending_window_ranges(articles, rules))
